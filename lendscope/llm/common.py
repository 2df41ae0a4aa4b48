"""Helpers shared by the corpus operators: stored intermediate tables, Arrow batches, files."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendscope.session import checkpoint_root

#: Text bytes that a task works on at a time.
SLICE_BYTES = 4_000_000


def new_folder(spark: SparkSession, label: str) -> str:
    """A path below the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet to the shared folder and read it back.

    This cuts the lineage: a lost executor never replays the steps before it.
    """
    path = new_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each; no row is split."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
    block = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // limit
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def with_arrow_columns(frame: DataFrame, text: str, fields: StructType,
                       make: Callable[[], Callable[[list], list]]) -> DataFrame:
    """Append columns computed from a text column in Arrow batches.

    ``make()`` runs once in each task and returns a function from a list of
    texts (null: empty) to one list of values for each new field. A column of
    the frame that has the name of a new field is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in frame.schema if f.name.lower() not in new]
    schema = StructType([*kept, *fields])
    names = [f.name for f in kept]
    added = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for piece in slices(batch, text):
                texts = piece.column(piece.schema.get_field_index(text)).to_pylist()
                values = compute(["" if x is None else x for x in texts])
                columns = [piece.column(piece.schema.get_field_index(n)) for n in names]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, values)], [*names, *added])

    return frame.mapInArrow(run, schema)


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path behind a URI or a plain path."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(uri) if "://" in uri else (pafs.LocalFileSystem(), uri)


def finish_file(store: pafs.FileSystem, written: str, final: str) -> None:
    """Give a fully written file its final name, so that readers never see part of one."""
    store.move(written, final)
