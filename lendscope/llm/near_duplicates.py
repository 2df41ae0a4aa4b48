"""Near-duplicate documents by HyperMinHash sketches, with every link confirmed on whole shingle sets.

Each document's shingle hashes fall into 128 buckets. Of the smallest hash in a bucket the sketch keeps the
number of leading zeros and the next ten bits: 16 bits in all. Empty buckets borrow from others in an order that is the
same for all documents. Documents that agree on one of 25 bands of five registers are compared by their
sketches, corrected for registers that are equal by chance.

Documents with equal sets count as one. What the sketches link forms candidate groups; in them, links are
confirmed on the whole sets. Large buckets and groups are cut into blocks, and each task compares two blocks and
returns at most one link for each document that joins another. So no task holds an unbounded group, and the
number of rows stays in proportion to the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from lendscope.llm.common import stored, with_arrow_columns
from lendscope.llm.components import connected_components
from lendscope.llm.shingles import WordHashes, ascii_words, mix, shingle_hashes

BUCKETS, BANDS, ROWS = 128, 25, 5
#: How often the registers of different hashes are equal by chance, with ten bits beside the zeros.
CHANCE = 0.17 / 1024
#: Rows without an id come after all others.
LAST_ID = (1 << 63) - 1
#: The order in which an empty bucket looks at others.
BORROW = mix(np.arange(2048 * BUCKETS, dtype=np.uint64)).reshape(2048, BUCKETS) % np.uint64(BUCKETS)
BAND_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set of 64-bit hashes: leading zeros and ten more bits of the smallest in each bucket."""
    rest = np.uint64(53)
    order = np.sort((hashes & np.uint64(BUCKETS - 1)) << rest | hashes >> np.uint64(11))
    own = np.arange(BUCKETS, dtype=np.uint64) << rest
    first = np.minimum(np.searchsorted(order, own), len(order) - 1)
    full = order[first] >> rest == np.arange(BUCKETS, dtype=np.uint64)
    low = (order[first] & np.uint64((1 << 53) - 1) | np.uint64(1)).astype(np.float64).view(np.uint64)
    found = ((np.uint64(1075) - (low >> np.uint64(52))) << np.uint64(10) | low >> np.uint64(42) & np.uint64(1023)).astype(np.uint16)
    source = np.arange(BUCKETS)
    for start in range(0, len(BORROW), 64):
        empty = np.flatnonzero(~full[source])
        if not len(empty):
            break
        looks = BORROW[start:start + 64, empty].astype(np.int64)
        hit = full[looks]
        source[empty] = np.where(hit.any(axis=0), looks[hit.argmax(axis=0), np.arange(len(empty))], empty)
    return found[source]


def digest(hashes: np.ndarray) -> bytes | None:
    """Names a set of sorted hashes; the empty set has no name."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


def band_keys(sketch: np.ndarray) -> np.ndarray:
    rows = sketch[:BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
    keys = BAND_SEEDS.copy()
    for i in range(ROWS):
        keys = mix(keys ^ rows[:, i])
    return keys.view(np.int64)


def likely(sketches: np.ndarray, sizes: np.ndarray, one: int, least: float) -> np.ndarray:
    """Which sketches may reach the similarity ``least`` with sketch ``one``, five standard deviations allowed."""
    same = (sketches == sketches[one]).mean(axis=1)
    similarity = (same - CHANCE) / (1 - CHANCE)
    low, high = np.minimum(sizes, sizes[one]), np.maximum(sizes, sizes[one])
    return (low >= least * high) & (similarity >= least - 5 * np.sqrt(least * (1 - least) / np.minimum(low, BUCKETS)))


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Few links that connect all that ``linked`` connects.

    ``linked(i, others)`` says which of the rows ``others`` row i is linked with. Rows already connected to i aren't asked about.
    """
    group = np.arange(count)
    for i in range(count - 1):
        others = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        if not len(others):
            continue
        for j in others[linked(i, others)].tolist():
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                yield i, j


def sketch_links(sketches: list[bytes], sizes: list[int], least: float) -> Iterator[tuple[int, int]]:
    table, counts = np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, BUCKETS), np.array(sizes)

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        rows = np.append(others, i)
        return likely(table[rows], counts[rows], len(others), least)[:-1]
    return spanning_links(len(counts), linked)


def set_links(sets: list[bytes], sizes: list[int], least: int) -> Iterator[tuple[int, int]]:
    """Links between whole sets: 100 * intersection >= ``least`` * union."""
    counts = np.array(sizes)
    values, where = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    starts = np.cumsum([0, *counts[:-1]])
    marks = np.zeros(len(values), bool)

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        own = where[starts[i]:starts[i] + counts[i]]
        marks[own] = True
        both = np.add.reduceat(marks[where], starts, dtype=np.int64)[others]
        marks[own] = False
        return 100 * both >= least * (counts[i] + counts[others] - both)
    return spanning_links(len(counts), linked)


def block_links(members: DataFrame, group: str, weight: str, values: DataFrame, value: str, block_weight: int,
                find: Callable[[list[bytes], list[int]], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links a, b between the nodes of each group, found by comparing its blocks two by two.

    ``members`` has the columns ``group``, node and ``weight``; a block has about ``block_weight`` of its sum. ``values`` has node, size
    and ``value``; only nodes that share a group with others fetch theirs.
    """
    totals = (members.groupBy(group).agg(F.count("*").alias("members"), F.sum(weight).alias("total")).where("members > 1")
              .select(group, F.ceil(F.col("total") / block_weight).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = (members.select(group, "node").join(totals, group).join(values.select("node", "size", value), "node")
             .withColumn("own", own).withColumn("other", F.explode(others))
             .groupBy(group, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.collect_list(F.struct("node", "size", value)).alias("members")).where(F.size("members") > 1).select("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[list, list] = ([], [])
            for row in batch.column(0):
                values = row.values
                nodes = values.field("node").to_pylist()
                for i, j in find(values.field(value).to_pylist(), values.field("size").to_pylist()):
                    found[0].append(nodes[i])
                    found[1].append(nodes[j])
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in found], ["a", "b"])

    return pairs.mapInArrow(compare, "a binary, b binary").distinct()


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Returns key, text_id (xxhash64 of the text), n_shingles (distinct shingles of ``words`` words), component_id (the smallest key
    in the group) and kept (whether the row has that key), one row for each row of ``docs``. Two documents are linked if
    100 * intersection >= ``percent`` * union of their sets. A text with fewer words is one shingle; a text
    without words, or null, has none and is linked with nothing. Rows without a key come last in their group; a group of
    only such rows keeps them. Repeated rows are linked with each other. Other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST_ID)).alias("id"), F.col(text).alias("text"),
                       F.xxhash64(text).alias("text_id"))

    def make_sketches():
        table = WordHashes()

        def compute(texts: list[str]) -> list[list]:
            out: tuple[list, ...] = ([], [], [], [])
            for x in texts:
                found = np.unique(shingle_hashes(table.of(ascii_words(x)), words))
                sketch = registers(found) if len(found) * (100 - percent) >= percent else None
                values = (None, None) if sketch is None else (sketch.tobytes(), band_keys(sketch))
                for column, value in zip(out, (len(found), digest(found), *values)):
                    column.append(value)
            return list(out)
        return compute

    fields = StructType([StructField("size", LongType()), StructField("node", BinaryType()), StructField("sketch", BinaryType()),
                         StructField("bands", ArrayType(LongType()))])
    sketched = stored(with_arrow_columns(rows, "text", fields, make_sketches).drop("text"), "sketches")

    # Sets too small to be similar without being equal have no sketch.
    nodes = sketched.where("sketch is not null")
    banded = nodes.select("node", "bands").dropDuplicates(["node"]).select("node", F.lit(1).alias("one"), F.explode("bands").alias("band"))
    likely_links = block_links(banded, "band", "one", nodes.dropDuplicates(["node"]), "sketch", 2000,
                               lambda x, n: sketch_links(x, n, percent / 100))
    groups = connected_components(likely_links, "likely-links")

    def make_sets():
        table = WordHashes()

        def compute(texts: list[str]) -> list[list]:
            sets = [np.unique(shingle_hashes(table.of(ascii_words(x)), words)) for x in texts]
            return [[x.tobytes() for x in sets], [digest(x) for x in sets]]
        return compute

    first = sketched.groupBy("node").agg(F.min("id").alias("id"), F.first("size").alias("size"))
    wanted = groups.join(first, "node").select("id", "node", "component", "size")
    fields = StructType([StructField("shingles", BinaryType()), StructField("found", BinaryType())])
    # Rows may share a key but not a text: only the text whose set is the wanted one counts.
    sets = (with_arrow_columns(rows.join(wanted, "id"), "text", fields, make_sets).where("found = node")
            .select("node", "size", "shingles").dropDuplicates(["node"]))
    links = block_links(wanted, "component", "size", sets, "shingles", 1_000_000, lambda x, n: set_links(x, n, percent))
    parts = connected_components(links, "links")

    grouped = sketched.select("id", "text_id", "size", "node").join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    lowest = grouped.where("part is not null").groupBy("part").agg(F.min("id").alias("lowest"))
    return (grouped.join(lowest, "part", "left").withColumn("lowest", F.coalesce("lowest", "id"))
            .select(F.expr(f"nullif(id, {LAST_ID})").alias(key), "text_id", F.col("size").alias("n_shingles"),
                    F.expr(f"nullif(lowest, {LAST_ID})").alias("component_id"), (F.col("id") == F.col("lowest")).alias("kept")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs, words=4).select("doc_id", "n_shingles", "component_id", "kept")
