"""Token ids as raw binary shards with keyed access through a minimal perfect hash.

A shard is a pair of files. ``<name>.ids`` is nothing but token ids, little-endian, two bytes each
if the vocabulary allows and else four. ``<name>.idx`` maps a document key to its ids: a minimal
perfect hash gives each key of the shard a slot of its own, and the slot stores a fingerprint of
the key and the place of its records. A lookup therefore costs the same however many documents
there are, and the keys themselves aren't stored. The ``manifest`` table has one row per shard.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import finish_file, new_folder, open_store, slices
from lendscope.llm.text_chunks import ChunkEncoder

#: The key under which rows without one are stored; it sorts first, as nulls do.
NO_KEY = -(1 << 63)


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit keys (the finaliser of splitmix64)."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Sends n distinct keys to the slots 0 to n-1.

    Each level is a bit array. A key that has a bit to itself takes it; keys that collide go on to the
    next level. The slot of a key is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.ranks = [np.cumsum(x, dtype=np.int64) - 1 for x in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            at = mixed(keys, len(levels)) % np.uint64(max(8, 2 * len(keys)))
            bits = np.bincount(at.astype(np.int64), minlength=max(8, 2 * len(keys))) == 1
            levels.append(bits)
            keys = keys[~bits[at.astype(np.int64)]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for keys that were not built in, any slot or -1."""
        found = np.full(len(keys), -1, np.int64)
        for seed, (bits, rank) in enumerate(zip(self.levels, self.ranks)):
            open_ = np.flatnonzero(found < 0)
            at = (mixed(keys[open_], seed) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            found[open_[hit]] = self.before[seed] + rank[at[hit]]
        return found


class ShardIndex:
    """The key index of one shard."""

    def __init__(self, levels: list[np.ndarray], prints: np.ndarray, first: np.ndarray, ends: np.ndarray):
        self.hash, self.prints, self.first, self.ends = PerfectHash(levels), prints, first, ends

    @staticmethod
    def dump(keys: np.ndarray, sizes: np.ndarray) -> bytes:
        """``keys``: sorted, one for each record; ``sizes``: ids in each record."""
        distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
        table = PerfectHash.build(distinct)
        slots = table.slots(distinct)
        prints, places = np.zeros(len(distinct), np.uint32), np.zeros((len(distinct), 2), np.int64)
        prints[slots] = mixed(distinct, 99) >> np.uint64(32)
        places[slots] = np.stack([first, count], axis=1)
        out = io.BytesIO()
        np.savez(out, prints=prints, first=places, ends=np.cumsum([0, *sizes]),
                 sizes=np.array([len(x) for x in table.levels], np.int64),
                 bits=np.concatenate([np.packbits(x) for x in table.levels] or [np.zeros(0, np.uint8)]))
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> ShardIndex:
        x = np.load(io.BytesIO(data))
        levels, at = [], 0
        for size in x["sizes"].tolist():
            levels.append(np.unpackbits(x["bits"][at:at + -(-size // 8)], count=size).astype(bool))
            at += -(-size // 8)
        return cls(levels, x["prints"], x["first"], x["ends"])

    def find(self, keys: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each key its records, as start and end in ids; none for a key that isn't here."""
        slots = self.hash.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == mixed(keys[known], 99) >> np.uint64(32)
        return [[(int(self.ends[r]), int(self.ends[r + 1])) for r in range(f, f + n)] if ok else []
                for ok, (f, n) in zip(known.tolist(), self.first[slots].tolist())] if len(self.prints) else [[] for _ in keys]


@lru_cache(2)
def library_encoder(path: str) -> tuple[ChunkEncoder, int]:
    """Encodes with the ``tokenizers`` library; also the number of ids of the vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tool = Tokenizer.from_file(path)
    tool.no_truncation()
    tool.no_padding()

    def encode_many(chunks: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in tool.encode_batch_fast(chunks, add_special_tokens=False)]
    return ChunkEncoder(encode_many), tool.get_vocab_size()


def write_token_shards(docs: DataFrame, folder: str, vocabulary: str, end_id: int,
                       key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id``, and write shards in ascending order of the integer key.

    A null text has only the end id. Rows without a key come first and can be looked up by null.
    Rows that share a key are kept, in the order of their texts, and are found together. An empty
    table gives an empty manifest. Other columns are ignored.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size = library_encoder(vocabulary)
        kind = np.dtype("<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4")
        store, root = open_store(folder)
        store.create_dir(f"{root}/shards", recursive=True)
        end = np.array([end_id], "<u4").tobytes()
        name, attempt = f"{root}/shards/{TaskContext.get().partitionId():06d}", uuid.uuid4().hex
        keys: list[np.ndarray] = []
        sizes: list[int] = []
        with store.open_output_stream(f"{name}.ids.{attempt}") as out:
            for batch in batches:
                for piece in slices(batch, "text"):
                    keys.append(piece.column(0).fill_null(NO_KEY).to_numpy(zero_copy_only=False))
                    ids = list(encoder(["" if x is None else x for x in piece.column(1).to_pylist()]))
                    sizes.extend(len(x) // 4 + 1 for x in ids)
                    out.write(np.frombuffer(end.join([*ids, b""]), "<u4").astype(kind).tobytes())
        if not sizes:
            store.delete_file(f"{name}.ids.{attempt}")
            return
        every = np.concatenate(keys)
        with store.open_output_stream(f"{name}.idx.{attempt}") as out:
            out.write(ShardIndex.dump(every, np.array(sizes)))
        finish_file(store, f"{name}.ids.{attempt}", f"{name}.ids")
        finish_file(store, f"{name}.idx.{attempt}", f"{name}.idx")
        yield pa.RecordBatch.from_pydict({
            "shard": [os.path.basename(name)], "first_key": [int(every[0])], "last_key": [int(every[-1])],
            "documents": [len(sizes)], "ids": [sum(sizes)], "id_bytes": [kind.itemsize]})

    (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInArrow(write, "shard string, first_key long, last_key long, documents long, ids long, id_bytes long")
     .write.parquet(f"{folder}/manifest"))


def read_tokens(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The stored ids of the documents in ``keys`` (one integer column; repeated keys count once).

    Returns key, start (ids of all documents before it), n_tokens and token_ids (little-endian
    unsigned 32-bit integers), one row for each stored record. Unknown keys have no row. The driver
    holds the manifest, which has one row per shard.
    """
    shards = sorted(map(tuple, spark.read.parquet(f"{folder}/manifest").collect()), key=lambda x: x[0])
    starts = [0, *accumulate(x[4] for x in shards)]
    last_keys = np.array([x[2] for x in shards], np.int64)
    name = keys.columns[0]

    columns = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.binary())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), columns)], schema=columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        at, index, file = -1, None, None
        for batch in batches:
            wanted = batch.column(0).fill_null(NO_KEY).to_numpy(zero_copy_only=False)
            place = np.searchsorted(last_keys, wanted)
            for k in np.unique(place[place < len(shards)]).tolist():
                if k != at:
                    at, path = k, f"{root}/shards/{shards[k][0]}"
                    with store.open_input_stream(f"{path}.idx") as f:
                        index = ShardIndex.load(f.read())
                    file = store.open_input_file(f"{path}.ids")
                width, own = shards[k][5], wanted[place == k]
                rows, held = [], 0
                for one, records in zip(own.tolist(), index.find(own)):
                    for start, end in records:
                        ids = np.frombuffer(file.read_at((end - start) * width, start * width), f"<u{width}").astype("<u4")
                        rows.append((None if one == NO_KEY else one, starts[k] + start, end - start, ids.tobytes()))
                        held += ids.nbytes
                    if held > 8_000_000:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return (keys.select(F.col(name).cast("long").alias("key")).distinct().repartitionByRange(max(1, len(shards)), "key").sortWithinPartitions("key")
            .mapInArrow(read, "key long, start long, n_tokens long, token_ids binary"))


def token_shards(spark: SparkSession, folder: str, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token shards and read each of them back by its key."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_folder(spark, "token-shards")
    write_token_shards(docs, out, path, end_id)
    return read_tokens(spark, out, docs.select("doc_id")).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
