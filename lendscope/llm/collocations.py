"""Phrases whose words belong together, by language.

The words of a piece of text form a path through a de Bruijn graph: a node is three words in a row, an edge four, and an edge weighs as
often as it occurs. Only these longest sequences are counted. Shorter ones follow from them: a node occurs as often as its outgoing
edges, plus the times that a piece of text ends there.

Tasks count edges in slices of text and deal them out by their first two words, so that one task sees everything that leaves a node.
What occurs too rarely is dropped there, once its weight has gone into the shorter counts. A node and the only edge that leaves it are
kept as one path.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.common import slices, stored

LONGEST = 4
#: Text bytes that a task counts at a time, and text bytes whose edges meet in one task.
SLICE_BYTES, BUCKET_BYTES = 8_000_000, 16_000_000
#: Text bytes that are looked through for word pairs so frequent that their edges need several tasks.
SAMPLE_BYTES = 16_000_000
PATH = ["lang", "words", "shortest", "weight", "partial"]

# A-Z become a-z, tabs blanks, and all that ends a piece of text a line feed.
FOLD = bytearray(range(256))
FOLD[65:91] = FOLD[97:123]
FOLD[9] = 32
for mark in b".,;:!?\x0a\x0b\x0c\x0d":
    FOLD[mark] = 10
FOLD = bytes(FOLD)


def word_codes(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of some texts, and a table with the codes of up to four words from each place on (-1: the piece ends before)."""
    data = np.frombuffer("\n".join(texts).encode().translate(FOLD) + b"\n", np.uint8)
    gap = (data == 32) | (data == 10)
    inside = ~gap
    starts = np.flatnonzero(inside & np.concatenate(([True], gap[:-1])))
    ends = np.flatnonzero(gap & np.concatenate(([False], inside[:-1])))
    pieces = np.cumsum(data == 10, dtype=np.int32)[starts]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    codes = np.full((len(starts), LONGEST), -1, np.int32)
    codes[:, 0] = words.indices.to_numpy(zero_copy_only=False)
    for k in range(1, LONGEST):
        same = pieces[k:] == pieces[:-k]
        codes[:-k, k][same] = codes[k:, 0][same]
    return words.dictionary.to_pylist(), codes


def weighted(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of codes, merge equal ones and add up their counts."""
    if not len(codes):
        return codes, counts
    high, low = ((codes[:, k].astype(np.int64) << 32) | codes[:, k + 1].astype(np.uint32) for k in (0, 2))
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1]))))
    return codes[order[first]], np.add.reduceat(counts[order], first)


def deal_edges(buckets: int, hot: set[tuple[str, bytes, bytes]]):
    """Count the edges of slices of text and group them by bucket: a function for ``mapInArrow``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", SLICE_BYTES):
                texts: dict[str, list[str]] = {}
                for lang, text in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist()):
                    texts.setdefault(lang, []).append(text)
                for lang, some in texts.items():
                    yield from deal(lang, *word_codes(some))

    def deal(lang: str, words: list[bytes], codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        codes, counts = weighted(codes, np.ones(len(codes), np.int64))
        if not len(codes):
            return
        seed = crc32(lang.encode())
        marks = np.array([*(crc32(w, seed) for w in words), 0], np.uint64)
        mixed = marks[codes[:, 0]] * np.uint64(0x9E3779B1) + marks[codes[:, 1]]
        split = np.zeros(len(codes), bool)
        if hot:
            number = {w: i for i, w in enumerate(words)}
            for other, a, b in hot:
                if other == lang and a in number and b in number:
                    split |= (codes[:, 0] == number[a]) & (codes[:, 1] == number[b])
        mixed = np.where(split, mixed * np.uint64(0x85EBCA6B) + marks[codes[:, 2]], mixed)
        bucket = ((mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(33)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        rows = []
        for part in np.split(order, cuts):
            used, inverse = np.unique(codes[part], return_inverse=True)
            ended = int(used[0] == -1)
            rows.append((int(bucket[part[0]]), lang, b"\n".join([words[i] for i in used[ended:]]),
                         (inverse.reshape(-1, LONGEST) - ended).astype(np.int32).T.tobytes(), counts[part].tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.binary()))],
            ["bucket", "lang", "words", "codes", "counts"])
    return run


def flows(codes: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each sequence of ``length`` words begins in the sorted edges, and how often it occurs."""
    new = np.concatenate(([True], (codes[1:, :length] != codes[:-1, :length]).any(axis=1)))
    first = np.flatnonzero(new)
    total = np.add.reduceat(counts, first)
    whole = codes[first, length - 1] >= 0
    return first[whole], total[whole]


def single_words(lang: str, words: list[bytes], codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """The weight of each word in one bucket; its edges lie in many, so it is partial."""
    first, total = flows(codes, counts, 1)
    found = pa.array(words, pa.binary()).cast(pa.string()).take(pa.array(codes[first, 0]))
    n = len(first)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * n), pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32), found), pa.array(np.ones(n, np.int32)),
         pa.array(total), pa.array(np.ones(n, bool))], PATH)


def longer_paths(lang: str, words: list[bytes], codes: np.ndarray, counts: np.ndarray, least: int, hot: set) -> Iterator[tuple]:
    """Rows of (lang, words, shortest, weight, partial) for frequent phrases of two words and more.

    All beginnings of ``words`` with at least ``shortest`` words occur ``weight`` times. Weights of pairs whose edges lie in several
    buckets are partial.
    """
    number = {w: i for i, w in enumerate(words)}
    split = {(number[a], number[b]) for other, a, b in hot if other == lang and a in number and b in number}
    open_paths: dict[tuple, list] = {}
    for length in range(2, LONGEST + 1):
        first, total = flows(codes, counts, length)
        wanted = total >= least
        for a, b in split if length == 2 else ():
            wanted |= (codes[first, 0] == a) & (codes[first, 1] == b)
        longer: dict[tuple, list] = {}
        for key, weight in zip(map(tuple, codes[first[wanted], :length].tolist()), total[wanted].tolist()):
            above = open_paths.get(key[:-1])
            if above and above[1] == weight and not above[2]:
                del open_paths[key[:-1]]
                longer[key] = [above[0], weight, False]
            else:
                longer[key] = [length, weight, length == 2 and key in split]
        for key, found in [*open_paths.items(), *(longer.items() if length == LONGEST else ())]:
            yield lang, [words[c].decode() for c in key], *found
        open_paths = longer


def merge_edges(least: int, hot: set):
    """Merge the edges of each bucket and keep frequent paths: a function for ``mapInArrow`` over rows sorted by bucket and language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, number, parts = None, {}, []

        def finish() -> Iterator[pa.RecordBatch]:
            if not parts:
                return
            codes, counts = weighted(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
            words = list(number)
            yield single_words(key[1], words, codes, counts)
            if rows := list(longer_paths(key[1], words, codes, counts, least, hot)):
                types = pa.string(), pa.list_(pa.string()), pa.int32(), pa.int64(), pa.bool_()
                yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows), types)], PATH)

        for batch in batches:
            for bucket, lang, words, codes, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, lang) != key:
                    yield from finish()
                    key, number, parts = (bucket, lang), {}, []
                known = np.array([*(number.setdefault(w, len(number)) for w in words.split(b"\n")), -1], np.int32)
                parts.append((known[np.frombuffer(codes, np.int32).reshape(LONGEST, -1).T], np.frombuffer(counts, np.int64)))
                if len(parts) > 1 and sum(len(p[0]) for p in parts[1:]) > len(parts[0][0]):
                    parts = [weighted(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))]
        yield from finish()
    return run


def frequent_pairs(rows: DataFrame, fraction: float, share: float) -> set[tuple[str, bytes, bytes]]:
    """Word pairs that begin more than ``share`` of the edges in a sample of texts.

    They only decide how edges are dealt to tasks, never a count. There are at most 1 / share of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words, codes = word_codes([text])
                pairs = codes[:, :2][codes[:, 1] >= 0]
                found, n = np.unique(pairs, axis=0, return_counts=True)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array([words[a] for a in found[:, 0]]),
                                                      pa.array([words[b] for b in found[:, 1]]), pa.array(n)], ["lang", "a", "b", "n"])
    counts = stored(rows.sample(fraction, 1).mapInArrow(run, "lang string, a binary, b binary, n long").groupBy("lang", "a", "b").agg(
        F.sum("n").alias("n")), "pair-sample")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return {(r.lang, bytes(r.a), bytes(r.b)) for r in counts.where(F.col("n") > share * total).collect()}


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30) -> DataFrame:
    """Rows of lang, words (up to four) and f, how often they follow each other: all single words, and all phrases with f >= ``least``."""
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    volume = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), volume // BUCKET_BYTES)
    hot = frequent_pairs(rows, min(1.0, SAMPLE_BYTES / (volume + 1)), 1 / (2 * buckets))
    dealt = rows.mapInArrow(deal_edges(buckets, hot), "bucket long, lang string, words binary, codes binary, counts binary")
    paths = stored(dealt.repartitionById(buckets, F.col("bucket").cast("int")).sortWithinPartitions("bucket", "lang").mapInArrow(
        merge_edges(least, hot), "lang string, words array<string>, shortest int, weight long, partial boolean"), "phrase-paths")
    parts = paths.where("partial").groupBy("lang", "words").agg(F.sum("weight").alias("f")).where(
        (F.size("words") == 1) | (F.col("f") >= least))
    whole = paths.where("not partial").select("lang", F.explode(F.transform(
        F.sequence("shortest", F.size("words")), lambda k: F.slice("words", F.lit(1), k))).alias("words"), F.col("weight").alias("f"))
    return parts.unionByName(whole)


def ratio(a: Column, b: Column, factor: int) -> Column:
    """floor(factor * a / b) in exact arithmetic."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(factor).cast("decimal(8,0)"), b.cast("decimal(21,0)"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000) -> DataFrame:
    """The phrases of two to four words that belong together most, for each language.

    A phrase that occurs ``a`` times is cut in two wherever that's possible; a cut scores 2 a / (l + r), in millionths, where l and r count its
    parts, and the lowest cut counts. Phrases inside a longer one that occurs at least 80 % as often are left out.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score, up to ``top`` rows a language.

    Words are separated by blanks and tabs; a phrase never crosses punctuation marks or line ends. A-Z count as a-z. Null texts are empty, a null
    language is ``und``, repeated rows count again, and other columns are ignored. Without frequent phrases the result is empty.
    """
    counts = stored(phrase_counts(docs, text, lang, least), "phrase-counts")
    total = counts.where(F.size("words") == 1).groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = counts.where(F.col("f") >= least)
    phrases = frequent.where(F.size("words") > 1)
    part = lambda name: frequent.select("lang", F.col("words").alias(f"{name}_words"), F.col("f").alias(name))
    cuts = (phrases.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumn("l_words", F.slice("words", F.lit(1), F.col("k")))
            .withColumn("r_words", F.slice("words", F.col("k") + 1, F.size("words")))
            .join(part("l"), ["lang", "l_words"]).join(part("r"), ["lang", "r_words"]))
    lowest = F.min(F.struct(ratio(F.col("a"), F.col("l") + F.col("r"), 2_000_000).alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "words", "a").agg(lowest.alias("cut"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.size("words") - k + 1), lambda i: F.slice("words", i, k))))
    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), "f").groupBy("lang", "words").agg(
        F.max("f").alias("longer"))
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    kept = scored.join(longer, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * 80)).withColumn("phrase", F.array_join("words", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text"))
