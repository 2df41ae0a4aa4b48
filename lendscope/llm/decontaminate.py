"""Documents that contain benchmark items, found by SimHash fingerprints of item-sized windows.

Windows slide over each document in a few sizes, an eighth apart, so that every item has a size just below
its own. A fingerprint has 64 bits, each the majority of one hash bit over the word pairs in the window.
Two fingerprints within ``RADIUS`` bits differ in at most ``RADIUS // 4`` bits in one of their four 16-bit
blocks; a table for each block lists the values that close to an item's, so no fingerprint within the
radius is missed. The windows step by a sixteenth of their size, and an item is fingerprinted at each offset
within a step: a window lies exactly on one of them wherever the item stands in the text.

Candidates are checked exactly: the weighted similarity of five-word shingles between the item and the best
stretch of the document, shorter or longer than the item if words are missing or added. A shingle weighs as often as it occurs.
An item with fewer words than a shingle is found where all its words stand in a row.
"""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import slices
from lendscope.llm.shingles import WordHashes, ascii_words, mix, shingle_hashes

RADIUS = 11
WORDS_AT_ONCE = 50_000
EDGE = string.punctuation.encode()
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese put no blanks between words: each of their characters counts as one.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff]")


class PlainWordHashes(WordHashes):
    """Hashes of words without punctuation at their ends; 0 for punctuation alone."""

    def __missing__(self, word: bytes) -> int:
        plain = word.strip(EDGE)
        found = super().__missing__(plain) if plain else 0
        if len(self) < 200_000:
            self[word] = found
        return found

    def of_text(self, text: str) -> np.ndarray:
        if not text.isascii():
            text = UNSPACED.sub(r" \g<0> ", text)
        found = self.of(ascii_words(text))
        return found[found != 0]


def window_size(words: int) -> int:
    """The largest window size that leaves room for one step within ``words`` words."""
    size = max(1, words)
    while size + step(size) - 1 > words or size != coarse(size):
        size -= 1
    return size


def coarse(size: int) -> int:
    """Sizes have four significant bits: 15, 16, 18, ... 30, 32, 36 and so on."""
    unit = 1 << max(0, size.bit_length() - 4)
    return size // unit * unit


def step(size: int) -> int:
    return 1 + size // 16


def pair_bits(words: np.ndarray, longest: int) -> np.ndarray:
    """Running totals of each hash bit over the word pairs of a text, for windows of up to ``longest`` words.

    Several totals share one 64-bit number. They overflow into each other, but the difference of two numbers is right
    as long as each count in the window fits its share.
    """
    bits = np.unpackbits(shingle_hashes(words, 2).view(np.uint8)).astype(np.min_scalar_type(longest), copy=False)
    bits = bits.view(np.uint64).reshape(len(words) - 1, -1)
    totals = np.zeros((len(bits) + 1, bits.shape[1]), np.uint64)
    np.cumsum(bits, axis=0, out=totals[1:])
    return totals


def fingerprints(totals: np.ndarray, size: int, every: int) -> np.ndarray:
    """Fingerprints of the windows of ``size`` words that start at each multiple of ``every``."""
    pairs = size - 1
    ones = (totals[pairs::every] - totals[:len(totals) - pairs:every]).view(f"u{totals.shape[1] // 8}")
    return np.packbits(ones > pairs // 2, axis=1).view(np.uint64)[:, 0]


class ItemIndex:
    """The fingerprints of benchmark items by window size, with tables of close block values."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, least: float):
        self.words, self.shingle, self.least = PlainWordHashes(), shingle, least
        self.items: list[tuple[int, int, Counter]] = []
        #: Items shorter than a shingle by their number of words, then by the hash of these.
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        by_size: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for key, text in items:
            words = self.words.of_text(text or "")
            if len(words) < max(2, shingle):
                for x in shingle_hashes(words, len(words)).tolist():
                    self.short[len(words)][x].append(key)
                continue
            size = window_size(len(words))
            for x in fingerprints(pair_bits(words, size), size, 1)[:step(size)].tolist():
                by_size[size].append((x, len(self.items)))
            self.items.append((key, len(words), Counter(shingle_hashes(words, shingle).tolist())))
        near = [sum(1 << b for b in bits) for n in range(RADIUS // 4 + 1) for bits in combinations(range(16), n)]
        self.sizes = {}
        for size, found in sorted(by_size.items()):
            prints = np.array([x for x, _ in found], np.uint64)
            tables = np.zeros((4, 1 << 16), bool)
            for table, values in zip(tables, prints.view(np.uint16).reshape(-1, 4).T):
                table[(values[:, None] ^ np.array(near, np.uint16)).ravel()] = True
            self.sizes[size] = prints, np.array([i for _, i in found]), tables

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Each item whose fingerprint is within the radius of a window, with the window's first word and size."""
        if len(words) < 2:
            return
        totals = pair_bits(words, max(self.sizes))
        for size, (prints, owners, tables) in self.sizes.items():
            if size > len(words):
                break
            every = step(size)
            own = fingerprints(totals, size, every)
            blocks = own.view(np.uint16).reshape(-1, 4)
            maybe = np.flatnonzero(tables[0][blocks[:, 0]] | tables[1][blocks[:, 1]] | tables[2][blocks[:, 2]] | tables[3][blocks[:, 3]])
            for start in range(0, len(maybe), 4096):
                some = maybe[start:start + 4096]
                for i, j in zip(*np.nonzero(np.bitwise_count(own[some][:, None] ^ prints) <= RADIUS)):
                    yield int(owners[j]), int(some[i]) * every, size

    def similarity(self, item: int, shingles: np.ndarray, starts: set[int]) -> tuple[float, int]:
        """The best weighted similarity of an item with a stretch of any length near ``starts``, and where.

        The best stretch starts and ends with a shingle of the item. It starts right after another one only if
        that one occurs more often than in the item, since a longer stretch would be better otherwise.
        """
        _, size, wanted = self.items[item]
        total, best = wanted.total(), (0.0, 0)
        longest, reach = int(total / self.least) + 1, size // 2
        areas: list[list[int]] = []
        for s in sorted(starts):
            low, high = max(0, s - reach), s + reach + longest
            if areas and low <= areas[-1][1]:
                areas[-1][1] = high
            else:
                areas.append([low, high])
        for low, high in areas:
            own = shingles[low:high].tolist()
            shared = Counter(x for x in own if x in wanted)
            if (shared & wanted).total() / total < self.least:
                continue
            inner = {x for x, n in shared.items() if n <= wanted[x]}
            for at, x in enumerate(own):
                if x not in wanted or (at and own[at - 1] in inner):
                    continue
                left, both = dict(wanted), 0
                for length, y in enumerate(own[at:at + longest], 1):
                    if left.get(y):
                        left[y] -= 1
                        both += 1
                        best = max(best, (both / (length + total - both), -low - at))
        return best[0], -best[1]

    def short_matches(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """The matches of short items in texts whose words stand in one row; ``ends`` tells where each text ends."""
        for size, items in self.short.items():
            if len(words) < size:
                continue
            hashes = shingle_hashes(words, size)
            at = np.flatnonzero(np.isin(hashes, np.fromiter(items, np.uint64, len(items))))
            text = np.searchsorted(ends, at, "right")
            whole = at + size <= ends[text]
            first: dict[tuple[int, int], int] = {}
            for i, place in zip(text[whole].tolist(), at[whole].tolist()):
                first.setdefault((i, int(hashes[place])), place - (int(ends[i - 1]) if i else 0))
            for (i, x), place in first.items():
                for key in items[x]:
                    yield i, key, 1.0, place, size

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, float, int, int]]:
        """Number of the text, item, similarity, first word and number of the item's words of each match.

        The words of many texts are searched in one row, with filler words around them, so that windows also reach over the
        ends of each text. A window counts for every text that it touches.
        """
        own = [self.words.of_text(x) for x in texts]
        ends = np.cumsum([len(x) for x in own])
        if self.short and own:
            yield from self.short_matches(np.concatenate(own), ends)
        if not self.sizes:
            return
        filler = mix(np.arange(1, max(self.sizes) + 1, dtype=np.uint64))
        for group in np.split(np.arange(len(own)), np.flatnonzero(np.diff(ends // WORDS_AT_ONCE)) + 1) if own else []:
            found: dict[tuple[int, int], set[int]] = defaultdict(set)
            before = int(ends[group[0]]) - len(own[group[0]])
            for item, at, size in self.candidates(np.concatenate([filler, *(own[i] for i in group), filler])):
                first = before + at - len(filler)
                touched = np.searchsorted(ends, [max(first, before), first + size - 1], "right")
                for text in range(touched[0], min(touched[1], group[-1]) + 1):
                    found[text, item].add(first - int(ends[text]) + len(own[text]))
            for (text, item), starts in sorted(found.items()):
                if len(own[text]) < self.shingle:
                    continue
                similarity, at = self.similarity(item, shingle_hashes(own[text], self.shingle), starts)
                if similarity >= self.least:
                    yield text, self.items[item][0], similarity, at, self.items[item][1]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                      item_text: str = "text", words: int = 5, least: float = 0.8, items_at_once: int = 20_000) -> DataFrame:
    """Rows of key, item_id, similarity, first_word and item_words for each document that holds an item.

    Words are compared without regard to the case of A-Z and to punctuation at their ends; in scripts without blanks each
    character is a word. Items of fewer than ``words`` words are found only as they are. They also occur in ordinary text
    by chance, which item_words helps to judge. Null texts hold nothing, and items without words are nowhere. Repeated rows and
    documents without a key give rows as any other; items that are repeated give one row each.
    Tasks hold ``items_at_once`` items; a larger benchmark is searched in several passes over the documents.
    """
    items = benchmark.select(F.col(item_key).cast("long"), F.col(item_text)).where(F.col(item_text).isNotNull())
    passes = max(1, -(-items.count() // items_at_once))
    schema = "key long, item_id long, similarity double, first_word long, item_words long"
    fields = {"key": pa.int64(), "item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64(), "item_words": pa.int64()}
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def search(held: list[tuple[int, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(held, words, least)
            for batch in batches:
                for piece in slices(batch, "text"):
                    keys, texts = (c.to_pylist() for c in piece.columns)
                    found = [(keys[i], *match) for i, *match in index.matches(["" if x is None else x for x in texts])]
                    columns = zip(*found) if found else [[]] * len(fields)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values())], list(fields))
        return run

    found = None
    for i in range(passes):
        held = [tuple(x) for x in items.where(F.pmod(F.xxhash64(item_key, item_text), F.lit(passes)) == i).collect()]
        part = rows.mapInArrow(search(held), schema)
        found = part if found is None else found.union(part)
    return found.withColumnRenamed("key", key)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and their similarity."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return benchmark_matches(read("documents"), read("benchmark"))
