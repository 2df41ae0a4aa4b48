"""Secrets in texts: fixed patterns, and more of them by a tagger that looks at shape and context.

A linear-chain conditional random field tags every word and sign as outside a secret, its begin or its inside. It sees a token's
shape, the words around it and what kind of file it stands in. It learns from the places that the fixed patterns
find in a sample of the texts, and from copies of those places with other made-up secrets and other words that announce them.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lendscope.llm.common import with_arrow_columns

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ["assign", "access", "hex", "secret"]

TOKEN = re.compile(r"\w+|[^\w\s]")
OUTSIDE, BEGIN, INSIDE = range(3)
#: Words around a token that count, and how many numbers neighbouring words are hashed to.
AROUND, WORDS = (-3, -2, -1, 1), 1 << 12
SHAPES, FILES = 1 << 11, 4
#: Tokens to each side of a secret that it is learned from.
WINDOW = 12
SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def fixed_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of every match of the fixed patterns, in order. Only assignments can overlap the others."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def shape(token: str) -> int:
    """A number for length, kinds of characters and how often they alternate; signs are told apart."""
    if len(token) == 1 and not token.isalnum():
        return ord(token) % 128
    digits = sum(map(str.isdigit, token))
    upper = sum(map(str.isupper, token[1:]))
    kinds = (digits > 0) + 2 * (digits == len(token)) + 4 * (upper > 0) + 8 * (len(token) - digits - upper > 1)
    turns = len(re.findall(r"[0-9][^0-9]|[^0-9][0-9]|[a-z][A-Z]", token))
    size = min(7, int(2 * math.log2(1 + len(token) / 4)))
    return 128 + ((size * 16 + kinds) * 4 + min(turns, 9) // 3) + 512 * ("_" in token)


def token_number(token: str) -> int:
    """Shape and hashed word of a token in one number."""
    word = re.sub(r"[0-9]+", "0", token.lower()) if len(token) < 24 else "-"
    return shape(token) * WORDS + crc32(word.encode("utf-8", "replace")) % WORDS


def file_kind(text: str) -> int:
    """Whether a text looks like code or settings, and whether it has many digits; from counts over all of it."""
    size = len(text) + 1
    signs = sum(map(text.count, "{}=;<>"))
    return (signs * 100 > size) + 2 * (sum(map(text.count, "0123456789")) * 10 > size)


@dataclass
class Tagger:
    """Weights of shapes, neighbouring words, kinds of file and transitions."""

    shapes: np.ndarray
    around: np.ndarray
    files: np.ndarray
    steps: np.ndarray

    def scores(self, numbers: np.ndarray, file: int) -> np.ndarray:
        """How well each tag suits each token, without its neighbours' tags."""
        shapes, words = np.divmod(numbers, WORDS)
        total = self.shapes[shapes] + self.files[file]
        for k, offset in enumerate(AROUND):
            if offset < 0:
                total[-offset:] += self.around[k][words[:offset]]
            else:
                total[:-offset] += self.around[k][words[offset:]]
        return total

    def tags(self, scores: np.ndarray) -> dict[int, int]:
        """The best sequence of tags (Viterbi), as the places that aren't outside. What surrounds a text is outside.

        Two bounds save work and change nothing. A text in which no stretch of tokens can gain more from other tags than it
        loses by the transitions is all outside. Elsewhere, the best sequence surely passes through places where ``outside`` leads by
        more than the transitions there can make up for, so only the stretches between them are searched.
        """
        relative = self.steps - self.steps[OUTSIDE, OUTSIDE]
        inner = relative[1:, 1:].max()
        gains = np.cumsum(np.concatenate(([0], scores[:, 1:].max(axis=1) - scores[:, 0] + inner)))
        if (gains[1:] - np.minimum.accumulate(gains[:-1])).max() + relative[0, 1:].max() + relative[1:, 0].max() - inner < 0:
            return {}
        turn = (self.steps[:, 1:] - self.steps[:, :1]).max(axis=0) + (self.steps[1:] - self.steps[:1]).max(axis=1)
        unsure = np.flatnonzero((scores[:, 1:] + turn >= scores[:, :1]).any(axis=1))
        found: dict[int, int] = {}
        for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1) if len(unsure) else ():
            best, back = self.steps[OUTSIDE] + scores[run[0]], []
            for place in run[1:]:
                paths = best[:, None] + self.steps
                back.append(paths.argmax(axis=0))
                best = paths.max(axis=0) + scores[place]
            tag = int((best + self.steps[:, OUTSIDE]).argmax())
            for place, previous in zip(run[::-1].tolist(), [*back[::-1], None]):
                if tag != OUTSIDE:
                    found[place] = tag
                if previous is not None:
                    tag = int(previous[tag])
        return found


def fit_tagger(examples: list[tuple[list[int], list[int], int]], rounds: int = 80, rate: float = 0.2, decay: float = 1e-4) -> Tagger:
    """Fit the field by its likelihood. An example is the token numbers of a window, their tags and the kind of its file."""
    length = max((len(n) for n, _, _ in examples), default=1)
    count = len(examples)
    numbers, tags, real = np.zeros((count, length), np.int64), np.zeros((count, length), int), np.zeros((count, length), bool)
    for i, (n, t, _) in enumerate(examples):
        numbers[i, :len(n)], tags[i, :len(t)], real[i, :len(n)] = n, t, True
    files = np.repeat([[f] for *_, f in examples], length, axis=1) if examples else np.zeros((0, 1), int)
    shapes, words = np.divmod(numbers, WORDS)
    # One column of feature numbers for each place a weight comes from; the last weight belongs to places beyond the window.
    columns = [shapes, SHAPES + files]
    base, nothing = SHAPES + FILES, SHAPES + FILES + len(AROUND) * WORDS
    for k, offset in enumerate(AROUND):
        near = np.full((count, length), nothing)
        inner, outer = (slice(-offset, None), slice(None, offset)) if offset < 0 else (slice(None, -offset), slice(offset, None))
        near[:, inner] = np.where(real[:, outer], base + k * WORDS + words[:, outer], nothing)
        columns.append(near)
    columns = [c[real] for c in columns]
    weights, steps = np.zeros((nothing + 1, 3)), np.zeros((3, 3))
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in (weights, steps)]
    observed = np.eye(3)[tags] * real[..., None]
    seen_steps = np.einsum("nti,ntj->ij", observed[:, :-1], observed[:, 1:])
    scores = np.zeros((count, length, 3))
    for turn in range(1, rounds + 1 if count else 1):
        scores[real] = sum(weights[c] for c in columns)
        # Probabilities instead of logarithms: each step is scaled to a sum of 1.
        local, move = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(steps)
        ahead, behind, scale = local.copy(), np.ones_like(local), np.ones((count, length, 1))
        for t in range(length):
            new = (ahead[:, t - 1] @ move) * local[:, t] if t else local[:, t]
            scale[:, t] = new.sum(axis=1, keepdims=True)
            ahead[:, t] = new / scale[:, t]
        for t in range(length - 2, -1, -1):
            new = (behind[:, t + 1] * local[:, t + 1] / scale[:, t + 1]) @ move.T
            behind[:, t] = np.where(real[:, t + 1, None], new, 1)
        expected = ahead * behind * real[..., None]
        pulled = behind[:, 1:] * local[:, 1:] / scale[:, 1:] * real[:, 1:, None]
        steps_expected = np.einsum("nti,ntj->ij", ahead[:, :-1], pulled) * move
        slope = (observed - expected)[real]
        gradient = np.stack([sum(np.bincount(c, slope[:, y], len(weights)) for c in columns) for y in range(3)], axis=1)
        gradient[nothing] = 0
        gradients = gradient / count - decay * weights, (seen_steps - steps_expected) / count - decay * steps
        for value, g, (mean, square) in zip((weights, steps), gradients, moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            value += rate * mean / (1 - 0.9 ** turn) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-6)
    around = weights[base:nothing].reshape(len(AROUND), WORDS, 3)
    return Tagger(weights[:SHAPES], around, weights[SHAPES:base], steps)


ANNOUNCING = ["password", "passwd", "pwd", "passphrase", "secret", "client_secret", "token", "access_token", "auth", "bearer", "api_key", "apikey",
              "credential", "private_key", "key"]


def made_up_secret(draw: random.Random) -> str:
    """Characters such as secrets have; made up, and valid nowhere."""
    some = lambda letters, low, high: "".join(draw.choices(letters, k=draw.randint(low, high)))
    mixed = string.ascii_letters + string.digits
    return draw.choice([
        lambda: some(string.digits + "abcdef", 16, 64), lambda: some(mixed, 16, 48), lambda: some(mixed + "+/", 24, 64) + draw.choice(["", "=", "=="]),
        lambda: f"{some(string.ascii_lowercase, 2, 4)}_{some(mixed, 20, 40)}", lambda: f"{some(string.ascii_lowercase, 2, 3)}-{some(mixed, 20, 48)}",
        lambda: ".".join(some(mixed + "_-", 12, 40) for _ in range(3)), lambda: some(string.ascii_uppercase + string.digits, 16, 24)])()


def learning_windows(text: str, draw: random.Random) -> Iterator[tuple[list[int], list[int], int]]:
    """Token numbers, tags and kind of file around each fixed match and around made-up secrets, and at places without any."""
    file = file_kind(text)
    tokens = [(m.group(), m.start()) for m in TOKEN.finditer(text)]
    matches = fixed_secrets(text)

    def example(before: list[str], secret: list[str], after: list[str]) -> tuple[list[int], list[int], int]:
        secret = secret[:2 * WINDOW]
        tags = [OUTSIDE] * len(before) + [BEGIN, *[INSIDE] * (len(secret) - 1)][:len(secret)] + [OUTSIDE] * len(after)
        return [token_number(t) for t in (*before, *secret, *after)], tags, file

    def variants(before: list[str], after: list[str]) -> Iterator[tuple[list[int], list[int], int]]:
        sign = draw.choice([["="], [":"], ["=", '"'], [":", '"'], ["is"], ['"', ":", '"'], []])
        announced = [*TOKEN.findall(draw.choice(ANNOUNCING)), *sign]
        yield example([*before, *announced], TOKEN.findall(made_up_secret(draw)), after)
        # The same words announce ordinary things, too.
        yield example([*before, *announced, *after], [], [])

    if tokens:
        at = draw.randrange(len(tokens))
        window = tokens[at:at + 2 * WINDOW]
        if all(end <= window[0][1] or start >= window[-1][1] + len(window[-1][0]) for start, _, end in matches):
            plain = [t for t, _ in window]
            yield example(plain, [], [])
            yield from variants(plain[:WINDOW], plain[WINDOW:])
    for start, kind, end in matches:
        value = ASSIGN.match(text, start).start(1) if kind == 0 else start
        inside = [i for i, (t, s) in enumerate(tokens) if s < end and s + len(t) > value]
        if not inside or kind and any(k == 0 and s < start < e for s, k, e in matches):
            continue
        before = [t for t, _ in tokens[max(0, inside[0] - WINDOW):inside[0]]]
        after = [t for t, _ in tokens[inside[-1] + 1:inside[-1] + 1 + WINDOW]]
        secret = [tokens[i][0] for i in inside]
        if kind and text[start:end].isdigit():
            yield example([*before, *secret, *after], [], [])
        else:
            yield example(before, secret, after)
            yield from variants(before[:-3] if kind == 0 else before, after)


def learn_tagger(docs: DataFrame, text: str = "text", texts: int = 2000, windows: int = 6000) -> Tagger:
    """Fit a tagger on windows of about ``texts`` sampled texts; at most ``windows`` of them reach the driver."""
    rows = docs.select(F.col(text).alias("text")).where(F.col("text").isNotNull())
    share = min(1.0, texts / max(1, docs.count()))

    def cut(batches):
        draw = random.Random(7)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                found = list(learning_windows(value, draw))
                if found:
                    columns = zip(*draw.sample(found, min(len(found), 60)))
                    types = pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32()
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["numbers", "tags", "file"])

    found = rows.sample(share, 3).mapInArrow(cut, "numbers array<long>, tags array<int>, file int").limit(windows).collect()
    return fit_tagger([(r.numbers, r.tags, r.file) for r in found])



def find_secrets(docs: DataFrame, tagger: Tagger, text: str = "text", name: str = "secrets") -> DataFrame:
    """Add a column with the secrets in each text: an array of kind, start and end (in characters, end exclusive), in order.

    All matches of the fixed patterns are there (kinds assign, access and hex); what only the tagger finds has the kind secret and overlaps
    none of them. Null and empty texts have none. A column that bears the new name is replaced; repeated rows and other columns stay.
    """
    def make():
        numbers: dict[str, int] = {}

        def secrets(text: str) -> list[dict]:
            spans = fixed_secrets(text)
            tokens = TOKEN.findall(text)
            if tokens:
                for t in set(tokens).difference(numbers):
                    numbers[t] = token_number(t)
                tags = tagger.tags(tagger.scores(np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens)), file_kind(text)))
                if len(numbers) > 200_000:
                    numbers.clear()
                if tags:
                    spans = sorted(spans + [s for s in tagged_spans(text, tags) if all(s[2] <= a or s[0] >= b for a, _, b in spans)])
            return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

        return lambda texts: [pa.array([secrets(t) for t in texts], ARROW_SPANS)]

    return with_arrow_columns(docs, text, StructType().add(name, SPANS), make)


def tagged_spans(text: str, tags: dict[int, int]) -> list[tuple[int, int, int]]:
    """Join the tagged tokens of each secret into one span."""
    spans: list[list[int]] = []
    for i, token in enumerate(TOKEN.finditer(text)):
        if tags.get(i) == INSIDE and i - 1 in tags:
            spans[-1][2] = token.end()
        elif i in tags:
            spans.append([token.start(), len(KINDS) - 1, token.end()])
    return [tuple(s) for s in spans]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the fixed kinds and the places of all secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, learn_tagger(docs))
    place = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS[:-1]),
                        F.sha2(place(F.filter("secrets", lambda s: s.kind != KINDS[-1])).cast("binary"), 256).alias("base_sha256"),
                        place(F.col("secrets")).alias("spans"))
