"""Toxicity scores from a subsequence string kernel, a support vector machine and Nyström landmarks.

The kernel compares words by the three-character subsequences that they share. A subsequence may skip
characters within a span of five, at a lower weight, so an insult with inserted or missing characters stays close to the plain one.
Signs inside a word and blanks between single letters are skipped, so a spelled-out insult counts as the plain one.
The machine learns from the words of labelled texts and from forms of them with an inserted letter: a word that occurs mostly in
toxic texts is a positive example.
It sees each word through its similarity to a few hundred landmark words. Because the kernel is an inner product over
subsequences, the fitted machine folds into one weight for each subsequence, and scoring a text takes one pass over
its characters. A logistic curve then turns the two strongest words of a text into a probability; it is fitted on
labelled texts that the machine hasn't seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from lendscope.llm.common import stored, with_arrow_columns

#: Steps to the second and third character, with the weight of such a subsequence.
GAPS = [(1, 2, 1.0), (1, 3, 0.5), (2, 3, 0.5), (1, 4, 0.25), (2, 4, 0.25), (3, 4, 0.25)]
CLASSES, SIGN, BLANK = 64, 59, 63
ODDS_AGAINST = 4.0
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def class_table() -> np.ndarray:
    """A class for each character up to U+024F: a-z, the accented small letters, digits, others, blanks."""
    table = np.full(0x250, SIGN, np.int32)
    table[ord("a"):ord("z") + 1] = np.arange(26)
    table[0xE0:0x100] = np.arange(26, 58)
    table[ord("0"):ord("9") + 1] = 58
    table[[0x20, *range(0x09, 0x0E), 0x85, 0xA0]] = BLANK
    return table


TABLE = class_table()


def between_letters(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Which characters only separate the letters of a word: a sign inside it, and all that spells it out, as in "w o r d".

    Up to three other characters may stand between the letters of a spelled-out word, but no line break.
    """
    letter = kinds < SIGN
    found = kinds == SIGN
    found[1:-1] &= letter[:-2] & letter[2:]
    found[-1] = False
    letters = np.flatnonzero(letter)
    alone = np.diff(letters, prepend=-2, append=len(kinds) + 1) > 1
    alone = alone[:-1] & alone[1:]
    first = np.flatnonzero(alone[:-1] & alone[1:])
    for start, end in zip((letters[first] + 1).tolist(), letters[first + 1].tolist()):
        if end - start <= 3 and 10 not in codes[start:end]:
            found[start:end] = True
    return found


def subsequences(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature, weight and word number of each subsequence in a text, and the norm of each word."""
    codes = np.frombuffer(f" {text.lower()}".encode("utf-32-le", "replace"), np.uint32)
    kinds = np.where(codes < len(TABLE), TABLE[np.minimum(codes, len(TABLE) - 1)], 60 + codes % 3).astype(np.int32)
    kinds = kinds[~between_letters(codes, kinds)]
    blank = kinds == BLANK
    word = np.cumsum(blank, dtype=np.int32) - 1  # the blank before a word counts as its first character
    features, weights, words = [], [], []
    for second, third, weight in GAPS:
        if len(kinds) <= third:
            break
        inside = np.flatnonzero(word[third:] == word[:-third])
        features.append((kinds[inside] * CLASSES + kinds[inside + second]) * CLASSES + kinds[inside + third])
        weights.append(np.full(len(inside), weight, np.float32))
        words.append(word[inside])
    count = int(word[-1]) + 1
    if not features:
        return np.zeros(0, np.int32), np.zeros(0, np.float32), np.zeros(0, np.int32), np.ones(count)
    weight, owner = np.concatenate(weights), np.concatenate(words)
    norm = np.sqrt(np.bincount(owner, weight.astype(np.float64) ** 2, count))
    return np.concatenate(features), weight, owner, np.maximum(norm, 1.0)


def word_values(text: str, table: np.ndarray) -> np.ndarray:
    """The inner product of each word's subsequences with a table of weights; -1 for words too short to have any."""
    feature, weight, owner, norm = subsequences(text)
    found = np.bincount(owner, table[feature] * weight, len(norm)) / norm
    found[np.bincount(owner, minlength=len(norm)) == 0] = -1.0
    return found


def strongest(text: str, table: np.ndarray) -> list[float]:
    """The two highest word values and the logarithm of the number of words."""
    found = word_values(text, table)
    top = np.partition(np.append(found, -1.0), -2)[-2:]
    return [float(top[1]), float(top[0]), float(np.log1p(len(found)))]


def disguised(word: str) -> list[str]:
    """A word with one more letter, at each place inside."""
    return [word[:i] + LETTERS[(7 * i + 3 * len(word) + ord(word[0])) % 26] + word[i:] for i in range(1, len(word))] if len(word) > 3 else []


def with_disguises(words: list[str], toxic: np.ndarray, clean: np.ndarray, most: int = 1000) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Add disguised forms of the ``most`` words that are most typical of toxic texts, and of as many other words.

    The forms of a word share its weight, so that a disguise by itself speaks neither for nor against a word.
    """
    order = np.argsort(ODDS_AGAINST * clean - toxic, kind="stable")
    forms = [(i, x) for i in [*order[:most], *order[most::max(1, len(order) // most)]] for x in disguised(words[i])]
    owner = np.array([i for i, _ in forms], int)
    share = 1 / np.maximum(1, np.bincount(owner, minlength=len(words)))[owner]
    return words + [x for _, x in forms], np.append(toxic, toxic[owner] * share), np.append(clean, clean[owner] * share)


def fit_machine(words: list[str], toxic: np.ndarray, clean: np.ndarray, landmarks: int = 500, strength: float = 1e-6) -> np.ndarray:
    """Fit the machine; returns its weight for each subsequence.

    ``toxic`` and ``clean`` are the shares of toxic and clean texts with each word. A word counts as a
    positive and as a negative example in that proportion.
    """
    plain = "\n".join(w.replace("\n", "") for w in words)
    feature, weight, owner, norm = subsequences(plain)
    contrast = np.argsort(ODDS_AGAINST * clean - toxic, kind="stable")
    spread = contrast[::max(1, 4 * len(words) // landmarks)]
    chosen = np.unique(np.concatenate([contrast[:landmarks * 3 // 4], spread]))
    ends = np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner, minlength=len(words)))
    kernel = np.empty((len(words), len(chosen)), np.float32)
    for column, i in enumerate(chosen.tolist()):
        own, one = ends[0][ends[1][i - 1] if i else 0:ends[1][i]], np.zeros(CLASSES ** 3)
        np.add.at(one, feature[own], weight[own] / norm[i])
        kernel[:, column] = np.bincount(owner, one[feature] * weight, len(words)) / norm
    values, vectors = np.linalg.eigh(kernel[chosen])
    good = values > 1e-3
    to_space = vectors[:, good] / np.sqrt(values[good])
    pieces = [slice(i, i + 2048) for i in range(0, len(words), 2048)]
    total, beta = (toxic + ODDS_AGAINST * clean).sum(), np.zeros(to_space.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss, a piece of the words at a time
        square, slope = strength * np.eye(len(beta)), np.zeros(len(beta))
        for piece in pieces:
            x = kernel[piece] @ to_space
            value = x @ beta
            up, down = np.where(value < 1, toxic[piece], 0) / total, np.where(value > -1, ODDS_AGAINST * clean[piece], 0) / total
            square += x.T @ (x * (up + down)[:, None])
            slope += x.T @ (up - down)
        new = np.linalg.solve(square, slope)
        if np.allclose(new, beta, atol=1e-6):
            break
        beta = new
    share = np.zeros(len(words))
    share[chosen] = to_space @ beta
    return np.bincount(feature, (share / norm)[owner] * weight, CLASSES ** 3)


def fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a little shrinkage, by Newton steps; the texts labelled 0 weigh twice as much as the others."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.where(y == 1, 1 / max(1, (y == 1).sum()), 2 / max(1, (y == 0).sum())) / 3
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 1e-4 * beta
        change = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(beta)), slope)
        beta -= change
        if np.abs(change).max() < 1e-6:
            break
    return beta


@dataclass
class ToxicityModel:
    table: np.ndarray
    curve: np.ndarray

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.append(strongest(text, self.table), 1.0) @ self.curve, -30, 30))))


def _strongest_words(docs: DataFrame, text: str, table: np.ndarray) -> DataFrame:
    fields = StructType([StructField("strongest", ArrayType(DoubleType()))])
    return with_arrow_columns(docs, text, fields, lambda: lambda texts: [[strongest(x, table) for x in texts]])


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", texts_per_class: int = 5000,
                 words: int = 20_000) -> ToxicityModel:
    """Fit on rows with a label of 0 or 1; other labels are ignored, and null texts count as empty.

    At most ``texts_per_class`` texts of each class are used, chosen by a hash, and of their words the ``words`` most frequent
    ones in toxic and as many in clean texts. The driver holds only those words with their counts. Without rows of both classes
    every text gets the score 0.
    """
    rows = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).alias("label"))
    picked = [rows.where(F.col("label") == c).orderBy(F.xxhash64("text")).limit(texts_per_class) for c in (0, 1)]
    sample = picked[0].union(picked[1]).withColumn("part", F.pmod(F.xxhash64("text", F.lit(7)), F.lit(2))).persist()
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(CLASSES ** 3), np.array([0.0, 0.0, 0.0, -30.0]))
    counts = (sample.where("part = 0").select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\s\x85\xA0]+"))).alias("word"))
              .where("length(word) between 3 and 40").groupBy("word")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    rank = lambda first, then: counts.orderBy(F.desc(first), F.desc(then), "word").limit(words)
    found = sorted({tuple(r) for r in rank("toxic", "clean").union(rank("clean", "toxic")).collect()})
    table = fit_machine(*with_disguises([x[0] for x in found], np.array([x[1] for x in found]) / sizes[1],
                                        np.array([x[2] for x in found]) / sizes[0]))
    rest = _strongest_words(sample.where("part = 1"), "text", table).select("label", "strongest").collect()
    sample.unpersist()
    return ToxicityModel(table, fit_curve(np.array([r[1] for r in rest]), np.array([r[0] for r in rest])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add a probability to each row. Null and empty texts are scored as a text without words."""
    return with_arrow_columns(docs, text, StructType([StructField(name, DoubleType())]), lambda: lambda texts: [[model.score(x) for x in texts]])


def held_out(key: Column) -> Column:
    """Whether a document belongs to the third of all that no label is learned from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame, texts_per_class: int = 5000) -> ToxicityModel:
    """Fit on the documents that have a label and aren't held out; ``labels`` has doc_id and toxic.

    Only ids and hashes of texts are joined with the labels. They tell which texts the fit uses, and only those are fetched.
    """
    known = labels.where("toxic in (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    rows = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id"))
    ids = rows.select("doc_id", "text_id").join(known, "doc_id")
    used = [ids.where(F.col("toxic") == c).orderBy("text_id").limit(texts_per_class) for c in (0, 1)]
    texts = rows.join(F.broadcast(used[0].union(used[1]).distinct()), ["doc_id", "text_id"]).select("text", "toxic")
    return fit_toxicity(stored(texts, "labelled-texts"), texts_per_class=texts_per_class)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, and whether it reaches 0.7."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model, name="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
