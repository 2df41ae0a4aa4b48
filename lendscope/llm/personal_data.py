"""Personal data in texts: fixed patterns, and more spans by weak supervision.

Four kinds are found by fixed patterns with a check of their digits and are always kept. Wider patterns give further candidates:
local phone numbers, access keys and spelled-out e-mail addresses. Several labelers vote on every span: its
shape, a gazetteer of domains and key prefixes, words before it that announce personal data, words before it that announce other
numbers, and what stands around it. Expectation-maximisation estimates how reliable each labeler is from how often
they agree, and a logistic classifier learns from the resulting probabilities which candidates to add.

Everything that touches texts is a column expression. The driver sees only the counts of vote patterns, of which there are a few
thousand at most.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import stored

# Possessive quantifiers and lookbehinds find the same matches as plain ones, in linear time on any text.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDER = {
    "local_phone": r"(?<![0-9A-Za-z+().-])(?<!\+[0-9]{1,3} )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
    "key": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+(?![A-Za-z0-9_-])",
    "spelled_email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{1,64}+ ?[\[(]at[\])] ?[a-z0-9-]{1,63}+(?: ?[\[(]dot[\])] ?[a-z0-9-]{1,63}+)+",
}
KINDS = [*BASE, *WIDER]
#: Domain endings and key prefixes that real addresses and keys have.
GAZETTEER = r"(?i)(\.|dot[\])] ?)(com|org|net|edu|gov|io|de|fr|es|uk)$|^(sk|pk|ghp|xox[bp]|AKIA|AIza)[-_A-Z0-9]"
#: Words that announce personal data, and words that announce other numbers.
ANNOUNCED = r"(?i)\b(call|phone|tel|mobile|fax|contact|e-?mail|write to|card|token|key|secret|password|login|address|ip)\b[^\n]{0,12}$"
OTHER_USE = r"(?i)\b(isbn|version|page|figure|order|commit|sha1|sha256|md5|checksum|hash|build|serial)\b[^\n]{0,12}$"
CONTEXT = 30
LABELERS = 5


def located(text: Column, pattern: str, found: Column) -> Column:
    """Start, end and value of each match, in characters; ``found`` holds the matches in order."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        first = state.at + pair.gap
        last = first + F.char_length(pair.value)
        span = F.struct(first.alias("start"), last.alias("end"), pair.value.alias("value"))
        return F.struct(last.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("value")))
    return F.aggregate(pairs, start, add, lambda s: s.spans)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes(kind: str, value: Column) -> Column:
    """The check that a match of a fixed pattern must pass."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits(value)).between(13, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def votes(kind: str, text: Column, span: Column) -> Column:
    """What each labeler says about a span: 1 personal, 0 not, -1 nothing."""
    before = F.substring(text, F.greatest(span.start - CONTEXT, F.lit(0)) + 1, F.least(span.start, F.lit(CONTEXT)))
    after = F.substring(text, span.end + 1, F.lit(2))
    varied = F.size(F.array_distinct(F.split(span.value, ""))) >= F.lit(5 if kind != "key" else 12)
    return F.array(
        F.when(varied, 1).otherwise(0),
        F.when(span.value.rlike(GAZETTEER), 1).otherwise(-1),
        F.when(before.rlike(ANNOUNCED), 1).otherwise(-1),
        F.when(before.rlike(OTHER_USE), 0).otherwise(-1),
        F.when(before.rlike(r"[0-9/=&?]$") | after.rlike("^[0-9/=&]"), 0).otherwise(1))


def vote_reliability(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """The probability that a span with each vote pattern is personal, by expectation-maximisation.

    The labelers are taken to err independently; each has its own rates of votes for personal and other spans.
    """
    belief = {p: (1 + sum(v == 1 for v in p[1:])) / (2 + sum(v >= 0 for v in p[1:])) for p in counts}
    for _ in range(rounds):
        share = (1 + sum(n * belief[p] for p, n in counts.items())) / (2 + sum(counts.values()))
        rates = []
        for side in (lambda b: b, lambda b: 1 - b):
            mass = 3 + sum(n * side(belief[p]) for p, n in counts.items())
            rates.append([{v: (1 + sum(n * side(belief[p]) for p, n in counts.items() if p[j + 1] == v)) / mass for v in (-1, 0, 1)}
                          for j in range(LABELERS)])
        odds = {p: reduce(lambda x, j: x * rates[0][j][p[j + 1]] / rates[1][j][p[j + 1]], range(LABELERS), share / (1 - share)) for p in counts}
        belief = {p: x / (1 + x) for p, x in odds.items()}
    return belief


def features(pattern: tuple) -> list[float]:
    """A constant, the kind, and the yes and no of each labeler."""
    return [1.0, *(float(pattern[0] == k) for k in range(len(KINDS))), *(float(v == x) for v in pattern[1:] for x in (0, 1))]


def fit_span_classifier(counts: dict[tuple, int]) -> list[float]:
    """Logistic weights for ``features``, learned from the estimated probabilities."""
    belief = vote_reliability(counts)
    x = np.array([features(p) for p in counts])
    y, n = np.array([belief[p] for p in counts]), np.array(list(counts.values()), float)
    n, beta = n / n.sum(), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(beta)), x.T @ (n * (p - y)) + 1e-3 * beta)
    return beta.tolist()


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``, an array of kind, start and end (in characters, end exclusive), to each row.

    Spans are in order of kind, as listed in ``KINDS``, then start. Matches of the fixed patterns that pass their check are all there;
    other kinds are there if the classifier accepts them and no such match overlaps them. Null and empty texts have none.
    Repeated rows stay. A column that bears the new name is replaced; the text itself isn't returned, the other columns are.
    """
    body = F.coalesce(F.col("__text"), F.lit(""))
    rows = docs.drop("personal_data").withColumnRenamed(text, "__text")
    rows = rows.select("*", *(F.regexp_extract_all(body, F.lit(p), F.lit(0)).alias(f"__{k}") for k, p in (BASE | WIDER).items()))
    def spans(number: int, kind: str, pattern: str) -> Column:
        found, none = F.col(f"__{kind}"), F.array().cast("array<struct<start:int,end:int,value:string>>")
        every = F.when(F.size(found) > 0, located(body, pattern, found)).otherwise(none)
        return F.transform(F.filter(every, lambda s: passes(kind, s.value)), lambda s: F.struct(
            F.lit(number).alias("kind"), s.start.alias("start"), s.end.alias("end"), votes(kind, body, s).alias("votes")))

    parts = [spans(i, kind, pattern) for i, (kind, pattern) in enumerate((BASE | WIDER).items())]
    found = stored(rows.withColumn("__spans", F.concat(*parts)).drop("__text", *(f"__{k}" for k in KINDS)), "personal-data")

    patterns = found.select(F.explode("__spans").alias("s")).groupBy("s.kind", "s.votes").count().collect()
    counts = {(r["kind"], *r["votes"]): r["count"] for r in patterns}
    weights = fit_span_classifier(counts) if counts else []
    accepted = [list(p) for p in sorted(counts) if sum(w * f for w, f in zip(weights, features(p))) > 0 and p[0] >= len(BASE)]
    # The classifier's answer depends on nothing but the vote pattern, so its answers are listed.
    is_base = lambda s: s.kind < len(BASE)
    known = F.array(*(F.array(*map(F.lit, p)) for p in accepted)) if accepted else F.array().cast("array<array<int>>")
    base = F.filter("__spans", is_base)
    free = lambda s: ~F.exists(base, lambda b: (b.start < s.end) & (s.start < b.end))
    kept = F.filter("__spans", lambda s: is_base(s) | (F.array_contains(known, F.concat(F.array(s.kind), s.votes)) & free(s)))
    names = F.array(*map(F.lit, KINDS))
    return found.withColumn("personal_data", F.transform(kept, lambda s: F.struct(
        F.get(names, s.kind).alias("kind"), s.start.alias("start"), s.end.alias("end")))).drop("__spans")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the fixed kinds and the places of all personal data in every document."""
    docs = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    place = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    base = F.filter("personal_data", lambda s: s.kind.isin(*BASE))
    number = lambda kind: F.size(F.filter("personal_data", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return docs.select(
        "doc_id", *map(number, BASE),
        F.sha2(place(base).cast("binary"), 256).alias("base_sha256"), place(F.col("personal_data")).alias("spans"))
