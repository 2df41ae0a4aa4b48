"""Exact, repeatable splits, folds and resampling weights.

Every draw ranks rows by a seeded hash of the key (ties broken by the key),
so a split depends only on the seed and the key set, never on partitioning.
Ranks within a stratum use the bucketed prefix sums of :mod:`running`,
bucketed by the top bits of the hash: a stratum holding most rows (one
label value, say) is still ranked by many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.hashing import MODULUS, hash_bucket, seeded_hash
from lendscope.operators.running import row_numbers

HASH_BUCKET_BITS = 10


def _strata(df: DataFrame, strata: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """NULL-safe stratum keys: each stratum column becomes (is-NULL flag, value or 0)."""
    cols = []
    for s in strata:
        df = df.withColumns({f"_{s}_null": F.col(s).isNull(), f"_{s}_val": F.coalesce(F.col(s), F.lit(0))})
        cols += [f"_{s}_null", f"_{s}_val"]
    return df, cols


def hash_ranks(df: DataFrame, key: str, seed: int, strata: Sequence[str] = (),
               extra_groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``_rank`` (1-based, by hash then key) and ``_group_size`` within each stratum."""
    df, cols = _strata(df, strata)
    h = seeded_hash(key, seed)
    df = df.withColumn("_h", h).withColumn("_hb", hash_bucket(F.col("_h"), HASH_BUCKET_BITS))
    ranked = row_numbers(df, list(extra_groups) + cols, [F.col("_h"), F.col(key)], "_hb")
    return ranked.drop("_h", "_hb", *cols)


def stratified_split(df: DataFrame, key: str, strata: Sequence[str], p: float = 0.8, seed: int = 42,
                     train: str = "train", holdout: str = "holdout") -> DataFrame:
    """Adds ``split``: the first ``ceil(p * n)`` rows of each stratum by hash are ``train``."""
    ranked = hash_ranks(df, key, seed, strata)
    cut = F.ceil(F.lit(float(p)) * F.col("_group_size"))
    return ranked.withColumn("split", F.when(F.col("_rank") <= cut, F.lit(train)).otherwise(F.lit(holdout))) \
        .drop("_rank", "_group_size")


def in_first_share(df: DataFrame, key: str, stratum: str, p: float = 0.8, seed: int = 42) -> Column:
    """A condition on ``key`` and ``stratum``: true for the rows that :func:`stratified_split` marks ``train``.

    Only the last such row of each stratum is looked up, so no row is ranked, moved or joined. For keys that don't
    repeat and strata of few values.
    """
    h, k = seeded_hash(key, seed), F.col(key)
    rows = df.where(k.isNotNull()).select(F.col(stratum).alias("s"), h.alias("h"), k.alias("k")) \
        .withColumn("b", hash_bucket(F.col("h"), HASH_BUCKET_BITS))
    buckets: dict[object, list] = {}
    for r in rows.groupBy("s", "b").count().orderBy("b").collect():
        buckets.setdefault(r["s"], []).append((r["b"], r["count"]))
    wanted = F.lit(False)
    for value, sizes in buckets.items():
        left = math.ceil(p * sum(n for _, n in sizes))
        for bucket, n in sizes:
            if 0 < left <= n:
                wanted |= F.col("s").eqNullSafe(F.lit(value)) & (F.col("b") == bucket) & (F.col("_rank") == left)
            left -= n
    place = F.row_number().over(Window.partitionBy("s", "b").orderBy("h", "k"))
    inside = F.lit(False)
    for r in rows.withColumn("_rank", place).where(wanted).collect():
        before = (h < r["h"]) | ((h == r["h"]) & (k <= r["k"]))
        inside |= F.col(stratum).eqNullSafe(F.lit(r["s"])) & before
    return F.coalesce(inside, F.lit(False))


def random_split(df: DataFrame, key: str, p: float = 0.8, seed: int = 42) -> DataFrame:
    """Adds ``split``: exactly ``round(p * n)`` rows (half to even) are ``train``."""
    ranked = hash_ranks(df, key, seed)
    cut = F.bround(F.lit(float(p)) * F.col("_group_size"), 0)
    return ranked.withColumn("split", F.when(F.col("_rank") <= cut, F.lit("train")).otherwise(F.lit("holdout"))) \
        .drop("_rank", "_group_size")


def kfold(df: DataFrame, key: str, k: int = 5, strata: Sequence[str] = (), seed: int = 42,
          extra_groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``fold`` in 1..k, dealt round-robin along the hash order of each stratum."""
    ranked = hash_ranks(df, key, seed, strata, extra_groups)
    return ranked.withColumn("fold", (((F.col("_rank") - 1) % k) + 1).cast("int")).drop("_rank", "_group_size")


def repeat_seed(seed: int, repeat: int) -> int:
    """Seed of one repeat of a repeated draw."""
    return seed * 1009 + repeat * 7919


def repeated_kfold(df: DataFrame, key: str, k: int = 5, repeats: int = 2, strata: Sequence[str] = (),
                   seed: int = 42) -> DataFrame:
    """Adds ``repeat`` (1..repeats) and ``fold``; each repeat draws with its own seed.

    The repeats are stacked first and ranked together, grouped by repeat, so
    the whole draw is one job.
    """
    stacked = None
    for r in range(1, repeats + 1):
        part = df.withColumn("repeat", F.lit(r))
        part = part.withColumn("_rk", seeded_hash(key, repeat_seed(seed, r)))
        stacked = part if stacked is None else stacked.unionByName(part)
    stacked, cols = _strata(stacked, strata)
    stacked = stacked.withColumn("_hb", hash_bucket(F.col("_rk"), HASH_BUCKET_BITS))
    ranked = row_numbers(stacked, ["repeat"] + cols, [F.col("_rk"), F.col(key)], "_hb")
    return ranked.withColumn("fold", (((F.col("_rank") - 1) % k) + 1).cast("int")) \
        .drop("_rank", "_group_size", "_rk", "_hb", *cols)


def poisson_one(u: Column, max_k: int = 20) -> Column:
    """Inverse CDF of Poisson(1) at uniform ``u`` in [0, 1)."""
    cdf, term, expr = 0.0, math.exp(-1.0), None
    for k in range(max_k + 1):
        cdf += term
        expr = F.when(u < cdf, F.lit(k)) if expr is None else expr.when(u < cdf, F.lit(k))
        term /= (k + 1)
    return expr.otherwise(F.lit(max_k + 1))


def bootstrap_weights(df: DataFrame, key: str, draws: int = 25, seed: int = 42) -> DataFrame:
    """Adds ``draw`` and ``weight``: Poisson(1) resampling counts, mean 1 per draw.

    Poisson weights are the distributed form of sampling ``n`` rows with
    replacement: each row's count is drawn on its own from a hash of the key
    and the draw, with no ordering or shuffle. Weight 0 means held out.
    """
    draw = F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw")
    out = df.select("*", draw)
    # One uniform per (key, draw): the key's hash, widened by the draw number, hashed again.
    first = seeded_hash(key, seed)
    uniform = seeded_hash(first * F.lit(64) + F.col("draw"), seed + 1).cast("double") / F.lit(float(MODULUS))
    return out.withColumn("weight", poisson_one(uniform).cast("int")).withColumn("draw", F.col("draw").cast("int"))
