"""Exact interpolated quantiles without holding a group in one task.

Quantiles interpolate linearly at position ``(n - 1) p`` of the sorted
values (type 7 of Hyndman and Fan). Spark's ``percentile`` computes the same
numbers but keeps every distinct value of a group in one aggregation
buffer; on continuous amounts that buffer grows with the data. Here the
values are counted, given running counts with :mod:`running`, and only the
rows at the wanted ranks are picked out, so no task holds more than one
value bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.running import BUCKET, prefix_sums, with_value_buckets


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], buckets: int = 64) -> DataFrame:
    """Quantiles of ``value_col`` per group: columns ``group_cols``, ``p``, ``quantile``.

    NULL values are ignored; a group with no value has no rows.
    """
    g = list(group_cols)
    if not g:
        # A constant group keeps every join an equi-join on a key.
        df, g = df.withColumn("_all", F.lit(0)), ["_all"]
    v = F.col(value_col).cast("double")
    counts = (df.where(v.isNotNull()).groupBy(*g, v.alias("_v")).agg(F.count(F.lit(1)).alias("_w")))
    counts = with_value_buckets(counts, g, "_v", buckets=buckets)
    rows, bucket_table = prefix_sums(counts, g, [F.col("_v")], ["_w"])

    # Wanted 0-based ranks: floor and ceil of (n - 1) p, for each p.
    prob_rows = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    per_group = bucket_table.select(*g, F.col("_w_total").alias("_n")).distinct()
    wanted = (per_group.select(*g, "_n", prob_rows)
              .withColumn("_h", (F.col("_n") - 1) * F.col("p"))
              .withColumn("_r", F.explode(F.array(F.floor("_h").cast("bigint"), F.ceil("_h").cast("bigint")))))
    located = wanted.join(bucket_table.select(*g, BUCKET, "_w_off", "_w_bt"), g) \
        .where((F.col("_r") >= F.col("_w_off")) & (F.col("_r") < F.col("_w_off") + F.col("_w_bt"))) \
        .select(*g, "p", "_h", "_r", BUCKET)
    hits = rows.join(located, g + [BUCKET]) \
        .where((F.col("_r") >= F.col("_w_cum") - F.col("_w")) & (F.col("_r") < F.col("_w_cum")))
    lo = F.floor("_h").cast("bigint")
    picked = hits.groupBy(*g, "p", "_h").agg(
        F.max(F.when(F.col("_r") == lo, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_r") == F.ceil("_h").cast("bigint"), F.col("_v"))).alias("_hi"))
    frac = F.col("_h") - F.floor("_h")
    out = picked.select(*g, "p", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).alias("quantile"))
    return out if group_cols else out.drop("_all")


def quantile_columns(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     probs: Sequence[float], names: Sequence[str], buckets: int = 64) -> DataFrame:
    """``exact_quantiles`` pivoted to one row per group with one column per probability."""
    q = exact_quantiles(df, group_cols, value_col, probs, buckets)
    aggs = [F.max(F.when(F.abs(F.col("p") - float(p)) < 1e-12, F.col("quantile"))).alias(n)
            for p, n in zip(probs, names)]
    return q.groupBy(*group_cols).agg(*aggs)


def quantiles_of_columns(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                         group_cols: Sequence[str] = (), buckets: int = 64) -> DataFrame:
    """Quantiles of many columns in one pass: unpivot to (column_name, value) first.

    Returns ``group_cols``, ``column_name``, ``p``, ``quantile``.
    """
    long = df.select(*group_cols, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_kv")).select(*group_cols, "_kv.column_name", "_kv.value")
    return exact_quantiles(long, list(group_cols) + ["column_name"], "value", probs, buckets)


def is_close(a: float, b: float) -> bool:
    return math.isclose(a, b, rel_tol=0, abs_tol=1e-12)
