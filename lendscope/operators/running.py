"""Running totals that stay parallel when a group is huge.

A window ordered over a whole group runs in one task, so a group holding a
third of the table would hold a third of the work. Here the ordered key is
cut into buckets that rise with the order. Each bucket gets its running
total in its own window partition, and a small table of bucket totals gives
every bucket the offset of the buckets before it. The result is exact and
its largest task is one bucket, not one group.

The bucket totals table has one row per group and bucket, so its size
depends on the number of groups and buckets, not on the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _bucket_tree(value: Column, bounds: Column, lo: int, hi: int) -> Column:
    """Index of the bucket of ``value`` given ascending inner bounds, by binary search."""
    if hi - lo == 1:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(value > bounds.getItem(mid - 1), _bucket_tree(value, bounds, mid, hi)) \
        .otherwise(_bucket_tree(value, bounds, lo, mid))


def with_value_buckets(df: DataFrame, group_cols: Sequence[str], value_col: str,
                       buckets: int = 64, descending: bool = False,
                       accuracy: int = 10000) -> DataFrame:
    """Add ``_bucket``: about equal-sized slices of ``value_col`` within each group.

    Bounds come from ``percentile_approx`` per group, so the slices follow
    the data rather than a fixed width, and a value is placed with
    log2(buckets) comparisons inside generated code. With ``descending`` the
    bucket rises as the value falls. ``value_col`` must not be NULL.
    """
    probs = [i / buckets for i in range(1, buckets)]
    value = F.col(value_col)
    bounds = df.groupBy(*group_cols).agg(
        F.percentile_approx(value.cast("double"), probs, accuracy).alias("_bounds"))
    if group_cols:
        out = df.join(bounds, list(group_cols))
        bound_col = F.col("_bounds")
    else:
        # One row of at most ``buckets`` doubles: inlined as literals.
        row = bounds.first()
        inner = row["_bounds"] if row is not None and row["_bounds"] is not None else []
        out = df
        bound_col = F.array(*[F.lit(float(b)) for b in inner]) if inner else None
    if bound_col is None:
        bucket = F.lit(0)
    else:
        bucket = _bucket_tree(value.cast("double"), bound_col, 0, buckets)
    if descending:
        bucket = F.lit(buckets - 1) - bucket
    out = out.withColumn(BUCKET, bucket.cast("int"))
    return out.drop("_bounds") if group_cols else out


def prefix_sums(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                sum_cols: Sequence[str], bucket_col: str = BUCKET):
    """Inclusive running sums of ``sum_cols`` within ``group_cols`` along ``order``.

    ``bucket_col`` must never fall along ``order`` within a group. Adds
    ``<c>_cum`` (running sum including the row) and ``<c>_total`` (group
    total). Returns ``(rows, bucket_table)``; the bucket table holds, per
    group and bucket, ``<c>_bt`` (bucket sum), ``<c>_off`` (sum of earlier
    buckets) and ``<c>_total``.
    """
    g = list(group_cols)
    totals = df.groupBy(*g, bucket_col).agg(*[F.sum(c).alias(f"{c}_bt") for c in sum_cols])
    before = Window.partitionBy(*g).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    for c in sum_cols:
        totals = (totals
                  .withColumn(f"{c}_off", F.coalesce(F.sum(f"{c}_bt").over(before), F.lit(0)))
                  .withColumn(f"{c}_total", F.sum(f"{c}_bt").over(whole)))
    offsets = totals.select(*g, bucket_col, *[f"{c}_{s}" for c in sum_cols for s in ("off", "total")])
    within = Window.partitionBy(*g, bucket_col).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = df.join(offsets, g + [bucket_col])
    for c in sum_cols:
        rows = rows.withColumn(f"{c}_cum", F.sum(c).over(within) + F.col(f"{c}_off"))
    return rows.drop(*[f"{c}_off" for c in sum_cols]), totals


def row_numbers(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                bucket_col: str) -> DataFrame:
    """``row_number`` within groups without a one-task window: adds ``_rank`` and ``_group_size``.

    ``order`` must be a total order (end it with a key).
    """
    rows, _ = prefix_sums(df.withColumn("_one", F.lit(1)), group_cols, order, ["_one"], bucket_col)
    return (rows.withColumnRenamed("_one_cum", "_rank").withColumnRenamed("_one_total", "_group_size")
            .drop("_one"))
