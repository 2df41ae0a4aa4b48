"""Profiles of the loan tables: counts, frequencies, summaries and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions import amounts
from lendscope.operators import profile
from lendscope.operators.reshape import unpivot
from lendscope.plans import features
from lendscope.plans.binning import fixed_bin_columns
from lendscope.sources.exports import new_export_folder
from lendscope.sources.tables import (APPLICATION_SCHEMA, ENTITY_COLUMNS, all_loans, labelled_loans,
                                      numeric_columns)

# Categorical and small-count columns whose levels are counted.
FREQUENCY_COLUMNS = ["employment_type", "bureau_description", "manufacturer_id", "state_id", "pri_accounts",
                     "pri_active_accounts", "new_accounts_6m", "inquiries", "label"]

# Columns given equal-width histograms.
HISTOGRAM_COLUMNS = ["disbursed_amount", "asset_cost", "ltv", "bureau_score", "age_months", "history_months"]

# Count columns whose rare levels are lumped, with the share each may leave out.
LUMP_THRESHOLDS = {"account_age_months": 0.1, "history_months": 0.2, "pri_accounts": 0.25,
                   "pri_active_accounts": 0.1, "new_accounts_6m": 0.04}


def loan_counts_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loans by source, employment type (exact text) and label."""
    return all_loans(spark, folder).groupBy("source", "employment_type", "label") \
        .agg(F.count(F.lit(1)).alias("loans"))


def disbursal_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per disbursal year, month and label, with the label's share of the month."""
    df = features.with_dates(labelled_loans(spark, folder))
    counts = df.groupBy(F.year("disbursal_dt").cast("int").alias("disbursal_year"),
                        F.month("disbursal_dt").cast("int").alias("disbursal_month"), "label") \
        .agg(F.count(F.lit(1)).alias("loans"))
    return _month_shares(counts)


def _month_shares(counts: DataFrame) -> DataFrame:
    keys = ["disbursal_year", "disbursal_month"]
    months = counts.groupBy(*keys).agg(F.sum("loans").alias("_month_loans")) \
        .withColumnsRenamed({k: f"_{k}" for k in keys})
    cond = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return counts.join(months, cond).select(
        *keys, "label", "loans", (F.col("loans") / F.col("_month_loans")).alias("share"))


def level_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each level of categorical and small-count columns, NULLs left out."""
    freq = profile.frequency_table(labelled_loans(spark, folder), FREQUENCY_COLUMNS)
    return freq.withColumn("share_3", F.bround("share", 3))


def label_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per fixed-width bin and label as shares of all labelled loans."""
    loans = labelled_loans(spark, folder).where(F.col("label").isNotNull())
    bins = fixed_bin_columns(loans)
    names = [c for c in bins.columns if c.endswith("_bin")]
    long = unpivot(bins, ["label"], names, value_col="bin", value_type=None)
    counts = long.groupBy("column_name", "bin", "label").agg(F.count(F.lit(1)).alias("n"))
    # The denominator is one number, fetched once and applied as a literal.
    total = loans.count()
    return counts.select("column_name", "bin", "label", "n",
                         F.try_divide(F.col("n").cast("double"), F.lit(float(total))).alias("share"))


def bureau_score_range(spark: SparkSession, folder: str) -> DataFrame:
    """Loans and lowest and highest bureau score per exact bureau description."""
    return labelled_loans(spark, folder).groupBy("bureau_description").agg(
        F.count(F.lit(1)).alias("loans"), F.min("bureau_score").alias("min_score"),
        F.max("bureau_score").alias("max_score")).orderBy("min_score", "bureau_description")


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, exact quartiles, mean, maximum and NULL count of every numeric loan column."""
    return profile.numeric_summary(labelled_loans(spark, folder), numeric_columns(APPLICATION_SCHEMA))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and blank cells per loan column."""
    return profile.missing_profile(labelled_loans(spark, folder))


def profile_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Type, rows, distinct values, NULLs and mean of each column, split by label."""
    loans = labelled_loans(spark, folder)
    cols = [c for c in loans.columns if c != "label"]
    return profile.profile_by_group(loans, "label", cols)


def amount_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """30 equal-width bins for amounts, LTV, bureau score, age and history months."""
    df = features.with_tenures(features.with_ages(labelled_loans(spark, folder)))
    return profile.histogram(df, HISTOGRAM_COLUMNS, 30)


def drop_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Input columns (besides loan_id) with at most one distinct non-NULL value."""
    loans = labelled_loans(spark, folder)
    return profile.constant_columns(loans, [c for c in loans.columns if c != "loan_id"])


def correlation_columns() -> list[str]:
    return numeric_columns(APPLICATION_SCHEMA) + ["label"]


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric loan columns and the label."""
    return profile.correlation_pairs(labelled_loans(spark, folder), correlation_columns())


def correlated_pairs(spark: SparkSession, folder: str, cutoff: float = 0.8) -> DataFrame:
    """Column pairs whose correlation exceeds ``cutoff`` in absolute value, each pair once."""
    return correlation_matrix(spark, folder).where(
        (F.abs("correlation") > cutoff) & (F.col("column_a") < F.col("column_b")))


def choose_correlated(loans: DataFrame, cutoff: float = 0.8) -> list[tuple]:
    """Which numeric columns repeat another: name, dropped, the kept column it follows, their correlation.

    Columns are taken in text order. One goes if its correlation with a
    column kept before it is above ``cutoff`` in absolute value. The driver
    sees one number per pair of columns.
    """
    names = sorted(numeric_columns(loans.schema))
    found = {(r[0], r[1]): r[2] for r in profile.correlation_pairs(loans, names).collect() if r[2] is not None}
    kept, out = [], []
    for name in names:
        cause = next((k for k in kept if abs(found.get((name, k), 0.0)) > cutoff), None)
        if cause is None:
            kept.append(name)
        out.append((name, cause is not None, cause, found.get((name, cause))))
    return out


def without_correlated(loans: DataFrame, cutoff: float = 0.8, decisions: list[tuple] | None = None) -> DataFrame:
    """``loans`` without the numeric columns that repeat another one; ``decisions`` may hold a result of :func:`choose_correlated`."""
    return loans.drop(*[name for name, dropped, *_ in decisions or choose_correlated(loans, cutoff) if dropped])


def drop_correlated_columns(spark: SparkSession, folder: str, cutoff: float = 0.8, output: str | None = None) -> DataFrame:
    """Every numeric loan column with the decision to keep or drop it before fitting.

    The loans without the dropped columns are written to ``output/loans``, by default in a new folder below the shared export folder.
    """
    loans = labelled_loans(spark, folder)
    decisions = choose_correlated(loans, cutoff)
    without_correlated(loans, decisions=decisions).write.parquet(f"{output or new_export_folder(spark)}/loans")
    return spark.createDataFrame(decisions, "column_name string, dropped boolean, correlated_with string, correlation double")


def branch_disbursal_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per branch and disbursal month, beside the rates of the branch and of the month.

    Loans without a valid disbursal date form a month of their own. The
    windows run over the counts, one row per branch and month.
    """
    df = features.with_dates(labelled_loans(spark, folder))
    month = ["disbursal_year", "disbursal_month"]
    counts = df.groupBy("branch_id", F.year("disbursal_dt").alias(month[0]), F.month("disbursal_dt").alias(month[1])) \
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col("label") == 1).alias("defaults"))

    def rate(*keys):
        over = Window.partitionBy(*keys)
        return F.sum("defaults").over(over) / F.sum("loans").over(over)
    return counts.select("*", (F.col("defaults") / F.col("loans")).alias("default_rate"),
                         rate("branch_id").alias("branch_default_rate"), rate(*month).alias("month_default_rate"))


def cumulative_level_share(spark: SparkSession, folder: str) -> DataFrame:
    """Running share of levels, most frequent first, for the lumped count columns."""
    df = features.with_tenures(labelled_loans(spark, folder))
    shares = profile.level_shares(df, list(LUMP_THRESHOLDS))
    return shares.withColumn("rank", F.col("rank").cast("int"))


def join_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Loans, loans per entity whose ID is missing from the labelled loans, and negative amounts."""
    loans = all_loans(spark, folder)
    train_ids = labelled_loans(spark, folder)
    measures = [F.count(F.lit(1)).alias("loans")] + [
        F.count_if(F.col(c) < 0).alias(f"negative_{c}") for c in amounts.FLAGGED_AMOUNTS]
    base = loans.agg(*measures)
    base_long = base.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("measure"), F.col(n).alias("n")) for n in base.columns])).alias("m")).select("m.*")
    # Loans per (entity, value), then matched against the labelled values: both
    # sides have one row per entity value, so a hot ID cannot skew the join.
    per_value = unpivot(loans, [], ENTITY_COLUMNS, "entity", "value", "bigint") \
        .groupBy("entity", "value").agg(F.count(F.lit(1)).alias("n"))
    seen = unpivot(train_ids, [], ENTITY_COLUMNS, "entity", "value", "bigint") \
        .where(F.col("value").isNotNull()).distinct().withColumn("_seen", F.lit(True))
    unmatched = per_value.join(seen, ["entity", "value"], "left").where(F.col("_seen").isNull()) \
        .groupBy("entity").agg(F.sum("n").alias("n"))
    names = F.create_map(*[x for c in ENTITY_COLUMNS for x in (F.lit(c), F.lit(f"loans_{c[:-3]}_unmatched"))])
    all_entities = spark.createDataFrame([(c,) for c in ENTITY_COLUMNS], "entity string")
    unmatched_long = all_entities.join(unmatched, "entity", "left").select(
        F.element_at(names, F.col("entity")).alias("measure"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    return base_long.unionByName(unmatched_long)
