"""Per-loan cleaning and feature jobs: one output row per distinct loan.

Each job reads the labelled loans, keeps one row per ``loan_id`` and adds
derived columns with plain column expressions, so the whole job is one
scan, one deduplicating aggregation and one fused projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import amounts, tenure
from lendscope.operators.quantiles import exact_quantiles
from lendscope.plans import features
from lendscope.sources.tables import labelled_loans, numeric_columns, read_table, APPLICATION_SCHEMA


def parse_loan_dates(spark: SparkSession, folder: str, as_of=features.DEFAULT_AS_OF) -> DataFrame:
    """Birth and disbursal dates parsed from ``dd-mm-yy``; future birth dates moved back a century."""
    df = features.with_dates(labelled_loans(spark, folder), as_of)
    return df.select("loan_id", "birth_date_raw", "birth_date", F.col("disbursal_dt").alias("disbursal_date"))


def age_in_months(spark: SparkSession, folder: str, as_of=features.DEFAULT_AS_OF) -> DataFrame:
    """Completed months of age at disbursal and at the as-of date."""
    df = features.with_ages(labelled_loans(spark, folder), as_of)
    return df.select("loan_id", "age_months", "age_now_months")


def age_in_years(spark: SparkSession, folder: str) -> DataFrame:
    """Whole years from birth to disbursal as days over 365.25, birth dates not moved."""
    return features.with_age_years(labelled_loans(spark, folder)).select("loan_id", "age")


def replace_invalid_age(spark: SparkSession, folder: str) -> DataFrame:
    """Negative ages replaced by the half-even rounded median age, negatives included in the median."""
    ages = features.with_age_years(labelled_loans(spark, folder)).select("loan_id", "age")
    # The fitted median is one number; it reaches the driver and is applied as a literal.
    row = exact_quantiles(ages, [], "age", [0.5]).first()
    median = None if row is None else round_half_even(row["quantile"])
    return ages.select("loan_id", F.when(F.col("age") < 0, F.lit(median).cast("bigint"))
                       .otherwise(F.col("age")).alias("age_fixed"))


def round_half_even(x: float) -> int:
    """Nearest integer, halves to the even neighbour (as ``bround``)."""
    return int(round(x))


def tenure_months(spark: SparkSession, folder: str) -> DataFrame:
    """Average account age and credit history length as whole months."""
    return features.with_tenures(labelled_loans(spark, folder)).select(
        "loan_id", F.col("account_age_months"), "history_months")


def tenure_years(spark: SparkSession, folder: str) -> DataFrame:
    """Credit history length as years with two-decimal months."""
    return labelled_loans(spark, folder).select(
        "loan_id", tenure.tenure_years("credit_history_length").alias("history_years"))


def tenure_features(spark: SparkSession, folder: str, as_of=features.DEFAULT_AS_OF) -> DataFrame:
    """Ages and tenures rounded to years, the two tenure gaps and the negative-gap flag."""
    df = features.with_tenure_features(labelled_loans(spark, folder), as_of)
    return df.select("loan_id", "age_now_years", "account_age_years", "history_years", "age_gap",
                     "account_gap", "negative_gap_flag")


def risk_band(spark: SparkSession, folder: str) -> DataFrame:
    """Five-way bureau risk band; unknown text gives NULL."""
    return features.with_bureau(labelled_loans(spark, folder)).select("loan_id", "bureau_band")


def risk_level(spark: SparkSession, folder: str) -> DataFrame:
    """Bureau risk level where every unknown description is Not Scored."""
    return features.with_bureau(labelled_loans(spark, folder)).select("loan_id", "risk_level")


def fill_employment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Blank or missing employment type filled with Self employed."""
    return features.with_employment_filled(labelled_loans(spark, folder)).select(
        "loan_id", "employment_type_filled")


def amount_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Cost over amount, cost over LTV and amount over LTV."""
    return labelled_loans(spark, folder).select(
        "loan_id",
        amounts.ratio("asset_cost", "disbursed_amount").alias("cost_over_amount"),
        amounts.ratio("asset_cost", "ltv").alias("cost_over_ltv"),
        amounts.ratio("disbursed_amount", "ltv").alias("amount_over_ltv"))


def financed_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Disbursed amount as a percentage of asset cost, two decimals."""
    return labelled_loans(spark, folder).select(
        "loan_id", amounts.financed_percent("disbursed_amount", "asset_cost").alias("financed_percent"))


def flag_total(spark: SparkSession, folder: str) -> DataFrame:
    """Number of identity documents flagged per loan."""
    return labelled_loans(spark, folder).select("loan_id", amounts.flag_total().alias("flag_total"))


def combine_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Primary plus secondary balance, sanctioned, disbursed and instalment amounts."""
    return labelled_loans(spark, folder).select(
        "loan_id", *[(F.col(a) + F.col(b)).alias(name) for name, (a, b) in amounts.ACCOUNT_AMOUNTS.items()])


def positive_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Has-any flags for account counts and bureau amounts, as '1'/'0' text."""
    return labelled_loans(spark, folder).select(
        "loan_id", *[amounts.positive_flag(c).cast("string").alias(f"{c}_pos")
                     for c in amounts.POSITIVE_FLAG_INPUTS])


def zero_negative_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Zero and negative flags for ten loan and bureau amounts."""
    cols = amounts.FLAGGED_AMOUNTS
    return labelled_loans(spark, folder).select(
        "loan_id", *[amounts.zero_flag(c).alias(f"{c}_zero") for c in cols],
        *[amounts.negative_flag(c).alias(f"{c}_negative") for c in cols])


def safe_log_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Natural log of six bureau amounts, 0 where not positive."""
    return labelled_loans(spark, folder).select(
        "loan_id", *[amounts.safe_log(c).alias(f"log_{c}") for c in amounts.LOG_AMOUNTS])


def guarded_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Five utilisation ratios, 0 when the divisor is 0."""
    return labelled_loans(spark, folder).select(
        "loan_id", *[amounts.guarded_ratio(n, d).alias(name)
                     for name, (n, d) in amounts.GUARDED_RATIOS.items()])


def complete_case_loans(spark: SparkSession, folder: str, as_of=features.DEFAULT_AS_OF) -> DataFrame:
    """Loans with no missing value after the main cleaning."""
    df = features.with_tenures(features.with_bureau(features.with_employment_filled(
        features.with_dates(labelled_loans(spark, folder), as_of))))
    raw_numeric = numeric_columns(APPLICATION_SCHEMA, exclude=())
    checked = raw_numeric + ["employment_type_filled", "bureau_band", "birth_date", "disbursal_dt",
                             "account_age_months", "history_months"]
    keep = None
    for c in checked:
        cond = F.col(c).isNotNull()
        keep = cond if keep is None else keep & cond
    return df.where(keep).select("loan_id", "label")


def fill_zero_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing numeric cell set to 0, in long form (loan, column, value)."""
    cols = numeric_columns(APPLICATION_SCHEMA, exclude=("loan_id",))
    df = labelled_loans(spark, folder)
    return df.select("loan_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value"))
        for c in cols])).alias("kv")).select("loan_id", "kv.column_name", "kv.value")


def raw_loans(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled loan table as stored, repeated rows included."""
    return read_table(spark, folder, "loan_applications")
