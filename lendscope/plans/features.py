"""Loan feature recipe: the derived columns the jobs share.

Each helper adds columns to a DataFrame of loans and keeps every other
column, so the jobs compose them into one projection that Catalyst fuses
into a single codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions import amounts, bureau, dates, tenure

DEFAULT_AS_OF = dates.DEFAULT_AS_OF


def with_dates(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``birth_date_raw``, ``birth_date`` (century fixed) and ``disbursal_dt``."""
    return df.withColumns({
        "birth_date_raw": dates.parse_dmy("date_of_birth"),
        "disbursal_dt": dates.parse_dmy("disbursal_date"),
    }).withColumn("birth_date", dates.fix_century("birth_date_raw", as_of))


def with_ages(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed months of age at disbursal and at ``as_of``."""
    df = with_dates(df, as_of)
    return df.withColumns({
        "age_months": dates.whole_months("birth_date", "disbursal_dt"),
        "age_now_months": dates.whole_months("birth_date", dates.date_lit(as_of)),
    })


def with_age_years(df: DataFrame) -> DataFrame:
    """Age in whole years at disbursal, without moving future birth dates."""
    return df.withColumn("age", dates.age_years(dates.parse_dmy("date_of_birth"),
                                                dates.parse_dmy("disbursal_date")))


def with_tenures(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "account_age_months": tenure.tenure_months("average_account_age"),
        "history_months": tenure.tenure_months("credit_history_length"),
    })


def with_tenure_features(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ages and tenures in whole years, the two gaps and the negative-gap flag."""
    df = with_tenures(with_ages(df, as_of))
    df = df.withColumns({
        "age_now_years": tenure.months_to_years("age_now_months"),
        "account_age_years": tenure.months_to_years("account_age_months"),
        "history_years": tenure.months_to_years("history_months"),
    })
    return df.withColumns({
        "age_gap": (F.col("age_now_years") - F.col("history_years")).cast("int"),
        "account_gap": (F.col("account_age_years") - F.col("history_years")).cast("int"),
    }).withColumn("negative_gap_flag", amounts.negative_flag("account_gap"))


def with_employment_filled(df: DataFrame) -> DataFrame:
    """Blank or missing employment type becomes ``Self employed``; other text is kept as is."""
    e = F.col("employment_type")
    return df.withColumn("employment_type_filled",
                         F.when(e.isNull() | (e == ""), F.lit("Self employed")).otherwise(e))


def with_bureau(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "bureau_band": bureau.risk_band("bureau_description"),
        "risk_level": bureau.risk_level("bureau_description"),
    })


def clean_loans(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The main cleaning: dates, ages, tenures, employment fill and bureau band."""
    return with_bureau(with_employment_filled(with_tenure_features(df, as_of)))
