import pytest

from lendscope.functions import tenure

JOBS = ["parse_loan_dates", "age_in_months", "age_in_years", "replace_invalid_age", "tenure_months",
        "tenure_years", "tenure_features", "risk_band", "risk_level", "fill_employment_type",
        "amount_ratios", "financed_percent", "flag_total", "combine_accounts", "positive_flags",
        "zero_negative_flags", "safe_log_amounts", "guarded_ratios", "complete_case_loans",
        "fill_zero_numeric"]


def test_tenure_text_is_searched_outside_conditions():
    """Spark shares a search between years and months only if no condition guards it."""
    for column in (tenure.tenure_months("t"), tenure.tenure_years("t")):
        assert str(column).count("regexp_extract_all") == 2 and "CASE" not in str(column)


def test_tenure_needs_years_and_months(spark):
    rows = spark.createDataFrame([("1yrs 11mon",), ("3yrs",), ("none",), (None,)], "t string")
    assert [r[0] for r in rows.select(tenure.tenure_months("t")).collect()] == [23, None, None, None]
