import pytest

from lendscope.plans import profiling
from tests.conftest import data_dir


def test_correlated_columns_are_dropped_in_text_order(spark):
    # b follows a, c follows b but not a closely enough, d has one value.
    rows = [(1, 10, 11, 15, 5, "x"), (2, 20, 24, 27, 5, "y"), (3, 30, 27, 18, 5, None), (4, 40, 41, 45, 5, "x"), (5, None, 30, 33, 5, "z")]
    loans = spark.createDataFrame(rows, "loan_id long, a int, b int, c int, d int, note string")
    found = {r[0]: r for r in profiling.choose_correlated(loans, 0.9)}
    assert [r[1] for r in found.values()] == [False, True, False, False]
    assert found["b"][2] == "a" and found["b"][3] > 0.9
    assert profiling.without_correlated(loans, 0.9).columns == ["loan_id", "a", "c", "d", "note"]


def test_loans_without_correlated_columns_are_stored(spark, tmp_path):
    dropped = {r[0] for r in profiling.drop_correlated_columns(spark, data_dir("sf0.001"), output=str(tmp_path)).where("dropped").collect()}
    stored = spark.read.parquet(f"{tmp_path}/loans").columns
    assert dropped and not dropped & set(stored) and {"loan_id", "label"} <= set(stored)
