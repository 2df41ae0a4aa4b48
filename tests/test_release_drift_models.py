import glob
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lendscope.plans import drift, formula, release, scores
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

SMALL = data_dir("sf0.001")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_drift_matches_sql(spark, scale):
    assert_matches_sql(drift.feature_drift(spark, data_dir(scale)), data_dir(scale), "feature_drift")


def test_release_takes_the_best_stable_run_that_scored_a_loan(spark, tmp_path):
    folder = data_dir("odd")
    out = {r.loan_id: (r.run_id, r.loan_default) for r in release.score_release_job(spark, folder, str(tmp_path), "t").collect()}
    auc = {r.run_id: r.auc for r in scores.roc_auc(spark, folder).collect()}
    stable = {r.run_id for r in scores.score_stability(spark, folder).collect() if r.drifted is False and auc.get(r.run_id) is not None}
    have = {}
    for r in scores.usable_scores(spark, folder, "export_scores").where("score is not null").collect():
        if r.run_id in stable:
            have.setdefault(r.loan_id, []).append((-auc[r.run_id], r.run_id, r.score))
    loans = {r[0] for r in spark.read.parquet(f"{folder}/loan_scoring.parquet").select("loan_id").collect()}
    assert out == {i: min(have[i])[1:] if i in have else (None, None) for i in loans}
    assert len(glob.glob(f"{tmp_path}/released_*/*.csv")) == 2


def test_exact_tails():
    for draws, successes, chance in [(7, 3, Fraction(1, 3)), (40, 29, Fraction(3, 5)), (40, 40, Fraction(9, 10)), (300, 30, Fraction(1, 5))]:
        exact = float(sum(math.comb(draws, k) * chance ** k * (1 - chance) ** (draws - k) for k in range(successes, draws + 1)))
        assert release.at_least(successes, draws, float(chance)) == pytest.approx(exact, rel=1e-10)
    assert release.at_least(500_000_000, 1_000_000_000, 0.5) == pytest.approx(0.5, abs=1e-4)


def test_accuracy_interval_and_tests():
    found = release.accuracy_test(tp=8, fp=1, tn=0, fn=1)
    # The usual worked example: 8 of 10 right gives 0.4439 to 0.9748.
    assert (round(found["accuracy_low"], 4), round(found["accuracy_high"], 4)) == (0.4439, 0.9748)
    assert found["mcnemar_p_value"] == 1
    assert release.accuracy_test(5, 0, 5, 0)["accuracy_high"] == 1 and release.accuracy_test(5, 0, 5, 0)["mcnemar_p_value"] is None
    assert release.accuracy_test(0, 3, 0, 3)["accuracy_low"] == 0
    assert release.accuracy_test(0, 25, 100, 5)["mcnemar_p_value"] == pytest.approx(math.erfc(math.sqrt(19 ** 2 / 30 / 2)))


def test_accuracy_tests_has_a_row_for_each_scored_run(spark):
    rows = release.accuracy_tests(spark, SMALL).collect()
    assert {r.run_id: r.accuracy for r in rows} == pytest.approx({r.run_id: r.accuracy for r in scores.accuracy_kappa(spark, SMALL).collect()})
    assert all(r.accuracy_low <= r.accuracy <= r.accuracy_high for r in rows)


def test_formula_terms(spark):
    rows = spark.createDataFrame([(1, "b", 10, 2.0, True), (2, "a", 9, None, True), (3, "new", 10, 3.0, False), (4, None, 9, 1.0, True)],
                                 "loan_id long, kind string, maker long, ltv double, known boolean")
    found = lambda **options: sorted(map(tuple, formula.formula_terms(rows, "kind + maker + ltv + kind:ltv", ["kind", "maker"], F.col("known"), **options).collect()))
    one = "(Intercept)"
    assert found() == sorted([(1, one, 1), (1, "kindb", 1), (1, "maker10", 1), (1, "ltv", 2), (1, "kindb:ltv", 2), (2, one, 1), (3, one, 1),
                              (3, "maker10", 1), (3, "ltv", 3), (4, one, 1), (4, "ltv", 1)])
    assert found(intercept=False) == sorted([x for x in found() if x[1] != one] + [(2, "kinda", 1)])


def test_formula_matrix_covers_both_kinds_of_loans(spark):
    terms = formula.formula_matrix(spark, SMALL)
    assert terms.groupBy("loan_id", "term").count().where("count > 1").count() == 0
    loans = spark.read.parquet(f"{SMALL}/loan_applications.parquet").select("loan_id").union(spark.read.parquet(f"{SMALL}/loan_scoring.parquet").select("loan_id"))
    assert terms.where(F.col("term") == "(Intercept)").count() == loans.distinct().count()
