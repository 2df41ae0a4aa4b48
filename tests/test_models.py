"""Model jobs: held-out quality, output laws and exports.

Fits use few rounds on the smallest tables where only the shape and laws are
checked; the quality check of the compact job runs on the larger tables.
"""

import glob
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lendscope.operators import learners
from lendscope.plans import model_jobs, models
from lendscope.sources.tables import APPLICATION_SCHEMA, numeric_columns, read_table
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")
MEDIUM = data_dir("sf0.01")
QUICK = learners.BoostParams(eta=0.3, max_depth=3, nrounds=8)


def _distinct_ids(spark, folder, table):
    return read_table(spark, folder, table).select("loan_id").distinct().count()


def test_main_job_scores_each_loan_once_and_exports(spark):
    out_dir = tempfile.mkdtemp(prefix="main-export-")
    out = models.loan_default_scoring_job(spark, SMALL, params=QUICK, output=out_dir, stamp="t1")
    rows = out.toPandas()
    assert len(rows) == rows["loan_id"].nunique() == _distinct_ids(spark, SMALL, "loan_scoring")
    assert rows["loan_default"].between(0, 1).all()
    report = out.holdout_report
    assert 0 <= report["auc"] <= 1 and report["tp"] + report["fp"] + report["tn"] + report["fn"] > 0
    assert glob.glob(os.path.join(out_dir, "**", "*.csv"), recursive=True)


def test_feature_importance_shares_sum_to_one(spark):
    imp = models.feature_importance(spark, SMALL, params=QUICK).toPandas()
    assert len(imp) > 0 and imp["feature"].is_unique
    for col in ("gain", "cover", "frequency"):
        assert abs(imp[col].sum() - 1) < 1e-9 and (imp[col] >= 0).all()
    assert imp["gain"].tolist() == sorted(imp["gain"], reverse=True)


def test_early_stop_watch_laws(spark):
    row = model_jobs.boosted_early_stop(spark, SMALL, patience=3, max_rounds=12).first()
    assert 1 <= row["best_iteration"] <= row["rounds_run"] <= min(12, row["best_iteration"] + 3)
    assert 0 <= row["holdout_auc"] <= 1


def test_early_stop_round_against_brute_force():
    aucs = [(1, 0.60), (2, 0.62), (3, 0.61), (4, 0.62), (5, 0.60), (6, 0.59), (7, 0.65)]
    # Patience 2: after round 2 the watch sees rounds 3 and 4 without a higher value and stops at 4.
    assert learners.early_stop_round(aucs, 2) == (2, 4, 0.62)
    # Patience 10 never triggers, so the best is the overall first maximum.
    assert learners.early_stop_round(aucs, 10) == (7, 7, 0.65)


def test_cv_curve_has_one_row_per_round(spark):
    curve = model_jobs.boosted_cv_curve(spark, SMALL, params=learners.BoostParams(eta=0.3, max_depth=2,
                                                                                 nrounds=4)).toPandas()
    assert sorted(curve["iter"]) == [1, 2, 3, 4]
    for col in ("train_auc_mean", "test_auc_mean"):
        assert curve[col].between(0, 1).all()


def test_compact_job_checks_holdout_then_refits(spark):
    out_dir = tempfile.mkdtemp(prefix="compact-export-")
    out = model_jobs.compact_scoring_job(spark, MEDIUM, output=out_dir, stamp="t1")
    rows = out.toPandas()
    assert out.holdout_auc >= 0.58
    assert len(rows) == rows["loan_id"].nunique() == _distinct_ids(spark, MEDIUM, "loan_scoring")
    assert rows["loan_default"].dropna().between(0, 1).all()


def test_segments_cover_the_loans_used(spark):
    seg = model_jobs.segment_loans(spark, SMALL, k=4).toPandas()
    sizes = seg.drop_duplicates("segment")
    assert 1 <= len(sizes) <= 4
    cols = numeric_columns(APPLICATION_SCHEMA)
    loans = read_table(spark, SMALL, "loan_applications").dropDuplicates(["loan_id"]).dropna(subset=cols)
    assert sizes["loans"].sum() == loans.count()


def test_classifiers_return_probabilities_and_classes(spark):
    net = model_jobs.neural_classifier(spark, SMALL, hidden=4, max_iter=10).toPandas()
    assert len(net) == net["loan_id"].nunique() and net["score"].between(0, 1).all()
    multi = model_jobs.multiclass_boosting(spark, SMALL, rounds=3).toPandas()
    assert set(multi["predicted_class"]) <= {0, 1}
    coef = model_jobs.logistic_coefficients(spark, SMALL).toPandas()
    assert coef["term"].is_unique and coef["estimate"].notna().all()
    assert coef["p_value"].dropna().between(0, 1).all() and (coef["std_error"].dropna() >= 0).all()


def test_free_text_can_be_a_category(spark):
    """A thousand invented levels: the frequent ones have an index each, all others and new ones share the last."""
    rows = [(i, f"common {i % 40:02d}", "xy"[i % 2], i % 2) for i in range(2000)] + [(i, f"rare {i}", "x", i % 2) for i in range(2000, 3000)]
    df = spark.createDataFrame(rows, "loan_id long, employer string, side string, label int")
    spec = learners.FeatureSpec(["loan_id"], ["employer", "side"])
    design = learners.fit_design(df, spec)
    index = {r["employer"]: r["employer__idx"] for r in learners.apply_design(design, df.unionByName(
        spark.createDataFrame([(-1, "new", None, 0)], df.schema)), spec).collect()}
    assert [index[f"common {i:02d}"] for i in range(40)] == list(range(40))
    assert index["new"] == index["rare 2999"] == learners.MAX_LEVELS
    model = learners.fit_boosted(learners.apply_design(design, df, spec), learners.BoostParams(max_depth=2, nrounds=2))
    assert len(model.trees) == 2
    spec.indicators = True
    design = learners.fit_design(df, spec)
    names = learners.feature_names(spec, design)
    vector = learners.apply_design(design, df.where("loan_id = 41"), spec).first()["features"]
    assert len(names) == len(vector) == 1 + learners.MAX_LEVELS + 2
    assert {n: v for n, v in zip(names, vector.toArray()) if v} == {"loan_id": 41, "employer=common 01": 1, "side=y": 1}


def test_indexed_levels_give_the_same_vectors(spark):
    """Rare, new and missing levels included; the kept columns hold no text."""
    rows = [(i, None if i % 9 == 0 else float(i), None if i % 7 == 0 else f"level {i % 70}") for i in range(500)]
    df = spark.createDataFrame(rows, "loan_id long, amount double, employer string")
    for impute, indicators in (("sentinel", False), ("mean", True)):
        spec = learners.FeatureSpec(["amount"], ["employer"], impute, indicators)
        design = learners.fit_design(df.where("loan_id < 400"), spec)
        indexed = learners.index_levels(design, df, spec)
        assert dict(indexed.dtypes) == {"loan_id": "bigint", "amount": "double", "employer__idx": "smallint"}
        whole, parts = learners.apply_design(design, df, spec), learners.assemble(design, indexed, spec)
        assert parts.schema["features"].metadata == whole.schema["features"].metadata
        assert {r["loan_id"]: r["features"] for r in parts.collect()} == {r["loan_id"]: r["features"] for r in whole.collect()}


def test_only_training_loans_are_dealt_out(spark):
    """Other loans are scored where they are stored."""
    prep = models.prepare_matrix(spark, SMALL)
    plan = prep.part("holdout", "score")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "InMemoryTableScan" not in plan
    assert {r["split"] for r in prep.train.select("split").distinct().collect()} == {"train"}
    splits = [{r["loan_id"]: r["features"] for r in prep.part(s).collect()} for s in ("train", "holdout", "score")]
    assert splits[0] | splits[1] | splits[2] == {r["loan_id"]: r["features"] for r in prep.matrix.collect()}
    assert all(splits) and sum(map(len, splits)) == prep.matrix.count()
    prep.release()


def test_scores_are_counted_over_all_batches_of_a_task():
    """One tree of a single leaf: all rows have the same score, so there is one count for each part."""
    one = np.zeros(1, int)
    leaf = learners.TreeTable(one, one, np.zeros(1), np.zeros((1, 1), bool), one, one, np.zeros(1), 0)
    batch = pd.DataFrame({"part": ["a", "a", "b"], "_x": [np.zeros(1)] * 3, "_y": [1, 0, 0]})
    out = pd.concat(learners.step_counter(leaf, [1], ["part"])(iter([batch] * 4)))
    assert out[["part", "round", "pos", "neg"]].values.tolist() == [["a", 1, 4, 4], ["b", 1, 0, 4]]


def test_leak_check_splits_the_loans_once(spark, monkeypatch):
    splits, split = [], models.split_loans
    monkeypatch.setattr(models, "split_loans", lambda *a, **k: splits.append(split(*a, **k)) or splits[-1])
    rows = models.entity_rate_holdout_leak(spark, SMALL, learners.BoostParams(max_depth=1, nrounds=1)).collect()
    assert len(splits) == 1 and [r["fitted_on"] for r in rows] == ["training", "all"]
    assert rows[0]["train_loans"] == rows[1]["train_loans"] == splits[0].where("split = 'train'").count()


def test_partitions_of_the_matrix_stay_few():
    """Each partition sends histograms of its own in every round, so 27 million loans get dozens and not hundreds."""
    assert [models.partitions_for(n) for n in (0, 100_000, 2_700_000, 27_000_000)] == [2, 5, 12, 36]


def test_lasso_keeps_an_intercept(spark):
    coef = model_jobs.lasso_logistic_cv(spark, SMALL, penalties=[0.001, 0.01]).toPandas()
    terms = set(coef["term"])
    assert {"bureau_score", "ltv_poly20"} <= terms and any(t.startswith("employment_type_filled=") for t in terms)
    assert coef["term"].is_unique and {"(intercept)", "(lambda)"} <= terms
    assert coef.loc[coef["term"] == "(lambda)", "coefficient"].iloc[0] in (0.001, 0.01)


def test_design_matrix_has_one_vector_per_loan(spark):
    m = models.design_matrix(spark, SMALL)
    assert m.count() == m.select("loan_id").distinct().count()
    assert set(r["split"] for r in m.select("split").distinct().collect()) == {"train", "holdout", "score"}
    assert m.select(F.size(vector_to_array("features")).alias("n")).distinct().count() == 1
