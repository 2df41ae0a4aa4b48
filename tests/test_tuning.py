"""Searches run end to end on the smallest tables with small grids passed explicitly."""

import tempfile

from pyspark.ml.classification import GBTClassifier

from lendscope.plans import model_jobs, tuning
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def test_grid_tuning_resumes_from_its_log(spark):
    log = tempfile.mkdtemp(prefix="grid-log-") + "/trials"
    values = {"eta": [0.1, 0.3], "max_depth": [2.0]}
    out = tuning.grid_tuning_job(spark, SMALL, nrounds=4, k=2, values=values, log_path=log).toPandas()
    assert sorted(out["trial"]) == [1, 2]
    assert out["best_iteration"].between(1, 4).all()
    assert ((out["tn"] + out["fn"] + out["fp"] + out["tp"]) > 0).all()
    again = tuning.grid_tuning_job(spark, SMALL, nrounds=4, k=2, values=values, log_path=log).toPandas()
    assert len(again) == 2


def test_random_search_rows_are_bounded(spark):
    out = tuning.random_search_job(spark, SMALL, n=2, k=2, max_rounds=4).toPandas()
    assert len(out) == 2
    assert out["error"].between(0, 1).all() and out["best_iteration"].between(1, 4).all()


def test_adaptive_search_respects_bounds(spark):
    out = tuning.adaptive_tuning_job(spark, SMALL, init_points=2, n_iter=1, patience=3).toPandas()
    assert out["round"].tolist() == [1, 2, 3] or sorted(out["round"]) == [1, 2, 3]
    assert out["nrounds"].between(50, 300).all() and out["eta"].between(0.0001, 1).all()
    assert out["max_depth"].between(4, 8).all() and out["gamma"].between(0, 50).all()
    assert out["value"].between(0, 1).all() and (out["elapsed"] > 0).all()


def test_forest_search_flags_one_best(spark):
    out = tuning.random_forest_search(spark, SMALL, trees=(5, 10), mtry=(2,), node_size=(1,), k=2).toPandas()
    assert out["best"].sum() == 1 and out["error"].between(0, 1).all()


def test_kappa_selection_chooses_one(spark):
    cands = [("gbm", "trees=3", GBTClassifier(maxIter=3, maxDepth=2)),
             ("gbm", "trees=5", GBTClassifier(maxIter=5, maxDepth=2))]
    out = tuning.kappa_model_selection(spark, SMALL, repeats=1, k=2, candidates=cands).toPandas()
    assert out["chosen"].sum() == 1


def test_holdout_grid_search_ranks_all(spark):
    values = {"eta": [0.1, 0.3], "nrounds": [2.0, 4.0]}
    out = model_jobs.holdout_grid_search(spark, SMALL, values=values).toPandas()
    assert sorted(out["trial"]) == [1, 2, 3, 4] and sorted(out["rank"]) == [1, 2, 3, 4]
