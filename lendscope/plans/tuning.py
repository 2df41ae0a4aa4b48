"""Parameter searches: grid, random, adaptive, forest and model selection.

Every trial is a set of distributed Spark ML fits on one cached feature
matrix; the driver only lays out the trials and, for the adaptive search,
picks the next point from the results so far. Finished trials are appended
to a trial log keyed by trial number, so a stopped search resumes where it
stopped instead of fitting again.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from lendscope.operators import learners, metrics, sampling
from lendscope.plans import models
from lendscope.plans.model_jobs import cv_auc_curve, metrics_at_best_cutoff
from lendscope.plans.resampling import grid_table, grid_values_of, sample_grid
from lendscope.session import checkpoint_root, cut_lineage

GRID_TRIAL_SCHEMA = T.StructType([
    T.StructField("trial", T.IntegerType()), T.StructField("eta", T.DoubleType()),
    T.StructField("max_depth", T.IntegerType()), T.StructField("min_child_weight", T.DoubleType()),
    T.StructField("subsample", T.DoubleType()), T.StructField("gamma", T.DoubleType()),
    T.StructField("best_iteration", T.IntegerType()), T.StructField("mean_train", T.DoubleType()),
    T.StructField("mean_test", T.DoubleType()), T.StructField("min_test", T.DoubleType()),
    T.StructField("max_test", T.DoubleType()), T.StructField("gap", T.DoubleType()),
    T.StructField("cutoff", T.DoubleType()), T.StructField("tn", T.LongType()), T.StructField("fn", T.LongType()),
    T.StructField("fp", T.LongType()), T.StructField("tp", T.LongType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("kappa", T.DoubleType()), T.StructField("auc", T.DoubleType()),
])

ADAPTIVE_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType()), T.StructField("elapsed", T.DoubleType()),
    T.StructField("nrounds", T.DoubleType()), T.StructField("eta", T.DoubleType()),
    T.StructField("max_depth", T.IntegerType()), T.StructField("gamma", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
])

# Search space of the adaptive search: rounds, rate, depth and split penalty.
ADAPTIVE_BOUNDS = {"nrounds": (50.0, 300.0), "eta": (0.0001, 1.0), "max_depth": (4.0, 8.0), "gamma": (0.0, 50.0)}


def _log_path(spark: SparkSession, name: str, log_path: str | None) -> str:
    return log_path or f"{checkpoint_root(spark)}/{name}_{uuid.uuid4().hex}"


def _done(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _append(spark: SparkSession, path: str, row: tuple, schema: T.StructType) -> None:
    spark.createDataFrame([row], schema).write.mode("append").parquet(path)


def grid_tuning_job(spark: SparkSession, folder: str, grid: str = "main", nrounds: int = 100, k: int = 5,
                    values: dict[str, list[float]] | None = None, log_path: str | None = None,
                    seed: int = 42) -> DataFrame:
    """Cross-validate boosted trees for every grid point, refit at the best round, score the holdout.

    Per trial: ``k`` stratified folds of the training 80% give per-round
    mean train and test AUC; the best round has the highest mean test AUC
    (earliest on a tie); the refit with that many rounds scores the
    holdout, whose Youden cutoff (``score >= cutoff`` positive) gives the
    confusion counts, accuracy and kappa. The split penalty ``gamma`` has
    no counterpart in Spark's trees and is reported but not applied.
    """
    values = values or grid_values_of(spark, folder, grid)
    trials = grid_table(spark, values).collect()
    path = _log_path(spark, "grid_trials", log_path)
    done = _done(spark, path, GRID_TRIAL_SCHEMA)
    finished = set() if done is None else {r["trial"] for r in done.select("trial").collect()}
    prep = models.prepare_matrix(spark, folder, seed=seed)
    train = prep.part("train")
    holdout = prep.part("holdout")
    for t in trials:
        if t["trial"] in finished:
            continue
        p = t["params"]
        params = learners.BoostParams(eta=p.get("eta", 0.3), max_depth=int(p.get("max_depth", 6)),
                                      subsample=p.get("subsample", 1.0), nrounds=nrounds,
                                      min_child_weight=p.get("min_child_weight", 1.0), seed=seed)
        curve = cv_auc_curve(train, params, k, seed).orderBy("iter").collect()
        tests = [r["test_auc_mean"] for r in curve]
        best = int(curve[int(np.argmax(tests))]["iter"])
        trains = [r["train_auc_mean"] for r in curve]
        refit = learners.fit_boosted(train, learners.BoostParams(**{**params.__dict__, "nrounds": best}))
        m = metrics_at_best_cutoff(models.score(refit, holdout))
        mean_train, mean_test = float(np.mean(trains)), float(np.mean(tests))
        row = (t["trial"], float(params.eta), int(params.max_depth), float(params.min_child_weight),
               float(params.subsample), float(p.get("gamma", 0.0)), best, mean_train, mean_test,
               float(np.min(tests)), float(np.max(tests)), mean_train - mean_test, m["cutoff"], m["tn"], m["fn"],
               m["fp"], m["tp"], m["accuracy"], m["kappa"], m["auc"])
        _append(spark, path, row, GRID_TRIAL_SCHEMA)
    return spark.read.schema(GRID_TRIAL_SCHEMA).parquet(path).dropDuplicates(["trial"])


def _error_by_round(model, df: DataFrame) -> DataFrame:
    """Error rate at 0.5 after each round."""
    wrong = F.when(F.col("step") * 2 >= learners.SCORE_STEPS, F.col("neg")).otherwise(F.col("pos"))
    return learners.counts_by_round(model, df).groupBy("round").agg((F.sum(wrong) / F.sum(F.col("pos") + F.col("neg"))).alias("error"))


def random_search_job(spark: SparkSession, folder: str, n: int = 100, k: int = 5, max_rounds: int = 100,
                      seed: int = 42) -> DataFrame:
    """Cross-validated error at 0.5 for ``n`` parameter sets drawn by seeded hash from the pooled grid.

    Rounds are capped at ``max_rounds`` (or the set's own ``nrounds``); the
    best round has the lowest mean test error, earliest on a tie.
    """
    picked = sample_grid(spark, folder, n, seed).collect()
    prep = models.prepare_matrix(spark, folder, p=1.0, seed=seed)
    data = sampling.kfold(prep.part("train").select("loan_id", "label", "features"),
                          "loan_id", k, ["label"], seed)
    data = cut_lineage(data)
    rows = []
    for t in picked:
        p = t["params"]
        rounds = int(min(max_rounds, p.get("nrounds", max_rounds)))
        params = learners.BoostParams(eta=p.get("eta", 0.3), max_depth=int(p.get("max_depth", 6)),
                                      subsample=p.get("subsample", 1.0), nrounds=rounds,
                                      min_child_weight=p.get("min_child_weight", 1.0), seed=seed)
        fitted = learners.run_fits([lambda f=f, params=params: learners.fit_boosted(data.where(F.col("fold") != f),
                                                                                     params)
                                    for f in range(1, k + 1)])
        per_fold = None
        for f, model in enumerate(fitted, start=1):
            err = _error_by_round(model, data.where(F.col("fold") == f))
            per_fold = err if per_fold is None else per_fold.unionByName(err)
        curve = per_fold.groupBy("round").agg(F.avg("error").alias("error")).orderBy("round").collect()
        best = min(curve, key=lambda r: (r["error"], r["round"]))
        rows.append((t["trial"], int(best["round"]), float(best["error"])))
    return spark.createDataFrame(rows, "trial int, best_iteration int, error double")


def _gp_ucb(x: np.ndarray, y: np.ndarray, candidates: np.ndarray, kappa: float, length: float = 0.25,
            noise: float = 1e-4) -> int:
    """Index of the candidate with the highest upper confidence bound of a Gaussian-process fit."""
    def kern(a, b):
        d = ((a[:, None, :] - b[None, :, :]) ** 2).sum(-1)
        return np.exp(-0.5 * d / length ** 2)
    mu0 = y.mean()
    kxx = kern(x, x) + noise * np.eye(len(x))
    kcx = kern(candidates, x)
    alpha = np.linalg.solve(kxx, y - mu0)
    mean = mu0 + kcx @ alpha
    v = np.linalg.solve(kxx, kcx.T)
    var = np.clip(1.0 - (kcx * v.T).sum(1), 1e-12, None)
    return int(np.argmax(mean + kappa * np.sqrt(var)))


def adaptive_tuning_job(spark: SparkSession, folder: str, init_points: int = 10, n_iter: int = 50,
                        kappa: float = 2.576, patience: int = 10, log_path: str | None = None,
                        seed: int = 42, candidates: int = 2000) -> DataFrame:
    """Tune boosted trees on holdout AUC: random starts, then upper-confidence-bound picks.

    Features as in the main job without default-rate tiers. Each round fits
    the proposed whole number of rounds once and reads the holdout AUC per
    round; the value is the best AUC a watch with ``patience`` would have
    kept. The history is the trial log, so a stopped search resumes from its
    last round.
    """
    rng = np.random.default_rng(seed)
    names = list(ADAPTIVE_BOUNDS)
    lo = np.array([ADAPTIVE_BOUNDS[n][0] for n in names])
    hi = np.array([ADAPTIVE_BOUNDS[n][1] for n in names])
    path = _log_path(spark, "adaptive_trials", log_path)
    done = _done(spark, path, ADAPTIVE_SCHEMA)
    history = [] if done is None else sorted(done.collect(), key=lambda r: r["round"])
    prep = models.prepare_matrix(spark, folder, seed=seed, with_rate_tiers=False)
    train = prep.part("train")
    holdout = prep.part("holdout")
    draws = rng.random((init_points + n_iter, len(names)))
    pool = rng.random((candidates, len(names)))
    for rnd in range(len(history) + 1, init_points + n_iter + 1):
        if rnd <= init_points:
            u = draws[rnd - 1]
        else:
            x = np.array([[(r[n] - lo[i]) / (hi[i] - lo[i]) for i, n in enumerate(names)] for r in history])
            y = np.array([r["value"] for r in history])
            u = pool[_gp_ucb(x, y, pool, kappa)]
        point = lo + u * (hi - lo)
        nrounds, eta, depth, gamma = float(point[0]), float(point[1]), int(round(point[2])), float(point[3])
        start = time.time()
        model = learners.fit_boosted(train, learners.BoostParams(eta=eta, max_depth=depth, nrounds=nrounds,
                                                                 seed=seed))
        curve = learners.auc_by_round(model, holdout).collect()
        _, _, value = learners.early_stop_round([(r["round"], r["auc"]) for r in curve], patience)
        row = (rnd, time.time() - start, nrounds, eta, depth, gamma, float(value))
        _append(spark, path, row, ADAPTIVE_SCHEMA)
        history.append(dict(zip(ADAPTIVE_SCHEMA.fieldNames(), row)))
    return spark.read.schema(ADAPTIVE_SCHEMA).parquet(path).dropDuplicates(["round"])


def _cv_error(data: DataFrame, estimator, k: int, folds_col: str = "fold") -> list[float]:
    errors = []
    fitted = learners.run_fits([lambda f=f: estimator.copy().fit(data.where(F.col(folds_col) != f))
                                for f in range(1, k + 1)])
    for f, model in enumerate(fitted, start=1):
        pred = model.transform(data.where(F.col(folds_col) == f))
        errors.append(pred.agg(F.avg((F.col("prediction") != F.col("label")).cast("double"))).first()[0])
    return errors


def random_forest_search(spark: SparkSession, folder: str, trees: Sequence[int] = (100, 300, 500),
                         mtry: Sequence[int] = (2, 4, 6, 8), node_size: Sequence[int] = (1, 5, 10), k: int = 5,
                         seed: int = 42) -> DataFrame:
    """Random forests over tree count, features per split and node size, scored by k-fold error at 0.5.

    Spark does not expose its bootstrap samples, so held-out folds replace
    out-of-bag error. The best setting has the lowest error, then the fewest
    trees, then the smallest values.
    """
    prep = models.prepare_matrix(spark, folder, seed=seed)
    data = sampling.kfold(prep.part("train").select(
        "loan_id", F.col("label").cast("double").alias("label"), "features"), "loan_id", k, ["label"], seed)
    data = cut_lineage(data)
    rows = []
    for t in trees:
        for m in mtry:
            for n in node_size:
                rf = RandomForestClassifier(numTrees=t, featureSubsetStrategy=str(m), minInstancesPerNode=n,
                                            seed=seed, labelCol="label")
                rows.append((t, m, n, float(np.mean(_cv_error(data, rf, k)))))
    best = min(rows, key=lambda r: (r[3], r[0], r[1], r[2]))
    out = [(t, m, n, e, (t, m, n) == best[:3]) for t, m, n, e in rows]
    return spark.createDataFrame(out, "trees int, mtry int, node_size int, error double, best boolean")


def kappa_model_selection(spark: SparkSession, folder: str, repeats: int = 2, k: int = 5, seed: int = 42,
                          candidates: list[tuple[str, str, object]] | None = None) -> DataFrame:
    """Choose between classic boosting, forest and boosted-tree settings by kappa at 0.5 over repeated folds."""
    if candidates is None:
        candidates = []
        for n in (50, 100, 150):
            for d in (1, 2, 3):
                candidates.append(("gbm", f"trees={n},depth={d},shrinkage=0.1,min_node=10",
                                   GBTClassifier(maxIter=n, maxDepth=d, stepSize=0.1, minInstancesPerNode=10,
                                                 seed=seed)))
        for m in (2, 4, 6, 8):
            candidates.append(("forest", f"mtry={m}", RandomForestClassifier(numTrees=100,
                                                                             featureSubsetStrategy=str(m), seed=seed)))
        candidates.append(("boosted_trees", "eta=0.3,depth=6,rounds=50",
                           GBTClassifier(maxIter=50, maxDepth=6, stepSize=0.3, seed=seed)))
    prep = models.prepare_matrix(spark, folder, seed=seed)
    base = prep.part("train").select(
        "loan_id", F.col("label").cast("double").alias("label"), "features")
    folds = cut_lineage(sampling.repeated_kfold(base, "loan_id", k, repeats, ["label"], seed))
    rows = []
    for method, settings, est in candidates:
        kappas = []
        est = est.setLabelCol("label")
        cells = [(r, f) for r in range(1, repeats + 1) for f in range(1, k + 1)]
        fitted = learners.run_fits([
            lambda r=r, f=f: est.copy().fit(folds.where((F.col("repeat") == r) & (F.col("fold") != f)))
            for r, f in cells])
        for (r, f), model in zip(cells, fitted):
            held = folds.where((F.col("repeat") == r) & (F.col("fold") == f))
            pred = model.transform(held).withColumn("_g", F.lit(1))
            cm = metrics.confusion_counts(pred.withColumn("score", F.col("prediction")), ["_g"], 0.5)
            kappas.append(metrics.accuracy_kappa(cm, ["_g"]).first()["kappa"])
        vals = [v for v in kappas if v is not None and not math.isnan(v)]
        rows.append((method, settings, float(np.mean(vals)) if vals else None,
                     float(np.std(vals, ddof=1)) if len(vals) > 1 else None))
    best = max((r for r in rows if r[2] is not None), key=lambda r: r[2], default=None)
    out = [(m, s, km, ks, best is not None and (m, s) == best[:2]) for m, s, km, ks in rows]
    return spark.createDataFrame(out, "method string, settings string, kappa_mean double, kappa_sd double, "
                                      "chosen boolean")
