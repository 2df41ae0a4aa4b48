"""Further model jobs: refits, early stopping, cross-validated curves, linear and other learners.

Every job reuses the cached feature matrix of :mod:`models`, so a job's
many fits read the features once. Where a search needs the model after
fewer rounds, it fits the most rounds once and reads the smaller models off
the per-round margins: a boosted model truncated after ``k`` rounds is the
first ``k`` trees of the longer fit.
"""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier, OneVsRest, GBTClassifier
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions import amounts, bureau, tenure
from lendscope.operators import encoding, learners, metrics, sampling
from lendscope.operators.quantiles import exact_quantiles
from lendscope.operators.reshape import unpivot
from lendscope.plans import features, models
from lendscope.plans.resampling import grid_values_of, grid_table
from lendscope.session import cut_lineage, stored
from lendscope.sources.exports import export_scores, run_stamp
from lendscope.sources.tables import APPLICATION_SCHEMA, all_loans, labelled_loans, numeric_columns, read_table

log = logging.getLogger(__name__)


def _train(prep: models.Prepared) -> DataFrame:
    return prep.part("train")


def refit_and_score(spark: SparkSession, folder: str, output: str | None = None,
                    stamp: str | None = None) -> DataFrame:
    """Refit the best stored trial on all labelled loans and score every loan to score.

    The best trial has the highest holdout AUC (lowest trial_id on a tie).
    Writes ``loan_id, score, decision`` with a run stamp.
    """
    trials = read_table(spark, folder, "tuning_trials").dropDuplicates(["trial_id"]) \
        .where(F.col("holdout_auc").isNotNull())
    best = trials.orderBy(F.col("holdout_auc").desc(), "trial_id").first()
    params = learners.BoostParams(eta=best["eta"], max_depth=best["max_depth"], subsample=best["subsample"],
                                  colsample=best["colsample_bylevel"], nrounds=best["nrounds"],
                                  scale_pos_weight=best["scale_pos_weight"],
                                  min_child_weight=best["min_child_weight"])
    prep = models.prepare_matrix(spark, folder, p=1.0)
    model = learners.fit_boosted(_train(prep), params)
    out = stored(models.score(model, prep.part("score")).select("loan_id", "score", (F.col("score") > 0.5).cast("int").alias("decision")))
    export_scores(out, models._export_folder(spark, output), "refit_scores", stamp or run_stamp())
    return out


def boosted_early_stop(spark: SparkSession, folder: str, patience: int = 10, max_rounds: int = 100,
                       params: learners.BoostParams | None = None) -> DataFrame:
    """Boosted trees watched on holdout AUC, stopping after ``patience`` rounds without gain.

    One row: the first round with the best holdout AUC, the rounds a
    stopping watch would have run, and that AUC.
    """
    params = params or learners.BoostParams(eta=0.1, max_depth=4, subsample=0.8, colsample=0.8, nrounds=max_rounds)
    prep = models.prepare_matrix(spark, folder)
    model = learners.fit_boosted(_train(prep), params)
    curve = learners.auc_by_round(model, prep.part("holdout")).collect()
    best, run, auc = learners.early_stop_round([(r["round"], r["auc"]) for r in curve], patience)
    return spark.createDataFrame([(best, run, auc)], "best_iteration int, rounds_run int, holdout_auc double")


def cv_auc_curve(train: DataFrame, params: learners.BoostParams, k: int = 5, seed: int = 42) -> DataFrame:
    """Per round: mean and sample deviation across ``k`` stratified folds of train and test AUC."""
    folded = cut_lineage(sampling.kfold(train.select("loan_id", "label", "features"), "loan_id", k, ["label"], seed))
    return _fold_curve([(folded.where(F.col("fold") != f), folded.withColumn("part", F.when(F.col("fold") == f, F.lit("test")).otherwise(F.lit("train"))))
                        for f in range(1, k + 1)], params)


def _fold_curve(folds: list[tuple[DataFrame, DataFrame]], params: learners.BoostParams) -> DataFrame:
    """Mean and deviation per round of the AUC on both parts of each fold: its training rows and all its rows, whose ``part`` is ``train`` or ``test``."""
    fitted = learners.run_fits([lambda train=train: learners.fit_boosted(train, params) for train, _ in folds])
    parts = reduce(DataFrame.unionByName, [learners.auc_by_round(m, rows, group_cols=["part"]) for m, (_, rows) in zip(fitted, folds)])
    wide = parts.groupBy("round").agg(
        F.avg(F.when(F.col("part") == "train", F.col("auc"))).alias("train_auc_mean"),
        F.stddev_samp(F.when(F.col("part") == "train", F.col("auc"))).alias("train_auc_std"),
        F.avg(F.when(F.col("part") == "test", F.col("auc"))).alias("test_auc_mean"),
        F.stddev_samp(F.when(F.col("part") == "test", F.col("auc"))).alias("test_auc_std"))
    return wide.select(F.col("round").cast("int").alias("iter"), "train_auc_mean", "train_auc_std",
                       "test_auc_mean", "test_auc_std")


def boosted_cv_curve(spark: SparkSession, folder: str, nrounds: int = 100,
                     params: learners.BoostParams | None = None, k: int = 5, seed: int = 42) -> DataFrame:
    """Mean and deviation of train and test AUC per round over ``k`` stratified folds of training loans.

    Features are fitted anew for each fold, so its entity tiers never see the labels of the loans that test it.
    """
    params = params or learners.BoostParams(eta=0.1, max_depth=3, subsample=0.8, colsample=0.8, nrounds=nrounds)
    loans = models.split_loans(spark, folder, seed=seed).where(F.col("split") == "train")
    folds = sampling.kfold(loans.select("loan_id", "label"), "loan_id", k, ["label"], seed).select("loan_id", "fold")
    folded = stored(loans.join(folds, "loan_id"))
    part = lambda f: F.when(F.col("fold") == f, F.lit("test")).otherwise(F.lit("train"))
    matrices = learners.run_fits([lambda f=f: models.matrix_of(folded.withColumn("split", part(f))) for f in range(1, k + 1)])
    return _fold_curve([(m.part("train"), m.matrix.withColumnRenamed("split", "part")) for m in matrices], params)


def holdout_grid_search(spark: SparkSession, folder: str, grid: str = "rate_rounds", max_depth: int = 3,
                        values: dict[str, list[float]] | None = None) -> DataFrame:
    """Rank rate-and-rounds parameter sets by holdout AUC on one stratified split.

    For each rate one model is fitted with the most rounds; the other round
    counts are read off its per-round holdout AUC.
    """
    values = values or grid_values_of(spark, folder, grid)
    trials = grid_table(spark, values).collect()
    prep = models.prepare_matrix(spark, folder)
    holdout = prep.part("holdout")
    by_eta: dict[float, list] = {}
    for t in trials:
        by_eta.setdefault(t["params"]["eta"], []).append(t)
    rows = []
    most = {eta: max(int(t["params"].get("nrounds", 100)) for t in ts) for eta, ts in by_eta.items()}
    fitted = learners.run_fits([
        lambda eta=eta: learners.fit_boosted(_train(prep), learners.BoostParams(eta=eta, max_depth=max_depth,
                                                                                nrounds=most[eta]))
        for eta in by_eta])
    for (eta, ts), model in zip(by_eta.items(), fitted):
        wanted = {int(t["params"].get("nrounds", most[eta])) for t in ts}
        curve = {r["round"]: r["auc"] for r in learners.auc_by_round(model, holdout, rounds=sorted(wanted)).collect()}
        for t in ts:
            n = t["params"].get("nrounds", most[eta])
            rows.append((t["trial"], float(eta), float(n), curve.get(int(n))))
    out = spark.createDataFrame(rows, "trial int, eta double, nrounds double, holdout_auc double")
    return out.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("holdout_auc").desc_nulls_last(), "trial")).cast("int"))


def _band_design(df: DataFrame, coding: str) -> tuple[DataFrame, list[str]]:
    band = encoding.level_text(bureau.risk_band("bureau_description"))
    if coding == "dummy":
        levels = sorted(set(bureau.BAND_LEVELS) | {encoding.NA_LEVEL})[1:]
        cols = {f"band_{lv}": (band == F.lit(lv)).cast("double") for lv in levels}
    else:
        basis = encoding.orthonormal_contrasts(len(bureau.BAND_LEVELS))
        cols = {}
        for j, name in enumerate(["band_l", "band_q", "band_c", "band_4"]):
            m = F.create_map(*[x for i, lv in enumerate(bureau.BAND_LEVELS) for x in (F.lit(lv), F.lit(float(basis[i, j])))])
            cols[name] = F.try_element_at(m, band)
    return df.withColumns(cols), list(cols)


def logistic_coefficients(spark: SparkSession, folder: str, coding: str = "dummy") -> DataFrame:
    """Maximum-likelihood logistic regression of the label on the coded bureau band, LTV and amount.

    ``coding`` is ``dummy`` (indicators for all band levels but the first)
    or ``ordinal`` (orthogonal polynomial contrasts). Returns one row per
    term with estimate, standard error, z value and p value.
    """
    loans, band_cols = _band_design(labelled_loans(spark, folder), coding)
    cols = band_cols + ["ltv", "disbursed_amount"]
    data = loans.select(F.col("label").cast("double").alias("label"),
                        *[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(data)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="label", maxIter=50).fit(vec)
    s = glm.summary
    est = [glm.intercept] + list(glm.coefficients)
    names = ["(intercept)"] + cols
    se, z, p = s.coefficientStandardErrors, s.tValues, s.pValues
    # The summary lists the intercept last.
    order = [len(cols)] + list(range(len(cols)))
    rows = [(n, float(e), float(se[i]), float(z[i]), float(p[i])) for n, e, i in zip(names, est, order)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_value double, "
                                       "p_value double")


def lasso_logistic_cv(spark: SparkSession, folder: str, penalties: list[float] | None = None,
                      degree: int = 20, seed: int = 42) -> DataFrame:
    """L1 logistic regression with the penalty chosen by five-fold log loss on training loans.

    Inputs: those of the main model, with means for missing numbers, an indicator for
    each level of a category, and a degree-20 orthogonal polynomial in place of LTV, all fitted on
    training loans. Returns one row per term, ``(intercept)`` and ``(lambda)``.
    """
    penalties = penalties or [0.05, 0.02, 0.01, 0.005, 0.002, 0.001, 0.0005]
    loans = models.split_loans(spark, folder, seed=seed).where(F.col("split") == "train")
    train = stored(models.loan_features(loans, loans))
    coefs = encoding.fit_orthogonal_poly(train, ["ltv"], degree)
    train = stored(encoding.apply_orthogonal_poly(train, "ltv", coefs["ltv"], "ltv_poly"))
    poly = [f"ltv_poly{j}" for j in range(1, degree + 1)]
    spec = models.main_spec(impute="mean", indicators=True)
    spec.numeric = [c for c in spec.numeric if c != "ltv"] + poly
    design = learners.fit_design(train, spec)
    data = learners.apply_design(design, train, spec)
    data = cut_lineage(sampling.kfold(data.select("loan_id", F.col("label").cast("double").alias("label"), "features"),
                                      "loan_id", 5, ["label"], seed).withColumn("fold", F.col("fold") - 1)).cache()
    lr = LogisticRegression(labelCol="label", elasticNetParam=1.0, maxIter=50, tol=1e-4, standardization=True)
    grid = ParamGridBuilder().addGrid(lr.regParam, penalties).build()
    ev = MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss")
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=ev, numFolds=5, foldCol="fold",
                        parallelism=4)
    fitted = cv.fit(data)
    chosen = penalties[int(np.argmin(fitted.avgMetrics))]
    best = fitted.bestModel
    names = learners.feature_names(spec, design)
    rows = [("(intercept)", float(best.intercept))] + \
        [(n, float(c)) for n, c in zip(names, best.coefficients.toArray())] + [("(lambda)", float(chosen))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def neural_classifier(spark: SparkSession, folder: str, hidden: int = 32, max_iter: int = 100,
                      seed: int = 42) -> DataFrame:
    """Dense network on standardized features: holdout AUC logged, loans to score scored.

    Missing numbers get the training mean, and categories an indicator for each level.
    Returns ``loan_id, score`` for every loan to score.
    """
    prep = models.prepare_matrix(spark, folder, seed=seed, impute="mean", indicators=True)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(_train(prep))
    size = len(prep.part("train").first()["features"])
    mlp = MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label", layers=[size, hidden, hidden, 2],
                                         maxIter=max_iter, blockSize=128, seed=seed)
    model = mlp.fit(scaler.transform(_train(prep)).withColumn("label", F.col("label").cast("double")))
    scored = stored(learners.positive_probability(model.transform(scaler.transform(prep.part("holdout", "score")))).select("loan_id", "label", "split", "score"))
    log.info("network holdout AUC %s", learners.holdout_auc(scored.where(F.col("split") == "holdout")))
    return scored.where(F.col("split") == "score").select("loan_id", "score")


def multiclass_boosting(spark: SparkSession, folder: str, rounds: int = 20, seed: int = 42) -> DataFrame:
    """One-versus-rest boosted trees over the label's classes; holdout predictions.

    The label has two classes, so two binary models are fitted. Returns
    ``loan_id, label, predicted_class`` for holdout loans.
    """
    prep = models.prepare_matrix(spark, folder, seed=seed)
    ovr = OneVsRest(classifier=GBTClassifier(maxIter=rounds, maxDepth=3, maxBins=learners.MAX_BINS, seed=seed), labelCol="label")
    model = ovr.fit(_train(prep).withColumn("label", F.col("label").cast("double")))
    out = model.transform(prep.part("holdout"))
    return out.select("loan_id", "label", F.col("prediction").cast("int").alias("predicted_class"))


def segment_loans(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Divisive clustering of standardized complete loans: size and raw mean of each column per segment."""
    cols = numeric_columns(APPLICATION_SCHEMA)
    loans = labelled_loans(spark, folder).select("loan_id", *[F.col(c).cast("double").alias(c) for c in cols]) \
        .dropna().cache()
    moments = encoding.fit_moments(loans, cols)
    used = [c for c in cols if moments[c][1] not in (None, 0.0)]
    scaled = loans.withColumns({f"{c}__z": encoding.standardized(F.col(c), *moments[c]) for c in used})
    vec = VectorAssembler(inputCols=[f"{c}__z" for c in used], outputCol="features").transform(scaled)
    model = BisectingKMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(vec)
    seg = model.transform(vec).select("loan_id", "segment", *cols)
    # Averages side by side read each loan once; the long form is made from one row per segment.
    means = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("loans"), *[F.avg(c).alias(c) for c in cols])
    return unpivot(means, ["segment", "loans"], cols, value_col="mean").select(
        F.col("segment").cast("int").alias("segment"), "column_name", "loans", "mean")


# Inputs of the compact job.
COMPACT_NUMERIC = ["disbursed_amount", "financed_percent", "branch_id", "manufacturer_id", "state_id",
                   "pri_balance", "pri_instalment", "delinquent_accounts_6m", "history_years", "inquiries",
                   "age_fixed", "flag_total"]
COMPACT_TEXT = ["employment_level", "risk_level"]
COMPACT_MIN_SHARE = 0.02


def _compact_inputs(loans: DataFrame) -> DataFrame:
    e = F.col("employment_type")
    return features.with_age_years(loans).withColumns({
        "financed_percent": amounts.financed_percent("disbursed_amount", "asset_cost"),
        "history_years": tenure.tenure_years("credit_history_length"),
        "flag_total": amounts.flag_total(),
        "risk_level": bureau.risk_level("bureau_description"),
        "employment_level": F.when(e.isNull() | (e == ""), F.lit("Missing")).otherwise(e),
    })


def compact_scoring_job(spark: SparkSession, folder: str, seed: int = 42, output: str | None = None,
                        stamp: str | None = None,
                        params: learners.BoostParams | None = None) -> DataFrame:
    """Short job: fourteen inputs, label-free treatment, random 80/20 check, refit on all labelled loans.

    Negative ages become the training median age; numbers that are missing
    or not finite get the training mean plus a bad-value flag; text levels
    with at least 2% of training loans get indicators. The holdout ROC area
    is logged before the refit. Writes the export with ``NA`` for missing
    values and returns ``loan_id, loan_default`` for the loans to score.
    """
    params = params or learners.BoostParams(eta=0.1, max_depth=3, subsample=0.8, colsample=0.8, nrounds=80)
    loans = stored(_compact_inputs(all_loans(spark, folder)).select("loan_id", "label", "source", "age", *COMPACT_TEXT, *[
        c for c in COMPACT_NUMERIC if c != "age_fixed"]))
    labelled = loans.where(F.col("source") == "train")
    split = sampling.random_split(labelled.select("loan_id"), "loan_id", 0.8, seed)
    loans = stored(loans.join(split, "loan_id", "left").withColumn("split", F.coalesce("split", F.lit("score"))))

    def treat(train: DataFrame, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        median_row = exact_quantiles(train, [], "age", [0.5]).first()
        median = None if median_row is None else int(round(median_row["quantile"]))
        rows = rows.withColumn("age_fixed", F.when(F.col("age") < 0, F.lit(median)).otherwise(F.col("age")))
        train = train.withColumn("age_fixed", F.when(F.col("age") < 0, F.lit(median)).otherwise(F.col("age")))
        means = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in COMPACT_NUMERIC]).first()
        total = train.count()
        kept = unpivot(train, [], COMPACT_TEXT, value_col="level", value_type="string") \
            .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n")) \
            .where(F.col("n") >= COMPACT_MIN_SHARE * total).collect()
        cols = {}
        for c in COMPACT_NUMERIC:
            x = F.col(c).cast("double")
            bad = x.isNull() | F.isnan(x)
            cols[c] = F.when(bad, F.lit(means[c])).otherwise(x)
            cols[f"{c}_isbad"] = bad.cast("double")
        for r in kept:
            cols[f"{r['column_name']}_lev_{r['level']}"] = \
                F.coalesce(F.col(r["column_name"]) == F.lit(r["level"]), F.lit(False)).cast("double")
        names = list(cols)
        out = rows.withColumns(cols)
        return VectorAssembler(inputCols=names, outputCol="features").transform(out), names

    check_train = loans.where(F.col("split") == "train")
    data, _ = treat(check_train, loans.where(F.col("split").isin("train", "holdout")))
    model = learners.fit_boosted(data.where(F.col("split") == "train"), params)
    auc = learners.holdout_auc(learners.positive_probability(model.transform(data.where(F.col("split") == "holdout"))))
    log.info("compact job holdout AUC %s", auc)
    all_train = loans.where(F.col("split").isin("train", "holdout"))
    data, _ = treat(all_train, loans)
    model = learners.fit_boosted(data.where(F.col("split") != "score"), params)
    out = learners.positive_probability(model.transform(data.where(F.col("split") == "score"))).select(
        "loan_id", F.col("score").alias("loan_default"))
    export_scores(out, models._export_folder(spark, output), "compact_scores", stamp or run_stamp(), null_value="NA")
    out.holdout_auc = auc
    return out


def metrics_at_best_cutoff(scored: DataFrame) -> dict:
    """Youden-best cutoff (``score >= cutoff`` positive) and the confusion metrics at it."""
    g = scored.withColumn("_g", F.lit(1))
    th = metrics.threshold_counts(g, ["_g"])
    best = metrics.best_by(metrics.cutoff_metrics(th, ["_g"]), ["_g"], "youden", ["cutoff"]).first()
    cut = best["cutoff"] if best else 0.5
    cm = metrics.confusion_counts(g, ["_g"], cut, inclusive=True)
    ak = metrics.accuracy_kappa(cm, ["_g"]).first()
    c = cm.first()
    auc = metrics.roc_auc(th, ["_g"]).first()["auc"]
    return {"cutoff": cut, "tn": c["tn"], "fn": c["fn"], "fp": c["fp"], "tp": c["tp"],
            "accuracy": ak["accuracy"], "kappa": ak["kappa"], "auc": auc}
