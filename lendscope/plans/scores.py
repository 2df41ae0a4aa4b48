"""Jobs over stored model scores: exports, decisions and evaluation per scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.operators import metrics
from lendscope.operators.quantiles import quantile_columns
from lendscope.operators.running import prefix_sums, with_value_buckets
from lendscope.session import cut_lineage
from lendscope.sources.exports import export_scores, new_export_folder
from lendscope.sources.tables import labelled_loans, read_table

# Decision cutoffs the studies compared.
DECISION_CUTOFFS = [0.15, 0.2, 0.26, 0.3288902, 0.35, 0.5]

RUN = ["run_id"]


def latest_scores(score_runs: DataFrame) -> DataFrame:
    """One row per (run, loan): the latest ``scored_at`` wins, then the higher score.

    A NULL score loses to any number at the same time. Exact repeated rows
    collapse in the same aggregation, which partially aggregates map-side.
    """
    best = F.max_by(F.struct("model", "score", "scored_at"), F.struct("scored_at", "score"))
    return score_runs.groupBy("run_id", "loan_id").agg(best.alias("_w")) \
        .select("run_id", "loan_id", "_w.model", "_w.score", "_w.scored_at")


def run_scores(spark: SparkSession, folder: str) -> DataFrame:
    return latest_scores(read_table(spark, folder, "score_runs"))


def scored_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Latest non-NULL score per run and loan with the loan's label; unlabelled rows left out."""
    labels = labelled_loans(spark, folder).select("loan_id", "label").where(F.col("label").isNotNull())
    scores = run_scores(spark, folder).where(F.col("score").isNotNull())
    return scores.join(labels, "loan_id")


def score_export(spark: SparkSession, folder: str, run_id: int = 1, output: str | None = None,
                 stamp: str | None = None) -> DataFrame:
    """One run's scores as ``UniqueID, loan_default``, written as a stamped CSV below ``output`` or the shared export folder."""
    out = run_scores(spark, folder).where(F.col("run_id") == run_id).select(
        F.col("loan_id").alias("UniqueID"), F.col("score").alias("loan_default"))
    export_scores(out, output or new_export_folder(spark), f"scores_run{run_id}", stamp)
    return out


def label_export(spark: SparkSession, folder: str, run_id: int = 1, cutoff: float = 0.5,
                 output: str | None = None, stamp: str | None = None) -> DataFrame:
    """One run's 0/1 decisions (score strictly above ``cutoff``), written as :func:`score_export` writes scores."""
    out = run_scores(spark, folder).where(F.col("run_id") == run_id).select(
        F.col("loan_id").alias("UniqueID"), (F.col("score") > cutoff).cast("int").alias("loan_default"))
    export_scores(out, output or new_export_folder(spark), f"decisions_run{run_id}", stamp)
    return out


def apply_threshold(spark: SparkSession, folder: str, cutoffs=DECISION_CUTOFFS) -> DataFrame:
    """0/1 decisions per run, loan and cutoff; NULL score gives NULL."""
    cuts = F.explode(F.array(*[F.lit(float(c)) for c in cutoffs])).alias("cutoff")
    return run_scores(spark, folder).select("run_id", "loan_id", "score", cuts).select(
        "run_id", "loan_id", "cutoff", (F.col("score") > F.col("cutoff")).cast("int").alias("decision"))


def confusion_matrix(spark: SparkSession, folder: str, cutoff: float = 0.5) -> DataFrame:
    """tp, fp, tn, fn per run at ``cutoff`` (score strictly above is positive)."""
    return metrics.confusion_counts(scored_labels(spark, folder), RUN, cutoff)


def accuracy_kappa(spark: SparkSession, folder: str, cutoff: float = 0.5) -> DataFrame:
    """Accuracy, Cohen's kappa and no-information rate per run."""
    return metrics.accuracy_kappa(confusion_matrix(spark, folder, cutoff), RUN)


def class_metrics(spark: SparkSession, folder: str, cutoff: float = 0.5) -> DataFrame:
    """Eleven per-class rates per run, label 1 positive."""
    return metrics.class_metrics(confusion_matrix(spark, folder, cutoff), RUN)


def _thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.threshold_counts(scored_labels(spark, folder), RUN, materialize=True)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """True and false positive rate at every distinct score per run, with the (0, 0) start."""
    return metrics.roc_points(_thresholds(spark, folder), RUN)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area per run, ties counted half, with class counts."""
    return metrics.roc_auc(_thresholds(spark, folder), RUN)


def pr_curve_area(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolated precision-recall area per run."""
    return metrics.pr_auc(_thresholds(spark, folder), RUN)


def best_cutoff_youden(spark: SparkSession, folder: str) -> DataFrame:
    """Cutoff with the highest sensitivity + specificity - 1 per run, lowest on a tie."""
    per_cut = metrics.cutoff_metrics(_thresholds(spark, folder), RUN)
    return metrics.best_by(per_cut, RUN, "youden", ["cutoff", "youden", "sensitivity", "specificity"])


def best_cutoff_kappa(spark: SparkSession, folder: str) -> DataFrame:
    """Kappa at every candidate cutoff per run, the best one flagged."""
    per_cut = metrics.cutoff_metrics(_thresholds(spark, folder), RUN).select("run_id", "cutoff", "kappa").cache()
    best = metrics.best_by(per_cut, RUN, "kappa", ["cutoff"]).withColumnRenamed("cutoff", "_best")
    return per_cut.join(best, RUN, "left").select(
        "run_id", "cutoff", "kappa", F.coalesce(F.col("cutoff") == F.col("_best"), F.lit(False)).alias("best"))


def error_logloss(spark: SparkSession, folder: str) -> DataFrame:
    """Error rate at 0.5 and clipped cross-entropy per run."""
    s = scored_labels(spark, folder)
    wrong = (F.col("score") > 0.5).cast("int") != F.col("label")
    return s.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(wrong.cast("double")).alias("error"),
        F.avg(metrics.log_loss_terms(F.col("score"), F.col("label"))).alias("logloss"))


def score_distribution(spark: SparkSession, folder: str, cutoff: float = 0.5) -> DataFrame:
    """Six-number summary of scores and share of decisions above ``cutoff`` per run."""
    scores = run_scores(spark, folder)
    base = scores.groupBy("run_id").agg(
        F.first("model").alias("model"), F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("score").isNull()).alias("nulls"), F.min("score").alias("min"),
        F.avg("score").alias("mean"), F.max("score").alias("max"),
        F.avg(F.when(F.col("score").isNotNull(), (F.col("score") > cutoff).cast("double"))).alias("positive_share"))
    q = quantile_columns(scores, RUN, "score", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return base.join(q, RUN, "left").select("run_id", "model", "loans", "nulls", "min", "q1", "median", "mean",
                                            "q3", "max", "positive_share")


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs side by side on the loans every run scored: AUC, log loss, decision share and rank."""
    runs = read_table(spark, folder, "score_runs").select("run_id").distinct()
    n_runs = runs.count()
    scored = scored_labels(spark, folder)
    common = scored.groupBy("loan_id").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") == n_runs) \
        .select("loan_id")
    kept = scored.join(common, "loan_id").cache()
    auc = metrics.roc_auc(metrics.threshold_counts(kept, RUN), RUN).select("run_id", "auc")
    other = kept.groupBy("run_id").agg(
        F.first("model").alias("model"), F.count(F.lit(1)).alias("loans"),
        F.avg(metrics.log_loss_terms(F.col("score"), F.col("label"))).alias("logloss"),
        F.avg((F.col("score") > 0.5).cast("double")).alias("positive_share"))
    # One row per run: the ranking window runs over the run table only.
    out = other.join(auc, RUN)
    return out.select("run_id", "model", "loans", "auc", "logloss", "positive_share",
                      F.rank().over(Window.orderBy(F.col("auc").desc_nulls_last())).cast("int").alias("rank"))


def usable_scores(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The latest score per run and loan of a score table, with NaN as NULL."""
    rows = read_table(spark, folder, table)
    return latest_scores(rows.withColumn("score", F.when(~F.isnan("score"), F.col("score"))))


def _tenth(lower, total):
    """1 + floor(10 x ``lower`` / ``total``) in whole numbers."""
    return F.expr(f"cast(1 + (10 * ({lower})) div {total} as int)")


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score against observed default rate per score decile of each run.

    A loan's decile follows from the share of the run's loans with a lower
    score, so equal scores share one. Loans are counted per distinct score
    first; the running counts then work on those.
    """
    labels = labelled_loans(spark, folder).select("loan_id", "label")
    scored = usable_scores(spark, folder, "score_runs").where(F.col("score").isNotNull()).join(labels, "loan_id")
    per_score = cut_lineage(scored.groupBy("run_id", "score").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("defaults")))
    rows, _ = prefix_sums(with_value_buckets(per_score, RUN, "score"), RUN, [F.col("score")], ["n"])
    return rows.groupBy("run_id", _tenth("n_cum - n", "n_total").alias("decile")).agg(
        F.sum("n").alias("loans"), F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_score"), F.sum("defaults").alias("defaults"),
    ).withColumn("default_rate", F.col("defaults") / F.col("loans"))


def score_stability(spark: SparkSession, folder: str, limit: float = 0.25) -> DataFrame:
    """Population stability index of each run between labelled loans and loans to score.

    The run's scores of labelled loans set ten bins of about equal size; the
    index adds up how far the shares of the new scores depart from them. It
    is NULL for a run that lacks scores on either side.
    """
    sides = [usable_scores(spark, folder, table).select("run_id", "score", F.lit(base).alias("base"))
             for table, base in (("score_runs", 1), ("export_scores", 0))]
    per_score = cut_lineage(sides[0].unionByName(sides[1]).groupBy("run_id", "score").agg(
        F.sum("base").alias("base"), F.sum(1 - F.col("base")).alias("new")))
    known = F.col("score").isNotNull()
    runs = per_score.groupBy("run_id").agg(
        F.sum(F.when(known, F.col("base")).otherwise(0)).alias("base_loans"),
        F.sum(F.when(known, F.col("new")).otherwise(0)).alias("new_loans"))
    rows, _ = prefix_sums(with_value_buckets(per_score.where(known), RUN, "score"), RUN, [F.col("score")], ["base", "new"])
    bins = rows.where((F.col("base_total") > 0) & (F.col("new_total") > 0)).groupBy(
        "run_id", F.least(F.lit(10), _tenth("base_cum - base", "base_total")).alias("bin")).agg(
        F.greatest(F.sum("base") / F.max("base_total"), F.lit(0.0001)).alias("p"),
        F.greatest(F.sum("new") / F.max("new_total"), F.lit(0.0001)).alias("q"))
    index = bins.groupBy("run_id").agg(F.sum((F.col("q") - F.col("p")) * F.ln(F.col("q") / F.col("p"))).alias("psi"))
    return runs.join(index, "run_id", "left").withColumn("drifted", F.col("psi") >= limit)
