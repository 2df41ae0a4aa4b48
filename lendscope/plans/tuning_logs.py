"""Jobs over stored tuning results: trial log, per-round summaries, leaderboards."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.operators import metrics
from lendscope.session import checkpoint_root
from lendscope.sources.tables import distinct_by_key, read_table
from lendscope.sources.trial_log import append_trials, read_trials


def trials(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_by_key(read_table(spark, folder, "tuning_trials"), ["trial_id"])


def rounds(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_by_key(read_table(spark, folder, "tuning_rounds"), ["trial_id", "iter"])


def trial_log_append(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    """Append the trial table to a trial log twice, as a restarted batch would, and read the log back.

    The second append adds nothing: appends skip trial IDs already stored.
    Without ``log_path`` a new log is made below the shared checkpoint folder.
    """
    path = log_path or f"{checkpoint_root(spark)}/trial_log_{uuid.uuid4().hex}"
    batch = read_table(spark, folder, "tuning_trials")
    append_trials(spark, batch, path)
    append_trials(spark, batch, path)
    return read_trials(spark, path)


def trial_round_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per trial: rounds, mean train and test AUC, test range and two overfit gaps."""
    return rounds(spark, folder).groupBy("trial_id").agg(
        F.count(F.lit(1)).alias("rounds"), F.avg("train_auc_mean").alias("train_mean"),
        F.avg("test_auc_mean").alias("test_mean"), F.min("test_auc_mean").alias("test_min"),
        F.max("test_auc_mean").alias("test_max"),
    ).withColumns({"gap_mean": F.col("train_mean") - F.col("test_mean"),
                   "gap_min": F.col("train_mean") - F.col("test_min")})


def best_round(spark: SparkSession, folder: str) -> DataFrame:
    """Per trial, the first round with the highest mean test AUC."""
    best = F.max_by(F.struct("iter", "test_auc_mean"), F.struct(F.col("test_auc_mean"), -F.col("iter")))
    return rounds(spark, folder).where(F.col("test_auc_mean").isNotNull()).groupBy("trial_id") \
        .agg(best.alias("_b")).select("trial_id", F.col("_b.iter").alias("best_iter"),
                                      F.col("_b.test_auc_mean").alias("best_test_auc"))


def learning_curve_long(spark: SparkSession, folder: str) -> DataFrame:
    """The evaluation log as one row per trial, round, split and statistic."""
    parts = [("train", "mean", "train_auc_mean"), ("train", "std", "train_auc_std"),
             ("test", "mean", "test_auc_mean"), ("test", "std", "test_auc_std")]
    cells = F.array(*[F.struct(F.lit(s).alias("split"), F.lit(t).alias("stat"), F.col(c).alias("value"))
                      for s, t, c in parts])
    return rounds(spark, folder).select("trial_id", "iter", F.explode(cells).alias("_c")) \
        .select("trial_id", "iter", "_c.*")


def trial_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion-derived metrics recomputed from each trial's own counts."""
    t = trials(spark, folder).where(F.col("tp").isNotNull() & F.col("fp").isNotNull() & F.col("tn").isNotNull()
                                    & F.col("fn").isNotNull())
    ak = metrics.accuracy_kappa(t, ["trial_id"]).select("trial_id", "accuracy", "kappa")
    cm = metrics.class_metrics(t, ["trial_id"]).select("trial_id", "sensitivity", "specificity", "precision", "f1",
                                                       "balanced_accuracy")
    return ak.join(cm, "trial_id")


def trial_leaderboard(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Best ``k`` trials by holdout AUC, by accuracy and by smallest overfit gap.

    Each board is an ordered ``limit``, which Spark runs as a per-task top-k
    followed by one small merge.
    """
    t = trials(spark, folder).where(F.col("holdout_auc").isNotNull())
    acc = F.try_divide((F.col("tp") + F.col("tn")).cast("double"),
                       (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).cast("double"))
    gaps = trial_round_summary(spark, folder).select("trial_id", "gap_mean")
    boards = [
        ("holdout_auc", t.select("trial_id", F.col("holdout_auc").alias("value")), False),
        ("accuracy", t.select("trial_id", acc.alias("value")).where(F.col("value").isNotNull()), False),
        ("overfit_gap", t.join(gaps, "trial_id").select("trial_id", F.col("gap_mean").alias("value")), True),
    ]
    out = None
    for name, df, ascending in boards:
        order = F.col("value").asc() if ascending else F.col("value").desc()
        top = df.orderBy(order, F.col("trial_id")).limit(k)
        ranked = top.select(F.lit(name).alias("metric"),
                            F.row_number().over(Window.orderBy(order, F.col("trial_id"))).cast("int").alias("rank"),
                            "trial_id", "value")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def search_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Best holdout AUC so far, trial by trial, per search run.

    The window is per run over the trial table, which holds thousands of
    rows at most; failed trials keep their place without changing the best.
    """
    order = Window.partitionBy("run_id").orderBy("started_at", "trial_id")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return trials(spark, folder).select(
        "trial_id", "run_id", F.row_number().over(order).cast("int").alias("seq"), "holdout_auc",
        F.max("holdout_auc").over(running).alias("best_so_far"))
