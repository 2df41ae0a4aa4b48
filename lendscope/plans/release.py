"""Release of stored scores, and tests of how accurate each run is."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.plans.scores import confusion_matrix, roc_auc, score_stability, usable_scores
from lendscope.session import cut_lineage
from lendscope.sources.exports import export_scores, new_export_folder
from lendscope.sources.tables import read_table


def score_release_job(spark: SparkSession, folder: str, output: str | None = None, stamp: str | None = None) -> DataFrame:
    """One default probability for every loan to score, from the best run that hasn't drifted: ``loan_id, run_id, loan_default``.

    Runs with a ROC area and a stable score distribution are released. A loan takes its score from the released run with the highest area (lowest ID on a tie) that
    has one for it, else it has none. Writes the scores (``UniqueID, loan_default``, ``NA`` for none) and a report of every run as CSV files below ``output`` or the
    shared export folder.
    """
    runs = read_table(spark, folder, "score_runs").select("run_id").distinct()
    report = cut_lineage(runs.join(roc_auc(spark, folder).select("run_id", "auc"), "run_id", "left")
                         .join(score_stability(spark, folder).select("run_id", "psi", "drifted"), "run_id", "left")
                         .select("run_id", "auc", "psi", F.coalesce(~F.col("drifted") & F.col("auc").isNotNull(), F.lit(False)).alias("released")))
    scores = usable_scores(spark, folder, "export_scores").where(F.col("score").isNotNull()).join(report.where("released"), "run_id")
    best = scores.groupBy("loan_id").agg(F.max_by(F.struct("run_id", "score"), F.struct("auc", -F.col("run_id"))).alias("best"))
    loans = read_table(spark, folder, "loan_scoring").select("loan_id").distinct()
    out = cut_lineage(loans.join(best, "loan_id", "left").select("loan_id", "best.run_id", F.col("best.score").alias("loan_default")))
    target = output or new_export_folder(spark)
    export_scores(out.select(F.col("loan_id").alias("UniqueID"), "loan_default"), target, "released_scores", stamp, null_value="NA")
    export_scores(report, target, "released_runs", stamp)
    return out


def beta_share(a: float, b: float, x: float) -> float:
    """The regularised incomplete beta function, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - beta_share(b, a, 1 - x)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    tiny = 1e-300
    upper, lower, value, k = 1.0, 1 / ((1 - (a + b) * x / (a + 1)) or tiny), 1.0, 0
    value = lower
    while k < 10_000_000:
        k += 1
        before = value
        for factor in (k * (b - k) * x / ((a + 2 * k - 1) * (a + 2 * k)), -(a + k) * (a + b + k) * x / ((a + 2 * k) * (a + 2 * k + 1))):
            lower = 1 / ((1 + factor * lower) or tiny)
            upper = (1 + factor / upper) or tiny
            value *= upper * lower
        if abs(value - before) <= 1e-15 * abs(value):
            break
    return front * value


def at_least(successes: int, draws: int, chance: float) -> float:
    """The probability of ``successes`` or more among ``draws`` that each succeed with ``chance``."""
    return 1.0 if successes <= 0 else 0.0 if successes > draws else beta_share(successes, draws - successes + 1, chance)


def chance_where(probability: float, successes: int, draws: int) -> float:
    """The chance at which ``successes`` or more have the given probability."""
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if at_least(successes, draws, middle) < probability else (low, middle)
    return (low + high) / 2


def accuracy_test(tp: int, fp: int, tn: int, fn: int) -> dict:
    """Accuracy with its exact 95 % interval, the test against always guessing the larger class, and McNemar's test."""
    n, right = tp + fp + tn + fn, tp + tn
    guess = max(tp + fn, fp + tn) / n
    shown = lambda p: 0.0 if p < 1e-12 else p
    uneven = max(0, abs(fp - fn) - 1) ** 2 / (fp + fn) if fp + fn else None
    return {"n": n, "accuracy": right / n, "accuracy_low": chance_where(0.025, right, n) if right else 0.0,
            "accuracy_high": chance_where(0.975, right + 1, n) if right < n else 1.0, "no_information_rate": guess,
            "accuracy_p_value": shown(at_least(right, n, guess)),
            "mcnemar_p_value": None if uneven is None else shown(math.erfc(math.sqrt(uneven / 2)))}


def accuracy_tests(spark: SparkSession, folder: str, cutoff: float = 0.5) -> DataFrame:
    """:func:`accuracy_test` of every scoring run at ``cutoff``. Runs without labelled scores have no row."""
    def test(batches):
        for pdf in batches:
            yield pd.DataFrame([{"run_id": r.run_id, **accuracy_test(r.tp, r.fp, r.tn, r.fn)} for r in pdf.itertuples()], columns=names)

    names = ["run_id", "n", "accuracy", "accuracy_low", "accuracy_high", "no_information_rate", "accuracy_p_value", "mcnemar_p_value"]
    counts = confusion_matrix(spark, folder, cutoff).select("run_id", "tp", "fp", "tn", "fn").where("tp + fp + tn + fn > 0")
    return counts.mapInPandas(test, "run_id long, n long, " + ", ".join(f"{c} double" for c in names[2:]))
