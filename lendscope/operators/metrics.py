"""Evaluation of scores against 0/1 labels, per group (for example per run).

Curve metrics need running counts of positives and negatives as the cutoff
falls. Scores are first counted per distinct value, then running counts are
taken with the bucketed prefix sums of :mod:`running`, so a group holding a
third of all scores is still spread over many tasks. Every metric below is
then a plain aggregation over the table of distinct cutoffs.

Conventions: the positive label is 1 unless given; a searched cutoff calls
a row positive when ``score >= cutoff``, a fixed decision rule uses
``score > cutoff``; a zero divisor gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.running import BUCKET, prefix_sums, with_value_buckets
from lendscope.session import cut_lineage


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def confusion_counts(scored: DataFrame, group_cols: Sequence[str], cutoff: float = 0.5,
                     positive: int = 1, inclusive: bool = False, score_col: str = "score",
                     label_col: str = "label") -> DataFrame:
    """``group_cols, tp, fp, tn, fn`` at a cutoff; empty cells are 0."""
    s, y = F.col(score_col), F.col(label_col)
    called = (s >= cutoff) if inclusive else (s > cutoff)
    actual = y == positive
    return scored.groupBy(*group_cols).agg(
        F.count_if(called & actual).alias("tp"), F.count_if(called & ~actual).alias("fp"),
        F.count_if(~called & ~actual).alias("tn"), F.count_if(~called & actual).alias("fn"))


def kappa_expr(tp: Column, fp: Column, tn: Column, fn: Column) -> Column:
    """Cohen's kappa from the four counts; NULL when a divisor is 0."""
    n = (tp + fp + tn + fn).cast("double")
    po = _div(tp + tn, n)
    pe = _div((tp + fp).cast("double") * (tp + fn) + (fn + tn).cast("double") * (fp + tn), n * n)
    return _div(po - pe, 1.0 - pe)


def accuracy_kappa(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``group_cols, n, accuracy, kappa, no_information_rate`` from confusion counts."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    return counts.select(*group_cols, n.alias("n"), _div(tp + tn, n).alias("accuracy"),
                         kappa_expr(tp, fp, tn, fn).alias("kappa"),
                         _div(F.greatest(tp + fn, fp + tn), n).alias("no_information_rate"))


def class_metrics(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The eleven per-class rates from confusion counts."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    sens = _div(tp, tp + fn)
    spec = _div(tn, tn + fp)
    prec = _div(tp, tp + fp)
    f1 = _div(2.0 * prec * sens, prec + sens)
    return counts.select(
        *group_cols, sens.alias("sensitivity"), spec.alias("specificity"), prec.alias("pos_pred_value"),
        _div(tn, tn + fn).alias("neg_pred_value"), prec.alias("precision"), sens.alias("recall"),
        f1.alias("f1"), _div(tp + fn, n).alias("prevalence"), _div(tp, n).alias("detection_rate"),
        _div(tp + fp, n).alias("detection_prevalence"), ((sens + spec) / 2.0).alias("balanced_accuracy"))


def threshold_counts(scored: DataFrame, group_cols: Sequence[str], positive: int = 1,
                     score_col: str = "score", label_col: str = "label", buckets: int = 64,
                     materialize: bool = False) -> DataFrame:
    """One row per group and distinct score, highest score first.

    Columns: ``group_cols, cutoff, pos, neg`` (rows at that score), ``tp, fp``
    (rows with ``score >= cutoff``), ``P, N`` (group totals). The per-score
    counts feed the bucket bounds and every part of the running total; with
    ``materialize`` they are checkpointed once to the shared checkpoint
    folder, so a large scored input is scanned and joined only once.
    """
    g = list(group_cols)
    y = F.col(label_col) == positive
    per_score = scored.groupBy(*g, F.col(score_col).cast("double").alias("cutoff")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))
    if materialize:
        per_score = cut_lineage(per_score)
    per_score = with_value_buckets(per_score, g, "cutoff", buckets=buckets, descending=True)
    rows, _ = prefix_sums(per_score, g, [F.col("cutoff").desc()], ["pos", "neg"])
    return rows.select(*g, "cutoff", "pos", "neg", F.col("pos_cum").alias("tp"), F.col("neg_cum").alias("fp"),
                       F.col("pos_total").alias("P"), F.col("neg_total").alias("N")).drop(BUCKET)


def roc_points(thresholds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``group_cols, cutoff, tpr, fpr`` with the starting point (NULL cutoff, 0, 0)."""
    pts = thresholds.select(*group_cols, "cutoff", _div(F.col("tp"), F.col("P")).alias("tpr"),
                            _div(F.col("fp"), F.col("N")).alias("fpr"))
    start = thresholds.groupBy(*group_cols).agg(F.max("P").alias("P"), F.max("N").alias("N")).select(
        *group_cols, F.lit(None).cast("double").alias("cutoff"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"), F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"))
    return pts.unionByName(start)


def roc_auc(thresholds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``group_cols, auc, positives, negatives``: P(positive outranks negative), ties half."""
    above = F.col("tp") - F.col("pos")
    return thresholds.groupBy(*group_cols).agg(
        F.sum(F.col("neg").cast("double") * (above.cast("double") + F.col("pos") / 2.0)).alias("_s"),
        F.max("P").alias("positives"), F.max("N").alias("negatives")).select(
        *group_cols, _div(F.col("_s"), F.col("positives").cast("double") * F.col("negatives")).alias("auc"),
        "positives", "negatives")


def pr_auc(thresholds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``group_cols, pr_auc``: area under precision-recall with Davis-Goadrich interpolation.

    Between neighbouring cutoffs false positives grow linearly with true
    positives; precision ``t / (a t + b)`` is integrated in closed form over
    each segment.
    """
    tp_b, fp_b = F.col("tp").cast("double"), F.col("fp").cast("double")
    tp_a, fp_a = tp_b - F.col("pos"), fp_b - F.col("neg")
    dtp = tp_b - tp_a
    slope = _div(fp_b - fp_a, dtp)
    a = 1.0 + slope
    b = fp_a - slope * tp_a
    curved = dtp / a - (b / (a * a)) * (F.ln(a * tp_b + b) - F.ln(a * tp_a + b))
    seg = F.when(dtp <= 0, F.lit(0.0)).when(F.abs(b) == 0, dtp / a).otherwise(curved)
    return thresholds.groupBy(*group_cols).agg(F.sum(seg).alias("_s"), F.max("P").alias("_P")).select(
        *group_cols, F.when(F.col("_P") > 0, F.col("_s") / F.col("_P")).alias("pr_auc"))


def cutoff_metrics(thresholds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per candidate cutoff (``score >= cutoff`` positive): sensitivity, specificity, youden, kappa."""
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("P") - tp, F.col("N") - fp
    sens, spec = _div(tp, F.col("P")), _div(tn, F.col("N"))
    return thresholds.select(*group_cols, "cutoff", sens.alias("sensitivity"), spec.alias("specificity"),
                             (sens + spec - 1.0).alias("youden"), kappa_expr(tp, fp, tn, fn).alias("kappa"))


def best_by(df: DataFrame, group_cols: Sequence[str], metric: str, value_cols: Sequence[str]) -> DataFrame:
    """Row with the highest ``metric`` per group, the lowest cutoff on a tie."""
    pick = F.max_by(F.struct(*value_cols), F.struct(F.col(metric), -F.col("cutoff")))
    return df.where(F.col(metric).isNotNull()).groupBy(*group_cols).agg(pick.alias("_b")) \
        .select(*group_cols, "_b.*")


def log_loss_terms(score: Column, label: Column, eps: float = 1e-15) -> Column:
    p = F.least(F.greatest(score.cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    y = label.cast("double")
    return -(y * F.ln(p) + (1.0 - y) * F.ln(1.0 - p))
