import pytest

from lendscope.plans import scores
from tests.conftest import data_dir

JOBS = ["score_export", "label_export", "apply_threshold", "confusion_matrix", "accuracy_kappa", "class_metrics",
        "roc_curve", "roc_auc", "pr_curve_area", "best_cutoff_youden", "best_cutoff_kappa", "error_logloss",
        "score_distribution", "compare_runs", "score_calibration", "score_stability"]


def test_exports_write_one_csv_with_a_header(spark, scratch_dir):
    out = scores.score_export(spark, data_dir(), output=f"{scratch_dir}/csv", stamp="x")
    read = spark.read.option("header", True).csv(f"{scratch_dir}/csv/scores_run1_x")
    assert read.columns == ["UniqueID", "loan_default"]
    assert read.count() == out.count() > 0
    assert len(read.inputFiles()) == 1
