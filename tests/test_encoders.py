import numpy as np
import pytest
from lendscope.plans import encoders
from tests.conftest import data_dir

JOBS = ["one_hot_levels", "dummy_full_rank", "ordinal_contrasts", "box_cox_lambdas", "box_cox_apply",
        "standardize_columns", "treatment_plan"]


def test_orthogonal_poly_is_orthonormal_on_labelled_loans(spark):
    folder = data_dir("sf0.01")
    out = encoders.orthogonal_poly(spark, folder)
    labelled = spark.read.parquet(f"{folder}/loan_applications.parquet").select("loan_id").distinct()
    pdf = out.join(labelled, "loan_id").toPandas()
    for c in encoders.POLY_COLUMNS:
        m = pdf[[f"{c}_poly{j}" for j in range(1, 6)]].dropna().to_numpy()
        assert np.allclose(m.T @ m, np.eye(5), atol=1e-6)
        assert np.allclose(m.sum(axis=0), 0.0, atol=1e-6)


def test_principal_components_shares(spark):
    pc = encoders.principal_components(spark, data_dir("sf0.01")).toPandas()
    assert pc["component"].tolist() == list(range(1, len(pc) + 1))
    assert np.isclose(pc["share"].sum(), 1.0)
    assert np.isclose(pc["variance"].sum(), len(pc))
    assert (np.diff(pc["variance"]) <= 1e-12).all()
    first = int(np.argmax(pc["cumulative_share"].to_numpy() >= 0.9 - 1e-12)) + 1
    assert pc["kept"].tolist() == [i < first for i in range(len(pc))]
