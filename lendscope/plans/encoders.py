"""Encoded loan features: indicators, contrasts, polynomials, power transforms and scaling.

Every transform is fitted on labelled loans only and then applied to the
loans asked for, so a score never depends on the rows it scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import bureau
from lendscope.operators import encoding
from lendscope.operators.reshape import unpivot
from lendscope.plans import features
from lendscope.sources.tables import APPLICATION_SCHEMA, all_loans, labelled_loans, numeric_columns

# Categorical inputs of the indicator encoders.
INDICATOR_FEATURES = ["bureau_band", "employment_type_filled"]

# Inputs of the orthogonal polynomial features and their degree.
POLY_COLUMNS = ["ltv", "asset_cost", "disbursed_amount"]
POLY_DEGREE = 5

# Text inputs of the treatment plan and the smallest share a level needs to get an indicator.
TREATMENT_TEXT = ["employment_type_filled", "risk_level"]
TREATMENT_MIN_SHARE = 0.02


def _encoded_inputs(df: DataFrame) -> DataFrame:
    return features.with_bureau(features.with_employment_filled(df))


def one_hot_levels(spark: SparkSession, folder: str) -> DataFrame:
    """One 0/1 row per loan, feature and level observed in labelled loans."""
    loans = _encoded_inputs(labelled_loans(spark, folder))
    levels = encoding.fit_levels(loans, INDICATOR_FEATURES)
    return encoding.indicator_rows(loans, "loan_id", levels)


def dummy_full_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators for every fitted level but the first (by text), for all loans."""
    levels = encoding.fit_levels(_encoded_inputs(labelled_loans(spark, folder)), INDICATOR_FEATURES)
    loans = _encoded_inputs(all_loans(spark, folder))
    return encoding.indicator_rows(loans, "loan_id", {c: v[1:] for c, v in levels.items()})


def ordinal_contrasts(spark: SparkSession, folder: str) -> DataFrame:
    """Linear, quadratic, cubic and quartic contrasts of the ordered bureau band."""
    basis = encoding.orthonormal_contrasts(len(bureau.BAND_LEVELS))
    loans = features.with_bureau(labelled_loans(spark, folder))
    names = ["band_l", "band_q", "band_c", "band_4"]
    cols = []
    for j, name in enumerate(names):
        m = F.create_map(*[x for i, lv in enumerate(bureau.BAND_LEVELS)
                           for x in (F.lit(lv), F.lit(float(basis[i, j])))])
        cols.append(F.try_element_at(m, F.col("bureau_band")).alias(name))
    return loans.select("loan_id", *cols)


def orthogonal_poly(spark: SparkSession, folder: str, degree: int = POLY_DEGREE) -> DataFrame:
    """Orthonormal polynomial features of LTV, asset cost and amount, fitted on labelled loans."""
    coefs = encoding.fit_orthogonal_poly(labelled_loans(spark, folder), POLY_COLUMNS, degree)
    out = all_loans(spark, folder).select("loan_id", *POLY_COLUMNS)
    for c in POLY_COLUMNS:
        out = encoding.apply_orthogonal_poly(out, c, coefs[c], f"{c}_poly")
    return out.select("loan_id", *[f"{c}_poly{j}" for c in POLY_COLUMNS for j in range(1, degree + 1)])


def box_cox_columns() -> list[str]:
    return numeric_columns(APPLICATION_SCHEMA)


def box_cox_lambdas(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted Box-Cox power of every eligible numeric loan column."""
    return encoding.fit_box_cox(labelled_loans(spark, folder), box_cox_columns())


def box_cox_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible columns power-transformed with powers fitted on labelled loans, in long form."""
    powers = {r["column_name"]: r["lambda"] for r in box_cox_lambdas(spark, folder).collect()}
    loans = all_loans(spark, folder)
    cols = sorted(powers)
    if not cols:
        return spark.createDataFrame([], "loan_id long, column_name string, value double")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               encoding.box_cox_apply(F.col(c).cast("double"), powers[c]).alias("value"))
                      for c in cols])
    return loans.select("loan_id", F.explode(cells).alias("_c")).select("loan_id", "_c.*")


def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns centred and divided by their sample deviation, in long form."""
    loans = labelled_loans(spark, folder)
    cols = numeric_columns(APPLICATION_SCHEMA)
    moments = encoding.fit_moments(loans, cols)
    scaled = loans.select("loan_id", *[encoding.standardized(F.col(c), *moments[c]).alias(c) for c in cols])
    return unpivot(scaled, ["loan_id"], cols)


def treatment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Label-free treatment fitted on labelled loans, in long form.

    Numeric columns: NULL or non-finite values become the fitted mean of
    the finite values, with ``<col>_isbad`` flagging them. Text columns: an
    indicator ``<col>_lev_<level>`` for each level with at least 2% of the
    labelled loans.
    """
    nums = numeric_columns(APPLICATION_SCHEMA)
    train = _encoded_inputs(labelled_loans(spark, folder))

    def finite(c):
        x = F.col(c).cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)

    means = train.agg(*[F.avg(finite(c)).alias(c) for c in nums]).first()
    total = train.count()
    level_rows = unpivot(train, [], TREATMENT_TEXT, value_col="level", value_type="string") \
        .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= F.lit(TREATMENT_MIN_SHARE * total)).collect()
    kept = sorted((r["column_name"], r["level"]) for r in level_rows if r["level"] is not None)
    loans = _encoded_inputs(all_loans(spark, folder))
    cells = []
    for c in nums:
        bad = finite(c).isNull()
        cells.append(F.struct(F.lit(c).alias("column_name"),
                              F.when(bad, F.lit(means[c])).otherwise(finite(c)).cast("double").alias("value")))
        cells.append(F.struct(F.lit(f"{c}_isbad").alias("column_name"), bad.cast("double").alias("value")))
    for c, lv in kept:
        cells.append(F.struct(F.lit(f"{c}_lev_{lv}").alias("column_name"),
                              (F.coalesce(F.col(c) == F.lit(lv), F.lit(False))).cast("double").alias("value")))
    return loans.select("loan_id", F.explode(F.array(*cells)).alias("_c")).select("loan_id", "_c.*")


def principal_components(spark: SparkSession, folder: str, variance_cap: float = 0.9) -> DataFrame:
    """Eigenvalues of the correlation matrix of complete numeric rows, with shares and the 90% cut.

    The correlation matrix is computed distributed by Spark ML; only the
    p x p matrix reaches the driver for the eigen decomposition.
    """
    cols = numeric_columns(APPLICATION_SCHEMA)
    loans = labelled_loans(spark, folder).select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    spread = loans.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first()
    used = [c for c in cols if spread[c] is not None and spread[c] > 0]
    vec = VectorAssembler(inputCols=used, outputCol="features").transform(loans).select("features")
    corr = Correlation.corr(vec, "features").first()[0].toArray()
    values = np.sort(np.linalg.eigvalsh(corr))[::-1]
    share = values / values.sum()
    cum = np.cumsum(share)
    first_reach = int(np.argmax(cum >= variance_cap - 1e-12)) + 1
    rows = [(i + 1, float(v), float(s), float(c), (i + 1) <= first_reach)
            for i, (v, s, c) in enumerate(zip(values, share, cum))]
    return spark.createDataFrame(rows, "component int, variance double, share double, cumulative_share double, "
                                       "kept boolean")
