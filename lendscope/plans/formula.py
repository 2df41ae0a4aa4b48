"""Sparse design matrices from a formula."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import bureau
from lendscope.plans.features import with_employment_filled
from lendscope.session import cut_lineage
from lendscope.sources.tables import all_loans

INTERCEPT = "(Intercept)"
FORMULA = "risk_level + employment_type + manufacturer_id + ltv + disbursed_amount + employment_type:ltv"


def formula_terms(loans: DataFrame, formula: str, categories: Sequence[str], known: Column, intercept: bool = True,
                  key: str = "loan_id") -> DataFrame:
    """``key, term, value`` for every term that isn't 0.

    A formula adds up columns and products (``a:b``) of columns. A number is a term of its own, 0 if missing; a category has a term for each level that rows
    marked ``known`` have, except the first level. Without an intercept, the first category of the formula keeps its first level. Levels stay in a table, so a column
    of free text may have any number of them.
    """
    parts = [[name.strip() for name in part.split(":")] for part in formula.split("+")]
    used = [c for c in dict.fromkeys(name for part in parts for name in part) if c in categories]
    for place, name in enumerate(used):
        levels = loans.where(known & F.col(name).isNotNull()).select(F.col(name).alias(f"_{name}")).distinct()
        first = levels.agg(F.min(f"_{name}")).first()[0]
        if first is not None and (intercept or place):
            levels = levels.where(F.col(f"_{name}") != F.lit(first))
        loans = loans.join(levels, F.col(name) == F.col(f"_{name}"), "left")

    def terms(name: str) -> Column:
        if name in categories:
            level = F.col(f"_{name}")
            found = F.array(F.struct(F.concat(F.lit(name), level.cast("string")).alias("term"), F.lit(1.0).alias("value")))
            return F.when(level.isNotNull(), found).otherwise(F.slice(found, 1, 0))
        return F.array(F.struct(F.lit(name).alias("term"), F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias("value")))

    def product(left: Column, right: Column) -> Column:
        return F.flatten(F.transform(left, lambda a: F.transform(right, lambda b: F.struct(
            F.concat(a.term, F.lit(":"), b.term).alias("term"), (a.value * b.value).alias("value")))))

    columns = [F.array(F.struct(F.lit(INTERCEPT).alias("term"), F.lit(1.0).alias("value")))] if intercept else []
    for first, *others in parts:
        column = terms(first)
        for name in others:
            column = product(column, terms(name))
        columns.append(column)
    return loans.select(key, F.explode(F.filter(F.concat(*columns), lambda t: t.value != 0)).alias("t")).select(key, "t.term", "t.value")


def formula_matrix(spark: SparkSession, folder: str, formula: str = FORMULA, intercept: bool = True,
                   categories: Sequence[str] = ("risk_level", "employment_type", "manufacturer_id")) -> DataFrame:
    """The design matrix of all loans in sparse form. Levels are those of labelled loans, so both kinds of loans have the same columns."""
    loans = with_employment_filled(all_loans(spark, folder)).withColumns(
        {"risk_level": bureau.risk_level("bureau_description"), "employment_type": F.col("employment_type_filled")})
    names = dict.fromkeys(name.strip() for part in formula.split("+") for name in part.split(":"))
    return formula_terms(cut_lineage(loans.select("loan_id", "source", *names)), formula, categories, F.col("source") == "train", intercept)
