"""How the loans to score differ from the labelled ones, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.running import prefix_sums, with_value_buckets
from lendscope.session import cut_lineage
from lendscope.sources.tables import APPLICATION_SCHEMA, all_loans, numeric_columns, text_columns

# Text columns with few enough levels for a stability index.
LEVEL_COLUMNS = ["employment_type", "bureau_description"]


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and unseen shares and the population stability index of every input column.

    ``base`` are labelled loans, ``new`` those to score. ``unseen_share`` counts new loans whose value no base loan has. The index compares ten
    bins of about equal size, or the levels of a text column, with missing values as one more bin; it is NULL for IDs, dates and tenures.
    Equal cells are counted before they leave a task, and running totals place each value in its bin, so no column is held by one task.
    """
    numbers, texts = numeric_columns(APPLICATION_SCHEMA), text_columns(APPLICATION_SCHEMA)
    cells = F.explode(F.array(
        *(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text")) for c in numbers),
        *(F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in texts)))
    is_base = (F.col("source") == "train").cast("long")
    values = cut_lineage(all_loans(spark, folder).select(is_base.alias("is_base"), cells.alias("cell")).groupBy("cell.column_name", "cell.number", "cell.text").agg(
        F.sum("is_base").alias("base"), F.sum(1 - F.col("is_base")).alias("new")))

    missing = F.col("number").isNull() & F.col("text").isNull()
    share = lambda rows, name: F.try_divide(F.coalesce(F.sum(F.when(rows, F.col(name))), F.lit(0)), F.sum(name))
    columns = values.groupBy("column_name").agg(
        share(missing, "base").alias("base_null_share"), share(missing, "new").alias("new_null_share"),
        share(~missing & (F.col("base") == 0), "new").alias("unseen_share"), F.sum("base").alias("base_loans"), F.sum("new").alias("new_loans"))

    by_size = [c for c in numbers if not c.endswith("_id")]
    ranked, _ = prefix_sums(with_value_buckets(values.where(F.col("column_name").isin(by_size) & F.col("number").isNotNull()), ["column_name"], "number"),
                            ["column_name"], [F.col("number")], ["base"])
    tenth = F.coalesce(F.expr("least(10, 1 + try_divide(10 * (base_cum - base), base_total))").cast("int"), F.lit(1))
    levels = values.where(F.col("column_name").isin(*LEVEL_COLUMNS) | (F.col("column_name").isin(by_size) & missing))
    bins = (ranked.select("column_name", tenth.cast("string").alias("bin"), "base", "new")
            .unionByName(levels.select("column_name", F.concat(F.lit("="), "text").alias("bin"), "base", "new"))
            .groupBy("column_name", "bin").agg(F.sum("base").alias("base"), F.sum("new").alias("new")).join(columns, "column_name"))
    p, q = (F.greatest(F.try_divide(F.col(n), F.col(f"{n}_loans")), F.lit(0.0001)) for n in ("base", "new"))
    index = bins.groupBy("column_name").agg(F.sum((q - p) * F.ln(q / p)).alias("psi"))
    return columns.join(index, "column_name", "left").select("column_name", "base_null_share", "new_null_share", "unseen_share", "psi")
