"""Lenders' CSV exports of loans, read with the declared schema.

An export is a headed CSV file or a folder of them. Text may hold commas,
quotes (doubled inside quoted fields), backslashes and line breaks. Line breaks inside text mean that each file is read by one task;
an export without them can be read by many (``breaks_in_text=False``). The header must name the columns
in their declared order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.session import cut_lineage
from lendscope.sources.intake import TYPED_COLUMNS
from lendscope.sources.tables import APPLICATION_SCHEMA, SCORING_SCHEMA, distinct_by_key, text_columns

MISFIT = "_line"


def read_export(spark: SparkSession, path: str, schema: T.StructType, blank: str = "empty",
                line_end: str = "\n", breaks_in_text: bool = True) -> tuple[DataFrame, DataFrame]:
    """The rows of one export, and the text of the lines that don't fit its columns.

    A blank number is NULL. Blank text is empty text, or NULL with
    ``blank="missing"``. All other text stays as it is. Without ``breaks_in_text``, every
    line is a row of its own, and large files are cut into parts that are read at the same time.
    """
    if blank not in ("empty", "missing"):
        raise ValueError(f"blank must be 'empty' or 'missing', not {blank!r}")
    read = (spark.read.schema(T.StructType([*schema.fields, T.StructField(MISFIT, T.StringType())]))
            .options(header=True, enforceSchema=False, multiLine=breaks_in_text, lineSep=line_end, quote='"', escape='"',
                     mode="PERMISSIVE", columnNameOfCorruptRecord=MISFIT, columnPruning=False)
            .csv(path))
    parsed = cut_lineage(read)  # both results read it
    texts = {c: F.coalesce(c, F.lit("")) if blank == "empty" else F.nullif(F.col(c), F.lit("")) for c in text_columns(schema)}
    return (parsed.where(F.col(MISFIT).isNull()).drop(MISFIT).withColumns(texts),
            parsed.where(F.col(MISFIT).isNotNull()).select(F.col(MISFIT).alias("line")))


def load_loan_exports(spark: SparkSession, labelled: str, to_score: str, blank: str = "empty",
                      line_end: str = "\n", breaks_in_text: bool = True) -> tuple[DataFrame, DataFrame]:
    """One typed row per distinct loan of both exports, and the lines that didn't fit, each with its ``source``."""
    train, odd_train = read_export(spark, labelled, APPLICATION_SCHEMA, blank, line_end, breaks_in_text)
    score, odd_score = read_export(spark, to_score, SCORING_SCHEMA, blank, line_end, breaks_in_text)
    loans = (distinct_by_key(train, ["loan_id"]).withColumn("source", F.lit("train"))
             .unionByName(distinct_by_key(score, ["loan_id"]).withColumns({"source": F.lit("score"), "label": F.lit(None).cast("int")})))
    misfits = odd_train.withColumn("source", F.lit("train")).unionByName(odd_score.withColumn("source", F.lit("score")))
    return loans.select(TYPED_COLUMNS), misfits


def load_and_keep_misfits(spark: SparkSession, labelled: str, to_score: str, misfits: str, **options) -> DataFrame:
    """The loans of both exports. Lines that don't fit are stored as Parquet in the new folder ``misfits``, with their ``source``."""
    loans, lines = load_loan_exports(spark, labelled, to_score, **options)
    lines.write.parquet(misfits)
    return loans
