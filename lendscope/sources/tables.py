"""Declared schemas and readers for the loan tables.

Every reader passes an explicit schema, so no job depends on inference and
a file that drifts from the declared schema fails at scan time. Readers select only
what the caller needs later; Catalyst prunes the Parquet scan to those
columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()

# Loan columns in file order, without the label.
LOAN_FIELDS = [
    ("loan_id", _L), ("disbursed_amount", _L), ("asset_cost", _L), ("ltv", _D),
    ("branch_id", _L), ("supplier_id", _L), ("manufacturer_id", _L), ("pincode_id", _L),
    ("state_id", _L), ("employee_id", _L), ("date_of_birth", _S), ("disbursal_date", _S),
    ("employment_type", _S), ("mobile_flag", _I), ("aadhar_flag", _I), ("pan_flag", _I),
    ("voter_id_flag", _I), ("driving_flag", _I), ("passport_flag", _I), ("bureau_score", _I),
    ("bureau_description", _S), ("pri_accounts", _I), ("pri_active_accounts", _I),
    ("pri_overdue_accounts", _I), ("pri_balance", _L), ("pri_sanctioned", _L),
    ("pri_disbursed", _L), ("sec_accounts", _I), ("sec_active_accounts", _I),
    ("sec_overdue_accounts", _I), ("sec_balance", _L), ("sec_sanctioned", _L),
    ("sec_disbursed", _L), ("pri_instalment", _L), ("sec_instalment", _L),
    ("new_accounts_6m", _I), ("delinquent_accounts_6m", _I), ("average_account_age", _S),
    ("credit_history_length", _S), ("inquiries", _I),
]

SCORING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOAN_FIELDS])
APPLICATION_SCHEMA = T.StructType(SCORING_SCHEMA.fields + [T.StructField("label", _I, True)])

SCORE_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", _L), T.StructField("model", _S), T.StructField("loan_id", _L),
    T.StructField("score", _D), T.StructField("scored_at", _TS),
])

TRIAL_SCHEMA = T.StructType([
    T.StructField("trial_id", _L), T.StructField("run_id", _L), T.StructField("search", _S),
    T.StructField("started_at", _TS), T.StructField("eta", _D), T.StructField("max_depth", _I),
    T.StructField("min_child_weight", _D), T.StructField("subsample", _D),
    T.StructField("colsample_bylevel", _D), T.StructField("gamma", _D), T.StructField("alpha", _D),
    T.StructField("lambda", _D), T.StructField("max_delta_step", _D),
    T.StructField("scale_pos_weight", _D), T.StructField("nrounds", _D),
    T.StructField("best_iteration", _I), T.StructField("optimal_cut", _D),
    T.StructField("tn", _L), T.StructField("fn", _L), T.StructField("fp", _L), T.StructField("tp", _L),
    T.StructField("holdout_auc", _D), T.StructField("elapsed_seconds", _D),
])

ROUND_SCHEMA = T.StructType([
    T.StructField("trial_id", _L), T.StructField("iter", _I),
    T.StructField("train_auc_mean", _D), T.StructField("train_auc_std", _D),
    T.StructField("test_auc_mean", _D), T.StructField("test_auc_std", _D),
])

GRID_SCHEMA = T.StructType([
    T.StructField("grid", _S), T.StructField("param", _S), T.StructField("value", _D),
])

SCHEMAS = {
    "loan_applications": APPLICATION_SCHEMA,
    "loan_scoring": SCORING_SCHEMA,
    "score_runs": SCORE_RUN_SCHEMA,
    "export_scores": SCORE_RUN_SCHEMA,
    "tuning_trials": TRIAL_SCHEMA,
    "tuning_rounds": ROUND_SCHEMA,
    "grid_values": GRID_SCHEMA,
}

ENTITY_COLUMNS = ["branch_id", "supplier_id", "manufacturer_id", "pincode_id", "state_id", "employee_id"]

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType,
                 T.DecimalType)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def numeric_columns(schema: T.StructType, exclude=("loan_id", "label")) -> list[str]:
    return [f.name for f in schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


# Rows that one task compares when copies are dropped.
ROWS_PER_TASK = 500_000


def distinct_by_key(df: DataFrame, keys) -> DataFrame:
    """One row per key, for tables whose rows equal in the key are copies.

    Rows are dealt by the key first and sorted after that, in parts that stay the same size however large the table
    is. Without this, each task would sort its whole share of the files before the shuffle and again after it.
    """
    parts = -(-df.count() // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Without a number, adaptive execution merges the parts of a small table.
    dealt = df.repartition(parts, *keys) if parts > usual else df.repartition(*keys)
    # A row number moves whole rows; an aggregate would copy them column by column.
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return dealt.withColumn("_copy", place).where(F.col("_copy") == 1).drop("_copy")


def labelled_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loans of ``loan_applications``."""
    return distinct_by_key(read_table(spark, folder, "loan_applications"), ["loan_id"])


def scoring_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loans of ``loan_scoring``."""
    return distinct_by_key(read_table(spark, folder, "loan_scoring"), ["loan_id"])


def all_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loans of both tables, with ``source`` and a NULL label for loans to score.

    The tables share no ``loan_id``, so deduplicating each side before the
    union keeps one row per loan.
    """
    train = labelled_loans(spark, folder).withColumn("source", F.lit("train"))
    score = (scoring_loans(spark, folder)
             .withColumn("label", F.lit(None).cast("int"))
             .withColumn("source", F.lit("score")))
    return train.unionByName(score)
