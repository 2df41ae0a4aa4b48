"""Intake of the two loan exports into one typed, validated loan table.

Both files are read with their declared schema, tagged with their source
and stacked. Rows that cannot be used are not dropped silently: they go to
a quarantine table with their raw values and a reason, and the counts in,
out and quarantined are reported.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.dates import DEFAULT_AS_OF, fix_century, parse_dmy
from lendscope.session import checkpoint_root
from lendscope.sources.tables import LOAN_FIELDS, read_table

log = logging.getLogger(__name__)

RAW_COLUMNS = [n for n, _ in LOAN_FIELDS]

# Column order of the typed loan table.
TYPED_COLUMNS = ["loan_id", "source", "label", "disbursed_amount", "asset_cost", "branch_id", "supplier_id",
                 "manufacturer_id", "pincode_id", "state_id", "employee_id", "pri_balance", "pri_sanctioned",
                 "pri_disbursed", "sec_balance", "sec_sanctioned", "sec_disbursed", "pri_instalment",
                 "sec_instalment", "mobile_flag", "aadhar_flag", "pan_flag", "voter_id_flag", "driving_flag",
                 "passport_flag", "bureau_score", "pri_accounts", "pri_active_accounts", "pri_overdue_accounts",
                 "sec_accounts", "sec_active_accounts", "sec_overdue_accounts", "new_accounts_6m",
                 "delinquent_accounts_6m", "inquiries", "ltv", "date_of_birth", "disbursal_date",
                 "employment_type", "bureau_description", "average_account_age", "credit_history_length"]

REASON_CONFLICT = "conflicting_loan_id"
REASON_DATE = "bad_disbursal_date"
REASON_LABEL = "bad_label"


def stacked_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of both exports with ``source`` and a NULL label for loans to score."""
    train = read_table(spark, folder, "loan_applications").withColumn("source", F.lit("train"))
    score = read_table(spark, folder, "loan_scoring").withColumn("label", F.lit(None).cast("int")) \
        .withColumn("source", F.lit("score"))
    return train.unionByName(score)


def classify(raw: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for usable rows, else why the row is quarantined.

    A ``loan_id`` that appears with different values (in one file or in
    both) is quarantined in all its rows; the count of distinct rows per key
    is one aggregation by ``loan_id``.
    """
    row = F.struct(*[F.col(c) for c in RAW_COLUMNS + ["label", "source"]])
    versions = raw.groupBy("loan_id").agg(F.count_distinct(row).alias("_versions"))
    tagged = raw.join(versions, "loan_id", "left")
    bad_date = parse_dmy("disbursal_date").isNull()
    bad_label = (F.col("source") == "train") & (F.col("label").isNull() | ~F.col("label").isin(0, 1))
    reason = (F.when(F.col("_versions") > 1, F.lit(REASON_CONFLICT))
              .when(bad_date, F.lit(REASON_DATE))
              .when(bad_label, F.lit(REASON_LABEL)))
    return tagged.withColumn("reason", reason).drop("_versions")


def typed_loans(classified: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Usable rows, one per loan, with the two dates parsed and every other column unchanged."""
    ok = classified.where(F.col("reason").isNull()).dropDuplicates(["loan_id"])
    return ok.withColumns({
        "date_of_birth": fix_century(parse_dmy("date_of_birth"), as_of),
        "disbursal_date": parse_dmy("disbursal_date"),
    }).select(*TYPED_COLUMNS)


def run_intake(spark: SparkSession, folder: str, output: str, as_of=DEFAULT_AS_OF) -> dict:
    """Write ``output/loans`` and ``output/quarantine``; return the row counts."""
    classified = classify(stacked_raw(spark, folder)).cache()
    typed_loans(classified, as_of).write.mode("overwrite").parquet(f"{output}/loans")
    classified.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{output}/quarantine")
    counts = classified.agg(F.count(F.lit(1)).alias("rows_in"),
                            F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined")).first().asDict()
    counts["loans_out"] = spark.read.parquet(f"{output}/loans").count()
    classified.unpersist()
    log.info("loan intake counts %s", counts)
    return counts


def loan_intake(spark: SparkSession, folder: str, output: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load, validate, stack and store both loan exports; returns the stored typed loan table.

    Without ``output`` the tables are written below the shared checkpoint
    folder. The counts are kept on the returned frame's ``counts`` attribute.
    """
    out = output or f"{checkpoint_root(spark)}/intake_{uuid.uuid4().hex}"
    counts = run_intake(spark, folder, out, as_of)
    loans = spark.read.parquet(f"{out}/loans").select(*TYPED_COLUMNS)
    loans.counts = counts
    return loans
