"""Append-only log of tuning trials that a restarted batch can rewrite safely.

Each append first removes exact repeats from the batch and drops trials
whose ``trial_id`` is already stored, then appends the rest as Parquet. A
batch that is run again after a crash therefore adds nothing twice, and the
columns keep their declared types on the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from lendscope.sources.tables import TRIAL_SCHEMA


def _stored_ids(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    try:
        return spark.read.schema(TRIAL_SCHEMA).parquet(path).select(key).distinct()
    except AnalysisException:
        return None


def append_trials(spark: SparkSession, batch: DataFrame, path: str, key: str = "trial_id") -> int:
    """Append trials of ``batch`` not yet in the log at ``path``; returns how many were added."""
    new = batch.select(*[f.name for f in TRIAL_SCHEMA.fields]).dropDuplicates([key])
    stored = _stored_ids(spark, path, key)
    if stored is not None:
        new = new.join(stored, key, "left_anti")
    new = new.cache()
    added = new.count()
    if added:
        new.write.mode("append").parquet(path)
    new.unpersist()
    return added


def read_trials(spark: SparkSession, path: str) -> DataFrame:
    """The stored trial log with its declared schema."""
    return spark.read.schema(TRIAL_SCHEMA).parquet(path)
