"""Restart-safe merge of streamed score rows into a score table keyed by run and loan.

Score files arrive as a stream in any order and may be replayed after a
restart. Each micro-batch keeps the winning row per ``(run_id, loan_id)``
(latest ``scored_at``, then highest score, a NULL score losing to any
number) and writes it to its own batch folder, overwriting that folder if
the batch is replayed; the stream checkpoint records which files each batch
covered. The table is read by taking the winner per key over all batches,
so a late row never displaces a newer one, whatever the arrival order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans.scores import latest_scores
from lendscope.session import checkpoint_root
from lendscope.sources.tables import SCORE_RUN_SCHEMA, table_path


def merge_score_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                       file_glob: str = "*.parquet", files_per_batch: int = 1) -> None:
    """Run the merge stream over every file now in ``source_dir`` and stop.

    ``file_glob`` selects files, or folders of part files, and must have a wildcard.
    """
    stream = (spark.readStream.schema(SCORE_RUN_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(f"{source_dir}/{file_glob}"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest_scores(batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_score_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged table: one row per ``(run_id, loan_id)`` with the winning score."""
    stored = spark.read.schema(SCORE_RUN_SCHEMA).parquet(table)
    return latest_scores(stored).select("run_id", "loan_id", "model", "score", "scored_at")


def score_table_merge(spark: SparkSession, folder: str, table: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Stream ``score_runs`` of ``folder`` into a score table and return the table.

    Table and stream checkpoint default to new folders below the shared
    checkpoint folder; pass the same two paths again to resume.
    """
    run = f"{checkpoint_root(spark)}/score_merge_{uuid.uuid4().hex}"
    table = table or f"{run}/table"
    checkpoint = checkpoint or f"{run}/stream"
    source = table_path(folder, "score_runs")
    directory, name = source.rsplit("/", 1)
    # Only a path with a wildcard may lead to a single file as well as to a folder.
    merge_score_stream(spark, directory, table, checkpoint, file_glob=f"[{name[0]}]{name[1:]}")
    return read_score_table(spark, table)
