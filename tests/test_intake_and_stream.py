import os
import tempfile

import duckdb
import pytest

from lendscope.sources import intake
from lendscope.streaming import score_merge
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intake_matches_sql(spark, scale):
    folder = data_dir(scale)
    loans = intake.loan_intake(spark, folder)
    assert_matches_sql(loans, folder, "loan_intake")
    counts = loans.counts
    assert counts["loans_out"] <= counts["rows_in"] - counts["rows_quarantined"]


def test_intake_quarantines_with_reasons(spark):
    out = tempfile.mkdtemp(prefix="intake-")
    counts = intake.run_intake(spark, data_dir("odd"), out)
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() == counts["rows_quarantined"]
    assert q.where("reason is null").count() == 0
    reasons = {r["reason"] for r in q.select("reason").distinct().collect()}
    assert reasons <= {intake.REASON_CONFLICT, intake.REASON_DATE, intake.REASON_LABEL}


def _split_score_files(folder, parts):
    """Write score_runs as several files, the last one repeating the first (a replayed delivery)."""
    src = os.path.join(folder, "score_runs.parquet")
    target = tempfile.mkdtemp(prefix="scores-in-")
    con = duckdb.connect()
    for i in range(parts):
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}') WHERE loan_id % {parts} = {i}) "
                    f"TO '{target}/part{i}.parquet' (FORMAT parquet)")
    return target


def test_stream_merge_is_restart_safe(spark):
    folder = data_dir("odd")
    source = _split_score_files(folder, 3)
    run = tempfile.mkdtemp(prefix="merge-")
    table, ck = f"{run}/table", f"{run}/stream"
    score_merge.merge_score_stream(spark, source, table, ck)
    first = score_merge.read_score_table(spark, table)
    # A restart over the same files adds nothing.
    score_merge.merge_score_stream(spark, source, table, ck)
    again = score_merge.read_score_table(spark, table)
    assert first.count() == again.count()
    # A late copy of old files arriving in a new file changes no winner.
    duckdb.connect().execute(f"COPY (SELECT * FROM read_parquet('{source}/part0.parquet')) "
                             f"TO '{source}/part9_replayed.parquet' (FORMAT parquet)")
    score_merge.merge_score_stream(spark, source, table, ck)
    merged = score_merge.read_score_table(spark, table)
    assert_matches_sql(merged, folder, "score_table_merge")


def test_stream_query_matches_sql(spark):
    folder = data_dir("sf0.01")
    assert_matches_sql(score_merge.score_table_merge(spark, folder), folder, "score_table_merge")


def test_stream_reads_a_table_kept_as_a_folder_of_part_files(spark):
    folder = tempfile.mkdtemp(prefix="parted-")
    rows = spark.range(40).selectExpr("id % 2 run_id", "'m' model", "id loan_id", "id / 40 score", "timestamp'2018-11-01' scored_at")
    rows.repartition(3).write.parquet(f"{folder}/score_runs.parquet")
    assert score_merge.score_table_merge(spark, folder).count() == 40
