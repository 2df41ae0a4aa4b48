"""Loading CSV exports; all rows are made up for the tests."""

import csv
import os
import tempfile

import pytest

from lendscope.sources.csv_loans import load_and_keep_misfits, load_loan_exports, read_export
from lendscope.sources.tables import APPLICATION_SCHEMA, SCORING_SCHEMA

TEXTS = ["", "  ", " Salaried ", "a,b", 'say "hi"', '"', "back\\slash\\", "two\nlines", "cr\r\nlf", "#x", "नमस्ते", "NA"]


def write(schema, rows, extra=()):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export.csv")
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(schema.names)
        out.writerows([row.get(n, "") for n in schema.names] for row in rows)
        f.writelines(extra)
    return path


@pytest.mark.parametrize("blank", ["empty", "missing"])
def test_cells_stay_exact(spark, blank):
    rows = [{"loan_id": i, "ltv": 0.1 + i / 3, "employment_type": t, "label": i % 2} for i, t in enumerate(TEXTS)]
    loans, misfits = load_loan_exports(spark, write(APPLICATION_SCHEMA, [*rows, rows[0]]), write(SCORING_SCHEMA, [{"loan_id": 99}]), blank)
    found = {r["loan_id"]: r for r in loans.collect()}
    assert len(found) == len(TEXTS) + 1 == loans.count() and misfits.count() == 0
    none = "" if blank == "empty" else None
    for i, text in enumerate(TEXTS):
        assert (found[i]["employment_type"], found[i]["ltv"], found[i]["label"]) == (text or none, 0.1 + i / 3, i % 2)
        assert found[i]["pri_balance"] is None and found[i]["date_of_birth"] == none
    assert (found[99]["source"], found[99]["label"]) == ("score", None)


def test_lines_that_do_not_fit_are_kept_apart(spark):
    path = write(SCORING_SCHEMA, [{"loan_id": 1}, {"loan_id": "one"}], ["7,8\n"])
    loans, misfits = read_export(spark, path, SCORING_SCHEMA)
    assert [r["loan_id"] for r in loans.collect()] == [1]
    assert sorted(r["line"].strip()[:3] for r in misfits.collect()) == ["7,8", "one"]


def test_misfits_are_stored_with_their_source(spark):
    labelled = write(APPLICATION_SCHEMA, [{"loan_id": 1, "label": 0}], ["only,three,cells\n"])
    to_score = write(SCORING_SCHEMA, [{"loan_id": 2}, {"loan_id": "two"}])
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "misfits")
    loans = load_and_keep_misfits(spark, labelled, to_score, folder)
    assert sorted(r["loan_id"] for r in loans.collect()) == [1, 2]
    kept = {(r["source"], r["line"].strip()[:4]) for r in spark.read.parquet(folder).collect()}
    assert kept == {("train", "only"), ("score", "two,")}


def test_a_large_file_without_breaks_in_text_is_read_in_parts(spark):
    rows = [{"loan_id": i, "employment_type": f'a,"{i}"'} for i in range(3000)]
    path = write(SCORING_SCHEMA, rows, ["7,8\n"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        loans, misfits = read_export(spark, path, SCORING_SCHEMA, breaks_in_text=False)
        assert loans.rdd.getNumPartitions() > 3
        assert {r["loan_id"]: r["employment_type"] for r in loans.collect()} == {r["loan_id"]: r["employment_type"] for r in rows}
        assert [r["line"] for r in misfits.collect()] == ["7,8"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
