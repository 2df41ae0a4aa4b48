"""Steps that large tables share: dropping copies, splitting by hash, and the most frequent tiers."""

from pyspark.sql import functions as F

from lendscope.operators import entities, sampling
from lendscope.sources import tables


def test_copies_are_dropped_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 25)
    rows = spark.range(400).select((F.col("id") % 300).alias("loan_id"), F.lit("x").alias("state"))
    once = tables.distinct_by_key(rows, ["loan_id"])
    assert once.rdd.getNumPartitions() == 16
    assert sorted(r["loan_id"] for r in once.collect()) == list(range(300))


def test_share_condition_equals_the_ranked_split(spark):
    loans = spark.range(3000).select(F.col("id").alias("loan_id"), F.expr("case when id % 7 = 0 then null else int(id % 5 = 0) end").alias("label"))
    for p in (0.0, 0.5, 0.8, 1.0):
        ranked = sampling.stratified_split(loans, "loan_id", ["label"], p, 42).where("split = 'train'")
        short = loans.where(sampling.in_first_share(loans, "loan_id", "label", p, 42))
        assert sorted(r["loan_id"] for r in short.collect()) == sorted(r["loan_id"] for r in ranked.collect())


def test_most_frequent_tier_counts_loans_and_not_entities(spark):
    loans = spark.createDataFrame([(1,)] * 5 + [(2,), (3,), (None,), (9,)], "branch_id long")
    table = spark.createDataFrame([("branch_id", 1, "Med", None), ("branch_id", 2, "Low", "Low"), ("branch_id", 3, "Low", "High")],
                                  "entity string, entity_value long, a string, b string")
    assert entities.modes(loans, table, ["branch_id"], ["a", "b"]) == {("branch_id", "a"): "Med", ("branch_id", "b"): "High"}
