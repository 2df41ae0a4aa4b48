from pyspark.sql import functions as F

from lendscope.operators import entities
from lendscope.plans.entities import ENTITY_PREFIX, TIER_METRICS, apply_entity_tiers


def test_loans_are_not_sorted_for_lookups_too_large_to_hold(spark, monkeypatch):
    monkeypatch.setattr(entities, "HELD_ENTITIES", 3)
    ids = {"branch_id": 2, "pincode_id": 9}
    loans = spark.createDataFrame([(i, i % 3 or None, i % 11) for i in range(60)], "loan_id long, branch_id long, pincode_id long")
    labels = [*entities.TIER_LABELS, None]
    rows = [(c, v, labels[v % 3], labels[v % 4], labels[(v + 1) % 4]) for c, n in ids.items() for v in range(n)]
    tiers = spark.createDataFrame(rows, f"entity string, entity_value long, {', '.join(f'{t} string' for t in TIER_METRICS)}")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = apply_entity_tiers(loans, tiers, list(ids), fill_from=F.lit(False))
        plan = out._jdf.queryExecution().executedPlan().toString()
        got = {r.loan_id: r for r in out.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" in plan and "BroadcastHashJoin" in plan
    known = {(c, v): own for c, v, *own in rows}
    assert len(got) == 60
    for r in got.values():
        for c in ids:
            assert [r[f"{ENTITY_PREFIX[c]}_{t}"] for t in TIER_METRICS] == known.get((c, r[c]), [None] * 3)
