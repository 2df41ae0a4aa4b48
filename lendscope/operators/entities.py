"""Entity encodings: loans, amounts and default rates per ID, and their tiers.

Loans cluster on a few hot entities (one branch can hold a tenth of all
loans). Aggregating by entity is safe because partial aggregation collapses
a hot key before the shuffle. Encoding loans is a join of the loan table
with a lookup that has one row per entity. Loans are never sorted for it:
every task holds a small lookup whole, and its share of a large one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.quantiles import exact_quantiles

TIER_LABELS = ("Low", "Med", "High")
#: Entities of one ID column that every task can hold; the lookup of more is dealt among the tasks, and the loans with it.
HELD_ENTITIES = 1_000_000


def entity_profile(loans: DataFrame, id_columns: Sequence[str], amount_col: str,
                   label_col: str = "label") -> DataFrame:
    """``entity, entity_value, loans, total_amount, mean_amount, defaults, default_rate``.

    One row per (ID column, non-NULL value) over ``loans`` (one row per loan).
    Entities without defaults keep rate 0.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("entity"), F.col(c).cast("bigint").alias("entity_value"))
                      for c in id_columns])
    long = loans.select(F.explode(pairs).alias("_e"), F.col(amount_col).cast("double").alias("_amount"),
                        F.col(label_col).alias("_label")) \
        .select("_e.*", "_amount", "_label").where(F.col("entity_value").isNotNull())
    return long.groupBy("entity", "entity_value").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("_amount").alias("total_amount"),
        F.avg("_amount").alias("mean_amount"), F.count_if(F.col("_label") == 1).alias("defaults"),
    ).withColumn("default_rate", F.col("defaults") / F.col("loans"))


def tier(value, q1, q2):
    """``Low`` up to the first tertile, ``Med`` up to the second, else ``High``."""
    return (F.when(value <= q1, F.lit(TIER_LABELS[0])).when(value <= q2, F.lit(TIER_LABELS[1]))
            .when(value.isNotNull(), F.lit(TIER_LABELS[2])))


def entity_tier_table(profile: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """Tiers of each metric over the entities of each ID column (unweighted tertiles).

    ``metrics`` maps an output suffix to a profile column. The tertile
    edges are a handful of numbers per ID column and are joined back as a
    small table. Returns ``entity, entity_value`` and one column per suffix.
    """
    long = profile.select("entity", "entity_value", F.explode(F.array(*[
        F.struct(F.lit(s).alias("metric"), F.col(c).cast("double").alias("v")) for s, c in metrics.items()
    ])).alias("_m")).select("entity", "entity_value", "_m.*")
    edges = exact_quantiles(long, ["entity", "metric"], "v", [1 / 3, 2 / 3]) \
        .groupBy("entity", "metric").agg(
            F.max(F.when(F.col("p") < 0.5, F.col("quantile"))).alias("_q1"),
            F.max(F.when(F.col("p") > 0.5, F.col("quantile"))).alias("_q2"))
    tiered = long.join(F.broadcast(edges), ["entity", "metric"]) \
        .withColumn("tier", tier(F.col("v"), F.col("_q1"), F.col("_q2")))
    return tiered.groupBy("entity", "entity_value").pivot("metric", list(metrics)).agg(F.first("tier"))


def attach_by_entity(loans: DataFrame, table: DataFrame, id_columns: dict[str, str],
                     value_columns: Sequence[str]) -> DataFrame:
    """Join per-entity values onto loans, one lookup join per ID column.

    ``id_columns`` maps an ID column of ``loans`` to the output prefix; each
    value column ``v`` becomes ``<prefix>_<v>``. Loans with a NULL or unseen
    ID get NULLs. Every join reads ``table``, so it should be stored. Large
    lookups come first, while the loans that move for them have few columns.
    """
    sizes = {r["entity"]: r["count"] for r in table.groupBy("entity").count().collect()}
    out = loans
    for col, prefix in sorted(id_columns.items(), key=lambda c: -sizes.get(c[0], 0)):
        lookup = table.where(F.col("entity") == col).select(
            F.col("entity_value").alias(col), *[F.col(v).alias(f"{prefix}_{v}") for v in value_columns])
        out = out.join(lookup.hint("broadcast" if sizes.get(col, 0) <= HELD_ENTITIES else "shuffle_hash"), col, "left")
    return out


def packed_tiers(columns: Sequence[str]) -> Column:
    """Several tiers of an entity as one number, two bits each; 0 stands for NULL."""
    labels = F.array(*map(F.lit, TIER_LABELS))
    places = [F.coalesce(F.array_position(labels, F.col(c)), F.lit(0)).cast("int") for c in columns]
    return reduce(Column.__add__, [F.shiftleft(place, 2 * i) for i, place in enumerate(places)])


def unpacked_tier(packed: str, place: int) -> Column:
    """The tier at a place of :func:`packed_tiers`."""
    return F.get(F.array(F.lit(None).cast("string"), *map(F.lit, TIER_LABELS)), F.shiftright(F.col(packed), 2 * place).bitwiseAND(3))


def modes(loans: DataFrame, table: DataFrame, id_columns: Sequence[str],
          value_columns: Sequence[str]) -> dict[tuple[str, str], str]:
    """The most frequent non-NULL value among ``loans`` by ID column and value column, lowest text on a tie.

    Loans are counted per entity, so each is read once and the values are looked up for entities only.
    """
    ids = F.explode(F.array(*[F.struct(F.lit(c).alias("entity"), F.col(c).cast("bigint").alias("entity_value"))
                              for c in id_columns])).alias("_e")
    counts = loans.select(ids).select("_e.*").groupBy("entity", "entity_value").agg(F.count(F.lit(1)).alias("n"))
    values = F.explode(F.array(*[F.struct(F.lit(v).alias("c"), F.col(v).alias("v")) for v in value_columns])).alias("_kv")
    found = counts.join(table, ["entity", "entity_value"]).select("entity", "n", values).select("entity", "n", "_kv.*") \
        .where(F.col("v").isNotNull()).groupBy("entity", "c", "v").agg(F.sum("n").alias("n"))
    best = found.groupBy("entity", "c").agg(F.min_by("v", F.struct(-F.col("n"), F.col("v"))).alias("mode")).collect()
    return {(r["entity"], r["c"]): r["mode"] for r in best}
