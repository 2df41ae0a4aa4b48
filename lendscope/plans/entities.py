"""Entity jobs: per-ID profiles and the encodings built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import entities
from lendscope.operators.quantiles import exact_quantiles
from lendscope.session import stored
from lendscope.sources.tables import ENTITY_COLUMNS, all_loans, labelled_loans

# Output prefix of each entity ID column.
ENTITY_PREFIX = {c: c[: -len("_id")] for c in ENTITY_COLUMNS}

# IDs replaced by their loan count and raw default rate.
COUNT_RATE_COLUMNS = ["branch_id", "supplier_id", "pincode_id", "state_id", "employee_id"]

# Tier suffix and the profile metric it grades.
TIER_METRICS = {"rate_tier": "default_rate", "volume_tier": "loans", "amount_tier": "mean_amount"}


def entity_profile_table(loans: DataFrame) -> DataFrame:
    return entities.entity_profile(loans, ENTITY_COLUMNS, "disbursed_amount", "label")


def entity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled loans, total and mean amount, defaults and default rate per entity."""
    return entity_profile_table(labelled_loans(spark, folder))


def entity_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles of default rate over the entities of each ID column that had a default."""
    prof = entity_profile(spark, folder).where(F.col("default_rate") > 0)
    return exact_quantiles(prof, ["entity"], "default_rate", [i / 10 for i in range(11)])


def fit_entity_tiers(train: DataFrame) -> DataFrame:
    """Tier table fitted on labelled loans: ``entity, entity_value`` and the three tiers."""
    return entities.entity_tier_table(entity_profile_table(train), TIER_METRICS)


def apply_entity_tiers(loans: DataFrame, tier_table: DataFrame, id_columns=ENTITY_COLUMNS,
                       fill_from: Column | None = None) -> DataFrame:
    """Adds ``<entity>_<tier>`` columns; missing tiers get the most frequent tier.

    ``fill_from`` selects the loans that decide which tier is most frequent;
    by default all of them do.
    """
    prefixes = {c: ENTITY_PREFIX[c] for c in id_columns}
    tier_table = stored(tier_table.withColumn("tiers", entities.packed_tiers(list(TIER_METRICS))))
    fill = entities.modes(loans if fill_from is None else loans.where(fill_from), tier_table, id_columns, list(TIER_METRICS))
    out = entities.attach_by_entity(loans, tier_table, prefixes, ["tiers"])
    return out.withColumns({f"{p}_{t}": F.coalesce(entities.unpacked_tier(f"{p}_tiers", i), F.lit(fill.get((c, t))))
                            for c, p in prefixes.items() for i, t in enumerate(TIER_METRICS)}).drop(*[f"{p}_tiers" for p in prefixes.values()])


def entity_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Every loan's six entity IDs replaced by rate, volume and amount tiers fitted on labelled loans."""
    # Stored, so that copies of loans are dropped once for all steps.
    loans = stored(all_loans(spark, folder).select("loan_id", "source", "label", "disbursed_amount", *ENTITY_COLUMNS))
    out = apply_entity_tiers(loans, fit_entity_tiers(loans.where(F.col("source") == "train")))
    return out.select("loan_id", *[f"{ENTITY_PREFIX[c]}_{t}" for c in ENTITY_COLUMNS for t in TIER_METRICS])


def apply_count_rate(loans: DataFrame, profile: DataFrame, id_columns=COUNT_RATE_COLUMNS) -> DataFrame:
    """Adds ``<entity>_loans`` (0 when unseen) and ``<entity>_default_rate`` (NULL when unseen)."""
    prefixes = {c: ENTITY_PREFIX[c] for c in id_columns}
    out = entities.attach_by_entity(loans, stored(profile), prefixes, ["loans", "default_rate"])
    return out.withColumns({f"{p}_loans": F.coalesce(F.col(f"{p}_loans"), F.lit(0).cast("bigint"))
                            for p in prefixes.values()})


def entity_count_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Five entity IDs replaced by their labelled loan count and in-sample default rate."""
    prof = entity_profile(spark, folder)
    out = apply_count_rate(all_loans(spark, folder).select("loan_id", *COUNT_RATE_COLUMNS), prof)
    return out.select("loan_id", *[f"{ENTITY_PREFIX[c]}_{m}" for c in COUNT_RATE_COLUMNS
                                   for m in ("loans", "default_rate")])


def rate_interaction(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate of each loan's pincode times that of its employee; NULL if either has no labelled loan."""
    ids = {c: ENTITY_PREFIX[c] for c in ("pincode_id", "employee_id")}
    rates = entities.entity_profile(labelled_loans(spark, folder), list(ids), "disbursed_amount")
    out = entities.attach_by_entity(all_loans(spark, folder).select("loan_id", *ids), stored(rates), ids, ["default_rate"])
    return out.select("loan_id", (F.col("pincode_default_rate") * F.col("employee_default_rate")).alias("rate_interaction"))
