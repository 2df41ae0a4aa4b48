"""Model jobs: the loan feature recipe, boosted-tree fits, holdout checks and scoring.

Fitted transforms (entity tiers, category indexes) are
always fitted on the training rows of the split and then applied to every
loan. Scores are joined to loans by ``loan_id``, never by position.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import learners, metrics, sampling
from lendscope.plans import entities, features
from lendscope.session import checkpoint_root, compile_wide_rows, stored
from lendscope.sources.exports import export_scores, run_stamp
from lendscope.sources.tables import all_loans

log = logging.getLogger(__name__)

# Numeric inputs of the main model.
MAIN_NUMERIC = ["disbursed_amount", "asset_cost", "ltv", "bureau_score", "pri_accounts", "pri_active_accounts",
                "pri_overdue_accounts", "pri_balance", "pri_sanctioned", "pri_disbursed", "sec_accounts",
                "sec_active_accounts", "sec_overdue_accounts", "sec_balance", "sec_sanctioned", "sec_disbursed",
                "pri_instalment", "sec_instalment", "new_accounts_6m", "delinquent_accounts_6m", "inquiries",
                "aadhar_flag", "pan_flag", "voter_id_flag", "driving_flag", "passport_flag", "age_months",
                "age_now_months", "account_age_months", "history_months", "age_gap", "account_gap",
                "negative_gap_flag"]

# Categorical inputs of the main model besides the entity tiers. The lumped
# count levels stay out: the counts themselves are numeric inputs, and as
# many-level categories they only add splits that do not generalise.
MAIN_CATEGORICAL = ["employment_type_filled", "bureau_band"]

# Parameters of the main scoring model.
MAIN_PARAMS = learners.BoostParams(eta=0.1, max_depth=3, subsample=0.8, colsample=0.8, nrounds=80)

DEFAULT_SEED = 42

# Loans in one partition of the feature matrix. Each partition sends its own histograms for every node of every tree, and a
# boosting round is many short tasks, so there are few partitions; a large matrix has a multiple of FEW_PARTITIONS.
LOANS_PER_PARTITION, LEAST_PER_PARTITION, FEW_PARTITIONS = 1_000_000, 20_000, 12


def tier_columns(with_rate: bool = True) -> list[str]:
    tiers = [t for t in entities.TIER_METRICS if with_rate or t != "rate_tier"]
    return [f"{entities.ENTITY_PREFIX[c]}_{t}" for c in entities.ENTITY_COLUMNS for t in tiers]


def model_inputs(loans: DataFrame, *more: str, as_of=features.DEFAULT_AS_OF) -> DataFrame:
    """The cleaned columns of ``loans`` that the main model reads, and ``more``; stored, since every fit reads them."""
    columns = ["loan_id", "label", *MAIN_NUMERIC, *MAIN_CATEGORICAL, *entities.ENTITY_COLUMNS, *more]
    return stored(features.clean_loans(loans, as_of).select(*columns))


def loan_features(train: DataFrame, loans: DataFrame, rates_from: DataFrame | None = None) -> DataFrame:
    """The main feature recipe for ``loans``, with every fitted transform fitted on ``train``.

    Both come from :func:`model_inputs`. ``loans`` has the column ``split``; its rows marked ``train`` are those of ``train``.
    ``rates_from`` gives other loans to fit the default-rate tiers on.
    """
    tiers = entities.fit_entity_tiers(train)
    if rates_from is not None:
        rates = entities.fit_entity_tiers(rates_from).select("entity", "entity_value", "rate_tier")
        tiers = tiers.drop("rate_tier").join(rates, ["entity", "entity_value"], "full")
    return entities.apply_entity_tiers(loans, tiers, fill_from=F.col("split") == "train")


def main_spec(with_rate_tiers: bool = True, impute: str = "sentinel", indicators: bool = False) -> learners.FeatureSpec:
    return learners.FeatureSpec(MAIN_NUMERIC, MAIN_CATEGORICAL + tier_columns(with_rate_tiers), impute, indicators)


@dataclass
class Prepared:
    """The features of all loans with their split, the spec used, the fitted design and the cached columns behind the training vectors."""

    spec: learners.FeatureSpec
    design: object = field(repr=False)
    rows: DataFrame = field(repr=False)
    train: DataFrame = field(repr=False)

    def part(self, *splits: str) -> DataFrame:
        """``loan_id, label, split, features`` of the loans of some splits; other loans get no vectors.

        Learners read the training loans many times and sample them by their place, so these are cached and dealt out by loan.
        """
        return self._vectors(self.train if splits == ("train",) else self._indexed(self.rows.where(F.col("split").isin(*splits))))

    @property
    def matrix(self) -> DataFrame:
        """Feature vectors of all loans."""
        return self._vectors(self._indexed(self.rows))

    def _indexed(self, rows: DataFrame) -> DataFrame:
        return learners.index_levels(self.design, rows, self.spec)

    def _vectors(self, indexed: DataFrame) -> DataFrame:
        return learners.assemble(self.design, indexed, self.spec).select(*MATRIX_COLUMNS)

    def release(self) -> None:
        """Free the cached columns."""
        self.train.unpersist()


MATRIX_COLUMNS = ["loan_id", "label", "split", "features"]


def partitions_for(loans: int) -> int:
    """Partitions of a feature matrix. They depend on the number of loans alone, never on the cores."""
    if loans <= FEW_PARTITIONS * LOANS_PER_PARTITION:
        return max(2, min(FEW_PARTITIONS, loans // LEAST_PER_PARTITION))
    return FEW_PARTITIONS * -(-loans // (FEW_PARTITIONS * LOANS_PER_PARTITION))


def dealt_by_loan(indexed: DataFrame, partitions: int) -> DataFrame:
    """Rows of :func:`learners.index_levels` in ``partitions`` parts by loan, in the order of the loans.

    A column takes eight bytes of a moving row however small its numbers are, so the levels move as one array.
    """
    levels = [c for c in indexed.columns if c.endswith("__idx")]
    others = [c for c in indexed.columns if c not in levels]
    moved = indexed.select(*others, F.array(*levels).alias("_levels")).repartition(partitions, "loan_id").sortWithinPartitions("loan_id")
    return moved.select(*others, *[F.col("_levels")[i].alias(c, metadata=indexed.schema[c].metadata) for i, c in enumerate(levels)])


def matrix_of(loans: DataFrame, with_rate_tiers: bool = True, rates_from: DataFrame | None = None,
              impute: str = "sentinel", indicators: bool = False) -> Prepared:
    """Features of ``loans``, which come from :func:`model_inputs`; every fitted transform sees only the rows whose ``split`` is ``train``.

    The columns behind the training vectors are cached, categories as numbers: all fits reuse them. They take a fraction of
    the vectors' room, since a vector is stored as it is and a column is compressed. Other loans are only scored, each by
    itself, so they stay where they are stored.
    """
    train = loans.where(F.col("split") == "train")
    spec = main_spec(with_rate_tiers, impute, indicators)
    feats = stored(loan_features(train, loans, rates_from).select("loan_id", "label", "split", *spec.numeric, *spec.categorical))
    known = feats.where(F.col("split") == "train")
    design = learners.fit_design(known, spec)
    compile_wide_rows(loans.sparkSession)
    # Row sampling follows the partitions and the order in them, so both depend
    # on the loans alone: a seed gives the same scores on any number of cores.
    columns = dealt_by_loan(learners.index_levels(design, known, spec), partitions_for(feats.count())).cache()
    return Prepared(spec, design, feats, columns)


def split_loans(spark: SparkSession, folder: str, p: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """The model's inputs for the distinct loans of both tables, with a stratified split.

    ``split`` is ``train`` or ``holdout`` for labelled loans and ``score``
    for loans to score.
    """
    loans = model_inputs(all_loans(spark, folder), "source")
    labelled = F.col("source") == "train"
    train = sampling.in_first_share(loans.where(labelled), "loan_id", "label", p, seed)
    return loans.withColumn("split", F.when(~labelled, "score").when(train, "train").otherwise("holdout"))


def prepare_matrix(spark: SparkSession, folder: str, p: float = 0.8, seed: int = DEFAULT_SEED, with_rate_tiers: bool = True,
                   rates_from_all: bool = False, impute: str = "sentinel", indicators: bool = False) -> Prepared:
    """Feature vectors of the loans of both tables, with the split of :func:`split_loans`.

    With ``rates_from_all`` the default-rate tiers also see the holdout's
    labels, which only serves to measure how much that leaks.
    """
    loans = split_loans(spark, folder, p, seed)
    return matrix_of(loans, with_rate_tiers, loans.where(F.col("split") != "score") if rates_from_all else None, impute, indicators)


def score(model, df: DataFrame) -> DataFrame:
    return learners.positive_probability(model.transform(df)).select("loan_id", "label", "score")


def holdout_report(scored: DataFrame, cutoff: float = 0.5) -> dict:
    """Holdout ROC area and confusion counts at ``cutoff`` as plain numbers."""
    labelled = scored.withColumn("_g", F.lit(1))
    counts = metrics.confusion_counts(labelled, ["_g"], cutoff).first()
    return {"auc": learners.holdout_auc(scored), **{k: counts[k] for k in ("tp", "fp", "tn", "fn")}}


def _export_folder(spark: SparkSession, output: str | None) -> str:
    return output or f"{checkpoint_root(spark)}/exports"


def boosted_trees_holdout(spark: SparkSession, folder: str, params: learners.BoostParams | None = None,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Boosted trees with row and column sampling fitted on the training split; holdout scores.

    Defaults: rate 0.1, depth 6, row and column sampling 0.8, 100 rounds.
    The holdout ROC area is logged.
    """
    params = params or learners.BoostParams(eta=0.1, max_depth=6, subsample=0.8, colsample=0.8, nrounds=100,
                                            seed=seed)
    prep = prepare_matrix(spark, folder, seed=seed)
    model = learners.fit_boosted(prep.part("train"), params)
    scored = stored(score(model, prep.part("holdout")))
    log.info("holdout AUC %s", learners.holdout_auc(scored))
    return scored


def loan_default_scoring_job(spark: SparkSession, folder: str, params: learners.BoostParams = MAIN_PARAMS,
                             seed: int = DEFAULT_SEED, output: str | None = None,
                             stamp: str | None = None) -> DataFrame:
    """Main job: features, stratified split, boosted trees, holdout check, export of scores.

    Returns ``loan_id, loan_default`` for every distinct loan to score and
    writes it as a stamped CSV below ``output`` (or the shared export
    folder). The holdout report (ROC area and confusion counts at 0.5) is
    logged and kept on the returned frame's ``holdout_report`` attribute.
    """
    prep = prepare_matrix(spark, folder, seed=seed)
    model = learners.fit_boosted(prep.part("train"), params)
    report = holdout_report(stored(score(model, prep.part("holdout"))))
    log.info("holdout report %s", report)
    out = stored(score(model, prep.part("score")).select("loan_id", F.col("score").alias("loan_default")))
    export_scores(out, _export_folder(spark, output), "loan_default", stamp or run_stamp())
    out.holdout_report = report
    out.model = model
    return out


def entity_rate_holdout_leak(spark: SparkSession, folder: str, params: learners.BoostParams = MAIN_PARAMS,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Holdout ROC area of the main model with default-rate tiers fitted on training loans and on all labelled loans.

    The gap between the two rows is what tiers fitted on all loans leak.
    """
    rows, loans = [], split_loans(spark, folder, seed=seed)
    for fitted_on in ("training", "all"):
        prep = matrix_of(loans, rates_from=loans.where(F.col("split") != "score") if fitted_on == "all" else None)
        model = learners.fit_boosted(prep.part("train"), params)
        sizes = {r["split"]: r["count"] for r in prep.rows.groupBy("split").count().collect()}
        rows.append((fitted_on, sizes.get("train", 0), sizes.get("holdout", 0), learners.holdout_auc(stored(score(model, prep.part("holdout"))))))
        prep.release()
    return spark.createDataFrame(rows, "fitted_on string, train_loans long, holdout_loans long, auc double")


def design_matrix(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every loan's encoded features packed into one vector, with its split and label."""
    prep = prepare_matrix(spark, folder, seed=seed)
    return prep.matrix.select("loan_id", "split", "label", "features")


def feature_importance(spark: SparkSession, folder: str, params: learners.BoostParams = MAIN_PARAMS,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Gain, cover and frequency shares per feature of the main model.

    Gain is Spark's impurity-based importance. Cover and frequency come
    from the tree nodes: the training rows reaching each split and the
    number of splits on each feature.
    """
    prep = prepare_matrix(spark, folder, seed=seed)
    model = learners.fit_boosted(prep.part("train"), params)
    names = learners.feature_names(prep.spec)
    gain = model.featureImportances.toArray()
    # The saved model holds every node; split nodes are those with children.
    path = f"{checkpoint_root(spark)}/models/importance_{uuid.uuid4().hex}"
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("nodeData.*").where(F.col("leftChild") >= 0)
    per_feature = nodes.groupBy(F.col("split.featureIndex").alias("i")).agg(
        F.sum("rawCount").cast("double").alias("cover"), F.count(F.lit(1)).cast("double").alias("freq")).collect()
    cover = {r["i"]: r["cover"] for r in per_feature}
    freq = {r["i"]: r["freq"] for r in per_feature}
    tot_c, tot_f = sum(cover.values()) or 1.0, sum(freq.values()) or 1.0
    rows = [(names[i], float(gain[i]), cover[i] / tot_c, freq[i] / tot_f) for i in sorted(freq)]
    rows.sort(key=lambda r: -r[1])
    return spark.createDataFrame(rows, "feature string, gain double, cover double, frequency double")
