"""Spark ML learners: design matrices, boosted trees and per-round evaluation.

Every fit is a distributed Spark ML fit on a cached feature table. Boosted
tree parameters follow the usual names (``eta``, ``max_depth``,
``subsample``, ``colsample``, ``nrounds``, ``scale_pos_weight``,
``min_child_weight``) and are mapped onto ``GBTClassifier``. Spark's
boosting is gradient boosting with first-order steps, so models are judged
by what they learn (holdout AUC), never by equality with another library.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.operators import metrics
from lendscope.operators.reshape import unpivot
from lendscope.session import checkpoint_root, ensure_checkpoint_dir

MISSING_NUMBER = -999.0
MISSING_LEVEL = "NA"
#: What replaces missing numbers, by the name of the treatment; ``mean`` is fitted instead.
FILL_FOR = {"sentinel": MISSING_NUMBER, "zero": 0.0}
#: Bins of the tree learners, and the levels of a category that get an index of their own: the others share one.
MAX_BINS, MAX_LEVELS = 64, 60


@dataclass
class FeatureSpec:
    """Numeric and categorical inputs of a design matrix.

    A category is one slot that holds the number of its level, or with ``indicators`` a slot for each level.
    """

    numeric: list[str]
    categorical: list[str]
    impute: str = "sentinel"
    indicators: bool = False


def _prepared(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    cols = {c: F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL)) for c in spec.categorical}
    cols.update({c: F.col(c).cast("double") for c in spec.numeric})
    if spec.impute in FILL_FOR:
        cols.update({c: F.coalesce(F.col(c).cast("double"), F.lit(FILL_FOR[spec.impute])) for c in spec.numeric})
    return df.withColumns(cols)


def common_levels(df: DataFrame, columns: Sequence[str], most: int = MAX_LEVELS) -> list[list[str]]:
    """The ``most`` frequent levels of each column, by name; of equally frequent ones, the first by name."""
    counts = unpivot(df, [], columns, value_type="string").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("n"), "value"))
    rows = counts.withColumn("place", place).where(F.col("place") <= most).collect()
    return [sorted(r["value"] for r in rows if r["column_name"] == c) for c in columns]


def fit_design(train: DataFrame, spec: FeatureSpec, features_col: str = "features") -> PipelineModel:
    """Fit the design-matrix pipeline on training rows only.

    Categories are indexed alphabetically with a spare index for rare levels
    and those unseen in training, so free text can be a category; numbers are either given a sentinel for missing
    values (for trees) or mean-imputed (for linear models and networks).
    """
    stages = []
    idx = [f"{c}__idx" for c in spec.categorical]
    if spec.categorical:
        levels = common_levels(_prepared(train, spec), spec.categorical)
        # One model per column: PySpark fills up shorter lists of levels with nulls.
        stages += [StringIndexerModel.from_arrays_of_labels([own], [c], [i], "keep") for own, c, i in zip(levels, spec.categorical, idx)]
    if spec.categorical and spec.indicators:
        # The spare index is the level without a slot.
        hot = [f"{c}__hot" for c in spec.categorical]
        stages.append(OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=True))
        idx = hot
    nums = spec.numeric
    if spec.impute == "mean" and nums:
        imputed = [f"{c}__imp" for c in nums]
        stages.append(Imputer(inputCols=nums, outputCols=imputed, strategy="mean"))
        nums = imputed
    stages.append(VectorAssembler(inputCols=nums + idx, outputCol=features_col, handleInvalid="keep"))
    return Pipeline(stages=stages).fit(_prepared(train, spec))


def apply_design(model: PipelineModel, df: DataFrame, spec: FeatureSpec) -> DataFrame:
    return model.transform(_prepared(df, spec))


def index_levels(model: PipelineModel, df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``df`` with each category replaced by the number of its level in ``<name>__idx``: the part of a design that is worth keeping.

    Text is looked up once this way, not in each pass over the rows. :func:`assemble` makes the vectors.
    """
    indexers = [s for s in model.stages if isinstance(s, StringIndexerModel)]
    text = df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL)) for c in spec.categorical})
    # Only the description of the new columns comes from Spark ML: its lookups call a function for each value.
    described = PipelineModel(indexers).transform(text).schema
    numbers = []
    for c, indexer in zip(spec.categorical, indexers):
        levels = list(indexer.labelsArray[0])
        place = F.array_position(F.lit(levels) if levels else F.array().cast("array<string>"), F.col(c))
        numbers.append(F.when(place > 0, place - 1).otherwise(len(levels)).cast("short").alias(f"{c}__idx", metadata=described[f"{c}__idx"].metadata))
    return text.select(*[c for c in df.columns if c not in spec.categorical], *numbers)


def assemble(model: PipelineModel, indexed: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Feature vectors of rows from :func:`index_levels`, the same as those of :func:`apply_design`.

    Spark doesn't move a filter before the step that makes vectors, so select rows first.
    """
    rest = PipelineModel([s for s in model.stages if not isinstance(s, StringIndexerModel)])
    numbers = {i: F.col(i).cast("double").alias(i, metadata=indexed.schema[i].metadata) for i in (f"{c}__idx" for c in spec.categorical)}
    plain = _prepared(indexed, FeatureSpec(spec.numeric, [], spec.impute))
    return rest.transform(plain.select(*[numbers.get(c, F.col(c)) for c in plain.columns]))


def feature_names(spec: FeatureSpec, design: PipelineModel | None = None) -> list[str]:
    """Names of the vector slots, in assembler order; indicators are named by the fitted design's levels."""
    if not (spec.indicators and spec.categorical):
        return list(spec.numeric) + list(spec.categorical)
    return list(spec.numeric) + [f"{c}={level}" for c, stage in zip(spec.categorical, design.stages) for level in stage.labelsArray[0]]


@dataclass
class BoostParams:
    eta: float = 0.1
    max_depth: int = 6
    subsample: float = 1.0
    colsample: float = 1.0
    nrounds: int = 100
    scale_pos_weight: float = 1.0
    min_child_weight: float = 1.0
    seed: int = 42

    def rounds(self) -> int:
        """Whole rounds: fractional round counts are cut to their integer part."""
        return max(1, int(math.floor(self.nrounds)))


def with_class_weight(df: DataFrame, label_col: str, scale_pos_weight: float, weight_col: str = "_w") -> DataFrame:
    return df.withColumn(weight_col, F.when(F.col(label_col) == 1, F.lit(float(scale_pos_weight)))
                         .otherwise(F.lit(1.0)))


def boosted_trees(params: BoostParams, label_col: str = "label", features_col: str = "features",
                  max_bins: int = MAX_BINS) -> GBTClassifier:
    """``GBTClassifier`` for the given parameters.

    ``min_child_weight`` is a Hessian sum in second-order boosting; under
    log loss each row contributes at most 0.25, so it is mapped to at least
    ``4 * min_child_weight`` rows per leaf.
    """
    strategy = "all" if params.colsample >= 1 else str(float(params.colsample))
    gbt = GBTClassifier(labelCol=label_col, featuresCol=features_col, maxIter=params.rounds(),
                        maxDepth=int(params.max_depth), stepSize=float(params.eta),
                        subsamplingRate=float(params.subsample), featureSubsetStrategy=strategy,
                        minInstancesPerNode=max(1, int(math.ceil(4 * params.min_child_weight))),
                        maxBins=max_bins, seed=params.seed, checkpointInterval=10)
    if params.scale_pos_weight != 1:
        gbt.setWeightCol("_w")
    return gbt


# Independent fits (folds, grid points, candidates) submitted at once. Each
# boosting round is a few small Spark jobs whose cost is mostly scheduling,
# so concurrent fits fill the cores that one fit leaves idle, as Spark ML's
# CrossValidator does with its ``parallelism`` setting.
FIT_PARALLELISM = 5


def run_fits(fits: Sequence[Callable[[], object]], parallelism: int = FIT_PARALLELISM) -> list:
    """Run independent Spark fits from a few driver threads; results keep the input order."""
    if parallelism <= 1 or len(fits) <= 1:
        return [fit() for fit in fits]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(fits))) as pool:
        return list(pool.map(lambda fit: fit(), fits))


def fit_boosted(train: DataFrame, params: BoostParams, label_col: str = "label") -> GBTClassificationModel:
    ensure_checkpoint_dir(train.sparkSession)
    data = with_class_weight(train, label_col, params.scale_pos_weight) if params.scale_pos_weight != 1 else train
    return boosted_trees(params, label_col).fit(data)


def positive_probability(df: DataFrame, out_col: str = "score", prob_col: str = "probability") -> DataFrame:
    return df.withColumn(out_col, vector_to_array(F.col(prob_col)).getItem(1))


@dataclass
class TreeTable:
    """All nodes of a boosted model in arrays; a leaf leads to itself. Node 0 of tree ``i`` is ``roots[i]``."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left_levels: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def margins(self, x: np.ndarray, rounds: Sequence[int]) -> np.ndarray:
        """The ensemble's margin of each row after each of some rounds."""
        total, out, rows, wanted = np.zeros(len(x)), np.zeros((len(rounds), len(x))), np.arange(len(x)), list(rounds)
        for number, root in enumerate(self.roots, start=1):
            node = np.full(len(x), root)
            for _ in range(self.depth):
                value = x[rows, self.feature[node]]
                level = self.left_levels[node, np.clip(value, 0, self.left_levels.shape[1] - 1).astype(int)]
                node = np.where(np.isnan(self.threshold[node]), level, value <= self.threshold[node]).astype(bool).choose(
                    (self.right[node], self.left[node]))
            total += self.value[node]
            if number in wanted:
                out[wanted.index(number)] = total
        return out


def tree_table(model: GBTClassificationModel) -> TreeTable:
    """Read a fitted model's nodes from its saved form; their number depends on rounds and depth only."""
    spark = SparkSession.getActiveSession()
    path = f"{checkpoint_root(spark)}/models/rounds_{uuid.uuid4().hex}"
    model.write().save(path)
    n = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").toPandas().sort_values(["treeID", "id"], ignore_index=True)
    starts = n.groupby("treeID").cumcount().eq(0).to_numpy().nonzero()[0]
    shift = starts[n["treeID"].to_numpy()]
    inner = (n["leftChild"] >= 0).to_numpy()
    split = n["split"].tolist()
    by_level = [bool(i and s["numCategories"] >= 0) for i, s in zip(inner, split)]
    levels = np.zeros((len(n), max([1, *(s["numCategories"] for s, c in zip(split, by_level) if c)])), bool)
    threshold = np.zeros(len(n))
    for i, (is_inner, is_level, s) in enumerate(zip(inner, by_level, split)):
        if is_level:
            levels[i, np.asarray(s["leftCategoriesOrThreshold"], int)] = True
            threshold[i] = np.nan
        elif is_inner:
            threshold[i] = s["leftCategoriesOrThreshold"][0]
    own = np.arange(len(n))
    return TreeTable(starts, np.array([s["featureIndex"] if i else 0 for i, s in zip(inner, split)]), threshold, levels,
                     np.where(inner, n["leftChild"] + shift, own), np.where(inner, n["rightChild"] + shift, own),
                     n["prediction"].to_numpy() * np.array(model.treeWeights)[n["treeID"]], max(t.depth for t in model.trees))


#: Steps of the probability scale on which rows are counted for the metrics of each round.
SCORE_STEPS = 1 << 16


def step_counter(trees: TreeTable, rounds: Sequence[int], group_cols: Sequence[str] = ()) -> Callable:
    """Counts the rows of a task by group, round, step and label.

    Counts add up over all batches: in a single batch most steps hold one row, so there would be about as many counts as rows and rounds.
    """
    def count(batches):
        counts = {}
        for pdf in batches:
            for key, part in pdf.groupby(list(group_cols), dropna=False) if group_cols else [((), pdf)]:
                x, positive = np.vstack(part["_x"].to_numpy()), part["_y"].to_numpy() == 1
                # A model's score is 1 / (1 + exp(-2 margin)).
                steps = np.ceil(SCORE_STEPS / (1 + np.exp(-2 * trees.margins(x, rounds)))).astype(int).clip(1) - 1
                found = counts.setdefault(key, np.zeros((len(rounds), 2 * SCORE_STEPS), np.int32))
                for total, row in zip(found, steps + SCORE_STEPS * positive):
                    total += np.bincount(row, minlength=2 * SCORE_STEPS)
        for key, found in counts.items():
            for number, (neg, pos) in zip(rounds, found.reshape(-1, 2, SCORE_STEPS)):
                step = np.flatnonzero(neg + pos)
                yield pd.DataFrame({**dict(zip(group_cols, key)), "round": number, "step": step, "pos": pos[step], "neg": neg[step]})

    return count


def counts_by_round(model: GBTClassificationModel, df: DataFrame, label_col: str = "label", group_cols: Sequence[str] = (),
                    rounds: Sequence[int] | None = None, features_col: str = "features") -> DataFrame:
    """``group_cols, round, step, pos, neg``: how many rows of each label the model scores in a step after each round.

    Rows are scored after all rounds in one pass and counted inside each task, so no table has a row for each loan and round.
    Steps 0 to 65535 cut the probability scale evenly; those from 32768 on are above 0.5.
    """
    trees = tree_table(model)
    rounds = list(rounds or range(1, len(trees.roots) + 1))
    fields = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in group_cols)

    rows = df.select(*group_cols, vector_to_array(features_col).alias("_x"), (F.col(label_col) == 1).cast("int").alias("_y"))
    counted = rows.mapInPandas(step_counter(trees, rounds, group_cols), f"{fields + ', ' if fields else ''}round int, step int, pos long, neg long")
    return counted.groupBy(*group_cols, "round", "step").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))


def auc_by_round(model: GBTClassificationModel, df: DataFrame, label_col: str = "label", group_cols: Sequence[str] = (),
                 rounds: Sequence[int] | None = None) -> DataFrame:
    """``group_cols, round, auc``: ROC area of the model truncated after each round; scores in the same step count as ties."""
    keys = [*group_cols, "round"]
    above = F.sum("pos").over(Window.partitionBy(*keys).orderBy(F.desc("step"))) - F.col("pos")
    ranked = counts_by_round(model, df, label_col, group_cols, rounds).withColumn("won", F.col("neg") * (above + F.col("pos") / 2))
    return ranked.groupBy(*keys).agg(
        F.try_divide(F.sum("won"), F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))


def loss_by_round(model: GBTClassificationModel, df: DataFrame, label_col: str = "label") -> list[float]:
    """Mean log loss of the model truncated after each round."""
    p = (F.col("step") + 0.5) / SCORE_STEPS
    loss = F.sum(-F.col("pos") * F.ln(p) - F.col("neg") * F.ln(1 - p)) / F.sum(F.col("pos") + F.col("neg"))
    return [r["loss"] for r in counts_by_round(model, df, label_col).groupBy("round").agg(loss.alias("loss")).orderBy("round").collect()]


def fit_until_no_gain(train: DataFrame, aside: DataFrame, params: BoostParams, patience: int = 10, first: int = 50) -> GBTClassificationModel:
    """Boosted trees up to the round with the lowest loss on rows kept aside.

    Trees are added, twice as many each time, until ``patience`` rounds brought no gain or ``params.nrounds`` is reached. The same
    seed gives the same first trees, so the final fit is the start of the longest one.
    """
    rounds = min(first, params.rounds())
    while True:
        model = fit_boosted(train, replace(params, nrounds=rounds))
        losses = loss_by_round(model, aside)
        best = 1 + int(np.argmin(losses)) if losses else rounds
        if best + patience <= rounds or rounds == params.rounds():
            return model if best == rounds else fit_boosted(train, replace(params, nrounds=best))
        rounds = min(2 * rounds, params.rounds())


def holdout_auc(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> float | None:
    th = metrics.threshold_counts(scored.withColumn("_g", F.lit(1)), ["_g"], score_col=score_col,
                                  label_col=label_col)
    row = metrics.roc_auc(th, ["_g"]).first()
    return None if row is None else row["auc"]


def early_stop_round(aucs: Sequence[tuple[int, float]], patience: int) -> tuple[int, int, float]:
    """``(best_round, rounds_run, best_auc)`` of a watch that stops after ``patience`` rounds without gain."""
    best_r, best_v, run = None, -math.inf, 0
    for r, v in sorted(aucs):
        run = r
        if v is not None and v > best_v:
            best_r, best_v = r, v
        elif best_r is not None and r - best_r >= patience:
            break
    return best_r, run, best_v
