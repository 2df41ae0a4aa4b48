from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.sql import functions as F

from lendscope.operators import learners


def test_auc_by_round_equals_the_area_of_each_shorter_model(spark):
    rows = spark.range(900).select((F.rand(1) * 9).alias("a"), F.floor(F.rand(2) * 5).alias("b"), F.floor(F.rand(3) * 2).alias("part"), F.rand(4).alias("u"))
    rows = rows.withColumn("label", (F.col("u") < F.col("a") / 18 + (F.col("b") % 2) / 3).cast("int"))
    packed = VectorAssembler(inputCols=["a", "b"], outputCol="raw").transform(rows)
    packed = VectorIndexer(inputCol="raw", outputCol="features", maxCategories=6).fit(packed).transform(packed).cache()
    params = lambda n: learners.BoostParams(eta=0.3, max_depth=3, nrounds=n)
    found = {(r["part"], r["round"]): r["auc"] for r in learners.auc_by_round(
        learners.fit_boosted(packed, params(6)), packed, group_cols=["part"]).collect()}
    assert len(found) == 12
    for n in (1, 3, 6):
        scored = learners.positive_probability(learners.fit_boosted(packed, params(n)).transform(packed))
        for part in (0, 1):
            assert abs(learners.holdout_auc(scored.where(F.col("part") == part)) - found[part, n]) < 1e-4
