import os

from pyspark.sql import functions as F

import corpus_pipeline

#: Names that the operators use for columns of their own.
TAKEN = ["toxicity_score", "n_lines", "n_dropped", "kept_text", "row_id", "row", "lines", "others", "kept", "component_id", "node"]


def test_every_stage_keeps_the_columns_and_handles_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.concat(F.lit(c), F.coalesce("doc_id", F.lit(0))) for c in TAKEN})
    for some in (docs, docs.limit(0)):
        before = some.count()
        for name, stage in corpus_pipeline.STAGES:
            kept = corpus_pipeline.stored(stage(spark, some, folder), "stage")
            assert kept.columns[:len(docs.columns)] == docs.columns, name
            assert 0.85 * some.count() <= kept.count() <= some.count(), name
            assert not kept.where(" or ".join(f"{c} != concat('{c}', coalesce(doc_id, 0))" for c in TAKEN)).count(), name
            some = kept
        assert some.count() <= before
