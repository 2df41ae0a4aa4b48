"""From raw documents to token ids: toxic texts, repeated lines, near copies and benchmark leaks go.

Each stage takes the documents that the one before kept and returns documents with the same columns; the last one
adds their token ids. ``run`` writes every stage's result to the shared checkpoint folder and reads it again, so a
lost executor never repeats an earlier stage. Columns of the documents may have any names: but for text and n_chars, the stages leave them
as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.bpe import encode_and_decode
from lendscope.llm.common import stored
from lendscope.llm.decontaminate import benchmark_matches
from lendscope.llm.line_dedup import drop_repeated_lines
from lendscope.llm.near_duplicates import group_near_duplicates
from lendscope.llm.toxicity import fit_on_labels, score_toxicity

REJECTED_FROM = 0.7
#: Benchmark items with fewer words also occur in clean documents.
LEAST_ITEM_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents with a toxicity score below 0.7."""
    model = fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = "score_" + "_".join(docs.columns)  # a name that no column has
    return score_toxicity(docs, model, name=score).where(F.col(score) < REJECTED_FROM).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line in its first document only. Documents that lose all their lines stay, with an empty text."""
    packed = docs.select("doc_id", "text", F.struct([c for c in docs.columns if c != "text"]).alias("others"))
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast(docs.schema["n_chars"].dataType)}
    return drop_repeated_lines(packed).select([(new[c] if c in new else F.col("others")[c]).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies; of a repeated row, one."""
    kept = group_near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_id").alias("kept_text_id")).distinct()
    rows = docs.dropDuplicates(["doc_id", "text"])
    return rows.join(kept, rows.doc_id.eqNullSafe(kept.kept_id) & (F.xxhash64(rows.text) == kept.kept_text_id), "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no benchmark item of five words or more."""
    found = benchmark_matches(docs.select(F.xxhash64("doc_id", "text").alias("row_id"), "text"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"), key="row_id")
    leaks = found.where(F.col("item_words") >= LEAST_ITEM_WORDS).select("row_id").distinct()
    return docs.join(leaks, F.xxhash64(docs.doc_id, docs.text) == leaks.row_id, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text and what they decode to."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder that also holds labels and benchmark items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
