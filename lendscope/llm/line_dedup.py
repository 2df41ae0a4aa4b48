"""Removal of lines that repeat across documents, with levelled sorted runs of line hashes.

Documents come in batches, in ascending order of their ids. The keys of all lines seen so far lie in
sorted runs. A batch drops the lines whose keys the runs hold, keeps a new key only in the first
document that has it, and adds its new keys as one more run. When a level has ``fan_out`` runs, they
are merged into one run of the next level, so that a long series of batches leaves few runs to join. The number of
batches grows with the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import new_folder, stored

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rows without an id come after all others.
LAST_ID = (1 << 63) - 1
#: Documents in a batch, and the batches of a smaller table.
BATCH_ROWS, LEAST_BATCHES = 5_000_000, 4


class LineRuns:
    """The distinct line keys seen so far, two 64-bit hashes each, in levelled runs sorted by key."""

    def __init__(self, spark: SparkSession, fan_out: int = 2):
        self.spark, self.fan_out = spark, fan_out
        self.folder = new_folder(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, keys: DataFrame) -> str:
        self.written += 1
        path = f"{self.folder}/run-{self.written:06d}"
        keys.repartitionByRange("h1", "h2").sortWithinPartitions("h1", "h2").write.parquet(path)
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("h1 long, h2 long").parquet(*paths)

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` that no run holds."""
        paths = [p for level in self.levels for p in level]
        return keys.join(self._read(paths), ["h1", "h2"], "left_anti") if paths else keys

    def add(self, keys: DataFrame) -> None:
        """Add keys that no run holds yet, then merge the levels that are full."""
        self.levels[0].append(self._write(keys.select("h1", "h2")))
        for level, paths in enumerate(self.levels):
            if len(paths) >= self.fan_out:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._read(paths)))
                self.levels[level] = []


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _drop_in_batch(docs: DataFrame, runs: LineRuns, min_chars: int, last: bool) -> DataFrame:
    """One batch: mark the lines to drop and rebuild the texts. Nobody reads the keys of the last one."""
    lines = stored(
        docs.select("order_id", "text_id", F.posexplode("lines").alias("at", "line"))
        .withColumn("key", line_key("line")).where(F.char_length("key") >= min_chars)
        .select("order_id", "text_id", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "lines")
    keys = lines.groupBy("h1", "h2").agg(F.min("order_id").alias("first_id"), F.max("order_id").alias("last_id"))
    fresh = stored(runs.unseen(keys), "fresh-lines")
    # Only keys that lose a line take part in the join with the lines.
    shared = (keys.join(fresh.select("h1", "h2", F.lit(True).alias("fresh")), ["h1", "h2"], "left")
              .where("fresh is null or first_id < last_id")
              .select("h1", "h2", F.when(F.col("fresh"), F.col("first_id")).alias("keeper")))
    # Stored, so that Spark knows their size: if they are few, the texts needn't move to meet them.
    drops = stored(lines.join(shared, ["h1", "h2"]).where("keeper is null or order_id > keeper")
                   .groupBy("order_id", "text_id").agg(F.collect_set("at").alias("dropped")), "dropped-lines")
    if not last:
        runs.add(fresh)
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return (docs.join(drops, ["order_id", "text_id"], "left")
            .withColumn("kept_text", F.when(F.col("dropped").isNull(), F.array_join("lines", "\n"))
                        .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")))
            .withColumn("n_lines", F.size("lines").cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size("dropped"), F.lit(0)).cast("long")))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 10,
                        batches: int | None = None) -> DataFrame:
    """Keep each line only in the document with the smallest id that holds it.

    Returns the rows of ``docs`` with kept_text, n_lines (before dropping) and n_dropped. Lines count as
    equal without regard to blanks at their ends and to the case of A-Z; keys of fewer than
    ``min_chars`` characters always stay. Within its first document a line stays as often as it
    occurs. A null text counts as empty: one empty line. Rows without an id count as one document that
    comes last, and repeated rows stay and lose the same lines. Columns that bear the new names are replaced.

    The ids are cut into ``batches`` ranges of about equal size, which go through the runs one by one; without a
    number, a range holds at most about five million documents.
    """
    batches = batches or max(LEAST_BATCHES, -(-docs.count() // BATCH_ROWS))
    docs = docs.drop("kept_text", "n_lines", "n_dropped")
    body = F.coalesce(F.col(text), F.lit(""))
    own = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(key).cast("long"), F.lit(LAST_ID)).alias("order_id"),
                      F.xxhash64(body).alias("text_id"), F.split(body, "\n", -1).alias("lines"))
    shares = [i / batches for i in range(1, batches)]
    edges = docs.agg(F.percentile_approx(F.col(key).cast("long"), shares, 1000)).first()[0] if shares else None
    bounds = [None, *sorted(set(edges or [])), None]
    runs, parts = LineRuns(docs.sparkSession), []
    for low, high in zip(bounds, bounds[1:]):
        batch = own
        if low is not None:
            batch = batch.where(F.col("order_id") > low)
        if high is not None:
            batch = batch.where(F.col("order_id") <= high)
        parts.append(_drop_in_batch(batch, runs, min_chars, last=high is None))
    return reduce(DataFrame.unionByName, parts).select("row.*", "kept_text", "n_lines", "n_dropped")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of what is left of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
