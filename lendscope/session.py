"""Spark session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "lendscope", extra: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution on and UTC time.

    On a cluster the master and partition count come from the submit
    command; ``shuffle_partitions`` only matters for local runs.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: The longest method, in bytes, that the JVM compiles; it interprets longer ones.
COMPILED_METHOD_BYTES = 8000


def compile_wide_rows(spark: SparkSession) -> None:
    """Have Spark generate methods that the JVM compiles.

    By default Spark puts a whole stage into one method of up to 65,535 bytes. With dozens of columns that method is
    interpreted, several times slower. Under this limit Spark splits the code instead; results stay the same.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(name)) > COMPILED_METHOD_BYTES:
        spark.conf.set(name, str(COMPILED_METHOD_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream state write below this folder so
    that a lost executor or a restarted driver finds its state again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def cut_lineage(df):
    """Reliable checkpoint into the shared checkpoint folder.

    Used between the iterations of long tuning loops so that plans stay
    small and a lost executor does not replay the whole history.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    For tables that several steps read: columns are compressed, each step reads only those it needs, and Spark
    knows the size when it picks a join. Partitions and row order aren't kept.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's reliable checkpoints below the shared checkpoint folder.

    Iterative learners (boosted trees) checkpoint their per-round state there,
    which keeps task closures small over hundreds of rounds.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
