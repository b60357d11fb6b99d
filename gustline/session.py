"""Spark session and shared working folder.

Jobs that cut lineage or keep tables between runs write under the folder the
cluster names in ``spark.checkpoint.dir``. Only when that is unset (a local run
or a test) is a private folder created and registered instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.gustline.store.dir"


def build_session(app_name: str = "gustline", master: str | None = None, shuffle_partitions: int | None = None):
    """A session with adaptive execution on; ``master`` and partitions only when given (local runs)."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.constraintPropagation.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def tune_for_wide_records(spark: SparkSession) -> None:
    """Session settings the record plans need.

    Logger records travel as 28 positional columns that are re-derived in
    several projections (parse, finite check, fill, calibration). Catalyst's
    constraint inference grows exponentially with such alias chains and can
    spend minutes, or the whole driver heap, planning one query. The jobs
    push their filters explicitly, so the inferred constraints add nothing and
    the inference is switched off.

    One generated function over all 28 columns also grows past 8000 bytes, beyond which the JVM never compiles it and
    interprets it for every row. With that limit Spark runs such a stage operator by operator, in functions that are compiled.

    A task that writes a table kept by year holds one file open for each of its years, up to a limit, instead of sorting
    its wide records by year first, which spills to disk on long tables.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "16")


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that all executors share, as ``spark.checkpoint.dir`` names it, the same for every application.

    A local session may leave it unset and gets a private folder; on a cluster that would scatter the tables over
    the executors' own disks, so it is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="gustline-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and return it read back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing the plan), computes the plan exactly once, and gives later
    stages a columnar copy with column pruning and filter pushdown. Each call
    writes a new folder, so concurrent runs never share one.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "gustline-tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_root(spark: SparkSession, name: str) -> str:
    """Folder of the kept output tables for one landing folder ``name``.

    ``spark.gustline.store.dir`` wins when set; otherwise the tables live under
    the checkpoint folder.
    """
    base = spark.conf.get(STORE_CONF, None) or os.path.join(checkpoint_root(spark), "gustline-store")
    return os.path.join(base, name)
