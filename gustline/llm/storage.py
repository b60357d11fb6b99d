"""Intermediate tables in the cluster's shared folder, and gapless numbering of groups of any size."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a local session, whose one process sees its own disk, may leave it unset and gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = "file://" + tempfile.mkdtemp(prefix="gustline-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{shared_folder(spark)}/llm-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once as Parquet and read it back: later steps neither recompute it nor depend on its executors."""
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of about 4 MB, set for the session.

    Spark counts 10,000 rows to a batch, and each task holds several copies of its batch at a time.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def bucket_count(spark: SparkSession) -> int:
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def number_within(df: DataFrame, keys: list[str], order: list[str], name: str, bucket: Column | None = None) -> DataFrame:
    """Add column `name`: 0, 1, 2, ... without gaps within each group of `keys`.

    A group is cut into buckets by a hash of `order`, numbered apart and shifted by the sizes of the buckets before,
    so that a group holding most rows still spreads over all tasks. `bucket` cuts them otherwise: its values are numbered
    in their order. `df` is read twice: pass a stored table.
    """
    cut = df.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(bucket_count(df.sparkSession))) if bucket is None else bucket)
    group = [*keys, "__bucket"]
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = cut.groupBy(*group).count().select(*group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__shift"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order)) - 1
    return cut.withColumn("__place", place).join(shifts, group).withColumn(name, F.col("__place") + F.col("__shift")).drop("__bucket", "__place", "__shift")


def in_fold(doc_id, folds: int = 5):
    """Whether a document is held out from training: the fold comes from its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0
