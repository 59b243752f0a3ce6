"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import fresh_work_path


MAX_BATCH = "3m"
# Row groups are held in memory until they are complete, one for each task that writes.
FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python in batches of at most ``MAX_BATCH``,
    so that batches of long texts fit beside each other in an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", MAX_BATCH)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and return the copy.

    Later steps read the copy, so a lost executor costs a re-read and not the
    work before it, and every reader sees the same rows.
    """
    path = fresh_work_path(df.sparkSession, kind)
    df.write.options(**FILE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
