"""Spark session defaults and the shared working folder.

Jobs that persist intermediate state (model store, stream checkpoints, lineage
cuts) write under the cluster's shared ``spark.checkpoint.dir``.  It is read
from the running session; a job never invents a machine-local folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings that suit this workload on any cluster size: adaptive execution
# re-plans joins and coalesces partitions at run time, skew handling splits hot
# join partitions, and the session clock is UTC so minute arithmetic never
# depends on a zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: on a cluster the folder must be shared
    storage that every executor and the driver can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (for example "
            "an object-store or HDFS folder) before running jobs that keep state"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under ``<spark.checkpoint.dir>/fleetlens``."""
    return posixpath.join(checkpoint_root(spark), "fleetlens", *parts)


def fresh_work_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the shared working area, for one run."""
    return work_path(spark, kind, uuid.uuid4().hex)


def suit_wide_rows(spark: SparkSession) -> None:
    """Let the session read and pass on rows of 1,445 columns in small batches, and write them unsorted.

    Columns are read one after the other and then put together row by row.  With the
    usual 4,096 rows that is 50 MB at a time, which no processor cache holds.  A table
    partitioned by day is written to a file for each day at once; to sort such rows
    by day first would take 12 KB of disk for each."""
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "256")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "3m")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "32")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Long iterative jobs (boosting rounds, repeated upserts) call this so that a
    lost executor recomputes from the saved copy instead of the whole history.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
