"""Stored series and statistics that grow batch by batch, and their compaction."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.minutes import packed_minutes
from fleetlens.operators.activity import activity_state, activity_state_from_sparse, merge_states, row_activity, statistics_from_state
from fleetlens.operators.reshape import bundled_series, sparse_series, unbundled_series
from fleetlens.session import fresh_work_path
from fleetlens.sources.parts import PartStore


class ActivityStores:
    """The sparse series and the per-function statistics of all batches so far, under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._series = PartStore(
            spark, posixpath.join(path, "sparse_series"), ("hashfunction", "day", "task"), bundle=bundled_series, unbundle=unbundled_series
        )
        self._states = PartStore(spark, posixpath.join(path, "function_statistics"), ("hashfunction",), merge_states)

    def add(self, invocations: DataFrame, batch: str) -> None:
        """Add the invocation rows of a batch to both; a batch that is already in changes nothing.

        The wide rows are read once: statistics come from the part just added to the
        series, unless an earlier run stopped between the two."""
        part = self._series.add(sparse_series(invocations), batch)
        state = activity_state_from_sparse(self.spark.read.parquet(part)) if part else activity_state(row_activity(invocations))
        self._states.add(state, batch)

    def add_each(self, invocations: DataFrame, batches: int) -> None:
        """Add the rows whose column ``batch`` is 0, then those with 1, and so on.

        The wide rows are read once: they are set aside by batch, with their minutes
        in one column, so that a batch neither reads nor plans 1,440 columns again."""
        packed, folder = packed_minutes(invocations), fresh_work_path(self.spark, "invocation_batches")
        packed.write.partitionBy("batch").parquet(folder)
        delivered = self.spark.read.schema(packed.schema).parquet(folder)
        for batch in range(batches):
            self.add(delivered.where(F.col("batch") == batch), str(batch))

    def series(self) -> DataFrame:
        return self._series.read()

    def statistics(self) -> DataFrame:
        return statistics_from_state(self._states.read())

    def compact(self, file_mb: int = 64) -> DataFrame:
        """Merge the small files of both and report, for each, its rows, files before and after, and bytes.

        Replaced files that this object has written are removed, so results read
        from it earlier must have been used by then."""
        report = []
        for name, store in (("sparse_series", self._series), ("function_statistics", self._states)):
            before, _ = store.size()
            store.compact(file_mb)
            store.remove_replaced()
            report.append((name, store.read().count(), before, *store.size()))
        return self.spark.createDataFrame(
            report, "store string, rows bigint, files_before bigint, files_after bigint, bytes_after bigint"
        )
