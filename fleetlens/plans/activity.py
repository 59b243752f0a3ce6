"""Sparse series, per-function statistics and the labelled feature table.

These jobs turn the wide daily minute matrix into what the invocation model
consumes.  The reshape is map-only; the statistics take one shuffle keyed by
function over one pre-summarised row per daily row.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.constants import HISTORY_LAST_DAY, TRACE_DAYS
from fleetlens.functions.minutes import with_positive_summary
from fleetlens.operators.activity import (
    STATE_COLUMNS,
    activity_state,
    activity_state_from_sparse,
    function_statistics_of,
    labelled_features_of,
    merge_states,
    row_activity,
    statistics_from_state,
)
from fleetlens.operators.reshape import dense_minutes, distinct_wide_rows, sparse_series
from fleetlens.session import fresh_work_path
from fleetlens.sources import storage
from fleetlens.sources.trace import TraceTables

log = logging.getLogger("fleetlens")

SPARSE_SCHEMA = T.StructType(
    [
        T.StructField("hashfunction", T.StringType()),
        T.StructField("invocations", T.LongType()),
        T.StructField("global_minute", T.IntegerType()),
    ]
)


# --------------------------------------------------------------- sparse series


@dataclass
class SparseSeriesReport:
    path: str
    rows: int
    missing_days: list[int] = field(default_factory=list)


def present_days(df: DataFrame, first_day: int = 1, last_day: int = TRACE_DAYS) -> list[int]:
    """Days in ``first_day..last_day`` having at least one row (reads only ``day``)."""
    rows = df.where(F.col("day").between(first_day, last_day)).select("day").distinct().collect()
    return sorted(r.day for r in rows)


def store_sparse_series(invocations: DataFrame, output: str) -> SparseSeriesReport:
    """Replace the stored sparse series at ``output`` with that of ``invocations``.

    Reports the trace days missing from the input and the number of stored rows
    (counted while writing, not by a second pass).  When no trace day is present
    nothing is written.
    """
    days = present_days(invocations)
    missing = [d for d in range(1, TRACE_DAYS + 1) if d not in days]
    if missing:
        log.warning("invocation days missing from the input and skipped: %s", missing)
    if not days:
        log.warning("no invocation day 1-%d found; the sparse series was not written", TRACE_DAYS)
        return SparseSeriesReport(output, 0, missing)
    seen = Observation("sparse_series")
    sparse_series(invocations).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(output)
    rows = int(seen.get["rows"])
    log.info("stored the sparse series with %d rows at %s", rows, output)
    return SparseSeriesReport(output, rows, missing)


def combine_sparse_series(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Reshape all daily invocation rows into the stored sparse series and read it back."""
    with storage.published(spark, "sparse_series", tables, output) as output:
        report = store_sparse_series(TraceTables(spark, tables).invocations(), output)
    if len(report.missing_days) == TRACE_DAYS:  # nothing was written; an earlier run's series may lie there
        return spark.createDataFrame([], SPARSE_SCHEMA)
    return spark.read.parquet(output)


def sparse_daily_summary_of(invocations: DataFrame) -> DataFrame:
    """Rows, functions and invocations of the sparse series per day, computed
    from per-row summaries instead of the exploded cells."""
    rows = with_positive_summary(invocations.where(F.col("day").between(1, TRACE_DAYS)), ["hashfunction", "day"])
    return (
        rows.groupBy("day")
        .agg(
            F.sum("pos_minutes").alias("sparse_rows"),
            F.count_distinct(F.when(F.col("pos_minutes") > 0, F.col("hashfunction"))).alias("functions"),
            F.sum("pos_total").alias("invocations"),
        )
        .where(F.col("sparse_rows") > 0)
        .select(F.col("day").cast("int"), "sparse_rows", "functions", "invocations")
    )


def sparse_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    return sparse_daily_summary_of(TraceTables(spark, tables).invocations())


def rebuild_wide_from_sparse(spark: SparkSession, tables: str) -> DataFrame:
    """One 1,440-minute row per function and day, rebuilt from the sparse series."""
    return dense_minutes(sparse_series(TraceTables(spark, tables).invocations()))


def row_summaries(invocations: DataFrame) -> DataFrame:
    """What day-level jobs need of every invocation row, without its minute columns."""
    keys = ["day", "hashowner", "hashapp", "hashfunction", "trigger"]
    return with_positive_summary(invocations, keys, positions=True).select(
        *keys,
        F.col("pos_total").alias("invocations"),
        F.col("pos_minutes").cast("int").alias("active_minutes"),
        F.col("pos_max").alias("peak_invocations"),
        F.col("first_pos_minute").alias("first_minute"),
        F.col("last_pos_minute").alias("last_minute"),
    )


def daily_row_summary(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Store a summary of every invocation row, in place of an older one, and read it back."""
    with storage.published(spark, "row_summary", tables, output) as output:
        row_summaries(TraceTables(spark, tables).invocations()).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


# ---------------------------------------------------------- repeated raw rows


def dedup_invocation_rows(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the invocation table with exact repeats collapsed, and read it back."""
    with storage.published(spark, "dedup_invocations", tables, output) as output:
        distinct_wide_rows(TraceTables(spark, tables).invocations()).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


# -------------------------------------------------------- function statistics


def function_statistics(spark: SparkSession, tables: str) -> DataFrame:
    return function_statistics_of(TraceTables(spark, tables).invocations())


def statistics_from_stored_series(spark: SparkSession, series_path: str) -> DataFrame:
    """Per-function statistics read from a stored sparse series (as written by
    :func:`combine_sparse_series`), for pipelines that keep the series."""
    sparse = spark.read.parquet(series_path).select(*SPARSE_SCHEMA.fieldNames())
    log.info("reading the sparse series at %s", series_path)
    return statistics_from_state(activity_state_from_sparse(sparse))


def labelled_features(spark: SparkSession, tables: str) -> DataFrame:
    return labelled_features_of(function_statistics(spark, tables))


def function_active_days(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (function, day) pairs with an invocation in the history window."""
    rows = row_activity(TraceTables(spark, tables).invocations(), 1, HISTORY_LAST_DAY)
    pairs = rows.groupBy("hashfunction", "day").agg(F.sum("pos_minutes").alias("_cells"))
    return pairs.where(F.col("_cells") > 0).select("hashfunction", F.col("day").cast("int"))


def class_balance_of(features: DataFrame) -> DataFrame:
    return features.agg(
        F.count(F.lit(1)).alias("functions"),
        F.coalesce(F.sum("label"), F.lit(0)).cast("bigint").alias("positives"),
    ).withColumn("positive_share", F.try_divide(F.col("positives").cast("double"), F.col("functions")))


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    return class_balance_of(labelled_features(spark, tables))


# ------------------------------------------------- incremental statistics store


class StatisticsStore:
    """Per-function statistics kept up to date one landed day at a time.

    Each fold writes a new version folder ``v<n>/state`` and then, last, its
    ``folded_days`` marker listing every day folded so far.  A version without
    the marker (a run stopped part way) is ignored and overwritten by the next
    attempt, and a day already listed is skipped, so repeating or resuming a run
    leaves the state unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_dir(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def current(self) -> tuple[int, set[int]]:
        """(latest committed version, its folded days); (0, set()) when empty."""
        for name in reversed(storage.list_names(self.spark, self.path)):
            if not name.startswith("v"):
                continue
            marker = storage.read_text(self.spark, f"{self.path}/{name}/folded_days")
            if marker is not None:
                return int(name[1:]), set(json.loads(marker))
        return 0, set()

    def state(self) -> DataFrame | None:
        version, _ = self.current()
        if version == 0:
            return None
        return self.spark.read.parquet(f"{self._version_dir(version)}/state")

    def fold_day(self, invocations: DataFrame, day: int) -> bool:
        """Upsert the statistics of ``day``; False when it was already folded."""
        version, days = self.current()
        if day in days:
            log.info("day %d is already folded into %s; skipped", day, self.path)
            return False
        fresh = activity_state(row_activity(invocations, day, day))
        previous = self.state()
        merged = fresh if previous is None else merge_states(previous, fresh)
        target = self._version_dir(version + 1)
        merged.select(*STATE_COLUMNS).write.mode("overwrite").parquet(f"{target}/state")
        storage.write_text(self.spark, f"{target}/folded_days", json.dumps(sorted(days | {day})))
        return True

    def statistics(self) -> DataFrame:
        state = self.state()
        if state is None:
            raise RuntimeError(f"no statistics have been folded into {self.path}")
        return statistics_from_state(state)


def refresh_function_statistics(
    spark: SparkSession, tables: str, state_path: str | None = None, days: list[int] | None = None
) -> DataFrame:
    """Fold each trace day into a statistics store, one run per day, and return
    the resulting per-function statistics."""
    store = StatisticsStore(spark, state_path or fresh_work_path(spark, "statistics_store"))
    invocations = TraceTables(spark, tables).invocations()
    for day in days or range(1, TRACE_DAYS + 1):
        store.fold_day(invocations, day)
    return store.statistics()


# ------------------------------------------------------------ DuckDB statements

_SPARSE_CTE = """
sparse AS (
    SELECT hashfunction, CAST(cnt AS BIGINT) AS invocations,
           CAST((day - 1) * 1440 + CAST(substr(minute, 2) AS INTEGER) AS INTEGER) AS global_minute
    FROM (UNPIVOT (SELECT day, hashfunction, COLUMNS('^m[0-9]+$') FROM fn_invocations WHERE day BETWEEN 1 AND 14)
          ON COLUMNS('^m[0-9]+$') INTO NAME minute VALUE cnt)
    WHERE cnt > 0
)"""

COMBINE_SPARSE_SERIES_SQL = f"WITH {_SPARSE_CTE}\nSELECT * FROM sparse"

_STATISTICS_CTE = f"""{_SPARSE_CTE},
s AS (
    SELECT hashfunction, invocations AS n, global_minute AS gm, (global_minute - 1) // 1440 + 1 AS day
    FROM sparse WHERE hashfunction IS NOT NULL
),
stats AS (
    SELECT hashfunction,
           CAST(coalesce(sum(n) FILTER (WHERE gm <= 14400), 0) AS BIGINT) AS total_invocations,
           CAST(count(*) FILTER (WHERE gm <= 14400) AS BIGINT) AS active_minutes,
           CAST(count(DISTINCT day) FILTER (WHERE gm <= 14400) AS BIGINT) AS days_active,
           CAST(max(n) FILTER (WHERE gm <= 14400) AS BIGINT) AS max_invocations,
           CAST(coalesce(sum(n) FILTER (WHERE gm >= 10081 AND gm <= 14400), 0) AS BIGINT) AS recent_invocations,
           CAST(coalesce(sum(n) FILTER (WHERE gm <= 4320), 0) AS BIGINT) AS early_invocations,
           CAST(coalesce(sum(n) FILTER (WHERE gm > 14400), 0) AS BIGINT) AS target
    FROM s GROUP BY hashfunction
)"""

FUNCTION_STATISTICS_SQL = f"WITH {_STATISTICS_CTE}\nSELECT * FROM stats"

_FEATURES_CTE = f"""{_STATISTICS_CTE},
features AS (
    SELECT hashfunction, total_invocations, active_minutes,
           CAST(greatest(days_active, 1) AS BIGINT) AS days_active,
           max_invocations, recent_invocations, early_invocations,
           recent_invocations / (early_invocations + 1.0) AS trend_ratio,
           total_invocations / CAST(greatest(active_minutes, 1) AS DOUBLE) AS avg_inv_per_min,
           active_minutes / (greatest(days_active, 1) * 1440.0) AS activity_density,
           CAST(target > 0 AS INTEGER) AS label
    FROM stats WHERE active_minutes > 0
)"""

LABELLED_FEATURES_SQL = f"WITH {_FEATURES_CTE}\nSELECT * FROM features"

CLASS_BALANCE_SQL = f"""WITH {_FEATURES_CTE}
SELECT CAST(count(*) AS BIGINT) AS functions, CAST(coalesce(sum(label), 0) AS BIGINT) AS positives,
       CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(label), 0) / count(*) END AS positive_share
FROM features"""

FUNCTION_ACTIVE_DAYS_SQL = f"""WITH {_SPARSE_CTE}
SELECT DISTINCT hashfunction, CAST((global_minute - 1) // 1440 + 1 AS INTEGER) AS day
FROM sparse WHERE hashfunction IS NOT NULL AND global_minute <= 14400"""

SPARSE_DAILY_SUMMARY_SQL = f"""WITH {_SPARSE_CTE}
SELECT CAST((global_minute - 1) // 1440 + 1 AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS sparse_rows,
       CAST(count(DISTINCT hashfunction) AS BIGINT) AS functions, CAST(sum(invocations) AS BIGINT) AS invocations
FROM sparse GROUP BY 1"""

REBUILD_WIDE_FROM_SPARSE_SQL = f"""WITH {_SPARSE_CTE},
per_minute AS (
    SELECT hashfunction, CAST((global_minute - 1) // 1440 + 1 AS INTEGER) AS day,
           CAST(global_minute - ((global_minute - 1) // 1440) * 1440 AS INTEGER) AS minute,
           CAST(sum(invocations) AS BIGINT) AS n
    FROM sparse WHERE hashfunction IS NOT NULL GROUP BY ALL
),
keys AS (SELECT DISTINCT hashfunction, day FROM per_minute)
SELECT k.hashfunction, k.day, list(coalesce(p.n, 0) ORDER BY g.minute) AS minute_counts
FROM keys k CROSS JOIN (SELECT CAST(range AS INTEGER) AS minute FROM range(1, 1441)) g
LEFT JOIN per_minute p ON p.hashfunction = k.hashfunction AND p.day = k.day AND p.minute = g.minute
GROUP BY k.hashfunction, k.day"""

DAILY_ROW_SUMMARY_SQL = """
WITH p AS (
    SELECT day, hashowner, hashapp, hashfunction, trigger, list_value(*COLUMNS('^m[0-9]+$')) AS cells FROM fn_invocations
), a AS (
    SELECT *, list_filter(cells, lambda x: x > 0) AS above,
           list_filter(range(1, 1441), lambda i: cells[i] > 0) AS minutes FROM p
)
SELECT day, hashowner, hashapp, hashfunction, trigger, CAST(coalesce(list_sum(above), 0) AS BIGINT) AS invocations,
       CAST(len(above) AS INTEGER) AS active_minutes, list_max(above) AS peak_invocations,
       CAST(list_min(minutes) AS INTEGER) AS first_minute, CAST(list_max(minutes) AS INTEGER) AS last_minute
FROM a"""

DEDUP_INVOCATION_ROWS_SQL = """
SELECT day, hashowner, hashapp, hashfunction, trigger, minute_counts, CAST(count(*) AS BIGINT) AS copies
FROM (SELECT day, hashowner, hashapp, hashfunction, trigger,
             list_value(*COLUMNS('^m[0-9]+$')) AS minute_counts FROM fn_invocations)
GROUP BY ALL"""
