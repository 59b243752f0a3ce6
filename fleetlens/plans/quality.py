"""Quarantine unusable raw trace rows before analysis."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fleetlens.constants import TRACE_TABLES
from fleetlens.operators.quality import classify_rows, clean, quarantined, reason_counts
from fleetlens.session import cut_lineage
from fleetlens.sources import storage
from fleetlens.sources.trace import TraceTables


def quarantine_trace_rows(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write clean rows and quarantined rows (with reasons and copy counts) per
    table under ``output``, and return quarantined row counts per table, day
    and reason.

    Layout: ``<output>/clean/<table>`` holds one copy of every row meeting no
    reason; ``<output>/quarantine/<table>`` holds each distinct bad row with
    its ``reasons`` and the number of stored rows it stands for.
    """
    t = TraceTables(spark, tables)
    counts = []
    with storage.published(spark, "quarantine", tables, output) as output:
        for name in TRACE_TABLES:
            df = t.table(name)
            # Saved once for both writes, where executors that are lost can't take it with them.
            classified = cut_lineage(classify_rows(df, name))
            clean(classified, df.columns).write.mode("overwrite").parquet(posixpath.join(output, "clean", name))
            quarantined(classified).write.mode("overwrite").parquet(posixpath.join(output, "quarantine", name))
            counts.append(reason_counts(spark.read.parquet(posixpath.join(output, "quarantine", name)), name))
    return reduce(DataFrame.unionByName, counts)


QUARANTINE_TRACE_ROWS_SQL = """
WITH packed AS (
    SELECT day, hashowner, hashapp, hashfunction, trigger, list_value(*COLUMNS('^m[0-9]+$')) AS cells
    FROM fn_invocations
), inv AS (
    SELECT day, hashfunction IS NULL AS null_key,
           len(list_filter(cells, lambda x: x IS NULL OR x < 0)) > 0 AS bad_cell,
           row_number() OVER (PARTITION BY day, hashowner, hashapp, hashfunction, trigger, cells) AS copy_no
    FROM packed
), dur AS (
    SELECT day, hashfunction IS NULL AS null_key, (average IS NULL OR percentile_average_99 IS NULL) AS missing_measure,
           row_number() OVER (PARTITION BY day, hashowner, hashapp, hashfunction, average, count, minimum, maximum, percentile_average_0, percentile_average_1, percentile_average_25, percentile_average_50, percentile_average_75, percentile_average_99, percentile_average_100) AS copy_no
    FROM fn_durations
), mem AS (
    SELECT day, hashapp IS NULL AS null_key, averageallocatedmb IS NULL AS missing_measure,
           row_number() OVER (PARTITION BY day, hashowner, hashapp, samplecount, averageallocatedmb, averageallocatedmb_pct1, averageallocatedmb_pct5, averageallocatedmb_pct25, averageallocatedmb_pct50, averageallocatedmb_pct75, averageallocatedmb_pct95, averageallocatedmb_pct99, averageallocatedmb_pct100) AS copy_no
    FROM app_memory
), flags AS (
    SELECT 'fn_invocations' AS table_name, day, null_key, bad_cell, false AS missing_measure, copy_no > 1 AS repeat FROM inv
    UNION ALL SELECT 'fn_durations', day, null_key, false, missing_measure, copy_no > 1 FROM dur
    UNION ALL SELECT 'app_memory', day, null_key, false, missing_measure, copy_no > 1 FROM mem
)
SELECT table_name, day, reason, CAST(count(*) AS BIGINT) AS rows
FROM (UNPIVOT flags ON null_key, bad_cell, missing_measure, repeat INTO NAME reason VALUE flagged)
WHERE flagged GROUP BY table_name, day, reason"""
