"""Approximate fleet summaries that stay cheap at any scale.

Each job makes one pass over the table and keeps a fixed-size summary per
group and task, so memory does not grow with the number of functions or rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.minutes import with_positive_total
from fleetlens.operators.sketches import heavy_hitters, quantile_rows
from fleetlens.sources.trace import TraceTables

DEMAND_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
LATENCY_QUANTILES = (0.5, 0.9, 0.99)


def approx_daily_active_functions_of(invocations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct functions with a positive cell, per day (HyperLogLog++)."""
    rows = with_positive_total(invocations, ["day", "hashfunction"])
    return rows.groupBy("day").agg(
        F.approx_count_distinct(F.when(F.col("pos_total") > 0, F.col("hashfunction")), rsd)
        .cast("double")
        .alias("approx_functions")
    )


def approx_daily_active_functions(spark: SparkSession, tables: str) -> DataFrame:
    return approx_daily_active_functions_of(TraceTables(spark, tables).invocations())


def approx_function_demand_quantiles_of(invocations: DataFrame) -> DataFrame:
    """Approximate quantiles of per-row daily invocation totals, per day."""
    rows = with_positive_total(invocations.where(F.col("hashfunction").isNotNull()), ["day"], total="value")
    return quantile_rows(rows, ["day"], "value", DEMAND_QUANTILES).select("day", "q", F.col("value").cast("bigint"))


def approx_function_demand_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return approx_function_demand_quantiles_of(TraceTables(spark, tables).invocations())


def approx_latency_quantiles_of(durations: DataFrame) -> DataFrame:
    """Approximate fleet percentiles of the daily p99 execution time, per day."""
    rows = durations.select("day", F.col("percentile_average_99").alias("value"))
    return quantile_rows(rows, ["day"], "value", LATENCY_QUANTILES).select("day", "q", F.col("value").cast("double"))


def approx_latency_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return approx_latency_quantiles_of(TraceTables(spark, tables).durations())


def approx_heavy_hitter_functions_of(invocations: DataFrame, support: float = 0.001) -> DataFrame:
    """Functions holding at least ``support`` of all positive invocations."""
    rows = with_positive_total(invocations.where(F.col("hashfunction").isNotNull()), ["hashfunction"], total="invocations")
    return heavy_hitters(rows, "hashfunction", "invocations", support=support, slack=support / 10)


def approx_heavy_hitter_functions(spark: SparkSession, tables: str) -> DataFrame:
    return approx_heavy_hitter_functions_of(TraceTables(spark, tables).invocations())
