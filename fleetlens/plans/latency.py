"""Execution time and memory beside demand.

Joins here pair tables that were first reduced on their own side: durations
and invocations per (day, app, function), memory and invocations per
(day, app).  Adaptive execution picks broadcast or sort-merge from the
measured sizes and splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.constants import MEMORY_DAYS
from fleetlens.functions.minutes import with_positive_total
from fleetlens.sources.trace import TraceTables

PERCENTILES = (
    "percentile_average_0",
    "percentile_average_1",
    "percentile_average_25",
    "percentile_average_50",
    "percentile_average_75",
    "percentile_average_99",
    "percentile_average_100",
)


def function_day_profile_of(invocations: DataFrame, durations: DataFrame) -> DataFrame:
    """Each invocation row beside each duration row of the same day, app and
    function (NULL keys never match; repeated keys multiply)."""
    inv = with_positive_total(invocations, ["day", "hashapp", "hashfunction"], total="invocations")
    dur = durations.select(
        "day",
        "hashapp",
        "hashfunction",
        F.col("count").alias("executions"),
        F.col("average").alias("avg_ms"),
        F.col("percentile_average_99").alias("p99_ms"),
    )
    # Both sides grow with the trace, so neither is sent whole to every task.
    return inv.join(dur.hint("merge"), ["day", "hashapp", "hashfunction"], "inner").select(
        "day", "hashapp", "hashfunction", "invocations", "executions", "avg_ms", "p99_ms"
    )


def function_day_profile(spark: SparkSession, tables: str) -> DataFrame:
    t = TraceTables(spark, tables)
    return function_day_profile_of(t.invocations(), t.durations())


def app_latency_profile_of(durations: DataFrame) -> DataFrame:
    """Execution-weighted mean time and slowest p99 per app and day."""
    valid = F.col("average").isNotNull() & F.col("count").isNotNull()
    grouped = (
        durations.where(F.col("hashapp").isNotNull())
        .groupBy("hashapp", "day")
        .agg(
            F.coalesce(F.sum(F.when(valid, F.col("count"))), F.lit(0).cast("bigint")).alias("executions"),
            F.sum(F.when(valid, F.col("average") * F.col("count"))).alias("_weighted"),
            F.max("percentile_average_99").alias("max_p99_ms"),
            F.count_distinct("hashfunction").alias("functions"),
        )
    )
    return grouped.select(
        "hashapp",
        "day",
        "executions",
        F.when(F.col("executions") != 0, F.col("_weighted") / F.col("executions")).alias("weighted_avg_ms"),
        "max_p99_ms",
        "functions",
    )


def app_latency_profile(spark: SparkSession, tables: str) -> DataFrame:
    return app_latency_profile_of(TraceTables(spark, tables).durations())


def app_memory_demand_of(memory: DataFrame, invocations: DataFrame) -> DataFrame:
    """Mean allocated memory beside invocations per app and day (days 1-12)."""
    mem = (
        memory.where(F.col("day").between(1, MEMORY_DAYS) & F.col("hashapp").isNotNull())
        .groupBy("hashapp", "day")
        .agg(F.avg("averageallocatedmb").alias("avg_mem"))
    )
    inv = (
        with_positive_total(
            invocations.where(F.col("day").between(1, MEMORY_DAYS) & F.col("hashapp").isNotNull()), ["hashapp", "day"]
        )
        .groupBy("hashapp", "day")
        .agg(F.sum("pos_total").alias("invocations"))
    )
    joined = mem.join(inv, ["hashapp", "day"], "left").withColumn(
        "invocations", F.coalesce("invocations", F.lit(0).cast("bigint"))
    )
    return joined.select(
        "hashapp",
        "day",
        "avg_mem",
        "invocations",
        F.when(F.col("invocations") != 0, F.col("avg_mem") * 1000 / F.col("invocations")).alias(
            "mb_per_1k_invocations"
        ),
    )


def app_memory_demand(spark: SparkSession, tables: str) -> DataFrame:
    t = TraceTables(spark, tables)
    return app_memory_demand_of(t.memory(), t.invocations())


def owner_gb_seconds_of(durations: DataFrame, memory: DataFrame) -> DataFrame:
    """Execution time and gigabyte-seconds per owner and day (days 1-12).

    Exact repeats count once.  Memory is averaged per app and day before the join,
    so several memory rows never multiply execution time."""
    metered = F.col("day").between(1, MEMORY_DAYS)
    held = (
        memory.where(metered & F.col("hashapp").isNotNull())
        .distinct()
        .groupBy("day", "hashapp")
        .agg(F.avg("averageallocatedmb").alias("_mb"))
    )
    ran = F.when((F.col("average") > 0) & (F.col("count") > 0), F.col("average") * F.col("count") / 1000)
    per_app = (
        durations.where(metered)
        .distinct()
        .groupBy("hashowner", "day", "hashapp")
        .agg(F.coalesce(F.sum(ran), F.lit(0.0)).alias("_seconds"))
    )
    zero = F.lit(0.0)
    return (
        per_app.join(held, ["day", "hashapp"], "left")
        .groupBy("hashowner", "day")
        .agg(
            F.sum("_seconds").alias("execution_seconds"),
            F.coalesce(F.sum(F.col("_seconds") * F.col("_mb") / 1024), zero).alias("gb_seconds"),
            F.coalesce(F.sum(F.when(F.col("_mb").isNull(), F.col("_seconds"))), zero).alias("unmetered_seconds"),
        )
    )


def owner_gb_seconds(spark: SparkSession, tables: str) -> DataFrame:
    t = TraceTables(spark, tables)
    return owner_gb_seconds_of(t.durations(), t.memory())


MEMORY_SPREADS = {"full": (100, 1), "wide": (95, 5), "middle": (75, 25), "tail": (99, 50)}


def memory_percentile_spread_of(memory: DataFrame) -> DataFrame:
    """Mean distance between memory percentiles per app and day, in MB."""
    spreads = [
        F.avg(F.col(f"averageallocatedmb_pct{high}") - F.col(f"averageallocatedmb_pct{low}")).alias(f"{name}_spread_mb")
        for name, (high, low) in MEMORY_SPREADS.items()
    ]
    known = memory.where(F.col("hashapp").isNotNull())
    return known.groupBy("hashapp", "day").agg(F.count(F.lit(1)).alias("rows"), *spreads)


def memory_percentile_spread(spark: SparkSession, tables: str) -> DataFrame:
    return memory_percentile_spread_of(TraceTables(spark, tables).memory())


OWNER_GB_SECONDS_SQL = """
WITH d AS (
    SELECT hashowner, day, hashapp,
           coalesce(sum(average * count / 1000) FILTER (WHERE average > 0 AND count > 0), 0) AS seconds
    FROM (SELECT DISTINCT * FROM fn_durations WHERE day BETWEEN 1 AND 12) GROUP BY ALL
), m AS (
    SELECT day, hashapp, avg(averageallocatedmb) AS mb
    FROM (SELECT DISTINCT * FROM app_memory WHERE day BETWEEN 1 AND 12) GROUP BY ALL
)
SELECT d.hashowner, d.day, sum(seconds) AS execution_seconds, coalesce(sum(seconds * mb / 1024), 0) AS gb_seconds,
       coalesce(sum(seconds) FILTER (WHERE mb IS NULL), 0) AS unmetered_seconds
FROM d LEFT JOIN m ON m.day = d.day AND m.hashapp = d.hashapp
GROUP BY d.hashowner, d.day"""

MEMORY_PERCENTILE_SPREAD_SQL = """
SELECT hashapp, day, CAST(count(*) AS BIGINT) AS rows,
       avg(averageallocatedmb_pct100 - averageallocatedmb_pct1) AS full_spread_mb,
       avg(averageallocatedmb_pct95 - averageallocatedmb_pct5) AS wide_spread_mb,
       avg(averageallocatedmb_pct75 - averageallocatedmb_pct25) AS middle_spread_mb,
       avg(averageallocatedmb_pct99 - averageallocatedmb_pct50) AS tail_spread_mb
FROM app_memory WHERE hashapp IS NOT NULL GROUP BY hashapp, day"""


def duration_problems(durations: DataFrame) -> DataFrame:
    """(day, problem) for every problem of every duration row; a row with two
    problems yields two rows."""
    measures = ["average", "count", "minimum", "maximum", *PERCENTILES]
    any_missing = F.lit(False)
    for c in measures:
        any_missing = any_missing | F.col(c).isNull()
    all_present = F.lit(True)
    for c in PERCENTILES:
        all_present = all_present & F.col(c).isNotNull()
    ordered = F.lit(True)
    for lo, hi in zip(PERCENTILES, PERCENTILES[1:]):
        ordered = ordered & (F.col(lo) <= F.col(hi))
    in_range_known = F.col("average").isNotNull() & F.col("minimum").isNotNull() & F.col("maximum").isNotNull()
    out_of_range = (F.col("average") < F.col("minimum")) | (F.col("average") > F.col("maximum"))
    problems = F.array(
        F.when(any_missing, F.lit("missing_measure")),
        F.when(all_present & ~ordered, F.lit("unordered_percentiles")),
        F.when(in_range_known & out_of_range, F.lit("average_out_of_range")),
        F.when(F.col("count").isNotNull() & (F.col("count") <= 0), F.lit("nonpositive_count")),
    )
    return durations.select("day", F.explode(F.array_compact(problems)).alias("problem"))


def duration_quality_report_of(durations: DataFrame) -> DataFrame:
    return duration_problems(durations).groupBy("day", "problem").agg(F.count(F.lit(1)).alias("rows"))


def duration_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return duration_quality_report_of(TraceTables(spark, tables).durations())


def tail_latency_drift_of(durations: DataFrame) -> DataFrame:
    """Per app, function and day, the day's p99 beside the previous day with a
    p99, and the change between them.

    A day's repeated rows collapse to their largest p99 first (a partial
    aggregate), so the window that finds the previous day sees at most one row
    per trace day for each function.
    """
    daily = (
        durations.where(
            F.col("hashapp").isNotNull() & F.col("hashfunction").isNotNull() & F.col("percentile_average_99").isNotNull()
        )
        .groupBy("hashapp", "hashfunction", "day")
        .agg(F.max("percentile_average_99").alias("p99_ms"))
    )
    order = Window.partitionBy("hashapp", "hashfunction").orderBy("day")
    with_previous = daily.select(
        "hashapp",
        "hashfunction",
        F.col("day").cast("int"),
        "p99_ms",
        F.lag("day").over(order).cast("int").alias("previous_day"),
        F.lag("p99_ms").over(order).alias("previous_p99_ms"),
    )
    return with_previous.where(F.col("previous_day").isNotNull()).withColumn(
        "p99_change_ms", F.col("p99_ms") - F.col("previous_p99_ms")
    )


def tail_latency_drift(spark: SparkSession, tables: str) -> DataFrame:
    return tail_latency_drift_of(TraceTables(spark, tables).durations())


# ------------------------------------------------------------ DuckDB statements

FUNCTION_DAY_PROFILE_SQL = """
WITH inv AS (
    SELECT day, hashapp, hashfunction,
           CAST(coalesce(list_sum(list_filter(list_value(*COLUMNS('^m[0-9]+$')), lambda x: x > 0)), 0) AS BIGINT)
               AS invocations
    FROM fn_invocations
)
SELECT i.day, i.hashapp, i.hashfunction, i.invocations, d.count AS executions,
       d.average AS avg_ms, d.percentile_average_99 AS p99_ms
FROM inv i JOIN fn_durations d ON i.day = d.day AND i.hashapp = d.hashapp AND i.hashfunction = d.hashfunction"""

APP_LATENCY_PROFILE_SQL = """
WITH g AS (
    SELECT hashapp, day,
           CAST(coalesce(sum(count) FILTER (WHERE average IS NOT NULL AND count IS NOT NULL), 0) AS BIGINT) AS executions,
           sum(average * count) FILTER (WHERE average IS NOT NULL AND count IS NOT NULL) AS w,
           max(percentile_average_99) AS max_p99_ms,
           CAST(count(DISTINCT hashfunction) AS BIGINT) AS functions
    FROM fn_durations WHERE hashapp IS NOT NULL GROUP BY hashapp, day
)
SELECT hashapp, day, executions, CASE WHEN executions = 0 THEN NULL ELSE w / executions END AS weighted_avg_ms,
       max_p99_ms, functions
FROM g"""

APP_MEMORY_DEMAND_SQL = """
WITH mem AS (
    SELECT hashapp, day, avg(averageallocatedmb) AS avg_mem FROM app_memory
    WHERE day BETWEEN 1 AND 12 AND hashapp IS NOT NULL GROUP BY hashapp, day
), inv AS (
    SELECT hashapp, day,
           sum(coalesce(list_sum(list_filter(list_value(*COLUMNS('^m[0-9]+$')), lambda x: x > 0)), 0)) AS n
    FROM fn_invocations WHERE day BETWEEN 1 AND 12 AND hashapp IS NOT NULL GROUP BY hashapp, day
)
SELECT m.hashapp, m.day, m.avg_mem, CAST(coalesce(i.n, 0) AS BIGINT) AS invocations,
       CASE WHEN coalesce(i.n, 0) = 0 THEN NULL ELSE m.avg_mem * 1000 / i.n END AS mb_per_1k_invocations
FROM mem m LEFT JOIN inv i ON m.hashapp = i.hashapp AND m.day = i.day"""

DURATION_QUALITY_REPORT_SQL = """
WITH flags AS (
    SELECT day,
        (average IS NULL OR count IS NULL OR minimum IS NULL OR maximum IS NULL OR percentile_average_0 IS NULL
         OR percentile_average_1 IS NULL OR percentile_average_25 IS NULL OR percentile_average_50 IS NULL
         OR percentile_average_75 IS NULL OR percentile_average_99 IS NULL OR percentile_average_100 IS NULL)
            AS missing_measure,
        coalesce(NOT (percentile_average_0 <= percentile_average_1 AND percentile_average_1 <= percentile_average_25
             AND percentile_average_25 <= percentile_average_50 AND percentile_average_50 <= percentile_average_75
             AND percentile_average_75 <= percentile_average_99 AND percentile_average_99 <= percentile_average_100), false)
            AS unordered_percentiles,
        coalesce(average < minimum OR average > maximum, false) AND average IS NOT NULL AND minimum IS NOT NULL
            AND maximum IS NOT NULL AS average_out_of_range,
        coalesce(count <= 0, false) AS nonpositive_count
    FROM fn_durations
)
SELECT day, problem, CAST(count(*) AS BIGINT) AS rows
FROM (UNPIVOT flags ON missing_measure, unordered_percentiles, average_out_of_range, nonpositive_count
      INTO NAME problem VALUE flagged)
WHERE flagged GROUP BY day, problem"""

TAIL_LATENCY_DRIFT_SQL = """
WITH daily AS (
    SELECT hashapp, hashfunction, day, max(percentile_average_99) AS p99_ms FROM fn_durations
    WHERE hashapp IS NOT NULL AND hashfunction IS NOT NULL AND percentile_average_99 IS NOT NULL
    GROUP BY hashapp, hashfunction, day
), w AS (
    SELECT hashapp, hashfunction, CAST(day AS INTEGER) AS day, p99_ms,
           CAST(lag(day) OVER (PARTITION BY hashapp, hashfunction ORDER BY day) AS INTEGER) AS previous_day,
           lag(p99_ms) OVER (PARTITION BY hashapp, hashfunction ORDER BY day) AS previous_p99_ms
    FROM daily
)
SELECT *, p99_ms - previous_p99_ms AS p99_change_ms FROM w WHERE previous_day IS NOT NULL"""
