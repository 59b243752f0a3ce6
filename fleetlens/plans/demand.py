"""Fleet demand: who invokes how much, when, and how concentrated it is.

Day-level questions (per app, owner, trigger, day) summarise each wide row in
place and aggregate those summaries; minute-level questions keep the
minutes of a row together (:mod:`fleetlens.operators.active_minutes`).  Every
aggregate runs partial-then-final, so a hot app or owner is pre-reduced inside
each task before the shuffle.  Questions that follow one function through time
(idle gaps) work on distinct active minutes, at most 20,160 per function, so no
group is unbounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.constants import MINUTES_PER_DAY, TRACE_DAYS, TRACE_MINUTES
from fleetlens.functions.minutes import (
    day_bit,
    day_of_minute,
    global_minute,
    minute_of_day,
    positive_cells,
    with_positive_summary,
    with_positive_total,
)
from fleetlens.operators.active_minutes import follow_minutes, listed_minutes, minute_load, total_minutes
from fleetlens.operators.ranking import with_running_sum
from fleetlens.sources.trace import TraceTables


def _active(column: str) -> F.Column:
    """``column`` on rows with a positive cell, NULL otherwise (for distinct counts)."""
    return F.when(F.col("pos_total") > 0, F.col(column))


def _inv(spark: SparkSession, tables: str) -> DataFrame:
    return TraceTables(spark, tables).invocations()


# ------------------------------------------------------------ per-group demand


def daily_app_demand_of(invocations: DataFrame) -> DataFrame:
    rows = with_positive_total(invocations, ["hashapp", "day", "hashfunction"])
    return rows.groupBy("hashapp", "day").agg(
        F.sum("pos_total").alias("invocations"),
        F.count_distinct(_active("hashfunction")).alias("functions"),
        F.count(F.lit(1)).alias("rows"),
    )


def daily_app_demand(spark: SparkSession, tables: str) -> DataFrame:
    return daily_app_demand_of(_inv(spark, tables))


def owner_daily_demand_of(invocations: DataFrame) -> DataFrame:
    rows = with_positive_total(invocations, ["hashowner", "day", "hashapp", "hashfunction"])
    return rows.groupBy("hashowner", "day").agg(
        F.sum("pos_total").alias("invocations"),
        F.count_distinct(_active("hashapp")).alias("apps"),
        F.count_distinct(_active("hashfunction")).alias("functions"),
    )


def owner_daily_demand(spark: SparkSession, tables: str) -> DataFrame:
    return owner_daily_demand_of(_inv(spark, tables))


def trigger_mix_of(invocations: DataFrame) -> DataFrame:
    rows = with_positive_total(invocations, ["trigger", "day", "hashfunction"])
    per_trigger = rows.groupBy("trigger", "day").agg(
        F.sum("pos_total").alias("invocations"),
        F.count_distinct(_active("hashfunction")).alias("functions"),
    )
    # The window runs over the aggregated rows: a few trigger kinds per day.
    day_total = F.sum("invocations").over(Window.partitionBy("day"))
    return per_trigger.withColumn("share", F.try_divide(F.col("invocations").cast("double"), day_total))


def trigger_mix(spark: SparkSession, tables: str) -> DataFrame:
    return trigger_mix_of(_inv(spark, tables))


def daily_active_functions_of(invocations: DataFrame) -> DataFrame:
    rows = with_positive_total(invocations, ["day", "hashfunction", "hashapp", "hashowner"])
    return rows.groupBy("day").agg(
        F.count_distinct(_active("hashfunction")).alias("functions"),
        F.count_distinct(_active("hashapp")).alias("apps"),
        F.count_distinct(_active("hashowner")).alias("owners"),
        F.count(F.lit(1)).alias("rows"),
    )


def daily_active_functions(spark: SparkSession, tables: str) -> DataFrame:
    return daily_active_functions_of(_inv(spark, tables))


def app_inventory_of(invocations: DataFrame) -> DataFrame:
    """Owners, functions, trigger kinds and days per app over the whole trace.
    The trigger set is built map-side per task, so a hot app ships one short
    set per task, never its rows."""
    return (
        invocations.where(F.col("hashapp").isNotNull())
        .groupBy("hashapp")
        .agg(
            F.count_distinct("hashowner").alias("owners"),
            F.count_distinct("hashfunction").alias("functions"),
            F.array_sort(F.collect_set("trigger")).alias("triggers"),
            F.count_distinct("day").cast("int").alias("days"),
        )
    )


def app_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return app_inventory_of(_inv(spark, tables))


# ------------------------------------------------------------ per-minute demand


def fleet_minute_load_of(invocations: DataFrame) -> DataFrame:
    """Fleet invocations and active functions in each of the trace's 20,160
    minutes, quiet minutes included."""
    rows = invocations.where(F.col("day").between(1, TRACE_DAYS))
    per_minute = minute_load(rows).select(global_minute("day", "minute").alias("global_minute"), "invocations", "active_functions")
    # The calendar is a fixed 20,160-row dimension, independent of data size.
    calendar = invocations.sparkSession.range(1, TRACE_MINUTES + 1).select(F.col("id").cast("int").alias("global_minute"))
    return calendar.join(per_minute, "global_minute", "left").select(
        "global_minute",
        day_of_minute("global_minute").alias("day"),
        minute_of_day("global_minute").alias("minute_of_day"),
        F.coalesce("invocations", F.lit(0).cast("bigint")).alias("invocations"),
        F.coalesce("active_functions", F.lit(0).cast("bigint")).alias("active_functions"),
    )


def fleet_minute_load(spark: SparkSession, tables: str) -> DataFrame:
    return fleet_minute_load_of(_inv(spark, tables))


def hourly_function_demand_of(invocations: DataFrame) -> DataFrame:
    cells = positive_cells(invocations.where(F.col("hashfunction").isNotNull()), ["hashfunction", "day"])
    return cells.groupBy(
        "hashfunction", "day", F.floor((F.col("minute") - 1) / 60).cast("int").alias("hour")
    ).agg(
        F.sum("invocations").alias("invocations"),
        F.max("invocations").alias("peak_minute_invocations"),
        F.count(F.lit(1)).alias("active_minutes"),
    )


def hourly_function_demand(spark: SparkSession, tables: str) -> DataFrame:
    return hourly_function_demand_of(_inv(spark, tables))


def peak_minute_per_app_of(invocations: DataFrame) -> DataFrame:
    """Each app-day's busiest minute (earliest on ties) and its share of the day."""
    listed = listed_minutes(invocations.where(F.col("hashapp").isNotNull()), ["hashapp", "day"])

    def peaks(sums: np.ndarray) -> list[pa.Array]:
        return [pa.array((sums.argmax(axis=1) + 1).astype(np.int32)), pa.array(sums.max(axis=1, initial=0)), pa.array(sums.sum(axis=1))]

    per_day = total_minutes(listed, peaks, "peak_minute int, peak_invocations bigint, day_invocations bigint")
    return per_day.where(F.col("day_invocations") > 0).withColumn("peak_share", F.col("peak_invocations") / F.col("day_invocations"))


def peak_minute_per_app(spark: SparkSession, tables: str) -> DataFrame:
    return peak_minute_per_app_of(_inv(spark, tables))


# -------------------------------------------------------- whole-trace rankings


def function_totals(invocations: DataFrame) -> DataFrame:
    """Positive total and active days of every non-NULL function over all days."""
    rows = with_positive_total(invocations.where(F.col("hashfunction").isNotNull()), ["hashfunction", "day"])
    return rows.groupBy("hashfunction").agg(
        F.sum("pos_total").alias("total_invocations"),
        F.count_distinct(_active("day")).cast("int").alias("days_seen"),
    )


def top_functions_of(invocations: DataFrame, k: int = 100) -> DataFrame:
    order = [F.col("total_invocations").desc(), F.col("hashfunction").asc()]
    top = function_totals(invocations).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "hashfunction",
        "total_invocations",
        "days_seen",
    )


def top_functions_by_invocations(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    return top_functions_of(_inv(spark, tables), k)


def invocation_share_curve_of(invocations: DataFrame) -> DataFrame:
    """Cumulative share of demand held by the busiest functions, ranked
    globally with range partitioning (no single-task window)."""
    totals = function_totals(invocations).select("hashfunction", "total_invocations")
    ranked = with_running_sum(
        totals,
        [F.col("total_invocations").desc(), F.col("hashfunction").asc()],
        "total_invocations",
        name="cumulative",
        position="rank",
        grand_total="grand_total",
        row_count="functions",
    )
    return ranked.select(
        "rank",
        "hashfunction",
        "total_invocations",
        F.try_divide(F.col("cumulative").cast("double"), F.col("grand_total")).alias("cumulative_share"),
        (F.col("rank") / F.col("functions")).alias("rank_share"),
    )


def invocation_share_curve(spark: SparkSession, tables: str) -> DataFrame:
    return invocation_share_curve_of(_inv(spark, tables))


# ------------------------------------------------------------ function lives


def function_lifespan_of(invocations: DataFrame) -> DataFrame:
    rows = with_positive_summary(
        invocations.where(F.col("day").between(1, TRACE_DAYS) & F.col("hashfunction").isNotNull()),
        ["hashfunction", "day"],
        positions=True,
    )
    spans = rows.groupBy("hashfunction").agg(
        F.min(global_minute("day", "first_pos_minute")).alias("first_minute"),
        F.max(global_minute("day", "last_pos_minute")).alias("last_minute"),
        F.bit_count(F.bit_or(F.when(F.col("pos_minutes") > 0, day_bit("day")))).cast("int").alias("active_days"),
    )
    return spans.where(F.col("first_minute").isNotNull()).select(
        "hashfunction",
        "first_minute",
        "last_minute",
        day_of_minute("first_minute").alias("first_day"),
        day_of_minute("last_minute").alias("last_day"),
        "active_days",
        (day_of_minute("last_minute") - day_of_minute("first_minute") + 1).cast("int").alias("span_days"),
    )


def function_lifespan(spark: SparkSession, tables: str) -> DataFrame:
    return function_lifespan_of(_inv(spark, tables))


def function_idle_gaps_of(invocations: DataFrame) -> DataFrame:
    """Histogram of idle minutes between consecutive active minutes per function."""

    def gaps(functions: pa.RecordBatch, owner: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        same = owner[1:] == owner[:-1]
        found, pairs = np.unique(owner[1:][same] * TRACE_MINUTES + np.diff(at)[same] - 1, return_counts=True)
        function, idle = np.divmod(found, TRACE_MINUTES)
        columns = [functions.column(0).take(pa.array(function)), pa.array(idle.astype(np.int32)), pa.array(pairs)]
        return pa.RecordBatch.from_arrays(columns, ["hashfunction", "idle_minutes", "pairs"])

    known = invocations.where(F.col("hashfunction").isNotNull())
    return follow_minutes(known, ["hashfunction"], gaps, "hashfunction string, idle_minutes int, pairs bigint")


def function_idle_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return function_idle_gaps_of(_inv(spark, tables))


def app_cold_start_exposure_of(invocations: DataFrame, windows: tuple[int, ...] = (10, 20)) -> DataFrame:
    """Per app and day, how many active minutes would start cold under a
    keep-alive window of W minutes: a function's active minute is cold when
    its previous active minute (under the same app) is more than W minutes
    earlier, or when it is the function's first active minute in the trace.
    """
    names = ["active_minutes", *(f"cold_starts_{w}" for w in windows)]

    def starts(functions: pa.RecordBatch, owner: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        idle = np.diff(at, prepend=0) - 1
        idle[np.diff(owner, prepend=-1) != 0] = TRACE_MINUTES  # the first of its function
        days, place = np.unique(owner * (TRACE_DAYS + 1) + (at - 1) // MINUTES_PER_DAY + 1, return_inverse=True)
        function, day = np.divmod(days, TRACE_DAYS + 1)
        counts = (np.bincount(place[cold], minlength=len(days)) for cold in (idle == idle, *(idle > w for w in windows)))
        columns = [functions.column(0).take(pa.array(function)), pa.array(day.astype(np.int32)), *map(pa.array, counts)]
        return pa.RecordBatch.from_arrays(columns, ["hashapp", "day", *names])

    known = invocations.where(F.col("hashapp").isNotNull() & F.col("hashfunction").isNotNull())
    schema = ", ".join(["hashapp string, day int", *(f"{name} bigint" for name in names)])
    per_function = follow_minutes(known, ["hashapp", "hashfunction"], starts, schema)
    per_day = per_function.groupBy("hashapp", "day").agg(*(F.sum(name).alias(name) for name in names))
    shares = [(F.col(f"cold_starts_{w}") / F.col("active_minutes")).alias(f"cold_share_{w}") for w in windows]
    return per_day.select("hashapp", "day", *names, *shares)


def app_cold_start_exposure(spark: SparkSession, tables: str) -> DataFrame:
    return app_cold_start_exposure_of(_inv(spark, tables))


# ------------------------------------------------------------ DuckDB statements

_ROW_TOTALS = """
rows AS (
    SELECT day, hashowner, hashapp, hashfunction, trigger,
           CAST(list_sum(list_filter(list_value(*COLUMNS('^m[0-9]+$')), lambda x: x > 0)) AS BIGINT) AS t
    FROM fn_invocations
),
r AS (SELECT * REPLACE (coalesce(t, 0) AS t) FROM rows)"""

DAILY_APP_DEMAND_SQL = f"""WITH {_ROW_TOTALS}
SELECT hashapp, day, CAST(sum(t) AS BIGINT) AS invocations,
       CAST(count(DISTINCT hashfunction) FILTER (WHERE t > 0) AS BIGINT) AS functions,
       CAST(count(*) AS BIGINT) AS rows
FROM r GROUP BY hashapp, day"""

OWNER_DAILY_DEMAND_SQL = f"""WITH {_ROW_TOTALS}
SELECT hashowner, day, CAST(sum(t) AS BIGINT) AS invocations,
       CAST(count(DISTINCT hashapp) FILTER (WHERE t > 0) AS BIGINT) AS apps,
       CAST(count(DISTINCT hashfunction) FILTER (WHERE t > 0) AS BIGINT) AS functions
FROM r GROUP BY hashowner, day"""

TRIGGER_MIX_SQL = f"""WITH {_ROW_TOTALS},
g AS (
    SELECT trigger, day, CAST(sum(t) AS BIGINT) AS invocations,
           CAST(count(DISTINCT hashfunction) FILTER (WHERE t > 0) AS BIGINT) AS functions
    FROM r GROUP BY trigger, day
)
SELECT trigger, day, invocations, functions,
       CASE WHEN sum(invocations) OVER (PARTITION BY day) = 0 THEN NULL
            ELSE invocations / sum(invocations) OVER (PARTITION BY day) END AS share
FROM g"""

DAILY_ACTIVE_FUNCTIONS_SQL = f"""WITH {_ROW_TOTALS}
SELECT day,
       CAST(count(DISTINCT hashfunction) FILTER (WHERE t > 0) AS BIGINT) AS functions,
       CAST(count(DISTINCT hashapp) FILTER (WHERE t > 0) AS BIGINT) AS apps,
       CAST(count(DISTINCT hashowner) FILTER (WHERE t > 0) AS BIGINT) AS owners,
       CAST(count(*) AS BIGINT) AS rows
FROM r GROUP BY day"""

APP_INVENTORY_SQL = """
SELECT hashapp, CAST(count(DISTINCT hashowner) AS BIGINT) AS owners,
       CAST(count(DISTINCT hashfunction) AS BIGINT) AS functions,
       list_sort(list_distinct(list(trigger) FILTER (WHERE trigger IS NOT NULL))) AS triggers,
       CAST(count(DISTINCT day) AS INTEGER) AS days
FROM fn_invocations WHERE hashapp IS NOT NULL GROUP BY hashapp"""

_CELLS = """
cells AS (
    SELECT day, hashowner, hashapp, hashfunction, CAST(substr(minute, 2) AS INTEGER) AS minute, CAST(cnt AS BIGINT) AS n
    FROM (UNPIVOT (SELECT day, hashowner, hashapp, hashfunction, COLUMNS('^m[0-9]+$') FROM fn_invocations)
          ON COLUMNS('^m[0-9]+$') INTO NAME minute VALUE cnt)
    WHERE cnt > 0
)"""

FLEET_MINUTE_LOAD_SQL = f"""WITH {_CELLS},
per_minute AS (
    SELECT (day - 1) * 1440 + minute AS gm, sum(n) AS n, count(DISTINCT hashfunction) AS f
    FROM cells WHERE day BETWEEN 1 AND 14 GROUP BY 1
)
SELECT CAST(g.range AS INTEGER) AS global_minute, CAST((g.range - 1) // 1440 + 1 AS INTEGER) AS day,
       CAST(g.range - ((g.range - 1) // 1440) * 1440 AS INTEGER) AS minute_of_day,
       CAST(coalesce(p.n, 0) AS BIGINT) AS invocations, CAST(coalesce(p.f, 0) AS BIGINT) AS active_functions
FROM range(1, 20161) g LEFT JOIN per_minute p ON p.gm = g.range"""

HOURLY_FUNCTION_DEMAND_SQL = f"""WITH {_CELLS}
SELECT hashfunction, day, CAST((minute - 1) // 60 AS INTEGER) AS hour, CAST(sum(n) AS BIGINT) AS invocations,
       CAST(max(n) AS BIGINT) AS peak_minute_invocations, CAST(count(*) AS BIGINT) AS active_minutes
FROM cells WHERE hashfunction IS NOT NULL GROUP BY 1, 2, 3"""

PEAK_MINUTE_PER_APP_SQL = f"""WITH {_CELLS},
per_minute AS (SELECT hashapp, day, minute, sum(n) AS n FROM cells WHERE hashapp IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hashapp, day ORDER BY n DESC, minute) AS rn,
           sum(n) OVER (PARTITION BY hashapp, day) AS day_invocations
    FROM per_minute
)
SELECT hashapp, day, CAST(minute AS INTEGER) AS peak_minute, CAST(n AS BIGINT) AS peak_invocations,
       CAST(day_invocations AS BIGINT) AS day_invocations, n / day_invocations AS peak_share
FROM ranked WHERE rn = 1"""

_FUNCTION_TOTALS = f"""{_ROW_TOTALS},
totals AS (
    SELECT hashfunction, CAST(sum(t) AS BIGINT) AS total_invocations,
           CAST(count(DISTINCT day) FILTER (WHERE t > 0) AS INTEGER) AS days_seen
    FROM r WHERE hashfunction IS NOT NULL GROUP BY hashfunction
)"""

TOP_FUNCTIONS_BY_INVOCATIONS_SQL = f"""WITH {_FUNCTION_TOTALS}
SELECT CAST(row_number() OVER (ORDER BY total_invocations DESC, hashfunction) AS INTEGER) AS rank,
       hashfunction, total_invocations, days_seen
FROM totals ORDER BY total_invocations DESC, hashfunction LIMIT 100"""

INVOCATION_SHARE_CURVE_SQL = f"""WITH {_FUNCTION_TOTALS}
SELECT CAST(row_number() OVER w AS BIGINT) AS rank, hashfunction, total_invocations,
       CASE WHEN sum(total_invocations) OVER () = 0 THEN NULL
            ELSE sum(total_invocations) OVER (w ROWS UNBOUNDED PRECEDING) / sum(total_invocations) OVER () END
           AS cumulative_share,
       row_number() OVER w / count(*) OVER () AS rank_share
FROM totals WINDOW w AS (ORDER BY total_invocations DESC, hashfunction)"""

FUNCTION_LIFESPAN_SQL = f"""WITH {_CELLS},
g AS (
    SELECT hashfunction, min((day - 1) * 1440 + minute) AS first_minute, max((day - 1) * 1440 + minute) AS last_minute,
           count(DISTINCT day) AS active_days
    FROM cells WHERE hashfunction IS NOT NULL AND day BETWEEN 1 AND 14 GROUP BY 1
)
SELECT hashfunction, CAST(first_minute AS INTEGER) AS first_minute, CAST(last_minute AS INTEGER) AS last_minute,
       CAST((first_minute - 1) // 1440 + 1 AS INTEGER) AS first_day, CAST((last_minute - 1) // 1440 + 1 AS INTEGER) AS last_day,
       CAST(active_days AS INTEGER) AS active_days,
       CAST((last_minute - 1) // 1440 - (first_minute - 1) // 1440 + 1 AS INTEGER) AS span_days
FROM g"""

FUNCTION_IDLE_GAPS_SQL = f"""WITH {_CELLS},
m AS (SELECT DISTINCT hashfunction, (day - 1) * 1440 + minute AS gm FROM cells
      WHERE hashfunction IS NOT NULL AND day BETWEEN 1 AND 14),
gaps AS (SELECT hashfunction, gm - lag(gm) OVER (PARTITION BY hashfunction ORDER BY gm) - 1 AS idle FROM m)
SELECT hashfunction, CAST(idle AS INTEGER) AS idle_minutes, CAST(count(*) AS BIGINT) AS pairs
FROM gaps WHERE idle IS NOT NULL GROUP BY 1, 2"""


APP_COLD_START_EXPOSURE_SQL = f"""WITH {_CELLS},
m AS (SELECT DISTINCT hashapp, hashfunction, (day - 1) * 1440 + minute AS gm FROM cells
      WHERE hashapp IS NOT NULL AND hashfunction IS NOT NULL AND day BETWEEN 1 AND 14),
g AS (SELECT hashapp, CAST((gm - 1) // 1440 + 1 AS INTEGER) AS day,
             gm - lag(gm) OVER (PARTITION BY hashapp, hashfunction ORDER BY gm) - 1 AS idle FROM m)
SELECT hashapp, day, CAST(count(*) AS BIGINT) AS active_minutes,
       CAST(count(*) FILTER (WHERE idle IS NULL OR idle > 10) AS BIGINT) AS cold_starts_10,
       CAST(count(*) FILTER (WHERE idle IS NULL OR idle > 20) AS BIGINT) AS cold_starts_20,
       count(*) FILTER (WHERE idle IS NULL OR idle > 10) / count(*) AS cold_share_10,
       count(*) FILTER (WHERE idle IS NULL OR idle > 20) / count(*) AS cold_share_20
FROM g GROUP BY hashapp, day"""
