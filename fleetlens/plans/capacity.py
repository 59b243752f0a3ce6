"""Capacity planning: forecasts of application demand, and keep-alive windows.

Both questions are asked of applications.  Demand is packed into one row per
application and hour of the day before anything is fitted; activity is followed
through distinct active minutes, at most 20,160 an application.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.constants import HISTORY_END, HISTORY_LAST_DAY, TRACE_DAYS, TRACE_MINUTES
from fleetlens.functions.minutes import minute_columns
from fleetlens.operators.active_minutes import follow_minutes
from fleetlens.sources.trace import TraceTables

HOURS = 24
CHECKED_DAYS = 3  # last days of the history, on which the ways to forecast are compared

FIXED_WINDOW = 10
LONGEST_WINDOW = 240
WARM_SHARE = 0.99

# ------------------------------------------------------------------- forecasts


def hourly_app_demand(invocations: DataFrame) -> DataFrame:
    """``hashapp``, ``day`` and ``demand``, the invocations in each of the 24 hours."""
    hours: list[list[str]] = [[] for _ in range(HOURS)]
    for minute, name in minute_columns(invocations):
        hours[(minute - 1) // 60].append(f"greatest(coalesce(`{name}`, 0L), 0L)")
    sums = [F.expr(" + ".join(cells) or "0L").alias(f"h{h}") for h, cells in enumerate(hours)]
    rows = invocations.where(F.col("hashapp").isNotNull() & F.col("day").between(1, TRACE_DAYS)).select("hashapp", "day", *sums)
    daily = rows.groupBy("hashapp", "day").agg(*(F.sum(f"h{h}").alias(f"h{h}") for h in range(HOURS)))
    return daily.select("hashapp", F.col("day").cast("int"), F.array(*(f"h{h}" for h in range(HOURS))).alias("demand"))


def _mean(days: Column) -> Column:
    return F.aggregate(days, F.lit(0.0), lambda total, n: total + n) / F.size(days)


def _median(days: Column) -> Column:
    ordered = F.array_sort(days)
    return (F.get(ordered, F.floor((F.size(days) - 1) / 2).cast("int")) + F.get(ordered, F.floor(F.size(days) / 2).cast("int"))) / 2.0


def _latest(days: Column) -> Column:
    return _median(F.slice(days, -3, 3))


FORECASTS = (_mean, _median, _latest)  # of the demand of one hour on earlier days


def forecast_demand(invocations: DataFrame) -> DataFrame:
    """Hourly demand of each application after the history window, beside what came.

    Each application uses the way of forecasting that came closest, in total,
    when the last days of its history were forecast from those before."""
    per_day = F.map_from_entries(F.collect_list(F.struct("day", "demand")))  # at most 14 days
    apps = hourly_app_demand(invocations).groupBy("hashapp").agg(per_day.alias("days"))
    none = F.array_repeat(F.lit(0).cast("bigint"), HOURS)
    every_day = F.transform(F.sequence(F.lit(1), F.lit(TRACE_DAYS)), lambda day: F.coalesce(F.try_element_at("days", day), none))
    by_hour = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda hour: F.transform("demand", lambda day: F.get(day, hour)))
    apps = apps.select("hashapp", every_day.alias("demand")).select("hashapp", by_hour.alias("hours"))

    earlier = HISTORY_LAST_DAY - CHECKED_DAYS

    def error(way) -> Column:
        def of_hour(days: Column) -> Column:
            guess = way(F.slice(days, 1, earlier))
            return F.aggregate(F.slice(days, earlier + 1, CHECKED_DAYS), F.lit(0.0), lambda total, n: total + F.abs(n - guess))

        return F.aggregate(F.transform("hours", of_hour), F.lit(0.0), lambda total, e: total + e)

    errors = (F.named_struct(F.lit("error"), error(way), F.lit("way"), F.lit(i)) for i, way in enumerate(FORECASTS))
    best = F.array_min(F.array(*errors))
    history = F.slice("days", 1, HISTORY_LAST_DAY)
    rows = apps.select("hashapp", best["way"].alias("way"), F.posexplode("hours").alias("hour", "days"))
    rows = rows.select("hashapp", "hour", "days", F.get(F.array(*(way(history) for way in FORECASTS)), F.col("way")).alias("forecast"))
    active = F.exists("hours", lambda days: F.exists(F.slice(days, 1, HISTORY_LAST_DAY), lambda n: n > 0))
    rows = rows.join(apps.where(active).select("hashapp"), "hashapp", "left_semi")
    later = F.explode(F.sequence(F.lit(HISTORY_LAST_DAY + 1), F.lit(TRACE_DAYS))).alias("day")
    return rows.select("hashapp", later, "hour", "forecast", "days").select(
        "hashapp", "day", "hour", "forecast", F.get("days", F.col("day") - 1).alias("actual")
    )


def app_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    return forecast_demand(TraceTables(spark, tables).invocations())


# ------------------------------------------------------------------ keep-alive


def replay_keep_alive(invocations: DataFrame, fixed_window: int = FIXED_WINDOW) -> DataFrame:
    """Cold starts and idle loaded minutes of each application after the history
    window, if it stays loaded for a fixed time after use or for a learned one.

    The learned window covers 99% of the gaps between active minutes of the
    history, 240 minutes at most; without any gap it is the fixed one."""
    names = ["learned_window", "active_minutes", "fixed_cold", "fixed_idle", "learned_cold", "learned_idle"]

    def replay(apps: pa.RecordBatch, owner: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        first = np.diff(owner, prepend=-1) != 0
        gap = np.diff(at, prepend=0)
        known = ~first & (at <= HISTORY_END)
        # Gaps of each application by length: the first that 99% of them do not exceed.
        order = np.lexsort((gap[known], owner[known]))
        app, length = owner[known][order], gap[known][order]
        gaps = np.bincount(app, minlength=len(apps))
        place = np.arange(1, len(app) + 1) - (np.cumsum(gaps) - gaps)[app]
        enough = place / gaps[app] >= WARM_SHARE
        learnt, where = np.unique(app[enough], return_index=True)
        learned = np.full(len(apps), fixed_window)
        learned[learnt] = np.minimum(length[enough][where], LONGEST_WINDOW)

        counted = at > HISTORY_END
        last = np.where(np.append(first[1:], True), TRACE_MINUTES, np.append(at[1:], 0) - 1)
        columns = [learned, np.bincount(owner[counted], minlength=len(apps))]
        for window in (np.full(len(at), fixed_window), learned[owner]):
            cold = counted & (first | (gap > window))
            # Minutes after the history window that follow this one, loaded but not active.
            idle = np.maximum(np.minimum(at + window, last) - np.maximum(at, HISTORY_END), 0)
            columns += [np.bincount(owner[cold], minlength=len(apps)), np.bincount(owner, idle, minlength=len(apps))]
        return pa.RecordBatch.from_arrays([apps.column(0), *(pa.array(c.astype(np.int32)) for c in columns)], ["hashapp", *names])

    schema = ", ".join(["hashapp string", *(f"{name} int" for name in names)])
    return follow_minutes(invocations.where(F.col("hashapp").isNotNull()), ["hashapp"], replay, schema)


def keep_alive_replay(spark: SparkSession, tables: str, fixed_window: int = FIXED_WINDOW) -> DataFrame:
    return replay_keep_alive(TraceTables(spark, tables).invocations(), fixed_window)
