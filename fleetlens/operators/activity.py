"""Per-function activity statistics and model features.

The statistics are a mergeable state: sums add, the peak takes the larger
value, and the set of active history days is a bit mask that merges with
``bit_or``.  The same merge serves a one-shot batch job, folding one new day
into stored statistics, and streaming state, so all three agree by
construction.

Because every window bound (history = days 1-10, recent = days 8-10,
early = days 1-3) falls on a day boundary, the statistics of a daily row need
only that row's positive total, count and peak.  The per-function aggregate
therefore consumes one row per input row, not one per minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.constants import (
    EARLY_END,
    EARLY_LAST_DAY,
    HISTORY_END,
    HISTORY_LAST_DAY,
    MINUTES_PER_DAY,
    RECENT_FIRST_DAY,
    RECENT_START,
    TRACE_DAYS,
)
from fleetlens.functions.minutes import day_bit, day_of_minute, with_positive_summary

STATE_COLUMNS = (
    "hashfunction",
    "total_invocations",
    "active_minutes",
    "day_mask",
    "max_invocations",
    "recent_invocations",
    "early_invocations",
    "target",
)

STATISTICS_COLUMNS = (
    "hashfunction",
    "total_invocations",
    "active_minutes",
    "days_active",
    "max_invocations",
    "recent_invocations",
    "early_invocations",
    "target",
)


def row_activity(invocations: DataFrame, first_day: int = 1, last_day: int = TRACE_DAYS) -> DataFrame:
    """(hashfunction, day, pos_total, pos_minutes, pos_max) for each daily row
    with a function id, days ``first_day..last_day``.  Rows without a positive
    cell carry zeros; aggregates drop functions that end up with none."""
    rows = invocations.where(F.col("day").between(first_day, last_day) & F.col("hashfunction").isNotNull())
    return with_positive_summary(rows, ["hashfunction", "day"])


def _state_aggregates(history, total, minutes, mask, peak, recent, early, target):
    zero = F.lit(0).cast("bigint")
    return [
        F.coalesce(F.sum(F.when(history, total)), zero).alias("total_invocations"),
        F.coalesce(F.sum(F.when(history, minutes)), zero).alias("active_minutes"),
        F.coalesce(F.bit_or(F.when(history, mask)), zero).alias("day_mask"),
        F.max(F.when(history, peak)).alias("max_invocations"),
        F.coalesce(F.sum(F.when(history, recent)), zero).alias("recent_invocations"),
        F.coalesce(F.sum(F.when(history, early)), zero).alias("early_invocations"),
        F.coalesce(F.sum(target), zero).alias("target"),
    ]


def activity_state(rows: DataFrame) -> DataFrame:
    """Fold :func:`row_activity` rows into one state row per function that
    has at least one positive cell."""
    day = F.col("day")
    history = day <= HISTORY_LAST_DAY
    total = F.col("pos_total")
    active = F.col("pos_minutes") > 0
    state = rows.groupBy("hashfunction").agg(
        *_state_aggregates(
            history,
            total,
            F.col("pos_minutes"),
            F.when(active, day_bit(day)),
            F.col("pos_max"),
            F.when(day >= RECENT_FIRST_DAY, total).otherwise(0),
            F.when(day <= EARLY_LAST_DAY, total).otherwise(0),
            F.when(~history, total),
        ),
        F.sum("pos_minutes").alias("_positive_cells"),
    )
    return state.where(F.col("_positive_cells") > 0).drop("_positive_cells")


def statistics_between(rows: DataFrame, first_day: int, last_day: int, horizon_last_day: int, part_days: int = 3) -> DataFrame:
    """Statistics of the history ``first_day..last_day`` from :func:`row_activity` rows.

    ``early`` and ``recent`` are its first and last ``part_days``; the target is what
    comes after it, up to ``horizon_last_day``."""
    day, total = F.col("day"), F.col("pos_total")
    state = rows.where(day.between(first_day, horizon_last_day)).groupBy("hashfunction").agg(
        *_state_aggregates(
            day <= last_day,
            total,
            F.col("pos_minutes"),
            F.when(F.col("pos_minutes") > 0, day_bit(day)),
            F.col("pos_max"),
            F.when(day > last_day - part_days, total).otherwise(0),
            F.when(day < first_day + part_days, total).otherwise(0),
            F.when(day > last_day, total),
        )
    )
    return statistics_from_state(state)


def activity_state_from_sparse(sparse: DataFrame) -> DataFrame:
    """The same state computed from a stored sparse series
    (hashfunction, invocations, global_minute): one partial-aggregated pass
    keyed by function, with the windows as conditions on ``global_minute``."""
    gm = F.col("global_minute")
    n = F.col("invocations")
    history = gm <= HISTORY_END
    day = day_of_minute(gm)
    return (
        sparse.where(F.col("hashfunction").isNotNull())
        .groupBy("hashfunction")
        .agg(
            *_state_aggregates(
                history,
                n,
                F.lit(1).cast("bigint"),
                day_bit(day),
                n,
                F.when(gm >= RECENT_START, n).otherwise(0),
                F.when(gm <= EARLY_END, n).otherwise(0),
                F.when(~history, n),
            )
        )
    )


def merge_states(*states: DataFrame) -> DataFrame:
    """Upsert states by function: sums add, peaks take the max, day sets unite;
    a function present in only one input survives unchanged."""
    stacked = states[0].select(*STATE_COLUMNS)
    for s in states[1:]:
        stacked = stacked.unionByName(s.select(*STATE_COLUMNS))
    return stacked.groupBy("hashfunction").agg(
        F.sum("total_invocations").alias("total_invocations"),
        F.sum("active_minutes").alias("active_minutes"),
        F.bit_or("day_mask").alias("day_mask"),
        F.max("max_invocations").alias("max_invocations"),
        F.sum("recent_invocations").alias("recent_invocations"),
        F.sum("early_invocations").alias("early_invocations"),
        F.sum("target").alias("target"),
    )


def statistics_from_state(state: DataFrame) -> DataFrame:
    """Public statistics: the day mask becomes ``days_active``."""
    return state.select(
        "hashfunction",
        "total_invocations",
        "active_minutes",
        F.bit_count("day_mask").cast("bigint").alias("days_active"),
        "max_invocations",
        "recent_invocations",
        "early_invocations",
        "target",
    )


def function_statistics_of(invocations: DataFrame) -> DataFrame:
    """History totals (days 1-10) and the horizon total of every function with a
    positive cell in days 1-14."""
    return statistics_from_state(activity_state(row_activity(invocations)))


def labelled_features_of(statistics: DataFrame) -> DataFrame:
    """The nine model features and the 0/1 "invoked again" label.

    Only functions active in the history window get a row; counts stay exact
    integers and ratios are double divisions.
    """
    active = statistics.where(F.col("active_minutes") > 0)
    days = F.greatest(F.col("days_active"), F.lit(1)).cast("bigint")
    return active.select(
        "hashfunction",
        "total_invocations",
        "active_minutes",
        days.alias("days_active"),
        "max_invocations",
        "recent_invocations",
        "early_invocations",
        (F.col("recent_invocations").cast("double") / (F.col("early_invocations") + 1)).alias("trend_ratio"),
        (F.col("total_invocations").cast("double") / F.greatest(F.col("active_minutes"), F.lit(1))).alias(
            "avg_inv_per_min"
        ),
        (F.col("active_minutes").cast("double") / (days * MINUTES_PER_DAY)).alias("activity_density"),
        (F.coalesce(F.col("target"), F.lit(0)) > 0).cast("int").alias("label"),
    )
