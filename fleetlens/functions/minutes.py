"""Column expressions over the per-minute invocation matrix.

A daily invocation row holds one ``m<k>`` column per minute of the day.  These
helpers pack whichever minute columns exist into one array in a single
projection (never a ``withColumn`` per column: 1,440 projections make planning
slow), then either summarise each row in place or explode its positive cells.

Two rules keep the hot path cheap at scale:

* Aggregates whose windows align with day boundaries (daily totals, history and
  horizon sums, per-app and per-owner demand) use a per-row summary, so the
  shuffle carries one row per input row instead of one per minute.
* Where cells are exploded, zero, negative and NULL ones are dropped before
  anything else happens.  :mod:`fleetlens.operators.active_minutes` answers most
  questions about single minutes without it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.constants import MINUTES_PER_DAY

# Minute columns are named m<k> in stored tables and <k> in raw trace exports.
_MINUTE_NAME = re.compile(r"^m?(\d+)$")
PACKED = "minute_counts"


def minute_columns(df: DataFrame) -> list[tuple[int, str]]:
    """(minute, column name) for every ``m<k>`` (or bare ``<k>``) column with k
    in 1..1440, by minute."""
    return minute_names(df.columns)


def minute_names(columns: list[str]) -> list[tuple[int, str]]:
    """:func:`minute_columns` over a list of column names."""
    found = []
    for name in columns:
        match = _MINUTE_NAME.match(name)
        if match and 1 <= int(match.group(1)) <= MINUTES_PER_DAY:
            found.append((int(match.group(1)), name))
    return sorted(found)


def packed_minutes(df: DataFrame) -> DataFrame:
    """The table with one array ``minute_counts`` in place of its minute columns, NULL where it has none.

    The helpers below take such a table too.  It is much faster to write and to read again."""
    names = dict(minute_columns(df))
    cells = (f"`{names[m]}`" if m in names else "NULL" for m in range(1, MINUTES_PER_DAY + 1))
    others = [c for c in df.columns if c not in set(names.values())]
    return df.select(*others, F.expr(f"array({', '.join(cells)})").alias(PACKED))


def minute_array_sql(df: DataFrame) -> str:
    """SQL text of an ``array(...)`` of the minute columns, in minute order."""
    names = [name for _, name in minute_columns(df)]
    if not names and PACKED in df.columns:
        return PACKED
    if not names:
        raise ValueError("the table has no minute columns m1..m1440")
    return "array(" + ", ".join(f"`{name}`" for name in names) + ")"


def minute_array(df: DataFrame) -> Column:
    return F.expr(minute_array_sql(df))


def _position_to_minute(df: DataFrame, pos: Column) -> Column:
    """Minute number of a 0-based array position; positions map through the
    actual column list when the table holds only some minutes."""
    minutes = [m for m, _ in minute_columns(df)]
    if minutes == list(range(1, len(minutes) + 1)):
        return (pos + 1).cast("int")
    return F.try_element_at(F.array(*[F.lit(m) for m in minutes]), (pos + 1).cast("int"))


def positive_cells(df: DataFrame, keys: list[str], value: str = "invocations", minute: str = "minute") -> DataFrame:
    """One row per cell above 0: ``keys``, ``minute`` (1-based) and ``value``.

    Zero, negative and NULL cells produce nothing.  The generator and the filter
    run in the scan's stage, so no shuffle is involved.
    """
    packed = df.select(*keys, minute_array(df).alias("_cells"))
    exploded = packed.select(*keys, F.posexplode("_cells").alias("_pos", value)).where(F.col(value) > 0)
    return exploded.select(*keys, _position_to_minute(df, F.col("_pos")).alias(minute), value)


def all_cells(df: DataFrame, keys: list[str], value: str = "count", minute: str = "minute") -> DataFrame:
    """One row per minute cell that is not NULL, zeros and negatives kept."""
    exploded = df.select(*keys, F.posexplode(minute_array(df)).alias("_pos", value)).where(F.col(value).isNotNull())
    return exploded.select(*keys, _position_to_minute(df, F.col("_pos")).alias(minute), value)


def with_positive_summary(df: DataFrame, keep: list[str], positions: bool = False) -> DataFrame:
    """Keep ``keep`` and add per-row totals over the cells above 0.

    Adds ``pos_total`` (sum, 0 for none), ``pos_minutes`` (number of such
    cells) and ``pos_max`` (largest, NULL for none); with ``positions`` also
    ``first_pos_minute`` and ``last_pos_minute`` (NULL for none).

    Callers should not filter rows on these columns before aggregating: the
    optimizer would copy the per-cell expressions into the scan's filter and
    evaluate them twice.  Rows without a positive cell only add zeros and
    NULLs, so empty groups are dropped after the aggregate instead.
    """
    packed = df.select(*keep, minute_array(df).alias("_cells"))
    # array_remove drops the zero cells (most of them), so the lambdas only see the few
    # cells left.  It must stay outside of them: what a lambda is applied to in the same
    # projection is not compiled, and all summaries read its result so that it is not moved there.
    staged = [F.expr("array_remove(_cells, 0L)").alias("_some")]
    if positions:
        staged.append(F.expr("filter(transform(_cells, (x, i) -> IF(x > 0, i, -1)), i -> i >= 0)").alias("_pos_idx"))
    out = packed.select(*keep, *staged)
    summary = [
        F.expr("aggregate(_some, 0L, (acc, x) -> IF(x > 0, acc + x, acc))").alias("pos_total"),
        F.expr("CAST(size(filter(_some, x -> x > 0)) AS BIGINT)").alias("pos_minutes"),
        F.expr("IF(array_max(_some) > 0, array_max(_some), NULL)").alias("pos_max"),
    ]
    if positions:
        summary += [
            _position_to_minute(df, F.try_element_at("_pos_idx", F.lit(1))).alias("first_pos_minute"),
            _position_to_minute(df, F.try_element_at("_pos_idx", F.lit(-1))).alias("last_pos_minute"),
        ]
    return out.select(*keep, *summary)


def with_positive_total(df: DataFrame, keep: list[str], total: str = "pos_total") -> DataFrame:
    """Keep ``keep`` and add the sum of the row's cells above 0 (0 for none)."""
    packed = df.select(*keep, minute_array(df).alias("_cells"))
    return packed.select(
        *keep,
        F.expr("aggregate(filter(array_remove(_cells, 0L), x -> x > 0), 0L, (acc, x) -> acc + x)").alias(total),
    )


def global_minute(day: Column | str, minute: Column | str) -> Column:
    """1-based minute of the trace: minute of day plus 1,440 per earlier day."""
    day = F.col(day) if isinstance(day, str) else day
    minute = F.col(minute) if isinstance(minute, str) else minute
    return ((day - 1) * MINUTES_PER_DAY + minute).cast("int")


def day_of_minute(gm: Column | str) -> Column:
    """1-based day of a global minute: 1..1440 is day 1, 1441 is day 2."""
    gm = F.col(gm) if isinstance(gm, str) else gm
    return (F.floor((gm - 1) / MINUTES_PER_DAY) + 1).cast("int")


def minute_of_day(gm: Column | str) -> Column:
    gm = F.col(gm) if isinstance(gm, str) else gm
    return (gm - (day_of_minute(gm) - 1) * MINUTES_PER_DAY).cast("int")


def short_id(c: Column | str, length: int = 8) -> Column:
    """First ``length`` characters of an id; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(c, 1, length)


def day_bit(day: Column | str) -> Column:
    """A one-bit mask for a day number (0..62), so day sets merge with ``bit_or``
    and count with ``bit_count``: exact, partial-aggregatable, and mergeable
    across batches and stream state without shipping sets around."""
    day = F.col(day) if isinstance(day, str) else day
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), day.cast("int"))
