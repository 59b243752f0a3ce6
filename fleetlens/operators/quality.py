"""Row-level data-quality rules for the raw trace tables.

Repeated rows are found with an aggregate over whole-row groups, not a window
over the copies, so a row repeated millions of times is reduced inside each
task before any shuffle.  The result keeps each distinct row once with the
number of stored rows it stands for (``copies``): exact counts, and no group
is ever materialised row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.constants import DURATIONS, INVOCATIONS, MEMORY
from fleetlens.functions.minutes import minute_array_sql, minute_columns, minute_names

CELLS = "_cells"


def _reasons(*pairs: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs]))


def packed_rows(df: DataFrame, table: str) -> tuple[DataFrame, Column]:
    """The table with its minute cells packed into one array (invocations only)
    and the column expression of each row's own quarantine reasons."""
    if table == INVOCATIONS:
        keys = [c for c in df.columns if c not in {n for _, n in minute_columns(df)}]
        packed = df.select(*keys, F.expr(minute_array_sql(df)).alias(CELLS))
        reasons = _reasons(
            (F.col("hashfunction").isNull(), "null_key"),
            (F.exists(CELLS, lambda x: x.isNull() | (x < 0)), "bad_cell"),
        )
        return packed, reasons
    if table == DURATIONS:
        return df, _reasons(
            (F.col("hashfunction").isNull(), "null_key"),
            (F.col("average").isNull() | F.col("percentile_average_99").isNull(), "missing_measure"),
        )
    if table == MEMORY:
        return df, _reasons(
            (F.col("hashapp").isNull(), "null_key"),
            (F.col("averageallocatedmb").isNull(), "missing_measure"),
        )
    raise ValueError(f"no quality rules for table {table!r}")


def classify_rows(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of ``df`` with ``copies`` and their row-level ``reasons``
    (NULL equal to NULL when grouping)."""
    packed, reasons = packed_rows(df, table)
    grouped = packed.groupBy(*packed.columns).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.withColumn("reasons", reasons)


def quarantined(classified: DataFrame) -> DataFrame:
    """Quarantined rows: a row with its own reasons once, and every extra copy
    of a repeated row with ``repeat`` added; ``copies`` counts stored rows."""
    own = classified.where(F.size("reasons") > 0).withColumn("copies", F.lit(1).cast("bigint"))
    repeats = classified.where(F.col("copies") > 1).select(
        *[c for c in classified.columns if c not in ("copies", "reasons")],
        (F.col("copies") - 1).alias("copies"),
        F.array_append("reasons", F.lit("repeat")).alias("reasons"),
    )
    return own.unionByName(repeats)


def clean(classified: DataFrame, original_columns: list[str]) -> DataFrame:
    """One copy of every row with no reason of its own, in the table's layout."""
    kept = classified.where(F.size("reasons") == 0)
    if CELLS in kept.columns:
        minute_order = {name: i for i, (_, name) in enumerate(minute_names(original_columns))}
        exprs = [
            F.col(CELLS)[minute_order[name]].alias(name) if name in minute_order else F.col(name)
            for name in original_columns
        ]
        return kept.select(*exprs)
    return kept.select(*original_columns)


def reason_counts(quarantine: DataFrame, table: str) -> DataFrame:
    return (
        quarantine.select("day", "copies", F.explode("reasons").alias("reason"))
        .groupBy("day", "reason")
        .agg(F.sum("copies").alias("rows"))
        .select(F.lit(table).alias("table_name"), "day", "reason", "rows")
    )
