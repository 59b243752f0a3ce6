"""Global positions and running sums without a single-task window.

``Window.orderBy(...)`` with no partition, or a window partitioned by a column
with two values (a binary label), moves every row into one task.  These
operators range-partition the rows instead, number them inside each partition,
and add per-partition offsets taken from a table with one row per partition
(and group), which is tiny whatever the data size.

The partitioned and numbered rows are saved once and both steps read the saved
copy: range bounds come from a sample, so partitioning the rows a second time
could cut them elsewhere.

The order must be total (end the keys with a unique column): positions are
then reproducible across reruns and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, keys: list[Column], num_partitions: int | None) -> DataFrame:
    n = _partitions(df, num_partitions)
    return cut_lineage(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
    )


def with_position(
    df: DataFrame,
    order: list[Column],
    groups: list[str] | tuple[str, ...] = (),
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based row number of each row inside ``groups`` in ``order``.

    Meant for few groups (none, or a label): the offsets table has at most one
    row per partition and group.
    """
    groups = list(groups)
    ranged = _ranged(df, [F.col(g).asc_nulls_last() for g in groups] + order, num_partitions)
    stats = ranged.groupBy("_part", *groups).agg(F.min("_local").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranged.join(offsets, on=["_part", *groups], how="inner")
    return joined.withColumn(name, (F.col("_local") - F.col("_first") + 1 + F.col("_before")).cast("bigint")).drop(
        "_mid", "_part", "_local", "_first", "_n", "_before"
    )


def with_running_sum(
    df: DataFrame,
    order: list[Column],
    value: str,
    name: str = "running_sum",
    position: str | None = None,
    grand_total: str | None = None,
    row_count: str | None = None,
    groups: list[str] | tuple[str, ...] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows of the same ``groups``
    up to and including this one in ``order``.  Optionally also add the
    1-based ``position`` within the group, the group's ``grand_total`` of
    ``value`` and its ``row_count``, all taken from the per-partition offsets
    table rather than a second pass.  Meant for few groups, as
    :func:`with_position`."""
    groups = list(groups)
    ranged = _ranged(df, [F.col(g).asc_nulls_last() for g in groups] + order, num_partitions)
    local = Window.partitionBy("_part", *groups).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_local_sum", F.sum(value).over(local))
    stats = ranged.groupBy("_part", *groups).agg(
        F.min("_local").alias("_first"), F.count("*").alias("_n"), F.sum(value).alias("_s")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = stats.select(
        "_part",
        *groups,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before"),
        F.sum("_s").over(everything).alias("_s_all"),
        F.sum("_n").over(everything).alias("_n_all"),
    )
    out = ranged.join(offsets, on=["_part", *groups], how="inner").withColumn(
        name, F.col("_local_sum") + F.col("_s_before")
    )
    if position:
        out = out.withColumn(position, (F.col("_local") - F.col("_first") + 1 + F.col("_n_before")).cast("bigint"))
    if grand_total:
        out = out.withColumn(grand_total, F.col("_s_all"))
    if row_count:
        out = out.withColumn(row_count, F.col("_n_all").cast("bigint"))
    return out.drop("_mid", "_part", "_local", "_local_sum", "_first", "_n_before", "_s_before", "_s_all", "_n_all")
