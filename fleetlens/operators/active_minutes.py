"""Minute-level questions without a row for every minute.

A daily row has hundreds of active minutes.  To shuffle each as a row of its own,
with its 64-character ids, takes far more room than the trace itself.  Here the
minutes of a row travel together:

* *Which* minutes are active fits 24 numbers, one for each hour, whose lowest 60
  bits stand for its minutes.  Rows of one key merge with ``bit_or``, in the task that
  reads them and again after the shuffle, so copies and hot keys cost nothing.
* *How many* invocations they hold travels as two short lists, and rows of one key
  are added up as they come out of a sorted partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.constants import MINUTES_PER_DAY, TRACE_DAYS
from fleetlens.functions.minutes import minute_array, minute_columns
from fleetlens.session import cut_lineage

HOURS = [f"h{hour}" for hour in range(MINUTES_PER_DAY // 60)]
_AT_ONCE = 128  # keys whose minutes are followed together, at most 20,160 each
_ROWS_AT_ONCE = 1024  # rows spread over 1,440 minutes together


def positive_matrix(cells: pa.Array, minutes: np.ndarray) -> np.ndarray:
    """Rows by 1,440 minutes: the cells above 0, else 0.  ``minutes`` are those the lists hold."""
    found = cells.flatten().fill_null(0).to_numpy(zero_copy_only=False).reshape(len(cells), len(minutes))
    if len(minutes) == MINUTES_PER_DAY:
        return np.maximum(found, 0)
    matrix = np.zeros((len(cells), MINUTES_PER_DAY), np.int64)
    matrix[:, minutes - 1] = np.maximum(found, 0)
    return matrix


def hour_masks(active: np.ndarray) -> np.ndarray:
    """Rows by 24 numbers from rows by 1,440 booleans."""
    bits = np.zeros((len(active), len(HOURS), 64), bool)
    bits[:, :, :60] = active.reshape(len(active), len(HOURS), 60)
    return np.packbits(bits, axis=2, bitorder="little").view("<i8")[:, :, 0]


def masked_minutes(masks: np.ndarray) -> np.ndarray:
    """Rows by 1,440 booleans from rows by 24 numbers."""
    octets = np.ascontiguousarray(masks, "<i8").view(np.uint8).reshape(len(masks), len(HOURS), 8)
    return np.unpackbits(octets, axis=2, bitorder="little")[:, :, :60].reshape(len(masks), MINUTES_PER_DAY)


def _packed(invocations: DataFrame, keys: list[str]) -> tuple[DataFrame, np.ndarray]:
    minutes = np.array([minute for minute, _ in minute_columns(invocations)])
    return invocations.select(*keys, minute_array(invocations).cast("array<bigint>").alias("cells")), minutes


def active_hours(invocations: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` with a cell above 0: its active minutes as :data:`HOURS`."""
    packed, minutes = _packed(invocations, keys)

    def masks(batches):
        for batch in batches:
            found = hour_masks(positive_matrix(batch.column("cells"), minutes) > 0)
            rows = pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found.T.copy())], [*keys, *HOURS])
            yield rows.filter(pa.array(found.any(axis=1)))

    kinds = T.StructType([*packed.schema.fields[:-1], *(T.StructField(hour, T.LongType()) for hour in HOURS)])
    return merged_hours(packed.mapInArrow(masks, kinds), keys)


def merged_hours(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.bit_or(hour).alias(hour) for hour in HOURS))


def follow_minutes(
    invocations: DataFrame, keys: list[str], answer: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    """What ``answer`` makes of the active minutes of each ``keys`` over the trace.

    It gets a batch of keys and, for each of their distinct active minutes in order, the
    key's place in the batch and the global minute.  All minutes of a key come together."""
    days = active_hours(invocations.where(F.col("day").between(1, TRACE_DAYS)), [*keys, "day"])
    lives = days.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("day", *HOURS))).alias("days"))  # at most 14 days

    def followed(batches):
        for batch in batches:
            for start in range(0, len(batch), _AT_ONCE):
                part = batch.slice(start, _AT_ONCE)
                owner = np.repeat(np.arange(len(part)), part.column("days").value_lengths().to_numpy())
                day, *hours = (c.to_numpy(zero_copy_only=False) for c in part.column("days").flatten().flatten())
                place, minute = np.nonzero(masked_minutes(np.stack(hours, axis=1)))
                yield answer(part, owner[place], (day[place].astype(np.int64) - 1) * MINUTES_PER_DAY + minute + 1)

    return lives.mapInArrow(followed, schema)


def minute_load(invocations: DataFrame) -> DataFrame:
    """``invocations`` and distinct ``active_functions`` of each ``day`` and ``minute`` that has any.

    The table is read once, for both: each task adds up its rows by day, and passes on
    which minutes each function is active in."""
    packed, minutes = _packed(invocations, ["day", "hashfunction"])

    def loads(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            cells, days = positive_matrix(batch.column("cells"), minutes), batch.column("day").to_numpy()
            for day in np.unique(days).tolist():
                sums[day] = sums.get(day, 0) + cells[days == day].sum(axis=0)
            masks = hour_masks(cells > 0)
            columns = [*batch.columns[:2], *map(pa.array, masks.T.copy()), pa.nulls(len(batch), pa.list_(pa.int64()))]
            rows = pa.RecordBatch.from_arrays(columns, kinds.names)
            yield rows.filter(pa.array(masks.any(axis=1) & batch.column(1).is_valid().to_numpy(zero_copy_only=False)))
        none = [pa.nulls(len(sums), pa.string()), *(pa.nulls(len(sums), pa.int64()) for _ in HOURS)]
        columns = [pa.array(list(sums), pa.int32()), *none, pa.array([list(s) for s in sums.values()], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, kinds.names)

    def functions(batches):
        for batch in batches:
            active, days = masked_minutes(np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1)), batch.column("day").to_numpy()
            found = np.unique(days)
            counts = [active[days == day].sum(axis=0) for day in found]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts, pa.list_(pa.int64()))], ["day", "counts"])

    kinds = T.StructType.fromDDL(f"day int, hashfunction string, {', '.join(f'{hour} bigint' for hour in HOURS)}, load array<bigint>")
    read = cut_lineage(packed.withColumn("day", F.col("day").cast("int")).mapInArrow(loads, kinds))
    active = merged_hours(read.where("hashfunction IS NOT NULL"), ["day", "hashfunction"]).select("day", *HOURS)
    counted = active.mapInArrow(functions, "day int, counts array<bigint>")
    parts = read.where("load IS NOT NULL").select("day", F.posexplode("load").alias("at", "invocations"), F.lit(0).alias("functions")).unionByName(
        counted.select("day", F.posexplode("counts").alias("at", "functions"), F.lit(0).alias("invocations"))
    )
    both = parts.groupBy("day", (F.col("at") + 1).alias("minute")).agg(
        F.sum("invocations").alias("invocations"), F.sum("functions").alias("active_functions")
    )
    return both.where(F.col("invocations") > 0)


# ------------------------------------------------------------------ minute totals


def _lists(owner: np.ndarray, minute: np.ndarray, counts: np.ndarray, rows: int) -> list[pa.Array]:
    bounds = pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32())
    return [pa.ListArray.from_arrays(bounds, pa.array(values)) for values in (minute.astype(np.int16), counts)]


def _starts(keys: list[pa.Array]) -> np.ndarray:
    """Places where a run of rows with the same keys begins; NULL equals NULL."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        codes = key.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        changed[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(changed)


def listed_minutes(invocations: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` with the ``minutes`` and ``counts`` of their cells above 0; keys may repeat."""
    packed, minutes = _packed(invocations, keys)

    def lists(batches):
        for batch in batches:
            place = {}
            for i, key in enumerate(zip(*(c.to_pylist() for c in batch.columns[:-1]))):
                place.setdefault(key, []).append(i)
            order = np.concatenate([*place.values(), []]).astype(np.int64)
            first = np.cumsum([0, *map(len, place.values())])[:-1]
            if len(order):
                sums = np.add.reduceat(positive_matrix(batch.column("cells"), minutes)[order], first, axis=0)
                owner, minute = np.nonzero(sums)
                own = batch.select(keys).take(pa.array(order[first]))
                yield pa.RecordBatch.from_arrays([*own.columns, *_lists(owner, minute, sums[owner, minute], len(own))], [*keys, "minutes", "counts"])

    return packed.mapInArrow(lists, _listed(packed.schema.fields[:-1]))


def listed_series(sparse: DataFrame, key: str) -> DataFrame:
    """:func:`listed_minutes` of each ``key`` and ``day`` from rows of one minute each."""

    def lists(batches):
        for batch in batches:
            if not len(batch):
                continue
            owner, counts, at = batch.columns
            day, minute = np.divmod(at.to_numpy().astype(np.int64) - 1, MINUTES_PER_DAY)
            days = pa.array((day + 1).astype(np.int32))
            first = _starts([owner, days])
            run = np.repeat(np.arange(len(first)), np.diff([*first, len(batch)]))
            own = [c.take(pa.array(first)) for c in (owner, days)]
            yield pa.RecordBatch.from_arrays([*own, *_lists(run, minute, counts.to_numpy(), len(first))], [key, "day", "minutes", "counts"])

    rows = sparse.select(key, F.col("invocations").cast("bigint"), "global_minute")
    return rows.mapInArrow(lists, _listed([rows.schema[key], T.StructField("day", T.IntegerType())]))


def _listed(keys: list[T.StructField]) -> T.StructType:
    lists = (("minutes", T.ShortType()), ("counts", T.LongType()))
    return T.StructType([*keys, *(T.StructField(name, T.ArrayType(kind)) for name, kind in lists)])


def _added_up(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[list[pa.Array], np.ndarray]]:
    """Keys and sums by minute of sorted rows; the last key waits for the next batch."""
    held, total = None, np.zeros((0, MINUTES_PER_DAY), np.int64)
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            part = batch.slice(start, _ROWS_AT_ONCE)
            keys, (minutes, counts) = part.columns[:width], part.columns[width:]
            spread = np.zeros((len(part), MINUTES_PER_DAY), np.int64)
            row = np.repeat(np.arange(len(part)), minutes.value_lengths().to_numpy())
            np.add.at(spread, (row, minutes.flatten().to_numpy()), counts.flatten().to_numpy())
            if held:
                keys = [pa.concat_arrays([a, b]) for a, b in zip(held, keys)]
            first = _starts(keys)
            sums = np.add.reduceat(np.concatenate([total, spread]), first, axis=0)
            yield [k.take(pa.array(first[:-1])) for k in keys], sums[:-1]
            held, total = [k.take(pa.array(first[-1:])) for k in keys], sums[-1:]
    if held:
        yield held, total


def total_minutes(listed: DataFrame, answer: Callable[[np.ndarray], list[pa.Array]], schema: str) -> DataFrame:
    """One row per key of ``listed``: the key and what ``answer`` makes of its 1,440 sums.

    ``answer`` gets the sums of many keys, a row each, and returns the columns named in ``schema``."""
    keys = listed.columns[:-2]
    kinds = T.StructType([*listed.schema.fields[:-2], *T.StructType.fromDDL(schema)])

    def answers(batches):
        for own, sums in _added_up(batches, len(keys)):
            yield pa.RecordBatch.from_arrays([*own, *answer(sums)], kinds.names)

    return listed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(answers, kinds)
