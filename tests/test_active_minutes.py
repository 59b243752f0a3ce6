"""Minute-level questions keep the minutes of a row together."""

from __future__ import annotations

import pytest
from fleetlens.plans import capacity, demand
from fleetlens.plans.latency import function_day_profile_of

# Made up for the test: copies, a function under two apps, cells that count for nothing.
ROWS = [
    (1, "a", "f", 2, 0, 5),
    (1, "a", "f", 2, 0, 5),
    (1, "b", "f", 0, 3, -1),
    (2, "a", "f", 1, None, 0),
    (2, "a", "g", 4, 0, 0),
    (2, "b", None, 7, 0, 0),
    (15, "a", "f", 9, 9, 9),
]


@pytest.fixture
def rows(spark):
    columns = "day int, hashapp string, hashfunction string, m1 bigint, m2 bigint, m1440 bigint"
    return spark.createDataFrame(ROWS, columns)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_minute_load_reads_wide_rows_once(rows):
    load = demand.fleet_minute_load_of(rows)
    assert "m1440#" not in _plan(load)
    found = {r.global_minute: (r.invocations, r.active_functions) for r in load.where("invocations > 0").collect()}
    assert found == {1: (4, 1), 2: (3, 1), 1440: (10, 1), 1441: (12, 2)}
    assert load.count() == 20160


def test_idle_gaps_without_a_row_per_minute(rows):
    gaps = demand.function_idle_gaps_of(rows)
    assert "Generate" not in _plan(gaps)
    assert sorted(map(tuple, gaps.collect())) == [("f", 0, 2), ("f", 1437, 1)]


def test_cold_starts_without_a_row_per_minute(rows):
    exposure = demand.app_cold_start_exposure_of(rows)
    assert "Generate" not in _plan(exposure)
    found = sorted((r.hashapp, r.day, r.active_minutes, r.cold_starts_10) for r in exposure.collect())
    assert found == [("a", 1, 2, 2), ("a", 2, 2, 1), ("b", 1, 1, 1)]


def test_keep_alive_without_a_row_per_minute(spark):
    rows = [(day, "a", "f", 1, 0, 1) for day in (1, 2, 11)]
    replay = capacity.replay_keep_alive(spark.createDataFrame(rows, "day int, hashapp string, hashfunction string, m1 bigint, m2 bigint, m1440 bigint"))
    assert "Generate" not in _plan(replay)
    assert list(map(tuple, replay.collect())) == [("a", 240, 2, 2, 20, 2, 480)]


def test_peak_minute_without_a_row_per_minute(rows):
    peaks = demand.peak_minute_per_app_of(rows.where("day < 3"))
    assert "Generate" not in _plan(peaks)
    found = sorted(tuple(r)[:5] for r in peaks.collect())
    assert found == [("a", 1, 1440, 10, 14), ("a", 2, 1, 5, 5), ("b", 1, 2, 3, 3), ("b", 2, 1, 7, 7)]


def test_day_profile_sends_neither_side_whole(spark, rows):
    columns = "day int, hashapp string, hashfunction string, count bigint, average double, percentile_average_99 double"
    profile = function_day_profile_of(rows, spark.createDataFrame([(2, "a", "g", 3, 1.0, 2.0)], columns))
    assert [tuple(r) for r in profile.collect()] == [(2, "a", "g", 4, 3, 1.0, 2.0)]
    assert "Broadcast" not in profile._jdf.queryExecution().executedPlan().toString()
