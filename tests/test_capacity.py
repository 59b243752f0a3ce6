"""Demand forecasts and keep-alive windows against plain calculations."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import capacity


def hourly(spark, tables):
    """(app, day) -> invocations of each hour, read row by row."""
    frame = spark.read.parquet(f"{tables}/fn_invocations.parquet").where("hashapp IS NOT NULL AND day BETWEEN 1 AND 14")
    demand, active = defaultdict(lambda: [0] * 24), defaultdict(set)
    for row in frame.toPandas().itertuples(index=False):
        for minute, n in enumerate(row[5:]):
            if n == n and n is not None and n > 0:
                demand[row.hashapp, row.day][minute // 60] += int(n)
                active[row.hashapp].add((row.day - 1) * 1440 + minute + 1)
    return demand, active


@pytest.mark.parametrize("folder", ["tiny", "odd", "small"])
def test_forecast_has_what_came_and_beats_the_mean(spark, request, folder):
    tables = request.getfixturevalue(folder)
    demand, _ = hourly(spark, tables)
    rows = capacity.app_demand_forecast(spark, tables).collect()
    apps = {app for (app, day), hours in demand.items() if day <= 10 and sum(hours)}
    assert len(rows) == 96 * len(apps) == len({(r.hashapp, r.day, r.hour) for r in rows}) and {r.hashapp for r in rows} == apps
    none = [0] * 24
    error = plain = 0.0
    for r in rows:
        assert r.actual == demand.get((r.hashapp, r.day), none)[r.hour] and r.forecast >= 0
        error += abs(r.forecast - r.actual)
        plain += abs(sum(demand.get((r.hashapp, d), none)[r.hour] for d in range(1, 11)) / 10 - r.actual)
    assert error <= plain


def test_forecast_looks_at_the_history_only(spark, tiny):
    invocations = spark.read.parquet(f"{tiny}/fn_invocations.parquet")
    whole, before = (capacity.forecast_demand(rows).select("hashapp", "day", "hour", "forecast") for rows in (invocations, invocations.where("day <= 10")))
    assert whole.exceptAll(before).count() == before.exceptAll(whole).count() == 0


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_replay_equals_a_walk_over_every_minute(spark, request, folder):
    tables = request.getfixturevalue(folder)
    _, active = hourly(spark, tables)
    expected = {}
    for app, minutes in active.items():
        known = sorted(m for m in minutes if m <= 14400)
        gaps = [b - a for a, b in zip(known, known[1:])]
        learned = next((d for d in range(1, 241) if sum(g <= d for g in gaps) >= 0.99 * len(gaps)), 240) if gaps else 10
        row = [learned, sum(m > 14400 for m in minutes)]
        for window in (10, learned):
            cold = idle = 0
            last = None
            for m in range(1, 20161):
                loaded = last is not None and m - last <= window
                if m > 14400:
                    cold += m in minutes and not loaded
                    idle += m not in minutes and loaded
                if m in minutes:
                    last = m
            row += [cold, idle]
        expected[app] = tuple(row)
    assert {r[0]: tuple(r)[1:] for r in capacity.keep_alive_replay(spark, tables).collect()} == expected


def test_empty_table(spark, tiny):
    nothing = spark.read.parquet(f"{tiny}/fn_invocations.parquet").where(F.lit(False))
    assert capacity.forecast_demand(nothing).collect() == capacity.replay_keep_alive(nothing).collect() == []
