"""Approximate jobs checked against exact answers computed by brute force."""

import bisect

import duckdb
import pytest

from fleetlens.plans import approx


def _duck(tables, sql):
    con = duckdb.connect()
    for name in ("fn_invocations", "fn_durations"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con.execute(sql).fetchall()


ROW_TOTALS = """
SELECT day, hashfunction,
       CAST(coalesce(list_sum(list_filter(list_value(*COLUMNS('^m[0-9]+$')), lambda x: x > 0)), 0) AS BIGINT) AS t
FROM fn_invocations"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_active_functions_within_5_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = dict(_duck(tables, f"SELECT day, count(DISTINCT hashfunction) FILTER (WHERE t > 0) FROM ({ROW_TOTALS}) GROUP BY day"))
    got = {r.day: r.approx_functions for r in approx.approx_daily_active_functions(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _check_quantiles(samples, got, qs):
    for day, values in samples.items():
        values = sorted(values)
        for q in qs:
            v = got[(day, q)]
            assert v in values
            share = bisect.bisect_right(values, v) / len(values)
            lo = bisect.bisect_left(values, v) / len(values)
            assert lo - 0.01 <= q <= share + 0.01


@pytest.mark.parametrize("which", ["small", "odd"])
def test_demand_quantiles_are_members_within_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    samples = {}
    for day, t in _duck(tables, f"SELECT day, t FROM ({ROW_TOTALS}) WHERE hashfunction IS NOT NULL"):
        samples.setdefault(day, []).append(t)
    got = {(r.day, r.q): r.value for r in approx.approx_function_demand_quantiles(spark, tables).collect()}
    _check_quantiles(samples, got, approx.DEMAND_QUANTILES)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_latency_quantiles_are_members_within_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    samples = {}
    for day, v in _duck(tables, "SELECT day, percentile_average_99 FROM fn_durations WHERE percentile_average_99 IS NOT NULL"):
        samples.setdefault(day, []).append(v)
    got = {(r.day, r.q): r.value for r in approx.approx_latency_quantiles(spark, tables).collect()}
    assert {d for d, _ in got} == set(samples)
    _check_quantiles(samples, got, approx.LATENCY_QUANTILES)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_heavy_hitters_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    totals = dict(_duck(tables, f"SELECT hashfunction, sum(t) FROM ({ROW_TOTALS}) WHERE hashfunction IS NOT NULL GROUP BY 1"))
    n = sum(totals.values())
    got = {r.hashfunction: r.approx_invocations for r in approx.approx_heavy_hitter_functions(spark, tables).collect()}
    for fn, total in totals.items():
        if total >= 0.001 * n:
            assert fn in got
        if total < 0.0009 * n:
            assert fn not in got
    for fn, est in got.items():
        assert abs(est - totals[fn]) <= 0.0001 * n


def test_heavy_hitters_with_tight_budget(spark):
    """Many light keys and one heavy key: the sketch must evict and still find it."""
    rows = [(f"k{i}", 1) for i in range(5000)] + [("hot", 3000)]
    df = spark.createDataFrame(rows, "hashfunction string, invocations bigint").repartition(3)
    from fleetlens.operators.sketches import heavy_hitters

    got = {r.hashfunction: r.approx_invocations for r in heavy_hitters(df, "hashfunction", "invocations", 0.1, 0.02).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.01 * 8000
