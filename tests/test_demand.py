import pytest

from fleetlens.plans import demand as d
from tests.oracle import assert_matches_sql

CASES = [
    (d.daily_app_demand, d.DAILY_APP_DEMAND_SQL),
    (d.owner_daily_demand, d.OWNER_DAILY_DEMAND_SQL),
    (d.trigger_mix, d.TRIGGER_MIX_SQL),
    (d.daily_active_functions, d.DAILY_ACTIVE_FUNCTIONS_SQL),
    (d.app_inventory, d.APP_INVENTORY_SQL),
    (d.fleet_minute_load, d.FLEET_MINUTE_LOAD_SQL),
    (d.hourly_function_demand, d.HOURLY_FUNCTION_DEMAND_SQL),
    (d.peak_minute_per_app, d.PEAK_MINUTE_PER_APP_SQL),
    (d.top_functions_by_invocations, d.TOP_FUNCTIONS_BY_INVOCATIONS_SQL),
    (d.invocation_share_curve, d.INVOCATION_SHARE_CURVE_SQL),
    (d.function_lifespan, d.FUNCTION_LIFESPAN_SQL),
    (d.function_idle_gaps, d.FUNCTION_IDLE_GAPS_SQL),
    (d.app_cold_start_exposure, d.APP_COLD_START_EXPOSURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_duckdb(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), sql, tables)


def test_share_curve_laws(spark, small):
    rows = d.invocation_share_curve(spark, small).orderBy("rank").collect()
    shares = [r.cumulative_share for r in rows]
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(a <= b for a, b in zip(shares, shares[1:]))
    assert shares[-1] == pytest.approx(1.0)


def test_cold_start_exposure_hand_case(spark):
    cells = [0] * 1440
    for m in (1, 2, 15, 40):  # gaps of 0, 12 and 24 idle minutes
        cells[m - 1] = 1
    schema = "day int, hashapp string, hashfunction string, " + ", ".join(f"m{i} bigint" for i in range(1, 1441))
    df = spark.createDataFrame([[1, "a", "f"] + cells], schema)
    row = d.app_cold_start_exposure_of(df).first()
    assert (row.active_minutes, row.cold_starts_10, row.cold_starts_20) == (4, 3, 2)
