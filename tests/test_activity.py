import pytest
from pyspark.sql import functions as F

from fleetlens.functions.minutes import with_positive_summary
from fleetlens.operators.activity import function_statistics_of, labelled_features_of
from fleetlens.plans import activity as a
from fleetlens.sources.trace import TraceTables
from tests.oracle import assert_matches_sql

CASES = [
    (a.combine_sparse_series, a.COMBINE_SPARSE_SERIES_SQL),
    (a.function_statistics, a.FUNCTION_STATISTICS_SQL),
    (a.labelled_features, a.LABELLED_FEATURES_SQL),
    (a.class_balance, a.CLASS_BALANCE_SQL),
    (a.function_active_days, a.FUNCTION_ACTIVE_DAYS_SQL),
    (a.sparse_daily_summary, a.SPARSE_DAILY_SUMMARY_SQL),
    (a.rebuild_wide_from_sparse, a.REBUILD_WIDE_FROM_SPARSE_SQL),
    (a.daily_row_summary, a.DAILY_ROW_SUMMARY_SQL),
    (a.dedup_invocation_rows, a.DEDUP_INVOCATION_ROWS_SQL),
    (a.refresh_function_statistics, a.FUNCTION_STATISTICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_duckdb(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), sql, tables)


def _wide(spark, rows):
    """Daily rows given as (day, hashfunction, {minute: cell})."""
    cols = ["day", "hashowner", "hashapp", "hashfunction", "trigger"] + [f"m{i}" for i in range(1, 1441)]
    data = []
    for day, fn, cells in rows:
        data.append([day, "o", "a", fn, "http"] + [cells.get(i, 0) for i in range(1, 1441)])
    schema = "day int, hashowner string, hashapp string, hashfunction string, trigger string, " + ", ".join(
        f"m{i} bigint" for i in range(1, 1441)
    )
    return spark.createDataFrame(data, schema)


def _by_minute(global_minutes):
    """Turn {global_minute: n} into daily rows."""
    days = {}
    for gm, n in global_minutes.items():
        day, minute = (gm - 1) // 1440 + 1, (gm - 1) % 1440 + 1
        days.setdefault(day, {})[minute] = days.get(day, {}).get(minute, 0) + n
    return days


def test_statistics_boundaries_and_duplicates(spark):
    rows = []
    f1 = {1: 2, 1440: 3, 1441: 5, 4320: 1, 4321: 4, 10080: 6, 10081: 7, 14400: 8, 14401: 9}
    for day, cells in _by_minute(f1).items():
        rows.append((day, "f1", cells))
    rows.append((1, "f2", {100: 4}))
    rows.append((1, "f2", {100: 6}))  # same minute twice: counts twice
    rows.append((14, "f3", {1440: 1}))  # horizon only
    rows.append((9, "f4", {480: 16777217}))  # above float32 precision
    rows.append((1, None, {5: 1}))  # no function id
    df = _wide(spark, rows)
    stats = {r.hashfunction: r for r in function_statistics_of(df).collect()}
    assert set(stats) == {"f1", "f2", "f3", "f4"}
    f1r = stats["f1"]
    assert (f1r.total_invocations, f1r.active_minutes, f1r.days_active, f1r.max_invocations) == (36, 8, 7, 8)
    assert (f1r.recent_invocations, f1r.early_invocations, f1r.target) == (15, 11, 9)
    assert stats["f3"].max_invocations is None and stats["f3"].target == 1
    feats = {r.hashfunction: r for r in labelled_features_of(function_statistics_of(df)).collect()}
    assert set(feats) == {"f1", "f2", "f4"}
    assert feats["f1"].trend_ratio == 1.25 and feats["f1"].avg_inv_per_min == 4.5
    assert feats["f1"].activity_density == pytest.approx(8 / 10080) and feats["f1"].label == 1
    assert (feats["f2"].total_invocations, feats["f2"].active_minutes, feats["f2"].max_invocations) == (10, 2, 6)
    assert feats["f2"].activity_density == pytest.approx(2 / 1440) and feats["f2"].label == 0
    assert feats["f4"].total_invocations == 16777217 and feats["f4"].trend_ratio == 16777217.0


def test_statistics_merge_over_any_split(spark, tiny):
    from fleetlens.operators.activity import activity_state, merge_states, row_activity, statistics_from_state
    from fleetlens.sources.trace import TraceTables

    inv = TraceTables(spark, tiny).invocations()
    whole = {tuple(r) for r in function_statistics_of(inv).collect()}
    rows = row_activity(inv)
    parts = [activity_state(rows.where(F.col("day") % 3 == k)) for k in range(3)]
    merged = {tuple(r) for r in statistics_from_state(merge_states(*parts)).collect()}
    assert merged == whole


def test_refresh_skips_folded_days(spark, tiny, scratch):
    from fleetlens.sources.trace import TraceTables

    inv = TraceTables(spark, tiny).invocations()
    store = a.StatisticsStore(spark, scratch + "/store")
    for day in [3, 1, 2, 3]:
        store.fold_day(inv, day)
    assert store.current()[1] == {1, 2, 3}
    assert store.fold_day(inv, 2) is False
    version = store.current()[0]
    assert version == 3


def test_statistics_from_stored_series_match(spark, odd, scratch):
    series = a.combine_sparse_series(spark, odd, scratch + "/series")
    assert series.count() > 0
    from_series = {tuple(r) for r in a.statistics_from_stored_series(spark, scratch + "/series").collect()}
    direct = {tuple(r) for r in a.function_statistics(spark, odd).collect()}
    assert from_series == direct


def test_minute_subsets_and_bare_names_map_to_minutes(spark):
    from fleetlens.functions.minutes import positive_cells, with_positive_summary

    df = spark.createDataFrame([(1, "f1", 4, 0, 7)], "day int, hashfunction string, `5` bigint, m1 bigint, m1440 bigint")
    cells = sorted((r.minute, r.invocations) for r in positive_cells(df, ["hashfunction"]).collect())
    assert cells == [(5, 4), (1440, 7)]
    row = with_positive_summary(df, ["hashfunction"], positions=True).first()
    assert (row.pos_total, row.pos_minutes, row.pos_max, row.first_pos_minute, row.last_pos_minute) == (11, 2, 7, 5, 1440)
    empty = spark.createDataFrame([(1, "f2", 0, None, -2)], "day int, hashfunction string, `5` bigint, m1 bigint, m1440 bigint")
    row = with_positive_summary(empty, ["hashfunction"], positions=True).first()
    assert (row.pos_total, row.pos_minutes, row.pos_max, row.first_pos_minute) == (0, 0, None, None)


def test_no_trace_day_gives_an_empty_series_and_not_an_older_one(spark, tiny, scratch):
    from pyspark.sql import functions as F

    from fleetlens.plans.activity import combine_sparse_series

    rows = spark.read.parquet(f"{tiny}/fn_invocations.parquet").limit(20)
    rows.write.parquet(f"{scratch}/a/fn_invocations.parquet")
    rows.withColumn("day", F.lit(20)).write.parquet(f"{scratch}/b/fn_invocations.parquet")
    assert combine_sparse_series(spark, f"{scratch}/a", f"{scratch}/out").count() > 0
    assert combine_sparse_series(spark, f"{scratch}/b", f"{scratch}/out").count() == 0


def test_first_result_stays_readable_after_a_second_run(spark, tiny):
    from fleetlens.plans.quality import quarantine_trace_rows
    from fleetlens.plans.requests import validate_score_requests
    from fleetlens.sources import storage

    for job in (a.combine_sparse_series, a.dedup_invocation_rows, a.daily_row_summary, validate_score_requests, quarantine_trace_rows):
        first, second = job(spark, tiny), job(spark, tiny)
        assert first.count() == second.count() > 0
    assert spark.read.parquet(storage.current_version(spark, "row_summary", tiny)).count() > 0


def test_the_cells_of_a_row_are_gathered_outside_of_lambdas(spark, tiny):
    rows = with_positive_summary(TraceTables(spark, tiny).invocations(), ["day"])
    plan = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [line for line in plan if "lambda" in line] and not [line for line in plan if "lambda" in line and "array(m1#" in line]
