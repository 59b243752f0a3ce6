"""The back-test sees no later day, and drift is the largest gap between two distributions."""

import random
from fleetlens.operators.activity import function_statistics_of, row_activity, statistics_between
from fleetlens.plans import monitoring


def test_statistics_of_the_whole_trace_are_those_of_the_model(spark, tiny):
    invocations = spark.read.parquet(f"{tiny}/fn_invocations.parquet")
    rows = statistics_between(row_activity(invocations), 1, 10, 14).where("active_minutes > 0 OR target > 0")
    expected = function_statistics_of(invocations)
    assert rows.exceptAll(expected).count() == expected.exceptAll(rows).count() == 0


def test_later_days_change_labels_only(spark, small):
    invocations = spark.read.parquet(f"{small}/fn_invocations.parquet")
    before, after = (
        {r.hashfunction: (r.probability, r.label) for r in monitoring.backtest(rows).collect()}
        for rows in (invocations, invocations.where("day <= 10"))
    )
    assert {f: p for f, (p, _) in before.items()} == {f: p for f, (p, _) in after.items()}
    assert {label for _, label in before.values()} == {0, 1} and {label for _, label in after.values()} == {0}


def test_distance_equals_a_search_over_all_values(spark):
    rng = random.Random(4)
    reference = [(f, float(rng.randrange(12))) for f in "ab" for _ in range(90)]
    live = [(f, float(rng.randrange(-2, 15)), day) for f in "abc" for day in range(3) for _ in range(rng.randrange(1, 30))]
    found = monitoring.largest_distance(
        spark.createDataFrame(reference, "feature string, value double"), spark.createDataFrame(live, "feature string, value double, day int"), "day"
    ).collect()

    def share(values, x):
        return sum(v <= x for v in values) / len(values)

    for r in found:
        known, seen = [v for f, v in reference if f == r.feature], [v for f, v, day in live if (f, day) == (r.feature, r.day)]
        assert r.requests == len(seen)
        assert r.distance is None if not known else abs(r.distance - max(abs(share(known, x) - share(seen, x)) for x in range(-3, 16))) < 1e-12
    assert len(found) == 9


def test_drift_of_stored_requests(spark, small):
    rows = monitoring.request_feature_drift(spark, small).collect()
    assert rows and all(0 <= r.distance <= 1 for r in rows) and len({(r.feature, r.received_date) for r in rows}) == len(rows)
