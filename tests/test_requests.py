import datetime

import pytest

from fleetlens.constants import FEATURES
from fleetlens.plans import requests as rq
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["tiny", "small", "odd"])
def test_validation_matches_duckdb(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(rq.validate_requests(spark.read.parquet(f"{tables}/score_requests.parquet")),
                       rq.VALIDATE_SCORE_REQUESTS_SQL, tables)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_dedup_matches_duckdb(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(rq.dedup_score_requests(spark, tables), rq.DEDUP_SCORE_REQUESTS_SQL, tables)


def _body(**overrides):
    values = {f: 1 for f in FEATURES}
    values.update(overrides)
    parts = []
    for k, v in values.items():
        if v is _MISSING:
            continue
        parts.append(f'"{k}": {v}')
    return "{" + ", ".join(parts) + "}"


_MISSING = object()


def test_validation_rules(spark):
    # Bodies below are made up for the test.
    t = datetime.datetime(2026, 5, 4, 0, 0, 0)
    cases = [
        (1, _body(total_invocations='"12.5"', active_minutes=-3, extra='"x"'), True, []),
        (2, _body(days_active=_MISSING), False, ["days_active"]),
        (3, _body(max_invocations="null"), False, ["max_invocations"]),
        (4, _body(trend_ratio='"fast"'), False, ["trend_ratio"]),
        (5, _body(activity_density='{"a": 1}', early_invocations="[1]"), False, ["early_invocations", "activity_density"]),
        (6, '{"total_invocations": 1, "active_min', False, list(FEATURES)),
        (7, _body(total_invocations=_MISSING).replace("{", '{"TOTAL_INVOCATIONS": 5, ', 1), False, ["total_invocations"]),
        (8, _body(avg_inv_per_min='" 7"'), False, ["avg_inv_per_min"]),
        (9, "[1, 2, 3]", False, list(FEATURES)),
        (10, _body().replace('"', "'"), False, list(FEATURES)),
        (11, _body() + " trailing", False, list(FEATURES)),
        (12, "  " + _body(total_invocations="1e3") + "\n", True, []),
    ]
    df = spark.createDataFrame([(i, t, b) for i, b, _, _ in cases], "request_id bigint, received_at timestamp, body string")
    got = {r.request_id: r for r in rq.validate_requests(df).collect()}
    for i, _, valid, failed in cases:
        assert got[i].valid is valid, i
        assert list(got[i].failed_fields) == failed, i
    assert got[1].total_invocations == 12.5 and got[1].active_minutes == -3.0
    assert got[2].days_active is None and got[2].total_invocations == 1.0


def test_a_body_is_one_object_with_whole_numbers_as_text(spark):
    # Bodies made up for the test.
    import json

    from fleetlens.constants import FEATURES
    from fleetlens.functions.requests import with_feature_values

    good = json.dumps(dict.fromkeys(FEATURES, 5))
    text = json.dumps({**dict.fromkeys(FEATURES, 5), FEATURES[0]: "5\n"})
    bodies = [good, f"\n{good}", f"\t{good}\t", f"{good} {good}", f"{good},{good}", text, f"[{good}]"]
    rows = with_feature_values(spark.createDataFrame(list(enumerate(bodies)), "id int, body string")).orderBy("id").collect()
    assert [r.valid for r in rows] == [True, True, True, False, False, False, False]
    assert list(rows[5].failed_fields) == [FEATURES[0]]


def test_numbers_beyond_a_double_pass_as_infinity(spark):
    # Bodies made up for the test.
    from fleetlens.functions.requests import with_feature_values

    given = ["1e400", "-1E999", '"1e400"', '"Infinity"', '"\\"Infinity\\""', "Infinity"]
    bodies = [(i, _body(total_invocations=value)) for i, value in enumerate(given)]
    rows = with_feature_values(spark.createDataFrame(bodies, "id int, body string")).orderBy("id").collect()
    infinity = float("inf")
    assert [r.total_invocations for r in rows] == [infinity, -infinity, infinity, None, None, None]
    assert [r.valid for r in rows] == [True, True, True, False, False, False]
    assert [r.active_minutes for r in rows] == [1.0] * 5 + [None]
