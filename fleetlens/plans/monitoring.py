"""Is the invocation model still right?  A test on later days, and drift of its inputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.constants import FEATURES, TRACE_DAYS
from fleetlens.ml.metrics import exact_auc
from fleetlens.ml.model import score, train_on_features
from fleetlens.operators.activity import labelled_features_of, row_activity, statistics_between
from fleetlens.operators.ranking import with_running_sum
from fleetlens.plans.activity import labelled_features
from fleetlens.plans.requests import dedup_requests, validate_requests
from fleetlens.session import cut_lineage
from fleetlens.sources.trace import TraceTables

log = logging.getLogger("fleetlens")

HISTORY_DAYS = 6
HORIZON_DAYS = 4


def backtest(invocations: DataFrame, history_days: int = HISTORY_DAYS, horizon_days: int = HORIZON_DAYS, last_day: int = TRACE_DAYS) -> DataFrame:
    """Fit the classifier on one stretch of days and score the one that follows.

    The later stretch ends with ``last_day`` and starts its horizon where that of
    the training rows ends.  Its rows take no part in training: the number of
    trees is chosen on held-out training rows."""
    # One row per daily row serves both stretches.
    days = cut_lineage(row_activity(invocations, last_day - history_days - 2 * horizon_days + 1, last_day))
    later = last_day - horizon_days
    earlier = later - horizon_days
    train, test = (labelled_features_of(statistics_between(days, end - history_days + 1, end, end + horizon_days)) for end in (earlier, later))
    scored = cut_lineage(score(train_on_features(train).model, test).select("hashfunction", "label", "probability", "will_be_invoked"))
    log.info("AUC on days %d to %d: %s", later + 1, last_day, exact_auc(scored).first().auc)
    return scored


def backtest_by_time(spark: SparkSession, tables: str) -> DataFrame:
    return backtest(TraceTables(spark, tables).invocations())


def _feature_values(rows: DataFrame, *keep: str) -> DataFrame:
    values = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES))
    return rows.select(*keep, F.inline(values))


def largest_distance(reference: DataFrame, live: DataFrame, group: str) -> DataFrame:
    """Largest gap between the distributions of ``value`` in ``live``, by ``feature`` and
    ``group``, and in ``reference``, by ``feature``.

    The distribution of the live values steps only at these, so the gap is largest at
    one of them or just below it.  Reference values are counted once for all groups, in
    one running sum with the live ones merged in.  Meant for few groups."""
    known = reference.groupBy("feature", "value").agg(F.count("*").alias("known"))
    seen = live.groupBy("feature", "value", group).agg(F.count("*").alias("seen"))
    counts = known.select("feature", "value", "known", F.lit(None).alias("live")).unionByName(
        seen.select("feature", "value", F.lit(0).alias("known"), F.struct(group, "seen").alias("live"))
    )
    merged = counts.groupBy("feature", "value").agg(F.sum("known").alias("known"), F.collect_list("live").alias("live"))
    placed = with_running_sum(merged, [F.col("value").asc()], "known", name="known_upto", grand_total="all_known", groups=["feature"])
    placed = placed.select("feature", "value", "known", "known_upto", "all_known", F.inline("live"))
    placed = with_running_sum(placed, [F.col("value").asc()], "seen", name="seen_upto", grand_total="all_seen", groups=["feature", group])
    below = F.col("known_upto") - F.col("known"), F.col("seen_upto") - F.col("seen")
    gaps = [F.abs(s / F.col("all_seen") - F.try_divide(k, F.col("all_known"))) for k, s in ((F.col("known_upto"), F.col("seen_upto")), below)]
    return placed.groupBy("feature", group).agg(F.sum("seen").alias("requests"), F.max(F.greatest(*gaps)).alias("distance"))


def request_feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """How far the valid requests of each day are from the features of the stored trace."""
    first = dedup_requests(TraceTables(spark, tables).score_requests())
    valid = validate_requests(first).where("valid").withColumn("received_date", F.to_date("received_at"))
    reference = _feature_values(labelled_features(spark, tables))
    return largest_distance(reference, _feature_values(valid, "received_date"), "received_date")
