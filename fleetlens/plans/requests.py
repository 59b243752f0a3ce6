"""The prediction service's request log: validation and de-duplication."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.constants import FEATURES
from fleetlens.functions.requests import with_feature_values
from fleetlens.session import cut_lineage
from fleetlens.sources import storage
from fleetlens.sources.trace import TraceTables

VALIDATED_COLUMNS = ("request_id", "received_at", "valid", "failed_fields", *FEATURES)


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request (retries and replays included) with its validation result."""
    return with_feature_values(requests, keep=["request_id", "received_at"]).select(*VALIDATED_COLUMNS)


def validate_score_requests(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Split the request log into valid feature records and rejected ones.

    Writes ``<output>/valid`` and ``<output>/rejected`` (rejected rows name
    their failed fields) and returns every validated row.
    """
    with storage.published(spark, "validated_requests", tables, output) as output:
        checked = cut_lineage(validate_requests(TraceTables(spark, tables).score_requests()))
        checked.where("valid").write.mode("overwrite").parquet(posixpath.join(output, "valid"))
        checked.where("NOT valid").write.mode("overwrite").parquet(posixpath.join(output, "rejected"))
    stored = spark.read.parquet(posixpath.join(output, "valid")).unionByName(
        spark.read.parquet(posixpath.join(output, "rejected"))
    )
    return stored.select(*VALIDATED_COLUMNS)


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: the earliest received copy and the copy count.

    A ``min`` over (received_at, sent_at, body) picks the earliest copy inside
    the partial aggregate, so a request retried many times is reduced before
    the shuffle."""
    first = F.min(F.struct("received_at", "sent_at", "body")).alias("_first")
    grouped = requests.groupBy("request_id").agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        "request_id",
        F.col("_first.sent_at").alias("sent_at"),
        F.col("_first.received_at").alias("received_at"),
        F.col("_first.body").alias("body"),
        "copies",
    )


def dedup_score_requests(spark: SparkSession, tables: str) -> DataFrame:
    return dedup_requests(TraceTables(spark, tables).score_requests())


DEDUP_SCORE_REQUESTS_SQL = """
SELECT request_id, arg_min(sent_at, received_at) AS sent_at, min(received_at) AS received_at,
       arg_min(body, received_at) AS body, CAST(count(*) AS BIGINT) AS copies
FROM score_requests GROUP BY request_id"""


VALIDATE_SCORE_REQUESTS_SQL = """
WITH r AS (
    SELECT request_id, received_at, body, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS is_obj
    FROM score_requests
), j AS (
    SELECT request_id, received_at,
           CASE WHEN is_obj THEN json_extract(body, '$.total_invocations') END AS j_total_invocations,
           CASE WHEN is_obj THEN json_extract(body, '$.active_minutes') END AS j_active_minutes,
           CASE WHEN is_obj THEN json_extract(body, '$.days_active') END AS j_days_active,
           CASE WHEN is_obj THEN json_extract(body, '$.max_invocations') END AS j_max_invocations,
           CASE WHEN is_obj THEN json_extract(body, '$.recent_invocations') END AS j_recent_invocations,
           CASE WHEN is_obj THEN json_extract(body, '$.early_invocations') END AS j_early_invocations,
           CASE WHEN is_obj THEN json_extract(body, '$.trend_ratio') END AS j_trend_ratio,
           CASE WHEN is_obj THEN json_extract(body, '$.avg_inv_per_min') END AS j_avg_inv_per_min,
           CASE WHEN is_obj THEN json_extract(body, '$.activity_density') END AS j_activity_density
    FROM r
), p AS (
    SELECT request_id, received_at,
           coalesce(json_type(j_total_invocations) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(j_total_invocations) = 'VARCHAR' AND regexp_full_match(j_total_invocations ->> '$', '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')), false) AS ok_total_invocations,
           j_total_invocations ->> '$' AS v_total_invocations,
           coalesce(json_type(j_active_minutes) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(j_active_minutes) = 'VARCHAR' AND regexp_full_match(j_active_minutes ->> '$', '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')), false) AS ok_active_minutes,
           j_active_minutes ->> '$' AS v_active_minutes,
           coalesce(json_type(j_days_active) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(j_days_active) = 'VARCHAR' AND regexp_full_match(j_days_active ->> '$', '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')), false) AS ok_days_active,
           j_days_active ->> '$' AS v_days_active,
           coalesce(json_type(j_max_invocations) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(j_max_invocations) = 'VARCHAR' AND regexp_full_match(j_max_invocations ->> '$', '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')), false) AS ok_max_invocations,
           j_max_invocations ->> '$' AS v_max_invocations,
           coalesce(json_type(j_recent_invocations) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(j_recent_invocations) = 'VARCHAR' AND regexp_full_match(j_recent_invocations ->> '$', '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')), false) AS ok_recent_invocations,
           j_recent_invocations ->> '$' AS v_recent_invocations,
           coalesce(json_type(j_early_invocations) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(j_early_invocations) = 'VARCHAR' AND regexp_full_match(j_early_invocations ->> '$', '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')), false) AS ok_early_invocations,
           j_early_invocations ->> '$' AS v_early_invocations,
           coalesce(json_type(j_trend_ratio) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(j_trend_ratio) = 'VARCHAR' AND regexp_full_match(j_trend_ratio ->> '$', '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')), false) AS ok_trend_ratio,
           j_trend_ratio ->> '$' AS v_trend_ratio,
           coalesce(json_type(j_avg_inv_per_min) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(j_avg_inv_per_min) = 'VARCHAR' AND regexp_full_match(j_avg_inv_per_min ->> '$', '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')), false) AS ok_avg_inv_per_min,
           j_avg_inv_per_min ->> '$' AS v_avg_inv_per_min,
           coalesce(json_type(j_activity_density) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(j_activity_density) = 'VARCHAR' AND regexp_full_match(j_activity_density ->> '$', '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')), false) AS ok_activity_density,
           j_activity_density ->> '$' AS v_activity_density
    FROM j
)
SELECT request_id, received_at,
       ok_total_invocations AND ok_active_minutes AND ok_days_active AND ok_max_invocations AND ok_recent_invocations AND ok_early_invocations AND ok_trend_ratio AND ok_avg_inv_per_min AND ok_activity_density AS valid,
       list_filter([CASE WHEN NOT ok_total_invocations THEN 'total_invocations' END, CASE WHEN NOT ok_active_minutes THEN 'active_minutes' END, CASE WHEN NOT ok_days_active THEN 'days_active' END, CASE WHEN NOT ok_max_invocations THEN 'max_invocations' END, CASE WHEN NOT ok_recent_invocations THEN 'recent_invocations' END, CASE WHEN NOT ok_early_invocations THEN 'early_invocations' END, CASE WHEN NOT ok_trend_ratio THEN 'trend_ratio' END, CASE WHEN NOT ok_avg_inv_per_min THEN 'avg_inv_per_min' END, CASE WHEN NOT ok_activity_density THEN 'activity_density' END], lambda x: x IS NOT NULL) AS failed_fields,
       CASE WHEN ok_total_invocations THEN CAST(v_total_invocations AS DOUBLE) END AS total_invocations,
       CASE WHEN ok_active_minutes THEN CAST(v_active_minutes AS DOUBLE) END AS active_minutes,
       CASE WHEN ok_days_active THEN CAST(v_days_active AS DOUBLE) END AS days_active,
       CASE WHEN ok_max_invocations THEN CAST(v_max_invocations AS DOUBLE) END AS max_invocations,
       CASE WHEN ok_recent_invocations THEN CAST(v_recent_invocations AS DOUBLE) END AS recent_invocations,
       CASE WHEN ok_early_invocations THEN CAST(v_early_invocations AS DOUBLE) END AS early_invocations,
       CASE WHEN ok_trend_ratio THEN CAST(v_trend_ratio AS DOUBLE) END AS trend_ratio,
       CASE WHEN ok_avg_inv_per_min THEN CAST(v_avg_inv_per_min AS DOUBLE) END AS avg_inv_per_min,
       CASE WHEN ok_activity_density THEN CAST(v_activity_density AS DOUBLE) END AS activity_density
FROM p"""
