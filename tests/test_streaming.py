"""Streams end equal to the batch jobs, and restarts lose or repeat nothing."""

import os
import posixpath
import shutil

from pyspark.sql import functions as F

from fleetlens.operators.activity import function_statistics_of
from fleetlens.plans import prediction as p
from fleetlens.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_into_arrivals(spark, source, folder, column, cut):
    """Write the table as two files: rows before ``cut`` and the rest."""
    df = spark.read.parquet(source)
    first = posixpath.join(folder, "part-1")
    second = posixpath.join(folder, "part-2")
    key = F.col(column).cast("long")
    df.where(key < cut).coalesce(1).write.parquet(first)
    df.where(key >= cut).coalesce(1).write.parquet(second)
    return first, second


def _arrive(spark, staged, landing, name):
    spark.read.parquet(staged).coalesce(1).write.mode("overwrite").parquet(posixpath.join(landing, name))


def test_statistics_stream_equals_batch_with_restart(spark, odd, scratch):
    source = f"{odd}/fn_invocations.parquet"
    # Late rows: the second arrival also holds rows of earlier days.
    df = spark.read.parquet(source).withColumn("_k", F.xxhash64("hashfunction", "day") % 3)
    df.where("_k != 0").drop("_k").coalesce(1).write.parquet(scratch + "/staged/a")
    df.where("_k = 0").drop("_k").coalesce(1).write.parquet(scratch + "/staged/b")
    landing, out, ckpt = scratch + "/landing", scratch + "/state", scratch + "/ckpt"
    _arrive(spark, scratch + "/staged/a", landing, "a")
    jobs.stream_statistics(spark, landing + "/*", out, ckpt)
    _arrive(spark, scratch + "/staged/b", landing, "b")
    jobs.stream_statistics(spark, landing + "/*", out, ckpt)
    jobs.stream_statistics(spark, landing + "/*", out, ckpt)
    expected = function_statistics_of(spark.read.parquet(source))
    assert _rows(jobs.current_statistics(spark, out)) == _rows(expected)


def test_statistics_stream_goes_on_after_compaction_and_replay(spark, odd, scratch):
    df = spark.read.parquet(f"{odd}/fn_invocations.parquet").withColumn("_k", F.xxhash64("hashfunction", "day") % 3)
    parts = {"a": "_k < 0", "b": "_k = 0", "c": "_k > 0"}
    landing, out, ckpt = scratch + "/landing", scratch + "/state", scratch + "/ckpt"
    for name, rows in parts.items():
        df.where(rows).drop("_k").coalesce(1).write.parquet(f"{scratch}/staged/{name}")
    for name in ("a", "b"):
        _arrive(spark, f"{scratch}/staged/{name}", landing, name)
        jobs.stream_statistics(spark, landing + "/*", out, ckpt)
    assert jobs._published_states(spark, out).size()[0] >= 2
    jobs.compact_statistics(spark, out)
    assert jobs._published_states(spark, out).size()[0] == 1
    # A checkpoint without the last commit, as a stop just before it leaves behind: that batch runs again.
    stopped = scratch + "/stopped"
    last = str(max(int(n) for n in os.listdir(ckpt + "/commits") if n.isdigit()))
    shutil.copytree(ckpt, stopped, ignore=lambda d, names: {last, f".{last}.crc"} & set(names) if d.endswith("commits") else ())
    _arrive(spark, f"{scratch}/staged/c", landing, "c")
    jobs.stream_statistics(spark, landing + "/*", out, stopped)
    assert _rows(jobs.current_statistics(spark, out)) == _rows(function_statistics_of(df.drop("_k")))


def test_scoring_stream_equals_batch(spark, small, scratch):
    model = scratch + "/model"
    p.train_invocation_model(spark, small, model)
    source = f"{small}/score_requests.parquet"
    a, b = _split_into_arrivals(spark, source, scratch + "/staged", "received_at",
                                spark.read.parquet(source).agg(F.percentile_approx(F.col("received_at").cast("long"), 0.5)).first()[0])
    landing, out, ckpt = scratch + "/landing", scratch + "/out", scratch + "/ckpt"
    _arrive(spark, a, landing, "a")
    jobs.stream_scores(spark, landing + "/*", model, out, ckpt)
    _arrive(spark, b, landing, "b")
    jobs.stream_scores(spark, landing + "/*", model, out, ckpt)
    streamed = spark.read.parquet(out + "/scored").drop("batch_id")
    batch = p.score_feature_records(spark, small, model)
    assert _rows(streamed) == _rows(batch)
    rejected = spark.read.parquet(out + "/rejected").count()
    total = spark.read.parquet(source).count()
    assert rejected + streamed.count() == total
