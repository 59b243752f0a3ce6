"""Structured Streaming versions of the reshape, the statistics and scoring.

All three read a trace table as a file stream in stored order and keep their
progress in a checkpoint folder, so stopping and restarting from it neither
loses nor repeats input.  No watermark is used: late rows of earlier days are
folded in like any other row.

* ``stream_combine_sparse`` appends sparse rows through the file sink, whose
  commit log makes each batch's output appear exactly once.
* ``stream_function_statistics`` keeps per-function state in the streaming
  aggregation's state store and adds the updated rows of every batch to a
  store of parts; a replayed batch is not added again.  The current statistics
  are, per function, the row of its latest batch.  ``compact_statistics`` keeps
  only those, so that reading stays cheap however many batches have come.
* ``stream_score_requests`` loads the model once, validates and scores each
  batch, and writes scored and rejected rows under ``batch_id=<n>`` folders.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.constants import FEATURES, INVOCATIONS, SCORE_REQUESTS
from fleetlens.ml.model import load_model, score
from fleetlens.operators.activity import STATE_COLUMNS, activity_state, row_activity, statistics_from_state
from fleetlens.operators.reshape import sparse_series
from fleetlens.plans.requests import VALIDATED_COLUMNS, validate_requests
from fleetlens.session import fresh_work_path
from fleetlens.sources import storage
from fleetlens.sources.parts import PartStore
from fleetlens.sources.trace import table_path


def read_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a Parquet file or folder, schema taken from the data.

    The file source takes a folder (or a glob) as its root; a table stored as
    one file is named through a one-option glob, ``<folder>/{<file>}``, which
    matches exactly that file."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if storage.is_file(spark, source):
        parent, name = posixpath.split(source.rstrip("/"))
        source = posixpath.join(parent, "{" + name + "}")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# --------------------------------------------------------------- sparse series


def stream_sparse_series(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch=None) -> None:
    """Append the sparse rows of every newly arrived invocation file to ``output``."""
    sparse = sparse_series(read_stream(spark, source, files_per_batch))
    _run(sparse.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)


def stream_combine_sparse(
    spark: SparkSession, tables: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Run the sparse-series stream over the invocation table to the end of the
    available input and return the stored series."""
    root = fresh_work_path(spark, "stream_sparse")
    output = output or posixpath.join(root, "series")
    checkpoint = checkpoint or posixpath.join(root, "checkpoint")
    stream_sparse_series(spark, table_path(spark, tables, INVOCATIONS), output, checkpoint)
    return spark.read.parquet(output)


# ---------------------------------------------------------- function statistics


def _latest_states(updates: DataFrame) -> DataFrame:
    """Per function, the state row published by its latest batch."""
    values = [c for c in STATE_COLUMNS if c != "hashfunction"]
    latest = updates.groupBy("hashfunction").agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("_s"))
    return latest.select("hashfunction", "_s.*")


def _published_states(spark: SparkSession, output: str) -> PartStore:
    return PartStore(spark, posixpath.join(output, "updates"), ("hashfunction",), _latest_states)


def stream_statistics(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch=None) -> None:
    """Fold every newly arrived invocation file into per-function state and
    publish the updated rows of each batch."""
    state = activity_state(row_activity(read_stream(spark, source, files_per_batch)))
    published = _published_states(spark, output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*STATE_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
        if published.add(rows, str(batch_id)) is None:
            # The stream commits its state only when the rows of a batch have been read.
            rows.write.format("noop").mode("overwrite").save()

    _run(state.writeStream.outputMode("update").foreachBatch(publish), checkpoint)


def compact_statistics(spark: SparkSession, output: str, file_mb: int = 64) -> None:
    """Merge the updates published so far into one row per function.

    Run it while the stream is stopped; it may go on afterwards from its checkpoint."""
    _published_states(spark, output).compact(file_mb)


def current_statistics(spark: SparkSession, output: str) -> DataFrame:
    """The statistics of every function as of the last batch."""
    return statistics_from_state(_published_states(spark, output).read())


def stream_function_statistics(
    spark: SparkSession, tables: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    root = fresh_work_path(spark, "stream_statistics")
    output = output or posixpath.join(root, "state")
    checkpoint = checkpoint or posixpath.join(root, "checkpoint")
    stream_statistics(spark, table_path(spark, tables, INVOCATIONS), output, checkpoint)
    return current_statistics(spark, output)


# --------------------------------------------------------------------- scoring


def stream_scores(
    spark: SparkSession, source: str, model_path: str, output: str, checkpoint: str, files_per_batch=None
) -> None:
    """Validate and score every newly arrived request; the model is loaded
    once, before the stream starts, and a missing model fails the job."""
    model = load_model(spark, model_path)
    checked = validate_requests(read_stream(spark, source, files_per_batch))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = batch.where("valid").select("request_id", "received_at", *FEATURES)
            scored = score(model, valid).select("request_id", "received_at", "probability", "will_be_invoked")
            scored.write.mode("overwrite").parquet(posixpath.join(output, "scored", f"batch_id={batch_id}"))
            rejected = batch.where(~F.col("valid")).select(*VALIDATED_COLUMNS)
            rejected.write.mode("overwrite").parquet(posixpath.join(output, "rejected", f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    _run(checked.writeStream.foreachBatch(publish), checkpoint)


def stream_score_requests(
    spark: SparkSession,
    tables: str,
    model_path: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Score the request stream to the end of the available input and return
    the scored rows; rejected rows are under ``<output>/rejected``."""
    from fleetlens.plans.prediction import ensure_model

    path = ensure_model(spark, tables, model_path)
    root = fresh_work_path(spark, "stream_scores")
    output = output or posixpath.join(root, "out")
    checkpoint = checkpoint or posixpath.join(root, "checkpoint")
    stream_scores(spark, table_path(spark, tables, SCORE_REQUESTS), path, output, checkpoint)
    return spark.read.parquet(posixpath.join(output, "scored")).select(
        "request_id", "received_at", "probability", "will_be_invoked"
    )
