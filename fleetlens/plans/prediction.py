"""Training, evaluating and applying the invocation classifier.

Jobs that need a model take ``model_path``.  When it is given, the model must
already exist there and a missing model is an error naming the path.  When it
is omitted, the model kept for the given tables in the shared working area is
used, and trained first if that store is still empty, so a scoring job can
run on its own.  The store belongs to the running Spark application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.constants import FEATURES, SPLIT_SEED
from fleetlens.ml.boosting import BoostingRun, chunk_table, curve_table
from fleetlens.ml.metrics import classification_report_of, exact_auc
from fleetlens.ml.model import (
    feature_importance_of,
    load_model,
    load_report,
    save_model,
    save_training,
    score,
    train_on_features,
)
from fleetlens.ml.split import chunk_sizes, class_weights_of, stratified_split_of, with_chunks
from fleetlens.plans.activity import labelled_features
from fleetlens.plans.requests import validate_requests
from fleetlens.session import fresh_work_path
from fleetlens.sources import storage
from fleetlens.sources.trace import TraceTables


def default_model_path(spark: SparkSession, tables: str) -> str:
    """The model kept for ``tables`` by this Spark application: jobs of one
    session share it, and a new application never picks up a stale model."""
    return storage.output_for(spark, f"invocation_model/{spark.sparkContext.applicationId}", tables)


# ---------------------------------------------------------------- split steps


def stratified_split(spark: SparkSession, tables: str, seed: int = SPLIT_SEED) -> DataFrame:
    return stratified_split_of(labelled_features(spark, tables), seed).select("hashfunction", "label", "split")


def _training_rows(spark: SparkSession, tables: str, seed: int = SPLIT_SEED) -> DataFrame:
    return stratified_split_of(labelled_features(spark, tables), seed).where(F.col("split") == "train")


def class_weights(spark: SparkSession, tables: str, seed: int = SPLIT_SEED) -> DataFrame:
    return class_weights_of(_training_rows(spark, tables, seed))


def training_chunks(spark: SparkSession, tables: str, seed: int = SPLIT_SEED) -> DataFrame:
    return chunk_sizes(with_chunks(_training_rows(spark, tables, seed), seed))


# -------------------------------------------------------------------- training


def train_invocation_model(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Fit on the training rows, save the model to ``model_path`` (replacing an
    older one) with its validation scores and report, and return the
    validation functions with their probabilities and decisions."""
    path = model_path or default_model_path(spark, tables)
    save_training(spark, train_on_features(labelled_features(spark, tables)), path)
    return validation_scores(spark, tables, path)


def ensure_model(spark: SparkSession, tables: str, model_path: str | None = None) -> str:
    """The path of a saved model: ``model_path`` (which must exist), or the
    store for ``tables``, trained first when empty."""
    if model_path:
        load_model(spark, model_path)
        return model_path
    path = default_model_path(spark, tables)
    if load_report(spark, path) is None:
        train_invocation_model(spark, tables, path)
    return path


def validation_scores(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    path = ensure_model(spark, tables, model_path)
    return spark.read.parquet(load_report(spark, path)["validation"])


def validation_auc(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    return exact_auc(validation_scores(spark, tables, model_path))


def classification_report(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    return classification_report_of(validation_scores(spark, tables, model_path))


def feature_importance(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    return feature_importance_of(spark, load_model(spark, ensure_model(spark, tables, model_path)))


def model_roundtrip_scores(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Save the model to a new path, load it in a fresh session and score every
    labelled function with both copies."""
    model = load_model(spark, ensure_model(spark, tables, model_path))
    target = fresh_work_path(spark, "roundtrip_model")
    save_model(spark, model, target)
    fresh = spark.newSession()
    reloaded = load_model(fresh, target)
    features = labelled_features(spark, tables)
    before = score(model, features).select("hashfunction", F.col("probability").alias("probability_before"))
    after = score(reloaded, labelled_features(fresh, tables)).select(
        "hashfunction", F.col("probability").alias("probability_after")
    )
    return before.join(after, "hashfunction", "inner")


# --------------------------------------------------------------------- scoring


def score_feature_records(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Score every valid scoring request (retries and replays included)."""
    model = load_model(spark, ensure_model(spark, tables, model_path))
    valid = validate_requests(TraceTables(spark, tables).score_requests()).where("valid")
    return score(model, valid.select("request_id", "received_at", *FEATURES)).select(
        "request_id", "received_at", "probability", "will_be_invoked"
    )


def score_all_functions(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    model = load_model(spark, ensure_model(spark, tables, model_path))
    return score(model, labelled_features(spark, tables)).select(
        "hashfunction", "label", "probability", "will_be_invoked"
    )


def retire_candidates_by_app(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Per app, scored functions and those the model expects to stay idle.

    A function belongs to every app it was stored under in days 1-10."""
    scored = score_all_functions(spark, tables, model_path)
    membership = (
        TraceTables(spark, tables)
        .invocations()
        .where(F.col("day").between(1, 10) & F.col("hashapp").isNotNull() & F.col("hashfunction").isNotNull())
        .select("hashapp", "hashfunction")
        .distinct()
    )
    per_app = membership.join(scored, "hashfunction", "inner").groupBy("hashapp").agg(
        F.count(F.lit(1)).alias("functions"),
        F.sum((~F.col("will_be_invoked")).cast("long")).alias("predicted_idle"),
    )
    return per_app.withColumn("idle_share", F.col("predicted_idle") / F.col("functions"))


# ----------------------------------------------------------- continued boosting


def _boosting_run(spark: SparkSession, tables: str, run_path: str | None, settings=None):
    path = run_path or storage.output_for(spark, f"boosting/{spark.sparkContext.applicationId}", tables)
    run = BoostingRun(spark, path, settings)
    return run, run.run(labelled_features(spark, tables))


def continued_boosting(spark: SparkSession, tables: str, run_path: str | None = None, settings=None) -> DataFrame:
    """Grow the classifier chunk by chunk; one row per chunk with the trees it
    added, the trees so far and the validation AUC after it.  A run stopped
    part way resumes after its last saved chunk."""
    _, manifest = _boosting_run(spark, tables, run_path, settings)
    return chunk_table(spark, manifest)


def early_stopping_curve(spark: SparkSession, tables: str, run_path: str | None = None, settings=None) -> DataFrame:
    """Validation AUC after every fitted round of every chunk of the
    continued-boosting run, marking each chunk's best round."""
    _, manifest = _boosting_run(spark, tables, run_path, settings)
    return curve_table(spark, manifest)


def score_with_grown_model(spark: SparkSession, tables: str, run_path: str | None = None, settings=None) -> DataFrame:
    """Score every labelled function with the model grown chunk by chunk.

    A given ``run_path`` must hold a finished run; without one the run kept for
    ``tables`` is used, and made first where there is none."""
    if run_path:
        run = BoostingRun(spark, run_path, settings)
    else:
        run, _ = _boosting_run(spark, tables, None, settings)
    return run.score(stratified_split_of(labelled_features(spark, tables))).select(
        "hashfunction", "label", "split", "probability", "will_be_invoked"
    )
