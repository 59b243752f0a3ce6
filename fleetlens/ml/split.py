"""Hold-out split, class weights and training chunks.

Positions come from :mod:`fleetlens.operators.ranking`, which range-partitions
rows instead of funnelling a label's rows into one window task.  Order is a
seeded SHA-256 of the function id, so assignments depend only on the input
and the seed, never on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.constants import SPLIT_SEED, TRAIN_CHUNKS, VALIDATION_FRACTION_DENOMINATOR
from fleetlens.operators.ranking import with_position
from fleetlens.session import cut_lineage


def seeded_order(seed: int) -> list[Column]:
    """A reproducible pseudo-random total order of functions for ``seed``."""
    return [F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("hashfunction")), 256).asc(), F.col("hashfunction").asc()]


def stratified_split_of(features: DataFrame, seed: int = SPLIT_SEED, denominator: int = VALIDATION_FRACTION_DENOMINATOR):
    """Every labelled function with ``split``: exactly ceil(n / denominator) of
    each label's n rows go to 'validation', the rest to 'train'.

    The features are saved first: they are counted, sampled and sorted, and to derive
    them reads the whole trace."""
    features = cut_lineage(features)
    per_label = features.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    positioned = with_position(features, seeded_order(seed), groups=["label"], name="_pos")
    # One row per label value: a tiny table, joined back by label.
    cut = per_label.select("label", F.ceil(F.col("_n") / denominator).alias("_cut"))
    joined = positioned.join(F.broadcast(cut), "label")
    return joined.withColumn(
        "split", F.when(F.col("_pos") <= F.col("_cut"), F.lit("validation")).otherwise(F.lit("train"))
    ).drop("_pos", "_cut")


def class_weights_of(train: DataFrame) -> DataFrame:
    """(label, rows, weight): the rarer class weighs majority / minority rows,
    the other 1.0; equal counts weigh 1.0 each."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    largest = F.max("rows").over(Window.partitionBy())  # over at most two rows
    return counts.select(
        "label",
        "rows",
        F.when(F.col("rows") == largest, F.lit(1.0)).otherwise(largest / F.col("rows")).alias("weight"),
    )


def with_chunks(train: DataFrame, seed: int = SPLIT_SEED, chunks: int = TRAIN_CHUNKS) -> DataFrame:
    """Training rows with ``chunk`` 1..chunks: consecutive runs of
    max(1, n div chunks) rows in seeded order, the last chunk taking the rest."""
    train = cut_lineage(train)
    n = train.count()
    size = max(1, n // chunks)
    positioned = with_position(train, seeded_order(seed), name="_pos")
    chunk = F.least(F.floor((F.col("_pos") - 1) / size) + 1, F.lit(chunks)).cast("int")
    return positioned.withColumn("chunk", chunk).drop("_pos")


def chunk_sizes(chunked: DataFrame, chunks: int = TRAIN_CHUNKS) -> DataFrame:
    counts = chunked.groupBy("chunk").agg(F.count(F.lit(1)).alias("rows"))
    every = chunked.sparkSession.range(1, chunks + 1).select(F.col("id").cast("int").alias("chunk"))
    return every.join(counts, "chunk", "left").select(
        "chunk", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")
    )
