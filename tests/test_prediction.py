"""Split, weights, chunks, metrics and the trained classifier."""

import pytest
from pyspark.sql import functions as F
from fleetlens.ml.split import chunk_sizes, class_weights_of, stratified_split_of, with_chunks
from fleetlens.plans import prediction as p
from fleetlens.plans.activity import labelled_features


def _labelled(spark, positives, negatives):
    rows = [(f"p{i:03d}", 1) for i in range(positives)] + [(f"n{i:03d}", 0) for i in range(negatives)]
    return spark.createDataFrame(rows, "hashfunction string, label int")


def test_split_sizes_and_reproducibility(spark):
    df = _labelled(spark, 40, 10)
    a = {r.hashfunction: r.split for r in stratified_split_of(df, 42).collect()}
    b = {r.hashfunction: r.split for r in stratified_split_of(df.repartition(7).orderBy(F.rand(3)), 42).collect()}
    assert a == b
    val = [h for h, s in a.items() if s == "validation"]
    assert sum(h.startswith("p") for h in val) == 8 and sum(h.startswith("n") for h in val) == 2
    c = {r.hashfunction: r.split for r in stratified_split_of(df, 7).collect()}
    assert c != a


def test_class_weights(spark):
    rows = {r.label: (r.rows, r.weight) for r in class_weights_of(_labelled(spark, 32, 8)).collect()}
    assert rows == {1: (32, 1.0), 0: (8, 4.0)}
    rows = {r.label: r.weight for r in class_weights_of(_labelled(spark, 5, 5)).collect()}
    assert rows == {1: 1.0, 0: 1.0}


def test_chunks_take_remainder(spark):
    sizes = [r.rows for r in chunk_sizes(with_chunks(_labelled(spark, 13, 0))).orderBy("chunk").collect()]
    assert sizes == [2, 2, 2, 2, 5]
    sizes = [r.rows for r in chunk_sizes(with_chunks(_labelled(spark, 3, 0))).orderBy("chunk").collect()]
    assert sizes == [1, 1, 1, 0, 0]
