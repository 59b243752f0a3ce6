"""Trees grown on histograms, in one task or shared by several."""

import time

import numpy as np
import pytest
from fleetlens.ml.split import stratified_split_of, with_chunks


def test_split_derives_features_once(spark):
    """Features come from a pass over the whole trace, so the split reads a saved copy."""
    seen = spark.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    source = spark.range(100).selectExpr("cast(id AS string) AS hashfunction", "cast(id % 2 AS int) AS label")
    split = stratified_split_of(source.mapInArrow(read, source.schema))
    assert with_chunks(split.where("split = 'train'")).count() == 80
    assert seen.value == 100
