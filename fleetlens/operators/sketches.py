"""Approximate summaries with fixed memory per task.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``).
* Quantiles use Greenwald-Khanna summaries (``percentile_approx``); results are
  members of the sample with a rank error of at most 1 / accuracy.
* Heavy hitters use a weighted Misra-Gries summary: each task keeps at most
  ``counters`` keys and under-counts any key by at most (task weight) /
  (counters + 1).  Summaries from all tasks are summed with one small shuffle,
  so the total under-count of a key is at most N / (counters + 1).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.session import cut_lineage


def quantile_rows(df: DataFrame, group: list[str], value: str, quantiles: tuple[float, ...], accuracy: int = 10000):
    """(group..., q, value) rows: approximate ``quantiles`` of ``value`` per group."""
    summary = df.where(F.col(value).isNotNull()).groupBy(*group).agg(
        F.percentile_approx(value, list(quantiles), accuracy).alias("_values")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.select(
        *group, F.explode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("v"))).alias("_qv")
    ).select(*group, F.col("_qv.q").alias("q"), F.col("_qv.v").alias(value))


def _misra_gries(counters: int, key: str, weight: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="float64")
        mass = 0.0
        for batch in batches:
            batch = batch[batch[weight] > 0]
            if batch.empty:
                continue
            mass += float(batch[weight].sum())
            summary = pd.concat([summary, batch.groupby(key)[weight].sum().astype("float64")])
            summary = summary.groupby(level=0).sum()
            if len(summary) > counters:
                # Subtract the (counters+1)-th largest count from every key and
                # keep what stays positive: the Misra-Gries decrement step.
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({key: summary.index.astype("object"), "estimate": summary.values, "is_mass": False})
        out = pd.concat([out, pd.DataFrame({key: [None], "estimate": [mass], "is_mass": [True]})])
        yield out

    return run


def heavy_hitters(df: DataFrame, key: str, weight: str, support: float = 0.001, slack: float = 0.0001) -> DataFrame:
    """Keys holding at least ``support`` of the total weight N, with estimates.

    Every key at or above ``support`` * N is returned, no key below
    (``support`` - ``slack``) * N is, and each estimate is within
    ``slack`` / 2 * N of the true total.  Memory per task is fixed by
    ``counters`` = ceil(2 / slack) keys, whatever the data size.
    """
    counters = math.ceil(2 / slack)
    schema = T.StructType(
        [
            T.StructField(key, T.StringType()),
            T.StructField("estimate", T.DoubleType()),
            T.StructField("is_mass", T.BooleanType()),
        ]
    )
    # Rows with no positive weight are skipped inside the summary step, which
    # keeps the (possibly costly) weight expression evaluated once per row.
    rows = df.where(F.col(key).isNotNull()).select(key, F.col(weight).cast("double"))
    sketches = rows.mapInPandas(_misra_gries(counters, key, weight), schema)
    # The merged summaries are small (at most ``counters`` keys per task) and
    # feed two reads, so they are saved once in the shared checkpoint folder.
    merged = cut_lineage(sketches.groupBy("is_mass", key).agg(F.sum("estimate").alias("estimate")))
    total = merged.where("is_mass").agg(F.sum("estimate")).first()[0] or 0.0
    threshold = (support - slack / 2) * total
    result = merged.where(~F.col("is_mass") & (F.col("estimate") >= threshold) & (F.col("estimate") > 0))
    return result.select(key, F.col("estimate").alias(f"approx_{weight}"))
