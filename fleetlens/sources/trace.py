"""Reading the stored trace tables.

A table lives at ``<root>/<name>.parquet``: one Parquet file, or a folder of
files.  Trace tables are also found where the CSV ingest writes them: in a
folder named for the table or for its daily exports.  "Stored order"
(file, then row position) is what the dashboard's "first N rows" questions
mean; Parquet exposes it through the hidden ``_metadata`` columns, so it costs
nothing when unused and never forces a sort of the whole table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.constants import DURATIONS, EXPORT_FAMILIES, INVOCATIONS, MEMORY, SCORE_REQUESTS
from fleetlens.session import suit_wide_rows
from fleetlens.sources import storage

STORED_FILE = "_stored_file"
STORED_ROW = "_stored_row"


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where ``name`` is stored under ``root``."""
    path = posixpath.join(root, f"{name}.parquet")
    if name in EXPORT_FAMILIES and not storage.exists(spark, path):
        for folder in (name, EXPORT_FAMILIES[name]):
            if storage.exists(spark, posixpath.join(root, folder)):
                return posixpath.join(root, folder)
    return path


def read_table(spark: SparkSession, root: str, name: str, ordered: bool = False) -> DataFrame:
    """Read one stored table; ``ordered`` adds its stored-order columns."""
    df = spark.read.parquet(table_path(spark, root, name))
    return with_stored_order(df) if ordered else df


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add the file path and row position of every row of a fresh Parquet scan."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(STORED_FILE),
        F.col("_metadata.row_index").alias(STORED_ROW),
    )


def stored_order() -> list[Column]:
    """Sort keys for stored order, as added by :func:`with_stored_order`."""
    return [F.col(STORED_FILE).asc(), F.col(STORED_ROW).asc()]


class TraceTables:
    """The trace tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str, ordered: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, ordered)

    def invocations(self, ordered: bool = False) -> DataFrame:
        suit_wide_rows(self.spark)
        return self.table(INVOCATIONS, ordered)

    def durations(self, ordered: bool = False) -> DataFrame:
        return self.table(DURATIONS, ordered)

    def memory(self, ordered: bool = False) -> DataFrame:
        return self.table(MEMORY, ordered)

    def score_requests(self, ordered: bool = False) -> DataFrame:
        return self.table(SCORE_REQUESTS, ordered)
