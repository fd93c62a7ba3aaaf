"""Upserts into a stored table: insert new rows, replace corrected ones, delete withdrawn ones.

The table is stored in one folder per value of a part, such as the month of a row.  Changes
are matched to stored rows by key, and only the folders that hold a changed row or receive
one are written again.  Applying the same changes twice in a row gives the same table.  One
writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.files import path_exists
from quarry.sources.sinks import store_once

PART = "__part"


def merge_rows(changes: DataFrame, target: str, key: str, part: Column, deleted: str) -> DataFrame:
    """Apply ``changes`` to the table stored at ``target`` and return the table.

    ``changes`` has the table's columns and the boolean ``deleted``.  A row for which it is
    true needs a value in ``key`` only.  Each key occurs once in ``changes``.  ``part`` is a
    text computed from a row's columns.
    """
    spark = changes.sparkSession
    schema = changes.drop(deleted).schema
    new = changes.where(~F.col(deleted)).drop(deleted).withColumn(PART, F.coalesce(part, F.lit("none")))
    if not path_exists(spark, target):
        _write(new, target)
        return read_merged(spark, target, schema)

    stored = _read(spark, target, schema)
    keys = changes.select(key)
    parts = stored.select(key, PART).join(keys, key, "left_semi").select(PART).union(new.select(PART)).distinct()
    touched = [row[0] for row in parts.collect()]  # at most one row per folder
    kept = stored.where(F.col(PART).isin(touched)).join(keys, key, "left_anti").select(*new.columns)
    # The folders cannot be read while they are replaced.
    rows = store_once(kept.unionByName(new), "merged-rows")
    filled = {row[0] for row in rows.select(PART).distinct().collect()}
    _write(rows, target)
    for emptied in set(touched) - filled:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{target}/{PART}={emptied}")
    return read_merged(spark, target, schema)


def read_merged(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The rows of a table kept by :func:`merge_rows`."""
    return _read(spark, target, schema).drop(PART)


def _read(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(PART, T.StringType())])).parquet(target)


def _write(rows: DataFrame, target: str) -> None:
    (rows.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(target))
