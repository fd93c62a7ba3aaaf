"""Writers: Parquet folders, single-file reports, views, stored tables,
partitioned tables and appends.

Stored tables are Parquet folders.  Each writer returns the stored data read
back, so the caller's later steps read the written table instead of
recomputing its lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.session import shared_root


def write_parquet(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Overwrite a Parquet folder, optionally spread evenly over ``files`` files."""
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_single_file(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a small report as one Parquet file.

    ``repartition(1)`` adds a final shuffle, so the work before it (scans,
    partial and final aggregates) keeps all its tasks; only the finished, small
    report is written by one task.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model under a name without storing rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Full refresh of a stored table; optionally also published under ``name``."""
    df.write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    if name:
        stored.createOrReplaceTempView(name)
    return stored


def store_once(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder in the shared folder and return it read back.

    Later steps then rest on the written rows, however often they are read and whichever
    executors are lost.  The folder may be emptied once the final result is written.
    """
    path = f"{shared_root(df.sparkSession)}/quarry/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: str,
                      cluster_by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Store a table in one folder per ``partition_by`` value, rows sorted by
    ``cluster_by`` inside each file.

    Rows are rebalanced on the partition column while they are written: small
    values share a task, and a date holding a large share of the rows is split
    over several tasks (and files).  The input is computed once.  With
    ``partitions``, rows are range-partitioned into that many parts instead,
    which samples the input first.  Parquet min/max statistics on the sorted
    columns then let readers skip row groups.
    """
    spark = df.sparkSession
    keys = [partition_by, *cluster_by]
    dealt = df.repartitionByRange(partitions, *keys) if partitions else df.hint("rebalance", partition_by)
    out = dealt.sortWithinPartitions(*keys)
    out.write.mode("overwrite").partitionBy(partition_by).parquet(path)
    return read_partitioned(spark, path, df.columns, df.schema)


def read_partitioned(spark: SparkSession, path: str, columns: Sequence[str], schema=None) -> DataFrame:
    """Read a partitioned table back with its original column order and types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).select(*columns)


def append_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Add rows to a stored table and leave existing ones; reruns add again.

    With ``partition_by``, rows go to one folder per value of that column, so readers that
    filter on it open only the folders they need.
    """
    writer = (df.hint("rebalance", partition_by) if partition_by else df).write.mode("append")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
