"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from quarry.session import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the written table.

    Later steps then read the table instead of computing it again, and a lost
    executor costs no more than the tasks it was running.  The folder is not
    removed here, because the returned frame is still to be read; it may be
    emptied once the final result is written.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/quarry/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
