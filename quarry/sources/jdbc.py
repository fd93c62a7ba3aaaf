"""Relational database load through Spark's JDBC writer.

The table is dropped and created anew from the frame's schema, then filled by
every task in parallel with batched inserts.  No row-index column is written.
Loading the same frame twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, batch: int = 100_000,
               properties: dict | None = None, partitions: int | None = None) -> None:
    """Replace ``table`` at ``url`` with the rows of ``df``, inserting in
    batches of ``batch`` rows; ``partitions`` caps concurrent connections."""
    out = df.coalesce(partitions) if partitions else df
    writer = (out.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch).mode("overwrite"))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a database table back through JDBC."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
