"""CSV to Parquet conversion of monthly trip files.

Input: ``{raw}/{type}_tripdata_{YYYY}-{MM}.csv.gz`` (or ``.csv``), headered,
columns in the fleet's declared order.  Output: one Parquet folder per month,
``{out}/taxi_type={type}/year={YYYY}/month={M}``, so the whole converted set is
also one partitioned table that Spark can prune by fleet, year and month.

A month is skipped when its input is missing or its output already carries
Spark's ``_SUCCESS`` marker (written only after every file has committed), so
a stopped run resumes with the unfinished months.  A month that fails is
logged and the others go on.  Months are independent Spark jobs submitted from
a few driver threads, so small months do not leave the cluster idle.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.schemas import TRIP_SCHEMAS
from quarry.sources.files import path_exists, read_csv_typed

log = logging.getLogger("quarry")


def raw_month_path(raw: str, taxi_type: str, year: int, month: int) -> str:
    """Path of one fleet's gzip CSV for one month."""
    base = f"{raw.rstrip('/')}/{taxi_type}_tripdata_{year:04d}-{month:02d}"
    return base + ".csv.gz"


def month_output(out: str, taxi_type: str, year: int, month: int) -> str:
    """Parquet folder of one converted fleet and month."""
    return f"{out.rstrip('/')}/taxi_type={taxi_type}/year={year}/month={month}"


def convert_month(spark: SparkSession, raw: str, out: str, taxi_type: str, year: int,
                  month: int, files: int = 4) -> str:
    """Convert one month; returns ``done``, ``skipped``, ``missing`` or ``failed``."""
    target = month_output(out, taxi_type, year, month)
    if path_exists(spark, f"{target}/_SUCCESS"):
        return "skipped"
    source = raw_month_path(raw, taxi_type, year, month)
    if not path_exists(spark, source):
        plain = source[: -len(".gz")]
        if not path_exists(spark, plain):
            return "missing"
        source = plain
    try:
        df = read_csv_typed(spark, source, TRIP_SCHEMAS[taxi_type], mode="FAILFAST")
        df.repartition(files).write.mode("overwrite").parquet(target)
        return "done"
    except Exception as exc:
        log.warning("converting %s failed: %s", source, exc)
        return "failed"


def convert_months(spark: SparkSession, raw: str, out: str, taxi_types: Sequence[str],
                   years: Sequence[int], months: Sequence[int], files: int = 4,
                   threads: int = 4) -> dict[tuple[str, int, int], str]:
    """Convert every (fleet, year, month); returns the outcome of each."""
    tasks = [(t, y, m) for t in taxi_types for y in years for m in months]
    with ThreadPoolExecutor(max_workers=threads) as pool:
        results = pool.map(lambda a: convert_month(spark, raw, out, *a, files=files), tasks)
        return dict(zip(tasks, results))


def convert_csv_once(spark: SparkSession, csv_path: str, out: str, schema: T.StructType,
                     files: int = 24) -> DataFrame:
    """Convert one headered CSV to Parquet in ``files`` files unless the output
    already carries a success marker; return the Parquet table."""
    if not path_exists(spark, f"{out.rstrip('/')}/_SUCCESS"):
        df = read_csv_typed(spark, csv_path, schema, mode="FAILFAST")
        df.repartition(files).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def converted_counts(spark: SparkSession, out: str, schema: T.StructType | None = None) -> DataFrame:
    """Row count per converted folder: ``taxi_type, year, month, row_count``.

    Reads the folders as one partitioned table; only footers and no columns
    are needed for the counts.
    """
    df = spark.read.option("basePath", out).parquet(f"{out.rstrip('/')}/taxi_type=*/year=*/month=*")
    return (df.groupBy("taxi_type", F.col("year").cast("int").alias("year"),
                       F.col("month").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("row_count")))
