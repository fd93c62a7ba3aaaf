"""Interval replace: the delete-then-insert load of a time window.

Parquet tables support neither ``DELETE`` nor ``MERGE``, so the table is
stored in one folder per day (or per month, see ``grain``) and a window is
replaced folder by folder:

1. the new rows are kept only inside ``[start, end)``;
2. where the window starts or ends inside a folder, that folder's rows outside
   the window are set aside in the shared folder, so that the table is not
   rewritten from itself; a window that covers whole folders needs no such copy;
3. Spark's dynamic partition overwrite replaces the folders that get rows, and
   those that get none are left empty.

Rerunning a window yields the same table; adjacent windows equal one run over
their union.  One writer per table is assumed.  Rows set aside are removed only
after the replacement, so an interrupted run is finished by running it again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalar import ntz_literal
from quarry.sources.files import delete_path, list_dir, path_exists

DAY_COLUMN = "__day"


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def _next(day: dt.date, grain: str) -> dt.datetime:
    """The end of the day or month that begins on ``day``."""
    end = day + dt.timedelta(days=1) if grain == "day" else \
        dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)
    return dt.datetime(end.year, end.month, end.day)


def _touched(start: dt.datetime, end: dt.datetime, grain: str) -> list[dt.date]:
    """First days of the days or months that overlap ``[start, end)``."""
    d = start.date() if grain == "day" else dt.date(start.year, start.month, 1)
    out = []
    while dt.datetime(d.year, d.month, d.day) < end:
        out.append(d)
        d = _next(d, grain).date()
    return out


def _part(key: str, grain: str):
    day = F.col(key).cast("date")
    return day if grain == "day" else F.trunc(day, "month")


def replace_interval(df: DataFrame, target: str, key: str, start, end,
                     staging_root: str, full_refresh: bool = False, grain: str = "day") -> DataFrame:
    """Replace the rows of ``target`` whose ``key`` is in ``[start, end)`` by
    the rows of ``df`` in that window; return the whole stored table.

    ``df`` must not read ``target``.  The returned frame reads the table as it is
    after this call; a later replace of the same table needs a fresh read.

    ``key`` is a timestamp or a date column.  A date key needs midnight bounds.
    ``full_refresh`` rebuilds the table from ``df`` alone.  ``grain`` ("day" or
    "month") sets the folder size: months mean fewer, larger folders and a
    window edge inside a month rewrites the rest of that month.
    """
    spark = df.sparkSession
    start, end = _as_datetime(start), _as_datetime(end)
    columns = df.columns
    in_window = _within(df.schema, key, start, end)
    new_rows = df.where(in_window)

    if full_refresh or not path_exists(spark, target):
        staged = _by_day(new_rows.withColumn(DAY_COLUMN, _part(key, grain)), key)
        staged.write.mode("overwrite").partitionBy(DAY_COLUMN).parquet(target)
        return _read(spark, target, columns, df.schema)

    days = _touched(start, end, grain)
    folders = {d: f"{target.rstrip('/')}/{DAY_COLUMN}={d.isoformat()}" for d in days}
    before = {d: set(list_dir(spark, path)) for d, path in folders.items()}
    cut = [d for d in {days[0], days[-1]} if before[d]
           and not (start <= dt.datetime(d.year, d.month, d.day) and _next(d, grain) <= end)] if days else []
    rows, aside = new_rows, None
    if cut:
        aside = f"{staging_root.rstrip('/')}/_staging_{uuid.uuid4().hex}"
        current = _read(spark, target, columns, df.schema, keep_day=True)
        current.where(F.col(DAY_COLUMN).isin(cut) & ~in_window).select(*columns).write.parquet(aside)
        rows = rows.unionByName(spark.read.schema(df.schema).parquet(aside))
    (_by_day(rows.withColumn(DAY_COLUMN, _part(key, grain)), key).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(DAY_COLUMN).parquet(target))
    for d, path in folders.items():
        if before[d] and set(list_dir(spark, path)) == before[d]:
            spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)
    if aside:
        delete_path(spark, aside)
    return _read(spark, target, columns, df.schema)


def read_interval(spark: SparkSession, target: str, schema: T.StructType, key: str, start, end,
                  grain: str = "day") -> DataFrame:
    """Rows of a table kept by :func:`replace_interval` whose ``key`` is in ``[start, end)``.

    Only the folders of that window are opened.
    """
    start, end = _as_datetime(start), _as_datetime(end)
    days = _touched(start, end, grain) or [start.date()]
    rows = _read(spark, target, schema.names, schema, keep_day=True)
    rows = rows.where(F.col(DAY_COLUMN).between(F.lit(days[0]), F.lit(days[-1])))
    return rows.where(_within(schema, key, start, end)).select(*schema.names)


def _within(schema: T.StructType, key: str, start: dt.datetime, end: dt.datetime) -> Column:
    """Whether the timestamp or date ``key`` is in ``[start, end)``."""
    is_date = schema[key].dataType == T.DateType()
    if is_date and (start.time() != dt.time(0) or end.time() != dt.time(0)):
        raise ValueError("a date key needs window bounds at midnight")
    lo, hi = (F.lit(v.date()) if is_date else ntz_literal(v) for v in (start, end))
    return (F.col(key) >= lo) & (F.col(key) < hi)


def _by_day(df: DataFrame, key: str) -> DataFrame:
    """Rows dealt so that each day is written by few tasks (few files) while a day
    holding many rows still spreads over several; ``df`` is computed once."""
    return df.hint("rebalance", DAY_COLUMN).sortWithinPartitions(DAY_COLUMN, key)


def _read(spark, path: str, columns, schema, keep_day: bool = False) -> DataFrame:
    full = schema
    if DAY_COLUMN not in schema.fieldNames():
        full = T.StructType([*schema.fields, T.StructField(DAY_COLUMN, T.DateType())])
    df = spark.read.schema(full).parquet(path)
    return df if keep_day else df.select(*columns)
