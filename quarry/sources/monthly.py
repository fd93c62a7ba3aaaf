"""Monthly trip files: ``{base}/{type}_tripdata_{YYYY}-{MM}.parquet``.

The driver only builds the list of file names for the window and reads their
footers; rows are scanned on the executors.  Files that share a schema are
read in one multi-path scan, each group is cast to the types of the first
file of its fleet, and the groups are combined by column name, so months whose
columns or numeric types drift still line up.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import union_all, union_by_name
from quarry.sources.files import path_exists

log = logging.getLogger("quarry")


def month_starts(start: dt.datetime | dt.date, end: dt.datetime | dt.date) -> list[dt.date]:
    """First days of the months from the month of ``start`` while before ``end``."""
    end_dt = end if isinstance(end, dt.datetime) else dt.datetime(end.year, end.month, end.day)
    d = dt.date(start.year, start.month, 1)
    out = []
    while dt.datetime(d.year, d.month, 1) < end_dt:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def monthly_file(base: str, taxi_type: str, month: dt.date) -> str:
    """Path of one fleet's file for one month."""
    return f"{base.rstrip('/')}/{taxi_type}_tripdata_{month.year:04d}-{month.month:02d}.parquet"


def _footer(spark: SparkSession, path: str):
    """The file's schema, or None (with a warning) when it is missing or unreadable."""
    if not path_exists(spark, path):
        log.warning("skipping %s: no file", path)
        return None
    try:
        return spark.read.parquet(path).schema
    except Exception as exc:  # unreadable footer: skip this month only
        log.warning("skipping %s: %s", path, exc)
        return None


def read_monthly(spark: SparkSession, base: str, taxi_type: str, start, end,
                 threads: int = 8) -> DataFrame | None:
    """Whole monthly files of one fleet for the window, or None when none is
    readable.  Missing or unreadable months are skipped with a warning.

    Footers are read from a few driver threads (a long window has many
    files); the rows themselves are scanned by the executors.
    """
    paths = [monthly_file(base, taxi_type, m) for m in month_starts(start, end)]
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(paths) or 1))) as pool:
        schemas = list(pool.map(lambda p: _footer(spark, p), paths))
    groups: dict[str, tuple[object, list[str]]] = {}
    for path, schema in zip(paths, schemas):
        if schema is not None:
            groups.setdefault(schema.json(), (schema, []))[1].append(path)
    if not groups:
        return None
    frames: list[DataFrame] = []
    target = None
    for schema, group_paths in groups.values():
        df = spark.read.parquet(*group_paths)
        if target is None:
            target = {f.name: f.dataType for f in schema.fields}
        df = df.select(*[F.col(c).cast(target[c]).alias(c) if c in target else F.col(c)
                         for c in df.columns])
        frames.append(df)
    return union_by_name(*frames)


def existing_months(spark: SparkSession, base: str, taxi_types: Sequence[str], start, end):
    """(fleet, month) pairs whose file exists, for reporting."""
    return [(t, m) for t in taxi_types for m in month_starts(start, end)
            if path_exists(spark, monthly_file(base, t, m))]


def read_layouts(spark: SparkSession, paths: Sequence[str], schema: T.StructType, threads: int = 8) -> DataFrame:
    """Files whose column names, types and columns changed over time, with one ``schema``.

    Columns are matched by name whatever its case; a column that a file lacks is NULL for its
    rows, one that ``schema`` lacks is left out.  Files of one layout are read by one scan.
    A file that cannot be read fails the load.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(paths)))) as pool:
        found = list(pool.map(lambda p: spark.read.parquet(p).schema, paths))
    layouts: dict[str, list[str]] = {}
    for path, layout in zip(paths, found):
        layouts.setdefault(layout.json(), []).append(path)
    frames = []
    for group in layouts.values():
        df = spark.read.parquet(*group)
        names = {c.lower(): c for c in df.columns}
        frames.append(df.select(*[
            (F.col(names[f.name.lower()]) if f.name.lower() in names else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]))
    return union_all(*frames)
