"""Incremental taxi pipeline: monthly-file ingestion, cleaning and a daily
report, each run for a time window.

* **Ingest** appends whole monthly files of the chosen fleets to an
  append-only ingestion table, stamped with the fleet and one extraction time
  per run.  Reruns append again, by design.
* **Clean** keeps complete trips with non-negative fares picked up in the
  window, keeps the newest load of each trip (the ingestion table may hold a
  month several times) and adds the payment label; it then replaces the
  window in the staging table.
* **Report** aggregates the cleaned window per pickup date, fleet and payment
  label and replaces those dates in the report table.

Each stage runs its declared checks afterwards.  Window bounds are arguments,
so a rerun of a window changes nothing and adjacent windows equal one run
over their union.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import PAYMENT_LOOKUP_ROWS, ntz_literal
from quarry.operators import quality as Q
from quarry.operators.joins import lookup_join
from quarry.operators.relational import filter_null, union_all, union_by_name
from quarry.operators.windows import latest_load, sequence_number
from quarry.schemas import GREEN_TRIPS, PAYMENT_LOOKUP, YELLOW_TRIPS
from quarry.sources.files import path_exists
from quarry.sources.incremental import read_interval, replace_interval
from quarry.sources.monthly import read_monthly
from quarry.sources.sinks import append_table
from quarry.streaming.ingest import INGEST_RENAMES, align_for_ingest

log = logging.getLogger("quarry")


def _ingest_schema() -> T.StructType:
    """Columns of the ingestion table: the yellow layout, then green-only
    columns, then the fleet and extraction time."""
    fields: list[T.StructField] = []
    seen = set()
    for schema in (YELLOW_TRIPS, GREEN_TRIPS):
        for f in schema.fields:
            name = INGEST_RENAMES.get(f.name, f.name)
            if name not in seen:
                fields.append(T.StructField(name, f.dataType))
                seen.add(name)
    fields += [T.StructField("taxi_type", T.StringType()),
               T.StructField("extracted_at", T.TimestampType())]
    return T.StructType(fields)


INGEST_SCHEMA = _ingest_schema()
# Folder column of the ingestion table: the date of the pickup.
INGEST_DAY = "pickup_day"


# Natural key of a trip in the staging table.
TRIP_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
            "fare_amount"]
STAGING_SCHEMA = T.StructType([*[INGEST_SCHEMA[c] for c in [*TRIP_KEY, "taxi_type"]],
                               T.StructField("payment_type_name", T.StringType())])
STAGING_COLUMNS = STAGING_SCHEMA.names


def payment_lookup(spark: SparkSession) -> DataFrame:
    """The payment code seed: ``payment_type_id, payment_type_name``.

    Built as an inline relation, so the planner knows its row count and the
    broadcast check needs no job.
    """
    values = ", ".join(f"({code}, '{name}')" for code, name in PAYMENT_LOOKUP_ROWS)
    seed = spark.sql(f"SELECT * FROM VALUES {values} AS t(payment_type_id, payment_type_name)")
    return seed.select(*[seed[f.name].cast(f.dataType).alias(f.name) for f in PAYMENT_LOOKUP.fields])


PAYMENT_LOOKUP_CHECKS = [Q.not_null("payment_type_id"), Q.unique("payment_type_id")]


def ingest_trips(spark: SparkSession, base: str, start, end,
                 taxi_types: Sequence[str] = ("yellow",), extracted_at: dt.datetime | None = None,
                 table: str | None = None) -> DataFrame:
    """Whole monthly files of the fleets for the window, aligned and stamped;
    appended to ``table`` when given.  Returns this load's rows."""
    schema = INGEST_SCHEMA
    frames = []
    for taxi_type in taxi_types:
        df = read_monthly(spark, base, taxi_type, start, end)
        if df is None:
            log.warning("no readable %s files for %s .. %s", taxi_type, start, end)
            continue
        frames.append(align_for_ingest(df, taxi_type))
    stamp = ntz_literal(extracted_at).cast("timestamp") if extracted_at else F.current_timestamp()
    if frames:
        rows = union_by_name(*frames).withColumn("extracted_at", stamp)
        cols = set(rows.columns)
        load = rows.select(*[(F.col(f.name) if f.name in cols else F.lit(None))
                             .cast(f.dataType).alias(f.name) for f in schema.fields])
    else:
        load = spark.createDataFrame([], schema)
    if table:
        append_table(load.withColumn(INGEST_DAY, F.to_date("pickup_datetime")), table, INGEST_DAY)
    return load


def read_ingested(spark: SparkSession, table: str, start=None, end=None) -> DataFrame:
    """All rows of the ingestion table, or those of the days that ``[start, end)`` touches.

    Only the folders of these days are opened, however many loads the table holds.
    """
    if not path_exists(spark, table):
        return spark.createDataFrame([], INGEST_SCHEMA)
    rows = spark.read.schema(T.StructType([*INGEST_SCHEMA.fields, T.StructField(INGEST_DAY, T.DateType())])).parquet(table)
    if start is not None:
        rows = rows.where(F.col(INGEST_DAY) >= F.lit(_as_date(start)))
    if end is not None:
        rows = rows.where(F.col(INGEST_DAY) <= F.lit(_as_date(end)))
    return rows.select(*INGEST_SCHEMA.names)


def _window_filter(df: DataFrame, column: str, start, end) -> DataFrame:
    c = F.col(column)
    return df.where((c >= ntz_literal(start)) & (c < ntz_literal(end)))


def clean_trips(ingested: DataFrame, payments: DataFrame, start, end) -> DataFrame:
    """Complete trips of the window with fare >= 0, newest load per trip,
    with the payment label (NULL for unknown codes)."""
    window = _window_filter(ingested, "pickup_datetime", start, end)
    complete = filter_null(window, ["dropoff_datetime", "pickup_location_id",
                                    "dropoff_location_id"]).where(F.col("fare_amount") >= 0)
    labelled = lookup_join(complete, payments.withColumnRenamed("payment_type_id", "payment_type"),
                           "payment_type")
    newest = latest_load(labelled, TRIP_KEY, "extracted_at",
                         [F.asc_nulls_last("taxi_type"), F.asc_nulls_last("payment_type_name")])
    return newest.select(*STAGING_COLUMNS)


def daily_trips_report(clean: DataFrame, start, end) -> DataFrame:
    """Trips, total and mean fare per pickup date, fleet and payment label."""
    window = _window_filter(clean, "pickup_datetime", start, end)
    return window.groupBy(
        F.to_date("pickup_datetime").alias("trip_date"), "taxi_type",
        F.col("payment_type_name").alias("payment_type"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("fare_amount").alias("total_fare"),
        F.avg("fare_amount").alias("avg_fare"),
    )


STAGING_CHECKS = [Q.not_null(c) for c in ("pickup_datetime", "dropoff_datetime", "pickup_location_id",
                                          "dropoff_location_id", "taxi_type")] + [
    Q.non_negative("fare_amount"), Q.not_empty()]
REPORT_CHECKS = [Q.not_null(c) for c in ("trip_date", "taxi_type", "payment_type")] + [
    Q.non_negative(c) for c in ("trip_count", "total_fare", "avg_fare")]


@dataclass(frozen=True)
class PipelineTables:
    """Locations of the pipeline's three stored tables.

    The ingestion table has one folder per pickup day, the staging and quarantine tables
    one per ``grain`` ("day", or "month" for fewer, larger folders), so a run touches only
    the folders of its window.  The report has a few rows a day and is kept by month.
    """

    root: str
    grain: str = "day"
    report_grain: str = "month"

    @property
    def ingestion(self) -> str:
        return f"{self.root}/ingestion/trips"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging/trips"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/trips"

    @property
    def report(self) -> str:
        return f"{self.root}/reports/trips_report"


@dataclass
class WindowRun:
    staging: DataFrame
    report: DataFrame
    checks: list[dict]


def run_window(spark: SparkSession, base: str, tables: PipelineTables, start, end,
               taxi_types: Sequence[str] = ("yellow",), extracted_at: dt.datetime | None = None,
               full_refresh: bool = False) -> WindowRun:
    """Ingest, clean and report one window; returns the stored tables and the
    collected check results.  Report windows must start and end at midnight."""
    payments = payment_lookup(spark)
    checks = [r.asDict() for r in Q.check_report(payments, PAYMENT_LOOKUP_CHECKS,
                                                 asset="ingestion.payment_lookup").collect()]
    Q.enforce(checks)
    ingest_trips(spark, base, start, end, taxi_types, extracted_at, tables.ingestion)
    cleaned = clean_trips(read_ingested(spark, tables.ingestion, start, end), payments, start, end)
    staging = replace_interval(cleaned, tables.staging, "pickup_datetime", start, end,
                               f"{tables.root}/_work", full_refresh, grain=tables.grain)
    stored_window = read_interval(spark, tables.staging, staging.schema, "pickup_datetime", start, end, tables.grain)
    checks += [r.asDict() for r in Q.check_report(stored_window, STAGING_CHECKS, asset="staging.trips").collect()]
    report = replace_interval(daily_trips_report(stored_window, start, end), tables.report, "trip_date", start, end,
                              f"{tables.root}/_work", full_refresh, grain=tables.report_grain)
    report_window = read_interval(spark, tables.report, report.schema, "trip_date", start, end, tables.report_grain)
    checks += [r.asDict() for r in Q.check_report(report_window, REPORT_CHECKS, asset="reports.trips_report").collect()]
    return WindowRun(staging, report, checks)


def rejected_trips(ingested: DataFrame, payments: DataFrame) -> DataFrame:
    """The rows that cleaning leaves out, whole, each with its ``reason``.

    ``missing_field``: no dropoff, zone or fare; ``negative_fare``; ``superseded``: another
    row of the same trip was kept, as :func:`clean_trips` chooses it.
    """
    missing = F.lit(False)
    for c in ("dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"):
        missing |= F.col(c).isNull()
    reason = F.when(missing, "missing_field").when(F.col("fare_amount") < 0, "negative_fare")
    judged = ingested.withColumn("reason", reason)
    labels = payments.select(F.col("payment_type_id").alias("payment_type"), "payment_type_name")
    complete = lookup_join(judged.where("reason IS NULL"), labels, "payment_type")
    ranked = sequence_number(complete, TRIP_KEY, [F.desc_nulls_last("extracted_at"), F.asc_nulls_last("taxi_type"),
                                                  F.asc_nulls_last("payment_type_name")], "place")
    superseded = ranked.where("place > 1").withColumn("reason", F.lit("superseded"))
    return judged.where("reason IS NOT NULL").unionByName(superseded.select(*judged.columns))


def reconcile_load(spark: SparkSession, tables: PipelineTables, start, end) -> DataFrame:
    """Set a window's rejected trips aside and count what became of every ingested row.

    The rejected rows replace those of the window in the quarantine table.  One row per
    fleet and pickup date: ``ingested`` rows, the rejected ones by reason, and the rows
    ``kept`` in the staging table.  The last four add up to the first; if they don't, the
    staging table is not that of the ingested rows.
    """
    ingested = _window_filter(read_ingested(spark, tables.ingestion, start, end), "pickup_datetime", start, end)
    rejected = rejected_trips(ingested, payment_lookup(spark))
    replace_interval(rejected, tables.quarantine, "pickup_datetime", start, end, f"{tables.root}/_work",
                     grain=tables.grain)
    aside = read_interval(spark, tables.quarantine, rejected.schema, "pickup_datetime", start, end, tables.grain)
    kept = read_interval(spark, tables.staging, STAGING_SCHEMA, "pickup_datetime", start, end, tables.grain)
    # Each table is counted on its own, and only the counts are stacked.
    reasons = ("missing_field", "negative_fare", "superseded")
    parts = [ingested.withColumn("outcome", F.lit("ingested")), aside.withColumn("outcome", F.col("reason")),
             kept.withColumn("outcome", F.lit("kept"))]
    group = ["taxi_type", "pickup_date"]
    counts = union_all(*[p.groupBy("taxi_type", F.to_date("pickup_datetime").alias("pickup_date"), "outcome")
                         .agg(F.count(F.lit(1)).alias("n")) for p in parts])
    return counts.groupBy(*group).agg(*[
        F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("n"))), F.lit(0)).alias(o)
        for o in ("ingested", *reasons, "kept")])


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])
