"""Streaming jobs over the ``yellow_trips`` table of a data folder.

The table is read as a file stream; topics, checkpoints and sinks of a run
live in a fresh folder under the job's working area, so every run starts from
the earliest offset with a new checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.schemas import YELLOW_TRIPS
from quarry.session import prepare, work_dir
from quarry.sources.files import read_table, table_path
from quarry.streaming import rides
from quarry.streaming.ingest import read_file_stream


def _run_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    return f"{work_dir(spark, job, data_dir)}/run-{uuid.uuid4().hex}"


def _yellow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, "yellow_trips"), YELLOW_TRIPS)


def ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips as five-field ride events (batch)."""
    prepare(spark)
    return rides.ride_events(read_table(spark, data_dir, "yellow_trips"))


def publish_rides(spark: SparkSession, data_dir: str, run: str, partitions: int = 1) -> rides.FileTopic:
    """Publish every yellow trip, read as a stream, to a file topic of the run."""
    topic = rides.FileTopic(f"{run}/topics/rides", partitions=partitions)
    query = rides.publish_stream(rides.ride_events(_yellow_stream(spark, data_dir)), topic,
                                 f"{run}/checkpoints/publish")
    query.awaitTermination()
    return topic


def ride_stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages sent: one JSON ``value`` per yellow trip."""
    prepare(spark)
    run = _run_dir(spark, "ride_stream_publish", data_dir)
    topic = publish_rides(spark, data_dir, run)
    return rides.read_topic(spark, topic, stream=False).select("value")


def ride_stream_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all yellow trips, consume them back in full, decoded."""
    prepare(spark)
    run = _run_dir(spark, "ride_stream_roundtrip", data_dir)
    topic = publish_rides(spark, data_dir, run)
    sink = f"{run}/sinks/rides"
    rides.consume_stream(spark, topic, sink, f"{run}/checkpoints/consume",
                         max_messages=None).awaitTermination()
    return spark.read.parquet(sink).select(*rides.RIDE_FIELDS)


def _current_result(spark: SparkSession, data_dir: str, job: str, result: DataFrame) -> DataFrame:
    run = _run_dir(spark, job, data_dir)
    rides.keep_current(result, f"{run}/tables/{job}", f"{run}/checkpoints/{job}").awaitTermination()
    return rides.read_current(spark, f"{run}/tables/{job}", result.schema)


def zone_ride_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-zone ride totals kept by a checkpointed streaming aggregate."""
    prepare(spark)
    events = rides.ride_events(_yellow_stream(spark, data_dir))
    return _current_result(spark, data_dir, "zone_ride_totals", rides.zone_totals(events))


def zone_busy_streaks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of pickups in one zone without a pause of over five minutes, found in the ride stream."""
    prepare(spark)
    events = rides.ride_events(_yellow_stream(spark, data_dir))
    return _current_result(spark, data_dir, "zone_busy_streaks", rides.busy_streaks(events))
