"""Streaming ingest of trip files as they land in a watched folder.

Each new file is read with the fleet's declared schema, aligned to the
ingestion layout (common pickup / dropoff / zone names plus ``taxi_type``) and
appended to the ingestion table by Spark's file sink.  The sink and the
checkpoint together record which files and batches are done, so a stopped
job resumes where it left off and every file's rows land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.schemas import TRIP_SCHEMAS
from quarry.sources.files import is_file

# Column names of the ingestion table for the fleet-specific columns.
INGEST_RENAMES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}


def align_for_ingest(df: DataFrame, taxi_type: str) -> DataFrame:
    """Rename fleet columns to the ingestion names and tag the fleet."""
    present = {k: v for k, v in INGEST_RENAMES.items() if k in df.columns}
    return df.withColumnsRenamed(present).withColumn("taxi_type", F.lit(taxi_type))


def read_file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int = 10 << 30) -> DataFrame:
    """A stream of the Parquet files of a folder, or of one Parquet file.

    A micro-batch takes files of ``max_bytes_per_trigger`` in all, one file at least, or
    ``max_files_per_trigger`` files if that is given.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_trip_ingest(spark: SparkSession, watch_dir: str, table: str, checkpoint: str,
                      taxi_type: str = "yellow", max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start appending the files of ``watch_dir`` to the ingestion ``table``.

    With ``available_now`` the query processes the files present and stops;
    otherwise it keeps watching the folder.
    """
    trips = read_file_stream(spark, watch_dir, TRIP_SCHEMAS[taxi_type], max_files_per_trigger)
    writer = (align_for_ingest(trips, taxi_type).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", table))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
