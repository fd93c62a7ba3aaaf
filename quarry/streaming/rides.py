"""Ride messages: shape trips into events, publish them as JSON messages,
consume them back, and keep running totals and busy streaks per zone.

The transport is a parameter.  :class:`KafkaTopic` uses Spark's Kafka source
and sink (the Kafka package must be on the classpath).  :class:`FileTopic`
keeps the same message layout - ``value, partition, offset`` - as Parquet
files in a folder, so publish and consume run anywhere Spark can write files.

File topics are written exactly once per micro-batch: each batch lands in its
own ``batch=<writer>-<epoch>`` folder (a finished batch is not written again) and
gets consecutive offsets per topic partition, continuing from the offsets
recorded by the previous batch.  Offsets are assigned without moving rows
through one task: each Spark partition numbers its own rows, and only the row
counts per Spark partition (one small row each) go to the driver to turn the
local numbers into topic offsets.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import decode_json, encode_json, epoch_millis
from quarry.schemas import RIDE_EVENT
from quarry.sources.files import delete_path, list_dir, path_exists

RIDE_FIELDS = [f.name for f in RIDE_EVENT.fields]

# Layout of a message in a file topic; ``batch`` is the folder of its batch.
TOPIC_MESSAGE = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("batch", T.StringType()),
])
OFFSETS = "_offsets"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


@dataclass(frozen=True)
class FileTopic:
    """A topic kept as Parquet files: ``path/batch=<writer>-<epoch>/*.parquet``."""

    path: str
    partitions: int = 1
    name: str = "rides"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic reached through Spark's Kafka connector."""

    bootstrap_servers: str
    name: str = "rides"


def ride_events(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Five-field ride events: zones, distance, amount, pickup in epoch ms.

    The same expression serves batch and streaming frames.  Trip columns named in ``keep``
    come first.
    """
    return trips.select(
        *keep,
        F.col("PULocationID").cast("long").alias("PULocationID"),
        F.col("DOLocationID").cast("long").alias("DOLocationID"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("total_amount").cast("double").alias("total_amount"),
        epoch_millis("tpep_pickup_datetime").alias("tpep_pickup_datetime"),
    )


def ride_messages(events: DataFrame) -> DataFrame:
    """Each event as one unkeyed JSON message (NULL written as JSON null)."""
    return events.select(encode_json(RIDE_FIELDS).alias("value"))


def decode_rides(messages: DataFrame, mode: str = "FAILFAST") -> DataFrame:
    """Message values back to the five ride fields; malformed input fails by default."""
    keep = [c for c in ("partition", "offset") if c in messages.columns]
    decoded = messages.select(*keep, decode_json("value", RIDE_EVENT, mode).alias("__ride"))
    return decoded.select(*keep, *[F.col(f"__ride.{f}").alias(f) for f in RIDE_FIELDS])


# -- file topic -----------------------------------------------------------------------

def _marks(spark: SparkSession, topic: FileTopic) -> DataFrame | None:
    """First and next offset per batch and topic partition; a few rows per batch."""
    root = f"{topic.path.rstrip('/')}/{OFFSETS}"
    if not path_exists(spark, root):
        return None
    return spark.read.schema("partition int, first_offset long, next_offset long, batch string").parquet(root)


def _previous_offsets(spark: SparkSession, topic: FileTopic, name: str) -> dict[int, int]:
    """Next offset per partition after all batches but the named one."""
    marks = _marks(spark, topic)
    if marks is None:
        return {}
    rows = (marks.where(F.col("batch") != name).groupBy("partition")
            .agg(F.max("next_offset").alias("next_offset")).collect())
    return {r["partition"]: r["next_offset"] for r in rows}


def write_topic_batch(batch: DataFrame, epoch: int, topic: FileTopic, writer: str = "stream") -> None:
    """Append one micro-batch of messages (column ``value``) to a file topic.

    ``writer`` and ``epoch`` name the batch.  A batch whose messages are complete is
    not written again, so a replay adds nothing for consumers that have read it; an
    unfinished one is written anew with the same offsets.
    """
    spark = batch.sparkSession
    name = f"{writer}-{epoch}"
    messages_path = f"{topic.path.rstrip('/')}/batch={name}"
    if path_exists(spark, f"{messages_path}/_SUCCESS"):
        return
    base = _previous_offsets(spark, topic, name)
    numbered = (batch.select("value")
                .withColumn("__sp", F.spark_partition_id())
                .withColumn("__local", F.monotonically_increasing_id()
                            .bitwiseAND((1 << _LOCAL_BITS) - 1)))
    numbered = numbered.persist()
    try:
        counts = sorted((r["__sp"], r["n"]) for r in
                        numbered.groupBy("__sp").agg(F.count(F.lit(1)).alias("n")).collect())
        starts, next_offset = [], dict(base)
        for sp, n in counts:
            p = sp % topic.partitions
            start = next_offset.get(p, 0)
            starts.append((sp, p, start))
            next_offset[p] = start + n
        start_df = spark.createDataFrame(starts, "__sp int, partition int, __start long")
        messages = (numbered.join(F.broadcast(start_df), "__sp")
                    .select("value", "partition",
                            (F.col("__start") + F.col("__local")).alias("offset")))
        # The next offsets come first: once the messages are complete, the batch is.
        marks = [(p, base.get(p, 0), n) for p, n in sorted(next_offset.items())]
        (spark.createDataFrame(marks, "partition int, first_offset long, next_offset long").coalesce(1)
         .write.mode("overwrite").parquet(f"{topic.path.rstrip('/')}/{OFFSETS}/batch={name}"))
        messages.write.mode("overwrite").parquet(messages_path)
    finally:
        numbered.unpersist()


def read_topic(spark: SparkSession, topic: FileTopic | KafkaTopic, stream: bool = True) -> DataFrame:
    """Messages of a topic from the earliest offset: ``value, partition, offset``."""
    if isinstance(topic, KafkaTopic):
        reader = spark.readStream if stream else spark.read
        df = (reader.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers)
              .option("subscribe", topic.name).option("startingOffsets", "earliest").load())
        return df.select(F.col("value").cast("string").alias("value"),
                         F.col("partition"), F.col("offset"))
    reader = spark.readStream if stream else spark.read
    df = reader.schema(TOPIC_MESSAGE).parquet(topic.path)
    return df.select("value", "partition", "offset")


def publish_stream(events: DataFrame, topic: FileTopic | KafkaTopic, checkpoint: str):
    """Start a streaming query that sends every event once to the topic."""
    return publish_messages(ride_messages(events), topic, checkpoint)


def publish_messages(messages: DataFrame, topic: FileTopic | KafkaTopic, checkpoint: str):
    """Start a streaming query that sends every message (column ``value``) once to the topic."""
    if isinstance(topic, KafkaTopic):
        return (messages.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", topic.bootstrap_servers)
                .option("topic", topic.name).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())
    writer = hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return (messages.writeStream.foreachBatch(lambda df, epoch: write_topic_batch(df, epoch, topic, writer))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def publish_batch(events: DataFrame, topic: FileTopic | KafkaTopic) -> None:
    """Send every row of a batch frame once to the topic, after what it holds."""
    messages = ride_messages(events)
    if isinstance(topic, KafkaTopic):
        (messages.write.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers)
         .option("topic", topic.name).save())
    else:
        write_topic_batch(messages, 0, topic, writer=uuid.uuid4().hex)


def _file_bounds(spark: SparkSession, topic: FileTopic, checkpoint: str,
                 max_messages: int) -> tuple[dict[int, int], list[str] | None]:
    """End offset per topic partition, and the batches that hold all messages before them.

    The bounds count from the earliest offsets that the topic had when the checkpoint was
    new.  They are kept there, so that messages expiring later do not move them.  The
    batches are None while the topic may still get messages before its bounds.
    """
    marks = _marks(spark, topic)
    rows = [] if marks is None else marks.collect()
    held = {p.rstrip("/").rsplit("/batch=", 1)[-1] for p in list_dir(spark, topic.path) if "/batch=" in p}
    unmarked = sorted(held - {r["batch"] for r in rows})
    if unmarked:  # batches that another program wrote
        found = spark.read.schema(TOPIC_MESSAGE).parquet(topic.path).where(F.col("batch").isin(unmarked))
        rows += found.groupBy("batch", "partition").agg(
            F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("next_offset")).collect()

    kept = f"{checkpoint.rstrip('/')}/bounds"
    if path_exists(spark, f"{kept}/_SUCCESS"):
        bounds = {r["partition"]: r["bound"] for r in spark.read.parquet(kept).collect()}
    else:
        bounds = {}
        for p in {*range(topic.partitions), *(r["partition"] for r in rows)}:
            mine = [r for r in rows if r["partition"] == p]
            first = min((r["first_offset"] for r in mine if r["batch"] in held),
                        default=max((r["next_offset"] for r in mine), default=0))
            bounds[p] = first + max_messages
        (spark.createDataFrame(sorted(bounds.items()), "partition int, bound long").coalesce(1)
         .write.mode("overwrite").parquet(kept))
    if any(all(r["partition"] != p or r["next_offset"] < bound for r in rows) for p, bound in bounds.items()):
        return bounds, None
    return bounds, sorted({r["batch"] for r in rows if r["first_offset"] < min(r["next_offset"], bounds[r["partition"]])})


def consume_stream(spark: SparkSession, topic: FileTopic | KafkaTopic, sink: str, checkpoint: str,
                   max_messages: int | None = 1000, mode: str = "FAILFAST",
                   max_files_per_trigger: int | None = None):
    """Start a query that reads the topic from its earliest offset, decodes each
    message and appends ``partition, offset`` and the ride fields to a Parquet
    sink.  With ``max_messages`` only the first that many offsets are read in
    each topic partition, counted from the earliest that the topic had at the
    first start; later batches of a file topic are not opened.  The query stops
    once the topic is drained.

    Progress lives in the checkpoint, so a restarted query neither loses nor
    repeats messages; offsets are never committed back to the topic, so a
    fresh checkpoint replays from the start.  Spark's Kafka source takes end
    offsets in batch reads only, so a Kafka topic is bounded by
    :func:`read_first_messages` instead.
    """
    if isinstance(topic, KafkaTopic):
        if max_messages is not None:
            raise ValueError("read a bounded part of a Kafka topic with read_first_messages")
        messages = read_topic(spark, topic)
    else:
        reader = spark.readStream.schema(TOPIC_MESSAGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        messages = reader.parquet(topic.path)
        if max_messages is not None:
            bounds, batches = _file_bounds(spark, topic, checkpoint, max_messages)
            before = F.lit(False)
            for partition, bound in bounds.items():
                before |= (F.col("partition") == partition) & (F.col("offset") < bound)
            messages = messages.where(before)
            if batches is not None:
                messages = messages.where(F.col("batch").isin(batches))
    log = decode_rides(messages.select("value", "partition", "offset"), mode)
    return (log.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .option("path", sink).trigger(availableNow=True).start())


def read_first_messages(spark: SparkSession, topic: KafkaTopic, first: Mapping[int, int],
                        max_messages: int = 1000, mode: str = "FAILFAST") -> DataFrame:
    """Decoded messages of a Kafka topic at ``max_messages`` offsets from ``first`` on in each partition.

    The brokers send only these.  Partitions shorter than that end the read where they end.
    """
    ends = {str(p): offset + max_messages for p, offset in first.items()}
    rows = (spark.read.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name).option("failOnDataLoss", False)
            .option("startingOffsets", json.dumps({topic.name: {str(p): o for p, o in first.items()}}))
            .option("endingOffsets", json.dumps({topic.name: ends})).load())
    return decode_rides(rows.select(F.col("value").cast("string").alias("value"), "partition", "offset"), mode)


def judge_messages(messages: DataFrame) -> DataFrame:
    """Every message with its ``status`` and the five ride fields.

    ``malformed``: the text is not one complete JSON object, and all fields are NULL.
    ``missing_zone``: a zone is null, absent or no number.  ``ok``: all others, also those
    without a distance or an amount.
    """
    value = F.col("value")
    # A parser stops after the first object; as the only item of a list, nothing may follow it.
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    whole = F.coalesce(F.ltrim(value).startswith("{") & F.rtrim(value).endswith("}") & alone, F.lit(False))
    ride = F.when(whole, decode_json(value, RIDE_EVENT, "PERMISSIVE"))
    judged = messages.withColumn("__ride", ride).withColumn("__whole", whole)
    missing = F.col("__ride.PULocationID").isNull() | F.col("__ride.DOLocationID").isNull()
    status = F.when(~F.col("__whole"), "malformed").when(missing, "missing_zone").otherwise("ok")
    return judged.select(*messages.columns, status.alias("status"), *[F.col(f"__ride.{f}").alias(f) for f in RIDE_FIELDS])


def consume_with_dead_letters(spark: SparkSession, topic: FileTopic | KafkaTopic, rides: str, dead_letters: str,
                              checkpoint: str):
    """Start a query that stores good rides in one table and every other message in another.

    The table of dead letters keeps the original text with its ``status``, so messages can
    be mended and sent again; no message stops the stream.  Each micro-batch has a folder of
    its own in both tables, which a replay rewrites, so a restart neither loses nor doubles
    a message.

    A micro-batch is read and judged once for both tables.  Meanwhile the executors keep it
    on disk, not in memory, and the text only of messages that are not passed on.
    """
    def store(batch: DataFrame, epoch: int) -> None:
        text = F.when(F.col("status") != "ok", F.col("value"))
        judged = judge_messages(batch).withColumn("value", text).persist(StorageLevel.DISK_ONLY)
        try:
            for rows, table in ((judged.where("status = 'ok'").select("partition", "offset", *RIDE_FIELDS), rides),
                                (judged.where("status != 'ok'").select("partition", "offset", "value", "status"), dead_letters)):
                rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={epoch}")
        finally:
            judged.unpersist()

    return (read_topic(spark, topic).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def event_log(messages: DataFrame) -> DataFrame:
    """One line per decoded message: partition, offset, zones, distance, amount."""
    return decode_rides(messages).select("partition", "offset", "PULocationID", "DOLocationID",
                                         "trip_distance", "total_amount")


# -- running results ---------------------------------------------------------------------

def zone_totals(events: DataFrame) -> DataFrame:
    """Ride count, amount and first / last pickup per pickup zone."""
    return events.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("total_amount").alias("total_amount"),
        F.min("tpep_pickup_datetime").alias("first_pickup_ms"),
        F.max("tpep_pickup_datetime").alias("last_pickup_ms"),
    )


def busy_streaks(events: DataFrame, pause_ms: int = 300_000) -> DataFrame:
    """Runs of pickups in one zone with at most ``pause_ms`` between neighbours.

    ``PULocationID, first_pickup_ms, last_pickup_ms, rides``; a NULL zone is a zone of its
    own.  In a stream, the state holds every streak found so far: a late ride extends one,
    joins two or opens its own, whatever the order of arrival.  Rides without a pickup
    time belong to no streak.
    """
    pickup = F.timestamp_millis("tpep_pickup_datetime")
    return (events.groupBy("PULocationID", F.session_window(pickup, f"{pause_ms} milliseconds"))
            .agg(F.min("tpep_pickup_datetime").alias("first_pickup_ms"),
                 F.max("tpep_pickup_datetime").alias("last_pickup_ms"),
                 F.count(F.lit(1)).alias("rides"))
            .drop("session_window"))


def keep_current(result: DataFrame, table: str, checkpoint: str):
    """Keep the aggregate ``result`` of a stream as a table that survives restarts.

    The aggregate's state lives in the checkpoint.  After every micro-batch the whole
    result is written as a new version ``table/version=<batch id>``; a replayed batch
    rewrites its own version, so readers of the newest finished version never see a
    partial or doubled count.  Versions written by this run are removed once two newer
    ones exist.
    """
    spark = result.sparkSession
    written: list[str] = []

    def write_version(df: DataFrame, epoch: int) -> None:
        path = f"{table.rstrip('/')}/version={epoch:020d}"
        df.write.mode("overwrite").parquet(path)
        if path not in written:
            written.append(path)
        while len(written) > 2:
            delete_path(spark, written.pop(0))

    # Rides of one zone are joined to streaks within each task before they are shuffled.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    return (result.writeStream.outputMode("complete").foreachBatch(write_version)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_current(spark: SparkSession, table: str, schema) -> DataFrame:
    """The newest finished version of a table kept by :func:`keep_current`; empty if there is none."""
    versions = sorted(p.rstrip("/").rsplit("/", 1)[-1] for p in list_dir(spark, table)
                      if p.rstrip("/").rsplit("/", 1)[-1].startswith("version=")
                      and path_exists(spark, f"{p.rstrip('/')}/_SUCCESS"))
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table.rstrip('/')}/{versions[-1]}")
