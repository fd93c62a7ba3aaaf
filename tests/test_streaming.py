"""Ride messages and streaming ingest: bounds, restarts, exactly-once output."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quarry import schemas as S
from quarry.streaming import ingest, rides


def _trips(spark, n, start=0):
    base = dt.datetime(2024, 1, 1)
    rows = [(1, base + dt.timedelta(minutes=i), base + dt.timedelta(minutes=i + 9), 1, 0.5 * i, 1, "N",
             100 + i % 5, 200, 1, 10.0, 0.0, 0.5, 1.0, 0.0, 1.0, 12.5 + i, 2.5)
            for i in range(start, start + n)]
    return spark.createDataFrame(rows, S.YELLOW_TRIPS)


def _publish(spark, scratch, n, partitions=1, files=1):
    src = os.path.join(scratch, "src")
    per = n // files
    for f in range(files):
        _trips(spark, per, f * per).coalesce(1).write.mode("append").parquet(src)
    topic = rides.FileTopic(os.path.join(scratch, "topic"), partitions=partitions)
    stream = ingest.read_file_stream(spark, src, S.YELLOW_TRIPS, max_files_per_trigger=1)
    rides.publish_stream(rides.ride_events(stream), topic, os.path.join(scratch, "cp-pub")).awaitTermination()
    return topic


def test_publish_assigns_consecutive_offsets_across_batches(spark, scratch):
    topic = _publish(spark, scratch, 30, partitions=2, files=3)
    msgs = rides.read_topic(spark, topic, stream=False).collect()
    assert len(msgs) == 30
    for p in (0, 1):
        offsets = sorted(m.offset for m in msgs if m.partition == p)
        assert offsets == list(range(len(offsets)))


def test_consumer_stops_after_max_messages(spark, scratch):
    topic = _publish(spark, scratch, 1001)
    sink = os.path.join(scratch, "log")
    rides.consume_stream(spark, topic, sink, os.path.join(scratch, "cp"), max_messages=1000).awaitTermination()
    log = spark.read.parquet(sink)
    assert log.count() == 1000
    assert sorted(r.offset for r in log.collect()) == list(range(1000))


def test_consumer_restart_neither_loses_nor_repeats(spark, scratch):
    src = os.path.join(scratch, "src")
    topic = rides.FileTopic(os.path.join(scratch, "topic"))
    sink, cp, pub = os.path.join(scratch, "log"), os.path.join(scratch, "cp"), os.path.join(scratch, "cp-pub")
    for wave in range(2):
        for f in range(2):
            _trips(spark, 10, (2 * wave + f) * 10).coalesce(1).write.mode("append").parquet(src)
        stream = ingest.read_file_stream(spark, src, S.YELLOW_TRIPS, max_files_per_trigger=1)
        rides.publish_stream(rides.ride_events(stream), topic, pub).awaitTermination()
        rides.consume_stream(spark, topic, sink, cp, max_messages=None).awaitTermination()
    log = spark.read.parquet(sink)
    assert sorted(r.offset for r in log.collect()) == list(range(40))
    got = sorted(tuple(r) for r in log.select(*rides.RIDE_FIELDS).collect())
    want = sorted(tuple(r) for r in rides.ride_events(_trips(spark, 40)).collect())
    assert got == want


def test_malformed_message_fails_the_run(spark, scratch):
    topic = rides.FileTopic(os.path.join(scratch, "topic"))
    bad = spark.createDataFrame([("{not json",)], "value string")  # made-up corrupt message
    rides.write_topic_batch(bad, 0, topic)
    query = rides.consume_stream(spark, topic, os.path.join(scratch, "log"), os.path.join(scratch, "cp"))
    with pytest.raises(Exception):
        query.awaitTermination()


def test_zone_totals_survive_restart(spark, scratch):
    src = os.path.join(scratch, "src")
    for f in range(3):
        _trips(spark, 10, f * 10).coalesce(1).write.mode("append").parquet(src)
    table, cp = os.path.join(scratch, "totals"), os.path.join(scratch, "cp")
    events = rides.ride_events(ingest.read_file_stream(spark, src, S.YELLOW_TRIPS, max_files_per_trigger=1))
    q = rides.keep_current(rides.zone_totals(events), table, cp)
    q.awaitTermination()
    _trips(spark, 10, 30).coalesce(1).write.mode("append").parquet(src)
    events = rides.ride_events(ingest.read_file_stream(spark, src, S.YELLOW_TRIPS))
    rides.keep_current(rides.zone_totals(events), table, cp).awaitTermination()
    got = {r.PULocationID: (r.rides, r.total_amount) for r in rides.read_current(spark, table, None).collect()}
    want = {r.PULocationID: (r.rides, r.total_amount) for r in
            rides.zone_totals(rides.ride_events(_trips(spark, 40))).collect()}
    assert got == want


def test_trip_file_ingest_appends_each_file_once(spark, scratch):
    watch, table, cp = (os.path.join(scratch, d) for d in ("landing", "table", "cp"))
    for i in range(2):
        _trips(spark, 5, i * 5).coalesce(1).write.mode("append").parquet(watch)
    ingest.start_trip_ingest(spark, watch, table, cp, max_files_per_trigger=1).awaitTermination()
    _trips(spark, 5, 10).coalesce(1).write.mode("append").parquet(watch)
    ingest.start_trip_ingest(spark, watch, table, cp).awaitTermination()
    ingest.start_trip_ingest(spark, watch, table, cp).awaitTermination()
    out = spark.read.parquet(table)
    assert out.count() == 15
    assert "pickup_location_id" in out.columns and {r.taxi_type for r in out.collect()} == {"yellow"}


def _messages(spark, n, start=0):
    return spark.range(start, start + n).selectExpr("to_json(named_struct('PULocationID', id)) as value")


def test_batches_add_up_and_a_replay_adds_nothing(spark, scratch):
    topic = rides.FileTopic(f"{scratch}/topic")
    rides.write_topic_batch(_messages(spark, 5), 0, topic, writer="a")
    rides.write_topic_batch(_messages(spark, 3, 5), 0, topic, writer="b")
    before = set(rides.read_topic(spark, topic, stream=False).inputFiles())
    rides.write_topic_batch(_messages(spark, 5), 0, topic, writer="a")
    held = rides.read_topic(spark, topic, stream=False)
    assert set(held.inputFiles()) == before
    assert held.count() == 8
    assert held.select("partition", "offset").distinct().count() == 8


def test_bound_counts_from_the_earliest_offset(spark, scratch):
    topic = rides.FileTopic(f"{scratch}/topic")
    ride = ('{"PULocationID": 1, "DOLocationID": 2, "trip_distance": 1.0, "total_amount": 2.0,'
            ' "tpep_pickup_datetime": 3}')
    (spark.range(5000, 7000).selectExpr(f"'{ride}' as value", "0 as partition", "id as offset")
     .write.parquet(f"{topic.path}/batch=late-0"))
    query = rides.consume_stream(spark, topic, f"{scratch}/log", f"{scratch}/checkpoint", max_messages=1000)
    query.awaitTermination()
    low, high, n = spark.read.parquet(f"{scratch}/log").selectExpr("min(offset)", "max(offset)", "count(*)").first()
    assert (low, high, n) == (5000, 5999, 1000)


def test_a_bounded_reader_opens_no_later_batch_and_keeps_its_bound(spark, scratch):
    topic, log, checkpoint = rides.FileTopic(f"{scratch}/topic"), f"{scratch}/log", f"{scratch}/checkpoint"
    for i in range(4):
        rides.write_topic_batch(rides.ride_messages(rides.ride_events(_trips(spark, 10, 10 * i))), i, topic)
    # Unreadable files after the bound would fail a reader that opens them.
    late = f"{topic.path}/batch=stream-3"
    for name in os.listdir(late):
        if name.endswith(".parquet"):
            with open(f"{late}/{name}", "wb") as f:
                f.write(b"made up, no Parquet")

    def read():
        rides.consume_stream(spark, topic, log, checkpoint, max_messages=25, max_files_per_trigger=1).awaitTermination()
        return sorted(r["offset"] for r in spark.read.parquet(log).select("offset").collect())

    assert read() == list(range(25))
    os.rename(f"{topic.path}/batch=stream-0", f"{scratch}/expired")
    assert read() == list(range(25))


def test_a_short_topic_is_read_on_up_to_the_bound(spark, scratch):
    topic, log, checkpoint = rides.FileTopic(f"{scratch}/topic", partitions=2), f"{scratch}/log", f"{scratch}/checkpoint"
    seen = []
    for i in range(4):
        messages = rides.ride_messages(rides.ride_events(_trips(spark, 10, 10 * i).repartition(2)))
        rides.write_topic_batch(messages, i, topic)
        rides.consume_stream(spark, topic, log, checkpoint, max_messages=12).awaitTermination()
        seen = sorted((r["partition"], r["offset"]) for r in spark.read.parquet(log).collect())
    assert seen == [(p, o) for p in range(2) for o in range(12)]


#: Made-up pickups (zone, ms) whose streaks grow together as later files fill the pauses.
PICKUPS = [[(1, 0), (1, 900_000), (2, 5), (None, 7)], [(1, 300_000), (1, 1_200_001), (2, 300_006)],
           [(1, 600_000), (1, 600_000), (None, 7), (2, 600_007)]]
STREAKS = {(1, 0, 900_000, 5), (1, 1_200_001, 1_200_001, 1), (2, 5, 5, 1), (2, 300_006, 300_006, 1),
           (2, 600_007, 600_007, 1), (None, 7, 7, 2)}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2)])
def test_streaks_in_any_order_of_arrival_and_after_restarts(spark, scratch, order):
    schema = "PULocationID long, tpep_pickup_datetime long"
    src, table, checkpoint = f"{scratch}/src", f"{scratch}/streaks", f"{scratch}/checkpoint"
    for i in order:
        spark.createDataFrame(PICKUPS[i], schema).coalesce(1).write.mode("append").parquet(src)
        events = ingest.read_file_stream(spark, src, schema)
        rides.keep_current(rides.busy_streaks(events), table, checkpoint).awaitTermination()
    found = [tuple(r) for r in rides.read_current(spark, table, None).collect()]
    assert len(found) == len(STREAKS) and set(found) == STREAKS


def test_bad_messages_become_dead_letters_and_a_restart_doubles_none(spark, scratch):
    fields = '"trip_distance": null, "total_amount": 2.5, "tpep_pickup_datetime": 3'
    made_up = [('{"PULocationID": 1, "DOLocationID": 2, %s}' % fields, "ok"), ("{not json", "malformed"), ("", "malformed"),
               (None, "malformed"), ("[1]", "malformed"), ('{"PULocationID": 1, "DOLocationID": 2, %s' % fields, "malformed"),
               ('{"PULocationID": null, "DOLocationID": 2, %s}' % fields, "missing_zone"), ('{"DOLocationID": 2}', "missing_zone"),
               ('{"PULocationID": "x", "DOLocationID": 2}', "missing_zone"), ('{"a": 1} {"a": 2}', "malformed")]
    topic = rides.FileTopic(f"{scratch}/topic")
    good, bad = f"{scratch}/rides", f"{scratch}/dead_letters"
    for i in range(2):
        rides.write_topic_batch(spark.createDataFrame([(m,) for m, _ in made_up], "value string"), i, topic)
        for _ in range(2):
            rides.consume_with_dead_letters(spark, topic, good, bad, f"{scratch}/checkpoint").awaitTermination()
    found = [(r["value"], r["status"]) for r in spark.read.parquet(bad).collect()]
    assert sorted(found, key=repr) == sorted([m for m in made_up if m[1] != "ok"] * 2, key=repr)
    assert [tuple(r) for r in spark.read.parquet(good).select(*rides.RIDE_FIELDS).collect()] == [(1, 2, None, 2.5, 3)] * 2
    judged = rides.judge_messages(spark.createDataFrame([made_up[5]], "value string, s string").drop("s")).first()
    assert [judged[f] for f in rides.RIDE_FIELDS] == [None] * 5


def test_each_message_is_read_once_for_both_tables(spark, scratch):
    # Made-up messages: good rides, one without a zone, one cut off and one without text.
    rides_sent = ['{"PULocationID": %d, "DOLocationID": 2}' % i for i in range(20)]
    sent = [*rides_sent, rides_sent[0], '{"DOLocationID": 2}', '{"PULocationID": 1', None]
    topic = rides.FileTopic(f"{scratch}/topic")
    rides.write_topic_batch(spark.createDataFrame([(m,) for m in sent], "value string"), 0, topic)
    good, bad = f"{scratch}/rides", f"{scratch}/dead_letters"
    query = rides.consume_with_dead_letters(spark, topic, good, bad, f"{scratch}/checkpoint")
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == len(sent)
    assert sorted(r["PULocationID"] for r in spark.read.parquet(good).collect()) == [0, *range(20)]
    assert {(r["value"], r["status"]) for r in spark.read.parquet(bad).collect()} == {
        (sent[-3], "missing_zone"), (sent[-2], "malformed"), (None, "malformed")}
    assert spark.read.parquet(good).columns == ["partition", "offset", *rides.RIDE_FIELDS, "batch"]
