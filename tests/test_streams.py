"""Streaming queries: equal to the batch operators across a stop and restart."""

import os

import pandas as pd
import pytest

from stockchain import jobs
from stockchain.plans import ingest
from stockchain.schemas import ENVELOPES
from stockchain.streaming import queries
from stockchain.streaming.sinks import FileTopicSink, read_rejects
from stockchain.streaming.sources import file_messages
from tests.test_ingest import _as_dict, _brute_merge


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _land(spark, tables, folder):
    """The message table landed as one Parquet file per topic partition."""
    env = spark.read.schema(ENVELOPES).parquet(os.path.join(tables, "cdc_envelopes.parquet"))
    parts = [r[0] for r in env.select("kafka_partition").distinct().collect()]
    for i, p in enumerate(sorted(parts)):
        (env.where(env.kafka_partition == p).coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(folder, "staging", str(p))))
        staged = [f for f in os.listdir(os.path.join(folder, "staging", str(p))) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, "staging", str(p), staged[0]), os.path.join(folder, "land", f"m{i:03d}.parquet"))
    return env


def _stream(spark, folder):
    return file_messages(spark, os.path.join(folder, "land"), max_files_per_trigger=1)


def _stop_after_first_then_finish(start):
    first = start(False)
    try:
        queries.wait_for_batches(first, 1)
    finally:
        first.stop()
    second = start(True)
    second.awaitTermination()


@pytest.fixture()
def landed(spark, data_root, scratch):
    os.makedirs(os.path.join(scratch, "land"))
    tables = os.path.join(data_root, "odd")
    return tables, scratch, _land(spark, tables, scratch)


def test_router_across_restart(spark, landed):
    tables, folder, _ = landed
    sink = FileTopicSink(os.path.join(folder, "topics"))

    def start(available_now):
        return queries.start_cdc_router(_stream(spark, folder), sink, os.path.join(folder, "rejects"),
                                        os.path.join(folder, "ck"), interval="1 second",
                                        available_now=available_now)

    _stop_after_first_then_finish(start)
    want = jobs.cdc_topic_route(spark, tables).select("kafka_partition", "kafka_offset", "topic", "value")
    assert _rows(sink.read(spark).select("kafka_partition", "kafka_offset", "topic", "value")) == _rows(want)
    assert _rows(read_rejects(spark, os.path.join(folder, "rejects"))) == _rows(jobs.cdc_rejects(spark, tables))


def test_ingest_across_restart(spark, landed):
    tables, folder, env = landed
    history = os.path.join(folder, "history")

    def start(available_now):
        return queries.start_movement_ingest(_stream(spark, folder), history, os.path.join(folder, "rejects"),
                                             os.path.join(folder, "ck"), interval="1 second",
                                             available_now=available_now)

    _stop_after_first_then_finish(start)
    no_movements = pd.DataFrame({"id": [], "item_cd": [], "item_desc": [], "insert_datetime": [], "quantity": []})
    want, want_rejects = _brute_merge(no_movements, env.toPandas())
    assert _as_dict(ingest.read_history(spark, history)) == want
    stored = {(r.kafka_partition, r.kafka_offset): r.reason
              for r in ingest.read_rejects(spark, os.path.join(folder, "rejects")).collect()}
    assert stored == want_rejects


def test_copy_resumes_without_loss_or_repeat(spark, landed):
    _, folder, env = landed
    out = os.path.join(folder, "copy")

    def start(available_now):
        return queries.start_message_copy(_stream(spark, folder), out, os.path.join(folder, "ck"),
                                          interval="1 second", available_now=available_now)

    _stop_after_first_then_finish(start)
    assert _rows(spark.read.schema(ENVELOPES).parquet(out)) == _rows(env)


def test_registered_stream_jobs_equal_batch(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    routed = jobs.cdc_topic_route(spark, tables)
    assert _rows(jobs.stream_cdc_router(spark, tables)) == _rows(
        routed.select("kafka_partition", "kafka_offset", "topic", "value"))
    keyed = routed.join(spark.read.parquet(os.path.join(tables, "cdc_envelopes.parquet"))
                        .select("kafka_partition", "kafka_offset", "msg_key"), ["kafka_partition", "kafka_offset"])
    assert _rows(jobs.stream_topic_sink(spark, tables)) == _rows(keyed.select("topic", "msg_key", "value"))
    assert _rows(jobs.stream_source_resume(spark, tables)) == _rows(
        spark.read.parquet(os.path.join(tables, "cdc_envelopes.parquet")))
    env = pd.read_parquet(os.path.join(tables, "cdc_envelopes.parquet"))
    no_movements = pd.DataFrame({"id": [], "item_cd": [], "item_desc": [], "insert_datetime": [], "quantity": []})
    want, _ = _brute_merge(no_movements, env)
    assert _as_dict(jobs.stream_movement_ingest(spark, tables)) == want


def test_replayed_batch_replaces_its_own_output(spark, scratch):
    # Routed messages made up for this test.
    rows = spark.createDataFrame([(0, 1, "k1", "out_t1", '{"a":1}'), (0, 2, None, "out_t2", '{"b":2}')],
                                 "kafka_partition int, kafka_offset long, msg_key string, topic string, value string")
    sink = FileTopicSink(os.path.join(scratch, "topics"))
    sink.write(rows, 0)
    sink.write(rows.limit(1), 1)
    sink.write(rows.limit(1), 1)
    got = _rows(sink.read(spark))
    assert got == sorted([(0, 1, "out_t1", "k1", '{"a":1}'), (0, 2, "out_t2", None, '{"b":2}'),
                          (0, 1, "out_t1", "k1", '{"a":1}')], key=repr)
    folders = sorted(f for f in os.listdir(os.path.join(scratch, "topics")) if not f.startswith(("_", ".")))
    assert folders == ["topic=out_t1", "topic=out_t2"]
