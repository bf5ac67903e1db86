"""The copy of the stock table: same result for any batches, stops and repeats."""

import datetime as dt
import itertools
import json
import os

import pandas as pd
import pytest

from stockchain import jobs
from stockchain.operators import cdc
from stockchain.plans import stock_mirror
from stockchain.schemas import ENVELOPES
from stockchain.sources.workdir import new_run_dir
from stockchain.streaming import queries
from stockchain.streaming.sources import file_messages
from tests.cdc_brute import DECIMAL_TEXT, load


def expected(rows):
    """The copy as a plain reading of all messages gives it: ``{item: (stock, time)}``."""
    latest = {}
    for r in rows:
        env = load(r.value)
        data = env.get("data") if isinstance(env, dict) else None
        kind = env.get("type") if isinstance(env, dict) else None
        if (not isinstance(data, dict) or env.get("table") != "material_stock"
                or kind not in ("insert", "update", "delete", "bootstrap-insert")):
            continue
        item, stock = data.get("item_cd"), data.get("current_stock")
        if not isinstance(item, str) or not item:
            continue
        if isinstance(stock, bool) or isinstance(stock, str) and not DECIMAL_TEXT.match(stock):
            stock = None
        stock = float(stock) if isinstance(stock, str) or hasattr(stock, "as_tuple") else None
        changes = {item: None if kind == "delete" else (stock, r.kafka_ts)}
        old = env.get("old")
        before = old.get("item_cd") if isinstance(old, dict) else None
        if kind == "update" and isinstance(before, str) and before not in ("", item):
            changes[before] = None
        for code, value in changes.items():
            rank = (r.kafka_ts, r.kafka_partition, r.kafka_offset)
            if code not in latest or latest[code][0] < rank:
                latest[code] = (rank, value)
    return {code: value for code, (_, value) in latest.items() if value}


def found(df):
    return {r.item_cd: (r.current_stock, r.kafka_ts) for r in df.collect()}


# Messages made up for this test: type, item, stock, earlier code.
CHANGES = [("insert", "A", 5, None), ("update", "A", "7.5", None), ("delete", "A", 7, None), ("insert", "B", 1, None),
           ("update", "C", 2, "B"), ("insert", "", 3, None), ("bootstrap-insert", "D", "many", None),
           ("INSERT", "E", 3, None), ("update", "C", None, "C")]


@pytest.fixture(scope="module")
def messages(spark):
    rows = []
    for i, (kind, item, stock, before) in enumerate(CHANGES):
        value = {"type": kind, "table": "material_stock", "data": {"item_cd": item, "current_stock": stock}}
        rows.append((0, i, dt.datetime(2024, 6, 1, 0, i), None,
                     json.dumps(value | ({"old": {"item_cd": before}} if before else {}))))
    return spark.createDataFrame(rows, ENVELOPES).cache()


def test_late_and_repeated_messages(spark, messages):
    want = expected(messages.collect())
    assert set(want) == {"C", "D"}
    for order in itertools.permutations(((0, 1), (2, 4), (5, 8))):
        path = f"{new_run_dir(spark, 'mirror')}/stock"
        for low, high in (*order, order[0]):
            batch = messages.where(f"kafka_offset between {low} and {high}")
            stock_mirror.merge_changes(spark, path, cdc.stock_changes(batch), buckets=2)
        assert found(stock_mirror.read_mirror(spark, path)) == want


def test_stream_across_restart_equals_plain_reading(spark, data_root, scratch):
    table = os.path.join(data_root, "odd", "cdc_envelopes.parquet")
    land = os.path.join(scratch, "land")
    spark.read.parquet(table).repartition(3).write.parquet(land)

    def start(available_now):
        return queries.start_stock_mirror(file_messages(spark, land, max_files_per_trigger=1), f"{scratch}/stock",
                                          f"{scratch}/ck", interval="1 second", available_now=available_now)

    first = start(False)
    queries.wait_for_batches(first, 1)
    first.stop()
    start(True).awaitTermination()
    want = expected(spark.read.parquet(table).collect())
    assert want and found(stock_mirror.read_mirror(spark, f"{scratch}/stock")) == want
    assert found(jobs.stream_stock_mirror(spark, os.path.join(data_root, "odd"))) == want


def test_start_at_latest_file(spark, scratch):
    land, out, checkpoint = (os.path.join(scratch, name) for name in ("land", "copy", "ck"))

    def drop(offset):
        row = pd.DataFrame({"kafka_partition": pd.Series([0], dtype="int32"), "kafka_offset": [offset],
                            "kafka_ts": pd.to_datetime(["2024-06-01"]), "msg_key": ["k"], "value": ["{}"]})
        spark.createDataFrame(row, ENVELOPES).coalesce(1).write.mode("append").parquet(land)

    def run(starting):
        messages = file_messages(spark, land, starting=starting, checkpoint=checkpoint)
        queries.start_message_copy(messages, out, checkpoint, available_now=True).awaitTermination()
        return sorted(r.kafka_offset for r in spark.read.schema(ENVELOPES).parquet(out).collect())

    drop(1)
    drop(2)
    assert run("latest") == []
    drop(3)
    # With saved progress the saved position holds, whatever the start asked for.
    assert run("latest") == [3]
    drop(4)
    assert run("earliest") == [3, 4]
    with pytest.raises(ValueError):
        file_messages(spark, land, starting="latest")
