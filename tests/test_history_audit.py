"""The audit of the movement history, against a plain reading of the same messages."""

import datetime as dt
import json
import os
from decimal import Decimal

from stockchain import jobs
from stockchain.schemas import ENVELOPES
from tests.cdc_brute import load, month_of, movement, route

MOVEMENTS = "id long, item_cd string, item_desc string, insert_datetime string, quantity double"


def integral(value):
    whole = isinstance(value, Decimal) and value == value.to_integral_value() and abs(value) < 2 ** 63
    return int(value) if whole else None


def expected(movements, messages):
    """``{id: (finding, history values, source values)}``"""
    history = {r.id: (r.item_cd, month_of(r.insert_datetime), r.quantity) for r in movements
               if r.quantity is not None and month_of(r.insert_datetime)}
    source = dict(history)
    for r in sorted(messages, key=lambda r: (r.kafka_ts, r.kafka_partition, r.kafka_offset)):
        env = load(r.value)
        if not isinstance(env, dict) or env.get("table") != "material_quantity" or not isinstance(env.get("data"), dict):
            continue
        reason, fields = movement(env["data"])
        values = None if reason else (fields[1], fields[4], fields[5])
        if env.get("type") == "delete":
            source.pop(integral(env["data"].get("id")), None)
        elif values and env.get("type") in ("insert", "update", "bootstrap-insert"):
            source[fields[0]] = values
            if env["type"] == "update" and isinstance(env.get("old"), dict) and integral(env["old"].get("id")) != fields[0]:
                source.pop(integral(env["old"].get("id")), None)
        if values and route(r.value)[0] == "routed":
            history[fields[0]] = values
    return {i: ("missing" if i not in history else "surplus" if i not in source else "changed", history.get(i), source.get(i))
            for i in history.keys() | source.keys() if history.get(i) != source.get(i)}


def found(df):
    def side(row, name):
        values = tuple(row[f"{name}_{c}"] for c in ("item_cd", "month", "quantity"))
        return None if values == (None, None, None) else values
    rows = df.collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: (r.finding, side(r, "history"), side(r, "source")) for r in rows}


def store(spark, folder, movements, changes):
    """Tables made up for this test; ``changes`` are ``(type, id, item, quantity, earlier id)``."""
    spark.createDataFrame(movements, MOVEMENTS).write.parquet(f"{folder}/material_movements.parquet")
    rows = []
    for i, (kind, number, item, quantity, before) in enumerate(changes):
        value = {"type": kind, "table": "material_quantity", "data": {
            "id": number, "item_cd": item, "quantity": quantity, "insert_datetime": "2024/05/02 10:00:00"}}
        rows.append((0, i, dt.datetime(2024, 6, 1, 0, i), None,
                     json.dumps(value | ({"old": {"id": before}} if before is not None else {}))))
    spark.createDataFrame(rows, ENVELOPES).write.parquet(f"{folder}/cdc_envelopes.parquet")


def test_each_kind_of_change(spark, scratch):
    landed = [(i, "A", None, "2024/5/1 10:00:00", 1.0) for i in (1, 2, 3, 4, 4, 5)] + [(6, "A", None, "never", 1.0)]
    store(spark, scratch, landed, [
        ("delete", 1, None, None, None), ("update", 2, "A", 7, None), ("update", 30, "A", 1, 3),
        ("bootstrap-insert", 7, "B", "2.5", None), ("insert", 8, "B", 1, None), ("delete", 9, "B", 1, None),
        ("insert", 9, "B", 1, None), ("update", 4, "", 9, 5), ("delete", 4.5, "A", 1, None), ("DELETE", 5, "A", 1, None),
        ("update", 5, "A", 1, 5)])
    a, b = ("A", "2024/05", 1.0), ("B", "2024/05", 2.5)
    assert found(jobs.history_audit(spark, scratch)) == {
        1: ("surplus", a, None), 2: ("changed", a, ("A", "2024/05", 7.0)), 3: ("surplus", a, None),
        30: ("missing", None, a), 7: ("missing", None, b)}


def test_inserts_alone_leave_nothing_to_report(spark, scratch):
    store(spark, scratch, [(1, "A", None, "2024/5/1 10:00:00", 1.0)],
          [("insert", 1, "B", 2, None), ("insert", 2, "B", 2, None), ("insert", 2, "C", 2, None)])
    assert found(jobs.history_audit(spark, scratch)) == {}


def test_given_tables_match_a_plain_reading(spark, data_root):
    for name in ("odd", "sf0.001"):
        folder = os.path.join(data_root, name)
        movements, messages = (spark.read.parquet(f"{folder}/{t}.parquet").collect()
                               for t in ("material_movements", "cdc_envelopes"))
        want = expected(movements, messages)
        assert want and found(jobs.history_audit(spark, folder)) == want
