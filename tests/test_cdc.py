"""Change-capture operators against a plain-Python reading of the messages."""

import json
import os
from decimal import Decimal

import pandas as pd
import pytest

from stockchain import jobs
from stockchain.operators import cdc
from stockchain.schemas import ENVELOPES
from tests import cdc_brute
from tests.oracle import assert_same

REJECTS_SQL = os.path.join(os.path.dirname(cdc.__file__), "cdc_rejects.sql")


def _envelope_rows(data_root, folder):
    return pd.read_parquet(os.path.join(data_root, folder, "cdc_envelopes.parquet"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_routing_matches_brute_force(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = _envelope_rows(data_root, folder)
    want_routed, want_rejects = {}, {}
    for r in rows.itertuples():
        out = cdc_brute.route(r.value)
        key = (int(r.kafka_partition), int(r.kafka_offset))
        if out[0] == "routed":
            want_routed[key] = (out[1], out[2])
        elif out[0] == "reject":
            want_rejects[key] = (out[1], r.value)
    routed = {(r.kafka_partition, r.kafka_offset): (r.topic, cdc_brute.load(r.value))
              for r in jobs.cdc_topic_route(spark, tables).collect()}
    assert routed == want_routed
    rejects = {(r.kafka_partition, r.kafka_offset): (r.reason, r.value)
               for r in jobs.cdc_rejects(spark, tables).collect()}
    assert rejects == want_rejects
    decoded = jobs.cdc_decode(spark, tables).count()
    assert decoded == len(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_movement_decode_matches_brute_force(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = _envelope_rows(data_root, folder)
    want_valid, want_rejects = {}, {}
    for r in rows.itertuples():
        out = cdc_brute.route(r.value)
        if out[0] != "routed" or out[1] != "out_material_quantity":
            continue
        key = (int(r.kafka_partition), int(r.kafka_offset))
        reason, fields = cdc_brute.movement(out[2])
        if reason:
            want_rejects[key] = reason
        else:
            want_valid[key] = fields
    got = {(r.kafka_partition, r.kafka_offset): (r.id, r.item_cd, r.item_desc, r.insert_datetime,
                                                  r.insert_month, r.quantity)
           for r in jobs.movement_decode(spark, tables).collect()}
    assert got == want_valid
    got_rejects = {(r.kafka_partition, r.kafka_offset): r.reason
                   for r in jobs.movement_decode_rejects(spark, tables).collect()}
    assert got_rejects == want_rejects


def test_cdc_edge_cases(spark):
    # Messages made up for this test.
    row = '{"id":1,"item_cd":"M1","item_desc":"bolt","insert_datetime":"2018/9/27 9:07:51","quantity":5}'
    values = [
        '{"type":"insert","table":"material_quantity","data":%s}' % row,
        '{"type":"insert","table":"material_stock","data":{"item_cd":"M1","current_stock":5}}',
        '{"type":"update","table":"material_quantity","data":%s}' % row,
        '{"type":"INSERT","table":"material_quantity","data":%s}' % row,
        '{"type":"bootstrap-insert","table":"material_quantity","data":%s}' % row,
        '{"type":"insert","table":"material_quantity","data":{}}',
        '{"type":"insert","table":"material_quantity","data":null}',
        '{"type":"insert","table":"material_quantity"}',
        '{bad',
        '{"type":"insert","data":%s}' % row,
        '{"type":"insert","table":"t","data":{"n":12345678901234567.89,"s":"\\u4f4e"}}',
        '{"type":"insert","table":"material_quantity","data":{"id":2,"item_cd":"M1","insert_datetime":"2018/09/27 09:07:51","quantity":"12.5"}}',
        '{"type":"insert","table":"material_quantity","data":{"id":3,"item_cd":"M1","insert_datetime":"2018/2/30 1:00:00","quantity":1}}',
        '{"type":"insert","table":"material_quantity","data":{"id":4,"item_cd":"M1","insert_datetime":"2018/9/27","quantity":1}}',
        '{"type":"insert","table":"material_quantity","data":{"id":"5","item_cd":"M1","insert_datetime":"2018/9/27 1:00:00","quantity":1}}',
        '{"type":"insert","table":"material_quantity","data":{"id":6.5,"item_cd":"M1","insert_datetime":"2018/9/27 1:00:00","quantity":1}}',
        '{"type":"insert","table":"material_quantity","data":{"id":7,"item_cd":"","insert_datetime":"2018/9/27 1:00:00","quantity":1}}',
        '{"type":"insert","table":"material_quantity","data":{"id":8,"item_cd":"M1","insert_datetime":"2018/9/27 1:00:00","quantity":"abc"}}',
    ]
    import datetime as dt
    ts = dt.datetime(2024, 6, 20)
    env = spark.createDataFrame([(0, i, ts, None, v) for i, v in enumerate(values)], ENVELOPES)
    routed = {r.kafka_offset: (r.topic, r.value) for r in
              cdc.cdc_topic_route(cdc.cdc_insert_filter(cdc.cdc_decode(env))).collect()}
    assert routed[0][0] == "out_material_quantity" and routed[1][0] == "out_material_stock"
    assert set(routed) == {0, 1, 10, 11, 12, 13, 14, 15, 16, 17}
    exact = json.loads(routed[10][1], parse_float=Decimal)
    assert exact == {"n": Decimal("12345678901234567.89"), "s": "低"}
    rejects = {r.kafka_offset: r.reason for r in cdc.cdc_rejects(env).collect()}
    assert rejects == {8: "bad_json", 9: "no_table"}
    valid, bad = cdc.movement_decode(cdc.cdc_topic_route(cdc.cdc_insert_filter(cdc.cdc_decode(env))))
    got = {r.kafka_offset: (r.id, r.insert_month, r.quantity) for r in valid.collect()}
    assert got == {0: (1, "2018/09", 5.0), 11: (2, "2018/09", 12.5)}
    reasons = {r.kafka_offset: r.reason for r in bad.collect()}
    assert reasons == {12: "bad_datetime", 13: "bad_datetime", 14: "bad_id", 15: "bad_id", 16: "bad_item",
                       17: "bad_quantity"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejects_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    with open(REJECTS_SQL, encoding="utf-8") as f:
        assert_same(jobs.cdc_rejects(spark, tables), f.read(), tables)


def test_payload_numbers_and_odd_objects(spark):
    # Messages made up for this test.
    import datetime as dt
    exact = ['{"n":0.1234567890123456789e0,"m":[-7E-2,1.50,{"k":2e+3}],"s":"a: 1e5, \\"2e5"}',
             '{"n":%s,"t":"x"}' % ("1234567890" * 4)]
    values = ['{"type":"insert","table":"t","data":%s}' % data for data in exact] + [
        '{"type":"insert","table":"t","data":{"a":1}}, "x"]',
        '{"type":"insert","table":"t","data":{"a":1}} trailing',
        '{"type":"insert","table":"t","data":{"a":1,"a":2}}',
        '{"type":1e3,"table":2,"data":{"a":1}}',
        '{"type":"insert","table":"t","data":{"a":01e2}}',
        ' {"type":"insert","table":"t","data":{"a":1}} \n',
    ]
    env = spark.createDataFrame([(0, i, dt.datetime(2024, 6, 20), None, v) for i, v in enumerate(values)], ENVELOPES)
    got = {r.kafka_offset: r for r in cdc.cdc_decode(env).collect()}
    assert [got[i].parsed for i in range(8)] == [True, True, False, False, True, True, False, True]
    for i, data in enumerate(exact):
        assert json.loads(got[i].data, parse_float=str, parse_int=str) == json.loads(data, parse_float=str, parse_int=str)
    assert json.loads(got[4].data) == {"a": 2}
    assert got[5].op_type is None and got[5].source_table is None
    assert {r.kafka_offset: r.reason for r in cdc.cdc_rejects(env).collect()} == {i: "bad_json" for i in (2, 3, 6)}
