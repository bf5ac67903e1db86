"""Merging change-capture movements into the stored movement history."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockchain import jobs
from stockchain.plans import ingest
from stockchain.schemas import ENVELOPES, MOVEMENTS
from stockchain.sources.tables import in_partitions, read_stored
from stockchain.sources.versions import live_folders
from stockchain.sources.workdir import new_run_dir
from tests import cdc_brute


def _brute_merge(movements: pd.DataFrame, envelopes: pd.DataFrame):
    """Expected history ``{id: row}`` and rejects ``{(partition, offset): reason}``."""
    history = {}
    for r in movements.itertuples():
        month = cdc_brute.month_of(r.insert_datetime)
        if month is None or pd.isna(r.quantity):
            continue
        desc = None if pd.isna(r.item_desc) else r.item_desc
        history[int(r.id)] = (r.item_cd, desc, r.insert_datetime, month, float(r.quantity))
    latest, rejects = {}, {}
    for r in envelopes.itertuples():
        key = (int(r.kafka_partition), int(r.kafka_offset))
        out = cdc_brute.route(r.value)
        if out[0] == "reject":
            rejects[key] = out[1]
            continue
        if out[0] != "routed" or out[1] != "out_material_quantity":
            continue
        reason, fields = cdc_brute.movement(out[2])
        if reason:
            rejects[key] = reason
            continue
        rank = (pd.Timestamp(r.kafka_ts), *key)
        if fields[0] not in latest or latest[fields[0]][0] < rank:
            latest[fields[0]] = (rank, fields[1:])
    for id_, (_, fields) in latest.items():
        history[id_] = fields
    return history, rejects


def _as_dict(df):
    return {r.id: (r.item_cd, r.item_desc, r.insert_datetime, r.insert_month, r.quantity) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_matches_brute_force(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    movements = pd.read_parquet(os.path.join(tables, "material_movements.parquet"))
    envelopes = pd.read_parquet(os.path.join(tables, "cdc_envelopes.parquet"))
    want, want_rejects = _brute_merge(movements, envelopes)
    got = jobs.movement_history_merge(spark, tables)
    assert got.columns == ingest.HISTORY_COLUMNS
    assert _as_dict(got) == want

    run = new_run_dir(spark, "merge-test")
    history, rejects = f"{run}/history", f"{run}/rejects"
    ingest.store_history(spark, history, ingest.history_from_movements(
        spark.read.parquet(os.path.join(tables, "material_movements.parquet"))))
    env = spark.read.parquet(os.path.join(tables, "cdc_envelopes.parquet"))
    ingest.merge_message_batch(spark, env, history, rejects)
    first = _as_dict(ingest.read_history(spark, history))
    stored_rejects = {(r.kafka_partition, r.kafka_offset): r.reason
                      for r in ingest.read_rejects(spark, rejects).collect()}
    assert stored_rejects == want_rejects
    # A rerun with the same batch changes nothing.
    ingest.merge_message_batch(spark, env, history, rejects)
    assert _as_dict(ingest.read_history(spark, history)) == first
    assert ingest.read_rejects(spark, rejects).count() == len(want_rejects)


def test_resent_id_moves_month(spark):
    # Movements and messages made up for this test.
    moves = spark.createDataFrame([
        (1, "M1", "bolt", "2024/1/5 10:00:00", 3.0),
        (2, "M1", "bolt", "2024/1/6 10:00:00", 4.0),
        (3, "M2", None, "2023/12/1 1:00:00", 1.0),
        (4, "M2", None, "N/A", 1.0),
    ], MOVEMENTS)
    ts = dt.datetime(2024, 6, 20)

    def msg(offset, body, when=ts):
        return (0, offset, when, None, '{"type":"insert","table":"material_quantity","data":%s}' % body)

    env = spark.createDataFrame([
        # id 3 re-sent with a later month: it leaves 2023/12, which empties.
        msg(0, '{"id":3,"item_cd":"M2","insert_datetime":"2024/2/1 1:00:00","quantity":7}'),
        # Two versions of id 5; the later message position wins.
        msg(1, '{"id":5,"item_cd":"M3","insert_datetime":"2019/3/1 1:00:00","quantity":1}'),
        msg(2, '{"id":5,"item_cd":"M3","insert_datetime":"2019/4/1 1:00:00","quantity":2}'),
        msg(3, '{"id":6,"item_cd":"M3","insert_datetime":"2019/4/1 1:00:00","quantity":"x"}'),
        (0, 4, ts, None, '{"type":"update","table":"material_quantity","data":{"id":1,"item_cd":"M1",'
                         '"insert_datetime":"2024/3/1 1:00:00","quantity":9}}'),
        (0, 5, ts, None, '{truncated'),
    ], ENVELOPES)
    run = new_run_dir(spark, "merge-move")
    history, rejects = f"{run}/history", f"{run}/rejects"
    ingest.store_history(spark, history, ingest.history_from_movements(moves))
    for _ in range(2):
        ingest.merge_message_batch(spark, env, history, rejects)
        got = _as_dict(ingest.read_history(spark, history))
        assert got == {
            1: ("M1", "bolt", "2024/1/5 10:00:00", "2024/01", 3.0),
            2: ("M1", "bolt", "2024/1/6 10:00:00", "2024/01", 4.0),
            3: ("M2", None, "2024/2/1 1:00:00", "2024/02", 7.0),
            5: ("M3", None, "2019/4/1 1:00:00", "2019/04", 2.0),
        }
        months = {r.insert_month for r in ingest.read_history(spark, history).collect()}
        assert "2023/12" not in months
        # The old month of id 3 has no folder in force any more.
        assert not [f for f in live_folders(spark, history) if "month=2023-12-01" in f]
        assert {(r.kafka_offset, r.reason) for r in ingest.read_rejects(spark, rejects).collect()} == {
            (3, "bad_quantity"), (5, "bad_json")}


def test_report_from_merge_without_messages_equals_report(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    # The same tables with the message table cut to its non-movement messages.
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for name in ("material_movements", "material_stock"):
        os.symlink(os.path.join(tables, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    env = spark.read.parquet(os.path.join(tables, "cdc_envelopes.parquet"))
    env.where(~env.value.contains('"material_quantity"')).write.parquet(os.path.join(folder, "cdc_envelopes.parquet"))
    merged = jobs.cdc_to_report(spark, folder)
    plain = jobs.safety_stock_report(spark, folder)
    assert merged.count() == plain.count()
    assert merged.exceptAll(plain).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_movements_split_into_history_and_quarantine(spark, data_root, folder):
    from stockchain.operators.history import movement_validation
    tables = os.path.join(data_root, folder)
    movements = spark.read.parquet(os.path.join(tables, "material_movements.parquet"))
    run = new_run_dir(spark, "load-test")
    counts = ingest.load_landed_movements(spark, movements, f"{run}/history", f"{run}/quarantine")
    classified = movement_validation(movements)
    want = {r.reason: r["count"] for r in classified.where("not valid").groupBy("reason").count().collect()}
    assert {r.reason: r["count"] for r in counts.collect()} == want
    valid_ids = {r.id for r in classified.where("valid").collect()}
    assert {r.id for r in ingest.read_history(spark, f"{run}/history").collect()} == valid_ids
    got = sorted(map(tuple, jobs.movement_validation(spark, tables).collect()), key=repr)
    assert got == sorted(map(tuple, classified.collect()), key=repr)


def test_bucket_count_grows_with_size():
    assert ingest.bucket_count(0) == 1
    assert ingest.bucket_count(ingest.BUCKET_MONTHS * ingest.BUCKET_TARGET_BYTES) == 1
    assert ingest.bucket_count(ingest.BUCKET_MONTHS * ingest.BUCKET_TARGET_BYTES * 5) == 8
    assert ingest.bucket_count(10 ** 18) == ingest.MAX_BUCKETS


def test_merge_into_bucketed_history(spark, data_root):
    tables = os.path.join(data_root, "odd")
    movements = pd.read_parquet(os.path.join(tables, "material_movements.parquet"))
    envelopes = pd.read_parquet(os.path.join(tables, "cdc_envelopes.parquet"))
    want, _ = _brute_merge(movements, envelopes)
    run = new_run_dir(spark, "bucket-test")
    history = f"{run}/history"
    ingest.store_history(spark, history, ingest.history_from_movements(
        spark.read.parquet(os.path.join(tables, "material_movements.parquet"))), buckets=4)
    assert ingest.stored_bucket_count(spark, history) == 4
    ingest.merge_message_batch(spark, spark.read.parquet(os.path.join(tables, "cdc_envelopes.parquet")),
                               history, f"{run}/rejects")
    assert _as_dict(ingest.read_history(spark, history)) == want
    assert ingest.stored_bucket_count(spark, history) == 4


def test_only_buckets_of_new_ids_are_searched(spark):
    path = f"{new_run_dir(spark, 'pruned-test')}/history"
    months = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    rows = spark.createDataFrame([(i, "a", None, "2024/1/1 0:00:00", 1.0, None, None, None, months[i % 3])
                                  for i in range(40)],
                                 ingest.STORED_HISTORY[:-1])
    ingest.upsert_history(spark, path, rows.where("id < 3"), buckets=8)
    assert ingest.stored_bucket_count(spark, path) == 8
    ingest.upsert_history(spark, path, rows)
    ingest.upsert_history(spark, path, rows)
    stored = read_stored(spark, path, ingest.STORED_HISTORY)
    assert sorted(r.id for r in stored.select("id").collect()) == list(range(40))

    found = in_partitions(stored, ingest.HISTORY_PARTITIONS, [(months[0], 2), (months[1], 5)], ["id_bucket"])
    read = {f.split("id_bucket=")[1].split("/")[0] for f in
            (r[0] for r in found.select(F.input_file_name()).distinct().collect())}
    assert read == {"2", "5"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "id_bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
