"""Stored tables: the staged model build, the backup upsert and publishing."""

import os

import pytest
from pyspark.sql import functions as F

from stockchain import jobs
from stockchain.config import ModelConfig
from stockchain.plans import model_tables, publish
from stockchain.schemas import BACKUP_COLUMNS
from stockchain.sources import parquet as src
from stockchain.sources import versions
from stockchain.sources.tables import _settled, read_stored, replace_table, upsert_partitioned
from stockchain.sources.workdir import new_run_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_model_build_matches_one_plan_and_replaces(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    assert _rows(jobs.markov_model_build(spark, tables)) == _rows(jobs.transition_matrix(spark, tables))
    assert _rows(jobs.model_table_scan(spark, tables)) == _rows(jobs.transition_counts(spark, tables))

    # A second build into the same folder, with a shorter history, leaves no
    # cell of the first build behind.
    folder = new_run_dir(spark, "model-test")
    movements = src.movements(spark, tables)
    model_tables.build_model_tables(spark, movements, ModelConfig(), folder)
    short = ModelConfig(as_of="2022-06-30", history_months=12, fill_months=6)
    matrix = model_tables.build_model_tables(spark, movements, short, folder)
    assert _rows(matrix) == _rows(jobs.transition_matrix(spark, tables, as_of="2022-06-30", history_months=12,
                                                         fill_months=6))
    stored_states = model_tables.read_demand_states(spark, folder)
    assert _rows(stored_states) == _rows(jobs.demand_states(spark, tables, as_of="2022-06-30", history_months=12,
                                                            fill_months=6))


def test_reading_a_missing_table_fails(spark):
    with pytest.raises(FileNotFoundError):
        model_tables.read_state_counts(spark, new_run_dir(spark, "missing"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_sink_matches_keyed_replace(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    old = {(r.item_cd, r.insert_date): tuple(r) for r in src.backup(spark, tables).select(*BACKUP_COLUMNS).collect()}
    new = {(r.item_cd, r.insert_date): tuple(r)
           for r in jobs.safety_stock_report(spark, tables).select(*BACKUP_COLUMNS).collect()}
    want = sorted({**old, **new}.values(), key=repr)
    assert _rows(jobs.upsert_sink(spark, tables)) == want


def test_publish_twice_changes_nothing(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    report = jobs.safety_stock_report(spark, tables)
    run = new_run_dir(spark, "publish-test")
    backup = f"{run}/backup"
    replace_table(src.backup(spark, tables).select(*BACKUP_COLUMNS), backup, ["insert_date"])
    # The serving table holds stale rows that publishing must replace.
    replace_table(report.limit(3), f"{run}/serving")
    served = publish.publish_report(spark, report, f"{run}/serving", backup, preview_rows=2)
    first_backup = _rows(publish.read_backup(spark, backup))
    assert _rows(served) == _rows(report)
    assert first_backup == _rows(jobs.upsert_sink(spark, tables))
    served = publish.publish_report(spark, report, f"{run}/serving", backup, preview_rows=0)
    assert _rows(served) == _rows(report)
    assert _rows(publish.read_backup(spark, backup)) == first_backup
    assert _rows(jobs.report_publish(spark, tables, preview_rows=0)) == _rows(report)


def test_readers_see_all_of_an_upsert_or_nothing(spark, monkeypatch):
    path = new_run_dir(spark, "whole-test")
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, None, 3)], "id long, part string, v int")
    schema = rows.schema

    def upsert(new):
        upsert_partitioned(spark, path, spark.createDataFrame(new, schema), ["id"], ["part"],
                           F.struct(F.lit(1)), F.struct(F.lit(0)))

    replace_table(rows, path, ["part"])
    before = read_stored(spark, path, schema)
    upsert([(1, "b", 10), (4, "c/d", 4)])
    # A query from before the merge still reads its own version: id 1 is in one part, never in two or none.
    assert _rows(before) == _rows(rows)
    after = [(1, "b", 10), (2, "b", 2), (3, None, 3), (4, "c/d", 4)]
    assert _rows(read_stored(spark, path, schema)) == sorted(after, key=repr)
    assert len(versions.outdated_folders(spark, path)) == 2

    def stop(*_):
        raise InterruptedError
    with monkeypatch.context() as patch:
        patch.setattr(versions, "_put_in_force", stop)
        with pytest.raises(InterruptedError):
            upsert([(2, "a", 20), (3, "a", 30)])
    assert _rows(read_stored(spark, path, schema)) == sorted(after, key=repr)
    upsert([(3, "a", 30)])
    assert _rows(read_stored(spark, path, schema)) == sorted([*after[:2], (3, "a", 30), after[3]], key=repr)
    upsert([])
    assert read_stored(spark, path, schema).count() == 4


def test_merge_shuffles_stored_rows_once(spark):
    # Made-up rows: key 1 comes in again from part a to b, key 2 is older than the stored row.
    old = spark.createDataFrame([(1, "a", "old"), (2, "a", "old"), (3, "a", "old")], "id long, part string, text string")
    new = spark.createDataFrame([(1, "b", "new"), (2, "b", "new"), (4, "b", "new")], old.schema)
    held = spark.createDataFrame([("a", 1, False), ("a", 2, True)], "part string, id long, stays boolean")
    merged = _settled(old, new, held, ["id"], ["part", "id"])
    assert _rows(merged) == [(1, "b", "new"), (2, "a", "old"), (3, "a", "old"), (4, "b", "new")]
    lines = merged._jdf.queryExecution().executedPlan().toString().split("\n")
    above_union = lines[:next(i for i, line in enumerate(lines) if "Union" in line)]
    assert [("rangepartitioning" in line) for line in above_union if "Exchange" in line] == [True]


def test_upsert_by_rank_over_partitions(spark):
    # Made-up rows: (id, part, v).
    path, schema = f"{new_run_dir(spark, 'upsert-rank')}/table", "id long, part string, v long"
    rank = F.struct("v")
    for batch in ([(1, "a", 5), (2, "a", 5), (3, "c", 5)], [(1, "b", 6), (2, "b", 4), (4, "b", 1)]):
        for _ in range(2):
            upsert_partitioned(spark, path, spark.createDataFrame(batch, schema), ["id"], ["part"], rank, rank)
    stored = read_stored(spark, path, spark.createDataFrame([], schema).schema)
    assert _rows(stored) == [(1, "b", 6), (2, "a", 5), (3, "c", 5), (4, "b", 1)]


def test_partitioned_table_is_computed_once(spark):
    # One partition holds most rows; others are null, or hold equal rows.
    rows = [(i, 1) for i in range(500)] + [(1, 2), (1, 2), (None, 3), (5, None)]
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    path = f"{new_run_dir(spark, 'once-test')}/table"
    df = spark.createDataFrame(rows, "id long, part int")
    replace_table(df.mapInArrow(counted, df.schema), path, ["part"])
    assert computed.value == len(rows)
    assert _rows(read_stored(spark, path, df.schema)) == sorted(rows, key=repr)
    replace_table(df.limit(0), path, ["part"])
    assert _rows(read_stored(spark, path, df.schema)) == []


@pytest.mark.parametrize("limit, sampled", [("10MB", False), ("-1", True)])
def test_few_replaced_rows_need_no_sample_of_the_table(spark, monkeypatch, limit, sampled):
    # Key 1 moves to part b, key 2 is older than its stored row, key 4 is new; a stored row has no key.
    path, schema, rank = f"{new_run_dir(spark, 'few-replaced')}/table", "id long, part string, v long", F.struct("v")
    stored = [(1, "a", 5), (2, "a", 5), (3, "b", 5), (None, "a", 5)]
    replace_table(spark.createDataFrame(stored, schema), path, ["part"])
    plans = []

    def write(rows, *where):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        versions.write_version(rows, *where)
    monkeypatch.setattr("stockchain.sources.tables.write_version", write)
    batch = spark.createDataFrame([(1, "b", 6), (1, "a", 5), (2, "b", 4), (4, "b", 1), (4, "b", 1)], schema)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        for _ in range(2):
            upsert_partitioned(spark, path, batch, ["id"], ["part"], rank, rank, unique=True)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert _rows(read_stored(spark, path, batch.schema)) == sorted(
        [(1, "b", 6), (2, "a", 5), (3, "b", 5), (4, "b", 1), (None, "a", 5)], key=repr)
    assert ["rangepartitioning" in plan for plan in plans] == [sampled, sampled]
