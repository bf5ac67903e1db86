"""Column functions against hand-worked values and brute force."""

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockchain.functions.grid import bin_width, top_state
from stockchain.functions.labels import list_label, list_labels_at_most, observation_label
from stockchain.functions.percent import percent_text, rounded_ratio_milli
from stockchain.functions.timeparse import movement_month


def _obs(i):
    return "Z" * (i // 26) + chr(65 + i % 26)


def _list(i):
    return chr(65 + i % 26) * (i // 26 + 1)


def test_grid_boundaries(spark):
    peaks = [0.0, 9.0, 9.5, 1200.0, 1200.1, 12000.0, 12001.0, 120000.0, 120001.0]
    df = spark.createDataFrame([(p,) for p in peaks], "peak double")
    widths = df.select("peak", bin_width(F.col("peak")).alias("w"))
    got = [(r.w, r.n) for r in widths.select("w", top_state(F.col("peak"), F.col("w")).alias("n")).collect()]
    assert got == [(10, 0), (10, 0), (10, 1), (10, 120), (100, 12), (100, 120), (1000, 12),
                   (1000, 120), (10000, 12)]


def test_labels(spark):
    idx = [0, 25, 26, 27, 51, 52, 120]
    df = spark.createDataFrame([(i,) for i in idx], "i long")
    rows = df.select(observation_label(F.col("i")).alias("o"), list_label(F.col("i")).alias("l")).collect()
    assert [r.o for r in rows] == ["A", "Z", "ZA", "ZB", "ZZ", "ZZA", "ZZZZQ"]
    assert [r.l for r in rows] == ["A", "Z", "AA", "BB", "ZZ", "AAA", "QQQQQ"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(0, 400)), min_size=1, max_size=40))
def test_list_labels_at_most_matches_brute_force(spark, pairs):
    cases = [(n, s % (n + 1)) for n, s in pairs]
    df = spark.createDataFrame(cases, "n long, s long")
    got = [r.c for r in df.select(list_labels_at_most(F.col("n"), F.col("s")).alias("c")).collect()]
    want = [sum(1 for i in range(n + 1) if _list(i).encode() <= _obs(s).encode()) for n, s in cases]
    assert got == want


def test_observation_labels_sort_like_indices():
    labels = [_obs(i) for i in range(2000)]
    assert labels == sorted(labels)


def test_rounded_ratio(spark):
    cases = [(a, b) for a in range(0, 60) for b in range(1, 60)]
    df = spark.createDataFrame(cases, "a long, b long")
    got = [r.m for r in df.select(rounded_ratio_milli(F.col("a"), F.col("b")).alias("m")).collect()]
    from decimal import ROUND_HALF_UP, Decimal
    want = [int((Decimal(a) / Decimal(b) * 1000).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for a, b in cases]
    assert got == want


def test_percent_text(spark):
    values = [0.666, 1.0, 1.028, 0.0, 0.0005, 1.333, None, 0.5, 9.999]
    df = spark.createDataFrame([(v,) for v in values], "c double")
    got = [r.p for r in df.select(percent_text(F.col("c")).alias("p")).collect()]
    assert got == ["66.6%", "100.0%", "102.8%", "0.0%", "0.05%", "133.3%", "9999%", "50.0%", "999.9%"]


def test_movement_month(spark):
    texts = {
        "2018/9/27 9:07:51": dt.date(2018, 9, 1),
        "2018/09/27 09:07:51": dt.date(2018, 9, 1),
        "2018-09-27 09:07:51": dt.date(2018, 9, 1),
        "2024/2/29 0:0:0": dt.date(2024, 2, 1),
        "2021/2/30 1:00:00": None,
        "2018/9/27": None,
        "2018/9/27 25:61:00": None,
        "0000-00-00 00:00:00": None,
        "N/A": None,
        "": None,
        " 2018/9/27 9:07:51": None,
        "2018/9/27 9:07:51 ": None,
        "2018/9-27 9:07:51": None,
        "18/9/27 9:07:51": None,
        "2018/009/27 9:07:51": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in texts], "t string")
    got = {r.t: r.m for r in df.select("t", movement_month(F.col("t")).alias("m")).collect()}
    assert got == texts


def test_jdbc_arguments_are_checked(spark):
    from stockchain.sources import jdbc
    df = spark.createDataFrame([("M1", 1.0)], "item_cd string, current_stock double")
    with pytest.raises(ValueError):
        jdbc.write_table(df, "jdbc:none", "t", "upsert", {})
    with pytest.raises(ValueError):
        jdbc.read_partitioned(spark, "jdbc:none", "t", [], {})
    typed = jdbc.stock_rows(spark.createDataFrame([("M1", "2.5", "2024-06-30 10:00:00")],
                                                  "item_cd string, current_stock string, updated_at string"))
    assert [tuple(r) for r in typed.collect()][0][:2] == ("M1", 2.5)


def test_command_line_runs_a_job(spark, data_root, scratch):
    from stockchain.__main__ import main
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "snapshot")
    main(["stock_snapshot", "--tables", tables, "--out", out])
    stock = spark.read.parquet(os.path.join(tables, "material_stock.parquet"))
    want = stock.where("current_stock IS NOT NULL").select("item_cd").distinct().count()
    assert spark.read.parquet(out).count() == want
    with pytest.raises(SystemExit):
        main(["stock_snapshot", "--tables", tables, "--show", "1", "--as-of", "2024-06-30"])
