"""Odd amounts, large grids, time zones, broken messages and tables stored as folders; all rows are made up."""

import math
import os

import pytest
from pyspark.sql import functions as F

from stockchain import jobs
from stockchain.functions.calendar import calendar_columns
from stockchain.operators import cdc, series


def test_monthly_sums_keep_tiny_amounts_and_nan(spark):
    rows = [("a", 4e-7), ("a", 4e-7), ("b", 1.0), ("b", float("nan")), ("c", 0.1), ("c", 0.2)]
    history = spark.createDataFrame(rows, "item_cd string, quantity double").withColumn("month", F.lit("2024-01-01"))
    sums = {r["item_cd"]: r["quantity"] for r in series.monthly_demand(history).collect()}
    assert sums["a"] == 8e-7 and sums["c"] == 0.3 and math.isnan(sums["b"])


def test_only_the_pair_listing_is_limited(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    assert jobs.transition_counts(spark, tables, max_states=1).count() == jobs.transition_counts(spark, tables).count()
    assert jobs.transition_matrix_corrected(spark, tables, max_states=1).count() > 0
    with pytest.raises(Exception, match=r"item \S+ has \d+ demand states, above the limit of 1"):
        jobs.state_pair_grid(spark, tables, max_states=1).collect()


@pytest.mark.parametrize("zone", ["America/New_York", "America/Sao_Paulo"])
def test_calendar_ignores_the_session_time_zone(spark, zone):
    def run():
        times = spark.sql("""SELECT * FROM VALUES (TIMESTAMP_NTZ'2024-03-10 02:30:00'),
                             (TIMESTAMP_NTZ'2018-11-04 00:10:05.5'), (NULL) AS t(ts)""")
        return calendar_columns(times).select(*[F.col(c).cast("string") for c in calendar_columns(times).columns]).collect()
    want = run()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert run() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_after_the_object_is_bad_json(spark):
    good = '{"type": "insert", "table": "t", "data": {"a": 1}}'
    values = [good, f" {good} ", f"{good} garbage", good + good, f"{good}, 1", f'{good}, "#end"', "[1]", "{", "", None]
    rows = spark.createDataFrame(list(enumerate(values)), "kafka_offset long, value string").select(
        F.lit(0).alias("kafka_partition"), "kafka_offset", F.lit(None).cast("timestamp").alias("kafka_ts"), "value")
    parsed = {r["kafka_offset"]: r["parsed"] for r in cdc.cdc_decode(rows).collect()}
    assert [i for i, ok in parsed.items() if ok] == [0, 1]


def test_streams_read_a_table_of_several_files(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{source}/cdc_envelopes.parquet").repartition(3).write.parquet(f"{scratch}/cdc_envelopes.parquet")
    routed = jobs.stream_cdc_router(spark, scratch)
    assert sorted(map(tuple, routed.select("kafka_partition", "kafka_offset", "topic").collect())) == sorted(
        map(tuple, jobs.cdc_topic_route(spark, source).select("kafka_partition", "kafka_offset", "topic").collect()))
