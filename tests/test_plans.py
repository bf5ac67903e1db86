"""Physical plans of the main jobs: pruned scans, no Python, no cross product."""

import os

from stockchain import jobs
from stockchain.plans import ingest
from stockchain.sources import parquet as src


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for job in (jobs.safety_stock_report, jobs.safety_stock_report_corrected):
        plan = _plan(job(spark, tables))
        assert "Python" not in plan and "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan
        scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
        movement_scans = [s for s in scans if "material_movements" in s]
        # The movements are read once, with the null-quantity filter in the scan.
        assert len(movement_scans) == 1
        assert "IsNotNull(quantity)" in movement_scans[0]
        stock_scans = [s for s in scans if "material_stock" in s]
        assert len(stock_scans) == 1 and "IsNotNull(current_stock)" in stock_scans[0]


def test_routing_parses_each_message_once(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = jobs.movement_decode(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    # One generator per step evaluated once: the envelope parse, its decoded
    # fields and the routed payload parse.
    assert plan.count("Generate explode") == 3
    assert "Python" not in plan
    _, decoded = ingest.route_and_decode(src.envelopes(spark, tables))
    rows = ingest.history_from_messages(decoded)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # In the merge the routing decision is evaluated once as well.
    assert plan.count("Generate explode") == 3


def test_dormant_stock_prunes_columns(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.dormant_stock(spark, tables))
    movement_scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "material_movements" in line]
    assert len(movement_scan) == 1
    assert "item_desc" not in movement_scan[0] and "id#" not in movement_scan[0]
