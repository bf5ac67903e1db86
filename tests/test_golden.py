"""Hand-worked report cases, in both arithmetics."""

import pytest
from pyspark.sql import functions as F

from stockchain.config import ModelConfig
from stockchain.operators.coverage import dormant_stock, stock_snapshot
from stockchain.plans.report import safety_stock_report
from stockchain.schemas import MOVEMENTS, STOCK

AS_OF = "2022-06-30"

SERIES_M1 = [("2022/3/5 10:00:00", 5.0), ("2022/03/20 08:30:00", 7.0), ("2022-04-02 00:00:00", 25.0),
             ("2022/5/9 9:09:09", 8.0), ("2022/6/30 23:59:59", 14.0)]

ITEMS = {
    "M1": SERIES_M1,
    "M2": SERIES_M1,
    "M3": SERIES_M1,
    "M4": [("2022/6/1 0:00:00", 4.0)],
    "M5": [("2022/6/15 12:00:00", 265.0)],
    "M6": [("2022/5/15 12:00:00", 265.0)],
    "M7": [("2016/11/30 12:00:00", 999.0), ("2016/12/1 0:00:00", 15.0), ("2022/7/1 0:00:00", 999.0)],
}
STOCK_ROWS = {"M1": 15.0, "M3": 30.0, "M4": 3.0, "M5": 100.0, "M6": 15.0, "M7": 5.0, "M8": 40.0}

EXPECTED = {
    # item: (current state, stock state, compat, corrected)
    "M1": ("B", "B", "66.6%", "50.0%"),
    "M2": ("B", None, "133.3%", "0.0%"),
    "M3": ("B", "C", "133.3%", "100.0%"),
    "M4": ("A", "A", "102.8%", "100.0%"),
    "M5": ("ZA", "K", "9999%", "40.7%"),
    "M6": ("A", "B", "60.6%", "58.1%"),
    "M7": ("A", "A", "100.0%", "97.4%"),
}


@pytest.fixture(scope="module")
def inputs(spark):
    rows, next_id = [], 1
    for item, series in ITEMS.items():
        for text, qty in series:
            rows.append((next_id, item, f"part {item}", text, qty))
            next_id += 1
    # Odd rows: an exact copy of a movement, an impossible date, a missing
    # quantity and a date without time; none may change the result.
    rows.append(rows[0])
    rows.append((900, "M1", "part M1", "2022/2/30 1:00:00", 500.0))
    rows.append((901, "M1", "part M1", "2022/6/3 1:00:00", None))
    rows.append((902, "M1", "part M1", "2022/6/3", 500.0))
    movements = spark.createDataFrame(rows, MOVEMENTS)
    stock = spark.createDataFrame([(k, v, None) for k, v in STOCK_ROWS.items()], STOCK)
    return movements, stock


@pytest.mark.parametrize("mode,column", [("compat", 2), ("corrected", 3)])
def test_golden_report(spark, inputs, mode, column):
    movements, stock = inputs
    report = safety_stock_report(movements, stock, ModelConfig(as_of=AS_OF, mode=mode))
    got = {r.item_cd: r for r in report.collect()}
    assert set(got) == set(EXPECTED)
    for item, expected in EXPECTED.items():
        row = got[item]
        assert (row.currentStatusX, row.inventoryStatusY) == expected[:2], item
        assert row.probability == expected[column], (item, row.probability)
        assert row.insert_date == AS_OF
    assert got["M3"].out_of_range and not got["M1"].out_of_range
    assert got["M2"].stock_missing and got["M2"].inventory == 0.0 and got["M2"].inventoryUpper == 0.0
    assert got["M7"].maxQuantity == 15.0


def test_golden_report_details(spark, inputs):
    movements, stock = inputs
    report = safety_stock_report(movements, stock, ModelConfig(as_of=AS_OF))
    m1 = report.where(F.col("item_cd") == "M1").first()
    assert m1.coverage == pytest.approx(0.666)
    assert (m1.maxQuantity, m1.currentQuantity, m1.currentUpper, m1.inventoryUpper) == (25.0, 14.0, 20.0, 20.0)
    assert m1.demand == 100.0 and m1.item_desc == "part M1"
    m5 = report.where(F.col("item_cd") == "M5").first()
    assert m5.coverage is None


def test_dormant_item(spark, inputs):
    movements, stock = inputs
    dormant = dormant_stock(stock_snapshot(stock), movements, ModelConfig(as_of=AS_OF))
    assert [r.item_cd for r in dormant.collect()] == ["M8"]
