"""Stock planning and backtests: hand-worked values and their laws."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockchain.config import CORRECTED, ModelConfig
from stockchain.operators import backtest, planning
from stockchain.operators.coverage import corrected_coverage, stock_position, stock_snapshot
from stockchain.plans.report import model_frames
from stockchain.schemas import MOVEMENTS, STOCK

# 33 months without demand, then states B, C, A, B at a bin width of 10.
SERIES = [("2022/3/5 10:00:00", 12.0), ("2022/4/5 10:00:00", 25.0), ("2022/5/5 10:00:00", 8.0),
          ("2022/6/5 10:00:00", 14.0)]


@pytest.fixture(scope="module")
def movements(spark):
    rows = [(i, "M1", "bolt", *row) for i, row in enumerate(SERIES)]
    return spark.createDataFrame([*rows, rows[0], (9, "M1", "bolt", "2022/7/3 1:00:00", 15.0),
                                  (10, "M2", None, "2022/7/3 1:00:00", 7.0)], MOVEMENTS)


@pytest.fixture(scope="module")
def position(spark, movements):
    frames = model_frames(movements, ModelConfig(as_of="2022-06-30", mode=CORRECTED))
    stock = spark.createDataFrame([("M1", 15.0, None)], STOCK)
    return stock_position(frames.summary, stock_snapshot(stock)).cache()


@pytest.mark.parametrize("months,coverage", [(1, 0.5), (2, 0.305743), (3, 0.277757)])
def test_lead_time(position, months, coverage):
    assert planning.lead_time_coverage(position, months).first().coverage == pytest.approx(coverage, abs=5e-7)


def test_one_month_is_plain_coverage(position):
    plain = corrected_coverage(position).first().coverage
    assert round(planning.lead_time_coverage(position, 1).first().coverage, 3) == plain


def test_chance_within_adds_up_all_paths():
    rng = np.random.default_rng(5)
    for top, length, months in [(0, 3, 2), (2, 0, 3), (3, 20, 3), (4, 6, 4)]:
        chain = rng.integers(0, top + 1, length + 1)
        cells = np.ones((top + 1, top + 1))
        np.add.at(cells, (chain[:-1], chain[1:]), 1)
        cells /= cells.sum(axis=1, keepdims=True)
        start, before = int(chain[-1]), 0.0
        for budget in range(top * months + 2):
            want = sum(np.prod([cells[a, b] for a, b in zip((start, *path), path)])
                       for path in itertools.product(range(top + 1), repeat=months) if sum(path) <= budget)
            got = planning.chance_within(chain[:-1], chain[1:], top, start, budget, months)
            assert got == pytest.approx(want) and got >= before - 1e-12
            before = got


@pytest.mark.parametrize("target,index,stock,missing", [(0.95, 2, 30, 15.0), (0.5, 1, 20, 5.0), (0.05, 0, 10, 0.0),
                                                        (1, 2, 30, 15.0)])
def test_replenishment(position, target, index, stock, missing):
    row = planning.replenishment_plan(position, target).first()
    assert (row.needed_index, row.needed_stock, row.shortfall, row.item_desc) == (index, stock, missing, "bolt")


def test_targets_and_lead_times_out_of_range(position):
    for target in (0, 1.01):
        with pytest.raises(ValueError):
            planning.replenishment_plan(position, target)
    with pytest.raises(ValueError):
        planning.lead_time_coverage(position, 0)


def test_forecast_skill_of_one_month(movements):
    models = backtest.past_models(movements, ModelConfig(as_of="2022-07-31", mode=CORRECTED), 1)
    row = backtest.forecast_skill(models).collect()
    # M2 first moved in July, after the only origin month.
    assert [(r.item_cd, r.months) for r in row] == [("M1", 1)]
    assert row[0].chain_error == pytest.approx(3.125) and row[0].frequency_error == pytest.approx(7.68125)


def test_past_months_do_not_depend_on_later_ones(movements):
    def rows(months, moves):
        models = backtest.past_models(moves, ModelConfig(as_of="2022-07-31", mode=CORRECTED), months)
        return {(r.item_cd, r.origin_month): r for r in backtest.forecast_backtest(models).collect()}

    few, many = rows(2, movements), rows(5, movements)
    assert {k: many[k] for k in few} == few
    earlier = rows(5, movements.where(~F.col("insert_datetime").startswith("2022/7")))
    changed = {k[1].isoformat() for k, row in many.items() if earlier[k] != row}
    assert changed == {"2022-06-01"}


def test_change_point(spark):
    config = ModelConfig(as_of="2022-06-30")
    rows = [(i, "M1", None, *row) for i, row in enumerate(SERIES)] + [(9, "M2", None, "2022/6/1 0:00:00", 0.0)]
    series = model_frames(spark.createDataFrame(rows, MOVEMENTS), config).series
    got = {r.item_cd: r for r in backtest.demand_change_points(series).collect()}
    shift = got["M1"]
    assert (shift.statistic, shift.change_month.isoformat(), shift.mean_before, shift.mean_after) == (
        132, "2022-03-01", 0.0, 14.75)
    assert shift.p_value == pytest.approx(0.26808, abs=5e-6)
    assert tuple(got["M2"])[1:] == (None, 0, 1.0, None, None)
