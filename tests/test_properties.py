"""Properties of the model on small generated movement histories."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockchain.config import CORRECTED, ModelConfig
from stockchain.operators import markov, series
from stockchain.operators.states import state_grid
from stockchain.plans import report as rpt
from stockchain.schemas import MOVEMENTS, STOCK

CONFIG = ModelConfig(as_of="2024-06-30", mode=CORRECTED)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Generated movements: per item a list of (months back from June 2024, quantity).
movement_lists = st.lists(st.tuples(st.integers(0, 70), st.integers(-5, 40_000).map(lambda q: q / 4)),
                          min_size=1, max_size=25)
items = st.dictionaries(st.sampled_from(["A-1", "B-2", "C-3"]), movement_lists, min_size=1, max_size=3)


def _time(back):
    total = 2024 * 12 + 5 - back
    return f"{total // 12}/{total % 12 + 1}/3 7:05:09"


def _movements(spark, generated):
    rows, next_id = [], 1
    for item, moves in generated.items():
        for back, qty in moves:
            rows.append((next_id, item, f"desc {item}", _time(back), qty))
            next_id += 1
    return spark.createDataFrame(rows, MOVEMENTS)


@SETTINGS
@given(generated=items)
def test_series_and_chain_properties(spark, generated):
    frames = rpt.model_frames(_movements(spark, generated), CONFIG)
    # Filling adds zeros only: totals per item are preserved.
    demand = {r.item_cd: r.total for r in frames.demand.groupBy("item_cd").agg(F.sum("quantity").alias("total"))
              .collect()}
    filled = {r.item_cd: r.total for r in frames.series.groupBy("item_cd").agg(F.sum("quantity").alias("total"))
              .collect()}
    assert demand.keys() == filled.keys()
    for item in demand:
        assert abs(demand[item] - filled[item]) < 1e-6
    # Each item has one transition fewer than observations.
    months = {r.item_cd: r[1] for r in frames.series.groupBy("item_cd").count().collect()}
    moves = {r.item_cd: r[1] for r in markov.state_transitions(frames.classified).groupBy("item_cd").count().collect()}
    assert all(moves.get(item, 0) == n - 1 for item, n in months.items())
    # Corrected rows sum to one.
    grid = series.peak_demand(frames.series)
    matrix = markov.transition_matrix_corrected(markov.state_transitions(frames.classified), state_grid(grid))
    sums = matrix.groupBy("item_cd", "from_index").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


@SETTINGS
@given(generated=items, stock_levels=st.lists(st.integers(-10, 2_000_000), min_size=2, max_size=6))
def test_corrected_coverage_is_a_probability_rising_with_stock(spark, generated, stock_levels):
    movements = _movements(spark, generated)
    stamp = dt.datetime(2024, 6, 30)
    levels = sorted(set(stock_levels))
    results = []
    for level in levels:
        stock = spark.createDataFrame([(item, float(level), stamp) for item in generated], STOCK)
        got = {r.item_cd: r.coverage for r in rpt.safety_stock_report(movements, stock, CONFIG).collect()}
        results.append(got)
    for got in results:
        assert all(0.0 <= c <= 1.0 for c in got.values())
    for lower, higher in zip(results, results[1:]):
        assert all(higher[item] >= lower[item] - 1e-12 for item in lower)


@SETTINGS
@given(generated=items, parts=st.integers(1, 7))
def test_report_ignores_row_order_and_partitioning(spark, generated, parts):
    movements = _movements(spark, generated)
    stock = spark.createDataFrame([(item, 1000.0, dt.datetime(2024, 6, 30)) for item in generated], STOCK)
    compat = CONFIG.with_mode("compat")
    plain = sorted(map(tuple, rpt.safety_stock_report(movements, stock, compat).collect()))
    shuffled = movements.repartition(parts).orderBy(F.rand(seed=parts))
    again = sorted(map(tuple, rpt.safety_stock_report(shuffled, stock, compat).collect()))
    assert plain == again
