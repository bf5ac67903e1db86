"""The model tables are built without gathering a table or holding the cells of the matrix."""

import pytest

from stockchain.config import ModelConfig
from stockchain.operators import markov, states
from stockchain.plans import model_tables
from stockchain.plans.report import model_frames
from stockchain.sources.workdir import new_run_dir


@pytest.fixture(scope="module")
def movements(spark):
    """Movements made up for the test: 3 items, one with 41 states."""
    return spark.sql("""
        select id, concat('m', id % 3) item_cd, 'part' item_desc, quantity,
               date_format(add_months(date'2024-06-01', -cast(id div 3 as int)), 'yyyy-MM-dd 00:00:00') insert_datetime
        from (select id, cast(if(id % 3 = 0, id * 37 % 401, id % 29) as double) quantity from range(120))""")


@pytest.fixture(scope="module")
def folder(spark, movements):
    path = new_run_dir(spark, "model-plans")
    model_tables.build_model_tables(spark, movements, ModelConfig(), path)
    return path


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _above_cells(df):
    """The plan's steps that work on the exploded cells."""
    lines = _plan(df).split("\n")
    return "\n".join(lines[:next(i for i, line in enumerate(lines) if "posexplode" in line)])


def test_stored_cells_are_not_broadcast(spark, folder):
    matrix = markov.transition_matrix(model_tables.read_transition_counts(spark, folder),
                                      model_tables.read_state_counts(spark, folder))
    assert "Broadcast" not in _plan(matrix)
    assert matrix.count() == model_tables.read_transition_counts(spark, folder).count() > 1000


def test_tables_of_one_row_per_item_are_not_broadcast(spark, folder, movements):
    frames = model_frames(movements, ModelConfig())
    assert "Broadcast" not in _plan(states.demand_states(frames.classified, frames.descriptions))
    stored = model_tables.read_demand_states(spark, folder)
    assert "Broadcast" not in _plan(model_tables.state_counts_from_states(stored))


def test_cells_are_counted_without_holding_them(spark, folder):
    counts = model_tables.transition_counts_from_states(model_tables.read_demand_states(spark, folder))
    steps = _above_cells(counts)
    assert not any(step in steps for step in ("Aggregate", "Sort", "Exchange"))


def test_counts_by_label_text(spark):
    # Made up: states 0..27, where state 26 is observed as ZA and listed as AA.
    transitions = spark.createDataFrame([("a", 0, 1), ("a", 0, 1), ("a", 1, 26), ("a", 26, 25)],
                                        "item_cd string, from_index long, to_index long")
    grid = spark.createDataFrame([("a", 27)], "item_cd string, top_state long")
    rows = markov.transition_counts(transitions, grid).collect()
    counts = {(r.status_head, r.status_tail): r["count"] for r in rows}
    assert len(rows) == len(counts) == 28 * 28 + 2
    assert {pair: n for pair, n in counts.items() if n != 1} == {("A", "B"): 3}
    assert counts["B", "ZA"] == counts["ZA", "Z"] == counts["B", "AA"] == 1


def test_matrix_streams_over_its_cells(movements):
    frames = model_frames(movements, ModelConfig())
    grid = states.state_grid(frames.series.groupBy("item_cd").agg({"quantity": "max"})
                             .withColumnRenamed("max(quantity)", "peak"))
    pairs = markov.transition_counts(markov.state_transitions(frames.classified), grid)
    rows = markov.state_counts(markov.origin_states(frames.classified), states.state_space(grid), grid)
    steps = _above_cells(markov.transition_matrix(pairs, rows))
    assert "ShuffledHashJoin" in steps
    assert not any(step in steps for step in ("Aggregate", "Sort", "Exchange"))
