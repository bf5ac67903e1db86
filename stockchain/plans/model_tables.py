"""The stored model tables, built stage by stage.

The chain is fitted in four stages, each stored as its own table under one
folder so that a later stage can run alone from the stored output of the
stage before it:

1. ``demand_states``: every month of every item's series with its state;
2. ``state_counts``: smoothed departures per state label;
3. ``transition_counts``: add-one smoothed counts per pair of labels;
4. ``transition_matrix``: the compatible transition probabilities.

Stages 2 and 3 start from the stored demand states, stage 4 from the stored
counts.  Every table is replaced, never merged, so cells of an earlier,
larger grid cannot survive a rerun.  Each read uses a fixed schema and fails
when the table does not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockchain.config import ModelConfig
from stockchain.operators import markov, states
from stockchain.plans.report import model_frames
from stockchain.schemas import DEMAND_STATES, STATE_COUNTS, TRANSITION_COUNTS, TRANSITION_MATRIX
from stockchain.sources.tables import read_stored, replace_table

DEMAND_STATES_TABLE = "demand_states"
STATE_COUNTS_TABLE = "state_counts"
TRANSITION_COUNTS_TABLE = "transition_counts"
TRANSITION_MATRIX_TABLE = "transition_matrix"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def _with_successors(demand_states: DataFrame) -> DataFrame:
    """Stored demand states with each row's successor, as ``classify_series``
    gives them: ``month`` (the ``yyyy/MM`` text sorts like the month) plus
    ``next_month``, ``next_index`` and ``next_status``."""
    ordered = Window.partitionBy("item_cd").orderBy("month")
    return (demand_states.select("item_cd", F.col("insert_month").alias("month"), "quantity",
                                 "state_index", "status")
            .withColumn("next_month", F.lead("month").over(ordered))
            .withColumn("next_index", F.lead("state_index").over(ordered))
            .withColumn("next_status", F.lead("status").over(ordered)))


def _grid(demand_states: DataFrame) -> DataFrame:
    return states.state_grid(demand_states.groupBy("item_cd").agg(F.max("quantity").alias("peak")))


def state_counts_from_states(demand_states: DataFrame) -> DataFrame:
    """Stage 2 from a stored demand-state table."""
    grid = _grid(demand_states)
    origins = markov.origin_states(_with_successors(demand_states))
    return markov.state_counts(origins, states.state_space(grid), grid)


def transition_counts_from_states(demand_states: DataFrame) -> DataFrame:
    """Stage 3 from a stored demand-state table."""
    transitions = markov.state_transitions(_with_successors(demand_states))
    return markov.transition_counts(transitions, _grid(demand_states))


def read_demand_states(spark: SparkSession, folder: str) -> DataFrame:
    return read_stored(spark, table_path(folder, DEMAND_STATES_TABLE), DEMAND_STATES)


def read_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_stored(spark, table_path(folder, STATE_COUNTS_TABLE), STATE_COUNTS)


def read_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_stored(spark, table_path(folder, TRANSITION_COUNTS_TABLE), TRANSITION_COUNTS)


def read_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return read_stored(spark, table_path(folder, TRANSITION_MATRIX_TABLE), TRANSITION_MATRIX)


def write_demand_states(spark: SparkSession, movements: DataFrame, config: ModelConfig, folder: str) -> None:
    """Stage 1: classify the monthly series of landed movements and store it."""
    frames = model_frames(movements, config)
    table = states.demand_states(frames.classified, frames.descriptions)
    replace_table(table.select(*DEMAND_STATES.fieldNames()), table_path(folder, DEMAND_STATES_TABLE))


def write_counts(spark: SparkSession, config: ModelConfig, folder: str) -> None:
    """Stages 2 and 3 from the stored demand states."""
    stored = read_demand_states(spark, folder)
    replace_table(state_counts_from_states(stored).select(*STATE_COUNTS.fieldNames()),
                  table_path(folder, STATE_COUNTS_TABLE))
    replace_table(transition_counts_from_states(stored)
                  .select(*TRANSITION_COUNTS.fieldNames()), table_path(folder, TRANSITION_COUNTS_TABLE))


def write_matrix(spark: SparkSession, folder: str) -> None:
    """Stage 4 from the stored counts."""
    matrix = markov.transition_matrix(read_transition_counts(spark, folder), read_state_counts(spark, folder))
    replace_table(matrix.select(*TRANSITION_MATRIX.fieldNames()), table_path(folder, TRANSITION_MATRIX_TABLE))


def build_model_tables(spark: SparkSession, movements: DataFrame, config: ModelConfig, folder: str) -> DataFrame:
    """Run all four stages into ``folder`` and return the stored matrix."""
    write_demand_states(spark, movements, config, folder)
    write_counts(spark, config, folder)
    write_matrix(spark, folder)
    return read_transition_matrix(spark, folder)
