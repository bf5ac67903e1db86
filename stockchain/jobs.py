"""Jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder that holds the input tables
(``material_movements``, ``material_stock``, ``cdc_envelopes``,
``safety_stock_backup`` as Parquet) and returns a lazy ``DataFrame``.
Optional keyword arguments override the model options of ``ModelConfig``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.config import COMPAT, CORRECTED, ModelConfig
from stockchain.functions import calendar as calendar_functions
from stockchain.operators import audit, backtest, cdc, planning, published
from stockchain.operators import coverage as cov
from stockchain.operators import history as hist
from stockchain.operators import markov, series, states
from stockchain.plans import ingest, model_tables, publish, stock_mirror
from stockchain.plans import report as rpt
from stockchain.schemas import BACKUP_COLUMNS, ENVELOPES
from stockchain.sources import parquet as src
from stockchain.sources.tables import replace_table
from stockchain.sources.workdir import is_folder, new_run_dir
from stockchain.streaming import queries
from stockchain.streaming.sinks import FileTopicSink
from stockchain.streaming.sources import EARLIEST, file_messages


def _config(overrides: dict, mode: str = COMPAT) -> ModelConfig:
    return ModelConfig(**{"mode": mode, **overrides})


def _frames(spark: SparkSession, tables_dir: str, config: ModelConfig) -> rpt.ModelFrames:
    return rpt.model_frames(src.movements(spark, tables_dir), config)


# --- movement history -------------------------------------------------------

def history_scan(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Valid movements inside the look-back window, one row per id."""
    return hist.history_scan(src.movements(spark, tables_dir), _config(options))


def month_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movement's time text cut to its month (``yyyy/MM``), null when invalid."""
    return hist.month_normalize(src.movements(spark, tables_dir))


def movement_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed movements split into valid and quarantined rows, with a reason.

    The valid rows are written to a movement history and the rejected ones to
    a quarantine table (both in a fresh folder under the shared checkpoint
    folder); the result is read back from the two tables:
    ``id, item_cd, valid, reason``.
    """
    run = new_run_dir(spark, "movement-load")
    ingest.load_landed_movements(spark, src.movements(spark, tables_dir), f"{run}/history", f"{run}/quarantine")
    valid = ingest.read_history(spark, f"{run}/history").select(
        "id", "item_cd", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    rejected = ingest.read_quarantine(spark, f"{run}/quarantine").select(
        "id", "item_cd", F.lit(False).alias("valid"), "reason")
    return valid.unionByName(rejected)


def movement_quarantine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rejected movements per reason, counted from the stored quarantine table."""
    path = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    ingest.store_quarantine(src.movements(spark, tables_dir), path)
    return ingest.read_quarantine(spark, path).groupBy("reason").agg(F.count("*").alias("movements"))


# --- monthly series ---------------------------------------------------------

def monthly_demand(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Total outbound quantity per item and month inside the window."""
    return _frames(spark, tables_dir, _config(options)).demand


def month_spine(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The last ``fill_months + 1`` months for every item with history."""
    config = _config(options)
    return series.month_spine(hist.valid_movements(src.movements(spark, tables_dir), config), config)


def month_gap_fill(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Monthly demand with the recent months completed by zeros."""
    return _frames(spark, tables_dir, _config(options)).series


def peak_demand(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Largest monthly quantity of each item's series."""
    return series.peak_demand(_frames(spark, tables_dir, _config(options)).series)


# --- states -----------------------------------------------------------------

def _grid(frames: rpt.ModelFrames) -> DataFrame:
    return states.state_grid(series.peak_demand(frames.series))


def state_grid(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Bin width and number of demand states of every item."""
    return _grid(_frames(spark, tables_dir, _config(options)))


def demand_states(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Every month of every item's series with its demand state."""
    frames = _frames(spark, tables_dir, _config(options))
    return states.demand_states(frames.classified, frames.descriptions)


def state_space(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Every state of every item with both of its labels."""
    return states.state_space(_grid(_frames(spark, tables_dir, _config(options))))


def state_pair_grid(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Every ordered pair of an item's states; fails above ``max_states``."""
    config = _config(options)
    return states.state_pair_grid(_grid(_frames(spark, tables_dir, config)), config.max_states)


def state_transitions(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Each month's demand state paired with the next observed month's."""
    return markov.state_transitions(_frames(spark, tables_dir, _config(options)).classified)


def origin_states(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Every observation except each item's latest."""
    return markov.origin_states(_frames(spark, tables_dir, _config(options)).classified)


# --- chain ------------------------------------------------------------------

def _state_counts(frames: rpt.ModelFrames) -> DataFrame:
    grid = _grid(frames)
    return markov.state_counts(markov.origin_states(frames.classified), states.state_space(grid), grid)


def _transition_counts(frames: rpt.ModelFrames) -> DataFrame:
    return markov.transition_counts(markov.state_transitions(frames.classified), _grid(frames))


def state_counts(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Smoothed departures per state label, compatible arithmetic."""
    return _state_counts(_frames(spark, tables_dir, _config(options)))


def transition_counts(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Add-one smoothed counts per pair of state labels, compatible arithmetic."""
    return _transition_counts(_frames(spark, tables_dir, _config(options)))


def transition_matrix(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Compatible transition probabilities, rounded to three places."""
    frames = _frames(spark, tables_dir, _config(options))
    return markov.transition_matrix(_transition_counts(frames), _state_counts(frames))


def transition_matrix_corrected(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Add-one smoothed transition probabilities on state indices."""
    config = _config(options, CORRECTED)
    frames = _frames(spark, tables_dir, config)
    return markov.transition_matrix_corrected(markov.state_transitions(frames.classified), _grid(frames))


# --- stock and coverage -----------------------------------------------------

def stock_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current stock value per item code."""
    return cov.stock_snapshot(src.stock(spark, tables_dir))


def latest_state(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Each item's latest month with its state and reported description."""
    frames = _frames(spark, tables_dir, _config(options))
    return cov.latest_state(frames.summary)


def _position(spark: SparkSession, tables_dir: str, config: ModelConfig) -> DataFrame:
    frames = _frames(spark, tables_dir, config)
    return cov.stock_position(frames.summary, cov.stock_snapshot(src.stock(spark, tables_dir)))


def stock_position(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Each reported item's stock placed on its own demand grid."""
    return _position(spark, tables_dir, _config(options)).select(
        "item_cd", "inventory", "stock_missing", "stock_index", "inventoryStatusY",
        "inventoryUpper", "out_of_range")


def stock_coverage(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Coverage summed from the compatible matrix row of the latest state."""
    covered = cov.compat_coverage(_position(spark, tables_dir, _config(options)))
    return cov.coverage_format(covered).select("item_cd", "coverage", "probability")


def stock_coverage_corrected(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """True add-one smoothed coverage probability."""
    covered = cov.corrected_coverage(_position(spark, tables_dir, _config(options, CORRECTED)))
    return cov.coverage_format(covered).select("item_cd", "coverage", "probability")


def coverage_format(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Compatible coverage with its percentage text."""
    return stock_coverage(spark, tables_dir, **options)


def safety_stock_report(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The coverage report, compatible arithmetic."""
    config = _config(options)
    return rpt.safety_stock_report(src.movements(spark, tables_dir), src.stock(spark, tables_dir), config)


def safety_stock_report_corrected(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The coverage report with true probabilities."""
    config = _config(options, CORRECTED)
    return rpt.safety_stock_report(src.movements(spark, tables_dir), src.stock(spark, tables_dir), config)


def lowest_coverage_items(spark: SparkSession, tables_dir: str, k: int = 100, **options) -> DataFrame:
    """The ``k`` stocked items least likely to cover next month's demand."""
    return cov.lowest_coverage_items(safety_stock_report_corrected(spark, tables_dir, **options), k)


def replenishment_plan(spark: SparkSession, tables_dir: str, target: float = 0.95, **options) -> DataFrame:
    """Each item's stock that covers next month's demand with chance ``target``, and what is missing."""
    return planning.replenishment_plan(_position(spark, tables_dir, _config(options, CORRECTED)), target)


def lead_time_coverage(spark: SparkSession, tables_dir: str, lead_months: int = 3, **options) -> DataFrame:
    """How likely each item's stock lasts for the total demand of its lead time."""
    return planning.lead_time_coverage(_position(spark, tables_dir, _config(options, CORRECTED)), lead_months)


def dormant_stock(spark: SparkSession, tables_dir: str, lookback_months: int = 66, **options) -> DataFrame:
    """Items with stock on hand but no outbound movement in the look-back."""
    config = _config(options)
    return cov.dormant_stock(cov.stock_snapshot(src.stock(spark, tables_dir)),
                             src.movements(spark, tables_dir), config, lookback_months)


# --- forecasts and reports against what followed -----------------------------

def _past_models(spark: SparkSession, tables_dir: str, test_months: int, options: dict) -> DataFrame:
    return backtest.past_models(src.movements(spark, tables_dir), _config(options, CORRECTED), test_months)


def forecast_backtest(spark: SparkSession, tables_dir: str, test_months: int = 12, **options) -> DataFrame:
    """The probability that past chains gave to the demand that really followed."""
    return backtest.forecast_backtest(_past_models(spark, tables_dir, test_months, options))


def forecast_skill(spark: SparkSession, tables_dir: str, test_months: int = 12, **options) -> DataFrame:
    """Each item's forecast error with its chain and with plain demand frequencies."""
    return backtest.forecast_skill(_past_models(spark, tables_dir, test_months, options))


def demand_change_points(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The month in which each item's demand level shifted most."""
    return backtest.demand_change_points(month_gap_fill(spark, tables_dir, **options))


def report_calibration(spark: SparkSession, tables_dir: str, as_of: str = ModelConfig.as_of) -> DataFrame:
    """Of the reports that gave a certain coverage, how many items had enough stock."""
    return published.report_calibration(src.backup(spark, tables_dir), src.movements(spark, tables_dir), as_of)


def coverage_changes(spark: SparkSession, tables_dir: str, run_date: str = ModelConfig.as_of) -> DataFrame:
    """The published report of ``run_date`` against the run before it."""
    return published.coverage_changes(src.backup(spark, tables_dir), run_date)


def calendar_columns(spark: SparkSession, tables_dir: str, days_back: int = 1) -> DataFrame:
    """Calendar columns of the event table's times, added in one pass."""
    events = src.read_table(spark, tables_dir, "events").select("event_id", F.col("ts").cast("timestamp_ntz"))
    return calendar_functions.calendar_columns(events, "ts", days_back)


# --- change capture ---------------------------------------------------------

def cdc_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change-capture message split into type, table and payload."""
    return cdc.cdc_decode(src.envelopes(spark, tables_dir))


def cdc_insert_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that insert a non-empty row."""
    return cdc.cdc_insert_filter(cdc.cdc_decode(src.envelopes(spark, tables_dir)))


def cdc_topic_route(spark: SparkSession, tables_dir: str, prefix: str = cdc.DEFAULT_PREFIX) -> DataFrame:
    """Inserted rows addressed to the topic of their source table."""
    inserts = cdc.cdc_insert_filter(cdc.cdc_decode(src.envelopes(spark, tables_dir)))
    return cdc.cdc_topic_route(inserts, prefix)


def cdc_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be routed, each with a reason."""
    return cdc.cdc_rejects(src.envelopes(spark, tables_dir))


def movement_decode(spark: SparkSession, tables_dir: str, prefix: str = cdc.DEFAULT_PREFIX) -> DataFrame:
    """Routed movement payloads as typed rows cut to month (valid ones)."""
    routed = cdc_topic_route(spark, tables_dir, prefix)
    valid, _ = cdc.movement_decode(routed, prefix)
    return valid


def movement_decode_rejects(spark: SparkSession, tables_dir: str, prefix: str = cdc.DEFAULT_PREFIX) -> DataFrame:
    """Routed movement payloads that fail decoding, with a reason."""
    routed = cdc_topic_route(spark, tables_dir, prefix)
    _, rejects = cdc.movement_decode(routed, prefix)
    return rejects


# --- history merge ----------------------------------------------------------

def _merged_history_dir(spark: SparkSession, tables_dir: str, prefix: str) -> str:
    run = new_run_dir(spark, "movement-history")
    ingest.store_history(spark, f"{run}/history", ingest.history_from_movements(src.movements(spark, tables_dir)))
    ingest.merge_message_batch(spark, src.envelopes(spark, tables_dir), f"{run}/history", f"{run}/rejects", prefix)
    return run


def movement_history_merge(spark: SparkSession, tables_dir: str, prefix: str = cdc.DEFAULT_PREFIX) -> DataFrame:
    """The movement history after merging the change-capture messages by id.

    The valid landed movements are stored as the initial history
    (partitioned by month) in a fresh folder under the shared checkpoint
    folder; the message batch is then upserted into it.  Returns the stored
    history read back.
    """
    run = _merged_history_dir(spark, tables_dir, prefix)
    return ingest.read_history(spark, f"{run}/history").select(*ingest.HISTORY_COLUMNS)


def history_audit(spark: SparkSession, tables_dir: str, prefix: str = cdc.DEFAULT_PREFIX) -> DataFrame:
    """Movements on which the merged history disagrees with the source database,
    since it takes in inserts only: missing, surplus or changed."""
    run = _merged_history_dir(spark, tables_dir, prefix)
    source = audit.source_movements(src.movements(spark, tables_dir), cdc.movement_changes(src.envelopes(spark, tables_dir)))
    return audit.history_audit(ingest.read_history(spark, f"{run}/history"), source)


def cdc_to_report(spark: SparkSession, tables_dir: str, prefix: str = cdc.DEFAULT_PREFIX, **options) -> DataFrame:
    """The compatible coverage report computed from the merged history."""
    config = _config(options)
    run = _merged_history_dir(spark, tables_dir, prefix)
    history = ingest.read_history(spark, f"{run}/history").select("id", "item_cd", "item_desc", "month", "quantity")
    frames = rpt.model_frames_from_history(history, config)
    return rpt.report_from_frames(frames, src.stock(spark, tables_dir), config)


# --- stored tables and publishing ------------------------------------------

def _backup_copy(spark: SparkSession, tables_dir: str, run: str) -> str:
    """The input backup table copied, partitioned by run date, into the run folder."""
    path = f"{run}/backup"
    replace_table(src.backup(spark, tables_dir).select(*BACKUP_COLUMNS), path, ["insert_date"], ["item_cd"])
    return path


def upsert_sink(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The report backup after upserting this run's report rows by item and run date.

    The backup is copied into a fresh folder under the shared checkpoint
    folder, partitioned by run date; the report's rows then replace the
    stored rows of their keys, rewriting only their run date.
    """
    path = _backup_copy(spark, tables_dir, new_run_dir(spark, "report-backup"))
    publish.upsert_backup(spark, path, safety_stock_report(spark, tables_dir, **options))
    return publish.read_backup(spark, path)


def report_publish(spark: SparkSession, tables_dir: str, preview_rows: int = 20, **options) -> DataFrame:
    """Publish the compatible report: replace the serving table, upsert the
    backup and print a bounded preview; returns the serving table read back."""
    run = new_run_dir(spark, "report-publish")
    backup = _backup_copy(spark, tables_dir, run)
    return publish.publish_report(spark, safety_stock_report(spark, tables_dir, **options),
                                  f"{run}/serving", backup, preview_rows)


def _model_folder(spark: SparkSession, tables_dir: str, config: ModelConfig) -> str:
    folder = new_run_dir(spark, "markov-model")
    model_tables.build_model_tables(spark, src.movements(spark, tables_dir), config, folder)
    return folder


def markov_model_build(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Fit the chain stage by stage into stored tables; returns the stored matrix."""
    return model_tables.read_transition_matrix(spark, _model_folder(spark, tables_dir, _config(options)))


def model_table_scan(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The stored transition counts read back with a fixed schema."""
    return model_tables.read_transition_counts(spark, _model_folder(spark, tables_dir, _config(options)))


# --- streams ----------------------------------------------------------------

def _message_stream(spark: SparkSession, tables_dir: str, **start):
    path = src.table_path(tables_dir, src.ENVELOPES)
    if is_folder(spark, path):
        return file_messages(spark, path, **start)
    return file_messages(spark, tables_dir, pattern=f"{src.ENVELOPES}.parquet", **start)


def _routed_stream_run(spark: SparkSession, tables_dir: str, prefix: str) -> str:
    run = new_run_dir(spark, "cdc-router")
    query = queries.start_cdc_router(_message_stream(spark, tables_dir), FileTopicSink(f"{run}/topics"),
                                     f"{run}/rejects", f"{run}/checkpoint", prefix, available_now=True)
    query.awaitTermination()
    return run


def stream_cdc_router(spark: SparkSession, tables_dir: str, prefix: str = cdc.DEFAULT_PREFIX) -> DataFrame:
    """Route the message topic as a stream until all messages are processed;
    returns the routed messages read back from the topic folders."""
    run = _routed_stream_run(spark, tables_dir, prefix)
    return FileTopicSink(f"{run}/topics").read(spark).select("kafka_partition", "kafka_offset", "topic", "value")


def stream_topic_sink(spark: SparkSession, tables_dir: str, prefix: str = cdc.DEFAULT_PREFIX) -> DataFrame:
    """Routed messages written to one destination per topic, read back with their keys."""
    run = _routed_stream_run(spark, tables_dir, prefix)
    return FileTopicSink(f"{run}/topics").read(spark).select("topic", "msg_key", "value")


def stream_movement_ingest(spark: SparkSession, tables_dir: str, prefix: str = cdc.DEFAULT_PREFIX) -> DataFrame:
    """Load the movement messages as a stream into an empty history, upserting
    by id; returns the history read back."""
    run = new_run_dir(spark, "movement-ingest")
    query = queries.start_movement_ingest(_message_stream(spark, tables_dir), f"{run}/history", f"{run}/rejects",
                                          f"{run}/checkpoint", prefix, available_now=True)
    query.awaitTermination()
    return ingest.read_history(spark, f"{run}/history").select(*ingest.HISTORY_COLUMNS)


def stream_source_resume(spark: SparkSession, tables_dir: str, starting: str = EARLIEST) -> DataFrame:
    """Copy the message topic as a stream, stop after the first completed
    batch, restart from the checkpoint and finish; returns the copy.

    With ``starting="latest"`` only messages that land after the start are
    copied.
    """
    run = new_run_dir(spark, "source-resume")

    def start(available_now: bool):
        messages = _message_stream(spark, tables_dir, starting=starting, checkpoint=f"{run}/checkpoint")
        return queries.start_message_copy(messages, f"{run}/copy", f"{run}/checkpoint", available_now=available_now)

    first = start(False)
    try:
        queries.wait_for_batches(first, 1)
    finally:
        first.stop()
    start(True).awaitTermination()
    return spark.read.schema(ENVELOPES).parquet(f"{run}/copy").select(*ENVELOPES.fieldNames())


def stream_stock_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the stock table's change messages from the first one on; returns
    the stored copy: one row per item that exists now."""
    run = new_run_dir(spark, "stock-mirror")
    queries.start_stock_mirror(_message_stream(spark, tables_dir), f"{run}/stock", f"{run}/checkpoint",
                               available_now=True).awaitTermination()
    return stock_mirror.read_mirror(spark, f"{run}/stock")
