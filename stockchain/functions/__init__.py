"""Column expressions: pure functions from ``Column`` to ``Column``.

They compile to native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from stockchain.functions.calendar import calendar_columns
from stockchain.functions.grid import bin_width, clamp_index, top_state
from stockchain.functions.labels import list_label, observation_label
from stockchain.functions.percent import percent_text, rounded_ratio_milli
from stockchain.functions.timeparse import movement_date, movement_month, month_text

__all__ = [
    "bin_width", "calendar_columns", "clamp_index", "list_label", "movement_date",
    "movement_month", "month_text", "observation_label", "percent_text",
    "rounded_ratio_milli", "top_state",
]
