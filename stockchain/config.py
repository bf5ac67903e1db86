"""Model options shared by every stage."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

COMPAT = "compat"
CORRECTED = "corrected"


@dataclass(frozen=True)
class ModelConfig:
    """Options of the demand model and the coverage report.

    ``as_of`` fixes the current month ``T`` (the month that contains it).
    Movements from ``T - history_months`` to ``T`` are read, and the months
    from ``T - fill_months`` to ``T`` are completed with zeros.

    ``mode`` chooses the arithmetic of the chain:

    * ``compat`` keeps the historical arithmetic: priors are attached to a
      second labelling of the states, row totals add ``n`` while each of the
      ``n + 1`` cells adds one, each cell is rounded to three places before
      summing, and coverage can exceed 100%.
    * ``corrected`` gives true add-one smoothed probabilities on state indices.
      Use it for real stock decisions.

    ``demand`` is the constant reported in the ``demand`` column.
    ``max_states`` limits the listing of all state pairs.
    """

    as_of: str = "2024-06-30"
    history_months: int = 66
    fill_months: int = 36
    demand: float = 100.0
    mode: str = COMPAT
    max_states: int = 10000

    def __post_init__(self) -> None:
        _dt.date.fromisoformat(self.as_of)
        if self.mode not in (COMPAT, CORRECTED):
            raise ValueError(f"mode must be {COMPAT!r} or {CORRECTED!r}, not {self.mode!r}")
        if self.history_months < 0 or self.fill_months < 0:
            raise ValueError("history_months and fill_months must not be negative")
        if self.fill_months > self.history_months:
            raise ValueError("fill_months must not exceed history_months")
        if self.max_states < 1:
            raise ValueError("max_states must be positive")

    @property
    def as_of_date(self) -> _dt.date:
        return _dt.date.fromisoformat(self.as_of)

    @property
    def current_month(self) -> _dt.date:
        """First day of the month of ``as_of`` (``T``)."""
        return self.as_of_date.replace(day=1)

    def months_back(self, months: int) -> _dt.date:
        """First day of the month ``months`` before ``T``."""
        t = self.current_month
        total = t.year * 12 + (t.month - 1) - months
        return _dt.date(total // 12, total % 12 + 1, 1)

    @property
    def history_start(self) -> _dt.date:
        return self.months_back(self.history_months)

    @property
    def fill_start(self) -> _dt.date:
        return self.months_back(self.fill_months)

    def with_mode(self, mode: str) -> "ModelConfig":
        return replace(self, mode=mode)
