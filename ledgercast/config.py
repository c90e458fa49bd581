"""Settings of the two preparation modes.

A backtest prepares sliding folds over the history and trims the partial last
month; a forecast prepares the whole history plus the horizon as fold 0. The
gates differ as well: a backtest needs longer series and tolerates one day of
staleness.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

TOTAL_LABEL = "All Entities"

# The eleven calendar regressors every model sees, and the two cleaning masks.
REGRESSORS = (
    "minor_holiday", "major_holiday", "observed_holiday", "is_extended",
    "is_month_end", "last_but_one_day", "last_sec_day", "day_13", "day_31",
    "sin_1", "cos_1",
)
MASKS = ("all_holidays", "is_last_3_days")
MONTH_END_FLAGS = ("is_month_end", "last_but_one_day", "last_sec_day")
# The six regressors the additive family adds on top of its own seasonality.
ADDITIVE_REGRESSORS = (
    "is_extended", "is_month_end", "last_but_one_day", "last_sec_day", "day_13", "day_31",
)


@dataclass(frozen=True)
class PrepareConfig:
    mode: str
    min_days: int
    max_stale: int
    max_zero_pct: float
    trim_end: bool
    start_cutoff_day: int = 10
    end_cutoff_day: int = 28
    total_label: str = TOTAL_LABEL
    add_total: bool = True
    horizon: int = 92
    folds: int = 10
    step: int = 7
    outlier_k: float = 2.0
    block_days: int = 365

    @property
    def val_days(self) -> int:
        return self.horizon // 2

    def with_(self, **changes) -> "PrepareConfig":
        return replace(self, **changes)


BACKTEST = PrepareConfig(mode="backtest", min_days=276, max_stale=1, max_zero_pct=90, trim_end=True)
FORECAST = PrepareConfig(mode="forecast", min_days=230, max_stale=0, max_zero_pct=90, trim_end=False)


def preset(mode: str) -> PrepareConfig:
    if mode == "backtest":
        return BACKTEST
    if mode == "forecast":
        return FORECAST
    raise ValueError(f"unknown mode {mode!r}; expected 'backtest' or 'forecast'")
