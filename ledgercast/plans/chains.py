"""Named chains of operators from the raw tables, shared by the jobs.

Each function takes the session and the folder holding the input tables and
returns a DataFrame; nothing here collects to the driver.

The stages that later steps read more than once (the daily panel, the
trimmed panel and its profile, the eligible rows and the cleaned fold rows)
are materialised with a reliable checkpoint in the shared work folder. That bounds every plan to one stage of operators, so planning
stays fast, and a lost executor recomputes one stage rather than the chain
from the ledger.

Inside a :func:`one_pass` scope (every job opens one) each materialised
stage is built once and shared by all the branches of the job: a job that
needs both preparation modes, or the panel and the scores beside it, scans
and aggregates the ledger once.
"""

from __future__ import annotations

import contextlib
import contextvars
import functools

from pyspark.sql import DataFrame, SparkSession

from ledgercast.config import PrepareConfig, preset
from ledgercast.functions.calendar import calendar_for
from ledgercast.operators import cleaning as O
from ledgercast.operators import features as F
from ledgercast.operators import folds as T
from ledgercast.operators import panel as P
from ledgercast.operators import profile as Q
from ledgercast.session import cut_lineage
from ledgercast.sources.tables import read_table


#: Fold rows that one task cuts, cleans and scales: some 150 MB of memory.
TASK_ROWS = 1 << 17

_STAGES: contextvars.ContextVar[dict | None] = contextvars.ContextVar("ledgercast_stages", default=None)


@contextlib.contextmanager
def shared_stages():
    """Share materialised stages between the branches of one job; nested scopes join the outer one."""
    if _STAGES.get() is not None:
        yield
        return
    token = _STAGES.set({})
    try:
        yield
    finally:
        _STAGES.reset(token)


def one_pass(job):
    """Run ``job`` inside a :func:`shared_stages` scope."""
    @functools.wraps(job)
    def run(*args, **kwargs):
        with shared_stages():
            return job(*args, **kwargs)
    return run


def stage(key: tuple, build) -> DataFrame:
    """Materialise ``build()`` once per scope and key (every time outside a scope)."""
    memo = _STAGES.get()
    if memo is None:
        return cut_lineage(build())
    if key not in memo:
        memo[key] = cut_lineage(build())
    return memo[key]


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "charge_ledger")


def directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_directory")


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(("daily", data_dir), lambda: P.daily_panel(ledger(spark, data_dir)))


def selected(spark: SparkSession, data_dir: str, only_entity: str | None = None) -> DataFrame:
    return P.select_entities(daily(spark, data_dir), directory(spark, data_dir), only_entity)


def with_total(spark: SparkSession, data_dir: str, cfg: PrepareConfig | None = None) -> DataFrame:
    cfg = cfg or preset("forecast")
    base = selected(spark, data_dir)
    return P.add_total_series(base, cfg.total_label) if cfg.add_total else base


def trimmed(spark: SparkSession, data_dir: str, cfg: PrepareConfig) -> DataFrame:
    """The panel a mode profiles: start trim always, end trim for a backtest."""
    def build():
        panel = P.trim_partial_start(with_total(spark, data_dir, cfg), cfg.start_cutoff_day)
        return P.trim_partial_end(panel, cfg.end_cutoff_day) if cfg.trim_end else panel
    return stage(("trimmed", data_dir, cfg), build)


def profiled(spark: SparkSession, data_dir: str, cfg: PrepareConfig) -> tuple[DataFrame, DataFrame]:
    """Return ``(panel, profile)`` for one mode."""
    panel = trimmed(spark, data_dir, cfg)
    return panel, stage(("profile", data_dir, cfg), lambda: Q.entity_profile(panel, cfg.mode, cfg.total_label))


def eligible(spark: SparkSession, data_dir: str, cfg: PrepareConfig) -> DataFrame:
    panel, profile = profiled(spark, data_dir, cfg)
    return stage(("eligible", data_dir, cfg), lambda: Q.eligible_series(panel, profile, cfg))


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_rules")


def model_rows(spark: SparkSession, data_dir: str, cfg: PrepareConfig) -> DataFrame:
    """Series days a mode models: history plus the horizon (forecast) or history (backtest)."""
    rows = eligible(spark, data_dir, cfg)
    if cfg.mode == "forecast":
        return F.extend_horizon(rows, cfg.horizon)
    return F.history_rows(rows)


def calendar(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    return calendar_for(rules(spark, data_dir), rows)


def features(spark: SparkSession, data_dir: str, cfg: PrepareConfig) -> DataFrame:
    rows = model_rows(spark, data_dir, cfg)
    return F.feature_panel(rows, calendar(spark, data_dir, rows), cfg.mode)


def placed(spark: SparkSession, data_dir: str, cfg: PrepareConfig) -> DataFrame:
    """The days a mode models, dealt by entity over so many tasks that none cuts more than some ``TASK_ROWS`` fold rows."""
    per_day = 1 if cfg.mode == "forecast" else cfg.folds
    tasks = -(-eligible(spark, data_dir, cfg).count() * per_day // TASK_ROWS)
    tasks = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return model_rows(spark, data_dir, cfg).repartition(tasks, "billing_entity")


def folds(spark: SparkSession, data_dir: str, cfg: PrepareConfig) -> DataFrame:
    """Rolling folds 1..F (backtest) or the holdout fold 0 (forecast)."""
    rows = placed(spark, data_dir, cfg)
    if cfg.mode == "forecast":
        return T.holdout_split(rows, cfg.horizon, cfg.val_days)
    return T.rolling_folds(rows, cfg.horizon, cfg.val_days, cfg.folds, cfg.step)


def fold_rows(spark: SparkSession, data_dir: str, cfg: PrepareConfig) -> DataFrame:
    """Fold rows with their features.

    They are not stored: they lie by entity where they are cut, so the steps per
    entity and fold that follow need no exchange of rows that are many times the
    panel. The calendar covers the days the folds are cut from.
    """
    days = model_rows(spark, data_dir, cfg)
    return O.fold_features(folds(spark, data_dir, cfg), calendar(spark, data_dir, days))


def cleaned(spark: SparkSession, data_dir: str, cfg: PrepareConfig) -> DataFrame:
    return stage(("cleaned", data_dir, cfg),
                  lambda: O.clean_training_window(fold_rows(spark, data_dir, cfg), cfg.outlier_k, cfg.block_days))


def scaled(spark: SparkSession, data_dir: str, cfg: PrepareConfig) -> DataFrame:
    return O.scale_regressors(cleaned(spark, data_dir, cfg))
