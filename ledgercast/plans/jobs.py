"""Ready-made jobs over a folder of input tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame (jobs that must write tables write
them under the session's shared work folder and return what they wrote).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast import register
from ledgercast.config import BACKTEST, FORECAST, REGRESSORS, preset
from ledgercast.functions.calendar import bridge_days, holiday_calendar
from ledgercast.operators import arrivals as AR
from ledgercast.operators import changes as CH
from ledgercast.operators import cleaning as O
from ledgercast.operators import features as X
from ledgercast.operators import folds as T
from ledgercast.operators import names as N
from ledgercast.operators import panel as P
from ledgercast.operators import pooled as PF
from ledgercast.operators import profile as Q
from ledgercast.operators import reports as R
from ledgercast.operators import selection as S
from ledgercast.models import grid as G
from ledgercast.operators import baselines as B
from ledgercast.operators import fitting as FT
from ledgercast.plans import chains as C
from ledgercast.plans import modeling as MD
from ledgercast.plans import preparation as PR
from ledgercast.session import input_path, run_path
from ledgercast.sources import ingest as I
from ledgercast.sources.csv_ledger import ColumnRoles, read_csv_ledger
from ledgercast.sources.tables import read_table, table_path
from ledgercast.streaming import ledger_stream as ST

ENTITY = "billing_entity"


# Ledger intake and panel shaping.

@C.one_pass
def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ledger. It and the quarantine are registered, so a rerun replaces them for later readers."""
    path = run_path(spark, "ingest")
    clean = I.ingest_ledger(spark, C.ledger(spark, data_dir), path)
    register.add(spark, data_dir, {name: f"{path}/{name}" for name in ("clean_ledger", "quarantine")})
    return clean


@C.one_pass
def import_csv_ledger(spark: SparkSession, path: str, roles: ColumnRoles = ColumnRoles(),
                      date_format: str | None = None) -> DataFrame:
    """The gap-free daily panel of a ledger delivered as CSV files under any column names."""
    return P.daily_panel(read_csv_ledger(spark, path, roles, date_format))


@C.one_pass
def resolve_entity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stray entity names to the directory; the ledger with corrected names is registered beside the matches."""
    ledger = C.ledger(spark, data_dir)
    matches = C.stage(("name_matches", data_dir), lambda: N.name_matches(ledger, C.directory(spark, data_dir)))
    return register.publish(spark, data_dir, {"resolve_entity_names": matches,
                                              "corrected_ledger": N.corrected_ledger(ledger, matches)})["resolve_entity_names"]


def restated_series(spark: SparkSession, data_dir: str, since: datetime | None = None) -> DataFrame:
    """Series whose history changed through rows loaded since a time, by default the last 30 days of loads."""
    since = None if since is None else F.lit(since).cast("timestamp_ntz")
    return CH.restated_series(C.ledger(spark, data_dir), since)


@C.one_pass
def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.ledger_quality_report(C.ledger(spark, data_dir))


def complete_recent_days(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Known and expected charges of the last 180 days, as late charges are still to come."""
    return AR.complete_recent_days(C.ledger(spark, data_dir), None if as_of is None else F.lit(as_of))


@C.one_pass
def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.daily(spark, data_dir)


@C.one_pass
def select_entities(spark: SparkSession, data_dir: str, only_entity: str | None = None) -> DataFrame:
    return C.selected(spark, data_dir, only_entity)


@C.one_pass
def panel_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.with_total(spark, data_dir)


@C.one_pass
def trim_partial_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.trim_partial_start(C.with_total(spark, data_dir))


@C.one_pass
def trim_partial_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.trim_partial_end(P.trim_partial_start(C.with_total(spark, data_dir)))


@C.one_pass
def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.calendar_parts(C.with_total(spark, data_dir))


@C.one_pass
def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.weekly_panel(C.with_total(spark, data_dir))


@C.one_pass
def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.monthly_panel(C.with_total(spark, data_dir))


# Profiling and gates (forecast preparation unless the job says otherwise).

def _start_trimmed(spark, data_dir):
    return C.trimmed(spark, data_dir, FORECAST)


@C.one_pass
def entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.entity_coverage(_start_trimmed(spark, data_dir))


@C.one_pass
def size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.size_class(_start_trimmed(spark, data_dir))


@C.one_pass
def staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.staleness(Q.entity_coverage(_start_trimmed(spark, data_dir)))


@C.one_pass
def negative_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.negative_days(_start_trimmed(spark, data_dir))


@C.one_pass
def zero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.zero_share(_start_trimmed(spark, data_dir))


@C.one_pass
def entity_profile(spark: SparkSession, data_dir: str, mode: str = "forecast") -> DataFrame:
    return C.profiled(spark, data_dir, preset(mode))[1]


@C.one_pass
def eligible_series(spark: SparkSession, data_dir: str, mode: str = "forecast") -> DataFrame:
    return C.eligible(spark, data_dir, preset(mode))


@C.one_pass
def rejected_series(spark: SparkSession, data_dir: str, mode: str = "forecast") -> DataFrame:
    cfg = preset(mode)
    return Q.rejected_series(C.profiled(spark, data_dir, cfg)[1], cfg)


@C.one_pass
def outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.outlier_profile(_start_trimmed(spark, data_dir))


@C.one_pass
def approx_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_outlier_profile(_start_trimmed(spark, data_dir))


# Calendar features.

@C.one_pass
def holiday_calendar_table(spark: SparkSession, data_dir: str, first_year: int = 2019,
                           last_year: int = 2023) -> DataFrame:
    return holiday_calendar(spark, C.rules(spark, data_dir), first_year, last_year)


@C.one_pass
def bridge_days_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return bridge_days(holiday_calendar_table(spark, data_dir))


def _extended(spark, data_dir):
    return C.model_rows(spark, data_dir, FORECAST)


@C.one_pass
def extend_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extended(spark, data_dir)


@C.one_pass
def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _extended(spark, data_dir)
    return X.holiday_flags(rows, C.calendar(spark, data_dir, rows))


@C.one_pass
def holiday_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _extended(spark, data_dir)
    return X.holiday_mask(rows, C.calendar(spark, data_dir, rows))


@C.one_pass
def month_end_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.month_end_flags(_extended(spark, data_dir))


@C.one_pass
def day_of_month_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.day_of_month_flags(_extended(spark, data_dir))


@C.one_pass
def annual_harmonics(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.annual_harmonics(_extended(spark, data_dir))


@C.one_pass
def feature_panel(spark: SparkSession, data_dir: str, mode: str = "forecast") -> DataFrame:
    return C.features(spark, data_dir, preset(mode))


# Folds and cleaning.

@C.one_pass
def rolling_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.folds(spark, data_dir, BACKTEST)


@C.one_pass
def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.folds(spark, data_dir, FORECAST)


@C.one_pass
def fold_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    both = C.folds(spark, data_dir, BACKTEST).unionByName(C.folds(spark, data_dir, FORECAST))
    return T.fold_windows(both)


def _all_fold_rows(spark, data_dir):
    return C.fold_rows(spark, data_dir, BACKTEST).unionByName(C.fold_rows(spark, data_dir, FORECAST))


@C.one_pass
def year_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = O.with_blocks(_all_fold_rows(spark, data_dir))
    return rows.where(O.is_training()).select(ENTITY, "fold", "ds", "block")


def _repair_steps(rows):
    step1 = O.repair_weekday_outliers(rows)
    step2 = O.repair_month_end_outliers(step1)
    return step1, step2, O.repair_holiday_outliers(step2)


def _repaired(spark, data_dir, step, *values):
    """Training days after one repair step. Each mode is repaired on its own, where its folds are cut."""
    parts = [_repair_steps(C.fold_rows(spark, data_dir, cfg))[step] for cfg in (BACKTEST, FORECAST)]
    return parts[0].unionByName(parts[1]).where(O.is_training()).select(ENTITY, "fold", "ds", *values)


@C.one_pass
def repair_weekday_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _repaired(spark, data_dir, 0, "y_raw", "y_clean", "is_outlier")


@C.one_pass
def repair_month_end_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _repaired(spark, data_dir, 1, "y_in", "y_clean", "is_outlier")


@C.one_pass
def repair_holiday_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _repaired(spark, data_dir, 2, "y_in", "y_clean", "is_outlier")


@C.one_pass
def clean_training_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleaned(spark, data_dir, BACKTEST).unionByName(C.cleaned(spark, data_dir, FORECAST))


@C.one_pass
def suppress_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    both = _all_fold_rows(spark, data_dir)
    return O.suppress_month_end(both).select(ENTITY, "fold", "ds", "role", "is_month_end",
                                             "last_but_one_day", "last_sec_day")


@C.one_pass
def scale_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    # Cleaning and scaling share their grouping, so the rows move and are sorted once for both.
    parts = [O.scale_regressors(O.clean_training_window(C.fold_rows(spark, data_dir, cfg), cfg.outlier_k, cfg.block_days))
             for cfg in (BACKTEST, FORECAST)]
    return parts[0].unionByName(parts[1])


@C.one_pass
def fold_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.fold_matrix(C.eligible(spark, data_dir, BACKTEST), C.cleaned(spark, data_dir, BACKTEST))


@C.one_pass
def fold_matrix_round_trip(spark: SparkSession, data_dir: str, fold: int) -> DataFrame:
    """One fold extracted back from the wide export, for checking the export."""
    windows = T.fold_windows(C.folds(spark, data_dir, BACKTEST))
    return T.fold_from_matrix(fold_matrix(spark, data_dir), windows, fold)




# Selection, scoring and reports over the candidate search logs.

def _logs(spark, data_dir):
    return read_table(spark, data_dir, "candidate_scores"), read_table(spark, data_dir, "candidate_forecasts")


@C.one_pass
def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weighted_score(_logs(spark, data_dir)[0])


@C.one_pass
def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rank_candidates(_logs(spark, data_dir)[0])


@C.one_pass
def select_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.select_ensemble(_logs(spark, data_dir)[0])


@C.one_pass
def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        scores, forecasts = _logs(spark, data_dir)
        return S.ensemble_mean(S.select_ensemble(scores), forecasts)
    return C.stage(("ensemble_mean", data_dir), build)


@C.one_pass
def pointwise_ape(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pointwise_ape(_logs(spark, data_dir)[1], C.daily(spark, data_dir))


@C.one_pass
def median_ape(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.median_ape(_logs(spark, data_dir)[1], C.daily(spark, data_dir))


@C.one_pass
def mean_ape(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.mean_ape(_logs(spark, data_dir)[1], C.daily(spark, data_dir))


@C.one_pass
def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.stage(("fold_scores", data_dir), lambda: S.fold_scores(
        _logs(spark, data_dir)[0], ensemble_mean(spark, data_dir), C.daily(spark, data_dir)))


@C.one_pass
def champion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose champions from the stored fold scores and keep them for the production run."""
    scores = register.publish(spark, data_dir, {"fold_scores": fold_scores(spark, data_dir)})["fold_scores"]
    champions = register.publish(spark, data_dir, {"champion_model": S.champion_model(scores)})["champion_model"]
    MD.keep_champions(spark, data_dir, champions)
    return champions


def _champions(spark, data_dir):
    return S.champion_model(fold_scores(spark, data_dir))


@C.one_pass
def champion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.champion_summary(_champions(spark, data_dir))


@C.one_pass
def accuracy_by_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.accuracy_by_size_class(fold_scores(spark, data_dir), Q.size_class(_start_trimmed(spark, data_dir)))


@C.one_pass
def route_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.stage(("route_families", data_dir), lambda: S.route_families(
        ensemble_mean(spark, data_dir), _champions(spark, data_dir)))


@C.one_pass
def backtest_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.backtest_detail(ensemble_mean(spark, data_dir), C.daily(spark, data_dir))


@C.one_pass
def accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest accuracy and bias per family and number of days ahead."""
    return R.accuracy_by_horizon(C.stage(("backtest_detail", data_dir), lambda: backtest_detail(spark, data_dir)))


@C.one_pass
def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.stage(("forecast_report", data_dir), lambda: R.forecast_report(
        route_families(spark, data_dir), C.cleaned(spark, data_dir, FORECAST)))


@C.one_pass
def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store fold scores, day-level detail, champions and report of the supplied logs, and register all four at once.

    Returns their register entries: ``result, location, n_rows, n_entities``.
    """
    results = {"fold_scores": fold_scores(spark, data_dir), "backtest_detail": backtest_detail(spark, data_dir),
               "champion_model": _champions(spark, data_dir), "forecast_report": forecast_report(spark, data_dir)}
    register.publish(spark, data_dir, results)
    return (register.current(spark).where(F.col("result").isin(list(results)))
            .select("result", "location", "n_rows", "n_entities"))


@C.one_pass
def monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history and forecast totals per entity, from the forecast report."""
    return R.monthly_forecast(forecast_report(spark, data_dir))


@C.one_pass
def anchor_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.anchor_row(forecast_report(spark, data_dir))


@C.one_pass
def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the anchored report as text and write it as CSV with a header."""
    path = run_path(spark, "forecast-report-csv")
    R.write_report_csv(anchor_row(spark, data_dir), path)
    return R.read_report_csv(spark, path)


@C.one_pass
def entity_forecast_status(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = FORECAST
    daily = C.daily(spark, data_dir)
    entities = daily.select(ENTITY).unionByName(
        spark.range(1).select(F.lit(cfg.total_label).alias(ENTITY)))
    excluded = daily.select(ENTITY).distinct().join(P.excluded_entities(C.directory(spark, data_dir)), ENTITY)
    panel, profile = C.profiled(spark, data_dir, cfg)
    return R.entity_forecast_status(entities, excluded, panel, Q.rejected_series(profile, cfg),
                                    _champions(spark, data_dir), forecast_report(spark, data_dir))


# Candidate grid, baselines and model fits.

@C.one_pass
def candidate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.candidate_grid(read_table(spark, data_dir, "param_lists"))


@C.one_pass
def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.seasonal_naive(C.eligible(spark, data_dir, FORECAST), FORECAST.horizon)


@C.one_pass
def pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every current series, however short or sparse, from one model of all series."""
    panel = _start_trimmed(spark, data_dir)
    current = Q.staleness(Q.entity_coverage(panel)).where("days_missing = 0")
    rows = X.extend_horizon(panel.join(current, ENTITY, "left_semi").select(F.lit("forecast").alias("mode"), ENTITY, "ds", "y"),
                            FORECAST.horizon)
    features = C.stage(("pooled", data_dir), lambda: X.feature_panel(rows, C.calendar(spark, data_dir, rows), "forecast"))
    return PF.pooled_forecast(features, FORECAST.horizon)


@C.one_pass
def baseline_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest fold errors of the seasonal naive and random walk baselines."""
    return B.baseline_fold_scores(C.cleaned(spark, data_dir, BACKTEST))


@C.one_pass
def random_walk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.random_walk(C.eligible(spark, data_dir, FORECAST), FORECAST.horizon)


# One representative candidate of each family for the single-fit jobs.
DEFAULT_SARIMAX = {"candidate_id": 0, "p": 1, "d": 0, "q": 1, "seasonal_p": 1, "seasonal_d": 1, "seasonal_q": 1,
                   "period": 7}
DEFAULT_ADDITIVE = {"candidate_id": 0, "n_changepoints": 30, "changepoint_prior_scale": 0.05}


def _grid_candidate(spark, data_dir, family, wanted):
    """The grid's candidate with the wanted parameters (its id numbers it within the grid)."""
    found = G.candidate_grid(read_table(spark, data_dir, "param_lists")).where(F.col("family") == family)
    for name, value in wanted.items():
        if name != "candidate_id":
            found = found.where(F.col(name) == value)
    row = found.first()
    return dict(wanted, family=family) if row is None else row.asDict()


@C.one_pass
def sarimax_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One seasonal ARIMA candidate with the eleven regressors per series (production fold).

    Rows: fitted values on fit and validation days, the forecast on the 92
    future days, and the AIC; a series whose fit fails gets one row with
    status ``failed`` and the error.
    """
    cand = _grid_candidate(spark, data_dir, "sarimax", DEFAULT_SARIMAX)
    return MD.single_candidate(spark, data_dir, "sarimax", cand)


@C.one_pass
def additive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One additive candidate per series (production fold): fitted values and the 92-day forecast."""
    cand = _grid_candidate(spark, data_dir, "additive", DEFAULT_ADDITIVE)
    return MD.single_candidate(spark, data_dir, "additive", cand)


@C.one_pass
def forecast_intervals(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    """Bounds of both families' representative candidates on each future day, at ``level``."""
    parts = []
    for family, wanted in (("sarimax", DEFAULT_SARIMAX), ("additive", DEFAULT_ADDITIVE)):
        cand = _grid_candidate(spark, data_dir, family, wanted)
        parts.append(MD.single_candidate(spark, data_dir, family, cand, level=level))
    both = parts[0].unionByName(parts[1])
    return (both.where((F.col("role") == "test") & (F.col("status") == "ok"))
            .select(ENTITY, "family", "candidate_id", "ds", "yhat", F.col("yhat_lower").alias("lower"),
                    F.col("yhat_upper").alias("upper"), F.lit(level).alias("level")))


@C.one_pass
def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of both families on every backtest fold and the production fold."""
    series = [FT.compact_series(MD.prepared_panel(spark, data_dir, cfg)) for cfg in (BACKTEST, FORECAST)]
    return FT.grid_search(series[0].unionByName(series[1]), G.candidate_grid(read_table(spark, data_dir, "param_lists")))


def _only(spark, entity):
    return None if entity is None else spark.range(1).select(F.lit(entity).alias(ENTITY))


@C.one_pass
def backtest(spark: SparkSession, data_dir: str, only_entity: str | None = None) -> DataFrame:
    """The whole backtest, or that of one entity; returns the fold scores.

    Detail and champions are stored beside them; the production run looks the champions up.
    """
    return MD.backtest(spark, data_dir, entities=_only(spark, only_entity))["fold_scores"]


@C.one_pass
def forecast(spark: SparkSession, data_dir: str, only_entity: str | None = None) -> DataFrame:
    """The whole production run, or that of one entity; returns the anchored forecast report."""
    return MD.forecast(spark, data_dir, entities=_only(spark, only_entity))["report"]


@C.one_pass
def fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual beside fitted (fit), predicted (validation) and ensemble (test) values per run.

    Read from the latest backtest of these tables that stored them; only if
    there is none since the tables last changed is a backtest run.
    """
    found = register.stored(spark, data_dir, "fit_diagnostics", register.input_state(spark, data_dir))
    return found if found is not None else MD.backtest(spark, data_dir, diagnostics=True)["diagnostics"]


# Jobs that write tables: preparation runs, snapshots and the ledger stream.

@C.one_pass
def prepare_backtest_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest preparation written under the work folder; returns this run's prepared fold rows."""
    out = PR.prepare_panel(spark, data_dir, input_path(spark, data_dir, "preparation"), "backtest")
    return out["prepared"].select(ENTITY, "fold", "ds", "role", "y", *REGRESSORS)


@C.one_pass
def prepare_forecast_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast preparation written under the work folder; returns this run's prepared fold-0 rows."""
    out = PR.prepare_panel(spark, data_dir, input_path(spark, data_dir, "preparation"), "forecast")
    return out["prepared"].select(ENTITY, "fold", "ds", "role", "y", *REGRESSORS)


@C.one_pass
def save_panel_snapshot(spark: SparkSession, data_dir: str, mode: str = "forecast") -> DataFrame:
    cfg = preset(mode)
    return PR.save_panel_snapshot(spark, C.features(spark, data_dir, cfg), C.profiled(spark, data_dir, cfg)[1],
                                  input_path(spark, data_dir, "snapshots"), mode)


@C.one_pass
def stream_ledger_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ledger stream over the ledger files of ``data_dir``; return the daily totals table."""
    out = run_path(spark, "ledger-stream")
    ST.run_ledger_stream(spark, table_path(data_dir, "charge_ledger"), out, with_profile=False)
    return ST.read_daily(spark, out)


@C.one_pass
def stream_entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ledger stream over the ledger files of ``data_dir``; return the entity profile table."""
    out = run_path(spark, "ledger-stream")
    ST.run_ledger_stream(spark, table_path(data_dir, "charge_ledger"), out)
    return ST.read_profile(spark, out)
