"""Whole model runs: candidate search, refits, ensembles, scores and reports.

Each stage that is read more than once (the prepared fold panel, the search
scores, the refit output) is written as a table under a fresh run folder and
read back. That cuts the lineage, so a lost executor recomputes one stage,
not the chain from the ledger, and no stage is computed twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast import register
from ledgercast.config import BACKTEST, FORECAST, PrepareConfig
from ledgercast.functions.columns import nan_to_null
from ledgercast.models.grid import candidate_grid
from ledgercast.operators import fitting as M
from ledgercast.operators import reports as R
from ledgercast.operators import selection as S
from ledgercast.plans import chains as C
from ledgercast.session import run_path
from ledgercast.sources.tables import read_table

ENTITY = "billing_entity"
RUN = [ENTITY, "fold", "family"]


@dataclass
class ModelRun:
    scores: DataFrame      # search log with refit outcomes (candidate_scores shape)
    forecasts: DataFrame   # test-day predictions of successful refits (candidate_forecasts shape)
    diagnostics: DataFrame


def store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@C.one_pass
def prepared_panel(spark: SparkSession, data_dir: str, cfg: PrepareConfig, folds=None) -> DataFrame:
    """Scaled fold rows with the holiday names of each day, as the fit jobs read them."""
    scaled = C.scaled(spark, data_dir, cfg)
    if folds is not None:
        scaled = scaled.where(F.col("fold").isin(list(folds)))
    return M.with_holiday_keys(scaled, C.calendar(spark, data_dir, scaled))


def rank_with_mean_aic(scores: DataFrame) -> DataFrame:
    ranks = S.rank_candidates(scores)
    mean_aic = F.avg(F.when((F.col("status") == "ok") & ~F.isnan("aic"), F.col("aic"))).over(
        Window.partitionBy(*RUN))
    return (scores.select(*RUN, "candidate_id", "params", "status", "aic").withColumn("mean_aic", mean_aic)
            .join(ranks.select(*RUN, "candidate_id", "rank"), [*RUN, "candidate_id"]))


def run_models(panel: DataFrame, param_lists: DataFrame, work: str, families: DataFrame | None = None,
               level: float = 0.95, bounds_folds: tuple = (0,), diagnostics: bool = False) -> ModelRun:
    """Search, rank, refit and collect one run over every fold of ``panel``."""
    series = store(M.compact_series(panel), f"{work}/series")
    grid = store(candidate_grid(param_lists), f"{work}/grid")
    searched = store(M.grid_search(series, grid, families), f"{work}/search")
    refits = store(M.refit_ensembles(series, rank_with_mean_aic(searched), level, bounds_folds=bounds_folds,
                                     diagnostics=diagnostics),
                   f"{work}/refit")
    outcomes = refits.where(F.col("kind") == "refit").select(*RUN, "candidate_id", "refit_aic", "refit_status")
    scores = (searched.join(outcomes, [*RUN, "candidate_id"], "left")
              .withColumn("score_id", F.monotonically_increasing_id())
              .withColumn("scored_at", F.current_timestamp().cast("timestamp_ntz"))
              .select("score_id", *RUN, "candidate_id", "params", "n_fit", "aic", "train_mape", "val_mape",
                      "status", "error", "refit_aic", "refit_status", "scored_at"))
    forecasts = (refits.where(F.col("kind") == "forecast")
                 .withColumn("forecast_id", F.monotonically_increasing_id())
                 .select("forecast_id", *RUN, "candidate_id", "ds", "yhat", "yhat_lower", "yhat_upper"))
    diagnostics = refits.where(F.col("kind") == "diag").select(
        *RUN, "candidate_id", "ds", "role", "actual", "yhat", "yhat_lower", "yhat_upper")
    return ModelRun(store(scores, f"{work}/scores"), store(forecasts, f"{work}/forecasts"), diagnostics)


def _panel_of(spark: SparkSession, data_dir: str, cfg: PrepareConfig, entities: DataFrame | None) -> DataFrame:
    panel = prepared_panel(spark, data_dir, cfg)
    return panel if entities is None else panel.join(entities.select(ENTITY).distinct(), ENTITY, "left_semi")


@C.one_pass
def backtest(spark: SparkSession, data_dir: str, cfg: PrepareConfig = BACKTEST, entities: DataFrame | None = None,
             diagnostics: bool = False) -> dict[str, DataFrame]:
    """Backtest both families over the sliding folds; return scores, detail and champions.

    ``entities`` (a column ``billing_entity``) limits the run to some series.
    The champions are kept, so that :func:`forecast` finds them. A backtest of
    all series also registers its fold scores, detail and champions, and with
    ``diagnostics`` the fitted and predicted values behind them.
    """
    work = run_path(spark, "backtest")
    run = run_models(_panel_of(spark, data_dir, cfg, entities), read_table(spark, data_dir, "param_lists"), work,
                     bounds_folds=(), diagnostics=diagnostics)
    # Actuals come from the panel the series were built from, so the total
    # series is scored against its own daily sums like any member.
    daily = C.with_total(spark, data_dir, cfg)
    ensemble = store(S.ensemble_mean(S.select_ensemble(run.scores), run.forecasts), f"{work}/ensemble")
    scores = store(S.fold_scores(run.scores, ensemble, daily, folds=(1, cfg.folds)), f"{work}/fold_scores")
    champions = store(S.champion_model(scores), f"{work}/champions")
    detail = store(R.backtest_detail(ensemble, daily, folds=(1, cfg.folds)), f"{work}/detail")
    keep_champions(spark, data_dir, champions)
    out = {"fold_scores": scores, "champions": champions, "detail": detail, "run": run, "ensemble": ensemble}
    finished = {"fold_scores": f"{work}/fold_scores", "backtest_detail": f"{work}/detail",
                "champion_model": f"{work}/champions"}
    if diagnostics:
        out["diagnostics"] = store(fit_diagnostics(run.diagnostics, ensemble, daily), f"{work}/diagnostics")
        finished["fit_diagnostics"] = f"{work}/diagnostics"
    if entities is None:
        register.add(spark, data_dir, finished)
    return out


def fit_diagnostics(fitted: DataFrame, ensemble: DataFrame, panel: DataFrame) -> DataFrame:
    """Fitted and validation values of each run's best candidate, and its ensemble on the test days, with errors."""
    test = (S.with_actuals(ensemble, panel)
            .select(*RUN, F.lit(None).cast("int").alias("candidate_id"), "ds", F.lit("test").alias("role"),
                    "actual", "yhat", "yhat_lower", "yhat_upper"))
    return fitted.unionByName(test).withColumn("ape", S.ape_expr("actual", "yhat"))


CHAMPIONS = f"{ENTITY} string, best_model string, mape_avg_min double"


def kept_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's champion of the latest run over these tables that covered it; empty before the first one."""
    kept = register.stored(spark, data_dir, "kept_champions")
    return spark.createDataFrame([], CHAMPIONS) if kept is None else kept


def keep_champions(spark: SparkSession, data_dir: str, champions: DataFrame) -> None:
    """Make these the champions that the production run looks up; entities not among them keep theirs."""
    others = kept_champions(spark, data_dir).join(champions, ENTITY, "left_anti")
    register.publish(spark, data_dir, {"kept_champions": champions.unionByName(others)})


@C.one_pass
def given_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champions chosen from the supplied search logs, the total series included."""
    scores = read_table(spark, data_dir, "candidate_scores")
    forecasts = read_table(spark, data_dir, "candidate_forecasts")
    ensemble = S.ensemble_mean(S.select_ensemble(scores), forecasts)
    return S.champion_model(S.fold_scores(scores, ensemble, C.with_total(spark, data_dir, BACKTEST)))


@C.one_pass
def known_champions(spark: SparkSession, data_dir: str, wanted: DataFrame, work: str) -> DataFrame:
    """Champions of the ``wanted`` entities: published, else from the search logs, else backtested now."""
    published = kept_champions(spark, data_dir)
    given = given_champions(spark, data_dir).join(published, ENTITY, "left_anti")
    known = store(published.unionByName(given).join(wanted, ENTITY, "left_semi"), f"{work}/known_champions")
    long_enough = C.eligible(spark, data_dir, BACKTEST).select(ENTITY).distinct()
    missing = store(wanted.join(known, ENTITY, "left_anti").join(long_enough, ENTITY, "left_semi"),
                    f"{work}/without_champion")
    if missing.isEmpty():
        return known
    return known.unionByName(backtest(spark, data_dir, entities=missing)["champions"])


def best_family(scores: DataFrame, ensemble: DataFrame) -> DataFrame:
    """Per entity, the family with a forecast and the lowest validation error (a tie goes to SARIMAX).

    An entity with a champion was searched in that family alone, so this is
    its champion; one too young for a backtest was searched in both.
    """
    error = F.min(nan_to_null("val_mape")).alias("error")
    found = (scores.where(F.col("status") == "ok").groupBy(ENTITY, "family").agg(error)
             .join(ensemble.select(ENTITY, "family").distinct(), [ENTITY, "family"]))
    order = F.struct(F.col("error").isNull(), F.col("error"), F.col("family") != "sarimax")
    return found.groupBy(ENTITY).agg(F.min_by("family", order).alias("best_model"))


def unforecast(wanted: DataFrame, routes: DataFrame, scores: DataFrame) -> DataFrame:
    """Entities that ended without a forecast, with the reason."""
    errors = scores.where(F.col("error").isNotNull()).groupBy(ENTITY).agg(
        F.min_by("error", F.struct("family", "candidate_id")).alias("reason"))
    return (wanted.join(routes, ENTITY, "left_anti").join(errors, ENTITY, "left")
            .select(ENTITY, F.coalesce("reason", F.lit("no candidate passed its refit")).alias("reason")))


@C.one_pass
def forecast(spark: SparkSession, data_dir: str, champions: DataFrame | None = None,
             cfg: PrepareConfig = FORECAST, level: float = 0.95,
             entities: DataFrame | None = None) -> dict[str, DataFrame]:
    """Production run: a fresh search on fold 0 for every eligible series, then the report.

    Each series is searched in its champion family. One without a champion
    (too young for a backtest, or every backtest fit failed) is searched in
    both, and the better on its validation days is taken. ``unforecast``
    names the series whose fits all failed, with the reason.
    """
    work = run_path(spark, "forecast")
    panel = _panel_of(spark, data_dir, cfg, entities)
    wanted = store(panel.select(ENTITY).distinct(), f"{work}/entities")
    if champions is None:
        champions = known_champions(spark, data_dir, wanted, work)
    champions = store(champions, f"{work}/champions")
    either = F.explode(F.array(*[F.lit(f) for f in S.FAMILY_ORDER])).alias("family")
    families = (champions.select(ENTITY, F.col("best_model").alias("family"))
                .unionByName(wanted.join(champions, ENTITY, "left_anti").select(ENTITY, either)))
    run = run_models(panel, read_table(spark, data_dir, "param_lists"), work, families=families, level=level)
    ensemble = store(S.ensemble_mean(S.select_ensemble(run.scores), run.forecasts), f"{work}/ensemble")
    routes = store(S.route_families(ensemble, best_family(run.scores, ensemble)), f"{work}/routes")
    report = store(R.anchor_row(R.forecast_report(routes, C.cleaned(spark, data_dir, cfg))), f"{work}/report")
    R.write_report_csv(report, f"{work}/report_csv")
    if entities is None:
        register.add(spark, data_dir, {"anchored_report": f"{work}/report"})
    return {"report": report, "routes": routes, "run": run, "champions": champions,
            "unforecast": store(unforecast(wanted, routes, run.scores), f"{work}/unforecast")}


@C.one_pass
def single_candidate(spark: SparkSession, data_dir: str, family: str, candidate: dict,
                     level: float | None = None, cfg: PrepareConfig = FORECAST) -> DataFrame:
    """Fit one candidate per series on fold 0: fitted history, forecast and (for SARIMAX) AIC."""
    return M.single_fit(M.compact_series(prepared_panel(spark, data_dir, cfg)), family, candidate, level)
