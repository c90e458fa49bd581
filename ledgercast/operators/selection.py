"""Model selection over search logs: scores, ranks, ensembles, errors and champions.

Inputs have the shape of the candidate search log (one row per entity, fold,
family and candidate) and the candidate forecast log (one row per candidate
and forecast day). Both are written by the fit jobs of this package, and the
same operators read logs of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.functions.columns import nan_to_null

ENTITY = "billing_entity"
RUN = [ENTITY, "fold", "family"]
CANDIDATE = [*RUN, "candidate_id"]
ENSEMBLE_SIZE = {"sarimax": 5, "additive": 3}
FAMILY_ORDER = ("sarimax", "additive")


def score_expr(val_days: int = 46) -> Column:
    """``(train_mape * n_fit + val_mape * V) / (n_fit + V)``, null when either error is missing."""
    tr, va = nan_to_null("train_mape"), nan_to_null("val_mape")
    n = F.col("n_fit").cast("double")
    return (tr * n + va * val_days) / (n + val_days)


def weighted_score(scores: DataFrame, val_days: int = 46) -> DataFrame:
    return scores.select(*CANDIDATE, score_expr(val_days).alias("score"))


def rank_candidates(scores: DataFrame, val_days: int = 46) -> DataFrame:
    """Rank within each run: usable scores ascending (ties by id), then the rest by id."""
    scored = scores.select(*CANDIDATE, "status", score_expr(val_days).alias("score"))
    usable = (F.col("status") == "ok") & F.col("score").isNotNull()
    w = Window.partitionBy(*RUN).orderBy(F.when(usable, 0).otherwise(1), F.when(usable, F.col("score")),
                                         "candidate_id")
    return scored.select(*CANDIDATE, "score", F.row_number().over(w).cast("int").alias("rank"))


def select_ensemble(scores: DataFrame, ranks: DataFrame | None = None, sizes: dict | None = None) -> DataFrame:
    """Walk each run's ranking and keep the first candidates whose refit passes.

    SARIMAX passes with a successful refit whose AIC is below twice the
    absolute mean search AIC of the run's successful candidates; the additive
    family passes with any successful refit. The first 5 (SARIMAX) or 3
    (additive) passing candidates are the members.
    """
    sizes = sizes or ENSEMBLE_SIZE
    ranks = ranks if ranks is not None else rank_candidates(scores)
    aic = nan_to_null("aic")
    mean_aic = F.avg(F.when(F.col("status") == "ok", aic)).over(Window.partitionBy(*RUN))
    staged = (scores.select(*CANDIDATE, "status", "refit_status", nan_to_null("refit_aic").alias("refit_aic"),
                            mean_aic.alias("_mean_aic"))
              .join(ranks.select(*CANDIDATE, "rank"), CANDIDATE))
    refit_ok = F.col("refit_status") == "ok"
    passes = F.when(F.col("family") == "sarimax",
                    refit_ok & (F.col("refit_aic") < 2 * F.abs(F.col("_mean_aic")))).otherwise(refit_ok)
    cap = F.lit(None).cast("int")
    for family, size in sizes.items():
        cap = F.when(F.col("family") == family, F.lit(size)).otherwise(cap)
    member_no = F.row_number().over(Window.partitionBy(*RUN).orderBy("rank"))
    return (staged.where(F.coalesce(passes, F.lit(False)))
            .withColumn("member_no", member_no.cast("int"))
            .where(F.col("member_no") <= F.coalesce(cap, F.lit(0)))
            .select(*CANDIDATE, "rank", "member_no"))


def ensemble_mean(members: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Unweighted daily mean of the members' forecasts and of their non-null bounds."""
    joined = forecasts.select(*CANDIDATE, "ds", "yhat", "yhat_lower", "yhat_upper").join(
        members.select(*CANDIDATE), CANDIDATE)
    return (joined.groupBy(*RUN, "ds")
            .agg(F.avg("yhat").alias("yhat"), F.avg("yhat_lower").alias("yhat_lower"),
                 F.avg("yhat_upper").alias("yhat_upper"), F.count(F.lit(1)).cast("int").alias("n_members")))


def with_actuals(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Attach the panel's value of the same entity and day as ``actual`` (null outside the panel)."""
    return forecasts.join(panel.select(ENTITY, "ds", F.col("y").alias("actual")), [ENTITY, "ds"], "left")


def ape_expr(actual: str = "actual", pred: str = "yhat") -> Column:
    a, p = F.col(actual), F.col(pred)
    return F.when(a.isNotNull() & (a != 0), F.lit(100.0) * F.abs(a - p) / F.abs(a))


def pointwise_ape(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    return (with_actuals(forecasts, panel)
            .select(*CANDIDATE, "ds", "actual", "yhat", ape_expr().alias("ape")))


def pair_ratio(actual: str = "actual", pred: str = "yhat") -> Column:
    a, p = F.col(actual), F.col(pred)
    usable = a.isNotNull() & (a != 0) & p.isNotNull() & (p != 0)
    return F.when(usable, F.abs((a - p) / a))


def median_ape_agg(actual: str = "actual", pred: str = "yhat") -> Column:
    """100 x median absolute percentage error over pairs with neither value 0, to 2 places."""
    return F.bround(F.lit(100.0) * F.percentile(pair_ratio(actual, pred), 0.5), 2)


def mean_ape_agg(actual: str = "actual", pred: str = "yhat") -> Column:
    return F.bround(F.lit(100.0) * F.avg(pair_ratio(actual, pred)), 2)


def _ape_summary(forecasts: DataFrame, panel: DataFrame, agg: Column) -> DataFrame:
    return (with_actuals(forecasts, panel).groupBy(*CANDIDATE)
            .agg(agg.alias("mape"), F.count(pair_ratio()).cast("int").alias("n_pairs")))


def median_ape(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    return _ape_summary(forecasts, panel, median_ape_agg())


def mean_ape(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    return _ape_summary(forecasts, panel, mean_ape_agg())


def fold_scores(scores: DataFrame, ensemble: DataFrame, panel: DataFrame, ranks: DataFrame | None = None,
                folds: tuple[int, int] = (1, 10)) -> DataFrame:
    """Per backtest run: rank-1 training and validation errors and the ensemble's test error."""
    lo, hi = folds
    ranks = ranks if ranks is not None else rank_candidates(scores)
    bt_scores = scores.where(F.col("fold").between(lo, hi))
    best = (bt_scores.join(ranks.where(F.col("rank") == 1).select(*CANDIDATE), CANDIDATE)
            .select(*RUN, nan_to_null("train_mape").alias("train_mape"), nan_to_null("val_mape").alias("val_mape")))
    runs = bt_scores.select(*RUN).distinct()
    test = (with_actuals(ensemble.where(F.col("fold").between(lo, hi)), panel)
            .groupBy(*RUN).agg(median_ape_agg().alias("test_mape"), F.min("ds").alias("test_start")))
    return (runs.join(best, RUN, "left").join(test, RUN, "left")
            .select(*RUN, "train_mape", "val_mape", "test_mape", "test_start"))


def mean_of_cents(col: str) -> Column:
    """Mean of values kept to 2 places, computed exactly and rounded half to even to 2 places."""
    return F.bround(F.avg(F.col(col).cast("decimal(18,2)")), 2).cast("double")


def median_of_cents(col: str) -> Column:
    """Median (mean of the middle two) of values kept to 2 places, exact, rounded half to even to 2 places.

    The values are taken in hundredths, where the middle of two neighbours is
    exactly representable, so a tie is rounded the same way on every engine.
    """
    cents = F.round(F.col(col) * 100).cast("long")
    return (F.bround(F.percentile(cents, 0.5), 0) / 100).cast("double")


def champion_model(scores: DataFrame) -> DataFrame:
    """Per entity, the family with the lowest mean test error over folds; a tie goes to SARIMAX."""
    order = F.when(F.col("family") == FAMILY_ORDER[0], 0).otherwise(1)
    means = (scores.groupBy(ENTITY, "family").agg(F.avg(F.col("test_mape").cast("decimal(18,2)")).alias("_mean"))
             .where(F.col("_mean").isNotNull()))
    w = Window.partitionBy(ENTITY).orderBy("_mean", order, "family")
    return (means.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(ENTITY, F.col("family").alias("best_model"),
                    F.bround("_mean", 2).cast("double").alias("mape_avg_min")))


def champion_summary(champions: DataFrame) -> DataFrame:
    """Entities won per family, their mean error, and the worst of them (ties to the smallest name)."""
    w = Window.partitionBy("best_model").orderBy(F.col("mape_avg_min").desc_nulls_last(), ENTITY)
    worst = (champions.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
             .select("best_model", F.col(ENTITY).alias("worst_entity")))
    stats = champions.groupBy("best_model").agg(F.count(F.lit(1)).alias("n_entities"),
                                                mean_of_cents("mape_avg_min").alias("mean_mape"))
    return stats.join(worst, "best_model").select("best_model", "n_entities", "mean_mape", "worst_entity")


def accuracy_by_size_class(scores: DataFrame, sizes: DataFrame) -> DataFrame:
    """Backtest test error per size class and family (the total and unknown entities in class null)."""
    joined = scores.join(sizes.select(ENTITY, "size_class"), ENTITY, "left")
    t = F.col("test_mape")
    return (joined.groupBy("size_class", "family")
            .agg(F.countDistinct(F.when(t.isNotNull(), F.col(ENTITY))).alias("n_entities"),
                 F.count(t).alias("n_folds"),
                 mean_of_cents("test_mape").alias("mean_test_mape"),
                 median_of_cents("test_mape").alias("median_test_mape")))


def route_families(ensemble: DataFrame, champions: DataFrame, fold: int = 0) -> DataFrame:
    """Keep, per entity, only its champion family's ensemble forecast of the production fold."""
    return (ensemble.where(F.col("fold") == fold)
            .join(champions.select(ENTITY, F.col("best_model").alias("family")), [ENTITY, "family"])
            .select(ENTITY, "ds", "family", "yhat", "yhat_lower", "yhat_upper"))


# DuckDB statements of the same results over the search logs, used as oracles.

SELECTION_CTES = """
clean_scores AS (
  SELECT *, CASE WHEN isnan(train_mape) THEN NULL ELSE train_mape END AS tm,
            CASE WHEN isnan(val_mape) THEN NULL ELSE val_mape END AS vm
  FROM candidate_scores),
weighted_score AS (
  SELECT billing_entity, fold, family, candidate_id, status,
         (tm * n_fit + vm * 46) / (n_fit + 46) AS score
  FROM clean_scores),
rank_candidates AS (
  SELECT billing_entity, fold, family, candidate_id, score,
         CAST(row_number() OVER (PARTITION BY billing_entity, fold, family
              ORDER BY CASE WHEN status = 'ok' AND score IS NOT NULL THEN 0 ELSE 1 END,
                       CASE WHEN status = 'ok' AND score IS NOT NULL THEN score END, candidate_id) AS INT) AS rank
  FROM weighted_score),
passing AS (
  SELECT s.billing_entity, s.fold, s.family, s.candidate_id, r.rank
  FROM (SELECT *, AVG(CASE WHEN status = 'ok' AND NOT isnan(aic) THEN aic END)
                    OVER (PARTITION BY billing_entity, fold, family) AS mean_aic
        FROM candidate_scores) s
  JOIN rank_candidates r USING (billing_entity, fold, family, candidate_id)
  WHERE s.refit_status = 'ok' AND (s.family <> 'sarimax' OR s.refit_aic < 2 * abs(s.mean_aic))),
select_ensemble AS (
  SELECT billing_entity, fold, family, candidate_id, rank, member_no FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY billing_entity, fold, family ORDER BY rank) AS INT) AS member_no
    FROM passing)
  WHERE member_no <= CASE family WHEN 'sarimax' THEN 5 WHEN 'additive' THEN 3 ELSE 0 END),
ensemble_mean AS (
  SELECT f.billing_entity, f.fold, f.family, f.ds, AVG(f.yhat) AS yhat, AVG(f.yhat_lower) AS yhat_lower,
         AVG(f.yhat_upper) AS yhat_upper, CAST(COUNT(*) AS INT) AS n_members
  FROM candidate_forecasts f JOIN select_ensemble m USING (billing_entity, fold, family, candidate_id)
  GROUP BY f.billing_entity, f.fold, f.family, f.ds)"""


def _panel_ctes():
    from ledgercast.operators.panel import DAILY_PANEL_CTES
    return DAILY_PANEL_CTES


PAIR_RATIO = ("CASE WHEN p.y IS NOT NULL AND p.y <> 0 AND {pred} <> 0 "
              "THEN abs((p.y - {pred}) / p.y) END")

SCORING_CTES = SELECTION_CTES + "," + _panel_ctes() + f""",
fold_runs AS (SELECT DISTINCT billing_entity, fold, family FROM candidate_scores WHERE fold BETWEEN 1 AND 10),
fold_best AS (
  SELECT s.billing_entity, s.fold, s.family, s.tm AS train_mape, s.vm AS val_mape
  FROM clean_scores s JOIN rank_candidates r USING (billing_entity, fold, family, candidate_id)
  WHERE r.rank = 1 AND s.fold BETWEEN 1 AND 10),
fold_test AS (
  SELECT e.billing_entity, e.fold, e.family,
         ROUND_EVEN(100 * quantile_cont({PAIR_RATIO.format(pred="e.yhat")}, 0.5), 2) AS test_mape,
         MIN(e.ds) AS test_start
  FROM ensemble_mean e LEFT JOIN daily_panel p USING (billing_entity, ds)
  WHERE e.fold BETWEEN 1 AND 10 GROUP BY e.billing_entity, e.fold, e.family),
fold_scores AS (
  SELECT r.billing_entity, r.fold, r.family, b.train_mape, b.val_mape, t.test_mape, t.test_start
  FROM fold_runs r LEFT JOIN fold_best b USING (billing_entity, fold, family)
  LEFT JOIN fold_test t USING (billing_entity, fold, family)),
family_means AS (
  SELECT billing_entity, family, AVG(CAST(test_mape AS DECIMAL(18,2))) AS m FROM fold_scores
  GROUP BY billing_entity, family HAVING AVG(test_mape) IS NOT NULL),
champion_model AS (
  SELECT billing_entity, family AS best_model, CAST(ROUND_EVEN(m, 2) AS DOUBLE) AS mape_avg_min FROM (
    SELECT *, row_number() OVER (PARTITION BY billing_entity
                                 ORDER BY m, CASE WHEN family = 'sarimax' THEN 0 ELSE 1 END, family) AS rn
    FROM family_means) WHERE rn = 1),
route_families AS (
  SELECT e.billing_entity, e.ds, e.family, e.yhat, e.yhat_lower, e.yhat_upper
  FROM ensemble_mean e JOIN champion_model c ON c.billing_entity = e.billing_entity AND c.best_model = e.family
  WHERE e.fold = 0)"""

WEIGHTED_SCORE_SQL = f"WITH {SELECTION_CTES}\nSELECT billing_entity, fold, family, candidate_id, score FROM weighted_score"
RANK_CANDIDATES_SQL = f"WITH {SELECTION_CTES}\nSELECT * FROM rank_candidates"
SELECT_ENSEMBLE_SQL = f"WITH {SELECTION_CTES}\nSELECT * FROM select_ensemble"
ENSEMBLE_MEAN_SQL = f"WITH {SELECTION_CTES}\nSELECT * FROM ensemble_mean"
FOLD_SCORES_SQL = f"WITH {SCORING_CTES}\nSELECT * FROM fold_scores"
CHAMPION_MODEL_SQL = f"WITH {SCORING_CTES}\nSELECT * FROM champion_model"
ROUTE_FAMILIES_SQL = f"WITH {SCORING_CTES}\nSELECT * FROM route_families"
CHAMPION_SUMMARY_SQL = f"""WITH {SCORING_CTES},
worst AS (SELECT best_model, billing_entity AS worst_entity FROM (
  SELECT *, row_number() OVER (PARTITION BY best_model ORDER BY mape_avg_min DESC, billing_entity) AS rn
  FROM champion_model) WHERE rn = 1)
SELECT best_model, COUNT(*) AS n_entities,
       CAST(ROUND_EVEN(AVG(CAST(mape_avg_min AS DECIMAL(18,2))), 2) AS DOUBLE) AS mean_mape, worst_entity
FROM champion_model JOIN worst USING (best_model) GROUP BY best_model, worst_entity"""

POINTWISE_APE_SQL = f"""WITH {_panel_ctes()}
SELECT f.billing_entity, f.fold, f.family, f.candidate_id, f.ds, p.y AS actual, f.yhat,
       CASE WHEN p.y IS NOT NULL AND p.y <> 0 THEN 100 * abs(p.y - f.yhat) / abs(p.y) END AS ape
FROM candidate_forecasts f LEFT JOIN daily_panel p USING (billing_entity, ds)"""


def _ape_sql(agg: str) -> str:
    ratio = PAIR_RATIO.format(pred="f.yhat")
    return f"""WITH {_panel_ctes()}
SELECT f.billing_entity, f.fold, f.family, f.candidate_id, ROUND_EVEN(100 * {agg.format(ratio)}, 2) AS mape,
       CAST(COUNT({ratio}) AS INT) AS n_pairs
FROM candidate_forecasts f LEFT JOIN daily_panel p USING (billing_entity, ds)
GROUP BY f.billing_entity, f.fold, f.family, f.candidate_id"""


MEDIAN_APE_SQL = _ape_sql("quantile_cont({}, 0.5)")
MEAN_APE_SQL = _ape_sql("AVG({})")


def accuracy_by_size_class_sql() -> str:
    from ledgercast.operators.profile import FORECAST_PROFILE_CTES
    sizes = FORECAST_PROFILE_CTES.replace("\nvalid_charges AS", "\nvalid_charges_s AS").replace(
        "FROM valid_charges GROUP", "FROM valid_charges_s GROUP")
    return f"""WITH {SCORING_CTES}, sizes AS (
  WITH {sizes} SELECT billing_entity, size_class FROM size_class)
SELECT s.size_class, f.family,
       COUNT(DISTINCT CASE WHEN f.test_mape IS NOT NULL THEN f.billing_entity END) AS n_entities,
       COUNT(f.test_mape) AS n_folds,
       CAST(ROUND_EVEN(AVG(CAST(f.test_mape AS DECIMAL(18,2))), 2) AS DOUBLE) AS mean_test_mape,
       ROUND_EVEN(quantile_cont(CAST(round(f.test_mape * 100) AS BIGINT), 0.5), 0) / 100 AS median_test_mape
FROM fold_scores f LEFT JOIN sizes s USING (billing_entity)
GROUP BY s.size_class, f.family"""


ACCURACY_BY_SIZE_CLASS_SQL = accuracy_by_size_class_sql()

BACKTEST_DETAIL_SQL = f"""WITH {SCORING_CTES}
SELECT e.billing_entity, e.family, e.fold,
       MIN(e.ds) OVER (PARTITION BY e.billing_entity, e.fold, e.family) AS predicted_dates,
       e.ds, p.y AS actual, e.yhat AS predicted
FROM ensemble_mean e LEFT JOIN daily_panel p USING (billing_entity, ds) WHERE e.fold BETWEEN 1 AND 10"""
