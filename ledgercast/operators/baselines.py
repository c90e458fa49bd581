"""Closed-form baseline forecasts, written as plain DataFrame operations.

They are the grid's two closed-form candidates: ``(0,0,0)(0,1,0,7)`` without
regressors is the seasonal naive forecast and ``(0,1,0)`` the random walk.
Each entity contributes at most its last seven days to a bounded array, so
no group ever grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTITY = "billing_entity"


def _last_days(eligible: DataFrame, days: int) -> DataFrame:
    """Per entity: its last day and the values of its last ``days`` days, oldest first."""
    end = F.max("ds").over(Window.partitionBy(ENTITY))
    tail = (eligible.select(ENTITY, "ds", "y").withColumn("_end", end)
            .where(F.col("ds") > F.date_sub("_end", days)))
    return tail.groupBy(ENTITY).agg(F.max("ds").alias("_end"),
                                    F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("_tail"))


def seasonal_naive(eligible: DataFrame, horizon: int = 92, period: int = 7) -> DataFrame:
    """Forecast day ``L + h`` with the value of day ``L + h - period * ceil(h / period)``."""
    tail = _last_days(eligible, period)
    h = F.col("_h")
    src = F.date_sub(F.date_add("_end", h), (F.ceil(h / F.lit(period)) * period).cast("int"))
    return (tail.select(ENTITY, "_end", "_tail", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
            .select(ENTITY, F.date_add("_end", h).alias("ds"),
                    F.filter("_tail", lambda r: r["ds"] == src)[0]["y"].alias("yhat")))


def random_walk(eligible: DataFrame, horizon: int = 92) -> DataFrame:
    """Hold the last observed value for every future day."""
    last = eligible.groupBy(ENTITY).agg(F.max_by("y", "ds").alias("_y"), F.max("ds").alias("_end"))
    return last.select(ENTITY, F.explode(F.sequence(F.date_add("_end", 1), F.date_add("_end", horizon))).alias("ds"),
                       F.col("_y").alias("yhat"))


def baseline_ctes(gate_ctes: str) -> str:
    return gate_ctes + """,
last_day AS (SELECT billing_entity, MAX(ds) AS l FROM eligible_series GROUP BY 1),
future AS (SELECT billing_entity, l, CAST(h AS INT) AS h FROM last_day, range(1, 93) t(h))"""


def _gate():
    from ledgercast.operators.profile import FORECAST_GATE_CTES
    return FORECAST_GATE_CTES


SEASONAL_NAIVE_FORECAST_SQL = f"""WITH {baseline_ctes(_gate())}
SELECT f.billing_entity, CAST(f.l + f.h AS DATE) AS ds, e.y AS yhat
FROM future f JOIN eligible_series e
  ON e.billing_entity = f.billing_entity AND e.ds = CAST(f.l + f.h - 7 * CAST(ceil(f.h / 7.0) AS INT) AS DATE)"""

RANDOM_WALK_FORECAST_SQL = f"""WITH {baseline_ctes(_gate())}
SELECT f.billing_entity, CAST(f.l + f.h AS DATE) AS ds, e.y AS yhat
FROM future f JOIN eligible_series e ON e.billing_entity = f.billing_entity AND e.ds = f.l"""


def baseline_fold_scores(cleaned: DataFrame, period: int = 7, folds: tuple[int, int] = (1, 10)) -> DataFrame:
    """Backtest test error of the two closed-form baselines, in the shape of the model fold scores.

    Per entity and backtest fold, the seasonal naive forecast repeats the
    fold's last ``period`` training days (cleaned values, as the models see
    them) and the random walk holds its last training value; each is scored
    against the raw test values by the median absolute percentage error.
    The rows line up with the model families' fold scores, so a model family
    can be compared with the baselines fold by fold.
    """
    from ledgercast.operators.selection import median_ape_agg
    lo, hi = folds
    rows = cleaned.where(F.col("fold").between(lo, hi))
    train = rows.where(F.col("role").isin("fit", "val"))
    last = train.groupBy(ENTITY, "fold").agg(F.max("ds").alias("_end"), F.max_by("y", "ds").alias("_last_y"))
    test = (rows.where(F.col("role") == "test").join(last, [ENTITY, "fold"])
            .withColumn("_h", F.datediff("ds", "_end")))
    src = F.date_sub("ds", (F.ceil(F.col("_h") / F.lit(period)) * period).cast("int"))
    seasonal = (test.withColumn("_src", src)
                .join(train.select(ENTITY, "fold", F.col("ds").alias("_src"), F.col("y").alias("_yhat")),
                      [ENTITY, "fold", "_src"], "left")
                .select(ENTITY, "fold", F.lit("seasonal_naive").alias("family"), "ds",
                        F.col("y_raw").alias("actual"), F.col("_yhat").alias("yhat")))
    walk = test.select(ENTITY, "fold", F.lit("random_walk").alias("family"), "ds",
                       F.col("y_raw").alias("actual"), F.col("_last_y").alias("yhat"))
    return (seasonal.unionByName(walk).groupBy(ENTITY, "fold", "family")
            .agg(median_ape_agg().alias("test_mape"), F.min("ds").alias("test_start")))


def _baseline_scores_sql() -> str:
    from ledgercast.operators.cleaning import BACKTEST_CLEANED_SQL
    ratio = "CASE WHEN actual IS NOT NULL AND actual <> 0 AND yhat <> 0 THEN abs((actual - yhat) / actual) END"
    return f"""
WITH c AS ({BACKTEST_CLEANED_SQL}),
train AS (SELECT * FROM c WHERE role IN ('fit', 'val') AND fold BETWEEN 1 AND 10),
last AS (SELECT billing_entity, fold, MAX(ds) AS e, arg_max(y, ds) AS last_y FROM train GROUP BY 1, 2),
test AS (
  SELECT t.billing_entity, t.fold, t.ds, t.y_raw AS actual, l.last_y, datediff('day', l.e, t.ds) AS h
  FROM c t JOIN last l USING (billing_entity, fold) WHERE t.role = 'test'),
pairs AS (
  SELECT t.billing_entity, t.fold, 'seasonal_naive' AS family, t.ds, t.actual, s.y AS yhat
  FROM test t LEFT JOIN train s ON s.billing_entity = t.billing_entity AND s.fold = t.fold
   AND s.ds = CAST(t.ds - 7 * CAST(ceil(t.h / 7.0) AS INT) AS DATE)
  UNION ALL
  SELECT billing_entity, fold, 'random_walk', ds, actual, last_y FROM test)
SELECT billing_entity, fold, family, ROUND_EVEN(100 * quantile_cont({ratio}, 0.5), 2) AS test_mape,
       MIN(ds) AS test_start
FROM pairs GROUP BY billing_entity, fold, family"""


BASELINE_FOLD_SCORES_SQL = _baseline_scores_sql()
