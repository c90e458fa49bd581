"""Reports: backtest detail, the production forecast report and its export form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.operators.quantiles import exact_quantiles
from ledgercast.operators.selection import BACKTEST_DETAIL_SQL, RUN, pair_ratio, with_actuals

ENTITY = "billing_entity"
REPORT_COLUMNS = ("billing_entity", "posted_date", "total_charge", "prediction", "lower95", "upper95")
REPORT_ORDER = (ENTITY, "ds", "is_forecast")


def backtest_detail(ensemble: DataFrame, panel: DataFrame, folds: tuple[int, int] = (1, 10)) -> DataFrame:
    """Each backtest fold's ensemble prediction beside the raw actual, per day."""
    lo, hi = folds
    rows = with_actuals(ensemble.where(F.col("fold").between(lo, hi)), panel)
    first = F.min("ds").over(Window.partitionBy(*RUN))
    return rows.select(ENTITY, "family", "fold", first.alias("predicted_dates"), "ds", "actual",
                       F.col("yhat").alias("predicted"))


def accuracy_by_horizon(detail: DataFrame) -> DataFrame:
    """Error and bias of the backtest forecasts per family and number of days ahead.

    ``mape`` is the median absolute error in percent over the ``n_pairs`` days
    on which neither value is null or 0. ``bias`` compares the sums over all
    days with an actual; positive means that the forecasts are too high.
    """
    keys = ["family", "days_ahead"]
    rows = detail.withColumn("days_ahead", (F.datediff("ds", "predicted_dates") + 1).cast("int"))
    has_actual = F.col("actual").isNotNull()
    rows = rows.withColumn("_ape", 100 * pair_ratio("actual", "predicted"))
    sums = rows.groupBy(*keys).agg(
        F.count("_ape").alias("n_pairs"), F.sum("actual").alias("_actual"),
        F.sum(F.when(has_actual, F.col("predicted"))).alias("_predicted"))
    medians = exact_quantiles(rows, "_ape", [0.5], keys)
    bias = F.try_divide(100 * (F.coalesce("_predicted", F.lit(0.0)) - F.col("_actual")), F.abs("_actual"))
    return (sums.join(medians, keys, "left")
            .select(*keys, "n_pairs", F.bround(F.col("quantiles")[0], 2).alias("mape"), F.bround(bias, 2).alias("bias")))


def forecast_report(routes: DataFrame, cleaned: DataFrame, fold: int = 0) -> DataFrame:
    """Cleaned history (fit and validation days) followed by the routed forecast with bounds.

    Only entities with routed forecasts appear; one with routes but no
    prepared history has forecast rows only.
    """
    routed = routes.select(ENTITY).distinct()
    history = (cleaned.where((F.col("fold") == fold) & F.col("role").isin("fit", "val"))
               .join(routed, ENTITY, "left_semi")
               .select(ENTITY, "ds", "y", F.lit(False).alias("is_forecast"),
                       F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper")))
    future = routes.select(ENTITY, "ds", F.col("yhat").alias("y"), F.lit(True).alias("is_forecast"),
                           F.col("yhat_lower").alias("lower"), F.col("yhat_upper").alias("upper"))
    return history.unionByName(future)


def anchor_row(report: DataFrame) -> DataFrame:
    """Repeat each entity's last history day as the first forecast point, bounds equal to its value."""
    last = F.max_by(F.struct("ds", "y"), "ds")
    anchors = (report.where(~F.col("is_forecast")).groupBy(ENTITY).agg(last.alias("_last"))
               .select(ENTITY, F.col("_last.ds").alias("ds"), F.col("_last.y").alias("y"),
                       F.lit(True).alias("is_forecast"), F.lit(True).alias("is_anchor"),
                       F.col("_last.y").alias("lower"), F.col("_last.y").alias("upper")))
    rows = report.select(ENTITY, "ds", "y", "is_forecast", F.lit(False).alias("is_anchor"), "lower", "upper")
    return rows.unionByName(anchors).orderBy(*REPORT_ORDER)


def whole_amount(col: str):
    """Half-even rounding to a whole number with thousands separators; null becomes ''."""
    r = F.bround(F.col(col), 0)
    text = F.when(r == 0, F.lit("0")).otherwise(F.format_number(r, 0))
    return F.coalesce(text, F.lit(""))


def format_report(anchored: DataFrame) -> DataFrame:
    """Display text: ``05-Mar-2019`` dates, ``1,234,568`` amounts, TRUE or FALSE flags."""
    return anchored.select(
        ENTITY, F.date_format("ds", "dd-MMM-yyyy").alias("posted_date"),
        whole_amount("y").alias("total_charge"),
        F.when(F.col("is_forecast"), "TRUE").otherwise("FALSE").alias("prediction"),
        whole_amount("lower").alias("lower95"), whole_amount("upper").alias("upper95"))


# Every field is quoted and quotes are doubled, so any entity name reads back as it was.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_report_csv(anchored: DataFrame, path: str) -> None:
    """Render the anchored report and write it as CSV with a header, in the fixed column order.

    One distributed sort by entity, day and forecast flag orders the rows
    before their dates become text. The part files are written in parallel
    and, read in name order, form one report in that order.
    """
    ordered = format_report(anchored.orderBy(*REPORT_ORDER)).select(*REPORT_COLUMNS)
    ordered.write.options(**CSV_OPTIONS, quoteAll=True).csv(path)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a written report, all columns as text."""
    schema = ", ".join(f"{c} string" for c in REPORT_COLUMNS)
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path).na.fill("")


def entity_forecast_status(entities: DataFrame, excluded: DataFrame, trimmed: DataFrame, rejected: DataFrame,
                           champions: DataFrame, report: DataFrame) -> DataFrame:
    """Why each entity does or does not get a production forecast (first reason that applies)."""
    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select(ENTITY).distinct().withColumn(name, F.lit(True))

    reasons = rejected.select(
        ENTITY, F.concat_ws(",", F.when(F.col("is_short"), "short"), F.when(F.col("is_stale"), "stale"),
                            F.when(F.col("is_sparse"), "sparse")).alias("_why"), F.lit(True).alias("_rej"))
    joined = (entities.select(ENTITY).distinct()
              .join(flag(excluded, "_exc"), ENTITY, "left")
              .join(flag(trimmed, "_kept"), ENTITY, "left")
              .join(reasons, ENTITY, "left")
              .join(flag(champions, "_champ"), ENTITY, "left")
              .join(flag(report.where(F.col("is_forecast")), "_fc"), ENTITY, "left"))
    status = (F.when(F.col("_exc"), "excluded").when(F.col("_kept").isNull(), "trimmed_away")
              .when(F.col("_rej"), "rejected").when(F.col("_champ").isNull(), "no_champion")
              .when(F.col("_fc").isNull(), "no_forecast").otherwise("forecast"))
    return joined.select(ENTITY, status.alias("status"),
                         F.when(status == "rejected", F.col("_why")).alias("reason"))


# DuckDB statements of the same results, used as oracles.

def _report_sql():
    from ledgercast.operators.cleaning import FORECAST_CLEANED_SQL
    from ledgercast.operators.selection import SCORING_CTES
    routes = f"(WITH {SCORING_CTES} SELECT * FROM route_families)"
    report = f"""
SELECT h.billing_entity, h.ds, h.y, false AS is_forecast, CAST(NULL AS DOUBLE) AS lower,
       CAST(NULL AS DOUBLE) AS upper
FROM ({FORECAST_CLEANED_SQL}) h
WHERE h.fold = 0 AND h.role IN ('fit', 'val') AND h.billing_entity IN (SELECT billing_entity FROM {routes})
UNION ALL
SELECT billing_entity, ds, yhat, true, yhat_lower, yhat_upper FROM {routes}"""
    anchored = f"""
WITH report AS ({report})
SELECT billing_entity, ds, y, is_forecast, false AS is_anchor, lower, upper FROM report
UNION ALL
SELECT billing_entity, MAX(ds), arg_max(y, ds), true, true, arg_max(y, ds), arg_max(y, ds)
FROM report WHERE NOT is_forecast GROUP BY billing_entity"""
    amount = ("COALESCE(CASE WHEN CAST(ROUND_EVEN({c}, 0) AS BIGINT) = 0 THEN '0' "
              "ELSE format('{{:,}}', CAST(ROUND_EVEN({c}, 0) AS BIGINT)) END, '')")
    formatted = f"""
SELECT billing_entity, strftime(ds, '%d-%b-%Y') AS posted_date, {amount.format(c='y')} AS total_charge,
       CASE WHEN is_forecast THEN 'TRUE' ELSE 'FALSE' END AS prediction,
       {amount.format(c='lower')} AS lower95, {amount.format(c='upper')} AS upper95
FROM ({anchored})"""
    return report, anchored, formatted


FORECAST_REPORT_SQL, ANCHOR_ROW_SQL, FORMAT_REPORT_SQL = _report_sql()


def _status_sql():
    from ledgercast.operators.panel import DAILY_PANEL_CTES
    from ledgercast.operators.profile import FORECAST_GATE_CTES
    from ledgercast.operators.selection import SCORING_CTES
    return f"""
WITH entities AS (
  SELECT DISTINCT billing_entity FROM (WITH {DAILY_PANEL_CTES} SELECT billing_entity FROM daily_panel)
  UNION SELECT 'All Entities'),
excluded AS (SELECT billing_entity FROM entity_directory WHERE excluded),
trimmed AS (SELECT DISTINCT billing_entity FROM (WITH {FORECAST_GATE_CTES} SELECT * FROM trim_partial_start)),
rejected AS (SELECT * FROM (WITH {FORECAST_GATE_CTES} SELECT * FROM rejected_series)),
champions AS (SELECT * FROM (WITH {SCORING_CTES} SELECT * FROM champion_model)),
forecasted AS (SELECT DISTINCT billing_entity FROM ({FORECAST_REPORT_SQL}) WHERE is_forecast)
SELECT e.billing_entity,
       CASE WHEN e.billing_entity IN (SELECT billing_entity FROM excluded) THEN 'excluded'
            WHEN e.billing_entity NOT IN (SELECT billing_entity FROM trimmed) THEN 'trimmed_away'
            WHEN r.billing_entity IS NOT NULL THEN 'rejected'
            WHEN e.billing_entity NOT IN (SELECT billing_entity FROM champions) THEN 'no_champion'
            WHEN e.billing_entity NOT IN (SELECT billing_entity FROM forecasted) THEN 'no_forecast'
            ELSE 'forecast' END AS status,
       CASE WHEN e.billing_entity NOT IN (SELECT billing_entity FROM excluded)
             AND e.billing_entity IN (SELECT billing_entity FROM trimmed) AND r.billing_entity IS NOT NULL
            THEN concat_ws(',', CASE WHEN r.is_short THEN 'short' END, CASE WHEN r.is_stale THEN 'stale' END,
                           CASE WHEN r.is_sparse THEN 'sparse' END) END AS reason
FROM entities e LEFT JOIN rejected r USING (billing_entity)"""


ENTITY_FORECAST_STATUS_SQL = _status_sql()


def monthly_forecast(report: DataFrame) -> DataFrame:
    """Monthly totals of the forecast report: history and forecast sums per entity and calendar month.

    ``report`` is the forecast report (history rows and forecast rows). A
    month that holds both the last history days and the first forecast days
    gets both sums. Bounds are not summed: a sum of daily bounds is not a
    bound of the monthly total.
    """
    hist, fc = ~F.col("is_forecast"), F.col("is_forecast")
    # Cleaned history values are amounts in cents or medians of such values, so
    # they have a few decimals at most and sum exactly as decimals.
    exact = F.col("y").cast("decimal(28,6)")
    return (report.groupBy(ENTITY, F.last_day("ds").alias("month_end"))
            .agg(F.bround(F.sum(F.when(hist, exact)), 2).cast("double").alias("history_y"),
                 F.bround(F.sum(F.when(fc, F.col("y"))), 2).alias("forecast_y"),
                 F.count_if(hist).cast("int").alias("n_history_days"),
                 F.count_if(fc).cast("int").alias("n_forecast_days")))


MONTHLY_FORECAST_SQL = f"""
SELECT billing_entity, last_day(ds) AS month_end,
       CAST(ROUND_EVEN(SUM(CASE WHEN NOT is_forecast THEN CAST(y AS DECIMAL(28,6)) END), 2) AS DOUBLE) AS history_y,
       ROUND_EVEN(SUM(CASE WHEN is_forecast THEN y END), 2) AS forecast_y,
       CAST(COUNT(*) FILTER (WHERE NOT is_forecast) AS INT) AS n_history_days,
       CAST(COUNT(*) FILTER (WHERE is_forecast) AS INT) AS n_forecast_days
FROM ({FORECAST_REPORT_SQL}) GROUP BY 1, 2"""

ACCURACY_BY_HORIZON_SQL = f"""
WITH detail AS ({BACKTEST_DETAIL_SQL}),
pairs AS (SELECT family, CAST(datediff('day', CAST(predicted_dates AS DATE), CAST(ds AS DATE)) + 1 AS INT) AS days_ahead,
                 actual, predicted, CASE WHEN actual <> 0 AND predicted <> 0 THEN 100 * abs((actual - predicted) / actual) END AS ape
          FROM detail)
SELECT family, days_ahead, COUNT(ape) AS n_pairs, ROUND_EVEN(quantile_cont(ape, 0.5), 2) AS mape,
       ROUND_EVEN(100 * (SUM(predicted) FILTER (WHERE actual IS NOT NULL) - SUM(actual)) / NULLIF(abs(SUM(actual)), 0), 2) AS bias
FROM pairs GROUP BY family, days_ahead"""
