"""Series profiling and the eligibility gates.

One aggregation per entity gives coverage, negative days and zero share; the
size class compares each entity's mean monthly charges with the quartiles over
all members, and staleness compares its last day with the latest day of any
series. Both of those cross-entity figures are one-row aggregates, so joining
them back is a broadcast of a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.config import TOTAL_LABEL, PrepareConfig
from ledgercast.functions.columns import money
from ledgercast.operators.panel import TRIM_END_CTES, TRIM_START_CTES
from ledgercast.operators.quantiles import exact_quantiles

ENTITY = "billing_entity"


def entity_coverage(panel: DataFrame) -> DataFrame:
    """First day, last day and number of days per series."""
    return panel.groupBy(ENTITY).agg(
        F.min("ds").alias("start_date"), F.max("ds").alias("end_date"),
        F.count(F.lit(1)).alias("days_count"))


def monthly_means(panel: DataFrame) -> DataFrame:
    """Mean over the calendar months an entity has rows in of that month's charges."""
    months = panel.groupBy(ENTITY, F.trunc("ds", "MM").alias("month")).agg(F.sum(money("y")).alias("m"))
    return months.groupBy(ENTITY).agg(F.avg("m").cast("double").alias("monthly_mean"))


def size_class(panel: DataFrame, total_label: str = TOTAL_LABEL, tie_is_large: bool = True) -> DataFrame:
    """Large at or above the members' Q3, Medium strictly between Q1 and Q3, else Small.

    The total series gets a row with null mean and class. With
    ``tie_is_large=False`` a mean equal to Q3 is Medium.
    """
    means = monthly_means(panel)
    members = means.where(F.col(ENTITY) != F.lit(total_label))
    quart = exact_quantiles(members, "monthly_mean", [0.25, 0.75]).withColumnRenamed("quantiles", "_q")  # one row
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    mm = F.col("monthly_mean")
    large = (mm >= q3) if tie_is_large else (mm > q3)
    labelled = (members.crossJoin(F.broadcast(quart))
                .select(ENTITY, "monthly_mean",
                        F.when(large, "Large").when(mm > q1, "Medium").otherwise("Small").alias("size_class")))
    total = (means.where(F.col(ENTITY) == F.lit(total_label))
             .select(ENTITY, F.lit(None).cast("double").alias("monthly_mean"),
                     F.lit(None).cast("string").alias("size_class")))
    return labelled.unionByName(total)


def staleness(coverage: DataFrame) -> DataFrame:
    """Days from each series' last day to the latest day of any series."""
    latest = coverage.agg(F.max("end_date").alias("_latest"))
    return (coverage.crossJoin(F.broadcast(latest))
            .select(ENTITY, F.datediff("_latest", "end_date").cast("int").alias("days_missing")))


def day_stats(panel: DataFrame) -> DataFrame:
    """Coverage, negative days and whole-percent zero share in one aggregation."""
    return panel.groupBy(ENTITY).agg(
        F.min("ds").alias("start_date"), F.max("ds").alias("end_date"),
        F.count(F.lit(1)).alias("days_count"),
        F.count_if(F.col("y") < 0).alias("negative_days"),
        F.bround(F.lit(100.0) * F.count_if(F.col("y") == 0) / F.count(F.lit(1)), 0).alias("zero_pct"))


def negative_days(panel: DataFrame) -> DataFrame:
    return day_stats(panel).select(ENTITY, "negative_days")


def zero_share(panel: DataFrame) -> DataFrame:
    return day_stats(panel).select(ENTITY, "zero_pct")


def entity_profile(panel: DataFrame, mode: str, total_label: str = TOTAL_LABEL,
                   tie_is_large: bool = True) -> DataFrame:
    """One profile row per series of ``panel``, taken before any gate drops it."""
    stats = day_stats(panel)
    latest = stats.agg(F.max("end_date").alias("_latest"))
    sizes = size_class(panel, total_label, tie_is_large).select(ENTITY, "size_class")
    return (stats.join(sizes, ENTITY, "left").crossJoin(F.broadcast(latest))
            .select(F.lit(mode).alias("mode"), ENTITY, "start_date", "end_date", "days_count",
                    "size_class", F.datediff("_latest", "end_date").cast("int").alias("days_missing"),
                    "negative_days", "zero_pct"))


def gate_flags(cfg: PrepareConfig):
    return {
        "is_short": F.col("days_count") < cfg.min_days,
        "is_stale": F.col("days_missing") > cfg.max_stale,
        "is_sparse": F.col("zero_pct") > cfg.max_zero_pct,
    }


def eligible_entities(profile: DataFrame, cfg: PrepareConfig) -> DataFrame:
    g = gate_flags(cfg)
    return profile.where(~(g["is_short"] | g["is_stale"] | g["is_sparse"])).select(ENTITY)


def eligible_series(panel: DataFrame, profile: DataFrame, cfg: PrepareConfig) -> DataFrame:
    """Rows of the series that pass all three gates: ``mode, billing_entity, ds, y``."""
    return (panel.join(eligible_entities(profile, cfg), ENTITY, "left_semi")
            .select(F.lit(cfg.mode).alias("mode"), ENTITY, "ds", "y"))


def rejected_series(profile: DataFrame, cfg: PrepareConfig) -> DataFrame:
    """The series the gates drop, with the gate or gates that drop each one."""
    g = gate_flags(cfg)
    return (profile.where(g["is_short"] | g["is_stale"] | g["is_sparse"])
            .select(F.lit(cfg.mode).alias("mode"), ENTITY,
                    g["is_short"].alias("is_short"), g["is_stale"].alias("is_stale"),
                    g["is_sparse"].alias("is_sparse"), "days_count", "days_missing", "zero_pct"))


def _fence_counts(q1, q3):
    iqr = q3 - q1
    y = F.col("y")
    return [
        F.count_if((y < q1 - 1.5 * iqr) | (y > q3 + 1.5 * iqr)).alias("n_out_15"),
        F.count_if((y < q1 - 2.0 * iqr) | (y > q3 + 2.0 * iqr)).alias("n_out_20"),
    ]


def outlier_profile(panel: DataFrame) -> DataFrame:
    """Exact quartiles, spread, negatives and counts outside the 1.5 and 2.0 IQR fences.

    The quartiles are a window aggregate over the entity, so the counts reuse
    the same partitioning and the plan has a single exchange.
    """
    w = Window.partitionBy(ENTITY)
    with_q = panel.select(ENTITY, "y", F.expr("percentile(y, array(0.25, 0.75))").over(w).alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return (with_q.groupBy(ENTITY)
            .agg(F.first(q1).alias("q1"), F.first(q3).alias("q3"),
                 F.count_if(F.col("y") < 0).alias("n_negative"), *_fence_counts(q1, q3))
            .select(ENTITY, "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
                    "n_negative", "n_out_15", "n_out_20"))


def approx_outlier_profile(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`outlier_profile` with mergeable approximate quartiles.

    The quartile sketches combine on the map side, so an entity with very many
    rows never lands in one task; only the small quartile table is joined back.
    """
    q = (panel.groupBy(ENTITY)
         .agg(F.percentile_approx("y", [0.25, 0.75], accuracy).alias("_q"))
         .select(ENTITY, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))
    return (panel.join(q, ENTITY)
            .groupBy(ENTITY, "q1", "q3")
            .agg(F.count_if(F.col("y") < 0).alias("n_negative"), *_fence_counts(F.col("q1"), F.col("q3")))
            .select(ENTITY, "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
                    "n_negative", "n_out_15", "n_out_20"))


# DuckDB statements of the same results, used as oracles.

def profile_ctes(panel_cte: str, panel_name: str, mode: str) -> str:
    return panel_cte + f""",
day_stats AS (
  SELECT billing_entity, MIN(ds) AS start_date, MAX(ds) AS end_date, COUNT(*) AS days_count,
         COUNT(*) FILTER (WHERE y < 0) AS negative_days,
         ROUND_EVEN(CAST(100 AS DOUBLE) * COUNT(*) FILTER (WHERE y = 0) / COUNT(*), 0) AS zero_pct
  FROM {panel_name} GROUP BY billing_entity),
month_sums AS (
  SELECT billing_entity, date_trunc('month', ds) AS m, SUM(CAST(y AS DECIMAL(18,2))) AS s
  FROM {panel_name} GROUP BY 1, 2),
monthly_means AS (
  SELECT billing_entity, CAST(AVG(s) AS DOUBLE) AS monthly_mean FROM month_sums GROUP BY 1),
quartiles AS (
  SELECT quantile_cont(monthly_mean, 0.25) AS q1, quantile_cont(monthly_mean, 0.75) AS q3
  FROM monthly_means WHERE billing_entity <> 'All Entities'),
size_class AS (
  SELECT billing_entity,
         CASE WHEN billing_entity = 'All Entities' THEN NULL ELSE monthly_mean END AS monthly_mean,
         CASE WHEN billing_entity = 'All Entities' THEN NULL
              WHEN monthly_mean >= q3 THEN 'Large' WHEN monthly_mean > q1 THEN 'Medium'
              ELSE 'Small' END AS size_class
  FROM monthly_means, quartiles),
entity_profile AS (
  SELECT '{mode}' AS mode, s.billing_entity, start_date, end_date, days_count, size_class,
         CAST(datediff('day', end_date, (SELECT MAX(end_date) FROM day_stats)) AS INT) AS days_missing,
         negative_days, zero_pct
  FROM day_stats s LEFT JOIN size_class c USING (billing_entity))"""


FORECAST_PROFILE_CTES = profile_ctes(TRIM_START_CTES, "trim_partial_start", "forecast")
BACKTEST_PROFILE_CTES = profile_ctes(TRIM_END_CTES, "trim_partial_end", "backtest")

ENTITY_COVERAGE_SQL = f"""WITH {TRIM_START_CTES}
SELECT billing_entity, MIN(ds) AS start_date, MAX(ds) AS end_date, COUNT(*) AS days_count
FROM trim_partial_start GROUP BY 1"""

SIZE_CLASS_SQL = f"WITH {FORECAST_PROFILE_CTES}\nSELECT * FROM size_class"
STALENESS_SQL = f"WITH {FORECAST_PROFILE_CTES}\nSELECT billing_entity, days_missing FROM entity_profile"
NEGATIVE_DAYS_SQL = f"WITH {FORECAST_PROFILE_CTES}\nSELECT billing_entity, negative_days FROM day_stats"
ZERO_SHARE_SQL = f"WITH {FORECAST_PROFILE_CTES}\nSELECT billing_entity, zero_pct FROM day_stats"
ENTITY_PROFILE_SQL = f"WITH {FORECAST_PROFILE_CTES}\nSELECT * FROM entity_profile"
ENTITY_PROFILE_BACKTEST_SQL = f"WITH {BACKTEST_PROFILE_CTES}\nSELECT * FROM entity_profile"


def gate_ctes(profile_cte: str, panel_name: str, mode: str, min_days: int, max_stale: int,
              max_zero: float) -> str:
    return profile_cte + f""",
rejected_series AS (
  SELECT mode, billing_entity, days_count < {min_days} AS is_short, days_missing > {max_stale} AS is_stale,
         zero_pct > {max_zero} AS is_sparse, days_count, days_missing, zero_pct
  FROM entity_profile
  WHERE days_count < {min_days} OR days_missing > {max_stale} OR zero_pct > {max_zero}),
eligible_series AS (
  SELECT '{mode}' AS mode, billing_entity, ds, y FROM {panel_name}
  WHERE billing_entity IN (SELECT billing_entity FROM entity_profile
                           WHERE days_count >= {min_days} AND days_missing <= {max_stale}
                             AND zero_pct <= {max_zero}))"""


FORECAST_GATE_CTES = gate_ctes(FORECAST_PROFILE_CTES, "trim_partial_start", "forecast", 230, 0, 90)
BACKTEST_GATE_CTES = gate_ctes(BACKTEST_PROFILE_CTES, "trim_partial_end", "backtest", 276, 1, 90)

ELIGIBLE_SERIES_SQL = f"WITH {FORECAST_GATE_CTES}\nSELECT * FROM eligible_series"
REJECTED_SERIES_SQL = f"WITH {FORECAST_GATE_CTES}\nSELECT * FROM rejected_series"

OUTLIER_PROFILE_SQL = f"""WITH {TRIM_START_CTES},
q AS (SELECT billing_entity, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3
      FROM trim_partial_start GROUP BY 1)
SELECT billing_entity, q1, q3, q3 - q1 AS iqr,
       COUNT(*) FILTER (WHERE y < 0) AS n_negative,
       COUNT(*) FILTER (WHERE y < q1 - 1.5 * (q3 - q1) OR y > q3 + 1.5 * (q3 - q1)) AS n_out_15,
       COUNT(*) FILTER (WHERE y < q1 - 2.0 * (q3 - q1) OR y > q3 + 2.0 * (q3 - q1)) AS n_out_20
FROM trim_partial_start JOIN q USING (billing_entity) GROUP BY billing_entity, q1, q3"""
