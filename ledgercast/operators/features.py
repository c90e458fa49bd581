"""Calendar regressors and cleaning masks for every series day.

Holiday and bridge-day flags come from one broadcast lookup of the holiday
dimension (bounded by rules x years); month-end, day-of-month and harmonic
terms are plain date expressions, so the whole feature step is a single
narrow stage after the lookup.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.config import MASKS, REGRESSORS
from ledgercast.functions.calendar import HOLIDAY_CALENDAR_CTES, holiday_days
from ledgercast.functions.columns import int_flag

ENTITY = "billing_entity"
HOLIDAY_FLAGS = ("minor_holiday", "major_holiday", "observed_holiday")


def extend_horizon(eligible: DataFrame, horizon: int = 92) -> DataFrame:
    """Append ``horizon`` future days with a null value after each series' last day."""
    history = eligible.select(ENTITY, "ds", "y", F.lit(False).alias("is_future"))
    future = (eligible.groupBy(ENTITY).agg(F.max("ds").alias("_end"))
              .select(ENTITY, F.explode(F.sequence(F.date_add("_end", 1), F.date_add("_end", horizon))).alias("ds"),
                      F.lit(None).cast("double").alias("y"), F.lit(True).alias("is_future")))
    return history.unionByName(future)


def history_rows(eligible: DataFrame) -> DataFrame:
    """Backtest input: the eligible rows with no future days."""
    return eligible.select(ENTITY, "ds", "y", F.lit(False).alias("is_future"))


def with_holidays(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left-join the per-date holiday flags; dates without a holiday get 0."""
    days = F.broadcast(holiday_days(calendar))  # rules x years x 2 rows plus bridge days
    flags = ("minor_holiday", "major_holiday", "observed_holiday", "is_extended", "all_holidays")
    joined = rows.join(days, "ds", "left")
    return joined.select(*rows.columns, *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in flags])


def month_end_columns(ds: str = "ds") -> list:
    r = F.datediff(F.last_day(F.col(ds)), F.col(ds))
    return [int_flag(r == 0).alias("is_month_end"), int_flag(r == 1).alias("last_but_one_day"),
            int_flag(r == 2).alias("last_sec_day"), int_flag(r <= 2).alias("is_last_3_days")]


def day_of_month_columns(days=(13, 31), ds: str = "ds") -> list:
    return [int_flag(F.dayofmonth(F.col(ds)) == d).alias(f"day_{d}") for d in days]


def harmonic_columns(order: int = 1, ds: str = "ds") -> list:
    doy = F.dayofyear(F.col(ds)).cast("double")
    cols = []
    for k in range(1, order + 1):
        angle = F.lit(2 * math.pi * k / 365.25) * doy
        cols += [F.sin(angle).alias(f"sin_{k}"), F.cos(angle).alias(f"cos_{k}")]
    return cols


def holiday_flags(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    return with_holidays(rows, calendar).select(ENTITY, "ds", *HOLIDAY_FLAGS)


def holiday_mask(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    return with_holidays(rows, calendar).select(ENTITY, "ds", "all_holidays", "is_extended")


def month_end_flags(rows: DataFrame) -> DataFrame:
    return rows.select(ENTITY, "ds", *month_end_columns())


def day_of_month_flags(rows: DataFrame, days=(13, 31)) -> DataFrame:
    return rows.select(ENTITY, "ds", *day_of_month_columns(days))


def annual_harmonics(rows: DataFrame, order: int = 1) -> DataFrame:
    return rows.select(ENTITY, "ds", *harmonic_columns(order))


def feature_panel(rows: DataFrame, calendar: DataFrame, mode: str) -> DataFrame:
    """Value, the eleven regressors and the two masks for every row of ``rows``."""
    keys = [c for c in rows.columns if c not in ("mode", "is_future")]
    hol = with_holidays(rows.select(*keys), calendar)
    out = hol.select(F.lit(mode).alias("mode"), *keys, *HOLIDAY_FLAGS, "is_extended",
                     "all_holidays", *month_end_columns(), *day_of_month_columns(), *harmonic_columns())
    return out.select("mode", *keys, *REGRESSORS, *MASKS)


# DuckDB statements of the same results, used as oracles.

def feature_ctes(rows_cte: str, rows_name: str, keys: str = "r.billing_entity, r.ds, r.y") -> str:
    return rows_cte + "," + HOLIDAY_CALENDAR_CTES + f""",
holiday_by_date AS (
  SELECT ds, MAX(is_minor) AS minor_holiday, MAX(is_major) AS major_holiday,
         MAX(is_observed) AS observed_holiday FROM holiday_calendar GROUP BY ds),
feature_rows AS (
  SELECT {keys},
         CAST(COALESCE(h.minor_holiday, 0) AS INT) AS minor_holiday,
         CAST(COALESCE(h.major_holiday, 0) AS INT) AS major_holiday,
         CAST(COALESCE(h.observed_holiday, 0) AS INT) AS observed_holiday,
         CAST(r.ds IN (SELECT ds FROM bridge_days) AS INT) AS is_extended,
         CAST(last_day(r.ds) - r.ds = 0 AS INT) AS is_month_end,
         CAST(last_day(r.ds) - r.ds = 1 AS INT) AS last_but_one_day,
         CAST(last_day(r.ds) - r.ds = 2 AS INT) AS last_sec_day,
         CAST(day(r.ds) = 13 AS INT) AS day_13, CAST(day(r.ds) = 31 AS INT) AS day_31,
         sin(2 * pi() * dayofyear(r.ds) / 365.25) AS sin_1,
         cos(2 * pi() * dayofyear(r.ds) / 365.25) AS cos_1,
         CAST(h.ds IS NOT NULL OR r.ds IN (SELECT ds FROM bridge_days) AS INT) AS all_holidays,
         CAST(last_day(r.ds) - r.ds <= 2 AS INT) AS is_last_3_days
  FROM {rows_name} r LEFT JOIN holiday_by_date h USING (ds))"""


def extend_horizon_ctes(gate_ctes: str) -> str:
    return gate_ctes + """,
extend_horizon AS (
  SELECT billing_entity, ds, y, false AS is_future FROM eligible_series
  UNION ALL
  SELECT billing_entity,
         CAST(UNNEST(generate_series(MAX(ds) + 1, MAX(ds) + 92, INTERVAL 1 DAY)) AS DATE), NULL, true
  FROM eligible_series GROUP BY billing_entity)"""


def _forecast_gate():
    from ledgercast.operators.profile import FORECAST_GATE_CTES
    return FORECAST_GATE_CTES


EXTEND_HORIZON_CTES = extend_horizon_ctes(_forecast_gate())
EXTEND_HORIZON_SQL = f"WITH {EXTEND_HORIZON_CTES}\nSELECT * FROM extend_horizon"
FORECAST_FEATURE_CTES = feature_ctes(EXTEND_HORIZON_CTES, "extend_horizon")

HOLIDAY_FLAGS_SQL = (f"WITH {FORECAST_FEATURE_CTES}\nSELECT billing_entity, ds, minor_holiday, major_holiday, "
                     "observed_holiday FROM feature_rows")
HOLIDAY_MASK_SQL = f"WITH {FORECAST_FEATURE_CTES}\nSELECT billing_entity, ds, all_holidays, is_extended FROM feature_rows"
MONTH_END_FLAGS_SQL = (f"WITH {FORECAST_FEATURE_CTES}\nSELECT billing_entity, ds, is_month_end, last_but_one_day, "
                       "last_sec_day, is_last_3_days FROM feature_rows")
DAY_OF_MONTH_FLAGS_SQL = f"WITH {FORECAST_FEATURE_CTES}\nSELECT billing_entity, ds, day_13, day_31 FROM feature_rows"
ANNUAL_HARMONICS_SQL = f"WITH {FORECAST_FEATURE_CTES}\nSELECT billing_entity, ds, sin_1, cos_1 FROM feature_rows"
FEATURE_PANEL_SQL = f"WITH {FORECAST_FEATURE_CTES}\nSELECT 'forecast' AS mode, * FROM feature_rows"
