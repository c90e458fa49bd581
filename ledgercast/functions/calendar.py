"""The holiday calendar: dated holidays from rules, observed days and bridge days.

The calendar is a dimension derived from the rules table and a year range, so
its size is bounded by ``rules x years x 2`` rows no matter how much ledger
data there is. That bound is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Weekday numbers, Monday = 0, as the rules table uses them.
SATURDAY, SUNDAY, TUESDAY, THURSDAY = 5, 6, 1, 3


def _rule_date():
    year, month = F.col("year"), F.col("month")
    first = F.make_date(year, month, F.lit(1))
    last = F.last_day(first)
    target = F.col("weekday")
    nth_date = F.date_add(first, ((target - F.weekday(first) + 7) % 7 + 7 * (F.col("nth") - 1)).cast("int"))
    last_date = F.date_sub(last, ((F.weekday(last) - target + 7) % 7).cast("int"))
    return (F.when(F.col("day_of_month").isNotNull(), F.make_date(year, month, F.col("day_of_month")))
            .when(F.col("nth") == -1, last_date)
            .otherwise(nth_date))


def calendar_from_years(rules: DataFrame, years: DataFrame) -> DataFrame:
    """Dated holidays for each year of ``years`` (a one-column ``year`` table).

    A rule with a fixed day gives that date; otherwise the nth weekday of the
    month (nth = -1 for the last). A rule marked observed adds the Friday
    before a Saturday date and the Monday after a Sunday date as a row of its
    own, which may fall in the previous year. Columns ``ds, rule_key,
    is_minor, is_major, is_observed``.
    """
    dated = (F.broadcast(rules).crossJoin(years)  # the rules table is configuration (ten rows)
             .select("rule_key", "holiday_class", "observed", _rule_date().alias("ds")))
    actual = dated.select(
        "ds", "rule_key",
        (F.col("holiday_class") == "minor").cast("int").alias("is_minor"),
        (F.col("holiday_class") == "major").cast("int").alias("is_major"),
        F.lit(0).alias("is_observed"))
    wd = F.weekday("ds")
    shifted = F.when(wd == SATURDAY, F.date_sub("ds", 1)).when(wd == SUNDAY, F.date_add("ds", 1))
    observed = (dated.where(F.col("observed") & wd.isin(SATURDAY, SUNDAY))
                .select(shifted.alias("ds"), F.concat("rule_key", F.lit(" (observed)")).alias("rule_key"),
                        F.lit(0).alias("is_minor"), F.lit(0).alias("is_major"), F.lit(1).alias("is_observed")))
    return actual.unionByName(observed)


def holiday_calendar(spark: SparkSession, rules: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Dated holidays of the rules for ``first_year`` to ``last_year`` inclusive."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    return calendar_from_years(rules, years)


def bridge_days(calendar: DataFrame) -> DataFrame:
    """The Monday before each Tuesday holiday and the Friday after each Thursday holiday."""
    wd = F.weekday("ds")
    return (calendar.where(wd.isin(TUESDAY, THURSDAY))
            .select(F.when(wd == TUESDAY, F.date_sub("ds", 1)).otherwise(F.date_add("ds", 1)).alias("ds"))
            .distinct())


def holiday_days(calendar: DataFrame) -> DataFrame:
    """One row per date that carries any holiday flag or is a bridge day.

    Columns ``ds, minor_holiday, major_holiday, observed_holiday, is_extended,
    all_holidays``; several holidays on one date still give 1.
    """
    by_date = (calendar.groupBy("ds")
               .agg(F.max("is_minor").alias("minor_holiday"), F.max("is_major").alias("major_holiday"),
                    F.max("is_observed").alias("observed_holiday"))
               .withColumn("is_holiday", F.lit(1)))
    bridges = bridge_days(calendar).withColumn("is_extended", F.lit(1))
    return (by_date.join(bridges, "ds", "full")
            .select("ds",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
                      for c in ("minor_holiday", "major_holiday", "observed_holiday", "is_extended")],
                    F.lit(1).alias("all_holidays")))


def calendar_for(rules: DataFrame, panel: DataFrame, horizon: int = 0) -> DataFrame:
    """The holiday calendar covering the years of ``panel`` extended by ``horizon`` days.

    The year range is derived inside the plan, one year more at the end so a
    New Year observed on the 31st of December is present. Holidays are never
    silently missing for dates outside a fixed list of years.
    """
    years = (panel.agg(F.year(F.min("ds")).alias("_lo"),
                       (F.year(F.date_add(F.max("ds"), horizon)) + 1).alias("_hi"))
             .where(F.col("_lo").isNotNull())
             .select(F.explode(F.sequence(F.col("_lo").cast("int"), F.col("_hi").cast("int"))).alias("year")))
    return calendar_from_years(rules, years)


HOLIDAY_CALENDAR_CTES = """
cal_years AS (SELECT CAST(range AS INT) AS yr FROM range(2019, 2024)),
cal_dated AS (
  SELECT rule_key, holiday_class, observed,
         CASE WHEN day_of_month IS NOT NULL THEN make_date(yr, month, day_of_month)
              WHEN nth = -1 THEN last_day(make_date(yr, month, 1))
                   - CAST(((isodow(last_day(make_date(yr, month, 1))) - 1) - weekday + 7) % 7 AS INT)
              ELSE make_date(yr, month, 1)
                   + CAST((weekday - (isodow(make_date(yr, month, 1)) - 1) + 7) % 7 + 7 * (nth - 1) AS INT)
         END AS ds
  FROM holiday_rules, cal_years),
holiday_calendar AS (
  SELECT ds, rule_key, CAST(holiday_class = 'minor' AS INT) AS is_minor,
         CAST(holiday_class = 'major' AS INT) AS is_major, 0 AS is_observed
  FROM cal_dated
  UNION ALL
  SELECT CASE WHEN isodow(ds) = 6 THEN ds - 1 ELSE ds + 1 END, rule_key || ' (observed)', 0, 0, 1
  FROM cal_dated WHERE observed AND isodow(ds) IN (6, 7)),
bridge_days AS (
  SELECT DISTINCT CASE WHEN isodow(ds) = 2 THEN ds - 1 ELSE ds + 1 END AS ds
  FROM holiday_calendar WHERE isodow(ds) IN (2, 4))"""

HOLIDAY_CALENDAR_SQL = f"WITH {HOLIDAY_CALENDAR_CTES}\nSELECT * FROM holiday_calendar"
BRIDGE_DAYS_SQL = f"WITH {HOLIDAY_CALENDAR_CTES}\nSELECT * FROM bridge_days"
