"""Outlier repair and month-end suppression on training days, and regressor scaling.

All steps are window aggregates whose partition keys start with the entity,
so once the fold panel is hash-partitioned by entity the whole chain runs
without another exchange; each step only re-sorts within its partitions.

The repair rule: within a group, take linearly interpolated quartiles; a value
strictly outside ``[Q1 - k*IQR, Q3 + k*IQR]`` becomes the median of the
group's non-outliers. One pass, no clipping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.config import MASKS, MONTH_END_FLAGS, REGRESSORS
from ledgercast.operators.features import feature_panel

ENTITY = "billing_entity"
TRAINING = ("fit", "val")


def is_training() -> Column:
    return F.col("role").isin(*TRAINING)


def repair(df: DataFrame, value: str, member: Column, keys: list[str], k: float = 2.0,
           out: str = "y_clean", flag: str = "is_outlier") -> DataFrame:
    """Apply the repair rule to ``value`` over the rows where ``member`` holds, per ``keys``.

    Rows outside ``member`` keep their value and are never outliers. The group
    statistics are window aggregates over ``keys`` that ignore non-members.
    """
    w = Window.partitionBy(*keys)
    v = F.col(value)
    inside = F.when(member, v)
    q = F.expr("percentile(_in, array(0.25, 0.75))")
    staged = (df.withColumn("_in", inside)
              .withColumn("_q", q.over(w)))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    outlier = member & ((v < q1 - k * iqr) | (v > q3 + k * iqr))
    staged = (staged.withColumn(flag, F.coalesce(outlier, F.lit(False)))
              .withColumn("_keep", F.when(~F.col(flag), F.col("_in")))
              .withColumn("_med", F.percentile("_keep", 0.5).over(w)))
    return (staged.withColumn(out, F.when(F.col(flag), F.col("_med")).otherwise(v))
            .drop("_in", "_q", "_keep", "_med"))


def with_blocks(rows: DataFrame, block_days: int = 365) -> DataFrame:
    """Attach the year block of each training row (null on test rows).

    Computed with windows over the fold, as :func:`year_blocks` defines it, so
    no join and no exchange is needed.
    """
    w = Window.partitionBy(ENTITY, "fold")
    train = is_training()
    n = F.count_if(train).over(w)
    b = F.greatest(F.lit(1), F.bround(n / F.lit(float(block_days)), 0).cast("int"))
    pos = F.datediff("ds", F.min(F.when(train, F.col("ds"))).over(w))
    block = F.when(train, F.least(F.floor(pos / F.lit(block_days)).cast("int"), b - 1))
    return rows.withColumn("block", block.cast("int"))


def repair_weekday_outliers(rows: DataFrame, k: float = 2.0, block_days: int = 365) -> DataFrame:
    """Repair ordinary training days per entity, fold, year block and weekday.

    ``rows`` carry ``billing_entity, fold, ds, role, y`` and both masks; the
    output adds ``y_raw``, ``y_clean`` and ``is_outlier`` for this step.
    """
    staged = with_blocks(rows, block_days).withColumn("weekday", F.weekday("ds")).withColumn("y_raw", F.col("y"))
    ordinary = is_training() & (F.col("all_holidays") == 0) & (F.col("is_last_3_days") == 0)
    return repair(staged, "y_raw", ordinary, [ENTITY, "fold", "block", "weekday"], k).drop("weekday")


def repair_month_end_outliers(rows: DataFrame, value: str = "y_clean", k: float = 2.0) -> DataFrame:
    """Repair all month-end training days of a fold, pooled."""
    staged = rows.withColumn("y_in", F.col(value))
    member = is_training() & (F.col("is_last_3_days") == 1)
    return repair(staged.drop("y_clean", "is_outlier"), "y_in", member, [ENTITY, "fold"], k)


def repair_holiday_outliers(rows: DataFrame, value: str = "y_clean", k: float = 2.0) -> DataFrame:
    """Repair all holiday and bridge training days of a fold, pooled, after the month-end step."""
    staged = rows.withColumn("y_in", F.col(value))
    member = is_training() & (F.col("all_holidays") == 1)
    return repair(staged.drop("y_clean", "is_outlier"), "y_in", member, [ENTITY, "fold"], k)


def suppress_month_end(rows: DataFrame) -> DataFrame:
    """Zero the month-end regressors on training days where a major holiday is in the last three days."""
    hit = is_training() & (F.col("major_holiday") == 1) & (F.col("is_last_3_days") == 1)
    return rows.select(*[F.when(hit, F.lit(0)).otherwise(F.col(c)).cast("int").alias(c)
                         if c in MONTH_END_FLAGS else F.col(c) for c in rows.columns])


def fold_features(folds: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fold rows with the regressors and masks of their day.

    Features depend on the date only, so they are computed on the fold rows
    themselves (a broadcast lookup plus expressions) instead of joining a
    feature panel back, which would shuffle the fold rows.
    """
    feats = feature_panel(folds.select(ENTITY, "fold", "ds", "role", "y"), calendar, "")
    return feats.select(ENTITY, "fold", "ds", "role", "y", *REGRESSORS, *MASKS)


def clean_training_window(fold_rows: DataFrame, k: float = 2.0, block_days: int = 365) -> DataFrame:
    """Weekday, month-end and holiday repair, then month-end suppression, per fold.

    ``fold_rows`` are fold rows joined to their features. Test rows are never
    read by the repair statistics and keep their raw value and flags.
    """
    step1 = repair_weekday_outliers(fold_rows, k, block_days)
    step2 = repair_month_end_outliers(step1, k=k)
    step3 = repair_holiday_outliers(step2, k=k)
    cleaned = step3.withColumn("y", F.when(is_training(), F.col("y_clean")).otherwise(F.col("y_raw")))
    cleaned = suppress_month_end(cleaned)
    return cleaned.select(ENTITY, "fold", "ds", "role", "y", "y_raw", *REGRESSORS, *MASKS)


def scale_regressors(cleaned: DataFrame) -> DataFrame:
    """Min-max scale each regressor per entity and fold over all of the fold's rows.

    A constant regressor becomes 0. The target is not scaled and the masks are dropped.
    """
    w = Window.partitionBy(ENTITY, "fold")
    scaled = []
    for c in REGRESSORS:
        lo, hi = F.min(c).over(w), F.max(c).over(w)
        x = F.col(c).cast("double")
        scaled.append(F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo)).alias(c))
    return cleaned.select(ENTITY, "fold", "ds", "role", "y", *scaled)


# DuckDB statements of the same results, used as oracles.

def _repair_sql(src: str, value: str, member: str, keys: str, tag: str) -> str:
    return f"""
{tag}_q AS (
  SELECT *, quantile_cont(CASE WHEN {member} THEN {value} END, 0.25) OVER g AS {tag}_q1,
            quantile_cont(CASE WHEN {member} THEN {value} END, 0.75) OVER g AS {tag}_q3
  FROM {src} WINDOW g AS (PARTITION BY {keys})),
{tag}_o AS (
  SELECT *, COALESCE({member} AND ({value} < {tag}_q1 - 2 * ({tag}_q3 - {tag}_q1)
                                   OR {value} > {tag}_q3 + 2 * ({tag}_q3 - {tag}_q1)), false) AS {tag}_out
  FROM {tag}_q),
{tag} AS (
  SELECT *, CASE WHEN {tag}_out THEN quantile_cont(CASE WHEN {member} AND NOT {tag}_out THEN {value} END, 0.5)
                                     OVER (PARTITION BY {keys})
                 ELSE {value} END AS {tag}_v
  FROM {tag}_o)"""


def cleaning_statement(feature_ctes: str) -> str:
    """A full statement over ``feature_rows`` (fold rows with features) giving the cleaned rows."""
    train = "role IN ('fit', 'val')"
    return "WITH " + feature_ctes + f""",
blk AS (
  SELECT *, CASE WHEN {train} THEN LEAST(
                CAST(FLOOR(datediff('day', MIN(CASE WHEN {train} THEN ds END) OVER w, ds) / 365) AS INT),
                CAST(GREATEST(1, ROUND_EVEN(COUNT(*) FILTER (WHERE {train}) OVER w / 365.0, 0)) AS INT) - 1)
            END AS block,
         isodow(ds) - 1 AS wd
  FROM feature_rows WINDOW w AS (PARTITION BY billing_entity, fold)),""" + _repair_sql(
        "blk", "y", f"({train} AND all_holidays = 0 AND is_last_3_days = 0)",
        "billing_entity, fold, block, wd", "s1") + "," + _repair_sql(
        "s1", "s1_v", f"({train} AND is_last_3_days = 1)", "billing_entity, fold", "s2") + "," + _repair_sql(
        "s2", "s2_v", f"({train} AND all_holidays = 1)", "billing_entity, fold", "s3") + f"""
SELECT billing_entity, fold, ds, role, y_raw, y_weekday, out_weekday, y_month_end, out_month_end,
       y_clean, out_holiday, block,
       CASE WHEN {train} THEN y_clean ELSE y_raw END AS y,
       minor_holiday, major_holiday, observed_holiday, is_extended,
       CASE WHEN {train} AND major_holiday = 1 AND is_last_3_days = 1 THEN 0 ELSE is_month_end END AS is_month_end,
       CASE WHEN {train} AND major_holiday = 1 AND is_last_3_days = 1 THEN 0 ELSE last_but_one_day END
         AS last_but_one_day,
       CASE WHEN {train} AND major_holiday = 1 AND is_last_3_days = 1 THEN 0 ELSE last_sec_day END AS last_sec_day,
       day_13, day_31, sin_1, cos_1, all_holidays, is_last_3_days
FROM (SELECT *, y AS y_raw, s1_v AS y_weekday, s1_out AS out_weekday, s2_v AS y_month_end,
             s2_out AS out_month_end, s3_v AS y_clean, s3_out AS out_holiday FROM s3)"""


def _statements():
    from ledgercast.operators.features import feature_ctes
    from ledgercast.operators.folds import HOLDOUT_CTES, ROLLING_FOLDS_CTES
    keys = "r.billing_entity, r.fold, r.ds, r.role, r.y"
    backtest = cleaning_statement(feature_ctes(ROLLING_FOLDS_CTES, "rolling_folds", keys))
    forecast = cleaning_statement(feature_ctes(HOLDOUT_CTES, "holdout_split", keys))
    return backtest, forecast


BACKTEST_CLEANED_SQL, FORECAST_CLEANED_SQL = _statements()
ALL_CLEANED_SQL = f"SELECT * FROM ({BACKTEST_CLEANED_SQL}) UNION ALL SELECT * FROM ({FORECAST_CLEANED_SQL})"

CLEAN_TRAINING_WINDOW_SQL = f"""
SELECT billing_entity, fold, ds, role, y, y_raw, minor_holiday, major_holiday, observed_holiday, is_extended,
       is_month_end, last_but_one_day, last_sec_day, day_13, day_31, sin_1, cos_1, all_holidays, is_last_3_days
FROM ({ALL_CLEANED_SQL})"""

REPAIR_WEEKDAY_OUTLIERS_SQL = f"""
SELECT billing_entity, fold, ds, y_raw, y_weekday AS y_clean, out_weekday AS is_outlier
FROM ({ALL_CLEANED_SQL}) WHERE role IN ('fit', 'val')"""

REPAIR_MONTH_END_OUTLIERS_SQL = f"""
SELECT billing_entity, fold, ds, y_weekday AS y_in, y_month_end AS y_clean, out_month_end AS is_outlier
FROM ({ALL_CLEANED_SQL}) WHERE role IN ('fit', 'val')"""

REPAIR_HOLIDAY_OUTLIERS_SQL = f"""
SELECT billing_entity, fold, ds, y_month_end AS y_in, y_clean, out_holiday AS is_outlier
FROM ({ALL_CLEANED_SQL}) WHERE role IN ('fit', 'val')"""

YEAR_BLOCKS_SQL = f"""
SELECT billing_entity, fold, ds, block FROM ({ALL_CLEANED_SQL}) WHERE role IN ('fit', 'val')"""

SUPPRESS_MONTH_END_SQL = f"""
SELECT billing_entity, fold, ds, role, is_month_end, last_but_one_day, last_sec_day FROM ({ALL_CLEANED_SQL})"""

SCALE_COLUMNS = ", ".join(
    f"CASE WHEN MAX({c}) OVER w = MIN({c}) OVER w THEN 0.0 "
    f"ELSE ({c} - MIN({c}) OVER w) / (MAX({c}) OVER w - MIN({c}) OVER w) END AS {c}" for c in REGRESSORS)


def scaled_sql(cleaned_sql: str) -> str:
    return (f"SELECT billing_entity, fold, ds, role, y, {SCALE_COLUMNS} FROM ({cleaned_sql}) "
            "WINDOW w AS (PARTITION BY billing_entity, fold)")


SCALE_REGRESSORS_SQL = scaled_sql(ALL_CLEANED_SQL)
PREPARE_BACKTEST_PANEL_SQL = scaled_sql(BACKTEST_CLEANED_SQL)
PREPARE_FORECAST_PANEL_SQL = scaled_sql(FORECAST_CLEANED_SQL)


def _fold_matrix_sql(folds: int = 10) -> str:
    from ledgercast.operators.profile import BACKTEST_GATE_CTES
    sets = ",\n       ".join(
        f"COALESCE(MAX(CASE WHEN c.fold = {k} THEN CASE WHEN c.role = 'test' THEN c.y_raw ELSE c.y END END), 0)"
        f" AS set_{k}" for k in range(1, folds + 1))
    return f"""
SELECT e.billing_entity, e.ds, e.y,
       {sets}
FROM (WITH {BACKTEST_GATE_CTES} SELECT billing_entity, ds, y FROM eligible_series) e
LEFT JOIN ({BACKTEST_CLEANED_SQL}) c USING (billing_entity, ds)
GROUP BY e.billing_entity, e.ds, e.y"""


FOLD_MATRIX_SQL = _fold_matrix_sql()
