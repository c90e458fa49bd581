"""Backtest folds and the production holdout, in long form.

A fold is a range of day positions, so the expansion is a per-row
``explode`` of the folds that contain the row: no join and no exchange beyond
the per-entity window that numbers the days. The panel is gap-free, so a
day's position is simply its distance from the series start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTITY = "billing_entity"


def rolling_folds(eligible: DataFrame, horizon: int = 92, val_days: int = 46, folds: int = 10,
                  step: int = 7) -> DataFrame:
    """Sliding folds: fold ``k`` starts at position ``step*(k-1)`` and has fixed length.

    With ``N`` days and ``W = N - horizon - step*(folds-1)``, fold ``k`` fits on
    positions ``[i, i+W-V)``, validates on the next ``V`` and tests on the next
    ``horizon``, so the last fold's test ends on the last day. Series with
    ``W - V < 1`` get no folds. Columns ``billing_entity, fold, ds, role, y``.
    """
    w = Window.partitionBy(ENTITY)
    pos = F.datediff("ds", F.col("_start"))
    span = F.col("_n") - horizon - step * (folds - 1)
    lo = F.greatest(F.lit(1), F.ceil((pos - span - horizon + 1) / F.lit(step)).cast("int") + 1)
    hi = F.least(F.lit(folds), F.floor(pos / F.lit(step)).cast("int") + 1)
    numbered = (eligible.select(ENTITY, "ds", "y")
                .withColumn("_start", F.min("ds").over(w))
                .withColumn("_n", F.count(F.lit(1)).over(w))
                .withColumn("_pos", pos).withColumn("_w", span)
                .where(F.col("_w") - val_days >= 1))
    expanded = numbered.withColumn(
        "fold", F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))))
    rel = F.col("_pos") - step * (F.col("fold") - 1)
    role = (F.when(rel < F.col("_w") - val_days, "fit").when(rel < F.col("_w"), "val").otherwise("test"))
    return expanded.select(ENTITY, F.col("fold").cast("int").alias("fold"), "ds", role.alias("role"), "y")


def holdout_split(extended: DataFrame, horizon: int = 92, val_days: int = 46) -> DataFrame:
    """Fold 0 of the production run: the last ``horizon`` days test, ``V`` before them val."""
    rev = F.datediff(F.max("ds").over(Window.partitionBy(ENTITY)), F.col("ds"))
    role = F.when(rev < horizon, "test").when(rev < horizon + val_days, "val").otherwise("fit")
    return extended.select(ENTITY, F.lit(0).alias("fold"), "ds", role.alias("role"), "y")


def fold_windows(folds: DataFrame) -> DataFrame:
    """First and last day of the fit, validation and test rows of each fold, and the fit length."""
    def bounds(role: str):
        d = F.when(F.col("role") == role, F.col("ds"))
        return [F.min(d).alias(f"{role}_start"), F.max(d).alias(f"{role}_end")]
    return (folds.groupBy(ENTITY, "fold")
            .agg(*bounds("fit"), *bounds("val"), *bounds("test"),
                 F.count_if(F.col("role") == "fit").cast("int").alias("n_fit")))


def year_blocks(training: DataFrame, block_days: int = 365) -> DataFrame:
    """Block number of each fit or validation day within its fold.

    ``b = max(1, round_half_even(n / block_days))`` blocks of ``block_days``
    from the window's start; the last block absorbs the remainder.
    """
    w = Window.partitionBy(ENTITY, "fold")
    n = F.count(F.lit(1)).over(w)
    b = F.greatest(F.lit(1), F.bround(n / F.lit(float(block_days)), 0).cast("int"))
    pos = F.datediff("ds", F.min("ds").over(w))
    block = F.least(F.floor(pos / F.lit(block_days)).cast("int"), b - 1)
    return training.select(ENTITY, "fold", "ds", block.cast("int").alias("block"))


def fold_matrix(eligible: DataFrame, cleaned: DataFrame, folds: int = 10) -> DataFrame:
    """Wide view: one ``set_k`` column per fold, 0 where a day is outside fold ``k``.

    ``set_k`` holds the cleaned value on fit and validation days and the raw
    value on test days. The pivot names its values, so no extra job runs to
    discover them.
    """
    values = F.when(F.col("role") == "test", F.col("y_raw")).otherwise(F.col("y"))
    wide = (cleaned.where(F.col("fold").between(1, folds))
            .groupBy(ENTITY, "ds").pivot("fold", list(range(1, folds + 1)))
            .agg(F.first(values)))
    out = eligible.select(ENTITY, "ds", "y").join(wide, [ENTITY, "ds"], "left")
    return out.select(ENTITY, "ds", "y",
                      *[F.coalesce(F.col(str(k)), F.lit(0.0)).alias(f"set_{k}") for k in range(1, folds + 1)])


def fold_from_matrix(matrix: DataFrame, windows: DataFrame, fold: int) -> DataFrame:
    """Inverse of :func:`fold_matrix` for one fold: its long rows with roles and values."""
    w = windows.where(F.col("fold") == fold)
    ds = F.col("ds")
    role = (F.when(ds <= F.col("fit_end"), "fit").when(ds <= F.col("val_end"), "val").otherwise("test"))
    return (matrix.join(w, ENTITY)
            .where(ds.between(F.col("fit_start"), F.col("test_end")))
            .select(ENTITY, F.lit(fold).alias("fold"), "ds", role.alias("role"), F.col(f"set_{fold}").alias("y")))


# DuckDB statements of the same results, used as oracles.

def rolling_folds_ctes(backtest_gate_ctes: str) -> str:
    return backtest_gate_ctes + """,
fold_base AS (
  SELECT billing_entity, ds, y, datediff('day', MIN(ds) OVER w, ds) AS pos,
         COUNT(*) OVER w - 155 AS wlen
  FROM eligible_series WINDOW w AS (PARTITION BY billing_entity)),
rolling_folds AS (
  SELECT billing_entity, CAST(k AS INT) AS fold, ds,
         CASE WHEN pos - 7 * (k - 1) < wlen - 46 THEN 'fit'
              WHEN pos - 7 * (k - 1) < wlen THEN 'val' ELSE 'test' END AS role, y
  FROM fold_base, range(1, 11) t(k)
  WHERE wlen - 46 >= 1 AND pos >= 7 * (k - 1) AND pos < 7 * (k - 1) + wlen + 92)"""


def holdout_ctes(extend_ctes: str) -> str:
    return extend_ctes + """,
holdout_split AS (
  SELECT billing_entity, 0 AS fold, ds,
         CASE WHEN rev < 92 THEN 'test' WHEN rev < 138 THEN 'val' ELSE 'fit' END AS role, y
  FROM (SELECT *, datediff('day', ds, MAX(ds) OVER (PARTITION BY billing_entity)) AS rev
        FROM extend_horizon))"""


def _ctes():
    from ledgercast.operators.features import EXTEND_HORIZON_CTES
    from ledgercast.operators.profile import BACKTEST_GATE_CTES
    return rolling_folds_ctes(BACKTEST_GATE_CTES), holdout_ctes(EXTEND_HORIZON_CTES)


ROLLING_FOLDS_CTES, HOLDOUT_CTES = _ctes()
ROLLING_FOLDS_SQL = f"WITH {ROLLING_FOLDS_CTES}\nSELECT * FROM rolling_folds"
HOLDOUT_SPLIT_SQL = f"WITH {HOLDOUT_CTES}\nSELECT * FROM holdout_split"

FOLD_WINDOW_SELECT = """
SELECT billing_entity, fold,
       MIN(ds) FILTER (WHERE role = 'fit') AS fit_start, MAX(ds) FILTER (WHERE role = 'fit') AS fit_end,
       MIN(ds) FILTER (WHERE role = 'val') AS val_start, MAX(ds) FILTER (WHERE role = 'val') AS val_end,
       MIN(ds) FILTER (WHERE role = 'test') AS test_start, MAX(ds) FILTER (WHERE role = 'test') AS test_end,
       CAST(COUNT(*) FILTER (WHERE role = 'fit') AS INT) AS n_fit
FROM {src} GROUP BY billing_entity, fold"""

FOLD_WINDOWS_SQL = FOLD_WINDOW_SELECT.format(
    src=f"(SELECT * FROM ({ROLLING_FOLDS_SQL}) UNION ALL SELECT * FROM ({HOLDOUT_SPLIT_SQL})) AS both_folds")
