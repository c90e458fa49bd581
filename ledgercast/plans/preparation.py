"""Whole preparation runs that write their results as tables for the model runs.

A preparation reads the raw ledger with its declared schema, quarantines rows
without an entity or posted day, and builds the profiled, gated, featured,
cleaned and scaled panel of one mode. The panel, the profile and the rejected
list are written partitioned by ``mode`` and ``as_of`` (the month of the
latest observed day, e.g. ``September-2022``) with dynamic partition
overwrite, so a rerun replaces exactly its own partition and leaves earlier
months and the other mode alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.config import PrepareConfig, preset
from ledgercast.functions.calendar import calendar_for
from ledgercast.operators import cleaning as O
from ledgercast.operators import features as X
from ledgercast.operators import folds as T
from ledgercast.operators import panel as P
from ledgercast.operators import profile as Q
from ledgercast.sources import ingest as I
from ledgercast.session import cut_lineage, ensure_checkpoint_dir, run_path
from ledgercast.sources.tables import read_table

ENTITY = "billing_entity"


def as_of_label(panel: DataFrame) -> DataFrame:
    """One row: ``as_of`` = English month name and year of the latest day with a value."""
    latest = panel.where(F.col("y").isNotNull()).agg(F.max("ds").alias("_d"))
    return latest.select(F.date_format("_d", "MMMM-yyyy").alias("as_of"))


def with_as_of(df: DataFrame, label: DataFrame, mode: str) -> DataFrame:
    """Prefix ``mode`` and ``as_of`` (a one-row table, so the join is a broadcast of one row)."""
    rest = [c for c in df.columns if c != "mode"]
    return df.crossJoin(F.broadcast(label)).select(F.lit(mode).alias("mode"), "as_of", *rest)


def write_partitioned(df: DataFrame, path: str) -> DataFrame:
    """Write under ``path`` partitioned by mode and as-of month, replacing only those partitions."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("mode", "as_of").parquet(path))
    return df.sparkSession.read.parquet(path)


def prepared_chain(clean_ledger: DataFrame, directory: DataFrame, rules: DataFrame,
                   cfg: PrepareConfig) -> dict[str, DataFrame]:
    """The preparation chain of one mode over the clean ledger; returns its stages.

    The stages read more than once are checkpointed in the shared folder.
    """
    panel = P.select_entities(cut_lineage(P.daily_panel(clean_ledger)), directory)
    if cfg.add_total:
        panel = P.add_total_series(panel, cfg.total_label)
    panel = P.trim_partial_start(panel, cfg.start_cutoff_day)
    if cfg.trim_end:
        panel = P.trim_partial_end(panel, cfg.end_cutoff_day)
    panel = cut_lineage(panel)
    profile = cut_lineage(Q.entity_profile(panel, cfg.mode, cfg.total_label))
    eligible = cut_lineage(Q.eligible_series(panel, profile, cfg))
    if cfg.mode == "forecast":
        folds = T.holdout_split(X.extend_horizon(eligible, cfg.horizon), cfg.horizon, cfg.val_days)
    else:
        folds = T.rolling_folds(eligible, cfg.horizon, cfg.val_days, cfg.folds, cfg.step)
    rows = cut_lineage(O.fold_features(folds, calendar_for(rules, folds)))
    # Not stored in between: cleaning and scaling share their grouping, so the rows move and are sorted once for both.
    cleaned = O.clean_training_window(rows, cfg.outlier_k, cfg.block_days)
    return {"panel": panel, "profile": profile, "rejected": Q.rejected_series(profile, cfg),
            "eligible": eligible, "cleaned": cleaned, "scaled": O.scale_regressors(cleaned)}


def prepare_panel(spark: SparkSession, data_dir: str, out_dir: str, mode: str) -> dict[str, DataFrame]:
    """Run one preparation and write its tables under ``out_dir``; return what was written."""
    cfg = preset(mode)
    ensure_checkpoint_dir(spark)
    clean = I.ingest_ledger(spark, read_table(spark, data_dir, "charge_ledger"), run_path(spark, "ingest"))
    stages = prepared_chain(clean, read_table(spark, data_dir, "entity_directory"),
                            read_table(spark, data_dir, "holiday_rules"), cfg)
    label = as_of_label(stages["eligible"]).checkpoint(eager=True)
    out = {}
    for name in ("profile", "rejected", "prepared"):
        stage = stages["scaled" if name == "prepared" else name]
        stored = write_partitioned(with_as_of(stage, label, mode), f"{out_dir}/{name}")
        out[name] = this_run(stored, label, mode)
    return out


def this_run(stored: DataFrame, label: DataFrame, mode: str) -> DataFrame:
    """The partition of ``stored`` written by this run (its mode and as-of month)."""
    return stored.where(F.col("mode") == mode).join(F.broadcast(label), "as_of", "left_semi")


def save_panel_snapshot(spark: SparkSession, features: DataFrame, profile: DataFrame, out_dir: str,
                        mode: str) -> DataFrame:
    """Store a mode's feature panel and its profile side by side; return the stored panel of this run."""
    ensure_checkpoint_dir(spark)
    label = as_of_label(features).checkpoint(eager=True)
    panel_path, profile_path = f"{out_dir}/panel", f"{out_dir}/profile"
    write_partitioned(with_as_of(features, label, mode), panel_path)
    write_partitioned(with_as_of(profile, label, mode), profile_path)
    mine = this_run(spark.read.parquet(panel_path), label, mode)
    return mine.select("mode", "as_of", *[c for c in features.columns if c != "mode"])


def _snapshot_sql() -> str:
    from ledgercast.operators.features import FORECAST_FEATURE_CTES
    return f"""WITH {FORECAST_FEATURE_CTES}
SELECT 'forecast' AS mode,
       (SELECT strftime(MAX(ds), '%B-%Y') FROM feature_rows WHERE y IS NOT NULL) AS as_of, *
FROM feature_rows"""


SAVE_PANEL_SNAPSHOT_SQL = _snapshot_sql()
