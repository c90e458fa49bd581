"""The whole backtest and forecast jobs on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgercast.config import BACKTEST, FORECAST, TOTAL_LABEL
from ledgercast.plans import chains as C
from ledgercast.plans import jobs
from ledgercast.plans import modeling as MD


def test_backtest_then_forecast_from_its_champions(spark, odd):
    bt = MD.backtest(spark, odd)
    eligible = {r[0] for r in C.eligible(spark, odd, BACKTEST).select("billing_entity").distinct().collect()}
    scores = bt["fold_scores"]
    runs = scores.groupBy("billing_entity").agg(F.countDistinct("fold").alias("folds"),
                                                 F.countDistinct("family").alias("families"))
    got = {r.billing_entity: (r.folds, r.families) for r in runs.collect()}
    assert set(got) == eligible
    assert all(v == (10, 2) for v in got.values())
    champions = {r.billing_entity: r.best_model for r in bt["champions"].collect()}
    assert set(champions) <= eligible and len(champions) >= 1
    assert set(champions.values()) <= {"sarimax", "additive"}
    detail = bt["detail"].groupBy("billing_entity", "family", "fold").count()
    assert detail.where(F.col("count") != 92).count() == 0

    # Held-out accuracy: on the total series, whose daily sums are the least
    # noisy, the champion beats the seasonal naive baseline over the folds.
    assert TOTAL_LABEL in champions
    best = [r for r in bt["champions"].collect() if r.billing_entity == TOTAL_LABEL][0].mape_avg_min
    naive = (jobs.baseline_fold_scores(spark, odd)
             .where((F.col("billing_entity") == TOTAL_LABEL) & (F.col("family") == "seasonal_naive"))
             .agg(F.avg("test_mape")).first()[0])
    assert best < naive

    fc = MD.forecast(spark, odd, champions=bt["champions"])
    report = fc["report"]
    future = report.where(F.col("is_forecast") & ~F.col("is_anchor"))
    per_entity = {r.billing_entity: r.n for r in future.groupBy("billing_entity").agg(F.count("*").alias("n")).collect()}
    assert per_entity and all(n == 92 for n in per_entity.values())
    assert set(per_entity) <= set(champions)
    assert future.where(~((F.col("lower") <= F.col("y")) & (F.col("y") <= F.col("upper")))).count() == 0
    anchors = report.where("is_anchor").groupBy("billing_entity").count().collect()
    assert all(r["count"] == 1 for r in anchors)


def _future_days(report):
    future = report.where(F.col("is_forecast") & ~F.col("is_anchor"))
    return {r.billing_entity: r["count"] for r in future.groupBy("billing_entity").count().collect()}


def test_forecast_covers_every_eligible_series(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    eligible = {r[0] for r in C.eligible(spark, data_dir, FORECAST).select("billing_entity").distinct().collect()}
    assert TOTAL_LABEL in eligible
    assert _future_days(jobs.forecast(spark, data_dir)) == dict.fromkeys(eligible, 92)
    # The first run kept the champions that it had to backtest.
    assert not MD.kept_champions(spark, data_dir).isEmpty()
    assert _future_days(jobs.forecast(spark, data_dir, only_entity=TOTAL_LABEL)) == {TOTAL_LABEL: 92}


def test_backtest_of_one_entity(spark, data_root):
    scores = jobs.backtest(spark, os.path.join(data_root, "sf0.001"), only_entity=TOTAL_LABEL)
    assert {(r.billing_entity, r.fold) for r in scores.collect()} == {(TOTAL_LABEL, fold) for fold in range(1, 11)}


def test_series_without_forecast_carry_a_reason(spark):
    wanted = spark.createDataFrame([("A",), ("B",), ("C",)], "billing_entity string")
    routes = spark.createDataFrame([("A",)], "billing_entity string")
    scores = spark.createDataFrame([("B", "sarimax", 1, "ValueError: too short"), ("B", "sarimax", 2, "other")],
                                   "billing_entity string, family string, candidate_id int, error string")
    got = {tuple(r) for r in MD.unforecast(wanted, routes, scores).collect()}
    assert got == {("B", "ValueError: too short"), ("C", "no candidate passed its refit")}


def test_results_of_two_inputs_stay_apart(spark, data_root, odd):
    small = os.path.join(data_root, "sf0.001")
    made = [(job(spark, small), job(spark, odd)) for job in
            (jobs.ingest_ledger, jobs.champion_model, jobs.prepare_forecast_panel)]
    for first, second in made:
        assert first.toPandas().shape[0] > 0 and second.toPandas().shape[0] > 0
    assert made[0][0].count() != made[0][1].count()
