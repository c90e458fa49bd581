"""The pooled forecast's laws and accuracy, and the estimate of charges still to come."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import d
from oracle import assert_same
from ledgercast.config import FORECAST
from ledgercast.operators import arrivals, pooled
from ledgercast.plans import chains as C
from ledgercast.plans import jobs
from ledgercast.sources.tables import LEDGER_SCHEMA


def test_pooled_forecast_covers_current_series_and_beats_last_week(spark, sf001):
    got = jobs.pooled_forecast(spark, sf001).toPandas()
    panel = jobs.trim_partial_start(spark, sf001).toPandas()
    ends = panel.groupby("billing_entity").ds.agg(["max", "count"])
    current = ends[ends["max"] == ends["max"].max()]
    assert got.yhat.notna().all() and np.isfinite(got.yhat).all() and not got.duplicated(["billing_entity", "ds"]).any()
    future, test = (got[got.role == role].groupby("billing_entity").size() for role in ("future", "test"))
    assert future.to_dict() == dict.fromkeys(current.index, 92)
    assert test.to_dict() == dict.fromkeys(current[current["count"] >= 99].index, 92)
    better = 0
    for name, rows in got[got.role == "test"].groupby("billing_entity"):
        y = panel[panel.billing_entity == name].sort_values("ds").y.to_numpy()
        rows = rows.sort_values("ds")
        assert np.allclose(rows.actual, y[-92:])
        error = lambda yhat: np.sqrt(np.mean((y[-92:] - yhat) ** 2))
        better += error(rows.yhat) < error(np.resize(y[-99:-92], 92))
    assert better >= 0.75 * len(test)


def test_held_out_days_change_no_test_forecast(spark, odd):
    from ledgercast.operators import features as X
    panel = jobs.trim_partial_start(spark, odd).select(F.lit("forecast").alias("mode"), "billing_entity", "ds", "y")
    rows = X.extend_horizon(panel, FORECAST.horizon)
    features = X.feature_panel(rows, C.calendar(spark, odd, rows), "forecast")
    last = features.where("y is not null").groupBy("billing_entity").agg(F.max("ds").alias("last"))
    changed = features.join(last, "billing_entity").withColumn(
        "y", F.when(F.col("y").isNotNull() & (F.col("ds") > F.date_sub("last", 92)), 1e6).otherwise(F.col("y")))
    read = lambda df: {(r.billing_entity, r.ds): r.yhat for r in pooled.pooled_forecast(df).where("role = 'test'").collect()}
    a, b = read(features), read(changed)
    assert a.keys() == b.keys() and a and all(b[k] == pytest.approx(v, rel=1e-6, abs=1e-6) for k, v in a.items())


def test_expected_charges_of_recent_days(spark, odd):
    day = lambda text: dt.datetime.fromisoformat(text)
    row = lambda i, e, posted, amount, loaded: (i, e, day(posted), amount, 1, day(loaded), "f", None)
    old = [row(k, "old", "2023-01-01", 1.0, "2023-01-01" if k < 3 else "2023-01-11") for k in range(4)]
    ledger = spark.createDataFrame(old + old[:2] + [
        row(10, "A", "2024-01-31", 30.0, "2024-01-31"), row(11, "A", "2024-01-20", 40.0, "2024-01-20"),
        row(12, "A", "2024-01-20", 2.5, "2024-02-20"), row(13, "B", "2024-01-31", None, "2024-01-01")], LEDGER_SCHEMA)
    got = {tuple(r) for r in arrivals.complete_recent_days(ledger).collect()}
    assert got == {("A", d("2024-01-31"), 0, 30.0, 0.75, 40.0), ("A", d("2024-01-20"), 11, 40.0, 1.0, 40.0),
                   ("B", d("2024-01-31"), 0, 0.0, 0.75, 0.0)}
    early = arrivals.complete_recent_days(ledger, F.lit(d("2023-02-01"))).collect()
    assert {tuple(r) for r in early} == {("old", d("2023-01-01"), 31, 4.0, None, None)}
    assert arrivals.complete_recent_days(ledger.where("false")).isEmpty()
    assert_same(jobs.complete_recent_days(spark, odd), arrivals.COMPLETE_RECENT_DAYS_SQL, odd)
