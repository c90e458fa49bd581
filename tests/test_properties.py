"""Properties: no leakage from test days into cleaning, sums preserved, plans without Python outside fits."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import panel, series
from ledgercast.functions.calendar import holiday_calendar
from ledgercast.operators import cleaning as O
from ledgercast.operators import folds as T
from ledgercast.operators import panel as P
from test_worked_cases import rules


def _cleaned(spark, values):
    p = series(spark, "A", "2019-01-01", values).select("billing_entity", "ds", "y")
    folds = T.rolling_folds(p)
    return O.clean_training_window(O.fold_features(folds, holiday_calendar(spark, rules(spark), 2018, 2022)))


def test_test_days_never_change_training_rows(spark):
    rng = np.random.default_rng(11)
    values = list(np.round(rng.gamma(2.0, 50.0, 500), 2))
    spiked = values[:]
    for i in range(420, 500, 5):            # spikes only in the last folds' test days
        spiked[i] = spiked[i] * 100 + 1e6
    a = _cleaned(spark, values).where(O.is_training()).select("fold", "ds", "y")
    b = _cleaned(spark, spiked).where(O.is_training()).select("fold", "ds", "y")
    # Positions 420 and later are test days of every fold (the last training day is position 407),
    # so no fit or validation row of any fold may change.
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == 10 * (500 - 155)


def test_total_equals_sum_of_members(spark):
    p = panel(spark, [("A", "2020-01-01", 1.25), ("A", "2020-01-02", 2.5), ("B", "2020-01-02", -0.75),
                      ("B", "2020-01-05", 3.0)])
    filled = P.fill_gaps(p.select("billing_entity", "ds", "y"), ["billing_entity"], ["y"]).fillna(0.0, ["y"])
    with_total = P.add_total_series(filled.withColumn("charge_count", F.lit(1).cast("long")))
    sums = {r.billing_entity: r.s for r in with_total.groupBy("billing_entity").agg(F.sum("y").alias("s")).collect()}
    assert sums["All Entities"] == sums["A"] + sums["B"]
    assert with_total.where("billing_entity = 'B'").count() == 4


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_calendar_lookup_is_broadcast_and_cleaning_is_jvm_only(spark):
    values = list(np.linspace(10, 20, 500))
    p = series(spark, "A", "2019-01-01", values).select("billing_entity", "ds", "y")
    feats = O.fold_features(T.rolling_folds(p), holiday_calendar(spark, rules(spark), 2018, 2022))
    plan = _plan(O.scale_regressors(O.clean_training_window(feats)))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


# Ledgers made up for the test: a few entities, days within two months, amounts in cents.
_ROW = st.tuples(st.sampled_from(["A", "B", " b"]), st.integers(0, 60),
                 st.one_of(st.none(), st.integers(-50_000, 50_000)), st.booleans())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_ROW, min_size=1, max_size=40))
def test_daily_panel_laws(spark, rows):
    import datetime as dt
    from ledgercast.sources.tables import LEDGER_SCHEMA
    start = dt.datetime(2021, 1, 1, 8, 0)
    ledger = []
    for i, (entity, day, cents, repeat) in enumerate(rows):
        rec = (i, entity, start + dt.timedelta(days=day), None if cents is None else cents / 100, 1, start, "f",
               None)
        ledger += [rec, rec] if repeat else [rec]
    out = P.daily_panel(spark.createDataFrame(ledger, LEDGER_SCHEMA)).collect()
    by_entity: dict = {}
    for r in out:
        by_entity.setdefault(r.billing_entity, []).append(r)
    want: dict = {}
    for entity, _, cents, _ in rows:
        want[entity] = want.get(entity, 0) + (cents or 0)
    assert set(by_entity) == set(want)
    for entity, got in by_entity.items():
        got.sort(key=lambda r: r.ds)
        assert round(sum(r.y for r in got) * 100) == want[entity]
        assert all((b.ds - a.ds).days == 1 for a, b in zip(got, got[1:]))
