"""Worked cases for error measures, ranking, ensemble choice, champions and the report format."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import datetime as dt


from helpers import d, panel
from ledgercast.operators import reports as R
from ledgercast.operators import selection as S
from ledgercast.sources.tables import CANDIDATE_FORECASTS_SCHEMA, CANDIDATE_SCORES_SCHEMA

NOW = dt.datetime(2022, 10, 1)


def scores(spark, rows):
    """Rows of (entity, fold, family, candidate_id, n_fit, aic, train, val, status, refit_aic, refit_status)."""
    full = [(i, e, f, fam, c, None, n, aic, tr, va, st, None, ra, rs, NOW)
            for i, (e, f, fam, c, n, aic, tr, va, st, ra, rs) in enumerate(rows)]
    return spark.createDataFrame(full, CANDIDATE_SCORES_SCHEMA)


def forecasts(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], CANDIDATE_FORECASTS_SCHEMA)


def test_median_and_mean_ape(spark):
    actual = [100, 200, 0, 50, 10]
    pred = [110, 160, 5, 0, 16]
    days = [dt.date(2020, 1, i + 1) for i in range(5)]
    p = panel(spark, [("A", day, a) for day, a in zip(days, actual)])
    f = forecasts(spark, [("A", 1, "sarimax", 1, day, float(y), None, None) for day, y in zip(days, pred)])
    assert S.median_ape(f, p).first().mape == 20.0
    m = S.mean_ape(f, p).first()
    assert (m.mape, m.n_pairs) == (30.0, 3)


def test_weighted_score(spark):
    s = scores(spark, [("A", 1, "sarimax", 1, 454, 10.0, 10.0, 20.0, "ok", None, None)])
    assert round(S.weighted_score(s).first().score, 2) == 10.92


def test_rank_puts_failures_and_nan_last(spark):
    s = scores(spark, [
        ("A", 1, "sarimax", 1, 100, 1.0, 5.0, 5.0, "ok", None, None),
        ("A", 1, "sarimax", 2, 100, None, None, None, "failed", None, None),
        ("A", 1, "sarimax", 3, 100, 1.0, float("nan"), 1.0, "ok", None, None),
        ("A", 1, "sarimax", 4, 100, 1.0, 2.0, 2.0, "ok", None, None),
        ("A", 1, "sarimax", 5, 100, 1.0, 2.0, 2.0, "ok", None, None),
    ])
    ranks = {r.candidate_id: r.rank for r in S.rank_candidates(s).collect()}
    assert ranks == {4: 1, 5: 2, 1: 3, 2: 4, 3: 5}


def test_select_ensemble_walks_past_failed_refits(spark):
    refits = [90, 250, 95, 200, 99, 98, 97, 96]
    rows = [("A", 1, "sarimax", k + 1, 100, 100.0, float(k), float(k), "ok", float(a), "ok")
            for k, a in enumerate(refits)]
    members = S.select_ensemble(scores(spark, rows)).orderBy("member_no").collect()
    assert [m.rank for m in members] == [1, 3, 5, 6, 7]
    add = [("B", 1, "additive", k + 1, 100, None, float(k), float(k), "ok", None,
            "failed" if k == 0 else "ok") for k in range(5)]
    members = S.select_ensemble(scores(spark, add)).orderBy("member_no").collect()
    assert [m.candidate_id for m in members] == [2, 3, 4]


def test_champion_tie_and_rounding(spark):
    rows = [("A", 1, "sarimax", 10.0), ("A", 2, "sarimax", 20.0), ("A", 1, "additive", 15.0),
            ("A", 2, "additive", 15.0), ("B", 1, "sarimax", None), ("B", 1, "additive", 3.333)]
    fs = spark.createDataFrame(rows, "billing_entity string, fold int, family string, test_mape double")
    got = {r.billing_entity: (r.best_model, r.mape_avg_min) for r in S.champion_model(fs).collect()}
    assert got == {"A": ("sarimax", 15.0), "B": ("additive", 3.33)}


def test_format_report_text(spark):
    rows = [("A", d("2019-03-05"), 1234567.5, False, False, None, None),
            ("A", d("2019-03-06"), 2.5, True, False, -1234.4, -0.4)]
    df = spark.createDataFrame(rows, "billing_entity string, ds date, y double, is_forecast boolean, "
                                     "is_anchor boolean, lower double, upper double")
    out = R.format_report(df).orderBy("posted_date").collect()
    assert tuple(out[0]) == ("A", "05-Mar-2019", "1,234,568", "FALSE", "", "")
    assert tuple(out[1]) == ("A", "06-Mar-2019", "2", "TRUE", "-1,234", "0")


def test_written_report_keeps_order_and_names(spark):
    names = [' spaces at the ends ', 'a "quoted" name', 'comma, inside', 'two\nlines', 'back\\slash', 'two\r\nlines']
    days = [d("2020-04-01"), d("2020-05-11"), d("2020-07-10"), d("2021-01-02")]
    rows = [(n, day, 1.0, k > 1, None, None) for n in names for k, day in enumerate(days)]
    report = spark.createDataFrame(rows[::-1], "billing_entity string, ds date, y double, is_forecast boolean, "
                                               "lower double, upper double")
    anchored = R.anchor_row(report)
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "csv")
    R.write_report_csv(anchored, path)
    written = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part, newline="") as f:
            head, *body = list(csv.reader(f)) or [None]
            assert head is None or tuple(head) == R.REPORT_COLUMNS
            written += [tuple(r) for r in body]
    want = [tuple(r) for r in R.format_report(anchored).collect()]
    assert written == want and len(want) == len(names) * 5
    assert sorted(tuple(r) for r in R.read_report_csv(spark, path).collect()) == sorted(want)


def test_anchor_row_repeats_last_history_day(spark):
    rows = [("A", d("2020-01-01"), 5.0, False, None, None), ("A", d("2020-01-02"), 7.0, False, None, None),
            ("A", d("2020-01-03"), 8.0, True, 6.0, 9.0)]
    df = spark.createDataFrame(rows, "billing_entity string, ds date, y double, is_forecast boolean, "
                                     "lower double, upper double")
    out = R.anchor_row(df).collect()
    assert [(r.ds.day, r.is_forecast, r.is_anchor, r.lower) for r in out] == [
        (1, False, False, None), (2, False, False, None), (2, True, True, 7.0), (3, True, False, 6.0)]


def test_forecast_report_history_then_forecast(spark):
    cleaned = spark.createDataFrame(
        [("A", 0, d("2020-01-01"), "fit", 1.0), ("A", 0, d("2020-01-02"), "val", 2.0),
         ("A", 0, d("2020-01-03"), "test", None), ("B", 0, d("2020-01-01"), "fit", 1.0)],
        "billing_entity string, fold int, ds date, role string, y double")
    routes = spark.createDataFrame([("A", d("2020-01-03"), "sarimax", 3.0, 2.0, 4.0)],
                                   "billing_entity string, ds date, family string, yhat double, "
                                   "yhat_lower double, yhat_upper double")
    out = R.forecast_report(routes, cleaned).orderBy("ds").collect()
    assert [(r.billing_entity, r.ds.day, r.y, r.is_forecast) for r in out] == [
        ("A", 1, 1.0, False), ("A", 2, 2.0, False), ("A", 3, 3.0, True)]
