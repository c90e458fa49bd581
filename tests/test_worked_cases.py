"""Worked cases for the shaping, profiling, calendar and cleaning operators, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import d, days, panel, series
from ledgercast.config import FORECAST
from ledgercast.functions.calendar import bridge_days, holiday_calendar
from ledgercast.operators import cleaning as O
from ledgercast.operators import features as X
from ledgercast.operators import folds as T
from ledgercast.operators import panel as P
from ledgercast.operators import profile as Q
from ledgercast.sources.tables import LEDGER_SCHEMA, HOLIDAY_RULES_SCHEMA

# The ten holiday rules of the forecasts (fixed dates, nth weekdays, observed flags).
RULES = [
    ("jan_01", "major", 1, 1, None, None, True),
    ("jan_mon_3", "minor", 1, None, 0, 3, False),
    ("feb_mon_3", "minor", 2, None, 0, 3, False),
    ("may_mon_last", "major", 5, None, 0, -1, False),
    ("jul_04", "major", 7, 4, None, None, True),
    ("sep_mon_1", "major", 9, None, 0, 1, False),
    ("oct_mon_2", "minor", 10, None, 0, 2, False),
    ("nov_11", "minor", 11, 11, None, None, True),
    ("nov_thu_4", "major", 11, None, 3, 4, False),
    ("dec_25", "major", 12, 25, None, None, True),
]


def rules(spark):
    return spark.createDataFrame(RULES, HOLIDAY_RULES_SCHEMA)


def ledger(spark, rows):
    ts = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(cid, e, p, amt, cnt, ts, "f1", None) for cid, e, p, amt, cnt in rows], LEDGER_SCHEMA)


def test_daily_panel_fills_gaps_and_counts_each_charge_once(spark):
    rows = [
        (1, "A", dt.datetime(2020, 1, 1, 9, 30), 5.0, 1),
        (1, "A", dt.datetime(2020, 1, 1, 9, 30), 5.0, 1),   # repeated delivery
        (2, "A", dt.datetime(2020, 1, 1), 7.0, None),
        (3, "A", dt.datetime(2020, 1, 4), -2.0, 2),
        (4, "A", dt.datetime(2020, 1, 4), None, 1),          # null amount counts 0
        (5, None, dt.datetime(2020, 1, 2), 100.0, 1),        # no entity
        (6, "A", None, 100.0, 1),                            # no posted day
        (7, " A", dt.datetime(2020, 1, 2), 1.0, 1),          # another spelling is another entity
    ]
    out = P.daily_panel(ledger(spark, rows)).orderBy("billing_entity", "ds").collect()
    got = [(r.billing_entity, r.ds.isoformat(), r.y, r.charge_count) for r in out]
    assert got == [(" A", "2020-01-02", 1.0, 1),
                   ("A", "2020-01-01", 12.0, 1), ("A", "2020-01-02", 0.0, 0),
                   ("A", "2020-01-03", 0.0, 0), ("A", "2020-01-04", -2.0, 3)]


def test_trims(spark):
    p = panel(spark, [(e, day, 1.0) for e, start, n in (("keep", "2019-12-10", 40), ("cut", "2019-12-11", 40))
                      for day in days(start, n)])
    starts = {r.billing_entity: r.s for r in
              P.trim_partial_start(p).groupBy("billing_entity").agg(F.min("ds").alias("s")).collect()}
    assert starts == {"keep": d("2019-12-10"), "cut": d("2020-01-01")}
    q = panel(spark, [(e, day, 1.0) for e, end in (("keep", "2020-03-28"), ("cut", "2020-03-27"))
                      for day in days("2020-01-01", (d(end) - d("2020-01-01")).days + 1)])
    ends = {r.billing_entity: r.e for r in
            P.trim_partial_end(q).groupBy("billing_entity").agg(F.max("ds").alias("e")).collect()}
    assert ends == {"keep": d("2020-03-28"), "cut": d("2020-02-29")}


def test_calendar_parts_and_weeks(spark):
    p = panel(spark, [("A", "2019-12-30", 1.0), ("A", "2020-01-05", 2.0), ("A", "2020-01-06", 3.0)])
    parts = P.calendar_parts(p).orderBy("ds").first()
    assert (parts.weekday_name, parts.weekday, parts.iso_week, parts.month_year) == ("Monday", 0, 1, "12-2019")
    weeks = {r.week_end: r.y for r in P.weekly_panel(p).collect()}
    assert weeks == {d("2020-01-05"): 3.0, d("2020-01-12"): 3.0}


def test_total_series_spans_all_members(spark):
    p = panel(spark, [("A", "2020-01-01", 1.0), ("B", "2020-01-03", 2.5), ("All Entities", "2020-01-02", 9.0)])
    total = (P.add_total_series(p).where(F.col("billing_entity") == "All Entities").orderBy("ds").collect())
    assert [(r.ds.day, r.y) for r in total] == [(1, 1.0), (2, 0.0), (3, 2.5)]


def test_size_class_quartile_rule(spark):
    p = panel(spark, [(f"e{m}", "2020-01-01", float(m)) for m in (1, 2, 3, 4, 5)] + [("All Entities", "2020-01-01", 15)])
    got = {r.billing_entity: r.size_class for r in Q.size_class(p).collect()}
    assert got == {"e1": "Small", "e2": "Small", "e3": "Medium", "e4": "Large", "e5": "Large",
                   "All Entities": None}
    tie = {r.billing_entity: r.size_class for r in Q.size_class(p, tie_is_large=False).collect()}
    assert tie["e4"] == "Medium"


def test_zero_share_and_gates(spark):
    rows = []
    for name, zeros in (("z90", 362), ("z91", 364)):
        rows += [(name, day, 0.0 if i < zeros else 1.0) for i, day in enumerate(days("2020-01-01", 400))]
    rows += [("short", day, 1.0) for day in days("2020-01-01", 229)]
    rows += [("long", day, 1.0) for day in days("2020-01-01", 230)]
    p = panel(spark, rows)
    prof = Q.entity_profile(p, "forecast")
    zero = {r.billing_entity: r.zero_pct for r in prof.collect()}
    assert zero["z90"] == 90 and zero["z91"] == 91
    cfg = FORECAST.with_(max_stale=10_000)
    kept = {r.billing_entity for r in Q.eligible_series(p, prof, cfg).select("billing_entity").distinct().collect()}
    assert kept == {"z90", "long"}
    rej = {r.billing_entity: (r.is_short, r.is_sparse) for r in Q.rejected_series(prof, cfg).collect()}
    assert rej == {"z91": (False, True), "short": (True, False)}


def test_outlier_profile_fences(spark):
    p = series(spark, "A", "2020-01-01", [10, 11, 12, 13, 14, 15, 16, 100])
    r = Q.outlier_profile(p).first()
    assert (r.q1, r.q3, r.n_out_20) == (11.75, 15.25, 1)


def test_holiday_calendar_check_dates(spark):
    cal = holiday_calendar(spark, rules(spark), 2018, 2022)
    by_date = {(r.ds.isoformat(), r.rule_key): (r.is_minor, r.is_major, r.is_observed) for r in cal.collect()}
    assert by_date[("2018-11-12", "nov_11 (observed)")] == (0, 0, 1)
    assert by_date[("2020-07-03", "jul_04 (observed)")] == (0, 0, 1)
    assert by_date[("2021-12-31", "jan_01 (observed)")] == (0, 0, 1)
    assert by_date[("2019-11-28", "nov_thu_4")] == (0, 1, 0)
    assert by_date[("2019-01-21", "jan_mon_3")] == (1, 0, 0)
    assert by_date[("2021-05-31", "may_mon_last")] == (0, 1, 0)
    bridges = {r.ds.isoformat() for r in bridge_days(cal).collect()}
    assert {"2018-12-24", "2019-07-05", "2018-12-31", "2019-11-29"} <= bridges
    assert "2018-07-03" not in bridges and "2018-07-05" not in bridges


def test_month_end_and_day_flags(spark):
    p = panel(spark, [("A", s, 1.0) for s in ("2020-02-27", "2020-02-28", "2020-02-29", "2020-03-13", "2020-03-31")])
    rows = {r.ds.isoformat(): r for r in
            p.select("billing_entity", "ds", *X.month_end_columns(), *X.day_of_month_columns()).collect()}
    assert rows["2020-02-27"].last_sec_day == 1 and rows["2020-02-28"].last_but_one_day == 1
    assert rows["2020-02-29"].is_month_end == 1 and rows["2020-02-29"].is_last_3_days == 1
    assert rows["2020-03-13"].day_13 == 1 and rows["2020-03-31"].day_31 == 1


def test_rolling_folds_positions(spark):
    p = series(spark, "A", "2020-01-01", [1.0] * 400).select("billing_entity", "ds", "y")
    f = T.rolling_folds(p)
    start = d("2020-01-01")

    def span(k, roles):
        rows = f.where((F.col("fold") == k) & F.col("role").isin(*roles)).agg(
            F.min("ds").alias("a"), F.max("ds").alias("b")).first()
        return (rows.a - start).days, (rows.b - start).days + 1

    assert span(1, ("fit", "val")) == (0, 245) and span(1, ("test",)) == (245, 337)
    assert span(10, ("fit", "val")) == (63, 308) and span(10, ("test",)) == (308, 400)
    assert f.select("fold").distinct().count() == 10


def test_year_blocks_counts(spark):
    rows = []
    for n in (100, 547, 548, 912, 913):
        rows += [(f"n{n}", day, 1.0) for day in days("2018-01-01", n)]
    p = panel(spark, rows).select("billing_entity", "ds", "y").withColumn("fold", F.lit(1)).withColumn(
        "role", F.lit("fit"))
    blocks = {r.billing_entity: r.b for r in
              O.with_blocks(p).groupBy("billing_entity").agg(F.countDistinct("block").alias("b")).collect()}
    assert blocks == {"n100": 1, "n547": 1, "n548": 2, "n912": 2, "n913": 3}


def _repair_rows(spark, values):
    p = series(spark, "A", "2020-01-01", values).select("billing_entity", "ds", "y")
    return (p.withColumn("fold", F.lit(1)).withColumn("role", F.lit("fit"))
            .withColumn("all_holidays", F.lit(1)).withColumn("is_last_3_days", F.lit(0)))


def test_repair_rule(spark):
    out = O.repair_holiday_outliers(_repair_rows(spark, [10, 11, 12, 13, 14, 15, 16, 100]), value="y")
    fixed = [r.y_clean for r in out.orderBy("ds").collect()]
    assert fixed == [10, 11, 12, 13, 14, 15, 16, 13]
    out = O.repair_holiday_outliers(_repair_rows(spark, [0, 0, 0, 0, 0, 0, 0, 9]), value="y")
    assert [r.y_clean for r in out.orderBy("ds").collect()][-1] == 0


def test_suppress_month_end_keeps_mask(spark):
    p = panel(spark, [("A", "2021-05-31", 1.0)]).select("billing_entity", "ds", "y")
    p = p.withColumn("fold", F.lit(1)).withColumn("role", F.lit("fit"))
    feats = O.fold_features(p, holiday_calendar(spark, rules(spark), 2021, 2021))
    r = O.suppress_month_end(feats).first()
    assert (r.is_month_end, r.last_but_one_day, r.last_sec_day) == (0, 0, 0)
    assert (r.is_last_3_days, r.day_31, r.major_holiday) == (1, 1, 1)


def test_select_entities_exclusions_and_single_entity(spark):
    from ledgercast.sources.tables import DIRECTORY_SCHEMA
    p = panel(spark, [("A", "2020-01-01", 1.0), ("B", "2020-01-01", 2.0), ("b", "2020-01-01", 3.0),
                      ("C", "2020-01-01", 4.0)])
    directory = spark.createDataFrame(
        [(1, "A", None, "north", d("2019-01-01"), False), (2, "B", "x", "south", d("2019-01-01"), True)],
        DIRECTORY_SCHEMA)
    kept = {r.billing_entity for r in P.select_entities(p, directory).collect()}
    assert kept == {"A", "b", "C"}          # exact names: 'b' is not the excluded 'B'; 'C' is not listed
    only = {r.billing_entity for r in P.select_entities(p, directory, only_entity="C").collect()}
    assert only == {"C"}


def test_calendar_covers_the_years_of_the_data(spark):
    from ledgercast.functions.calendar import calendar_for
    p = panel(spark, [("A", "1996-07-04", 1.0), ("A", "2031-12-25", 1.0)])
    cal = calendar_for(rules(spark), p, horizon=92)
    dates = {r.ds.isoformat() for r in cal.collect()}
    assert {"1996-07-04", "2031-12-25", "2032-01-01"} <= dates
    rows = X.holiday_flags(p, cal).orderBy("ds").collect()
    assert [r.major_holiday for r in rows] == [1, 1]


def test_daily_sums_move_each_charge_once(spark):
    """Copies count once, and only sums of parts go through the second exchange."""
    day = dt.datetime(2021, 5, 3, 9)
    rows = [(i, "A", day, 1.25, 2) for i in range(200)] * 2 + [(900, "A", day, None, None), (901, None, day, 5.0, 1)]
    ledger = spark.createDataFrame(rows, "charge_id long, billing_entity string, posted_date timestamp, total_charge double, charge_count long")
    sums = P.daily_sums(ledger)
    assert [tuple(r)[1:] for r in sums.collect()] == [(day.date(), Decimal("250.00"), 400, 201)]
    plan = P.daily_sums(ledger)._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moves) == 2 and "part#" in moves[1] and "part#" not in moves[0]


def test_long_ledgers_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(P, "TASK_CHARGES", 10)
    rows = [(i % 400, f"E{i % 7}", dt.datetime(2021, 5, 1 + i % 20), 1.0, 1) for i in range(500)]
    ledger = spark.createDataFrame(rows, "charge_id long, billing_entity string, posted_date timestamp, total_charge double, charge_count long")
    sums = P.daily_sums(ledger)
    assert "part#" in (plan := sums._jdf.queryExecution().executedPlan().toString()) and ", 50), REPARTITION_BY_NUM" in plan
    assert sum(r.n_charges for r in sums.collect()) == len({(r[0], r[1], r[2]) for r in rows})


def test_only_entities_with_many_charges_have_days_in_parts(spark, monkeypatch):
    """A small entity's day is one row in the second exchange, at any number of tasks."""
    monkeypatch.setattr(P, "TASK_CHARGES", 20 * P.DAY_PARTS)
    day = dt.datetime(2021, 5, 3)
    rows = ([(i, "Large", day, 1.0, 1) for i in range(100)] + [(200 + i, "Small", day, 0.25, None) for i in range(10)]
            + [(300, None, day, 7.0, 1), (301, "Undated", None, 7.0, 1), (200, "Small", day, 0.25, None), (201, "Large", day, 1.0, 1)])
    ledger = spark.createDataFrame(rows, "charge_id long, billing_entity string, posted_date timestamp, total_charge double, charge_count long")
    parts = P.split_days(ledger, ledger.groupBy("billing_entity").count()).groupBy("billing_entity").agg(F.countDistinct("part").alias("n"))
    found = {r.billing_entity: r.n for r in parts.collect()}
    assert found.keys() == {"Large", "Small"} and found["Small"] == 1 and found["Large"] > 10
    sums = {r.billing_entity: (r.y_exact, r.charge_count, r.n_charges) for r in P.daily_sums(ledger).collect()}
    assert sums == {"Large": (Decimal("101.00"), 101, 101), "Small": (Decimal("2.50"), 0, 10)}
    assert P.daily_sums(ledger.limit(0)).count() == 0


def test_fold_rows_are_cleaned_and_scaled_where_they_are_cut(spark, odd, monkeypatch):
    """The only exchange of series days is by entity, over as many tasks as the number of fold rows asks for."""
    from ledgercast.config import BACKTEST
    from ledgercast.plans import chains as C
    monkeypatch.setattr(C, "TASK_ROWS", 1000)
    for cfg, per_day in ((BACKTEST, BACKTEST.folds), (FORECAST, 1)):
        with C.shared_stages():
            tasks = max(8, -(-C.eligible(spark, odd, cfg).count() * per_day // 1000))
            scaled = O.scale_regressors(O.clean_training_window(C.fold_rows(spark, odd, cfg)))
        moves = [line for line in scaled._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
        assert sum(f", {tasks}), REPARTITION_BY_NUM" in line for line in moves) == 1
        assert not any("fold#" in line for line in moves)


def test_outliers_are_repaired_where_the_folds_are_cut(spark, odd):
    """No task gathers fold rows anew, so none holds more than those of the series it cuts."""
    from ledgercast.plans import jobs
    plan = jobs.repair_weekday_outliers(spark, odd)._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moves and not any("fold#" in line for line in moves)
