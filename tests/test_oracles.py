"""Every job with an exact SQL statement of its result, checked against DuckDB on the odd tables.

The odd tables carry nulls, repeated deliveries and repeated keys, so these
runs exercise the null handling and de-duplication of every stage.
"""

from __future__ import annotations

import pytest

from oracle import assert_same
from ledgercast.plans import jobs


def test_snapshot_round_trip_and_rerun_replaces(spark, odd):
    from ledgercast.plans import preparation as prp
    first = jobs.save_panel_snapshot(spark, odd)
    n = assert_same(first, prp.SAVE_PANEL_SNAPSHOT_SQL, odd)
    # A rerun replaces the same partition: the stored rows are the same, not doubled.
    again = jobs.save_panel_snapshot(spark, odd)
    assert again.count() == n
    assert_same(again, prp.SAVE_PANEL_SNAPSHOT_SQL, odd)


def test_approx_outlier_profile_within_rank_bounds(spark, odd):
    import math
    from pyspark.sql import functions as F
    panel = jobs.trim_partial_start(spark, odd)
    approx = {r.billing_entity: r for r in jobs.approx_outlier_profile(spark, odd).collect()}
    values = {r.billing_entity: sorted(r.ys) for r in
              panel.groupBy("billing_entity").agg(F.collect_list("y").alias("ys")).collect()}
    assert set(approx) == set(values)
    for name, ys in values.items():
        n, r = len(ys), approx[name]
        for p, q in ((0.25, r.q1), (0.75, r.q3)):
            lo = min(max(math.floor((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert ys[lo - 1] <= q <= ys[hi - 1] and q in ys
        iqr = r.q3 - r.q1
        assert r.iqr == iqr
        assert r.n_negative == sum(y < 0 for y in ys)
        assert r.n_out_15 == sum(y < r.q1 - 1.5 * iqr or y > r.q3 + 1.5 * iqr for y in ys)
        assert r.n_out_20 == sum(y < r.q1 - 2.0 * iqr or y > r.q3 + 2.0 * iqr for y in ys)


def test_fold_matrix_round_trip(spark, odd):
    from pyspark.sql import functions as F
    from ledgercast.config import BACKTEST
    from ledgercast.plans import chains as C
    cleaned = C.cleaned(spark, odd, BACKTEST)
    for fold in (1, 10):
        back = jobs.fold_matrix_round_trip(spark, odd, fold)
        want = cleaned.where(F.col("fold") == fold).select(
            "billing_entity", "fold", "ds", "role",
            F.when(F.col("role") == "test", F.col("y_raw")).otherwise(F.col("y")).alias("y"))
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
