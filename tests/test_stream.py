"""The ledger stream: deliveries in any order, restarts, replays and ledgers stored as a folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from oracle import assert_same
from ledgercast.plans import jobs
from ledgercast.streaming import ledger_stream as ST


def _deliveries(src: str, parts: int = 4) -> list[pa.Table]:
    """The ledger cut into ``parts`` tables by delivery file name (load order)."""
    table = pq.read_table(src)
    files = sorted(set(table.column("source_file").to_pylist()))
    return [table.filter(pc.is_in(table.column("source_file"), value_set=pa.array(
        files[k * len(files) // parts:(k + 1) * len(files) // parts]))) for k in range(parts)]


def _land(landing: str, name: str, table: pa.Table, mtime: int) -> None:
    path = os.path.join(landing, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def _check(spark, out: str, data_dir: str) -> None:
    assert_same(ST.read_daily(spark, out), ST.STREAM_LEDGER_DAILY_SQL, data_dir)
    assert_same(ST.read_profile(spark, out), ST.STREAM_ENTITY_PROFILE_SQL, data_dir)


@pytest.mark.parametrize("times", [[1, 2, 3, 4], [4, 3, 2, 1], [1, 1, 1, 1]], ids=["in-order", "reversed", "equal"])
def test_no_order_of_arrival_loses_rows(spark, odd, times):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    for k, part in enumerate(_deliveries(os.path.join(odd, "charge_ledger.parquet"))):
        _land(landing, f"part-{k}.parquet", part, 1_700_000_000 + 1000 * times[k])
    ST.run_ledger_stream(spark, landing, out, files_per_batch=1, compact_every=3)
    _check(spark, out, odd)


def test_restart_and_replayed_batch_count_once(spark, odd):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    parts = _deliveries(os.path.join(odd, "charge_ledger.parquet"))
    for k in (0, 2):
        _land(landing, f"part-{k}.parquet", parts[k], 1_700_000_000 + k)
    ST.run_ledger_stream(spark, landing, out, files_per_batch=1, compact_every=2)
    for k in (1, 3):
        _land(landing, f"part-{k}.parquet", parts[k], 1_700_001_000 + k)
    ST.run_ledger_stream(spark, landing, out, files_per_batch=1, compact_every=2)
    _check(spark, out, odd)
    # A batch that died after storing its part is handed over again with the same id.
    replay = ST.store_batch(ST.LedgerTables(spark, out), True, 2)
    replay(spark.read.schema(ST.LEDGER_SCHEMA).parquet(os.path.join(landing, "part-3.parquet")), 3)
    _check(spark, out, odd)


def test_one_date_far_ahead_drops_nothing_later(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    rows = [(1, "a", dt.datetime(2999, 1, 1), 5.0), (2, "a", dt.datetime(2020, 1, 1), -3.0),
            (3, "a", dt.datetime(2020, 1, 1), 4.0), (2, "a", dt.datetime(2020, 1, 1), -3.0)]
    for k, (cid, entity, day, amount) in enumerate(rows):
        df = spark.createDataFrame([(cid, entity, day, amount, 1, day, "f", None)], ST.LEDGER_SCHEMA)
        _land(landing, f"p{k}.parquet", df.toArrow(), 1_700_000_000 + k)
    ST.run_ledger_stream(spark, landing, out, files_per_batch=1)
    got = {(r.ds.year, r.y, r.n_charges) for r in ST.read_daily(spark, out).collect()}
    assert got == {(2999, 5.0, 1), (2020, 1.0, 2)}
    (p,) = ST.read_profile(spark, out).collect()
    assert (p.active_days, p.total, p.negative_days, p.first_day.year, p.last_day.year) == (2, 6.0, 0, 2020, 2999)


def test_ledger_stored_as_a_folder_of_parts(spark, odd):
    data_dir = tempfile.mkdtemp(prefix="tables-")
    os.mkdir(os.path.join(data_dir, "charge_ledger.parquet"))
    for k, part in enumerate(_deliveries(os.path.join(odd, "charge_ledger.parquet"))):
        _land(data_dir, f"charge_ledger.parquet/part-{k}.parquet", part, 1_700_000_000 - k)
    assert_same(jobs.stream_ledger_daily(spark, data_dir), ST.STREAM_LEDGER_DAILY_SQL, odd)
    assert_same(jobs.stream_entity_profile(spark, data_dir), ST.STREAM_ENTITY_PROFILE_SQL, odd)


def test_ledger_stored_as_one_file(spark, odd):
    assert_same(jobs.stream_ledger_daily(spark, odd), ST.STREAM_LEDGER_DAILY_SQL, odd)
    assert_same(jobs.stream_entity_profile(spark, odd), ST.STREAM_ENTITY_PROFILE_SQL, odd)
