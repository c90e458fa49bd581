"""CSV ledgers, restated series, stray names, exact quantiles, horizon accuracy and the register of results."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import d
from ledgercast.operators import changes, names, reports
from ledgercast.operators.quantiles import exact_quantiles
from ledgercast.plans import jobs
from ledgercast.sources.csv_ledger import ColumnRoles, read_csv_ledger
from ledgercast.sources.tables import LEDGER_SCHEMA

# Names made up to be hard to carry through CSV.
NAMES = [' lead and trail ', 'say "hi", then', 'back\\slash\\', 'two\nlines', 'carriage\rreturn', 'Café', '', '"', "'", '#1', 'plain']


def _ledger(spark, rows):
    """Rows of ``(charge_id, entity, posted, amount, loaded)``."""
    at = lambda text: dt.datetime.fromisoformat(text) if text else None
    return spark.createDataFrame([(i, e, at(p), a, 1, at(l), "f", None) for i, e, p, a, l in rows], LEDGER_SCHEMA)


def _write_csv(folder, rows, header, parts=1):
    for k in range(parts):
        with open(os.path.join(folder, f"part-{k}.csv"), "w", newline="") as out:
            writer = csv.writer(out, lineterminator="\n")
            writer.writerow(header)
            for row in rows[k::parts]:
                writer.writerow(["" if v is None else v for v in row])


def test_csv_text_comes_through_and_column_names_do_not_matter(spark):
    rows = [(k, name, f"2024-01-{k + 1:02d} 10:30:00", 1.25 * k, 2) for k, name in enumerate(NAMES)]
    rows += [(100, "plain", "2024-02-01", -3.5, 1), (100, "plain", "2024-02-01", -3.5, 1), (101, "plain", None, 9.0, 1)]
    first, second = tempfile.mkdtemp(prefix="csv-"), tempfile.mkdtemp(prefix="csv-")
    # An unquoted empty field is a missing value, so the empty name has to be quoted.
    quoted = [(i, n, p, a, c) for i, n, p, a, c in rows if n != ""]
    _write_csv(first, quoted, ["charge_id", "billing_entity", "posted_date", "total_charge", "charge_count"])
    with open(os.path.join(first, "part-9.csv"), "w") as out:
        out.write('charge_id,billing_entity,posted_date,total_charge,charge_count\n6,"",2024-01-07,7.5,2\n')
    want = {(n, p and p[:10]) for _, n, p, _, _ in rows if p}
    got = read_csv_ledger(spark, first).where("posted_date is not null")
    assert {(r.billing_entity, str(r.posted_date.date())) for r in got.collect()} == want

    other = [("note", a, n, c, i, p) for i, n, p, a, c in reversed(quoted)]
    other.append(("note", 7.5, None, 2, 6, "2024-01-07"))
    _write_csv(second, other[:-1], ["Free, text", "Amount due", "Who?", "n", "No.", "Day"], parts=3)
    with open(os.path.join(second, "part-9.csv"), "w") as out:
        out.write('"Free, text",Amount due,Who?,n,No.,Day\nx,7.5,"",2,6,2024-01-07\n')
    roles = ColumnRoles(entity="Who?", date="Day", value="Amount due", measure="n", charge_id="No.")
    a = sorted(map(tuple, jobs.import_csv_ledger(spark, first).collect()))
    b = sorted(map(tuple, jobs.import_csv_ledger(spark, second, roles).collect()))
    assert a == b and len({r[0] for r in a}) == len(NAMES)
    assert sum(r[2] for r in a if r[0] == "plain") == 1.25 * 10 - 3.5


def test_a_large_csv_file_is_shared_by_many_tasks_unless_a_record_spans_lines(spark):
    # Names made up for the test, with everything that a quoted field may hold.
    names = ['say ""hi"", Ltd', "plain", "a\\b", " spaced ", '"', "x" * 3000 + '"' * 3000, ""]
    header = ["billing_entity", "posted_date", "total_charge", "charge_count", "charge_id"]
    rows = [(name, "2024-03-05", 1.5, 1, i) for i, name in enumerate(names * 30)]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        for more, shared in (([], True), ([("two\nlines", "2024-03-05", 1.5, 1, 999)], False), ([("old\rbreak", "2024-03-05", 1.5, 1, 999)], False)):
            folder = tempfile.mkdtemp(prefix="csv-")
            _write_csv(folder, rows + more, header)
            ledger = read_csv_ledger(spark, folder)
            assert (ledger.rdd.getNumPartitions() > 3) == shared
            got = [(r.charge_id, r.billing_entity or "") for r in ledger.collect()]
            assert sorted(got) == sorted((r[4], r[0]) for r in rows + more)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_csv_date_format_missing_roles_and_wrong_names(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write_csv(folder, [("A", "05-Mar-2024", 2.5), ("A", "05-Mar-2024", 2.5)], ["e", "d", "v"])
    roles = ColumnRoles("e", "d", "v", None, None)
    (row,) = jobs.import_csv_ledger(spark, folder, roles, "dd-MMM-yyyy").collect()
    assert tuple(row) == ("A", d("2024-03-05"), 5.0, 0)
    with pytest.raises(ValueError, match="no column 'total'"):
        read_csv_ledger(spark, folder, ColumnRoles("e", "d", "total", None, None))


def test_restated_series(spark):
    early, late = "2024-03-01", "2024-06-01"
    ledger = _ledger(spark, [
        (1, "late", "2024-01-01", 5.0, early), (2, "late", "2024-01-10", 5.0, early), (3, "late", "2024-01-05", 2.5, late),
        (4, "longer", "2024-01-05", 1.0, early), (5, "longer", "2024-01-08", 1.0, late), (6, "longer", "2024-01-01", -1.0, late),
        (7, "new", "2024-02-01", 3.0, late), (8, "new", "2024-02-03", 3.0, late),
        (9, "same", "2024-01-01", 4.0, early), (9, "same", "2024-01-01", 4.0, early), (10, "same", None, 4.0, late),
        (11, None, "2024-01-01", 4.0, late), (12, "swapped", "2024-01-01", 4.0, early), (13, "swapped", "2024-01-01", 0.0, late)])
    got = {r[0]: tuple(r)[1:] for r in changes.restated_series(ledger).collect()}
    assert got == {
        "late": (False, 1, d("2024-01-05"), d("2024-01-05"), 2.5),
        "longer": (False, 7, d("2024-01-01"), d("2024-01-08"), 0.0),
        "new": (True, 3, d("2024-02-01"), d("2024-02-03"), 6.0),
        "swapped": (False, 1, d("2024-01-01"), d("2024-01-01"), 0.0)}
    everything = changes.restated_series(ledger, F.lit("2020-01-01").cast("timestamp_ntz"))
    assert {r.billing_entity for r in everything.where("is_new").collect()} == {"late", "longer", "new", "same", "swapped"}
    assert changes.restated_series(ledger, F.lit("2025-01-01").cast("timestamp_ntz")).isEmpty()
    assert changes.restated_series(ledger.where("false")).isEmpty()


def test_stray_names_join_their_entity_unless_ambiguous(spark):
    directory = spark.createDataFrame([("North Glen Clinic",), ("ÉCOLE",), ("Twin",), ("TWIN",)], "billing_entity string")
    ledger = _ledger(spark, [
        (1, " north glen clinic", "2024-01-01", 2.0, "2024-01-02"), (1, " north glen clinic", "2024-01-01", 2.0, "2024-01-02"),
        (2, " north glen clinic", None, None, "2024-01-02"), (3, "north  glen clinic", "2024-01-01", 1.0, "2024-01-02"),
        (4, "école ", "2024-01-01", 1.0, "2024-01-02"), (5, "ecole", "2024-01-01", 1.0, "2024-01-02"),
        (6, "twin", "2024-01-01", 1.0, "2024-01-02"), (7, "Twin", "2024-01-01", 1.0, "2024-01-02"), (8, None, "2024-01-01", 1.0, "2024-01-02")])
    matches = names.name_matches(ledger, directory)
    assert {tuple(r) for r in matches.collect()} == {
        (" north glen clinic", "North Glen Clinic", 1, 2, 2.0), ("north  glen clinic", None, 0, 1, 1.0),
        ("école ", "ÉCOLE", 1, 1, 1.0), ("ecole", None, 0, 1, 1.0), ("twin", None, 2, 1, 1.0)}
    fixed = names.corrected_ledger(ledger, matches)
    assert fixed.columns == ledger.columns
    assert sorted((r.charge_id, r.billing_entity) for r in fixed.where("billing_entity is not null").collect()) == [
        (1, "North Glen Clinic"), (1, "North Glen Clinic"), (2, "North Glen Clinic"), (3, "north  glen clinic"),
        (4, "ÉCOLE"), (5, "ecole"), (6, "twin"), (7, "Twin")]
    assert fixed.count() == ledger.count()


def test_exact_quantiles_over_many_tasks(spark):
    pick = random.Random(5)
    values = [("a", float(pick.choice([0, 0, 0, pick.gauss(0, 9)]))) for _ in range(3001)]
    values += [("b", 4.0), (None, 1.0), (None, 2.0), ("c", None)]
    rows = spark.createDataFrame(values, "k string, v double").repartition(7)
    got = {r.k: r.quantiles for r in exact_quantiles(rows, "v", [0.0, 0.25, 0.5, 0.99, 1.0], ["k"]).collect()}
    assert set(got) == {"a", "b", None}
    for key, found in got.items():
        own = [v for k, v in values if k == key]
        assert np.allclose(found, np.quantile(own, [0.0, 0.25, 0.5, 0.99, 1.0]), rtol=1e-12, atol=1e-12)
    (one,) = exact_quantiles(rows.where("k in ('a', 'b')"), "v", [0.25, 0.75]).collect()
    assert np.allclose(one.quantiles, np.quantile([v for k, v in values if k in ("a", "b")], [0.25, 0.75]))
    assert exact_quantiles(rows.where("false"), "v", [0.5]).isEmpty()


def test_accuracy_by_horizon(spark):
    day = d("2024-01-01")
    rows = [("A", "sarimax", 1, day, day, 10.0, 12.0), ("B", "sarimax", 1, day, day, 20.0, 20.0),
            ("C", "sarimax", 1, day, day, 0.0, 3.0), ("D", "sarimax", 1, day, day, None, 3.0),
            ("A", "sarimax", 1, day, d("2024-01-02"), 0.0, 5.0), ("A", "additive", 1, day, day, -10.0, -5.0)]
    detail = spark.createDataFrame(rows, "billing_entity string, family string, fold int, predicted_dates date, ds date, actual double, predicted double")
    assert {tuple(r) for r in reports.accuracy_by_horizon(detail).collect()} == {
        ("sarimax", 1, 2, 10.0, 16.67), ("sarimax", 2, 0, None, None), ("additive", 1, 1, 50.0, 50.0)}
