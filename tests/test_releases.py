"""Guarded loads, restated months and provider histories on lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from rttflow.plans.history import provider_history
from rttflow.warehouse.load import load
from rttflow.warehouse.restate import restate, restatement_report
from rttflow.warehouse.store import Warehouse
from tests.conftest import as_bag
from tests.fixtures import make_extract
from tests.fixtures import line as plain_line


def month_file(month: int, chunk: str = "s00", version: str = "") -> str:
    return f"2026-{month:02}-{chunk}{version}-full-extract.csv"


PERIODS = {1: "RTT-January-2026", 2: "RTT-February-2026", 3: "RTT-March-2026", 4: "RTT-April-2026"}


def line(file, no, month, provider="P1", commissioner="C1", specialty="C_100", counts=(5, 0, 5, 0, 0), **changes):
    made = list(plain_line(file, no, PERIODS[month], provider, "I1", commissioner, specialty, "A", counts))
    for place, value in changes.items():
        made[{"name": 4, "parent": 5, "parent_name": 6, "commissioner_name": 8}[place]] = value
    return tuple(made)


@pytest.fixture(scope="module")
def deliveries(spark):
    january, second, february, march, april = (month_file(1), month_file(1, "s01"), month_file(2), month_file(3), month_file(4))
    rows = [
        line(january, 1, 1),
        line(january, 2, 1),  # the same line again counts once
        line(january, 3, 1, commissioner=None),
        line(january, 4, 1, commissioner=None, counts=(1, 0, 0, 0, 0)),  # no commissioner, no duplicate
        line(january, 5, 1, specialty="C_999", counts=(99, 0, 0, 0, 0)),
        # Another chunk repeats a published fact of January and has two equal ones of its own.
        line(second, 1, 1, counts=(3, 0, 0, 0, 0)),
        line(second, 2, 1, provider="P2", counts=(3, 0, 0, 0, 0)),
        line(second, 3, 1, provider="P2", counts=(4, 2, 0, 0, 0)),
        line(february, 1, 2),
        line(february, 2, 2, specialty=None, counts=(1, 1, 0, 0, -4)),
        line(february, 3, 2, provider="P3", name="N" * 151),
        line(february, 4, 2, provider="P3", commissioner="C" * 11, commissioner_name=None),
        line(month_file(2, version="-v2"), 1, 2, provider="P3"),
        line(march, 1, 3, name="N" * 151, specialty="C_110"),  # P1 is stored already
        line(month_file(3, version="-v2"), 1, 3, provider="P4"),
        line(april, 1, 4, provider="P5", commissioner="C5"),
    ]
    return make_extract(spark, rows)


WANT = [
    (month_file(1), "published", 0, 0, 0, 0, 5),
    (month_file(1, "s01"), "refused", 0, 3, 0, 0, 0),
    (month_file(2), "refused", 2, 0, 1, 1, 0),
    (month_file(2, version="-v2"), "published", 0, 0, 0, 0, 2),
    (month_file(3), "published", 0, 0, 0, 0, 2),
    (month_file(3, version="-v2"), "skipped", 0, 0, 0, 0, 0),
    (month_file(4), "published", 0, 0, 0, 0, 2),
]


def test_a_resubmission_takes_the_place_of_its_month_alone(spark):
    old, new, other = month_file(2), month_file(2, version="-v2"), month_file(3)
    rows = [
        line(old, 1, 2, counts=(60, 0, 40, 0, 0)),
        line(old, 2, 2, provider="P2", counts=(10, 0, 0, 0, 0)),
        line(new, 1, 2, counts=(60, 0, 60, 0, 0)),
        line(new, 2, 2, counts=(60, 0, 60, 0, 0)),
        line(new, 3, 2, provider="P3", specialty=None),
        line(new, 4, 2, provider="P4", counts=(1, 0, 2, 0, None)),
        line(other, 1, 3),
    ]
    extract, root = make_extract(spark, rows), tempfile.mkdtemp(prefix="wh-")
    load(spark, extract, root, allow_violations=True)
    wh = Warehouse(spark, root)
    march = as_bag(wh.facts().where(F.month("period_date") == 3).collect())
    assert restatement_report(wh).collect() == []
    assert restate(spark, extract, root) == 1
    month = dt.date(2026, 2, 1)
    want = [
        (old, new, month, "P1", 100, 120, 40.0, 50.0),
        (old, new, month, "P2", 10, 0, 0.0, None),
        (old, new, month, "P4", 0, 3, None, 66.67),
    ]
    for _ in range(2):
        assert as_bag(restatement_report(wh).collect()) == as_bag(want)
        facts = wh.facts(with_source=True)
        assert {r[0] for r in facts.select("source_file").collect()} == {new, other}
        assert facts.where(F.month("period_date") == 2).agg(F.sum("patient_count")).first()[0] == 123
        assert as_bag(wh.facts().where(F.month("period_date") == 3).collect()) == march
        assert load(spark, extract, root)["files"] == 0 and restate(spark, extract, root) == 0


def test_the_last_received_file_wins_whatever_its_name(spark):
    first, second, third = month_file(2), month_file(2, version="-v2"), month_file(2, version="-v3")
    rows = [line(f, 1, 2, counts=(n, 0, 0, 0, 0)) for f, n in ((first, 1), (second, 2), (third, 3))]
    extract = make_extract(spark, rows, [first, third, second])  # received in this order
    root = tempfile.mkdtemp(prefix="wh-")
    assert restate(spark, extract, root) == 0  # nothing is loaded yet
    load(spark, extract, root)
    restate(spark, extract, root)
    assert [r["patient_count"] for r in Warehouse(spark, root).facts().collect()] == [2]


def test_history_keeps_names_that_change_and_come_back(spark):
    files = {m: month_file(m) for m in PERIODS}
    rows = [
        line(files[1], 1, 1, name="Old"),
        line(files[1], 2, 1, name="Later line"),
        line(files[2], 1, 2, name="New"),
        line(files[2], 2, 2, provider="P2", parent=None, parent_name=None),
        line(files[3], 5, 3, name="New", specialty="C_999"),  # subtotals don't count
        line(files[4], 1, 4, name="Old"),
        line(files[4], 2, 4, provider="P2", parent=None, parent_name=None),
        line(files[4], 3, 3, provider="P2", specialty=None, parent="I9", parent_name=None),  # a late line for March
    ]
    got = [(r[0], r[1].month, r[2] and r[2].month, *r[3:]) for r in provider_history(make_extract(spark, rows)).orderBy("provider_code", "valid_from").collect()]
    assert got == [
        ("P1", 1, 1, "Old", "I1", "Board I1"),
        ("P1", 2, 3, "New", "I1", "Board I1"),
        ("P1", 4, None, "Old", "I1", "Board I1"),
        ("P2", 2, 2, "Provider P2", None, None),
        ("P2", 3, 3, "Provider P2", "I9", None),
        ("P2", 4, None, "Provider P2", None, None),
    ]
