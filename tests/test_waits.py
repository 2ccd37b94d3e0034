"""The dashboard's table, next month's lists and providers' peers on lines made up for the tests, worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from rttflow.plans import waits
from tests.conftest import as_bag
from tests.fixtures import APRIL, MARCH, geo, line, make_extract

M, A = "RTT-March-2026", "RTT-April-2026"


def test_dashboard_has_each_level_by_specialty_and_overall(spark):
    """P1 is in board I1 and region Y1; P2's board I2 has no region; P4 has no board. Bands start at weeks 0, 17, 18, 52 and 104."""
    rows = [
        line(APRIL, 1, A, "P1", "I1", "C1", "C_100", "A", (50, 0, 42, 8, 0)),
        line(APRIL, 2, A, "P1", "I1", None, "C_110", "A", (0, 1, None, 0, 0)),
        line(APRIL, 3, A, "P2", "I2", "C1", "C_100", "A", (0, 0, 0, 0, 10)),
        line(APRIL, 4, A, "P4", None, "C1", "C_100", "B", (1, 0, 0, 0, -3)),
    ]
    day = dt.date(2026, 4, 1)
    p1 = [("C_100", 100, 50, 8, 0, 18), ("C_110", 1, 0, 0, 17, 17), (None, 101, 50, 8, 17, 18)]
    p2 = [(s, 10, 10, 10, 104, 104) for s in ("C_100", None)]
    p4 = [(s, 1, 0, 0, 0, 0) for s in ("C_100", None)]
    nation = [("C_100", 111, 60, 18, 18, 104), ("C_110", 1, 0, 0, 17, 17), (None, 112, 60, 18, 18, 104)]
    areas = {
        ("national", None): nation, ("region", "Y1"): p1, ("care_board", "I1"): p1, ("care_board", "I2"): p2,
        ("provider", "P1"): p1, ("provider", "P2"): p2, ("provider", "P4"): p4,
    }
    want = [(day, *area, *figures) for area, found in areas.items() for figures in found]
    assert as_bag(waits.dashboard_cube(make_extract(spark, rows), geo(spark)).collect()) == as_bag(want)


def test_lists_move_up_and_thin_out_as_before(spark, monkeypatch):
    """With steps of one week: of those at week 17 in March, half are at week 18 in April; the open band keeps 3 of 4.

    Nobody at all is at weeks 1, 19 or 53, so other patients leave the list. C_110 has no March, so all its patients stay.
    """
    monkeypatch.setattr(waits, "STEP_WEEKS", 1)
    rows = [
        line(MARCH, 1, M, "P1", "I1", "C1", "C_100", "A", (10, 40, 5, 5, 8)),
        line(APRIL, 1, A, "P1", "I1", "C1", "C_100", "A", (10, 8, 12, 4, 2)),
        line(APRIL, 2, A, "P2", "I1", "C1", "C_100", "A", (0, 2, 8, 0, 4)),
        line(APRIL, 3, A, "P2", "I1", "C1", "C_110", "A", (3, 5, 0, 1, 0)),
    ]
    got = {r.provider_code: tuple(r)[1:] for r in waits.waiting_list_projection(make_extract(spark, rows)).collect()}
    may = dt.date(2026, 5, 1)
    assert got == {"P1": (may, 10 + 4 + 1.5, 5.5, 1.5), "P2": (may, 1 + 3 + 3 + 9, 1 + 3 + 5 + 1, 3 + 1)}


def test_lists_skip_months_that_are_not_adjacent(spark):
    """June's figures say nothing about a step from March, so everybody stays."""
    june = "2026-06-s00-full-extract.csv"
    rows = [
        line(MARCH, 1, M, "P1", "I1", "C1", "C_100", "A", (10, 40, 5, 5, 8)),
        line(june, 1, "RTT-June-2026", "P1", "I1", "C1", "C_100", "A", (7, 5, 3, 2, 1)),
    ]
    got = waits.waiting_list_projection(make_extract(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("P1", dt.date(2026, 7, 1), 25.0, 11.0, 3.0)]
