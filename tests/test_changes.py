"""Services that stop reporting and drivers of the national rate, on lines made up for the tests and worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rttflow.operators.measures import FactSet
from rttflow.plans import changes
from tests.conftest import as_bag
from tests.fixtures import line, make_extract

MONTHS = {11: ("2025-11", "November-2025"), 12: ("2025-12", "December-2025"), 3: ("2026-03", "March-2026")}


def delivered(spark, lines):
    """Facts of ``(month, provider, specialty, counts)`` lines."""
    rows = []
    for month, provider, specialty, counts in lines:
        file, period = MONTHS[month]
        name = f"{file}-s00-full-extract.csv"
        rows.append(line(name, 1 + sum(r[0] == name for r in rows), f"RTT-{period}", provider, "I1", None, specialty, "A", counts))
    return FactSet.from_extract(make_extract(spark, rows))


def test_gaps_carry_the_last_known_figures(spark):
    """P1 pauses in December, where its line has no patients; P2 stops after November; P3 starts in December. January has no facts."""
    fs = delivered(spark, [
        (11, "P1", "C_100", (5, 0, 2, 0, 0)),
        (11, "P2", "C_100", (1, 1, 1, 1, 1)),
        (12, "P1", "C_100", (0, None, 0, 0, 0)),
        (12, "P3", "C_100", (4, 0, 0, 0, 0)),
        (3, "P1", "C_100", (9, 0, 0, 0, 0)),
    ])
    nov, dec, mar = dt.date(2025, 11, 1), dt.date(2025, 12, 1), dt.date(2026, 3, 1)
    assert as_bag(changes.missing_submissions(fs).collect()) == as_bag([
        ("P1", "C_100", "A", dec, nov, 7, 2, True),
        ("P2", "C_100", "A", dec, nov, 5, 3, False),
        ("P2", "C_100", "A", mar, nov, 5, 3, False),
        ("P3", "C_100", "A", mar, dec, 4, 0, False),
    ])


def test_effects_add_up_to_the_national_change(spark):
    """The national rate goes from 35 to 37.5 over a gap; P2 leaves and P3 joins."""
    fs = delivered(spark, [
        (12, "P1", "C_100", (80, 0, 20, 0, 0)),
        (12, "P2", "C_110", (50, 0, 50, 0, 0)),
        (3, "P1", "C_100", (150, 0, 150, 0, 0)),
        (3, "P3", "C_110", (100, 0, 0, 0, 0)),
    ])
    rows = changes.breach_rate_drivers(fs).collect()
    assert {r.period_date for r in rows} == {dt.date(2026, 3, 1)}
    effects = {(r.dimension, r.code): (r.mix_effect, r.rate_effect) for r in rows}
    want = {
        ("specialty", "C_100"): (-0.3125, 18.75),
        ("specialty", "C_110"): (2.8125, -18.75),
        ("provider", "P1"): (-0.3125, 18.75),
        ("provider", "P2"): (-6.875, 0.0),
        ("provider", "P3"): (-9.0625, 0.0),
    }
    assert effects.keys() == want.keys()
    for key, pair in want.items():
        assert effects[key] == pytest.approx(pair, abs=1e-9)


def test_one_month_has_neither_gaps_nor_changes(spark):
    fs = delivered(spark, [(3, "P1", "C_100", (1, 0, 0, 0, 0))])
    assert changes.missing_submissions(fs).isEmpty()
    assert changes.breach_rate_drivers(fs).isEmpty()
