"""Quality checks, exploratory tables and the model panel on rows worked out by hand.

All names and codes are made up for the tests; ``tests/fixtures.py`` holds the delivery.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from rttflow.operators.dimensions import band_dimension, treatment_function_dimension
from rttflow.operators.measures import FactSet
from rttflow.plans import loading, model, quality, reports
from tests.fixtures import APRIL, MARCH, geo, hand_rows, line, make_extract


@pytest.fixture(scope="module")
def extract(spark):
    return make_extract(spark, hand_rows())


@pytest.fixture(scope="module")
def fs(spark, extract):
    return FactSet.from_extract(extract, geo=geo(spark))


def named(row, name):
    """``row`` with another specialty name."""
    return (*row[:12], name, *row[13:])


def test_a_specialty_keeps_its_first_name(spark):
    m, a = "RTT-March-2026", "RTT-April-2026"
    rows = [
        named(line(APRIL, 1, a, "P1", "I1", "C1", "C_100", "A", (1, 0, 0, 0, 0)), "Later file"),
        line(MARCH, 1, m, "P1", "I1", "C1", "C_999", "A", (1, 0, 0, 0, 0)),
        named(line(MARCH, 10, m, "P1", "I1", "C1", "C_100", "A", (1, 0, 0, 0, 0)), "Later line"),
        named(line(MARCH, 9, m, "P1", "I1", "C1", "C_100", "B", (0, 0, 0, 0, 0)), "First line"),
        line(MARCH, 11, m, "P1", "I1", "C1", None, "A", (1, 0, 0, 0, 0)),
        line(APRIL, 2, a, "P1", "I1", "C1", "c_100", "A", (1, 0, 0, 0, 0)),
    ]
    got = {tuple(r) for r in treatment_function_dimension(make_extract(spark, rows)).collect()}
    assert got == {("C_100", "First line"), ("c_100", "Specialty c_100")}


def test_missing_months_show_in_the_coverage(spark):
    months = [("2025-11", "November-2025"), ("2025-12", "December-2025"), ("2026-03", "March-2026")]
    rows = [line(f"{f}-s00-full-extract.csv", 1, f"RTT-{m}", "P1", "I1", "C1", "C_100", "A", (1, 0, 0, 0, 0)) for f, m in months]
    rows.append(line("2026-05-s00-full-extract.csv", 1, "RTT-May-2026", "P1", "I1", "C1", "C_100", "A", (0, 0, 0, 0, None)))
    r = quality.dq_month_coverage(FactSet.from_extract(make_extract(spark, rows))).collect()
    assert [tuple(x) for x in r] == [(3, dt.date(2025, 11, 1), dt.date(2026, 3, 1), 5)]


def test_orphans_count_the_facts_of_missing_members(extract, fs):
    bands = band_dimension(extract)
    lost = replace(
        fs,
        providers=fs.providers.where("provider_code != 'P2'"),
        specialties=fs.specialties.where("treatment_function_code != 'C_100'"),
    )
    clean = {r.issue: r.row_count for r in quality.dq_orphan_keys(fs, bands).collect()}
    assert clean == {"orphaned provider_code": 0, "orphaned treatment_function_code": 0, "orphaned band_id": 0}
    found = {r.issue: r.row_count for r in quality.dq_orphan_keys(lost, bands.where("band_id != 3")).collect()}
    assert found == {"orphaned provider_code": 7, "orphaned treatment_function_code": 9, "orphaned band_id": 5}


def test_facts_of_one_grain_are_duplicates_and_copies_are_not(spark):
    a = "RTT-April-2026"
    rows = [
        line(APRIL, 1, a, "P1", "I1", None, "C_100", "A", (5, 0, 3, 0, 0)),
        line(APRIL, 2, a, "P1", "I1", None, "C_100", "A", (7, 1, 0, 0, 0)),
        line(APRIL, 3, a, "P1", "I1", None, "C_100", "A", (7, 1, 0, 0, 0)),
        line(APRIL, 4, a, "P1", "I1", None, "C_100", "B", (7, 1, 0, 0, 0)),
        line(APRIL, 5, a, "P1", "I1", "C1", "C_100", "A", (7, 1, 0, 0, 0)),
    ]
    got = [tuple(r) for r in quality.dq_duplicate_facts(make_extract(spark, rows)).collect()]
    assert got == [(dt.date(2026, 4, 1), "P1", None, "C_100", "A", 1, 2)]


def test_monthly_rates(fs):
    rounded = [tuple(r) for r in quality.dq_monthly_breach_rate(fs).collect()]
    assert rounded == [(dt.date(2026, 3, 1), 35.0), (dt.date(2026, 4, 1), 52.27)]
    exact = {r.period_date.month: r.breach_rate_pct for r in reports.eda_national_trend(fs).collect()}
    assert exact == pytest.approx({3: 35.0, 4: 21900 / 419}, rel=1e-12)


def test_latest_rates_of_regions_and_specialties(fs):
    regions = {r.region_name: r.breach_rate_pct for r in reports.eda_region_comparison(fs).collect()}
    assert regions == pytest.approx({"South": 100.0, "North": 100 / 3}, rel=1e-12)
    rows = reports.eda_specialty_comparison(fs).collect()
    assert [(r.treatment_function_name, r.total_patients) for r in rows] == [("Specialty C_110", 299), ("Specialty C_100", 120)]
    assert [r.breach_rate_pct for r in rows] == pytest.approx([17900 / 299, 100 / 3], rel=1e-12)


def test_size_and_rate_of_providers(spark):
    """Sizes 100, 200, 300 with rates 10, 30, 20 have a correlation of 1/2; P4 has too few patients."""
    counts = {"P1": (90, 0, 10, 0, 0), "P2": (140, 0, 60, 0, 0), "P3": (200, 40, 50, 10, 0), "P4": (0, 0, 99, 0, 0)}
    rows = [line(APRIL, i, "RTT-April-2026", p, "I1", "C1", "C_100", "A", c) for i, (p, c) in enumerate(counts.items(), 1)]
    fs = FactSet.from_extract(make_extract(spark, rows))
    assert [tuple(r) for r in reports.eda_provider_size(fs).collect()] == [("P1", 100, 10.0), ("P2", 200, 30.0), ("P3", 300, 20.0)]
    r = reports.eda_size_correlation(fs).first()
    assert r.providers == 3 and r.correlation == pytest.approx(0.5, rel=1e-12)


def test_the_panel_holds_large_providers_with_a_region(fs):
    """P2's board is not in the lookup; P3 has 99 patients, P1 exactly 100 in March."""
    rows = sorted(tuple(r) for r in model.provider_month_panel(fs).collect())
    assert [r[:5] for r in rows] == [
        ("P1", dt.date(2026, 3, 1), "Provider P1", "North", 100),
        ("P1", dt.date(2026, 4, 1), "Provider P1", "North", 120),
    ]
    assert [r[5] for r in rows] == pytest.approx([20.0, 100 / 3], rel=1e-12)


def test_each_constraint_counts_its_own_rows(spark):
    """Codes of 10 and names of 150 characters are allowed; one more is not. Long parent codes don't count."""
    a = "RTT-April-2026"
    ok, long = "P" * 10, "P" * 11
    rows = [
        line(APRIL, 1, a, ok, "I" * 11, "C1", "C_100", "A", (1, 0, 0, 0, 0), comm_name="n" * 150),
        line(APRIL, 2, a, long, "I1", "C2", "C_100", "A", (1, 0, 0, 0, 0), comm_name="n" * 151),
        line(APRIL, 3, a, ok, "I1", "C1", None, "A", (1, 0, 2, 0, None)),
        line(APRIL, 4, a, ok, "I1", "C1", "C_100", "A", (2, 1, 0, 0, 0)),
        line(APRIL, 5, a, ok, "I1", "C" * 11, "C_1234567890", "A", (2, 1, 0, 0, 0)),
    ]
    rows.append((*line(APRIL, 6, a, "P2", "I1", "C1", "C_100", "A", (1, 0, 0, 0, 0))[:4], "n" * 151, *rows[0][5:]))
    got = {r.rule: r.violations for r in loading.constraint_violations(make_extract(spark, rows)).collect()}
    assert got == {
        "fact_null_specialty": 2,
        "fact_duplicate_grain": 1,
        "provider_name_too_long": 1,
        "commissioner_name_too_long": 1,
        "code_too_long": 3,
    }
