"""Reports on the small hand-checkable delivery (figures worked out by hand)."""

from __future__ import annotations

import datetime as dt

import pytest

from rttflow.operators.lines import distinct_fact_lines, explode_facts
from rttflow.operators.measures import FactSet
from rttflow.plans import quality, reports
from tests.fixtures import geo, hand_rows, make_extract


@pytest.fixture(scope="module")
def extract(spark):
    return make_extract(spark, hand_rows())


@pytest.fixture(scope="module")
def fs(spark, extract):
    return FactSet.from_extract(extract, geo=geo(spark))


def test_subtotals_dropped_and_cells_become_facts(extract):
    facts = explode_facts(distinct_fact_lines(extract)).collect()
    assert len(facts) == 17
    assert all(f.treatment_function_code != "C_999" for f in facts)


def test_national_breach_rate(fs):
    r = reports.national_breach_rate(fs).first()
    assert (r.breaching_patients, r.total_patients, r.breach_rate_pct) == (219, 419, 52.27)


def test_provider_ranking_floor_and_ranks(fs):
    rows = [(r.provider_code, r.breach_rate_pct, r.breach_rank) for r in reports.provider_breach_ranking(fs).collect()]
    assert rows == [("P2", 40.0, 1), ("P1", 33.33, 2)]


def test_provider_ranking_single_part_type(spark, extract):
    fs_a = FactSet.from_extract(extract, part_types=["A"])
    rows = [(r.provider_code, r.breach_rate_pct, r.breach_rank) for r in reports.provider_breach_ranking(fs_a).collect()]
    assert rows == [("P1", 40.0, 1), ("P2", 40.0, 1)]


def test_specialty_ranking(fs):
    rows = [(r.treatment_function_code, r.breaching_patients, r.total_patients, r.breach_rate_pct, r.breach_rank)
            for r in reports.specialty_breach_ranking(fs).collect()]
    assert rows == [("C_110", 179, 299, 59.87, 1), ("C_100", 40, 120, 33.33, 2)]


def test_icb_rates(fs):
    rows = [(r.integrated_care_board, r.breach_rate_pct) for r in reports.icb_breach_rate(fs).collect()]
    assert rows == [("Board I3", 100.0), ("Board I2", 40.0), ("Board I1", 33.33)]


def test_month_on_month(fs):
    rows = [(r.provider_code, r.prior_month_breach_rate_pct, r.breach_rate_pct, r.change_in_breach_rate_pct)
            for r in reports.provider_month_on_month(fs).collect()]
    assert rows == [("P1", 20.0, 33.33, 13.33), ("P2", 50.0, 40.0, -10.0)]


def test_rolling_average_rounds_after_averaging(fs):
    rows = [(r.breach_rate_pct, r.rolling_3month_avg_breach_rate_pct) for r in reports.national_rolling_average(fs).collect()]
    assert rows == [(35.0, 35.0), (52.27, 43.63)]


def test_long_wait_ranking(fs):
    rows = [(r.provider_code, r.patients_52plus_weeks, r.total_patients, r.pct_waiting_52plus_weeks, r.long_wait_rank)
            for r in reports.long_wait_ranking(fs).collect()]
    assert rows == [("P2", 20, 200, 10.0, 1), ("P1", 10, 120, 8.33, 2)]


def test_region_rates_drop_unmapped(fs):
    rows = [(r.region_name, r.breach_rate_pct) for r in reports.region_breach_rate(fs).collect()]
    assert rows == [("South", 100.0), ("North", 33.33)]


def test_monthly_volume(fs):
    rows = [(r.period_date, r.fact_rows, r.distinct_providers, r.total_patients) for r in quality.dq_monthly_volume(fs).collect()]
    assert rows == [(dt.date(2026, 3, 1), 7, 2, 200), (dt.date(2026, 4, 1), 10, 3, 419)]


def test_region_coverage_and_unmapped(fs):
    assert [r.provider_code for r in quality.dq_unmapped_providers(fs).collect()] == ["P2"]
    c = quality.region_match_coverage(fs).first()
    assert (c.total_providers, c.matched_providers) == (3, 2)
    assert [r.provider_parent_code for r in quality.unmatched_parent_sample(fs).collect()] == ["I2"]


def test_commissioner_name_filled(spark, extract):
    from rttflow.operators.dimensions import commissioner_dimension

    names = {r.commissioner_code: r.commissioner_name for r in commissioner_dimension(extract).collect()}
    assert names == {"C1": "Commissioner C1", "C2": "UNKNOWN OR UNSPECIFIED COMMISSIONER"}


def test_empty_facts_give_one_row_of_nulls(spark):
    empty = make_extract(spark, [], file_names=["2026-04-s00-full-extract.csv"])
    r = reports.national_breach_rate(FactSet.from_extract(empty)).collect()
    assert len(r) == 1 and r[0].total_patients is None and r[0].breach_rate_pct is None
