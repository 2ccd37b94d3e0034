"""Load rules on small deliveries built in the tests (all codes made up)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rttflow.functions.rates import pct_half_up
from rttflow.operators.lines import distinct_fact_lines, explode_facts
from rttflow.operators.measures import FactSet
from rttflow.plans import loading, reports
from rttflow.sources.manifest import file_manifest
from tests.fixtures import APRIL, MARCH, hand_rows, line, make_extract


def test_half_up_rounding_is_exact_on_ties(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (0, 5), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(pct_half_up("n", "d")).collect()]
    assert got == [1.01, 33.33, 66.67, 0.0, None]


def test_repeated_lines_count_once_and_are_quarantined(spark):
    rows = hand_rows()
    # Line 6 repeats April line 1 in every column but line_no; line 3 is copied whole.
    rows.append(rows[3][:1] + (6,) + rows[3][2:])
    rows.append(rows[2])
    ex = make_extract(spark, rows)
    assert len(explode_facts(distinct_fact_lines(ex)).collect()) == 17
    rejected = [(r.source_file, r.line_no, r.reason) for r in loading.rejected_lines(ex).collect()]
    assert rejected == [(APRIL, 6, "repeated_line")]


def test_null_specialty_and_negative_cells(spark):
    a = "RTT-April-2026"
    rows = [
        line(APRIL, 1, a, "P1", "I1", "C1", "C_100", "A", (5, -3, 7, None, 0)),
        line(APRIL, 2, a, "P1", "I1", "C1", None, "A", (4, 4, 4, 4, 4)),
    ]
    ex = make_extract(spark, rows)
    facts = explode_facts(distinct_fact_lines(ex)).collect()
    assert sorted((f.band_id, f.patient_count) for f in facts) == [(1, 5), (3, 7)]
    reasons = {r.line_no: r.reason for r in loading.rejected_lines(ex).collect()}
    assert reasons == {1: "negative_count", 2: "null_specialty_code"}
    cv = {r.rule: r.violations for r in loading.constraint_violations(ex).collect()}
    assert cv["fact_null_specialty"] == 5


def test_skip_rule_takes_first_file_per_chunk_and_month(spark):
    rows = hand_rows()
    m = "RTT-March-2026"
    v2 = "2026-03-s00-v2-full-extract.csv"
    other_chunk = "2026-03-s01-full-extract.csv"
    draft = "2026-03-s00-full-extract-draft.csv"
    rows += [
        line(v2, 1, m, "P1", "I1", "C1", "C_100", "A", (999, 0, 0, 0, 0)),
        line(other_chunk, 1, m, "P9", "I1", "C1", "C_100", "A", (1, 0, 1, 0, 0)),
        line(draft, 1, m, "P1", "I1", "C1", "C_100", "A", (999, 0, 0, 0, 0)),
    ]
    ex = make_extract(spark, rows, file_names=sorted({r[0] for r in rows}) + ["2026-05-s00-full-extract.csv"])
    decided = {r.file_name: (r.matches, r.loaded) for r in file_manifest(ex).collect()}
    assert decided[MARCH] == (True, True)
    assert decided[v2] == (True, False)
    assert decided[other_chunk] == (True, True)
    assert decided[draft] == (False, False)
    assert decided["2026-05-s00-full-extract.csv"] == (True, False)  # header only, no lines
    r = reports.national_breach_rate(FactSet.from_extract(ex)).first()
    assert r.total_patients == 419  # April is the latest month; March's extra chunk does not count there


def test_first_line_wins_for_names(spark):
    a = "RTT-April-2026"
    m = "RTT-March-2026"
    rows = [
        line(MARCH, 2, m, "P1", "I1", "C1", "C_100", "A", (1, 0, 0, 0, 0)),
        line(APRIL, 1, a, "P1", "I9", "C1", "C_100", "A", (1, 0, 0, 0, 0)),
        line(MARCH, 1, m, "p1", "I2", "C1", "C_100", "A", (1, 0, 0, 0, 0)),
    ]
    from rttflow.operators.dimensions import provider_dimension

    dims = {r.provider_code: r.provider_parent_code for r in provider_dimension(make_extract(spark, rows)).collect()}
    assert dims == {"P1": "I1", "p1": "I2"}  # codes compare exactly; March line 2 is P1's first line


def test_band_dimension_from_headers(spark):
    ex = make_extract(spark, hand_rows())
    from rttflow.operators.dimensions import band_dimension

    got = [(r.band_id, r.band_label, r.band_lower, r.band_upper, r.breach_flag, r.source_column) for r in band_dimension(ex).collect()]
    assert got[0] == (1, "0 to 1 weeks", 0, 1, False, "gt_00_to_01_weeks")
    assert got[2] == (3, "18 to 19 weeks", 18, 19, True, "gt_18_to_19_weeks")
    assert got[-1] == (5, "104 plus weeks", 104, None, True, "gt_104_weeks")


def test_bad_band_column_is_an_error():
    from rttflow.functions.bands import parse_band_column

    assert parse_band_column("gt_05_to_06_weeks_extra").label == "5 to 6 weeks"
    with pytest.raises(ValueError):
        parse_band_column("gt_5_days")


def test_correlation_is_null_for_constant_size(spark):
    a = "RTT-April-2026"
    rows = [line(APRIL, i, a, f"P{i}", "I1", "C1", "C_100", "A", (100 - i * 10, 0, i * 10, 0, 0)) for i in range(1, 5)]
    r = reports.eda_size_correlation(FactSet.from_extract(make_extract(spark, rows))).first()
    assert r.providers == 4 and r.correlation is None


def test_a_line_delivered_many_times_counts_once(spark):
    a = "RTT-April-2026"
    base = line(APRIL, 1, a, "P1", "I1", "C1", "C_100", "A", (5, 0, 7, 0, 0))
    rows = [base[:1] + (n,) + base[2:] for n in range(1, 201)]  # 200 copies, made up for the test
    rows.append(line(APRIL, 201, a, "P2", "I1", "C1", "C_100", "A", (1, 0, 0, 0, 0)))
    ex = make_extract(spark, rows)
    facts = explode_facts(distinct_fact_lines(ex)).collect()
    assert sorted((f.provider_code, f.patient_count) for f in facts) == [("P1", 5), ("P1", 7), ("P2", 1)]
    repeated = [r.line_no for r in loading.rejected_lines(ex).collect() if r.reason == "repeated_line"]
    assert repeated == list(range(2, 201))
