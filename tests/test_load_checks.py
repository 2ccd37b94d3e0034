"""Header drift, month mixing and manifest checks on deliveries built in the tests.

All file names, codes and headers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from rttflow.plans import loading
from rttflow.sources.extract import Extract
from rttflow.warehouse.load import load
from rttflow.warehouse.store import Warehouse
from tests.fixtures import APRIL, HEADERS, ID_HEADERS, MARCH, ROW_SCHEMA, hand_rows, line


def extract_with_headers(spark, rows, headers: dict[str, list[str]]):
    r = spark.createDataFrame(rows, ROW_SCHEMA)
    files = [(n, dt.datetime(2026, 5, 1) + dt.timedelta(days=i), h) for i, (n, h) in enumerate(sorted(headers.items()))]
    f = spark.createDataFrame(files, "file_name string, received_at timestamp, header array<string>")
    return Extract(r, f)


def test_header_drift_counts(spark):
    reordered = ID_HEADERS[:9] + [ID_HEADERS[11], ID_HEADERS[9], ID_HEADERS[10]] + HEADERS
    fewer = ID_HEADERS + HEADERS[:-1] + ["Total All"]
    ex = extract_with_headers(spark, hand_rows(), {MARCH: ID_HEADERS + HEADERS, APRIL: reordered})
    got = {r.file_name: (r.band_columns, r.missing_bands, r.extra_bands, r.extra_other, r.reordered)
           for r in loading.header_drift_check(ex).collect()}
    assert got == {MARCH: (5, 0, 0, 0, False), APRIL: (5, 0, 0, 0, True)}
    ex2 = extract_with_headers(spark, hand_rows(), {MARCH: ID_HEADERS + HEADERS, APRIL: fewer})
    got2 = {r.file_name: (r.missing_bands, r.extra_bands, r.extra_other) for r in loading.header_drift_check(ex2).collect()}
    assert got2[APRIL] == (1, 0, 1)
    with pytest.raises(ValueError, match="band headers differ"):
        load(spark, ex2, tempfile.mkdtemp(prefix="wh-"))


def test_mixed_month_lines_are_listed(spark):
    rows = hand_rows() + [line(APRIL, 9, "RTT-March-2026", "P5", "I1", "C1", "C_100", "A", (1, 0, 0, 0, 0))]
    ex = extract_with_headers(spark, rows, {MARCH: ID_HEADERS + HEADERS, APRIL: ID_HEADERS + HEADERS})
    got = [(r.file_name, r.file_month, r.period_date, r.lines) for r in loading.mixed_month_files(ex).collect()]
    assert got == [(APRIL, dt.date(2026, 4, 1), dt.date(2026, 3, 1), 1)]
    loading.assert_single_month_files(ex)  # late lines of an earlier month are allowed
    with pytest.raises(ValueError):
        loading.assert_single_month_files(ex, allow_earlier=False)


def test_manifest_counts_and_loaded_periods(spark):
    ex = extract_with_headers(spark, hand_rows(), {MARCH: ID_HEADERS + HEADERS, APRIL: ID_HEADERS + HEADERS})
    m = {r.file_name: (r.line_count, r.loaded) for r in loading.extract_file_manifest(ex).collect()}
    assert m == {MARCH: (3, True), APRIL: (5, True)}
    periods = [(r.chunk, r.period_date.month, r.file_name) for r in loading.loaded_periods(ex).collect()]
    assert periods == [("s00", 3, MARCH), ("s00", 4, APRIL)]
    audit = {r.file_name: (r.rows_read, r.subtotal_rows, r.fact_rows, r.new_providers, r.new_commissioners)
             for r in loading.load_audit(ex).collect()}
    assert audit == {MARCH: (3, 1, 7, 2, 1), APRIL: (5, 1, 10, 1, 1)}


def test_a_load_that_breaks_a_constraint_publishes_nothing(spark):
    """Made-up lines: P1's grain comes twice with other counts, and one specialty code is null."""
    rows = [
        *hand_rows(),
        line(APRIL, 8, "RTT-April-2026", "P1", "I1", "C1", "C_100", "A", (7, 0, 0, 0, 0)),
        line(APRIL, 9, "RTT-April-2026", "P1", "I1", "C1", None, "A", (7, 1, 0, 0, 0)),
    ]
    ex = extract_with_headers(spark, rows, {MARCH: ID_HEADERS + HEADERS, APRIL: ID_HEADERS + HEADERS})
    root = tempfile.mkdtemp(prefix="wh-")
    with pytest.raises(ValueError, match=r"fact_duplicate_grain \(1\), fact_null_specialty \(2\)"):
        load(spark, ex, root)
    assert Warehouse(spark, root).facts().count() == 0
    load(spark, ex, root, allow_violations=True)
    assert Warehouse(spark, root).facts().count() == 18
