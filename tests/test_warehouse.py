"""Warehouse load: reruns, several runs, stops at any write, and streaming arrival."""

from __future__ import annotations

import os
import tempfile

import pytest

from rttflow.operators.lines import distinct_fact_lines, explode_facts
from rttflow.warehouse.load import load
from rttflow.warehouse.store import FACT_COLUMNS, Warehouse
from tests.conftest import as_bag
from tests.fixtures import APRIL, hand_rows, line, make_extract

STEPS = ["bands", "quarantine", "dim_providers", "dim_commissioners", "dim_treatment_functions", "facts", "published", "audit"]


class Stop(Exception):
    """Raised by the test hook to interrupt a load."""


def expected(extract):
    return as_bag(explode_facts(distinct_fact_lines(extract)).select(*FACT_COLUMNS).collect())


def fresh_root():
    return tempfile.mkdtemp(prefix="wh-")


@pytest.fixture(scope="module")
def extract(spark):
    rows = hand_rows()
    rows.append(line("2026-02-s00-full-extract.csv", 1, "RTT-February-2026", "P4", "I1", "C1", "C_100", "A", (3, 0, 4, 0, 0)))
    return make_extract(spark, rows)


def test_one_run_then_rerun_changes_nothing(spark, extract):
    root = fresh_root()
    first = load(spark, extract, root)
    assert first["files"] == 3
    assert load(spark, extract, root)["files"] == 0
    wh = Warehouse(spark, root)
    assert as_bag(wh.facts().collect()) == expected(extract)
    assert wh.read("dim_providers").count() == 4


def test_two_scheduled_runs_equal_one_run(spark, extract):
    root = fresh_root()
    times = sorted(r.received_at for r in extract.files.collect())
    load(spark, extract, root, received_by=times[0])
    load(spark, extract, root)
    assert as_bag(Warehouse(spark, root).facts().collect()) == expected(extract)


@pytest.mark.parametrize("step", STEPS)
def test_restart_after_stop_at_any_write(spark, extract, step):
    root = fresh_root()

    def hook(s):
        if s == step:
            raise Stop(s)

    with pytest.raises(Stop):
        load(spark, extract, root, on_step=hook)
    load(spark, extract, root)
    wh = Warehouse(spark, root)
    assert as_bag(wh.facts().collect()) == expected(extract)
    providers = [r.provider_code for r in wh.read("dim_providers").collect()]
    assert sorted(providers) == ["P1", "P2", "P3", "P4"]


def test_unpublished_facts_are_invisible(spark, extract):
    root = fresh_root()

    def hook(s):
        if s == "facts":
            raise Stop(s)

    with pytest.raises(Stop):
        load(spark, extract, root, on_step=hook)
    assert Warehouse(spark, root).facts().count() == 0


def land(rows, folder, name):
    rows.coalesce(1).write.parquet(os.path.join(folder, f"waitlist_rows-{name}.parquet"))


def test_an_earlier_named_file_that_arrives_late_replaces_the_later_one(spark, extract):
    from pyspark.sql import functions as F

    from rttflow.sources.extract import Extract

    newer = APRIL.replace("-full", "-v2-full")
    renamed = extract.rows.where((F.col("source_file") == APRIL) & (F.col("line_no") <= 2)).withColumn("source_file", F.lit(newer))
    copy = extract.files.where(F.col("file_name") == APRIL).withColumn("file_name", F.lit(newer))
    both = Extract(extract.rows.union(renamed), extract.files.union(copy))
    first = Extract(renamed, copy)
    two_runs, one_run = fresh_root(), fresh_root()
    load(spark, first, two_runs)
    load(spark, both, two_runs)
    load(spark, both, one_run)
    assert as_bag(Warehouse(spark, two_runs).facts().collect()) == as_bag(Warehouse(spark, one_run).facts().collect())


@pytest.mark.parametrize("step", ["dim_commissioners", "audit", "published"])
def test_audit_is_the_same_after_a_stop(spark, extract, step):
    def hook(s):
        if s == step:
            raise Stop(s)

    def audit(root):
        return as_bag(Warehouse(spark, root).read("load_audit").drop("loaded_at").collect())

    stopped, whole = fresh_root(), fresh_root()
    # A stopped writer leaves a folder of this name and no data.
    for table in ("dim_providers", "facts", "published", "load_audit"):
        os.makedirs(os.path.join(stopped, table, "_temporary", "0"))
    with pytest.raises(Stop):
        load(spark, extract, stopped, on_step=hook)
    load(spark, extract, stopped)
    load(spark, extract, whole)
    assert audit(stopped) == audit(whole)


def test_warehouse_reports_equal_extract_reports(spark, data_root):
    from rttflow.operators.measures import FactSet
    from rttflow.plans import quality, reports
    from rttflow.sources.extract import read_extract, read_geo_lookup

    folder = os.path.join(data_root, "sf0.001")
    ex = read_extract(spark, folder)
    geo_df = read_geo_lookup(spark, folder)
    root = fresh_root()
    load(spark, ex, root)
    from_wh = Warehouse(spark, root).fact_set(geo=geo_df)
    from_ex = FactSet.from_extract(ex, geo=geo_df)
    for report in (
        reports.national_breach_rate,
        reports.provider_breach_ranking,
        reports.region_breach_rate,
        reports.provider_month_on_month,
        reports.band_distribution_latest,
        reports.commissioner_breach_rate,
        quality.dq_monthly_volume,
    ):
        assert as_bag(report(from_wh).collect()) == as_bag(report(from_ex).collect()), report.__name__


def test_region_refresh_replaces_tables_and_reports_matches(spark, extract):
    from rttflow.warehouse.load import refresh_regions
    from tests.fixtures import geo

    root = fresh_root()
    load(spark, extract, root)
    first = refresh_regions(spark, geo(spark), root).first()
    again = refresh_regions(spark, geo(spark), root).first()
    assert (first.total_providers, first.matched_providers) == (again.total_providers, again.matched_providers) == (4, 3)
    wh = Warehouse(spark, root)
    assert sorted(r.icb_code for r in wh.read("dim_icb_region_map").collect()) == ["I1", "I3"]
    assert wh.read("dim_regions").count() == 2


def test_facts_of_several_partitions_are_written_without_sorting_them(spark, extract, monkeypatch):
    """More files stay open per task while the facts are written, and only then; with one open file the rest is sorted, with the same result."""
    from pyspark.sql import DataFrameWriter

    from rttflow.warehouse import load as loading

    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", {}, DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        seen[os.path.basename(path)] = int(spark.conf.get(name))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    for files in (loading.OPEN_PARTITIONS, 1):
        monkeypatch.setattr(loading, "OPEN_PARTITIONS", files)
        root = fresh_root()
        load(spark, extract, root)
        assert (seen["facts"], seen["published"], int(spark.conf.get(name))) == (files, 0, 0)
        assert as_bag(Warehouse(spark, root).facts().collect()) == expected(extract)
