"""Physical-plan properties of the reports."""

from __future__ import annotations

import os
import re
import tempfile

from rttflow import jobs
from rttflow.operators import lines
from rttflow.operators.lines import distinct_fact_lines, distinct_lines, kept_lines, line_periods
from rttflow.operators.measures import FactSet
from rttflow.plans import loading, reports
from rttflow.sources.extract import read_extract
from rttflow.warehouse.load import load
from tests.fixtures import hand_rows, line, make_extract

BAD_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_or_cartesian_nodes(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name in ["national_breach_rate", "provider_breach_ranking", "region_breach_rate",
                 "provider_monthly_rank", "dq_duplicate_facts", "rejected_lines", "provider_month_panel"]:
        plan = plan_text(getattr(jobs, name)(spark, folder))
        assert not any(node in plan for node in BAD_NODES), name


def test_file_and_month_filters_reach_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # the plan's text has the whole list of filters
    for name in ["national_breach_rate", "latest_snapshot", "band_distribution_latest"]:
        plan = plan_text(getattr(jobs, name)(spark, folder))
        pushed = re.search(r"PushedFilters: (.*?), ReadSchema", plan)[1]
        assert "In(source_file" in pushed and "EqualTo(period,RTT-April-2026)" in pushed, name


def test_finding_the_months_reads_no_band_column(spark, data_root):
    extract = read_extract(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(line_periods(kept_lines(extract)))
    assert re.search(r"ReadSchema: struct<([^>]*)>", plan)[1] == "source_file:string,period:string"


def test_a_newest_month_without_facts_is_passed_over(spark):
    may = "2026-05-s00-full-extract.csv"  # made-up file with an empty line
    rows = [*hand_rows(), line(may, 1, "RTT-May-2026", "P1", "I1", "C1", "C_100", "A", (0, None, 0, 0, 0))]
    fs = FactSet.from_extract(make_extract(spark, rows))
    assert {r.period_date.month for r in fs.latest_measures().collect()} == {4}


def test_warehouse_reports_prune_month_partitions(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    load(spark, make_extract(spark, hand_rows()), root)
    from rttflow.warehouse.store import Warehouse

    fs = Warehouse(spark, root).fact_set()
    df = reports.national_breach_rate(fs)
    assert df.first().breach_rate_pct == 52.27
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(period_date" in plan and "subquery" in plan.split("PartitionFilters")[1][:400]


def test_only_lines_that_may_repeat_are_shuffled_whole(spark, data_root):
    plan = plan_text(distinct_fact_lines(read_extract(spark, os.path.join(data_root, "sf0.001")))).splitlines()
    union = next(i for i, node in enumerate(plan) if "Union" in node)
    second = plan[union].index("Union") * " " + "+- "
    split = next(i for i, node in enumerate(plan) if i > union and node.startswith(second))
    unique, compared = "\n".join(plan[union:split]), "\n".join(plan[split:])
    assert "LeftAnti" in unique and not re.search(r"Exchange hashpartitioning\(.*counts", unique)
    assert "LeftSemi" in compared and re.search(r"Exchange hashpartitioning\(.*counts", compared)


def test_lines_that_share_a_hash_slot_are_compared_whole(spark, monkeypatch):
    extract = make_extract(spark, [*hand_rows(), *hand_rows()[:3]])
    apart = sorted(map(str, distinct_lines(extract).collect()))
    monkeypatch.setattr(lines, "HASH_SLOTS", 1)
    assert sorted(map(str, distinct_lines(extract).collect())) == apart
    assert len(apart) == len(hand_rows())


def test_rejected_lines_are_found_without_reading_the_delivery_again(spark, data_root):
    extract = read_extract(spark, os.path.join(data_root, "sf0.001"))
    assert any("waitlist_rows" in f for f in extract.rows.inputFiles())
    assert not any("waitlist_rows" in f for f in loading.rejected_lines(extract).inputFiles())
