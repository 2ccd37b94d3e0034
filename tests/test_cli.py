"""The command line entry point."""

from __future__ import annotations

import os
import tempfile

from rttflow.__main__ import job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert "national_breach_rate" in names and "incremental_load" in names
    assert len(names) >= 80


def test_run_writes_parquet(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["run", "national_breach_rate", "--input", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_release_says_whether_it_published(spark, data_root):
    folder, root = os.path.join(data_root, "sf0.001"), os.path.join(tempfile.mkdtemp(prefix="cli-"), "warehouse")
    code = main(["release", "--input", folder, "--warehouse", root, "--allow-violations"])
    published = spark.read.parquet(f"{root}/release_checks").first()["published"]
    assert code == (0 if published else 1) and os.path.isdir(f"{root}/release_log") == published
