"""A small hand-checkable delivery built in the tests.

All names and codes are made up for the tests. Two monthly files (March and
April 2026) with five band columns, a subtotal line per group, an empty
commissioner, a provider below the volume floor and a parent code that the
lookup lacks. Expected figures are worked out by hand in the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from rttflow.sources.extract import Extract

BANDS = ["gt_00_to_01_weeks", "gt_17_to_18_weeks", "gt_18_to_19_weeks", "gt_52_to_53_weeks", "gt_104_weeks"]
HEADERS = ["Gt 00 To 01 Weeks", "Gt 17 To 18 Weeks", "Gt 18 To 19 Weeks", "Gt 52 To 53 Weeks", "Gt 104 Weeks"]
ID_HEADERS = [
    "Period",
    "Provider Org Code",
    "Provider Org Name",
    "Provider Parent Org Code",
    "Provider Parent Name",
    "Commissioner Org Code",
    "Commissioner Org Name",
    "Commissioner Parent Org Code",
    "Commissioner Parent Name",
    "Treatment Function Code",
    "Treatment Function Name",
    "RTT Part Type",
]
ID_COLUMNS = [h.lower().replace(" ", "_") for h in ID_HEADERS]
ROW_SCHEMA = (
    "source_file string, line_no bigint, "
    + ", ".join(f"{c} string" for c in ID_COLUMNS)
    + ", "
    + ", ".join(f"{b} int" for b in BANDS)
)

MARCH = "2026-03-s00-full-extract.csv"
APRIL = "2026-04-s00-full-extract.csv"


def line(file, no, period, prov, parent, comm, spec, part, counts, comm_name="auto"):
    cname = None if comm is None else (f"Commissioner {comm}" if comm_name == "auto" else comm_name)
    return (
        file,
        no,
        period,
        prov,
        f"Provider {prov}",
        parent,
        None if parent is None else f"Board {parent}",
        comm,
        cname,
        None,
        None,
        spec,
        None if spec is None else ("Total" if spec == "C_999" else f"Specialty {spec}"),
        part,
        *counts,
    )


def hand_rows():
    m, a = "RTT-March-2026", "RTT-April-2026"
    return [
        line(MARCH, 1, m, "P1", "I1", "C1", "C_100", "A", (60, 20, 15, 5, None)),
        line(MARCH, 2, m, "P1", "I1", "C1", "C_999", "A", (60, 20, 15, 5, None)),
        line(MARCH, 3, m, "P2", "I2", None, "C_110", "A", (50, 0, 40, 0, 10)),
        line(APRIL, 1, a, "P1", "I1", "C1", "C_100", "A", (50, 10, 30, 10, 0)),
        line(APRIL, 2, a, "P1", "I1", "C1", "C_100", "B", (20, None, None, None, None)),
        line(APRIL, 3, a, "P1", "I1", "C1", "C_999", "A", (50, 10, 30, 10, 0)),
        line(APRIL, 4, a, "P2", "I2", None, "C_110", "A", (100, 20, 60, 0, 20)),
        line(APRIL, 5, a, "P3", "I3", "C2", "C_110", "A", (0, 0, 99, 0, 0), comm_name=None),
    ]


def files_rows(names, base=dt.datetime(2026, 5, 1)):
    return [(n, base + dt.timedelta(days=i), ID_HEADERS + HEADERS) for i, n in enumerate(names)]


def make_extract(spark: SparkSession, rows, file_names=None) -> Extract:
    file_names = file_names or sorted({r[0] for r in rows})
    r = spark.createDataFrame(rows, ROW_SCHEMA)
    f = spark.createDataFrame(files_rows(file_names), "file_name string, received_at timestamp, header array<string>")
    return Extract(r, f)


def geo(spark: SparkSession):
    rows = [
        ("S1", "1A", "Sub 1", "E1", "I1", "Board I1", "R1", "Y1", "North", 1),
        ("S2", "1B", "Sub 2", "E1", "I1", "Board I1", "R1", "Y1", "North", 2),
        ("S3", "3A", "Sub 3", "E3", "I3", "Board I3", "R2", "Y2", "South", 3),
    ]
    return spark.createDataFrame(
        rows,
        "sub_location_code string, sub_location_ref string, sub_location_name string, icb_code string, "
        "icb_ref string, icb_name string, region_code string, region_ref string, region_name string, object_id bigint",
    )
