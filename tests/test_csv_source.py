"""Reading raw extract CSV files (files written by the test, made-up codes)."""

from __future__ import annotations

import gzip
import os
import tempfile

from rttflow.__main__ import main
from rttflow.sources.extract import read_extract_csv
from rttflow.warehouse.store import Warehouse

HEADER = ("Period,Provider Org Code,Provider Org Name,Provider Parent Org Code,Provider Parent Name,"
          "Commissioner Org Code,Commissioner Org Name,Commissioner Parent Org Code,Commissioner Parent Name,"
          "Treatment Function Code,Treatment Function Name,RTT Part Type,Gt 00 To 01 Weeks,Gt 18 To 19 Weeks,Gt 104 Weeks")


def test_csv_files_read_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    march = os.path.join(folder, "2026-03-s00-full-extract.csv")
    april = os.path.join(folder, "2026-04-s00-full-extract.csv")
    with open(march, "w", encoding="utf-8-sig") as f:
        f.write(HEADER + "\n")
        f.write('RTT-March-2026,P1,"Provider ""One"", North",I1,Board,C1,Comm,,,C_100,Surgery,A,5.0,NA,\n')
    # April lists two columns in another order.
    cols = HEADER.split(",")
    cols[11], cols[10] = cols[10], cols[11]
    with open(april, "w", encoding="utf-8") as f:
        f.write(",".join(cols) + "\n")
        f.write("RTT-April-2026,P1,Provider One,I1,Board,C1,Comm,,,C_100,A,Surgery,7,2,1\n")
    ex = read_extract_csv(spark, [march, april])
    rows = {r.source_file: r for r in ex.rows.collect()}
    m = rows["2026-03-s00-full-extract.csv"]
    assert m.provider_org_name == 'Provider "One", North'
    assert (m.gt_00_to_01_weeks, m.gt_18_to_19_weeks, m.gt_104_weeks) == (5, None, None)
    assert m.line_no == 1
    a = rows["2026-04-s00-full-extract.csv"]
    assert (a.rtt_part_type, a.treatment_function_name) == ("A", "Surgery")
    assert [b.lower for b in ex.bands] == [0, 18, 104]


def test_lookup_csv_maps_columns(spark):
    from rttflow.sources.geography import icb_region_map, read_geo_lookup_csv

    folder = tempfile.mkdtemp(prefix="geo-")
    path = os.path.join(folder, "lookup.csv")
    # Made-up lookup rows; one name carries a quoted comma.
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write("SICBL26CD,SICBL26CDH,SICBL26NM,ICB26CD,ICB26CDH,ICB26NM,NHSER26CD,NHSER26CDH,NHSER26NM,ObjectId\n")
        f.write('X1,01A,"Sub, One",E1,QA1,Board One,R1,Y1,North,2\n')
        f.write("X2,01B,Sub Two,E1,QA1,Board One Later,R1,Y1,North,1\n")
    geo = read_geo_lookup_csv(spark, path)
    assert geo.where("sub_location_code = 'X1'").first().sub_location_name == "Sub, One"
    m = icb_region_map(geo).collect()
    assert [(r.icb_code, r.icb_name, r.region_code) for r in m] == [("QA1", "Board One Later", "Y1")]


def test_line_numbers_follow_file_order_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "2026-04-s00-full-extract.csv")
    # Made-up lines; the provider code carries the line's position in the file.
    with open(path, "w", encoding="utf-8") as f:
        f.write(HEADER + "\n")
        for i in range(3000):
            f.write(f"RTT-April-2026,P{i:05d},Provider,I1,Board,C1,Comm,,,C_100,Surgery,A,1,2,3\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        ex = read_extract_csv(spark, [path])
        assert ex.rows.rdd.getNumPartitions() > 1
        rows = ex.rows.select("line_no", "provider_org_code").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    ordered = [r.provider_org_code for r in sorted(rows, key=lambda r: r.line_no)]
    assert ordered == [f"P{i:05d}" for i in range(3000)]
    assert min(r.line_no for r in rows) == 1


def test_csv_months_load_from_the_command_line(spark):
    """Two made-up months whose files order their columns differently."""
    folder = tempfile.mkdtemp(prefix="csv-")
    cols = HEADER.split(",")
    months = {"03": ("March", cols, "5,NA,"), "04": ("April", [*cols[:10], cols[11], cols[10], *cols[12:]], "7,2,1")}
    for number, (month, header, counts) in months.items():
        with open(os.path.join(folder, f"2026-{number}-s00-full-extract.csv"), "w", encoding="utf-8") as f:
            last = "Surgery,A" if header == cols else "A,Surgery"
            f.write(",".join(header) + f"\nRTT-{month}-2026,P1,Provider,I1,Board,C1,Comm,,,C_100,{last},{counts}\n")
    root = os.path.join(tempfile.mkdtemp(prefix="wh-"), "warehouse")
    assert main(["load", "--csv", "--input", folder, "--warehouse", root]) == 0
    facts = Warehouse(spark, root).facts().collect()
    assert sorted((r.period_date.month, r.rtt_part_type, r.band_id, r.patient_count) for r in facts) == [
        (3, "A", 1, 5), (4, "A", 1, 7), (4, "A", 2, 2), (4, "A", 3, 1),
    ]


def test_compressed_files_go_by_their_csv_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "2026-04-s00-full-extract.csv.gz")
    with gzip.open(path, "wt", encoding="utf-8-sig") as f:  # a made-up line
        f.write(HEADER + "\nRTT-April-2026,P1,Provider,I1,Board,C1,Comm,,,C_100,Surgery,A,7,2,1\n")
    extract = read_extract_csv(spark, [path])
    assert extract.loaded_file_names == ["2026-04-s00-full-extract.csv"]
    assert [(r.line_no, r.gt_104_weeks) for r in extract.rows.collect()] == [(1, 1)]
