"""Delivered extract tables.

An extract delivery is two tables: ``waitlist_rows`` holds one row per data
line of a delivered CSV file (``source_file``, ``line_no`` and one column per
file header, lower-cased with spaces as underscores), and ``waitlist_files``
lists every delivered file with its arrival time and header. Raw CSV files can
be turned into the same shape with :func:`read_extract_csv`.
"""

from __future__ import annotations

import csv
import re
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rttflow.functions.bands import Band, bands_of

ROWS_TABLE = "waitlist_rows"
FILES_TABLE = "waitlist_files"
GEO_TABLE = "geo_lookup"

# Identifying and descriptive columns of an extract line, in file order.
PERIOD = "period"
PROVIDER_CODE = "provider_org_code"
PROVIDER_NAME = "provider_org_name"
PROVIDER_PARENT_CODE = "provider_parent_org_code"
PROVIDER_PARENT_NAME = "provider_parent_name"
COMMISSIONER_CODE = "commissioner_org_code"
COMMISSIONER_NAME = "commissioner_org_name"
COMMISSIONER_PARENT_CODE = "commissioner_parent_org_code"
COMMISSIONER_PARENT_NAME = "commissioner_parent_name"
SPECIALTY_CODE = "treatment_function_code"
SPECIALTY_NAME = "treatment_function_name"
PART_TYPE = "rtt_part_type"

SUBTOTAL_CODE = "C_999"

# Endings that Spark reads through a decompressor; a file's name is what stands before.
COMPRESSED = r"\.(gz|bz2)$"


class Extract:
    """The delivered extract lines and the delivery manifest."""

    def __init__(self, rows: DataFrame, files: DataFrame):
        self.rows = rows
        self.files = files

    @cached_property
    def bands(self) -> list[Band]:
        """Band columns of the line table, ordered by lower bound (schema metadata)."""
        return bands_of(self.rows.columns)

    @cached_property
    def line_columns(self) -> list[str]:
        """Non-band columns of a line other than ``line_no``."""
        band_cols = {b.column for b in self.bands}
        return [c for c in self.rows.columns if c != "line_no" and c not in band_cols]

    @cached_property
    def loaded_file_names(self) -> list[str]:
        """Names of the files the load takes, resolved once.

        The list is delivery metadata, one name per file of many lines. It
        becomes a filter in the scan of the line table, so that Parquet can skip
        row groups of other files.
        """
        from rttflow.sources.manifest import loaded_files

        return sorted(r[0] for r in loaded_files(self).select("source_file").collect())


def read_extract(spark: SparkSession, folder: str) -> Extract:
    """Read ``waitlist_rows`` and ``waitlist_files`` Parquet tables from ``folder``."""
    rows = spark.read.parquet(f"{folder}/{ROWS_TABLE}.parquet")
    files = spark.read.parquet(f"{folder}/{FILES_TABLE}.parquet")
    return Extract(rows, files)


def read_geo_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``geo_lookup`` Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{GEO_TABLE}.parquet")


def csv_headers(spark: SparkSession, paths: list[str]) -> list[tuple[list[str], list[str]]]:
    """Each header among the files and the paths that have it, from one job over the files' first blocks."""
    text = spark.read.text(paths).where("_metadata.file_block_start = 0")
    placed = text.select("_metadata.file_path", "value", F.monotonically_increasing_id().alias("place"))
    headers = placed.groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    found = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("header").collect()
    return [(next(csv.reader([r["header"].lstrip("\ufeff")])), [unquote(f) for f in r["files"]]) for r in found]


def read_extract_csv(spark: SparkSession, paths: list[str]) -> Extract:
    """Build an :class:`Extract` from raw monthly CSV files.

    Files may order or add columns differently. Those with the same header are
    read together, all values as text, and columns are matched by name. Counts
    are cast through decimal so that ``5.0`` reads as 5, and ``NA`` or empty
    cells become null. Compressed files (``.csv.gz``, ``.csv.bz2``) go by their name without that ending.

    ``line_no`` is 1 for a file's first data line and increases down the file,
    not always by 1: a line's number is the offset of its input split plus its
    place in it. A split has fewer lines than bytes, so no number occurs twice.
    """
    headers = csv_headers(spark, paths)
    parts = []
    for header, files in headers:
        names = [h.strip().lower().replace(" ", "_") for h in header]
        schema = StructType([StructField(n, StringType()) for n in names])
        reader = spark.read.schema(schema).option("header", True).option("encoding", "UTF-8").option("escape", '"')
        lines = reader.option("nullValue", "").csv(files)
        cells = []
        for name in names:
            text = F.when(~F.upper(name).isin("NA", "N/A", ""), F.col(name))
            cells.append((text.try_cast("decimal(20,4)").cast("int") if name.startswith("gt_") else text).alias(name))
        source, split = F.regexp_replace("_metadata.file_name", COMPRESSED, "").alias("source_file"), F.col("_metadata.file_block_start").alias("split")
        placed = lines.select(source, split, F.monotonically_increasing_id().alias("place"), *cells)
        starts = placed.groupBy("source_file", "split").agg(F.min("place").alias("start"))
        number = (F.col("split") + F.col("place") - F.col("start") + 1).alias("line_no")
        parts.append(placed.join(starts, ["source_file", "split"]).select("source_file", number, *names))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    named = [(header, [re.sub(COMPRESSED, "", f.rsplit("/", 1)[-1]) for f in files]) for header, files in headers]
    manifest = spark.createDataFrame(named, "header array<string>, files array<string>")
    return Extract(rows, manifest.select(F.explode("files").alias("file_name"), "header", F.current_timestamp().alias("received_at")))


def store_csv(spark: SparkSession, paths: list[str], folder: str) -> Extract:
    """Raw CSV files as the two extract tables, written to ``folder`` and read from there."""
    extract = read_extract_csv(spark, paths)
    extract.rows.write.parquet(f"{folder}/{ROWS_TABLE}.parquet")
    extract.files.write.parquet(f"{folder}/{FILES_TABLE}.parquet")
    return read_extract(spark, folder)
