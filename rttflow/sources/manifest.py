"""Which delivered files a load takes.

A delivered file is named like ``2026-04-s03-full-extract.csv``: the month it
was cut for, the delivery chunk (``sNN``) and the extract kind. The load takes
files named ``*-full-extract.csv`` that have lines, in name order; a file is
skipped when an earlier file of the same chunk already carried the same month
in its first line (re-submissions, copies). A file's month is the period on
its line 1.

Everything here works on one row per file, so it stays small whatever the
number of lines; only the line-1 lookup touches the line table, and its
``line_no = 1`` filter is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rttflow.functions.periods import period_to_date
from rttflow.sources.extract import PERIOD, Extract

EXTRACT_SUFFIX = "-full-extract.csv"
_CHUNK = r"(?:^|-)(s\d+)(?=-|\.|$)"


def chunk_of(file_name) -> F.Column:
    """The ``sNN`` delivery-chunk part of a file name ('' when absent)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, _CHUNK, 1)


def first_lines(extract: Extract) -> DataFrame:
    """Period text of line 1 of every file that has lines: ``source_file, first_period``.

    Copies of line 1 are equal, so ``min`` just picks one deterministically.
    """
    return (
        extract.rows.where(F.col("line_no") == 1)
        .groupBy("source_file")
        .agg(F.min(PERIOD).alias("first_period"))
    )


def file_manifest(extract: Extract, with_line_counts: bool = False) -> DataFrame:
    """One row per delivered file with its load decision.

    Columns: ``file_name, received_at, header, chunk, matches, has_lines,
    period_date, loaded`` and, if asked, ``line_count`` (lines, repeats
    included).
    """
    files = extract.files.select("file_name", "received_at", "header")
    m = files.join(
        first_lines(extract).withColumnRenamed("source_file", "file_name"), "file_name", "left"
    )
    m = (
        m.withColumn("chunk", chunk_of("file_name"))
        .withColumn("matches", F.col("file_name").endswith(EXTRACT_SUFFIX))
        .withColumn("has_lines", F.col("first_period").isNotNull())
        .withColumn("period_date", period_to_date("first_period"))
    )
    eligible = F.col("matches") & F.col("has_lines")
    order = Window.partitionBy("chunk", "period_date", eligible).orderBy("file_name")
    m = m.withColumn("loaded", eligible & (F.row_number().over(order) == 1)).drop("first_period")
    if with_line_counts:
        counts = extract.rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("line_count"))
        m = m.join(counts.withColumnRenamed("source_file", "file_name"), "file_name", "left").withColumn(
            "line_count", F.coalesce("line_count", F.lit(0).cast("long"))
        )
    return m


def loaded_files(extract: Extract) -> DataFrame:
    """Files the load takes: ``source_file, chunk, file_month``."""
    return (
        file_manifest(extract)
        .where("loaded")
        .select(F.col("file_name").alias("source_file"), "chunk", F.col("period_date").alias("file_month"))
    )


def matching_files(extract: Extract) -> DataFrame:
    """Files named like a full extract, with lines, and whether they are skipped."""
    return (
        file_manifest(extract)
        .where("matches AND has_lines")
        .select(F.col("file_name").alias("source_file"), "chunk", F.col("period_date").alias("file_month"), "loaded")
    )
