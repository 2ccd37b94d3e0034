"""Dimension tables, first line wins.

A code's attributes come from its first kept line in (file name, line_no)
order, so a later rename or re-parenting never changes a stored member. The
pick is ``min_by`` over that order inside a grouped aggregation: each map task
reduces its lines to one candidate per code before the shuffle, so a code that
carries a large share of the lines costs no more than any other.

Kept lines for dimensions are lines of loaded files without the ``C_999``
subtotal; a null specialty code does not remove a line here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rttflow.functions.bands import band_header_columns, header_to_column, HEADER_BAND_PATTERN
from rttflow.operators.lines import kept_lines, not_subtotal
from rttflow.sources.extract import (
    COMMISSIONER_CODE,
    COMMISSIONER_NAME,
    COMMISSIONER_PARENT_CODE,
    COMMISSIONER_PARENT_NAME,
    PROVIDER_CODE,
    PROVIDER_NAME,
    PROVIDER_PARENT_CODE,
    PROVIDER_PARENT_NAME,
    SPECIALTY_CODE,
    SPECIALTY_NAME,
    SUBTOTAL_CODE,
    Extract,
)
from rttflow.sources.manifest import file_manifest

UNKNOWN_COMMISSIONER = "UNKNOWN OR UNSPECIFIED COMMISSIONER"


def first_by_line(lines: DataFrame, key: str, attrs: dict[str, str], key_as: str) -> DataFrame:
    """One row per ``key`` with ``attrs`` (source column -> output name) from its first line."""
    order = F.struct("source_file", "line_no")
    first = F.min_by(F.struct(*[F.col(src).alias(dst) for src, dst in attrs.items()]), order)
    return lines.groupBy(F.col(key).alias(key_as)).agg(first.alias("_first")).select(key_as, "_first.*")


def dimension_lines(extract: Extract) -> DataFrame:
    """Kept lines for dimensions: loaded files, subtotals removed."""
    return kept_lines(extract).where(not_subtotal())


FIRST_FILE = "first_file"


def _with_file(attrs: dict[str, str], with_first_file: bool) -> dict[str, str]:
    return {**attrs, "source_file": FIRST_FILE} if with_first_file else attrs


def provider_dimension(extract: Extract, lines: DataFrame | None = None, with_first_file: bool = False) -> DataFrame:
    """``provider_code, provider_name, provider_parent_code, provider_parent_name``.

    With ``with_first_file`` the file of the first line is added as ``first_file``.
    """
    lines = dimension_lines(extract) if lines is None else lines
    attrs = {
        PROVIDER_NAME: "provider_name",
        PROVIDER_PARENT_CODE: "provider_parent_code",
        PROVIDER_PARENT_NAME: "provider_parent_name",
    }
    return first_by_line(lines, PROVIDER_CODE, _with_file(attrs, with_first_file), "provider_code")


def commissioner_dimension(extract: Extract, lines: DataFrame | None = None, with_first_file: bool = False) -> DataFrame:
    """Non-null commissioner codes; a missing name becomes the 'unknown' label after the pick."""
    lines = dimension_lines(extract) if lines is None else lines
    attrs = {
        COMMISSIONER_NAME: "commissioner_name",
        COMMISSIONER_PARENT_CODE: "commissioner_parent_code",
        COMMISSIONER_PARENT_NAME: "commissioner_parent_name",
    }
    dim = first_by_line(
        lines.where(F.col(COMMISSIONER_CODE).isNotNull()),
        COMMISSIONER_CODE,
        _with_file(attrs, with_first_file),
        "commissioner_code",
    )
    return dim.withColumn("commissioner_name", F.coalesce("commissioner_name", F.lit(UNKNOWN_COMMISSIONER)))


def treatment_function_dimension(extract: Extract, lines: DataFrame | None = None) -> DataFrame:
    """Non-null specialty codes other than the subtotal, with their first name."""
    lines = kept_lines(extract) if lines is None else lines
    real = lines.where(F.col(SPECIALTY_CODE).isNotNull() & (F.col(SPECIALTY_CODE) != SUBTOTAL_CODE))
    return first_by_line(real, SPECIALTY_CODE, {SPECIALTY_NAME: "treatment_function_name"}, "treatment_function_code")


def reference_header(extract: Extract) -> DataFrame:
    """Header of the first loaded file by name: ``position, header`` (1-based)."""
    m = file_manifest(extract).where("loaded")
    first = m.agg(F.min_by("header", "file_name").alias("header"))
    return first.select(F.posexplode("header").alias("pos", "header")).select(
        (F.col("pos") + 1).alias("position"), "header"
    )


def band_dimension(extract: Extract) -> DataFrame:
    """Week-band table from the first loaded file's band headers.

    ``band_id`` numbers bands 1..n by lower bound; ``source_column`` is the
    band's column name in the line table. Fails when a ``Gt <n>`` header fits
    neither band form.
    """
    headers = reference_header(extract).where(F.col("header").rlike(HEADER_BAND_PATTERN))
    parsed = headers.select(
        header_to_column(F.col("header")).alias("source_column"),
        *[c.alias(n) for n, c in band_header_columns(F.col("header")).items()],
    )
    # A band count is a few hundred at most, so numbering them in one ordered
    # window is bounded work.
    from pyspark.sql import Window

    w = Window.orderBy("band_lower", F.col("band_upper").asc_nulls_last())
    checked = parsed.withColumn(
        "band_lower",
        F.when(F.col("band_lower").isNull(), F.raise_error(F.concat(F.lit("unparseable band header: "), "source_column")))
        .otherwise(F.col("band_lower"))
        .cast("smallint"),
    )
    return checked.select(
        F.row_number().over(w).cast("int").alias("band_id"),
        "band_label",
        "band_lower",
        "band_upper",
        "breach_flag",
        "source_column",
    )
