"""Week-band headers.

An extract has one count column per band of weeks waited. A header such as
``Gt 05 To 06 Weeks`` (column ``gt_05_to_06_weeks``) is the band from week 5 to
week 6; ``Gt 104 Weeks`` (``gt_104_weeks``) is the open band from week 104.
A band breaches the 18-week standard when its lower bound is 18 or more.

Two forms of the same parser are kept here: ``parse_band_column`` reads the
column names of a table's schema on the driver (schema metadata, needed to
build expressions), and ``band_header_columns`` parses header text held in a
DataFrame column with Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Breach standard and long-wait threshold, in weeks.
BREACH_WEEKS = 18
LONG_WAIT_WEEKS = 52

_COLUMN_BAND = re.compile(r"^gt_(\d+)")
_COLUMN_TWO_SIDED = re.compile(r"^gt_(\d+)_to_(\d+)_weeks")
_COLUMN_OPEN = re.compile(r"^gt_(\d+)_weeks")

HEADER_BAND_PATTERN = r"^Gt \d+"
_HEADER_TWO_SIDED = r"^Gt (\d+) To (\d+) Weeks"
_HEADER_OPEN = r"^Gt (\d+) Weeks"


@dataclass(frozen=True)
class Band:
    """One week band of an extract: its column, bounds and position."""

    column: str
    lower: int
    upper: int | None

    @property
    def label(self) -> str:
        if self.upper is None:
            return f"{self.lower} plus weeks"
        return f"{self.lower} to {self.upper} weeks"


def is_band_column(name: str) -> bool:
    return _COLUMN_BAND.match(name) is not None


def parse_band_column(name: str) -> Band:
    """Bounds of a band column name; raises for a ``gt_<n>`` name of neither form."""
    m = _COLUMN_TWO_SIDED.match(name)
    if m:
        return Band(name, int(m.group(1)), int(m.group(2)))
    m = _COLUMN_OPEN.match(name)
    if m:
        return Band(name, int(m.group(1)), None)
    raise ValueError(f"band column {name!r} is neither 'gt_a_to_b_weeks' nor 'gt_a_weeks'")


def bands_of(columns: list[str]) -> list[Band]:
    """Band columns of a schema, ordered by lower bound (band_id = position + 1)."""
    bands = [parse_band_column(c) for c in columns if is_band_column(c)]
    if not bands:
        raise ValueError("no week-band columns ('gt_<n>...') in the extract")
    bands.sort(key=lambda b: (b.lower, b.upper is None, b.upper or 0))
    lowers = [b.lower for b in bands]
    if len(set(lowers)) != len(lowers):
        raise ValueError("two band columns share a lower bound")
    return bands


def header_to_column(header: Column) -> Column:
    """File header text -> table column name: lower case, spaces as underscores."""
    return F.regexp_replace(F.lower(F.trim(header)), r"\s+", "_")


def band_header_columns(header: Column) -> dict[str, Column]:
    """Label, bounds and breach flag of a band header, as column expressions.

    A header that starts ``Gt <n>`` but fits neither band form gives a null
    lower bound; callers treat that as an error.
    """
    two_lower = F.regexp_extract(header, _HEADER_TWO_SIDED, 1)
    two_upper = F.regexp_extract(header, _HEADER_TWO_SIDED, 2)
    open_lower = F.regexp_extract(header, _HEADER_OPEN, 1)
    is_two = two_lower != F.lit("")
    lower = F.when(is_two, two_lower.try_cast("int")).otherwise(open_lower.try_cast("int"))
    upper = F.when(is_two, two_upper.try_cast("int"))
    label = F.when(is_two, F.format_string("%d to %d weeks", lower, upper)).otherwise(
        F.format_string("%d plus weeks", lower)
    )
    return {
        "band_label": label,
        "band_lower": lower.cast("smallint"),
        "band_upper": upper.cast("smallint"),
        "breach_flag": lower >= F.lit(BREACH_WEEKS),
    }


def quote(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
