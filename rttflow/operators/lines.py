"""Extract lines to facts.

A kept line belongs to a file the load takes. Lines that are equal in every
column but ``line_no`` are one line delivered twice, so they count once. A fact
is one positive band cell of a kept line whose specialty is a real specialty
(not the ``C_999`` subtotal, not null).

Aggregate reports never need the 105-fold unpivot: each distinct line carries
its fact count and its patient sums (all bands, breaching bands, long-wait
bands) computed column-wise, and the reports sum those. The unpivot to one row
per fact (:func:`explode_facts`) is used only where facts themselves are the
output, such as the warehouse load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rttflow.functions.bands import BREACH_WEEKS, LONG_WAIT_WEEKS, Band, quote
from rttflow.functions.periods import period_to_date
from rttflow.sources.extract import (
    COMMISSIONER_CODE,
    PART_TYPE,
    PERIOD,
    PROVIDER_CODE,
    SPECIALTY_CODE,
    SUBTOTAL_CODE,
    Extract,
)

COUNTS = "counts"
# Slots for the hashes of repeated lines: at most this many numbers are broadcast.
HASH_SLOTS = 1 << 23
MEASURES = ["fact_rows", "total_patients", "breaching_patients", "patients_52plus"]
GRAIN = ["period_date", "provider_code", "commissioner_code", "treatment_function_code", "rtt_part_type"]


def kept_lines(extract: Extract) -> DataFrame:
    """All lines of the files the load takes, every column kept.

    The list of files is applied as a scan filter (see ``Extract.loaded_file_names``).
    """
    return extract.rows.where(F.col("source_file").isin(extract.loaded_file_names))


def line_periods(lines: DataFrame) -> DataFrame:
    """The distinct ``period`` texts of ``lines`` that name a month, as ``period, period_date``."""
    return lines.select(PERIOD).distinct().withColumn("period_date", period_to_date(PERIOD)).where("period_date is not null")


def latest_lines(extract: Extract, part_types: list[str] | None = None) -> DataFrame:
    """All kept lines of the last month that has facts.

    The months come from a scan of the ``period`` column alone (a few texts per
    month). The month is then a plain filter on those texts, which reaches the
    scan of the lines. A month without facts is passed over for the one before.
    ``part_types`` limits the lines, but not the search for the month.
    """
    lines = kept_lines(extract)
    texts: dict = {}
    for row in line_periods(lines).collect():
        texts.setdefault(row["period_date"], []).append(row[PERIOD])
    for month in sorted(texts, reverse=True):
        found = lines.where(F.col(PERIOD).isin(sorted(texts[month])))
        if not found.where(is_fact_line() & has_positive_cell(extract.bands)).isEmpty():
            return found if part_types is None else found.where(F.col(PART_TYPE).isin(part_types))
    return lines.where(F.lit(False))


def not_subtotal(col: str = SPECIALTY_CODE) -> Column:
    """True unless the specialty code is the ``C_999`` subtotal (null counts as not)."""
    return ~F.col(col).eqNullSafe(F.lit(SUBTOTAL_CODE))


def is_fact_line() -> Column:
    """A line that can yield facts: a real, non-null specialty code."""
    return F.col(SPECIALTY_CODE).isNotNull() & (F.col(SPECIALTY_CODE) != F.lit(SUBTOTAL_CODE))


def pack_counts(bands: list[Band]) -> Column:
    """The band cells of a line as one array, ordered by band lower bound."""
    return F.expr("array(" + ", ".join(f"CAST({quote(b.column)} AS INT)" for b in bands) + ")")


def has_positive_cell(bands: list[Band]) -> Column:
    """True when at least one band cell of the line is positive."""
    cells = ", ".join(quote(b.column) for b in bands)
    return F.expr(f"coalesce(greatest({cells}), 0) > 0")


def distinct_fact_lines(extract: Extract, lines: DataFrame | None = None) -> DataFrame:
    """Distinct kept lines that yield at least one fact.

    Columns: every non-band line column, ``line_no`` (the first copy's),
    ``period_date`` and ``counts`` (band cells, by band position).

    Lines equal in every column but ``line_no`` count once (see :func:`group_equal`).
    """
    bands = extract.bands
    lines = kept_lines(extract) if lines is None else lines
    packed = lines.where(is_fact_line() & has_positive_cell(bands)).select(
        *extract.line_columns, "line_no", pack_counts(bands).alias(COUNTS)
    )
    deduped = group_equal(packed, {"line_no": (F.col("line_no"), F.min("line_no"))})
    return deduped.withColumn("period_date", period_to_date(PERIOD))


def slot(value: Column) -> Column:
    """The slot of a hash."""
    return F.pmod(value, F.lit(HASH_SLOTS))


def in_slots_of(rows: DataFrame, value: Column, hashes: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose hash ``value`` shares a slot with one of ``hashes`` (a ``_hash`` column), or with ``left_anti`` all others.

    Only slots are broadcast, so their number bounds it however many hashes there are.
    A slot may hold several hashes: rows that share one still have to be compared.
    """
    slots = hashes.select(slot(F.col("_hash")).alias("_slot")).distinct()
    placed = rows.withColumn("_slot", slot(value))
    return placed.join(F.broadcast(slots), "_slot", how).drop("_slot")


def group_equal(packed: DataFrame, columns: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One row per group of lines that are equal in every column but ``line_no``.

    ``columns`` names the added columns, each with its value for a line without
    an equal one and its aggregate over equal lines.

    Equal lines have equal hashes, so a first pass over the hashes alone finds
    those that occur twice. Only lines in their slots are shuffled and compared
    whole; all others are unique and stay where they are.
    """
    content = [c for c in packed.columns if c != "line_no"]
    value = F.xxhash64(*content)
    twice = packed.select(value.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    unique = in_slots_of(packed, value, twice, "left_anti").select(*content, *[v.alias(n) for n, (v, _) in columns.items()])
    compared = in_slots_of(packed, value, twice)
    if columns:
        compared = compared.groupBy(*content).agg(*[a.alias(n) for n, (_, a) in columns.items()])
    else:
        compared = compared.select(*content).distinct()
    return unique.unionByName(compared)


def pack_lines(extract: Extract, lines: DataFrame | None = None) -> DataFrame:
    """The kept lines (or ``lines``) with their band cells as one array: the non-band line columns, ``line_no`` and ``counts``."""
    lines = kept_lines(extract) if lines is None else lines
    return lines.select(*extract.line_columns, "line_no", pack_counts(extract.bands).alias(COUNTS))


def line_numbers() -> dict[str, tuple[Column, Column]]:
    """What :func:`distinct_lines` says of a line's copies, as :func:`group_equal` takes it."""
    n = F.col("line_no")
    return {"line_no": (n, F.min(n)), "last_line_no": (n, F.max(n)), "copies": (F.lit(1).cast("long"), F.count(F.lit(1)))}


def distinct_lines(extract: Extract, lines: DataFrame | None = None) -> DataFrame:
    """Every distinct kept line, subtotals and null specialties included.

    Columns: the non-band line columns, ``counts``, ``line_no`` (first line
    number carrying this content), ``last_line_no`` (the last one; it differs
    from ``line_no`` only when the line was delivered more than once), ``copies``
    (rows with this content) and ``period_date``.
    """
    return group_equal(pack_lines(extract, lines), line_numbers()).withColumn("period_date", period_to_date(PERIOD))


def fact_lines_of(distinct: DataFrame) -> DataFrame:
    """The distinct lines that yield facts (real specialty, a positive cell)."""
    return distinct.where(is_fact_line() & (F.array_max(COUNTS) > 0))


def _positive_sum(start: int, count: int) -> Column:
    """Sum of the positive cells among ``counts[start : start + count]`` (0-based)."""
    if count <= 0:
        return F.lit(0).cast("long")
    return F.expr(
        f"aggregate(slice({COUNTS}, {start + 1}, {count}), 0L, "
        "(acc, x) -> acc + greatest(CAST(x AS BIGINT), 0L))"
    )


def with_line_measures(
    lines: DataFrame,
    bands: list[Band],
    breach_weeks: int = BREACH_WEEKS,
    long_wait_weeks: int = LONG_WAIT_WEEKS,
) -> DataFrame:
    """Add per-line ``fact_rows, total_patients, breaching_patients, patients_52plus``.

    Breaching bands start at ``breach_weeks`` or later, long-wait bands at
    ``long_wait_weeks`` or later; bands are ordered by lower bound, so each
    is a suffix of the ``counts`` array. Only positive cells count. Each cell
    is added up once, in the stretch between two of these bounds.
    """
    n = len(bands)
    first_breach = next((i for i, b in enumerate(bands) if b.lower >= breach_weeks), n)
    first_long = next((i for i, b in enumerate(bands) if b.lower >= long_wait_weeks), n)
    fact_rows = F.expr(f"aggregate({COUNTS}, 0L, (acc, x) -> acc + CAST(coalesce(x > 0, false) AS BIGINT))")
    low, high = sorted((first_breach, first_long))
    stretches = lines.select(
        "*",
        fact_rows.alias("fact_rows"),
        _positive_sum(0, low).alias("_below"),
        _positive_sum(low, high - low).alias("_between"),
        _positive_sum(high, n - high).alias("_above"),
    )
    from_low, from_high = F.col("_between") + F.col("_above"), F.col("_above")
    return stretches.select(
        *lines.columns,
        "fact_rows",
        (F.col("_below") + from_low).alias("total_patients"),
        (from_low if first_breach == low else from_high).alias("breaching_patients"),
        (from_low if first_long == low else from_high).alias("patients_52plus"),
    )


def measure_rows(
    extract: Extract,
    part_types: list[str] | None = None,
    breach_weeks: int = BREACH_WEEKS,
    long_wait_weeks: int = LONG_WAIT_WEEKS,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Additive measures per distinct fact line, keyed by the fact grain.

    Columns: ``period_date, provider_code, commissioner_code,
    treatment_function_code, rtt_part_type`` and the four measures. Pass
    ``part_types`` to keep only some pathway part types, and ``lines`` to use
    only some kept lines.
    """
    lines = distinct_fact_lines(extract, lines)
    if part_types is not None:
        lines = lines.where(F.col(PART_TYPE).isin(part_types))
    m = with_line_measures(lines, extract.bands, breach_weeks, long_wait_weeks)
    return m.select(
        "period_date",
        F.col(PROVIDER_CODE).alias("provider_code"),
        F.col(COMMISSIONER_CODE).alias("commissioner_code"),
        F.col(SPECIALTY_CODE).alias("treatment_function_code"),
        F.col(PART_TYPE).alias("rtt_part_type"),
        *MEASURES,
    )


def explode_facts(lines: DataFrame) -> DataFrame:
    """One row per positive band cell of distinct fact lines: the warehouse fact table.

    Columns: ``period_date, provider_code, commissioner_code,
    treatment_function_code, rtt_part_type, band_id, patient_count`` plus
    ``source_file``. ``band_id`` is the band's position by lower bound (from 1).
    """
    exploded = lines.select(
        "period_date",
        "source_file",
        F.col(PROVIDER_CODE).alias("provider_code"),
        F.col(COMMISSIONER_CODE).alias("commissioner_code"),
        F.col(SPECIALTY_CODE).alias("treatment_function_code"),
        F.col(PART_TYPE).alias("rtt_part_type"),
        F.posexplode(COUNTS).alias("pos", "patient_count"),
    )
    return exploded.where(F.col("patient_count") > 0).select(
        "period_date",
        "provider_code",
        "commissioner_code",
        "treatment_function_code",
        "rtt_part_type",
        (F.col("pos") + 1).cast("int").alias("band_id"),
        F.col("patient_count").cast("int").alias("patient_count"),
        "source_file",
    )
