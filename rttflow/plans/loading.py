"""Load checks and bookkeeping: manifest, header drift, month mixing, audit,
constraint checks and the quarantine of rejected lines.

All of these work on one row per file, per dimension member or per rejected
line; the only passes over the line table are grouped aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rttflow.functions.bands import HEADER_BAND_PATTERN
from rttflow.functions.periods import period_to_date
from rttflow.operators.dimensions import dimension_lines, first_by_line
from rttflow.operators.lines import COUNTS, distinct_fact_lines, distinct_lines, fact_lines_of, kept_lines, not_subtotal, with_line_measures
from rttflow.sources.extract import (
    COMMISSIONER_CODE,
    PERIOD,
    PROVIDER_CODE,
    SPECIALTY_CODE,
    SUBTOTAL_CODE,
    Extract,
)
from rttflow.sources.manifest import file_manifest, matching_files

MAX_NAME_LENGTH = 150
MAX_CODE_LENGTH = 10


def extract_file_manifest(extract: Extract) -> DataFrame:
    """Every delivered file with its month, line count and whether the load takes it."""
    m = file_manifest(extract, with_line_counts=True)
    return m.select("file_name", "received_at", "matches", "period_date", "line_count", "loaded").orderBy("file_name")


def loaded_periods(extract: Extract) -> DataFrame:
    """Chunk and month of each loaded file: what the next run skips."""
    m = file_manifest(extract).where("loaded")
    return m.select("chunk", "period_date", "file_name").orderBy("chunk", "period_date")


def _is_band(c) -> F.Column:
    return c.rlike(HEADER_BAND_PATTERN)


def header_drift_check(extract: Extract) -> DataFrame:
    """Each loaded file's header against the first loaded file's.

    ``missing_bands``/``extra_bands`` count band headers absent from the file
    or only in it; ``extra_other`` counts its non-band headers not in the
    reference; ``reordered`` is true when the shared headers appear in another
    order. The reference is a one-row aggregate, read as a scalar subquery.
    """
    m = file_manifest(extract).where("loaded").select("file_name", "header")
    m = m.withColumn("_ref", m.agg(F.min_by("header", "file_name")).scalar())
    ref = F.col("_ref")
    h = F.col("header")
    bands = F.filter(h, _is_band)
    ref_bands = F.filter(ref, _is_band)
    shared_in_file = F.filter(h, lambda x: F.array_contains(ref, x))
    shared_in_ref = F.filter(ref, lambda x: F.array_contains(h, x))
    return m.select(
        "file_name",
        F.size(bands).cast("int").alias("band_columns"),
        F.size(F.array_except(ref_bands, bands)).cast("int").alias("missing_bands"),
        F.size(F.array_except(bands, ref_bands)).cast("int").alias("extra_bands"),
        F.size(F.array_except(F.filter(h, lambda x: ~_is_band(x)), ref)).cast("int").alias("extra_other"),
        (shared_in_file != shared_in_ref).alias("reordered"),
    ).orderBy("file_name")


def assert_no_band_drift(extract: Extract) -> None:
    """Stop a load when a loaded file lost or added band columns."""
    bad = header_drift_check(extract).where("missing_bands != 0 OR extra_bands != 0").limit(5).collect()
    if bad:
        names = ", ".join(r.file_name for r in bad)
        raise ValueError(f"band headers differ from the first loaded file in: {names}")


def mixed_month_files(extract: Extract) -> DataFrame:
    """Loaded files whose lines carry months other than their line-1 month."""
    m = file_manifest(extract).where("loaded").select(
        F.col("file_name").alias("source_file"), F.col("period_date").alias("file_month")
    )
    per_period = kept_lines(extract).groupBy("source_file", PERIOD).agg(F.count(F.lit(1)).alias("lines"))
    joined = per_period.join(m, "source_file")
    return (
        joined.withColumn("period_date", period_to_date(PERIOD))
        .where(~F.col("period_date").eqNullSafe(F.col("file_month")))
        .select(F.col("source_file").alias("file_name"), "file_month", "period_date", F.col("lines").cast("long"))
        .orderBy("file_name", "period_date")
    )


def assert_single_month_files(extract: Extract, allow_earlier: bool = True) -> None:
    """Reject files whose lines carry a later month than their own (or any other month
    when ``allow_earlier`` is false). Late lines for earlier months are normal."""
    mixed = mixed_month_files(extract)
    if allow_earlier:
        mixed = mixed.where(F.col("period_date").isNull() | (F.col("period_date") > F.col("file_month")))
    bad = mixed.limit(5).collect()
    if bad:
        raise ValueError("files carry lines of other months: " + ", ".join(sorted({r.file_name for r in bad})))


def first_members(extract: Extract) -> tuple[DataFrame, DataFrame]:
    """Provider and commissioner codes with the file of their first kept line."""
    lines = dimension_lines(extract)
    prov = first_by_line(lines, PROVIDER_CODE, {"source_file": "source_file"}, "provider_code")
    comm = first_by_line(
        lines.where(F.col(COMMISSIONER_CODE).isNotNull()), COMMISSIONER_CODE, {"source_file": "source_file"}, "commissioner_code"
    )
    return prov, comm


def audit_rows(
    files: DataFrame,
    read: DataFrame,
    facts: DataFrame,
    new_providers: DataFrame,
    new_commissioners: DataFrame,
) -> DataFrame:
    """Assemble audit rows from per-file counts (all keyed by ``source_file``).

    ``files``: ``source_file, loaded``; ``read``: ``rows_read, _subtotals``;
    ``facts``: ``_facts``; ``new_*``: ``_new_p`` / ``_new_c``.
    """
    out = files
    for df in (read, facts, new_providers, new_commissioners):
        out = out.join(df, "source_file", "left")
    skipped = ~F.col("loaded")

    def counted(c: str) -> F.Column:
        return F.when(skipped, F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("long")

    return out.select(
        F.col("source_file").alias("file_name"),
        skipped.alias("skipped"),
        F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
        counted("_subtotals").alias("subtotal_rows"),
        counted("_facts").alias("fact_rows"),
        counted("_new_p").alias("new_providers"),
        counted("_new_c").alias("new_commissioners"),
    ).orderBy("file_name")


def lines_read(lines: DataFrame) -> DataFrame:
    """Lines (repeats included) and subtotal lines per file: ``source_file, rows_read, _subtotals``.

    ``lines`` are delivered lines, or distinct ones with their number of ``copies``.
    """
    copies = F.col("copies") if "copies" in lines.columns else F.lit(1)
    return lines.groupBy("source_file").agg(
        F.sum(copies).cast("long").alias("rows_read"),
        F.sum(F.when(F.col(SPECIALTY_CODE).eqNullSafe(F.lit(SUBTOTAL_CODE)), copies)).cast("long").alias("_subtotals"),
    )


def facts_per_file(fact_lines: DataFrame, bands) -> DataFrame:
    """Facts per file from distinct fact lines: ``source_file, _facts``."""
    return (
        with_line_measures(fact_lines, bands)
        .groupBy("source_file")
        .agg(F.sum("fact_rows").cast("long").alias("_facts"))
    )


def load_audit(extract: Extract) -> DataFrame:
    """One row per matching file with lines: lines read, subtotals, facts, new members."""
    files = matching_files(extract).select("source_file", "loaded")
    prov, comm = first_members(extract)
    return audit_rows(
        files,
        lines_read(extract.rows),
        facts_per_file(distinct_fact_lines(extract), extract.bands),
        prov.groupBy("source_file").agg(F.count(F.lit(1)).cast("long").alias("_new_p")),
        comm.groupBy("source_file").agg(F.count(F.lit(1)).cast("long").alias("_new_c")),
    )


def rejected_lines(extract: Extract) -> DataFrame:
    """Lines of taken files that the load does not take, each with one reason, in file and line order."""
    from rttflow.warehouse.staging import stage_lines

    staged = stage_lines(extract)
    return with_reasons(staged.distinct, staged.repeats).orderBy("source_file", "line_no")


def with_reasons(distinct: DataFrame, repeats: DataFrame) -> DataFrame:
    """``source_file, line_no, reason`` of rejected lines, from the distinct lines and the numbers of repeated ones.

    ``repeated_line``: an earlier line of the file is equal in every other
    column. Else ``null_specialty_code``. Else ``negative_count`` (its positive
    cells still load). Exact copies (same ``line_no``) count once. The other
    reasons are read off the distinct lines (first copies).
    """
    reason = F.when(F.col(SPECIALTY_CODE).isNull(), F.lit("null_specialty_code")).when(
        F.array_min(COUNTS) < 0, F.lit("negative_count")
    )
    firsts = distinct.select("source_file", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())
    return repeats.select("source_file", "line_no", F.lit("repeated_line").alias("reason")).unionByName(firsts)


def constraint_violations(extract: Extract, distinct: DataFrame | None = None) -> DataFrame:
    """Rows of the tables to be written that break not-null, length or key rules.

    Five rules, always five rows: facts on lines with a null specialty code,
    facts beyond the first per grain with a non-null commissioner, provider and
    commissioner names over 150 characters, and dimension codes over 10.
    ``distinct`` takes the lines of ``distinct_lines`` where they are stored already.
    """
    from rttflow.operators.dimensions import commissioner_dimension, provider_dimension, treatment_function_dimension

    bands = extract.bands
    distinct = distinct_lines(extract) if distinct is None else distinct
    cells = F.size(F.filter(COUNTS, lambda x: x > 0))
    null_spec = distinct.where(F.col(SPECIALTY_CODE).isNull()).agg(F.sum(cells).alias("n"))

    from rttflow.plans.quality import duplicate_fact_grains

    real = fact_lines_of(distinct).where(F.col(COMMISSIONER_CODE).isNotNull())
    dup = duplicate_fact_grains(real, len(bands)).agg(F.sum(F.col("duplicate_count") - 1).alias("n"))
    dim_lines = distinct.where(not_subtotal())
    prov = provider_dimension(extract, dim_lines)
    comm = commissioner_dimension(extract, dim_lines)
    spec = treatment_function_dimension(extract, distinct)
    long_pname = prov.agg(F.count_if(F.length("provider_name") > MAX_NAME_LENGTH).alias("n"))
    long_cname = comm.agg(F.count_if(F.length("commissioner_name") > MAX_NAME_LENGTH).alias("n"))
    codes = prov.select("provider_code").unionAll(comm.select("commissioner_code")).unionAll(spec.select("treatment_function_code"))
    long_codes = codes.agg(F.count_if(F.length("provider_code") > MAX_CODE_LENGTH).alias("n"))

    def row(rule: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(rule).alias("rule"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("violations"))

    return (
        row("fact_null_specialty", null_spec)
        .unionByName(row("fact_duplicate_grain", dup))
        .unionByName(row("provider_name_too_long", long_pname))
        .unionByName(row("commissioner_name_too_long", long_cname))
        .unionByName(row("code_too_long", long_codes))
    )


def assert_constraints(extract: Extract, distinct: DataFrame | None = None) -> None:
    """Stop a load whose rows break not-null, length or key rules, naming the rules and counts."""
    broken = constraint_violations(extract, distinct).where("violations > 0").orderBy("rule").collect()
    if broken:
        raise ValueError("constraint violations: " + ", ".join(f"{r.rule} ({r.violations})" for r in broken))
