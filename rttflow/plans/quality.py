"""Data-quality checks on the facts, the dimensions and the delivered lines.

Each check returns the rows a person reviews after a load; on clean data most
return zero counts or no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rttflow.functions.rates import pct_half_up
from rttflow.operators.lines import COUNTS, GRAIN, group_equal, kept_lines, pack_counts
from rttflow.operators.measures import FactSet, latest, summarize
from rttflow.sources.extract import (
    COMMISSIONER_CODE,
    PART_TYPE,
    PERIOD,
    PROVIDER_CODE,
    SPECIALTY_CODE,
    SUBTOTAL_CODE,
    Extract,
)

PLAUSIBLE_LOW = 10.0
PLAUSIBLE_HIGH = 60.0
SAMPLE_SIZE = 10


def dq_monthly_volume(fs: FactSet) -> DataFrame:
    """Fact rows, distinct providers and patients per month.

    Summing per (month, provider) first turns the distinct count into a plain
    count over a small table.
    """
    pm = summarize(fs.measures, ["period_date", "provider_code"])
    return (
        pm.groupBy("period_date")
        .agg(
            F.sum("fact_rows").cast("long").alias("fact_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_providers"),
            F.sum("total_patients").cast("long").alias("total_patients"),
        )
        .orderBy("period_date")
    )


def dq_month_coverage(fs: FactSet) -> DataFrame:
    """Months loaded against the calendar months from the first to the last."""
    months = fs.measures.groupBy("period_date").agg(F.sum("fact_rows").alias("_n")).where(F.col("_n") > 0)
    agg = months.agg(
        F.count(F.lit(1)).cast("long").alias("months_loaded"),
        F.min("period_date").alias("earliest_month"),
        F.max("period_date").alias("latest_month"),
    )
    return agg.select(
        "months_loaded",
        "earliest_month",
        "latest_month",
        (F.months_between("latest_month", "earliest_month").cast("int") + 1).alias("months_expected_if_no_gap"),
    )


def dq_orphan_keys(fs: FactSet, bands: DataFrame) -> DataFrame:
    """Facts whose provider, specialty or band has no dimension row; always three rows."""

    def orphans(key: str, members: DataFrame) -> DataFrame:
        # Summed per code first, so a provider with many lines joins as one row.
        return summarize(fs.measures, [key]).join(members.select(key), key, "left_anti").agg(F.sum("fact_rows").alias("n"))

    orphan_provider = orphans("provider_code", fs.providers)
    orphan_specialty = orphans("treatment_function_code", fs.specialties)
    band_facts = fs.band_totals.groupBy("band_id").agg(F.sum("facts").alias("facts"))
    orphan_band = band_facts.join(bands.select("band_id"), "band_id", "left_anti").agg(
        F.sum("facts").alias("n")
    )

    def row(label: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(label).alias("issue"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("row_count"))

    return (
        row("orphaned provider_code", orphan_provider)
        .unionByName(row("orphaned treatment_function_code", orphan_specialty))
        .unionByName(row("orphaned band_id", orphan_band))
    )


def duplicate_fact_grains(lines: DataFrame, n_bands: int) -> DataFrame:
    """Fact grains carried by more than one fact, from distinct fact lines.

    One grouped aggregation on the five-column line grain (nulls group
    together) counts, per band, the lines with a positive cell there; a band
    counted more than once is a duplicated fact grain. Columns: the grain,
    ``band_id`` and ``duplicate_count``.
    """
    key_cols = ["period_date", PROVIDER_CODE, COMMISSIONER_CODE, SPECIALTY_CODE, PART_TYPE]
    aggs = [F.count(F.lit(1)).alias("_lines")]
    aggs += [F.expr(f"count_if({COUNTS}[{i}] > 0)").alias(f"_b{i}") for i in range(n_bands)]
    per_grain = lines.groupBy(*key_cols).agg(*aggs).where(F.col("_lines") > 1)
    structs = ", ".join(f"named_struct('band_id', {i + 1}, 'duplicate_count', _b{i})" for i in range(n_bands))
    exploded = per_grain.select(*key_cols, F.expr(f"inline(array({structs}))"))
    return exploded.where(F.col("duplicate_count") > 1).select(
        "period_date",
        F.col(PROVIDER_CODE).alias("provider_code"),
        F.col(COMMISSIONER_CODE).alias("commissioner_code"),
        F.col(SPECIALTY_CODE).alias("treatment_function_code"),
        F.col(PART_TYPE).alias("rtt_part_type"),
        F.col("band_id").cast("int").alias("band_id"),
        F.col("duplicate_count").cast("long").alias("duplicate_count"),
    )


def dq_duplicate_facts(extract: Extract) -> DataFrame:
    """Fact grains (six columns, nulls equal) carried by more than one fact."""
    from rttflow.operators.lines import distinct_fact_lines

    dup = duplicate_fact_grains(distinct_fact_lines(extract), len(extract.bands))
    return dup.orderBy(*GRAIN, "band_id")


def _parent_matches(fs: FactSet) -> DataFrame:
    """Providers with a ``matched`` flag: the parent code is a care board of the lookup."""
    if fs.geo is None:
        raise ValueError("this check needs the geography lookup")
    boards = fs.geo.select(F.col("icb_ref").alias("_icb")).distinct()
    p = fs.providers
    return p.join(boards, p.provider_parent_code == boards._icb, "left").select(
        *p.columns, F.col("_icb").isNotNull().alias("matched")
    )


def dq_unmapped_providers(fs: FactSet) -> DataFrame:
    """Providers whose non-null parent code is missing from the geography lookup."""
    return (
        _parent_matches(fs)
        .where(F.col("provider_parent_code").isNotNull() & ~F.col("matched"))
        .select("provider_code", "provider_name", "provider_parent_code", "provider_parent_name")
        .orderBy("provider_code")
    )


def region_match_coverage(fs: FactSet) -> DataFrame:
    """Providers in total and providers whose parent reaches the lookup (null parents do not)."""
    return _parent_matches(fs).agg(
        F.count(F.lit(1)).cast("long").alias("total_providers"),
        F.count_if("matched").cast("long").alias("matched_providers"),
    )


def unmatched_parent_sample(fs: FactSet, size: int = SAMPLE_SIZE) -> DataFrame:
    """The first ``size`` distinct unmatched (parent code, parent name) pairs, nulls first."""
    return (
        _parent_matches(fs)
        .where(~F.col("matched"))
        .select("provider_parent_code", "provider_parent_name")
        .distinct()
        .orderBy(F.col("provider_parent_code").asc_nulls_first(), F.col("provider_parent_name").asc_nulls_first())
        .limit(size)
    )


def dq_monthly_breach_rate(fs: FactSet) -> DataFrame:
    m = summarize(fs.measures, ["period_date"])
    return m.select("period_date", pct_half_up("breaching_patients", "total_patients").alias("breach_rate_pct")).orderBy(
        "period_date"
    )


def dq_rate_plausibility(fs: FactSet, low: float = PLAUSIBLE_LOW, high: float = PLAUSIBLE_HIGH) -> DataFrame:
    """Monthly rounded rate with ``plausible = low <= rate <= high``."""
    r = dq_monthly_breach_rate(fs)
    return r.select("period_date", "breach_rate_pct", F.col("breach_rate_pct").between(low, high).alias("plausible"))


def subtotal_reconciliation(extract: Extract) -> DataFrame:
    """Subtotal cells that differ from the sum of their group's specialty lines.

    Group: file, period, provider, commissioner (nulls equal), part type.
    Distinct lines only; a null cell counts 0. The comparison is done on one
    aggregated row per group; only the per-band results are unpivoted.
    """
    bands = extract.bands
    packed = kept_lines(extract).select(*extract.line_columns, "line_no", pack_counts(bands).alias(COUNTS))
    distinct = group_equal(packed, {})
    is_sub = f"({SPECIALTY_CODE} <=> '{SUBTOTAL_CODE}')"
    keys = ["source_file", PERIOD, PROVIDER_CODE, COMMISSIONER_CODE, PART_TYPE]
    aggs = [F.expr(f"count_if({is_sub})").alias("_subtotal_lines")]
    for i in range(len(bands)):
        cell = f"coalesce(CAST({COUNTS}[{i}] AS BIGINT), CAST(0 AS BIGINT))"
        aggs.append(F.expr(f"sum(CASE WHEN {is_sub} THEN {cell} ELSE 0 END)").alias(f"_s{i}"))
        aggs.append(F.expr(f"sum(CASE WHEN {is_sub} THEN 0 ELSE {cell} END)").alias(f"_d{i}"))
    grouped = distinct.groupBy(*keys).agg(*aggs).where(F.col("_subtotal_lines") > 0)
    structs = ", ".join(
        f"named_struct('source_column', '{b.column}', 'subtotal', _s{i}, 'detail_sum', _d{i})"
        for i, b in enumerate(bands)
    )
    cells = F.expr(f"array({structs})")
    out = grouped.select(*keys, F.inline(cells)).where(F.col("subtotal") != F.col("detail_sum"))
    return out.select(
        "source_file",
        F.col(PERIOD).alias("period"),
        F.col(PROVIDER_CODE).alias("provider_code"),
        F.col(COMMISSIONER_CODE).alias("commissioner_code"),
        F.col(PART_TYPE).alias("rtt_part_type"),
        "source_column",
        F.col("subtotal").cast("long").alias("subtotal"),
        F.col("detail_sum").cast("long").alias("detail_sum"),
    )


SUBTOTAL, DETAIL, UNASSIGNED = "subtotal", "detail", "unassigned"


def _subtotal_groups(extract: Extract) -> DataFrame:
    """One row per file, period, provider, commissioner and part type, with sums per band as arrays.

    ``subtotal``, ``detail`` and ``unassigned`` (a null specialty code) hold each
    kind of line's sums, ``n`` without and ``repeated`` with repeated lines, and
    are null where the group has no such line; ``lowest`` is the least cell.
    """
    bands = extract.bands
    packed = kept_lines(extract).select(*extract.line_columns, "line_no", pack_counts(bands).alias(COUNTS))
    distinct = group_equal(packed, {"_times": (F.lit(1).cast("long"), F.count_distinct("line_no"))})
    code = F.col(SPECIALTY_CODE)
    kind = F.when(code.isNull(), UNASSIGNED).when(code == SUBTOTAL_CODE, SUBTOTAL).otherwise(DETAIL)
    cells = [F.coalesce(F.get(COUNTS, F.lit(i)), F.lit(0)).cast("long") for i in range(len(bands))]
    sums = [F.sum(c).alias(f"_n{i}") for i, c in enumerate(cells)] + [F.sum(c * F.col("_times")).alias(f"_r{i}") for i, c in enumerate(cells)]
    keys = ["source_file", PERIOD, PROVIDER_CODE, COMMISSIONER_CODE, PART_TYPE]
    by_kind = distinct.groupBy(*keys, kind.alias("_kind")).agg(*sums, F.min(F.array_min(COUNTS)).alias("_lowest"))
    pairs = F.array(*[F.struct(F.col(f"_n{i}").alias("n"), F.col(f"_r{i}").alias("repeated")) for i in range(len(bands))])
    by_kind = by_kind.select(*keys, "_kind", "_lowest", pairs.alias("_sums"))
    # A group has at most one row of each kind here.
    kinds = [F.max(F.when(F.col("_kind") == k, F.col("_sums"))).alias(k) for k in (SUBTOTAL, DETAIL, UNASSIGNED)]
    return by_kind.groupBy(*keys).agg(*kinds, F.min("_lowest").alias("lowest"))


def subtotal_gap_causes(extract: Extract) -> DataFrame:
    """Subtotal cells that differ from the sum of their group's other lines, each with the first cause that fits.

    ``repeated_line``: the sums agree if lines delivered twice count twice.
    ``null_specialty_code``: they agree if lines without a specialty are left
    out, or taken for subtotals. ``negative_count``: a cell of the group is
    negative. ``null_commissioner``: the excess is no more than what the
    provider's lines without a commissioner hold. Else ``unexplained``.
    """
    from rttflow.warehouse.store import stored

    groups = stored(_subtotal_groups(extract), "subtotal-groups")  # read twice below

    def at(kind: str, field: str, i) -> F.Column:
        return F.coalesce(F.get(kind, i)[field], F.lit(0))

    place = ["source_file", PERIOD, PROVIDER_CODE, PART_TYPE]
    no_board = groups.where(F.col(COMMISSIONER_CODE).isNull()).select(
        *[F.col(c).alias(f"_{c}") for c in place], F.col(DETAIL).alias("_other"), F.col(UNASSIGNED).alias("_other_unassigned")
    )
    same = [F.col(c) == F.col(f"_{c}") for c in place] + [F.col(COMMISSIONER_CODE).isNotNull()]
    joined = groups.where(F.col(SUBTOTAL).isNotNull()).join(no_board, same, "left")

    def cell(column, i) -> F.Column:
        return F.struct(
            column.alias("source_column"),
            at(SUBTOTAL, "n", i).alias("subtotal"),
            (at(DETAIL, "n", i) + at(UNASSIGNED, "n", i)).alias("detail_sum"),
            at(SUBTOTAL, "repeated", i).alias("_subtotal"),
            (at(DETAIL, "repeated", i) + at(UNASSIGNED, "repeated", i)).alias("_detail"),
            at(UNASSIGNED, "n", i).alias("_null"),
            (at("_other", "n", i) + at("_other_unassigned", "n", i)).alias("_no_board"),
        )

    cells = F.inline(F.transform(F.array(*[F.lit(b.column) for b in extract.bands]), cell))
    cells = joined.select("source_file", PERIOD, PROVIDER_CODE, COMMISSIONER_CODE, PART_TYPE, "lowest", cells)
    subtotal, detail, null = F.col("subtotal"), F.col("detail_sum"), F.col("_null")
    cause = (
        F.when(F.col("_subtotal") == F.col("_detail"), "repeated_line")
        .when((subtotal == detail - null) | (subtotal + null == detail - null), "null_specialty_code")
        .when(F.col("lowest") < 0, "negative_count")
        .when(F.col(COMMISSIONER_CODE).isNotNull() & (subtotal > detail) & (subtotal - detail <= F.col("_no_board")), "null_commissioner")
        .otherwise("unexplained")
    )
    return cells.where(subtotal != detail).select(
        "source_file",
        F.col(PERIOD).alias("period"),
        F.col(PROVIDER_CODE).alias("provider_code"),
        F.col(COMMISSIONER_CODE).alias("commissioner_code"),
        F.col(PART_TYPE).alias("rtt_part_type"),
        "source_column",
        "subtotal",
        "detail_sum",
        cause.alias("cause"),
    )


def patients_with_and_without_subtotals(extract: Extract) -> DataFrame:
    """Latest patients counted with and without the ``C_999`` subtotal lines as facts."""
    from rttflow.operators.lines import has_positive_cell, pack_counts, with_line_measures
    from rttflow.functions.periods import period_to_date

    bands = extract.bands
    lines = kept_lines(extract).where(F.col(SPECIALTY_CODE).isNotNull() & has_positive_cell(bands))
    packed = lines.select(*extract.line_columns, "line_no", pack_counts(bands).alias(COUNTS))
    distinct = group_equal(packed, {})
    m = with_line_measures(distinct.withColumn("period_date", period_to_date(PERIOD)), bands)
    is_sub = F.col(SPECIALTY_CODE) == F.lit(SUBTOTAL_CODE)
    monthly = m.groupBy("period_date").agg(
        F.sum("total_patients").cast("long").alias("patients_with_subtotals"),
        F.sum(F.when(~is_sub, F.col("total_patients")).otherwise(0)).cast("long").alias("patients_without_subtotals"),
    )
    real_months = monthly.where(F.col("patients_without_subtotals") > 0)
    return latest(real_months).select("patients_with_subtotals", "patients_without_subtotals")
