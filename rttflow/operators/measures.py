"""Breach measures over fact rows.

Every report is the same computation at a different grain: sum the patients,
the breaching patients (bands from 18 weeks) and the long waiters (bands from
52 weeks) by some keys, then take ``100 x part / total``. Snapshots restate the
whole waiting list each month, so counts are only ever summed within a month.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rttflow.operators.lines import MEASURES


def summarize(measures: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Sum the four measures by ``keys`` (partial aggregation before the shuffle)."""
    return measures.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])


def latest(df: DataFrame, period_col: str = "period_date") -> DataFrame:
    """Rows of the last period present in ``df`` (the global latest, not per key).

    The latest period is a one-row aggregate, so broadcasting it is safe.
    """
    top = df.agg(F.max(period_col).alias("_latest_period"))
    return df.join(F.broadcast(top), F.col(period_col) == F.col("_latest_period")).drop("_latest_period")


@dataclass
class FactSet:
    """Measure rows of the facts plus the dimensions the reports join to.

    ``measures`` has the fact grain (``period_date, provider_code,
    commissioner_code, treatment_function_code, rtt_part_type``) and the
    additive columns ``fact_rows, total_patients, breaching_patients,
    patients_52plus``. It may be at line grain (built from extract lines) or
    fact grain (built from the warehouse); reports only sum it.
    """

    measures: DataFrame
    providers: DataFrame
    commissioners: DataFrame
    specialties: DataFrame
    geo: DataFrame | None = None
    band_totals_builder: Callable[[], DataFrame] | None = None
    latest_source: DataFrame | None = None
    latest_measures_builder: Callable[[], DataFrame] | None = None
    latest_band_totals_builder: Callable[[], DataFrame] | None = None
    providers_builder: Callable[[list[str]], DataFrame] | None = None

    def providers_of(self, codes: list[str]) -> DataFrame:
        """The provider dimension's rows for a few ``codes``; from an extract, only their lines are read."""
        if self.providers_builder is not None:
            return self.providers_builder(codes)
        return self.providers.where(F.col("provider_code").isin(codes))

    @property
    def latest_period(self) -> Column:
        """The last month with facts, as a scalar subquery.

        It is computed from ``latest_source`` (a one-column ``period_date``
        frame that needs no shuffle) when given, else from the measures.
        """
        src = self.latest_source if self.latest_source is not None else self.measures
        return src.agg(F.max("period_date")).scalar()

    def latest_measures(self) -> DataFrame:
        """Measure rows of the latest month only."""
        if self.latest_measures_builder is not None:
            return self.latest_measures_builder()
        return self.measures.where(F.col("period_date") == self.latest_period)

    def latest_band_totals(self) -> DataFrame:
        """``band_totals`` of the latest month only."""
        if self.latest_band_totals_builder is not None:
            return self.latest_band_totals_builder()
        return self.band_totals.where(F.col("period_date") == self.latest_period)

    @property
    def band_totals(self) -> DataFrame:
        """Patients and facts per month and band (built on first use)."""
        if self.band_totals_builder is None:
            raise ValueError("band totals are not available for this fact set")
        return self.band_totals_builder()

    @classmethod
    def from_extract(cls, extract, geo: DataFrame | None = None, part_types: list[str] | None = None) -> "FactSet":
        from rttflow.operators.dimensions import (
            commissioner_dimension,
            dimension_lines,
            provider_dimension,
            treatment_function_dimension,
        )
        from rttflow.operators.lines import kept_lines, latest_lines, measure_rows
        from rttflow.sources.extract import PROVIDER_CODE

        dim_lines = dimension_lines(extract)
        return cls(
            measures=measure_rows(extract, part_types=part_types),
            providers=provider_dimension(extract, dim_lines),
            commissioners=commissioner_dimension(extract, dim_lines),
            specialties=treatment_function_dimension(extract, kept_lines(extract)),
            geo=geo,
            band_totals_builder=lambda: band_totals_from_extract(extract, part_types),
            latest_measures_builder=lambda: measure_rows(extract, part_types, lines=latest_lines(extract, part_types)),
            providers_builder=lambda codes: provider_dimension(extract, dim_lines.where(F.col(PROVIDER_CODE).isin(codes))),
            latest_band_totals_builder=lambda: band_totals_from_extract(extract, part_types, latest_lines(extract, part_types)),
        )


def band_totals_from_extract(extract, part_types: list[str] | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Patients and facts per month and band: ``period_date, band_id, band_lower,
    band_upper, breach_flag, patients, facts``.

    Sums every band cell in one grouped aggregation (one row per month), then
    turns the per-band sums into rows; the lines themselves are never unpivoted.
    """
    from rttflow.functions.bands import BREACH_WEEKS
    from rttflow.operators.lines import COUNTS, distinct_fact_lines

    lines = distinct_fact_lines(extract, lines)
    if part_types is not None:
        lines = lines.where(F.col("rtt_part_type").isin(part_types))
    bands = extract.bands
    aggs = []
    for i in range(len(bands)):
        aggs.append(F.expr(f"sum(greatest(CAST({COUNTS}[{i}] AS BIGINT), CAST(0 AS BIGINT)))").alias(f"_p{i}"))
        aggs.append(F.expr(f"count_if({COUNTS}[{i}] > 0)").alias(f"_f{i}"))
    per_month = lines.groupBy("period_date").agg(*aggs)
    structs = ", ".join(
        f"named_struct('band_id', {i + 1}, 'band_lower', CAST({b.lower} AS SMALLINT), "
        f"'band_upper', CAST({'NULL' if b.upper is None else b.upper} AS SMALLINT), "
        f"'breach_flag', {str(b.lower >= BREACH_WEEKS).lower()}, "
        f"'patients', CAST(_p{i} AS BIGINT), 'facts', CAST(_f{i} AS BIGINT))"
        for i, b in enumerate(bands)
    )
    return per_month.selectExpr("period_date", f"inline(array({structs}))")
