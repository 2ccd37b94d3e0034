"""Reports built on whole distributions of waits: the dashboard's table and next month's waiting lists.

A distribution is one row per month, provider and specialty with an array of
patients by week band, so everything after it works on far fewer rows than the
extract has lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rttflow.functions.bands import BREACH_WEEKS, LONG_WAIT_WEEKS, Band
from rttflow.operators.dimensions import provider_dimension
from rttflow.operators.lines import distinct_fact_lines
from rttflow.plans.comparisons import band_histogram, weeks_at
from rttflow.sources.extract import PROVIDER_CODE, SPECIALTY_CODE, Extract
from rttflow.sources.geography import icb_region_map
from rttflow.warehouse.store import work_root

LAST_WEEK = 104  # the open-ended band
STEP_WEEKS = 4  # how far a patient who stays moves up from one month to the next


def waiting_by_service(extract: Extract) -> DataFrame:
    """``period_date, provider_code, treatment_function_code`` and ``patients``, an array by band."""
    keys = [F.col(PROVIDER_CODE).alias("provider_code"), F.col(SPECIALTY_CODE).alias("treatment_function_code")]
    return band_histogram(distinct_fact_lines(extract), [F.col("period_date"), *keys], extract.bands)


def _total(values: Column | str) -> Column:
    return F.reduce(values, F.lit(0).cast("long"), lambda total, n: total + n)


def _from_week(week: int, bands: list[Band]) -> Column:
    """Patients of a row in bands that start at ``week`` or later."""
    chosen = [F.get("patients", F.lit(i)) for i, b in enumerate(bands) if b.lower >= week]
    return _total(F.array(*chosen)) if chosen else F.lit(0).cast("long")


def dashboard_cube(extract: Extract, geo: DataFrame) -> DataFrame:
    """Monthly figures of the nation, each region, care board and provider, by specialty and over all of them.

    ``area_code`` is null for the nation and ``treatment_function_code`` null
    over all specialties. A provider without a care board, or whose board has no
    region, is missing from that level only. ``median_weeks`` and ``p92_weeks``
    are lower weeks of the first band that reaches half or 92 percent of the patients.
    """
    places = provider_dimension(extract).select("provider_code", F.col("provider_parent_code").alias("_board"))
    regions = icb_region_map(geo).select(F.col("icb_code").alias("_board"), F.col("region_code").alias("_region"))
    placed = waiting_by_service(extract).join(places.join(regions, "_board", "left"), "provider_code", "left")

    levels = {"national": F.lit(None).cast("string"), "region": F.col("_region"), "care_board": F.col("_board"), "provider": F.col("provider_code")}
    areas = F.array(*[F.struct(F.lit(level).alias("area_level"), code.alias("area_code")) for level, code in levels.items()])
    known = F.filter(areas, lambda a: (a["area_level"] == "national") | a["area_code"].isNotNull())
    specialties = F.explode(F.array("treatment_function_code", F.lit(None).cast("string")))
    rows = placed.select("period_date", "patients", F.inline(known), "treatment_function_code")
    rows = rows.select("period_date", "area_level", "area_code", specialties.alias("treatment_function_code"), "patients")

    sums = [F.sum(F.get("patients", F.lit(i))).alias(f"_band{i}") for i in range(len(extract.bands))]
    keys = ["period_date", "area_level", "area_code", "treatment_function_code"]
    cube = rows.groupBy(*keys).agg(*sums).select(*keys, F.array(*[f"_band{i}" for i in range(len(extract.bands))]).alias("patients"))
    return cube.withColumn("total_patients", _total("patients")).select(
        *keys,
        "total_patients",
        _from_week(BREACH_WEEKS, extract.bands).alias("breaching_patients"),
        _from_week(LONG_WAIT_WEEKS, extract.bands).alias("patients_52plus_weeks"),
        weeks_at("patients", 50, extract.bands).alias("median_weeks"),
        weeks_at("patients", 92, extract.bands).alias("p92_weeks"),
    )


def _by_week(bands: list[Band]) -> Column:
    """``patients`` with one place for each week from 0 to ``LAST_WEEK``; weeks without a band hold 0."""
    place = {b.lower: i for i, b in enumerate(bands)}
    cells = [F.get("patients", F.lit(place[w])) if w in place else F.lit(0).cast("long") for w in range(LAST_WEEK + 1)]
    return F.array(*cells)


def waiting_list_projection(extract: Extract) -> DataFrame:
    """Each provider's waiting list one month after the last, if patients leave as they did before.

    A patient who stays moves up four weeks a month, and from week 100 on into
    the open-ended band. The share that stays is taken per specialty and band
    over all providers and all pairs of adjacent months; it is at most 1, and 1
    where nobody waited. As many patients join the first four bands as now wait there.
    """
    work_root(extract.rows.sparkSession)
    # Read three times: for its months, for the shares and for the last month.
    waiting = waiting_by_service(extract).withColumn("patients", _by_week(extract.bands)).checkpoint()
    months = waiting.agg(F.collect_set("period_date")).scalar()
    dated = waiting.withColumn("_months", months)
    month = F.col("period_date")
    has_next = F.array_contains("_months", F.add_months(month, 1))
    has_previous = F.array_contains("_months", F.add_months(month, -1))

    moving = range(LAST_WEEK - STEP_WEEKS)  # bands that have their own target; later ones share the last band
    late = _total(F.slice("patients", LAST_WEEK - STEP_WEEKS + 1, STEP_WEEKS + 1))
    before = [F.sum(F.when(has_next, F.get("patients", F.lit(w)))) for w in moving] + [F.sum(F.when(has_next, late))]
    after = [F.sum(F.when(has_previous, F.get("patients", F.lit(w + STEP_WEEKS)))) for w in [*moving, LAST_WEEK - STEP_WEEKS]]
    sums = [c.alias(f"_{name}{i}") for name, found in (("before", before), ("after", after)) for i, c in enumerate(found)]
    moved = dated.groupBy("treatment_function_code").agg(*sums)
    stays = [
        F.when(F.col(f"_before{i}") > 0, F.least(F.lit(1.0), F.coalesce(f"_after{i}", F.lit(0)) / F.col(f"_before{i}"))).otherwise(1.0)
        for i in range(len(before))
    ]
    shares = moved.select("treatment_function_code", F.array(*stays).alias("_stays"))

    now = dated.where(month == F.array_max("_months")).join(shares, "treatment_function_code")
    sources = F.concat(F.slice("patients", 1, len(moving)), F.array(late))
    staying = F.zip_with(sources, "_stays", lambda count, share: count * share)

    def projected(from_week: int) -> Column:
        """Patients in bands from ``from_week`` on: those who stay, and at the start of the list those who join."""
        first = max(from_week - STEP_WEEKS, 0)
        kept = F.reduce(F.slice(staying, first + 1, len(before)), F.lit(0.0), lambda total, x: total + x)
        joining = _total(F.slice("patients", from_week + 1, STEP_WEEKS - from_week)) if from_week < STEP_WEEKS else F.lit(0)
        return F.sum(kept + joining)

    return now.groupBy("provider_code", F.add_months(month, 1).alias("forecast_month")).agg(
        projected(0).alias("projected_patients"),
        projected(BREACH_WEEKS).alias("projected_breaching_patients"),
        projected(LONG_WAIT_WEEKS).alias("projected_52plus_patients"),
    )
