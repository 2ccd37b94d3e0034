"""Breach-rate reports.

Each report aggregates the fact measures at its grain first (provider,
specialty, month, ...) and joins descriptive attributes afterwards, so joins
and windows only ever see aggregated rows. "Latest" is the last month with
facts across all providers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rttflow.functions.rates import diff_2dp, pct, pct_half_up, round_half_up
from rttflow.operators.measures import FactSet, latest, summarize
from rttflow.operators.ranking import previous_in_group, rank_desc, top_k_ranked
from rttflow.sources.geography import icb_regions
from rttflow.warehouse.store import work_root

MIN_PATIENTS = 100
TOP_N = 20
ROLLING_MONTHS = 3


def _rate_cols(rounded: bool = True):
    rate = pct_half_up if rounded else pct
    return rate("breaching_patients", "total_patients").alias("breach_rate_pct")


def national_breach_rate(fs: FactSet) -> DataFrame:
    """Latest national breach rate; one row of nulls when there are no facts."""
    one = fs.latest_measures().agg(
        F.sum("breaching_patients").cast("long").alias("breaching_patients"),
        F.sum("total_patients").cast("long").alias("total_patients"),
    )
    return one.select("breaching_patients", "total_patients", _rate_cols())


def provider_latest(fs: FactSet) -> DataFrame:
    """Latest-month measures per provider."""
    return summarize(fs.latest_measures(), ["provider_code"])


def with_provider_names(top: DataFrame, fs: FactSet) -> DataFrame:
    """A short ranking with ``provider_name``, looked up for its own codes alone.

    The ranking is stored first, since both its codes and its rows are needed.
    """
    work_root(top.sparkSession)
    top = top.checkpoint(eager=True)
    codes = sorted({r["provider_code"] for r in top.select("provider_code").collect()})
    return top.join(fs.providers_of(codes).select("provider_code", "provider_name"), "provider_code", "left")


def provider_breach_ranking(fs: FactSet, min_patients: int = MIN_PATIENTS, top_n: int = TOP_N) -> DataFrame:
    """Worst ``top_n`` providers by latest breach rate among those with ``min_patients``+."""
    prov = provider_latest(fs).where(F.col("total_patients") >= min_patients)
    prov = prov.withColumn("_rate", pct("breaching_patients", "total_patients"))
    top = top_k_ranked(prov, "_rate", "provider_code", top_n, "breach_rank")
    return (
        with_provider_names(top, fs)
        .select(
            "provider_code",
            "provider_name",
            "total_patients",
            "breaching_patients",
            _rate_cols(),
            "breach_rank",
        )
        .orderBy("breach_rank", "provider_code")
    )


def long_wait_ranking(fs: FactSet, min_patients: int = MIN_PATIENTS, top_n: int = TOP_N) -> DataFrame:
    """``top_n`` providers with the highest latest share waiting 52+ weeks."""
    prov = provider_latest(fs).where(F.col("total_patients") >= min_patients)
    prov = prov.withColumn("_share", pct("patients_52plus", "total_patients"))
    top = top_k_ranked(prov, "_share", "provider_code", top_n, "long_wait_rank")
    return (
        with_provider_names(top, fs)
        .select(
            "provider_code",
            "provider_name",
            "total_patients",
            F.col("patients_52plus").alias("patients_52plus_weeks"),
            pct_half_up("patients_52plus", "total_patients").alias("pct_waiting_52plus_weeks"),
            "long_wait_rank",
        )
        .orderBy("long_wait_rank", "provider_code")
    )


def specialty_long_wait_ranking(fs: FactSet) -> DataFrame:
    """Latest share of patients waiting 52+ weeks per specialty code, ranked highest first."""
    spec = summarize(fs.latest_measures(), ["treatment_function_code"])
    spec = spec.withColumn("_share", pct("patients_52plus", "total_patients"))
    # Specialties are a fixed list of codes.
    ranked = rank_desc(spec, "_share", "long_wait_rank", small_population=True)
    return (
        ranked.join(fs.specialties, "treatment_function_code", "left")
        .select(
            "treatment_function_code",
            "treatment_function_name",
            "total_patients",
            F.col("patients_52plus").alias("patients_52plus_weeks"),
            pct_half_up("patients_52plus", "total_patients").alias("pct_waiting_52plus_weeks"),
            "long_wait_rank",
        )
        .orderBy("long_wait_rank", "treatment_function_code")
    )


def specialty_breach_ranking(fs: FactSet) -> DataFrame:
    """Latest breach rate of every specialty code, ranked worst first, no floor."""
    spec = summarize(fs.latest_measures(), ["treatment_function_code"])
    spec = spec.withColumn("_rate", pct("breaching_patients", "total_patients"))
    # Specialties are a fixed list of codes.
    ranked = rank_desc(spec, "_rate", "breach_rank", small_population=True)
    return (
        ranked.join(fs.specialties, "treatment_function_code", "left")
        .select(
            "treatment_function_code",
            "treatment_function_name",
            "total_patients",
            "breaching_patients",
            _rate_cols(),
            "breach_rank",
        )
        .orderBy("breach_rank", "treatment_function_code")
    )


def _with_parent(df: DataFrame, fs: FactSet) -> DataFrame:
    parents = fs.providers.select("provider_code", "provider_parent_code", "provider_parent_name")
    return df.join(parents, "provider_code", "left")


def icb_breach_rate(fs: FactSet) -> DataFrame:
    """Latest breach rate per care board, by each provider's parent name."""
    prov = _with_parent(provider_latest(fs), fs).where(F.col("provider_parent_name").isNotNull())
    board = summarize(prov, [F.col("provider_parent_name").alias("integrated_care_board")])
    return board.select("integrated_care_board", "total_patients", "breaching_patients", _rate_cols()).orderBy(
        F.col("breach_rate_pct").desc(), "integrated_care_board"
    )


def _provider_regions(fs: FactSet, how: str = "inner") -> DataFrame:
    """``provider_code, region_name`` through parent code -> care board -> region."""
    if fs.geo is None:
        raise ValueError("this report needs the geography lookup")
    regions = icb_regions(fs.geo)
    prov = fs.providers.select("provider_code", "provider_parent_code")
    return prov.join(regions, prov.provider_parent_code == regions.icb_code, how).select("provider_code", "region_name")


def _region_measures(df: DataFrame, fs: FactSet) -> DataFrame:
    return df.join(_provider_regions(fs), "provider_code")


def region_breach_rate(fs: FactSet) -> DataFrame:
    """Latest breach rate per region; providers without a region drop out."""
    reg = summarize(_region_measures(provider_latest(fs), fs), ["region_name"])
    return reg.select("region_name", "total_patients", "breaching_patients", _rate_cols()).orderBy(
        F.col("breach_rate_pct").desc(), "region_name"
    )


def provider_month_on_month(fs: FactSet) -> DataFrame:
    """Month-on-month change in each provider's rounded breach rate (first month dropped)."""
    pm = summarize(fs.measures, ["provider_code", "period_date"]).select(
        "provider_code", "period_date", _rate_cols()
    )
    pm = pm.withColumn(
        "prior_month_breach_rate_pct", previous_in_group("breach_rate_pct", ["provider_code"], "period_date")
    ).where(F.col("prior_month_breach_rate_pct").isNotNull())
    names = fs.providers.select("provider_code", "provider_name")
    return (
        pm.join(names, "provider_code", "left")
        .select(
            "provider_code",
            "provider_name",
            "period_date",
            "breach_rate_pct",
            "prior_month_breach_rate_pct",
            diff_2dp("breach_rate_pct", "prior_month_breach_rate_pct").alias("change_in_breach_rate_pct"),
        )
        .orderBy("provider_code", "period_date")
    )


def national_rolling_average(fs: FactSet, months: int = ROLLING_MONTHS) -> DataFrame:
    """Monthly national rate with the mean of the last ``months`` unrounded rates.

    The window runs over one row per month, so an unpartitioned ordered window
    is bounded by the number of months.
    """
    monthly = summarize(fs.measures, ["period_date"]).withColumn("_rate", pct("breaching_patients", "total_patients"))
    w = Window.orderBy("period_date").rowsBetween(-(months - 1), 0)
    return monthly.select(
        "period_date",
        _rate_cols(),
        round_half_up(F.avg("_rate").over(w)).alias("rolling_3month_avg_breach_rate_pct"),
    ).orderBy("period_date")


def breach_rate_by_part_type(fs: FactSet) -> DataFrame:
    """Latest national breach rate per pathway part type."""
    pt = summarize(fs.latest_measures(), ["rtt_part_type"])
    return pt.select("rtt_part_type", "total_patients", "breaching_patients", _rate_cols()).orderBy("rtt_part_type")


def region_monthly_trend(fs: FactSet) -> DataFrame:
    """Breach rate per region and month."""
    pm = summarize(fs.measures, ["provider_code", "period_date"])
    reg = summarize(_region_measures(pm, fs), ["region_name", "period_date"])
    return reg.select("region_name", "period_date", "total_patients", "breaching_patients", _rate_cols()).orderBy(
        "region_name", "period_date"
    )


def specialty_monthly_trend(fs: FactSet) -> DataFrame:
    """Breach rate per specialty code and month."""
    sm = summarize(fs.measures, ["treatment_function_code", "period_date"])
    return sm.select(
        "treatment_function_code", "period_date", "total_patients", "breaching_patients", _rate_cols()
    ).orderBy("treatment_function_code", "period_date")


def long_wait_national_trend(fs: FactSet) -> DataFrame:
    """National count and share of patients waiting 52+ weeks per month."""
    m = summarize(fs.measures, ["period_date"])
    return m.select(
        "period_date",
        "total_patients",
        F.col("patients_52plus").alias("patients_52plus_weeks"),
        pct_half_up("patients_52plus", "total_patients").alias("pct_waiting_52plus_weeks"),
    ).orderBy("period_date")


def provider_monthly_rank(fs: FactSet, min_patients: int = MIN_PATIENTS) -> DataFrame:
    """Rank every provider with ``min_patients``+ by breach rate, within each month."""
    pm = summarize(fs.measures, ["period_date", "provider_code"]).where(F.col("total_patients") >= min_patients)
    pm = pm.withColumn("_rate", pct("breaching_patients", "total_patients"))
    ranked = rank_desc(pm, "_rate", "breach_rank", ["period_date"])
    return ranked.select("period_date", "provider_code", "total_patients", _rate_cols(), "breach_rank").orderBy(
        "period_date", "breach_rank", "provider_code"
    )


def commissioner_breach_rate(fs: FactSet) -> DataFrame:
    """Latest breach rate per non-null commissioner code, unknown names filled."""
    cm = summarize(fs.latest_measures().where(F.col("commissioner_code").isNotNull()), ["commissioner_code"])
    names = fs.commissioners.select("commissioner_code", "commissioner_name")
    return (
        cm.join(names, "commissioner_code", "left")
        .select(
            "commissioner_code",
            F.coalesce("commissioner_name", F.lit("UNKNOWN OR UNSPECIFIED COMMISSIONER")).alias("commissioner_name"),
            "total_patients",
            "breaching_patients",
            _rate_cols(),
        )
        .orderBy("commissioner_code")
    )


def icb_month_on_month(fs: FactSet) -> DataFrame:
    """Month-on-month change in each care board's rounded breach rate."""
    pm = _with_parent(summarize(fs.measures, ["provider_code", "period_date"]), fs).where(
        F.col("provider_parent_name").isNotNull()
    )
    bm = summarize(pm, [F.col("provider_parent_name").alias("integrated_care_board"), "period_date"]).select(
        "integrated_care_board", "period_date", _rate_cols()
    )
    bm = bm.withColumn(
        "prior_month_breach_rate_pct",
        previous_in_group("breach_rate_pct", ["integrated_care_board"], "period_date"),
    ).where(F.col("prior_month_breach_rate_pct").isNotNull())
    return bm.select(
        "integrated_care_board",
        "period_date",
        "breach_rate_pct",
        "prior_month_breach_rate_pct",
        diff_2dp("breach_rate_pct", "prior_month_breach_rate_pct").alias("change_in_breach_rate_pct"),
    ).orderBy("integrated_care_board", "period_date")


def unmapped_patient_share(fs: FactSet) -> DataFrame:
    """Latest national total split into patients whose provider reaches a region and the rest."""
    prov = provider_latest(fs).join(_provider_regions(fs, "inner"), "provider_code", "left")
    mapped = F.col("region_name").isNotNull()
    agg = prov.agg(
        F.sum("total_patients").cast("long").alias("total_patients"),
        F.coalesce(F.sum(F.when(mapped, F.col("total_patients"))), F.lit(0)).cast("long").alias("mapped_patients"),
        F.count_if(~mapped).cast("long").alias("unmapped_providers"),
    )
    return agg.select(
        "total_patients",
        "mapped_patients",
        (F.col("total_patients") - F.col("mapped_patients")).alias("unmapped_patients"),
        "unmapped_providers",
    )


def provider_specialty_breach_latest(fs: FactSet) -> DataFrame:
    """Latest breach rate of each provider in each specialty, no floor."""
    ps = summarize(fs.latest_measures(), ["provider_code", "treatment_function_code"])
    return ps.select(
        "provider_code", "treatment_function_code", "total_patients", "breaching_patients", _rate_cols()
    ).orderBy("provider_code", "treatment_function_code")


def band_distribution_latest(fs: FactSet) -> DataFrame:
    """National patients per week band in the latest month, bands with facts only."""
    lt = fs.latest_band_totals().where(F.col("facts") > 0)
    return lt.select(
        F.col("band_lower").cast("int").alias("band_lower"),
        F.col("band_upper").cast("int").alias("band_upper"),
        F.col("patients").cast("long").alias("patients"),
        "breach_flag",
    ).orderBy("band_lower")


# Exploratory tables: unrounded rates.


def eda_national_trend(fs: FactSet) -> DataFrame:
    m = summarize(fs.measures, ["period_date"])
    return m.select("period_date", _rate_cols(rounded=False)).orderBy("period_date")


def eda_region_comparison(fs: FactSet) -> DataFrame:
    reg = summarize(_region_measures(provider_latest(fs), fs), ["region_name"])
    return reg.select("region_name", _rate_cols(rounded=False)).orderBy(F.col("breach_rate_pct").desc())


def eda_specialty_comparison(fs: FactSet) -> DataFrame:
    spec = summarize(fs.latest_measures(), ["treatment_function_code"])
    named = spec.join(fs.specialties, "treatment_function_code", "left")
    by_name = summarize(named, ["treatment_function_name"])
    return by_name.select("treatment_function_name", _rate_cols(rounded=False), "total_patients").orderBy(
        F.col("breach_rate_pct").desc()
    )


def eda_provider_size(fs: FactSet, min_patients: int = MIN_PATIENTS) -> DataFrame:
    prov = provider_latest(fs).where(F.col("total_patients") >= min_patients)
    return prov.select("provider_code", "total_patients", _rate_cols(rounded=False)).orderBy("provider_code")


def eda_size_correlation(fs: FactSet, min_patients: int = MIN_PATIENTS) -> DataFrame:
    """Pearson correlation of raw provider size with unrounded rate, latest month.

    Null with fewer than two providers or a constant column (no division error).
    """
    prov = eda_provider_size(fs, min_patients)
    x, y = F.col("total_patients").cast("double"), F.col("breach_rate_pct")
    return prov.agg(
        F.count(F.lit(1)).cast("long").alias("providers"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("correlation"),
    )
