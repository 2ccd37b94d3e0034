"""Job entry points: each takes a SparkSession and the folder holding the
delivered tables (``waitlist_rows``, ``waitlist_files``, ``geo_lookup`` as
Parquet) and returns the job's result as a DataFrame.

These run the reports straight from the delivered extract. In a deployment the
load (:mod:`rttflow.warehouse.load`) publishes the fact table once and the
same report functions run on :meth:`rttflow.warehouse.store.Warehouse.fact_set`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rttflow.operators import dimensions as dims
from rttflow.operators.lines import distinct_fact_lines, explode_facts, latest_lines
from rttflow.operators.measures import FactSet, latest
from rttflow.plans import changes, comparisons, history, loading, peers, quality, reports, waits
from rttflow.sources import geography
from rttflow.sources.extract import Extract, read_extract, read_geo_lookup
from rttflow.warehouse.store import FACT_COLUMNS


def _extract(spark: SparkSession, folder: str) -> Extract:
    return read_extract(spark, folder)


def _facts(spark: SparkSession, folder: str, with_geo: bool = False) -> FactSet:
    geo = read_geo_lookup(spark, folder) if with_geo else None
    return FactSet.from_extract(_extract(spark, folder), geo=geo)


# Facts and reports.


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of the latest month across all providers."""
    extract = _extract(spark, folder)
    return explode_facts(distinct_fact_lines(extract, latest_lines(extract))).select(*FACT_COLUMNS)


def national_breach_rate(spark, folder):
    return reports.national_breach_rate(_facts(spark, folder))


def provider_breach_ranking(spark, folder):
    return reports.provider_breach_ranking(_facts(spark, folder))


def specialty_breach_ranking(spark, folder):
    return reports.specialty_breach_ranking(_facts(spark, folder))


def specialty_long_wait_ranking(spark, folder):
    return reports.specialty_long_wait_ranking(_facts(spark, folder))


def icb_breach_rate(spark, folder):
    return reports.icb_breach_rate(_facts(spark, folder))


def provider_month_on_month(spark, folder):
    return reports.provider_month_on_month(_facts(spark, folder))


def national_rolling_average(spark, folder):
    return reports.national_rolling_average(_facts(spark, folder))


def long_wait_ranking(spark, folder):
    return reports.long_wait_ranking(_facts(spark, folder))


def region_breach_rate(spark, folder):
    return reports.region_breach_rate(_facts(spark, folder, with_geo=True))


def breach_rate_by_part_type(spark, folder):
    return reports.breach_rate_by_part_type(_facts(spark, folder))


def provider_breach_ranking_by_part_type(spark, folder):
    return comparisons.provider_breach_ranking_by_part_type(_facts(spark, folder))


def casemix_adjusted_breach_rate(spark, folder):
    return comparisons.casemix_adjusted_breach_rate(_facts(spark, folder))


def missing_submissions(spark, folder):
    return changes.missing_submissions(_facts(spark, folder))


def breach_rate_drivers(spark, folder):
    return changes.breach_rate_drivers(_facts(spark, folder))


def waiting_time_percentiles(spark, folder):
    return comparisons.waiting_time_percentiles(_extract(spark, folder))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dashboard's table under a fresh folder and return it."""
    from rttflow.warehouse.store import new_work_folder

    out = new_work_folder(spark, "dashboard")
    waits.dashboard_cube(_extract(spark, folder), read_geo_lookup(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def waiting_list_projection(spark, folder):
    return waits.waiting_list_projection(_extract(spark, folder))


def provider_peers(spark, folder):
    return peers.provider_peers(_facts(spark, folder))


def region_monthly_trend(spark, folder):
    return reports.region_monthly_trend(_facts(spark, folder, with_geo=True))


def specialty_monthly_trend(spark, folder):
    return reports.specialty_monthly_trend(_facts(spark, folder))


def long_wait_national_trend(spark, folder):
    return reports.long_wait_national_trend(_facts(spark, folder))


def provider_monthly_rank(spark, folder):
    return reports.provider_monthly_rank(_facts(spark, folder))


def commissioner_breach_rate(spark, folder):
    return reports.commissioner_breach_rate(_facts(spark, folder))


def band_distribution_latest(spark, folder):
    return reports.band_distribution_latest(_facts(spark, folder))


def icb_month_on_month(spark, folder):
    return reports.icb_month_on_month(_facts(spark, folder))


def unmapped_patient_share(spark, folder):
    return reports.unmapped_patient_share(_facts(spark, folder, with_geo=True))


def provider_specialty_breach_latest(spark, folder):
    return reports.provider_specialty_breach_latest(_facts(spark, folder))


def eda_national_trend(spark, folder):
    return reports.eda_national_trend(_facts(spark, folder))


def eda_region_comparison(spark, folder):
    return reports.eda_region_comparison(_facts(spark, folder, with_geo=True))


def eda_specialty_comparison(spark, folder):
    return reports.eda_specialty_comparison(_facts(spark, folder))


def eda_provider_size(spark, folder):
    return reports.eda_provider_size(_facts(spark, folder))


def eda_size_correlation(spark, folder):
    return reports.eda_size_correlation(_facts(spark, folder))


# Data quality.


def dq_monthly_volume(spark, folder):
    return quality.dq_monthly_volume(_facts(spark, folder))


def dq_month_coverage(spark, folder):
    return quality.dq_month_coverage(_facts(spark, folder))


def dq_orphan_keys(spark, folder):
    extract = _extract(spark, folder)
    return quality.dq_orphan_keys(FactSet.from_extract(extract), dims.band_dimension(extract))


def dq_duplicate_facts(spark, folder):
    return quality.dq_duplicate_facts(_extract(spark, folder))


def dq_unmapped_providers(spark, folder):
    return quality.dq_unmapped_providers(_facts(spark, folder, with_geo=True))


def dq_monthly_breach_rate(spark, folder):
    return quality.dq_monthly_breach_rate(_facts(spark, folder))


def dq_rate_plausibility(spark, folder):
    return quality.dq_rate_plausibility(_facts(spark, folder))


def region_match_coverage(spark, folder):
    return quality.region_match_coverage(_facts(spark, folder, with_geo=True))


def unmatched_parent_sample(spark, folder):
    return quality.unmatched_parent_sample(_facts(spark, folder, with_geo=True))


def subtotal_reconciliation(spark, folder):
    return quality.subtotal_reconciliation(_extract(spark, folder))


def subtotal_gap_causes(spark, folder):
    return quality.subtotal_gap_causes(_extract(spark, folder))


def patients_with_and_without_subtotals(spark, folder):
    return quality.patients_with_and_without_subtotals(_extract(spark, folder))


# Loading, manifest and dimensions.


def extract_file_manifest(spark, folder):
    return loading.extract_file_manifest(_extract(spark, folder))


def loaded_periods(spark, folder):
    return loading.loaded_periods(_extract(spark, folder))


def header_drift_check(spark, folder):
    return loading.header_drift_check(_extract(spark, folder))


def mixed_month_files(spark, folder):
    return loading.mixed_month_files(_extract(spark, folder))


def load_audit(spark, folder):
    return loading.load_audit(_extract(spark, folder))


def rejected_lines(spark, folder):
    return loading.rejected_lines(_extract(spark, folder))


def constraint_violations(spark, folder):
    return loading.constraint_violations(_extract(spark, folder))


def band_dimension(spark, folder):
    return dims.band_dimension(_extract(spark, folder))


def provider_dimension(spark, folder):
    return dims.provider_dimension(_extract(spark, folder))


def provider_history(spark, folder):
    return history.provider_history(_extract(spark, folder))


def commissioner_dimension(spark, folder):
    return dims.commissioner_dimension(_extract(spark, folder))


def treatment_function_dimension(spark, folder):
    return dims.treatment_function_dimension(_extract(spark, folder))


def region_dimension(spark, folder):
    return geography.region_dimension(read_geo_lookup(spark, folder))


# Warehouse load, restart and streaming. These write under a fresh folder in
# the session's checkpoint folder and return what was stored.


def _median_arrival(files: DataFrame):
    """The middle arrival time of the delivered files (an approximate percentile)."""
    from pyspark.sql import functions as F

    return files.select(F.percentile_approx(F.col("received_at").cast("double"), 0.5).alias("t")).first()["t"]


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load in two scheduled runs (files received by mid-way, then the rest) and
    rerun once; return the stored facts, those that break a constraint included."""
    from pyspark.sql import functions as F

    from rttflow.warehouse.load import load
    from rttflow.warehouse.store import Warehouse, new_work_folder

    extract = _extract(spark, folder)
    root = new_work_folder(spark, "incremental-load")
    cutoff = _median_arrival(extract.files)
    if cutoff is not None:
        import datetime as dt

        load(spark, extract, root, received_by=dt.datetime.fromtimestamp(cutoff, dt.timezone.utc), allow_violations=True)
    load(spark, extract, root, allow_violations=True)
    load(spark, extract, root, allow_violations=True)
    return Warehouse(spark, root).facts()


class _Stop(Exception):
    """Raised by the stop hook to interrupt a load."""


def load_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a load right after its fact write (before publishing), rerun it, and
    return the stored facts."""
    from rttflow.warehouse.load import load
    from rttflow.warehouse.store import Warehouse, new_work_folder

    extract = _extract(spark, folder)
    root = new_work_folder(spark, "restart-load")

    def stop_after_facts(step: str) -> None:
        if step == "facts":
            raise _Stop(step)

    try:
        load(spark, extract, root, on_step=stop_after_facts, allow_violations=True)
    except _Stop:
        pass
    load(spark, extract, root, allow_violations=True)
    return Warehouse(spark, root).facts()


def guarded_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files one by one, refusing those that break a constraint; rerun once and return what was decided."""
    from rttflow.warehouse.guarded import load_guarded
    from rttflow.warehouse.store import new_work_folder

    extract, root = _extract(spark, folder), new_work_folder(spark, "guarded-load")
    load_guarded(spark, extract, root)
    return load_guarded(spark, extract, root)


def month_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Load the months, put later resubmissions in their place, rerun both, and report what changed per provider."""
    from rttflow.warehouse.load import load
    from rttflow.warehouse.restate import restate, restatement_report
    from rttflow.warehouse.store import Warehouse, new_work_folder

    extract, root = _extract(spark, folder), new_work_folder(spark, "restatement")
    for _ in range(2):
        load(spark, extract, root, allow_violations=True)
        restate(spark, extract, root)
    return restatement_report(Warehouse(spark, root))


def warehouse_report_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Load everything, then compare the headline figures of the warehouse with those of the extract."""
    from rttflow.warehouse.load import load, refresh_regions
    from rttflow.warehouse.parity import report_parity
    from rttflow.warehouse.store import Warehouse, new_work_folder

    root = new_work_folder(spark, "parity")
    load(spark, _extract(spark, folder), root, allow_violations=True)
    refresh_regions(spark, read_geo_lookup(spark, folder), root)
    return report_parity(Warehouse(spark, root), _facts(spark, folder, with_geo=True))


def monthly_release(spark: SparkSession, folder: str) -> DataFrame:
    """Release the delivered months and run again, which changes nothing; return the checks."""
    from rttflow.warehouse.release import release_month
    from rttflow.warehouse.store import new_work_folder

    extract, geo = _extract(spark, folder), read_geo_lookup(spark, folder)
    root = new_work_folder(spark, "release")
    release_month(spark, extract, geo, root, allow_violations=True)
    return release_month(spark, extract, geo, root, allow_violations=True)


def region_lookup_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the region table and the care-board map from the lookup and report the
    providers matched to a region (stored as ``region_match``); return the map."""
    from rttflow.warehouse.load import refresh_regions
    from rttflow.warehouse.store import Warehouse, new_work_folder

    root = new_work_folder(spark, "region-refresh")
    geo = read_geo_lookup(spark, folder)
    wh = Warehouse(spark, root)
    dims.provider_dimension(_extract(spark, folder)).write.parquet(wh.path("dim_providers"))
    refresh_regions(spark, geo, root)
    refresh_regions(spark, geo, root)
    return wh.read("dim_icb_region_map")


def _stream_all(spark: SparkSession, folder: str) -> str:
    import os

    from rttflow.streaming.ingest import start_ingest
    from rttflow.warehouse.store import new_work_folder

    extract = _extract(spark, folder)
    root = new_work_folder(spark, "stream")
    checkpoint = os.path.join(root, "_checkpoint")
    for _ in range(2):  # the second start resumes from the checkpoint and finds nothing new
        q = start_ingest(spark, folder, extract.files, root, checkpoint, allow_violations=True)
        q.awaitTermination()
    return root


def streaming_extract_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the line table into the warehouse, restart once, return the facts."""
    from rttflow.warehouse.store import Warehouse

    return Warehouse(spark, _stream_all(spark, folder)).facts()


def streaming_monthly_breach_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly national rate kept current by the ingest stream."""
    from rttflow.streaming.ingest import monthly_breach_rate

    return monthly_breach_rate(spark, _stream_all(spark, folder))


# Risk model.


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    from rttflow.plans import model

    return model.provider_month_panel(_facts(spark, folder, with_geo=True))


def _model_rows(spark: SparkSession, folder: str) -> DataFrame:
    from rttflow.plans import model

    return model.model_dataset(_panel(spark, folder))


def provider_month_panel(spark, folder):
    return _panel(spark, folder)


def feature_prior_rate(spark, folder):
    from rttflow.plans import model

    return model.with_features(_panel(spark, folder)).select("provider_code", "period_date", "prior_month_breach_rate_pct")


def feature_expanding_mean(spark, folder):
    from rttflow.plans import model

    return model.with_features(_panel(spark, folder)).select("provider_code", "period_date", "avg_breach_rate_to_date")


def feature_log_volume(spark, folder):
    from rttflow.plans import model

    return model.with_features(_panel(spark, folder)).select("provider_code", "period_date", "log_total_patients")


def label_high_risk(spark, folder):
    from rttflow.plans import model

    return model.with_features(_panel(spark, folder)).select("provider_code", "period_date", "is_high_risk")


def model_dataset(spark, folder):
    return _model_rows(spark, folder)


def temporal_split(spark, folder):
    from rttflow.plans import model

    return model.temporal_split(_model_rows(spark, folder))


def region_one_hot(spark, folder):
    from rttflow.plans import model

    return model.region_one_hot(_model_rows(spark, folder))


def standardize_features(spark, folder):
    from rttflow.plans import model

    return model.standardize_features(_model_rows(spark, folder))


def _fitted(spark, folder):
    from rttflow.plans import model

    return model.fit(_model_rows(spark, folder))


def risk_model_fit(spark, folder):
    from rttflow.plans import model

    return model.risk_model_fit(_fitted(spark, folder), spark)


def risk_model_coefficients(spark, folder):
    from rttflow.plans import model

    return model.risk_model_coefficients(_fitted(spark, folder), spark)


def risk_model_predict(spark, folder):
    from rttflow.plans import model

    return model.risk_model_predict(_fitted(spark, folder))


def risk_model_metrics(spark, folder):
    from rttflow.plans import model

    return model.risk_model_metrics(model.risk_model_predict(_fitted(spark, folder)))


def risk_model_confusion(spark, folder):
    from rttflow.plans import model

    return model.risk_model_confusion(model.risk_model_predict(_fitted(spark, folder)))


def risk_model_class_report(spark, folder):
    from rttflow.plans import model

    return model.risk_model_class_report(model.risk_model_predict(_fitted(spark, folder)))


def breach_risk_training(spark: SparkSession, folder: str) -> DataFrame:
    """Panel -> features -> split -> encode/standardize -> fit -> holdout scores.

    Writes the coefficients and the scores under a fresh folder in the
    session's checkpoint folder and returns the scores.
    """
    from pyspark.sql import functions as F

    from rttflow.plans import model
    from rttflow.warehouse.store import new_work_folder

    fitted = _fitted(spark, folder)
    scores = model.risk_model_metrics(model.risk_model_predict(fitted)).select(
        F.lit(fitted.train_rows).cast("long").alias("train_rows"),
        F.lit(fitted.test_rows).cast("long").alias("test_rows"),
        "accuracy",
        "precision",
        "recall",
    )
    out = new_work_folder(spark, "risk-model")
    model.risk_model_fit(fitted, spark).write.mode("overwrite").parquet(f"{out}/coefficients")
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def risk_model_backtest(spark, folder):
    from rttflow.plans import model

    return model.backtest(_model_rows(spark, folder))


def breach_risk_forecast(spark, folder):
    from rttflow.plans import model

    return model.forecast(_panel(spark, folder))


# Load steps as separate jobs: each returns what that step produces.


def scan_monthly_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every file named like a full extract, as delivered."""
    from pyspark.sql import functions as F

    from rttflow.sources.manifest import EXTRACT_SUFFIX

    return _extract(spark, folder).rows.where(F.col("source_file").endswith(EXTRACT_SUFFIX))


def file_period_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file with lines and the month of its line 1."""
    from rttflow.sources.manifest import file_manifest

    m = file_manifest(_extract(spark, folder)).where("has_lines")
    return m.select("file_name", "chunk", "period_date").orderBy("file_name")


def scan_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The geography lookup rows."""
    return read_geo_lookup(spark, folder)


def select_band_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Band headers of the first loaded file, in header order, with their column names."""
    from pyspark.sql import functions as F

    from rttflow.functions.bands import HEADER_BAND_PATTERN, header_to_column

    h = dims.reference_header(_extract(spark, folder)).where(F.col("header").rlike(HEADER_BAND_PATTERN))
    return h.select("position", "header", header_to_column(F.col("header")).alias("source_column")).orderBy("position")


def band_id_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Band column name -> ``band_id``."""
    return dims.band_dimension(_extract(spark, folder)).select("source_column", "band_id")


def remove_total_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of loaded files without the ``C_999`` subtotal lines (null codes kept)."""
    return dims.dimension_lines(_extract(spark, folder))


def parse_period_column(spark: SparkSession, folder: str) -> DataFrame:
    """Each period text of the loaded lines with the month it denotes."""
    from rttflow.functions.periods import period_to_date
    from rttflow.operators.lines import kept_lines

    lines = kept_lines(_extract(spark, folder))
    return lines.select("period").distinct().select("period", period_to_date("period").alias("period_date"))


def unpivot_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact of the loaded lines (one row per positive band cell)."""
    return explode_facts(distinct_fact_lines(_extract(spark, folder))).select(*FACT_COLUMNS)


def icb_region_map(spark: SparkSession, folder: str) -> DataFrame:
    """Care board -> region map from the lookup."""
    return geography.icb_region_map(read_geo_lookup(spark, folder))


def dimension_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Stored providers after loading the delivery twice: members are inserted once."""
    from rttflow.warehouse.load import load
    from rttflow.warehouse.store import Warehouse, new_work_folder

    extract = _extract(spark, folder)
    root = new_work_folder(spark, "dimension-insert")
    load(spark, extract, root, allow_violations=True)
    load(spark, extract, root, allow_violations=True)
    return Warehouse(spark, root).read("dim_providers")


def fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Facts stored by one load of the delivery."""
    from rttflow.warehouse.load import load
    from rttflow.warehouse.store import Warehouse, new_work_folder

    root = new_work_folder(spark, "fact-append")
    load(spark, _extract(spark, folder), root, allow_violations=True)
    return Warehouse(spark, root).facts()
