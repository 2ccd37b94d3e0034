"""Replace loaded months by later resubmissions, and report what changed.

A normal load keeps the first file of a delivery chunk and month and ignores
what is sent again. Restating stores the facts of the file that arrived last
beside it and then appends one marker, from which moment readers see the new
file's facts in place of the old one's. The old facts stay on storage, so the
report can show both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rttflow.functions.rates import pct_half_up
from rttflow.operators.lines import distinct_lines, fact_lines_of
from rttflow.sources.extract import Extract
from rttflow.sources.manifest import file_manifest
from rttflow.warehouse.load import StepHook, _noop, store_facts, store_members
from rttflow.warehouse.store import Warehouse, stored, work_root


def resubmissions(wh: Warehouse, extract: Extract) -> DataFrame:
    """``chunk, file_month, source_file``: last received files that readers of a loaded month don't see yet."""
    files = file_manifest(extract).where("matches AND has_lines")
    last = F.max_by("file_name", F.struct("received_at", "file_name")).alias("source_file")
    newest = files.groupBy("chunk", F.col("period_date").alias("file_month")).agg(last)
    seen = wh.published_files().withColumnRenamed("source_file", "_seen")
    return newest.join(seen, ["chunk", "file_month"]).where(F.col("source_file") != F.col("_seen")).drop("_seen")


def restate(spark: SparkSession, extract: Extract, root: str, on_step: StepHook = _noop) -> int:
    """Put the last received file of every loaded chunk and month in place of the one loaded; returns how many.

    Facts of all other files stay as they are. A run stopped before the marker
    has changed nothing that readers see, and running again completes it.
    """
    wh = Warehouse(spark, root)
    work_root(spark)
    if wh.first_published() is None:
        return 0
    todo = resubmissions(wh, extract).checkpoint(eager=True)
    if todo.isEmpty():
        return 0
    names = [r["source_file"] for r in todo.collect()]  # one per delivered file
    distinct = stored(distinct_lines(extract, extract.rows.where(F.col("source_file").isin(names))), "lines")
    store_members(wh, extract, distinct, on_step)
    store_facts(wh, fact_lines_of(distinct), on_step)
    todo.withColumn("restated_at", F.current_timestamp()).write.mode("append").parquet(wh.path("restated"))
    on_step("restated")
    return len(names)


def restatement_report(wh: Warehouse) -> DataFrame:
    """Each provider's patients and breach rate in a restated month, by the first loaded file and by the present one.

    ``old_file, new_file, period_date, provider_code, old_total_patients,
    new_total_patients, old_breach_rate_pct, new_breach_rate_pct``; a provider
    without facts in one of the files has 0 patients and no rate there.
    """
    first, restated, facts = wh.first_published(), wh.restated_files(), wh.read("facts")
    if restated is None:
        schema = "old_file string, new_file string, period_date date, provider_code string, old_total_patients bigint, "
        return wh.spark.createDataFrame([], schema + "new_total_patients bigint, old_breach_rate_pct double, new_breach_rate_pct double")
    pairs = first.withColumnRenamed("source_file", "old_file").join(restated.withColumnRenamed("source_file", "new_file"), ["chunk", "file_month"])
    sides = F.explode(F.array(*[F.struct(F.col(f"{s}_file").alias("source_file"), F.lit(s).alias("side")) for s in ("old", "new")])).alias("s")
    # One row per restated file and one per band: bounded by the delivery's metadata.
    files = F.broadcast(pairs.where("old_file != new_file").select("old_file", "new_file", "file_month", sides).select("*", "s.*").drop("s"))
    bands = F.broadcast(wh.read("dim_weeks_bands").select("band_id", "breach_flag"))
    joined = facts.join(files, "source_file").join(bands, "band_id")
    sums = []
    for side in ("old", "new"):
        counted = F.when(F.col("side") == side, F.col("patient_count").cast("long")).otherwise(0)
        sums += [F.sum(counted).alias(f"{side}_total_patients"), F.sum(F.when(F.col("breach_flag"), counted).otherwise(0)).alias(f"{side}_breaching")]
    by_provider = joined.groupBy("old_file", "new_file", F.col("file_month").alias("period_date"), "provider_code").agg(*sums)
    rates = [pct_half_up(f"{s}_breaching", f"{s}_total_patients").alias(f"{s}_breach_rate_pct") for s in ("old", "new")]
    return by_provider.select("old_file", "new_file", "period_date", "provider_code", "old_total_patients", "new_total_patients", *rates)
