"""Incremental, restartable load of delivered extracts into the warehouse.

A run:

1. checks that every loaded file has the band headers of the first one, and
   writes the band table on the first run (later runs must match it);
2. decides which files to take: the manifest rule (first file by name per
   delivery chunk and line-1 month) minus files whose chunk and month are
   already published under the same or an earlier name, so that the order in
   which files arrive does not matter;
3. quarantines rejected lines of those files, and stops if the rows to be
   written break a constraint (``allow_violations`` loads them all the same);
4. appends dimension members not stored yet (first line wins, never updated);
5. writes the files' facts with dynamic partition overwrite, partitioned by
   month and source file, so a rewrite replaces exactly that file's output;
6. writes one audit row per file;
7. appends one publish marker per file, which is what makes it visible.

A run stopped after any write is repaired by running again: unpublished files
are taken again and their partitions overwritten whole, dimensions skip members
already stored, and nothing becomes visible twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rttflow.operators import dimensions as dims
from rttflow.operators.lines import COUNTS, explode_facts, fact_lines_of, not_subtotal
from rttflow.plans import loading
from rttflow.sources.extract import COMMISSIONER_CODE, PART_TYPE, PROVIDER_CODE, SPECIALTY_CODE, Extract
from rttflow.sources.manifest import file_manifest
from rttflow.warehouse.staging import stage_lines
from rttflow.warehouse.store import FACT_COLUMNS, Warehouse, work_root

StepHook = Callable[[str], None]

# Cap on rows per fact file, so that a large month and chunk splits into files
# of a few hundred megabytes at most.
MAX_RECORDS_PER_FILE = 20_000_000

# Partitions that a task writes side by side. With 0 Spark sorts all rows by partition first.
OPEN_PARTITIONS = 8


def _noop(step: str) -> None:
    return None


def ensure_bands(wh: Warehouse, extract: Extract, on_step: StepHook = _noop) -> None:
    """Store the band table on the first load; stop a later one whose bands differ."""
    loading.assert_no_band_drift(extract)
    current = dims.band_dimension(extract)
    stored = wh.read("dim_weeks_bands")
    if stored is None:
        current.write.mode("overwrite").parquet(wh.path("dim_weeks_bands"))
        on_step("bands")
        return
    cols = ["band_id", "band_label", "source_column"]
    differ = current.select(*cols).exceptAll(stored.select(*cols)).union(
        stored.select(*cols).exceptAll(current.select(*cols))
    )
    if not differ.isEmpty():
        raise ValueError("the extract's week bands differ from the stored band table")


def files_to_load(wh: Warehouse, extract: Extract, rebuild: bool = False) -> DataFrame:
    """``source_file, chunk, file_month`` of files this run takes.

    A chunk and month already published is skipped, unless the file's name
    sorts before the published one: readers keep the first by name. With
    ``rebuild`` the published file itself is taken again.
    """
    m = file_manifest(extract).where("loaded").select(
        F.col("file_name").alias("source_file"), "chunk", F.col("period_date").alias("file_month")
    )
    first = wh.first_published()
    if first is None:
        return m
    done = first.withColumnRenamed("source_file", "_published")
    earlier = F.col("source_file") <= F.col("_published") if rebuild else F.col("source_file") < F.col("_published")
    return m.join(done, ["chunk", "file_month"], "left").where(F.col("_published").isNull() | earlier).drop("_published")


def _new_members(wh: Warehouse, table: str, key: str, candidates: DataFrame) -> DataFrame:
    """Candidates whose ``key`` is not stored yet, checkpointed to the shared folder.

    The checkpoint cuts the lineage to the stored table before rows are
    appended to the folder it reads.
    """
    stored = wh.read(table)
    new = candidates if stored is None else candidates.join(stored.select(key), key, "left_anti")
    return new.checkpoint(eager=True)


def store_members(wh: Warehouse, batch: Extract, lines: DataFrame, on_step: StepHook = _noop) -> dict[str, int]:
    """Append the dimension members that the lines of a batch bring; returns how many by table."""
    lines = lines.where(not_subtotal())
    counts = {}
    for table, key, candidates in (
        ("dim_providers", "provider_code", dims.provider_dimension(batch, lines, with_first_file=True)),
        ("dim_commissioners", "commissioner_code", dims.commissioner_dimension(batch, lines, with_first_file=True)),
        ("dim_treatment_functions", "treatment_function_code", dims.treatment_function_dimension(batch, lines)),
    ):
        new = _new_members(wh, table, key, candidates)
        counts[table] = new.count()
        if counts[table]:
            new.write.mode("append").parquet(wh.path(table))
        on_step(table)
    return counts


@contextmanager
def fact_write_settings(spark: SparkSession) -> Iterator[None]:
    """Session settings while facts are written; the former ones come back afterwards.

    A task keeps ``OPEN_PARTITIONS`` files open, so that rows of up to that many partitions aren't sorted.
    Timestamps of 64 bits take less time to write than Spark's older 96-bit form, and are read as the same type.
    """
    settings = {"spark.sql.maxConcurrentOutputFileWriters": OPEN_PARTITIONS, "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def store_facts(wh: Warehouse, fact_lines: DataFrame, on_step: StepHook = _noop) -> None:
    """Write the facts of distinct fact lines, replacing exactly the partitions of their files."""
    # Gathers small pieces of a partition and splits large ones, so files follow the data and not the tasks.
    # Lines are moved, not their many facts.
    needed = fact_lines.select("period_date", "source_file", PROVIDER_CODE, COMMISSIONER_CODE, SPECIALTY_CODE, PART_TYPE, COUNTS)
    facts = explode_facts(needed.hint("rebalance", "period_date", "source_file"))
    facts = facts.withColumn("created_at", F.current_timestamp()).select(*FACT_COLUMNS, "created_at", "source_file")
    writer = facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    # A task gets few partitions, but twenty times as many facts as lines: sorting them would take its memory and spill.
    with fact_write_settings(wh.spark):
        writer.partitionBy("period_date", "source_file").parquet(wh.path("facts"))
    on_step("facts")


def _brought_first(wh: Warehouse, table: str, name: str, todo: DataFrame) -> DataFrame:
    """New members per file, from what is stored: the same after a restart."""
    found = wh.members_by_file(table, name)
    return todo.select("source_file", F.lit(0).cast("long").alias(name)) if found is None else found


def _facts_written(wh: Warehouse, todo: DataFrame, names: list[str]) -> DataFrame:
    """Stored facts per file of this run: ``source_file, _facts``. Only the partition column is read."""
    facts = wh.read("facts")
    if facts is None:
        return todo.select("source_file", F.lit(0).cast("long").alias("_facts"))
    return facts.where(F.col("source_file").isin(names)).groupBy("source_file").agg(F.count(F.lit(1)).alias("_facts"))


def load(
    spark: SparkSession,
    extract: Extract,
    root: str,
    received_by=None,
    on_step: StepHook = _noop,
    rebuild: bool = False,
    allow_violations: bool = False,
) -> dict:
    """Load every unloaded month of ``extract`` into the warehouse at ``root``.

    ``received_by`` (a timestamp) limits the run to files that had arrived by
    then, as a scheduled run would see them. ``on_step`` is called with a step
    name after every write (a hook for monitoring and for stop/restart tests).
    ``rebuild`` replaces the stored facts of files that are already published.
    Rows that break a constraint (``constraint_violations``) raise a ValueError
    and nothing is published, unless ``allow_violations`` is set.
    Returns counts of what the run wrote.
    """
    wh = Warehouse(spark, root)
    work_root(spark)  # checkpoints below need the session's shared folder
    if received_by is not None:
        files = extract.files.where(F.col("received_at") <= F.lit(received_by))
        arrived = files.select(F.col("file_name").alias("source_file"))
        extract = Extract(extract.rows.join(arrived, "source_file", "left_semi"), files)
    if extract.files.isEmpty():
        return {"files": 0}
    ensure_bands(wh, extract, on_step)

    todo = files_to_load(wh, extract, rebuild).cache()
    n_files = todo.count()
    if n_files == 0:
        todo.unpersist()
        return {"files": 0}
    # One name per delivered file, so that the filter reaches the scan of the lines.
    names = [r["source_file"] for r in todo.select("source_file").collect()]
    rows = extract.rows.where(F.col("source_file").isin(names))
    # The batch behaves as if these were the only files delivered.
    batch = Extract(rows, extract.files.join(todo.select(F.col("source_file").alias("file_name")), "file_name", "left_semi"))

    # The batch's lines are read once and kept in the shared checkpoint folder;
    # the checks, the dimensions, the facts and the audit all read them there.
    staged = stage_lines(batch)
    distinct = staged.distinct

    rejected = loading.with_reasons(distinct, staged.repeats)
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(
        wh.path("quarantine")
    )
    on_step("quarantine")
    if not allow_violations:
        loading.assert_constraints(batch, distinct)

    # The first line of a member is the same with and without repeated lines.
    counts = store_members(wh, batch, staged.delivered, on_step)
    store_facts(wh, fact_lines_of(distinct), on_step)

    audit = loading.audit_rows(
        todo.select("source_file", F.lit(True).alias("loaded")),
        loading.lines_read(staged.delivered),
        _facts_written(wh, todo, names),
        _brought_first(wh, "dim_providers", "_new_p", todo),
        _brought_first(wh, "dim_commissioners", "_new_c", todo),
    ).withColumn("loaded_at", F.current_timestamp())
    audit.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(
        wh.path("load_audit")
    )
    on_step("audit")

    todo.withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(wh.path("published"))
    on_step("published")
    todo.unpersist()
    counts["files"] = n_files
    return counts


def refresh_regions(spark: SparkSession, geo: DataFrame, root: str, on_step: StepHook = _noop) -> DataFrame:
    """Replace the region table and the care-board map from the lookup, whole.

    When providers are stored, the report of providers matched to a region is
    written to ``region_match`` (replaced each refresh) and returned.
    """
    from rttflow.sources.geography import icb_region_map, region_dimension

    wh = Warehouse(spark, root)
    region_dimension(geo).write.mode("overwrite").parquet(wh.path("dim_regions"))
    on_step("dim_regions")
    icb_region_map(geo).write.mode("overwrite").parquet(wh.path("dim_icb_region_map"))
    on_step("dim_icb_region_map")
    providers = wh.read("dim_providers")
    if providers is None:
        return spark.createDataFrame([(0, 0)], "total_providers bigint, matched_providers bigint")
    icb = spark.read.parquet(wh.path("dim_icb_region_map")).select("icb_code")
    joined = providers.join(icb, providers.provider_parent_code == icb.icb_code, "left")
    report = joined.agg(
        F.count(F.lit(1)).cast("long").alias("total_providers"),
        F.count_if(F.col("icb_code").isNotNull()).cast("long").alias("matched_providers"),
    ).withColumn("refreshed_at", F.current_timestamp())
    report.write.mode("overwrite").parquet(wh.path("region_match"))
    on_step("region_match")
    return spark.read.parquet(wh.path("region_match"))
