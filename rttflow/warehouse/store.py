"""Warehouse layout and readers.

Under one root folder:

``facts/``            one row per fact, partitioned by ``period_date`` and then by
                      the ``source_file`` that delivered it, so republishing a
                      file overwrites exactly its own partitions
``published/``        one marker row per published file (chunk, file month,
                      file name), appended only after its facts are written
``restated/``         one marker row per file that took the place of a published
                      one (see :mod:`rttflow.warehouse.restate`)
``load_outcomes/``    what a guarded load decided on each file
``dim_providers/``, ``dim_commissioners/``, ``dim_treatment_functions/``
                      insert-only dimensions
``dim_weeks_bands/``  written once
``dim_regions/``, ``dim_icb_region_map/``  replaced whole by a lookup refresh
``quarantine/``       rejected lines, partitioned by ``source_file``
``load_audit/``       one row per file and load run

Readers only see facts of published files, and for each delivery chunk and
month only the first published file by name or the one that last restated it,
so a load stopped half way never shows a half-written month.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rttflow.operators.dimensions import FIRST_FILE
from rttflow.operators.measures import FactSet

FACT_COLUMNS = [
    "period_date",
    "provider_code",
    "commissioner_code",
    "treatment_function_code",
    "rtt_part_type",
    "band_id",
    "patient_count",
]


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (``spark.checkpoint.dir``).

    A local-mode session without one gets a private temporary folder; on a
    cluster the setting is required, since a machine-local folder would not be
    visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rttflow-checkpoint-"))
        root = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the session's checkpoint folder."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh work folder and read from there.

    Unlike a checkpoint it is stored by column, so that lines of extracts take
    a fraction of the room, and each later step reads only the columns and files it needs.
    """
    folder = new_work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Warehouse:
    """Paths and readers of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # Names with a leading underscore or dot are markers or leftovers of a stopped write.
        return fs.exists(p) and any(f.getPath().getName()[0] not in "_." for f in fs.listStatus(p))

    def read(self, table: str) -> DataFrame | None:
        """A stored table, or None before its first complete write."""
        if not self.exists(table):
            return None
        return self.spark.read.parquet(self.path(table)).drop(FIRST_FILE)

    def members_by_file(self, table: str, name: str) -> DataFrame | None:
        """``source_file`` and, as ``name``, how many members of a dimension it brought first."""
        if not self.exists(table):
            return None
        members = self.spark.read.parquet(self.path(table))
        return members.groupBy(F.col(FIRST_FILE).alias("source_file")).agg(F.count("*").alias(name))

    def first_published(self) -> DataFrame | None:
        """The first published file by name per chunk and month: ``source_file, chunk, file_month``."""
        marks = self.read("published")
        if marks is None:
            return None
        return marks.groupBy("chunk", "file_month").agg(F.min("source_file").alias("source_file"))

    def restated_files(self) -> DataFrame | None:
        """The file that last took the place of a published one, per restated chunk and month."""
        marks = self.read("restated")
        if marks is None:
            return None
        return marks.groupBy("chunk", "file_month").agg(F.max_by("source_file", "restated_at").alias("source_file"))

    def published_files(self) -> DataFrame | None:
        """The file that readers see per chunk and month: ``source_file, chunk, file_month``."""
        first, restated = self.first_published(), self.restated_files()
        if first is None or restated is None:
            return first
        seen = F.coalesce("_restated", "source_file").alias("source_file")
        restated = restated.withColumnRenamed("source_file", "_restated")
        return first.join(restated, ["chunk", "file_month"], "left").select("chunk", "file_month", seen)

    def facts(self, with_source: bool = False) -> DataFrame:
        """The published fact table (empty schema-only frame before the first load)."""
        facts = self.read("facts")
        winners = self.published_files()
        if facts is None or winners is None:
            return self.spark.createDataFrame(
                [],
                "period_date date, provider_code string, commissioner_code string, "
                "treatment_function_code string, rtt_part_type string, band_id int, patient_count int"
                + (", source_file string" if with_source else ""),
            )
        visible = facts.join(winners.select("source_file"), "source_file", "left_semi")
        cols = FACT_COLUMNS + (["source_file"] if with_source else [])
        return visible.select(*cols)

    def fact_set(self, geo: DataFrame | None = None) -> FactSet:
        """Reports over the published warehouse instead of raw extract lines.

        Filters on ``period_date`` prune month partitions.
        """
        bands = self.read("dim_weeks_bands")
        if bands is None:
            raise ValueError("the warehouse has no band table yet")
        b = F.broadcast(bands.select("band_id", "band_lower", "band_upper", "breach_flag"))
        f = self.facts().join(b, "band_id")
        n = F.col("patient_count").cast("long")
        measures = f.select(
            "period_date",
            "provider_code",
            "commissioner_code",
            "treatment_function_code",
            "rtt_part_type",
            F.lit(1).cast("long").alias("fact_rows"),
            n.alias("total_patients"),
            F.when(F.col("breach_flag"), n).otherwise(0).alias("breaching_patients"),
            F.when(F.col("band_lower") >= 52, n).otherwise(0).alias("patients_52plus"),
        )

        def band_totals() -> DataFrame:
            per = self.facts().groupBy("period_date", "band_id").agg(
                F.sum("patient_count").cast("long").alias("patients"), F.count(F.lit(1)).cast("long").alias("facts")
            )
            return per.join(b, "band_id")

        return FactSet(
            measures=measures,
            latest_source=self.facts().select("period_date"),
            providers=self.read("dim_providers"),
            commissioners=self.read("dim_commissioners"),
            specialties=self.read("dim_treatment_functions"),
            geo=geo,
            band_totals_builder=band_totals,
        )
