"""What changed between months: services that stopped reporting, and what moved the national breach rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rttflow.functions.rates import pct
from rttflow.operators.measures import FactSet, summarize
from rttflow.warehouse.store import work_root

SERVICE = ["provider_code", "treatment_function_code", "rtt_part_type"]
DIMENSIONS = {"specialty": "treatment_function_code", "provider": "provider_code"}


def _monthly(fs: FactSet, keys: list[str]) -> DataFrame:
    """Sums per month and ``keys`` where there are facts, computed once for several readers."""
    work_root(fs.measures.sparkSession)
    return summarize(fs.measures, ["period_date", *keys]).where("fact_rows > 0").checkpoint()


def missing_submissions(fs: FactSet) -> DataFrame:
    """Months in which a service that reported before has no facts, with its last known figures.

    A service is a provider, specialty and part type. Only months in which some
    service has facts count; ``resumed`` says whether this one reports again later.
    """
    reported = _monthly(fs, SERVICE)
    months = reported.agg(F.array_sort(F.collect_set("period_date"))).scalar()
    following = F.lead("period_date").over(Window.partitionBy(*SERVICE).orderBy("period_date"))
    until = F.coalesce("_next", F.lit("9999-12-31").cast("date"))
    gaps = reported.withColumn("_next", following).withColumn("_months", months)
    gaps = gaps.withColumn("_missing", F.filter("_months", lambda m: (m > F.col("period_date")) & (m < until)))
    return gaps.select(
        *SERVICE,
        F.explode("_missing").alias("period_date"),
        F.col("period_date").alias("last_reported_month"),
        F.col("total_patients").alias("last_total_patients"),
        F.col("breaching_patients").alias("last_breaching_patients"),
        F.col("_next").isNotNull().alias("resumed"),
    )


def breach_rate_drivers(fs: FactSet) -> DataFrame:
    """How much each specialty and each provider moved the national breach rate since the month before.

    ``mix_effect`` is what a change of its share of patients did, ``rate_effect``
    what a change of its own rate did, in percentage points; per month and
    dimension they add up to the national change. Without patients in one of
    the two months, its share there is 0 and its rate that of the other month.
    """
    totals = _monthly(fs, list(DIMENSIONS.values()))
    # One row per month: bounded, broadcast.
    order = Window.orderBy("period_date")
    national = summarize(totals, ["period_date"]).select(
        "period_date",
        F.lead("period_date").over(order).alias("_next"),
        F.col("total_patients").alias("_all"),
        pct("breaching_patients", "total_patients").alias("_national"),
        F.lag(pct("breaching_patients", "total_patients")).over(order).alias("_national_before"),
    )
    codes = [
        summarize(totals, ["period_date", F.col(key).alias("code")]).withColumn("dimension", F.lit(name))
        for name, key in DIMENSIONS.items()
    ]
    # Each row stands for its own month and, as the figures before, for the next one.
    rated = codes[0].unionByName(codes[1]).join(F.broadcast(national), "period_date")
    own = F.struct(F.col("period_date").alias("month"), F.lit(True).alias("now"))
    later = F.struct(F.col("_next").alias("month"), F.lit(False).alias("now"))
    both = rated.select(
        "dimension",
        "code",
        (F.col("total_patients") / F.col("_all")).alias("share"),
        pct("breaching_patients", "total_patients").alias("rate"),
        F.inline(F.array(own, later)),
    ).where("month IS NOT NULL")
    pairs = both.groupBy(F.col("month").alias("period_date"), "dimension", "code").agg(
        *[F.max(F.when(F.col("now") == now, F.col(c))).alias(c + k) for c in ("share", "rate") for k, now in (("1", True), ("0", False))]
    )
    share_1, share_0 = (F.coalesce(c, F.lit(0.0)) for c in ("share1", "share0"))
    rate_1, rate_0 = F.coalesce("rate1", "rate0"), F.coalesce("rate0", "rate1")
    changes = pairs.join(F.broadcast(national.where("_national_before IS NOT NULL")), "period_date")
    typical = (rate_1 + rate_0) / 2 - (F.col("_national") + F.col("_national_before")) / 2
    return changes.select(
        "period_date",
        "dimension",
        "code",
        ((share_1 - share_0) * typical).alias("mix_effect"),
        ((share_1 + share_0) / 2 * (rate_1 - rate_0)).alias("rate_effect"),
    )
