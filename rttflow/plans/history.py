"""Names and parents of providers over time, which the insert-only provider table doesn't keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rttflow.functions.periods import period_to_date
from rttflow.operators.dimensions import dimension_lines
from rttflow.sources.extract import PERIOD, PROVIDER_CODE, PROVIDER_NAME, PROVIDER_PARENT_CODE, PROVIDER_PARENT_NAME, Extract

ATTRIBUTES = {PROVIDER_NAME: "provider_name", PROVIDER_PARENT_CODE: "provider_parent_code", PROVIDER_PARENT_NAME: "provider_parent_name"}


def provider_history(extract: Extract) -> DataFrame:
    """``provider_code, valid_from, valid_to`` and the name and parent that hold from one month to the other.

    A month's attributes are those of the provider's first kept line for it, by
    file name and line number. Neighbouring months with equal attributes (nulls
    are equal) make one row, and months without lines don't end it. ``valid_to``
    is the month before the next row starts, and null for the provider's last
    row. Attributes that come back start a new row.

    Lines are reduced to one row per provider and month before anything is
    ordered, so a window holds one provider's months.
    """
    attributes = F.struct(*[F.col(src).alias(dst) for src, dst in ATTRIBUTES.items()])
    monthly = (
        dimension_lines(extract)
        .groupBy(F.col(PROVIDER_CODE).alias("provider_code"), period_to_date(PERIOD).alias("month"))
        .agg(F.min_by(attributes, F.struct("source_file", "line_no")).alias("attributes"))
        .where("month is not null")
    )
    months = Window.partitionBy("provider_code").orderBy("month")
    before = F.lag("attributes").over(months)
    # A struct is never null itself, so a null before means that this is the first month.
    starts = monthly.withColumn("starts", before.isNull() | ~before.eqNullSafe(F.col("attributes"))).where("starts")
    return starts.select(
        "provider_code",
        F.col("month").alias("valid_from"),
        F.add_months(F.lead("month").over(months), -1).alias("valid_to"),
        "attributes.*",
    )
