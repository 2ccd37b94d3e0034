"""Reporting-period parsing.

Extract lines carry the month as text such as ``RTT-April-2026``; the
warehouse stores the first day of that month as a DATE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_to_date(period: Column | str) -> Column:
    """``RTT-April-2026`` -> 2026-04-01. Unparseable text gives null."""
    c = F.col(period) if isinstance(period, str) else period
    return F.try_to_date(F.regexp_replace(c, r"^RTT-", ""), "MMMM-yyyy")
