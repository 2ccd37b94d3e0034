"""Rate and percentage expressions.

Every percentage in the reports is ``100 x part / whole``. Rounded figures are
rounded half up to two places; the rounding is done in exact integer arithmetic
so that ties such as 201 / 20000 = 1.005 always round up, whatever the size of
the counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(part: Column | str, whole: Column | str) -> Column:
    """Unrounded ``100 * part / whole`` as a double; null when ``whole`` is 0 or null."""
    part, whole = _col(part), _col(whole)
    return F.when(whole != 0, F.lit(100.0) * part.cast("double") / whole.cast("double"))


def pct_half_up(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half up to ``places`` decimals, as a double.

    Computed as ``floor((2 * 10^places * 100 * part + whole) / (2 * whole))`` in
    long arithmetic, which is exact for non-negative counts, then scaled back.
    Null when ``whole`` is 0 or null.
    """
    scale = 10**places
    n = _col(part).cast("long")
    d = _col(whole).cast("long")
    num = n * F.lit(2 * 100 * scale) + d
    den = d * F.lit(2)
    # num - pmod(num, den) is an exact multiple of den, so the quotient is an integer.
    quotient = F.round((num - F.pmod(num, den)) / den)
    return F.when(d > 0, quotient / F.lit(float(scale)))


def round_half_up(value: Column | str, places: int = 2) -> Column:
    """Round a double half up to ``places`` decimals (via its decimal form)."""
    return F.round(_col(value).cast("decimal(38,12)"), places).cast("double")


def diff_2dp(a: Column | str, b: Column | str) -> Column:
    """``a - b`` for two values already rounded to two places, exact on those places."""
    return (_col(a).cast("decimal(20,2)") - _col(b).cast("decimal(20,2)")).cast("double")


def safe_ratio(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as a double, 0.0 when ``whole`` is 0 (metrics convention)."""
    part, whole = _col(part), _col(whole)
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))
