"""A bitmap of fixed size over hashed keys, which lets tasks skip most rows that a later join would drop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words in a bitmap (2 MB); more keys than fit let more rows through, but never drop one.
SLOTS = 1 << 18


def bitmap(keys: DataFrame, key: Column) -> np.ndarray:
    """The bits of all 64-bit ``key`` values, gathered as at most ``SLOTS`` rows."""
    slot, bit = F.pmod(key, F.lit(SLOTS)).alias("slot"), F.pmod(F.shiftright(key, 18), F.lit(64)).cast("int")
    rows = keys.select(slot, F.expr("1L").alias("one"), bit.alias("bit"))
    rows = rows.groupBy("slot").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).collect()
    found = np.zeros(SLOTS, np.int64)
    found[[r["slot"] for r in rows]] = [r["bits"] for r in rows]
    return found.view(np.uint64)


def within(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``keys`` can be in the bitmap."""
    slot, bit = keys & np.uint64(SLOTS - 1), (keys >> np.uint64(18)) & np.uint64(63)
    return (bits[slot.astype(np.int64)] >> bit) & np.uint64(1) == 1
