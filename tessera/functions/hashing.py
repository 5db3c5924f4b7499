"""Seeded pseudo-random draws that depend only on a seed and row identity.

A draw is a function of the seed and the identifying columns alone, so results do
not change with partitioning, retries or the order rows arrive in. The hash is
Spark's built-in 64-bit xxHash, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def _hash(seed: int, *ids: str | Column) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in ids]
    return F.xxhash64(F.lit(int(seed)).cast("long"), *cols)


def uniform(seed: int, *ids: str | Column) -> Column:
    """A double uniform on [0, 1), fixed by ``seed`` and the ``ids`` columns."""
    top53 = F.shiftrightunsigned(_hash(seed, *ids), 11)
    return top53.cast("double") / F.lit(_TWO_POW_53)


def keep_one_in_power_of_two(exponent: int, seed: int, *ids: str | Column) -> Column:
    """True with probability ``2 ** -exponent``, fixed by ``seed`` and ``ids``."""
    if exponent < 0:
        raise ValueError("exponent must be non-negative")
    mask = (1 << exponent) - 1
    return _hash(seed, *ids).bitwiseAND(F.lit(mask).cast("long")) == F.lit(0).cast("long")
