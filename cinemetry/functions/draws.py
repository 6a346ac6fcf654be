"""Repeatable pseudo-random draws as column expressions.

A draw is a hash of (seed, purpose, row id), so it depends only on the row and
never on how the data is partitioned or in which order tasks run. ``rand(seed)``
would change with the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A double uniform in [0, 1) determined by seed, purpose and keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def uniform_int(u: Column, low: int | Column, high: int | Column) -> Column:
    """An integer uniform in [low, high] (inclusive) from a uniform draw ``u``."""
    low_c = low if isinstance(low, Column) else F.lit(low)
    high_c = high if isinstance(high, Column) else F.lit(high)
    return (low_c + F.floor(u * (high_c - low_c + 1))).cast("long")


def weighted_choice(u: Column, choices: list[tuple[str, float]]) -> Column:
    """The choice whose cumulative-probability interval holds ``u``."""
    expr, total = None, 0.0
    for value, p in choices[:-1]:
        total += p
        expr = F.when(u < total, F.lit(value)) if expr is None else expr.when(u < total, F.lit(value))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def seconds_before(as_of: Column, u: Column, span_seconds: int) -> Column:
    """A whole-second time in the ``span_seconds`` before ``as_of``."""
    back = F.floor(u * span_seconds).cast("long")
    return (as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), back)).cast("timestamp_ntz")
