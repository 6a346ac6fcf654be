"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up_ratio(total: Column, count: Column, digits: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``digits`` decimals, as a double.

    The division is done on integers so that no intermediate rounding can move
    a value across a half-way point (a decimal mean rounded twice turns
    1.00499 into 1.01). Null when ``count`` is zero or null.
    """
    scale = 10 ** digits
    numerator = F.abs(total.cast("long")) * (2 * scale) + count
    rounded = F.floor(numerator / (count * 2)).cast("long")
    return F.when(count > 0, F.signum(total) * rounded / F.lit(float(scale)))


def parse_int(text: Column) -> Column:
    """Parse integer text as the loader does.

    A value parses when it is an optional sign followed by decimal digits, with
    optional white space around it. ``\\N``, empty text and anything else
    (``1.5``, ``1e3``, ``12,000``, ``abc``) is unknown and becomes null.
    """
    digits = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("long"))
