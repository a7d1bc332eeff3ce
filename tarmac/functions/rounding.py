"""Rounding and ratio expressions shared by every report.

Report rates are rounded half to even on the binary value of the double,
the way NumPy rounds a column: scale, ``rint``, unscale.  Spark's ``round``
rounds half up and ``bround`` rounds the decimal text, so neither agrees on
ties such as 6.25 -> 6.2.  Adding ``0.0`` turns ``-0.0`` into ``0.0``.

Headline percentages are instead rounded like Python's ``round`` on a plain
float, which rounds the exact binary value correctly; ``format_number``
does the same.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties to even on the scaled binary value."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def r1(c: Column | str) -> Column:
    """Round to one decimal, half to even; ``-0.0`` becomes ``0.0``."""
    return round_half_even(c, 1)


def r2(c: Column | str) -> Column:
    """Round to two decimals, half to even; ``-0.0`` becomes ``0.0``."""
    return round_half_even(c, 2)


def round_exact(c: Column | str, places: int) -> Column:
    """Correctly rounded decimal of the exact binary value, as a double.

    ``format_number`` with a plain pattern rounds the exact value half to
    even and writes no thousands separators.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return decimal_text(c, pattern).cast("double") + F.lit(0.0)


def decimal_text(c: Column | str, pattern: str) -> Column:
    """Render a number with a decimal pattern such as ``'0.0'`` or ``'#,##0'``."""
    return F.call_function("format_number", _col(c), F.lit(pattern))


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` in that order; null when ``whole`` is 0 or null."""
    return F.try_divide(_col(part), _col(whole)) * F.lit(100.0)


def mean_percent(flag: Column | str) -> Column:
    """Aggregate: percent of rows where a 0/1 or boolean expression holds."""
    c = _col(flag)
    return F.avg(c.cast("int")) * F.lit(100.0)
