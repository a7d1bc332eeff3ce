"""Rendering report columns as text.

Decimal text is the exact binary value rounded half to even at the shown
places (``format_number`` with a pattern), so 0.25 shows as ``0.2`` and
-0.04 as ``-0.0``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.rounding import decimal_text

# Text formats for report columns: pattern and suffix.
FORMATS = {
    "count": ("#,##0", ""),
    "percent1": ("0.0", "%"),
    "percent2": ("0.00", "%"),
    "minutes": ("0.0", " min"),
    "decimal1": ("0.0", ""),
    "decimal2": ("0.00", ""),
    "whole": ("0", ""),
}


def render(c: str | Column, kind: str) -> Column:
    """One column as report text of the given kind (see ``FORMATS``)."""
    if kind not in FORMATS:
        raise ValueError(f"unknown format {kind!r}; choose one of {sorted(FORMATS)}")
    pattern, suffix = FORMATS[kind]
    text = decimal_text(c, pattern)
    return F.concat(text, F.lit(suffix)) if suffix else text


def format_scorecard(t: DataFrame, columns: Mapping[str, tuple[str, str | None]]) -> DataFrame:
    """Select, rename and render report columns.

    ``columns`` maps each output name to ``(source column, format kind)``; a
    kind of ``None`` keeps the value as it is.
    """
    out = []
    for name, (source, kind) in columns.items():
        value = F.col(source) if kind is None else render(source, kind)
        out.append(value.alias(name))
    return t.select(*out)
