"""Likelihood-impact scoring for a risk register (independent of the flights)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# High-risk zone: likelihood and impact both within these bounds, edges included.
HIGH_RISK_RANGE = (7, 10)


def risk_scores(risks: DataFrame) -> DataFrame:
    """Each risk with ``score = L * I``, a bubble ``size`` and a ``high_risk`` flag.

    A null likelihood or impact gives null score, size and flag.
    """
    lik, imp = F.col("L"), F.col("I")
    lo, hi = HIGH_RISK_RANGE
    known = lik.isNotNull() & imp.isNotNull()
    product = lik * imp
    return risks.select(
        "*",
        product.cast("int").alias("score"),
        (product / F.lit(10.0) * F.lit(6.0)).alias("size"),
        F.when(known, lik.between(lo, hi) & imp.between(lo, hi)).alias("high_risk"),
    )
