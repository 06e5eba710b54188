"""Strict number parsing and score expressions that tolerate floating-point error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, when

ZERO_TOLERANCE = 1e-9
DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96
POLARITIES = ("negative", "neutral", "positive")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal like ``-1.5E-4`` as a double; null for ``NaN``, ``1d``, ``0x1p3``, etc."""
    return when(text.rlike(DECIMAL), text.try_cast("double"))


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite."""
    return F.abs(number) < math.inf


def snap_to_zero(score: Column) -> Column:
    """Round a near-zero score to zero, so that its sign doesn't depend on summation order."""
    return when(F.abs(score) <= ZERO_TOLERANCE, 0.0).otherwise(score)


def mean_score(score: Column | str, alias: str = "mean_score") -> Column:
    """Compute the unweighted mean score, including zeros and duplicate rows."""
    return snap_to_zero(avg(score)).alias(alias)


def polarity(score: Column) -> Column:
    """Label a score ``negative``, ``neutral`` or ``positive`` according to its sign."""
    return when(score < 0, "negative").when(score > 0, "positive").otherwise("neutral")


def magnitude(score: Column | str) -> Column:
    """Round the absolute score to nine decimals, so floating-point error doesn't break ties."""
    return F.round(F.abs(score), 9)
