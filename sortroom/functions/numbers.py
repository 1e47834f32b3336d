"""Deterministic ratios, rounding and sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_GRID = 2.0**38
_DIGIT_BASE = 10**18


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of a positive ``total``, otherwise 0. It may exceed 100."""
    return F.when(total > 0, part * 100.0 / total).otherwise(0.0)


def f1_percent(
    true_positives: Column, num_actual: Column, num_predicted: Column
) -> Column:
    """Return the F1 score, the harmonic mean of precision and recall, as a percentage."""
    return percent(true_positives * 2, num_actual + num_predicted)


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, returning 0 if none match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that orders ratios of counts exactly, even if they are equal as doubles.

    The key holds the integer part and 36 decimal places, enough to distinguish any two fractions
    with denominators below 10^18. The denominator must be positive.
    """
    digits = []
    dividend = numerator
    for _ in range(3):
        digits.append(F.call_function("div", dividend, denominator))
        dividend = (dividend % denominator).cast("decimal(18,0)") * F.lit(_DIGIT_BASE)
    return F.array(*digits)


def quantize_for_sum(value: Column) -> Column:
    """Round to a multiple of 2^-38 so that sums below 2^15 are exact and order-independent."""
    return F.rint(value * _SUM_GRID) / _SUM_GRID


def round_score(score: Column) -> Column:
    """Round the exact binary value to two decimals, half to even: 0.615 becomes 0.61.

    ``bround`` uses the shortest decimal representation and would return 0.62. This splits the score
    into high and low parts that can each be multiplied by 100 exactly, then uses the sign of the
    recovered rounding error to break apparent ties.
    """
    scaled = score * 100.0
    high = score.cast("float").cast("double")
    error = (high * 100.0 - scaled) + (score - high) * 100.0
    tie_breaker = F.when(scaled % 1.0 == 0.5, F.signum(error) / 4).otherwise(0.0)
    return F.rint(scaled + tie_breaker) / 100.0
