"""Floating-point column expressions whose results do not depend on summation order."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

MEAN_MARGIN = 1e-12
TIE_DIGITS = 9


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns."""
    return reduce(
        add, (F.col(name) * float(weight) for name, weight in weights.items())
    )


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide with IEEE 754 semantics: a zero divisor yields infinity or NaN instead of an error."""
    zero_divisor_result = dividend * F.pow(divisor, F.lit(-1))
    return F.when(divisor == 0, zero_divisor_result).otherwise(
        F.try_divide(dividend, divisor)
    )


def exceeds_mean(score: Column, mean: Column) -> Column:
    """Check whether a score exceeds the mean by more than rounding error, which excludes ties."""
    return score - mean > MEAN_MARGIN * F.abs(mean)


def quantize_score(score: Column | str, digits: int = TIE_DIGITS) -> Column:
    """Quantize a finite score to an integer sort key, keeping ``digits`` significant digits.

    Floating-point sums depend on summation order, so mathematically equal scores can differ in
    their low-order bits. Sorting by this key treats them as ties regardless of partitioning.
    """
    abs_score = F.abs(score)
    exponent = F.floor(F.log10(abs_score))
    mantissa = F.rint(
        abs_score / F.pow(F.lit(10), exponent) * 10.0 ** (digits - 1)
    ).cast("long")
    mantissas_per_decade = 9 * 10 ** (digits - 1)
    magnitude = (exponent + 324) * mantissas_per_decade + mantissa
    return F.when(abs_score < 1e-322, 0).otherwise(
        F.signum(score).cast("long") * magnitude
    )


def deterministic_uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the column values and seed to a deterministic uniform value in [0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), *columns), 11)
        / 2.0**53
    )
