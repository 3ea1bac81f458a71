"""Parsing, cleaning, rounding and binning of numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_PER_ETH = 1e18

# Decimal or scientific notation. A cast alone would also accept `1d`, `2f` and hexadecimal floats.
NUMBER_PATTERN = r"^[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"


def is_finite(value: Column) -> Column:
    """Return whether a value is finite, as a predicate that can be pushed down to Parquet scans.

    NaN yields false because Spark orders it above infinity.
    """
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse already trimmed text as a finite double, or return null."""
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def round_two_decimals(value: Column) -> Column:
    """Round to two decimals as NumPy does: scale by 100, then round half to even.

    Spark's `round` and `bround` give a different result for values such as 1.015.
    """
    return F.rint(value * 100) / 100


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the zero-based bin index of `value`. Bins are left-closed, and the last includes `high`."""
    position = zero_if_null(F.try_divide(num_bins * (value - low), high - low))
    return F.floor(F.greatest(F.least(position, F.lit(num_bins - 1)), F.lit(0))).cast(
        "int"
    )
