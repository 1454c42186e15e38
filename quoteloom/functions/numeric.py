"""Price arithmetic that behaves the same with ANSI mode on or off."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A mean this small relative to the standard deviation is floating-point cancellation error.
_CANCELLATION_TOLERANCE = 1e-13
# Matches a plain decimal number. A cast would also accept "NaN", "1d", ".5" and hexadecimal.
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite, using a range to allow Parquet pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def parse_number(text: Column) -> Column:
    """Parse a string as a finite number, ignoring surrounding spaces. Return null if invalid."""
    number = F.when(
        F.trim(text).rlike(_NUMBER_PATTERN), F.trim(text).try_cast("double")
    )
    return F.when(is_finite(number), number)


def round_decimal(value: Column, decimals: int) -> Column:
    """Round a double's decimal representation half away from zero, e.g. 1.005 to 1.01.

    ``round`` does this by converting every value to a string. Away from ties, binary arithmetic
    gives the same double several times faster, so only near-ties and very large values fall back
    to ``round``.
    """
    scale = 10.0**decimals
    scaled = value * scale
    nearest = F.rint(scaled) + 0.0  # Adding zero normalises -0.0 to 0.0
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e11)
    return F.when(use_fast_path, nearest / scale).otherwise(F.round(value, decimals))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def bounded_mean(value: Column | str) -> Column:
    """Return the group mean, clamped to the group's min and max to bound summation error."""
    return clamp(F.avg(value), F.min(value), F.max(value))


def relative_spread(stddev: Column, mean: Column) -> Column:
    """Return the coefficient of variation, or null if the mean is zero within summation error."""
    return F.when(
        F.abs(mean) > _CANCELLATION_TOLERANCE * stddev, F.try_divide(stddev, mean)
    )


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, summed in array order, or null if it is empty."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def array_median(values: Column) -> Column:
    """Return the median of a short array without nulls, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower_index = F.shiftright(size - 1, 1)
    upper_index = F.shiftright(size, 1)
    return (F.get(sorted_values, lower_index) + F.get(sorted_values, upper_index)) / 2
