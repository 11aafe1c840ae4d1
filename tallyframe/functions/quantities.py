"""Parsing and arithmetic for manually entered quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    nanvl,
    octet_length,
    raise_error,
    regexp_replace,
    rint,
    shiftright,
    size,
    sort_array,
    trim,
    when,
)

# Spark's cast alone would also accept `5d`, `0x1p3` and `NaN`.
NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)

# Human-readable quantity formats that do not parse as plain numbers: `1,200`, `(3)` and `4 ea`.
GROUPED_THOUSANDS_PATTERN = r"\A\d{1,3}(?:,\d{3})++\z"
ACCOUNTING_NEGATIVE_PATTERN = r"\A\(\d+(?:\.\d+)?\)\z"
UNIT_SUFFIX_PATTERN = r"(?i)\A\d+(?:\.\d+)? (?:ea|units)\z"


def parse_number(text: Column) -> Column:
    """Parse `text` as a double; null if it is not a plain number. Single digits, the common case, skip the regex."""
    is_digit = (octet_length(text) == 1) & text.between("0", "9")
    return when(is_digit, text.try_cast("int").cast("double")).when(
        text.rlike(NUMBER_PATTERN), text.try_cast("double")
    )


def is_non_number(text: Column) -> Column:
    """Return whether `text` is non-null and non-numeric. The result is never null."""
    return text.isNotNull() & ~text.rlike(NUMBER_PATTERN)


def require_number(text: Column, header: str) -> Column:
    """Parse `text` as a double, preserving nulls. Non-numeric text fails the job with an error naming the column."""
    error_message = concat(lit(f"{header} holds text that is not a number: "), text)
    return when(is_non_number(text), raise_error(error_message)).otherwise(
        text.try_cast("double")
    )


def recover_number(text: Column) -> Column:
    """Parse formatted quantities such as `1,200`, `(3)` or `4 ea`; null for anything else, including plain numbers."""
    trimmed = trim(text)
    magnitude = regexp_replace(trimmed, r"[^\d.]", "").try_cast("double")
    is_positive = trimmed.rlike(GROUPED_THOUSANDS_PATTERN) | trimmed.rlike(
        UNIT_SUFFIX_PATTERN
    )
    return when(is_positive, magnitude).when(
        trimmed.rlike(ACCOUNTING_NEGATIVE_PATTERN), -magnitude
    )


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. The library treats NaN as missing, so this is applied wherever NaN can arise."""
    return nanvl(value, lit(None).cast("double"))


def zero_if_missing(value: Column | str) -> Column:
    """Replace null and NaN with 0."""
    return coalesce(nan_to_null(value), lit(0.0))


def sum_units(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows that satisfy `where`, treating null and NaN as 0."""
    units = zero_if_missing(value)
    return nan_to_null(
        F.sum(units if where is None else when(where, units).otherwise(0.0))
    )


def six_decimals(value: Column) -> Column:
    """Round `value` to six decimal places, so that floating-point error does not affect equality checks.

    Nearly all quantities are whole numbers, which skip the expensive conversion to decimal.
    """
    return nan_to_null(
        when(value == rint(value), value + 0.0).otherwise(F.round(value, 6))
    )


def is_finite(value: Column) -> Column:
    """Return whether `value` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(is_finite(value), value).otherwise(0.0)


def array_median(values: Column) -> Column:
    """Return the median of a small array, averaging the two middle values if its length is even."""
    sorted_values = sort_array(values)
    count = size(values)
    lower, upper = (get(sorted_values, shiftright(n, 1)) for n in (count - 1, count))
    return nan_to_null((lower + upper) / 2)
