"""Hierarchical census GEOIDs: a block's code is prefixed by its state, county, tract and block group codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfmile.sources.layouts import (
    BLOCK_DIGITS,
    COUNTY_DIGITS,
    GROUP_DIGITS,
    TRACT_DIGITS,
)


def county_geoid(code: Column | str) -> Column:
    return F.substring(code, 1, COUNTY_DIGITS)


def tract_geoid(code: Column | str) -> Column:
    return F.substring(code, 1, TRACT_DIGITS)


def block_group_geoid(code: Column | str) -> Column:
    return F.substring(code, 1, GROUP_DIGITS)


def geocode_to_text(code: str, digits: int) -> Column:
    """Convert a string, integer or floating-point code to a zero-padded string. Longer codes are not truncated.

    A non-integer floating-point code raises an error, because rounding it would identify a different area.
    """
    number = F.col(code).cast("double")
    error_reason = numeric_code_error(code)
    error_expr = F.raise_error(
        F.format_string(f"The code %s in {code} is %s", number, error_reason)
    )
    integer_text = F.when(
        error_reason.isNull(), number.cast("bigint").cast("string")
    ).otherwise(error_expr)
    is_fractional_type = F.typeof(code).rlike("^(double|float|decimal)")
    text = F.when(is_fractional_type, integer_text).otherwise(
        F.col(code).cast("string")
    )
    return F.when(F.length(text) < digits, F.lpad(text, digits, "0")).otherwise(text)


def numeric_code_error(code: str, digits: int = BLOCK_DIGITS) -> Column:
    """Return the reason a number is not a valid code of up to `digits` digits, or null if it is valid or null."""
    number = F.col(code).cast("double")
    return (
        F.when(F.isnan(number) | (F.abs(number) == float("inf")), "not finite")
        .when(number < 0, "negative")
        .when(number != F.rint(number), "fractional")
        .when(number >= 10**digits, "too wide")
    )


def trim_geoid(code: Column | str, digits: int) -> Column:
    """Return the last `digits` characters of a code, matching its form after being stored as a number."""
    return F.right(code, F.lit(digits))
