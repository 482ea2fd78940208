"""Column expressions for classifying inspection results and computing rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.functions.text import as_column, match_key

# Result values for inspections where the business was found, exactly as they appear in the source.
OUTCOMES = ("Pass", "Fail", "Pass w/ Conditions", "Not Ready", "No Entry")


def result_key(results: Column | str = "results") -> Column:
    """Trim and lowercase the result. Nearly all values are canonical and skip the expensive trim."""
    return F.when(as_column(results).isin(*OUTCOMES), F.lower(results)).otherwise(
        match_key(results)
    )


def is_failure(results: Column | str = "results") -> Column:
    """Return whether the result is a failure, ignoring case and surrounding whitespace. Never null."""
    return result_key(results).eqNullSafe("fail")


def is_pass(results: Column | str = "results") -> Column:
    """Return whether the result is a pass or conditional pass, ignoring case and surrounding whitespace. Never null."""
    return F.coalesce(
        result_key(results).isin("pass", "pass w/ conditions"), F.lit(False)
    )


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even by scaling in double precision, matching NumPy and pandas: 0.125 rounds to 0.12."""
    scale = 10**digits
    return F.rint(value * scale) / scale


def rounded_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio rounded to two decimal places."""
    return round_half_even(F.try_divide(numerator, denominator), 2)


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the percentage rounded to one decimal place."""
    return round_half_even(F.try_divide(numerator, denominator) * 100, 1)
