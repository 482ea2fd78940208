"""Strict parsers for numbers and dates. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.functions.text import as_column

_PLAIN_INTEGER = r"^[0-9]{1,18}\z"
_NUMBER = r"^ *([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))? *\z"
_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,6}"
_MICROSECONDS_PER_DAY = 86_400_000_000
_MAX_INT = 2**31 - 1


def parse_integer(text: Column | str) -> Column:
    """Parse a decimal number and truncate toward zero: ``012``, `` 12``, ``12.7`` and ``1.2e1`` all return 12.

    The exponent is applied by shifting the decimal point in the string, so ids of up to 64 bits lose no precision.
    """
    text = as_column(text)
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(text, _NUMBER, group) for group in (1, 2, 3, 4)
    )
    shift = F.when(exponent != "", exponent.cast("double")).otherwise(0)
    num_int_digits = F.least(
        F.greatest(F.length(int_part) + shift, F.lit(0)), F.lit(_MAX_INT)
    ).cast("int")
    # Twenty zeros make any non-zero number overflow a bigint, so larger exponents need no extra padding.
    digits = F.substring(
        F.concat(int_part, frac_part, F.lit("0" * 20)), 1, num_int_digits
    )
    return F.when(text.rlike(_PLAIN_INTEGER), text.cast("bigint")).when(
        text.rlike(_NUMBER), F.concat(sign, F.lit("0"), digits).try_cast("bigint")
    )


def parse_double(text: Column | str) -> Column:
    """Parse a decimal number, rejecting ``NaN``, ``Infinity`` and the other special formats that a cast accepts."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_zip(text: Column | str) -> Column:
    """Parse a ZIP code into the published table's format: an integer string without leading zeros."""
    return parse_integer(text).cast("string")


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    text = as_column(text)
    return F.when(text.rlike(_DATE + r"\z"), text.try_cast("date"))


def parse_timestamp_day(text: Column | str) -> Column:
    """Parse the date from a valid ``yyyy-MM-ddTHH:mm:ss.f`` timestamp with one to six fractional digits."""
    text = as_column(text)
    return F.when(
        text.rlike(_DATE + _TIME + r"\z"), F.substring(text, 1, 10).try_cast("date")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROSECONDS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROSECONDS_PER_DAY).cast("int"))
