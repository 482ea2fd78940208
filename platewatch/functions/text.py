"""Column expressions for normalizing free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return F.coalesce(strip(text) == "", F.lit(True))


def match_key(text: Column | str) -> Column:
    """Trim and lowercase a label for comparison."""
    return F.lower(strip(text))


def name_key(text: Column | str) -> Column:
    """Trim and uppercase a name or address for comparison."""
    return F.upper(strip(text))


def loose_name_key(text: Column | str) -> Column:
    """Normalize like ``name_key``, also collapsing each run of internal whitespace to a single space."""
    return F.upper(F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")))


def business_name(
    alias: Column | str = "aka_name", legal_name: Column | str = "dba_name"
) -> Column:
    """Return the uppercased public name: the alias, even if empty, or the legal name if the alias is null."""
    return F.upper(F.coalesce(alias, legal_name))


def ascii_words(text: Column | str, min_length: int = 3) -> Column:
    """Extract lowercased runs of at least ``min_length`` ASCII letters, preserving order and duplicates."""
    # A few non-ASCII characters lowercase to ASCII letters, so replace non-ASCII with spaces first.
    ascii_only = F.regexp_replace(text, r"[^\x00-\x7f]", " ")
    return F.regexp_extract_all(
        F.lower(ascii_only), F.lit(f"[a-z]{{{min_length},}}"), 0
    )
