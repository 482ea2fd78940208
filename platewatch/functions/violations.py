"""Parse violation text, in which items such as ``7. TITLE - Comments: text`` are delimited by ``" | "``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.functions.text import as_column, null_if_empty, strip

ITEM_SEPARATOR = " | "
COMMENT_MARKER = " - Comments:"


def violation_items(violations: Column | str = "violations") -> Column:
    """Split the text into untrimmed items, keeping empty ones. Null or empty text yields one empty item."""
    return F.split(F.coalesce(violations, F.lit("")), rf"\Q{ITEM_SEPARATOR}\E")


def item_code(item: Column | str) -> Column:
    """Parse the item's leading ASCII digits as an int, returning null if there are none or they overflow."""
    item = as_column(item)
    starts_with_digit = (item >= "0") & (item < ":")
    # The code ends before the first period, so truncate there to avoid decoding the whole item for the regex.
    return F.when(
        starts_with_digit,
        F.regexp_extract(F.substring_index(item, ".", 1), "^[0-9]+", 0).try_cast("int"),
    )


def violation_codes(items: Column | str) -> Column:
    """Extract the non-null item codes, preserving order and duplicates."""
    return F.array_compact(F.transform(items, item_code))


def code_set(codes: Column | str = "violation_num_list") -> Column:
    """Return the distinct non-null codes in ascending order."""
    return F.sort_array(F.array_except(codes, F.array(F.lit(None).cast("int"))))


def item_heading(item: Column | str) -> Column:
    """Return the item's raw code and title, without its comment."""
    return F.substring_index(item, COMMENT_MARKER, 1)


def item_title(item: Column | str) -> Column:
    """Return the trimmed text between the item's code and its comment, or null if it is empty."""
    heading = item_heading(item)
    title = F.when(item_code(item).isNull(), heading).otherwise(
        F.regexp_replace(heading, r"^[0-9]+\.?", "")
    )
    return null_if_empty(strip(title))


def item_comment(item: Column | str) -> Column:
    """Return the untrimmed text after the item's first comment marker, or null if there is no marker."""
    item = as_column(item)
    marker_pos = F.instr(item, COMMENT_MARKER)
    return F.when(marker_pos > 0, F.substr(item, marker_pos + len(COMMENT_MARKER)))
