"""Labels and categories for free-text facility types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.functions.text import match_key

# (category, regex) pairs, in order of precedence.
FACILITY_RULES = (
    ("restaurant", "restaurant|restu"),
    ("daycare", "daycare|after school|children.*services|1023|combo"),
    ("school", "school|cafeteria|university|college"),
    ("grocery store", "grocery|taqueria|butcher"),
    ("bakery", "bakery|pastry"),
    ("coffee shop", "coffee|tea|cafe"),
    ("ice cream", "ice cream|paleteria|frozen dessert|gelato"),
    ("tavern/bar", "tavern|bar|liquor|lounge"),
    ("mobile vendor", "mobile|push cart|vending machine"),
    ("church", "chur"),
    ("event/catering", "banquet|cater|event|venue"),
    ("shared kitchen", "shared kitchen|commissary"),
    ("healthcare", "hospital|nursing|rehab|senior|care"),
    ("retail store", "convenience|dollar|store|retail"),
    ("fitness", "gym|fitness|health club|nutrition"),
)


def facility_label(facility_type: Column | str = "facility_type") -> Column:
    """Lowercase and trim the facility type, then replace each hyphen, underscore and slash with a space."""
    return F.regexp_replace(match_key(facility_type), "[-_/]", " ")


def facility_category(
    facility_type: Column | str = "facility_type",
    rules: Sequence[tuple[str, str]] = FACILITY_RULES,
) -> Column:
    """Return the first category whose pattern matches anywhere in the lowercased facility type.

    Patterns have no word boundaries, so "steak house" matches ``tea`` and is classified as a coffee shop. Null types
    map to ``unknown`` and unmatched types to ``other``.
    """
    text = F.lower(facility_type)
    # The (?d) flag makes line feed the only line terminator, so a dot matches any other character.
    categories = [
        F.when(text.rlike(f"(?d){pattern}"), category) for category, pattern in rules
    ]
    return F.coalesce(F.when(text.isNull(), "unknown"), *categories, F.lit("other"))
