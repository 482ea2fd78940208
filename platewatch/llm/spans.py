"""Build reports from detected ``spans``, each with a ``kind``, ``start`` and ``end``.

Offsets are 0-based and measured in code points; ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def build_span_report(docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's span count per base kind, a SHA-256 digest of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )
