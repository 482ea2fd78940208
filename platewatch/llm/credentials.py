"""Detect secrets in text, including multi-part credentials that are only recognizable by proximity.

A short password, username or host is weak evidence on its own, but a secret near an identifier or an endpoint is a
usable credential. Detection uses only Spark SQL expressions. Texts are read once, and only match positions are
stored and shuffled, never the secret values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewatch.llm.corpus import read_corpus_table
from platewatch.llm.spans import build_span_report
from platewatch.sources.workspace import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialRule:
    """Rule that detects one ``kind`` of credential part as the leftmost non-overlapping matches of a Java ``pattern``.

    A match is valid if its ``value_group`` has between ``shortest`` and ``longest`` characters, inclusive. A ``weak``
    match is reported only near a match with a complementary ``role``. If ``markers`` are given, every match must
    contain one, so they act as a prefilter that skips the regex for other texts.
    """

    kind: str
    role: str | None
    pattern: str
    weak: bool = False
    value_group: int = 0
    shortest: int = 1
    longest: int = 2**31 - 1
    markers: tuple[str, ...] = ()


_ASSIGNMENT = r"""["']? *[:=] *["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_ASSIGNED_SECRET = (
    rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)"
)
_MIXED_CASE_KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])(?<![^A-Z]{40})(?<![^a-z]{40})"
_LOGIN = rf"(?i)(user_?(?:name|id)?|login|(?:client|account|app|key)_?id){_ASSIGNMENT}([A-Za-z0-9_.@-]+)"
_HOST = rf"(?i)(host(?:name)?|server|endpoint){_ASSIGNMENT}([A-Za-z0-9][A-Za-z0-9.-]++(?::[0-9]+)?)(?!://)"
_URL = r"""(?<![A-Za-z])[A-Za-z][A-Za-z0-9+]{1,15}://[^\s"'<>]*[^\s"'<>.,;)]"""
_URL_PASSWORD = r"""(?<=://)[^\s"'<>/:@]*+:([^\s"'<>/@]++)(?=@)"""

RULES = (
    CredentialRule(
        "assign",
        SECRET,
        _ASSIGNED_SECRET,
        value_group=2,
        shortest=12,
        markers=_ASSIGNMENT_OPERATORS,
    ),
    CredentialRule("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", markers=("AKIA",)),
    CredentialRule("hex", SECRET, "[0-9a-f]{16}[0-9a-f]*"),
    CredentialRule(
        "short_secret",
        SECRET,
        _ASSIGNED_SECRET,
        True,
        value_group=2,
        shortest=4,
        longest=11,
        markers=_ASSIGNMENT_OPERATORS,
    ),
    CredentialRule("secret_key", SECRET, _MIXED_CASE_KEY, True),
    CredentialRule(
        "url_secret", SECRET, _URL_PASSWORD, True, value_group=1, markers=("://",)
    ),
    CredentialRule(
        "login", IDENTIFIER, _LOGIN, True, value_group=2, markers=_ASSIGNMENT_OPERATORS
    ),
    CredentialRule(
        "host", ENDPOINT, _HOST, True, value_group=2, markers=_ASSIGNMENT_OPERATORS
    ),
    CredentialRule("url", ENDPOINT, _URL, True, markers=("://",)),
)
# A blank line or a configuration section header starts a new scope.
_SCOPE_BREAK = CredentialRule("scope", None, r"\n[ \t\r]*+(?=\n|\[[^\]\n]{1,80}\])")


def find_secrets(
    docs: DataFrame, rules: Sequence[CredentialRule] = RULES, reach: int = 300
) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans``, with spans sorted by start offset and then by rule.

    Each span holds the ``kind``, ``start`` and ``end`` of the full match, the ``value_start`` of its trailing value,
    and the roles it is ``linked_to``. A secret and an identifier or endpoint are linked to each other if they share
    a scope and are at most ``reach`` characters apart. Unlinked weak matches are dropped.

    Null and empty texts have no spans. Duplicate rows are scanned independently and never linked to each other, a null
    ``doc_id`` stays null, and other columns are ignored.
    """
    matches = F.concat(
        *(_find_rule_matches(rule, rule_index) for rule_index, rule in enumerate(rules))
    )
    with_breaks = F.when(
        F.size("matches") > 0, F.concat("matches", _find_rule_matches(_SCOPE_BREAK, -1))
    )
    scanned = materialize(
        docs.select("doc_id", "text", matches.alias("matches")).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            with_breaks.alias("matches"),
        )
    )
    parts = _locate_matches(scanned)
    links = (
        _link_nearby_parts(parts, reach)
        .groupBy("row", "rule", "start")
        .agg(F.collect_set("other_role").alias("linked_to"))
    )
    findings = parts.join(links, ["row", "rule", "start"], "left").where(
        ~F.col("weak") | F.isnotnull("linked_to")
    )
    linked_to = F.sort_array(F.coalesce("linked_to", F.array())).alias("linked_to")
    span = F.struct("kind", "start", "end", "value_start", linked_to).alias("span")
    spans = findings.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "rule", span))).alias("sorted")
    )
    return scanned.join(spans, "row", "left").select(
        "doc_id", F.coalesce("sorted.span", F.array()).alias("spans")
    )


def _find_rule_matches(rule: CredentialRule, rule_index: int) -> Column:
    """Return the rule's matches in ``text``, using a regex split to measure each one's gap from the previous match."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.value_group).alias("value"),
    )

    def build_match_struct(segment: Column, ordinal: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).cast("string").alias("role"),
            F.lit(rule.weak).alias("weak"),
            ordinal.alias("ordinal"),
            F.length(segment.gap).alias("gap"),
            F.length(segment.whole).alias("size"),
            F.length(segment.value).alias("value_size"),
            F.length(segment.value)
            .between(rule.shortest, rule.longest)
            .alias("counts"),
        )

    passes_prefilter = (
        reduce(or_, map(text.contains, rule.markers)) if rule.markers else F.lit(True)
    )
    matches = F.transform(
        F.filter(segments, lambda segment: segment.whole.isNotNull()),
        build_match_struct,
    )
    return F.when(passes_prefilter & text.rlike(rule.pattern), matches).otherwise(
        F.array()
    )


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per valid match, with its character offsets and scope index."""
    end = F.sum(F.col("gap") + F.col("size")).over(
        Window.partitionBy("row", "rule").orderBy("ordinal")
    )
    return (
        scanned.select("row", F.inline("matches"))
        .repartition("row")
        .withColumn("end", end)
        .withColumns(
            {
                "start": F.col("end") - F.col("size"),
                "value_start": F.col("end") - F.col("value_size"),
            }
        )
        .withColumn(
            "scope",
            F.count_if(F.isnull("role")).over(
                Window.partitionBy("row").orderBy("start")
            ),
        )
        .where(F.col("counts") & F.isnotnull("role"))
    )


def _link_nearby_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Range-join each part to the complementary roles within ``reach`` characters, avoiding a pairwise self-join.

    Scopes are split into bins, and each role's parts in a bin are aggregated to their minimum start and maximum end.
    A part's search window is wider than a bin, so it overlaps that range only if it overlaps an underlying part.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / (reach + 1)), F.floor(end / (reach + 1)))
        )

    bin_bounds = (
        parts.withColumn("cell", explode_bins(F.col("start"), F.col("end")))
        .groupBy("row", "scope", "cell", F.col("role").alias("other_role"))
        .agg(F.min("start").alias("first_start"), F.max("end").alias("last_end"))
    )
    window_start = F.col("start") - reach
    window_end = F.col("end") + reach
    return (
        parts.withColumn("cell", explode_bins(window_start, window_end))
        .join(bin_bounds, ["row", "scope", "cell"])
        .where(
            (F.col("first_start") <= window_end) & (F.col("last_end") >= window_start)
        )
        .where((F.col("role") == SECRET) != (F.col("other_role") == SECRET))
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's non-weak match counts by kind, and all of its spans, including linked weak matches."""
    findings = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return build_span_report(findings, [rule.kind for rule in RULES if not rule.weak])
