"""Entity resolution: business name variants, license successions at an address, and establishments across licenses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.outcomes import is_failure
from platewatch.functions.text import is_blank, loose_name_key, name_key, null_if_empty
from platewatch.operators.components import connected_components
from platewatch.operators.fuzzy import DEFAULT_THRESHOLD, find_similar_pairs
from platewatch.operators.lookups import join_lookup, join_aggregate
from platewatch.operators.sequences import with_window_columns
from platewatch.plans.licenses import LICENSE_KEY, VISIT_ORDER, visits
from platewatch.schemas import PRIMARY_KEY
from platewatch.sources.tables import read_published
from platewatch.sources.workspace import checkpoint


def find_name_variants(
    inspections: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find pairs of similar business names under the same license, with the inspection count for each name."""
    named = inspections.where(F.isnotnull("license_") & F.isnotnull("dba_name"))
    name_counts = named.groupBy("license_", "dba_name").count()
    names = name_counts.groupBy("license_", name_key("dba_name").alias("text")).agg(
        F.sum("count").alias("inspections")
    )
    pairs = find_similar_pairs(names.where(F.col("text") != ""), LICENSE_KEY, threshold)
    return pairs.withColumnsRenamed({"text_a": "name_a", "text_b": "name_b"}).select(
        "license_", "name_a", "name_b", "score", "inspections_a", "inspections_b"
    )


def find_license_successions(inspections: DataFrame) -> DataFrame:
    """Pair each license with its predecessor at an address and flag whether the predecessor's last inspection failed."""
    address_cols = ["address", "zip"]
    with_address = inspections.where(F.isnotnull("zip") & ~is_blank("address"))
    tenancies = checkpoint(
        visits(
            with_address,
            loose_name_key("address").alias("address"),
            "zip",
            is_failure().alias("failed"),
        )
        .groupBy(*address_cols, "license_")
        .agg(
            F.min("inspection_date").alias("first_date"),
            F.max(F.struct(*VISIT_ORDER, "failed")).alias("last"),
        )
    )
    lag_exprs = {"previous": F.struct("license_", "last")}
    with_previous = with_window_columns(
        tenancies, address_cols, ["first_date", "license_"], before=lag_exprs
    )
    return with_previous.where(F.isnotnull("previous")).select(
        *address_cols,
        "license_",
        "first_date",
        F.col("last.inspection_date").alias("last_date"),
        F.col("previous.license_").alias("previous_license"),
        F.datediff("first_date", "previous.last.inspection_date").alias("gap_days"),
        F.col("previous.last.failed").alias("previous_ended_failing"),
    )


def establishments(inspections: DataFrame) -> DataFrame:
    """Map each inspection to an establishment id, with that establishment's inspection and license counts.

    Inspections belong to the same establishment if they share a license, or a name, address and ZIP, directly or
    transitively. The graph has one node per license, or per name/address/ZIP variant without a license, identified
    by its lowest inspection id. Nodes that share a ``place`` key link only to the lowest of them, which avoids
    large cliques.
    """
    # Struct equality treats null fields as equal, so the struct works as a null-safe join key.
    keyed = inspections.select(
        PRIMARY_KEY,
        F.struct("license_", "dba_name", "address", "zip").alias("spelling"),
    )
    variants = checkpoint(
        keyed.groupBy("spelling")
        .agg(F.min(PRIMARY_KEY).alias("first_id"), F.count("*").alias("rows"))
        .withColumns(
            {
                "license_": F.nullif("spelling.license_", F.lit(0)),
                "place": _establishment_key(F.col("spelling")),
            }
        )
    ).where(F.isnotnull("license_") | F.isnotnull("place"))
    licenses = variants.groupBy("license_").agg(F.min("first_id").alias("node"))
    nodes = join_aggregate(variants, licenses, LICENSE_KEY, "left").withColumn(
        "node", F.coalesce("node", "first_id")
    )

    places = nodes.groupBy("place").agg(
        F.min("node").alias("b"), F.max("node").alias("highest")
    )
    shared_places = places.where(F.col("b") < F.col("highest")).drop("highest")
    components = connected_components(
        join_aggregate(
            nodes.select("place", F.col("node").alias("a")), shared_places, ["place"]
        )
    )
    labelled = checkpoint(
        join_lookup(nodes.drop("place"), components, ["node"]).withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    totals = labelled.groupBy("component").agg(
        F.min("node").alias("establishment_id"),
        F.sum("rows").alias("inspections"),
        F.count_if(
            F.isnotnull("license_") & (F.col("first_id") == F.col("node"))
        ).alias("licenses"),
    )
    membership = join_aggregate(
        labelled.select("spelling", "component"), totals, ["component"]
    ).drop("component")
    return join_lookup(keyed, membership, ["spelling"], spread=[PRIMARY_KEY]).select(
        PRIMARY_KEY,
        F.coalesce("establishment_id", PRIMARY_KEY).alias("establishment_id"),
        F.coalesce("inspections", F.lit(1)).alias("inspections"),
        F.coalesce("licenses", F.lit(0)).alias("licenses"),
    )


def _establishment_key(variant: Column) -> Column:
    """Build a tab-delimited key from name, address and ZIP, or null if any is blank.

    The delimiter is safe because normalised names and addresses contain no tabs.
    """
    name, address = (
        null_if_empty(loose_name_key(variant[field]))
        for field in ("dba_name", "address")
    )
    return F.concat(
        name,
        F.lit("\t"),
        address,
        F.lit("\t"),
        F.when(~is_blank(variant["zip"]), variant["zip"]),
    )


def business_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names under the same license, which appear as separate businesses in the ranking.

    Returns one row per license and name pair with a similarity of at least 80, with each name's inspection count.
    """
    return find_name_variants(read_published(spark, data_dir))


def address_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """List successive licenses at each address, flagging those whose predecessor failed its last inspection.

    Returns one row per license that followed another at an address. A short gap after a failure may indicate the
    same business reopening under a new license.
    """
    return find_license_successions(read_published(spark, data_dir))


def resolve_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a single id to each establishment across license, address and name changes.

    Returns one row per inspection, with its establishment's inspection and license counts. Each establishment is
    identified by its lowest inspection id.
    """
    return establishments(read_published(spark, data_dir))
