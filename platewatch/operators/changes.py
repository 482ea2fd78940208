"""Merging and comparing two versions of a table that has a unique key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.labels import all_labels
from platewatch.operators.lookups import fits_broadcast
from platewatch.sources.workspace import checkpoint, materialize


def upsert(
    table: DataFrame, batch: DataFrame, key: str, place: str | None = None
) -> DataFrame:
    """The table with each batch row added, or put whole in the place of the row with its key.

    ``origin`` tells whether a row was ``inserted``, ``replaced`` or ``kept``. Each side meets only the other's keys,
    and if the batch's are few enough to broadcast, no row of the table is shuffled.

    Stored rows may bring their ``place``, a column with their ``file`` and their ``number`` in it. One bit per row is
    then broadcast instead of the keys, so that whole rows stay where they are for far larger batches too.
    """
    if place:
        if (in_place := _upsert_in_place(table, batch, key, place)) is not None:
            return in_place
        table = table.drop(place)
    batch_keys = checkpoint(batch.select(key))
    table_keys = table.select(key, F.lit("replaced").alias("origin"))
    if fits_broadcast(batch_keys):
        batch_keys = F.broadcast(batch_keys)
        # The table cannot share more keys with the batch than the batch has.
        table_keys = F.broadcast(table_keys.join(batch_keys, key, "left_semi"))
    kept = table.join(batch_keys, key, "left_anti").withColumn("origin", F.lit("kept"))
    merged = (
        batch.select(*table.columns)
        .join(table_keys, key, "left")
        .fillna("inserted", ["origin"])
    )
    return kept.unionByName(merged).select(*table.columns, "origin")


def _upsert_in_place(
    table: DataFrame, batch: DataFrame, key: str, place: str
) -> DataFrame | None:
    """Join only keys and places, and mark the rows that share a key by bitmaps. None if those cannot serve."""
    pairs = table.select(key, F.col(place).alias("_old")).join(
        batch.select(key, F.col(place).alias("_new")), key
    )
    pairs = materialize(pairs.drop(key))
    old_bits = _bitmap(pairs, "_old")
    new_bits = _bitmap(pairs, "_new")
    # A bit cannot tell that a batch row meets several rows of the table.
    met_once = pairs.count() == (
        new_bits.agg(F.sum(F.bit_count("_bits"))).first()[0] or 0
    )
    if not (met_once and fits_broadcast(old_bits) and fits_broadcast(new_bits)):
        return None
    kept = (
        _mark(table, old_bits, place)
        .where(~F.col("_is_marked"))
        .withColumn("origin", F.lit("kept"))
    )
    origin = F.when(F.col("_is_marked"), "replaced").otherwise("inserted")
    merged = _mark(batch.select(*table.columns), new_bits, place).withColumn(
        "origin", origin
    )
    return kept.unionByName(merged).drop(place, "_is_marked")


def _bit_address(place: str) -> dict[str, Column]:
    """Each 64 consecutive rows of a ``_file`` share a ``_word``, in which every row has its ``_bit``."""
    number = F.col(place)["number"]
    return {
        "_file": F.col(place)["file"],
        "_word": F.shiftright(number, 6),
        "_bit": (number % 64).cast("int"),
    }


def _bitmap(rows: DataFrame, place: str) -> DataFrame:
    """The places of the rows, as the ``_bits`` of each word that has any."""
    bits = F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")
    return checkpoint(
        rows.withColumns(_bit_address(place)).groupBy("_file", "_word").agg(bits)
    )


def _mark(rows: DataFrame, bitmap: DataFrame, place: str) -> DataFrame:
    """Add ``_is_marked``: whether the bitmap holds the row's place."""
    worded = rows.withColumns(_bit_address(place)).join(
        F.broadcast(bitmap), ["_file", "_word"], "left"
    )
    return worded.select(
        *rows.columns,
        (F.getbit(F.coalesce("_bits", F.lit(0)), "_bit") == 1).alias("_is_marked"),
    )


def differences(
    old: DataFrame, new: DataFrame, key: str, shown: Sequence[str] = ()
) -> DataFrame:
    """The keys whose ``change`` is ``added``, ``removed`` or ``changed``, with the ``changed_columns``.

    Each column to be ``shown`` comes twice, as ``old_`` and ``new_``. Removed rows are found from those and the key
    alone, and whole rows are compared only for the keys that both versions have.
    """
    new_keys = checkpoint(new.select(key))
    new_keys = F.broadcast(new_keys) if fits_broadcast(new_keys) else new_keys
    compared = [name for name in old.columns if name != key]
    values = F.struct(*compared)
    none = F.array().cast("array<string>")
    shared = old.join(new_keys, key, "left_semi").select(key, values.alias("old"))
    versions = new.select(key, values.alias("new")).join(shared, key, "left")
    differs = {
        name: ~F.col("old")[name].eqNullSafe(F.col("new")[name]) for name in compared
    }
    added_or_changed = versions.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        key,
        F.when(F.isnull("old"), "added").otherwise("changed").alias("change"),
        F.when(F.isnull("old"), none)
        .otherwise(all_labels(differs))
        .alias("changed_columns"),
        *(
            F.col(version)[name].alias(f"{version}_{name}")
            for name in shown
            for version in ("old", "new")
        ),
    )
    removed = old.select(
        key, *(F.col(name).alias(f"old_{name}") for name in shown)
    ).join(new_keys, key, "left_anti")
    removed = removed.withColumns({"change": F.lit("removed"), "changed_columns": none})
    return added_or_changed.unionByName(removed, allowMissingColumns=True)
