"""Column expressions for postal codes, addresses and coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.functions.text import as_column

EARTH_RADIUS_M = 6_371_000.0
ZIP_WIDTH = 5


def pad_zip(zip_code: Column | str = "zip") -> Column:
    """Restore a stored ZIP code's leading zeros. Unlike a plain ``lpad``, this does not truncate longer values."""
    return F.lpad(zip_code, F.greatest(F.length(zip_code), F.lit(ZIP_WIDTH)), "0")


def address_key(
    address: Column | str = "address",
    city: Column | str = "city",
    state: Column | str = "state",
    zip_code: Column | str = "zip",
) -> Column:
    """Build the geocoder query ``address, city, state zip``. Returns null if any field other than the ZIP is null."""
    return F.concat(
        address,
        F.lit(", "),
        city,
        F.lit(", "),
        state,
        F.lit(" "),
        F.coalesce(zip_code, F.lit("")),
    )


def has_missing_coordinates(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Return whether either coordinate is null."""
    return F.isnull(latitude) | F.isnull(longitude)


def has_valid_coordinates(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Return whether the coordinates are in range and are not the placeholder (0, 0)."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def grid_cell(coordinate: Column | str, cells_per_degree: int) -> Column:
    """Return the index of the grid row or column containing the coordinate."""
    return F.floor(as_column(coordinate) * cells_per_degree).cast("int")


def point(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Build a struct with ``latitude`` and ``longitude`` fields."""
    return F.struct(
        as_column(latitude).alias("latitude"), as_column(longitude).alias("longitude")
    )


def great_circle_m(start: Column, end: Column) -> Column:
    """Return the haversine distance in metres between two structs with ``latitude`` and ``longitude`` fields."""
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    return (
        2 * EARTH_RADIUS_M * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def cartesian_m(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> dict[str, Column]:
    """Convert to geocentric ``x``, ``y`` and ``z`` in metres, avoiding edge cases at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_M * F.sin(lat_rad),
    }
