"""Geocode addresses by calling a remote service from the executors or replaying recorded responses."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.json_pages import parse_json_strict
from platewatch.schemas import TABLE_COLUMNS, to_ddl
from platewatch.sources.remote import RateLimiter, RequestPolicy, http_get
from platewatch.sources.workspace import materialize

_FEATURE_TYPE = pa.struct(
    {"relevance": pa.float64(), "coordinates": pa.list_(pa.float64())}
)
_RESPONSE_SCHEMA = pa.schema(
    {
        "address_key": pa.string(),
        "features": pa.list_(_FEATURE_TYPE),
        "attempts": pa.int32(),
    }
)


class GeocoderUnavailable(Exception):
    """Raised when a geocoding request fails and may be retried."""


@dataclass(frozen=True)
class GeoJsonGeocoder:
    """Client for a geocoding service that responds to GET requests with a GeoJSON feature collection.

    ``url_template`` contains a ``{query}`` placeholder for the address, plus any required access token.
    """

    url_template: str = field(repr=False)
    get: Callable[[str], tuple[int | None, str | None]] = http_get

    def __call__(self, address_key: str) -> list[dict]:
        status, body = self.get(
            self.url_template.replace("{query}", quote(address_key, safe=""))
        )
        if status in (401, 403):
            raise PermissionError(
                f"The geocoder refused the credentials with status {status}"
            )
        if status != 200:
            raise GeocoderUnavailable(f"status {status}")
        try:
            return [
                {
                    "relevance": feature.get("relevance"),
                    "coordinates": (feature.get("geometry") or {}).get("coordinates"),
                }
                for feature in json.loads(body)["features"]
            ]
        except (ValueError, KeyError, TypeError, AttributeError) as error:
            raise GeocoderUnavailable("the answer is no feature collection") from error


class RecordedGeocoder:
    """Replays recorded responses: the nth request for an address gets its nth row, ordered by ``attempt_id``."""

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def answers(self, addresses_df: DataFrame, max_attempts: int) -> DataFrame:
        """Return the first successful response per address within ``max_attempts``. Unrecorded requests count as failed."""

        def parse_feature(feature_json: Column) -> Column:
            coordinates = F.from_json(
                feature_json, "geometry struct<coordinates: array<variant>>"
            )["geometry"]["coordinates"]
            return F.struct(
                F.from_json(feature_json, "relevance double")["relevance"].alias(
                    "relevance"
                ),
                F.transform(
                    coordinates, lambda value: F.to_json(value).try_cast("double")
                ).alias("coordinates"),
            )

        attempt_number = F.row_number().over(
            Window.partitionBy("address_key").orderBy("attempt_id")
        )
        attempts_df = self.responses.join(
            addresses_df, "address_key", "left_semi"
        ).withColumn("attempts", attempt_number)
        feature_collection = parse_json_strict(
            F.when(F.col("http_status") == 200, F.col("body")),
            "struct<features: array<string>>",
        )
        parsed_df = attempts_df.where(F.col("attempts") <= max_attempts).withColumn(
            "texts", feature_collection["features"]
        )
        successful_attempt = F.when(F.isnotnull("texts"), F.col("attempts"))
        first_success_df = parsed_df.groupBy("address_key").agg(
            F.min_by("texts", successful_attempt).alias("texts"),
            F.min(successful_attempt).alias("attempts"),
        )
        results_df = addresses_df.join(first_success_df, "address_key", "left").fillna(
            max_attempts, ["attempts"]
        )
        return results_df.select(
            "address_key",
            F.transform("texts", parse_feature).alias("features"),
            "attempts",
        )


# A live geocoder takes an address key and returns its candidates, best first, each with a ``relevance`` and its
# ``coordinates`` as longitude and latitude. It raises ``GeocoderUnavailable`` on retryable failures.
Geocoder = Callable[[str], list[dict]] | RecordedGeocoder


def fetch_geocodes(
    addresses_df: DataFrame, geocoder: Geocoder, policy: RequestPolicy = RequestPolicy()
) -> DataFrame:
    """Fetch the ``features`` for each ``address_key``, or null if all ``attempts`` failed.

    Results are materialized eagerly so that downstream steps and retries do not repeat the requests.
    """
    if isinstance(geocoder, RecordedGeocoder):
        return materialize(
            geocoder.answers(addresses_df.select("address_key"), policy.attempts)
        )

    def geocode_with_retries(address_key: str, rate_limiter: RateLimiter) -> dict:
        for attempt in rate_limiter.attempts():
            try:
                return {
                    "address_key": address_key,
                    "features": geocoder(address_key),
                    "attempts": attempt + 1,
                }
            except GeocoderUnavailable:
                continue
        return {
            "address_key": address_key,
            "features": None,
            "attempts": policy.attempts,
        }

    def geocode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rate_limiter = RateLimiter(policy)
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    geocode_with_retries(key, rate_limiter)
                    for key in batch["address_key"].to_pylist()
                ],
                _RESPONSE_SCHEMA,
            )

    schema = to_ddl({**TABLE_COLUMNS["address_geocodes"], "attempts": "int"})
    return materialize(
        addresses_df.select("address_key")
        .repartition(policy.tasks)
        .mapInArrow(geocode_partition, schema)
    )
