"""Tests for geocoding, using a fake service, token and responses with no network access."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest

from platewatch.plans.cleaning import run_cleaning
from platewatch.plans.geocoding import geocode_unresolved, find_unresolved_addresses
from platewatch.plans.refresh import refresh
from platewatch.sources.feeds import RecordedPageSource
from platewatch.sources.geocoder import GeocoderUnavailable, GeoJsonGeocoder
from platewatch.sources.remote import RequestPolicy
from platewatch.sources.stored import StoredTable
from tests.support import published, raw, make_raw_rows, table, collect_sorted_tuples

URL = "https://geocoder.test/{query}?token=made-up"
MATCH_RESPONSE = json.dumps(
    {"features": [{"relevance": 1, "geometry": {"coordinates": [-89, 40.5]}}]}
)
FAST_POLICY = RequestPolicy(
    tasks=2, requests_per_second=1e6, attempts=2, backoff_seconds=0
)


class FakeGeocoder:
    """Returns a canned response based on the street name and logs each requested street."""

    def __init__(self, log: Path):
        self.log = log

    def __call__(self, url: str) -> tuple[int, str | None]:
        street = unquote(urlsplit(url).path[1:]).partition(",")[0]
        with self.log.open("a") as log:
            log.write(f"{street}\n")
        if street.startswith("DOWN") or (
            street == "FLAKY" and self.streets().count(street) == 1
        ):
            return 429, None
        return 200, '{"features": []}' if street == "NOWHERE" else MATCH_RESPONSE

    def streets(self) -> list[str]:
        return sorted(self.log.read_text().splitlines())


def key(street: str) -> str:
    return f"{street}, Velmora, IL 69401"


def test_geocode_unresolved_deduplicates_addresses_and_merges_results(spark, tmp_path):
    streets = ["1/2 NEW #3"] * 50 + [
        "KNOWN",
        "FLAKY",
        "NOWHERE",
        "DOWN",
        "DOWN AGAIN",
        None,
    ]
    null_latitude_rows = [{"address": street, "latitude": None} for street in streets]
    inspections = published(spark, {"address": "COMPLETE"}, *null_latitude_rows)
    geocodes = StoredTable(spark, str(tmp_path / "geocodes"))
    service = FakeGeocoder(tmp_path / "log")
    cached = {
        "KNOWN": [{"relevance": 1.0, "coordinates": [1.0, 2.0]}],
        "FLAKY": None,
        "DOWN AGAIN": [],
    }
    geocodes.replace(
        table(
            spark,
            "address_geocodes",
            [(key(street), matches) for street, matches in cached.items()],
        )
    )

    results = geocode_unresolved(
        inspections, geocodes, GeoJsonGeocoder(URL, service), FAST_POLICY
    )

    assert collect_sorted_tuples(results) == [
        (key("1/2 NEW #3"), "never_asked", 50, 1, "resolved", 40.5, -89.0),
        (key("DOWN AGAIN"), "no_match", 1, 2, "error", None, None),
        (key("DOWN"), "never_asked", 1, 2, "error", None, None),
        (key("FLAKY"), "error", 1, 2, "resolved", 40.5, -89.0),
        (key("NOWHERE"), "never_asked", 1, 1, "no_match", None, None),
    ]
    assert service.streets() == [
        "1/2 NEW #3",
        "DOWN",
        "DOWN",
        "DOWN AGAIN",
        "DOWN AGAIN",
        "FLAKY",
        "FLAKY",
        "NOWHERE",
    ]
    assert collect_sorted_tuples(
        find_unresolved_addresses(inspections, geocodes.read()), "address_key", "status"
    ) == [
        (key("DOWN AGAIN"), "no_match"),
        (key("DOWN"), "error"),
        (key("NOWHERE"), "no_match"),
    ]


def test_refresh_caches_geocodes_and_retries_only_failed_lookups(spark, tmp_path):
    records = make_raw_rows(
        {"address": street, "latitude": None}
        for street in ["NEW", "KNOWN", "NOWHERE", "DOWN"]
    )
    page = (
        1,
        1,
        0,
        datetime(2020, 1, 1, tzinfo=timezone.utc),
        200,
        json.dumps(records, default=str),
    )
    source = RecordedPageSource(table(spark, "feed_pages", [page]))
    service = FakeGeocoder(tmp_path / "log")
    vocabulary = table(spark, "city_vocabulary", [(1, "Velmora")])
    geocodes = table(
        spark,
        "address_geocodes",
        [(key("KNOWN"), [{"relevance": 1.0, "coordinates": [1.0, 2.0]}])],
    )
    geocoder_kwargs = {
        "geocoder": GeoJsonGeocoder(URL, service),
        "geocoder_policy": FAST_POLICY,
    }

    for _ in range(2):
        inspections = refresh(
            source, vocabulary, geocodes, str(tmp_path / "out"), 10, **geocoder_kwargs
        )
        assert collect_sorted_tuples(
            inspections, "address", "latitude", "longitude"
        ) == [
            ("DOWN", None, None),
            ("KNOWN", 2.0, 1.0),
            ("NEW", 40.5, -89.0),
            ("NOWHERE", None, None),
        ]
    assert service.streets() == [*["DOWN"] * 4, "NEW", "NOWHERE"]


def test_cleaning_geocodes_only_valid_deduplicated_rows_missing_coordinates(
    any_scale, tmp_path
):
    records = raw(
        any_scale,
        {"address": "NEW", "latitude": "0", "longitude": "0"},
        {"inspection_id": "1", "address": "LATER COPY", "latitude": None},
        {"address": "NEW", "longitude": "NaN"},
        {"inspection_id": "3"},
        {"address": "KNOWN", "latitude": None},
        {"address": "DOWN", "latitude": None},
        {"address": None, "longitude": None},
        {"address": "DROPPED", "latitude": None, "license_": "0"},
    )
    vocabulary = table(any_scale, "city_vocabulary", [(1, "Velmora")])
    service = FakeGeocoder(tmp_path / "log")
    geocodes = table(
        any_scale,
        "address_geocodes",
        [(key("KNOWN"), [{"relevance": 1.0, "coordinates": [1.0, 2.0]}])],
    )
    geocoder_kwargs = {"geocoder": GeoJsonGeocoder(URL, service), "policy": FAST_POLICY}

    cleaned = run_cleaning(
        records, vocabulary, geocodes, str(tmp_path / "out"), **geocoder_kwargs
    )

    assert collect_sorted_tuples(
        cleaned, "inspection_id", "latitude", "longitude", "coordinate_source"
    ) == [
        (1, 0.0, 0.0, "own"),
        (3, 40.5, -89.0, "live"),
        (5, 2.0, 1.0, "stored"),
        (6, None, None, "missing"),
        (7, None, None, "missing"),
    ]
    assert service.streets() == ["DOWN", "DOWN", "NEW"]


@pytest.mark.parametrize(
    ("answer", "error"),
    [
        ((401, None), PermissionError),
        ((None, None), GeocoderUnavailable),
        ((200, "<html>"), GeocoderUnavailable),
    ],
)
def test_auth_errors_are_fatal_and_other_errors_are_retryable(answer, error):
    geocoder = GeoJsonGeocoder(URL, lambda url: answer)
    with pytest.raises(error) as exc_info:
        geocoder("1 TEST ST")
    assert "made-up" not in f"{exc_info.value} {geocoder}"
