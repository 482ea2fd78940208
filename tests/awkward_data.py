"""Small input tables that cover the edge cases their schemas allow.

All data is synthetic, and much of it is deliberately malformed: nulls in nullable fields, unusual whitespace,
invalid JSON and CSV, coordinates at the poles and the antimeridian, and skewed keys (one id, license, name and ZIP
each account for a third of the rows).
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta, timezone
from random import Random

from platewatch.schemas import PUBLISHED_COLUMNS

_NAMES = [
    None,
    "",
    " ",
    "NA",
    "JOE'S",
    'THE "BEST", INC',
    "BIG CHAINS",
    "BIG  CHAIN",
    "\u2003BIG CHIAN",
    "食堂 ONE",
]
_NAMES += ["食堂 ONE 🍜", "Straße Café", "STRASSE CAFÉ", "A\\B", "TWO\r\nLINES", "#1"]
_ADDRESSES = [
    None,
    "",
    "\t",
    "1 MAIN ST",
    "1 MAIN ST ",
    "1  main\u00a0st",
    *(f"{n} OAK AVE" for n in range(12)),
]
_CITIES = [
    None,
    "",
    "velmora",
    " VELMORA\u3000",
    "VELMROA",
    "Oxel Gale",
    "QUARM",
    "Saint Orrevin",
    "nowhere",
    "Q",
]
_FACILITIES = [
    None,
    "",
    "Restaurant",
    "\tDollar Store-",
    "STEAK HOUSE",
    "Children's\nServices",
    "children\rservices",
]
_TYPES = [
    None,
    "",
    " ",
    "canvass",
    " Canvass\u00a0",
    "Canvas",
    "License",
    *(f"Task Force {n}" for n in range(9)),
]
_RESULTS = [
    None,
    "",
    " FAIL\u2028",
    "fail",
    "pass ",
    "Pass w/ Conditions",
    "No Entry",
    "Not Ready",
    "Out of Business",
]
_NUMBERS = [
    None,
    "",
    "0",
    "0.0",
    "-0.4",
    "012",
    " 12",
    "12.7",
    "1.2e1",
    "+5",
    "-7.9",
    "NaN",
    "1-2",
    "9" * 24,
    "１２",
]
_TIMES = [
    None,
    "",
    "2020-01-05",
    "2020-02-30T00:00:00.000",
    "2020-01-05T24:00:00.0",
    "2020-01-05T00:00:00.1234567",
]
_TIMES += [
    "2020-01-05T23:59:59.1",
    "9999-12-31T00:00:00.000",
    "2020-01-05T00:00:00.000\n",
]
_VIOLATION_ENTRIES = [
    "",
    " ",
    "07. FLOORS",
    "7. FLOORS - Comments: WET floor, wet WALL",
    "7. OLD FLOORS - Comments:",
    "2ND NOTE",
]
_VIOLATION_ENTRIES += [
    " 5. SPACED",
    "3. A|B - Comments: naïve \u212aELVIN - Comments: again",
]
_VIOLATION_ENTRIES += ["99999999999. HUGE", "１２. WIDE", "4."]
_VIOLATION_ENTRIES += [
    "8. 'QUOTED' \"TWICE\" \\x41\t- Comments: two\r\nlines\u00a0",
    "no code - Comments: dusty shelf",
]
_COORDINATES = [
    (None, None),
    (40.0, None),
    (None, -89.0),
    (0.0, 0.0),
    (0.0, 5.0),
    (-89.3, 40.2),
    (95.0, 10.0),
    (90.0, 0.0),
]
_COORDINATES += [
    (89.9995, 120.0),
    (10.0, 179.9995),
    (10.0, -179.9995),
    (-0.001, -0.001),
]
_ZIPS = [None, "", "9914", "09914", "123456", "69401", "69402", "All"]
_CITY_NAMES = [
    "Velmora",
    "Oxel Vale",
    "Oxel Dale",
    "Quarn",
    "Saint Orrévin",
    "VELMORA",
    " ",
]
_START_TIME = datetime(2020, 1, 1, tzinfo=timezone.utc)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    return {
        "raw_inspections": [
            {
                "source_seq": seq,
                "received_at": _START_TIME + timedelta(hours=rng.randrange(2500)),
                **_generate_raw_record(rng),
            }
            for seq in rng.sample(range(5000), 600)
        ],
        "published_inspections": [
            _generate_inspection(rng, inspection_id)
            for inspection_id in rng.sample(range(900), 600)
        ],
        "handoff_records": [
            (seq, _generate_csv_record(rng)) for seq in rng.sample(range(900), 300)
        ],
        "feed_pages": _generate_responses(rng),
        "address_geocodes": _generate_geocodes(rng),
        "address_zips": [
            (rng.choice(_ADDRESSES), rng.choice([*_ZIPS, "69401\n"])) for _ in range(60)
        ],
        "city_vocabulary": list(enumerate(_CITY_NAMES)),
        "zip_centroids": [
            ("69466", 40.001, -89.001),
            ("69400", 40.001, -89.001),
            ("09914", 40.02, -89.01),
            ("69401", None, -89.0),
            ("99999", 10.0, 179.0),
            ("99998", 10.0, -178.0),
        ],
        "dashboard_filters": [
            (
                1,
                date(2012, 1, 1),
                "All",
                ["Pass", "Fail", "Fail", None],
                "Highest",
                5,
                3,
            ),
            (2, date(2012, 1, 1), "All", [], "Lowest", 1, 20),
            (3, date(2023, 6, 1), "69466", ["Fail"], "Lowest", 2, 4),
            (4, date(2011, 1, 1), "9914", ["Pass"], "other", 0, 3),
            (5, date(2099, 1, 1), "All", ["Pass"], "Highest", 1, 3),
        ],
        "geocoder_attempts": _generate_geocoder_attempts(rng),
    }


def _pick_with_bias(
    rng: Random, default: object, alternatives: list, probability: float = 1 / 3
) -> object:
    return default if rng.random() < probability else rng.choice(alternatives)


def _generate_shared_fields(rng: Random) -> dict:
    return {
        "dba_name": _pick_with_bias(rng, "BIG CHAIN", _NAMES),
        "aka_name": _pick_with_bias(rng, None, [*_NAMES, "L" * 256]),
        "facility_type": rng.choice(_FACILITIES),
        "risk": _pick_with_bias(
            rng, "Risk 1 (High)", [None, "", "risk 1 (high) ", "Risk 2 (Medium)"], 0.8
        ),
        "address": _pick_with_bias(rng, "1 MAIN ST", _ADDRESSES),
        "inspection_type": _pick_with_bias(rng, "Canvass", _TYPES),
        "results": _pick_with_bias(rng, rng.choice(["Pass", "Fail"]), _RESULTS, 0.6),
    }


def _generate_raw_record(rng: Random) -> dict:
    day = date(2020, 1, 1) + timedelta(days=rng.randrange(60))
    return {
        **_generate_shared_fields(rng),
        "inspection_id": _pick_with_bias(
            rng, "77", [str(rng.randrange(700))] * 60 + _NUMBERS
        ),
        "license_": _pick_with_bias(rng, "500", _NUMBERS, 0.7),
        "city": _pick_with_bias(rng, "Velmora", _CITIES, 0.6),
        "state": _pick_with_bias(rng, "IL", [None, "il", "IL ", "IN"], 0.9),
        "zip": _pick_with_bias(rng, "069401", _NUMBERS, 0.7),
        "inspection_date": _pick_with_bias(rng, f"{day}T00:00:00.000", _TIMES, 0.7),
        "violations": _pick_with_bias(
            rng,
            None,
            [
                " | ".join(rng.choices(_VIOLATION_ENTRIES, k=rng.randrange(4))),
                " | | 5 | ",
            ],
        ),
        "latitude": _pick_with_bias(rng, "40.25", _NUMBERS),
        "longitude": _pick_with_bias(rng, "-89.25", _NUMBERS),
    }


def _generate_inspection(rng: Random, inspection_id: int) -> dict:
    nearby_point = (40 + rng.randrange(12) / 700, -89 - rng.randrange(12) / 500)
    latitude, longitude = _pick_with_bias(rng, nearby_point, _COORDINATES, 0.7)
    day = date(2022, 10, 1) + timedelta(days=10 * rng.randrange(100))
    return {
        **_generate_shared_fields(rng),
        "inspection_id": inspection_id,
        "license_": _pick_with_bias(
            rng, 500, [None] * 9 + [0] * 5 + list(range(-1, 120))
        ),
        "city": "Velmora",
        "state": "IL",
        "zip": _pick_with_bias(rng, "69466", _ZIPS),
        "inspection_date": _pick_with_bias(
            rng, day, [None, date(2012, 1, 1), date(2012, 1, 2), date(2024, 2, 29)], 0.7
        ),
        "latitude": latitude,
        "longitude": longitude,
        "violations": rng.choice(
            [None, *_VIOLATION_ENTRIES, "ends with\r", "\nstarts"]
        ),
        "facility_type_clean": rng.choice([None, "", "restaurant", "school"]),
        "violations_list": rng.choices([None, *_VIOLATION_ENTRIES], k=rng.randrange(4)),
        "violation_num_list": rng.choices(
            [None, -1, 0, 3, 7, 7, 41, 2**31 - 1], k=rng.randrange(6)
        ),
    }


def _generate_csv_record(rng: Random) -> str:
    row = _generate_inspection(rng, _pick_with_bias(rng, 77, list(range(1000))))
    row["violations_list"] = repr(
        [item for item in row["violations_list"] if item is not None]
    )
    row["violation_num_list"] = repr(
        [f"{code:02d}" for code in row["violation_num_list"] if code is not None]
    )
    corruptions = [
        {"inspection_id": rng.choice(_NUMBERS)},
        {"license_": rng.choice(_NUMBERS)},
        {"latitude": rng.choice(_NUMBERS)},
        {"inspection_date": rng.choice(["2021-02-29", "2021-2-3", "2021-02-03 "])},
        {"state": "ILL"},
        {
            "violations_list": rng.choice(
                [None, "nan", "['cut", "['a'] more", "['a' 'b']"]
            )
        },
        {
            "violation_num_list": rng.choice(
                [None, "nan", "['3', 'x']", "['3'", "['2147483648']"]
            )
        },
    ]
    row.update(_pick_with_bias(rng, {}, corruptions, 0.6))
    fields = [row[name] for name in PUBLISHED_COLUMNS]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        _pick_with_bias(rng, fields, [fields[:-1], [*fields, None], []], 0.9)
    )
    return buffer.getvalue().removesuffix("\r\n")


def _generate_responses(rng: Random) -> list[tuple]:
    def make_page(size: int) -> tuple[int, str]:
        records = [
            {
                name: value
                for name, value in _generate_raw_record(rng).items()
                if rng.random() < 0.97
            }
            for _ in range(size)
        ]
        for record in records[1:3]:
            extra_value = rng.choice([1, -2.5, True, None, [1], {"a": None}, "1"])
            record[rng.choice(["Zip", "a.b", ":@extra"])] = extra_value
        records[4:5] = [{}] * len(records[4:5])
        return 200, json.dumps(
            records, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )

    failures = [
        (None, None),
        (500, "[]"),
        (200, None),
        (200, ""),
        (200, "{}"),
        (200, "[{}"),
        (200, "[{}] []"),
    ]
    failures += [
        (200, "[null]"),
        (200, "[{}, 1]"),
        (200, "[[]]"),
        (200, "[{'a': 1}]"),
        (200, "null"),
        make_page(11),
    ]
    responses_by_feed = {
        1: {
            **{offset: [make_page(10)] for offset in range(0, 500, 10)},
            500: [make_page(3)],
            510: [make_page(10)],
        },
        2: {
            0: [*failures, make_page(10), make_page(10)],
            10: [make_page(0), make_page(4)],
        },
        3: {
            0: [make_page(10)],
            10: [make_page(10)],
            20: [make_page(10)],
            30: failures,
            40: [make_page(2)],
        },
        4: {0: [make_page(10)], 5: [make_page(10)], 20: [make_page(1)]},
        5: {10: [make_page(10)], 10**15: [make_page(1)]},
        6: {0: [make_page(0)]},
    }
    attempts = [
        (feed, offset, _START_TIME, *response)
        for feed, pages in responses_by_feed.items()
        for offset, page_responses in pages.items()
        for response in page_responses
    ]
    return rng.sample(
        [(seq, *attempt) for seq, attempt in enumerate(attempts)], len(attempts)
    )


def _generate_geocodes(rng: Random) -> list[tuple]:
    def make_features(*candidates: list | None) -> list[dict]:
        return [
            {"relevance": index / 10, "coordinates": candidate}
            for index, candidate in enumerate(candidates)
        ]

    invalid_features = [
        None,
        [],
        [None],
        make_features(None),
        make_features([-89.0]),
        make_features([None, 40.0], [-89.0, 40.0]),
    ]
    return [
        (
            f"{address}, Velmora, IL {zip_code}",
            _pick_with_bias(
                rng,
                make_features([-89.5, 40.5, 9.0], [1.0, 2.0]),
                invalid_features,
                0.5,
            ),
        )
        for address in _ADDRESSES[1:-3]
        for zip_code in ("", "69401", "69466")
    ]


def _generate_geocoder_attempts(rng: Random) -> list[tuple]:
    def make_body(*geometries: dict | None) -> str:
        return json.dumps(
            {
                "query": [1],
                "features": [
                    {"relevance": 1, "geometry": geometry} for geometry in geometries
                ],
            }
        )

    valid = make_body({"coordinates": [-88, 41.25, 7]}, {"coordinates": [1, 2]})
    edge_cases = [
        make_body(),
        make_body(None),
        make_body({"coordinates": [-88.5]}),
        make_body({"coordinates": ["1", 2]}),
    ]
    malformed = [
        valid[:-1],
        f"{valid} junk",
        f'{valid},"x":1',
        "",
        "{}",
        '{"features":{}}',
        f'{{"in":{valid}}}',
        f"[{valid}]",
    ]
    alternatives = [
        (None, None),
        (503, valid),
        *((200, body) for body in edge_cases + malformed),
    ]
    keys = [
        f"{address}, Velmora, IL {zip_code}"
        for address in _ADDRESSES
        for zip_code in ("", "69401", "69466", "9914")
    ]
    requested_keys = rng.choices(keys, k=4 * len(keys))
    return [
        (seq, key, *_pick_with_bias(rng, (200, valid), alternatives, 0.25))
        for seq, key in enumerate(requested_keys)
    ]
