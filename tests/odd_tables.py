"""Small input tables full of edge cases: nulls, duplicates, ties, malformed text and boundary values.

All data is synthetic, including the deliberately corrupted CSV and JSON.
"""

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from cratehouse.schemas import CATALOG_FIELDS, FEATURES

ARTIST_NAMES = [
    *[
        "Zoë Vale",
        "ZOE VALE",
        "Zoe\u0308 Vale (Live)",
        "Vale, Zoë",
        "Zoe Vale feat. Orb",
        "Zoe Vale ft",
        "Feat Orb",
    ],
    *[
        "Orb",
        " orb ",
        "The Orb",
        "Mørk",
        "Straße",
        "A (x [y] z) B",
        "A (open",
        "A (line\nbreak)",
        "İnce",
    ],
    *[
        "東京",
        "!!!",
        "",
        None,
        "Night Featuring Day",
        "Night",
        "Nobody",
        "Sundry Acts",
        "Sundry Acts",
        "Sundry Acts",
    ],
]
TITLES = [
    "Glow",
    "glow [Remix]",
    "Tide",
    'Say "Hi", Go',
    "back\\slash\\",
    "two\nlines",
    "a\r\nb",
    " 😀 ",
    "",
    None,
]
TRACK_IDS = [
    *(f"id{number}" for number in range(220)),
    "ID1",
    " id1",
    "",
    None,
    None,
    *["hot"] * 20,
]
GENRES = ["dub", "Dub", "dub ", "folk", "folk", "jazz", "", "é", "～", "😀", None]
INVALID_NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "-inf",
    "Infinity",
    "0,5",
    "1e999",
    "1d",
    "0x10",
    "1_0",
    "\t7",
    "7\n",
    "٧",
    ".",
]
POPULARITIES = [
    "0",
    "100",
    "101",
    "-1",
    "50",
    "50",
    " 7 ",
    "12.5",
    "-0.5",
    "+9",
    "8e1",
    "3000000000",
    "-2147483648",
]
YEARS = [
    "1959",
    "1960",
    "1999",
    "2000",
    "2011.0",
    "2019.5",
    "2023",
    "0",
    "-5",
    "-2147483648",
]
DURATIONS = ["200000", "203000", "203001", "206000", "209500", "0", "-1", "2147483647"]
ISRC_CODES = [
    "XXAB12300001",
    "xx-ab1-23-00001",
    "XX AB1 23 00002",
    "XXAB12300003",
    "XXAB1230000",
    "ßAB12300001",
    "",
    None,
]
RESOURCE_IDS = [f"r{number}" for number in range(12)]
BROKEN_JSON = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "<html>",
    '{"a": ',
    "{'a': 1}",
    '{"a": 1} tail',
    '{"a": 1},"b": 2',
]
STATUSES = [200, 200, 200, 200, 200, 200, 404, 429, 500, 503, None]

# Shortly before a daylight saving transition, when some time zones skip an hour.
BASE_TIMESTAMP = datetime(2024, 3, 10, 1, 30)


def generate_input_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all ten input tables, keyed by table name."""
    rng = Random(seed)
    pick = rng.choice

    def random_number(candidates: list[str]) -> str | None:
        return pick(INVALID_NUMBERS if rng.random() < 0.08 else candidates)

    def random_timestamp() -> datetime:
        return BASE_TIMESTAMP + timedelta(
            seconds=pick([0, 0, 1, 1799.5, 3600, 3600.5, 3601, 7200])
        )

    def make_track() -> dict:
        fields = {
            name: random_number([f"{rng.random():.3f}"] * 8 + ["0", "1", "1.01", "-.1"])
            for name in CATALOG_FIELDS
        }
        text_fields = {
            "artist_name": pick(ARTIST_NAMES),
            "track_name": pick(TITLES),
            "track_id": pick(TRACK_IDS),
        }
        int_fields = {
            "popularity": random_number(POPULARITIES),
            "year": random_number(YEARS),
            "duration_ms": random_number(DURATIONS),
        }
        return (
            fields
            | text_fields
            | int_fields
            | {"genre": pick(GENRES), "mode": pick(["0", " 1", None]), "key": None}
        )

    def make_csv_line() -> str | None:
        new_track = {
            "track_id": f"new{rng.randrange(9)}",
            "artist_name": "Aaa",
            "genre": "afro",
            "year": "2024",
        }
        fields = make_track() | pick([{}, {}, new_track])
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        writer.writerow([1, *(fields[name] for name in CATALOG_FIELDS)])
        valid = buffer.getvalue().removesuffix("\r\n")
        malformed = [
            None,
            "",
            valid[:25],
            valid + ",",
            valid.replace(",", ";"),
            'x"' + valid,
            '"' + valid,
            "a\nb" + valid,
        ]
        return pick(
            [valid] * 6
            + [pick(malformed), pick(malformed), ",".join(["", *CATALOG_FIELDS])]
        )

    def make_origin() -> dict:
        location = {
            "country": pick(["XA", "XA", "XB", "xa", None, None]),
            "area": pick(["Port", "Überall", None, None]),
        }
        return {
            "mb_artist_mbid": pick([*"abcdefghijklmnopqrst", None]),
            "mb_name": pick(ARTIST_NAMES),
            **location,
        }

    def make_search_hit() -> dict:
        area = pick([None, {}, {"name": "Überall"}, {"name": "Cove"}])
        return pick(
            [
                {},
                {
                    "id": pick("abc"),
                    "name": pick(ARTIST_NAMES),
                    "country": pick(["XC", None]),
                    "area": area,
                },
            ]
        )

    def make_resolution_body() -> list | dict:
        hrefs = [
            None,
            "id3",
            "http://x/",
            "http://x/t/id1?from=/a/b",
            *(f"http://x/t/id{n}" for n in range(12)),
        ]
        items = [
            {"id": pick([*RESOURCE_IDS, "", None]), "href": pick(hrefs)}
            for _ in range(rng.randrange(6))
        ]
        return pick(
            [
                items,
                [None, {}, *items],
                {"content": items},
                {"content": items},
                {"content": None},
                {},
            ]
        )

    def make_features_body() -> dict | list:
        values = {
            name: pick([rng.random()] * 6 + [1, 1e-7, None, "0.5", True, [1]])
            for name in FEATURES
        }
        return pick(
            [
                values,
                values,
                values | {"note": {"é": None}, "reccobeats_id": 1},
                {},
                [values],
            ]
        )

    def make_request_log(
        key_column: str, keys: list, make_body, n_rows: int
    ) -> list[dict]:
        return [
            {
                "request_id": request_id,
                key_column: pick(keys),
                "fetched_at": random_timestamp(),
                "http_status": pick(STATUSES),
                "body": pick(
                    [json.dumps(make_body(), ensure_ascii=pick([True, False]))] * 4
                    + [pick(BROKEN_JSON)]
                ),
            }
            for request_id in rng.sample(range(2**40), n_rows)
        ]

    def make_poll(poll_id: int) -> dict:
        polled_at = random_timestamp() + timedelta(days=pick([-10, -9, -1, 0, 0, 1, 5]))
        received_at = polled_at + timedelta(
            hours=48, seconds=pick([-9999, -9999, 0, 1])
        )
        payload = {
            "track_id": pick([*TRACK_IDS[:25], "ID1", "gone"]),
            "popularity": pick([0, 5, 5, 100, -1, 255, None]),
        }
        return {
            "poll_id": poll_id,
            "polled_at": polled_at,
            "received_at": received_at,
            "isrc": pick(ISRC_CODES),
            **payload,
        }

    def make_catalog_entry(entry_id: int) -> dict:
        features = {
            name: pick([rng.random()] * 6 + [None, float("nan"), float("inf")])
            for name in FEATURES
        }
        names = {
            "title": pick(TITLES),
            "artists": pick([[pick(ARTIST_NAMES), "Guest"]] * 6 + [None, [], [None]]),
        }
        ids = {
            "entry_id": entry_id,
            "track_id": pick(TRACK_IDS + [None] * 200),
            "isrc": pick(ISRC_CODES + [None] * 9),
        }
        return {
            **ids,
            **names,
            **features,
            "year": pick([0, 2000, None]),
            "duration_ms": pick([203000, 206001, None]),
        }

    def make_listener_reading(reading_id: int) -> dict:
        counts = {
            "listeners": pick([0, 5, 5, 900, 2**31 - 1, -1, None]),
            "playcount": pick([0, 7, 1000, -1, None]),
        }
        names = {"artist_name": pick(ARTIST_NAMES), "track_name": pick(TITLES)}
        return {
            "reading_id": reading_id,
            "fetched_at": random_timestamp(),
            **names,
            **counts,
        }

    def make_delivery(record_id: int) -> dict:
        return {
            "record_id": record_id,
            "file_name": pick("aaaaaabcdefghijk"),
            "landed_at": random_timestamp(),
            "line": make_csv_line(),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    search_names = [name for name in ARTIST_NAMES if name is not None] + ["Stranger"]
    return {
        "raw_tracks": add_duplicates(
            [
                {"row_idx": index, **make_track()}
                for index in rng.sample(range(2**40), 400)
            ]
        ),
        "csv_deliveries": add_duplicates(
            [make_delivery(record_id) for record_id in range(120)]
        ),
        "artist_lookup": add_duplicates(
            [{"artist_name": pick(ARTIST_NAMES), **make_origin()} for _ in range(18)]
        ),
        "artist_searches": add_duplicates(
            make_request_log(
                "artist_name",
                search_names,
                lambda: {"artist-list": [make_search_hit(), make_search_hit()]},
                70,
            )
        ),
        "track_resolutions": add_duplicates(
            make_request_log(
                "track_ids", ["a", "a,b", *RESOURCE_IDS], make_resolution_body, 60
            )
        ),
        "feature_responses": add_duplicates(
            make_request_log("resource_id", RESOURCE_IDS, make_features_body, 60)
        ),
        "second_catalog": [make_catalog_entry(entry_id) for entry_id in range(150)],
        "match_reviews": [
            {
                "review_id": n,
                "entry_id": 3 * n,
                "track_id": f"id{n}",
                "same_recording": pick([True, False, None]),
            }
            for n in range(60)
        ],
        "popularity_polls": add_duplicates(
            [make_poll(poll_id) for poll_id in range(200)]
        ),
        "listener_counts": add_duplicates(
            [make_listener_reading(reading_id) for reading_id in range(150)]
        ),
    }
