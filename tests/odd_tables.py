"""Small random tables of edge cases: nulls, duplicates, ties, window boundaries and malformed responses.

All data is synthetic, including the corrupted response bodies.
"""

import random
from datetime import datetime, timedelta, timezone

from songpost.schemas import (
    CERTAINTY_GRADES,
    MEASURE_COLUMNS,
    SPECIES_DETAIL_COLUMNS,
    SPECIES_NAME_COLUMNS,
)
from songpost.sources.responses import GRADE_FIELDS, MEASURE_FIELDS, SPECIES_FIELDS
from tests.builders import ago, response

STATIONS = [1, 1, 1, 2, 3, 4]
SPECIES = [
    None,
    "",
    " 2",
    "02",
    "2",
    "2",
    "2",
    "10",
    "10",
    "é",
    "Z",
    "a",
    "\U0001f426",
    "～",
]
TEXTS = [None, "", " ", "Reed Warbler", "reed WARBLER", "Wren", "Ärger's MAP"]
TEXTS += ["\U0001f426" * 151, "～", 'a%s\n"b"', "x" * 150]
MALFORMED_BODIES = [None, "", "null", "[]", "<html>"]
MALFORMED_BODIES += [
    '{"data":',
    '{"data":null}',
    '{"data":{}} x',
    '{"data":{},"errors":null}',
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-05-09",
    "2025-05-09T10:00:00",
    "2025-02-30T10:00:00Z",
    " 2025-05-09T10:00:00Z",
]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, options):
        return self.random.choice(options)

    def some(self, factory, max_length: int) -> list | None:
        """Return None or a list of up to `max_length` generated elements, any of which may be None."""
        length = self.random.randint(-1, max_length)
        return (
            None
            if length < 0
            else [
                factory() if self.random.random() < 0.9 else None for _ in range(length)
            ]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return self.random.sample(rows + rows[::7], len(rows) + len(rows[::7]))

    def time(self) -> datetime:
        days = self.pick([0, 1, 2, 3, 7, 7, 8, 30, 30, 31, 61, 130, 365, 365, 366])
        return ago(
            days=days,
            seconds=self.pick([0, 0, 1e-6, -1e-6, 0.5, 3600, 3600.5, 43_200, 43_201]),
        )

    def time_text(self) -> str | None:
        if self.random.random() < 0.15:
            return self.pick(INVALID_TIMESTAMPS)
        zone = timezone(timedelta(minutes=self.pick([0, -300, 345, 780])))
        return (
            (self.time() + timedelta(days=self.pick([0, 0, 1])))
            .astimezone(zone)
            .isoformat()
            .replace("+00:00", "Z")
        )

    def number(self) -> float | None:
        return self.pick([None, 0.0, -0.25, 0.5, 2.5, 12.0, 55.55, 1013.0])

    def species_id(self) -> str | None:
        return (
            self.pick(SPECIES)
            if self.random.random() < 0.75
            else str(self.random.randrange(100, 400))
        )

    def detection(self, detection_id: str) -> dict:
        station = self.pick(STATIONS)
        return {
            "detection_id": detection_id,
            "station_id": station,
            "detected_at": self.time() - timedelta(days=7 * (station == 3)),
            "species_id": self.species_id(),
            **{
                name: self.pick(TEXTS)
                for name in (*SPECIES_NAME_COLUMNS, *SPECIES_DETAIL_COLUMNS)
            },
            **{name: self.number() for name in ("confidence", "probability", "score")},
            "certainty": self.pick([*CERTAINTY_GRADES, None, "unknown", "Unlikely"]),
        }

    def detections(self) -> list[dict]:
        versions = {(str(self.random.randrange(400)), self.time()) for _ in range(700)}
        return self.with_copies(
            [
                self.detection(detection_id) | {"ingested_at": ingested_at}
                for detection_id, ingested_at in sorted(versions)
            ]
        )

    def legacy_detections(self) -> list[dict]:
        return self.with_copies(
            [self.detection(str(detection_id)) for detection_id in range(370, 430)]
        )

    def sensor_readings(self) -> list[dict]:
        versions = sorted(
            {(self.pick([1, 1, 2, 3, 6]), self.time(), self.time()) for _ in range(200)}
        )
        rows = [
            {
                "station_id": station,
                "read_at": read_at - timedelta(days=station - 1),
                "ingested_at": ingested_at,
            }
            | {name: self.number() for name in MEASURE_COLUMNS}
            | {"aqi": 5.0, "voc": -1.0}
            | (
                {"temperature": 0.1, "barometric_pressure": None}
                if station == 2
                else {}
            )
            for station, read_at, ingested_at in versions
        ]
        return self.with_copies(rows)

    def species_meta(self) -> list[dict]:
        text_columns = (*SPECIES_NAME_COLUMNS, *SPECIES_DETAIL_COLUMNS)
        ids = ["", "2", "10", "é", "unheard", *map(str, range(100, 130))]
        return [
            {"species_id": species_id}
            | {name: self.pick(TEXTS) for name in text_columns}
            for species_id in ids
        ]

    def species_probabilities(self) -> list[dict]:
        fetch_times = {1: ago(days=7), 2: ago(days=7, seconds=-1), 6: ago(days=40)}
        rows = [
            {
                "station_id": station,
                "species_id": self.species_id(),
                "week_no": self.pick([0, 4, 13, 17, 18, 51, 52]),
            }
            | {
                "common_name": self.pick([*TEXTS, self.species_id()]),
                "probability": self.number(),
                "fetched_at": fetched_at,
            }
            for station, fetched_at in fetch_times.items()
            for _ in range(250)
        ]
        return self.with_copies(rows)

    def station_overviews(self) -> list[dict]:
        zones = [
            "America/New_York",
            "Asia/Kathmandu",
            "+02:00",
            "europe/berlin",
            "",
            None,
        ]
        return [
            {
                "station_id": station,
                "time_zone": zones[(station - 1) % len(zones)],
                "coords": self.pick(
                    [
                        None,
                        {"lat": None, "lon": 3.0},
                        {"lat": -33.0, "lon": 151.0},
                        {"lat": 95.0},
                    ]
                ),
                "counts": self.pick([None, {"detections": 7}]),
                "earliest_detection_at": self.time_text(),
                "latest_detection_at": self.time_text(),
                "weather": self.pick([None, *[self.weather()] * 3]),
                "sensor": self.pick(
                    [
                        None,
                        *[{"temperature": self.number(), "humidity": self.number()}]
                        * 3,
                    ]
                ),
            }
            for station in (1, 2, 3, 5, *range(10, 50))
        ]

    def weather(self) -> dict:
        description = self.pick([None, "", "rain/SNOW", "o'clock  éclair 2nd"])
        kelvin = self.pick([None, 273.0, 275.65, 1500.0])
        return {"temp_k": kelvin, "humidity": self.number(), "description": description}

    def payload(self, kind: str):
        def make_species() -> dict:
            return {field: self.pick(TEXTS) for field in SPECIES_FIELDS.values()}

        def make_species_count() -> dict:
            return {
                "speciesId": self.species_id(),
                "species": self.pick([None, make_species(), make_species()]),
                "count": 3,
            }

        def make_reading() -> dict:
            timestamp_field = {"timestamp": self.time_text()}
            return timestamp_field | {
                field: self.pick([None, 7, 0.5]) for field in MEASURE_FIELDS.values()
            }

        def make_detection() -> dict:
            detection_id = str(self.random.randrange(380, 410))
            node = make_species_count() | {"id": self.pick([None, *[detection_id] * 9])}
            return node | {"timestamp": self.time_text(), "score": self.number()}

        def make_daily_counts() -> dict:
            date = self.pick(
                [
                    None,
                    "2025-02-30",
                    "2025-5-9",
                    "2025-05-09",
                    "2025-05-09",
                    "2025-05-03",
                    "2025-05-04",
                ]
            )
            return {
                "date": date,
                "total": self.pick([None, 4]),
                "counts": self.some(make_species_count, 2),
            }

        def make_hourly_counts() -> dict:
            keys = [None, "6.5", 6, 0.5, "n/a"]
            return make_species_count() | {
                "bins": self.some(lambda: {"count": 1, "key": self.pick(keys)}, 4)
            }

        def make_top_species() -> dict:
            return make_species_count() | {
                "breakdown": self.pick([None, {self.pick([*GRADE_FIELDS.values()]): 2}])
            }

        page_info = {
            "pageInfo": self.pick(
                [None, {"hasNextPage": False}, *[{"hasNextPage": True}] * 3]
            )
        }
        overview = {"name": self.pick(TEXTS), "latestDetectionAt": self.time_text()}
        overview |= {"sensors": {"environment": make_reading()}}
        return {
            "detections": page_info | {"nodes": self.some(make_detection, 12)},
            "environment": page_info | {"nodes": self.some(make_reading, 8)},
            "species": self.some(
                lambda: make_species() | {"id": self.pick([self.species_id(), 123])}, 12
            ),
            "top_species": self.some(make_top_species, 2),
            "daily_counts": self.some(make_daily_counts, 6),
            "time_of_day": self.some(make_hourly_counts, 3),
            "probabilities": self.some(
                lambda: make_species_count() | {"weeks": self.some(self.number, 5)}, 3
            ),
            "overview": self.pick(
                [
                    None,
                    {},
                    overview,
                    overview | {"weather": {"temp": 280}, "coords": {"lat": 1}},
                ]
            ),
        }[kind]

    def raw_pages(self) -> list[dict]:
        kinds = [
            "species",
            "top_species",
            "daily_counts",
            "time_of_day",
            "probabilities",
            "overview",
        ]
        rows = []
        for fetch_id, kind in enumerate(
            kinds * 10 + ["detections", "environment"] * 20
        ):
            fetch = {
                "fetch_id": fetch_id,
                "kind": kind,
                "station_id": self.pick([1, 2, 3, 5, 6]),
            }
            for page_no in self.random.sample(
                [1, 2, 3, 400, 1000, 1001], self.random.randint(1, 4)
            ):
                body = (
                    self.pick(MALFORMED_BODIES)
                    if self.random.random() < 0.12
                    else response(kind, self.payload(kind))
                )
                rows.append(
                    fetch
                    | {
                        "page_no": page_no,
                        "fetched_at": ago(hours=self.pick([1, 2, 200])),
                        "body": body,
                    }
                )
        return self.with_copies(rows)

    def occurrences(self) -> list[dict]:
        rows = [
            {
                "occurrence_id": occurrence_id,
                "genus_name": self.pick([None, "", "Rana", "Rana", "rana"]),
            }
            | {
                name: self.pick(TEXTS)
                for name in ("species_name", "family_name", "event_date")
            }
            | {
                "decimal_longitude": self.pick(
                    [None, -180.0, 180.0, 180.5, 0.0, -0.1, 0.5, 1.4, 2.0]
                )
            }
            | {
                "decimal_latitude": self.pick(
                    [None, -90.0, 90.0, -91.0, 0.0, 0.49, -0.6, 1.5]
                )
            }
            for occurrence_id in range(150)
        ]
        return self.with_copies(rows)

    def catalog_entries(self) -> list[dict]:
        return [
            {
                "entry_id": index * 7 % 101,
                "listing": self.pick(["posts", "posts", "projects", "Projects", ""]),
                "folder": self.pick(
                    ["", "plain", "a_b_c", "x_c", "ends_", 'é \U0001f426_"q"']
                ),
                **{
                    name: self.pick(TEXTS)
                    for name in ("title", "author", "description")
                },
                "published_on": self.pick([None, self.time().date()]),
                "aliases": self.some(
                    lambda: self.pick(
                        ["", "../old/", "/c", "./../../../up", "here", "..x"]
                    ),
                    2,
                ),
                "categories": self.some(lambda: self.pick(["", "R", "r", " R"]), 4),
            }
            for index in range(100)
        ]

    def courses(self) -> list[dict]:
        text_columns = ("title", "university", "teaching_role", "course_number", "url")
        return [
            {"course_id": course_id, "listing": "2024 courses"}
            | {name: self.pick(TEXTS) for name in text_columns}
            | {
                "semesters": self.some(
                    lambda: {
                        "semester_name": self.pick(TEXTS),
                        "url": self.pick(TEXTS),
                    },
                    3,
                )
            }
            for course_id in range(40)
        ]
