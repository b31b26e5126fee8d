"""Synthetic edge-case dataset with frequent ties, nulls, boundary values and deliberately malformed JSON.

Values are sampled from small pools, so keys collide and every threshold is tested from both sides.
"""

import json
import random
from datetime import timedelta, timezone
from pathlib import Path

from tests.builders import arrow_table, at, epoch, write_stream_file, station

ABSENT = object()

STATIONS = [
    station("ZIMBRE"),
    station("ZIMBRE_80S_LO-FI", station_group="web", lat=47.0, lon=2.0),
    station("ZIMBREX", monitored=False),
    station("TALVREPAYS_OUEST", station_group="local", lat=46.5, lon=-0.5),
    station("TALVREPAYS_ÎLE", station_group="local", lat=-21.1, lon=55.5, network_id=2),
    station("TALVREPAYS_NULLE_PART", station_group="local", lat=47.1, network_id=2),
    station("TALVREPAYS_MUET", station_group="local", lat=47.0, lon=2.0, network_id=3),
]
STATION_IDS = [*(row["station_id"] for row in STATIONS[:-1]), "zimbre", "UNLISTED__1a"]
THEMES = [
    "arvelle",
    "arvelle/x",
    "arvelle/x/y",
    "arvelle-bis",
    "Arvelle",
    "été/soir",
    "zone/a/b",
    "🎙/live",
    "～",
]
ARTISTS = ["Ana", "ana", "Ana ", "Bo", "Cé", "Dag", "", None]
TEXTS = [
    None,
    "",
    "%{title}",
    " %{title}",
    "L’ÉTÉ d'Ana-Bo: été, étés !",
    "ana bo <b>cœur</b>\nde la 🎙 2026",
    "Ana ana Bo bo de Ana",
    "de la",
    "…",
]


class EdgeCaseGenerator:
    """Generates rows for each input table from a single seeded random number generator."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def some(self, values, max_count: int) -> list:
        return self.random.choices(values, k=self.random.randint(0, max_count))

    def loose(self, **fields):
        """Return ``fields`` with random keys dropped or set to null, or occasionally a null or empty object."""
        corrupted = {
            key: self.pick(*[value] * 10, None, ABSENT) for key, value in fields.items()
        }
        return self.pick(
            *[{key: value for key, value in corrupted.items() if value is not ABSENT}]
            * 16,
            None,
            {},
        )

    def as_text(self, value) -> str | None:
        text = json.dumps(
            value, ensure_ascii=self.pick(True, False), indent=self.pick(None, None, 2)
        )
        return self.pick(
            *[text] * 50,
            None,
            "",
            " ",
            text[:-1],
            f"{text} x",
            text + text,
            f"[{text}]",
            "7",
            "{'a': 1}",
        )

    def answer(self, **data) -> str | None:
        body = self.loose(data=self.loose(**data))
        return self.as_text(
            {**(body or {}), "errors": self.pick(None, [])}
            if self.random.random() < 0.05
            else body
        )

    def status(self) -> int | None:
        return self.pick(*[200] * 12, 399, 400, 429, 503, None)

    def taxonomies(self):
        def make_node():
            return self.loose(
                id=self.pick("1", "2", "3"),
                path=self.pick(*THEMES, ""),
                type=self.pick("theme", "tag"),
            )

        return self.loose(
            edges=[self.loose(node=make_node()) for _ in range(self.pick(0, 2, 5))]
        )

    def step(self):
        text = self.pick(*TEXTS)
        podcast = self.loose(id="p", url="audio", playerUrl="player", duration=60)
        show = self.loose(id="s", title=text)
        diffusion = self.loose(
            id="e",
            title=text,
            standFirst=text,
            show=show,
            taxonomiesConnection=self.taxonomies(),
            podcastEpisode=podcast,
        )
        track = self.loose(
            id="t",
            title=text,
            albumTitle=text,
            mainArtists=self.pick(self.some(ARTISTS, 3), "[Bo]"),
        )
        content = self.pick(
            {"title": text},
            {"track": track},
            {"diffusion": diffusion},
            {"diffusion": {"unknown": None}, "track": track},
        )
        start = self.pick(0, epoch(-300), epoch())
        end = self.pick(0, epoch(-300), epoch(), epoch(300))
        return self.loose(
            id=self.pick("a", "b", "", "%{id}"), start=start, end=end, **content
        )

    def document(self) -> dict:
        day = self.pick(*[0] * 8, *range(-11, 4))
        snapshot_time = at(
            self.pick(
                0, 299.999999, 300, 900, 1200, 1200.000001, 2100, 2100.5, 43199.5, 43200
            ),
            days=day,
        )
        start = self.pick(
            None,
            *(at(offset, days=day) for offset in (-14401, -7200, -600, 0, 1200, 43200)),
        )
        end = (start or snapshot_time) + timedelta(
            seconds=self.pick(-60, 0, 600, 1200, 3600, 30 * 3600)
        )
        content_type = self.pick("show", "show", "music", "music", "blank")
        show = {
            "id": self.pick(None, "", *(f"e{i}" for i in range(12))),
            "title": self.pick(*TEXTS),
            "description": self.pick(*TEXTS),
            "show_id": self.pick(None, *(f"s{i}" for i in range(150))),
            "show_title": self.pick(*TEXTS),
        }
        track = {
            "id": self.pick(None, "", "t"),
            "title": self.pick(*TEXTS),
            "artists": self.pick(None, self.some(ARTISTS, 4)),
        }
        return {
            "step_id": self.pick(None, "", "a", "B"),
            "station_id": self.pick(*STATION_IDS),
            "station_name": "Name",
            "snapshot_time": snapshot_time,
            "broadcast_start": start,
            "broadcast_end": self.pick(end, end, end, None),
            "content_type": content_type,
            "is_local_station": self.pick(True, False),
            "geo_location": self.pick(
                None,
                {"lat": 46.5, "lon": -0.5},
                {"lat": 47.0, "lon": 0.0},
                {"lat": 1.0},
            ),
            "current_show": (
                self.pick(show, show, show, None)
                if content_type == "show"
                else self.pick(show, *[None] * 20)
            ),
            "podcast_episode": self.pick(
                None,
                {
                    "id": self.pick(None, "p", "q", "P"),
                    "duration": self.pick(None, 7, 90),
                },
            ),
            "current_track": (
                self.pick(track, track, track, None)
                if content_type == "music"
                else self.pick(track, *[None] * 20)
            ),
            "blank_title": self.pick(None, "Filler"),
            "themes": (
                self.some(THEMES, 3)
                if content_type == "show"
                else self.pick(["alone"], *[[]] * 30)
            ),
            "has_podcast": self.pick(True, False),
            "is_current": self.pick(True, False),
        }

    def arrival(self, document: dict):
        return document["snapshot_time"] + timedelta(
            seconds=self.pick(-1, 0, 0, 0.5, 600, 600.000001, 86400)
        )

    def snapshot(self, seq: int) -> dict:
        document = self.document()
        return {"seq": seq, "received_at": self.arrival(document), **document}

    def message(self, offset: int) -> dict:
        document = self.document()
        received_at = self.arrival(document)
        for field in ("snapshot_time", "broadcast_start", "broadcast_end"):
            if timestamp := document[field]:
                offset_iso = timestamp.astimezone(
                    timezone(timedelta(hours=-9.5))
                ).isoformat()
                utc_iso = timestamp.isoformat().replace("+00:00", "Z")
                document[field] = self.pick(
                    *[timestamp.isoformat()] * 20,
                    offset_iso,
                    utc_iso,
                    "2026-02-30T10:00:00Z",
                    "2026",
                    "now",
                )
        if document["current_show"]:
            document["current_show"]["has_podcast"] = self.pick(
                None, True, False, "true", "TRUE", "yes"
            )
        if track := document["current_track"]:
            track["artists"] = self.pick(track["artists"], "Bo", '["Bo"]', "")
            track["year"] = self.pick(
                None,
                1999,
                12345,
                -5,
                1999.0,
                1999.5,
                "0999",
                "12345",
                " 1999",
                "n/a",
                True,
            )
            track |= {
                field: self.pick(None, None, *TEXTS)
                for field in ("musical_group_name", "album_title", "label")
            }
        text = self.as_text(self.loose(**document, message="relayed"))
        return {
            "msg_offset": offset,
            "msg_key": self.pick(None, "a", "A"),
            "msg_value": text,
            "received_at": received_at,
        }

    def response(self, response_id: int) -> dict:
        return {
            "response_id": response_id,
            "cycle_id": self.random.randrange(40),
            "network_id": self.pick(1, 2, 3, 4),
            "station_id": self.pick(*STATION_IDS),
            "fetched_at": at(self.pick(-300, 0, 0.5, 0.000001, 7200, 43200)),
            "http_status": self.status(),
            "body": self.answer(grid=[self.step() for _ in range(self.pick(0, 1, 5))]),
        }

    def page(self, page_id: int) -> dict:
        node = self.loose(steps=[self.step() for _ in range(self.pick(0, 3))])
        return {
            "page_id": page_id,
            "station_id": self.pick(*STATION_IDS),
            "range_start": at(self.pick(0, 1, 2)),
            "range_end": at(self.pick(*[60] * 20, 61)),
            "fetched_at": at(self.pick(0, 1)),
            "after_cursor": self.pick(None, "", "a", "b"),
            "body": self.answer(
                paginatedGrid=self.loose(cursor=self.pick("", "a", "b", "c"), node=node)
            ),
        }

    def catalog_response(self, fetch_id: int) -> dict:
        def make_entity(**fields):
            return self.loose(
                id=self.pick(*"abcdefghijklmN", ""),
                title=self.pick(*TEXTS),
                liveStream="live",
                **fields,
            )

        def make_episode():
            published = self.pick("0", "-5", "100", "100", "1e3", "1.5", " 7", "")
            return self.loose(
                node=make_entity(
                    published_date=published,
                    podcastEpisode=self.loose(url="u", duration=5),
                )
            )

        payloads = {
            "brands": [make_entity(), make_entity(), make_entity()],
            "brand": make_entity(
                localRadios=[make_entity(), make_entity()],
                webRadios=[make_entity(description="web")],
            ),
            "showByUrl": make_entity(
                podcast=self.loose(rss="r", itunes="i"),
                taxonomiesConnection=self.taxonomies(),
            ),
            "diffusionsOfShowByUrl": self.loose(
                edges=[make_episode() for _ in range(8)]
            ),
            "taxonomies": self.taxonomies(),
        }
        return {
            "fetch_id": fetch_id,
            "query_name": self.pick(*payloads),
            "query_arg": self.pick(None, "one", "two"),
            "fetched_at": at(self.pick(0, 1)),
            "http_status": self.status(),
            "body": self.answer(**payloads),
        }

    def request(self, request_id: int) -> dict:
        end = at(self.pick(-7200, 0, 1200, 4800, 86400))
        start = self.pick(
            None,
            *(end - timedelta(seconds=span) for span in (-1, 0, 600, 86399.5, 86400)),
        )
        return {
            "request_id": request_id,
            "station_id": self.pick(*STATION_IDS),
            "range_start": start,
            "range_end": end,
        }

    def with_copies(self, row_factory, count: int) -> list[dict]:
        rows = [
            row_factory(row_id)
            for row_id in self.random.sample(range(10 * count), count)
        ]
        return self.random.sample(
            rows + self.random.choices(rows, k=count // 10), count + count // 10
        )


def write_edge_case_data(output_dir: Path, seed: int = 1) -> None:
    """Write all input tables to ``output_dir``, with two Parquet files per table."""
    generator = EdgeCaseGenerator(seed)
    brand_rules = [
        (3, "ZIMBRE", "Zimbre"),
        (2, "ZIMBREX", "Zimbrex"),
        (9, "TALVREPAYS", "Talvre Pays"),
        (4, "ZIMBRE_", "Late"),
    ]
    lexicon = [
        ("de", None, True),
        ("la", 1, True),
        ("l", None, True),
        ("ete", 2, False),
        ("bo", -2, False),
        ("b", 0, False),
    ]
    names = [
        "Ana Bo",
        " ana  BÔ",
        "Ana",
        "Ana Ana Bo",
        "Bo de Ana",
        "?",
        "Nobody Here",
        "Étés Ana",
    ]
    searches = ["été", "ANA bo ana", "de la", "", "cœur (b+)*", "2026 missing"]
    tables = {
        "snapshots": generator.with_copies(generator.snapshot, 2000),
        "topic_messages": generator.with_copies(generator.message, 1000),
        "grid_responses": generator.with_copies(generator.response, 600),
        "grid_pages": generator.with_copies(generator.page, 400),
        "catalog_responses": generator.with_copies(generator.catalog_response, 200),
        "grid_requests": [generator.request(i) for i in range(100)],
        "stations": STATIONS,
        "known_episodes": [
            {"podcast_id": "p"},
            {"podcast_id": "p"},
            {"podcast_id": "gone", "registered_at": at()},
        ],
        "brand_rules": [
            dict(zip(("rule_no", "id_prefix", "brand"), rule)) for rule in brand_rules
        ],
        "lexicon": [
            dict(zip(("word", "polarity", "is_stop"), entry)) for entry in lexicon
        ],
        "personalities": [
            {"person_id": i, "full_name": name} for i, name in enumerate(names)
        ],
        "saved_searches": [
            {"search_id": i, "query_text": text} for i, text in enumerate(searches)
        ],
        "note_searches": [
            {"search_id": i, "query_text": text} for i, text in enumerate(searches)
        ],
        "episode_notes": [
            {
                "note_id": i,
                "episode_no": i % 41,
                "revised_at": at(days=i % 2 - 9),
                "received_at": at(days=i % 3 - 5.5),
                "title": [*names, None][i % 9],
                "description": [*searches, None][i % 7],
            }
            for i in (*range(200), *range(50))
        ],
    }
    for name, rows in tables.items():
        for chunk in (rows[::2], rows[1::2]):
            write_stream_file(output_dir / f"{name}.parquet", arrow_table(name, chunk))
