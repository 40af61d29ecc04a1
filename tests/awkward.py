"""Generate a small random dataset dense in edge cases: ties, duplicates, missing values and malformed records.

All content, including the deliberately malformed JSON, is synthetic test data.
"""

from __future__ import annotations

import itertools
import json
from datetime import timedelta
from random import Random

from tests.support import (
    at,
    make_channel,
    make_playlist_item,
    make_search_result,
    page,
    make_playlist,
)
from vidmetrics.schemas import API_CALL_SCHEMA, ENDPOINTS

VIDEO_IDS = [f"v{number}" for number in range(24)] + [
    "V1",
    "v1 ",
    "é",
    "\U0001f3ac",
    "ｖ",
]
STORED_VIDEO_IDS = VIDEO_IDS[::2] + ["v1"]
CHANNEL_IDS = ["cA", "cB", "cC", "ca", "ALL", "cD"]
PLAYLIST_IDS = [f"p{number}" for number in range(9)]
UPLOADS_PLAYLIST_IDS = ["uA", "uB", "uC"]
TITLES = [
    "",
    "Plain",
    "plain ",
    'A "quote"\nand\ttab #Tag #tag#two',
    "é #é #é_1 # x",
    "Видео #ТЕГ 7",
    "\\",
]
PLAYLIST_NAMES = [None, "", "Clips", "clips"]
PUBLISH_TIMES = [
    "2023-12-31 23:59:59.5",
    "2024-01-01 01:00",
    "2024-01-02 12:00",
    "2024-01-02 12:15",
    "2024-01-03 01:00",
]
FETCH_TIMES = [
    "2024-01-28 12:00",
    "2024-01-28 23:30",
    "2024-01-29 00:30",
    "2024-01-29 00:30:00.000001",
    "2024-01-30 11:00",
]
VALID_TIMESTAMPS = [
    "2024-01-03T01:00:00Z",
    "2024-01-03T06:30:00+05:30",
    "2024-01-29T12:00:00.000001Z",
    "2024-01-29T11:59:59Z",
    "2020-02-29T23:00:00-08:00",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30T00:00:00Z",
    "2024-01-29 12:00:00Z",
    "2024-01-29T12:00:00",
    "2024-01-29T12:00:00Z\n",
]
VALID_DURATIONS = [None, "", "PT1M", "P1W2DT3H4M5,9S", "P0D"]
INVALID_DURATIONS = ["P1M", "P1DT", "PT1.5M", "P99999999999999999W"]
VALID_COUNTS = [None, "0", "5", "007", "3000000000"]
INVALID_COUNTS = ["", "-1", " 5", "1.0", "٣", "9223372036854775808"]
FAILED_RESPONSES = [(None, None), (503, "{}"), (200, "{")]


class EdgeCaseGenerator(Random):
    def mostly(
        self, common_values: list, rare_values: list, rare_probability: float = 0.05
    ):
        return self.choice(
            rare_values if self.random() < rare_probability else common_values
        )

    def with_copies(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + [
            record for record in records if self.random() < 0.15
        ]
        return self.sample(with_duplicates, len(with_duplicates))

    def snapshot(self, video_id: str, day: int) -> dict:
        date = at("2024-01-01") + timedelta(days=day)
        default_channel_id = CHANNEL_IDS[VIDEO_IDS.index(video_id) % 5]
        return {
            "video_id": video_id,
            "video_title": self.mostly(
                [TITLES[VIDEO_IDS.index(video_id) % len(TITLES)]], TITLES, 0.3
            ),
            "channel_name": self.mostly(["Name"], ["name", ""], 0.2),
            "channel_id": self.mostly([default_channel_id], CHANNEL_IDS[:5], 0.2),
            "playlist_id": self.mostly([None], PLAYLIST_IDS[:3], 0.4),
            "playlist_name": self.mostly([None], PLAYLIST_NAMES, 0.3),
            "published_at": at(self.choice(PUBLISH_TIMES)),
            "video_duration_seconds": self.choice([0, 60, 61, 1200, 1201]),
            "like_count": self.choice([0, 10]),
            "view_count": self.mostly(
                [100 * day], [0, 1000, 10_000, 5_000_000_000], 0.2
            ),
            "comment_count": self.mostly([0], [1], 0.2),
            "data_capture_date": date.date(),
            "data_capture_timestamp_utc": date
            + timedelta(hours=self.mostly([1], [12, 13.0001, 25], 0.3)),
        }

    def snapshots(self) -> list[dict]:
        days = [*range(12), 14, 15, 16, 22, 23, 27, 28, 29]
        snapshot_keys = [
            (video_id, day)
            for video_id in STORED_VIDEO_IDS
            for day in days[: self.choice([1, 14, 20, 20])]
        ]
        return self.with_copies(
            [
                self.snapshot(*key)
                for key in snapshot_keys
                for _ in range(self.choice([0, 1, 1, 1, 3]))
            ]
        )

    def staged(self, stored_rows: list[dict]) -> list[dict]:
        new_rows = [
            self.snapshot(self.choice(VIDEO_IDS), self.choice([20, 28, 29]))
            for _ in range(60)
        ]
        existing_rows = self.sample(
            [row for row in stored_rows if row["data_capture_date"].day >= 29], 8
        )
        invalid_rows = [
            {**row, self.choice(["video_id", "video_title", "view_count"]): None}
            for row in new_rows[:8]
        ]
        staged_rows = [
            {**row, "batch_no": self.choice([2, 3, 10])}
            for row in self.with_copies(new_rows + existing_rows + invalid_rows)
        ]
        return [*staged_rows, {**invalid_rows[0], "batch_no": 5}]

    def line(self) -> str | None:
        row = self.snapshot(self.choice(VIDEO_IDS), self.choice([10, 28, 29]))
        fields = {
            name: value.isoformat() if hasattr(value, "isoformat") else value
            for name, value in row.items()
        }
        edge_case_overrides = [
            {
                "view_count": self.choice(
                    ["12", *INVALID_COUNTS, -1, 1.0, True, None, 2**63]
                )
            },
            {"video_title": self.choice([7, None, ["list"], {"nested": "object"}])},
            {"playlist_id": self.choice([7, False, ""])},
            {"published_at": self.choice(VALID_TIMESTAMPS + INVALID_TIMESTAMPS)},
            {
                "data_capture_date": self.choice(
                    ["2024-1-5", "2023-02-29", "2024-01-05T00:00:00Z"]
                )
            },
            {"extra": {"ignored": [1, {"video_id": "other"}]}},
        ]
        text = json.dumps(
            fields | self.mostly([{}], edge_case_overrides, 0.4),
            ensure_ascii=self.random() < 0.5,
        )
        return self.mostly(
            [text, f" {text}\t"],
            [None, "", " ", text[:-9], text + "}", text * 2, f"[{text}]", "null"],
            0.2,
        )

    def pages(
        self, request_keys: list[str], make_item, most_items: int = 5
    ) -> list[dict]:
        def generate_items():
            items = [
                self.mostly([make_item()], [None, {}])
                for _ in range(self.randint(1, most_items))
            ]
            return self.mostly([items], [None, []], 0.15)

        page_rows = [
            page(
                key,
                generate_items(),
                fetched_at,
                page_number,
                self.choice([None, "", "next"]),
            )
            for key in request_keys
            for fetched_at in self.sample(FETCH_TIMES, self.choice([1, 2, 3]))
            for page_number in self.choice([[0], [0], [0, 1], [0, 2, 10], [1]])
        ]
        return self.with_copies(page_rows)

    def video_id(self) -> str | None:
        return self.mostly(VIDEO_IDS, [None])

    def payload(self) -> dict:
        snippet = {
            "title": self.mostly(TITLES, [None]),
            "channelId": self.mostly(CHANNEL_IDS, [None]),
            "channelTitle": self.mostly(["Name", "Other"], [None]),
            "publishedAt": self.mostly(VALID_TIMESTAMPS, INVALID_TIMESTAMPS),
        }
        counts = {
            name: self.mostly(VALID_COUNTS, INVALID_COUNTS)
            for name in ("likeCount", "viewCount", "commentCount")
        }
        return {
            "id": self.video_id(),
            "snippet": snippet,
            "contentDetails": self.mostly(
                [{"duration": self.mostly(VALID_DURATIONS, INVALID_DURATIONS)}], [None]
            ),
            "statistics": self.mostly([counts], [None]),
        }

    def id_lists(self, count: int) -> list[str]:
        return sorted(
            {
                ",".join(self.choices([*VIDEO_IDS, "", "gone"], k=6))
                for _ in range(count)
            }
        )

    def calls(self) -> list[dict]:
        item_factories = {
            "channels": lambda: make_channel(self.choice(CHANNEL_IDS), "Name", None),
            "playlists": lambda: make_playlist(
                self.choice([None, *PLAYLIST_IDS]), None
            ),
            "playlistItems": lambda: make_playlist_item(self.video_id()),
            "search": lambda: make_search_result(self.video_id()),
            "videos": self.payload,
        }
        call_times = [
            at("2024-01-28 23:50") + timedelta(seconds=30 * step) for step in range(70)
        ]
        id_counter = itertools.count(1)
        calls = [
            {
                "call_id": next(id_counter) * 7919 % 10_007,
                "endpoint": endpoint,
                "request_key": key,
                "page_token": token,
                "called_at": self.choice(call_times)
                + self.mostly([timedelta()], [timedelta(0, 0, 1), timedelta(2)], 0.2),
                "http_status": self.mostly([200], [None, 403, 503], 0.35),
                "response_body": self.body(make_item),
            }
            for endpoint, make_item in item_factories.items()
            for key in (self.id_lists(6) if endpoint == "videos" else CHANNEL_IDS)
            for token in (None, "a", "b", "c")
            for _ in range(self.choice([0, 1, 2, 2, 3, 7]))
        ]
        return self.with_copies(calls)

    def service_calls(self, tables: dict[str, list[dict]]) -> list[dict]:
        """Build API responses from the page tables. Some need retries or exhaust them, and some page tokens form cycles."""
        calls = []
        for endpoint in ENDPOINTS[:-1]:
            pages_by_key = {
                key: [] for key in ["unknown", "@A", "unlisted", *CHANNEL_IDS]
            }
            for page_row in tables[endpoint.table]:
                pages_by_key.setdefault(page_row["request_key"], []).append(
                    page_row["items"]
                )
            for key, pages in pages_by_key.items():
                for page_number, items in enumerate(pages or [None]):
                    next_token = (
                        str(page_number + 1)
                        if pages[page_number + 1 :]
                        else self.mostly([None, ""], ["1"], 0.03)
                    )
                    success_response = (
                        200,
                        json.dumps({"items": items, "nextPageToken": next_token}),
                    )
                    failures = self.choices(
                        FAILED_RESPONSES, k=self.mostly([0, 1, 4], [5], 0.02)
                    )
                    for attempt, response in enumerate([*failures, success_response]):
                        request = (
                            len(calls),
                            endpoint.name,
                            key,
                            str(page_number) if page_number else None,
                        )
                        calls.append(
                            dict(
                                zip(
                                    API_CALL_SCHEMA.names,
                                    (
                                        *request,
                                        at(f"2024-01-30 11:0{attempt}"),
                                        *response,
                                    ),
                                )
                            )
                        )
        return self.with_copies(calls)

    def service_videos(self) -> list[dict]:
        payloads = [
            self.payload() | {"id": video_id, "timeouts": self.choice([None, 0, 2, 9])}
            for video_id in VIDEO_IDS[2:]
        ]
        return self.with_copies(payloads)

    def body(self, make_item) -> str | None:
        items = self.mostly(
            [[self.mostly([make_item()], [None]) for _ in range(self.randint(0, 8))]],
            [None],
        )
        token = self.choice([None, "", "a", "b", "b", "c", "c", "unlogged"])
        text = json.dumps(
            {"items": items, "nextPageToken": token}, indent=self.choice([None, 1])
        )
        malformed_bodies = [
            None,
            "",
            "<html>",
            text[:-1],
            text + "]",
            "[]",
            "7",
            "{}",
            '{"error": {"message": "no quota"}}',
        ]
        return self.mostly([text], malformed_bodies, 0.3)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = EdgeCaseGenerator(seed)
    stored_rows = generator.snapshots()
    channel_id_lists = [
        None,
        "",
        " ,\t",
        "cA,cB, cA\r\n",
        "cC,ALL,cD,unknown, cA",
        "ca",
    ]
    handles = [None, "", "@a", "@a", "@A", " @a", "@b", "cA"]
    tables = {
        "video_snapshots": stored_rows,
        "snapshot_stage": generator.staged(stored_rows),
        "snapshot_lines": [
            {"line_id": n, "file_name": "rows.jsonl", "raw_line": generator.line()}
            for n in range(150)
        ],
        "channel_config": [
            {"config_id": n, "channel_ids": ids}
            for n, ids in enumerate(channel_id_lists)
        ],
        "handle_lookups": [
            {"lookup_id": n, "handle": handle} for n, handle in enumerate(handles)
        ],
        "channel_pages": generator.pages(
            [*CHANNEL_IDS, "@a", "@b"],
            lambda: make_channel(
                generator.choice(CHANNEL_IDS),
                generator.mostly(["X", "Y", ""], [None]),
                generator.mostly(UPLOADS_PLAYLIST_IDS, [None]),
            ),
        ),
        "playlist_pages": generator.pages(
            [*CHANNEL_IDS[1:], "cZ"],
            lambda: make_playlist(
                generator.mostly([*PLAYLIST_IDS, "unlisted"], [None]),
                generator.choice(PLAYLIST_NAMES),
            ),
        ),
        "playlist_item_pages": [
            *generator.pages(
                PLAYLIST_IDS,
                lambda: make_playlist_item(
                    generator.video_id(),
                    generator.mostly(VALID_TIMESTAMPS, INVALID_TIMESTAMPS, 0.3),
                ),
            ),
            *generator.pages(
                UPLOADS_PLAYLIST_IDS,
                lambda: make_playlist_item(generator.video_id()),
                most_items=14,
            ),
        ],
        "search_pages": generator.pages(
            CHANNEL_IDS, lambda: make_search_result(generator.video_id()), most_items=12
        ),
        "video_pages": generator.pages(generator.id_lists(14), generator.payload),
        "api_calls": generator.calls(),
    }
    return tables | {
        "service_calls": generator.service_calls(tables),
        "service_videos": generator.service_videos(),
    }
