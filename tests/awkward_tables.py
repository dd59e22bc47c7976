"""Generate a small dataset of edge cases that still satisfy the tables' data contracts.

All data is synthetic, including the user names and corrupt records. Timestamps fall before and
after the Unix epoch and have microsecond precision, and offset gaps span many blocks.
"""

import json
import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    DAY_MS,
    HOUR_MS,
    LONG_MAX,
    LONG_MIN,
    arrow_table,
    at,
    avro_long,
    avro_optional,
    avro_text,
    frame_avro_record,
    long_bytes,
    to_epoch_ms,
)
from windrow.sources.schemas import TABLES

# The last two names sort differently in UTF-8 and UTF-16.
NAMES = ["", "a", "A", "a ", "r@d=x", "\u00e9", "e\u0301", "\uffee", "\U0001f600"]
PAGES = [*NAMES, "two\nlines", "x" * 64, "y" * 9000, 'say "a,b"']
FLAGS = ["ARTICLE"] * 6 + ["NON_ARTICLE", "article", "", None]
NUMBERS = [
    None,
    0,
    -5,
    99,
    100,
    110,
    111,
    500,
    999,
    1000,
    2**32 + 1,
    LONG_MIN,
    LONG_MAX,
]
NOT_UTF8 = [b"\xff", b"a\xc3", b"\xed\xa0\x80", b"\xc0\x80"]
TEXTS = [
    "",
    " \t\r\n\f",
    "Zu zu zu",
    "a,b;;a, ",
    "no\u00a0break vertical\vtab",
    "Été été\r\nend",
    "\ufeff\ufeffmarked twice",
    "\ufeff",
    " ".join(f"w{i % 150}" for i in range(400)),
]
OPTIONAL = ["null", "string"]
WRITER_FIELDS = {
    1: {"user": "string", "page": "string", "industry": "string", "flags": OPTIONAL},
    -2: {
        "industry": "string",
        "dwell": "long",
        "page": "string",
        "flags": OPTIONAL,
        "user": "string",
    },
    300: {
        "user": OPTIONAL,
        "page": "string",
        "industry": "string",
        "referrer": OPTIONAL,
    },
    301: {"user": "string", "industry": "string"},
}


class _EdgeCaseTableBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def log(
        self, size: int, step_ms: int, make_payload: Callable, repeats: bool = False
    ) -> list[tuple]:
        rows = []
        for partition, offset in ((0, 0), (1, 0), (7, 2**40)):
            for i in range(size):
                offset += self.pick([1, 1, 1, 2, 40_000])
                ms = (i * 12 // size - 6) * step_ms + self.pick([0, -1, step_ms // 3])
                ms += self.pick(
                    [0] * 30 + [-step_ms, -3 * step_ms, -DAY_MS, 2 * step_ms]
                )
                ts = at(ms) + timedelta(microseconds=self.pick([0, 0, 999]))
                copies = self.pick([1] * 8 + [2, 3]) if repeats else 1
                rows += [
                    (offset, partition, ts, *make_payload(to_epoch_ms(ts)))
                ] * copies
        self.random.shuffle(rows)
        return rows

    def topic(self, size: int, step_ms: int, make_payload: Callable) -> list[tuple]:
        return self.log(
            size, step_ms, lambda ms: ("topic", *make_payload(ms), self.headers())
        )

    def headers(self) -> list | None:
        timestamps = [long_bytes(-1), long_bytes(LONG_MAX), b"short", None]
        entries = [
            (key, ts) for key in ("event_time", "Event_Time", None) for ts in timestamps
        ]
        return self.pick(
            [None, self.random.sample([*entries, None], self.pick([0, 1, 3]))]
        )

    def view(self, ms: int) -> tuple:
        return (
            self.pick(NAMES[:3]),
            self.pick(PAGES),
            self.pick(NAMES[::2]),
            self.pick(FLAGS),
        )

    def view_record(self, ms: int) -> tuple:
        *texts, flags = self.view(ms)
        user, page, industry = map(avro_text, texts)
        record = frame_avro_record(1, user, page, industry, avro_optional(flags))
        valid_records = [
            record,
            record + b"trailing",
            frame_avro_record(
                -2, industry, avro_long(LONG_MIN), page, avro_optional(flags), user
            ),
            frame_avro_record(
                300, b"\x02", user, page, industry, avro_optional("elsewhere")
            ),
        ]
        corrupt_records = [
            *(
                None,
                b"",
                b"\x00\x00\x00\x00",
                b"\x01" + record[1:],
                record[:5],
                record[:-1],
            ),
            frame_avro_record(-9, record[5:]),
            frame_avro_record(1, avro_long(-1), page, industry, b"\x00"),
            frame_avro_record(1, avro_long(2**50), page, industry, b"\x00"),
            frame_avro_record(1, user, page, industry, b"\x04"),
            frame_avro_record(
                1, user, avro_text(self.pick(NOT_UTF8)), industry, b"\x00"
            ),
            frame_avro_record(
                300, b"\x02", user, page, industry, avro_optional(self.pick(NOT_UTF8))
            ),
            frame_avro_record(300, b"\x00", page, industry, b"\x00"),
            frame_avro_record(301, user, industry),
        ]
        return self.pick([None, b"key"]), self.pick(valid_records * 8 + corrupt_records)

    def count_change(self, ms: int) -> tuple:
        hour = at(self.pick([-HOUR_MS, 0]))
        if self.random.random() < 0.5:
            return (
                at(0),
                "crowded",
                f"p{self.random.randrange(160)}",
                self.pick(NUMBERS),
            )
        industry = self.pick(["only deleted", *NAMES[:3]])
        count = None if industry == "only deleted" else self.pick(NUMBERS)
        return hour, industry, self.pick(PAGES), count

    def ranking_record(self, ms: int) -> tuple:
        names = [name.encode() for name in NAMES] + NOT_UTF8[:1]
        keys = [
            name + long_bytes(start) for name in names for start in (-HOUR_MS, HOUR_MS)
        ]
        rankings = [
            b"",
            b"\n",
            b"a\n",
            b"a\n",
            b"a\nb\nc\n",
            b"b\n\na\na",
            b"c\r\n\n",
            None,
            b"\xff\n",
        ]
        return self.pick([*keys, None, b"short"]), self.pick(rankings)

    def tick(self, ms: int) -> tuple:
        return self.pick([None, *NAMES, "b", "c", "d", *["busy"] * 8]), self.pick(
            NUMBERS
        )

    def tick_record(self, ms: int) -> tuple:
        keys = [None, NOT_UTF8[0], *(name.encode() for name in NAMES)]
        values = [None, b"", bytes(7), bytes(9), *map(long_bytes, NUMBERS[1:])]
        return self.pick(keys), self.pick(values)

    def event_record(self, ms: int) -> tuple:
        second = str(ms // 1000 % 60).encode()
        prefix = b"%d,%s," % (ms - ms % 10_000, second)
        remarks = [b"on time", b"late", b"late\n", b"Late", b"", b"a,late", b"\xff"]
        edge_cases = [
            None,
            b"",
            b"1,2",
            b"\xff,,late",
            b"+1,2,x",
            b"-0,007,x",
            b"1" * 19 + b",2,x",
        ]
        keys = [second] * 5 + [None, b"0" + second]
        return self.pick(keys), self.pick(
            [prefix + remark for remark in remarks] * 2 + edge_cases
        )

    def tables(self) -> dict[str, list[tuple]]:
        hot_key_views = [
            (n, 3, at(n), "", f"p{n % 130}", "crowded", "ARTICLE") for n in range(150)
        ]
        hot_key_views.append((150, 3, at(2 * HOUR_MS), "", "p0", "crowded", "ARTICLE"))
        committed_offsets = {0: 100_000, 1: -1, 7: 2**41, 40: 12}
        files = [None, NOT_UTF8[1], *(text.encode() for text in TEXTS * 2)]
        return {
            "page_views": self.log(120, HOUR_MS, self.view, repeats=True)
            + hot_key_views,
            "page_view_topic": self.topic(120, HOUR_MS, self.view_record),
            "page_count_changes": self.log(200, 1000, self.count_change, repeats=True),
            "ranking_topic": self.topic(60, 1000, self.ranking_record),
            "ticks": self.log(100, 20_000, self.tick, repeats=True),
            "tick_topic": self.topic(100, 10_000, self.tick_record),
            "timed_event_topic": self.topic(80, 10_000, self.event_record),
            "timed_events": [
                (
                    i - 5,
                    self.pick([None, at(-1), at(118_200)]),
                    self.pick([None, "", "a,b"]),
                )
                for i in range(30)
            ],
            "writer_schemas": [
                (n, _schema(fields)) for n, fields in WRITER_FIELDS.items()
            ],
            "committed_offsets": [
                *(
                    ("tick_counter", "tick_topic", *entry)
                    for entry in committed_offsets.items()
                ),
                ("tick_counter", "retired", 0, 0),
                ("other", "tick_topic", 1, 50_000),
                ("other", "ranking_topic", 0, 3),
            ],
            "text_files": [
                (i - 3, self.pick([None, "", "a"]), data)
                for i, data in enumerate(files)
            ],
            "documents": [
                *(
                    (n, text, self.pick([None, "", "a"]))
                    for n, text in enumerate(TEXTS * 2)
                ),
                (-1, None, "no words"),
                (-2, " ", "no words"),
            ],
        }


def _schema(fields: dict) -> str:
    avro_fields = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": "PageView", "fields": avro_fields})


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``tables`` are empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    return _EdgeCaseTableBuilder(seed).tables()
