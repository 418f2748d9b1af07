"""Small synthetic tables with a high density of edge cases.

They cover key skew (one user on a third of all rows), nulls, duplicates, timestamp ties and boundaries,
words that overlap or contain asterisks, and deliberately corrupted records.
"""

import random

import pyarrow.parquet as pq

from chatsieve.sources.tables import SCHEMAS
from tests.support import model
from tests.support.frames import make_arrow_table, at

HOUR, DAY = 3600, 86400

# The last two sort differently in UTF-8 and in UTF-16.
USER_NAMES = [f"u{i}" for i in range(16)] + [
    "",
    " u1",
    "U1",
    "u1;u2",
    "null",
    "é",
    "～",
    "😀",
]
WORDS = [
    *(
        "ab",
        "abc",
        "bc",
        "aa",
        "x*",
        "*c",
        "**",
        "*",
        "",
        " a",
        "a.c",
        "(b",
        "\\d",
        "é",
        "～",
        "😀",
    ),
    *("darnit", "junket", "hôtels"),
]
TEXT_FRAGMENTS = [
    *(
        "a",
        "b",
        "c",
        "x",
        "xxx",
        "*",
        ".",
        "\n",
        "\t",
        '"',
        "\\",
        "\x00",
        "\x1f",
        "é",
        "😀",
        "～",
        "{",
        "[",
    ),
    *(
        " darnit ",
        " DARN1T ",
        " darnt ",
        " junkets ",
        " j.u.n.k.e.t ",
        " hotels ",
        " darnix ",
    ),
    *[" "] * 4,
    *[" hello ", " well ", " go on "] * 9,
]

# Deliberately corrupted or unusual payloads.
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"null",
    b" null\n",
    b"17",
    b"{}",
    b"{bad",
    b"{'author':'u1'}",
    b'[{"author":"u1"}]',
    b'{"author":"u1"} junk',
    b'{"author":"u1","message":"ab","recipient":"u0",}',
    b'{"author":"u1","message":"a\xffb","recipient":"u0"}',
    b'{"author":"u1","message":"a\nb","recipient":"u0"}',
    b'{"author":"u1","message":"ab","recipient":"u0"}{"author":"u2"}',
    b'{"message":"x","author":"u1","message":"abc","recipient":"u3"}',
    b' {\n"author" : "u2", "message" : true, "recipient" : 12 }',
    b'{"author":"u3","message":"ab!","recipient":"u0","client":{"build":7}}',
    b'{"author":"u4","message":"{ab","recipient":"u5","v":null}',
    b'{"Author":"u1","message":"ab","recipient":"u0"}',
    b'{"author":{"name":"u1"},"message":"ab","recipient":"u0"}',
    b'{"author":"u1","message":"ab","recipient":["u0"],"v":1}',
]


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.04 else value

    def name(self):
        return "u0" if self.random() < 1 / 3 else self.choice(USER_NAMES)

    def time(self):
        day = self.choice([0, 1, 2, 7, 20, 21, 27, 28, 30, 41, 42, 43])
        boundary = self.choice(
            [0, 5, 60, 300, 1800, HOUR, HOUR + 1800, 2 * HOUR, 23 * HOUR]
        )
        return at(
            day * DAY
            + boundary
            + self.choice([0, 0, 0, 1e-6, -1e-6, self.randrange(HOUR)])
        )

    def numbers(self, count):
        return sorted(self.sample(range(-(2**20), 2**40), count))

    def text(self):
        return "".join(self.choices(TEXT_FRAGMENTS, k=self.choice([0, 1, 2, 3, 5, 9])))

    def names(self):
        return self.choices(USER_NAMES, k=self.choice([0, 1, 2, 4, 8, 12, 30]))

    def block_change(self):
        shared_blocklist = [
            "u2",
            "u3",
            "u4",
            "u5",
            "u6",
            "u7",
            *self.choices(["", "u8", "U9", "u9 ", "nobody"]),
        ]
        user = self.maybe(self.name())
        return user, self.maybe(
            ";".join(self.choice([shared_blocklist, self.names(), self.names()]))
        )

    def word_change(self):
        word = self.choice(WORDS)
        key = self.choice([word] * 6 + ["first", "second", None])
        return key, self.choice([word] * 5 + [None])

    def sends(self, count):
        keys = [0, 1, 2, 7, -1, 2**31 - 1, -(2**31), None]
        events = [
            (
                self.time(),
                self.choice(keys),
                *map(self.maybe, (self.name(), self.text(), self.name())),
            )
            for _ in range(count)
        ]
        burst_events = [
            (at(DAY - 200 + 9 * i), i, "u9", self.text(), self.choice(USER_NAMES))
            for i in range(45)
        ]
        new_user_events = [
            (at(43 * DAY + i), i, "new", "hello", f"u{i}") for i in range(5)
        ]
        events += burst_events + new_user_events + self.choices(events, k=count // 10)
        self.shuffle(events)
        return events

    def log(self, topic, records):
        rows, offsets = [], [0, 60, 2**33]
        for key, value in records:
            partition = self.randrange(3)
            offsets[partition] += self.choice([1, 1, 1, 1, 2, 70])
            rows.append((offsets[partition], partition, topic, self.time(), key, value))
        rows += self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def rule_record(self, change):
        suffixes = [b""] * 20 + [b"\xff", b"\xe2\x82"]
        return [
            None if text is None else text.encode() + self.choice(suffixes)
            for text in change
        ]

    def message_record(self, event):
        _, key, *fields = event
        key = None if key is None else key.to_bytes(4, signed=True)
        value = (
            self.choice(EDGE_CASE_PAYLOADS)
            if self.random() < 0.2
            else model.payload(*fields).encode()
        )
        return self.choice([key] * 12 + [b"", b"12345"]), value


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    events = gen.sends(700)
    messages = [(seq, *event) for seq, event in zip(gen.numbers(len(events)), events)]
    return {
        "messages": messages,
        "block_log": [
            (seq, gen.time(), *gen.block_change()) for seq in gen.numbers(260)
        ],
        "word_log": [(seq, gen.time(), *gen.word_change()) for seq in gen.numbers(120)],
        "message_topic": gen.log("messages", map(gen.message_record, gen.sends(300))),
        "block_topic": gen.log(
            "blocked-users", [gen.rule_record(gen.block_change()) for _ in range(90)]
        ),
        "word_topic": gen.log(
            "deprecated-words", [gen.rule_record(gen.word_change()) for _ in range(60)]
        ),
        "block_requests": [
            (
                request_id,
                gen.time(),
                gen.maybe(gen.name()),
                gen.maybe(list(map(gen.maybe, gen.names()))),
            )
            for request_id in gen.numbers(80)
        ],
        "word_requests": [
            (
                request_id,
                gen.time(),
                gen.choice([*WORDS, "first", "hello", "ell", None]),
            )
            for request_id in gen.numbers(25)
        ],
        "message_reviews": [
            (
                review_id,
                gen.choice([*messages, (3,)])[0],
                gen.time(),
                gen.choice([True, False, False, None]),
            )
            for review_id in gen.numbers(300)
        ],
    }


def write_tables(output_dir, tables: dict[str, list[tuple]]) -> str:
    """Write every table in SCHEMAS as Parquet. Tables missing from `tables` are written with no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
