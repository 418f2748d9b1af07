"""Tests for the record wire format. All corrupt payloads are synthetic."""

import json
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chatsieve import schemas
from chatsieve.operators.publishing import read_messages
from chatsieve.operators.records import (
    decode_messages,
    encode_messages,
    salvage_messages,
    standardize_records,
)
from chatsieve.operators.rules import decode_changelog
from chatsieve.sources.topics import FolderTopic
from tests.support import model
from tests.support.awkward import EDGE_CASE_PAYLOADS
from tests.support.frames import at, collect_multiset, make_df, collect_rows

KEY = b"\x00\x00\x00\x07"
VALID_PAYLOAD = b'{"author":"a","message":"m","recipient":"r"}'

EXTRA_PAYLOADS = [
    VALID_PAYLOAD,
    VALID_PAYLOAD + b"\xff",
    b"\xef\xbb\xbf" + VALID_PAYLOAD,
    b"\x0c" + VALID_PAYLOAD,
    VALID_PAYLOAD.replace(b'"m"', b'"\xef\xbf\xbd"') + b" \xff",
    VALID_PAYLOAD.replace(b'"m"', b'"\xed\xa0\x80"'),
    VALID_PAYLOAD.replace(b'"m"', b"NaN"),
    VALID_PAYLOAD.replace(b'"m"', b"007"),
    VALID_PAYLOAD.replace(b'"m"', b"-0"),
    VALID_PAYLOAD.replace(b'"m"', b"1.50"),
    VALID_PAYLOAD.replace(b'"m"', b"1e400"),
    VALID_PAYLOAD.replace(b'"r"', b'"r","message":1e400'),
    VALID_PAYLOAD.replace(b'"r"', b'"r","message" :\n -1.10'),
    VALID_PAYLOAD.replace(b'"m"', b"0.12345678901234567890123") + b' {"message":"x"}',
    VALID_PAYLOAD.replace(b'"m"', b'"\\\xef\xbf\xbd"') + b" \xff",
    VALID_PAYLOAD.replace(b'"m"', b"-" + b"9" * 50),
    VALID_PAYLOAD.replace(b'"m"', b'"\\x"'),
    VALID_PAYLOAD.replace(b'"m"', b'"{\\"a\\":[1]}"'),
    VALID_PAYLOAD.replace(b'"m"', b"[]"),
    VALID_PAYLOAD.replace(b'"m"', b'{},"message":"m"'),
    VALID_PAYLOAD.replace(b'"m"', b'"m","message":null'),
    VALID_PAYLOAD.replace(b'"m"', b'null,"message":"m"'),
    VALID_PAYLOAD.replace(b'"m"', b'"m","extra":{"author":[{"message":{}}]}'),
    VALID_PAYLOAD.replace(b'"m"', b'"m","":1'),
    VALID_PAYLOAD.replace(b'"m"', b'"m"/**/'),
    VALID_PAYLOAD.replace(b'"author', b'"\\' + b"u0061uthor"),
    VALID_PAYLOAD + b'{"author":{}}',
    json.dumps(dict(zip(model.FIELDS, ("é", '😀[\\"' * 20_000, "")))).encode(),
    b"[]",
    b'""',
    b" ",
    b"null{}",
]


def make_log_df(spark, records):
    return make_df(
        spark,
        [(i, 0, "t", at(0), *record) for i, record in enumerate(records)],
        schemas.RECORD_SCHEMA,
    )


def make_corrupt_records():
    """Return (key, value) records built from edge-case payloads and random mutations of them."""
    rng = random.Random(0)
    payloads = [*EDGE_CASE_PAYLOADS, *EXTRA_PAYLOADS]
    for payload in rng.choices(
        [payload for payload in payloads if payload and len(payload) < 200], k=3000
    ):
        position = rng.randrange(len(payload))
        replacement = rng.choice(
            [b"", b" ", b'"', b"\\", b"{", b"}", b"[", b",", b":", b"\xc3", b"x"]
        )
        payloads.append(
            payload[:position]
            + replacement
            + payload[position + rng.choice([0, 1, 3]) :]
        )
    return [(KEY, payload) for payload in payloads] + [
        (None, VALID_PAYLOAD),
        (b"", VALID_PAYLOAD),
        (b"12345", VALID_PAYLOAD),
        (b"1", None),
    ]


def test_decode_messages_matches_strict_json_parser(spark):
    records = make_corrupt_records()
    decoded_rows = sorted(
        collect_rows(
            decode_messages(make_log_df(spark, records)),
            "log_offset",
            "status",
            *model.FIELDS,
        )
    )
    assert {
        record: row[1:] for record, row in zip(records, decoded_rows, strict=True)
    } == {record: model.decode(*record) for record in records}
    assert len({row[1] for row in decoded_rows}) == 7


def test_decode_messages_raises_on_bad_record_in_fail_mode(spark):
    log_df = make_log_df(spark, [(KEY, VALID_PAYLOAD), (KEY, b"{bad")])
    assert collect_rows(
        decode_messages(log_df.filter("log_offset = 0"), "fail"), "msg_key", "author"
    ) == [(7, "a")]
    with pytest.raises(Exception, match="partition 0 at offset 1: malformed"):
        decode_messages(log_df, "fail").select("author").collect()


def test_read_messages_raises_on_bad_record_in_fail_mode(spark, tmp_path):
    make_log_df(spark, [(KEY, VALID_PAYLOAD), (KEY, b"{bad")]).write.parquet(
        f"{tmp_path}/log"
    )
    topic = FolderTopic(spark, tmp_path / "log", "t")
    assert sorted(collect_rows(read_messages(topic), "status")) == [
        ("malformed",),
        ("ok",),
    ]
    with pytest.raises(Exception, match="partition 0 at offset 1: malformed"):
        read_messages(topic, on_error="fail").collect()


def test_salvage_tolerates_only_invalid_keys_and_unknown_fields(spark):
    records = make_corrupt_records()
    recovered_df = salvage_messages(make_log_df(spark, records)).filter("recovered")
    assert {
        records[row[0]]: ("ok", *row[1:])
        for row in collect_rows(recovered_df, "log_offset", *model.FIELDS)
    } == {
        record: result
        for record in records
        if (result := model.decode(*record, lenient=True))[0] == "ok"
    }


def test_standardize_records_is_idempotent(spark):
    first_pass_df = standardize_records(
        make_log_df(spark, make_corrupt_records())
    ).drop("changed")
    second_pass_df = standardize_records(first_pass_df)
    assert collect_multiset(
        second_pass_df.filter("NOT changed").drop("changed")
    ) == collect_multiset(first_pass_df)


texts = st.none() | st.text()
few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@few_examples
@given(
    st.lists(
        st.tuples(st.none() | st.integers(-(2**31), 2**31 - 1), texts, texts, texts),
        min_size=30,
    )
)
def test_encode_decode_round_trip(spark, rows):
    messages_df = make_df(
        spark, rows, "msg_key int, author string, message string, recipient string"
    )
    decoded_df = decode_messages(
        encode_messages(messages_df).select("record_key", "record_value")
    )
    assert set(collect_rows(decoded_df, *messages_df.columns, "record_value")) == {
        (*row, model.payload(*row[1:]).encode()) for row in rows
    }


def test_each_invalid_or_truncated_utf8_sequence_becomes_one_replacement_character(
    spark,
):
    raw_keys = [
        b"",
        b"a\xff\xfe",
        b"\xe2\x82",
        b"\xf0\x9f\x98a",
        b"\x80\x80",
        b"\xc0\xaf",
        b"\xef\xbf\xbd",
    ]
    changes_df = decode_changelog(make_log_df(spark, [(key, None) for key in raw_keys]))
    assert [
        row[1:]
        for row in sorted(
            collect_rows(changes_df, "log_offset", "rule_key", "repaired")
        )
    ] == [
        (key.decode(errors="replace"), key.decode(errors="replace").encode() != key)
        for key in raw_keys
    ]
