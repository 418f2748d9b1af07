"""Pure-Python reference implementation of the moderation rules, favoring clarity over speed."""

import json
import unicodedata
from collections import defaultdict
from datetime import timedelta
from functools import cache, cached_property
from itertools import groupby
from types import SimpleNamespace

import pyarrow.parquet as pq
import regex

FIELDS = ("author", "message", "recipient")


def split_block_list(value):
    if not value:
        return [] if value is None else [""]
    items = value.split(";")
    while items and not items[-1]:
        items.pop()
    return items


def parse_blocked_users(value):
    return set((value or "").split(";")) - {""}


def mask(text, word_rules):
    for key in sorted(word_rules):
        if text is not None and word_rules[key]:
            text = text.replace(word_rules[key], "*")
    return text


def tokens(text):
    return regex.findall(r"[\p{L}\p{Nd}]+", text)


@cache
def skeleton(text):
    normalized = (
        unicodedata.normalize("NFKD", text)
        .lower()
        .translate(str.maketrans("01345", "oieas"))
    )
    return "".join(letter for letter, _ in groupby(filter(str.isalpha, normalized)))


def payload(author, message, recipient):
    """Serialize a message to the JSON wire format, which uses uppercase hex digits in Unicode escapes."""
    text = json.dumps(
        dict(zip(FIELDS, (author, message, recipient))),
        ensure_ascii=False,
        separators=",:",
    )
    return regex.sub(
        r"\\(?:u(....)|.)", lambda m: m[0][:2] + (m[1] or "").upper(), text
    )


def _reject_json_constant(constant):
    raise ValueError(constant)


_STRICT_JSON_DECODER = json.JSONDecoder(
    object_pairs_hook=tuple,
    parse_constant=_reject_json_constant,
    parse_int=str,
    parse_float=str,
)


def decode(key, value, lenient=False):
    """Decode a record into (status, author, message, recipient)."""
    null_fields = (None, None, None)
    if key is not None and len(key) != 4 and not lenient:
        return "bad_key", *null_fields
    if value is None:
        return "null_payload", *null_fields
    text = value.decode(errors="surrogateescape").lstrip(" \t\r\n")
    try:
        pairs, end = _STRICT_JSON_DECODER.raw_decode(text)
        text[:end].encode()
    except ValueError:
        return "malformed", *null_fields
    if not isinstance(pairs, tuple):
        return "null_payload" if pairs is None else "malformed", *null_fields
    pairs = [(name, item) for name, item in pairs if name in FIELDS or not lenient]
    if any(name not in FIELDS for name, _ in pairs):
        return "unknown_field", *null_fields
    if any(isinstance(item, list | tuple) for _, item in pairs):
        return "nested_field", *null_fields
    values = [dict(pairs).get(name) for name in FIELDS]
    values = [json.dumps(item) if isinstance(item, bool) else item for item in values]
    return "null_field" if None in values else "ok", *values


def expected_offender_alerts(strikes):
    """Return (seq, author, ts, first_seq, alert_no) alerts for (author, ts, seq) strikes."""
    alerts = []
    pending_by_author = defaultdict(list)
    alert_counts = defaultdict(int)
    for author, ts, seq in sorted(strikes):
        pending = pending_by_author[author]
        if len(pending) >= 2 and ts - pending[-2][0] <= timedelta(hours=24):
            alert_counts[author] += 1
            alerts.append((seq, author, ts, pending[-2][1], alert_counts[author]))
            pending.clear()
        else:
            pending.append((ts, seq))
    return alerts


class ReferenceDataset:
    """Loads the Parquet tables in a folder and derives the current moderation rules from them."""

    def __init__(self, folder):
        self.folder = folder

    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def _live(self, name):
        latest = {
            row.rule_key: row.rule_value
            for row in sorted(self.table(name), key=lambda row: row.seq)
        }
        return {key: value for key, value in latest.items() if None not in (key, value)}

    @cached_property
    def messages(self):
        return self.table("messages")

    @cached_property
    def complete(self):
        return [
            m for m in self.messages if None not in (m.author, m.message, m.recipient)
        ]

    @cached_property
    def lists(self):
        return self._live("block_log")

    @cached_property
    def banned(self):
        return set(self._live("word_log").values()) - {""}

    def blocked(self, message):
        return message.author in split_block_list(self.lists.get(message.recipient))

    def flagged(self, text):
        return any(word in text for word in self.banned)

    def verdict(self, message):
        return (
            "blocked"
            if self.blocked(message)
            else "masked" if self.flagged(message.message) else "clean"
        )
