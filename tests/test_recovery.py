"""Tests for backlog processing and rule rollback. All messages and rules are synthetic."""

import json

import pytest

from chatsieve import schemas
from chatsieve.errors import BadRecordError
from chatsieve.operators.rollback import roll_back
from chatsieve.operators.rules import decode_changelog, rule_table
from chatsieve.plans.logs import RESTORE_POINT
from chatsieve.sources.topics import FolderTopic
from chatsieve.sources.versioned import VersionedTable
from chatsieve.streaming import backlog
from chatsieve.streaming.rule_tables import store_rules
from tests.support.frames import at, collect_multiset, make_df, collect_rows
from tests.support.runs import run_sql


def make_raw_log(spark, *records):
    """Build a raw log DataFrame from (partition, offset, second, key, value) tuples."""

    def to_bytes(text):
        return None if text is None else text.encode()

    records = [
        (offset, partition, "log", at(second), *map(to_bytes, key_value))
        for partition, offset, second, *key_value in records
    ]
    return make_df(spark, records, schemas.RECORD_SCHEMA)


def sent(partition, offset, author="ann", text="hello"):
    return (
        partition,
        offset,
        0,
        None,
        json.dumps({"author": author, "message": text, "recipient": "bo"}),
    )


def open_backlog(spark, base_dir, on_error="quarantine"):
    block_table, word_table = (
        store_rules(
            decode_changelog(make_raw_log(spark, (0, 0, 0, key, value))),
            str(base_dir / key),
        )
        for key, value in (("bo", "troll"), ("rude", "rude"))
    )
    sink = FolderTopic(spark, base_dir / "out", "out")
    quarantine = VersionedTable(spark, str(base_dir / "bad"))
    return (
        backlog.BacklogProcessor(
            block_table,
            word_table,
            sink,
            quarantine,
            str(base_dir / "progress"),
            on_error,
        ),
        sink,
        quarantine,
    )


def test_interrupted_batch_resumes_with_same_records_after_log_grows(
    spark, tmp_path, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("the ledger is out of reach")

    records = [
        sent(0, 5),
        sent(0, 5),
        sent(0, 90, "troll"),
        sent(0, 91, text="so rude"),
        (1, 7, 0, None, "{"),
    ]
    processor, sink, quarantine = open_backlog(spark, tmp_path)
    expected_ledger = [(1, 0, 5, 90, 0, 1, 1, 0, 1), (1, 1, 7, 7, 1, 0, 0, 0, 0)]
    assert (
        sorted(
            collect_rows(processor.drain(make_raw_log(spark, *records), 2, max_steps=1))
        )
        == expected_ledger
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(backlog, "_ledger_rows", raise_os_error)
        processor.drain(make_raw_log(spark, *records), 2)

    restarted_processor, *_ = open_backlog(spark, tmp_path)
    expected_ledger += [
        (2, 0, 91, 91, 0, 0, 1, 1, 1),
        (3, 0, 95, 95, 0, 0, 1, 0, 0),
        (3, 1, 2, 2, 0, 0, 1, 0, 0),
    ]
    for _ in ("resumed", "again"):
        assert (
            sorted(
                collect_rows(
                    restarted_processor.drain(
                        make_raw_log(spark, *records, sent(0, 95), sent(1, 2)), 2
                    )
                )
            )
            == expected_ledger
        )
    delivered_df = sink.read().orderBy("log_partition", "log_offset")
    assert collect_rows(delivered_df, "source_partition", "source_offset") == [
        (0, 5),
        (0, 91),
        (0, 95),
        (1, 2),
    ]
    assert collect_rows(quarantine.read(), "record_value", "status") == [
        (b"{", "malformed")
    ]


def test_backlog_in_fail_mode_stops_before_batch_with_bad_record(spark, tmp_path):
    processor, sink, _ = open_backlog(spark, tmp_path, "fail")
    with pytest.raises(BadRecordError, match="malformed"):
        processor.drain(
            make_raw_log(spark, sent(0, 1), (0, 2, 0, None, "{"), sent(0, 3)), 1
        )
    assert collect_rows(sink.read(), "source_offset") == [(1,)]


def open_rule_log(spark, base_dir):
    make_raw_log(
        spark,
        (0, 1, 0, "edited", "old"),
        (1, 50, 20, "edited", "new"),
        (0, 2, 0, "deleted", ""),
        (0, 3, 20, "deleted", None),
        (2, 4, 10, "added", "just then"),
        (2, 5, 20, "late", "overtaken"),
        (2, 6, 0, "late", "stays"),
        (2, 7, 20, None, "void"),
    ).write.parquet(str(base_dir / "log"))
    return FolderTopic(spark, base_dir / "log", "log")


def test_rollback_is_idempotent_and_append_only(spark, tmp_path):
    topic = open_rule_log(spark, tmp_path)
    records_before = collect_multiset(topic.read())
    assert sorted(
        collect_rows(
            roll_back(topic, at(10)), "rule_key", "old_value", "restored_value", "kind"
        )
    ) == [
        ("added", "just then", None, "delete"),
        ("deleted", None, "", "upsert"),
        ("edited", "new", "old", "upsert"),
    ]
    assert roll_back(topic, at(10)).isEmpty()
    records_after = collect_multiset(topic.read())
    assert (
        records_before < records_after and (records_after - records_before).total() == 3
    )
    restored_rules = collect_rows(
        rule_table(decode_changelog(topic.read())), "rule_key", "rule_value"
    )
    assert dict(restored_rules) == {"edited": "old", "deleted": "", "late": "stays"}


def test_rollback_raises_if_records_are_not_appended(spark, tmp_path, monkeypatch):
    topic = open_rule_log(spark, tmp_path)
    monkeypatch.setattr(topic, "append", lambda records: None)
    with pytest.raises(RuntimeError, match="not the restored one"):
        roll_back(topic, at(10))


@pytest.mark.parametrize(
    ("job", "kind"),
    [("roll_back_rules", kind) for kind in ("stored", "awkward", "empty")],
)
def test_rollback_matches_replay_of_both_changelogs(result, folders, job, kind):
    changes = run_sql("read_rule_topics", folders[kind]).to_pylist()
    current_rules = {}
    restored_rules = {}
    last_offsets = {}
    for change in sorted(
        changes, key=lambda change: (change["log_offset"], change["log_partition"])
    ):
        key = change["log_name"], change["rule_key"]
        current_rules[key], last_offsets[key[0]] = (
            change["rule_value"],
            change["log_offset"],
        )
        if change["ts"] < RESTORE_POINT:
            restored_rules[key] = change["rule_value"]
    expected = {
        (*key, old_value, restored_rules.get(key)): 1
        for key, old_value in current_rules.items()
        if key[1] is not None and old_value != restored_rules.get(key)
    }
    assert (
        collect_multiset(result, "log_name", "rule_key", "old_value", "restored_value")
        == expected
    )
    offset_counts = collect_multiset(result, "log_name", "log_partition", "log_offset")
    assert all(
        offset > last_offsets[log_name] and count == 1
        for (log_name, _, offset), count in offset_counts.items()
    )
