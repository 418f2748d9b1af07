"""Tests for streaming moderation under rule changes, restarts, crashes and bad records (all synthetic)."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from chatsieve import schemas
from chatsieve.cli import main
from chatsieve.operators.publishing import read_changelog, read_messages
from chatsieve.operators.records import get_bad_records, decode_messages
from chatsieve.operators.repair import replay_quarantine
from chatsieve.operators.rules import decode_changelog
from chatsieve.sources import topics
from chatsieve.sources.paths import SharedPath
from chatsieve.sources.topics import FolderTopic
from chatsieve.sources.versioned import BatchId, MergeOnReadTable, VersionedTable
from chatsieve.streaming.intake import DeduplicatingConsumer, ProcessedOffsets
from chatsieve.streaming.moderation import (
    LiveRuleModerator,
    moderate_stream,
    moderate_typed_stream,
)
from chatsieve.streaming.rule_tables import (
    StoredRules,
    maintain_rule_table,
    store_rules,
)
from chatsieve.streaming.service import ModerationService, ServiceSettings
from tests.support import model
from tests.support.frames import at, make_changelog, make_df, messages, collect_rows
from tests.support.streams import (
    Crash,
    FileStreamSource,
    crash_after_each_commit,
    wait_until,
)


def make_record(partition, offset, value):
    value = (
        value
        if isinstance(value, bytes)
        else model.payload(value, "darn", "r").encode()
    )
    return offset, partition, "messages", at(-offset % 100), b"\x00\x00\x00\x07", value


class ModerationStreamHarness:
    """Test harness that runs a moderation stream over a file source and holds its rule and output tables."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.progress = str(base_dir / "progress")
        self.feed = FileStreamSource(spark, base_dir / "in", schemas.RECORD_SCHEMA)
        self.blocks = store_rules(make_changelog(spark), base_dir / "blocks")
        self.words = store_rules(make_changelog(spark), base_dir / "words")
        self.output = FolderTopic(spark, base_dir / "out", "filtered-messages")
        self.quarantine = VersionedTable(spark, base_dir / "quarantine")

    def change(self, table, key, value):
        table.append(
            make_df(
                self.spark,
                [(table.version(), at(0), key, value)],
                schemas.CHANGELOG_SCHEMA,
            )
        )

    def start(self, **options):
        tables = self.blocks, self.words, self.output, self.quarantine
        return moderate_stream(self.feed.stream, *tables, self.progress, **options)

    def delivered(self, *columns):
        return collect_rows(
            read_messages(self.output).orderBy("log_partition", "log_offset"), *columns
        )


@pytest.fixture
def moderator(spark, tmp_path):
    return ModerationStreamHarness(spark, tmp_path)


def test_rule_changes_apply_to_later_messages_only(moderator):
    def process_batch(batch_number, query):
        moderator.feed.send(
            [
                make_record(0, 2 * batch_number, "a"),
                make_record(0, 2 * batch_number + 1, "b"),
            ]
        )
        query.processAllAvailable()

    query = moderator.start(interval="0 seconds")
    moderator.change(moderator.blocks, "r", "a")
    process_batch(0, query)
    moderator.change(moderator.blocks, "r", "b")
    moderator.change(moderator.words, "darn", "darn")
    process_batch(1, query)
    query.stop()

    query = moderator.start(interval="0 seconds")
    moderator.change(moderator.blocks, "r", None)
    process_batch(2, query)
    moderator.change(moderator.words, "darn", None)
    process_batch(3, query)
    query.stop()
    assert moderator.delivered("author", "message") == [
        *[("b", "darn"), ("a", "*")],
        *[("a", "*"), ("b", "*"), ("a", "darn"), ("b", "darn")],
    ]


def test_output_is_deduplicated_and_preserves_partition_order_and_keys(moderator):
    moderator.change(moderator.blocks, "r", "blocked")
    initial_records = [
        make_record(0, 9, "c"),
        make_record(5, 2**40, "x"),
        make_record(0, 2, "a"),
        make_record(0, 4, "blocked"),
    ]
    moderator.feed.send(
        [*initial_records, make_record(0, 2, "a"), make_record(0, 7, b"{bad")]
    )
    moderator.start().awaitTermination()
    moderator.change(moderator.blocks, "r", None)
    moderator.feed.send(
        [*initial_records, make_record(0, 7, b"{bad"), make_record(0, 10, "c")]
    )
    moderator.start().awaitTermination()
    assert moderator.delivered("source_partition", "source_offset", "msg_key") == [
        *[(0, 2, 7), (0, 9, 7), (0, 10, 7)],
        (5, 2**40, 7),
    ]
    quarantined_df = moderator.quarantine.read()
    assert collect_rows(quarantined_df, "log_offset", "record_value", "status") == [
        (7, b"{bad", "malformed")
    ]


def test_backlog_is_processed_in_ordered_bounded_batches_despite_crash(
    moderator, monkeypatch
):
    offsets = [-(2**40), *range(5), 2**50]
    for file_offsets in (offsets[1::2], offsets[::2], offsets[:1]):
        moderator.feed.send([make_record(0, offset, "a") for offset in file_offsets])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        crash_after_each_commit(patch, moderator.output.path)
        moderator.start(max_records=4).awaitTermination()
    assert moderator.delivered("source_offset") == [(offsets[0],)]
    moderator.start(max_records=4).awaitTermination()
    assert moderator.delivered("source_offset") == [(offset,) for offset in offsets]
    output_table = VersionedTable(moderator.spark, moderator.output.path)
    assert max(output_table.scan([part]).count() for part in output_table.parts()) <= 4


def test_unchanged_rules_are_not_rebuilt(moderator, monkeypatch):
    for table in (moderator.blocks, moderator.words):
        monkeypatch.setattr(table, "live", Mock(wraps=table.live))
    live_moderator = LiveRuleModerator(
        moderator.blocks, moderator.words, moderator.progress
    )
    message = ("a", "darn", "r")
    for batch_number, expected in enumerate([[("darn",)], [("darn",)], [("*",)], []]):
        if batch_number > 1:
            moderator.change(
                *[(moderator.words, "darn", "darn"), (moderator.blocks, "r", "a")][
                    batch_number - 2
                ]
            )
        assert (
            collect_rows(
                live_moderator.moderate(
                    messages(moderator.spark, message), BatchId("w", batch_number)
                ),
                "message",
            )
            == expected
        )
    assert moderator.blocks.live.call_count == moderator.words.live.call_count == 2


def test_restart_deduplicates_with_few_metadata_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(MergeOnReadTable, "FAN_IN", 2)
    processed_offsets = ProcessedOffsets(spark, tmp_path / "seen")
    for offset in range(0, 36, 2):
        offset_df = spark.range(1, numPartitions=1).selectExpr(
            "0 AS log_partition", f"{offset}L AS log_offset"
        )
        processed_offsets.append(offset_df, ranges={"0": (offset, offset)}, halts="")
    original_read_json = SharedPath.read_json
    metadata_reads = []
    consumed_rows = []
    monkeypatch.setattr(
        SharedPath,
        "read_json",
        lambda path: metadata_reads.append(path) or original_read_json(path),
    )
    monkeypatch.setattr(SharedPath, "names", None)
    records_df = make_df(
        spark,
        [make_record(0, offset, "a") for offset in (0, 7, 20, 34, 99)],
        schemas.RECORD_SCHEMA,
    )
    DeduplicatingConsumer(spark, tmp_path).process(
        records_df,
        BatchId("w"),
        lambda new_df, *_: consumed_rows.extend(collect_rows(new_df, "log_offset")),
    )
    assert sorted(consumed_rows) == [(7,), (99,)]
    assert len(metadata_reads) <= 5


def test_rule_backlog_is_read_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topics, "BATCH_BYTES", 1)
    source = FileStreamSource(spark, tmp_path / "in", schemas.RECORD_SCHEMA)
    table = StoredRules(spark, tmp_path / "table")
    for offset in (2, 3, 1):
        source.send([(offset, 0, "t", at(0), b"r", b"%d" % offset)])
    changes_df = read_changelog(
        FolderTopic(spark, tmp_path / "in", "t"), streaming=True
    )
    maintain_rule_table(changes_df, table, tmp_path / "progress").awaitTermination()
    assert (table.version(), collect_rows(table.live(), "rule_value")) == (3, [("3",)])


def test_retried_batch_uses_rules_from_first_attempt(moderator, monkeypatch):
    moderator.feed.send([make_record(0, 0, "a")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(moderator.output, "append", None)
        moderator.start().awaitTermination()
    moderator.change(moderator.words, "darn", "darn")
    moderator.feed.send([make_record(0, 1, "a")])
    moderator.start().awaitTermination()
    assert moderator.delivered("message") == [("darn",), ("*",)]


def test_checkpoint_reset_does_not_duplicate_records_or_reuse_stale_rules(moderator):
    moderator.feed.send([make_record(0, 0, "a")])
    moderator.start().awaitTermination()
    Path(moderator.progress, "checkpoint").rename(
        Path(moderator.progress, "damaged-checkpoint")
    )
    moderator.change(moderator.words, "darn", "darn")
    moderator.feed.send([make_record(0, 1, "a")])
    moderator.start().awaitTermination()
    assert moderator.delivered("message") == [("darn",), ("*",)]


def test_bad_record_fails_every_restart_until_quarantine_is_enabled(moderator):
    moderator.change(moderator.words, "darn", "darn")
    moderator.feed.send(
        [
            make_record(0, 1, "a"),
            make_record(0, 2, b"{bad"),
            make_record(0, 3, "b"),
            make_record(1, 9, "c"),
        ]
    )
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="partition 0 at offset 2: malformed"
        ):
            moderator.start(on_error="fail").awaitTermination()
        assert moderator.delivered("author", "message") == [("a", "*"), ("c", "*")]
    moderator.start(on_error="quarantine").awaitTermination()
    assert moderator.delivered("author") == [("a",), ("b",), ("c",)]
    assert collect_rows(moderator.quarantine.read(), "log_offset") == [(2,)]


def test_typed_messages_with_null_fields_are_quarantined(spark, moderator, tmp_path):
    source = FileStreamSource(spark, tmp_path / "typed", schemas.MESSAGE_SCHEMA)
    source.send([(1, at(0), None, "a", "hi", "r"), (2, at(0), 0, "a", None, "r")])
    tables = moderator.blocks, moderator.words, moderator.output, moderator.quarantine
    moderate_typed_stream(source.stream, *tables, moderator.progress).awaitTermination()
    assert moderator.delivered("source_id", "msg_key", "message") == [(1, None, "hi")]
    assert collect_rows(moderator.quarantine.read(), "seq", "reason") == [
        (2, "null message")
    ]


def test_missing_rule_table_raises(spark, moderator, tmp_path):
    moderator.words = StoredRules(spark, tmp_path / "nowhere")
    with pytest.raises(FileNotFoundError):
        moderator.start()


def test_late_record_does_not_restore_deleted_rule(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", schemas.CHANGELOG_SCHEMA)
    table = StoredRules(spark, tmp_path / "table")
    for changes, expected in [
        ([], {}),
        ([(1, "r", "a"), (5, "r", None), (2, "s", "a")], {"s": "a"}),
        ([(3, "r", "late"), (6, "s", "b")], {"s": "b"}),
        ([(7, "r", "back")], {"r": "back", "s": "b"}),
    ]:
        source.send([(seq, at(0), key, value) for seq, key, value in changes])
        maintain_rule_table(
            source.stream, table, tmp_path / "progress"
        ).awaitTermination()
        assert dict(collect_rows(table.live(), "rule_key", "rule_value")) == expected
    maintain_rule_table(
        source.stream, table, tmp_path / "new-progress"
    ).awaitTermination()
    assert dict(collect_rows(table.live(), "rule_key", "rule_value")) == expected


def test_compaction_preserves_rule_table_state(spark, tmp_path):
    table = StoredRules(spark, tmp_path)
    changes = [
        (9, b"gone", None),
        *((n, b"r", b"%d" % n) for n in range(8)),
        (8, b"gone", b"late"),
    ]
    for offset, key, value in changes:
        table.append(
            decode_changelog(
                make_df(
                    spark, [(offset, 0, "t", at(0), key, value)], schemas.RECORD_SCHEMA
                )
            )
        )
    assert len(table.parts()) == 3
    assert collect_rows(table.live(), "rule_key", "rule_value") == [("r", "7")]


def test_quarantine_replay_does_not_deliver_duplicates(spark, tmp_path, monkeypatch):
    output = FolderTopic(spark, tmp_path / "out", "out")
    quarantine = VersionedTable(spark, tmp_path / "held")
    changelogs = make_changelog(spark, ("r", "b")), make_changelog(
        spark, ("darn", "darn")
    )

    def quarantine_record(offset, value):
        records_df = make_df(
            spark, [make_record(0, offset, value)], schemas.RECORD_SCHEMA
        )
        quarantine.append(get_bad_records(decode_messages(records_df)))

    extra_field_payload = b'{"author":"a","message":"darn","recipient":"r","v":2}'
    for offset, value in enumerate(
        [extra_field_payload, extra_field_payload.replace(b'"a"', b'"b"'), b"{bad"]
    ):
        quarantine_record(offset, value)
    with monkeypatch.context() as patch, pytest.raises(Crash):
        crash_after_each_commit(patch, tmp_path)
        replay_quarantine(quarantine, *changelogs, output)
    quarantine_record(3, extra_field_payload)
    for _ in range(2):
        replay_quarantine(quarantine, *changelogs, output)
    assert sorted(collect_rows(read_messages(output), "source_offset", "message")) == [
        (0, "*"),
        (3, "*"),
    ]
    assert collect_rows(quarantine.read(), "record_value") == [(b"{bad",)]


def test_service_consumes_new_messages_and_rules_while_running(spark, tmp_path):
    service = ModerationService(spark, ServiceSettings.in_folder(tmp_path))
    service.publish(
        messages(spark, ("a", "darn", "r"), ("b", "darn", "r"), (None, "darn", "r")),
        make_df(spark, [(1, at(0), "r", ["a"])], schemas.BLOCK_REQUEST_SCHEMA),
        make_df(spark, [], schemas.WORD_REQUEST_SCHEMA),
    )
    with ThreadPoolExecutor(1) as pool:
        service_future = pool.submit(service.run, "100 milliseconds")
        try:
            wait_until(lambda: service.quarantine.version() == 1, service_future)
            service.publish(
                word_requests=make_df(
                    spark, [(1, at(0), "darn")], schemas.WORD_REQUEST_SCHEMA
                )
            )
            wait_until(lambda: service.word_table.version() == 1, service_future)
            service.publish(messages(spark, ("c", "darn", "r")))
            wait_until(
                lambda: service.filtered_messages.read().count() == 2, service_future
            )
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        service_future.result()
    delivered_df = read_messages(service.filtered_messages)
    assert sorted(collect_rows(delivered_df, "author", "message")) == [
        ("b", "darn"),
        ("c", "*"),
    ]
    assert collect_rows(service.quarantine.read(), "source_id", "status") == [
        (2, "null_field")
    ]


def test_service_does_not_moderate_if_rule_topics_are_missing(spark, tmp_path):
    service = ModerationService(spark, ServiceSettings.in_folder(tmp_path))
    service.publish(messages(spark, ("a", "hi", "r")))
    with pytest.raises(FileNotFoundError, match="blocked-users"):
        service.run()
    assert not (tmp_path / "filtered-messages").exists()


def test_service_aborts_if_rule_table_cannot_be_built(spark, tmp_path):
    service = ModerationService(spark, ServiceSettings.in_folder(tmp_path))
    service.publish(messages(spark, ("a", "hi", "r")))
    service.block_lists.create()
    service.banned_words.create()
    # Write a deliberately corrupt Parquet file.
    Path(service.settings.banned_words, "words.parquet").write_bytes(
        b"this is not Parquet"
    )
    with pytest.raises(StreamingQueryException):
        service.run()
    assert not spark.streams.active
    assert not (tmp_path / "filtered-messages").exists()


def test_cli_publish_and_serve_are_idempotent(spark, folders, tmp_path):
    data_dir = folders["awkward"]
    settings_path = tmp_path / "service.toml"
    setting_names = (
        "messages",
        "block_lists",
        "banned_words",
        "filtered_messages",
        "progress",
    )
    settings_path.write_text(
        "".join(f'{name} = "{tmp_path / name}"\n' for name in setting_names)
    )
    table_args = [
        f"--{name.replace('_', '-')}={data_dir}/{name}.parquet"
        for name in ("messages", "block_requests", "word_requests")
    ]
    for _ in range(2):
        main(
            ["publish", f"--settings={settings_path}", "--once=first-load", *table_args]
        )
        main(["serve", f"--settings={settings_path}"])
    main(
        [
            "run",
            "run_moderation_service",
            f"--data={data_dir}",
            f"--output={tmp_path}/result",
        ]
    )
    actual_df = read_messages(FolderTopic(spark, tmp_path / "filtered_messages", "out"))
    expected_df = spark.read.parquet(f"{tmp_path}/result")
    assert sorted(collect_rows(actual_df, "source_id", "message")) == sorted(
        collect_rows(expected_df, "seq", "message")
    )


def test_cli_list_matches_documented_jobs(capsys):
    main(["list"])
    listed_jobs = {
        tuple(line.split(maxsplit=1)) for line in capsys.readouterr().out.splitlines()
    }
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert listed_jobs == set(
        re.findall(r"^\| `(\w+)`(?: ●)? \| ([^|]+) \|$", jobs_doc, re.MULTILINE)
    )


def test_cli_describe_prints_job_description(capsys):
    main(["describe", "message_verdicts"])
    assert "audit trail" in capsys.readouterr().out
