"""Tests that monitoring streams match their batch results regardless of micro-batch boundaries or crashes."""

import pytest

from chatsieve.analytics.logs import summarize_archive
from chatsieve.operators.masking import build_banned_word_index
from chatsieve.operators.rules import decode_changelog
from chatsieve.sources.tables import SCHEMAS, Tables
from chatsieve.sources.versioned import MergeOnReadTable
from chatsieve.streaming import alerts, archive, counters, evidence, sessions
from chatsieve.streaming.memory import DayIndexedTable
from chatsieve.streaming.rule_tables import store_rules
from tests.support import model
from tests.support.awkward import generate_edge_case_tables
from tests.support.frames import (
    at,
    collect_multiset,
    make_changelog,
    make_df,
    collect_rows,
)
from tests.support.runs import run_sql
from tests.support.streams import (
    FileStreamSource,
    crash_after_each_commit,
    restart_until_success,
)


class CrashRecoveryHarness:
    """Streams the edge-case tables in three batches that overlap in event time, injecting crashes in the second."""

    def __init__(self, spark, work_dir, data_dir, monkeypatch):
        self.spark = spark
        self.folder = work_dir
        self.tables = Tables(spark, data_dir)
        self.table = f"{work_dir}/table"
        self.progress = f"{work_dir}/progress"
        self._monkeypatch = monkeypatch
        self._feeds = {}

    def stream(self, table_name):
        self._feeds[table_name] = FileStreamSource(
            self.spark, self.folder / table_name, SCHEMAS[table_name]
        )
        return self._feeds[table_name].stream

    def run(self, job, *args):
        tables = generate_edge_case_tables()
        for batch_index in range(3):
            for table_name, source in self._feeds.items():
                row_count = len(tables[table_name])
                source.send(
                    tables[table_name][
                        batch_index
                        * row_count
                        // 3 : (batch_index + 1)
                        * row_count
                        // 3
                    ]
                )
            with self._monkeypatch.context() as patch:
                if batch_index == 1:
                    crash_after_each_commit(patch, self.folder)
                assert bool(
                    restart_until_success(lambda: job(*args, self.progress))
                ) == (batch_index == 1)

    def expected(self, job_name):
        return collect_multiset(run_sql(job_name, self.tables.folder))


@pytest.fixture
def ordeal(spark, tmp_path, folders, monkeypatch):
    monkeypatch.setattr(MergeOnReadTable, "FAN_IN", 2)
    return CrashRecoveryHarness(spark, tmp_path, folders["awkward"], monkeypatch)


@pytest.fixture
def banned(ordeal):
    return build_banned_word_index(ordeal.tables["word_log"])


def test_archive_messages(spark, ordeal):
    archive_table = archive.open_archive_table(spark, ordeal.table)
    quarantine_table = archive.open_quarantine_table(spark, ordeal.folder / "bad")
    ordeal.run(
        archive.archive_messages,
        ordeal.stream("message_topic"),
        archive_table,
        quarantine_table,
    )
    assert collect_multiset(
        summarize_archive(archive_table.read(), quarantine_table.read())
    ) == ordeal.expected("stream_archive_messages")
    assert all("/day=" in file for file in archive_table.read().inputFiles())


def test_retry_deduplication(spark, ordeal):
    table = archive.open_deduplicated_messages_table(spark, ordeal.table)
    ordeal.run(archive.drop_retries, ordeal.stream("messages"), table)
    assert collect_multiset(table.read().drop("day")) == ordeal.expected(
        "stream_drop_retries"
    )


def test_verdict_counts(spark, ordeal):
    rule_tables = [
        store_rules(ordeal.tables[log_name], ordeal.folder / log_name)
        for log_name in ("block_log", "word_log")
    ]
    counts_table = counters.open_verdict_counts_table(spark, ordeal.table)
    ordeal.run(
        counters.count_verdicts, ordeal.stream("messages"), *rule_tables, counts_table
    )
    assert collect_multiset(counts_table.read()) == ordeal.expected(
        "stream_hourly_verdicts"
    )


def test_blocker_counts(spark, ordeal):
    counts_table = counters.open_blocker_counts_table(spark, ordeal.table)
    changelog_df = decode_changelog(ordeal.stream("block_topic"))
    ordeal.run(counters.count_blockers, changelog_df, counts_table)
    assert collect_multiset(counts_table.read()) == ordeal.expected(
        "stream_blocker_counts"
    )
    with pytest.raises(ValueError, match="was not built with"):
        counters.count_blockers(
            changelog_df, counts_table, ordeal.folder / "other-progress"
        )


def test_flood_alerts(spark, ordeal):
    table = alerts.open_flood_table(spark, ordeal.table)
    ordeal.run(alerts.alert_on_floods, ordeal.stream("messages"), table)
    assert collect_multiset(table.read()) == ordeal.expected("stream_flood_alerts")


def test_pile_on_alerts(spark, ordeal, banned):
    table = alerts.open_pile_on_table(spark, ordeal.table)
    ordeal.run(alerts.alert_on_pile_ons, ordeal.stream("messages"), banned, table)
    assert collect_multiset(table.read()) == ordeal.expected("stream_pile_on_alerts")


def test_repeat_offender_alerts(spark, ordeal, banned):
    table = alerts.open_offender_table(spark, ordeal.table)
    ordeal.run(
        alerts.alert_on_repeat_offenders, ordeal.stream("messages"), banned, table
    )
    assert collect_multiset(table.read()) == ordeal.expected("stream_repeat_offenders")


def test_recomputes_only_authors_with_late_strikes(spark, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path / "in", SCHEMAS["messages"])
    table = alerts.open_offender_table(spark, tmp_path / "alerts")
    banned_index = build_banned_word_index(make_changelog(spark, ("darn", "darn")))
    recomputed_authors = []
    original_unsettled = alerts._unsettled
    monkeypatch.setattr(
        alerts,
        "_unsettled",
        lambda late_df, *args: recomputed_authors.append(
            collect_rows(late_df, "author")
        )
        or original_unsettled(late_df, *args),
    )
    strikes = []
    for batch, expected in [
        ({"a": [10, 20, 30, 40], "b": [10, 20]}, []),
        ({"a": [50, 60, 70], "b": [30, 40]}, []),
        ({"a": [15], "b": [50, 60]}, [[("a",)]]),
    ]:
        new_strikes = [
            (author, at(second), second + 100 * ord(author))
            for author in batch
            for second in batch[author]
        ]
        strikes += new_strikes
        source.send(
            [(seq, ts, 0, author, "darn", "r") for author, ts, seq in new_strikes]
        )
        alerts.alert_on_repeat_offenders(
            source.stream, banned_index, table, tmp_path / "progress"
        ).awaitTermination()
        assert recomputed_authors == expected
    assert sorted(collect_rows(table.read())) == sorted(
        model.expected_offender_alerts(strikes)
    )


def test_conversation_sessions(spark, ordeal, banned):
    table = sessions.open_sessions_table(spark, ordeal.table)
    ordeal.run(sessions.track_sessions, ordeal.stream("messages"), banned, table)
    actual_df = table.read().selectExpr(
        "* EXCEPT (first_offence)", "first_offence.author"
    )
    assert collect_multiset(actual_df) == ordeal.expected(
        "stream_conversation_sessions"
    )


def test_block_evidence(spark, ordeal):
    table = evidence.open_evidence_table(spark, ordeal.table)
    ordeal.run(
        evidence.collect_evidence,
        ordeal.stream("block_log"),
        ordeal.stream("messages"),
        table,
    )
    assert collect_multiset(table.read()) == ordeal.expected("stream_block_triggers")


def test_day_indexed_table_reads_only_files_for_requested_days(spark, tmp_path):
    table = DayIndexedTable(spark, tmp_path)
    for days in ([0, 1], [5]):
        table.append(
            make_df(spark, [(at(day * 86400),) for day in days], "ts timestamp")
        )
    second_day_df = table.on_days(table.days(1)[1:])
    assert collect_rows(second_day_df) == [(at(86400),)]
    assert all(str(table.location(1)) in file for file in second_day_df.inputFiles())
