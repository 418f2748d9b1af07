"""Tests for versioned tables, topics and scratch storage."""

from datetime import date
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from chatsieve import schemas
from chatsieve.concurrency import run_concurrently
from chatsieve.operators.history import build_weekly_snapshots
from chatsieve.operators.publishing import (
    publish_banned_words,
    publish_block_lists,
    publish_messages,
    read_changelog,
    read_messages,
)
from chatsieve.operators.rules import rule_table
from chatsieve.sources import tables, topics
from chatsieve.sources.paths import SharedPath
from chatsieve.sources.scratch import materialize, scratch_step, get_shared_dir
from chatsieve.sources.versioned import BatchId, MergeOnReadTable, VersionedTable
from tests.support.frames import at, make_changelog, make_df, messages, collect_rows


def ids(df):
    return sorted(row_id for (row_id,) in collect_rows(df))


def test_previous_versions_remain_readable(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id bigint")
    assert ids(table.read()) == []
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    table.replace(spark.range(7, 8))
    reader = VersionedTable(spark, tmp_path)
    assert [ids(reader.read(version)) for version in (1, 2, 3, None)] == [
        [0, 1],
        [0, 1, 2],
        [7],
        [7],
    ]


def test_append_is_idempotent_per_writer_and_batch(spark, tmp_path):
    for batch_id in (
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 1),
        BatchId("a", 0),
    ):
        VersionedTable(spark, tmp_path).append(spark.range(1), batch_id)
    assert ids(VersionedTable(spark, tmp_path).read()) == [0, 0, 0]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.append(spark.range(1))
    with pytest.raises(Exception, match="disk full"):
        table.append(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('disk full'), id) AS id"
            )
        )
    assert ids(VersionedTable(spark, tmp_path).read()) == [0]


def test_replace_rejects_stale_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    stale_version = table.append(spark.range(1))
    VersionedTable(spark, tmp_path).append(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        table.replace(spark.range(5), after=stale_version)
    assert ids(table.read()) == [0, 1]


def test_compaction_limits_part_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(MergeOnReadTable, "FAN_IN", 3)
    table = MergeOnReadTable(
        spark, tmp_path, None, lambda df: df.agg(F.sum("id").alias("id"))
    )
    for row_id in range(1, 12):
        table.append(spark.range(row_id, row_id + 1))
    assert [len(table.parts(version)) for version in range(1, 12)] == [
        1,
        2,
        1,
        2,
        3,
        2,
        3,
        4,
        1,
        2,
        3,
    ]
    assert [ids(table.read(version)) for version in (8, 9, 11)] == [[36], [45], [66]]


def test_single_snapshot_partition_can_be_read_directly(spark, tmp_path):
    changelog_rows = [(0, at(0), "r", "a"), (1, at(14 * 86400), "r", "b")]
    changelog_df = make_df(spark, changelog_rows, schemas.CHANGELOG_SCHEMA).selectExpr(
        "'block_log' AS log_name", "*"
    )
    table = VersionedTable(spark, tmp_path, partition_by=["snapshot_date", "log_name"])
    version = table.replace(build_weekly_snapshots(changelog_df))
    partition_path = (
        table.location(version) / "snapshot_date=2025-03-17/log_name=block_log"
    )
    assert collect_rows(spark.read.parquet(str(partition_path))) == [("r", "b", 1)]
    assert sorted(collect_rows(table.read(), "snapshot_date", "rule_value")) == [
        (date(2025, 3, 10), "a"),
        (date(2025, 3, 17), "b"),
        (date(2025, 3, 24), "b"),
    ]


def test_later_publish_gets_higher_offsets_and_takes_precedence(spark, tmp_path):
    topic = topics.FolderTopic(spark, tmp_path / "log", topics.BLOCKS_TOPIC)
    rejects_table = VersionedTable(spark, tmp_path / "rejects")
    for requests in (
        [(50, at(0), "r", ["old"]), (90, at(0), "s", ["a", None])],
        [(-5, at(0), "r", ["older"]), (1, at(0), "r", ["new"]), (2, at(0), "s", None)],
    ):
        publish_block_lists(
            make_df(spark, requests, schemas.BLOCK_REQUEST_SCHEMA), topic, rejects_table
        )
    assert [
        source_id
        for _, source_id in sorted(
            collect_rows(topic.read(), "log_offset", "source_id")
        )
    ] == [50, 90, -5, 1]
    rules_df = rule_table(read_changelog(topic))
    assert dict(collect_rows(rules_df, "rule_key", "rule_value")) == {
        "r": "new",
        "s": "a;null",
    }
    assert collect_rows(rejects_table.read(), "request_id", "reason") == [
        (2, "null list")
    ]


def test_publish_appends_after_externally_written_records(spark, tmp_path):
    make_df(
        spark, [(700, 0, "t", at(0), b"a", b"a")], schemas.RECORD_SCHEMA
    ).write.parquet(f"{tmp_path}/log")
    topic = topics.FolderTopic(spark, tmp_path / "log", "t")
    publish_banned_words(
        make_df(spark, [(1, at(0), "b")], schemas.WORD_REQUEST_SCHEMA), topic
    )
    assert sorted(collect_rows(read_changelog(topic), "log_offset", "rule_key")) == [
        (700, "a"),
        (701, "b"),
    ]


@pytest.mark.parametrize("failures", [3, 4])
def test_publish_retries_three_times(spark, tmp_path, monkeypatch, failures):
    original_write = DataFrameWriter.parquet
    attempts = []

    def flaky_write(writer, path, **options):
        original_write(writer, path, **options)
        attempts.append(path)
        if len(attempts) <= failures:
            raise OSError("connection lost")

    monkeypatch.setattr(DataFrameWriter, "parquet", flaky_write)
    topic = topics.FolderTopic(spark, tmp_path, topics.MESSAGES_TOPIC)
    if failures > topics.RETRIES:
        with pytest.raises(OSError, match="connection lost"):
            publish_messages(messages(spark, ("a", "hi", "r")), topic)
    else:
        publish_messages(messages(spark, ("a", "hi", "r")), topic)
    assert len(attempts) == 4
    assert collect_rows(read_messages(topic), "topic", "message") == (
        [] if failures == 4 else [("messages", "hi")]
    )


def test_kafka_uri_sets_brokers_and_topic(spark):
    topic = topics.open_topic(
        spark, "kafka://one:9092,two:9092", "messages", 3, {"kafka.client.id": "c"}
    )
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.client.id": "c",
    }
    expected_read_options = {
        "subscribe": "messages",
        "startingOffsets": "earliest",
        **common_options,
    }
    assert topic.read_options.items() >= expected_read_options.items()
    assert (
        topic.write_options.items()
        >= {"kafka.acks": "all", "kafka.retries": "3", **common_options}.items()
    )
    assert (
        topics.open_topic(spark, "kafka://one:9092/other", "messages").write_options[
            "topic"
        ]
        == "other"
    )


def test_kafka_round_trip_preserves_order_timestamps_lineage_and_headers(spark):
    schema = "log_partition int, position bigint, ts timestamp, record_key binary, record_value binary"
    records_df = make_df(spark, [(0, n, at(n), b"k", None) for n in (3, 1, 2)], schema)
    headers_expr = "array(named_struct('key', 'trace', 'value', binary('t')))"
    produced_df = topics.to_kafka_rows(
        records_df.selectExpr(
            "*", "position AS source_id", f"{headers_expr} AS headers"
        )
    )
    assert produced_df.dtypes[2] == (
        "headers",
        "array<struct<key:string,value:binary>>",
    )
    broker_df = produced_df.selectExpr(
        "*",
        "monotonically_increasing_id() AS offset",
        "'t' AS topic",
        "now() AS timestamp",
    )
    consumed_df = (
        topics.from_kafka_rows(broker_df)
        .orderBy("log_offset")
        .selectExpr("*", "headers.key")
    )
    assert collect_rows(
        consumed_df,
        "source_id",
        "source_offset",
        "ts",
        "record_key",
        "record_value",
        "key",
    ) == [(n, None, at(n), b"k", None, ("trace",)) for n in (1, 2, 3)]


def test_null_key_kafka_rows_preserve_partitioning_and_order(spark):
    schema = "log_partition int, position bigint, ts timestamp, record_key binary, record_value binary"
    records_df = make_df(
        spark, [(n % 5, -n, at(0), None, bytes([n])) for n in range(20)], schema
    )
    produced_rows = collect_rows(
        topics.to_kafka_rows(records_df, partitions=3), "value", "partition"
    )
    for source_partition in range(5):
        assert [row for row in produced_rows if row[0][0] % 5 == source_partition] == [
            (bytes([n]), source_partition % 3)
            for n in reversed(range(source_partition, 20, 5))
        ]


def test_retries_and_acks_are_configurable(spark, tmp_path, monkeypatch):
    options = topics.open_topic(
        spark, "kafka://one:9092", "messages", retries=7, acks="1"
    ).write_options
    assert (
        options.items()
        >= {
            "kafka.acks": "1",
            "kafka.retries": "7",
            "kafka.enable.idempotence": "false",
        }.items()
    )
    mock_write = Mock(side_effect=OSError("connection lost"))
    monkeypatch.setattr(DataFrameWriter, "parquet", mock_write)
    with pytest.raises(OSError, match="connection lost"):
        publish_messages(
            messages(spark, ("a", "hi", "r")),
            topics.open_topic(spark, str(tmp_path), "t", retries=1),
        )
    assert mock_write.call_count == 2


def test_scratch_tables_are_written_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark) in file
        for file in materialize(make_changelog(spark), "x").inputFiles()
    )


def test_scratch_step_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1), "x")
    with scratch_step(spark):
        scoped_df = materialize(spark.range(1), "x")
    assert ids(outer_df) == [0]
    assert not any(SharedPath(spark, file).exists() for file in scoped_df.inputFiles())


def test_concurrent_tasks_share_scratch_step_and_finish_before_error_is_raised(spark):
    scratch_files = []
    with scratch_step(spark), pytest.raises(ZeroDivisionError):
        run_concurrently(
            lambda: 1 / 0,
            lambda: scratch_files.extend(materialize(spark.range(1), "x").inputFiles()),
        )
    assert scratch_files
    assert not any(SharedPath(spark, file).exists() for file in scratch_files)


def test_table_with_single_large_row_group_is_repartitioned(
    spark, folders, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    input_tables = tables.Tables(spark, folders["stored"])
    assert input_tables["messages"].rdd.getNumPartitions() == 1
    monkeypatch.setattr(tables, "SPREAD_BYTES", 0)
    assert input_tables["messages"].rdd.getNumPartitions() == 8


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_shared_dir(configured_spark) == "hdfs:///shared"
