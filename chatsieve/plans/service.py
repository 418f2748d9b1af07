"""Streaming jobs that run the moderation service and its components over the stored tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from chatsieve.analytics.logs import build_halt_report
from chatsieve.concurrency import run_concurrently
from chatsieve.errors import BAD_RECORD_TEMPLATE, BadRecordError, OnError
from chatsieve.functions.lists import split_list_items
from chatsieve.operators.records import decode_messages
from chatsieve.operators.rules import decode_changelog
from chatsieve.plans.shared_sql import (
    LIST_ITEMS_EXPR,
    WITH,
    ordered_words_sql,
    live,
    masked,
)
from chatsieve.plans.workspace import Workspace
from chatsieve.schemas import MESSAGE_FIELDS
from chatsieve.sources.replay import Replay
from chatsieve.sources.scratch import materialize
from chatsieve.sources.topics import OUTPUT_TOPIC, RETRIES, FolderTopic
from chatsieve.sources.versioned import VersionedTable
from chatsieve.streaming.backlog import BacklogProcessor
from chatsieve.streaming.batches import running
from chatsieve.streaming.moderation import moderate_stream, moderate_typed_stream
from chatsieve.streaming.rule_tables import (
    StoredRules,
    maintain_rule_table,
    store_rules,
)
from chatsieve.streaming.service import ModerationService, ServiceSettings

# UTC start dates of the second and third waves (time ranges) of the archive replay.
WAVE_START_DATES = ("2025-03-24", "2025-04-14")

# Default cap on the records read from each log partition in one backlog step.
MAX_RECORDS_PER_STEP = 100_000


def _materialize_rule_table(workspace: Workspace, topic: str) -> DataFrame:
    """Stream a raw changelog topic into a rule table and return its active rules."""
    table = StoredRules(workspace.spark, workspace.path("table"))
    workspace.run_stream(
        topic,
        lambda stream: maintain_rule_table(
            decode_changelog(stream), table, workspace.progress
        ),
        any_order=True,
    )
    return table.live()


def maintain_block_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each recipient's block list from the raw changelog.

    Returns the final state of the stored table: each user's list as raw text and as an array of names, with
    the offset and timestamp of the record that set it.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    df = _materialize_rule_table(workspace, "block_topic").withColumn(
        "blocked_users", split_list_items("rule_value")
    )
    return df.selectExpr(
        "rule_key AS user_name", "rule_value", "blocked_users", "log_offset", "ts"
    )


MAINTAIN_BLOCK_TABLE_SQL = f"""{WITH}
SELECT rule_key AS user_name, rule_value, {LIST_ITEMS_EXPR} AS blocked_users, log_offset, ts FROM topic_blocks"""


def maintain_word_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the banned word table from the raw changelog.

    Returns the final state of the stored table: each active key and its word, with the offset and timestamp
    of the record that set it.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return _materialize_rule_table(workspace, "word_topic").selectExpr(
        "rule_key", "rule_value AS word", "log_offset", "ts"
    )


MAINTAIN_WORD_TABLE_SQL = f"""{WITH}
SELECT rule_key, rule_value AS word, log_offset, ts FROM topic_words"""


def _build_topic_rule_tables(workspace: Workspace) -> list[StoredRules]:
    """Build the block table and the word table from their full raw changelogs."""
    return run_concurrently(
        lambda: store_rules(
            decode_changelog(workspace.tables["block_topic"]),
            workspace.path("block-table"),
        ),
        lambda: store_rules(
            decode_changelog(workspace.tables["word_topic"]),
            workspace.path("word-table"),
        ),
    )


def moderate_topic_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the raw message log through moderation and return the contents of the output log.

    Both rule changelogs are fully consumed first. Every valid, unblocked record is delivered exactly once, in
    order within its partition, and is returned with its source partition and offset. Bad records are
    quarantined.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    block_table, word_table = _build_topic_rule_tables(workspace)
    output = workspace.log(OUTPUT_TOPIC)
    quarantine = workspace.table("quarantine")
    workspace.run_stream(
        "message_topic",
        lambda stream: moderate_stream(
            stream, block_table, word_table, output, quarantine, workspace.progress
        ),
    )
    return decode_messages(output.read()).selectExpr(
        "source_partition AS log_partition",
        "source_offset AS log_offset",
        "ts",
        "msg_key",
        *MESSAGE_FIELDS,
    )


MODERATE_TOPIC_STREAM_SQL = f"""{WITH}
SELECT log_partition, log_offset, ts, msg_key, author, {masked("words")} AS message, recipient
FROM (SELECT *, {ordered_words_sql("topic_words")} AS words
      FROM decoded ANTI JOIN topic_pairs USING (recipient, author) WHERE status = 'ok')"""


def drain_message_backlog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    step_records: int | None = None,
    max_steps: int | None = None,
    on_error: OnError = "quarantine",
    retries: int = RETRIES,
) -> DataFrame:
    """Moderate the backlog after an outage in bounded steps, committing each before starting the next.

    Each step reads the next `step_records` records from every log partition. The default is a quarter of the
    largest partition, capped at 100,000. Returns the progress log: one row per step and partition, with the
    offset range and the counts of rejected, blocked, delivered, masked and pending records. Rerunning with the
    same `work_dir` resumes after a failure or after `max_steps`, and picks up newly arrived records.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    records = workspace.tables["message_topic"]
    if step_records is None:
        counts_df = records.groupBy("log_partition").agg(
            count_distinct("log_offset").alias("n")
        )
        step_records = min(
            counts_df.selectExpr("coalesce((max(n) + 3) div 4, 1)").first()[0],
            MAX_RECORDS_PER_STEP,
        )
    output = FolderTopic(
        spark, workspace.path(OUTPUT_TOPIC), OUTPUT_TOPIC, retries=retries
    )
    quarantine = VersionedTable(spark, workspace.path("quarantine"), retries=retries)
    processor = BacklogProcessor(
        *_build_topic_rule_tables(workspace),
        output,
        quarantine,
        workspace.progress,
        on_error,
        retries,
    )
    return processor.drain(records, step_records, max_steps)


DRAIN_MESSAGE_BACKLOG_SQL = f"""{WITH},
queued AS (
    SELECT d.*, {ordered_words_sql("topic_words")} AS words, status = 'ok' AND p.author IS NULL AS passes,
           row_number() OVER (PARTITION BY log_partition ORDER BY log_offset) AS place,
           count(*) OVER (PARTITION BY log_partition) AS total
    FROM decoded d LEFT JOIN topic_pairs p ON p.recipient = d.recipient AND p.author = d.author
),
stepped AS (
    SELECT *, CAST((place - 1) // least((max(total) OVER () + 3) // 4, {MAX_RECORDS_PER_STEP}) + 1 AS INTEGER) AS step_no
    FROM queued
)
SELECT step_no, log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) FILTER (status <> 'ok') AS n_rejected, count(*) FILTER (status = 'ok' AND NOT passes) AS n_blocked,
       count(*) FILTER (passes) AS n_delivered, count(*) FILTER (passes AND {masked("words")} <> message) AS n_masked,
       min(total - place) AS n_waiting
FROM stepped GROUP BY step_no, log_partition"""


def moderate_stream_strict(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the moderation stream in fail-fast mode and report the first bad record in each partition.

    Rerunning with the same `work_dir` halts again without publishing anything new. Returns one row per log
    partition with its first bad record, the number of records before it, the number pending from that offset
    on, and the total number of bad records. Raises RuntimeError if the stream's outcome does not match the
    report.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    records = workspace.tables.stream("message_topic")
    tables = (
        *_build_topic_rule_tables(workspace),
        workspace.log(OUTPUT_TOPIC),
        workspace.table("quarantine"),
    )
    error_message = ""
    try:
        moderate_stream(
            records, *tables, workspace.progress, on_error="fail"
        ).awaitTermination()
    except StreamingQueryException as error:
        error_message = str(error)
        if BadRecordError.__name__ not in error_message:
            raise
    report_df = materialize(
        build_halt_report(workspace.tables["message_topic"]), "halts"
    )
    bad_records = (
        report_df.select("log_partition", "halt_offset", "status").dropna().collect()
    )
    if (error_message or bad_records) and not any(
        BAD_RECORD_TEMPLATE % row in error_message for row in bad_records
    ):
        raise RuntimeError(
            f"the stream should have halted at one of {bad_records}: {error_message or 'it ran to the end'}"
        )
    return report_df


MODERATE_STREAM_STRICT_SQL = f"""{WITH}
SELECT log_partition, halt_offset, max(status) FILTER (log_offset = halt_offset) AS status,
       count(*) FILTER (halt_offset IS NULL OR log_offset < halt_offset) AS n_before,
       count(*) FILTER (log_offset >= halt_offset) AS n_waiting,
       count(*) FILTER (status <> 'ok') AS n_bad
FROM (SELECT *, min(log_offset) FILTER (status <> 'ok') OVER (PARTITION BY log_partition) AS halt_offset
      FROM decoded)
GROUP BY log_partition, halt_offset"""


def moderate_stream_live_rules(
    spark: SparkSession, data_dir: str, wave_starts: Sequence[str] = WAVE_START_DATES
) -> DataFrame:
    """Replay the archive in waves (time ranges) through streaming queries that pick up rule updates.

    Each wave's rule updates are applied before its messages. The queries keep running between waves, and are
    restarted from their checkpoints before the last one. Returns the output log with each message's `wave`.
    Earlier output is never updated.
    """
    workspace = Workspace(spark, data_dir, None)
    wave_expr = " + ".join(
        ["1", *(f"int(ts >= TIMESTAMP '{day} 00:00:00Z')" for day in wave_starts)]
    )
    replay_factories = (
        partial(Replay, df, expr(wave_expr)) for df in workspace.tables.archive()
    )
    messages, block_log, word_log = run_concurrently(*replay_factories)
    blocks = StoredRules(spark, workspace.path("block-table"))
    words = StoredRules(spark, workspace.path("word-table"))
    output = workspace.log(OUTPUT_TOPIC)
    quarantine = workspace.table("quarantine")
    query_factories = (
        partial(
            maintain_rule_table,
            block_log.stream,
            blocks,
            f"{workspace.progress}/blocks",
        ),
        partial(
            maintain_rule_table, word_log.stream, words, f"{workspace.progress}/words"
        ),
        partial(
            moderate_typed_stream,
            messages.stream,
            blocks,
            words,
            output,
            quarantine,
            workspace.progress,
        ),
    )

    last_wave = len(wave_starts) + 1
    for waves in (range(1, last_wave), [last_wave]):
        with running(query_factories, "100 milliseconds") as (
            block_query,
            word_query,
            message_query,
        ):
            for wave_number in waves:
                block_log.release(wave_number)
                word_log.release(wave_number)
                block_query.processAllAvailable()
                word_query.processAllAvailable()
                messages.release(wave_number)
                message_query.processAllAvailable()
    return decode_messages(output.read()).selectExpr(
        "source_id AS seq", "ts", "msg_key", *MESSAGE_FIELDS, f"{wave_expr} AS wave"
    )


def _build_wave_sql(wave_number: int, start_ts: str, end_ts: str) -> str:
    blocks_sql, words_sql = (
        live(f"(FROM {log} WHERE ts < '{end_ts}')") for log in ("block_log", "word_log")
    )
    return f"""
    SELECT seq, ts, msg_key, author, {masked("words")} AS message, recipient, {wave_number} AS wave
    FROM (SELECT *, {ordered_words_sql(f"({words_sql})")} AS words FROM complete)
    ANTI JOIN (SELECT rule_key AS recipient, unnest({LIST_ITEMS_EXPR}) AS author FROM ({blocks_sql}))
        USING (recipient, author)
    WHERE ts >= '{start_ts}' AND ts < '{end_ts}'"""


_WAVE_BOUNDARIES = [
    "-infinity",
    *(f"{day} 00:00:00+00" for day in WAVE_START_DATES),
    "infinity",
]
MODERATE_STREAM_LIVE_RULES_SQL = WITH + " UNION ALL ".join(
    _build_wave_sql(wave_number, *_WAVE_BOUNDARIES[wave_number - 1 : wave_number + 1])
    for wave_number in (1, 2, 3)
)


def run_moderation_service(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the service end to end from empty logs: publish the inputs, build the rule tables and moderate.

    Rerunning with the same `work_dir` is incremental: only rows added since the last run are published and
    moderated, with no duplicate deliveries. Returns the output log decoded into typed messages.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    service = ModerationService(spark, ServiceSettings.in_folder(workspace.folder))
    service.publish_new(
        *(
            workspace.tables[name]
            for name in ("messages", "block_requests", "word_requests")
        )
    )
    service.run()
    return decode_messages(service.filtered_messages.read()).selectExpr(
        "source_id AS seq", "ts", "msg_key", *MESSAGE_FIELDS
    )


RUN_MODERATION_SERVICE_SQL = f"""{WITH},
requested_lists AS (
    SELECT user_name, coalesce(array_to_string(
        list_transform(arg_max(blocked_users, request_id), lambda n: coalesce(n, 'null')), ';'), '')
        AS rule_value
    FROM block_requests WHERE blocked_users IS NOT NULL GROUP BY user_name
),
requested_words AS (SELECT DISTINCT word AS rule_key, word AS rule_value FROM word_requests)
SELECT seq, ts, msg_key, author, {masked("words")} AS message, recipient
FROM (SELECT *, {ordered_words_sql("requested_words")} AS words FROM complete)
ANTI JOIN (SELECT user_name AS recipient, unnest({LIST_ITEMS_EXPR}) AS author FROM requested_lists)
    USING (recipient, author)"""
