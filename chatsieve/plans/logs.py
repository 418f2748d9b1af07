"""Jobs that write, read, convert and repair raw logs."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatsieve.concurrency import run_concurrently
from chatsieve.operators import publishing, records, repair, rollback, rules
from chatsieve.plans.shared_sql import PAYLOAD_EXPR, WITH, ordered_words_sql, masked
from chatsieve.plans.workspace import Workspace
from chatsieve.schemas import MESSAGE_FIELDS, POSITION_COLUMNS
from chatsieve.sources import topics
from chatsieve.sources.tables import Tables

RESTORE_POINT = datetime(2025, 5, 5, tzinfo=UTC)

_RULE_TOPICS = {"block_topic": topics.BLOCKS_TOPIC, "word_topic": topics.WORDS_TOPIC}


def _load_final_rule_tables(tables: Tables) -> list[DataFrame]:
    """Build the block table and the word table from their complete raw logs."""
    return [
        rules.rule_table(rules.decode_changelog(tables[name])) for name in _RULE_TOPICS
    ]


def _read_published_rules(log: topics.Topic) -> DataFrame:
    return log.read().selectExpr(
        "source_id AS request_id",
        "string(record_key) AS rule_key",
        "string(record_value) AS rule_value",
        *POSITION_COLUMNS,
    )


def publish_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the typed messages to a message log, and read it back.

    Every row becomes a record, including duplicates and rows with null fields. Records are partitioned by key,
    and offsets increase with `seq`. Returns each record's hex-encoded key, JSON payload and position.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    log = workspace.log(topics.MESSAGES_TOPIC)
    publishing.publish_messages(workspace.tables["messages"], log)
    return log.read().selectExpr(
        "source_id AS seq",
        "hex(record_key) AS key_hex",
        "string(record_value) AS payload",
        *POSITION_COLUMNS,
    )


def publish_block_lists(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each submitted block list as one upsert, and read the log back.

    Request order is preserved per user, so the last write wins for every consumer. Requests without a list
    go to a table of rejected requests, because consumers would interpret them as deletes.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    log = workspace.log(topics.BLOCKS_TOPIC)
    publishing.publish_block_lists(
        workspace.tables["block_requests"], log, workspace.table("rejected-requests")
    )
    return _read_published_rules(log)


def publish_banned_words(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each submitted word as one upsert, and read the log back.

    The word is both key and value, exactly as submitted, so duplicates leave the dictionary unchanged.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    log = workspace.log(topics.WORDS_TOPIC)
    publishing.publish_banned_words(workspace.tables["word_requests"], log)
    return _read_published_rules(log)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw message log into a typed table with a validation status for each record.

    Returns one row per distinct record. See `operators.records.decode_messages` for the statuses.
    """
    decoded = records.decode_messages(
        records.deduplicate_records(Tables(spark, data_dir)["message_topic"])
    )
    return decoded.select(*POSITION_COLUMNS, "ts", "msg_key", *MESSAGE_FIELDS, "status")


DECODE_MESSAGES_SQL = f"{WITH} SELECT * EXCLUDE (record_key, record_value) FROM decoded"


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, deduplicated messages from the message log, as a consumer would.

    This is the typed view for ad hoc analysis; `decode_messages` also returns the invalid records.
    """
    decoded = publishing.read_messages(Tables(spark, data_dir).topic("message_topic"))
    return decoded.filter("status = 'ok'").select(
        *POSITION_COLUMNS, "ts", "msg_key", *MESSAGE_FIELDS
    )


READ_MESSAGES_SQL = f"""{WITH}
SELECT * EXCLUDE (record_key, record_value, status) FROM decoded WHERE status = 'ok'"""


def encode_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the message log in the canonical wire format, so that equal messages have identical bytes.

    Clients differ in field order, whitespace and escaping. The decodable records are stored as a new log at
    their original positions, and `changed` is true if a value had to be rewritten.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    log = workspace.store(
        "standard-log", records.standardize_records(workspace.tables["message_topic"])
    )
    return log.selectExpr(
        *POSITION_COLUMNS,
        "hex(record_key) AS key_hex",
        "string(record_value) AS payload",
        "changed",
    )


ENCODE_MESSAGES_SQL = f"""{WITH}
SELECT log_partition, log_offset, hex(record_key) AS key_hex,
       if(status = 'null_payload', NULL, {PAYLOAD_EXPR}) AS payload,
       encode(payload) IS DISTINCT FROM record_value AS changed
FROM decoded WHERE status IN ('ok', 'null_field', 'null_payload')"""


def read_rule_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both raw rule logs into one changelog, keeping deletes and log positions.

    Returns one row per distinct record. `kind` is 'upsert', 'delete' or 'skipped' (null key), and
    `repaired` marks records in which invalid UTF-8 was replaced.
    """
    tables = Tables(spark, data_dir)
    block_changes = publishing.read_changelog(tables.topic("block_topic"))
    word_changes = publishing.read_changelog(tables.topic("word_topic"))
    return block_changes.selectExpr("'blocks' AS log_name", "*").union(
        word_changes.selectExpr("'words'", "*")
    )


READ_RULE_TOPICS_SQL = f"""{WITH}
SELECT log_name, log_partition, log_offset, ts, rule_key, rule_value,
       CASE WHEN rule_key IS NULL THEN 'skipped' WHEN rule_value IS NULL THEN 'delete'
            ELSE 'upsert' END AS kind,
       encode(rule_key) IS DISTINCT FROM record_key
           OR encode(rule_value) IS DISTINCT FROM record_value AS repaired
FROM (SELECT 'blocks' AS log_name, * FROM block_changes UNION ALL SELECT 'words', * FROM word_changes)"""


def roll_back_rules(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    restore_point: datetime = RESTORE_POINT,
    retries: int = topics.RETRIES,
    acks: str = topics.ACKS,
) -> DataFrame:
    """Roll back copies of both rule logs to a restore point by appending compensating records.

    Returns the appended records as read back: an 'upsert' or a 'delete', with the old and restored values, for each
    key whose rule has changed since `restore_point`. Rerunning with the same logs and `work_dir` appends nothing.
    To roll back a live log in place, pass it to `chatsieve.operators.rollback.roll_back`.
    """
    workspace = Workspace(spark, data_dir, work_dir)

    def roll_back_log(log_name: str, table_name: str) -> DataFrame:
        log = topics.open_topic(
            spark,
            workspace.copy_of_log(table_name),
            _RULE_TOPICS[table_name],
            retries=retries,
            acks=acks,
        )
        return rollback.roll_back(log, restore_point).selectExpr(
            f"'{log_name}' AS log_name", "*"
        )

    block_changes, word_changes = run_concurrently(
        partial(roll_back_log, "blocks", "block_topic"),
        partial(roll_back_log, "words", "word_topic"),
    )
    return block_changes.union(word_changes)


def write_filtered(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Moderate the raw logs into an output log in one batch, and return its serialized records.

    This backfills an output log without a streaming query. Each run skips records processed by earlier runs with
    the same `work_dir`. Bad records are quarantined, and every row includes the position of its source record.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    tables = workspace.tables
    log = workspace.log(topics.OUTPUT_TOPIC)
    undelivered_tables = workspace.table("blocked"), workspace.table("quarantine")
    repair.moderate_new_records(
        tables["message_topic"],
        *_load_final_rule_tables(tables),
        log,
        *undelivered_tables,
    )
    return log.read().selectExpr(
        "source_partition",
        "source_offset",
        "ts",
        "hex(record_key) AS key_hex",
        "string(record_value) AS payload",
    )


WRITE_FILTERED_SQL = f"""{WITH}
SELECT log_partition AS source_partition, log_offset AS source_offset, ts,
       hex(record_key) AS key_hex, {PAYLOAD_EXPR} AS payload
FROM (SELECT * REPLACE ({masked("words")} AS message)
      FROM (SELECT *, {ordered_words_sql("topic_words")} AS words
            FROM decoded ANTI JOIN topic_pairs USING (recipient, author) WHERE status = 'ok'))"""


def replay_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the bad records, then replay and moderate those with recoverable errors.

    A bad key or an extra field should not cause message loss. Each quarantined record is returned with its
    original status and its outcome: 'delivered', 'blocked' or 'unrecoverable'. A later run with the same
    `work_dir` adds any new bad records and never delivers a record twice.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    tables = workspace.tables
    quarantine = workspace.table("quarantine")
    recovered = workspace.table("recovered")
    bad_records = records.get_bad_records(
        records.decode_messages(tables["message_topic"])
    )
    quarantine.append(
        repair.exclude_processed_records(
            records.deduplicate_records(bad_records), quarantine, recovered
        )
    )
    sink = workspace.log(topics.OUTPUT_TOPIC)
    replayed = repair.replay_quarantine(
        quarantine, *_load_final_rule_tables(tables), sink, recovered
    )
    outcomes = recovered.read().unionByName(
        replayed.filter("outcome = 'unrecoverable'")
    )
    return outcomes.select(*POSITION_COLUMNS, "status", "outcome", *MESSAGE_FIELDS)


REPLAY_QUARANTINE_SQL = f"""{WITH},
replayed AS (
    SELECT c.*, {ordered_words_sql("topic_words")} AS words, CASE
        WHEN c.author IS NULL OR message IS NULL OR c.recipient IS NULL
            OR len(list_filter(texts, lambda t, i: t[1] IN ('{{', '[')
                               AND names[i] IN ('author', 'message', 'recipient'))) > 0
            THEN 'unrecoverable'
        WHEN p.author IS NOT NULL THEN 'blocked' ELSE 'delivered' END AS outcome
    FROM classified c LEFT JOIN topic_pairs p ON p.recipient = c.recipient AND p.author = c.author
    WHERE status <> 'ok'
)
SELECT log_partition, log_offset, status, outcome,
       if(outcome = 'unrecoverable', NULL, author) AS author,
       if(outcome = 'delivered', {masked("words")}, NULL) AS message,
       if(outcome = 'unrecoverable', NULL, recipient) AS recipient
FROM replayed"""
