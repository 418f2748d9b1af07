"""Data quality checks for the logs and block lists."""

from pyspark.sql import DataFrame, SparkSession

from chatsieve.analytics import blocks, logs
from chatsieve.operators.rules import rule_table
from chatsieve.plans.shared_sql import UTC_DAY_EXPR, WITH
from chatsieve.sources.tables import Tables


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the three raw logs for offset gaps and duplicate records.

    Gaps may indicate data loss. Returns one row per log and partition with its offset range, its distinct
    and duplicate record counts, and the number, total length and maximum length of its gaps.
    """
    topics = Tables(spark, data_dir).stacked(
        "table_name", "message_topic", "block_topic", "word_topic"
    )
    return logs.audit_offsets(topics)


TOPIC_OFFSET_AUDIT_SQL = """
WITH offsets AS (
    SELECT table_name, log_partition, log_offset, count(*) AS copies,
           log_offset - 1
               - lag(log_offset) OVER (PARTITION BY table_name, log_partition ORDER BY log_offset) AS gap
    FROM (SELECT 'message_topic' AS table_name, * FROM message_topic
          UNION ALL SELECT 'block_topic', * FROM block_topic
          UNION ALL SELECT 'word_topic', * FROM word_topic)
    GROUP BY table_name, log_partition, log_offset
)
SELECT table_name, log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) AS n_records, CAST(sum(copies - 1) AS BIGINT) AS n_repeats,
       count(*) FILTER (gap > 0) AS n_gaps, CAST(coalesce(sum(gap), 0) AS BIGINT) AS n_missing,
       coalesce(max(gap), 0) AS longest_gap
FROM offsets GROUP BY ALL"""


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each day's messages arrived.

    Use this to choose a watermark delay. Lateness is the maximum event time seen so far minus the message's
    own event time. Each row counts the messages that are more than a minute, an hour and a day late.
    """
    return logs.compute_daily_lateness(Tables(spark, data_dir)["messages"])


LATE_MESSAGE_REPORT_SQL = f"""
SELECT {UTC_DAY_EXPR} AS day, count(*) AS n_messages, count(*) FILTER (late > 60000000) AS n_over_minute,
       count(*) FILTER (late > 3600000000) AS n_over_hour,
       count(*) FILTER (late > 86400000000) AS n_over_day, max(late) AS max_late_us
FROM (SELECT ts, epoch_us(max(ts) OVER (ORDER BY seq)) - epoch_us(ts) AS late FROM messages)
GROUP BY ALL"""


def rule_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the effective changes, resends, no-op deletes and backdated rows in each rule log.

    Clients that resend or backdate rules bloat the logs. Each row is compared with the previous row for
    the same key in arrival order, and counts are grouped by log, UTC day and change type.
    """
    return logs.summarize_rule_log_health(
        Tables(spark, data_dir).stacked("log_name", "block_log", "word_log")
    )


RULE_LOG_HEALTH_SQL = f"""
WITH compared AS (
    SELECT *, lag(rule_value) OVER by_arrival AS old_value, lag(ts) OVER by_arrival AS old_ts
    FROM (SELECT 'block_log' AS log_name, * FROM block_log UNION ALL SELECT 'word_log', * FROM word_log)
    WINDOW by_arrival AS (PARTITION BY log_name, rule_key ORDER BY seq)
)
SELECT log_name, {UTC_DAY_EXPR} AS day,
       CASE WHEN rule_key IS NULL THEN 'skipped'
            WHEN rule_value IS NULL THEN if(old_value IS NULL, 'void_delete', 'delete')
            WHEN old_value IS NULL THEN 'insert'
            WHEN old_value = rule_value THEN 'resend' ELSE 'update' END AS kind,
       count(*) AS n_rows, count(DISTINCT rule_key) AS n_keys,
       count(rule_key) FILTER (ts < old_ts) AS n_backdated
FROM compared GROUP BY ALL"""


def block_list_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid or ineffective entries in the current block lists.

    Names must match exactly, so an entry with extra spaces or the wrong case silently has no effect. `fault`
    is 'empty', 'repeated', 'self', 'padded', 'wrong_case' or 'unknown'.
    """
    tables = Tables(spark, data_dir)
    return blocks.find_block_list_faults(
        rule_table(tables["block_log"]), tables["messages"]
    )


BLOCK_LIST_FAULTS_SQL = f"""{WITH},
known AS (SELECT author AS name FROM messages UNION SELECT recipient FROM messages),
items AS (
    SELECT rule_key AS user_name, parts, unnest(parts) AS item,
           CAST(generate_subscripts(parts, 1) AS INTEGER) AS item_no
    FROM (SELECT *, string_split(rule_value, ';') AS parts FROM block_table WHERE rule_value <> '')
)
SELECT * FROM (
    SELECT user_name, item_no, item,
           CASE WHEN item = '' THEN 'empty' WHEN list_position(parts, item) < item_no THEN 'repeated'
                WHEN item = user_name THEN 'self' WHEN item IN (FROM known) THEN NULL
                WHEN trim(item, ' ') IN (FROM known) THEN 'padded'
                WHEN lower(item) IN (SELECT lower(name) FROM known) THEN 'wrong_case'
                ELSE 'unknown' END AS fault
    FROM items
) WHERE fault IS NOT NULL"""
