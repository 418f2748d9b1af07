"""Streaming monitoring jobs that process all available data in the input tables, then stop."""

from pyspark.sql import DataFrame, SparkSession

from chatsieve.analytics.logs import summarize_archive
from chatsieve.concurrency import run_concurrently
from chatsieve.operators.masking import build_banned_word_index
from chatsieve.operators.rules import decode_changelog
from chatsieve.plans.shared_sql import DISTINCT_NAMES_EXPR, UTC_DAY_EXPR, WITH
from chatsieve.plans.workspace import Workspace
from chatsieve.streaming import alerts, archive, counters, evidence, sessions
from chatsieve.streaming.rule_tables import store_rules

_HOUR_START_EXPR = "to_timestamp(floor(epoch(ts) / 3600) * 3600)"


def stream_archive_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the raw message log into a date-partitioned archive and a quarantine table, and summarize both.

    Each record is written once, under the UTC date of its event time, even if it arrives late. The result
    counts the stored records, and the characters in valid messages, by day, log partition and status.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    archive_table = archive.open_archive_table(spark, workspace.path("archive"))
    quarantine_table = archive.open_quarantine_table(
        spark, workspace.path("quarantine")
    )
    workspace.run_stream(
        "message_topic",
        lambda df: archive.archive_messages(
            df, archive_table, quarantine_table, workspace.progress
        ),
    )
    return summarize_archive(archive_table.read(), quarantine_table.read())


STREAM_ARCHIVE_MESSAGES_SQL = f"""{WITH}
SELECT {UTC_DAY_EXPR} AS day, log_partition, status, count(*) AS n_records,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       CAST(sum(if(status = 'ok', length(message), 0)) AS BIGINT) AS n_chars
FROM decoded GROUP BY ALL"""


def stream_drop_retries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Remove duplicates caused by send retries from the message stream.

    Rows that match on every column except `seq` are duplicates. The first to arrive is kept, no matter how
    much later its duplicates arrive.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    deduplicated_table = archive.open_deduplicated_messages_table(
        spark, workspace.path("sends")
    )
    workspace.run_stream(
        "messages",
        lambda df: archive.drop_retries(df, deduplicated_table, workspace.progress),
    )
    return deduplicated_table.read().drop("day")


STREAM_DROP_RETRIES_SQL = """
SELECT min(seq) AS seq, ts, msg_key, author, message, recipient FROM messages GROUP BY ALL"""


def stream_hourly_verdicts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of rejected, blocked, masked and clean messages.

    The counts feed a dashboard. Returns one row per UTC hour and verdict. Late messages are counted in the
    hour of their event time.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    rule_tables = run_concurrently(
        lambda: store_rules(
            workspace.tables["block_log"], workspace.path("block-table")
        ),
        lambda: store_rules(workspace.tables["word_log"], workspace.path("word-table")),
    )
    counts_table = counters.open_verdict_counts_table(spark, workspace.path("counts"))
    workspace.run_stream(
        "messages",
        lambda df: counters.count_verdicts(
            df, *rule_tables, counts_table, workspace.progress
        ),
        any_order=True,
    )
    return counts_table.read()


STREAM_HOURLY_VERDICTS_SQL = f"""{WITH}
SELECT {_HOUR_START_EXPR} AS hour_start, coalesce(verdict, 'rejected') AS verdict, count(*) AS n_messages
FROM messages LEFT JOIN (SELECT seq, verdict FROM judged) USING (seq) GROUP BY 1, 2"""


def stream_blocker_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the number of users blocking each author, accounting for unblocks and deleted lists.

    A rising count is the earliest sign of an abusive account. Authors who are no longer blocked are omitted.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    counts_table = counters.open_blocker_counts_table(spark, workspace.path("counts"))
    workspace.run_stream(
        "block_topic",
        lambda df: counters.count_blockers(
            decode_changelog(df), counts_table, workspace.progress
        ),
    )
    return counts_table.read()


STREAM_BLOCKER_COUNTS_SQL = f"""{WITH}
SELECT author, count(*) AS n_blockers
FROM (SELECT unnest({DISTINCT_NAMES_EXPR}) AS author FROM topic_blocks) GROUP BY author"""


def stream_flood_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert on authors who message many recipients within ten minutes.

    A flood ends before its recipients can block the author. Returns one row per author and sliding window
    with at least 20 messages to at least 10 recipients. A low `n_texts` indicates repeated text.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    alerts_table = alerts.open_flood_table(spark, workspace.path("alerts"))
    workspace.run_stream(
        "messages",
        lambda df: alerts.alert_on_floods(df, alerts_table, workspace.progress),
        any_order=True,
    )
    return alerts_table.read()


STREAM_FLOOD_ALERTS_SQL = f"""{WITH}
SELECT author, to_timestamp((floor(epoch(ts) / 300) - back) * 300) AS window_start,
       count(*) AS n_messages, count(DISTINCT recipient) AS n_recipients,
       count(DISTINCT message) AS n_texts
FROM (SELECT *, unnest([0, 1]) AS back FROM complete)
GROUP BY ALL HAVING n_messages >= 20 AND n_recipients >= 10"""


def stream_pile_on_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert when three or more authors send banned words to one recipient within an hour.

    No single author stands out in such an attack. Returns one row per recipient and UTC hour, with counts
    of offending authors, flagged messages and total messages.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    word_index = build_banned_word_index(workspace.tables["word_log"])
    alerts_table = alerts.open_pile_on_table(spark, workspace.path("alerts"))
    workspace.run_stream(
        "messages",
        lambda df: alerts.alert_on_pile_ons(
            df, word_index, alerts_table, workspace.progress
        ),
        any_order=True,
    )
    return alerts_table.read()


STREAM_PILE_ON_ALERTS_SQL = f"""{WITH}
SELECT recipient, {_HOUR_START_EXPR} AS hour_start, count(DISTINCT author) FILTER (flagged) AS n_authors,
       count(*) FILTER (flagged) AS n_flagged, count(*) AS n_messages
FROM judged GROUP BY ALL HAVING n_authors >= 3"""


def stream_repeat_offenders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert when an author sends three messages containing banned words within 24 hours.

    The strike count resets after each alert. Each row identifies the third strike, with the first strike's
    `seq` as `first_seq` and the author's running alert count as `alert_no`.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    word_index = build_banned_word_index(workspace.tables["word_log"])
    alerts_table = alerts.open_offender_table(spark, workspace.path("alerts"))
    workspace.run_stream(
        "messages",
        lambda df: alerts.alert_on_repeat_offenders(
            df, word_index, alerts_table, workspace.progress
        ),
        any_order=True,
    )
    return alerts_table.read()


STREAM_REPEAT_OFFENDERS_SQL = f"""{WITH},
triples AS (
    SELECT seq, author, ts, lag(seq, 2) OVER by_time AS first_seq, row_number() OVER by_time AS place
    FROM judged WHERE flagged
    WINDOW by_time AS (PARTITION BY author ORDER BY ts, seq)
    QUALIFY epoch_us(ts) - epoch_us(lag(ts, 2) OVER by_time) <= 86400000000
),
raised AS (
    SELECT author, min(place) AS place, CAST(1 AS BIGINT) AS alert_no FROM triples GROUP BY author
    UNION ALL
    SELECT t.author, min(t.place), alert_no + 1
    FROM raised r JOIN triples t ON t.author = r.author AND t.place >= r.place + 3
    GROUP BY t.author, alert_no
)
SELECT seq, author, ts, first_seq, alert_no FROM raised JOIN triples USING (author, place)"""


def stream_conversation_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize messages into two-person conversations and record who first used a banned word.

    Moderators need this context to distinguish provocation from response. A session ends after more than 30
    minutes of inactivity. `first_offender` is null if the session has no flagged messages.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    word_index = build_banned_word_index(workspace.tables["word_log"])
    sessions_table = sessions.open_sessions_table(spark, workspace.path("sessions"))
    sessions.track_sessions(
        workspace.tables.stream("messages"),
        word_index,
        sessions_table,
        workspace.progress,
    ).awaitTermination()
    return (
        sessions_table.read()
        .selectExpr("*", "first_offence.author AS first_offender")
        .drop("first_offence")
    )


STREAM_CONVERSATION_SESSIONS_SQL = f"""{WITH},
gaps AS (
    SELECT *, least(author, recipient) AS user_a, greatest(author, recipient) AS user_b,
           epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_a, user_b ORDER BY ts, seq)) AS gap
    FROM judged
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000)
                  OVER (PARTITION BY user_a, user_b ORDER BY ts, seq) AS session_no
    FROM gaps
)
SELECT user_a, user_b, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_messages,
       count(*) FILTER (flagged) AS n_flagged,
       first(author ORDER BY ts, seq) FILTER (flagged) AS first_offender
FROM numbered GROUP BY user_a, user_b, session_no"""


def stream_block_triggers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join each block list update to the messages its blocked authors sent that user in the preceding hour.

    These messages are the likely reason for a block. Returns one row per block log entry and matching
    message. `lead_us` is the time from the message to the update, in microseconds.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    evidence_table = evidence.open_evidence_table(spark, workspace.path("evidence"))
    input_streams = workspace.tables.stream("block_log"), workspace.tables.stream(
        "messages"
    )
    evidence.collect_evidence(
        *input_streams, evidence_table, workspace.progress
    ).awaitTermination()
    return evidence_table.read()


STREAM_BLOCK_TRIGGERS_SQL = f"""{WITH}
SELECT e.seq AS block_seq, m.seq, recipient, m.author, epoch_us(e.ts) - epoch_us(m.ts) AS lead_us
FROM log_edges e JOIN complete m ON m.recipient = e.user_name AND m.author = e.author
WHERE lead_us BETWEEN 0 AND 3600000000"""
