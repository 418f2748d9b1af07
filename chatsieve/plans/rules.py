"""Rule tables and their history."""

from pyspark.sql import DataFrame, SparkSession

from chatsieve.operators import blocking, history, rules
from chatsieve.plans.shared_sql import (
    LIST_ITEMS_EXPR,
    DISTINCT_NAMES_EXPR,
    UTC_DAY_EXPR,
    WITH,
)
from chatsieve.plans.workspace import Workspace
from chatsieve.sources.tables import Tables


def block_list_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the block log into a snapshot of each recipient's latest block list.

    The snapshot has the same schema as the log, so any job can read it instead of the log to avoid
    repeating the compaction.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return workspace.store(
        "block-table", rules.rule_table(workspace.tables["block_log"])
    )


BLOCK_LIST_TABLE_SQL = f"{WITH} SELECT rule_key, rule_value, seq, ts FROM block_table"


def banned_word_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the word log into a snapshot of its active entries.

    The snapshot has the same schema as the log, so any job can read it instead of the log.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return workspace.store("word-table", rules.rule_table(workspace.tables["word_log"]))


BANNED_WORD_TABLE_SQL = f"{WITH} SELECT rule_key, rule_value, seq, ts FROM word_table"


def word_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the banned words in the order they are applied during masking.

    The order determines the result when words overlap. Returns one row per active key, with its position in
    `turn`. Empty words and words duplicated across keys are kept.
    """
    dictionary_df = rules.word_dictionary(
        rules.rule_table(Tables(spark, data_dir)["word_log"])
    )
    return dictionary_df.select("rule_key", "word", "seq", "turn")


WORD_DICTIONARY_SQL = f"""{WITH}
SELECT rule_key, rule_value AS word, seq, row_number() OVER (ORDER BY rule_key) AS turn
FROM word_table"""


def blocked_users_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the blocked authors for each message recipient.

    Lists are parsed the same way as for blocking: order, duplicates and non-trailing empty names are
    preserved. has_list distinguishes a missing list from an empty one.
    """
    tables = Tables(spark, data_dir)
    recipients_df = (
        tables["messages"].selectExpr("recipient AS user_name").dropna().distinct()
    )
    return blocking.blocked_users_for(
        recipients_df, rules.rule_table(tables["block_log"])
    )


BLOCKED_USERS_FOR_SQL = f"""{WITH}
SELECT user_name, rule_value IS NOT NULL AS has_list, {LIST_ITEMS_EXPR} AS blocked_users
FROM (SELECT DISTINCT recipient AS user_name FROM messages WHERE recipient IS NOT NULL)
LEFT JOIN block_table ON rule_key = user_name"""


def merge_block_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the raw block changelog into the stored block table and return a per-user diff.

    On the first run, the table is initialized from the compacted archive. Changelog records always take
    precedence over archived rows. Returns each user who has a list before or after the merge, with the old
    and new lists and whether the row was inserted, updated, deleted or unchanged.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    table = workspace.table("block-table")
    if not table.version():
        table.replace(
            rules.rule_table(workspace.tables["block_log"]).select(
                "rule_key", "rule_value"
            )
        )
    changes_df = rules.last_changes(
        rules.decode_changelog(workspace.tables["block_topic"])
    )
    old_version = table.version()
    new_version = table.replace(
        rules.apply_changes(table.read(old_version), changes_df), after=old_version
    )
    diff_df = rules.compare_rule_tables(
        table.read(old_version), table.read(new_version)
    )
    return diff_df.withColumnRenamed("rule_key", "user_name")


MERGE_BLOCK_UPDATES_SQL = f"""{WITH},
merged AS (
    SELECT rule_key, rule_value FROM block_table ANTI JOIN block_changes USING (rule_key)
    UNION ALL
    SELECT rule_key, rule_value FROM topic_blocks
)
SELECT rule_key AS user_name, o.rule_value AS old_value, n.rule_value AS new_value,
       CASE WHEN old_value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'deleted'
            WHEN old_value = new_value THEN 'unchanged' ELSE 'updated' END AS effect
FROM block_table o FULL JOIN merged n USING (rule_key)"""


def weekly_rule_snapshots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write snapshots of both rule tables as of every Monday, partitioned by snapshot date and log name.

    This lets an audit read a single week without replaying the log. Each row is a rule in effect at
    00:00 UTC on snapshot_date, with the `seq` of the log row that set it.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    snapshots_df = history.build_weekly_snapshots(
        workspace.tables.stacked("log_name", "block_log", "word_log")
    )
    stored_df = workspace.store(
        "weekly-rules", snapshots_df, partition_by=["snapshot_date", "log_name"]
    )
    return stored_df.select(*snapshots_df.columns)


WEEKLY_RULE_SNAPSHOTS_SQL = f"""
WITH logs AS (
    SELECT 'block_log' AS log_name, * FROM block_log UNION ALL SELECT 'word_log', * FROM word_log
), mondays AS (
    SELECT unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS monday
    FROM (SELECT date_trunc('week', {UTC_DAY_EXPR}) + INTERVAL 7 DAY AS monday FROM logs)
)
SELECT CAST(monday AS DATE) AS snapshot_date, log_name, rule_key, rule_value, seq
FROM mondays JOIN logs ON ts AT TIME ZONE 'UTC' <= monday
WHERE rule_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY monday, log_name, rule_key ORDER BY ts DESC, seq DESC) = 1
    AND rule_value IS NOT NULL"""


def block_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full-list upserts into individual block and unblock events.

    The log records the full list on every change, but consumers usually need the delta. Each row is one name
    added or removed relative to the user's previous log row, in arrival order.
    """
    return history.extract_block_list_changes(Tables(spark, data_dir)["block_log"])


BLOCK_LIST_CHANGES_SQL = f"""
WITH sets AS (
    SELECT seq, ts, rule_key AS user_name, {DISTINCT_NAMES_EXPR} AS names,
           lag(names, 1, []) OVER (PARTITION BY rule_key ORDER BY seq) AS earlier
    FROM block_log WHERE rule_key IS NOT NULL
)
SELECT seq, author, ts, user_name, if(list_contains(names, author), 'block', 'unblock') AS change
FROM (SELECT *, unnest(names || earlier) AS author FROM sets)
WHERE list_contains(names, author) <> list_contains(earlier, author)"""


def block_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each user-author block (SCD Type 2).

    Each row is one continuous block over [valid_from, valid_to), where valid_to is null while the block is
    active. Resending a list does not split an interval.
    """
    return history.block_periods(Tables(spark, data_dir)["block_log"])


BLOCK_PERIODS_SQL = f"{WITH} SELECT * FROM block_periods"
