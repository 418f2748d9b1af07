"""Batch moderation of the message archive."""

from pyspark.sql import DataFrame, SparkSession

from chatsieve.concurrency import run_concurrently
from chatsieve.operators import blocking, masking, moderation, repair, rules
from chatsieve.plans.shared_sql import WITH, ordered_words_sql, masked
from chatsieve.plans.workspace import Workspace
from chatsieve.sources.tables import Tables


def moderate_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the delivered messages table using the current rules.

    Use this to rebuild the output after data loss or a rule change. Returns every unblocked message with
    its text masked. Messages with a null field go to a quarantine table, and a rerun overwrites both
    tables.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    delivered_table = workspace.table("delivered")
    moderation.backfill(
        *workspace.tables.archive(), delivered_table, workspace.table("quarantine")
    )
    return delivered_table.read()


MODERATE_MESSAGES_SQL = f"{WITH} SELECT * FROM delivered"


def moderate_as_of(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the messages delivered under the rules in effect at each message's event time.

    This point-in-time replay matches what a service with no lag would have delivered. A rule takes effect
    at its `ts`, so later rules never change a row. Messages with a null field go to a quarantine table.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    messages, block_log, word_log = workspace.tables.archive()
    delivered_df, _ = run_concurrently(
        lambda: moderation.moderate_as_of(messages, block_log, word_log),
        lambda: workspace.table("quarantine").replace(
            moderation.get_incomplete_messages(messages)
        ),
    )
    return delivered_df


MODERATE_AS_OF_SQL = f"""{WITH}
SELECT seq, ts, msg_key, author, masked_text AS message, recipient
FROM judged_then WHERE verdict IN ('masked', 'clean')"""


def drop_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out messages whose author is blocked by the recipient, without masking.

    Intended for consumers that need the original text. Rows are not modified, and those with a null author
    or recipient are kept.
    """
    tables = Tables(spark, data_dir)
    return blocking.drop_blocked(
        tables["messages"], rules.rule_table(tables["block_log"])
    )


DROP_BLOCKED_SQL = (
    f"{WITH} SELECT * FROM messages ANTI JOIN pairs USING (recipient, author)"
)


def mask_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each banned word with an asterisk in every message, without applying block lists.

    Intended for exports that must be safe for any audience. No rows are dropped, and null text stays null.
    """
    tables = Tables(spark, data_dir)
    return masking.mask_words(tables["messages"], rules.rule_table(tables["word_log"]))


MASK_WORDS_SQL = f"""{WITH}
SELECT seq, ts, msg_key, author, {masked("words")} AS message, recipient
FROM (SELECT *, {ordered_words_sql("word_table")} AS words FROM messages)"""


def mask_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply masking repeatedly until the text no longer changes.

    A single pass can create a new match for a banned word that contains an asterisk. Returns the messages
    changed by masking, with their final text and n_passes, the number of passes that changed it.
    """
    tables = Tables(spark, data_dir)
    return masking.mask_until_stable(
        tables["messages"], rules.rule_table(tables["word_log"])
    )


MASK_UNTIL_STABLE_SQL = f"""{WITH},
passes AS (
    SELECT seq, message, 0 AS n_passes, {ordered_words_sql("word_table")} AS words
    FROM messages SEMI JOIN hits USING (seq)
    UNION ALL
    SELECT seq, {masked("words")}, n_passes + 1, words FROM passes WHERE {masked("words")} <> message
)
SELECT seq, arg_max(message, n_passes) AS message, max(n_passes) AS n_passes
FROM passes GROUP BY seq HAVING max(n_passes) > 0"""


def mask_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose masked text depends on the dictionary order.

    These indicate overlapping dictionary entries that should be cleaned up. Each row shows the text masked
    in key order, in reverse key order, and with the longest words first.
    """
    tables = Tables(spark, data_dir)
    return masking.find_mask_order_conflicts(
        tables["messages"], rules.rule_table(tables["word_log"])
    )


MASK_ORDER_CONFLICTS_SQL = f"""{WITH}
SELECT seq, {masked("up")} AS by_key, {masked("down")} AS by_key_reversed,
       {masked("by_length")} AS longest_first
FROM (SELECT *, {ordered_words_sql("word_table")} AS up, {ordered_words_sql("word_table", "rule_key DESC")} AS down,
             {ordered_words_sql("word_table", "length(rule_value) DESC, rule_key")} AS by_length
      FROM messages)
WHERE by_key <> by_key_reversed OR by_key <> longest_first"""


def message_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's verdict as of its event time, along with the rules that matched.

    Serves as the audit trail for handling complaints. For a 'blocked' message, block_seq identifies the
    block log row responsible. For a 'masked' message, `words` lists the banned words it contains.
    """
    verdicts_df = moderation.judge_as_of(*Tables(spark, data_dir).archive())
    return verdicts_df.select("seq", "verdict", "block_seq", "words")


MESSAGE_VERDICTS_SQL = f"""{WITH}
SELECT seq, verdict, if(verdict = 'blocked', block_seq, NULL) AS block_seq,
       if(verdict = 'masked', list_sort(list_distinct(present)), []) AS words
FROM judged_then"""


def remoderate_delivered(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile the delivered messages table with the current rules and return the corrections.

    On the first run, the table is initialized from point-in-time moderation. A correction is 'retract' if
    the message is now blocked, 'release' if it is no longer blocked, or 'rewrite' if its masking changed.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    archive = workspace.tables.archive()
    delivered = workspace.table("delivered")
    if not delivered.version():
        delivered.replace(moderation.screened(moderation.moderate_as_of, *archive))
    return repair.correct_deliveries(
        delivered, moderation.screened(moderation.moderate, *archive)
    ).drop("new_row")


REMODERATE_DELIVERED_SQL = f"""{WITH}
SELECT seq,
       CASE WHEN new_message IS NULL THEN 'retract' WHEN old_message IS NULL THEN 'release'
            ELSE 'rewrite' END AS correction,
       old_message, new_message
FROM (SELECT seq, masked_text AS old_message FROM judged_then WHERE verdict IN ('masked', 'clean'))
FULL JOIN (SELECT seq, message AS new_message FROM delivered) USING (seq)
WHERE old_message IS DISTINCT FROM new_message"""


def import_words_and_mask(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert all submitted words into the dictionary and return the messages whose masking changes.

    The merged dictionary is stored as a new version. Each row shows the masked text before and after, so
    the impact of a bulk import can be reviewed.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    dictionary = workspace.table("dictionary")
    if not dictionary.version():
        dictionary.replace(
            rules.rule_table(workspace.tables["word_log"]).select(
                "rule_key", "rule_value"
            )
        )
    old_words_df = dictionary.read()
    dictionary.replace(
        rules.import_words(old_words_df, workspace.tables["word_requests"])
    )
    return masking.compare_word_table_masking(
        workspace.tables["messages"], old_words_df, dictionary.read()
    )


IMPORT_WORDS_AND_MASK_SQL = f"""{WITH},
imported AS (
    SELECT rule_key, rule_value FROM word_table ANTI JOIN word_requests ON word = rule_key
    UNION ALL
    SELECT DISTINCT word, word FROM word_requests WHERE word IS NOT NULL
)
SELECT seq, {masked("old_words")} AS old_message, {masked("new_words")} AS new_message
FROM (SELECT *, {ordered_words_sql("word_table")} AS old_words, {ordered_words_sql("imported")} AS new_words FROM messages)
WHERE old_message <> new_message"""
