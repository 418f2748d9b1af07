"""Builds rule tables from rule changelogs.

A changelog has rule_key, rule_value and a position: `seq` in the archive, or log_offset and
log_partition in a raw log. A rule table is a compacted changelog with one active row per key, so any
function that accepts a changelog also accepts a rule table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chatsieve.functions import named_exprs
from chatsieve.functions.wire import decode_utf8_lossy
from chatsieve.operators.ordering import get_latest_records, with_row_number
from chatsieve.schemas import POSITION_COLUMNS


def decode_changelog(records: DataFrame) -> DataFrame:
    """Decode batch or streaming raw rule records into a changelog, keeping deletes and duplicates.

    `repaired` is true if the key or the value contained invalid UTF-8.
    """
    return records.select(
        *POSITION_COLUMNS,
        "ts",
        decode_utf8_lossy("record_key").alias("rule_key"),
        decode_utf8_lossy("record_value").alias("rule_value"),
        *named_exprs(
            kind="""CASE WHEN record_key IS NULL THEN 'skipped'
                         WHEN record_value IS NULL THEN 'delete' ELSE 'upsert' END""",
            repaired="""(is_valid_utf8(string(record_key))
                         AND is_valid_utf8(string(record_value))) IS FALSE""",
        ),
    )


def last_changes(changelog: DataFrame) -> DataFrame:
    """Return the latest row for each key, including deletes, by log position rather than timestamp."""
    order_columns = (
        ["seq"] if "seq" in changelog.columns else ["log_offset", "log_partition"]
    )
    keyed = changelog.filter("rule_key IS NOT NULL")
    return get_latest_records(
        keyed.selectExpr("rule_key", "rule_value", *order_columns, "ts"),
        ["rule_key"],
        order_columns,
    )


def rule_table(changelog: DataFrame) -> DataFrame:
    """Return the active rules at the end of a log: block lists by recipient, or banned words by key.

    Deletes are filtered out after selecting the latest row per key; doing so earlier would restore deleted rules.
    """
    return last_changes(changelog).filter("rule_value IS NOT NULL")


def word_dictionary(word_table: DataFrame) -> DataFrame:
    """Return the entries numbered by `turn`, the order in which masking applies them (UTF-8 key order)."""
    return with_row_number(
        word_table.withColumnRenamed("rule_value", "word"), "rule_key", "turn"
    )


def banned_words(word_table: DataFrame) -> DataFrame:
    """Return the distinct non-empty banned words as `word`."""
    return (
        word_table.filter("rule_value <> ''")
        .selectExpr("rule_value AS word")
        .distinct()
    )


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Return a rule table's keys and values after applying the upserts and deletes in `changes` (one row per key)."""
    unchanged = table.join(changes, "rule_key", "left_anti").select(
        "rule_key", "rule_value"
    )
    return unchanged.union(
        changes.filter("rule_value IS NOT NULL").select("rule_key", "rule_value")
    )


def import_words(word_table: DataFrame, requests: DataFrame) -> DataFrame:
    """Upsert each requested `word` into the word table as both key and value."""
    words = requests.filter("word IS NOT NULL").selectExpr(
        "word AS rule_key", "word AS rule_value"
    )
    return apply_changes(word_table, words.distinct())


def compare_rule_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two rule tables, returning every key with its old_value, new_value and change type (`effect`)."""
    joined = old.selectExpr("rule_key", "rule_value AS old_value").join(
        new.selectExpr("rule_key", "rule_value AS new_value"), "rule_key", "full"
    )
    effect_sql = """CASE WHEN old_value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'deleted'
                     WHEN old_value <> new_value THEN 'updated' ELSE 'unchanged' END"""
    return joined.withColumn("effect", expr(effect_sql))
