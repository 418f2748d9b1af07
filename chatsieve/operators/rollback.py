"""Rolls a rule log back to an earlier state by appending compensating records. Existing records never change."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, when

from chatsieve.operators.ordering import with_row_number
from chatsieve.operators.rules import decode_changelog, last_changes
from chatsieve.schemas import POSITION_COLUMNS
from chatsieve.sources.scratch import materialize
from chatsieve.sources.topics import Topic

_VALUE_CHANGED_SQL = "NOT old_value <=> restored_value"


def compute_restored_rules(changelog: DataFrame, restore_point: datetime) -> DataFrame:
    """Return each rule_key of a raw changelog with its current value (old_value) and its restored_value.

    The restored value is the latest by log position among the records timestamped before `restore_point`.
    A null value means no rule. `last_partition` is the partition of the key's latest record.
    """
    change = struct("log_offset", "log_partition", "rule_value")
    change_before_restore = when(col("ts") < lit(restore_point), change)
    changes_by_key = changelog.filter("rule_key IS NOT NULL").groupBy("rule_key")
    return changes_by_key.agg(
        F.max(change)["rule_value"].alias("old_value"),
        F.max(change_before_restore)["rule_value"].alias("restored_value"),
        F.max(change)["log_partition"].alias("last_partition"),
    )


def roll_back(log: Topic, restore_point: datetime) -> DataFrame:
    """Append an upsert or a delete for each key whose rule has changed since `restore_point`.

    Each record goes to the partition of its key's latest record, so it supersedes all earlier ones. The rule
    table is then rebuilt from the log, and RuntimeError is raised if it differs from the restored state, for example
    after a concurrent write. Returns the new records as read back; a second call appends nothing and returns no rows.
    """
    if restore_point.tzinfo is None:
        raise ValueError("the restore point needs a time zone")
    restored = materialize(
        compute_restored_rules(decode_changelog(log.read()), restore_point), "restored"
    )
    log.append(
        with_row_number(
            restored.filter(_VALUE_CHANGED_SQL).drop("old_value"),
            "rule_key",
            "position",
        ).select(
            col("last_partition").alias("log_partition"),
            "position",
            current_timestamp().alias("ts"),
            col("rule_key").cast("binary").alias("record_key"),
            col("restored_value").cast("binary").alias("record_value"),
        )
    )
    rebuilt = materialize(
        restored.join(last_changes(decode_changelog(log.read())), "rule_key", "full"),
        "rebuilt",
    )
    if (
        mismatch := rebuilt.filter("NOT rule_value <=> restored_value")
        .select("rule_key")
        .first()
    ):
        raise RuntimeError(
            f"after the rollback, the rule of {mismatch.rule_key!r} is not the restored one"
        )
    kind_sql = "if(rule_value IS NULL, 'delete', 'upsert') AS kind"
    return rebuilt.filter(_VALUE_CHANGED_SQL).selectExpr(
        "rule_key",
        "old_value",
        "rule_value AS restored_value",
        kind_sql,
        *POSITION_COLUMNS,
    )
