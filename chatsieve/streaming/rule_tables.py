"""Materializes rule tables from their changelogs and keeps them up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatsieve.operators.rules import last_changes
from chatsieve.sources.versioned import MergeOnReadTable
from chatsieve.streaming.batches import start_foreach_batch

_EMPTY_RULES_SCHEMA = "rule_key string, rule_value string, log_offset bigint, log_partition int, ts timestamp"


class StoredRules(MergeOnReadTable):
    """A versioned table holding the latest change for each key of a changelog.

    Deletes are kept as tombstones with their log position, so a late or duplicate record can never
    restore a deleted rule.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, None, last_changes)

    def read(self, version: int | None = None) -> DataFrame:
        version = self.version() if version is None else version
        if version:
            return super().read(version)
        self.folder.require()
        return self.spark.createDataFrame([], _EMPTY_RULES_SCHEMA).limit(0)

    def live(self, version: int | None = None) -> DataFrame:
        """Return the active rules. A missing table raises an error; an empty table returns no rows."""
        return self.read(version).filter("rule_value IS NOT NULL")


def store_rules(changelog: DataFrame, path: str) -> StoredRules:
    """Apply an entire changelog to the rule table at `path` in a single commit."""
    table = StoredRules(changelog.sparkSession, path)
    table.append(changelog)
    return table


def maintain_rule_table(
    changelog: DataFrame, table: StoredRules, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Apply the upserts and deletes of a streaming changelog to `table`.

    Each batch writes only the keys that it changes. Without a checkpoint the log is replayed from the
    beginning, which produces the same table.
    """
    table.folder.make_folder()
    return start_foreach_batch(changelog, table.append, progress, interval)
