"""Readers for the service's tables, each stored as a `<name>.parquet` file or directory under one root."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chatsieve import schemas
from chatsieve.sources.files import stream_files
from chatsieve.sources.paths import SharedPath
from chatsieve.sources.topics import BATCH_BYTES, FolderTopic

SCHEMAS = {
    "messages": schemas.MESSAGE_SCHEMA,
    "block_log": schemas.CHANGELOG_SCHEMA,
    "word_log": schemas.CHANGELOG_SCHEMA,
    "message_topic": schemas.RECORD_SCHEMA,
    "block_topic": schemas.RECORD_SCHEMA,
    "word_topic": schemas.RECORD_SCHEMA,
    "block_requests": schemas.BLOCK_REQUEST_SCHEMA,
    "word_requests": schemas.WORD_REQUEST_SCHEMA,
    "message_reviews": schemas.MESSAGE_REVIEW_SCHEMA,
}

# Below this size, reading a table in a single task is faster than repartitioning it.
SPREAD_BYTES = 16 << 20


class Tables:
    """Reads tables by name with their declared schemas: `Tables(spark, folder)["messages"]`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cores = spark.sparkContext.defaultParallelism

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self._spread(
            name, self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        )

    def stream(self, name: str, any_order: bool = False) -> DataFrame:
        """Read a table as a stream. Each micro-batch includes all new files, so file order does not matter.

        Set `any_order` for jobs that tolerate out-of-order rows, to process a backlog in size-limited batches.
        """
        max_bytes = BATCH_BYTES if any_order else None
        return self._spread(
            name, stream_files(self.spark, self.path(name), SCHEMAS[name], max_bytes)
        )

    def topic(self, name: str) -> FolderTopic:
        """Return a raw log as a topic."""
        return FolderTopic(self.spark, self.path(name), name)

    def stacked(self, source_col: str, *names: str) -> DataFrame:
        """Union tables that share a schema, recording each row's source table in `source_col`."""
        labelled_dfs = (
            self[name].selectExpr(f"'{name}' AS {source_col}", "*") for name in names
        )
        return reduce(DataFrame.union, labelled_dfs)

    def archive(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the messages, block log and word log, in the order most operators expect."""
        return self["messages"], self["block_log"], self["word_log"]

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition a large single-file table whose few row groups would leave most cores idle."""
        table_path = SharedPath(self.spark, self.path(name))
        if (
            table_path.is_file()
            and table_path.size() >= SPREAD_BYTES
            and 4 * table_path.row_groups() <= self._cores
        ):
            return df.repartition(self._cores, df.columns[0])
        return df
