"""Partitioned logs of binary key/value records, backed by Kafka topics or Parquet directories."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from chatsieve.schemas import RECORD_SCHEMA
from chatsieve.sources.files import read_files, stream_files
from chatsieve.sources.versioned import BatchId, VersionedTable

# Default names and producer settings for the service's four topics.
MESSAGES_TOPIC = "messages"
BLOCKS_TOPIC = "blocked-users"
WORDS_TOPIC = "deprecated-words"
OUTPUT_TOPIC = "filtered-messages"
PARTITIONS = 3
RETRIES = 3
ACKS = "all"

# Micro-batch size limits for reading a backlog: records for Kafka, bytes for file sources.
BATCH_RECORDS = 100_000_000
BATCH_BYTES = 4 << 30

# Optional lineage columns that identify a record's source: a table row or a record in another log.
LINEAGE = {"source_id": "bigint", "source_partition": "int", "source_offset": "bigint"}
OPTIONAL = {**LINEAGE, "headers": "array<struct<key: string, value: binary>>"}
LOG = ", ".join(
    [RECORD_SCHEMA, *(f"{name} {data_type}" for name, data_type in OPTIONAL.items())]
)

# Key prefix for the Kafka headers added by this library.
_OWN_HEADER = "chatsieve."

_HIGHEST_OFFSET = 2**63 - 1

OffsetRange = tuple[int, int]


class Topic(Protocol):
    """A partitioned log whose records follow the `LOG` schema."""

    partitions: int

    def create(self) -> None:
        """Initialize the log so that it can be read even if nothing is ever appended."""

    def is_unused(self) -> bool:
        """Return whether the log is known to be empty."""

    def read(self, streaming: bool = False, any_order: bool = False) -> DataFrame:
        """Read records from the earliest offset. Fails if the log does not exist.

        With `any_order`, a stream may deliver offsets out of order across micro-batches.
        """

    def append(
        self,
        records: DataFrame,
        batch: BatchId | None = None,
        span: OffsetRange | None = None,
    ) -> None:
        """Append records to the log, ordered by `position` within each partition.

        `records` has log_partition, position, ts, record_key, record_value and any optional columns.
        Positions are unique within a partition; `span` gives their lower and upper bounds, if known.
        """

    def last_batch(self, writer: str) -> int | None:
        """Return the last batch number appended by `writer`, or None if unknown."""


def _add_optional_columns(records: DataFrame) -> DataFrame:
    missing = {
        name: data_type
        for name, data_type in OPTIONAL.items()
        if name not in records.columns
    }
    return records.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in missing.items()
        ),
    )


class FolderTopic:
    """A Parquet-backed log. Appends are atomic, and idempotent per batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        partitions: int = PARTITIONS,
        retries: int = RETRIES,
    ):
        self.spark = spark
        self.path = str(path)
        self.name = name
        self.partitions = partitions
        self._table = VersionedTable(spark, path, LOG, retries=retries)

    def create(self) -> None:
        if not self._table.folder.exists():
            self._table.folder.make_folder()

    def is_unused(self) -> bool:
        return not (self._table.version() or self._table.folder.names())

    def read(self, streaming: bool = False, any_order: bool = False) -> DataFrame:
        if streaming:
            return stream_files(
                self.spark, self.path, LOG, BATCH_BYTES if any_order else None
            )
        return read_files(self.spark, self.path, LOG)

    def append(
        self,
        records: DataFrame,
        batch: BatchId | None = None,
        span: OffsetRange | None = None,
    ) -> None:
        """Append records, assigning offsets by shifting their positions past the end of the log.

        This preserves order and gaps without computing row numbers, so an append needs no
        shuffle and no task has to process an entire partition.
        """
        if self._table.has(batch):
            return
        min_position, max_position = (
            span or records.selectExpr("min(position)", "max(position)").first()
        )
        if min_position is None:
            self.create()
            return
        latest_version = self._table.version()
        start = (
            self._table.notes(latest_version)["next_offset"]
            if latest_version
            else self._offset_after_files()
        )
        end = start + max_position - min_position
        if end > _HIGHEST_OFFSET:
            raise OverflowError(
                f"positions {min_position} to {max_position} do not fit into the offsets of {self.path}"
            )
        log_df = _add_optional_columns(records).select(
            expr(f"position - ({min_position}L) + {start}L AS log_offset"),
            "log_partition",
            lit(self.name).alias("topic"),
            "ts",
            "record_key",
            "record_value",
            *OPTIONAL,
        )
        self._table.commit(
            log_df, latest_version, batch, parent=latest_version, next_offset=end + 1
        )

    def last_batch(self, writer: str) -> int | None:
        return self._table.last_batch(writer)

    def _offset_after_files(self) -> int:
        """Return the start offset for the first append, allowing for files from external writers."""
        if not self._table.folder.names():
            return 0
        return self.read().selectExpr("coalesce(max(log_offset) + 1, 0)").first()[0]


class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires the spark-sql-kafka package.

    Spark's Kafka sink cannot set a record's timestamp, so `ts` is stored in a header, like lineage.
    `options`, such as security settings, are passed to the connector unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        partitions: int = PARTITIONS,
        options: Mapping[str, str] | None = None,
        retries: int = RETRIES,
        acks: str = ACKS,
    ):
        self.spark = spark
        self.name = name
        self.partitions = partitions
        common_options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "kafka.allow.auto.create.topics": "false",
            **common_options,
        }
        self.write_options = {
            "topic": name,
            "kafka.acks": acks,
            "kafka.retries": str(retries),
            "kafka.enable.idempotence": str(acks == "all" and retries > 0).lower(),
            **common_options,
        }

    def create(self) -> None:
        """Do nothing, since topics are created on the brokers."""

    def is_unused(self) -> bool:
        return False

    def read(self, streaming: bool = False, any_order: bool = False) -> DataFrame:
        reader = (
            self.spark.readStream.option("maxOffsetsPerTrigger", BATCH_RECORDS)
            if streaming
            else self.spark.read
        )
        return from_kafka_rows(
            reader.format("kafka").options(**self.read_options).load()
        )

    def append(
        self,
        records: DataFrame,
        batch: BatchId | None = None,
        span: OffsetRange | None = None,
    ) -> None:
        to_kafka_rows(records, self.partitions).write.format("kafka").options(
            **self.write_options
        ).save()

    def last_batch(self, writer: str) -> int | None:
        return None


def to_kafka_rows(records: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Convert log records to the Kafka sink schema.

    Brokers order records by arrival, so each log partition must be written by a single task to a single
    topic partition. The default partitioner would spread records with null keys across partitions.
    """
    header_exprs = {"ts": "unix_micros(ts)", **{name: name for name in LINEAGE}}
    internal_headers = ", ".join(
        f"named_struct('key', '{_OWN_HEADER}{name}', 'value', binary(string({value})))"
        for name, value in header_exprs.items()
    )
    return (
        _add_optional_columns(records)
        .repartition("log_partition")
        .sortWithinPartitions("log_partition", "position")
        .selectExpr(
            "record_key AS key",
            "record_value AS value",
            f"concat(coalesce(headers, array()), filter(array({internal_headers}), h -> h.value IS NOT NULL)) AS headers",
            f"pmod(log_partition, {partitions}) AS partition",
        )
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to log records. Without its header, `ts` falls back to the Kafka timestamp."""

    def header_expr(name: str, data_type: str) -> str:
        value = f"get(filter(headers, h -> h.key = '{_OWN_HEADER}{name}'), 0).value"
        return f"try_cast(string({value}) AS {data_type})"

    return kafka_df.selectExpr(
        "offset AS log_offset",
        "partition AS log_partition",
        "topic",
        f"coalesce(timestamp_micros({header_expr('ts', 'bigint')}), timestamp) AS ts",
        "key AS record_key",
        "value AS record_value",
        *(
            f"{header_expr(name, data_type)} AS {name}"
            for name, data_type in LINEAGE.items()
        ),
        f"filter(headers, h -> NOT startswith(h.key, '{_OWN_HEADER}')) AS headers",
    )


def open_topic(
    spark: SparkSession,
    location: str,
    name: str,
    partitions: int = PARTITIONS,
    kafka_options: Mapping[str, str] | None = None,
    retries: int = RETRIES,
    acks: str = ACKS,
) -> Topic:
    """Open the topic at `location`, either `kafka://host:port[,host:port][/topic]` or a directory path.

    Failed writes are retried up to `retries` times. `acks` sets how many Kafka replicas must acknowledge a write.
    """
    if not location.startswith("kafka://"):
        return FolderTopic(spark, location, name, partitions, retries)
    servers, _, topic = location.removeprefix("kafka://").partition("/")
    return KafkaTopic(
        spark, servers, topic or name, partitions, kafka_options, retries, acks
    )
