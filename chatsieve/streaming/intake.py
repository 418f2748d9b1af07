"""The first stage of every job on the raw message log: decode and deduplicate records."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, shiftright

from chatsieve.errors import (
    BAD_RECORD_TEMPLATE,
    BadRecordError,
    OnError,
    validate_on_error,
)
from chatsieve.functions import named_exprs
from chatsieve.operators.records import (
    decode_messages,
    deduplicate_records,
    get_first_bad_records,
)
from chatsieve.schemas import POSITION_COLUMNS
from chatsieve.sources.scratch import materialize, scratch_step
from chatsieve.sources.topics import BATCH_RECORDS, OffsetRange
from chatsieve.sources.versioned import BatchId, CommitMetadata, TieredTable

BatchHandler = Callable[[DataFrame, BatchId, OffsetRange], None]
PartitionOffsetRanges = dict[str, OffsetRange]

# Number of offset buckets in the histogram used to split a backlog.
_NUM_OFFSET_BUCKETS = 1024


class OffsetStats(NamedTuple):
    """The min and max offset per log partition, plus the total row count and distinct record count."""

    ranges: PartitionOffsetRanges
    n_rows: int
    n_records: int

    @property
    def span(self) -> OffsetRange:
        min_offsets, max_offsets = zip(*self.ranges.values())
        return min(min_offsets), max(max_offsets)


class ProcessedOffsets(TieredTable):
    """The log positions processed so far. Each part stores its offset `ranges` in its commit metadata."""

    def overlapping(self, ranges: PartitionOffsetRanges) -> list[int]:
        return [
            part
            for part in self.parts()
            if _ranges_overlap(self.notes(part)["ranges"], ranges)
        ]

    def _gathered(
        self, df: DataFrame, metadata: list[CommitMetadata]
    ) -> tuple[DataFrame, CommitMetadata]:
        ranges: PartitionOffsetRanges = {}
        for partition, offset_range in (
            item for part in metadata for item in part["ranges"].items()
        ):
            bounds = [*offset_range, *ranges.get(partition, ())]
            ranges[partition] = min(bounds), max(bounds)
        return df.sortWithinPartitions("log_offset"), {
            "ranges": ranges,
            "halts": metadata[0]["halts"],
        }


class DeduplicatingConsumer:
    """Passes each distinct record to a handler once, however late or often the log redelivers it.

    A backlog is split into chunks of at most `max_records`, in ascending offset order. Each chunk is committed
    separately, so a failure replays only one chunk, and per-partition order holds regardless of file layout.
    A chunk is anti-joined only against processed offsets whose ranges overlap it; normally there are none.
    """

    def __init__(
        self,
        spark: SparkSession,
        progress: str,
        on_error: OnError = "quarantine",
        max_records: int = BATCH_RECORDS,
    ):
        validate_on_error(on_error)
        self._strict = on_error == "fail"
        self._max_records = max_records
        self._seen = ProcessedOffsets(
            spark, f"{progress}/seen", "log_partition int, log_offset bigint"
        )

    def process(
        self, records: DataFrame, batch_id: BatchId, handler: BatchHandler
    ) -> None:
        """Call `handler` for each chunk with its new decoded records, its batch ID and its offset range.

        In "fail" mode, a partition's first bad record and all later ones are left unprocessed. Earlier
        records are processed under a separate batch ID, so the rest can still be processed once the job
        is switched to "quarantine".
        """
        for number, (chunk_df, stats) in enumerate(
            self._steps(records), batch_id.number << 32
        ):
            chunk_id = BatchId(batch_id.writer, number)
            halted_id = BatchId(f"{batch_id.writer}-before-halt", number)
            if not (
                self._seen.has(chunk_id) or (self._strict and self._seen.has(halted_id))
            ):
                with scratch_step(records.sparkSession):
                    self._take(chunk_df, stats, chunk_id, halted_id, handler)
            if self._strict and self._seen.has(halted_id):
                raise BadRecordError(self._seen.notes(self._seen.version())["halts"])

    def _steps(
        self, records: DataFrame, is_stored: bool = False
    ) -> Iterator[tuple[DataFrame, OffsetStats]]:
        """Split the records into chunks of consecutive offset ranges. Boundaries depend only on the records."""
        stats = _compute_offset_stats(records)
        if not stats.ranges:
            return
        min_offset, max_offset = stats.span
        if stats.n_records <= self._max_records or min_offset == max_offset:
            yield records, stats
            return
        if not is_stored:
            # Filters are not pushed down to a micro-batch source, but they can skip most of a sorted copy.
            records = materialize(records.sortWithinPartitions("log_offset"), "backlog")
        shift = ((max_offset - min_offset) // _NUM_OFFSET_BUCKETS).bit_length()
        bucket_counts = (
            records.groupBy(shiftright("log_offset", shift)).count().collect()
        )
        starts, chunk_size = [min_offset], 0
        for bucket, count in sorted(bucket_counts):
            if chunk_size and chunk_size + count > self._max_records:
                starts, chunk_size = [*starts, bucket << shift], 0
            chunk_size += count
        for start, end in zip(starts, [*starts[1:], max_offset + 1]):
            yield from self._steps(
                records.filter(col("log_offset").between(start, end - 1)),
                is_stored=True,
            )

    def _take(
        self,
        records: DataFrame,
        stats: OffsetStats,
        batch_id: BatchId,
        halted_id: BatchId,
        handler: BatchHandler,
    ) -> None:
        if parts := self._seen.overlapping(stats.ranges):
            processed_df = self._seen.scan(parts).filter(
                col("log_offset").between(*stats.span)
            )
            records = records.join(
                processed_df, list(POSITION_COLUMNS), "left_anti"
            ).select(*records.columns)
        if stats.n_rows > stats.n_records:
            records = deduplicate_records(records)
        raw_if_bad = expr("if(status = 'ok', NULL, record_value)")
        decoded_df = materialize(
            decode_messages(records).withColumn("record_value", raw_if_bad), "decoded"
        )
        first_bad_records = (
            sorted(get_first_bad_records(decoded_df).collect()) if self._strict else []
        )
        if first_bad_records:
            batch_id = halted_id
            stop_offsets = ", ".join(
                f"{partition}, {offset}L" for partition, offset, _ in first_bad_records
            )
            decoded_df = decoded_df.filter(
                f"(log_offset >= map({stop_offsets})[log_partition]) IS NOT TRUE"
            )
        handler(decoded_df, batch_id, stats.span)
        error_message = "; ".join(
            BAD_RECORD_TEMPLATE % record for record in first_bad_records
        )
        self._seen.append(
            decoded_df.select(*POSITION_COLUMNS),
            batch_id,
            ranges=stats.ranges,
            halts=error_message,
        )


def _compute_offset_stats(records: DataFrame) -> OffsetStats:
    """Compute stats from the position columns only, so payloads are shuffled only when there are duplicates."""
    agg_exprs = named_exprs(
        low="min(log_offset)",
        high="max(log_offset)",
        n="count(*)",
        once="count(DISTINCT log_offset)",
    )
    partition_stats = records.groupBy("log_partition").agg(*agg_exprs).collect()
    ranges = {str(row.log_partition): (row.low, row.high) for row in partition_stats}
    return OffsetStats(
        ranges,
        sum(row.n for row in partition_stats),
        sum(row.once for row in partition_stats),
    )


def _ranges_overlap(left: PartitionOffsetRanges, right: PartitionOffsetRanges) -> bool:
    return any(
        left[partition][0] <= right[partition][1]
        and right[partition][0] <= left[partition][1]
        for partition in left.keys() & right.keys()
    )
