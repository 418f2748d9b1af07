"""Helpers for starting and awaiting `foreachBatch` streaming queries."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatsieve.sources.paths import SharedPath
from chatsieve.sources.scratch import scratch_step
from chatsieve.sources.versioned import BatchId, VersionedTable

# A streaming job with all arguments bound except `interval`.
StreamingJob = Callable[..., StreamingQuery]

_POLL_SECONDS = 0.1


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, BatchId], object],
    progress: str,
    interval: str | None = None,
    output_table: VersionedTable | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` for each micro-batch. A replayed batch keeps its `BatchId`.

    `output_table` is a table that would double-count rows if the stream restarted from the beginning.
    Raises ValueError if that table has commits but the checkpoint is missing.
    """
    checkpoint = SharedPath(stream.sparkSession, progress) / "checkpoint"
    if output_table and output_table.version() and not checkpoint.exists():
        raise ValueError(
            f"{output_table.folder} was not built with the progress in {progress}"
        )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = (checkpoint / "metadata").read_json()["id"]
        with scratch_step(batch_df.sparkSession):
            batch_handler(batch_df, BatchId(query_id, batch_number))

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(checkpoint)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()


@contextmanager
def running(
    jobs: Iterable[StreamingJob], interval: str | None = None
) -> Iterator[list[StreamingQuery]]:
    """Start the jobs with the same trigger `interval` and stop them all on exit, including on error."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job(interval=interval))
            stack.callback(queries[-1].stop)
        yield queries


def run_streaming_jobs(
    jobs: Iterable[StreamingJob], interval: str | None = None
) -> None:
    """Run the jobs until all have terminated. If one fails, stop the others and raise its error."""
    with running(jobs, interval) as queries:
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(_POLL_SECONDS)
            ]
