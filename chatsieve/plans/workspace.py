"""Working directory management for the built-in jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatsieve.sources.paths import SharedPath
from chatsieve.sources.replay import Replay
from chatsieve.sources.scratch import new_scratch_path
from chatsieve.sources.tables import Tables
from chatsieve.sources.topics import FolderTopic
from chatsieve.sources.versioned import VersionedTable

# Maximum size of an input file that is copied for replay.
_REPLAYED_BYTES = 64 << 20


class Workspace:
    """A job's input tables and the working directory for its output tables, logs and checkpoints.

    With a `work_dir`, state is persistent and the next run resumes from it. Without one, the job
    starts with empty state in a scratch directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.folder = work_dir or new_scratch_path(spark, "job")
        self.progress = self.path("progress")
        self.lasts = bool(work_dir)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), partition_by=partition_by)

    def log(self, name: str) -> FolderTopic:
        return FolderTopic(self.spark, self.path(name), name)

    def copy_of_log(self, name: str) -> str:
        """Return the directory of a writable copy of an input log.

        A new copy is created whenever the input log grows, to avoid offset collisions.
        """
        records = self.tables[name]
        copy_dir = SharedPath(self.spark, self.path(f"{name}-{records.count()}"))
        if not (copy_dir / "copied").exists():
            staging_dir = copy_dir.unused_child("_staged")
            records.write.parquet(str(staging_dir))
            staging_dir.move_to(copy_dir / "copied")
        return str(copy_dir)

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with `df` and read back the new version."""
        table = self.table(name, partition_by)
        return table.read(table.replace(df))

    def run_stream(
        self,
        name: str,
        start: Callable[[DataFrame], StreamingQuery],
        any_order: bool = False,
    ) -> None:
        """Run a streaming query until it has processed the entire input table.

        The table is streamed in place, so each run in a persistent workspace processes only new files.
        A stream cannot stop partway through a file, so in a temporary workspace a small single-file table
        is instead replayed in arrival order, with a restart halfway. See `Tables.stream` for `any_order`.
        """
        source_path = SharedPath(self.spark, self.tables.path(name))
        if (
            self.lasts
            or not source_path.is_file()
            or source_path.size() > _REPLAYED_BYTES
        ):
            start(self.tables.stream(name, any_order)).awaitTermination()
        else:
            df = self.tables[name]
            Replay.in_halves(df, "seq" if "seq" in df.columns else "log_offset").run(
                start
            )
