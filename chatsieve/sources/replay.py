"""Replay a stored table as a stream, one chunk at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from chatsieve.sources.files import stream_files
from chatsieve.sources.paths import SharedPath
from chatsieve.sources.scratch import new_scratch_path


class Replay:
    """Stages a table's rows in chunks and releases them, unchanged, to a file stream.

    This lets archived data drive a streaming job in historical order, with a restart or a rule
    change between any two chunks.
    """

    def __init__(self, df: DataFrame, chunk_id_expr: Column):
        spark = df.sparkSession
        replay_dir = SharedPath(spark, new_scratch_path(spark, "replay"))
        self._waiting = replay_dir / "waiting"
        self._released = (replay_dir / "released").make_folder()
        df.withColumn("instalment", chunk_id_expr).write.parquet(
            str(self._waiting), partitionBy="instalment"
        )
        self.stream = stream_files(spark, str(self._released), df.schema)

    @classmethod
    def in_halves(cls, df: DataFrame, order_col: str) -> Replay:
        """Split `df` at the midpoint of the `order_col` range into chunks 1 (lower) and 2 (upper)."""
        min_value, max_value = df.selectExpr(
            f"min({order_col})", f"max({order_col})"
        ).first()
        midpoint = 0 if min_value is None else (min_value + max_value) // 2
        return cls(df, expr(f"if({order_col} <= {midpoint}, 1, 2)"))

    def release(self, chunk_id: int) -> None:
        """Make an entire chunk visible to the stream at once."""
        chunk_dir = self._waiting / f"instalment={chunk_id}"
        if chunk_dir.exists():
            chunk_dir.move_to(self._released / str(chunk_id))

    def run(self, start: Callable[[DataFrame], StreamingQuery]) -> None:
        """Release the chunks in order, restarting the query and awaiting termination after each."""
        partition_names = [
            name for name in self._waiting.names() if name.startswith("instalment=")
        ]
        for chunk_id in sorted(
            int(name.partition("=")[2]) for name in partition_names
        ) or [1]:
            self.release(chunk_id)
            start(self.stream).awaitTermination()
