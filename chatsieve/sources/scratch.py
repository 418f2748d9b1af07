"""Working space in the folder that the cluster shares through `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from chatsieve.sources.paths import SharedPath

_step_scratch_dir: ContextVar[SharedPath | None] = ContextVar(
    "step_folder", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="chatsieve-"))
    return context.getCheckpointDir()


@cache
def _create_app_scratch_dir(context: SparkContext, shared: str) -> SharedPath:
    """Create a scratch directory private to this application."""
    return SharedPath(SparkSession.active(), shared).child_until_exit("chatsieve")


def _get_scratch_dir(spark: SparkSession) -> SharedPath:
    return _step_scratch_dir.get() or _create_app_scratch_dir(
        spark.sparkContext, get_shared_dir(spark)
    )


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that is deleted when the enclosing `scratch_step` or the application exits."""
    return str(_get_scratch_dir(spark).unused_child(name))


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory and delete it on exit, so long-running jobs do not exhaust storage."""
    with _get_scratch_dir(spark).temporary_child("step") as step_dir:
        token = _step_scratch_dir.set(step_dir)
        try:
            yield
        finally:
            _step_scratch_dir.reset(token)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so the result is broadcast only if it is small.
    """
    path = new_scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def coalesce_for_write(rows: DataFrame) -> DataFrame:
    """Coalesce partitions to avoid writing a narrow table as one small file per shuffle partition.

    Targets at least two tasks per core and at most 16 shuffle partitions per task.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.coalesce(
        max(2 * spark.sparkContext.defaultParallelism, -(-shuffle_partitions // 16))
    )
