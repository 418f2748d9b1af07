"""Batch and streaming Parquet readers with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatsieve.sources.paths import SharedPath


def read_files(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet file, or a directory recursively. Raises if the path does not exist."""
    return spark.read.schema(schema).parquet(str(path), recursiveFileLookup=True)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, including existing files.

    Each micro-batch reads all new files, limited by `max_bytes` if set.
    """
    source_path = SharedPath(spark, path).require()
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if not source_path.is_file():
        return reader.parquet(str(source_path))
    # The file source requires a directory or a glob, so pass a single file as a glob.
    parent_dir, separator, file_name = str(source_path).rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
