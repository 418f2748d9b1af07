"""Shared helpers for keying documents, materializing intermediate results and building operator output.

Operators read `doc_id` and `text` into a separate working DataFrame, so other input columns cannot collide
with internal ones. Null text is treated as empty. The document key `doc` combines the ID with a hash of
the text, so null or duplicate IDs are safe. Rows with the same ID and text count as one document and all
get the same result. Documents are ordered by `doc`: by ID, nulls first, then by text hash.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from chatsieve.functions import named_exprs
from chatsieve.llm.memory import release_unused
from chatsieve.sources.scratch import coalesce_for_write, new_scratch_path, scratch_step

DOC_KEY_SQL = "named_struct('id', bigint(doc_id), 'version', hash(coalesce(text, '')))"
DOC_KEY_TYPE = "struct<id: bigint, version: int>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_COMPRESSION_CONF = "spark.sql.parquet.compression.codec"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the `doc` key, `text` and any `extra_cols`."""
    return docs.select(
        expr(DOC_KEY_SQL).alias("doc"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols
    )


def pack_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all input columns into a `row` struct, alongside the `doc` key and any `extra_cols`."""
    return docs.select(
        expr(DOC_KEY_SQL).alias("doc"), struct("*").alias("row"), *extra_cols
    )


def aggregate_by_document(rows: DataFrame, *keys: str, **aggregates: str) -> DataFrame:
    """Group by `doc` and `keys` and compute SQL `aggregates`. A leading hash gives Spark a numeric sort key."""
    grouped = rows.groupBy(xxhash64("doc").alias("_hash"), "doc", *keys)
    return grouped.agg(*named_exprs(**aggregates)).drop("_hash")


def unpack_rows(rows: DataFrame, **output_exprs: str) -> DataFrame:
    """Flatten the `row` struct and add SQL `output_exprs`, overwriting columns of the same name."""
    field_names = rows.schema["row"].dataType.names
    output_cols = {name: expr(sql).alias(name) for name, sql in output_exprs.items()}
    row_cols = [
        output_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in field_names
    ]
    return rows.select(*row_cols, *output_cols.values())


def stored(rows: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Materialize rows in the shared scratch directory, so that executor loss causes little recomputation."""
    with (
        _override_conf(rows.sparkSession, _PARQUET_COMPRESSION_CONF, compression)
        if compression
        else nullcontext()
    ):
        return _write_and_reload(rows, new_scratch_path(rows.sparkSession, name))


def materialize_summary(rows: DataFrame, name: str) -> DataFrame:
    """Like `stored`, but coalesce first. Use for shuffle output that is small relative to the corpus."""
    return stored(coalesce_for_write(rows), name)


def stored_step(
    source: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    name: str,
    is_summary: bool = True,
) -> DataFrame:
    """Materialize `step(source)` and clean up any intermediate data the step wrote."""
    path = new_scratch_path(source.sparkSession, name)
    with scratch_step(source.sparkSession):
        result = step(source)
        result = _write_and_reload(
            coalesce_for_write(result) if is_summary else result, path
        )
    release_unused(source.sparkSession)
    return result


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int = 1 << 20
) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at about `max_bytes`, since the JVM and Python each hold several copies."""
    return _override_conf(spark, _ARROW_BATCH_BYTES_CONF, str(max_bytes))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to Parquet and read them back. Shuffle cleanup is enabled, as those files are never reused."""
    with _override_conf(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)
