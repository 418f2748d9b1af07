"""Counts keys, such as words or byte n-grams, across a corpus, and sums per-key values for each document.

Both operations take a DataFrame with `doc`, `text` and the training flag `learn`, and a function that
extracts the keys from a batch of texts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chatsieve.llm import buffers
from chatsieve.llm.buffers import TextBuffer, sum_ranges
from chatsieve.llm.documents import (
    DOC_KEY_TYPE,
    aggregate_by_document,
    stored,
    materialize_summary,
)
from chatsieve.operators.joins import join_skewed

# Returns the 64-bit keys of a batch of texts, in order, and the offsets that delimit each text's keys.
type KeyFinder = Callable[[TextBuffer], tuple[np.ndarray, np.ndarray]]

# Maximum number of keys to broadcast; the most frequent are chosen.
FREQUENT_KEYS = 1 << 20
# A task merges its buffered partial counts above this size, and flushes them if over half this many remain.
_HELD_COUNTS = 1 << 21
# Keys that differ in only a few bits collide in pandas hash tables. An odd multiplier spreads them reversibly.
_SCATTER = 0x2545F4914F6CDD1D
_GATHER = np.uint64(pow(_SCATTER, -1, 2**64)).astype(np.int64)


def count_keys(docs: DataFrame, extract_keys: KeyFinder) -> DataFrame:
    """Return every distinct `key` in `docs`, with its number of occurrences `n` in the rows where `learn` is true."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in buffers.slice_batches(batches):
            keys, bounds = extract_keys(buffers.to_text_buffer(batch["text"]))
            buffered.append(
                _merge_key_counts(
                    [(keys, np.repeat(batch["learn"].to_numpy(False), np.diff(bounds)))]
                )
            )
            if sum(len(keys) for keys, _ in buffered) > _HELD_COUNTS:
                buffered = [_merge_key_counts(buffered)]
                if 2 * len(buffered[0][0]) > _HELD_COUNTS:
                    yield pa.record_batch(list(buffered.pop()), ["key", "n"])
        if buffered:
            yield pa.record_batch(list(_merge_key_counts(buffered)), ["key", "n"])

    partial_counts = docs.select("text", "learn").mapInArrow(
        count_partition, "key bigint, n bigint"
    )
    return materialize_summary(
        partial_counts.groupBy("key").agg(F.sum("n").alias("n")), "counts"
    )


def sum_key_values(
    docs: DataFrame, extract_keys: KeyFinder, key_table: DataFrame
) -> DataFrame:
    """Return each row's `doc`, `learn` and `n_keys`, and each value column of `key_table` summed over its keys.

    `key_table` must contain every `key`, its frequency `n`, and the values as doubles. Frequent keys are
    broadcast and looked up map-side. Only the rare keys, deduplicated per document, are joined to the full table.
    """
    value_columns = [name for name in key_table.columns if name not in ("key", "n")]
    # Sort by descending frequency, because the keys inserted into a hash table first are the fastest to look up.
    frequent = (
        _get_most_frequent_keys(key_table)
        .toArrow()
        .sort_by([("n", "descending")])
        .select(["key", *value_columns])
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent.columns]
    )

    def sum_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(broadcast_lookup.value[0] * _SCATTER)
        value_arrays = [np.append(values, 0.0) for values in broadcast_lookup.value[1:]]
        for batch in buffers.slice_batches(batches):
            keys, bounds = extract_keys(buffers.to_text_buffer(batch["text"]))
            positions = index.get_indexer(keys * _SCATTER)
            sums = {
                name: sum_ranges(values[positions], bounds)
                for name, values in zip(value_columns, value_arrays)
            }
            rare_counts = _count_keys_per_text(
                keys, np.flatnonzero(positions < 0), bounds
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "learn": batch["learn"],
                    "n_keys": np.diff(bounds),
                    "rare": rare_counts,
                    **sums,
                }
            )

    schema = f"doc {DOC_KEY_TYPE}, learn boolean, n_keys bigint, rare array<struct<key: bigint, times: bigint>>"
    partial_sums = docs.mapInArrow(
        sum_frequent_values,
        ", ".join([schema, *(f"{name} double" for name in value_columns)]),
    )
    partial_sums = stored(partial_sums, "sums")
    rare_keys = aggregate_by_document(
        partial_sums.where("size(rare) > 0"), rare="first(rare)"
    ).selectExpr("doc", "inline(rare)")
    rare_sums = aggregate_by_document(
        join_skewed(rare_keys, key_table, ["key"]),
        **{f"rare_{name}": f"sum(times * {name})" for name in value_columns},
    )
    return join_skewed(partial_sums, rare_sums, ["doc"], "left").selectExpr(
        "doc",
        "learn",
        "n_keys",
        *(f"{name} + coalesce(rare_{name}, 0) AS {name}" for name in value_columns),
    )


def _get_most_frequent_keys(key_table: DataFrame) -> DataFrame:
    """Return at most `FREQUENT_KEYS` rows, taking whole log2 frequency buckets (64 at most) from the highest down."""
    bucket_expr = expr("int(log2(n + 1))")
    bucket_sizes = key_table.groupBy(bucket_expr).count().collect()
    remaining_capacity = FREQUENT_KEYS
    for bucket, size in sorted(bucket_sizes, reverse=True):
        remaining_capacity -= size
        if remaining_capacity < 0:
            return key_table.where(bucket_expr > bucket)
    return key_table


def _merge_key_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (keys, counts) pairs into the distinct keys and their total counts."""
    keys, counts = (np.concatenate(arrays) for arrays in zip(*partial_counts))
    codes, distinct_keys = pd.factorize(keys * _SCATTER, size_hint=len(keys) // 4)
    return distinct_keys * _GATHER, np.bincount(
        codes, counts, len(distinct_keys)
    ).astype(np.int64)


def _count_keys_per_text(
    keys: np.ndarray, indices: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Return, for each text, the distinct keys at `indices` and their occurrence counts as `times`."""
    selected_bounds = np.searchsorted(indices, bounds)
    codes, distinct_keys = pd.factorize(keys[indices])
    packed_pairs, counts = np.unique(
        buffers.owners(selected_bounds) << 32 | codes, return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [distinct_keys[packed_pairs & 0xFFFFFFFF], counts], ["key", "times"]
    )
    return buffers.to_list_array(
        entries, np.searchsorted(packed_pairs >> 32, np.arange(len(bounds)))
    )
