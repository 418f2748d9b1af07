"""Removes long substrings that occur earlier in the corpus, equivalent to suffix array deduplication.

A window is a substring of the threshold length. Sorting the suffix at every byte would shuffle on the order of a
hundred times the corpus size. Windows are therefore pre-aggregated in `segments`, which prunes text that is known
to be unique and the interiors of exact copies. The remaining windows are ranked by `prefix_doubling`.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8

from chatsieve.llm import buffers
from chatsieve.llm.buffers import TextBuffer
from chatsieve.llm.documents import (
    DOC_KEY_TYPE,
    select_keyed_texts,
    aggregate_by_document,
    stored_step,
    materialize_summary,
)
from chatsieve.llm.prefix_doubling import (
    find_duplicate_prefixes,
    get_required_offsets,
    get_prefix_lengths,
)
from chatsieve.llm.segments import build_run_mask, classify_windows
from chatsieve.operators.joins import join_skewed


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs at an earlier position.

    An earlier position is in a preceding document or at a lower offset in the same one. Occurrences may overlap
    but never span documents, and all are matched against the original input. Each output row has `doc_id`, the
    UTF-8 size `n_bytes`, the maximal removed `spans` as (start, end) byte ranges, the remaining bytes `kept`, and
    those bytes decoded as `text`, with partially removed characters replaced by U+FFFD.

    Null text is treated as empty. Rows with the same id and text count as one document and get the same result.
    Null ids sort first, and texts that share an id are ordered by hash. Other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_keyed_texts(docs)
    repeats = stored_step(
        texts, partial(_find_repeated_runs, length=min_bytes), "repeats"
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slice_batches(batches):
            texts = buffers.to_text_buffer(batch["text"])
            is_removed = build_run_mask(texts, batch["runs"], reach=min_bytes - 1)
            spans = buffers.runs(texts, is_removed)
            doc_starts = texts.bounds[buffers.owners(spans.bounds)]
            ranges = pa.StructArray.from_arrays(
                [spans.starts - doc_starts, spans.ends - doc_starts], ["start", "end"]
            )
            cumulative_removed = buffers.counts_to_bounds(spans.ends - spans.starts)[
                spans.bounds
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc"].field("id"),
                    "n_bytes": np.diff(texts.bounds),
                    "spans": buffers.to_list_array(ranges, spans.bounds),
                    "kept": buffers.to_binary_array(
                        TextBuffer(
                            texts.data[~is_removed], texts.bounds - cumulative_removed
                        )
                    ),
                }
            )

    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    result = join_skewed(texts, repeats, ["doc"], "left").mapInArrow(
        remove_spans, schema
    )
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _find_repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return, for each `doc`, the `runs` of windows that also occur at an earlier position.

    The coarse pass scans the whole corpus with half-window anchors, which produce few segments. The fine pass
    covers what remains unresolved with anchors of nearly a full window, which produce short segments.
    """
    (n_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    coarse = materialize_summary(
        classify_windows(texts, n_bytes, length, (length + 1) // 2), "coarse"
    )
    (n_unresolved,) = (
        coarse.filter("NOT repeated").selectExpr("coalesce(sum(n), 0)").first()
    )
    fine = materialize_summary(
        classify_windows(
            _join_unresolved_runs(texts, coarse),
            n_unresolved,
            length,
            length - length // 50,
        ),
        "fine",
    )
    suffixes = materialize_summary(
        _extract_suffixes(_join_unresolved_runs(texts, fine), length), "suffixes"
    )
    repeated_run_dfs = [
        coarse.filter("repeated").drop("repeated"),
        fine.filter("repeated").drop("repeated"),
        find_duplicate_prefixes(suffixes, length).withColumn("n", lit(1)),
    ]
    return _gathered(reduce(DataFrame.unionByName, repeated_run_dfs))


def _extract_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Extract the suffixes that prefix doubling needs to rank the windows in `runs`, with their prefix as `key`."""
    offsets = get_required_offsets(length)
    key_length = get_prefix_lengths(length)[0]

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slice_batches(batches):
            texts = buffers.to_text_buffer(batch["text"])
            is_required = np.zeros(len(texts.data), bool)
            is_required[
                np.add.outer(
                    np.flatnonzero(build_run_mask(texts, batch["runs"])), offsets
                )
            ] = True
            starts = np.flatnonzero(is_required)
            row_indices = buffers.owners(np.searchsorted(starts, texts.bounds))
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(row_indices),
                    "start": (starts - texts.bounds[row_indices]).astype(np.int32),
                    "key": buffers.to_binary_array(
                        buffers.extract_substrings(
                            texts.data, starts, np.full(len(starts), key_length)
                        )
                    ),
                }
            )

    return texts.mapInArrow(extract_keys, f"doc {DOC_KEY_TYPE}, start int, key binary")


def _gathered(runs: DataFrame) -> DataFrame:
    return aggregate_by_document(runs, runs="collect_list(struct(start, n))")


def _join_unresolved_runs(texts: DataFrame, classified_runs: DataFrame) -> DataFrame:
    return join_skewed(
        texts, _gathered(classified_runs.filter("NOT repeated")), ["doc"]
    )
