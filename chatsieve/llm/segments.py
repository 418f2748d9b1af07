"""Pre-aggregates the windows (fixed-length substrings) of a corpus before a suffix sort.

A window's anchor is its minimizer: the shorter substring with the smallest hash. A segment is a run of
consecutive windows with the same anchor. Equal windows have equal anchors, so a segment with a unique
anchor contains no duplicates, and identical segments can be represented by their first occurrence. Only
the first occurrences of distinct segments that share an anchor remain unresolved (`open`) for the sort.

Windows are represented as runs (doc, start, n): n consecutive windows beginning at `start`.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chatsieve.llm import buffers
from chatsieve.llm.buffers import TextBuffer
from chatsieve.llm.documents import DOC_KEY_TYPE
from chatsieve.operators.joins import repartition_for_fanout

# Approximate number of segments a task keeps in memory, both before and after the shuffle.
MAX_BUFFERED_SEGMENTS = 500_000

# Segments are shuffled as binary blocks of these records. `anchor` and `content` are 64-bit hashes.
_POSITION_FIELDS = ["has_id", "id", "version", "start"]
_SEGMENT_DTYPE = np.dtype(
    {
        "names": ["anchor", "content", *_POSITION_FIELDS, "n", "repeated", "open"],
        "formats": ["<u8", "<u8", "?", "<i8", "<i4", "<i4", "<i4", "?", "?"],
    }
)


def classify_windows(
    texts: DataFrame, n_windows: int, length: int, anchor: int
) -> DataFrame:
    """Return the window runs that are duplicates of whole segments (`repeated`) or still unresolved.

    `texts` must have `doc` and `text` columns. An optional `runs` column restricts which windows are
    included. `n_windows` is an upper bound on the window count. `anchor` is the anchor length and must be
    at least half of `length`.
    """
    n_buckets = 2 * n_windows // (length - anchor + 2) // MAX_BUFFERED_SEGMENTS + 1
    build_blocks = partial(_blocks, length=length, anchor=anchor, n_buckets=n_buckets)
    buckets = repartition_for_fanout(
        texts.mapInArrow(build_blocks, "bucket bigint, block binary"), "bucket"
    ).groupBy("bucket")
    return buckets.applyInArrow(
        _resolve_bucket_runs, f"doc {DOC_KEY_TYPE}, start int, n int, repeated boolean"
    )


def build_run_mask(texts: TextBuffer, runs: pa.Array, reach: int = 0) -> np.ndarray:
    """Return a mask of the bytes that start a window in `runs` or are at most `reach` bytes after such a start."""
    flat_runs = runs.flatten()
    starts = (
        flat_runs.field("start").to_numpy()
        + texts.bounds[pc.list_parent_indices(runs).to_numpy()]
    )
    starts, ends = np.sort(starts), np.sort(
        starts + flat_runs.field("n").to_numpy() + reach
    )
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return _ranges_to_mask(starts, ends, len(texts.data))


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert sorted, non-overlapping ranges to a boolean mask."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _blocks(
    batches: Iterator[pa.RecordBatch], length: int, anchor: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    buffered_segments = []
    for batch in buffers.slice_batches(batches):
        buffered_segments.append(_extract_segments(batch, length, anchor))
        if sum(map(len, buffered_segments)) >= MAX_BUFFERED_SEGMENTS:
            yield _partition_segments(
                _flag_duplicate_segments(np.concatenate(buffered_segments)), n_buckets
            )
            buffered_segments = []
    if buffered_segments:
        yield _partition_segments(
            _flag_duplicate_segments(np.concatenate(buffered_segments)), n_buckets
        )


def _extract_segments(batch: pa.RecordBatch, length: int, anchor: int) -> np.ndarray:
    texts = buffers.to_text_buffer(batch["text"])
    hashes = buffers.hash_substrings(texts.data, anchor)
    anchor_positions = _sliding_argmin(hashes, length - anchor + 1)
    if "runs" in batch.schema.names:
        window_mask = build_run_mask(texts, batch["runs"])
    else:
        text_starts = texts.bounds[:-1]
        window_mask = _ranges_to_mask(
            text_starts,
            np.maximum(texts.bounds[1:] - length + 1, text_starts),
            len(texts.data),
        )
    anchor_changed = np.zeros(len(window_mask), bool)
    anchor_changed[1 : len(anchor_positions)] = (
        anchor_positions[1:] != anchor_positions[:-1]
    )
    starts, ends, bounds = buffers.runs(texts, window_mask, anchor_changed)
    # A segment spans at most three anchor lengths, so three substring hashes cover all of its bytes.
    tail_starts = ends - 1 + length - anchor
    content_parts = (
        hashes[starts],
        hashes[(starts + tail_starts) // 2],
        hashes[tail_starts],
        (ends - starts).view(np.uint64),
    )
    row_indices = buffers.owners(bounds)
    doc_ids = batch["doc"].field("id")
    segments = np.zeros(len(starts), _SEGMENT_DTYPE)
    segments["anchor"], segments["content"] = hashes[anchor_positions[starts]], reduce(
        buffers.combine, content_parts
    )
    segments["has_id"], segments["id"] = (
        np.asarray(doc_ids.is_valid())[row_indices],
        doc_ids.fill_null(0).to_numpy()[row_indices],
    )
    segments["version"] = batch["doc"].field("version").to_numpy()[row_indices]
    segments["start"], segments["n"] = starts - texts.bounds[row_indices], ends - starts
    return segments


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, comparing the upper 32 bits."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32)


def _differs_from_previous(segments: np.ndarray, *fields: str) -> np.ndarray:
    """Return whether each segment differs from the previous one in any of `fields`. True for the first segment."""
    changed = reduce(
        np.logical_or, (segments[field][1:] != segments[field][:-1] for field in fields)
    )
    return np.concatenate([[True], changed])[: len(segments)]


def _flag_duplicate_segments(segments: np.ndarray) -> np.ndarray:
    """Flag duplicates of an earlier segment as `repeated`, and segments whose anchor has multiple contents as `open`."""
    candidate_indices = np.flatnonzero(
        pd.Series(segments["anchor"].copy()).duplicated(keep=False)
    )
    candidate_indices = candidate_indices[
        np.lexsort(
            [
                segments[field][candidate_indices]
                for field in reversed(["anchor", "content", *_POSITION_FIELDS])
            ]
        )
    ]
    candidates = segments.take(candidate_indices)
    is_new_anchor = _differs_from_previous(candidates, "anchor")
    is_new_content = _differs_from_previous(candidates, "anchor", "content")
    position_ids = np.cumsum(_differs_from_previous(candidates, *_POSITION_FIELDS))
    anchor_ids = np.cumsum(is_new_anchor)
    segments["repeated"][candidate_indices] |= position_ids > np.maximum.accumulate(
        position_ids * is_new_content
    )
    segments["open"][candidate_indices] = (
        np.bincount(anchor_ids, candidates["open"] | is_new_content & ~is_new_anchor)[
            anchor_ids
        ]
        > 0
    )
    return segments


def _partition_segments(segments: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Partition a task's segments into one binary block per bucket.

    Only one representative segment per anchor is partitioned by anchor, so even an anchor that occurs in
    every document causes little skew. The other segments are already classified and are partitioned by
    document and position.
    """
    representatives = np.flatnonzero(~segments["repeated"])
    representatives = representatives[
        ~pd.Series(segments["anchor"][representatives]).duplicated().to_numpy()
    ]
    partition_keys = (
        segments["id"] ^ segments["version"] ^ segments["start"] >> 16
    ).view(np.uint64)
    partition_keys[representatives] = segments["anchor"][representatives]
    buckets = (buffers.mix64(partition_keys) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    bucket_ids, counts = np.unique(buckets[order].astype(np.int64), return_counts=True)
    blocks = TextBuffer(
        segments.take(order).view(np.uint8),
        buffers.counts_to_bounds(counts) * _SEGMENT_DTYPE.itemsize,
    )
    return pa.record_batch(
        {"bucket": bucket_ids, "block": buffers.to_binary_array(blocks)}
    )


def _resolve_bucket_runs(bucket: pa.Table) -> pa.Table:
    """Flag duplicates within a bucket and merge adjacent segments with the same classification into runs."""
    segments = _flag_duplicate_segments(
        buffers.to_text_buffer(bucket["block"].combine_chunks())
        .data.copy()
        .view(_SEGMENT_DTYPE)
    )
    segments = segments.compress(segments["repeated"] | segments["open"])
    segments = segments.take(
        np.lexsort([segments[field] for field in reversed(_POSITION_FIELDS)])
    )
    is_run_start = _differs_from_previous(
        segments, "has_id", "id", "version", "repeated"
    )
    is_run_start[1:] |= (
        segments["start"][1:] != (segments["start"] + segments["n"])[:-1]
    )
    runs = segments.compress(is_run_start)
    doc_arrays = [
        pa.array(runs["id"].copy(), mask=~runs["has_id"]),
        pa.array(runs["version"].copy()),
    ]
    return pa.table(
        {
            "doc": pa.StructArray.from_arrays(doc_arrays, ["id", "version"]),
            "start": runs["start"].copy(),
            "n": buffers.sum_ranges(
                segments["n"],
                np.append(np.flatnonzero(is_run_start), len(is_run_start)),
                np.int32,
            ),
            "repeated": runs["repeated"].copy(),
        }
    )
