"""Vectorized NumPy and Arrow helpers for processing batches of text as UTF-8 bytes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the intermediate arrays for one slice fit in a CPU core's cache.
SLICE_BYTES = 1 << 18

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class TextBuffer(NamedTuple):
    """A batch of texts in one contiguous buffer. Text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray


class ByteSpans(NamedTuple):
    """Ordered byte ranges within a batch. The spans of text i are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices holding about `target_bytes` of `column`."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(lengths + 1) // target_bytes)) + 1
        )
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Convert a string or binary column to a `TextBuffer`, treating nulls as empty strings."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from `values`, using `bounds` as offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(texts: TextBuffer) -> pa.Array:
    """Convert a `TextBuffer` to an Arrow binary array."""
    offsets = pa.py_buffer(texts.bounds.astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(texts.bounds) - 1, [None, offsets, pa.py_buffer(texts.data)]
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> TextBuffer:
    """Copy `lengths[i]` bytes from each offset `starts[i]` into a new `TextBuffer`."""
    return TextBuffer(data[ranges(starts, lengths)], counts_to_bounds(lengths))


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == ord(" ")) | in_ascii_range(data, "\t", "\r")


def ascii_lower(texts: TextBuffer) -> TextBuffer:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    return TextBuffer(
        texts.data + in_ascii_range(texts.data, "A", "Z") * np.uint8(32), texts.bounds
    )


def runs(
    texts: TextBuffer, mask: np.ndarray, break_mask: np.ndarray | None = None
) -> ByteSpans:
    """Find the maximal runs of bytes selected by `mask` in each text, splitting before any byte in `break_mask`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[texts.bounds] = False
    if break_mask is not None:
        continues_run[:-1] &= ~break_mask
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return ByteSpans(starts, ends, np.searchsorted(starts, texts.bounds))


def words(texts: TextBuffer) -> ByteSpans:
    """Tokenize on ASCII whitespace and return the span of each word."""
    return runs(texts, ~is_whitespace(texts.data))


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert range lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return each element's parent index, i.e. which range of `bounds` contains it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(starts[i], starts[i] + counts[i])` for all i."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def sum_ranges(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum `values` over each range of `bounds`, which must cover all of `values`. Empty ranges sum to zero."""
    non_empty = np.flatnonzero(np.diff(bounds))
    non_empty_sums = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    combined = first * _GOLDEN_RATIO_64
    combined ^= combined >> np.uint64(29)
    combined += second
    return combined


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at every offset as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, spans: ByteSpans) -> np.ndarray:
    """Compute a 64-bit hash of the full contents of each span."""
    lanes = _sliding_uint64(data)
    lengths = spans.ends - spans.starts

    def hash_lanes(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (lanes[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _GOLDEN_RATIO_64
        )

    hashes = hash_lanes(spans.starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = hash_lanes(
        np.repeat(spans.starts[long_spans], tail_counts) + offsets,
        np.repeat(lengths[long_spans], tail_counts) - offsets,
    )
    hashes[long_spans] += sum_ranges(tail_hashes, counts_to_bounds(tail_counts))
    return hashes


def hash_sliding_windows(
    hashes: np.ndarray, width: int, current_width: int = 1
) -> np.ndarray:
    """Hash each sliding window of `width` items, given hashes of the windows of `current_width` items."""
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


def pack_byte_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Pack each n-gram of `width` bytes (at most eight) into a little-endian uint64."""
    return (
        _sliding_uint64(data)[: max(len(data) - width + 1, 0)] & _LOW_BYTE_MASKS[width]
    )


def hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` bytes."""
    lane_width = min(width, 8)
    return hash_sliding_windows(
        mix64(pack_byte_ngrams(data, lane_width)), width, lane_width
    )
