"""Detect benchmark contamination in training documents using MinHash containment search.

A short item and a long document containing it have near-zero Jaccard similarity, so equal-sized sketches
would rarely overlap. Instead, only items are sketched, using their smallest shingle hashes, and every
document shingle is checked against the sketches. The fraction of a sketch found in a document estimates
the item's containment.

Items are partitioned by size, in powers of two. Each partition's sketch size exceeds the number of
shingles its largest item is allowed to miss, so there are no false negatives at or above the threshold.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    explode,
    expr,
    lit,
    regexp_count,
    split,
    xxhash64,
)

from chatsieve.llm import buffers
from chatsieve.llm.buffers import TextBuffer, in_ascii_range
from chatsieve.llm.documents import (
    DOC_KEY_TYPE,
    select_keyed_texts,
    pack_rows,
    aggregate_by_document,
    materialize_summary,
    unpack_rows,
)
from chatsieve.operators.joins import join_skewed

# Fixed size of the prefilter bitset. More sketch values only mean more false positives reach the join.
SCREEN_BITS = 1 << 27
# A candidate must match at least this many sketch values, unless the item is too short.
_SPARE_VALUES = 4


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return (doc_id, item_id, containment) for every pair with containment of at least `min_containment`.

    Containment is the fraction of an item's distinct shingles found in the document. `items` must have
    `item_id` and `text`. Matching is case-insensitive, and ASCII punctuation and whitespace act only as word
    separators. An item with fewer than `shingle_words` words is treated as a single, shorter shingle. Texts
    with no words, including null and empty ones, never match. Rows with the same ID and text are
    deduplicated; other columns are ignored.
    """
    item_ids = items.select("item_id", xxhash64("text").alias("item")).distinct()
    matches = join_skewed(
        _find_verified_matches(docs, items, shingle_words, min_containment),
        item_ids,
        ["item"],
    )
    return matches.selectExpr("doc.id AS doc_id", "item_id", "containment")


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Annotate every row with its `find_contamination` results, overwriting columns of the same name.

    Adds the `contaminated` flag, `n_items` (the number of distinct item texts matched) and `containment`
    (the maximum over all matches, or 0 if there are none).
    """
    matches = _find_verified_matches(docs, items, shingle_words, min_containment)
    match_stats = aggregate_by_document(
        matches, n="count(*)", greatest="max(containment)"
    )
    return unpack_rows(
        join_skewed(pack_rows(docs), match_stats, ["doc"], "left"),
        contaminated="n IS NOT NULL",
        n_items="coalesce(n, 0)",
        containment="coalesce(greatest, 0D)",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Drop the rows matched by `find_contamination`, preserving all columns."""
    contaminated_keys = _find_verified_matches(
        docs, items, shingle_words, min_containment
    ).select("doc")
    return unpack_rows(
        join_skewed(pack_rows(docs), contaminated_keys, ["doc"], "left_anti")
    )


def expand_long_lines(items: DataFrame, min_words: int = 13) -> DataFrame:
    """Return the items plus an extra row, with the same `item_id`, for each line of at least `min_words` words.

    Shorter lines, such as question boilerplate, are too generic to indicate leakage on their own.
    """
    lines = items.select("item_id", "text", explode(split("text", "\n")).alias("line"))
    n_words = regexp_count("line", lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    long_lines = lines.filter("line <> text").filter(n_words >= min_words)
    return items.select("item_id", "text").union(long_lines.select("item_id", "line"))


def _find_verified_matches(
    docs: DataFrame, items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return (doc, item, containment) matches verified by exact comparison. `item` is the item's text hash."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    texts = select_keyed_texts(docs)
    items = items.select(xxhash64("text").alias("item"), "text").distinct()
    sketches = materialize_summary(
        _build_item_sketches(items, shingle_words, min_containment), "sketches"
    )
    hits = join_skewed(_prefilter_shingles(texts, sketches), sketches, ["value"])
    candidates = hits.groupBy("doc", "item", "needed").count().filter("count >= needed")
    candidates = materialize_summary(candidates.select("doc", "item"), "candidates")
    candidate_docs = join_skewed(texts, candidates.select("doc"), ["doc"], "left_semi")
    items_by_doc = aggregate_by_document(
        join_skewed(candidates, items, ["item"]),
        claims="collect_list(struct(item, text))",
    )
    threshold = Fraction(str(min_containment))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slice_batches(batches):
            candidate_items, row_indices = batch[
                "claims"
            ].flatten(), pc.list_parent_indices(batch["claims"])
            doc_words, item_words = _split_words(batch["text"]), _split_words(
                candidate_items.field("text")
            )
            lookup_keys = [
                (row, min(len(words), shingle_words))
                for row, words in zip(row_indices.to_pylist(), item_words)
            ]
            doc_shingles = {
                (row, width): _build_shingle_set(doc_words[row], width)
                for row, width in set(lookup_keys)
            }
            item_shingles = [
                _build_shingle_set(words, width)
                for words, (_, width) in zip(item_words, lookup_keys)
            ]
            overlaps = [
                len(shingles & doc_shingles[key])
                for shingles, key in zip(item_shingles, lookup_keys)
            ]
            pairs = {
                "doc": batch["doc"].take(row_indices),
                "item": candidate_items.field("item"),
                "containment": [
                    overlap / len(shingles)
                    for overlap, shingles in zip(overlaps, item_shingles)
                ],
            }
            is_match = [
                overlap >= math.ceil(threshold * len(shingles))
                for overlap, shingles in zip(overlaps, item_shingles)
            ]
            yield pa.record_batch(pairs).filter(pa.array(is_match))

    docs_with_items = candidate_docs.dropDuplicates(["doc"]).join(items_by_doc, "doc")
    return materialize_summary(
        docs_with_items.mapInArrow(
            verify_candidates, f"doc {DOC_KEY_TYPE}, item bigint, containment double"
        ),
        "matches",
    )


def _build_item_sketches(
    items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return one row per `item` and sketch `value`, with the shingle `width` and the hits `needed` per document.

    Shingles shared by many items, such as question boilerplate, are selected last. This does not affect
    recall, and it stops common phrases from causing a many-to-many join explosion.
    """

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slice_batches(batches):
            word_hashes, bounds = _hash_words(batch["text"])
            widths = np.minimum(np.diff(bounds), shingle_words)
            for width in np.unique(widths[widths > 0]).tolist():
                hashes = buffers.to_list_array(
                    *_hash_shingles(word_hashes, bounds, width)
                )
                hashed_batch = pa.record_batch(
                    {"item": batch["item"], "width": widths, "hashes": hashes}
                )
                yield hashed_batch.filter(pa.array(widths == width))

    def max_misses_sql(size_col: str) -> str:
        return f"{size_col} - ceil({size_col} * {min_containment!r}BD)"

    shingles = (
        items.mapInArrow(hash_items, "item bigint, width bigint, hashes array<bigint>")
        .withColumn("hashes", array_distinct("hashes"))
        .selectExpr("item", "width", "size(hashes) AS size", "explode(hashes) AS value")
    )
    return (
        join_skewed(shingles, shingles.groupBy("value").count(), ["value"])
        .withColumn(
            "place",
            expr(
                "row_number() OVER (PARTITION BY item ORDER BY int(log10(count)), value)"
            ),
        )
        .withColumn("partition_size", expr("shiftleft(1L, int(ceil(log2(size))))"))
        .withColumn(
            "sketch_size",
            expr(f"least(size, {max_misses_sql('partition_size')} + {_SPARE_VALUES})"),
        )
        .filter("place <= sketch_size")
        .selectExpr(
            "item",
            "width",
            "value",
            f"bigint(sketch_size - ({max_misses_sql('size')})) AS needed",
        )
    )


def _prefilter_shingles(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return each row's distinct shingle hashes (doc, value) that may be in a sketch, using a broadcast bitset."""
    set_bits = (
        sketches.groupBy(expr(f"int(shiftright(value & {SCREEN_BITS - 1}, 6)) AS cell"))
        .agg(expr("bit_or(shiftleft(1L, int(value & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(SCREEN_BITS // 64, np.int64)
    bitset[set_bits["cell"].to_numpy()] = set_bits["bits"].to_numpy()
    bitset_bc = texts.sparkSession.sparkContext.broadcast(bitset)
    widths = [width for (width,) in sketches.select("width").distinct().collect()]

    def probe_bitset(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slice_batches(batches):
            hashed_words = _hash_words(batch["text"])
            for width in widths:
                hashes, bounds = _hash_shingles(*hashed_words, width)
                hit_indices = np.flatnonzero(
                    bitset_bc.value[(hashes >> 6) & (len(bitset_bc.value) - 1)]
                    >> (hashes & 63)
                    & 1
                )
                hit_hashes = buffers.to_list_array(
                    hashes[hit_indices], np.searchsorted(hit_indices, bounds)
                )
                yield pa.record_batch({"doc": batch["doc"], "hits": hit_hashes})

    hits = texts.mapInArrow(probe_bitset, f"doc {DOC_KEY_TYPE}, hits array<bigint>")
    return hits.selectExpr("doc", "explode(array_distinct(hits)) AS value")


def _normalise_texts(column: pa.Array) -> TextBuffer:
    """Lowercase the texts and replace each non-alphanumeric ASCII character with a space."""
    data, bounds = buffers.to_text_buffer(pc.utf8_lower(column))
    is_word_byte = (
        in_ascii_range(data, "a", "z") | in_ascii_range(data, "0", "9") | (data >= 0x80)
    )
    return TextBuffer(data * is_word_byte + ~is_word_byte * np.uint8(ord(" ")), bounds)


def _hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the per-text offsets into those hashes."""
    texts = _normalise_texts(column)
    word_spans = buffers.words(texts)
    return buffers.hash_spans(texts.data, word_spans), word_spans.bounds


def _hash_shingles(
    words: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every `width`-word shingle and the per-text offsets, given the output of `_hash_words`."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    hashes = buffers.hash_sliding_windows(words, width)
    return hashes[buffers.ranges(bounds[:-1], counts)].view(
        np.int64
    ), buffers.counts_to_bounds(counts)


def _split_words(column: pa.Array) -> list[list[bytes]]:
    return [
        text.split()
        for text in buffers.to_binary_array(_normalise_texts(column)).to_pylist()
    ]


def _build_shingle_set(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[offset:] for offset in range(width))))
