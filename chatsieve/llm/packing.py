"""Packs documents into training sequences so that lexically related ones share a context window.

1. A single pass numbers the documents, splits them into size-bounded shards and counts document frequencies.
2. Each shard is a BM25 inverted index of its documents, weighted by corpus-wide statistics.
3. Many windows are filled in parallel, each at the end of a lane (a stream of consecutive windows). In every
   iteration, their seed documents query all shards, the top unused hits are merged, and the hits are assigned
   one seed at a time, so no document is used twice. A seed that exhausts its hits queries again in the next
   iteration, so it always gets its best unused neighbour in the whole corpus.
"""

import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from chatsieve.llm import buffers
from chatsieve.llm.documents import select_keyed_texts, limit_arrow_batch_bytes, stored
from chatsieve.llm.tokens import Encoder, Vocabulary, split_terms, build_vocabulary

# Number of hash slots for counting document frequencies. This bounds the size of the broadcast table.
TERM_SLOTS = 1 << 20
# Each task emits its partial counts in this many blocks, which are aggregated in parallel.
_SLOT_BLOCKS = 128

# Standard BM25 parameters for term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
# Per-row overhead added to the shard size, so that empty texts also count towards the limit.
_ROW_BYTES = 256

# Approximate number of windows per lane. One is filled per iteration.
_LANE_WINDOWS = 8
# Maximum total hits retrieved per iteration, and minimum hits retrieved per querying seed.
_STEP_HITS, _SEED_HITS = 1 << 20, 64
# Approximate number of scores per query block, chosen so that a block fits in a core's cache.
_BLOCK_SCORES = 1 << 17
# A term is common in a shard if it occurs in more than one in this many documents.
_COMMON_ONE_IN = 6
# A hit is packed into one integer: the score in the high bits and the salted document number in these low bits.
_DOC_MASK = (1 << 32) - 1

_ShardLoader = Callable[[Iterable[pa.RecordBatch]], Iterator[tuple["ShardIndex", int]]]


class CorpusStatistics(NamedTuple):
    """The inverse document frequency of each term slot and the mean number of terms per document.

    `lone_idf` is the IDF of a term that occurs in exactly one document.
    """

    idf: np.ndarray
    mean_terms: float
    lone_idf: float = np.inf


class PackingLayout(NamedTuple):
    """The `lane` assigned to each document and the offset (`place`) of its first token in that lane.

    The first `full` tokens of a lane form complete windows. The rest go to one shared extra lane, at offset `tail`.
    """

    lane: np.ndarray
    place: np.ndarray
    full: np.ndarray
    tail: np.ndarray

    def pieces(
        self, doc: int, size: int, window: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, length, sequence_id, offset) for each piece of a document."""
        start = 0
        while start < size:
            lane = int(self.lane[doc])
            position = int(self.place[doc]) + start
            if position >= self.full[lane]:
                lane, position = len(self.full), int(
                    self.tail[lane] + position - self.full[lane]
                )
            length = min(window - position % window, size - start)
            yield start, length, (lane << 32) + position // window, position % window
            start += length


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    query_terms: int = 64,
    shard_bytes: int = 4 << 20,
    with_ids: bool = True,
) -> DataFrame:
    """Split all documents into pieces and pack them into sequences of `window` tokens.

    Each document is encoded as its token ids followed by `end_id`. A seed's query consists of its `query_terms`
    highest-weighted terms. A neighbour that overflows a window is split, and its remainder seeds the next window.
    Windows that are still incomplete when no documents remain are concatenated, so every sequence but the last is
    full. Ties are broken in a deterministic order that differs per seed. `shard_bytes` controls the amount of work
    per task and does not limit the search scope.

    Each output row is one piece, with `doc_id`, its `start` within the document, its `length`, `ids_crc32` (the
    checksum of its ids as little-endian 32-bit integers), `doc_tokens`, its `sequence_id`, its `offset` in that
    sequence and, if `with_ids` is set, its `ids`. Every token of every row belongs to exactly one piece, so
    duplicate rows are packed again. A null or empty text is encoded as just `end_id`. Other columns are ignored.
    `tokenizer_file` is a file in the `tokenizers` library's format and only needs to be readable by the caller.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = select_keyed_texts(docs)
    sc = docs.sparkSession.sparkContext
    # Workers cache broadcast values across tasks, which also preserves the encoder's word cache.
    tokenizer = sc.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def index_shard(
        shard_id: int, shard: pa.RecordBatch, frequencies: np.ndarray
    ) -> pa.RecordBatch:
        if "encoder" not in tokenizer.value:
            tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
        terms = split_terms(buffers.to_text_buffer(shard["text"]))
        vocabulary = build_vocabulary(terms)
        ids, bounds = tokenizer.value["encoder"].encode(
            shard["text"], terms, vocabulary
        )
        ids = np.insert(ids, bounds[1:], end_id).view(np.uint32)
        bounds = bounds + np.arange(len(bounds))
        ids = ids.astype("<u4" if ids.max() >> 16 else "<u2", copy=False)
        index = ShardIndex(vocabulary, terms.spans.bounds, None, query_terms)
        index.count_into(frequencies)
        null_padding = [None] * (len(shard) - 1)
        return pa.record_batch(
            {
                "shard": np.full(len(shard), shard_id),
                "row": np.arange(len(shard)),
                "doc_id": shard["doc_id"],
                "id_bytes": np.full(len(shard), ids.itemsize),
                "ids": buffers.to_binary_array(
                    buffers.TextBuffer(ids.view(np.uint8), ids.itemsize * bounds)
                ),
                "sizes": [np.diff(bounds).astype("<i4").tobytes(), *null_padding],
                "postings": [index.to_bytes(), *null_padding],
                "n_terms": np.diff(terms.spans.bounds),
                "block": pa.nulls(len(shard), pa.int32()),
                "counts": pa.nulls(len(shard), pa.binary()),
            }
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per document, then one per `block` with only the partition's document frequency `counts`."""
        frequencies, rows = np.zeros(TERM_SLOTS, "<i4"), None
        for shard_id, shard in enumerate(
            _split_into_shards(batches, shard_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield (rows := index_shard(shard_id, shard, frequencies))
            pa.default_memory_pool().release_unused()
        if rows:
            null_columns = {
                field.name: pa.nulls(_SLOT_BLOCKS, field.type) for field in rows.schema
            }
            counts = [block.tobytes() for block in np.split(frequencies, _SLOT_BLOCKS)]
            yield pa.record_batch(
                null_columns
                | {"block": np.arange(_SLOT_BLOCKS, dtype=np.int32), "counts": counts}
            )

    # Duplicate rows are interchangeable, so they can be spread across range partitions.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = texts.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange(n_partitions, "doc", "origin")
    sorted_df = partitioned_df.sortWithinPartitions("doc").selectExpr(
        "doc.id AS doc_id", "text"
    )
    schema = "shard bigint, row bigint, doc_id bigint, id_bytes bigint, ids binary, sizes binary, postings binary"
    schema += ", n_terms bigint, block int, counts binary"
    with limit_arrow_batch_bytes(docs.sparkSession):
        indexed_df = stored(
            sorted_df.mapInArrow(index_partition, schema), "indexed", compression="zstd"
        )
    # Destroy the broadcast so that workers do not keep their encoders in memory during the search.
    tokenizer.destroy()
    statistics = sc.broadcast(tuple(_statistics(indexed_df)))
    shards_df = indexed_df.where("row = 0")
    sizes = {
        shard: np.frombuffer(data, "<i4")
        for shard, data in sorted(shards_df.select("shard", "sizes").collect())
    }
    shard_offsets = dict(
        zip(sizes, buffers.counts_to_bounds([*map(len, sizes.values())]).tolist())
    )
    indexes = shards_df.select("shard", "postings").coalesce(sc.defaultParallelism)
    doc_sizes = np.concatenate([np.empty(0, "<i4"), *sizes.values()])
    with limit_arrow_batch_bytes(docs.sparkSession):
        layout = _laid_out(
            indexes,
            partial(_load_shard_indexes, shard_offsets, statistics),
            doc_sizes,
            window,
        )
    statistics.destroy()
    tokens_df = indexed_df.where("block IS NULL").select(
        "shard", "row", "doc_id", "id_bytes", "ids"
    )
    return _split_into_pieces(tokens_df, shard_offsets, layout, window, with_ids)


class ShardIndex:
    """A BM25 inverted index over a shard's documents, numbered from 0. `bounds` delimits each document's terms.

    `statistics` is only needed to build queries and to search, not to build, count or serialize the index.
    """

    _STORED = "_terms", "_sizes", "_docs", "_counts", "_lengths", "_query_terms"

    def __init__(
        self,
        vocabulary: Vocabulary,
        bounds: np.ndarray,
        statistics: CorpusStatistics | None,
        query_terms: int,
    ):
        codes, self._terms = vocabulary
        terms, docs, counts = _build_postings(
            codes, buffers.owners(bounds), len(self._terms), len(bounds)
        )
        self._sizes, self._docs, self._counts = (
            values.astype(np.min_scalar_type(values.max(initial=0)))
            for values in (np.bincount(terms, minlength=len(self._terms)), docs, counts)
        )
        self._lengths = np.diff(bounds)
        self._query_terms = np.array([query_terms])
        self._statistics = statistics

    def __len__(self) -> int:
        return len(self._lengths)

    def to_bytes(self) -> bytes:
        file = io.BytesIO()
        for name in self._STORED:
            np.save(file, getattr(self, name))
        return file.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes, statistics: CorpusStatistics) -> "ShardIndex":
        index, file = cls.__new__(cls), io.BytesIO(data)
        vars(index).update(
            {name: np.load(file) for name in cls._STORED}, _statistics=statistics
        )
        return index

    def count_into(self, frequencies: np.ndarray) -> None:
        """Add each term slot's document count to `frequencies`. A document counts once per slot, even on collisions."""
        slots = (self._terms % np.uint64(len(frequencies))).view(np.int64)
        collides = pd.Index(slots).duplicated(keep=False)
        frequencies[slots[~collides]] += self._sizes[~collides]
        shared_slots = np.repeat(slots[collides], self._sizes[collides])
        docs = self._docs[collides.repeat(self._sizes)]
        np.add.at(
            frequencies,
            _build_postings(shared_slots, docs, len(frequencies), len(self))[0],
            np.int32(1),
        )

    def _idf(self, hashes: np.ndarray) -> np.ndarray:
        return self._statistics.idf.take(
            (hashes % np.uint64(len(self._statistics.idf))).view(np.int64)
        )

    def queries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and bounds of each document's highest-weighted terms, excluding terms unique to it."""
        idf = np.repeat(self._idf(self._terms), self._sizes)
        ranks, weights = pd.factorize(
            -idf * self._counts / (self._counts + _K1), sort=True
        )
        order = np.lexsort((ranks.astype(np.min_scalar_type(len(weights))), self._docs))
        order = order[idf[order] < self._statistics.lone_idf]
        sizes = np.bincount(self._docs[order], minlength=len(self))
        lengths = np.minimum(sizes, self._query_terms)
        selected = order[buffers.ranges(buffers.counts_to_bounds(sizes)[:-1], lengths)]
        return np.repeat(self._terms, self._sizes)[selected], buffers.counts_to_bounds(
            lengths
        )

    def search(
        self, query_vocab: Vocabulary, bounds: np.ndarray, doc_mask: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each block of queries with its scores for the documents in `doc_mask`.

        `bounds` delimits each query's terms. Blocks that share no term with these documents are skipped. For blocks
        with many common terms, those terms are scored by dense matrix multiplication instead of posting by posting.
        """
        if not (len(query_vocab.distinct) and (n_docs := int(doc_mask.sum()))):
            return
        codes, sizes, columns, weights = self._weighted(query_vocab.distinct, doc_mask)
        starts = buffers.counts_to_bounds(sizes)[:-1]
        is_common = sizes > n_docs // _COMMON_ONE_IN + 1
        dense = np.zeros((is_common.sum(), n_docs))
        postings = buffers.ranges(starts[is_common], sizes[is_common])
        dense.ravel()[
            np.repeat(np.arange(len(dense)) * n_docs, sizes[is_common])
            + columns[postings]
        ] = weights[postings]
        dense_rows = np.cumsum(is_common) - 1

        term_lookup = np.full(len(query_vocab.distinct), -1, np.int32)
        term_lookup[codes] = np.arange(len(codes))
        matched = np.flatnonzero((term_lookup >= 0)[query_vocab.codes])
        all_terms = term_lookup[query_vocab.codes[matched]].astype(np.intp)
        bounds = np.searchsorted(matched, bounds)
        block_size = -(-_BLOCK_SCORES // max(n_docs, len(dense)))
        for block_start in range(0, len(bounds) - 1, block_size):
            block = bounds[block_start : block_start + block_size + 1]
            if block[0] == block[-1]:
                continue
            terms = all_terms[block[0] : block[-1]]
            query_rows = buffers.owners(block)
            n_queries = len(block) - 1
            lengths = sizes[terms]
            common = np.flatnonzero(is_common[terms])
            if 2 * lengths[common].sum() > n_queries * n_docs:
                query_matrix = np.zeros((n_queries, len(dense)))
                (
                    query_matrix[query_rows[common], dense_rows[terms[common]]],
                    lengths[common],
                ) = (1, 0)
                scores = query_matrix @ dense
            else:
                scores = np.zeros((n_queries, n_docs))
            postings = buffers.ranges(starts[terms], lengths)
            flat_indices = np.repeat(query_rows * n_docs, lengths)
            flat_indices += columns[postings]
            np.add.at(scores.ravel(), flat_indices, weights[postings])
            yield slice(block_start, block_start + n_queries), scores

    def _weighted(
        self, hashes: np.ndarray, doc_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the weighted postings for the sorted term `hashes`, restricted to the documents in `doc_mask`.

        The result holds each matched term's index in `hashes` and posting count, followed by each posting's
        index among the selected documents and BM25 weight.
        """
        codes = np.searchsorted(hashes, self._terms)
        is_queried = hashes.take(codes, mode="clip") == self._terms
        postings = np.flatnonzero(
            doc_mask.take(self._docs) & np.repeat(is_queried, self._sizes)
        )
        terms = np.flatnonzero(is_queried)
        sizes = np.diff(
            np.searchsorted(postings, buffers.counts_to_bounds(self._sizes)[terms]),
            append=len(postings),
        )
        terms, sizes = terms[sizes > 0], sizes[sizes > 0]
        docs = self._docs[postings].astype(np.intp)
        counts = self._counts[postings]
        length_norm = _K1 * (1 - _B + _B * self._lengths / self._statistics.mean_terms)
        weights = (
            np.repeat(self._idf(self._terms[terms]) * (_K1 + 1), sizes)
            * counts
            / (counts + length_norm.take(docs))
        )
        return (
            codes[terms],
            sizes,
            (np.cumsum(doc_mask) - 1).astype(self._docs.dtype)[docs],
            weights,
        )

    def scores(self, seed: int) -> np.ndarray:
        """Score every document against the query of a seed document in this shard."""
        hashes, bounds = self.queries()
        query_vocab = Vocabulary(
            *pd.factorize(hashes[bounds[seed] : bounds[seed + 1]], sort=True)
        )
        blocks = self.search(
            query_vocab, np.array([0, len(query_vocab.codes)]), np.ones(len(self), bool)
        )
        return sum((scores[0] for _, scores in blocks), np.zeros(len(self)))


class _TopKHits:
    """Tracks the top `depth` positive-scoring `hits` for each seed, unordered. Empty slots hold -1."""

    def __init__(self, salts: np.ndarray, depth: int):
        self.hits = np.full((len(salts), depth), -1)
        self._salts = salts
        self._floors = np.zeros((len(salts), 1))

    def offer(self, seeds: slice, docs: np.ndarray, scores: np.ndarray) -> None:
        """Merge the `scores` of `seeds` for `docs` into the top hits. Scores below a seed's worst hit are pruned."""
        if not len(flat_indices := np.flatnonzero(scores > self._floors[seeds])):
            return
        counts = np.diff(
            np.searchsorted(flat_indices, np.arange(len(scores) + 1) * len(docs))
        )
        rows = np.flatnonzero(counts)
        counts = counts[counts > 0]
        salted_docs = docs.take(
            flat_indices - np.repeat(rows * len(docs), counts)
        ) ^ np.repeat(self._salts[seeds][rows], counts)
        score_bits = (
            scores.take(flat_indices).astype(np.float32).view(np.int32).astype(np.int64)
        )
        new_hits = np.full((len(rows), counts.max()), -1)
        new_hits.ravel()[
            buffers.ranges(np.arange(len(rows)) * new_hits.shape[1], counts)
        ] = (score_bits << 32 | salted_docs)
        rows += seeds.start
        self.hits[rows] = top_hits = _merge_top_hits(self.hits[rows], new_hits)
        # Set the threshold just below the worst score, because an equal score can still win the tie-break.
        self._floors[rows] = (
            np.maximum((top_hits[:, :1] >> 32) - 1, 0).astype(np.int32).view(np.float32)
        )


def _merge_top_hits(hits: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Return the row-wise top k of both arrays, where k is the width of `hits`. The worst retained hit comes first."""
    combined = np.hstack([hits, more])
    combined.partition(more.shape[1])
    return combined[:, more.shape[1] :]


def _break_ties(docs: np.ndarray, salt: int, count: int) -> np.ndarray:
    """Return the top `count` of the sorted `docs` by descending `doc ^ salt`, using bitwise radix selection."""
    selected = []
    while len(docs) > count > 0:
        bit = int(docs[0] ^ docs[-1]).bit_length() - 1
        split = docs.searchsorted(docs[-1] >> bit << bit)
        preferred, docs = (
            (docs[:split], docs[split:])
            if salt >> bit & 1
            else (docs[split:], docs[:split])
        )
        if len(preferred) >= count:
            docs = preferred
        else:
            selected = [*selected, preferred]
            count = count - len(preferred)
    return np.sort(np.concatenate([*selected, docs[:count]]) ^ salt)[::-1] ^ salt


def _build_postings(
    terms: np.ndarray, docs: np.ndarray, n_terms: int, n_docs: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct (term, document) pairs in ascending order, with their counts."""
    doc_bits = n_docs.bit_length()
    pairs = (terms << doc_bits | docs).astype(
        np.uint32 if n_terms << doc_bits < 2**32 else np.int64
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> doc_bits, pairs & (1 << doc_bits) - 1, counts


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending a shard whenever the cumulative size reaches a multiple of `shard_bytes`."""
    pending, position = [], 0
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        bounds = position + buffers.counts_to_bounds(sizes)
        start = 0
        for end in (np.flatnonzero(np.diff(bounds // shard_bytes)) + 1).tolist():
            yield pa.concat_batches([*pending, batch[start:end]])
            pending, start = [], end
        pending = [*pending, batch[start:]]
        position = bounds[-1]
    if any(map(len, pending)):
        yield pa.concat_batches(pending)


def _load_shard_indexes(
    firsts: dict[int, int], statistics: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[ShardIndex, int]]:
    """Deserialize each shard's index and yield it with the global number of its first document."""
    for batch in batches:
        for shard, postings in zip(batch["shard"].to_pylist(), batch["postings"]):
            yield ShardIndex.from_bytes(
                postings.as_py(), CorpusStatistics(*statistics.value)
            ), firsts[shard]


def _build_seed_queries(indexes: DataFrame, opened: _ShardLoader) -> DataFrame:
    """Materialize each document's query `terms`, keyed by `seed`, to avoid an extra index scan per iteration."""

    def extract_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, first_doc in opened(batches):
            hashes, bounds = index.queries()
            terms = buffers.to_binary_array(
                buffers.TextBuffer(hashes.view(np.uint8), hashes.itemsize * bounds)
            )
            yield pa.record_batch(
                {"seed": first_doc + np.arange(len(index)), "terms": terms}
            )

    return stored(
        indexes.mapInArrow(extract_queries, "seed bigint, terms binary"), "queries"
    )


def _retrieve_neighbours(
    indexes: DataFrame,
    queries: DataFrame,
    opened: _ShardLoader,
    seeds: np.ndarray,
    used: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return each seed's top `depth` unused documents across all shards, best first. At least that many must remain."""
    spark = indexes.sparkSession
    seed_queries = queries.join(
        broadcast(spark.createDataFrame(pa.table({"seed": seeds}))), "seed", "left_semi"
    ).toArrow()
    terms_by_seed = dict(
        zip(seed_queries["seed"].to_pylist(), seed_queries["terms"].to_pylist())
    )
    terms = [np.frombuffer(terms_by_seed[seed], np.uint64) for seed in seeds.tolist()]
    (codes, distinct), bounds = pd.factorize(
        np.concatenate(terms), sort=True
    ), buffers.counts_to_bounds([*map(len, terms)])
    # Group queries with common terms together, so that few blocks need the dense rows for those terms.
    order = np.argsort(
        buffers.sum_ranges(np.bincount(codes)[codes], bounds), kind="stable"
    )
    lengths = np.diff(bounds)[order]
    codes, bounds = codes[
        buffers.ranges(bounds[order], lengths)
    ], buffers.counts_to_bounds(lengths)
    search_broadcast = spark.sparkContext.broadcast((codes, distinct, bounds, used))
    # Salt the tie-break per seed. Otherwise all seeds in a group of duplicates would compete for the same few hits.
    salts = buffers.mix64(seeds[order].astype(np.uint64)).view(np.int64) & _DOC_MASK

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *vocab_fields, bounds, is_used = search_broadcast.value
        top_k = _TopKHits(salts, depth)
        for index, first_doc in opened(batches):
            doc_mask = ~is_used[first_doc : first_doc + len(index)]
            docs = first_doc + np.flatnonzero(doc_mask)
            for block, scores in index.search(
                Vocabulary(*vocab_fields), bounds, doc_mask
            ):
                top_k.offer(block, docs, scores)
        yield pa.record_batch({"hits": [top_k.hits.tobytes()]})

    partition_hits = indexes.mapInArrow(search_partition, "hits binary").toArrow()[
        "hits"
    ]
    top_hits = reduce(
        _merge_top_hits,
        (
            np.frombuffer(hits.as_buffer(), np.int64).reshape(-1, depth)
            for hits in partition_hits
        ),
    )
    search_broadcast.destroy()
    neighbours = np.sort(top_hits)[:, ::-1] & _DOC_MASK ^ salts[:, None]
    unused = np.flatnonzero(~used)
    # A seed with empty slots has already matched every document that shares a term with it. The rest tie at zero.
    for row in np.flatnonzero(top_hits.min(axis=1) < 0):
        count = np.count_nonzero(top_hits[row] >= 0)
        fallback = _break_ties(unused, int(salts[row]), depth)
        neighbours[row, count:] = fallback[~np.isin(fallback, neighbours[row, :count])][
            : depth - count
        ]
    return neighbours[np.argsort(order)]


def _laid_out(
    indexes: DataFrame, opened: _ShardLoader, sizes: np.ndarray, window: int
) -> PackingLayout:
    """Assign every document to a lane. `sizes` holds their token counts, and `opened` loads the shard indexes."""
    n_lanes = min(
        -(-int(sizes.sum()) // (window * _LANE_WINDOWS)), _STEP_HITS // _SEED_HITS
    )
    lanes, offsets, used = (
        np.zeros(len(sizes), dtype) for dtype in (np.int32, np.int64, bool)
    )
    lengths, seeds = np.zeros((2, n_lanes), np.int64)

    def fill_window(lane: int, neighbours: list[int]) -> bool:
        """Append documents to a lane. Return True if its window fills or another lane already used its new seed."""
        is_new_window = lengths[lane] % window == 0
        if is_new_window and used[seeds[lane]]:
            return True
        for doc in [seeds[lane], *neighbours]:
            if not used[doc]:
                used[doc], lanes[doc], offsets[doc] = True, lane, lengths[lane]
                lengths[lane] += sizes[doc]
                overflows = (
                    doc != seeds[lane]
                    and lengths[lane] // window > offsets[doc] // window
                )
                if overflows or lengths[lane] % window == 0:
                    seeds[lane] = doc
                    return True
        return False

    depth = _SEED_HITS
    queries = _build_seed_queries(indexes, opened)
    while len(unused := np.flatnonzero(~used)):
        idle_lanes = np.flatnonzero(lengths % window == 0)[: len(unused)]
        seeds[idle_lanes] = unused[
            np.linspace(0, len(unused), len(idle_lanes), endpoint=False, dtype=np.int64)
        ]
        depth = min(depth, len(unused), _STEP_HITS)
        active_lanes = np.concatenate([np.flatnonzero(lengths % window), idle_lanes])[
            : _STEP_HITS // depth
        ]
        retrieved = _retrieve_neighbours(
            indexes, queries, opened, seeds[active_lanes], used, depth
        )
        n_completed = sum(
            fill_window(lane, neighbours.tolist())
            for lane, neighbours in zip(active_lanes, retrieved)
        )
        # Increase the retrieval depth when seeds compete for the same documents.
        depth = (
            depth * 4
            if 4 * n_completed < 3 * len(active_lanes)
            else max(depth * 3 // 4, _SEED_HITS)
        )
    return PackingLayout(
        lanes,
        offsets,
        lengths - lengths % window,
        buffers.counts_to_bounds(lengths % window),
    )


def _split_into_pieces(
    tokens_df: DataFrame,
    firsts: dict[int, int],
    layout: PackingLayout,
    window: int,
    with_ids: bool,
) -> DataFrame:
    """Split the `ids` of each document, identified by `shard` and `row`, into pieces according to `layout`."""
    layout_broadcast = tokens_df.sparkSession.sparkContext.broadcast(tuple(layout))

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = PackingLayout(*layout_broadcast.value)
        for batch in buffers.slice_batches(batches, "ids"):
            data, bounds = buffers.to_text_buffer(batch["ids"])
            widths = batch["id_bytes"].to_numpy()
            ids = [
                data[start:end].view(f"<u{width}")
                for start, end, width in zip(bounds, bounds[1:], widths.tolist())
            ]
            docs = [
                firsts[shard] + row
                for shard, row in zip(
                    batch["shard"].to_pylist(), batch["row"].to_pylist()
                )
            ]
            sizes = np.diff(bounds) // widths
            spans = [
                (row, *piece)
                for row, doc in enumerate(docs)
                for piece in layout.pieces(doc, sizes[row], window)
            ]
            rows, starts, lengths, sequence_ids, offsets = np.array(spans).T
            id_slices = [
                ids[row][start : start + length].astype("<i4")
                for row, start, length, *_ in spans
            ]
            pieces = {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
                "ids_crc32": [zlib.crc32(id_slice) for id_slice in id_slices],
                "doc_tokens": sizes[rows],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
            if with_ids:
                pieces["ids"] = buffers.to_list_array(
                    np.concatenate(id_slices), buffers.counts_to_bounds(lengths)
                )
            yield pa.record_batch(pieces)

    bigint_columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    columns = [
        *(f"{name} bigint" for name in bigint_columns),
        *["ids array<int>"] * with_ids,
    ]
    return tokens_df.mapInArrow(split_documents, ", ".join(columns))


def _statistics(indexed_df: DataFrame) -> CorpusStatistics:
    def sum_counts(
        block: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            buffers.to_text_buffer(batch["counts"])
            .data.view("<i4")
            .reshape(len(batch), -1)
            for batch in batches
        )
        total = sum(part.sum(axis=0, dtype=np.int64) for part in parts)
        yield pa.record_batch({"block": pa.array(block), "counts": [total]})

    n_docs, mean_terms = indexed_df.selectExpr("count(n_terms)", "avg(n_terms)").first()
    blocks = (
        indexed_df.where("block IS NOT NULL").select("block", "counts").groupBy("block")
    )
    totals = (
        blocks.applyInArrow(sum_counts, "block int, counts array<bigint>")
        .toArrow()
        .sort_by("block")
    )
    frequencies = totals["counts"].combine_chunks().flatten().to_numpy()
    idf = np.log1p((n_docs - frequencies + 0.5) / (frequencies + 0.5)).astype(
        np.float32
    )
    return CorpusStatistics(
        idf, mean_terms or 1.0, idf[frequencies == 1].min(initial=np.inf)
    )
