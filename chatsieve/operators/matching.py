"""Multi-pattern substring search for word lists of any size.

A list within the size limits is broadcast and matched in one pass over each text, without a shuffle.
The search runs on Arrow batches because Spark has no built-in multi-pattern search, and its
backtracking regex engine takes about ten times as long for a few hundred words.

A larger list stays distributed and is joined to the texts instead.
"""

from collections import defaultdict
from collections.abc import Callable
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, sha2, size, unhex
from pyspark.sql.types import ArrayType

from chatsieve.functions import once
from chatsieve.operators.joins import join_skewed
from chatsieve.sources.scratch import materialize

# A list is broadcast only if it is within both limits.
BROADCAST_ENTRIES = 100_000
BROADCAST_BYTES = 16 << 20

# Entries up to this size are collected during the size check; larger ones only after it passes.
_SMALL_ENTRY_BYTES = 1024

# Size limit for the regex prefilter. Slightly above it, RE2 runs out of automaton memory and slows down.
SCREEN_BYTES = 12_000
# The prefilter matches word prefixes of this length, so one long word cannot exhaust the size limit.
_SCREENED_LENGTH = 64

# The join uses a prefix of this length as its join key, then verifies the full entry.
_ANCHOR_LENGTH = 8

BatchFunction = Callable[[pa.Array], pa.Array]


class WordIndex:
    """A searchable word list. `entries` may have any schema; `needle_col` holds the substring to search for.

    Matching is literal, substring-based and case-sensitive. An empty needle matches every text.
    """

    def __init__(self, entries: DataFrame, needle_col: str = "word"):
        local_entries = _collect_if_small(entries)
        self.is_broadcast = local_entries is not None
        self._search = (
            _BroadcastSearch(entries, local_entries, needle_col)
            if self.is_broadcast
            else _JoinSearch(entries, needle_col)
        )

    def find(
        self, df: DataFrame, text: str = "message", into: str = "found"
    ) -> DataFrame:
        """Add a sorted array of the entries that occur in each text (empty for null text)."""
        return self._search.find(df, text, into)

    def flag(
        self, df: DataFrame, text: str = "message", into: str = "flagged"
    ) -> DataFrame:
        """Add a boolean column indicating whether any entry occurs in each text (false for null text)."""
        return self._search.flag(df, text, into)

    def matches(self, df: DataFrame, text: str = "message") -> DataFrame:
        """Return one row per input row and matching entry, with the entry's columns appended."""
        return (
            self.find(df, text, "_found")
            .selectExpr("*", "inline(_found)")
            .drop("_found")
        )

    def release(self) -> None:
        """Unpersist the broadcast list from the executors. A later search rebroadcasts it."""
        for broadcast in self._search.broadcasts if self.is_broadcast else ():
            broadcast.unpersist()


def _collect_if_small(entries: DataFrame) -> pa.StructArray | None:
    """Collect and sort the entries, or return None if they are too large. The size check reads a bounded amount."""
    sized_df = entries.selectExpr(
        "octet_length(to_json(struct(*))) AS size", "struct(*) AS entry"
    )
    small_entry_sql = f"if(size <= {_SMALL_ENTRY_BYTES}, entry, NULL) AS entry"
    collected = (
        sized_df.selectExpr("size", small_entry_sql)
        .limit(BROADCAST_ENTRIES + 1)
        .toArrow()
    )
    if (
        len(collected) > BROADCAST_ENTRIES
        or pc.sum(collected["size"], min_count=0).as_py() > BROADCAST_BYTES
    ):
        return None
    if collected["entry"].null_count:
        collected = sized_df.toArrow()
    return collected["entry"].combine_chunks().sort()


def _screen(needles: list[str]) -> BatchFunction | None:
    """Build a batch prefilter that tests each text for any needle, or return None if the needles exceed the limit."""
    if not needles:
        return lambda texts: pa.repeat(False, len(texts))
    if sum(len(needle.encode()) for needle in needles) > SCREEN_BYTES:
        return None
    pattern = "|".join(
        "".join(char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in needle)
        for needle in sorted(needles)
    )
    return lambda texts: pc.match_substring_regex(texts, pattern).fill_null(False)


def _make_batch_scanner(
    broadcast: Callable[[object], Broadcast], needles: list[str]
) -> Callable[[pa.Array], tuple[np.ndarray, ...]]:
    """Build a function that returns a batch's distinct (text, needle) matches as two index arrays.

    The whole batch is scanned as a single byte string. Each text is terminated by a byte that is invalid in
    UTF-8, so no match can span two texts. The terminator also serves as the pattern for the empty needle.
    """
    terminator = b"\xff"
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for needle_id, needle in enumerate(needles):
        automaton.add_word((needle.encode() or terminator).decode("latin-1"), needle_id)
    automaton.make_automaton()
    automaton_bc = broadcast(automaton)
    n_needles = len(needles)

    def scan(texts: pa.Array) -> tuple[np.ndarray, ...]:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()), terminator, b""
        )
        end_offsets = pc.binary_length(terminated).to_numpy().cumsum()
        matches = (
            automaton_bc.value.iter(
                str(terminated.buffers()[2][: end_offsets[-1]], "latin-1")
            )
            if len(texts)
            else ()
        )
        positions, needle_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        return np.divmod(
            np.unique(
                end_offsets.searchsorted(positions, "right") * n_needles + needle_ids
            ),
            n_needles,
        )

    return scan


class _BroadcastSearch:
    """Broadcast search: an RE2 prefilter rules out most texts in a batch, then Aho-Corasick scans the rest.

    The UDFs are closures, so this library does not need to be installed on the executors.
    """

    def __init__(
        self, entries: DataFrame, local_entries: pa.StructArray, needle_col: str
    ):
        self.broadcasts: list[Broadcast] = []
        self._context = entries.sparkSession.sparkContext
        self._type = ArrayType(entries.schema.toNullable())
        self._entries = pa.StructArray.from_arrays(
            local_entries.flatten(), entries.columns
        )
        self._ranks = defaultdict(list)
        for rank, needle in enumerate(local_entries.field(needle_col).tolist()):
            self._ranks[needle].append(rank)
        self._screen = _screen([needle[:_SCREENED_LENGTH] for needle in self._ranks])

    def _broadcast(self, value: object) -> Broadcast:
        self.broadcasts.append(self._context.broadcast(value))
        return self.broadcasts[-1]

    @cached_property
    def _finder(self) -> Callable[[str], Column]:
        prefilter = self._screen or (lambda texts: texts.is_valid())
        scan = _make_batch_scanner(self._broadcast, list(self._ranks))
        ranks_by_needle = pa.array(list(self._ranks.values()), pa.list_(pa.int64()))
        lookup_bc = self._broadcast((ranks_by_needle, self._entries))

        def find_entries(texts: pa.Array) -> pa.Array:
            ranks_by_needle, entries = lookup_bc.value
            candidate_ids = np.flatnonzero(prefilter(texts))
            text_ids, needle_ids = scan(texts.take(candidate_ids))
            matched_ranks = ranks_by_needle.take(needle_ids)
            row_ids = candidate_ids[text_ids][pc.list_parent_indices(matched_ranks)]
            ranks = matched_ranks.flatten().to_numpy()
            offsets = row_ids.searchsorted(np.arange(len(texts) + 1))
            return pa.ListArray.from_arrays(
                offsets, entries.take(ranks[np.lexsort((ranks, row_ids))])
            )

        return arrow_udf(find_entries, self._type)

    def find(self, df: DataFrame, text: str, into: str) -> DataFrame:
        return df.withColumn(into, once(self._finder(text)))

    def flag(self, df: DataFrame, text: str, into: str) -> DataFrame:
        prefilter = self._screen
        if prefilter is None or any(
            len(needle) > _SCREENED_LENGTH for needle in self._ranks
        ):
            return df.withColumn(into, once(size(self._finder(text)) > 0))

        def contains_any(texts: pa.Array) -> pa.Array:
            return prefilter(texts)

        return df.withColumn(into, once(arrow_udf(contains_any, "boolean")(text)))


class _JoinSearch:
    """Distributed search: join each text's character n-grams to entry prefixes, then verify the full match.

    Texts are deduplicated before the search, and only verified matches are aggregated.
    """

    def __init__(self, entries: DataFrame, needle_col: str):
        self._needle = needle_col
        self._entries = materialize(
            entries.selectExpr(
                f"left({needle_col}, {_ANCHOR_LENGTH}) AS anchor", "struct(*) AS entry"
            ),
            "entries",
        )
        self._lengths = self._entries.selectExpr("collect_set(length(anchor))").first()[
            0
        ]

    def find(self, df: DataFrame, text: str, into: str) -> DataFrame:
        hashed_df = df.withColumn("_digest", unhex(sha2(text, 256)))
        distinct_texts = materialize(
            hashed_df.select("_digest", col(text).alias("text")).distinct(), "texts"
        )
        ngrams_sql = ", ".join(
            f"regexp_extract_all(text, '(?s)(?=(.{{{length}}}))')"
            for length in self._lengths
        )
        matches_df = (
            distinct_texts.selectExpr(
                "_digest", f"explode(array_distinct(concat({ngrams_sql}))) AS anchor"
            )
            .join(self._entries, "anchor")
            .join(distinct_texts, "_digest")
            .filter(f"contains(text, entry.{self._needle})")
            .groupBy("_digest")
            .agg(expr("sort_array(collect_list(entry)) AS _entries"))
        )
        return join_skewed(hashed_df, matches_df, ["_digest"], "left").select(
            *df.columns, expr("coalesce(_entries, array())").alias(into)
        )

    def flag(self, df: DataFrame, text: str, into: str) -> DataFrame:
        return self.find(df, text, into).withColumn(into, size(into) > 0)
