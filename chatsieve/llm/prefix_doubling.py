"""Ranks suffixes by distributed prefix doubling, up to the length needed to detect duplicate substrings.

Suffixes are first sorted by a short prefix. Each is then paired with the rank of the suffix that starts one
prefix length later, and sorting these pairs ranks prefixes of twice the length (Manber and Myers, 1993).
Suffixes are dropped once their prefix is unique, because a string with a unique substring cannot repeat.
"""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, struct

from chatsieve.llm.documents import stored_step, materialize_summary
from chatsieve.operators.joins import join_skewed

# Maximum prefix length, in bytes, compared by the initial sort.
FIRST_SORT_BYTES = 32


def get_prefix_lengths(length: int) -> list[int]:
    """Return the prefix length for each round, each at most twice the previous one, e.g. 25, 50, 100."""
    return (
        [*get_prefix_lengths((length + 1) // 2), length]
        if length > FIRST_SORT_BYTES
        else [length]
    )


def get_required_offsets(length: int) -> list[int]:
    """Return the offsets, from a substring's start, of the suffixes whose initial ranks determine its rank."""
    offsets = {0}
    for shorter, longer in pairwise(get_prefix_lengths(length)):
        offsets |= {offset + longer - shorter for offset in offsets}
    return sorted(offsets)


def find_duplicate_prefixes(suffixes: DataFrame, length: int) -> DataFrame:
    """Return the (doc, start) of each suffix whose first `length` bytes match those of an earlier suffix.

    `suffixes` must have a (doc, start, key) row for each suffix of interest and for those at the offsets from
    `get_required_offsets`. `key` holds the first `get_prefix_lengths(length)[0]` bytes of the suffix.
    """
    keyed = suffixes
    for shorter, longer in pairwise(get_prefix_lengths(length)):
        keyed = stored_step(
            keyed, partial(_double_prefix_keys, offset=longer - shorter), "pairs"
        )
        if keyed.isEmpty():
            break
    first_occurrences = keyed.groupBy("key").agg(
        F.min(struct("doc", "start")).alias("first"), count("*").alias("n")
    )
    duplicates = join_skewed(
        keyed,
        first_occurrences.filter("n > 1"),
        ["key"],
        where="first < struct(doc, start)",
    )
    return duplicates.select("doc", "start")


def _double_prefix_keys(keyed: DataFrame, offset: int) -> DataFrame:
    """Rank suffixes with a duplicate `key`, and rekey each by its rank and the rank `offset` bytes later.

    Only distinct keys are sorted, so a very frequent string does not skew one task. Ranks increase with the
    keys but are not consecutive. They are materialized immediately so that all consumers see the same values.
    """
    sorted_keys = keyed.groupBy("key").count().filter("count > 1").orderBy("key")
    ranks = materialize_summary(
        sorted_keys.select("key", monotonically_increasing_id().alias("rank")), "ranks"
    )
    window_spec = f"PARTITION BY xxhash64(doc), doc ORDER BY start RANGE BETWEEN {offset} FOLLOWING AND {offset} FOLLOWING"
    return (
        join_skewed(keyed, ranks, ["key"])
        .selectExpr(
            "doc", "start", "rank", f"max(rank) OVER ({window_spec}) AS next_rank"
        )
        .filter("next_rank IS NOT NULL")
        .selectExpr("doc", "start", "struct(rank, next_rank) AS key")
    )
