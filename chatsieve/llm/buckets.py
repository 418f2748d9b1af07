"""Skew-safe equi-joins on signatures of 64-bit fingerprints."""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chatsieve.llm.documents import materialize_summary
from chatsieve.operators.joins import join_skewed

# Pairwise comparison is only used for buckets up to this size.
MAX_SMALL_BUCKET_SIZE = 8


def split_bit_positions(num_segments: int) -> list[range]:
    """Split the 64 bit positions into `num_segments` contiguous ranges of nearly equal width."""
    return [
        range(low, high)
        for low, high in pairwise(
            64 * i // num_segments for i in range(num_segments + 1)
        )
    ]


def build_bit_masks(bit_sets: Iterable[Iterable[int]]) -> Column:
    """Build an array column with one 64-bit mask per set of bit positions."""
    masks = (sum(1 << bit for bit in bits) for bits in bit_sets)
    return expr(
        f"array({', '.join(f'{mask - (mask >> 63 << 64)}L' for mask in masks)})"
    )


def split_by_bucket_size(
    members: DataFrame, sample_every: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (small-bucket rows, large-bucket rows) based on the `bucket` column.

    Every row is in exactly one output. Bucket size only selects between two exact search strategies, so it
    can be estimated by sampling one in `sample_every` rows. A large bucket is exponentially unlikely to be
    classified as small.
    """
    sample_counts = (
        members.filter(F.hash(*members.columns) % sample_every == 0)
        .groupBy("bucket")
        .count()
    )
    large_buckets = materialize_summary(
        sample_counts.filter(
            f"count * {sample_every} > {MAX_SMALL_BUCKET_SIZE}"
        ).select("bucket"),
        "crowded",
    )
    return tuple(
        join_skewed(members, large_buckets, ["bucket"], how)
        for how in ("left_anti", "left_semi")
    )


def with_other_prefix(members: DataFrame) -> DataFrame:
    """Prefix every column except the join key `bucket` with `other_`, for use as the right side of a join."""
    return members.withColumnsRenamed(
        {name: f"other_{name}" for name in members.columns if name != "bucket"}
    )


def self_join_buckets(members: DataFrame) -> DataFrame:
    """Self-join small buckets on `bucket`, naming the right-side columns as in `with_other_prefix`.

    Renaming after the join lets both sides reuse one shuffle. The merge hint prevents a broadcast join,
    since Spark estimates exploded signatures to be as small as the fingerprints they came from.
    """
    right_cols = (
        f"other.{name} AS other_{name}" for name in members.columns if name != "bucket"
    )
    joined = members.alias("one").join(
        members.hint("merge").alias("other"), expr("one.bucket = other.bucket")
    )
    return joined.selectExpr("one.*", *right_cols)
