"""Order-dependent transformations that stay parallel under heavy key skew."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    percentile_approx,
    struct,
    when,
)

from chatsieve.sources.scratch import materialize

NUM_RANGE_BUCKETS = 1 << 16
_NUM_QUANTILES = 32
_NUM_SALTS = 256


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`, using partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*order, *value_cols)).alias("winner")
    )
    return latest_df.selectExpr(
        *(f"`{name}`" if name in keys else f"winner.`{name}`" for name in rows.columns)
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: str, count: int, into: str = "place"
) -> DataFrame:
    """Return the top `count` rows per key by a SQL sort order, ranked from 1.

    Spark pushes a small limit below the shuffle, so a hot key shuffles only `count` rows per task. For
    larger limits, each key is salted and the limit is first applied within each salt bucket.
    """

    def take_top_n(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order})"
        return rows.withColumn(into, expr(row_number_sql)).filter(f"{into} <= {count}")

    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = take_top_n(
            rows, [*keys, f"pmod(hash({', '.join(rows.columns)}), {_NUM_SALTS})"]
        ).drop(into)
    return take_top_n(rows, keys)


def range_bucket(rows: DataFrame, column: str) -> Column:
    """Return a bucket ID, at most `NUM_RANGE_BUCKETS`, that is non-decreasing in the integer `column`.

    Quantiles set the coarse boundaries, and each quantile range is split into equal-width buckets, so
    large gaps between values do not concentrate the rows in a few buckets.
    """
    probabilities = [step / _NUM_QUANTILES for step in range(_NUM_QUANTILES + 1)]
    (quantiles,) = rows.agg(
        percentile_approx(expr(f"double({column})"), probabilities, 1000)
    ).first()
    boundaries = sorted(set(quantiles or [0.0]))
    buckets_per_range = NUM_RANGE_BUCKETS // _NUM_QUANTILES
    when_clauses = " ".join(
        f"WHEN {column} < {high!r}D THEN {i * buckets_per_range} + width_bucket({column}, {low!r}D, {high!r}D, {buckets_per_range})"
        for i, (low, high) in enumerate(pairwise(boundaries))
    )
    return expr(
        f"CASE WHEN {column} >= {boundaries[-1]!r}D THEN {NUM_RANGE_BUCKETS} {when_clauses} END"
    )


def partition_by_range(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows evenly by a unique `order`, adding the partition ID as `_range`.

    `_id` is consecutive within each partition. The partition boundaries are sampled, so the result is
    materialized to keep them consistent across readers.
    """
    partitioned_df = rows.orderBy(*order).selectExpr(
        "*", "spark_partition_id() AS _range", "monotonically_increasing_id() AS _id"
    )
    return materialize(partitioned_df, "ranges")


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    buckets: Column | Sequence[Column],
    value_cols: Sequence[str],
    into: str = "previous",
) -> DataFrame:
    """Add the previous row's `value_cols` within each key as a struct, which is null for the first row.

    A window partitioned only by key would send a hot key to a single task. Instead, `buckets` splits each
    key into contiguous ranges. It is one integer column, or several from fine to coarse, each monotonic in
    the SQL sort `order`. The lag is computed within each bucket, and only a bucket's first and last rows
    move on to the next coarser level, and finally to a window over the whole key.
    """
    window_sql = (
        f"OVER (PARTITION BY {', '.join(keys)}, _level, _piece ORDER BY {order})"
    )
    is_resolved = expr("_before IS NOT NULL AND _followed")
    state_cols = ["_level", "_piece", "_before", "_followed"]
    rows = rows.withColumns(dict.fromkeys(state_cols, lit(None)))
    for level, bucket in enumerate(
        [*([buckets] if isinstance(buckets, Column) else buckets), 0]
    ):
        partition_values = {"_level": level, "_piece": bucket}
        rows = rows.withColumns(
            {
                name: when(is_resolved, col(name)).otherwise(value)
                for name, value in partition_values.items()
            }
        )
        rows = rows.withColumns(
            {
                "_before": expr(
                    f"coalesce(_before, lag(struct({', '.join(value_cols)})) {window_sql})"
                ),
                "_followed": expr(f"coalesce(_followed, lead(true) {window_sql})"),
            }
        )
    return rows.withColumn(into, col("_before")).drop(*state_cols)


def with_running_max(
    rows: DataFrame, order: str, value_col: str, into: str
) -> DataFrame:
    """Add the global running maximum of `value_col`, ordered by the unique integer column `order`.

    Each range bucket of `order` is scanned independently, then combined with the maximum of all earlier
    buckets. That table of maxima has at most `NUM_RANGE_BUCKETS` + 1 rows, regardless of input size.
    """
    bucketed_df = rows.withColumn("_slice", range_bucket(rows, order))
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_max_df = (
        bucketed_df.groupBy("_slice")
        .agg(F.max(value_col).alias("_peak"))
        .select("_slice", F.max("_peak").over(preceding_window).alias("_carried"))
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.withColumn(into, F.max(value_col).over(running_window))
        .join(broadcast(prefix_max_df), "_slice", "left")
        .withColumn(into, greatest(into, "_carried"))
        .drop("_slice", "_carried")
    )


def with_row_number(
    rows: DataFrame, order: str | Sequence[str], into: str
) -> DataFrame:
    """Add a global 1-based row number by a unique `order`, without moving all rows to one partition.

    Rows are range-partitioned and numbered within each partition. Only the per-partition counts are
    summed in a single task.
    """
    partitioned_df = partition_by_range(
        rows, [order] if isinstance(order, str) else order
    )
    partition_offsets = (
        partitioned_df.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.max("_id").alias("_last"))
        .selectExpr("_range", "sum(_rows) OVER (ORDER BY _range) - _last AS _shift")
    )
    return partitioned_df.join(broadcast(partition_offsets), "_range").select(
        *rows.columns, expr("_id + _shift").alias(into)
    )
