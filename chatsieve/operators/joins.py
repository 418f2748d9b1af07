"""Equi-joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

# Target number of left rows per tile (salted bucket of a join key) in a many-to-many join.
ROWS_PER_TILE = 512

# Maximum number of 64-bit cells in a Bloom filter. It is independent of key count, so the filter is safe to broadcast.
SCREEN_CELLS = 1 << 20


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Perform an inner or left join that lets Spark split a hot key in `left` across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides are shuffled solely for that
    join, which is not the case if one side was just grouped by the keys or the result is grouped by them
    next. Prepending a hash to the join keys gives the join its own partitioning, so the split always
    applies, and lets the sort compare integers rather than strings. The right side is still broadcast if
    runtime statistics show it is small. `where` is an additional SQL join condition.
    """
    right_keys = [f"_right_{key}" for key in keys]
    conditions = [f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(right_keys)})"]
    conditions += [
        *(f"{key} = {right_key}" for key, right_key in zip(keys, right_keys)),
        f"({where})",
    ]
    right = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    return left.join(right, expr(" AND ".join(conditions)), how).drop(*right_keys)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be in `lookup_df` and rows whose keys definitely are not.

    This helps when few rows match, since only the first part has to be shuffled for a join. The Bloom filter sets
    two bits in one cell per key. With tens of millions of keys it saturates and the false positive rate rises.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    cell_sql = f"pmod({hash_sql}, {SCREEN_CELLS})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (52, 58)
    )
    cast_keys_df = lookup_df.select(
        *(col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys)
    )
    bloom_filter = cast_keys_df.groupBy(expr(f"{cell_sql} AS _cell")).agg(
        expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    might_contain = expr(f"{cell_sql} = _cell AND (~_bits & ({bitmask_sql})) = 0")
    return tuple(
        df.join(broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def repartition_for_fanout(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition before a fan-out join, with an explicit count so AQE does not coalesce the small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


def join_tiled(left: DataFrame, right: DataFrame, key: str, salt_col: str) -> DataFrame:
    """Perform a salted many-to-many inner join that balances output as well as input across tasks.

    A key with little input data can still produce many output rows, which AQE cannot detect. Each key's
    left rows are hashed on `salt_col` into a number of tiles proportional to their count, and the right
    rows are replicated to every tile.
    """
    tile_counts = left.groupBy(key).agg(
        expr(f"ceil(count(*) / {ROWS_PER_TILE}) AS _tiles")
    )

    def assign_tiles(df: DataFrame, tile_sql: str) -> DataFrame:
        df = join_skewed(df, tile_counts, [key]).selectExpr("*", f"{tile_sql} AS _tile")
        return repartition_for_fanout(df.drop("_tiles"), key, "_tile")

    return (
        assign_tiles(left, f"pmod(xxhash64({salt_col}), _tiles)")
        .join(assign_tiles(right, "explode(sequence(0, _tiles - 1))"), [key, "_tile"])
        .drop("_tile")
    )
