"""A point-in-time join that scales with the size of its inputs rather than their cross product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chatsieve.functions import named_exprs
from chatsieve.operators.joins import join_skewed
from chatsieve.operators.ordering import with_row_number
from chatsieve.sources.scratch import materialize

# Maximum number of intervals a row is compared with in a single join.
MAX_SCANNED_INTERVALS = 64


class IntervalLookup:
    """Point-in-time lookup of the interval that is valid for a given key and timestamp.

    `intervals` has the key columns, valid_from (inclusive), valid_to (exclusive; null if open-ended)
    and any value columns. Intervals for the same key must not overlap.

    Joining on the key alone would compare every row of a hot key with all of its intervals. Instead, a
    hot key's intervals are bucketed into cells of equal row count, regardless of their time distribution,
    and the cell ID is added to the join key. Cells are themselves intervals and are looked up recursively.
    """

    def __init__(self, intervals: DataFrame, keys: Sequence[str], level: int = 0):
        self._keys = list(keys)
        self._cell = f"_cell{level}"
        self.table = materialize(intervals, "intervals")
        self.cells: IntervalLookup | None = None
        hot_keys = (
            self.table.groupBy(*keys).count().filter(f"count > {MAX_SCANNED_INTERVALS}")
        )
        if hot_keys.isEmpty():
            return
        hot_df, cold_df = (
            join_skewed(self.table, hot_keys, keys, how)
            for how in ("left_semi", "left_anti")
        )
        hot_df = with_row_number(hot_df, [*keys, "valid_from"], "_rank").selectExpr(
            "* EXCEPT (_rank)", f"_rank div {MAX_SCANNED_INTERVALS} AS {self._cell}"
        )
        cell_bounds = named_exprs(
            valid_from="min(valid_from)", valid_to="max_by(valid_to, valid_from)"
        )
        self.cells = IntervalLookup(
            hot_df.groupBy(*keys, self._cell).agg(*cell_bounds), keys, level + 1
        )
        self.table = hot_df.union(cold_df.selectExpr("*", "-1L"))

    def attach(self, df: DataFrame, ts_col: str = "ts") -> DataFrame:
        """Add the value columns of the interval valid at `ts_col`, or nulls if there is none."""
        keys = self._keys
        if self.cells:
            df = self.cells.attach(df, ts_col).withColumn(
                self._cell, expr(f"coalesce({self._cell}, -1)")
            )
            keys = [*keys, self._cell]
        range_condition = (
            f"valid_from <= {ts_col} AND (valid_to IS NULL OR {ts_col} < valid_to)"
        )
        return join_skewed(df, self.table, keys, "left", range_condition).drop(
            self._cell, "valid_from", "valid_to"
        )
