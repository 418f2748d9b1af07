"""Helpers for building small DataFrames from Python values and collecting their rows."""

from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatsieve import schemas

# A Monday.
START_TS = datetime(2025, 3, 3, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START_TS + timedelta(seconds=seconds)


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def messages(spark: SparkSession, *rows) -> DataFrame:
    """Build a messages DataFrame from (author, text, recipient) tuples, numbered from 0 and one second apart."""
    return make_df(
        spark,
        [(i, at(i), i, *row) for i, row in enumerate(rows)],
        schemas.MESSAGE_SCHEMA,
    )


def make_changelog(spark: SparkSession, *changes) -> DataFrame:
    """Build a changelog DataFrame from (key, value) tuples, numbered from 0 and one second apart."""
    return make_df(
        spark,
        [(i, at(i), *row) for i, row in enumerate(changes)],
        schemas.CHANGELOG_SCHEMA,
    )


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as hashable tuples, with timestamps in UTC."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return [
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in zip(*values)
    ]


def collect_multiset(table: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(collect_rows(table, *columns))
