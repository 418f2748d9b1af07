"""Removes a host's boilerplate by counting in how many of its documents each line occurs. All native."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, xxhash64

from chatsieve.llm.documents import (
    select_keyed_texts,
    pack_rows,
    aggregate_by_document,
    materialize_summary,
    unpack_rows,
)
from chatsieve.llm.lines import split_lines, remove_lines
from chatsieve.operators.joins import join_skewed

_NORMALISED_LINE_SQL = r"regexp_replace(lower(line), r'[^\p{L}\p{M}]+', '')"


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 100,
    max_host_share: float = 0.02,
    min_documents: int = 5,
    min_kept_share: float = 0.3,
) -> DataFrame:
    """Remove the lines that many documents of a host share, and reject documents that consisted of them.

    Lines are compared by a hash of their letters in lower case, so dates, counters, spacing and
    punctuation do not tell them apart. A line is removed everywhere on a host if it is in more than
    `max_documents` distinct documents of that host, or in more than `max_host_share` of them and at least
    `min_documents`. A document is depleted if less than `min_kept_share` of its letters remain.

    Every row comes back with its columns, the shortened `text`, `n_removed_lines`, `kept_share` and
    `depleted`, which replace input columns of those names. Lines without a letter are never removed. Null
    and empty texts stay as they are, with a share of 1. Null hosts count as one host. Rows of a host with
    the same id and text count once and get the same result.
    """
    host_key = xxhash64(host).alias("host")
    lines = (
        split_lines(select_keyed_texts(docs, host_key))
        .withColumn("letters", expr(_NORMALISED_LINE_SQL))
        .selectExpr(
            "xxhash64(letters) AS line_id",
            "host",
            "doc",
            "line_no",
            "length(letters) AS n_letters",
        )
    )
    lines = materialize_summary(lines.distinct(), "lines")
    hosts = (
        lines.filter("line_no = 0")
        .groupBy("host")
        .agg(count("*").alias("host_documents"))
    )
    counts = (
        lines.filter("n_letters > 0")
        .groupBy("host", "line_id")
        .agg(count_distinct("doc").alias("n"))
    )
    too_many = f"n > {max_documents} OR n >= {min_documents} AND n > {max_host_share!r}BD * host_documents"
    frequent = join_skewed(
        counts.filter(f"n >= {min(min_documents, max_documents)}"), hosts, ["host"]
    )
    frequent = materialize_summary(
        frequent.filter(too_many).selectExpr("host", "line_id", "true AS frequent"),
        "frequent",
    )
    losses = aggregate_by_document(
        join_skewed(lines, frequent, ["host", "line_id"], "left"),
        "host",
        removed="collect_list(if(frequent, line_no, NULL))",
        share="try_divide(sum(if(frequent, 0, n_letters)), sum(n_letters))",
    )
    return unpack_rows(
        remove_lines(
            join_skewed(
                pack_rows(docs, host_key),
                losses.filter("share < 1"),
                ["doc", "host"],
                "left",
            )
        ),
        text="kept_text",
        n_removed_lines="bigint(coalesce(array_size(removed), 0))",
        kept_share="coalesce(share, 1D)",
        depleted=f"coalesce(share, 1D) < {min_kept_share!r}D",
    )
