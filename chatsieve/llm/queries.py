"""Predefined jobs that each apply one operator to a directory of corpus tables.

The directory contains `documents`, `labels`, `benchmark`, `pages` and `conversations`, each as a Parquet file or
directory named `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chatsieve.llm.contamination import flag_contaminated
from chatsieve.llm.context_tree import compute_code_lengths
from chatsieve.llm.host_reputation import UrlRule, classify_urls
from chatsieve.llm.line_crf import LineModel, fit_line_model, score_quality
from chatsieve.llm.line_frequency import remove_frequent_lines
from chatsieve.llm.packing import pack_by_retrieval
from chatsieve.llm.repeats import remove_repeated_substrings
from chatsieve.llm.simhash import cluster_near_duplicates
from chatsieve.llm.text_counts import with_text_counts
from chatsieve.llm.unigrams import compute_unigram_scores
from chatsieve.operators.joins import join_skewed
from chatsieve.sources.paths import SharedPath

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Below this size, processing a table in a single task is faster than shuffling it.
_REPARTITION_THRESHOLD_BYTES = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, repartitioning a single file whose few row groups would leave most cores idle."""
    path = SharedPath(spark, f"{data_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(str(path))
    if (
        path.is_file()
        and path.size() >= _REPARTITION_THRESHOLD_BYTES
        and 2 * path.row_groups() <= cores
    ):
        return df.repartition(cores, df.columns[0])
    return df


def held_out(n_folds: int) -> Column:
    """Return a predicate for rows whose `doc_id` hashes to the one fold of `n_folds` that is held out from training."""
    return expr(f"crc32(string(doc_id)) % {n_folds} <=> 1")


def fit_quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> LineModel:
    """Fit the line model on the two thirds of the labels in `data_dir` that are not held out."""
    return fit_line_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(3))
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Pack documents into 4096-token sequences and return the pieces. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_by_retrieval(docs, tokenizer_path, END_ID, with_ids=with_ids)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1, and flag the third whose labels were held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(spark, docs, data_dir)).select(
        "doc_id",
        held_out(3).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        expr("bigint(size(line_scores)) AS n_lines"),
        expr("bigint(size(filter(line_scores, good -> good < 0.5))) AS n_bad_lines"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context-tree weighting and under a word unigram model.

    These are `score` and `base_score` respectively. Both models are trained on the four fifths that are not held out.
    """
    docs = read_table(spark, data_dir, "documents")
    join_key_expr = "struct(doc_id, text_hash) AS doc"
    unigram_scores = compute_unigram_scores(docs, ~held_out(5)).selectExpr(
        join_key_expr,
        "n_tokens",
        "n_known",
        "train_tokens",
        "log10_probability AS base_score",
    )
    context_tree_scores = compute_code_lengths(docs, ~held_out(5)).selectExpr(
        join_key_expr, "*"
    )
    return join_skewed(
        context_tree_scores, unigram_scores.dropDuplicates(["doc"]), ["doc"]
    ).selectExpr(
        "doc_id",
        "NOT learned_from AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "log10_probability AS score",
        "bits_per_byte",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into sequences and return the position of each document piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of the five-word shingles of a benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, items).select(
        "doc_id", "contaminated", "n_items", "containment"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its host's reputation.

    A page's outcome is the quality label whose `doc_id` matches its `page_id`.
    """
    labels = read_table(spark, data_dir, "labels").groupBy(
        col("doc_id").alias("page_id")
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labelled_pages = join_skewed(
        pages, labels.agg(F.min("quality").alias("quality")), ["page_id"], "left"
    )
    return classify_urls(labelled_pages, col("quality") == 1, URL_RULES).drop(
        "url", "quality"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules (`kept`), along with the counts the rules use.

    A document fails if it is too short or too repetitive (`base_failed`), or is mostly boilerplate from its source.
    """
    docs = remove_frequent_lines(
        with_text_counts(read_table(spark, data_dir, "documents"))
    )
    base_failed_expr = "(n_words < 50 OR 100 * n_repeat_words > 50 * n_words)"
    return docs.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{base_failed_expr} AS base_failed",
        f"NOT {base_failed_expr} AND NOT depleted AS kept",
        "n_removed_lines",
        "kept_share",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating substrings of at least 100 bytes."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )
