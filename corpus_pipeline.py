"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from chatsieve.llm.contamination import drop_contaminated, expand_long_lines
from chatsieve.llm.documents import stored_step
from chatsieve.llm.fuzzy_lines import dedupe_lines
from chatsieve.llm.line_crf import drop_low_quality
from chatsieve.llm.queries import pack_documents, fit_quality_model, read_table
from chatsieve.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.5 on the line quality model trained on the labels in `sf_dir`.

    Null and empty texts score 0 and are dropped. If there are no usable labels, all other documents are kept.
    """
    return drop_low_quality(docs, fit_quality_model(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and recompute `n_chars`.

    Documents that become blank are dropped. Those that were already null or blank are kept unchanged.
    """
    deduped_df = dedupe_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    filtered_df = deduped_df.filter(r"n_removed_lines = 0 OR text RLIKE r'\S'")
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    return filtered_df.select(
        *(
            updated_cols.get(name, col("original")[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (three-word shingles, Hamming distance at most 2).

    Texts with no words form a single cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least 80% of the five-word shingles of a benchmark item or one of its long lines.

    Long lines are matched separately because line deduplication may have removed the item's other lines
    from a document. Null texts are kept.
    """
    benchmark_df = expand_long_lines(
        read_table(spark, sf_dir, "benchmark"), min_words=13
    )
    return drop_contaminated(docs, benchmark_df, shingle_words=5, min_containment=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 4096-token sequences, returning one row per segment with its token `ids`.

    A null or empty text yields only the end token. Duplicate rows are each packed.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_step(
            docs,
            lambda df, stage=stage: stage(spark, df, sf_dir),
            name,
            is_summary=False,
        )
    return docs
