"""A word-level unigram model, used as the baseline for other language models."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from chatsieve.llm import buffers
from chatsieve.llm.buffers import TextBuffer
from chatsieve.llm.documents import select_keyed_texts
from chatsieve.llm.key_tables import count_keys, sum_key_values

_END_TOKEN = 0


def compute_unigram_scores(docs: DataFrame, train_filter: Column) -> DataFrame:
    """Train a unigram model on the rows where `train_filter` is true, and score all rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Words are identified
    by a 64-bit hash. With N training tokens and a vocabulary of size V, a token with count c has the smoothed
    probability (c + 0.5) / (N + 0.5 (V + 1)). Each output row has `doc_id`, `text_hash`, `n_tokens`,
    `n_known` (c > 0), `train_tokens` (N) and `log10_probability`. Null text yields only the end token.
    """
    keyed_texts = select_keyed_texts(
        docs, coalesce(train_filter, lit(False)).alias("learn")
    )
    token_counts = count_keys(keyed_texts, _tokenize)
    total_tokens, vocab_size = token_counts.selectExpr(
        "coalesce(sum(n), 0)", "count_if(n > 0)"
    ).first()
    token_scores = token_counts.selectExpr(
        "*",
        "double(n > 0) AS known",
        f"log10((n + 0.5D) / {total_tokens + 0.5 * (vocab_size + 1)!r}D) AS log10_probability",
    )
    return sum_key_values(keyed_texts, _tokenize, token_scores).selectExpr(
        "doc.id AS doc_id",
        "doc.version AS text_hash",
        "n_keys AS n_tokens",
        "bigint(known) AS n_known",
        f"{total_tokens}L AS train_tokens",
        "log10_probability",
    )


def _tokenize(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    texts = buffers.ascii_lower(texts)
    words = buffers.words(texts)
    tokens = np.insert(
        buffers.hash_spans(texts.data, words), words.bounds[1:], _END_TOKEN
    )
    return tokens.view(np.int64), words.bounds + np.arange(len(words.bounds))
