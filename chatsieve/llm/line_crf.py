"""Scores document quality with a linear-chain conditional random field (CRF) that labels lines good or bad.

A line's unary potential is linear in its own features and those of its two neighbours, and a learned
pairwise potential rewards adjacent lines with the same label. Forward-backward gives each line's probability
of being good, and the document score is their length-weighted mean. Only documents are labelled, so the line
labels are latent and the CRF is trained to match the document scores to those labels.
"""

from collections import deque
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, expr, xxhash64

from chatsieve.llm import buffers
from chatsieve.llm.buffers import TextBuffer, in_ascii_range, sum_ranges
from chatsieve.llm.documents import select_keyed_texts

N_FEATURES = 19

# The assumed fraction of incorrect labels, and the L2 regularisation strength.
_LABEL_NOISE, _PENALTY = 0.02, 1.0


class LineModel(NamedTuple):
    """Fitted CRF parameters. `weights` has one column each for the previous, current and next line."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    agreement: float


class LineSequences(NamedTuple):
    """Line features for a batch of documents, in order. `bounds` holds the offsets of each document's lines."""

    features: np.ndarray
    bounds: np.ndarray

    def linked(self) -> np.ndarray:
        """Return, for every line except the last, whether the next line is in the same document."""
        return np.diff(buffers.owners(self.bounds)) == 0

    def shares(self) -> np.ndarray:
        """Return each line's fraction of its document's bytes. The first feature is the log of the line length."""
        lengths = np.exp(self.features[:, 0])
        return lengths / np.repeat(
            sum_ranges(lengths, self.bounds), np.diff(self.bounds)
        )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 60_000,
) -> LineModel:
    """Fit the CRF to `labels` (doc_id, quality), where 1 is good and 0 is bad.

    The training sample has at most `max_documents` labelled documents, selected by a hash of their ids, and
    at most `max_lines` lines; documents with more than a tenth of `max_lines` are skipped. Null ids, null
    labels and texts with no lines are ignored. Multiple labels for the same id are averaged. With no training
    examples, the model assigns every line a probability of 0.5.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    features_udf = arrow_udf(_extract_flat_features, "array<double>")
    sample = (
        select_keyed_texts(docs)
        .join(broadcast(sampled_labels), expr("doc.id = doc_id"))
        .select("doc", "label", features_udf("text").alias("features"))
        .dropDuplicates(["doc"])
        .where(f"size(features) BETWEEN 1 AND {max_lines // 10 * N_FEATURES}")
        .orderBy(xxhash64("doc"))
        .limit(max_documents)
        .withColumn("so_far", expr("sum(size(features)) OVER (ORDER BY xxhash64(doc))"))
        .where(f"so_far <= {max_lines * N_FEATURES}")
        .toArrow()
        .sort_by("so_far")
    )
    flat_features = sample["features"].combine_chunks().flatten().to_numpy()
    bounds = np.concatenate([[0], sample["so_far"].to_numpy() // N_FEATURES])
    return _fit_crf(
        LineSequences(flat_features.reshape(-1, N_FEATURES), bounds),
        sample["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Return each row's `doc_id`, `score` and `line_scores`, the marginal probability of each non-empty line.

    The score is between 0 and 1 and depends only on the text, so duplicate rows get the same score. A text
    with no lines, including a null or empty one, scores 0. Other columns are ignored.
    """
    scored = docs.select("doc_id", _build_score_column(model).alias("scores"))
    return scored.select("doc_id", "scores.score", "scores.line_scores")


def drop_low_quality(
    docs: DataFrame, model: LineModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose `score_quality` score is at least `min_score`, preserving all columns."""
    return docs.where(_build_score_column(model)["score"] >= min_score)


def extract_line_features(texts: TextBuffer) -> LineSequences:
    """Extract surface features for each non-empty line. No feature depends on a language's vocabulary."""
    data = texts.data
    lines = buffers.runs(texts, data != ord("\n"))
    words = buffers.words(texts)
    line_lengths = lines.ends - lines.starts
    word_bounds = np.searchsorted(words.starts, np.append(lines.starts, len(data)))
    n_words = np.maximum(np.diff(word_bounds), 1)
    word_hashes = buffers.hash_spans(data, words)

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, lines.starts, dtype=np.int32) / line_lengths

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return sum_ranges(mask, word_bounds, np.int32) / n_words

    def hash_with_group(bounds: np.ndarray, hashes: np.ndarray) -> pd.Series:
        return pd.Series(
            buffers.combine(buffers.owners(bounds).view(np.uint64), hashes)
        )

    is_upper = in_ascii_range(data, "A", "Z")
    is_digit = in_ascii_range(data, "0", "9")
    is_letter = is_upper | in_ascii_range(data, "a", "z") | (data >= 0x80)
    is_period_or_comma, is_exclamation_or_question = (
        (data == ord(a)) | (data == ord(b)) for a, b in (".,", "!?")
    )
    is_symbol = ~(
        is_letter
        | is_digit
        | is_period_or_comma
        | is_exclamation_or_question
        | buffers.is_whitespace(data)
    )
    line_keys = hash_with_group(lines.bounds, buffers.hash_spans(data, lines))
    line_indices = np.arange(len(line_lengths))
    feature_columns = (
        np.log(line_lengths),
        np.log(line_lengths / n_words),
        byte_fraction(is_letter),
        byte_fraction(is_upper),
        byte_fraction(is_digit),
        byte_fraction(is_period_or_comma),
        byte_fraction(is_exclamation_or_question),
        byte_fraction(is_symbol),
        word_fraction(is_symbol[words.ends - 1]),
        word_fraction(~is_letter[words.starts]),
        word_fraction(is_upper[words.starts]),
        word_fraction(
            hash_with_group(word_bounds, word_hashes).duplicated().to_numpy()
        ),
        word_fraction(
            np.diff(
                hash_with_group(word_bounds, word_hashes).to_numpy(),
                prepend=np.uint64(0),
            )
            == 0
        ),
        is_period_or_comma[lines.ends - 1],
        is_upper[lines.starts],
        line_keys.duplicated().to_numpy(),
        line_keys.duplicated(keep=False).to_numpy(),
        np.isin(line_indices, lines.bounds),
        np.isin(line_indices + 1, lines.bounds),
    )
    return LineSequences(np.column_stack(feature_columns), lines.bounds)


def compute_marginals(
    unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get the probability that each line is good, and that it has the next line's label.

    `unary` is the log-potential of a good line, and `pairwise` that of two adjacent lines with the same label.
    Messages are passed as odds, which are bounded by the pairwise potential regardless of sequence length.
    """
    odds = np.exp(np.clip(unary, -60, 60))
    pair_odds = np.exp(np.clip(pairwise, -30, 30))

    def pass_messages(odds: np.ndarray, pair_odds: np.ndarray) -> np.ndarray:
        def next_message(message: float, potentials: tuple[float, float]) -> float:
            belief = message * potentials[0]
            return (belief * potentials[1] + 1) / (belief + potentials[1])

        return np.fromiter(
            accumulate(
                zip(odds.tolist(), pair_odds.tolist()), next_message, initial=1.0
            ),
            float,
            len(odds),
        )

    forward = odds * pass_messages(odds, pair_odds)
    backward = pass_messages(odds[::-1], pair_odds[::-1])[::-1]
    good_odds = forward * backward
    left = forward[:-1]
    right = (odds * backward)[1:]
    agree_weight = pair_odds * (left * right + 1)
    return good_odds / (1 + good_odds), agree_weight / (agree_weight + left + right)


def _compute_unary_potentials(
    scaled_features: np.ndarray, has_next: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    prev_term, current_term, next_term = (scaled_features @ weights).T
    unary = current_term + bias
    unary[1:] += prev_term[:-1] * has_next
    unary[:-1] += next_term[1:] * has_next
    return unary


def _build_line_sequences(column: pa.Array) -> LineSequences:
    batches = buffers.slice_batches([pa.record_batch({"text": column})])
    chunks = [
        extract_line_features(buffers.to_text_buffer(batch["text"]))
        for batch in batches
    ]
    line_counts = np.concatenate([np.diff(chunk.bounds) for chunk in chunks])
    return LineSequences(
        np.concatenate([chunk.features for chunk in chunks]),
        buffers.counts_to_bounds(line_counts),
    )


def _extract_flat_features(column: pa.Array) -> pa.Array:
    sequences = _build_line_sequences(column)
    return buffers.to_list_array(
        sequences.features.ravel(), sequences.bounds * N_FEATURES
    )


def _build_score_column(model: LineModel) -> Column:
    def score_batch(column: pa.Array) -> pa.Array:
        sequences = extract_line_features(buffers.to_text_buffer(column))
        has_next = sequences.linked()
        scaled_features = (sequences.features - model.centre) / model.scale
        p_good, _ = compute_marginals(
            _compute_unary_potentials(
                scaled_features, has_next, model.weights, model.bias
            ),
            model.agreement * has_next,
        )
        scores = sum_ranges(p_good * sequences.shares(), sequences.bounds).round(12)
        return pa.StructArray.from_arrays(
            [scores, buffers.to_list_array(p_good, sequences.bounds)],
            ["score", "line_scores"],
        )

    @arrow_udf("score double, line_scores array<double>")
    def score_udf(column: pa.Array) -> pa.Array:
        batches = buffers.slice_batches([pa.record_batch({"text": column})])
        return pa.concat_arrays([score_batch(batch["text"]) for batch in batches])

    return score_udf("text")


def _fit_crf(sequences: LineSequences, labels: np.ndarray) -> LineModel:
    """Fit the CRF by minimising the cross-entropy of the document scores.

    The gradient of a loss on marginals is the finite difference of the expected features when the unary
    potentials are perturbed along the loss gradient (Domke, "Implicit differentiation by perturbation", 2010).
    """
    if not len(labels):
        return LineModel(
            np.zeros(N_FEATURES),
            np.ones(N_FEATURES),
            np.zeros((N_FEATURES, 3)),
            0.0,
            0.0,
        )
    centre = sequences.features.mean(axis=0)
    scale = np.maximum(sequences.features.std(axis=0), 0.05)
    scaled_features = (sequences.features - centre) / scale
    has_next = sequences.linked()
    line_weights = sequences.shares()
    epsilon = 1e-6

    def build_model(params: np.ndarray) -> LineModel:
        return LineModel(
            centre, scale, params[:-2].reshape(N_FEATURES, 3), *params[-2:]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        unary = _compute_unary_potentials(
            scaled_features, has_next, model.weights, model.bias
        )
        pairwise = model.agreement * has_next
        p_good, p_agree = compute_marginals(unary, pairwise)
        predictions = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * sum_ranges(
            p_good * line_weights, sequences.bounds
        )
        loss = -labels @ np.log(predictions) - (1 - labels) @ np.log(1 - predictions)
        score_grad = (
            (1 - 2 * _LABEL_NOISE)
            * (predictions - labels)
            / (predictions * (1 - predictions))
        )
        perturbed = compute_marginals(
            unary
            + epsilon * np.repeat(score_grad, np.diff(sequences.bounds)) * line_weights,
            pairwise,
        )
        unary_grad = (perturbed[0] - p_good) / epsilon
        pairwise_grad = (perturbed[1] - p_agree) / epsilon
        weight_grad = np.column_stack(
            [
                (unary_grad[1:] * has_next) @ scaled_features[:-1],
                unary_grad @ scaled_features,
                (unary_grad[:-1] * has_next) @ scaled_features[1:],
            ]
        )
        gradient = np.append(
            weight_grad.ravel(), [unary_grad.sum(), pairwise_grad @ has_next]
        )
        return loss + _PENALTY * params @ params / 2, gradient + _PENALTY * params

    return build_model(_minimise_lbfgs(objective, np.zeros(3 * N_FEATURES + 2)))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise `objective` with L-BFGS, stopping once a step's relative loss reduction is at most 1e-5."""
    history = deque(maxlen=20)
    loss, gradient = objective(params)
    while True:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1] if history else (gradient, gradient * np.linalg.norm(gradient))
        )
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta + 1e-300)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )
        new_loss, new_gradient = objective(params + direction)
        while (
            new_loss > loss + 1e-4 * gradient @ direction
            and np.abs(direction).max() > 1e-12
        ):
            direction = direction / 2
            new_loss, new_gradient = objective(params + direction)
        if loss - new_loss <= 1e-5 * loss:
            return params + direction
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        params = params + direction
        loss = new_loss
        gradient = new_gradient
