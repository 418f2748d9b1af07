"""Encodes text as token ids using a `tokenizers` file, with a cache so each distinct word is encoded only once."""

import os
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from chatsieve.llm import buffers
from chatsieve.llm.buffers import ByteSpans, TextBuffer, in_ascii_range

# A worker clears its token cache once the cache exceeds this many ids.
REMEMBERED_IDS = 1 << 23

# Synthetic text covering every case in which `split_terms` splits or normalises its input.
_PROBE = (
    "The Cat's hat, it's  Red.\nAnd so...\tOn,off\r\n\x0b\x0cNASA 12.5, "
    "Éa b.' x.y é!? A-B:c <Tag> Ab\u0301. \u0301a "
)
# Latin-1 letters. A word containing only these is normalised per character and never split further.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_WORDS_PER_CALL = 256


class Terms(NamedTuple):
    """The terms in a batch of texts: a byte buffer, each term's span in it, and each term's 64-bit hash."""

    data: np.ndarray
    spans: ByteSpans
    hashes: np.ndarray


class Vocabulary(NamedTuple):
    """Dictionary-encoded terms: the sorted `distinct` hashes, and each term's index into them (`codes`)."""

    codes: np.ndarray
    distinct: np.ndarray


def build_vocabulary(terms: Terms) -> Vocabulary:
    return Vocabulary(*pd.factorize(terms.hashes, sort=True))


def split_terms(texts: TextBuffer) -> Terms:
    """Split texts on whitespace and before trailing punctuation: `Word!?` becomes `word` and `!?`."""
    is_space = buffers.is_whitespace(texts.data)
    is_lower = in_ascii_range(texts.data, "a", "z")
    is_upper = in_ascii_range(texts.data, "A", "Z")
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[texts.bounds] = True
    data = texts.data + (
        is_upper
        & (np.roll(is_space, 1) | is_boundary[:-1])
        & np.roll(is_lower, -1)
        & ~is_boundary[1:]
    ) * np.uint8(32)
    # In UTF-8, 0xC3 plus a continuation byte encodes a Latin-1 letter, or the multiplication or division sign.
    is_accented = (np.roll(data, 1) == 0xC3) & (data | 0x20 != 0xB7)
    is_punctuation = (
        in_ascii_range(data, "!", "&")
        | in_ascii_range(data, "(", "/")
        | in_ascii_range(data, ":", ";")
        | (data == ord("?"))
    )
    spans = buffers.runs(
        texts, ~is_space, is_punctuation & np.roll(is_lower | is_upper | is_accented, 1)
    )
    return Terms(data, spans, buffers.hash_spans(data, spans))


class Encoder:
    """Encodes texts without special tokens, padding or truncation.

    If the tokenizer drops whitespace, ignores case and splits on punctuation, a text's ids are the
    concatenation of its terms' ids, so only uncached terms need encoding. Other tokenizers fall back to
    encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._plain = (
            _PlainWordEncoder(self._tokenizer)
            if _PlainWordEncoder.suit(self._tokenizer)
            else None
        )
        self._forget()
        probe = pa.array([_PROBE + _PLAIN_LETTERS])
        terms = split_terms(buffers.to_text_buffer(probe))
        per_term_ids, _ = self._encode_terms(terms, build_vocabulary(terms))
        self.by_term = np.array_equal(per_term_ids, self._encode_whole(probe)[0])

    def encode(
        self, column: pa.Array, terms: Terms, vocabulary: Vocabulary
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a text column, given its terms. Return the flattened token ids and the per-text offsets."""
        return (
            self._encode_terms(terms, vocabulary)
            if self.by_term
            else self._encode_whole(column)
        )

    def _forget(self) -> None:
        """Reset the cache, in which the term with the i-th smallest hash has `_counts[i]` ids at `_ids[_starts[i]]`."""
        self._hashes = np.empty(0, np.uint64)
        self._starts, self._counts, self._ids = (
            np.empty(0, np.int32) for _ in range(3)
        )

    def _encode_whole(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, counts = [np.empty(0, np.int32)], []
        for start in range(0, len(column), _WORDS_PER_CALL):
            texts = (
                column[start : start + _WORDS_PER_CALL].cast(pa.binary()).to_pylist()
            )
            texts = [(text or b"").decode(errors="replace") for text in texts]
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            id_chunks.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
            counts.extend(map(len, id_lists))
        return np.concatenate(id_chunks), buffers.counts_to_bounds(
            np.array(counts, np.int64)
        )

    def _encode_terms(
        self, terms: Terms, vocabulary: Vocabulary
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > REMEMBERED_IDS:
            self._forget()
        codes, distinct_hashes = vocabulary
        term_indices = np.empty(len(distinct_hashes), np.int64)
        term_indices[codes] = np.arange(len(codes))
        cache_indices = np.searchsorted(self._hashes, distinct_hashes)
        is_new = (
            self._hashes.take(cache_indices, mode="clip") != distinct_hashes
            if len(self._hashes)
            else cache_indices == 0
        )
        starts = terms.spans.starts[term_indices[is_new]]
        ends = terms.spans.ends[term_indices[is_new]]
        id_starts, counts = self._learn(
            buffers.to_binary_array(
                buffers.extract_substrings(terms.data, starts, ends - starts)
            )
        )
        self._hashes = np.insert(
            self._hashes, cache_indices[is_new], distinct_hashes[is_new]
        )
        self._starts = np.insert(self._starts, cache_indices[is_new], id_starts)
        self._counts = np.insert(self._counts, cache_indices[is_new], counts)

        cache_indices += np.cumsum(is_new) - is_new
        counts = self._counts[cache_indices]
        ids_by_code = buffers.to_list_array(
            self._ids[buffers.ranges(self._starts[cache_indices], counts)],
            buffers.counts_to_bounds(counts),
        )
        ids_by_term = ids_by_code.take(codes)
        return ids_by_term.values.to_numpy(), ids_by_term.offsets.to_numpy()[
            terms.spans.bounds
        ].astype(np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode `words` and append their ids to `_ids`. Return each word's start offset and id count."""
        words = words.view(pa.string())
        is_plain = np.asarray(
            pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$")
        ) & bool(self._plain)
        starts_and_counts = np.empty((2, len(words)), np.int32)
        for mask, encode in ((is_plain, self._plain), (~is_plain, self._encode_whole)):
            if mask.any():
                ids, bounds = encode(words.filter(mask))
                starts_and_counts[:, mask] = len(self._ids) + bounds[:-1], np.diff(
                    bounds
                )
                self._ids = np.concatenate([self._ids, ids])
        return starts_and_counts


class _PlainWordEncoder:
    """Fast path that passes words of `_PLAIN_LETTERS` directly to a model with an end-of-word suffix."""

    def __init__(self, tokenizer: Tokenizer):
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(" "): " ",
            **{
                ord(char): pre_tokenize(normalize(char))[0][0]
                for char in _PLAIN_LETTERS
            },
        }
        token_to_id = self._bare.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
        self._ends_word[list(token_to_id.values())] = [
            token.endswith(suffix) for token in token_to_id
        ]

    @staticmethod
    def suit(tokenizer: Tokenizer) -> bool:
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        return bool(suffix) and None not in (
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
        )

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_batches = buffers.to_list_array(
            words, np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        )
        texts = (
            text.translate(self._spelling)
            for text in pc.binary_join(word_batches, " ").to_pylist()
        )
        id_lists = (
            self._bare.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
