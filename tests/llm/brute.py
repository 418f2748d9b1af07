"""Brute-force reference implementations of the operators, written for clarity rather than performance."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, groupby, pairwise

import regex
from xxhash import xxh64_intdigest


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def is_held_out(doc_id: int | None, folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == 1


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(
        text if isinstance(text, bytes) else text.encode()
    ).hexdigest()


def connected_components(nodes, has_edge) -> dict:
    """Map each node to its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def bitwise_majority(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def simhash(text: str | None) -> int:
    tokens = words(lowered(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    return bitwise_majority(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )


def simhash_clusters(docs, max_distance: int = 2) -> Counter:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    clusters = connected_components(
        {value for _, value in fingerprints},
        lambda a, b: (a ^ b).bit_count() <= max_distance,
    )
    return Counter(
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in clusters[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )


def tokenize_line(line: str) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


@cache
def line_simhash(line: tuple[str, ...]) -> int:
    word_hashes = [xxh64_intdigest(word.encode(), 42) for word in line]
    return bitwise_majority(
        [
            *(
                xxh64_intdigest(word.encode(), seed)
                for word, seed in zip(line[1:], word_hashes)
            ),
            word_hashes[-1],
        ]
    )


def edit_distance(one, other) -> int:
    row = list(range(len(other) + 1))
    for i, item in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, other_item in enumerate(other):
            row.append(
                min(prev_row[j] + (item != other_item), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def similar_lines(one: tuple[str, ...], other: tuple[str, ...]) -> bool:
    max_edits = max(len(one), len(other)) // 5
    if abs(len(one) - len(other)) > max_edits or len(set(one) - set(other)) > max_edits:
        return False
    return edit_distance(one, other) <= max_edits


def deduplicate_lines(docs) -> Counter:
    """Return (doc_id, text, n_lines, n_removed_lines) rows. Texts with the same ID must not share a line."""
    distinct_docs = sorted(set(docs), key=lambda doc: (doc[0] is not None, doc[0] or 0))
    lines = {
        tokenize_line(line)
        for _, text in distinct_docs
        for line in (text or "").split("\n")
    } - {()}
    clusters = connected_components(lines, similar_lines)
    seen = set()
    results = {}
    for doc_id, text in distinct_docs:
        kept_lines = []
        all_lines = (text or "").split("\n")
        for line in all_lines:
            if tokenize_line(line) not in seen:
                kept_lines.append(line)
                seen |= clusters.get(tokenize_line(line), set())
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            len(all_lines),
            len(all_lines) - len(kept_lines),
        )
    return Counter(results[doc] for doc in docs)


def compute_text_stats(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def without_frequent_lines(docs, max_documents: int = 100) -> list[tuple]:
    """Return (doc_id, text, n_removed_lines, kept_share) for each (doc_id, text, host) row."""

    def normalize(text: str | None) -> str:
        return regex.sub(r"[^\p{L}\p{M}]", "", (text or "").lower())

    distinct_docs = {(doc_id, text or "", host) for doc_id, text, host in docs}
    docs_per_host = Counter(host for *_, host in distinct_docs)
    doc_freqs = Counter(
        (host, key)
        for _, text, host in distinct_docs
        for key in set(map(normalize, text.split("\n")))
        if key
    )
    frequent_keys = {
        key
        for key, n in doc_freqs.items()
        if n > max_documents or n >= 5 and 50 * n > docs_per_host[key[0]]
    }
    results = []
    for doc_id, text, host in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if (host, normalize(line)) not in frequent_keys
        ]
        kept_share = (
            len(normalize("".join(kept_lines))) / len(normalize(text))
            if normalize(text)
            else 1.0
        )
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines) - len(kept_lines),
                kept_share,
            )
        )
    return results


def without_repeats(docs, length: int) -> Counter:
    """Return (doc_id, n_bytes, removed spans, kept bytes) rows. Texts with the same ID must not share a substring."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is not None, doc[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        spans = tuple(match.span() for match in re.finditer(b"\x01+", removal_mask))
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
        )
    return Counter(results[doc] for doc in docs)


def containment_scores(docs, items, min_containment: float = 0.8) -> set[tuple]:
    """Return (doc_id, item_id, containment) for each pair that reaches `min_containment`."""

    @cache
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", (text or "").lower())

    @cache
    def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
        tokens = tokenize(text)
        return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}

    benchmark_items = [
        (item_id, text, min(len(tokenize(text)), 5))
        for item_id, text in items
        if tokenize(text)
    ]
    scores = (
        (
            doc_id,
            item_id,
            len(shingles(item, width) & shingles(text, width))
            / len(shingles(item, width)),
        )
        for doc_id, text in docs
        for item_id, item, width in benchmark_items
    )
    return {row for row in scores if row[2] >= min_containment}


def unigram_scores(texts, train_texts) -> list[tuple]:
    """Return (n_tokens, n_known, train_tokens, log10 probability) for each text."""
    counts = Counter(
        token for text in train_texts for token in [*words(lowered(text)), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
            sum(math.log10((n + 0.5) / smoothed_total) for n in freqs),
        )
        for freqs in (
            [counts[token] for token in [*words(lowered(text)), None]] for text in texts
        )
    ]


class ContextTreeWeighting:
    """Textbook context-tree weighting: a bit's probability is the ratio of weighted probabilities with and without it."""

    def __init__(self, train_texts, depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        self.log_weighted = cache(self._log_weighted)
        for text in train_texts:
            for path, bit in self.decisions(text):
                for prefix_len in range(1, len(path) + 1):
                    self.counts[path[:prefix_len]][bit] += 1
                    self.children[path[: prefix_len - 1]].add(path[:prefix_len])

    def decisions(self, text: str | None):
        """Yield (context, bit) pairs. A context is the byte's earlier bits, then the preceding bytes, most recent first."""
        data = b"\xff" * self.depth + lowered(text).encode() + b"\xff"
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for i in range(8):
                yield (bits[:i], *reversed(data[pos - self.depth : pos])), int(bits[i])

    def _log_weighted(self, node: tuple, path: tuple = (), bit: int = 0) -> float:
        """Return the log weighted probability of a node's training bits, plus `bit` if a `path` through it is given."""
        zeros, ones = (
            n + (bool(path) and bit == value)
            for value, n in enumerate(self.counts[node])
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) > self.depth:
            return log_kt
        next_node = path[: len(node) + 1]
        log_children = sum(
            self.log_weighted(child) for child in self.children[node] - {next_node}
        )
        log_children += self.log_weighted(next_node, path, bit) if path else 0
        return max(log_kt, log_children) + math.log(
            (1 + math.exp(-abs(log_kt - log_children))) / 2
        )

    def log10_probability(self, text: str | None) -> float:
        log_probs = (
            self.log_weighted(p[:1], p, bit) - self.log_weighted(p[:1])
            for p, bit in self.decisions(text)
        )
        return sum(log_probs) / math.log(10)


def parse_and_match_url(url: str | None, rules) -> tuple:
    """Return the host, the path, and the name and verdict of the longest matching rule."""
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    host, path = lowered(host), re.split("[?#]", without_scheme[len(host) :])[0]
    matches = [
        (h + p, v)
        for v, h, p in rules
        if (host == h or host.endswith(f".{h}")) and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


def group_conversations(turns) -> dict:
    """Group (conv_id, turn, role, text) rows into an ordered list of (role, text) per conversation."""
    rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in turns
    ]
    rows.sort(
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1] or 0,
            row[2].encode(),
            row[3].encode(),
        )
    )
    return {
        conv_id: [row[2:] for row in conv_rows]
        for conv_id, conv_rows in groupby(rows, lambda row: row[0])
    }


def chat_digests(turns) -> Counter:
    """Return (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256) for each conversation."""
    digests = Counter()
    for conv_id, conv_turns in group_conversations(turns).items():
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        digests[
            conv_id,
            len(conv_turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        ] += 1
    return digests
