"""Validate every built-in job against its reference SQL, a brute-force implementation or held-out data."""

import hashlib
import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
import regex

from chatsieve.plans.models import RISK_CUTOFF
from tests.support import model
from tests.support.frames import collect_multiset, collect_rows
from tests.support.runs import JOBS, run_sql

ALL_DATASET_KINDS = ("stored", "awkward", "empty")


def parametrize_jobs(*job_names, kinds=ALL_DATASET_KINDS):
    return pytest.mark.parametrize(
        ("job", "kind"), [(name, kind) for name in job_names for kind in kinds]
    )


def area_under_curve(scores, labels):
    ranks = pd.Series(scores, dtype=float).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@parametrize_jobs(*(name for name, job in JOBS.items() if job.sql))
def test_job_matches_reference_sql(result, folders, job, kind):
    expected = run_sql(job, folders[kind])
    assert result.column_names == expected.column_names
    assert collect_multiset(result) == collect_multiset(expected)
    assert result.num_rows or kind == "empty"


def assert_valid_log(result, id_col, key_col):
    """Assert that equal non-null keys share a partition and offsets increase with row ID within each partition."""
    partition_by_key, last_offset = {}, {}
    for _, key, partition, offset in sorted(
        collect_rows(result, id_col, key_col, "log_partition", "log_offset")
    ):
        assert partition in (0, 1, 2)
        assert key is None or partition_by_key.setdefault(key, partition) == partition
        assert offset > last_offset.get(partition, -1)
        last_offset[partition] = offset


@parametrize_jobs("publish_messages")
def test_published_messages_use_wire_format(result, data):
    assert collect_multiset(result, "seq", "key_hex", "payload") == Counter(
        (
            m.seq,
            (
                None
                if m.msg_key is None
                else m.msg_key.to_bytes(4, signed=True).hex().upper()
            ),
            model.payload(m.author, m.message, m.recipient),
        )
        for m in data.messages
    )
    assert_valid_log(result, "seq", "key_hex")


@parametrize_jobs("publish_block_lists")
def test_published_block_lists_are_concatenated_verbatim(result, data):
    assert collect_multiset(result, "request_id", "rule_key", "rule_value") == Counter(
        (
            r.request_id,
            r.user_name,
            ";".join("null" if name is None else name for name in r.blocked_users),
        )
        for r in data.table("block_requests")
        if r.blocked_users is not None
    )
    assert_valid_log(result, "request_id", "rule_key")


@parametrize_jobs("publish_banned_words")
def test_published_words_are_both_key_and_value(result, data):
    expected = Counter(
        (r.request_id, r.word, r.word) for r in data.table("word_requests")
    )
    assert collect_multiset(result, "request_id", "rule_key", "rule_value") == expected
    assert_valid_log(result, "request_id", "rule_key")


@parametrize_jobs("disguised_words")
def test_disguised_words_match_brute_force(result, data):
    authors_by_spelling = defaultdict(list)
    for m in data.messages:
        for spelling in set(regex.split("[ \t\n\r]", m.message or "")):
            authors_by_spelling[spelling].append(m.author)
    assert collect_multiset(result) == Counter(
        (word, spelling, len(authors), len(set(authors) - {None}))
        for spelling, authors in authors_by_spelling.items()
        if len(model.skeleton(spelling)) >= 3 and not data.flagged(spelling)
        for word in data.banned
        if model.skeleton(word) == model.skeleton(spelling)
    )


@parametrize_jobs("harassment_core")
def test_harassment_core_matches_iterative_pruning(result, data):
    edges = {
        (user, name)
        for user, value in data.lists.items()
        for name in model.parse_blocked_users(value) - {user}
    }
    while True:
        degrees = Counter(
            node for edge in edges for node in zip(("blocker", "author"), edge)
        )
        remaining_edges = {
            (u, a)
            for u, a in edges
            if min(degrees["blocker", u], degrees["author", a]) >= 3
        }
        if remaining_edges == edges:
            break
        edges = remaining_edges
    assert collect_multiset(result) == Counter(
        (*member, degree) for member, degree in degrees.items()
    )


@parametrize_jobs("sender_reputation")
def test_reputation_matches_exact_page_rank(result, data):
    users = sorted({name for m in data.complete for name in (m.author, m.recipient)})
    user_index = {user: i for i, user in enumerate(users)}
    adjacency = np.zeros((len(users), len(users)))
    for m in data.complete:
        if m.author != m.recipient and data.verdict(m) == "clean":
            adjacency[user_index[m.recipient], user_index[m.author]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(len(users)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(users), 0.15),
    )
    assert result.num_rows == len(users)
    assert dict(collect_rows(result)) == pytest.approx(
        dict(zip(users, exact)), rel=1e-3
    )


@parametrize_jobs("approx_moderation_reach")
def test_reach_estimates_are_within_five_percent(result, data):
    pairs = defaultdict(list)
    for m in data.complete:
        verdict = data.verdict(m)
        for period in (f"{m.ts:%Y-%m-%d}", f"{m.ts:%Y-%m}", "all"):
            pairs[period, verdict].append((m.author, m.recipient))
    assert collect_multiset(result, "period", "verdict", "n_messages") == Counter(
        (*k, len(v)) for k, v in pairs.items()
    )
    for period, verdict, _, *estimates in collect_rows(result):
        group_pairs = pairs[period, verdict]
        exact = [len(set(values)) for values in (*zip(*group_pairs), group_pairs)]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


@parametrize_jobs("approx_blocked_phrases")
def test_frequent_phrases_are_within_error_bounds(result, data):
    counts = Counter(
        " ".join(pair)
        for m in data.complete
        if data.blocked(m)
        for pair in pairwise(model.tokens(m.message))
    )
    total = counts.total()
    reported = dict(collect_rows(result))
    assert {
        phrase for phrase, n in counts.items() if n >= total / 2000
    } <= reported.keys()
    for phrase, estimate in reported.items():
        assert counts[phrase] >= total / 2500
        assert abs(estimate - counts[phrase]) <= total / 10000


@parametrize_jobs("approx_block_durations")
def test_duration_quantiles_are_within_rank_error(result, data):
    durations_by_week = defaultdict(list)
    for start, end in collect_rows(
        run_sql("block_periods", data.folder), "valid_from", "valid_to"
    ):
        durations_by_week[start.date() - timedelta(start.weekday())].append(
            end and (end - start).total_seconds()
        )
    assert sorted(result["week_start"].to_pylist()) == sorted(durations_by_week)
    for week, n_ended, n_open, *estimates in collect_rows(result):
        durations = np.array(
            [duration for duration in durations_by_week[week] if duration is not None]
        )
        assert (n_ended, n_open) == (
            len(durations),
            durations_by_week[week].count(None),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            if n_ended:
                assert (
                    (durations < estimate).mean() - 0.005
                    <= quantile
                    <= (durations <= estimate).mean() + 0.005
                )
            else:
                assert estimate is None


@parametrize_jobs("approx_block_screen")
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(result, data):
    candidate_pairs = set(collect_rows(result, "author", "recipient"))
    assert collect_multiset(result) == Counter(
        (m.seq, m.author, m.recipient, data.blocked(m))
        for m in data.complete
        if data.blocked(m) or (m.author, m.recipient) in candidate_pairs
    )
    unblocked_pairs = {
        (m.author, m.recipient) for m in data.complete if not data.blocked(m)
    }
    assert len(candidate_pairs & unblocked_pairs) <= 0.01 * len(unblocked_pairs) + 5


@parametrize_jobs("abuse_classifier")
def test_classifier_scores_every_message_using_only_its_text(result, data):
    reviews = sorted(data.table("message_reviews"), key=lambda review: review.review_id)
    labels = {
        review.seq: review.abusive for review in reviews if review.abusive is not None
    }
    texts = {m.seq: m.message for m in data.messages if m.message is not None}
    subsets = {seq: "train" if seq % 5 else "test" for seq in labels}
    assert collect_multiset(result, "seq", "subset", "label", "flagged") == Counter(
        (seq, subsets.get(seq, "unlabelled"), labels.get(seq), data.flagged(text))
        for seq, text in texts.items()
    )
    score_by_text = {}
    for seq, score in collect_rows(result, "seq", "score"):
        assert 0 <= score <= 1
        assert score_by_text.setdefault(texts[seq], score) == score


@parametrize_jobs("abuse_classifier", kinds=["stored"])
def test_classifier_outperforms_dictionary_baseline_on_held_out_labels(result):
    test_pdf = result.to_pandas().query("subset == 'test'")
    labels = test_pdf.label.astype(bool)
    assert (
        area_under_curve(test_pdf.score, labels)
        > area_under_curve(test_pdf.flagged, labels) + 0.1
    )


@parametrize_jobs("block_risk_model")
def test_risk_output_includes_ground_truth_labels(result, data):
    pairs_before, pairs_after = set(), set()
    for row in data.table("block_log"):
        if row.rule_key is not None:
            pairs = pairs_before if row.ts < RISK_CUTOFF else pairs_after
            pairs.update(
                (row.rule_key, name)
                for name in model.parse_blocked_users(row.rule_value)
            )
    newly_blocked = {author for _, author in pairs_after - pairs_before}
    sent_counts = Counter(
        m.author for m in data.messages if m.author is not None and m.ts < RISK_CUTOFF
    )
    expected = Counter(
        (author, n, author in newly_blocked) for author, n in sent_counts.items()
    )
    assert collect_multiset(result, "author", "n_sent", "newly_blocked") == expected
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())


@parametrize_jobs("block_risk_model", kinds=["stored"])
def test_risk_model_outperforms_volume_baseline(result):
    authors_pdf = result.to_pandas()
    labels = authors_pdf.newly_blocked
    assert area_under_curve(authors_pdf.risk, labels) > area_under_curve(
        authors_pdf.n_sent, labels
    )


def split_holdout_lists(data):
    """Return each user's training list, each eligible user's held-out name, and training names sorted by popularity."""
    block_lists = {
        user: model.parse_blocked_users(value) - {user}
        for user, value in data.lists.items()
    }
    held_out = {
        user: min(
            (hashlib.md5(f"{user};{name}".encode()).hexdigest(), name) for name in names
        )[1]
        for user, names in block_lists.items()
        if len(names) >= 3
    }
    block_lists = {
        user: names - {held_out.get(user)} for user, names in block_lists.items()
    }
    popularity = Counter(name for names in block_lists.values() for name in names)
    return (
        block_lists,
        held_out,
        sorted(popularity, key=lambda name: (-popularity[name], name)),
    )


@parametrize_jobs("block_suggestions")
def test_suggestions_rank_up_to_ten_eligible_names(result, data):
    train_lists, held_out, popular_names = split_holdout_lists(data)
    suggestions = defaultdict(dict)
    for user, rank, author in collect_rows(result):
        suggestions[user][author] = rank
    assert suggestions.keys() <= held_out.keys()
    for user in held_out:
        eligible = set(popular_names) - train_lists[user] - {user}
        assert suggestions[user].keys() <= eligible
        assert sorted(suggestions[user].values()) == list(
            range(1, min(10, len(eligible)) + 1)
        )


@parametrize_jobs("block_suggestions", kinds=["stored"])
def test_suggestions_outperform_popularity_baseline(result, data):
    train_lists, held_out, popular_names = split_holdout_lists(data)
    baseline_hits = sum(
        name
        in [
            other
            for other in popular_names
            if other != user and other not in train_lists[user]
        ][:10]
        for user, name in held_out.items()
    )
    assert (
        len(held_out.items() & set(collect_rows(result, "user_name", "author")))
        > baseline_hits
    )


@parametrize_jobs("author_segments", kinds=["stored", "awkward"])
def test_segments_are_a_fixed_point_of_k_means(result, data):
    scorecard = run_sql("author_scorecard", data.folder)
    counts = collect_rows(
        scorecard, "author", "n_sent", "n_recipients", "n_blocked", "n_masked"
    )
    expected = {
        author: [math.log(n), *(count / n for count in other_counts)]
        for author, n, *other_counts in counts
    }
    authors_pdf = result.to_pandas().set_index("author")
    segments = authors_pdf.pop("segment").to_numpy()
    assert sorted(authors_pdf.index) == sorted(expected)
    assert authors_pdf.to_numpy() == pytest.approx(
        np.array([expected[author] for author in authors_pdf.index])
    )
    assert set(segments) == set(range(5))
    points = ((authors_pdf - authors_pdf.mean()) / authors_pdf.std(ddof=0)).to_numpy()
    distances = [
        np.linalg.norm(points - points[segments == s].mean(axis=0), axis=1)
        for s in range(5)
    ]
    assert (np.argmin(distances, axis=0) == segments).mean() >= 0.98


@parametrize_jobs("author_segments", "banned_word_neighbours", kinds=["empty"])
def test_models_return_no_rows_for_empty_input(result):
    assert result.num_rows == 0


@parametrize_jobs("banned_word_neighbours", kinds=["stored", "awkward"])
def test_neighbours_are_unflagged_tokens_ranked_by_weighted_similarity(result, data):
    for word, group in result.to_pandas().sort_values("place").groupby("word"):
        assert word in data.banned
        assert list(group.place) == list(range(1, len(group) + 1))
        assert len(group) <= 10
        assert (group.similarity * group.typicality).is_monotonic_decreasing
        assert group.similarity.between(0, 1).all()
        assert not any(map(data.flagged, group.neighbour))


@parametrize_jobs("banned_word_neighbours", kinds=["stored"])
def test_every_banned_word_or_phrase_with_context_has_neighbours(result, data):
    texts = {m.message.lower() for m in data.messages if m.message}
    words_with_context = {
        word
        for word in data.banned
        for text in texts
        if word.lower() in text
        and any(
            "X" not in token for token in model.tokens(text.replace(word.lower(), "X"))
        )
    }
    assert any(" " in word for word in words_with_context)
    assert set(result["word"].to_pylist()) == words_with_context


@parametrize_jobs("messaging_communities")
def test_community_metrics_are_consistent_with_membership(result, data):
    community = dict(collect_rows(result, "user_name", "community"))
    assert result.num_rows == len(community)
    assert community.keys() == {
        name for m in data.complete for name in (m.author, m.recipient)
    }
    verdict_counts = defaultdict(Counter)
    for m in data.complete:
        verdict_counts[
            community[m.author], community[m.author] == community[m.recipient]
        ][data.verdict(m)] += 1
    for name, size, *metrics in set(collect_rows(result.drop_columns("user_name"))):
        members = [user for user in community if community[user] == name]
        assert (name, size) == (min(members), len(members))
        expected = []
        for counts in (verdict_counts[name, True], verdict_counts[name, False]):
            n = counts.total()
            delivered = counts["masked"] + counts["clean"]
            expected += [n, counts["blocked"] / n if n else None]
            expected += [counts["masked"] / delivered if delivered else None]
        assert metrics == expected


@parametrize_jobs("messaging_communities", kinds=["stored"])
def test_most_traffic_is_intra_community_and_no_community_dominates(result):
    communities_pdf = result.to_pandas().drop_duplicates("community")
    assert communities_pdf.community_size.max() < result.num_rows / 3
    assert communities_pdf.n_inside.sum() > 1.5 * communities_pdf.n_outside.sum()
