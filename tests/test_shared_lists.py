"""Tests for clustering users by block list similarity, using synthetic user names."""

from chatsieve.analytics import similar_lists
from tests.support.frames import collect_multiset, make_changelog


def test_near_duplicate_lists_are_clustered_without_all_pairs_comparison(
    spark, monkeypatch
):
    original_verified = similar_lists._verified
    candidate_counts = []

    def spy_verified(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(similar_lists, "_verified", spy_verified)
    shared_list = ";".join(f"spam{i}" for i in range(10))
    block_lists_df = make_changelog(
        spark,
        *((f"near{i:04}", f"{shared_list};own{i}") for i in range(2000)),
        *((f"same{i}", f";{shared_list};spam0") for i in range(1000)),
        *((f"chain{i:02}", ";".join(f"n{i + j}" for j in range(6))) for i in range(30)),
        ("alone", "spam0"),
        ("blank", ";"),
    )
    clusters = collect_multiset(
        similar_lists.cluster_users_by_block_list(block_lists_df),
        "n_names",
        "n_equal",
        "group_name",
        "group_size",
        "n_lists",
    )
    assert clusters == {
        (11, 1, "near0000", 3000, 2001): 2000,
        (10, 1000, "near0000", 3000, 2001): 1000,
        (6, 1, "chain00", 30, 30): 30,
        (1, 1, "alone", 1, 1): 1,
    }
    assert sum(candidate_counts) < 20_000
