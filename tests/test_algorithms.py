"""Tests for the ordering, set overlap and graph algorithms on worst-case inputs."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise, permutations, product
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chatsieve.analytics import co_blocking
from chatsieve.analytics.co_blocking import find_co_blocked_authors
from chatsieve.analytics.evasion import find_evasion_suspects
from chatsieve.analytics.similar_lists import find_similar_block_lists
from chatsieve.operators import graph, history, joins, ordering
from chatsieve.operators.conversations import find_third_strike_alerts
from chatsieve.operators.intervals import MAX_SCANNED_INTERVALS, IntervalLookup
from chatsieve.sources.tables import Tables
from tests.support import model
from tests.support.frames import (
    at,
    collect_multiset,
    make_changelog,
    make_df,
    collect_rows,
)
from tests.support.runs import run_sql


@pytest.fixture
def generator():
    return random.Random(7)


@pytest.mark.parametrize("widths", [[25], [16, 64, 512]])
def test_with_previous_crosses_bucket_boundaries(spark, generator, widths):
    rows = sorted(
        (generator.choice("aaab"), n) for n in generator.sample(range(2000), 300)
    )
    df = make_df(spark, rows, "key string, n int")
    result_df = ordering.with_previous(
        df, ["key"], "n", [expr(f"n div {width}") for width in widths], ["n"]
    )
    assert sorted(
        collect_rows(result_df.selectExpr("key", "n", "previous.n AS before"))
    ) == [
        (key, n, prev_n if key == prev_key else None)
        for (prev_key, prev_n), (key, n) in pairwise([("", 0), *rows])
    ]


def test_running_max_handles_full_bigint_range(spark, generator):
    sort_keys = sorted(
        {
            -(2**63),
            2**63 - 1,
            *range(40),
            *(generator.getrandbits(62) for _ in range(200)),
        }
    )
    values = [i + generator.randrange(50) for i in range(len(sort_keys))]
    df = make_df(spark, zip(sort_keys, values), "n bigint, value int")
    result_df = ordering.with_running_max(df, "n", "value", "peak")
    assert sorted(collect_rows(result_df, "n", "peak")) == list(
        zip(sort_keys, accumulate(values, max))
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = ordering.with_row_number(
        session.range(500).selectExpr("-id AS key"), "key", "turn"
    )
    assert sorted(collect_rows(numbered_df)) == [
        (key, key + 500) for key in range(-499, 1)
    ]


def test_top_per_group_is_exact_for_large_limit(spark):
    df = spark.range(5000).selectExpr("id % 2 AS key", "id")
    top_df = ordering.top_per_group(df, ["key"], "id DESC", 1500)
    assert sorted(collect_rows(top_df, "id", "place")) == [
        (n, (4999 - n) // 2 + 1) for n in range(2000, 5000)
    ]


def test_interval_lookup_handles_frequently_updated_key(spark, generator):
    boundaries = sorted({*generator.sample(range(10_000), 200), *range(5000, 5100)})
    spans = [
        ("busy", *span) for span in pairwise(boundaries) if generator.random() < 0.7
    ]
    spans += [("busy", boundaries[-1], None), ("calm", 10, 20)]
    intervals_df = make_df(
        spark,
        [(key, at(start), end and at(end), start) for key, start, end in spans],
        "key string, valid_from timestamp, valid_to timestamp, start int",
    )
    probes = list(
        product(("busy", "calm", "unknown", None), [-5, 10, 20, 10**6, *boundaries])
    )
    probes_df = make_df(
        spark,
        [(*row, at(row[1])) for row in probes],
        "key string, second int, ts timestamp",
    )
    assert collect_multiset(
        IntervalLookup(intervals_df, ["key"]).attach(probes_df),
        "key",
        "second",
        "start",
    ) == Counter(
        (
            key,
            second,
            next(
                (a for k, a, b in spans if k == key and a <= second < (b or np.inf)),
                None,
            ),
        )
        for key, second in probes
    )


def test_outlier_timestamps_and_bursts_do_not_skew_cells_or_time_buckets(spark):
    burst_expr = f"timestamp_micros({int(at(0).timestamp())}000000 + 3000 * id)"
    ts_expr = f"CASE id WHEN 0 THEN timestamp_micros(0) WHEN 20001 THEN TIMESTAMP '9999-01-01' ELSE {burst_expr} END"
    log_df = spark.range(20_002).selectExpr(
        "id AS seq", f"{ts_expr} AS ts", "'r' AS rule_key", "'a' AS rule_value"
    )
    lookup = level = history.build_block_history(log_df)
    messages_df = log_df.selectExpr(
        "seq", "ts + INTERVAL 1 MILLISECOND AS ts", "'r' AS recipient", "'a' AS author"
    )
    assert lookup.attach(messages_df).filter("block_seq = seq").count() == 20_002
    while level:
        cell_counts_df = level.table.groupBy(
            level.table.columns[-1] if level.cells else "author"
        ).count()
        assert cell_counts_df.agg(F.max("count")).first()[0] <= MAX_SCANNED_INTERVALS
        level = level.cells
    assert (
        log_df.groupBy(history.time_bucket_columns()[0])
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 6
    )


def test_third_strike_alerts_match_reference_model(spark, generator):
    gaps = [0, 0, 1, 60, 3600, 12 * 3600, 24 * 3600, 25 * 3600]
    strikes = [
        (author, at(second), generator.getrandbits(40))
        for author, choices in {
            "steady": gaps,
            "bursty": gaps[:4] * 4 + gaps,
            "slow": gaps[4:],
        }.items()
        for second in accumulate(generator.choices(choices, k=600))
    ]
    alerts_df = find_third_strike_alerts(
        make_df(spark, strikes, "author string, ts timestamp, seq bigint")
    )
    assert collect_multiset(alerts_df) == Counter(
        model.expected_offender_alerts(strikes)
    )


@pytest.fixture
def lists(generator):
    """Block lists by user: short lists, long random lists, near-duplicates of one long list, and exact duplicates."""
    names = [f"n{i}" for i in range(90)]
    shared_names = generator.sample(names, 50)
    samples = [
        generator.sample(names, generator.choice([1, 3, 5, 6, 8])) for _ in range(150)
    ]
    samples += [
        generator.sample(names[:9], generator.choice([5, 6, 7])) for _ in range(30)
    ]
    samples += [generator.sample(names, 25) for _ in range(3)]
    samples += [
        generator.sample(shared_names, generator.choice([35, 49, 50, 50]))
        for _ in range(6)
    ]
    return {
        f"u{i}": set(members)
        for i, members in enumerate(samples + samples[-8:-5] + samples[-1:] * 2)
    }


def block_table(spark, block_lists):
    return make_changelog(
        spark, *((user, ";".join(names)) for user, names in block_lists.items())
    )


@pytest.mark.parametrize(("long_list", "carried"), [(0, 1024), (0, 15), (10, 1024)])
def test_co_blocking_is_exact_with_long_lists(
    spark, monkeypatch, lists, long_list, carried
):
    monkeypatch.setattr(co_blocking, "CARRIED_LISTS", carried)
    degree = Counter(name for names in lists.values() for name in names)
    pair_counts = Counter(
        pair for names in lists.values() for pair in permutations(names, 2)
    )
    expected, ranks = Counter(), Counter()
    for (author, partner), n in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        ranks[author] += 1
        if n >= 3 and ranks[author] <= 5:
            expected[
                author,
                partner,
                ranks[author],
                n,
                n / (degree[author] + degree[partner] - n),
            ] += 1
    assert (
        collect_multiset(
            find_co_blocked_authors(block_table(spark, lists), long_list=long_list)
        )
        == expected
    )


def test_co_blocking_avoids_pair_explosion_on_very_long_lists(spark):
    names = [f"n{i:05d}" for i in range(30_000)]
    result_df = find_co_blocked_authors(
        block_table(spark, {f"u{i}": names[i:] for i in range(4)})
    )
    assert collect_rows(
        result_df.filter("author = 'n29999'").orderBy("place"), "partner", "n_shared"
    ) == [(name, 4) for name in names[3:8]]


def test_co_blocking_is_exact_for_many_randomly_overlapping_long_lists(
    spark, generator
):
    membership = np.zeros((50_000, 60), np.int32)
    for column in membership.T:
        column[generator.sample(range(len(column)), 3000)] = 1
    log_df = block_table(
        spark,
        {
            f"u{i}": [f"{n:05d}" for n in np.flatnonzero(flags)]
            for i, flags in enumerate(membership.T)
        },
    )
    actual = collect_rows(
        find_co_blocked_authors(log_df), "author", "place", "partner", "n_shared"
    )
    for author in range(0, len(membership), 250):
        overlaps = (
            membership @ membership[author] * (np.arange(len(membership)) != author)
        )
        expected = [
            (f"{n:05d}", overlaps[n])
            for n in np.argsort(-overlaps, kind="stable")[:5]
            if overlaps[n] >= 3
        ]
        name = f"{author:05d}"
        assert [
            row[2:] for row in sorted(row for row in actual if row[0] == name)
        ] == expected


def test_similar_lists_match_brute_force(spark, lists, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 2)
    assert collect_multiset(
        find_similar_block_lists(block_table(spark, lists))
    ) == Counter(
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(sorted(lists.items()), 2)
        if min(len(left), len(right)) >= 5
        and 10 * len(left & right) >= 7 * len(left | right)
    )


@pytest.mark.parametrize("long_list", [3, 7])
def test_evasion_suspects_match_sql_when_probing_or_tiling_long_lists(
    spark, folders, monkeypatch, long_list
):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 2)
    tables = Tables(spark, folders["awkward"])
    suspects_df = find_evasion_suspects(
        tables["messages"], tables["block_log"], long_list=long_list
    )
    assert collect_multiset(suspects_df) == collect_multiset(
        run_sql("block_evasion_suspects", tables.folder)
    )


def test_connected_components_handle_long_chain(spark):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1050)),
        (2000, 2001),
    ]
    components = dict(
        collect_rows(graph.connected_components(make_df(spark, edges, "a int, b int")))
    )
    assert sorted(Counter(components.values()).values()) == [2, 50, 300]
    assert all(
        node // 1000 == component // 1000 for node, component in components.items()
    )


def test_forest_roots_are_found_at_any_depth(spark):
    parents_df = make_df(
        spark,
        [(n + 1, n) for n in range(300)] + [(-1, 5), (-3, -2)],
        "node int, parent int",
    )
    chain = [(n, 0, n) for n in range(1, 301)]
    assert sorted(collect_rows(graph.find_forest_roots(parents_df))) == [
        (-3, -2, 1),
        (-1, 0, 6),
        *chain,
    ]


def test_bipartite_core_prunes_tail_iteratively(spark):
    core_edges = [(user, author) for user in (-1, -2) for author in (-1, -2)]
    tail_edges = [(n, n + step) for n in range(8) for step in (-1, 0)]
    assert collect_multiset(
        graph.find_bipartite_core(
            make_df(spark, core_edges + tail_edges, "user int, author int"), 2
        )
    ) == Counter(core_edges)


def test_bipartite_core_prunes_long_chain_with_few_materializations(spark, monkeypatch):
    monkeypatch.setattr(graph, "materialize", Mock(wraps=graph.materialize))
    core_edges = [(user, author) for user in (-1, -2) for author in (-1, -2)]
    chain_edges = [(n, n + step) for n in range(1500) for step in (-1, 0)]
    assert collect_multiset(
        graph.find_bipartite_core(
            make_df(spark, core_edges + chain_edges, "user int, author int"), 2
        )
    ) == Counter(core_edges)
    assert graph.materialize.call_count <= 4


def test_bipartite_core_is_independent_of_partitioning(spark, generator, monkeypatch):
    edges = {(generator.randrange(60), generator.randrange(60)) for _ in range(300)}
    expected = collect_multiset(
        graph.find_bipartite_core(make_df(spark, edges, "user int, author int"), 3)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1000")
    monkeypatch.setattr(graph, "_EDGES_PER_SHARE", 1)
    monkeypatch.setattr(graph, "_STEPS_PER_TABLE", 1)
    assert (
        collect_multiset(
            graph.find_bipartite_core(
                make_df(session, edges, "user int, author int"), 3
            )
        )
        == expected
    )
    assert set() < expected.keys() < edges


def test_page_rank_is_accurate_on_cycles_and_hubs(spark):
    n_nodes = 400
    edges = [
        *pairwise([*range(30), 0]),
        (30, 31),
        (31, 30),
        *((n, 30) for n in range(40, 390)),
        (35, 0),
    ]
    adjacency = np.zeros((n_nodes, n_nodes))
    for source, target in edges:
        adjacency[target, source] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(n_nodes, 0.15),
    )
    nodes_df = spark.range(n_nodes).toDF("node")
    ranks_df = graph.page_rank(
        nodes_df, make_df(spark, edges, "source bigint, target bigint")
    )
    assert [rank for _, rank in sorted(collect_rows(ranks_df))] == pytest.approx(
        exact, rel=1e-3
    )


def test_community_detection_recovers_planted_cliques(spark):
    cliques = [range(start, start + 8) for start in range(0, 80, 8)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(left[0], right[1], 1) for left, right in pairwise(cliques)] + [
        (99, n, 1) for n in range(80)
    ]
    communities = dict(
        collect_rows(
            graph.detect_modularity_communities(
                make_df(spark, edges, "a int, b int, weight int")
            )
        )
    )
    assert [len({communities[node] for node in clique}) for clique in cliques] == [
        1
    ] * 10
    assert len({communities[clique[0]] for clique in cliques}) == 10


def test_bipartite_core_does_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(
        graph, "materialize", materialize_spy := Mock(wraps=graph.materialize)
    )
    core_edges = list(product(range(3), repeat=2))
    core_df = graph.find_bipartite_core(
        make_df(spark, [*core_edges, (0, 9), (9, 0)], "user int, author int"), 3
    )
    assert collect_multiset(core_df) == Counter(core_edges)
    for df in [core_df, *(call.args[0] for call in materialize_spy.call_args_list)]:
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
