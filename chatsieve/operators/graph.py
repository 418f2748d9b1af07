"""Iterative graph algorithms implemented with joins and aggregations.

Each algorithm runs until convergence. State is checkpointed to the shared scratch directory between
iterations, which truncates lineage and limits the cost of a lost executor to one iteration.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from chatsieve.functions import named_exprs
from chatsieve.operators.joins import join_skewed
from chatsieve.sources.scratch import coalesce_for_write, materialize

# PageRank iterations per Spark job, run before each convergence check and extrapolation.
_STEPS_PER_JOB = 7

# k-core peeling: edges buffered per task, and iterations between compactions of the removed-node tables.
_EDGES_PER_SHARE = 2_000_000
_STEPS_PER_TABLE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in the undirected edges (a, b), labelled by one of its nodes.

    Each iteration contracts every node into the neighbour with the smallest hash and drops the resulting
    self-loops. Reseeding the hash each time contracts any graph, including long chains, in O(log n)
    expected iterations (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    merges = []
    while not merges or not edges.isEmpty():
        endpoints_sql = ", ".join(
            f"struct(xxhash64({len(merges)}, {endpoint}) AS rank, {endpoint} AS node)"
            for endpoint in "ab"
        )
        assignments = (
            edges.selectExpr(
                "explode(array(a, b)) AS node", f"least({endpoints_sql}) AS nearest"
            )
            .groupBy("node")
            .agg(expr("min(nearest).node AS component"))
        )
        merges.append(materialize(coalesce_for_write(assignments), "merges"))
        edges = materialize(
            coalesce_for_write(
                _apply_merges(edges, merges[-1]).filter("a <> b").distinct()
            ),
            "links",
        )
    return materialize(coalesce_for_write(_resolve_merges(merges)), "components")


def detect_modularity_communities(edges: DataFrame) -> DataFrame:
    """Return the community (`component`) of each `node` in the undirected edges (a, b, weight).

    Each level greedily merges adjacent communities, shrinking the graph severalfold. Levels are added
    until modularity stops increasing.
    """
    merges, best_modularity = [], -math.inf
    while True:
        edges = materialize(
            edges.groupBy("a", "b").agg(F.sum("weight").alias("weight")), "links"
        )
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)", "weight")
        aggregations = named_exprs(
            volume="double(sum(weight))", inside="sum(if(node = other, weight, 0))"
        )
        volumes = materialize(adjacency.groupBy("node").agg(*aggregations), "volumes")
        total, modularity = volumes.selectExpr(
            "sum(volume)",
            "sum(inside) / sum(volume) - sum(volume * volume) / pow(sum(volume), 2)",
        ).first()
        merges = merges or [volumes.selectExpr("node", "node AS component")]
        if not total:
            return merges[0]
        if modularity <= best_modularity or math.isclose(modularity, best_modularity):
            return _resolve_merges(merges[:-1])
        best_modularity = modularity
        merges.append(
            materialize(_choose_community_merges(adjacency, volumes, total), "merges")
        )
        edges = _apply_merges(edges, merges[-1])


def _choose_community_merges(
    adjacency: DataFrame, volumes: DataFrame, total: float
) -> DataFrame:
    """Assign each `node` to a `component` based on its neighbour with the highest normalised modularity gain.

    A node is assigned to the minimum of its best neighbour and that neighbour's best neighbour. Two nodes
    that choose each other therefore share a component, along with every node that chooses either.
    """
    adjacency = (
        adjacency.filter("node <> other")
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    adjacency = join_skewed(adjacency, volumes, ["node"])
    adjacency = join_skewed(
        adjacency,
        volumes.selectExpr("node AS other", "volume AS other_volume"),
        ["other"],
    )
    gain_sql = (
        f"(weight - volume * other_volume / {total!r}D) / sqrt(volume * other_volume)"
    )
    best_neighbours = (
        adjacency.filter(f"{gain_sql} > 0")
        .groupBy("node")
        .agg(*named_exprs(choice=f"max(({gain_sql}, other)).other"))
    )
    return join_skewed(
        best_neighbours, best_neighbours.toDF("choice", "onward"), ["choice"]
    ).selectExpr("node", "least(choice, onward) AS component")


def _apply_merges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each endpoint of the edges (a, b) with the `component` it was merged into."""
    for endpoint in "ab":
        edges = join_skewed(
            edges, merges.toDF(endpoint, f"new_{endpoint}"), [endpoint], "left"
        )
    endpoints_sql = "coalesce(new_a, a), coalesce(new_b, b)"
    relabelled = edges.withColumns(
        {"a": expr(f"least({endpoints_sql})"), "b": expr(f"greatest({endpoints_sql})")}
    )
    return relabelled.drop("new_a", "new_b")


def _resolve_merges(merges: list[DataFrame]) -> DataFrame:
    """Compose successive merge mappings to get the final `component` of each `node` in the first mapping."""
    *earlier_merges, components = merges
    for assignments in reversed(earlier_merges):
        final_components = components.toDF("component", "final")
        components = join_skewed(
            assignments, final_components, ["component"], "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return components


def find_bipartite_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the k-core: the largest subset of the edges in which every node has degree at least `min_degree`.

    Edges must be distinct and both columns must have the same type. In each iteration, every task peels its
    chunk of edges to a fixed point, so a chain within one chunk is removed in a single pass. An iteration
    materializes only the removed nodes; the edges are rewritten only once half of them have been removed.
    Broadcast joins are avoided because they would send the graph's nodes through the driver in every iteration.
    """
    node_columns = edges.columns
    edges = materialize(edges, "edges")
    edge_count, removed_dfs = edges.count(), []
    while True:
        remaining_edges = edges
        for side_index, column in enumerate(node_columns if removed_dfs else ()):
            removed_nodes = (
                reduce(DataFrame.union, removed_dfs)
                .filter(f"side = {side_index}")
                .selectExpr(f"node AS {column}")
            )
            remaining_edges = join_skewed(
                remaining_edges, removed_nodes.hint("merge"), [column], "left_anti"
            )
        if (
            removed_dfs
            and 2 * (remaining_count := remaining_edges.count()) <= edge_count
        ):
            edges = remaining_edges = materialize(remaining_edges, "edges")
            edge_count, removed_dfs = remaining_count, []
        removed_dfs.append(
            materialize(_peel_low_degree_nodes(remaining_edges, min_degree), "removed")
        )
        if removed_dfs[-1].isEmpty():
            return remaining_edges
        if len(removed_dfs) > _STEPS_PER_TABLE:
            removed_dfs = [materialize(reduce(DataFrame.union, removed_dfs), "removed")]


def _peel_low_degree_nodes(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return each (side, node) whose global degree is below `min_degree` after peeling within a single chunk."""
    node_columns = edges.columns
    edges_with_degrees = edges
    chunk_size = _EDGES_PER_SHARE
    for side_index, column in enumerate(node_columns):
        degrees = edges.groupBy(column).agg(count("*").alias(f"degree{side_index}"))
        edges_with_degrees = join_skewed(
            edges_with_degrees, degrees.hint("merge"), [column]
        )

    def peel_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        left, right = (
            chunk[column].combine_chunks().dictionary_encode()
            for column in node_columns
        )
        endpoints = np.concatenate(
            [left.indices, right.indices.to_numpy() + len(left.dictionary)]
        )
        degrees = np.empty(len(left.dictionary) + len(right.dictionary), np.int64)
        degrees[endpoints] = np.concatenate([chunk["degree0"], chunk["degree1"]])
        neighbours = np.roll(endpoints, len(chunk))[np.argsort(endpoints)]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(endpoints))])
        frontier = np.flatnonzero(degrees < min_degree).tolist()
        while frontier:
            node = frontier.pop()
            adjacent = neighbours[bounds[node] : bounds[node + 1]]
            degrees[adjacent] -= 1
            frontier.extend(adjacent[degrees[adjacent] == min_degree - 1].tolist())
        low_degree_masks = np.split(degrees < min_degree, [len(left.dictionary)])
        for side_index, nodes in enumerate(
            map(pa.Array.filter, (left.dictionary, right.dictionary), low_degree_masks)
        ):
            yield pa.record_batch(
                {"side": np.full(len(nodes), side_index, np.int32), "node": nodes}
            )

    def peel_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches = []
        for batch in filter(len, batches):
            buffered_batches.append(batch)
            if sum(map(len, buffered_batches)) >= chunk_size:
                yield from peel_chunk(pa.Table.from_batches(buffered_batches))
                buffered_batches = []
        yield from (
            peel_chunk(pa.Table.from_batches(buffered_batches))
            if buffered_batches
            else ()
        )

    return edges_with_degrees.hint("rebalance", node_columns[0]).mapInArrow(
        peel_partition, f"side int, node {edges.dtypes[0][1]}"
    )


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` in a forest, given one row per node that has a `parent`.

    Pointer jumping doubles the distance covered in each iteration, so a chain of length n takes O(log n)
    iterations.
    """
    ancestors = parents.selectExpr(
        "node", "parent AS root", "1 AS depth", "false AS settled"
    )
    while not ancestors.filter("NOT settled").isEmpty():
        ancestor_lookup = ancestors.selectExpr(
            "node AS root", "struct(root, depth, settled) AS above"
        )
        updated = join_skewed(
            ancestors.filter("NOT settled"), ancestor_lookup, ["root"], "left"
        ).selectExpr(
            "node",
            "coalesce(above.root, root) AS root",
            "depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.settled, true) AS settled",
        )
        ancestors = materialize(updated.union(ancestors.filter("settled")), "reach")
    return ancestors.drop("settled")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return the PageRank `rank` of each `node`, given distinct edges (source, target) with no self-loops.

    Ranks are normalised to a mean of 1, and dangling nodes distribute their rank uniformly. The ranks are
    then proportional to the solution of x = 1 + damping * P x, where P is the transition matrix. If one more
    iteration changes no value of x by more than e, every value has a relative error of at most e, and
    normalising at most doubles that error. Every rank is therefore guaranteed to be within `tolerance`.
    """
    source_weights = edges.groupBy("source").agg(
        expr(f"{damping}D / count(*) AS share")
    )
    weighted_edges = join_skewed(edges, source_weights, ["source"]).select(
        "source", "target", "share"
    )
    # Zero-weight self-loops preserve every node and its earlier values through each iteration.
    weighted_edges = materialize(
        weighted_edges.union(nodes.selectExpr("node", "node", "0D")), "flows"
    )
    initial_ranks = weighted_edges.filter("source = target").selectExpr(
        "source", "1D AS x0"
    )
    last_column = f"x{_STEPS_PER_JOB}"
    residual_bound = math.inf
    while True:
        ranks = materialize(
            _run_power_iterations(weighted_edges, initial_ranks), "ranks"
        )
        residuals = _compute_rank_residuals(ranks)
        if residuals.largest <= tolerance / 2.5:
            return ranks.selectExpr(
                "source AS node", f"{last_column} / {residuals.mean_value!r}D AS rank"
            )
        # Power iteration always reduces the total residual, so fall back to it when extrapolation converges slower.
        next_rank_sql = (
            _rank_extrapolation_sql(residuals.products)
            if residuals.total <= residual_bound
            else last_column
        )
        residual_bound = min(residual_bound, residuals.total) * damping**_STEPS_PER_JOB
        initial_ranks = ranks.selectExpr("source", f"{next_rank_sql} AS x0")


def _run_power_iterations(weighted_edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Compute the iterates x1, x2, ... for each `source` from its initial value x0."""
    for step in range(_STEPS_PER_JOB):
        previous_iterates = {
            f"x{i}": f"max(if(source = target, x{i}, NULL))" for i in range(step + 1)
        }
        ranks = (
            join_skewed(weighted_edges, ranks, ["source"])
            .groupBy("target")
            .agg(
                *named_exprs(**previous_iterates),
                expr(f"1 + sum(share * x{step}) AS x{step + 1}"),
            )
            .withColumnRenamed("target", "source")
        )
    return ranks


def _compute_rank_residuals(ranks: DataFrame) -> Row:
    """Return the last iteration's max residual, total residual and mean value, and the Gram matrix of all residuals."""
    residuals = [f"(x{i + 1} - x{i})" for i in range(_STEPS_PER_JOB)]
    products = ", ".join(
        f"sum({left} * {right})" for left in residuals for right in residuals
    )
    aggregations = named_exprs(
        largest=f"coalesce(max(abs({residuals[-1]})), 0)",
        total=f"sum(abs({residuals[-1]}))",
        products=f"array({products})",
        mean_value=f"coalesce(avg(x{_STEPS_PER_JOB}), 1)",
    )
    return ranks.agg(*aggregations).first()


def _rank_extrapolation_sql(products: list[float]) -> str:
    """Build SQL for the weighted mean of the latest iterates that minimises their combined residual.

    Restarting from this estimate (reduced rank extrapolation) roughly halves the number of iterations.
    """
    gram = np.reshape(products, (_STEPS_PER_JOB, _STEPS_PER_JOB))
    weights = np.linalg.solve(
        gram + 1e-12 * np.diag(np.diag(gram)), np.ones(_STEPS_PER_JOB)
    )
    return " + ".join(
        f"({w!r}D) * x{i}" for i, w in enumerate((weights / weights.sum()).tolist(), 1)
    )
