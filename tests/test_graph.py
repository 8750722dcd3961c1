"""Connected components and reachability against plain breadth-first search."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest

from fleetops.operators.graph import component_links, connected_components, cut_points, reachable


def random_fleet(seed: int):
    """Several deployments with graphs of mixed shape, sharing node names.

    Includes self-loops, repeated edges in both directions, isolated nodes,
    and a long chain whose diameter needs many rounds.
    """
    rng = random.Random(seed)
    nodes, edges = [], []
    for d in range(6):
        dep = f"d{d}"
        names = [f"app-{i}" for i in range(rng.randint(1, 12))]
        nodes += [(dep, n) for n in names]
        for _ in range(rng.randint(0, 14)):
            a, b = rng.choice(names), rng.choice(names)
            edges.append((dep, a, b))
        if names:
            edges.append((dep, names[0], names[0]))
    chain = [f"c{i:02d}" for i in range(25)]
    nodes += [("chain", n) for n in chain]
    edges += [("chain", chain[i + 1], chain[i]) for i in range(len(chain) - 1)]
    edges += edges[:3]
    return nodes, edges


def components_by_bfs(nodes, edges):
    adj = defaultdict(set)
    for dep, a, b in edges:
        adj[(dep, a)].add((dep, b))
        adj[(dep, b)].add((dep, a))
    every = set(nodes) | set(adj)
    out, done = {}, set()
    for start in sorted(every):
        if start in done:
            continue
        comp, queue = {start}, deque([start])
        while queue:
            for nxt in adj[queue.popleft()]:
                if nxt not in comp:
                    comp.add(nxt)
                    queue.append(nxt)
        label = min(n for _, n in comp)
        for dep, n in comp:
            out[(dep, n)] = (label, len(comp))
        done |= comp
    return out


def hops_by_bfs(sources, edges):
    adj = defaultdict(set)
    for dep, a, b in edges:
        if a != b:
            adj[(dep, a)].add(b)
            adj[(dep, b)].add(a)
    out = set()
    for dep, src in set(sources):
        dist, queue = {src: 0}, deque([src])
        while queue:
            cur = queue.popleft()
            for nxt in adj[(dep, cur)]:
                if nxt not in dist:
                    dist[nxt] = dist[cur] + 1
                    queue.append(nxt)
        out |= {(dep, src, n, h) for n, h in dist.items() if h > 0}
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_bfs(spark, seed):
    nodes, edges = random_fleet(seed)
    nodes_df = spark.createDataFrame(nodes, "deployment string, node string")
    edges_df = spark.createDataFrame(edges, "deployment string, src string, dst string")
    got = {(r.deployment, r.node): (r.component, r.component_size)
           for r in connected_components(nodes_df, edges_df, ["deployment"]).collect()}
    assert got == components_by_bfs(nodes, edges)


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    """1,000 nodes in a row, numbered at random: the rounds follow the logarithm, not the length."""
    from fleetops.operators import graph

    rounds = []
    monkeypatch.setattr(graph, "cut_lineage", lambda df, f=graph.cut_lineage: rounds.append(1) or f(df))
    ids = random.Random(5).sample(range(10_000), 1000)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    got = {r.node: r.component for r in component_links(edges, []).collect()}
    assert got == {i: min(ids) for i in ids if i != min(ids)}
    assert len(rounds) <= 14


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reachable_matches_bfs(spark, seed):
    nodes, edges = random_fleet(seed)
    rng = random.Random(seed)
    sources = rng.sample(nodes, 8) + [("chain", "c00"), ("chain", "c00")]
    sources_df = spark.createDataFrame(sources, "deployment string, source string")
    edges_df = spark.createDataFrame(edges, "deployment string, src string, dst string")
    got = {(r.deployment, r.source, r.node, r.hops) for r in reachable(sources_df, edges_df, ["deployment"]).collect()}
    assert got == hops_by_bfs(sources, edges)


def test_source_without_edges_reaches_nothing(spark):
    sources = spark.createDataFrame([("d", "lonely")], "deployment string, source string")
    edges = spark.createDataFrame([("d", "a", "b")], "deployment string, src string, dst string")
    assert reachable(sources, edges, ["deployment"]).count() == 0


def cuts_by_removal(nodes, edges):
    """Remove each node in turn and count the components that its own falls into."""
    found, whole = set(), components_by_bfs(nodes, edges)
    for (dep, lost), (label, _) in whole.items():
        rest = [(d, n) for (d, n), (c, _) in whole.items() if (d, c) == (dep, label) and n != lost]
        left = [(d, a, b) for d, a, b in edges if (d, a) in rest and (d, b) in rest]
        parts = dict(components_by_bfs(rest, left).values())
        if len(parts) > 1:
            found.add((dep, lost, len(parts), len(rest) - max(parts.values())))
    return found


@pytest.mark.parametrize("seed", range(4))
def test_cut_points_equal_removing_each_node(spark, seed):
    nodes, edges = random_fleet(seed)
    got = cut_points(spark.createDataFrame(edges, "deployment string, src string, dst string"), ["deployment"]).collect()
    assert {tuple(r) for r in got} == cuts_by_removal(nodes, edges) and len(got) == len({tuple(r) for r in got})
