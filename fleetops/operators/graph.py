"""Graph operators over many small graphs at once.

Every deployment's relation graph is small, but a fleet has very many of
them.  Both operators process all graphs together with joins and grouped
aggregates, iterating until nothing changes.  Each round's result is a
reliable checkpoint in the shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _both_ways(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    e = edges.select(*keys, F.col("src"), F.col("dst"))
    return e.unionByName(e.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .where(F.col("src") != F.col("dst")).distinct()


def component_links(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link every node that is not the smallest of its component to the one that is.

    ``edges`` has ``keys`` + src, dst (undirected).  Returns ``keys`` + node, component.
    Alternates large-star steps (a node's larger neighbours move to its smallest neighbour) and small-star
    steps (a node and its smaller neighbours move to the smallest of them) until the links no longer change.
    The rounds grow with the logarithm of the number of nodes, also on long chains, and the links never
    outnumber the edges.
    """
    keys = list(keys)
    links = edges.where(F.col("src") != F.col("dst")).select(
        *keys, F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near")).distinct()
    seen = None
    while True:
        both = links.unionByName(links.select(*keys, F.col("near").alias("node"), F.col("node").alias("near")))
        low = both.groupBy(*keys, "node").agg(F.min("near").alias("low")).withColumn("low", F.least("node", "low"))
        large = both.where(F.col("near") > F.col("node")).join(low, [*keys, "node"]).select(
            *keys, F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        low = large.groupBy(*keys, "node").agg(F.min("near").alias("low"))
        moved = large.join(low, [*keys, "node"]).where(F.col("near") != F.col("low")).select(
            *keys, F.col("near").alias("node"), F.col("low").alias("near"))
        links = cut_lineage(moved.unionByName(low.withColumnRenamed("low", "near")).distinct())
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*keys, "node", "near"))).first()
        if state == seen:
            return links.withColumnRenamed("near", "component")
        seen = state


def connected_components(nodes: DataFrame, edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label every node with the smallest node name of its component.

    ``nodes`` has ``keys`` + node; ``edges`` has ``keys`` + src, dst
    (undirected).  Returns ``keys`` + node, component, component_size.
    """
    keys = list(keys)
    labels = nodes.select(*keys, "node").distinct().join(component_links(edges, keys), [*keys, "node"], "left") \
        .withColumn("component", F.coalesce("component", "node"))
    sizes = labels.groupBy(*keys, "component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, [*keys, "component"]).select(*keys, "node", "component", "component_size")


def reachable(sources: DataFrame, edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shortest hop counts from each source node to every node it reaches.

    ``sources`` has ``keys`` + source; ``edges`` has ``keys`` + src, dst
    (undirected).  Returns ``keys`` + source, node, hops for every node other
    than the source itself.  Breadth-first: each round extends only the
    newest frontier.  As edges run both ways, its neighbours are new or lie
    in the last two frontiers, so only those are compared.
    """
    keys = list(keys)
    adj = cut_lineage(_both_ways(edges, keys))
    frontier = cut_lineage(
        sources.select(*keys, "source", F.col("source").alias("node"), F.lit(0).alias("hops")).distinct())
    pieces, last = [frontier], frontier.limit(0)
    hop = 0
    while True:
        hop += 1
        step = frontier.join(adj.withColumnRenamed("src", "node"), [*keys, "node"]) \
            .select(*keys, "source", F.col("dst").alias("node")).distinct()
        new = cut_lineage(step.join(frontier.unionByName(last), [*keys, "source", "node"], "left_anti")
                          .select(*keys, "source", "node", F.lit(hop).alias("hops")))
        if new.isEmpty():
            break
        # Every piece is a checkpoint, so the union holds no recomputable lineage.
        pieces.append(new)
        last, frontier = frontier, new
    return reduce(DataFrame.unionByName, pieces).where(F.col("hops") > 0)


def splitting_nodes(edges: Iterable[tuple[str, str]]) -> list[tuple[str, int, int]]:
    """(node, parts, cut_off) for each node of one graph without which its component falls apart.

    One depth-first walk notes the earliest node that each subtree has an edge to.  A subtree whose edges reach no
    further back than its parent is cut off when the parent is lost.
    """
    near = defaultdict(list)
    for a, b in edges:
        near[a].append(b)
        near[b].append(a)
    found, order, reach, size = [], {}, {}, {}
    for root in near:
        if root in order:
            continue
        below, walk = defaultdict(list), [(root, None)]
        pending = {}
        while walk:
            node, parent = walk[-1]
            if node not in order:
                order[node] = reach[node] = len(order)
                size[node], pending[node] = 1, iter(near[node])
            step = next(pending[node], None)
            if step is None:
                walk.pop()
                if parent is not None:
                    reach[parent] = min(reach[parent], reach[node])
                    size[parent] += size[node]
                    if reach[node] >= order[parent]:
                        below[parent].append(size[node])
            elif step not in order:
                walk.append((step, node))
            elif step != parent:
                reach[node] = min(reach[node], order[step])
        others = size[root] - 1
        for node, parts in below.items():
            if above := others - sum(parts):
                parts.append(above)
            if len(parts) > 1:
                found.append((node, len(parts), others - max(parts)))
    return found


def cut_points(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Nodes whose loss splits their component, in every graph: ``keys`` + node, parts, cut_off.

    ``edges`` has ``keys`` + src, dst (undirected).  ``parts`` counts the components that remain of the node's own,
    and ``cut_off`` the nodes outside the largest.  Each graph is walked by one task, so it must be of bounded
    size, as one that was read from a document is.
    """
    keys = list(keys)

    def walk(key: tuple, graph: pd.DataFrame) -> pd.DataFrame:
        rows = splitting_nodes(zip(graph["src"], graph["dst"]))
        return pd.DataFrame([(*key, *row) for row in rows], columns=[*keys, "node", "parts", "cut_off"])

    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in edges.select(*keys).schema)
    return edges.select(*keys, "src", "dst").where(F.col("src") != F.col("dst")).distinct().groupBy(*keys).applyInPandas(
        walk, f"{names}, node string, parts long, cut_off long")
