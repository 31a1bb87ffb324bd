"""Connected components against a brute-force union-find, including odd inputs."""

from __future__ import annotations

import os
import random

from quarry.operators.components import connected_components
from quarry.plans import transit


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_random_graphs(spark):
    rng = random.Random(7)
    nodes = [f"s{i:03d}" for i in range(200)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    # A long path and a self-loop and a repeated edge.
    edges += [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(60)] + [("s001", "s001"), ("s002", "s003"), ("s003", "s002")]
    all_nodes = sorted(set(nodes) | {x for e in edges for x in e} | {"lonely"})
    e_df = spark.createDataFrame(edges, "a string, b string")
    n_df = spark.createDataFrame([(n,) for n in all_nodes], "node string")
    got = {r.node: r.component for r in connected_components(e_df, n_df).collect()}
    assert got == _union_find(edges, all_nodes)


def test_stop_network_matches_union_find(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "feed_entities.parquet"))
    got = {r.stop_id: r.component for r in transit.stop_network_components(feed).collect()}
    edges, nodes = [], set()
    for r in transit.trip_update_rows(feed).select("stop_time_update").collect():
        ids = [u.stop_id for u in (r.stop_time_update or [])]
        nodes.update(i for i in ids if i is not None)
        edges.extend((a, b) for a, b in zip(ids, ids[1:]) if a is not None and b is not None)
    assert got == _union_find(edges, sorted(nodes))


def test_leaf_between_two_centres_joins_them(spark):
    edges = [("a", "d"), ("d", "c"), ("c", "e"), ("e", "b")]
    nodes = list("abcde")
    got = connected_components(spark.createDataFrame(edges, "a string, b string"), spark.createDataFrame([(n,) for n in nodes], "node string"))
    assert sorted(map(tuple, got.collect())) == [(n, "a") for n in nodes]
