"""Graph jobs against brute-force walks in plain Python."""

import re

import pytest
from vellum.operators.graphs import connected_components, resolve_chains


def walk(links):
    """Brute force: follow links from every node, stopping at an end or a revisit."""
    out = {}
    for start in links:
        path, seen, node = [start], {start}, start
        while True:
            nxt = links[node]
            if nxt is None:
                out[start] = (node, len(path) - 1, False, len(path) - 1)
                break
            if nxt in seen:
                cycle = path[path.index(nxt):]
                least = min(cycle)
                # Links from the start to the cycle's least node.
                depth = path.index(least)
                out[start] = (least, len(path), True, depth)
                break
            path.append(nxt)
            seen.add(nxt)
            node = nxt
    return out


def components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        if u != v:
            a, b = find(u), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g}


def normal(name):
    return re.sub(" {2,}", " ", name.strip(" ")).lower()


def run_chains(spark, links):
    df = spark.createDataFrame(list(links.items()), "node bigint, nxt bigint")
    return {r.node: (r.final, r.hops, r.cyclic, r.depth) for r in resolve_chains(spark, df).collect()}


def test_chains_with_tails_cycles_and_self_links(spark):
    links = {
        1: 2, 2: 3, 3: None,  # a plain chain
        10: 11, 11: 12, 12: 10,  # a cycle of three
        20: 21, 21: 11,  # a tail into that cycle
        30: 30,  # a cycle of one
        31: 30,
        40: 41, 41: 40, 42: 40,  # a cycle of two with a tail
        50: None,
    }
    assert run_chains(spark, links) == walk(links)


def test_long_chain_and_long_cycle(spark):
    links = {i: i + 1 for i in range(1, 300)}
    links[300] = None
    links.update({1000 + i: 1000 + (i + 1) % 257 for i in range(257)})
    links.update({2000 + i: 2000 + i + 1 for i in range(40)})
    links[2040] = 1100
    assert run_chains(spark, links) == walk(links)


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (5, 4), (7, 7), (9, 8), (8, 1), (20, 21), (22, 21), (30, 31), (31, 30)]
    edges += [(100 + i, 101 + i) for i in range(50)]
    edges += [(500, 600 + i) for i in range(30)]
    df = spark.createDataFrame(edges, "u bigint, v bigint")
    got = {r.node: (r.component, r.size) for r in connected_components(spark, df).collect()}
    assert got == components(edges)


def _links_from_published(published):
    keys = {(r.drawing_number, r.revision) for r in published}
    links = {}
    for r in published:
        nxt = None
        s = r.superseded_by
        if s is not None and s.strip(" ") and ":" in s:
            i = s.rindex(":")
            target = (s[:i], s[i + 1:])
            nxt = target if target in keys else None
        links[(r.drawing_number, r.revision)] = nxt
    return links
