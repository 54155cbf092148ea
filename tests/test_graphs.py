"""Connected components against a union-find over the same links, computed in Python."""

from __future__ import annotations

import os

import duckdb
import pytest


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)

    def groups(self, nodes):
        members = {}
        for n in nodes:
            members.setdefault(self.find(n), []).append(n)
        out = {}
        for m in members.values():
            for n in m:
                out[n] = (min(m), len(m))
        return out


def test_components_on_a_long_chain_and_isolated_nodes(spark):
    from sendwatch.operators.components import components, with_sizes

    # A made-up chain n00 - n01 - ... - n63 through hubs, plus an isolated node.
    names = [f"n{i:02d}" for i in range(64)]
    links = [(names[i], f"h{i}") for i in range(63)] + [(names[i + 1], f"h{i}") for i in range(63)]
    nodes = spark.createDataFrame([(n,) for n in names + ["zz"]], "node string")
    got = {r.node: (r.label, r.size) for r in with_sizes(components(nodes, spark.createDataFrame(links, "node string, hub string"))).collect()}
    assert got == {**{n: ("n00", 64) for n in names}, "zz": ("zz", 1)}


def test_components_with_a_hot_hub(spark):
    from sendwatch.operators.components import components, with_sizes

    # Made-up graph: one hub joins 3000 nodes, small pairs join the rest, one node is alone.
    hot = [(f"a{i:04d}", "hot") for i in range(3000)]
    pairs = [(f"b{i:04d}", f"p{i // 2}") for i in range(200)]
    bridge = [("a2999", "bridge"), ("b0199", "bridge")]
    links = hot + pairs + bridge
    nodes = sorted({n for n, _ in links} | {"zz"})
    uf = UnionFind()
    for node, hub in links:
        uf.union(("n", node), ("h", hub))
    want = {}
    groups = {}
    for n in nodes:
        groups.setdefault(uf.find(("n", n)), []).append(n)
    for members in groups.values():
        for n in members:
            want[n] = (min(members), len(members))
    df = with_sizes(components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(links, "node string, hub string")))
    assert {r.node: (r.label, r.size) for r in df.collect()} == want
