"""Parent and dependency walks against a brute-force walk in plain Python."""

from __future__ import annotations

import os
import random

import pytest

from tests.compare import assert_same_rows
from tests.tables import table
from tracelens.plans import collections
from tracelens.sources import load_table


def brute_ancestry(rows):
    parent = {}
    latest = {}
    ids = set()
    for t, cid, p in rows:
        ids.add(cid)
        if p is not None:
            key = (t, p)
            if cid not in latest or key > latest[cid]:
                latest[cid] = key
    for cid, (_, p) in latest.items():
        parent[cid] = p
    out = []
    for cid in ids:
        seen, cur, depth = {cid}, cid, 0
        while parent.get(cur) in ids:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                cur, depth = None, None
                break
            seen.add(cur)
        out.append((cid, cur, depth))
    return out


def brute_dependency(rows):
    ids = {cid for cid, _ in rows}
    deps = {cid: set() for cid in ids}
    for cid, lst in rows:
        for d in lst or []:
            if d is not None and d in ids:
                deps[cid].add(d)
    memo = {}

    def depth(c, stack):
        if c in memo:
            return memo[c]
        if c in stack:
            return None
        stack.add(c)
        ds = [depth(d, stack) for d in deps[c]]
        stack.discard(c)
        val = None if any(x is None for x in ds) else (0 if not ds else 1 + max(ds))
        memo[c] = val
        return val

    return [(c, len(deps[c]), depth(c, set())) for c in ids]


def _random_graph(seed, n=60):
    """Made-up collection rows for the tests: parent links and start-after lists with cycles."""
    rnd = random.Random(seed)
    rows = []
    for cid in range(1, n + 1):
        for t in range(rnd.randint(1, 3)):
            p = rnd.choice([None, None, rnd.randint(1, n), rnd.randint(1, n + 20)])
            deps = rnd.sample(range(1, n + 10), rnd.randint(0, 2)) if rnd.random() < 0.5 else []
            rows.append((t * 10 + rnd.randint(0, 5), cid, p, deps))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs(spark, seed):
    rows = _random_graph(seed)
    ce = table(spark, "collection_events", ["time", "collection_id", "parent_collection_id",
                                            "start_after_collection_ids"], rows)
    assert_same_rows(collections.collection_ancestry_depth(ce).collect(),
                     brute_ancestry([(t, c, p) for t, c, p, _ in rows]))
    assert_same_rows(collections.collection_dependency_depth(ce).collect(),
                     brute_dependency([(c, d) for _, c, _, d in rows]))


def test_long_chain_needs_few_rounds(spark):
    n = 300
    rows = [(0, i, i - 1 if i > 1 else None, [i - 1] if i > 1 else []) for i in range(1, n + 1)]
    ce = table(spark, "collection_events", ["time", "collection_id", "parent_collection_id",
                                            "start_after_collection_ids"], rows)
    got = {r.collection_id: r for r in collections.collection_ancestry_depth(ce).collect()}
    assert got[n].root_id == 1 and got[n].depth == n - 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_samples(spark, data_root, folder):
    ce = load_table(spark, os.path.join(data_root, folder), "collection_events")
    rows = [tuple(r) for r in ce.select("time", "collection_id", "parent_collection_id",
                                        "start_after_collection_ids").collect()]
    assert_same_rows(collections.collection_ancestry_depth(ce).collect(),
                     brute_ancestry([(t, c, p) for t, c, p, _ in rows]))
    assert_same_rows(collections.collection_dependency_depth(ce).collect(),
                     brute_dependency([(c, d) for _, c, _, d in rows]))


def test_dependency_chain_and_cycle(spark):
    n = 40
    # made-up chain 1 <- 2 <- ... <- n, plus a two-node cycle 100 <-> 101 and 102 waiting on it
    rows = [(0, i, None, [i - 1] if i > 1 else []) for i in range(1, n + 1)]
    rows += [(0, 100, None, [101]), (0, 101, None, [100]), (0, 102, None, [101, 1])]
    ce = table(spark, "collection_events", ["time", "collection_id", "parent_collection_id",
                                            "start_after_collection_ids"], rows)
    got = {r.collection_id: r for r in collections.collection_dependency_depth(ce).collect()}
    assert got[n].depth == n - 1 and got[1].depth == 0 and got[n].dependency_count == 1
    assert got[100].depth is None and got[102].depth is None and got[102].dependency_count == 2


def test_long_dependency_chains_halve_every_round(spark, monkeypatch):
    from tracelens.operators import graph

    steps = []
    persist = graph._persist_round
    monkeypatch.setattr(graph, "_persist_round", lambda df: steps.append(1) or persist(df))
    n = 1000
    # made-up chain of 1,000 links, every tenth node also waiting for one further back, and a cycle
    links = [(i, i - 1) for i in range(1, n + 1)] + [(i, i - 7) for i in range(10, n + 1, 10)] + [(2000, 2001), (2001, 2000)]
    nodes = spark.createDataFrame([(i,) for i in [*range(n + 1), 2000, 2001]], "node long")
    got = {r.node: r.depth for r in graph.longest_chain(nodes, spark.createDataFrame(links, "node long, dep long")).collect()}
    assert got == {**{i: i for i in range(n + 1)}, 2000: None, 2001: None}
    plain = [(i, i - 1) for i in range(1, n + 1)]
    steps.clear()
    got = graph.longest_chain(nodes, spark.createDataFrame(plain, "node long, dep long")).where("node = 1000").first()
    assert got.depth == n and len(steps) <= 2 + 2 * 13
