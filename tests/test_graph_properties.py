"""Property tests on random small graphs against brute-force Python versions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from huegraph.operators import components as C
from huegraph.operators import graph as G
from huegraph.operators import propagation as P

ADJ_SCHEMA = "vertex_id long, neighbors array<bigint>"

lines = st.lists(
    st.tuples(st.integers(-3, 12),
              st.one_of(st.none(), st.lists(st.one_of(st.integers(-3, 14), st.none()), max_size=4))),
    min_size=1, max_size=12)


def _five_round_labels(rows, rounds=5):
    declared = {v for v, _ in rows}
    edges = {(v, n) for v, ns in rows for n in (ns or []) if n is not None and n != v}
    vertices = declared | {n for v, ns in rows for n in (ns or []) if n is not None}
    label = {v: (v if v in declared else None) for v in vertices}
    for _ in range(rounds):
        nxt = dict(label)
        for src, dst in edges:
            if label[src] is not None and (nxt[dst] is None or label[src] < nxt[dst]):
                nxt[dst] = label[src]
        label = nxt
    return label


def _union_find(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v, ns in rows:
        find(v)
        for n in ns or []:
            if n is not None:
                ra, rb = find(v), find(n)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=lines)
def test_five_rounds_and_components_match_brute_force(spark, rows):
    adj = spark.createDataFrame(rows, ADJ_SCHEMA)
    labels = {r.id: r.component for r in P.propagate_labels(adj, rounds=5).collect()}
    assert labels == _five_round_labels(rows)
    components = C.connected_components(G.all_vertices(adj), G.undirected_edges(adj))
    assert {r.id: r.component for r in components.collect()} == _union_find(rows)
