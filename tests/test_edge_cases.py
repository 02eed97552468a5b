"""Edge cases of parsing, histograms and five-round propagation on small hand-made inputs."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from huegraph.operators import components as C
from huegraph.operators import graph as G
from huegraph.operators import histogram as H
from huegraph.operators import propagation as P


def _lines(spark, lines):
    rows = [(i, "f.txt", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def _five_round_sizes(adj, undeclared="keep"):
    labels = P.propagate_labels(adj, undeclared=undeclared)
    return sorted(tuple(r) for r in P.component_sizes(labels).collect())


def _cc_sizes(adj):
    labels = C.connected_components(G.all_vertices(adj), G.undirected_edges(adj))
    return sorted(tuple(r) for r in C.component_sizes(labels).collect())


GRAPH_CASES = [
    ("long path", ["0,1", "1,0,2", "2,1,3", "3,2,4", "4,3,5", "5,4,6", "6,5,7", "7,6"],
     [(0, 6), (1, 1), (2, 1)], [(0, 8)]),
    ("one-way edge", ["2,1", "1,1"], [(1, 1), (2, 1)], [(1, 2)]),
    ("undeclared neighbour", ["5,2"], [(5, 2)], [(2, 2)]),
    ("no neighbours", ["7", "1,2", "2,1"], [(1, 2), (7, 1)], [(1, 2), (7, 1)]),
    ("vertex on two lines", ["1,2", "1,3", "2,1", "3,1"], [(1, 3)], [(1, 3)]),
    ("self-loop, repeat, trailing comma", ["4,4,6,6,", "6,4"], [(4, 2)], [(4, 2)]),
    ("negative and 64-bit ids", ["-3,9000000000", "9000000000,-3"], [(-3, 2)], [(-3, 2)]),
]


def test_null_list_and_null_elements(spark):
    adj = spark.createDataFrame([(1, None), (2, [3, None]), (3, [])], "vertex_id long, neighbors array<bigint>")
    assert _five_round_sizes(adj) == [(1, 1), (2, 2)]
    assert sorted(tuple(r) for r in G.adjacency_to_edges(adj).collect()) == [(2, 3)]


# Made-up raw text lines for the parser, including deliberately broken ones.
PIXEL_CASES = [
    ("1,2", "too_few_fields", (1, 2, None)),
    ("", "blank", (None, None, None)),
    ("   ", "blank", (None, None, None)),
    ("1,x,3", "not_integer", (1, None, 3)),
    ("1,2,3,4", None, (1, 2, 3)),
    ("-1,300,0", None, (-1, 300, 0)),
    ("40000,0,0", "out_of_range", (40000, 0, 0)),
    ("1, 5,3", None, (1, 5, 3)),
    ("5.7,0,0", "not_integer", (None, 0, 0)),
    ("+5,0,0", None, (5, 0, 0)),
    ("1,2,3\r", None, (1, 2, 3)),
    ("１,2,3", "not_integer", (None, 2, 3)),
    ("3,,9", "not_integer", (3, None, 9)),
    ("red,green,blue", "not_integer", (None, None, None)),
    ("99999999999,0,0", "out_of_range", (None, 0, 0)),
]


# Made-up adjacency text lines, including malformed ones.
ADJ_CASES = [
    (" 1, 2 ,3,", (1, [2, 3])),
    ("7", (7, [])),
    ("-4,5\r", (-4, [5])),
    ("", "blank"),
    ("# comment", "invalid"),
    ("1,n/a", "invalid"),
    ("1,0x1F", "invalid"),
    ("1,12e3", "invalid"),
    ("1,18446744073709551615", "invalid"),
    ("1,,2", "invalid"),
]


def test_channel_sums_to_non_null_count(spark, data_dir):
    pixels = spark.read.parquet(f"{data_dir}/sf0.001/pixels.parquet")
    sums = {r.channel: r.total for r in H.color_histogram(pixels).groupBy("channel")
            .agg(F.sum("n_pixels").alias("total")).collect()}
    counts = pixels.agg(*[F.count(c).alias(c) for c in ("red", "green", "blue")]).first()
    assert (sums[1], sums[2], sums[3]) == (counts.red, counts.green, counts.blue)


def test_flatten_undoes_nest(spark, data_dir):
    hist = H.color_histogram(spark.read.parquet(f"{data_dir}/sf0.001/pixels.parquet"))
    again = H.flatten_histogram(H.nest_histogram(hist))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, hist.collect()), key=repr)


def test_merge_never_wraps(spark):
    parts = spark.createDataFrame([(1, 5, 2_000_000_000), (1, 5, 2_000_000_000)],
                                  "channel int, intensity int, n_pixels bigint")
    assert H.merge_histograms(parts).first().n_pixels == 4_000_000_000


def test_any_split_merges_to_whole(spark, data_dir):
    pixels = spark.read.parquet(f"{data_dir}/sf0.001/pixels.parquet")
    whole = sorted(map(tuple, H.color_histogram(pixels).collect()), key=repr)
    shards = pixels.withColumn("shard", F.col("row_no") % 3)
    merged = H.merge_histograms(H.partial_histograms(shards, by=("shard",)))
    assert sorted(map(tuple, merged.collect()), key=repr) == whole


def test_histogram_plan_scans_once_without_python(spark, data_dir):
    hist = H.color_histogram(spark.read.parquet(f"{data_dir}/sf0.001/pixels.parquet"))
    plan = hist._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def _python_hops(pairs):
    adj = collections.defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    out = {}
    for start in sorted(adj):
        if start in out:
            continue
        dist = {start: 0}
        queue = collections.deque([start])
        while queue:
            u = queue.popleft()
            for w in adj[u]:
                if w not in dist:
                    dist[w] = dist[u] + 1
                    queue.append(w)
        for v, d in dist.items():
            out[v] = (start, d)
    return out


def test_hop_distances_equal_breadth_first_search(spark):
    # Chains, a star, cycles with and without other links, and a random graph with chains hanging from it.
    rng = random.Random(3)
    pairs = {(i, i + 1) for i in range(10)} | {(20, 21), (20, 22), (30, 31), (31, 32), (32, 33), (30, 33), (50, 51)}
    pairs |= {(200 + i, 201 + i) for i in range(60)} | {(200, 230), (210, 260)}
    pairs |= {tuple(sorted(rng.sample(range(300, 360), 2))) for _ in range(70)} | {(310 + 10 * k, 1000 + 100 * k) for k in range(5)}
    pairs |= {(1000 + 100 * k + i, 1001 + 100 * k + i) for k in range(5) for i in range(8 * k)}
    pairs_df = spark.createDataFrame(sorted(pairs), "a long, b long")
    vertices = spark.createDataFrame([(v,) for p in pairs for v in p] + [(99,)], "id long").distinct()
    labels = C.connected_components(vertices, pairs_df)
    want = _python_hops(sorted(pairs)) | {99: (99, 0)}
    found = C.hop_distances(labels, pairs_df).collect()
    assert len(found) == len(want)
    assert {r.id: (r.component, r.hops) for r in found} == want
    assert C.hop_distances(labels.limit(0), pairs_df.limit(0)).isEmpty()


def test_rows_of_a_hub_are_dealt_over_tasks(spark):
    # Vertex 1 has nine tenths of all links.
    rows = spark.range(2, 9_002).select(F.lit(1).cast("bigint").alias("u"), F.col("id").alias("v")).unionByName(
        spark.range(1_000).select((F.col("id") + 100_000).alias("u"), F.col("id").alias("v")))
    smallest = rows.groupBy("u").agg(F.min("v").alias("m"))
    hubs = [spark.range(1, 2).select(F.xxhash64("id")).first()[0]]
    assert C._survey(rows.select(F.col("u").alias("a"), F.col("v").alias("b")), 10_000)[1] == hubs
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = C.join_hubs(rows, smallest, "u", "v", hubs).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r.u, r.v, r.m) for r in joined) == sorted((r.u, r.v, 2 if r.u == 1 else r.v) for r in rows.collect())
    in_task = collections.Counter(r.task for r in joined if r.u == 1)
    assert len(in_task) == 8 and max(in_task.values()) < 9_000 / 2


def test_star_rounds_get_a_small_part_of_the_edges(spark, monkeypatch):
    given, large_star = [], C._large_star
    monkeypatch.setattr(C, "_large_star", lambda edges, hubs: given.append(edges.count()) or large_star(edges, hubs))
    path = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = C.star_edges(path.unionByName(spark.createDataFrame([(5000, 5001)], "a long, b long"))).collect()
    assert max(given) < 2000 / 4
    assert sorted((r.b, r.a) for r in roots) == [(i, 0) for i in range(1, 2001)] + [(5001, 5000)]
