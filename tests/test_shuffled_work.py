"""Jobs keep what they shuffle, store and hold in memory in proportion to their input."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from huegraph.operators import components as C
from huegraph.operators import learning as L
from huegraph.operators import pixels as PX
from huegraph.operators import zoom
from huegraph.plans import graphs

AT = datetime(2026, 1, 1, tzinfo=timezone.utc)
PIXELS = "image_id long, row_no int, col_no int, red int, green int, blue int, ingested_at timestamp"


def plan_of(df) -> tuple[str, str]:
    """The plan before and after its shuffles are added."""
    return df._jdf.queryExecution().sparkPlan().toString(), df._jdf.queryExecution().executedPlan().toString()


def test_zoom_levels_shuffle_pixels_once(spark):
    pixels = spark.createDataFrame([(1, r, c, r, c, None, AT) for r in range(20) for c in range(3)], PIXELS)
    images = spark.createDataFrame([(1, 3, 18)], "image_id long, width int, height int")
    first = zoom.next_level(zoom.framed_positions(PX.current_pixels(zoom.in_blocks(pixels), keep=zoom.BLOCK), images), 1)
    of_pixels = plan_of(first)[1].split("BroadcastExchange")[0]
    assert of_pixels.count("Exchange hashpartitioning") == 1
    cells = {(r.cell_row, r.cell_col): (r.red_sum, r.green_n, r.blue_n) for r in first.collect()}
    assert len(cells) == 18 and cells[0, 0] == (2, 4, 0) and cells[8, 1] == (33, 2, 0)


def test_pixel_quality_holds_one_row_per_position(spark):
    rows = [(1, 0, 0, 1, 1, 1), (1, 0, 0, 1, 1, 1), (1, 0, 1, None, 1, 1), (1, 0, 1, 2, 1, 1), (1, 0, 2, None, 300, 1), (1, 0, 2, None, 300, 1), (1, 0, 3, 1, 2, 3), (1, 0, 3, 1, -2, 3)]
    quality = PX.pixel_quality_by_image(spark.createDataFrame([(*r, AT) for r in rows], PIXELS))
    assert plan_of(quality)[0].count("HashAggregate") == 4
    assert [tuple(r) for r in quality.collect()] == [(1, 8, 3, 3, 2)]


def test_image_features_gather_only_bins_in_use(spark):
    pixels = spark.createDataFrame([(1, 0, 0, 0, 5, 999, AT), (1, 0, 1, 255, 5, None, AT), (2, 0, 0, None, None, 0, AT)], PIXELS)
    features = L.histogram_features(pixels)
    assert "Union" not in plan_of(features)[0]
    found = {r.image_id: {i: v for i, v in enumerate(r.features) if v} | {"size": len(r.features)} for r in features.collect()}
    assert found == {1: {0: 0.5, 255: 0.5, 257 + 5: 1.0, 2 * 257 + 256: 1.0, "size": 771}, 2: {2 * 257: 1.0, "size": 771}}


def test_image_features_count_neighbouring_bins_in_one_row(spark):
    pixels = spark.createDataFrame([(1, 0, c, c, 15 + c % 2, 255, AT) for c in range(32)], PIXELS)
    features = L.histogram_features(pixels)
    assert plan_of(features)[1].count("Exchange hashpartitioning") == 2
    assert list(features.first().features) == [1 / 32] * 32 + [0] * (225 + 15) + [0.5, 0.5] + [0] * (240 + 255) + [1, 0]


def _graph(spark, pairs):
    edges = spark.createDataFrame(pairs, "a long, b long")
    return edges, edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()


def test_contraction_counts_neighbours_only_once(spark, monkeypatch):
    survey, calls = C._survey, []
    monkeypatch.setattr(C, "_survey", lambda *a: calls.append(1) or survey(*a))
    pairs, vertices = _graph(spark, [(1, 2), (2, 3), (7, 9)])
    assert sorted(map(tuple, C.connected_components(vertices, pairs).collect())) == [(1, 1), (2, 1), (3, 1), (7, 7), (9, 7)]
    assert len(calls) == 1


def test_contraction_of_long_ids_shuffles_no_hashes_and_sorts_nothing(spark):
    pairs, _ = _graph(spark, [(1, 2), (2, 3), (7, 9)])
    picks = C._picks(pairs, 0)
    assert "SortAggregate" not in plan_of(picks)[0] and "Sort " not in plan_of(picks)[1]
    found = {r.id: (r.into, r.n) for r in picks.collect()}
    assert {v: n for v, (_, n) in found.items()} == {1: 1, 2: 2, 3: 1, 7: 1, 9: 1}
    assert found[7][0] == found[9][0] in (7, 9) and all(found[v][0] in near for v, near in {1: (1, 2), 2: (1, 2, 3), 3: (2, 3)}.items())


def test_edges_are_made_distinct_once_for_all_steps(spark):
    adjacency = spark.createDataFrame([(1, [2, 2, 3]), (2, [1]), (5, None)], "vertex_id long, neighbors array<long>")
    labels, pairs = graphs._components(adjacency)
    assert "Aggregate" not in plan_of(pairs)[0]
    assert sorted(map(tuple, C.component_edge_counts(labels, pairs).collect())) == [(1, 3, 2), (5, 1, 0)]


def test_hop_search_stores_each_distance_once(spark, monkeypatch, tmp_path):
    """Every vertex has two or more children, so none is skipped as part of a chain."""
    monkeypatch.setattr(C, "new_run_dir", lambda *_: str(tmp_path / "hops"))
    pairs, vertices = _graph(spark, [(v, child) for v in range(1, 16) for child in (2 * v, 2 * v + 1)] + [(1, 32)])
    hops = C.hop_distances(vertices.withColumn("component", F.lit(1).cast("bigint")), pairs)
    assert {r.id: r.hops for r in hops.collect()} == {v: v.bit_length() - 1 for v in range(1, 32)} | {32: 1}
    assert spark.read.parquet(str(tmp_path / "hops")).count() == 32


def test_chains_that_ended_are_not_stored_again(spark, monkeypatch, tmp_path):
    """A path of 9 vertices and 20 of 3, each with its smallest vertex at one end."""
    monkeypatch.setattr(C, "new_run_dir", lambda *_: str(tmp_path / "hops"))
    starts = {0: 9} | {100 * k: 3 for k in range(1, 21)}
    pairs, _ = _graph(spark, [(v + i, v + i + 1) for v, n in starts.items() for i in range(n - 1)])
    labels = spark.createDataFrame([(v + i, v) for v, n in starts.items() for i in range(n)], "id long, component long")
    assert {r.id: r.hops for r in C.hop_distances(labels, pairs).collect()} == {v + i: i for v, n in starts.items() for i in range(n)}
    stored = {r["round"]: r["count"] for r in spark.read.parquet(str(tmp_path / "hops-chains")).groupBy("round").count().collect()}
    assert stored == {0: 2 * (7 + 20), 1: 12, 2: 10, 3: 6}
