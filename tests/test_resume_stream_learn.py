"""Resumable state, multi-batch streams with restarts, approximations and learning quality."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from huegraph.operators import learning as L
from huegraph.operators import pixels as PX
from huegraph.operators import propagation as P
from huegraph.plans import histograms, learning_jobs, reports, upserts
from huegraph.sources import storage
from huegraph.sources.tables import read_adjacency, read_edge_log, read_images, read_pixels
from huegraph.streaming import jobs as stream_jobs

from .conftest import assert_same, oracle, rows_of


def test_propagation_resumes_from_last_complete_round(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    adj = read_adjacency(spark, tables)
    whole = rows_of(P.propagate_labels(adj, rounds=5, snapshot_dir=f"{scratch}/a").select("id", "component").collect())
    P.propagate_labels(adj, rounds=2, snapshot_dir=f"{scratch}/b")
    # A folder left by a write that stopped half way must be ignored.
    os.makedirs(f"{scratch}/b/round=0003.tmp-dead", exist_ok=True)
    resumed = P.propagate_labels(adj, rounds=5, snapshot_dir=f"{scratch}/b").select("id", "component")
    assert rows_of(resumed.collect()) == whole
    assert P.last_complete_round(spark, f"{scratch}/b") == 5


def test_rounds_of_another_graph_are_refused(spark, tmp_path):
    graph = lambda rows: spark.createDataFrame(rows, "vertex_id long, neighbors array<long>")
    first = [(1, [2]), (2, [3]), (3, [])]
    P.propagate_labels(graph(first), rounds=1, snapshot_dir=str(tmp_path / "rounds"))
    # The same edges in another order go on; another edge or another declared vertex doesn't.
    assert P.propagate_labels(graph(first[::-1]), rounds=2, snapshot_dir=str(tmp_path / "rounds")).count() == 3
    for other in ([(1, [3]), (2, [3]), (3, [])], [*first, (4, [])]):
        with pytest.raises(P.OtherGraph):
            P.propagate_labels(graph(other), rounds=2, snapshot_dir=str(tmp_path / "rounds"))


def test_edge_log_applies_in_two_steps(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    adj, log = read_adjacency(spark, tables), read_edge_log(spark, tables)
    middle = log.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    applier = reports.EdgeLogApplier(spark, f"{scratch}/versions")
    applier.apply(adj, log, until=middle)
    first_mark = applier.last_applied()
    applier.apply(adj, log)
    again = applier.apply(adj, log)
    assert applier.last_applied() != first_mark
    assert_same(again, oracle(tables, reports.APPLY_EDGE_LOG_TO_ADJACENCY_SQL))


def test_upsert_store_ignores_reapplied_batches(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    pixels = read_pixels(spark, tables)
    days = upserts.ingest_days(pixels)
    store = upserts.ImageHistogramStore(spark, f"{scratch}/store")
    for day in days[:3]:
        assert store.apply_batch(upserts.rows_ingested_on(pixels, day), day)
    assert not store.apply_batch(upserts.rows_ingested_on(pixels, days[1]), days[1])
    resumed = upserts.upsert_image_histograms(spark, tables, root=f"{scratch}/store")
    assert_same(resumed, oracle(tables, upserts.UPSERT_IMAGE_HISTOGRAMS_SQL))


def test_image_histogram_store_merges_batches_by_arrival(spark, scratch):
    schema = "image_id long, row_no int, col_no int, red int, green int, blue int, captured_at timestamp, ingested_at timestamp"
    at = lambda day, second: datetime(2026, 1, day, 0, 0, second)
    rows = [(1, 0, k, k, 7, None, at(1, 0), at(1, k)) for k in range(10)] + [(1, 0, 0, 99, 7, 7, at(1, 0), at(2, 0)), (2, 0, 0, 5, 5, 5, at(1, 0), at(2, 1))]

    def load(chosen):
        folder = tempfile.mkdtemp(dir=scratch)
        spark.createDataFrame(chosen, schema).write.parquet(f"{folder}/pixels.parquet")
        return folder

    def stored(chosen, root=f"{scratch}/store"):
        return sorted(tuple(r) for r in upserts.upsert_image_histograms(spark, load(chosen), root).collect())

    stored(rows[:3])
    whole = stored(rows[:10])
    assert sum(n for *_, n in whole) == 20  # the first day came in two parts and counts fully
    after = stored(rows)
    assert (1, 1, 0, 1) not in after and (1, 1, 99, 1) in after and (1, 2, 7, 10) in after
    assert stored(rows) == after == stored(rows, f"{scratch}/other")
    store = upserts.ImageHistogramStore(spark, f"{scratch}/store")
    store.apply_batch(spark.createDataFrame(rows[:10], schema), 20454, 10)  # an older day once more
    assert sorted(tuple(r) for r in store.table().collect()) == after


def test_image_histogram_store_reads_its_positions_once_for_all_days(spark, tmp_path, monkeypatch):
    """However many days are due, positions are compared once; a stopped run keeps the days that it had applied."""
    at = lambda day, second=0: datetime(2026, 1, day, 0, 0, second, tzinfo=timezone.utc)
    schema = "image_id long, row_no int, col_no int, red int, green int, blue int, captured_at timestamp, ingested_at timestamp"
    rows = [(1, 0, 0, day, 7, None, at(1), at(day, second)) for day in range(1, 9) for second in (0, 0, 5)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/pixels.parquet")
    news, annotate, calls, moves = upserts._news, storage.VersionedTable.annotate, [], []

    def stopped(table, meta):
        if len(moves) == 3:
            raise KeyboardInterrupt
        moves.append(meta)
        annotate(table, meta)

    monkeypatch.setattr(upserts, "_news", lambda *a: calls.append(1) or news(*a))
    monkeypatch.setattr(storage.VersionedTable, "annotate", stopped)
    with pytest.raises(KeyboardInterrupt):
        upserts.upsert_image_histograms(spark, str(tmp_path), f"{tmp_path}/store")
    store = upserts.ImageHistogramStore(spark, f"{tmp_path}/store")
    assert len(store.applied_days()) == 3 and sorted(map(tuple, store.table().collect())) == [(1, 1, 3, 1), (1, 2, 7, 1)]
    monkeypatch.setattr(storage.VersionedTable, "annotate", annotate)
    resumed = upserts.upsert_image_histograms(spark, str(tmp_path), f"{tmp_path}/store")
    assert sorted(map(tuple, resumed.collect())) == [(1, 1, 8, 1), (1, 2, 7, 1)]
    assert len(store.applied_days()) == 8 and len(calls) == 2


def _split_by_day(spark, tables, name, column, out):
    """Copy one table into files holding consecutive UTC days of ``column``, delivered in that order.

    A file stream picks files up by modification time, so the files get
    increasing times to arrive in the order of ``column``.
    """
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    day = F.floor(F.unix_seconds(column) / 86400)
    target = f"{out}/{name}.parquet"
    df.withColumn("_d", day).repartitionByRange(32, "_d").sortWithinPartitions(column).drop("_d") \
        .write.parquet(target)
    parts = sorted(f for f in os.listdir(target) if f.startswith("part-"))
    for i, part in enumerate(parts):
        os.utime(f"{target}/{part}", (1_700_000_000 + i, 1_700_000_000 + i))


def test_streams_match_batch_results_across_batches_and_restarts(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    streamed = f"{scratch}/tables"
    _split_by_day(spark, tables, "pixels", "ingested_at", streamed)
    _split_by_day(spark, tables, "edge_log", "arrived_at", streamed)
    spark.read.parquet(f"{tables}/adjacency.parquet").write.parquet(f"{streamed}/adjacency.parquet")

    root = f"{scratch}/hourly"
    first = stream_jobs.streaming_hourly_histogram(spark, streamed, root=root, max_files_per_trigger=2)
    assert_same(first, oracle(tables, stream_jobs.STREAMING_HOURLY_HISTOGRAM_SQL))
    assert len(storage.list_names(spark, f"{root}/partials")) > 1
    again = stream_jobs.streaming_hourly_histogram(spark, streamed, root=root, max_files_per_trigger=2)
    assert_same(again, oracle(tables, stream_jobs.STREAMING_HOURLY_HISTOGRAM_SQL))
    late = stream_jobs.hourly_late_rows(spark, root).agg(F.sum("n_late_rows")).first()[0] or 0
    on_time = first.agg(F.sum("n_pixels")).first()[0]
    counted = read_pixels(spark, tables).select(
        F.count("red") + F.count("green") + F.count("blue")).first()[0]
    assert on_time <= counted and late >= 0

    daily = stream_jobs.streaming_edge_changes_windowed(spark, streamed, root=f"{scratch}/daily",
                                                        max_files_per_trigger=3)
    assert_same(daily, oracle(tables, stream_jobs.STREAMING_EDGE_CHANGES_WINDOWED_SQL))

    live_root = f"{scratch}/live"
    live = stream_jobs.streaming_component_sizes_adds_only(spark, streamed, root=live_root,
                                                           max_files_per_trigger=20)
    want = oracle(tables, stream_jobs.STREAMING_COMPONENT_SIZES_ADDS_ONLY_SQL)
    assert_same(live, want)
    assert_same(stream_jobs.streaming_component_sizes_adds_only(spark, streamed, root=live_root,
                                                                max_files_per_trigger=20), want)
    removals = stream_jobs.removal_counts(spark, live_root).agg(F.sum("n_removals")).first()[0]
    expected = read_edge_log(spark, tables).dropDuplicates(["event_id"]).where(
        F.lower(F.trim("op")) == "remove").count()
    assert removals == expected


def test_approximations_within_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    pixels = read_pixels(spark, tables)
    exact = {r.image_id: r.n_colors for r in PX.distinct_colors(pixels).collect()}
    approx = {r.image_id: r.n_colors_estimate for r in PX.distinct_colors_approx(pixels).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    quantiles = histograms.channel_quantiles_approx(spark, tables).collect()
    values = {name: sorted(r[0] for r in pixels.select(name).where(F.col(name).isNotNull()).collect())
              for name in ("red", "green", "blue")}
    for row in quantiles:
        vals = values[("red", "green", "blue")[row.channel - 1]]
        n = len(vals)
        below = sum(1 for v in vals if v < row.value)
        at_or_below = sum(1 for v in vals if v <= row.value)
        assert row.value in vals
        assert below < (row.q + 0.01) * n and at_or_below >= (row.q - 0.01) * n


def test_heavy_hitters_bounds(spark):
    # Made-up pixels: one colour holds 10%, one 0.3%, the rest are spread thin.
    rows = [(1, i, 0, 10, 20, 30) for i in range(100)] + [(1, i, 1, 40, 50, 60) for i in range(3)] + \
           [(2, i, j, i % 7, j % 11, (i * j) % 13) for i in range(30) for j in range(30)]
    pixels = spark.createDataFrame(rows, "image_id long, row_no int, col_no int, red int, green int, blue int")
    found = {(r.red, r.green, r.blue): r.share_estimate for r in PX.heavy_hitter_colors(pixels).collect()}
    total = len(rows)
    assert abs(found[(10, 20, 30)] - 100 / total) < 0.0005
    assert (40, 50, 60) not in found


def test_scene_classifier_holds_out(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    images, pixels = read_images(spark, tables), read_pixels(spark, tables)
    features = L.histogram_features(pixels).cache()
    labelled = L.scene_training_set(images, features)
    model = L.train_scene_model(labelled.where(F.col("image_id") % 5 != 0))
    held = labelled.where(F.col("image_id") % 5 == 0)
    predicted = L.predict_scenes(model, held.select("image_id", "features"))
    truth = images.select("image_id", F.col("scene").alias("truth"))
    accuracy = predicted.join(truth, "image_id").agg(
        F.avg((F.col("scene") == F.col("truth")).cast("double"))).first()[0]
    assert accuracy >= 0.9
    out = L.scene_labels_for_unlabelled(images, pixels)
    unlabelled_with_pixels = images.where(F.col("scene").isNull()).join(
        pixels.select("image_id").distinct(), "image_id", "left_semi").count()
    assert out.count() == unlabelled_with_pixels
    assert {r.scene for r in out.collect()} <= set(L.SCENES)


def test_palette_maps_to_nearest_centre(spark, data_dir):
    pixels = read_pixels(spark, f"{data_dir}/sf0.001")
    palette, mapped = L.quantise_palette(pixels, k=4, iterations=3)
    centres = {}
    for r in palette.collect():
        centres.setdefault(r.image_id, []).append((r.p_red, r.p_green, r.p_blue))
    assert all(len(c) <= 4 for c in centres.values())
    rows = mapped.where(F.col("palette_index").isNotNull()).limit(500).collect()
    assert rows
    for r in rows:
        d = [(r.red - c[0]) ** 2 + (r.green - c[1]) ** 2 + (r.blue - c[2]) ** 2 for c in centres[r.image_id]]
        mine = (r.red - r.p_red) ** 2 + (r.green - r.p_green) ** 2 + (r.blue - r.p_blue) ** 2
        # Centres are rounded for output, so allow the rounding slack.
        assert mine <= min(d) + 3 * 255
    assert mapped.count() == pixels.count()


def test_palette_shuffles_no_pixel_rows(spark):
    rows = [(1, 0, i, v, v, v) for i, v in enumerate([10, 10, 12, 200, 200, 205])] + [(1, 1, 0, None, 5, 5), (2, 0, 0, 7, 8, 9)]
    pixels = spark.createDataFrame(rows, "image_id long, row_no int, col_no int, red int, green int, blue int")
    palette, mapped = L.quantise_palette(pixels, k=2, iterations=3)
    assert "Exchange hashpartitioning" not in mapped._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in palette.collect()) == [(1, 0, 11, 11, 11, 3), (1, 1, 202, 202, 202, 3), (2, 0, 7, 8, 9, 1)]
    found = {(r.image_id, r.row_no, r.col_no): (r.palette_index, r.p_red) for r in mapped.collect()}
    assert found == {(1, 0, 0): (0, 11), (1, 0, 1): (0, 11), (1, 0, 2): (0, 11), (1, 0, 3): (1, 202), (1, 0, 4): (1, 202),
                     (1, 0, 5): (1, 202), (1, 1, 0): (None, None), (2, 0, 0): (0, 7)}


def test_clusters_cover_images(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    out = learning_jobs.image_clusters_by_histogram(spark, tables, k=3)
    n_images = read_pixels(spark, tables).select("image_id").distinct().count()
    assert out.count() == n_images
    assert {r.cluster for r in out.collect()} <= {0, 1, 2}
