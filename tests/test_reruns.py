"""Second runs, leftovers, late files and strict reading."""

import os

import pytest
from pyspark.sql import functions as F

from huegraph.plans import graphs, histograms, reports
from huegraph.sources import storage
from huegraph.streaming import jobs as stream_jobs

from .conftest import assert_same, oracle, rows_of


@pytest.fixture()
def newest_first(spark, data_dir, scratch):
    """The small tables, with the edge log in four files that a stream reads newest first."""
    tables = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{tables}/edge_log.parquet")
    log.repartitionByRange(4, "arrived_at").write.parquet(f"{scratch}/edge_log.parquet")
    parts = sorted(f for f in os.listdir(f"{scratch}/edge_log.parquet") if f.startswith("part-"))
    for i, part in enumerate(parts):
        os.utime(f"{scratch}/edge_log.parquet/{part}", (1_700_000_000 - i, 1_700_000_000 - i))
    spark.read.parquet(f"{tables}/adjacency.parquet").write.parquet(f"{scratch}/adjacency.parquet")
    return scratch, [f"{scratch}/edge_log.parquet/{part}" for part in reversed(parts)]


def test_edge_stream_counts_events_in_any_order(spark, data_dir, newest_first):
    folder, _ = newest_first
    tables = f"{data_dir}/sf0.001"
    daily = stream_jobs.streaming_edge_changes_windowed(spark, folder, root=f"{folder}/daily", max_files_per_trigger=1)
    assert_same(daily, oracle(tables, stream_jobs.STREAMING_EDGE_CHANGES_WINDOWED_SQL))
    late = stream_jobs.late_edge_events(spark, f"{folder}/daily").count()
    events = spark.read.parquet(f"{tables}/edge_log.parquet").select("event_id").distinct().count()
    assert late > 0 and late + sum(r.n_events for r in daily.collect()) == events
    newest = spark.read.parquet(f"{tables}/edge_log.parquet").agg(F.max(F.unix_micros("arrived_at"))).first()[0]
    ended = daily.where(F.unix_micros("window_start") + F.lit(30 * 3600 * 1_000_000) < newest)
    assert ended.count() > 0
    assert_same(stream_jobs.closed_edge_changes(spark, f"{folder}/daily"), rows_of(ended.collect()))


def test_hourly_stream_corrects_closed_windows(spark, scratch):
    """The second file has an on-time row for an hour that the first file closed."""
    rows = [[("00:10", "00:20", 1), ("09:00", "09:00", 2)], [("00:30", "00:40", 1)]]
    for i, part in enumerate(rows):
        made = spark.createDataFrame([(f"2024-01-01 {a}:00", f"2024-01-01 {b}:00", c) for a, b, c in part], "a string, b string, c int")
        made.select(F.col("a").cast("timestamp").alias("captured_at"), F.col("b").cast("timestamp").alias("ingested_at"),
                    *[F.col("c").alias(c) for c in ("red", "green", "blue")]).coalesce(1).write.mode("append").parquet(f"{scratch}/pixels.parquet")
        for name in os.listdir(f"{scratch}/pixels.parquet"):
            if name.startswith("part-") and os.path.getmtime(f"{scratch}/pixels.parquet/{name}") > 1_700_000_009:
                os.utime(f"{scratch}/pixels.parquet/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    stream_jobs.streaming_hourly_histogram(spark, scratch, root=f"{scratch}/hourly", max_files_per_trigger=1)
    closed = stream_jobs.closed_hourly_histogram(spark, f"{scratch}/hourly").collect()
    assert sorted((r.channel, r.intensity, r.n_pixels) for r in closed) == [(1, 1, 2), (2, 1, 2), (3, 1, 2)]


def test_edge_log_applied_in_any_order(spark, data_dir, newest_first):
    folder, parts = newest_first
    applier = reports.EdgeLogApplier(spark, f"{folder}/state")
    for part in parts:
        result = applier.apply(spark.read.parquet(f"{folder}/adjacency.parquet"), spark.read.parquet(part))
    assert_same(result, oracle(f"{data_dir}/sf0.001", reports.APPLY_EDGE_LOG_TO_ADJACENCY_SQL))


def test_text_files_are_replaced_only_when_asked(spark, data_dir, scratch):
    for write in (histograms.write_histogram_files, graphs.write_component_size_files):
        out = f"{scratch}/{write.__name__}"
        first = write(spark, f"{data_dir}/sf0.001", out).count()
        with pytest.raises(Exception, match="(?i)exists"):
            write(spark, f"{data_dir}/sf0.001", out)
        assert write(spark, f"{data_dir}/sf0.001", out, mode="overwrite").count() == first


def test_leftover_version_is_ignored(spark, scratch):
    table = storage.VersionedTable(spark, f"{scratch}/table")
    spark.range(1).write.parquet(f"{scratch}/table/v=00000001")
    table.commit(spark.range(5), 1, "note")
    assert table.read().count() == 5 and table.current_version() == 1 and table.current_meta() == "note"


@pytest.mark.parametrize("name", ["attach_adjacency_outer", "attach_adjacency_inner"])
def test_labels_with_lists(spark, data_dir, name):
    tables = f"{data_dir}/sf0.001"
    assert_same(getattr(graphs, name)(spark, tables), oracle(tables, getattr(graphs, f"{name.upper()}_SQL")))
