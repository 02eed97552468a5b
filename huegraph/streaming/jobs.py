"""Streaming jobs: hourly pixel histograms, daily edge-change counts and live component sizes."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huegraph.functions.columns import utc_floor
from huegraph.operators import components as C
from huegraph.operators import edge_log as E
from huegraph.operators import graph as G
from huegraph.operators.histogram import count_bins, merge_histograms, unpivot_channels
from huegraph.session import new_run_dir
from huegraph.sources import storage
from huegraph.sources.tables import read_adjacency
from huegraph.streaming.common import (batch_path, publish_batch_output, read_outputs, read_table_stream,
                                       run_available, stream_progress)

HOURLY_PARTIAL_SCHEMA = "window_start timestamp, channel int, intensity int, n_pixels long, batch int"
LATE_SCHEMA = "window_start timestamp, n_late long, batch int"
EDGE_PARTIAL_SCHEMA = "window_start timestamp, op string, event_id long, batch int"
CLOSED_EDGE_SCHEMA = "window_start timestamp, op string, n_events long, batch int"
LATE_EDGE_SCHEMA = "event_id long, src long, dst long, op string, event_time timestamp, arrived_at timestamp, window_start timestamp, batch int"


def _emit_closed(spark: SparkSession, root: str, batch_id: int, partial_schema: str, keys: list[str],
                 total: Column, window_seconds: int, lateness_seconds: int) -> None:
    """Publish the closed windows that this batch closed or brought on-time rows for, with their sums so far."""
    now = stream_progress(spark, root, batch_id)
    before = stream_progress(spark, root, batch_id - 1) if batch_id > 0 else None
    if now is None:
        return
    span_us = (window_seconds + lateness_seconds) * 1_000_000
    deadline = F.unix_micros("window_start") + F.lit(span_us)
    partials = (read_outputs(spark, root, "partials", partial_schema)
                .where((F.col("batch") <= batch_id) & (deadline < F.lit(now))))
    if before is not None:
        changed = partials.where((F.col("batch") == batch_id) | (deadline >= F.lit(before))).select("window_start").distinct()
        partials = partials.join(changed, "window_start", "left_semi")
    publish_batch_output(partials.groupBy(*keys).agg(total), root, "closed", batch_id)


def _latest_closed(spark: SparkSession, root: str, schema: str, keys: list[str], total: str) -> DataFrame:
    """Newest version of every closed window. A later version of a window has all keys of the earlier ones."""
    closed = read_outputs(spark, root, "closed", schema)
    return closed.groupBy(*keys).agg(F.max_by(total, "batch").alias(total))


def streaming_hourly_histogram(spark: SparkSession, tables_dir: str, root: str | None = None,
                               lateness_seconds: int = 7200, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly colour histograms by capture time from a stream of pixel rows.

    A row counts in its UTC hour window if ``ingested_at <= window end +
    lateness``; later rows are counted per window in ``root/late``. Each
    batch stores its partial histograms in ``root/partials``; windows whose
    deadline the stream has passed are emitted in ``root/closed``, and again
    when a later batch has on-time rows for them (see :func:`closed_hourly_histogram`).
    Returns the histogram over everything processed so far.
    """
    root = root or new_run_dir(spark, "hourly_histogram")
    span_us = (3600 + lateness_seconds) * 1_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("window_start", utc_floor(F.col("captured_at"), 3600)).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            on_time = F.unix_micros("ingested_at") <= F.unix_micros("window_start") + F.lit(span_us)
            hist = count_bins(unpivot_channels(rows.where(on_time), keep=("window_start",)), by=("window_start",))
            publish_batch_output(hist, root, "partials", batch_id)
            late = rows.where(~on_time).groupBy("window_start").agg(F.count(F.lit(1)).alias("n_late"))
            publish_batch_output(late, root, "late", batch_id)
            progress = rows.agg(F.max(F.unix_micros("ingested_at")).alias("progress_us"))
            publish_batch_output(progress, root, "progress", batch_id)
        finally:
            rows.unpersist()
        _emit_closed(spark, root, batch_id, HOURLY_PARTIAL_SCHEMA, ["window_start", "channel", "intensity"],
                     F.sum("n_pixels").cast("bigint").alias("n_pixels"), 3600, lateness_seconds)

    stream = read_table_stream(spark, tables_dir, "pixels", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(process), f"{root}/_checkpoint")
    partials = read_outputs(spark, root, "partials", HOURLY_PARTIAL_SCHEMA)
    return merge_histograms(partials, by=("window_start",))


def closed_hourly_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Side output of :func:`streaming_hourly_histogram`: the newest histogram of every closed window."""
    return _latest_closed(spark, root, HOURLY_PARTIAL_SCHEMA, ["window_start", "channel", "intensity"], "n_pixels")


def hourly_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Side output of :func:`streaming_hourly_histogram`: dropped late rows per window."""
    late = read_outputs(spark, root, "late", LATE_SCHEMA)
    return late.groupBy("window_start").agg(F.sum("n_late").cast("bigint").alias("n_late_rows"))


def _edge_events(stream: DataFrame) -> DataFrame:
    """Stream events with a normalised ``op``. Copies of an event stay in; they are told by ``event_id`` on reading."""
    return stream.withColumn("op", F.lower(F.trim(F.col("op"))))


def streaming_edge_changes_windowed(spark: SparkSession, tables_dir: str, root: str | None = None,
                                    lateness_seconds: int = 6 * 3600,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily counts of edge additions and removals by event time from a stream of the edge log.

    An event counts in its UTC day if ``arrived_at <= day end + lateness``;
    later events go to ``root/late`` in full. Each event counts once, however
    often and in whatever order it is delivered: batches store event ids, which
    are counted without copies on reading. Closed days are emitted in
    ``root/closed``, and again when a later batch has on-time events for them
    (see :func:`closed_edge_changes`). Returns ``(window_start, op, n_events)``
    over everything processed so far.
    """
    root = root or new_run_dir(spark, "edge_changes_daily")
    span_us = (86400 + lateness_seconds) * 1_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.where(F.col("op").isin(*E.OPS))
                .withColumn("window_start", utc_floor(F.col("event_time"), 86400))
                .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            on_time = F.unix_micros("arrived_at") <= F.unix_micros("window_start") + F.lit(span_us)
            publish_batch_output(rows.where(on_time).select("window_start", "op", "event_id").distinct(), root, "partials", batch_id)
            late = rows.where(~on_time).dropDuplicates(["event_id"])
            publish_batch_output(late.select("event_id", "src", "dst", "op", "event_time", "arrived_at", "window_start"), root, "late", batch_id)
            progress = rows.agg(F.max(F.unix_micros("arrived_at")).alias("progress_us"))
            publish_batch_output(progress, root, "progress", batch_id)
        finally:
            rows.unpersist()
        _emit_closed(spark, root, batch_id, EDGE_PARTIAL_SCHEMA, ["window_start", "op"],
                     F.count_distinct("event_id").alias("n_events"), 86400, lateness_seconds)

    events = _edge_events(read_table_stream(spark, tables_dir, "edge_log", max_files_per_trigger))
    run_available(events.writeStream.foreachBatch(process), f"{root}/_checkpoint")
    partials = read_outputs(spark, root, "partials", EDGE_PARTIAL_SCHEMA)
    return partials.groupBy("window_start", "op").agg(F.count_distinct("event_id").alias("n_events"))


def closed_edge_changes(spark: SparkSession, root: str) -> DataFrame:
    """Side output of :func:`streaming_edge_changes_windowed`: the newest counts of every closed day."""
    return _latest_closed(spark, root, CLOSED_EDGE_SCHEMA, ["window_start", "op"], "n_events")


def late_edge_events(spark: SparkSession, root: str) -> DataFrame:
    """Side output of :func:`streaming_edge_changes_windowed`: the events that came too late to count, once each."""
    return read_outputs(spark, root, "late", LATE_EDGE_SCHEMA).drop("batch").dropDuplicates(["event_id"])


LABEL_SCHEMA = "id long, component long"


def streaming_component_sizes_adds_only(spark: SparkSession, tables_dir: str, root: str | None = None,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Component sizes kept up to date as the edge log adds edges; removals are only counted.

    The state is a labels table ``(id, component)`` stored per batch under
    ``root/labels/batch=<id>``, starting from the components of the base
    graph. A batch maps its added pairs onto current labels, joins the
    touched components with a connected-components run over the (small)
    label graph, relabels and stores the new state and its sizes
    (``root/sizes``). Removal events are counted in ``root/removals``.
    Returns the sizes after the last processed batch.
    """
    root = root or new_run_dir(spark, "live_components")
    initial = f"{root}/labels_initial"
    if not storage.exists(spark, initial):
        adj = read_adjacency(spark, tables_dir)
        storage.publish_parquet(C.connected_components(G.all_vertices(adj), G.undirected_edges(adj)), initial)

    def latest_labels(before_batch: int) -> DataFrame:
        done = [int(n.split("=")[1]) for n in storage.list_names(spark, f"{root}/labels")
                if n.startswith("batch=") and "." not in n]
        done = [b for b in done if b < before_batch]
        path = batch_path(root, "labels", max(done)) if done else initial
        return spark.read.schema(LABEL_SCHEMA).parquet(path)

    def process(batch: DataFrame, batch_id: int) -> None:
        if storage.exists(spark, batch_path(root, "sizes", batch_id)):
            return
        events = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            publish_batch_output(events.where(F.col("op") == "remove").select("event_id").distinct(), root, "removals", batch_id)
            adds = (events.where((F.col("op") == "add") & (F.col("src") != F.col("dst")))
                    .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
            labels = latest_labels(batch_id)
            new_ids = (E.event_endpoints(adds.select(F.col("a").alias("src"), F.col("b").alias("dst")))
                       .distinct().join(labels, "id", "left_anti")
                       .select("id", F.col("id").alias("component")))
            labels = labels.unionByName(new_ids)
            la = labels.select(F.col("id").alias("a"), F.col("component").alias("ca"))
            lb = labels.select(F.col("id").alias("b"), F.col("component").alias("cb"))
            label_pairs = (adds.join(la, "a").join(lb, "b").where(F.col("ca") != F.col("cb"))
                           .select(F.least("ca", "cb").alias("a"), F.greatest("ca", "cb").alias("b")).distinct())
            touched = label_pairs.select(F.col("a").alias("id")).unionByName(label_pairs.select(F.col("b").alias("id")))
            merged = C.connected_components(touched.distinct(), label_pairs).withColumnRenamed("component", "merged")
            relabelled = (labels.join(merged.withColumnRenamed("id", "component"), "component", "left")
                          .select("id", F.coalesce("merged", "component").alias("component")))
            publish_batch_output(relabelled, root, "labels", batch_id)
            stored = spark.read.parquet(batch_path(root, "labels", batch_id))
            publish_batch_output(C.component_sizes(stored), root, "sizes", batch_id)
        finally:
            events.unpersist()

    events = _edge_events(read_table_stream(spark, tables_dir, "edge_log", max_files_per_trigger))
    run_available(events.writeStream.foreachBatch(process), f"{root}/_checkpoint")
    return C.component_sizes(latest_labels(1 << 62))


def removal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Side output of :func:`streaming_component_sizes_adds_only`: removal events not applied, by the batch that first had them."""
    events = read_outputs(spark, root, "removals", "event_id long, batch int")
    return events.groupBy("event_id").agg(F.min("batch").alias("batch")).groupBy("batch").agg(F.count(F.lit(1)).alias("n_removals"))


# Final hourly histogram of on-time rows (ingested within two hours of the window end).
STREAMING_HOURLY_HISTOGRAM_SQL = """
WITH p AS (SELECT *, CAST(floor(epoch_us(captured_at) / 3600000000) AS BIGINT) * 3600000000 AS ws FROM pixels),
k AS (SELECT * FROM p WHERE epoch_us(ingested_at) <= ws + 10800000000)
SELECT make_timestamp(ws) AS window_start, CAST(1 AS INTEGER) AS channel, red AS intensity, count(red) AS n_pixels
FROM k GROUP BY ws, red
UNION ALL SELECT make_timestamp(ws), CAST(2 AS INTEGER), green, count(green) FROM k GROUP BY ws, green
UNION ALL SELECT make_timestamp(ws), CAST(3 AS INTEGER), blue, count(blue) FROM k GROUP BY ws, blue
"""

# Final daily add/remove counts of on-time events (arrived within six hours of the day end).
STREAMING_EDGE_CHANGES_WINDOWED_SQL = """
WITH ev AS (SELECT DISTINCT event_id, lower(trim(op)) AS op, event_time, arrived_at FROM edge_log),
w AS (SELECT *, CAST(floor(epoch_us(event_time) / 86400000000) AS BIGINT) * 86400000000 AS ws
      FROM ev WHERE op IN ('add', 'remove'))
SELECT make_timestamp(ws) AS window_start, op, count(*) AS n_events FROM w
WHERE epoch_us(arrived_at) <= ws + 108000000000
GROUP BY ws, op
"""

# Component sizes of the base pairs plus every added pair.
STREAMING_COMPONENT_SIZES_ADDS_ONLY_SQL = """
WITH RECURSIVE
ev AS (SELECT DISTINCT event_id, src, dst, lower(trim(op)) AS op FROM edge_log),
adds AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b FROM ev WHERE op = 'add' AND src <> dst),
x AS (SELECT vertex_id, unnest(neighbors) AS n FROM adjacency),
p AS (SELECT least(vertex_id, n) AS a, greatest(vertex_id, n) AS b FROM x WHERE n IS NOT NULL AND n <> vertex_id
      UNION SELECT a, b FROM adds),
e AS MATERIALIZED (SELECT a AS src, b AS dst FROM p UNION ALL SELECT b, a FROM p),
v AS MATERIALIZED (SELECT vertex_id AS id FROM adjacency UNION SELECT n FROM x WHERE n IS NOT NULL
                   UNION SELECT a FROM adds UNION SELECT b FROM adds),
cc(id, component) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT e.dst, min(c.component)
  FROM cc c JOIN e ON e.src = c.id JOIN recurring.cc cur ON cur.id = e.dst
  GROUP BY e.dst, cur.component
  HAVING min(c.component) < cur.component)
SELECT component, count(*) AS n_vertices FROM cc GROUP BY component
"""
