"""Site-report, edge-log and pixel-quality jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huegraph.functions.columns import utc_date
from huegraph.operators import components as C
from huegraph.operators import edge_log as E
from huegraph.operators import growth
from huegraph.operators import graph as G
from huegraph.operators import histogram as H
from huegraph.operators import pixels as PX
from huegraph.operators import site_reports as S
from huegraph.session import cut_lineage, new_run_dir
from huegraph.sources import storage
from huegraph.sources.tables import read_adjacency, read_edge_log, read_images, read_pixels, read_site_histograms

# Current version rows of every report, copies removed.
_CURRENT_SITE_CTE = """
cur AS (SELECT DISTINCT report_id, site, period_start, channel, intensity, n_pixels, sent_at
        FROM site_histograms s
        WHERE sent_at = (SELECT max(sent_at) FROM site_histograms t WHERE t.report_id = s.report_id))
"""

# Sum of current report counts per bin.
MERGE_SITE_HISTOGRAMS_SQL = "WITH " + _CURRENT_SITE_CTE + """
SELECT channel, intensity, CAST(sum(n_pixels) AS BIGINT) AS n_pixels FROM cur GROUP BY channel, intensity
"""

# Local pixel histogram plus current site counts.
FLEET_HISTOGRAM_SQL = "WITH " + _CURRENT_SITE_CTE + """,
loc AS (
  SELECT CAST(1 AS INTEGER) AS channel, red AS intensity, count(red) AS n_pixels FROM pixels GROUP BY red
  UNION ALL SELECT CAST(2 AS INTEGER), green, count(green) FROM pixels GROUP BY green
  UNION ALL SELECT CAST(3 AS INTEGER), blue, count(blue) FROM pixels GROUP BY blue)
SELECT channel, intensity, CAST(sum(n_pixels) AS BIGINT) AS n_pixels
FROM (SELECT channel, intensity, n_pixels FROM loc
      UNION ALL SELECT channel, intensity, n_pixels FROM cur)
GROUP BY channel, intensity
"""

# Daily totals per site and channel from current versions.
SITE_CHANNEL_TOTALS_SQL = "WITH " + _CURRENT_SITE_CTE + """
SELECT site, CAST(timezone('UTC', period_start) AS DATE) AS day, channel,
       count(DISTINCT report_id) AS n_reports, CAST(sum(n_pixels) AS BIGINT) AS n_pixels
FROM cur GROUP BY site, day, channel
"""

# Version audit per report.
SITE_REPORT_VERSIONS_SQL = """
WITH r AS (SELECT DISTINCT report_id, sent_at, channel, intensity, n_pixels FROM site_histograms),
v AS (SELECT report_id, sent_at, max(sent_at) OVER (PARTITION BY report_id) AS cur FROM r GROUP BY report_id, sent_at),
sig AS (SELECT report_id, sent_at,
               list_sort(list(struct_pack(c := channel, i := coalesce(intensity, -2147483648),
                                          z := intensity IS NULL, n := n_pixels))) AS content
        FROM r GROUP BY report_id, sent_at),
cs AS (SELECT report_id, sent_at, count(*) AS n_bins, CAST(sum(n_pixels) AS BIGINT) AS total_pixels
       FROM r GROUP BY report_id, sent_at)
SELECT v.report_id, count(*) AS n_versions, max(v.cur) AS current_sent_at,
       max(cs.n_bins) FILTER (WHERE v.sent_at = v.cur) AS n_bins,
       max(cs.total_pixels) FILTER (WHERE v.sent_at = v.cur) AS total_pixels,
       coalesce(bool_or(s.content <> c.content) FILTER (WHERE v.sent_at < v.cur), false) AS corrected
FROM v JOIN sig s ON s.report_id = v.report_id AND s.sent_at = v.sent_at
       JOIN sig c ON c.report_id = v.report_id AND c.sent_at = v.cur
       JOIN cs ON cs.report_id = v.report_id AND cs.sent_at = v.sent_at
GROUP BY v.report_id
"""

# Events of the log, de-duplicated, normalised, on proper pairs.
_EVENTS_CTE = """
ev AS (SELECT DISTINCT event_id, src, dst, lower(trim(op)) AS op, event_time, arrived_at FROM edge_log),
pe AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, event_time, event_id, op = 'add' AS present
       FROM ev WHERE op IN ('add', 'remove') AND src <> dst),
last AS (SELECT a, b, arg_max(present, (event_time, event_id)) AS present, max(event_time) AS last_event_time
         FROM pe GROUP BY a, b),
base AS (SELECT DISTINCT least(vertex_id, n) AS a, greatest(vertex_id, n) AS b
         FROM (SELECT vertex_id, unnest(neighbors) AS n FROM adjacency) WHERE n IS NOT NULL AND n <> vertex_id),
pres AS (SELECT a, b FROM last WHERE present
         UNION SELECT a, b FROM base WHERE (a, b) NOT IN (SELECT (a, b) FROM last)),
verts AS (SELECT vertex_id AS id FROM adjacency
          UNION SELECT n FROM (SELECT unnest(neighbors) AS n FROM adjacency) WHERE n IS NOT NULL
          UNION SELECT src FROM ev UNION SELECT dst FROM ev)
"""

# Latest state of every pair the log mentions.
CURRENT_EDGE_CHANGES_SQL = "WITH " + _EVENTS_CTE + "SELECT a, b, present, last_event_time FROM last"

# Adjacency after applying the log to the base pairs.
APPLY_EDGE_LOG_TO_ADJACENCY_SQL = "WITH " + _EVENTS_CTE + """
SELECT v.id AS vertex_id,
       CAST(coalesce(list_sort(list(o.other) FILTER (WHERE o.other IS NOT NULL)), []) AS BIGINT[]) AS neighbors
FROM verts v LEFT JOIN (SELECT a AS id, b AS other FROM pres UNION ALL SELECT b, a FROM pres) o ON v.id = o.id
GROUP BY v.id
"""

# Components after applying the log.
CURRENT_CONNECTED_COMPONENTS_SQL = "WITH RECURSIVE " + _EVENTS_CTE + """,
e AS (SELECT a AS src, b AS dst FROM pres UNION ALL SELECT b, a FROM pres),
cc(id, component) USING KEY (id) AS (
  SELECT id, id FROM verts
  UNION
  SELECT e.dst, min(c.component)
  FROM cc c JOIN e ON e.src = c.id JOIN recurring.cc cur ON cur.id = e.dst
  GROUP BY e.dst, cur.component
  HAVING min(c.component) < cur.component)
SELECT id, component FROM cc
"""

# Late rows per image.
LATE_PIXEL_ROWS_BY_IMAGE_SQL = """
SELECT image_id,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(captured_at) > 7200000000) AS n_late_rows,
       count(*) AS n_rows,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(captured_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM pixels GROUP BY image_id
HAVING count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(captured_at) > 7200000000) > 0
"""

# Latest row per position.
DEDUPE_PIXELS_SQL = """
SELECT image_id, row_no, col_no, red, green, blue, captured_at, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY image_id, row_no, col_no ORDER BY ingested_at DESC) AS rn
  FROM pixels) WHERE rn = 1
"""

# Frame completeness per image.
IMAGE_COMPLETENESS_SQL = """
WITH pos AS (SELECT image_id, row_no, col_no, count(*) AS n FROM pixels GROUP BY ALL),
agg AS (SELECT p.image_id,
          count(*) FILTER (WHERE row_no >= 0 AND row_no < i.height AND col_no >= 0 AND col_no < i.width) AS recv,
          sum(n) FILTER (WHERE NOT (row_no >= 0 AND row_no < i.height AND col_no >= 0 AND col_no < i.width)) AS outside,
          sum(n) - count(*) AS rep
        FROM pos p JOIN images i ON p.image_id = i.image_id GROUP BY p.image_id)
SELECT i.image_id, CAST(i.width AS BIGINT) * i.height AS declared_pixels,
       coalesce(recv, 0) AS received_positions,
       CAST(i.width AS BIGINT) * i.height - coalesce(recv, 0) AS missing_positions,
       CAST(coalesce(outside, 0) AS BIGINT) AS rows_outside_frame,
       CAST(coalesce(rep, 0) AS BIGINT) AS repeated_rows
FROM images i LEFT JOIN agg a ON i.image_id = a.image_id
"""

# Data quality of received pixels per image.
PIXEL_QUALITY_BY_IMAGE_SQL = """
WITH pos AS (SELECT image_id, row_no, col_no,
                    count(DISTINCT (coalesce(red, -99999), red IS NULL, coalesce(green, -99999), green IS NULL,
                                    coalesce(blue, -99999), blue IS NULL)) AS n_triples
             FROM pixels GROUP BY ALL)
SELECT p.image_id, count(*) AS n_rows,
       CAST(sum((red IS NULL)::INT + (green IS NULL)::INT + (blue IS NULL)::INT) AS BIGINT) AS n_null_values,
       CAST(sum(coalesce((red NOT BETWEEN 0 AND 255)::INT, 0) + coalesce((green NOT BETWEEN 0 AND 255)::INT, 0)
                + coalesce((blue NOT BETWEEN 0 AND 255)::INT, 0)) AS BIGINT) AS n_out_of_range_values,
       (SELECT count(*) FROM pos WHERE pos.image_id = p.image_id AND n_triples > 1) AS n_corrected_positions
FROM pixels p GROUP BY p.image_id
"""

# Exact distinct colours per image.
DISTINCT_COLORS_PER_IMAGE_SQL = """
SELECT image_id, count(DISTINCT (red, green, blue)) AS n_colors FROM pixels
WHERE red IS NOT NULL AND green IS NOT NULL AND blue IS NOT NULL GROUP BY image_id
"""

# Five most frequent colours per image.
TOP_COLORS_PER_IMAGE_SQL = """
SELECT image_id, CAST(rank AS INTEGER) AS rank, red, green, blue, n_pixels FROM (
  SELECT image_id, red, green, blue, count(*) AS n_pixels,
         row_number() OVER (PARTITION BY image_id ORDER BY count(*) DESC, red, green, blue) AS rank
  FROM pixels WHERE red IS NOT NULL AND green IS NOT NULL AND blue IS NOT NULL
  GROUP BY image_id, red, green, blue) WHERE rank <= 5
"""


def merge_site_histograms(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Merged current site counts, published as a new version of a table that readers switch to atomically."""
    root = table_root or new_run_dir(spark, "site_total")
    table = storage.VersionedTable(spark, root)
    version = (table.current_version() or 0) + 1
    table.commit(S.merge_site_histograms(read_site_histograms(spark, tables_dir)), version)
    return table.read()


def fleet_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local pixel histogram plus merged current site reports, per bin."""
    local = H.color_histogram(read_pixels(spark, tables_dir))
    sites = S.merge_site_histograms(read_site_histograms(spark, tables_dir))
    return H.merge_histograms(H.union_histograms(local, sites))


def site_report_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.report_versions(read_site_histograms(spark, tables_dir))


def site_channel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.site_channel_totals(read_site_histograms(spark, tables_dir))


def current_edge_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest state of every pair in the log; events with an unknown op go to ``out_dir/quarantine``."""
    root = out_dir or new_run_dir(spark, "edge_changes")
    events = E.normalise_events(read_edge_log(spark, tables_dir))
    storage.publish_parquet(E.quarantined_events(events), f"{root}/quarantine")
    return E.last_events(E.pair_events(events)).select("a", "b", "present", "last_event_time")


class EdgeLogApplier:
    """Applies the edge log to the adjacency graph as numbered table versions.

    Each version folder holds ``registers`` (pair states), ``vertices`` and
    ``adjacency``; the pointer file names the current folder and the last
    applied ``arrived_at`` (in epoch microseconds). A batch takes the events that arrived after that
    mark (up to an optional limit), merges their registers into the stored
    ones and publishes a new version. A stopped batch leaves only an unnamed
    folder behind, so a rerun starts again from the last published version;
    because register merging is idempotent, re-applying events is harmless.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _current(self) -> tuple[str, str] | None:
        text = storage.read_pointer(self.spark, self.root)
        if not text:
            return None
        folder, _, mark = text.partition("\n")
        return folder, mark

    def _publish(self, registers: DataFrame, vertices: DataFrame, mark: str) -> None:
        folder = f"{self.root}/v-{uuid.uuid4().hex[:12]}"
        storage.publish_parquet(registers, f"{folder}/registers")
        reg = self.spark.read.parquet(f"{folder}/registers")
        storage.publish_parquet(vertices, f"{folder}/vertices")
        verts = self.spark.read.parquet(f"{folder}/vertices")
        storage.publish_parquet(E.adjacency_from_pairs(reg.where(F.col("present")), verts), f"{folder}/adjacency")
        storage.publish_pointer(self.spark, self.root, f"{folder}\n{mark}")

    def last_applied(self) -> str | None:
        current = self._current()
        return None if current is None or not current[1] else current[1]

    def adjacency(self) -> DataFrame:
        folder, _ = self._current()
        return self.spark.read.parquet(f"{folder}/adjacency")

    def apply(self, adjacency: DataFrame, edge_log: DataFrame, until=None) -> DataFrame:
        current = self._current()
        if current is None:
            self._publish(E.base_registers(G.undirected_edges(adjacency)), G.all_vertices(adjacency), "")
            current = self._current()
        # Events may be loaded after later ones, so all are merged again; merging one twice changes nothing.
        folder, mark = current
        events = E.normalise_events(edge_log)
        if until is not None:
            events = events.where(F.col("arrived_at") <= F.lit(until))
        batch_mark = events.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        if batch_mark is None:
            return self.adjacency()
        stored = self.spark.read.parquet(f"{folder}/registers")
        registers = E.merge_registers(stored, E.last_events(E.pair_events(events)))
        vertices = (self.spark.read.parquet(f"{folder}/vertices")
                    .unionByName(E.event_endpoints(events)).distinct())
        self._publish(registers, vertices, str(max(batch_mark, int(mark or batch_mark))))
        return self.adjacency()


def apply_edge_log_to_adjacency(spark: SparkSession, tables_dir: str, state_root: str | None = None,
                                until=None) -> DataFrame:
    """Upsert the edge log into the adjacency graph and return the new undirected adjacency version."""
    applier = EdgeLogApplier(spark, state_root or new_run_dir(spark, "adjacency_versions"))
    return applier.apply(read_adjacency(spark, tables_dir), read_edge_log(spark, tables_dir), until)


def current_connected_components(spark: SparkSession, tables_dir: str, max_rounds: int = 100) -> DataFrame:
    """Components after all adds and removals of the log."""
    adj = read_adjacency(spark, tables_dir)
    events = E.normalise_events(read_edge_log(spark, tables_dir))
    registers = E.merge_registers(E.base_registers(G.undirected_edges(adj)), E.last_events(E.pair_events(events)))
    present = registers.where(F.col("present")).select("a", "b")
    vertices = G.all_vertices(adj).unionByName(E.event_endpoints(events)).distinct()
    return C.connected_components(vertices, present, max_rounds)


def component_growth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components at the end of each day of the edge log, and how many of the day before each one continues or joins."""
    adj = read_adjacency(spark, tables_dir)
    events = cut_lineage(E.normalise_events(read_edge_log(spark, tables_dir)).withColumn("date", utc_date(F.col("event_time"))))
    dates = [row.date for row in events.where("date is not null").select("date").distinct().orderBy("date").collect()]
    days = spark.createDataFrame(list(enumerate(dates, 1)), "day int, date date")  # day 0 is the adjacency table as it stands
    dated = cut_lineage(events.join(F.broadcast(days), "date"))  # one short row for each date
    pair_days = E.pair_events(dated).join(dated.select("event_id", "day"), "event_id")
    periods = growth.presence(G.undirected_edges(adj), pair_days, len(dates) + 1)
    ends = dated.select(F.explode(F.array("src", "dst")).alias("id"), F.col("day").alias("first_day")).where("id is not null")
    vertices = (G.all_vertices(adj).select("id", F.lit(0).alias("first_day")).unionByName(ends)
                .groupBy("id").agg(F.min("first_day").alias("first_day")))
    grown = growth.component_growth(vertices, periods, len(dates) + 1)
    return grown.join(F.broadcast(days), "day").select(F.col("date").alias("day"), "component", "n_vertices", "n_merged")


def late_pixel_rows_by_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PX.late_rows_by_image(read_pixels(spark, tables_dir))


def dedupe_pixels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current row of every pixel position, stored as a table and read back."""
    path = out_dir or new_run_dir(spark, "current_pixels")
    storage.publish_parquet(PX.current_pixels(read_pixels(spark, tables_dir)).select(*PX.PIXEL_COLUMNS), path)
    return spark.read.parquet(path)


def image_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PX.image_completeness(read_images(spark, tables_dir), read_pixels(spark, tables_dir))


def pixel_quality_by_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PX.pixel_quality_by_image(read_pixels(spark, tables_dir))


def distinct_colors_per_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PX.distinct_colors(read_pixels(spark, tables_dir))


def distinct_colors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PX.distinct_colors_approx(read_pixels(spark, tables_dir))


def top_colors_per_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PX.top_colors(read_pixels(spark, tables_dir), 5)


def heavy_hitter_colors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PX.heavy_hitter_colors(read_pixels(spark, tables_dir))
