"""Jobs over raw text exports: ``pixel_lines`` and ``adjacency_lines``."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huegraph.operators import components as C
from huegraph.operators import graph as G
from huegraph.operators import histogram as H
from huegraph.operators import propagation as P
from huegraph.plans import graphs as graph_sql
from huegraph.session import new_run_dir
from huegraph.sources import parsing, storage, text
from huegraph.sources.tables import read_table

# Shared by the pixel-line oracles: fields of each line after dropping one
# trailing carriage return, stripped of spaces.
_PIXEL_FIELDS_CTE = r"""
f AS (
  SELECT line_id, file_name, line_no, t, len(parts) AS n,
         trim(parts[1], ' ') AS f0, trim(parts[2], ' ') AS f1, trim(parts[3], ' ') AS f2
  FROM (SELECT *, regexp_replace(line, '\r$', '') AS t,
               string_split(regexp_replace(line, '\r$', ''), ',') AS parts FROM pixel_lines))
"""

# First failed strict check of each invalid line.
PIXEL_LINE_QUARANTINE_SQL = "WITH " + _PIXEL_FIELDS_CTE + r""",
c AS (
  SELECT *, CASE
    WHEN trim(t, ' ') = '' THEN 'blank'
    WHEN n < 3 THEN 'too_few_fields'
    WHEN NOT (regexp_full_match(f0, '[+-]?[0-9]+') AND regexp_full_match(f1, '[+-]?[0-9]+')
              AND regexp_full_match(f2, '[+-]?[0-9]+')) THEN 'not_integer'
    WHEN NOT (coalesce(TRY_CAST(f0 AS HUGEINT) BETWEEN -32768 AND 32767, false)
              AND coalesce(TRY_CAST(f1 AS HUGEINT) BETWEEN -32768 AND 32767, false)
              AND coalesce(TRY_CAST(f2 AS HUGEINT) BETWEEN -32768 AND 32767, false)) THEN 'out_of_range'
  END AS reason FROM f)
SELECT line_id, file_name, line_no, reason FROM c WHERE reason IS NOT NULL
"""

# Valid lines parsed strictly.
PARSE_PIXEL_LINES_STRICT_SQL = "WITH " + _PIXEL_FIELDS_CTE + r"""
SELECT line_id, CAST(f0 AS INTEGER) AS red, CAST(f1 AS INTEGER) AS green, CAST(f2 AS INTEGER) AS blue FROM f
WHERE n >= 3 AND trim(t, ' ') <> ''
  AND regexp_full_match(f0, '[+-]?[0-9]+') AND regexp_full_match(f1, '[+-]?[0-9]+')
  AND regexp_full_match(f2, '[+-]?[0-9]+')
  AND TRY_CAST(f0 AS HUGEINT) BETWEEN -32768 AND 32767
  AND TRY_CAST(f1 AS HUGEINT) BETWEEN -32768 AND 32767
  AND TRY_CAST(f2 AS HUGEINT) BETWEEN -32768 AND 32767
"""

# Every line parsed leniently.
PARSE_PIXEL_LINES_LENIENT_SQL = "WITH " + _PIXEL_FIELDS_CTE + r""",
g AS (SELECT line_id,
  CASE WHEN regexp_full_match(f0, '[+-]?[0-9]+') THEN TRY_CAST(f0 AS HUGEINT) END AS r,
  CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS HUGEINT) END AS g,
  CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS HUGEINT) END AS b FROM f)
SELECT line_id,
  CAST(CASE WHEN r BETWEEN -2147483648 AND 2147483647 THEN r END AS INTEGER) AS red,
  CAST(CASE WHEN g BETWEEN -2147483648 AND 2147483647 THEN g END AS INTEGER) AS green,
  CAST(CASE WHEN b BETWEEN -2147483648 AND 2147483647 THEN b END AS INTEGER) AS blue
FROM g
"""

# Histogram of the strictly valid lines.
COLOR_HISTOGRAM_TEXT_STRICT_SQL = "WITH s AS (" + PARSE_PIXEL_LINES_STRICT_SQL + """)
SELECT CAST(1 AS INTEGER) AS channel, red AS intensity, count(red) AS n_pixels FROM s GROUP BY red
UNION ALL SELECT CAST(2 AS INTEGER), green, count(green) FROM s GROUP BY green
UNION ALL SELECT CAST(3 AS INTEGER), blue, count(blue) FROM s GROUP BY blue
"""

# Histogram of the leniently parsed lines.
COLOR_HISTOGRAM_TEXT_LENIENT_SQL = "WITH s AS (" + PARSE_PIXEL_LINES_LENIENT_SQL + """)
SELECT CAST(1 AS INTEGER) AS channel, red AS intensity, count(red) AS n_pixels FROM s GROUP BY red
UNION ALL SELECT CAST(2 AS INTEGER), green, count(green) FROM s GROUP BY green
UNION ALL SELECT CAST(3 AS INTEGER), blue, count(blue) FROM s GROUP BY blue
"""

# Files whose lines were loaded more than once.
DUPLICATE_PIXEL_FILES_SQL = """
SELECT file_name, max(n) AS n_copies, count(*) AS n_lines
FROM (SELECT file_name, line_no, count(*) AS n FROM pixel_lines GROUP BY file_name, line_no)
GROUP BY file_name HAVING max(n) >= 2
"""

# Valid adjacency lines as (line_id, id, neighbors).
PARSE_ADJACENCY_LINES_SQL = r"""
WITH t AS (
  SELECT line_id, regexp_replace(trim(regexp_replace(line, '\r$', ''), ' '), ',$', '') AS s FROM adjacency_lines),
k AS (SELECT line_id, list_transform(string_split(s, ','), lambda x: trim(x, ' ')) AS toks FROM t WHERE s <> ''),
v AS (SELECT * FROM k WHERE list_bool_and(list_transform(toks,
        lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)))
SELECT line_id, CAST(toks[1] AS BIGINT) AS id,
       CAST(list_transform(toks[2:], lambda x: CAST(x AS BIGINT)) AS BIGINT[]) AS neighbors
FROM v
"""


def _pixel_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pixel_lines")


def _adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "adjacency_lines")


def parse_pixel_lines_strict(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid lines as typed pixels; invalid ones go to ``out_dir/quarantine`` with their reason."""
    root = out_dir or new_run_dir(spark, "pixel_lines_strict")
    classified = parsing.classify_pixel_lines(_pixel_lines(spark, tables_dir))
    storage.publish_parquet(classified.select("line_id", "file_name", "line_no", "reason", "red", "green", "blue"),
                            f"{root}/classified")
    stored = spark.read.parquet(f"{root}/classified")
    storage.publish_parquet(stored.where(F.col("reason").isNotNull()).select("line_id", "reason"),
                            f"{root}/quarantine")
    return stored.where(F.col("reason").isNull()).select("line_id", "red", "green", "blue")


def parse_pixel_lines_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.parse_pixel_lines_lenient(_pixel_lines(spark, tables_dir))


def pixel_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.pixel_line_quarantine(_pixel_lines(spark, tables_dir))


def duplicate_pixel_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with some line number loaded more than once, with the copy count and distinct lines."""
    per_line = _pixel_lines(spark, tables_dir).groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return (per_line.groupBy("file_name")
            .agg(F.max("n").alias("n_copies"), F.count(F.lit(1)).alias("n_lines"))
            .where(F.col("n_copies") >= 2))


def color_histogram_text_strict(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate pixel text, quarantine bad lines, report counts and write the histogram of valid lines.

    The classified lines are kept in memory (recomputable on executor loss),
    so the quarantine, the counts and the histogram come from one text scan.
    Outputs: ``out_dir/quarantine`` (line_id, file_name, line_no, reason),
    ``out_dir/report`` (n_valid, n_quarantined) and ``out_dir/histogram``
    (sorted ``channel intensity<TAB>n_pixels`` text).
    """
    root = out_dir or new_run_dir(spark, "color_histogram_text_strict")
    classified = parsing.classify_pixel_lines(_pixel_lines(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified.where(F.col("reason").isNotNull()).select(
            "line_id", "file_name", "line_no", "reason").write.mode("errorifexists").parquet(f"{root}/quarantine")
        classified.agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
                       F.count("reason").alias("n_quarantined")).write.mode("errorifexists").json(f"{root}/report")
        valid = classified.where(F.col("reason").isNull())
        text.write_histogram(H.color_histogram(valid), f"{root}/histogram", "key_value")
    finally:
        classified.unpersist()
    return text.read_histogram_text(spark, f"{root}/histogram", "key_value")


def color_histogram_text_lenient(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lenient parse, histogram, written as ``channel intensity n_pixels`` clustered by channel."""
    path = out_dir or new_run_dir(spark, "color_histogram_text_lenient")
    hist = H.color_histogram(parsing.parse_pixel_lines_lenient(_pixel_lines(spark, tables_dir)))
    text.write_histogram(hist, path, "space")
    return text.read_histogram_text(spark, path, "space")


def parse_adjacency_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid adjacency lines as typed rows; invalid non-blank lines go to ``out_dir/quarantine``."""
    root = out_dir or new_run_dir(spark, "adjacency_lines")
    classified = parsing.classify_adjacency_lines(_adjacency_lines(spark, tables_dir))
    storage.publish_parquet(classified.where(F.col("status") != "blank")
                            .select("line_id", "file_name", "line", "status", "id", "neighbors"),
                            f"{root}/classified")
    stored = spark.read.parquet(f"{root}/classified")
    storage.publish_parquet(stored.where(F.col("status") == "invalid").select("line_id", "file_name", "line"),
                            f"{root}/quarantine")
    return stored.where(F.col("status") == "valid").select("line_id", "id", "neighbors")


def graph_component_sizes_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse adjacency text, quarantine bad lines, run five rounds and write sorted tsv sizes."""
    root = out_dir or new_run_dir(spark, "graph_component_sizes_text")
    adj = parsing.adjacency_from_lines(parse_adjacency_lines(spark, tables_dir, f"{root}/parsed"))
    labels = P.propagate_labels(adj, snapshot_dir=f"{root}/rounds")
    text.write_component_sizes(P.component_sizes(labels), f"{root}/sizes", "tsv")
    return text.read_component_sizes_text(spark, f"{root}/sizes", "tsv")


def connected_components_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_rounds: int = 100) -> DataFrame:
    """Parse adjacency text (quarantining bad lines) and label every vertex with its component's smallest id."""
    root = out_dir or new_run_dir(spark, "connected_components_text")
    adj = parsing.adjacency_from_lines(parse_adjacency_lines(spark, tables_dir, f"{root}/parsed"))
    return C.connected_components(G.all_vertices(adj), G.undirected_edges(adj), max_rounds)


_PARSED_ADJACENCY_CTE = ("adjacency AS (SELECT id AS vertex_id, neighbors FROM ("
                         + PARSE_ADJACENCY_LINES_SQL + ")),")

# Five-round sizes over the parsed adjacency text.
GRAPH_COMPONENT_SIZES_TEXT_SQL = "WITH " + _PARSED_ADJACENCY_CTE + graph_sql.FIVE_ROUNDS_CTES + """
SELECT component, count(*) AS n_vertices FROM r5 GROUP BY component
"""

# Converged components over the parsed adjacency text.
CONNECTED_COMPONENTS_TEXT_SQL = ("WITH RECURSIVE " + _PARSED_ADJACENCY_CTE + graph_sql.CC_CTES
                                 + "SELECT id, component FROM cc")
