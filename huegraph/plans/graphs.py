"""Graph jobs over the ``adjacency`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huegraph.operators import bridges
from huegraph.operators import components as C
from huegraph.operators import graph as G
from huegraph.operators import propagation as P
from huegraph.session import cut_lineage, new_run_dir
from huegraph.sources import storage, text
from huegraph.sources.tables import read_adjacency

# Views shared by the five-round oracles: distinct non-self edges e, declared
# ids d, all vertices v and the labels of rounds 0 to 5.
FIVE_ROUNDS_CTES = """
e AS MATERIALIZED (
  SELECT DISTINCT vertex_id AS src, n AS dst
  FROM (SELECT vertex_id, unnest(neighbors) AS n FROM adjacency)
  WHERE n IS NOT NULL AND n <> vertex_id),
d AS MATERIALIZED (SELECT DISTINCT vertex_id AS id FROM adjacency),
v AS MATERIALIZED (
  SELECT id FROM d
  UNION SELECT n FROM (SELECT unnest(neighbors) AS n FROM adjacency) WHERE n IS NOT NULL),
r0 AS MATERIALIZED (SELECT v.id, d.id AS component FROM v LEFT JOIN d ON v.id = d.id),
r1 AS MATERIALIZED (SELECT id, min(component) AS component FROM (
  SELECT id, component FROM r0 UNION ALL SELECT e.dst, r.component FROM e JOIN r0 r ON e.src = r.id) GROUP BY id),
r2 AS MATERIALIZED (SELECT id, min(component) AS component FROM (
  SELECT id, component FROM r1 UNION ALL SELECT e.dst, r.component FROM e JOIN r1 r ON e.src = r.id) GROUP BY id),
r3 AS MATERIALIZED (SELECT id, min(component) AS component FROM (
  SELECT id, component FROM r2 UNION ALL SELECT e.dst, r.component FROM e JOIN r2 r ON e.src = r.id) GROUP BY id),
r4 AS MATERIALIZED (SELECT id, min(component) AS component FROM (
  SELECT id, component FROM r3 UNION ALL SELECT e.dst, r.component FROM e JOIN r3 r ON e.src = r.id) GROUP BY id),
r5 AS MATERIALIZED (SELECT id, min(component) AS component FROM (
  SELECT id, component FROM r4 UNION ALL SELECT e.dst, r.component FROM e JOIN r4 r ON e.src = r.id) GROUP BY id)
"""

# Five-round label counts over every vertex, undeclared ones included.
GRAPH_COMPONENT_SIZES_SQL = "WITH " + FIVE_ROUNDS_CTES + """
SELECT component, count(*) AS n_vertices FROM r5 GROUP BY component
"""

# Five-round label counts over declared vertices only.
DECLARED_COMPONENT_SIZES_SQL = "WITH " + FIVE_ROUNDS_CTES + """
SELECT component, count(*) AS n_vertices FROM r5 WHERE id IN (SELECT id FROM d) GROUP BY component
"""

# Five-round labels with each vertex's own list, empty for undeclared vertices.
ATTACH_ADJACENCY_OUTER_SQL = "WITH " + FIVE_ROUNDS_CTES + """,
lists AS (SELECT vertex_id AS id, list(n ORDER BY n) AS neighbors
          FROM (SELECT vertex_id, unnest(neighbors) AS n FROM adjacency) WHERE n IS NOT NULL GROUP BY vertex_id)
SELECT id, component, coalesce(neighbors, CAST([] AS BIGINT[])) AS neighbors FROM r5 LEFT JOIN lists USING (id)
"""

# The same for declared vertices only.
ATTACH_ADJACENCY_INNER_SQL = ATTACH_ADJACENCY_OUTER_SQL + "WHERE id IN (SELECT id FROM d)"

# Labels after one round.
PROPAGATE_ONCE_SQL = "WITH " + FIVE_ROUNDS_CTES + "SELECT id, component FROM r1"

# Labels after five rounds.
PROPAGATE_LABELS_RESUMABLE_SQL = "WITH " + FIVE_ROUNDS_CTES + "SELECT id, component FROM r5"

# Vertices whose label differs from the round before, per round.
LABEL_CHANGES_PER_ROUND_SQL = "WITH " + FIVE_ROUNDS_CTES + """
SELECT CAST(1 AS INTEGER) AS round, count(*) FILTER (WHERE a.component IS DISTINCT FROM b.component) AS n_changed
  FROM r1 a JOIN r0 b USING (id)
UNION ALL SELECT 2, count(*) FILTER (WHERE a.component IS DISTINCT FROM b.component) FROM r2 a JOIN r1 b USING (id)
UNION ALL SELECT 3, count(*) FILTER (WHERE a.component IS DISTINCT FROM b.component) FROM r3 a JOIN r2 b USING (id)
UNION ALL SELECT 4, count(*) FILTER (WHERE a.component IS DISTINCT FROM b.component) FROM r4 a JOIN r3 b USING (id)
UNION ALL SELECT 5, count(*) FILTER (WHERE a.component IS DISTINCT FROM b.component) FROM r5 a JOIN r4 b USING (id)
"""

# Text lines of the five-round sizes in three layouts.
WRITE_COMPONENT_SIZE_FILES_SQL = "WITH " + FIVE_ROUNDS_CTES + """,
s AS (SELECT CAST(component AS VARCHAR) AS c, CAST(count(*) AS VARCHAR) AS n FROM r5 GROUP BY component)
SELECT 'tsv' AS layout, c || chr(9) || n AS line FROM s
UNION ALL SELECT 'space', c || ' ' || n FROM s
UNION ALL SELECT 'tuple', '(' || c || ',' || n || ')' FROM s
"""

# One directed edge per non-null listed neighbour.
ADJACENCY_TO_EDGES_SQL = """
SELECT src, dst FROM (SELECT vertex_id AS src, unnest(neighbors) AS dst FROM adjacency) WHERE dst IS NOT NULL
"""

# Distinct unordered non-self pairs.
UNDIRECTED_EDGES_SQL = """
SELECT DISTINCT least(vertex_id, n) AS a, greatest(vertex_id, n) AS b
FROM (SELECT vertex_id, unnest(neighbors) AS n FROM adjacency) WHERE n IS NOT NULL AND n <> vertex_id
"""

# One line per declared vertex with its sorted distinct neighbours.
MERGE_DUPLICATE_VERTEX_LINES_SQL = """
WITH x AS (SELECT vertex_id, unnest(neighbors) AS n FROM adjacency)
SELECT d.vertex_id,
       CAST(coalesce(list_sort(list_distinct(list(x.n) FILTER (WHERE x.n IS NOT NULL))), []) AS BIGINT[]) AS neighbors
FROM (SELECT DISTINCT vertex_id FROM adjacency) d LEFT JOIN x ON d.vertex_id = x.vertex_id
GROUP BY d.vertex_id
"""

# Out- and in-degree over distinct non-self edges.
VERTEX_DEGREES_SQL = """
WITH x AS (SELECT vertex_id, unnest(neighbors) AS n FROM adjacency),
e AS (SELECT DISTINCT vertex_id AS src, n AS dst FROM x WHERE n IS NOT NULL AND n <> vertex_id),
v AS (SELECT vertex_id AS id FROM adjacency UNION SELECT n FROM x WHERE n IS NOT NULL)
SELECT v.id AS vertex_id,
       (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree,
       (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree
FROM v
"""

# Vertices per undirected degree.
DEGREE_DISTRIBUTION_SQL = """
WITH x AS (SELECT vertex_id, unnest(neighbors) AS n FROM adjacency),
p AS (SELECT DISTINCT least(vertex_id, n) AS a, greatest(vertex_id, n) AS b FROM x WHERE n IS NOT NULL AND n <> vertex_id),
v AS (SELECT vertex_id AS id FROM adjacency UNION SELECT n FROM x WHERE n IS NOT NULL),
deg AS (SELECT v.id, count(p.a) AS degree FROM v LEFT JOIN p ON v.id = p.a OR v.id = p.b GROUP BY v.id)
SELECT degree, count(*) AS n_vertices FROM deg GROUP BY degree
"""

# Listed neighbours without a line, with their distinct listers.
UNDECLARED_VERTICES_SQL = """
WITH x AS (SELECT vertex_id, unnest(neighbors) AS n FROM adjacency)
SELECT n AS vertex_id, count(DISTINCT vertex_id) AS n_listers FROM x
WHERE n IS NOT NULL AND n NOT IN (SELECT vertex_id FROM adjacency)
GROUP BY n
"""

# Edges to declared vertices whose reverse is missing.
ONE_WAY_EDGES_SQL = """
WITH x AS (SELECT vertex_id, unnest(neighbors) AS n FROM adjacency),
e AS (SELECT DISTINCT vertex_id AS src, n AS dst FROM x WHERE n IS NOT NULL AND n <> vertex_id)
SELECT src, dst FROM e
WHERE dst IN (SELECT vertex_id FROM adjacency)
  AND NOT EXISTS (SELECT 1 FROM e r WHERE r.src = e.dst AND r.dst = e.src)
"""

# Ten vertices of highest undirected degree.
HUB_VERTICES_TOP10_SQL = """
WITH x AS (SELECT vertex_id, unnest(neighbors) AS n FROM adjacency),
p AS (SELECT DISTINCT least(vertex_id, n) AS a, greatest(vertex_id, n) AS b FROM x WHERE n IS NOT NULL AND n <> vertex_id),
deg AS (SELECT id, count(*) AS degree FROM (SELECT a AS id FROM p UNION ALL SELECT b FROM p) GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY degree DESC, id) AS INTEGER) AS rank, id AS vertex_id, degree
FROM deg ORDER BY degree DESC, id LIMIT 10
"""

# Defect counts of the adjacency table.
GRAPH_VALIDATION_REPORT_SQL = """
WITH x AS (SELECT vertex_id, unnest(neighbors) AS n FROM adjacency),
e AS (SELECT DISTINCT vertex_id AS src, n AS dst FROM x WHERE n IS NOT NULL AND n <> vertex_id)
SELECT
  (SELECT count(*) FROM adjacency) AS n_lines,
  (SELECT count(DISTINCT vertex_id) FROM adjacency) AS n_declared,
  (SELECT count(DISTINCT n) FROM x WHERE n IS NOT NULL AND n NOT IN (SELECT vertex_id FROM adjacency)) AS n_undeclared,
  (SELECT count(*) FROM (SELECT vertex_id FROM adjacency GROUP BY vertex_id HAVING count(*) > 1)) AS n_split_vertices,
  (SELECT count(*) FROM adjacency WHERE neighbors IS NULL) AS n_null_lists,
  (SELECT count(*) FROM adjacency WHERE neighbors IS NOT NULL AND len(neighbors) = 0) AS n_empty_lists,
  (SELECT count(DISTINCT vertex_id) FROM x WHERE n = vertex_id) AS n_self_loop_vertices,
  (SELECT count(DISTINCT vertex_id) FROM (SELECT vertex_id, n FROM x WHERE n IS NOT NULL
     GROUP BY vertex_id, n HAVING count(*) > 1)) AS n_repeat_vertices,
  (SELECT count(*) FROM e WHERE dst IN (SELECT vertex_id FROM adjacency)
     AND NOT EXISTS (SELECT 1 FROM e r WHERE r.src = e.dst AND r.dst = e.src)) AS n_one_way_edges
"""


# Undirected pairs cp, both directions ce, vertices cv and the converged labels cc.
CC_CTES = """
cx AS (SELECT vertex_id, unnest(neighbors) AS n FROM adjacency),
cp AS MATERIALIZED (SELECT DISTINCT least(vertex_id, n) AS a, greatest(vertex_id, n) AS b
                    FROM cx WHERE n IS NOT NULL AND n <> vertex_id),
ce AS MATERIALIZED (SELECT a AS src, b AS dst FROM cp UNION ALL SELECT b, a FROM cp),
cv AS MATERIALIZED (SELECT vertex_id AS id FROM adjacency UNION SELECT n FROM cx WHERE n IS NOT NULL),
cc(id, component) USING KEY (id) AS (
  SELECT id, id FROM cv
  UNION
  SELECT ce.dst, min(c.component)
  FROM cc c JOIN ce ON ce.src = c.id JOIN recurring.cc cur ON cur.id = ce.dst
  GROUP BY ce.dst, cur.component
  HAVING min(c.component) < cur.component)
"""

# Smallest id of each vertex's connected component.
CONNECTED_COMPONENTS_SQL = "WITH RECURSIVE " + CC_CTES + "SELECT id, component FROM cc"

# Vertices and distinct undirected edges per component.
COMPONENT_EDGE_COUNTS_SQL = "WITH RECURSIVE " + CC_CTES + """
SELECT c.component, c.n_vertices, coalesce(k.n_edges, 0) AS n_edges
FROM (SELECT component, count(*) AS n_vertices FROM cc GROUP BY component) c
LEFT JOIN (SELECT cc.component, count(*) AS n_edges FROM cp JOIN cc ON cp.a = cc.id GROUP BY cc.component) k
  USING (component)
"""

# Ten largest components.
LARGEST_COMPONENTS_SQL = "WITH RECURSIVE " + CC_CTES + """
SELECT CAST(row_number() OVER (ORDER BY n_vertices DESC, component) AS INTEGER) AS rank, component, n_vertices
FROM (SELECT component, count(*) AS n_vertices FROM cc GROUP BY component)
ORDER BY n_vertices DESC, component LIMIT 10
"""

# Components per size.
COMPONENT_SIZE_DISTRIBUTION_SQL = "WITH RECURSIVE " + CC_CTES + """
SELECT n_vertices, count(*) AS n_components
FROM (SELECT component, count(*) AS n_vertices FROM cc GROUP BY component) GROUP BY n_vertices
"""

# Breadth-first hop counts from each component's smallest id.
_HOPS_CTE = """,
hop(id, component, hops) USING KEY (id) AS (
  SELECT DISTINCT component, component, CAST(0 AS BIGINT) FROM cc
  UNION
  SELECT ce.dst, min(h.component), min(h.hops) + 1
  FROM hop h JOIN ce ON ce.src = h.id
  WHERE ce.dst NOT IN (SELECT id FROM recurring.hop)
  GROUP BY ce.dst)
"""
HOP_DISTANCE_TO_COMPONENT_MIN_SQL = "WITH RECURSIVE " + CC_CTES + _HOPS_CTE + "SELECT id, component, hops FROM hop"

# Rounds until minimum-label spreading settles.
ROUNDS_TO_CONVERGE_SQL = ("WITH RECURSIVE " + CC_CTES + _HOPS_CTE
                          + "SELECT CAST(coalesce(max(hops), 0) AS BIGINT) AS rounds FROM hop")

# Five-round labels against converged labels.
FIVE_ROUND_LABEL_ERRORS_SQL = "WITH RECURSIVE " + FIVE_ROUNDS_CTES + "," + CC_CTES + """
SELECT count(*) AS n_vertices,
       count(*) FILTER (WHERE r5.component IS DISTINCT FROM cc.component) AS n_wrong,
       count(DISTINCT r5.component) AS n_labels,
       count(DISTINCT cc.component) AS n_components
FROM r5 JOIN cc USING (id)
"""


def _adj(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_adjacency(spark, tables_dir)


def five_round_labels(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None,
                      rounds: int = 5) -> DataFrame:
    """Labels after ``rounds`` rounds with every round stored under ``snapshot_dir``."""
    return P.propagate_labels(_adj(spark, tables_dir), rounds=rounds, snapshot_dir=snapshot_dir)


def graph_component_sizes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-round label sizes over all vertices, written as ``component<TAB>n_vertices`` text.

    ``out_dir/rounds`` keeps each round's labels; ``out_dir/sizes`` the text.
    """
    root = out_dir or new_run_dir(spark, "graph_component_sizes")
    labels = five_round_labels(spark, tables_dir, f"{root}/rounds")
    text.write_component_sizes(P.component_sizes(labels), f"{root}/sizes", "tsv")
    return text.read_component_sizes_text(spark, f"{root}/sizes", "tsv")


def declared_component_sizes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-round label sizes counted over declared vertices, written as ``(component,n_vertices)``."""
    root = out_dir or new_run_dir(spark, "declared_component_sizes")
    adj = _adj(spark, tables_dir)
    labels = P.propagate_labels(adj, snapshot_dir=f"{root}/rounds")
    declared = labels.join(G.declared_ids(adj), "id", "left_semi")
    text.write_component_sizes(P.component_sizes(declared), f"{root}/sizes", "tuple")
    return text.read_component_sizes_text(spark, f"{root}/sizes", "tuple")


def write_component_size_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               mode: str = "errorifexists") -> DataFrame:
    """Write the five-round sizes in the ``tsv``, ``space`` and ``tuple`` layouts; return ``(layout, line)``."""
    root = out_dir or new_run_dir(spark, "component_size_files")
    sizes = cut_lineage(P.component_sizes(five_round_labels(spark, tables_dir)))
    frames = []
    for layout in text.COMPONENT_LAYOUTS:
        text.write_component_sizes(sizes, f"{root}/{layout}", layout, mode=mode)
        frames.append(spark.read.text(f"{root}/{layout}").select(F.lit(layout).alias("layout"),
                                                                   F.col("value").alias("line")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def attach_adjacency_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-round label and neighbour list of every vertex; undeclared vertices have an empty list."""
    return G.attach_adjacency_outer(five_round_labels(spark, tables_dir), _adj(spark, tables_dir))


def attach_adjacency_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-round label and neighbour list of every declared vertex."""
    return G.attach_adjacency_inner(five_round_labels(spark, tables_dir), _adj(spark, tables_dir))


def propagate_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round from the seed labels: ``(id, component)`` over every vertex."""
    adj = _adj(spark, tables_dir)
    seeds = P.seed_labels(adj)
    return P.propagate_once(seeds, G.directed_edges(adj)).select("id", "component")


def propagate_labels_resumable(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Five rounds with snapshots of rounds 0-5; rerun with the same folder to resume."""
    return five_round_labels(spark, tables_dir, snapshot_dir).select("id", "component")


def label_changes_per_round(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Vertices whose label changed in each of rounds 1-5, read from the stored rounds."""
    root = snapshot_dir or new_run_dir(spark, "label_changes")
    five_round_labels(spark, tables_dir, root)
    frames = [spark.read.parquet(f"{root}/round={k:04d}")
              .agg(F.count(F.when(F.col("changed"), 1)).alias("n_changed"))
              .select(F.lit(k).cast("int").alias("round"), "n_changed") for k in range(1, 6)]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _components(adj: DataFrame, max_rounds: int = 100) -> tuple[DataFrame, DataFrame]:
    pairs = cut_lineage(G.undirected_edges(adj))  # used several times
    labels = C.connected_components(G.all_vertices(adj), pairs, max_rounds, stored=True)
    return labels, pairs


def connected_components(spark: SparkSession, tables_dir: str, max_rounds: int = 100) -> DataFrame:
    """Weakly connected components to convergence; raises if not settled within ``max_rounds``."""
    labels, _ = _components(_adj(spark, tables_dir), max_rounds)
    return labels


def five_round_label_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many five-round labels differ from the true component labels."""
    adj = _adj(spark, tables_dir)
    five = P.propagate_labels(adj).select("id", F.col("component").alias("five"))
    true_labels, _ = _components(adj)
    joined = five.join(true_labels, "id")
    return joined.agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.count(F.when(~F.col("five").eqNullSafe(F.col("component")), 1)).alias("n_wrong"),
        F.count_distinct("five").alias("n_labels"),
        F.count_distinct("component").alias("n_components"),
    )


def component_edge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels, pairs = _components(_adj(spark, tables_dir))
    return C.component_edge_counts(cut_lineage(labels), pairs)


def largest_components(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest components, ties by smaller label."""
    labels, _ = _components(_adj(spark, tables_dir))
    order = [F.col("n_vertices").desc(), F.col("component")]
    top = C.component_sizes(labels).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "component", "n_vertices")


def component_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels, _ = _components(_adj(spark, tables_dir))
    return C.component_sizes(labels).groupBy("n_vertices").agg(F.count(F.lit(1)).alias("n_components"))


def critical_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges whose loss would split a component, and how many vertices each would cut off."""
    labels, pairs = _components(_adj(spark, tables_dir))
    return bridges.critical_edges(pairs, labels)


def hop_distance_to_component_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels, pairs = _components(_adj(spark, tables_dir))
    return C.hop_distances(labels, pairs)


def rounds_to_converge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounds minimum-label spreading needs: the largest hop distance from a component's smallest id."""
    hops = hop_distance_to_component_min(spark, tables_dir)
    return hops.agg(F.coalesce(F.max("hops"), F.lit(0)).cast("bigint").alias("rounds"))


def adjacency_to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.adjacency_to_edges(_adj(spark, tables_dir))


def undirected_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.undirected_edges(_adj(spark, tables_dir))


def merge_duplicate_vertex_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One line per declared vertex, stored as a new adjacency table and read back."""
    path = out_dir or new_run_dir(spark, "merged_adjacency")
    storage.publish_parquet(G.merge_duplicate_lines(_adj(spark, tables_dir)), path)
    return spark.read.parquet(path)


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.vertex_degrees(_adj(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.degree_distribution(_adj(spark, tables_dir))


def undeclared_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.undeclared_vertices(_adj(spark, tables_dir))


def one_way_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.one_way_edges(_adj(spark, tables_dir))


def graph_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.validation_report(_adj(spark, tables_dir))


def hub_vertices_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.top_hubs(_adj(spark, tables_dir), 10)
