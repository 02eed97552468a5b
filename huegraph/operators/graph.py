"""Graph structure operators over an adjacency table ``(vertex_id, neighbors)``.

A vertex is *declared* if it owns at least one line; a vertex that only
appears inside lists is *undeclared*. A vertex's lines are combined, a null
list counts as empty and null elements are ignored. ``V`` is every declared
id and every listed neighbour, each once.

Everything is expressed as explodes, distincts and aggregations keyed by
vertex ids or id pairs. Where a result needs facts from several directions
(out-degree and in-degree, say) the facts are emitted as rows and summed in
one aggregation instead of joining per-fact tables, which saves shuffles.
Hub vertices with huge lists only create many rows with distinct pair keys,
never one heavy key in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def adjacency_to_edges(adj: DataFrame) -> DataFrame:
    """One directed ``(src, dst)`` row per non-null listed neighbour, repeats kept."""
    return (adj.select(F.col("vertex_id").alias("src"), F.explode("neighbors").alias("dst"))
            .where(F.col("dst").isNotNull()))


def directed_edges(adj: DataFrame) -> DataFrame:
    """Distinct directed edges without self-loops: what label propagation follows."""
    return adjacency_to_edges(adj).where(F.col("src") != F.col("dst")).distinct()


def undirected_edges(adj: DataFrame) -> DataFrame:
    """Distinct unordered pairs ``(a, b)``, ``a < b``, whichever side listed them."""
    edges = adjacency_to_edges(adj).where(F.col("src") != F.col("dst"))
    return edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def declared_ids(adj: DataFrame) -> DataFrame:
    return adj.select(F.col("vertex_id").alias("id")).distinct()


def vertex_roles(adj: DataFrame) -> DataFrame:
    """``(id, declared)`` per vertex of ``V``: 1 if it owns a line, else 0.

    One generator per line emits the owner and its listed neighbours, so the
    adjacency table is scanned once and the per-vertex maximum is a partial
    aggregate.
    """
    owner = F.array(F.struct(F.col("vertex_id").alias("id"), F.lit(1).alias("declared")))
    listed = F.transform(F.coalesce(F.col("neighbors"), F.array().cast("array<bigint>")),
                         lambda n: F.struct(n.alias("id"), F.lit(0).alias("declared")))
    rows = adj.select(F.inline(F.concat(owner, listed))).where(F.col("id").isNotNull())
    return rows.groupBy("id").agg(F.max("declared").alias("declared"))


def all_vertices(adj: DataFrame) -> DataFrame:
    """``V``: every declared id and every non-null listed neighbour, once each."""
    return vertex_roles(adj).select("id")


def merge_duplicate_lines(adj: DataFrame) -> DataFrame:
    """One row per declared vertex: all its non-null neighbours, de-duplicated, ascending.

    Pairs are de-duplicated before they are gathered, so a vertex listed on
    many lines (a hub) is reduced in parallel before its single output row is
    built.
    """
    pairs = adjacency_to_edges(adj).distinct()
    owners = adj.select("vertex_id", F.lit(None).cast("bigint").alias("dst"))
    rows = pairs.select(F.col("src").alias("vertex_id"), "dst").unionByName(owners)
    return rows.groupBy("vertex_id").agg(F.array_sort(F.collect_list("dst")).alias("neighbors"))


def vertex_degrees(adj: DataFrame) -> DataFrame:
    """Out- and in-degree over distinct non-self edges, for every vertex of ``V``."""
    edges = directed_edges(adj)
    facts = (edges.select(F.col("src").alias("vertex_id"), F.lit(1).alias("o"), F.lit(0).alias("i"))
             .unionByName(edges.select(F.col("dst").alias("vertex_id"), F.lit(0).alias("o"), F.lit(1).alias("i")))
             .unionByName(all_vertices(adj).select(F.col("id").alias("vertex_id"), F.lit(0).alias("o"),
                                                   F.lit(0).alias("i"))))
    return facts.groupBy("vertex_id").agg(F.sum("o").cast("bigint").alias("out_degree"),
                                          F.sum("i").cast("bigint").alias("in_degree"))


def undirected_degrees(adj: DataFrame) -> DataFrame:
    """Distinct neighbours other than itself, edges taken as undirected, for every vertex of ``V``."""
    pairs = undirected_edges(adj)
    facts = (pairs.select(F.col("a").alias("vertex_id"), F.lit(1).alias("d"))
             .unionByName(pairs.select(F.col("b").alias("vertex_id"), F.lit(1).alias("d")))
             .unionByName(all_vertices(adj).select(F.col("id").alias("vertex_id"), F.lit(0).alias("d"))))
    return facts.groupBy("vertex_id").agg(F.sum("d").cast("bigint").alias("degree"))


def degree_distribution(adj: DataFrame) -> DataFrame:
    return undirected_degrees(adj).groupBy("degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def top_hubs(adj: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vertices of highest undirected degree, ties by smaller id, with their rank.

    ``orderBy().limit(k)`` plans a top-k that keeps k rows per task; the rank
    is numbered over those k rows only.
    """
    top = undirected_degrees(adj).orderBy(F.col("degree").desc(), F.col("vertex_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("degree").desc(), F.col("vertex_id")))
    return top.select(rank.cast("int").alias("rank"), "vertex_id", "degree")


def undeclared_vertices(adj: DataFrame) -> DataFrame:
    """Listed neighbours that own no line, with the number of distinct vertices listing them."""
    pairs = adjacency_to_edges(adj).select("src", "dst").distinct()
    undeclared = pairs.join(declared_ids(adj), pairs.dst == F.col("id"), "left_anti")
    return undeclared.groupBy(F.col("dst").alias("vertex_id")).agg(F.count(F.lit(1)).alias("n_listers"))


def one_way_edges(adj: DataFrame) -> DataFrame:
    """Distinct ``src -> dst`` with dst declared and no line of dst listing src."""
    edges = directed_edges(adj)
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    to_declared = edges.join(declared_ids(adj).withColumnRenamed("id", "dst"), "dst", "left_semi")
    return to_declared.join(reverse, ["src", "dst"], "left_anti").select("src", "dst")


def validation_report(adj: DataFrame) -> DataFrame:
    """One row of counts describing the defects of an adjacency table.

    Each metric is computed as a tiny aggregate, tagged with its name and
    folded into one row by a conditional sum, so no cross join is needed.
    """
    lines = adj.select(
        "vertex_id",
        F.col("neighbors").isNull().alias("is_null"),
        (F.col("neighbors").isNotNull() & (F.size("neighbors") == 0)).alias("is_empty"))
    per_vertex = lines.groupBy("vertex_id").agg(F.count(F.lit(1)).alias("n_lines"))
    listed = adjacency_to_edges(adj)
    pair_counts = listed.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    metrics = [
        lines.agg(F.count(F.lit(1)).alias("v")).withColumn("name", F.lit("n_lines")),
        per_vertex.agg(F.count(F.lit(1)).alias("v")).withColumn("name", F.lit("n_declared")),
        undeclared_vertices(adj).agg(F.count(F.lit(1)).alias("v")).withColumn("name", F.lit("n_undeclared")),
        per_vertex.where(F.col("n_lines") > 1).agg(F.count(F.lit(1)).alias("v"))
        .withColumn("name", F.lit("n_split_vertices")),
        lines.agg(F.count(F.when(F.col("is_null"), 1)).alias("v")).withColumn("name", F.lit("n_null_lists")),
        lines.agg(F.count(F.when(F.col("is_empty"), 1)).alias("v")).withColumn("name", F.lit("n_empty_lists")),
        listed.where(F.col("src") == F.col("dst")).agg(F.count_distinct("src").alias("v"))
        .withColumn("name", F.lit("n_self_loop_vertices")),
        pair_counts.where(F.col("n") > 1).agg(F.count_distinct("src").alias("v"))
        .withColumn("name", F.lit("n_repeat_vertices")),
        one_way_edges(adj).agg(F.count(F.lit(1)).alias("v")).withColumn("name", F.lit("n_one_way_edges")),
    ]
    stacked = metrics[0]
    for metric in metrics[1:]:
        stacked = stacked.unionByName(metric)
    names = ["n_lines", "n_declared", "n_undeclared", "n_split_vertices", "n_null_lists", "n_empty_lists",
             "n_self_loop_vertices", "n_repeat_vertices", "n_one_way_edges"]
    return stacked.agg(*[
        F.coalesce(F.sum(F.when(F.col("name") == n, F.col("v"))), F.lit(0)).cast("bigint").alias(n)
        for n in names])


def combined_lists(adj: DataFrame) -> DataFrame:
    """``(id, neighbors)`` per declared vertex: the non-null neighbours of all its lines, repeats kept, ascending."""
    listed = adj.select(F.col("vertex_id").alias("id"), F.explode_outer("neighbors").alias("n"))
    return listed.groupBy("id").agg(F.array_sort(F.collect_list("n")).alias("neighbors"))


def attach_adjacency_outer(labels: DataFrame, adj: DataFrame) -> DataFrame:
    """``(id, component, neighbors)`` for every vertex of ``labels``; an undeclared vertex gets an empty list."""
    empty = F.array().cast("array<bigint>")
    return (labels.join(combined_lists(adj), "id", "left")
            .select("id", "component", F.coalesce("neighbors", empty).alias("neighbors")))


def attach_adjacency_inner(labels: DataFrame, adj: DataFrame) -> DataFrame:
    """``(id, component, neighbors)`` for declared vertices of ``labels`` only; undeclared ones are dropped."""
    return labels.join(combined_lists(adj), "id").select("id", "component", "neighbors")
