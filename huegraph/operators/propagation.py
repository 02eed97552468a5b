"""Minimum-label propagation for a fixed number of synchronous rounds.

Round 0 labels every declared vertex with its own id and every undeclared
vertex with null. In round k+1 every vertex takes the least of its own label
and the round-k labels of the vertices with an edge to it. After k rounds a
vertex holds the smallest declared id with a directed path of at most k
edges to it; this is the true component only if k reaches the graph's depth.

Each round is one join of the edges with the labels that changed in the
previous round (an unchanged label has already been delivered), one union
with the current labels and one ``min`` per vertex, which Spark aggregates
partially before the shuffle. The round's labels are stored as a snapshot
folder and read back, which both keeps every round inspectable and cuts the
plan, so round k does not recompute rounds 1..k-1. A snapshot is written
under a temporary name and renamed when complete: a run stopped mid-round
resumes from the last complete snapshot and never reads a partial one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huegraph.operators.graph import declared_ids, directed_edges, vertex_roles
from huegraph.session import new_run_dir
from huegraph.sources import storage

# Stored round labels: (id, component, changed). ``changed`` marks vertices
# whose label differs from the previous round (gaining a first label counts).

def seed_labels(adj: DataFrame) -> DataFrame:
    """Round 0 over ``V``: declared vertices hold their own id, undeclared ones null."""
    roles = vertex_roles(adj)
    is_declared = F.col("declared") == 1
    return roles.select("id", F.when(is_declared, F.col("id")).alias("component"), is_declared.alias("changed"))


def propagate_once(labels: DataFrame, edges: DataFrame, senders: DataFrame | None = None) -> DataFrame:
    """One synchronous round: each vertex takes the least of its label and its in-neighbours' labels.

    ``senders`` are the labelled vertices whose label must be delivered this
    round (by default all labelled vertices). Returns ``(id, component, changed)``.
    """
    if senders is None:
        senders = labels.where(F.col("component").isNotNull())
    messages = send_labels(senders, edges).withColumn("own", F.lit(False))
    candidates = labels.select("id", "component", F.lit(True).alias("own")).unionByName(messages)
    merged = candidates.groupBy("id").agg(
        F.min("component").alias("component"),
        F.min(F.when(F.col("own"), F.col("component"))).alias("previous"),
        F.max(F.col("own").cast("int")).alias("known"),
    )
    return merged.where(F.col("known") == 1).select(
        "id", "component", (~F.col("component").eqNullSafe(F.col("previous"))).alias("changed"))


def _round_path(root: str, k: int) -> str:
    return f"{root}/round={k:04d}"


def snapshot_labels(labels: DataFrame, snapshot_dir: str, round_no: int) -> DataFrame:
    """Store one round's labels as ``snapshot_dir/round=<k>`` (all-or-nothing) and read them back.

    The stored rows can be inspected, and a run can resume from them.
    """
    path = _round_path(snapshot_dir, round_no)
    storage.publish_parquet(labels, path)
    return labels.sparkSession.read.parquet(path)


def last_complete_round(spark, root: str) -> int | None:
    """Highest round with a complete snapshot under ``root`` (temporary folders never count)."""
    rounds = [int(name.split("=")[1]) for name in storage.list_names(spark, root)
              if name.startswith("round=") and "." not in name]
    return max(rounds) if rounds else None


class OtherGraph(ValueError):
    """Raised when a snapshot folder holds rounds of another graph than the one given."""


def _check_same_rows(stored: DataFrame, given: DataFrame, root: str) -> None:
    """Raise unless both hold the same rows, told by their number and the exact sum of their hashes."""
    def digest(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(20, 0)"))).first())

    if digest(stored) != digest(given):
        raise OtherGraph(f"{root} holds rounds of another graph; use a new folder")


def propagate_labels(adj: DataFrame, rounds: int = 5, snapshot_dir: str | None = None,
                     on_round: Callable[[int, DataFrame], None] | None = None,
                     undeclared: str = "keep") -> DataFrame:
    """Labels after exactly ``rounds`` rounds, over every vertex of ``V``.

    Every round's ``(id, component, changed)`` is stored under
    ``snapshot_dir/round=k``. If the folder already holds complete rounds, the
    run resumes after the last of them, or raises ``OtherGraph`` if they belong
    to another graph. Returns the final snapshot's rows;
    with ``undeclared="drop"`` only declared vertices are returned. Undeclared
    vertices own no edges, so dropping them at the end gives the same labels
    as never creating them. Labels and edges are both stored tables, so Spark
    can split the label join where one source owns very many edges.
    """
    if undeclared not in ("keep", "drop"):
        raise ValueError("undeclared must be 'keep' or 'drop'")
    labels = _propagate(adj, rounds, snapshot_dir, on_round)
    if undeclared == "drop":
        labels = labels.join(declared_ids(adj), "id", "left_semi")
    return labels


def _propagate(adj: DataFrame, rounds: int, snapshot_dir: str | None,
               on_round: Callable[[int, DataFrame], None] | None) -> DataFrame:
    spark = adj.sparkSession
    root = snapshot_dir or new_run_dir(spark, "labels")
    edges_path = f"{root}/edges"
    if storage.exists(spark, edges_path):
        _check_same_rows(spark.read.parquet(edges_path), directed_edges(adj), root)
    else:
        storage.publish_parquet(directed_edges(adj), edges_path)
    edges = spark.read.parquet(edges_path)
    done = last_complete_round(spark, root)
    if done is not None:
        _check_same_rows(spark.read.parquet(_round_path(root, 0)), seed_labels(adj), root)
    else:
        snapshot_labels(seed_labels(adj), root, 0)
        done = 0
    labels = spark.read.parquet(_round_path(root, done))
    if on_round is not None:
        for k in range(0, done + 1):
            on_round(k, spark.read.parquet(_round_path(root, k)))
    for k in range(done + 1, rounds + 1):
        senders = labels.where(F.col("changed") & F.col("component").isNotNull())
        labels = snapshot_labels(propagate_once(labels, edges, senders), root, k)
        if on_round is not None:
            on_round(k, labels)
    if rounds < done:
        labels = spark.read.parquet(_round_path(root, rounds))
    return labels


def component_sizes(labels: DataFrame) -> DataFrame:
    """Vertices per label: ``(component, n_vertices)``."""
    return (labels.where(F.col("component").isNotNull())
            .groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices")))


def send_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Each labelled vertex's label, delivered to the targets of its edges: ``(id, component)``."""
    senders = labels.where(F.col("component").isNotNull()).select(F.col("id").alias("src"), "component")
    return edges.join(senders, "src").select(F.col("dst").alias("id"), "component")


def sort_components(sizes: DataFrame) -> DataFrame:
    """Component sizes ascending by label (not by size)."""
    return sizes.orderBy("component")
