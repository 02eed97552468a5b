"""Connected components to convergence, and hop distances inside components.

Components are first contracted, as in Lacki et al., "Connected Components at
Scale via Local Contractions" (2018): every vertex joins the neighbour (or itself) whose hash is the smallest,
vertices that joined the same one become one, and links inside vanish. A few such rounds leave a small part
of the edges. These go through the alternating large-star / small-star algorithm (Kiveris
et al., "Connected Components in MapReduce and Beyond", SoCC 2014), whose
number of rounds grows with the logarithm of the component size rather than with its
diameter (a 400-vertex path settles in a handful of rounds, not 400), but which
shuffles all edges it is given in every round. Both
steps are a ``min`` per vertex and a join back to the edges. The
edge table is checkpointed every round so the plan stays short and the rows
survive the loss of an executor. Vertices that own a notable share of all edge
ends are dealt over several tasks in the joins.

Hop distances come from a search by rounds over all components at once. Chains
of vertices with two neighbours are first shortened to single weighted links,
so a long path takes no more rounds than a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huegraph.session import cut_lineage, new_run_dir

#: A hub owns more than one part in ``MOST_HUBS`` of all edge ends, so there are never more hubs than that.
MOST_HUBS = 1000
#: Tasks over which the edges of one hub are dealt.
HUB_SLOTS = 64
#: Rounds of contraction before the stars; each leaves less than half of the vertices of a path, and fewer where there are more edges.
CONTRACTIONS = 3


class NotConverged(RuntimeError):
    """Raised when labels are still changing after the allowed number of rounds."""


def _normalise(pairs: DataFrame, x: str, y: str) -> DataFrame:
    return (pairs.where(F.col(x) != F.col(y))
            .select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct())


def join_hubs(rows: DataFrame, single: DataFrame, key: str, spread_by: str, hubs: list[int]) -> DataFrame:
    """Join ``rows`` to ``single``, which has one row per ``key``, without sending all rows of a hub to one task.

    The rows of each hub are dealt over slots by ``spread_by``, and the hub's single
    row is copied to each slot. ``hubs`` holds hashes of keys, so keys may be of any type.
    """
    if not hubs:
        return rows.join(single, key)
    # Equal keys of different types would have different hashes.
    single = single.withColumn(key, F.col(key).cast(rows.schema[key].dataType))
    at_hub = F.expr(f"xxhash64({key}) IN ({', '.join(f'{hub}' for hub in hubs)})")
    dealt = rows.withColumn("slot", F.when(at_hub, F.pmod(F.xxhash64(spread_by), F.lit(HUB_SLOTS)).cast("int")).otherwise(0))
    copies = F.when(at_hub, F.sequence(F.lit(0), F.lit(HUB_SLOTS - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(single.withColumn("slot", F.explode(copies)), [key, "slot"]).drop("slot")


def _picks(edges: DataFrame, salt: int) -> DataFrame:
    """``(id, into, n)``: of each vertex and its neighbours, the one with the smallest hash, and the number of neighbours.

    ``salt`` gives every round hashes of its own. Of equal hashes the smaller vertex counts.
    64-bit ids are compared with some of their bits flipped instead, so that no hash is shuffled or sorted beside them.
    """
    ends = edges.select(F.col("a").alias("id"), F.col("b").alias("v")).unionByName(edges.select(F.col("b").alias("id"), F.col("a").alias("v")))
    if dict(edges.dtypes)["a"] == dict(edges.dtypes)["b"] == "bigint":
        flipped = lambda vertex: F.col(vertex).bitwiseXOR(F.xxhash64(F.lit(salt)))
        picks = ends.groupBy("id").agg(F.min(flipped("v")).alias("nearest"), F.count(F.lit(1)).alias("n"))
        picks = picks.select("id", F.least("nearest", flipped("id")).alias("into"), "n")
        return picks.withColumn("into", flipped("into"))
    ranked = lambda vertex: F.struct(F.hash(vertex, F.lit(salt)).alias("rank"), F.col(vertex).alias("vertex"))
    picks = ends.groupBy("id").agg(F.min(ranked("v")).alias("nearest"), F.count(F.lit(1)).alias("n"))
    return picks.select("id", F.least("nearest", ranked("id"))["vertex"].alias("into"), "n")


def _contract(edges: DataFrame, picks: DataFrame, hubs: list[int]) -> DataFrame:
    """The distinct edges between what the ends of ``edges`` were merged into."""
    into = lambda end, name: picks.select(F.col("id").alias(end), F.col("into").alias(name))
    moved = join_hubs(join_hubs(edges, into("a", "x"), "a", "b", hubs), into("b", "y"), "b", "a", hubs)
    return _normalise(moved, "x", "y")


def _large_star(edges: DataFrame, hubs: list[int]) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return _normalise(join_hubs(both.where(F.col("v") > F.col("u")), smallest, "u", "v", hubs), "v", "m")


def _small_star(edges: DataFrame, hubs: list[int]) -> DataFrame:
    smallest = edges.groupBy("b").agg(F.min("a").alias("m"))
    linked = join_hubs(edges, smallest, "b", "a", hubs).select(F.col("a").alias("v"), "m")
    centre = smallest.select(F.col("b").alias("v"), "m")
    return _normalise(linked.unionByName(centre), "v", "m")


def _hubs(n_ends: Column, n_edges: int) -> Column:
    return n_ends * MOST_HUBS > 2 * n_edges


def _survey(edges: DataFrame, n_edges: int) -> tuple[bool, list[int]]:
    """Whether every edge joins a leaf to its root (no root is a leaf, no leaf has two roots), and the hashes of all hubs.

    One aggregation over the vertex roles answers both questions. ``n_edges`` is at least the number of ``edges``.
    """
    roles = (edges.select(F.col("a").alias("x"), F.lit(1).alias("root"), F.lit(0).alias("leaf"))
             .unionByName(edges.select(F.col("b").alias("x"), F.lit(0).alias("root"), F.lit(1).alias("leaf"))))
    per_vertex = roles.groupBy("x").agg(F.sum("root").alias("root"), F.sum("leaf").alias("leaf"))
    bad = (F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("root") > 0))
    hub = _hubs(F.col("root") + F.col("leaf"), n_edges)
    found = per_vertex.agg(F.max(bad).alias("unsettled"), F.collect_list(F.when(hub, F.xxhash64("x"))).alias("hubs")).first()
    return not found.unsettled, found.hubs


def star_edges(pairs: DataFrame, max_rounds: int = 100, stored: bool = False) -> DataFrame:
    """Contract undirected pairs ``(a, b)``, ``a < b``, then alternate large-star and small-star until stars remain.

    The result has one row ``(a, b)`` per non-root vertex ``b`` whose root
    ``a`` is the smallest id of its component. Pairs that are ``stored`` already are not stored again.
    """
    edges = pairs.select("a", "b") if stored else cut_lineage(pairs.select("a", "b"))
    n_edges = edges.count()
    merged = []
    for done in range(max_rounds + 1):
        if done < min(CONTRACTIONS, max_rounds):
            merged.append(cut_lineage(_picks(edges, done)))
            hubs = [row.hub for row in merged[-1].where(_hubs(F.col("n"), n_edges)).select(F.xxhash64("id").alias("hub")).collect()]
            edges = cut_lineage(_contract(edges, merged[-1], hubs))
            continue
        settled, hubs = _survey(edges, n_edges)
        if settled:
            break
        if done == max_rounds:
            raise NotConverged(f"components did not settle within {max_rounds} rounds")
        # The large-star step gives no vertex more smaller neighbours than it had, so it makes no new hubs for the small-star step.
        edges = cut_lineage(_small_star(_large_star(edges, hubs), hubs))
    if not merged:
        return edges
    roots = edges.select(F.col("b").alias("into"), F.col("a").alias("root"))
    for picks in reversed(merged):
        roots = picks.join(roots, "into", "left").select(F.col("id").alias("into"), F.coalesce("root", "into").alias("root"))
    roots = cut_lineage(roots)
    smallest = roots.groupBy("root").agg(F.min("into").alias("a"))
    return cut_lineage(roots.join(smallest, "root").where("a != into").select("a", F.col("into").alias("b")))


def connected_components(vertices: DataFrame, pairs: DataFrame, max_rounds: int = 100, stored: bool = False) -> DataFrame:
    """``(id, component)`` for every vertex, ``component`` the smallest id of its component.

    ``vertices`` has an ``id`` column (every vertex, isolated ones included);
    ``pairs`` holds the undirected edges as ``(a, b)`` with ``a < b``; ``stored`` tells that they are read from storage as they are.
    """
    stars = star_edges(pairs, max_rounds, stored)
    leaves = stars.select(F.col("b").alias("id"), F.col("a").alias("root"))
    return (vertices.select("id").distinct().join(leaves, "id", "left")
            .select("id", F.coalesce("root", "id").alias("component")))


def component_sizes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))


def component_edge_counts(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per component: vertices and distinct undirected edges (self-loops excluded)."""
    n_edges = pairs.count()
    hubs = [row.hub for row in pairs.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where(_hubs(F.col("n"), n_edges)).select(F.xxhash64("a").alias("hub")).collect()]
    edge_rows = (join_hubs(pairs, labels.select(F.col("id").alias("a"), "component"), "a", "b", hubs)
                 .select("component", F.lit(0).alias("v"), F.lit(1).alias("e")))
    vertex_rows = labels.select("component", F.lit(1).alias("v"), F.lit(0).alias("e"))
    return vertex_rows.unionByName(edge_rows).groupBy("component").agg(
        F.sum("v").cast("bigint").alias("n_vertices"), F.sum("e").cast("bigint").alias("n_edges"))


def _chains(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every arc into a chain vertex, where the chain ends: ``(source, target, before, at, hops)``.

    A chain vertex has two neighbours and isn't the smallest of its component.
    Walking on from ``target``, away from ``source``, the first vertex outside the
    chain is ``at``, reached from ``before`` after ``hops`` edges from ``source``.
    Each round joins walks end to end, so their number grows with the logarithm of the longest chain.
    Only walks that go on are joined and stored again, and only walks that start inside a chain can continue another.
    """
    inner = cut_lineage(arcs.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.min("target").alias("low"), F.max("target").alias("high"))
                        .where("n = 2").join(labels.where("id != component").select(F.col("id").alias("source")), "source"))
    inside = lambda end: inner.select(F.col("source").alias(end), F.lit(True).alias(f"{end}_inside"))
    ends = cut_lineage(inner.join(inside("low"), "low", "left").join(inside("high"), "high", "left"))
    step = lambda source, at: ends.select(
        F.col(source).alias("source"), F.col("source").alias("target"), F.col("source").alias("before"), F.col(at).alias("at"),
        F.lit(2).cast("bigint").alias("hops"), F.col(f"{source}_inside").isNotNull().alias("from_inside"), F.col(f"{at}_inside").isNotNull().alias("goes_on"))
    walks = step("low", "high").unionByName(step("high", "low"))
    spark, root, done = arcs.sparkSession, f"{new_run_dir(arcs.sparkSession, 'hops')}-chains", 0
    while True:
        walks.write.parquet(f"{root}/round={done}")
        stored = spark.read.parquet(root)
        open_ = stored.where((F.col("round") == done) & F.col("goes_on")).drop("round", "goes_on")
        if open_.isEmpty():
            return stored.where(~F.col("goes_on")).select("source", "target", "before", "at", "hops")
        onward = stored.where(F.col("from_inside") & ((F.col("round") == done) | ~F.col("goes_on"))).select(
            F.col("source").alias("before"), F.col("target").alias("at"), F.col("before").alias("next_before"),
            F.col("at").alias("next_at"), F.col("hops").alias("more"), "goes_on")
        walks = open_.join(onward, ["before", "at"]).select(
            "source", "target", F.col("next_before").alias("before"), F.col("next_at").alias("at"),
            (F.col("hops") + F.col("more") - 1).alias("hops"), "from_inside", "goes_on")
        done += 1


def hop_distances(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(id, component, hops)``: fewest undirected edges from the component's smallest id.

    ``labels`` has every vertex with its component, ``pairs`` the distinct
    undirected edges. Isolated vertices are their own roots at distance 0. The
    search starts from all roots at once and ends when no distance shrinks; its
    rounds are the links on a shortest path once chains are single links.
    """
    labels = cut_lineage(labels.select("id", "component"))
    arcs = cut_lineage(pairs.select(F.col("a").alias("source"), F.col("b").alias("target"))
                       .unionByName(pairs.select(F.col("b").alias("source"), F.col("a").alias("target"))))
    chains = _chains(arcs, labels)
    inner = chains.select(F.col("target").alias("id")).distinct()
    direct = arcs.join(inner, arcs["target"] == inner["id"], "left_anti").select("source", F.col("target").alias("at"), F.lit(1).cast("bigint").alias("hops"))
    links = direct.unionByName(chains.select("source", "at", "hops"))
    links = cut_lineage(links.join(inner, links["source"] == inner["id"], "left_anti").where("source != at"))

    # Each round stores only the distances that it found or shortened, beside those of the rounds before.
    spark, root, done = labels.sparkSession, new_run_dir(labels.sparkSession, "hops"), 0
    labels.where("id = component").select("id", F.lit(0).cast("bigint").alias("hops")).write.parquet(f"{root}/round=0")
    while not (nearer := spark.read.parquet(f"{root}/round={done}")).isEmpty():
        moved = nearer.select(F.col("id").alias("source"), F.col("hops").alias("so_far")).join(links, "source")
        offers = cut_lineage(moved.groupBy(F.col("at").alias("id")).agg(F.min(F.col("so_far") + F.col("hops")).alias("hops")))
        known = spark.read.parquet(root).join(offers.select("id"), "id", "left_semi").groupBy("id").agg(F.min("hops").alias("known"))
        done += 1
        offers.join(known, "id", "left").where("known is null or hops < known").select("id", "hops").write.parquet(f"{root}/round={done}")
    reached = cut_lineage(spark.read.parquet(root).groupBy("id").agg(F.min("hops").alias("hops")))
    within = (chains.join(reached.select(F.col("id").alias("at"), F.col("hops").alias("so_far")), "at")
              .groupBy(F.col("target").alias("id")).agg(F.min(F.col("so_far") + F.col("hops") - 1).alias("hops")))
    return labels.join(reached.unionByName(within), "id")
