"""Hard negatives for training on pairs: rows of another label that score just below a positive.

An anchor's positives are the rows of its own label with the highest inner
products. For each positive, its hard negatives are the highest-scoring rows of
other labels inside a window relative to the positive's score.

Rows are packed into R-trees by sort-tile-recursive: a range partition on the
first coordinate gives every tree a slab of all rows, which the tree cuts further by
its widest coordinates. The smallest box around a node's rows bounds each term of
an inner product from both sides, and so the product. Anchors come in blocks;
a block searches a tree best box first and passes over boxes that lie outside all
windows or strictly below the worst result kept so far. Every block
meets every tree in a group of bounded size, and the best of all trees are ranked.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huegraph.llm.vectors import matrix, whole_vectors
from huegraph.session import cut_lineage

TREE_ROWS, ANCHOR_ROWS = 4096, 8192
_LEAF, _FANOUT, _TOGETHER = 256, 4, 1024
_NONE = -(1 << 62)
#: Below and above every score.
_LOWEST, _HIGHEST = -(1 << 48), 1 << 48


class Tree:
    """An R-tree over rows of whole numbers; each node covers a run of rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, v: np.ndarray):
        self.rows = np.arange(len(ids))
        self.runs: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self._pack(v, 0, len(ids))
        self.v, self.ids, self.labels = v[self.rows].astype(float), ids[self.rows], labels[self.rows]
        self.low = np.array([self.v[a:b].min(0) for a, b in self.runs])
        self.high = np.array([self.v[a:b].max(0) for a, b in self.runs])
        # A score and the row's place by falling id in one number: the larger, the better.
        self.bits = len(ids).bit_length()
        self.by_place = np.sort(ids)[::-1]
        self.place = np.empty(len(ids), np.int64)
        self.place[np.argsort(-self.ids, kind="stable")] = np.arange(len(ids))

    def _pack(self, v: np.ndarray, start: int, stop: int) -> int:
        node = len(self.runs)
        self.runs.append((start, stop))
        self.children.append([])
        if stop - start > _LEAF:
            run = self.rows[start:stop]
            widest = np.ptp(v[run], axis=0).argmax()
            self.rows[start:stop] = run[np.argsort(v[run, widest], kind="stable")]
            cuts = np.linspace(start, stop, _FANOUT + 1).astype(int)
            self.children[node] = [self._pack(v, a, b) for a, b in zip(cuts, cuts[1:])]
        return node

    def search(self, ids: np.ndarray, labels: np.ndarray, v: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, most: int):
        """The ``most`` best rows for each anchor and each of its windows ``low`` to ``high``.

        Returns arrays ``(anchor, window, id, score)``. Looks only at rows of the anchor's own label,
        without the anchor itself, or only at rows of other labels.
        """
        up, down = np.maximum(v, 0), np.minimum(v, 0)
        most_of, least_of = up @ self.high.T + down @ self.low.T, up @ self.low.T + down @ self.high.T
        best = np.full((*low.shape, most), _NONE)
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            kth = best.min(2) >> self.bits
            reach, floor = most_of[:, node, None], least_of[:, node, None]
            wanted = np.flatnonzero(((reach >= kth) & (reach >= low) & (floor <= high)).any(1))
            if not len(wanted):
                continue
            for child in self.children[node]:
                heappush(queue, (-most_of[wanted, child].max(), child))
            if not self.children[node]:
                self._compare(node, wanted, ids, labels, v, low, high, same_label, best)
        anchor, window, at = np.nonzero(best != _NONE)
        found = best[anchor, window, at]
        return anchor, window, self.by_place[found & (1 << self.bits) - 1], found >> self.bits

    def _compare(self, node, wanted, ids, labels, v, low, high, same_label, best) -> None:
        """Put the rows of a leaf that are better than the worst ones kept in their place."""
        start, stop = self.runs[node]
        scores = (v[wanted] @ self.v[start:stop].T).astype(np.int64)
        allowed = (self.labels[start:stop] == labels[wanted, None]) == same_label
        if same_label:
            allowed &= self.ids[start:stop] != ids[wanted, None]
        keys = np.where(allowed, (scores << self.bits) + self.place[start:stop], _NONE)
        for window in range(low.shape[1]):
            inside = (scores >= low[wanted, window, None]) & (scores <= high[wanted, window, None])
            better = inside & (keys > best[wanted, window].min(1)[:, None])
            some = np.flatnonzero(better.any(1))
            rows = wanted[some]
            both = np.concatenate([best[rows, window], np.where(better[some], keys[some], _NONE)], 1)
            best[rows, window] = np.partition(both, -best.shape[2], axis=1)[:, -best.shape[2]:]


def _best(trees: DataFrame, n_trees: int, anchors: DataFrame, n_blocks: int, same_label: bool, most: int) -> DataFrame:
    """``(anchor, window, id, score, rank)``: the best rows of all ``trees`` for ``anchors (id, label, v, low, high)``."""
    def search(key, rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(asked):
            tree = Tree(rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["v"]))
            ids, labels, v, low, high = asked["id"].to_numpy(), asked["label"].to_numpy(), *(matrix(asked[c]) for c in ("v", "low", "high"))
            for at in range(0, len(ids), _TOGETHER):
                part = slice(at, at + _TOGETHER)
                anchor, *rest = tree.search(ids[part], labels[part], v[part].astype(float), low[part], high[part], same_label, most)
                found.append((ids[part][anchor], *rest))
        columns = [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(column.astype(np.int64)) for column in columns], ["anchor", "window", "id", "score"])

    keys = ["tree", "block"]
    rows = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    asked = (anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
             .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1)))))
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "anchor bigint, window bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows where ``is_anchor`` is true.

    A negative scores ``low`` to ``high`` per cent of its positive. Scores are
    inner products of components scaled to whole numbers; among equal scores the smaller id is first. Rows
    without an id, a label or a whole finite vector take no part, nor do vectors
    shorter than the longest. Rows that share an id count once, with the smallest label and vector. An
    anchor without positives, and a positive without negatives, has no rows.
    """
    rows = whole_vectors(vectors, scale, id_col, vector_col, label_col).where("id is not null and label is not null")
    rows = cut_lineage(rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*"))
    n, length = rows.agg(F.count("id"), F.max(F.size("v"))).first()
    rows = rows.where(F.size("v") == (length or 0))
    trees = cut_lineage(rows.repartitionByRange(-(-n // TREE_ROWS) or 1, F.col("v")[0], "id").withColumn("tree", F.spark_partition_id()))
    n_trees = (trees.agg(F.max("tree")).first()[0] or 0) + 1
    chosen = vectors.where(is_anchor).select(F.col(id_col).cast("bigint").alias("id")).distinct()
    anchors = cut_lineage(rows.join(chosen, "id", "left_semi"))
    n_blocks = -(-anchors.count() // ANCHOR_ROWS) or 1

    everything = anchors.withColumn("low", F.array(F.lit(_LOWEST))).withColumn("high", F.array(F.lit(_HIGHEST)))
    positives = cut_lineage(_best(trees, n_trees, everything, n_blocks, True, n_positives))
    # Every anchor gets the same number of windows; those without a positive hold no score.
    in_order = [F.max(F.when(F.col("rank") == i + 1, F.col("score"))) for i in range(n_positives)]
    lows = F.array(*[F.coalesce(F.ceil(score * low / 100), F.lit(_HIGHEST)).cast("bigint") for score in in_order])
    highs = F.array(*[F.coalesce(F.floor(score * high / 100), F.lit(_LOWEST)).cast("bigint") for score in in_order])
    windows = positives.groupBy(F.col("anchor").alias("id")).agg(lows.alias("low"), highs.alias("high"))
    negatives = _best(trees, n_trees, anchors.join(windows, "id"), n_blocks, False, n_negatives)
    named = positives.select("anchor", (F.col("rank") - 1).cast("bigint").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(named, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
