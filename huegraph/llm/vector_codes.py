"""Vectors compressed to short codes: one codebook entry for each part of a vector.

Codebooks are trained on all vectors by alternating assignment and averaging in
whole numbers, so results don't depend on how rows are spread over tasks.

The nearest entry is found by equal-average search. Entries are sorted by the sum
of their components, and the search goes outward from the part's own sum. By
the Cauchy-Schwarz inequality an entry is at least as far as the squared gap
between the sums divided by the number of components; when that exceeds the
best distance, no entry further out can be nearer or as near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huegraph.llm.vectors import matrix, whole_vectors
from huegraph.session import cut_lineage

_FAR = 1 << 31


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry to each part, the first of equally near ones, and its squared distance."""
    width = parts.shape[1]
    sums = entries.sum(1)
    order = np.argsort(sums, kind="stable")
    sums = np.concatenate([[-_FAR], sums[order], [_FAR]])  # both ends are too far away to be taken
    own = parts.sum(1)
    after = np.searchsorted(sums, own)
    before = after - 1
    best = np.full(len(parts), np.iinfo(np.int64).max // width)
    code = np.full(len(parts), len(entries))
    open_ = np.arange(len(parts))
    while len(open_):
        down, up = own[open_] - sums[before[open_]], sums[after[open_]] - own[open_]
        lower, gap = down <= up, np.minimum(down, up)
        go_on = (gap < _FAR // 2) & (gap * gap <= width * best[open_])
        open_, lower = open_[go_on], lower[go_on]
        entry = order[np.where(lower, before[open_], after[open_]) - 1]
        before[open_] -= lower
        after[open_] += ~lower
        distance = ((parts[open_] - entries[entry]) ** 2).sum(1)
        better = (distance < best[open_]) | (distance == best[open_]) & (entry < code[open_])
        best[open_[better]], code[open_[better]] = distance[better], entry[better]
    return code, best


def _first_entries(vectors: DataFrame, n_entries: int, n_parts: int) -> np.ndarray:
    """``[part, entry, component]`` of the vectors with the smallest ids; of rows that share an id, the smallest vector."""
    ids = [row.id for row in vectors.where("id is not null").select("id").distinct().orderBy("id").limit(n_entries).collect()]
    rows = vectors.where(F.col("id").isin(ids)).groupBy("id").agg(F.min("v").alias("v")).orderBy("id").collect()
    return np.array([row.v for row in rows], np.int64).reshape(len(rows), n_parts, -1).swapaxes(0, 1)


def _averaged(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with every entry replaced by the floored mean of the parts it is nearest to; unused entries stay."""
    n_parts, n_entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts, n_entries, width + 1), np.int64)  # the last of each is the number of parts
        for batch in batches:
            v = matrix(batch["v"]).reshape(-1, n_parts, width)
            for at in range(n_parts):
                code, _ = nearest(v[:, at], books[at])
                np.add.at(totals[at], code, np.pad(v[:, at], ((0, 0), (0, 1)), constant_values=1))
        yield pa.record_batch([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["cell", "total"])

    sums = vectors.select("v").mapInArrow(add_up, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(n_parts * n_entries * (width + 1), np.int64)
    totals[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    totals = totals.reshape(n_parts, n_entries, width + 1)
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)


def train_codebooks(vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks ``[part, entry, component]`` for ``vectors (id, v)``, which have one length.

    They start from the vectors with the smallest ids; a table with fewer ids gives fewer
    entries. One row for each component of an entry reaches the driver in each round.
    """
    books = _first_entries(vectors, n_entries, n_parts)
    for _ in range(rounds if books.size else 0):
        books = _averaged(vectors, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``(id, label, code, error)``: a byte for each part, and the squared distance to what the code stands for."""
    n_parts, _, width = books.shape

    def code_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch["v"]).reshape(-1, n_parts, width)
            found = [nearest(v[:, at], books[at]) for at in range(n_parts)]
            codes = np.stack([code for code, _ in found], 1).astype(np.uint8)
            yield pa.record_batch([batch["id"], batch["label"], pa.array([row.tobytes() for row in codes], pa.binary()),
                                   pa.array(sum(error for _, error in found))], ["id", "label", "code", "error"])

    return vectors.mapInArrow(code_rows, "id bigint, label bigint, code binary, error bigint")


def compress(vectors: DataFrame, scale: int = 4096, n_parts: int = 8, n_entries: int = 16, rounds: int = 6, id_col: str = "vec_id",
             vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``(id, label, code, error)`` of every usable vector, and the codebooks.

    Components are scaled to whole numbers first. Rows without a vector or
    with a component that is null or not finite are left out, and so are vectors
    shorter than the longest. Repeated rows count and are coded each; a
    row without an id is coded, but can't start an entry. An empty table gives
    no rows and empty codebooks.
    """
    whole = cut_lineage(whole_vectors(vectors, scale, id_col, vector_col, label_col))
    length = whole.agg(F.max(F.size("v"))).first()[0] or 0
    if length % n_parts:
        raise ValueError(f"vectors of {length} components can't be cut into {n_parts} equal parts")
    whole = whole.where(F.size("v") == length)
    books = train_codebooks(whole, n_parts, n_entries, rounds) if length else np.zeros((n_parts, 0, 0), np.int64)
    return (encode(whole, books) if books.size else whole.limit(0).selectExpr("id", "label", "binary('') code", "id error")), books


def add_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` rows with ``label_error``, the error summed over all rows of the same label; rows without one count together."""
    coded = cut_lineage(coded)
    sums = cut_lineage(coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
