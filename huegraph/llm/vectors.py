"""Vectors as whole numbers, for operators whose results must be exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger whole numbers could overflow sums of products.
LARGEST = 1 << 20


def matrix(column: pa.Array | pa.ChunkedArray, dtype=np.int64) -> np.ndarray:
    """A column of lists of one length as a matrix with a row for each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1) if len(column) else np.zeros((0, 0), dtype)


def whole_vectors(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(id, label, v)`` with every component ``x`` as ``floor(scale * x)``.

    Rows are left out whose vector is null or empty or holds a null or a
    number that isn't finite. A component beyond ``LARGEST`` after scaling is
    an error. Other columns are ignored.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch["v"]), 0))
            lists = batch["v"]
            if not len(lists):
                continue
            ends = np.cumsum(pc.list_value_length(lists).to_numpy())
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)  # nulls become NaN
            good = np.logical_and.reduceat(np.isfinite(values), np.concatenate([[0], ends[:-1]]))
            whole = np.floor(np.where(np.isfinite(values), values, 0) * scale)
            if np.abs(whole).max() > LARGEST:
                raise ValueError(f"vector components must lie within {LARGEST // scale} of 0")
            v = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(whole.astype(np.int32)))
            yield pa.record_batch([batch["id"], batch["label"], v], ["id", "label", "v"]).filter(pa.array(good))

    chosen = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).alias("v"))
    return chosen.mapInArrow(convert, "id bigint, label bigint, v array<int>")
