"""Rows dealt into numbered shards by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone; no
table of shards is kept. One more shard takes just its share of the rows, all
of them into itself, and no row moves between old shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huegraph.session import cut_lineage

#: Groups of rows that are numbered apart, over all shards; their counts are what every task gets.
GROUPS = 1 << 16


def jump(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of each 64-bit key: it jumps on through ever larger shard counts until the next jump is too far."""
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    ahead = np.zeros(len(keys), np.int64)
    while (going := ahead < n_shards).any():
        shard[going] = ahead[going]
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[going] >> np.uint64(33)).astype(np.float64) + 1)
        ahead[going] = ((shard[going] + 1) * step).astype(np.int64)
    return shard


def shard_of(key: Column, n_shards: int) -> Column:
    """Shard number (``int``) of a key of any type; null is a key like others."""
    @F.arrow_udf("int")
    def deal(keys: pa.Array) -> pa.Array:
        return pa.array(jump(keys.to_numpy(zero_copy_only=False).view(np.uint64), n_shards), pa.int32())

    return deal(F.xxhash64(key))


def assign_shards(rows: DataFrame, key_col: str, n_shards: int) -> DataFrame:
    """Whole ``rows`` with ``shard`` and ``slot``, the row's place in its shard, from 0 without gaps.

    Rows are moved once, to be numbered next to the others of their shard. A
    shard is numbered in many groups, formed by a hash of the whole row, so a
    key with very many rows is spread as well. Equal rows get slots of their
    own. Columns named ``shard`` or ``slot`` are replaced.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    group = F.pmod(F.xxhash64(*[F.col(c) for c in columns], F.lit("group")), F.lit(max(1, GROUPS // n_shards)))
    dealt = rows.select(*columns, shard_of(F.col(key_col), n_shards).alias("shard"), group.alias("_group"))
    counts = cut_lineage(dealt.groupBy("shard", "_group").agg(F.count(F.lit(1)).alias("n")))
    before = F.expr("coalesce(sum(n) over (partition by shard order by _group rows between unbounded preceding and 1 preceding), 0)")
    starts = counts.select("shard", "_group", before.alias("_before"))
    within = F.expr(f"row_number() over (partition by shard, _group order by `{key_col}`) - 1")
    return (dealt.withColumn("_within", within).join(F.broadcast(starts), ["shard", "_group"])
            .select(*columns, "shard", (F.col("_before") + F.col("_within")).cast("bigint").alias("slot")))
