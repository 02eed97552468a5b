"""Token sequences written in training order, as binary shards of fixed-size records.

1. Texts are tokenised, joined by an end-of-text id and cut into sequences of
   equal length. These are stored with their running numbers.
2. A keyed Feistel network permutes the numbers 0..n-1: a number that lands
   outside is sent through again until it falls inside (cycle-walking). The
   result is the sequence's slot in the order of training, the same for the
   same key, without sorting random numbers or keeping a table.
3. Each range of slots goes to one task, which writes one shard in order.

A record is ``length`` little-endian 16-bit ids and a closing newline byte,
so slot s lies in shard ``s // records_a_shard`` at byte
``s % records_a_shard * (2 * length + 1)``: training reads straight on, and
resumes anywhere by a seek. Another epoch needs only another key.
"""

from __future__ import annotations

import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huegraph.llm.byte_bpe import SPLIT_PATTERN, SegmentEncoder, Vocabulary
from huegraph.llm.words import mix
from huegraph.session import cut_lineage

_POOL = "part int, number bigint, first_id string, n_tokens int, crc32 bigint, packed binary"


def permute(numbers: np.ndarray, n: int, key: int, rounds: int = 6) -> np.ndarray:
    """Where each of ``numbers`` (all below ``n``) stands in the order that ``key`` gives."""
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(key))
    out = numbers.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> shift, out[outside] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[outside] = left << shift | right
        outside = out >= n
    return out.astype(np.int64)


def slot_of(number: Column, n: int, key: int) -> Column:
    """``permute`` for a column."""
    @F.arrow_udf("bigint")
    def place(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), n, key))

    return place(number)


class _Cutter:
    """Joins the ids of texts and cuts them into records, naming the text in which each record begins."""

    def __init__(self, part: int, length: int, end_of_text: int):
        self.part, self.size, self.closing = part, 2 * length, array("H", [end_of_text]).tobytes()
        self.ids, self.ends, self.number = bytearray(), deque(), 0
        # Records are stored once and shuffled once, so a tighter level pays.
        self.compress = zstandard.ZstdCompressor(level=6).compress

    def add(self, name: str | None, ids: bytes) -> None:
        self.ids += ids + self.closing
        self.ends.append((len(self.ids), name))

    def cut(self, final: bool = False) -> Iterator[pa.RecordBatch]:
        """Batches of all full records; finally also of the rest, filled up."""
        rows, at = [], 0
        while len(self.ids) - at >= (2 if final else self.size):
            while self.ends[0][0] <= at:
                self.ends.popleft()
            ids = bytes(self.ids[at:at + self.size])
            record = ids + self.closing * ((self.size - len(ids)) // 2)
            rows.append((self.part, self.number, self.ends[0][1], len(ids) // 2, zlib.crc32(record), self.compress(record)))
            at, self.number = at + self.size, self.number + 1
            if len(rows) == 1000:
                yield self._batch(rows)
                rows = []
        del self.ids[:at]
        self.ends = deque((end - at, name) for end, name in self.ends)
        if rows:
            yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int32(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary())
        names = ["part", "number", "first_id", "n_tokens", "crc32", "packed"]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def token_sequences(docs: DataFrame, vocabulary: Vocabulary, length: int, end_of_text: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored sequences of ``length`` ids with a running ``number`` within each ``part``.

    Every text, null and empty ones too, ends with ``end_of_text``, which also
    fills up the last sequence of a part. ``first_id`` is the document in
    which a sequence begins and ``packed`` holds its ids compressed.
    """
    if max(*vocabulary.ids, end_of_text) >= 1 << 16:
        raise ValueError("records hold 16-bit ids")
    ranks = docs.sparkSession.sparkContext.broadcast(dict(zip(vocabulary.tokens, vocabulary.ids)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        encoder = SegmentEncoder(tokenizer.encode_ordinary, "H")
        cutter = _Cutter(TaskContext.get().partitionId(), length, end_of_text)
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                cutter.add(name.as_py(), encoder.encode(text.as_py() or ""))
            yield from cutter.cut()
        yield from cutter.cut(final=True)

    return cut_lineage(docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, _POOL))


def place_sequences(pool: DataFrame, key: int) -> DataFrame:
    """Stored ``pool`` with ``slot``, a permutation of 0..n-1 over all its rows."""
    parts = pool.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = cut_lineage(parts.selectExpr("part", "sum(n) over (order by part) - n as start", "sum(n) over () as total"))
    total = starts.select("total").first()
    number = (F.col("start") + F.col("number")).cast("bigint")
    return pool.join(starts, "part").withColumn("slot", slot_of(number, total[0] if total else 1, key)).drop("start", "total", "part", "number")


def write_shards(placed: DataFrame, path: str, records_a_shard: int) -> None:
    """Write the records of ``placed`` in slot order, one file a shard: ``part-<shard>-...`` in the new folder ``path``."""
    shard = F.floor(F.col("slot") / records_a_shard).cast("int")
    last = placed.agg(F.max(shard)).first()[0]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([zstandard.decompress(p.as_py()) for p in batch.column(0)], pa.binary())], ["record"])

    records = (placed.select("slot", "packed").repartitionById((last or 0) + 1, shard).sortWithinPartitions("slot")
               .select("packed").mapInArrow(unpack, "record binary"))
    # Bytes pass through the text writer as they are.
    records.select(F.col("record").cast("string")).write.option("lineSep", "\n").text(path)


def training_shards(docs: DataFrame, vocabulary: Vocabulary, path: str, length: int = 2048, end_of_text: int = 50256,
                    key: int = 1, records_a_shard: int = 8192, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` as shards in ``path`` and return the index of all sequences.

    Index: ``slot``, ``shard``, ``offset`` of the record in its file,
    ``first_id``, ``n_tokens`` without filling, ``crc32`` of the record's ids.
    An empty table gives an empty shard and index.
    """
    placed = place_sequences(token_sequences(docs, vocabulary, length, end_of_text, id_col, text_col), key)
    write_shards(placed, path, records_a_shard)
    return placed.select("slot", F.floor(F.col("slot") / records_a_shard).alias("shard"),
                         (F.col("slot") % records_a_shard * (2 * length + 1)).alias("offset"), "first_id", "n_tokens", "crc32")
