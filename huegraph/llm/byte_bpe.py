"""Byte-level BPE encoding to token ids and decoding back to bytes.

Encoding looks a pre-token up in two tiers. A minimal perfect hash over the
vocabulary resolves pre-tokens that are tokens as they stand; the others are
merged pair by pair with a heap over linked bytes. The vocabulary is read on
the driver and shipped to the tasks, so only the driver needs its file.

Texts are encoded whole. A null text is an empty text: no ids, no bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from huegraph.llm.merging import PAIR_SHIFT, Memo, merge_pairs, once_per_worker

#: The split pattern published with the vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space before a non-space always starts a pre-token, so a text may be cut there and its segments remembered.
_SEGMENT_CUT, _SPACE_RUN = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")


class PerfectHash:
    """A minimal perfect hash from n byte strings to 0..n-1 by hash and displace.

    Keys are put into n buckets; crowded buckets search a displacement that
    sends their keys to free slots, single keys name their slot directly.
    """

    def __init__(self, keys: list[bytes]):
        n = self.n = len(keys)
        buckets: list[list[int]] = [[] for _ in range(n)]
        hashes = [xxhash.xxh3_64_intdigest(key) for key in keys]
        for i, h in enumerate(hashes):
            buckets[h % n].append(i)
        self.shift, self.slots = [0] * n, [-1] * n
        order = sorted(range(n), key=lambda b: -len(buckets[b]))
        free = n
        for bucket in order:
            inside = buckets[bucket]
            if len(inside) < 2:
                break
            shift = 0
            while True:
                shift += 1
                at = [self._slot(hashes[i], shift) for i in inside]
                if len(set(at)) == len(at) and all(self.slots[s] < 0 for s in at):
                    break
            self.shift[bucket] = shift
            for i, s in zip(inside, at):
                self.slots[s] = i
        open_slots = (s for s in range(free) if self.slots[s] < 0)
        singles = [b for b in order if len(buckets[b]) == 1]
        for bucket, s in zip(singles, list(open_slots)):
            self.shift[bucket], self.slots[s] = -1 - s, buckets[bucket][0]

    def _slot(self, h: int, shift: int) -> int:
        return ((h ^ shift * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 >> 32 & 0xFFFFFFFF) % self.n

    def __call__(self, key: bytes) -> int:
        """The number of ``key``; any number if it isn't one of the keys."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[h % self.n]
        return self.slots[-1 - shift if shift < 0 else self._slot(h, shift)]


class TokenBytes:
    """The bytes of every token, laid end to end in the order of their ids: all that decoding needs."""

    def __init__(self, tokens: list[bytes], ids: list[int]):
        self.lengths = np.zeros(max(ids) + 1, np.int64)
        self.lengths[ids] = [len(token) for token in tokens]
        self.ends = np.cumsum(self.lengths)
        self.bytes = np.frombuffer(b"".join(token for _, token in sorted(zip(ids, tokens))), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the tokens ``ids``, in order."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        shift = np.repeat(self.ends[ids] - ends, lengths)
        return self.bytes[shift + np.arange(ends[-1])].tobytes()


class Vocabulary:
    """Ranks of a byte-level BPE vocabulary, with the tables that encoding needs."""

    def __init__(self, tokens: list[bytes], ids: list[int]):
        self.tokens, self.ids = tokens, ids
        self.number = PerfectHash(tokens)
        by_bytes = dict(zip(tokens, ids))
        self.of_byte = [by_bytes[bytes([b])] for b in range(256)]
        self.pairs: dict[int, int] = {}
        for token, rank in by_bytes.items():
            for cut in range(1, len(token)):
                left, right = by_bytes.get(token[:cut]), by_bytes.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left << PAIR_SHIFT | right] = rank
        self.own_id = range(max(ids) + 1)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: one base64 token and its rank a line."""
        with open(path, "rb") as lines:
            rows = [line.split() for line in lines if line.strip()]
        return cls([base64.b64decode(token) for token, _ in rows], [int(rank) for _, rank in rows])

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        at = self.number(piece)
        if self.tokens[at] == piece:
            return [self.ids[at]]
        symbols = [self.of_byte[b] for b in piece]
        merge_pairs(symbols, self.pairs, self.own_id)
        return [s for s in symbols if s >= 0]


class SegmentEncoder:
    """Encodes texts segment by segment, remembering frequent segments.

    ``encode`` turns a segment into ids; ``typecode`` is the array type that packs them.
    Up to twice ``remembered`` segments are kept.
    """

    def __init__(self, encode: Callable[[str], list[int]], typecode: str = "i", remembered: int = 150_000):
        self.pack = lambda segment: array(typecode, encode(segment)).tobytes()
        self.after_space = Memo(lambda segment: self.pack(" " + segment), remembered)

    def encode(self, text: str) -> bytes:
        """The packed ids of ``text``."""
        first, *rest = _SEGMENT_CUT.split(text) if _SPACE_RUN.search(text) else text.split(" ")
        return self.pack(first) + b"".join(map(self.after_space.__getitem__, rest))


def vocabulary_encoder(vocabulary: Vocabulary) -> SegmentEncoder:
    split = regex.compile(SPLIT_PATTERN).findall
    marks = Memo(vocabulary.encode_piece, 20_000)

    def encode(segment: str) -> list[int]:
        if segment[1:].isalpha() and segment[0] == " ":  # one pre-token: no need to split
            return vocabulary.encode_piece(segment.encode())
        ids = []
        for piece in split(segment):
            if piece[0] == " " and piece != segment:  # remembered among the segments
                ids.extend(array("i", encoder.after_space[piece[1:]]))
            else:
                ids.extend(marks[piece.encode()])
        return ids

    encoder = SegmentEncoder(encode, remembered=500_000)
    return encoder


def encode_column(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids (``array<int>``) of a text column; null texts give an empty array."""
    shipped, key = spark.sparkContext.broadcast(vocabulary), uuid.uuid4().hex

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = once_per_worker(key, lambda: vocabulary_encoder(shipped.value))
        ids, ends = bytearray(), [0]
        for text in texts:
            ids += encoder.encode(text.as_py() or "")
            ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)]))

    return encode.asNondeterministic()(text)


def decode_column(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that a column of token ids stands for; null ids give no bytes."""
    shipped = spark.sparkContext.broadcast(TokenBytes(vocabulary.tokens, vocabulary.ids))

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([shipped.value.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else b""
                         for row in rows], pa.binary())

    return decode.asNondeterministic()(ids)


def digest_column(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """``struct(n_tokens, ids_sha256, decoded_sha256)`` of a text that is encoded and decoded again.

    The digests are those of the decimal ids joined by commas and of the decoded bytes. Both
    directions run in one worker and only digests leave it, which takes far less memory than columns of ids and bytes.
    """
    shipped, key = spark.sparkContext.broadcast((vocabulary, TokenBytes(vocabulary.tokens, vocabulary.ids))), uuid.uuid4().hex

    def tools():
        vocabulary, token_bytes = shipped.value
        return vocabulary_encoder(vocabulary), token_bytes, list(map(str, vocabulary.own_id))

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digest(texts: pa.Array) -> pa.Array:
        encoder, token_bytes, names = once_per_worker(key, tools)
        counts, of_ids, of_bytes = [], [], []
        for text in texts:
            ids = np.frombuffer(encoder.encode(text.as_py() or ""), np.int32)
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(",".join(map(names.__getitem__, ids.tolist())).encode()).hexdigest())
            of_bytes.append(hashlib.sha256(token_bytes.decode(ids)).hexdigest())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest.asNondeterministic()(text)
