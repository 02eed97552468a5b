"""Near-duplicate documents by min-max hashing.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; a document's group is all it can reach over
links. The steps:

1. Every document gets a min-max signature: each permutation gives both its
   smallest and its largest value, so half the hash evaluations of ordinary
   minwise hashing fill a signature. Bands of it make bucket keys.
2. Documents with equal shingle sets become one class, so exact copies cost
   one row each from here on, however many there are.
3. Classes that share a bucket with another class are candidates. Only their
   full sets are computed.
4. Candidates are confirmed on full sets. Two sets as similar as the threshold
   must share one of their first few shingles in any fixed order; taking rare
   shingles first keeps unrelated variants of one text apart. In each group
   of sets that share such a shingle all members are first compared with the
   most ordinary member; only pairs that are still apart are compared after.
5. Connected components of the confirmed links give the groups.

No step gathers a group in one task, and no group is compared pair by pair
as a whole.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huegraph.llm.membership import maybe_among, surely_not_among
from huegraph.llm.words import mix, shingle_codes, word_codes
from huegraph.operators.components import connected_components
from huegraph.session import cut_lineage

BANDS, ROWS = 25, 5
#: Counters of the table that estimates how common a shingle is; its size doesn't depend on the data.
COUNTERS = 1 << 18


def _shingle_set(text: bytes | None, width: int) -> np.ndarray:
    return np.unique(shingle_codes(word_codes((text or b"").lower()), width))


def _longs(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64))


def sketch(text: Column, width: int = 3) -> Column:
    """``struct(n_shingles, key_1, key_2, bands)`` of a text: set size, two hashes of the set, bucket keys.

    A text without words, or null, has no shingles and no bands. Only A-Z are lower-cased.
    """
    @F.arrow_udf("struct<n_shingles: bigint, key_1: bigint, key_2: bigint, bands: array<bigint>>")
    def make(texts: pa.Array) -> pa.Array:
        seeds = np.random.default_rng(20).integers(1 << 63, size=(2, math.ceil(BANDS * ROWS / 2), 1), dtype=np.uint64)
        factors, shifts = seeds[0] | np.uint64(1), seeds[1]
        sizes, keys, bands = [], [], []
        for text in texts:
            found = _shingle_set(text.as_py(), width)
            sizes.append(len(found))
            data = found.tobytes()
            keys.append((xxhash.xxh3_64_intdigest(data), xxhash.xxh64_intdigest(data)))
            if not len(found):
                bands.append(found)
                continue
            low, high = np.full(len(factors), ~np.uint64(0)), np.zeros(len(factors), np.uint64)
            for at in range(0, len(found), 4096):  # a long text needs no more memory than a short one
                values = (found[at:at + 4096] ^ shifts) * factors
                values ^= values >> np.uint64(32)
                low, high = np.minimum(low, values.min(1)), np.maximum(high, values.max(1))
            signature = np.concatenate([low, high])[:BANDS * ROWS].reshape(ROWS, BANDS)
            band = np.arange(BANDS, dtype=np.uint64)
            for row in signature:
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + row)
            bands.append(band)
        keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), _longs(bands)],
                                          ["n_shingles", "key_1", "key_2", "bands"])

    return make.asNondeterministic()(text.cast("binary"))


def _full_set(text: Column, width: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def make(texts: pa.Array) -> pa.Array:
        return _longs([_shingle_set(text.as_py(), width) for text in texts])

    return make.asNondeterministic()(text.cast("binary"))


def _candidates(classes: DataFrame) -> DataFrame:
    """``id`` of each class that shares a bucket with another class."""
    members = classes.select("id", F.explode("bands").alias("bucket"))
    shared = cut_lineage(members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                         .where("low < high").select("bucket"))
    return members.join(shared, "bucket").select("id").distinct()


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``(id, size, at, shingle, common)``: the shingles of which linked sets must share one; how ordinary a set is.

    Shingles are numbered by ``at`` in one order for all sets, rare ones first.
    """
    counter = F.expr(f"cast(shingle & {COUNTERS - 1} as int)")
    counts = (sets.select(F.explode("shingles").alias("shingle")).groupBy(counter.alias("counter"))
              .agg(F.count(F.lit(1)).alias("n")).toArrow())  # COUNTERS rows at most
    table = np.zeros(COUNTERS, np.int64)
    table[counts["counter"].to_numpy()] = counts["n"].to_numpy()
    shipped = sets.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("struct<prefix: array<bigint>, common: double>")
    def make(rows: pa.Array) -> pa.Array:
        prefixes, common = [], []
        for row in rows:
            found = row.values.to_numpy(zero_copy_only=False)
            counts = shipped.value[found & (COUNTERS - 1)]
            needed = -(-len(found) * percent // 100)
            prefixes.append(found[np.lexsort((found, counts))][:len(found) - needed + 1].view(np.uint64))
            common.append(float(np.log(counts).mean()))
        return pa.StructArray.from_arrays([_longs(prefixes), pa.array(common, pa.float64())], ["prefix", "common"])

    made = sets.select("id", F.size("shingles").alias("size"), make.asNondeterministic()("shingles").alias("made"))
    return made.select("id", "size", F.posexplode("made.prefix").alias("at", "shingle"), "made.common")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs (a, b)`` with the number of shingles of each set and of those they share."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size("of_a").alias("size_a"), F.size("of_b").alias("size_b"), F.size(F.array_intersect("of_a", "of_b")).alias("both"))


def _similar(size_a: Column, size_b: Column, both: Column, percent: int) -> Column:
    return 100 * both >= percent * (size_a + size_b - both)


def links(sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)``, ``a < b``, that connect all of ``sets (id, shingles)`` which are connected at all."""
    similar = _similar(F.col("size_a"), F.col("size_b"), F.col("both"), percent)
    near = lambda x, y: (100 * F.least(x, y) >= percent * F.greatest(x, y))
    ordered = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    groups = cut_lineage(_prefixes(sets, percent))
    centres = cut_lineage(groups.groupBy("shingle").agg(
        F.max(F.struct("common", (-F.col("id")).alias("id"), "size")).alias("centre"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("shingle", (-F.col("centre.id")).alias("centre"), F.col("centre.size").alias("centre_size")))
    first = (groups.join(centres, "shingle").where((F.col("id") != F.col("centre")) & near("size", "centre_size"))
             .select(*ordered("id", "centre")).distinct())
    compared = cut_lineage(_compared(first, sets))
    stars = compared.where(similar).select("a", "b")

    # Pairs that a common neighbour already connects need no comparison of their own.
    labels = cut_lineage(connected_components(sets.select("id"), stars))
    members = cut_lineage(groups.join(labels, "id").select("shingle", "id", "size", "at", "component"))
    apart = cut_lineage(members.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                        .where("low < high").select("shingle"))
    rest = cut_lineage(members.join(apart, "shingle"))
    other = rest.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "at", "component")])
    # From the first shingle that two sets share on, what is left of the shorter rest bounds how many they share.
    at_most = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at"))
    possible = _similar(F.col("size"), F.col("other_size"), at_most, percent)
    pairs = (rest.join(other, "shingle").where((F.col("component") < F.col("other_component")) & possible)
             .select(*ordered("id", "other_id")).distinct().join(compared, ["a", "b"], "left_anti"))
    return stars.unionByName(_compared(pairs, sets).where(similar).select("a", "b"))


def _sketched(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """A stored ``(id, text_hash, row, sketch fields)`` for every row of ``docs``; ``row`` is a number of its own."""
    made = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), sketch(F.col(text_col), width).alias("sketch"))
    return cut_lineage(made.select("id", "text_hash", F.monotonically_increasing_id().alias("row"), "sketch.*"))


def _grouped(docs: DataFrame, sketches: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``sketches`` with ``first``, the ``(id, text_hash, row)`` that stands for the row's group; null for a row that is alone.

    Sets are told apart by the number of one of their rows, since an id can have several texts.
    """
    classes = cut_lineage(sketches.where("id is not null and n_shingles > 0").groupBy("key_1", "key_2")
                          .agg(F.min(F.struct("id", "text_hash", "row")).alias("first"), F.first("bands").alias("bands"))
                          .withColumn("id", F.col("first.row")))
    wanted = cut_lineage(classes.join(_candidates(classes), "id", "left_semi")
                         .select("id", F.col("first.id").alias("of_id"), F.col("first.text_hash").alias("of_hash")))
    texts = (maybe_among(docs, docs[id_col], wanted, "of_id")
             .select(F.col(id_col).alias("of_id"), F.xxhash64(text_col).alias("of_hash"), F.col(text_col).alias("text"))
             .join(wanted, ["of_id", "of_hash"]).groupBy("of_id", "of_hash", "id").agg(F.first("text").alias("text")))
    sets = cut_lineage(texts.select("id", _full_set(F.col("text"), width).alias("shingles")))
    groups = cut_lineage(classes.select("id", "key_1", "key_2", "first")
                         .join(connected_components(classes.select("id"), cut_lineage(links(sets, percent))), "id"))
    firsts = cut_lineage(groups.groupBy("component").agg(F.min("first").alias("first")))
    named = cut_lineage(groups.select("key_1", "key_2", "component").join(firsts, "component").drop("component"))
    return (sketches.drop("bands").join(named, ["key_1", "key_2"], "left")
            .withColumn("first", F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("first"))))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest id of the row's group and ``kept`` marks
    one row with that id. Sets hold shingles of ``width`` words; links need a
    similarity of ``percent`` per cent. A text without words is linked with
    nothing. Rows that repeat an id are judged each by its own text. A
    row without an id can't be named as a member: it is alone and kept.
    Other columns are ignored.
    """
    grouped = _grouped(docs, _sketched(docs, width, id_col, text_col), width, percent, id_col, text_col)
    return grouped.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("first.id", "id").alias("component_id"),
                          F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group, one with the smallest id; all columns stay."""
    grouped = _grouped(docs, _sketched(docs, width, id_col, text_col), width, percent, id_col, text_col)
    is_first = (F.col("id") == F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    others = cut_lineage(grouped.where(F.col("row") != F.col("first.row"))
                         .groupBy(F.col("id").alias("of_id"), F.col("text_hash").alias("of_hash")).agg(F.max(is_first).alias("repeated")))
    same = lambda of: (docs[id_col] == of["of_id"]) & (F.xxhash64(docs[text_col]) == of["of_hash"])
    kept = (surely_not_among(docs, docs[id_col], others, "of_id")
            .unionByName(maybe_among(docs, docs[id_col], others, "of_id").join(others, same(others), "left_anti")))
    repeated = others.where("repeated")
    if repeated.isEmpty():
        return kept
    # The group's own row is there several times, so one of its copies stays.
    copies = docs.join(repeated, same(repeated)).select(repeated["of_id"].alias("id"), repeated["of_hash"].alias("hash"),
                                                        F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return kept.unionByName(copies.groupBy("id", "hash").agg(F.first("row").alias("row")).select("row.*"))
