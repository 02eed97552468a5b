"""Passages of benchmark items inside documents.

For every benchmark item, windows of the item's own length are looked for in
all documents, at any position of the whole text:

1. A window can only resemble an item if they share a run of five words.
   Documents without any such run are passed over; in the others, each shared
   run places one window of the item's length.
2. Windows and items get a 64-bit SimHash of their word runs. Fingerprints
   are cut into one block more than the radius, so two fingerprints within
   the radius agree in a block at least; a join on blocks finds them all.
3. The exact similarity decides: word runs weighted by how often they occur,
   shared weight over total weight.

Everything is built-in SQL functions. Words are runs of characters other than
white space (bytes 9-13 and 32), compared in lower case. Items of fewer than
five words, and null texts, match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huegraph.session import cut_lineage

WIDTH = 5
#: At a similarity of 0.8 fingerprints differ in 10 bits on average and in more than 19 once in thousands.
RADIUS = 19
#: Word runs of the benchmark that one pass over the documents looks for; a larger benchmark takes more passes.
RUNS_A_PASS = 50_000

_WORDS = r"array_remove(split(lower({text}), '[\\x20\\x09-\\x0D]+'), '')"
_RUN = "xxhash64(" + ", ".join(f"w[i + {k}]" for k in range(WIDTH)) + ")"
_POSITIONS = f"sequence(0, size(w) - {WIDTH})"


def _runs(words: str) -> str:
    """SQL for the hashes of all five-word runs of an array of words."""
    return f"transform(array({words}), w -> if(size(w) < {WIDTH}, array(), transform({_POSITIONS}, i -> {_RUN})))[0]"


def _fingerprint(runs: str) -> str:
    """SQL for the SimHash of an array of hashes: each bit as most of them have it."""
    ones = f"aggregate({runs}, 0L, (n, h) -> n + (shiftright(h, b) & 1L))"
    return f"aggregate(sequence(0, 63), 0L, (f, b) -> f | if(2 * {ones} > size({runs}), shiftleft(1L, b), 0L))"


def _blocks(fingerprint: str) -> str:
    """SQL for ``struct(block, bits)`` of each of the fingerprint's RADIUS + 1 blocks."""
    cuts = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    parts = (f"struct({k} as block, shiftrightunsigned({fingerprint}, {a}) & {(1 << b - a) - 1}L as bits)"
             for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    return f"array({', '.join(parts)})"


def _similarity(a: str, b: str) -> str:
    """SQL for the weight that two arrays of hashes share over their total weight."""
    count = lambda of: f"size(filter({of}, y -> y = x))"
    shared = f"aggregate(array_distinct({a}), 0, (n, x) -> n + least({count(a)}, {count(b)}))"
    return f"transform(array({shared}), s -> s / (size({a}) + size({b}) - s))[0]"


def _with_shared_runs(docs: DataFrame, runs: list[int], text_col: str) -> DataFrame:
    """``docs`` that hold one of ``runs``."""
    wanted = ", ".join(f"{run}L" if run > -(1 << 63) else "cast('-9223372036854775808' as bigint)" for run in runs)
    words = _WORDS.format(text=f"`{text_col}`")
    return docs.where(F.expr(f"exists(array({words}), w -> size(w) >= {WIDTH} and exists({_POSITIONS}, i -> {_RUN} in ({wanted})))"))


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and item it holds a passage of.

    Columns: ``id_col``, ``text_hash`` (tells rows that share an id apart),
    ``item_col``, ``first_word`` and ``n_words`` of the most similar window,
    and its ``similarity``. Documents without a passage have no row.
    """
    items = cut_lineage(
        benchmark.select(F.col(item_col).alias("item"), F.expr(_WORDS.format(text=f"`{item_text_col}`")).alias("words"))
        .select("item", F.size("words").alias("n_words"), F.expr(_runs("words")).alias("item_runs")).where("size(item_runs) > 0").distinct()
        .withColumn("item_print", F.expr(_fingerprint("item_runs"))))
    parts = items.select(F.explode("item_runs").alias("run")).distinct()
    n_passes = max(1, -(-parts.count() // RUNS_A_PASS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = None
    for k in range(n_passes):
        runs = [row.run for row in parts.where(F.pmod(F.hash("run"), F.lit(n_passes)) == k).collect()]
        if runs:
            part = _with_shared_runs(texts, runs, "text")
            found = part if found is None else found.unionByName(part)
    found = cut_lineage((texts.limit(0) if found is None else found)
                        .select("id", F.xxhash64("text").alias("text_hash"), F.expr(_WORDS.format(text="text")).alias("words")).distinct())

    places = items.select("item", "n_words", F.posexplode("item_runs").alias("at", "run"))
    windows = (found.select("id", "text_hash", F.size("words").alias("size"), F.posexplode(F.expr(_runs("words"))).alias("pos", "run"))
               .join(places, "run")
               .select("id", "text_hash", "item", "n_words", F.greatest(F.lit(0), F.least(F.col("pos") - F.col("at"), F.col("size") - F.col("n_words"))).alias("start"))
               .distinct())
    same = lambda c: F.col(c).eqNullSafe(F.col(f"of_{c}"))
    of = found.select(F.col("id").alias("of_id"), F.col("text_hash").alias("of_text_hash"), "words")
    windows = cut_lineage(windows.join(of, same("id") & same("text_hash"))
                          .withColumn("runs", F.expr(_runs("slice(words, start + 1, n_words)"))).drop("words", "of_id", "of_text_hash")
                          .withColumn("print", F.expr(_fingerprint("runs"))))

    in_blocks = windows.select("id", "text_hash", "item", "start", "runs", F.inline(F.expr(_blocks("print"))))
    index = items.select(F.col("item").alias("of_item"), "n_words", "item_runs", "item_print", F.inline(F.expr(_blocks("item_print"))))
    near = in_blocks.join(index, same("item") & (in_blocks["block"] == index["block"]) & (in_blocks["bits"] == index["bits"]))
    scored = near.select("id", "text_hash", "item", "start", "n_words", F.expr(_similarity("runs", "item_runs")).alias("similarity"))
    best = (scored.where(F.col("similarity") >= similarity).groupBy("id", "text_hash", "item")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"), "n_words")).alias("best")))
    return best.select(F.col("id").alias(id_col), "text_hash", F.col("item").alias(item_col), (-F.col("best.start")).alias("first_word"),
                       "best.n_words", "best.similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a passage of the benchmark; all columns stay."""
    found = cut_lineage(find_passages(docs, benchmark, similarity, id_col, text_col)
                        .select(F.col(id_col).alias("found_id"), F.col("text_hash").alias("found_hash")).distinct())
    return docs.join(found, docs[id_col].eqNullSafe(found["found_id"]) & (F.xxhash64(docs[text_col]) == found["found_hash"]), "left_anti")
