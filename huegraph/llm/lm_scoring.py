"""Log probability of documents under a unigram model of words and subword pieces.

A document belongs to one of a few classes, such as languages, and draws its
words and one end token each on its own. A word can be drawn whole, as an entry
that the corpus has taught, or be put together from the pieces of an existing
vocabulary. A document's probability adds up all classes and all segmentations.
The steps:

1. All words are counted, for each class of the documents to learn from and in all documents.
2. Piece weights start from the vocabulary's own order, common pieces first, and
   are fitted to each class by expectation-maximisation over all its distinct words.
3. A forward recursion over its lattice of pieces gives every distinct word its
   probability in each class, once. Part of each learned count is set aside, in a class
   for the words of all classes, and there for words put together from pieces.
4. The most frequent words are sent to all tasks, which look up their shares of
   each document's score. All other words are joined to the documents that
   hold them; being outside the most frequent, none of them is a hot key.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased. A null text is an empty text: its end token only.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huegraph.llm.lattice import Lattice, same_length
from huegraph.llm.merging import once_per_worker
from huegraph.llm.vectors import matrix
from huegraph.session import cut_lineage

#: The end token in tables of words; no word is empty.
END = b""
#: Share of the end token in what is set aside for tokens not yet seen.
END_SHARE = 0.01


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text, lower-cased, then the end token."""
    return [*(text or b"").lower().split(), END]


def count_words(texts: DataFrame, n_classes: int, held: int = 200_000) -> DataFrame:
    """``(word, n, n_all)`` for ``texts (text, class)``: how often each token occurs in each class, and in all texts.

    Texts whose class is -1 are not learned from: they count in ``n_all`` only.
    Tasks add up to ``held`` distinct words before they pass them on.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = [Counter() for _ in range(n_classes + 1)]

        def passed_on():
            for number, counter in enumerate(counters):
                yield pa.record_batch([pa.array(list(counter), pa.binary()), pa.array(np.full(len(counter), number, np.int32)),
                                       pa.array(list(counter.values()), pa.int64())], ["word", "class", "n"])
                counter.clear()

        for batch in batches:
            for text, number in zip(*batch.columns):
                counters[number.as_py()].update(tokens(text.as_py()))
                if sum(map(len, counters)) > held:
                    yield from passed_on()
        yield from passed_on()

    counts = texts.mapInArrow(count, "word binary, class int, n bigint")
    in_class = [F.sum(F.when(F.col("class") == number, F.col("n")).otherwise(0)) for number in range(n_classes)]
    return counts.groupBy("word").agg(F.array(*in_class).alias("n"), F.sum("n").alias("n_all"))


def _in_bulk(batches: Iterator[pa.RecordBatch], size: int = 100_000) -> Iterator[pa.Table]:
    """Arrow batches put together to tables of ``size`` rows or more: words of one length then come in larger numbers."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= size:
            yield pa.Table.from_batches(held).combine_chunks()
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held).combine_chunks()


def _matrices(words: list[bytes]):
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return same_length(np.cumsum(lengths) - lengths, lengths, np.frombuffer(b"".join(words), np.uint8))


def fit_pieces(words: DataFrame, n_classes: int, pieces: list[tuple[bytes, bool]], rounds: int = 2) -> np.ndarray:
    """Log weights ``[class, piece]`` after ``rounds`` of expectation-maximisation over all words of each class, each counted once.

    What reaches the driver is one number for each class and piece.
    """
    lattice = words.sparkSession.sparkContext.broadcast(Lattice(pieces))
    start = -np.log(np.arange(len(pieces)) + 100.0)
    weights = np.tile(start - np.log(np.exp(start).sum()), (n_classes, 1))
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(weights.shape)
            for table in _in_bulk(batches):
                for number, seen in enumerate(matrix(table["n"]).T > 0):
                    for _, letters in _matrices(table["word"].filter(pa.array(seen)).to_pylist()):
                        lattice.value.add_uses(letters, weights[number], uses[number])
            used = np.flatnonzero(uses)
            yield pa.record_batch([pa.array(used), pa.array(uses.ravel()[used])], ["cell", "uses"])

        found = words.select("word", "n").mapInArrow(expect, "cell bigint, uses double").groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        uses = np.full(weights.size, 0.01)  # a piece that no word needs yet stays possible
        uses[found["cell"].to_numpy()] += found["uses"].to_numpy()
        uses = uses.reshape(weights.shape)
        weights = np.log(uses / uses.sum(1, keepdims=True))
    return weights


@dataclass(frozen=True)
class Totals:
    """Tokens learned from and distinct ones among them, for each class and at last for all together."""

    tokens: np.ndarray
    distinct: np.ndarray
    discount: float

    @classmethod
    def of(cls, words: DataFrame, n_classes: int) -> Totals:
        counts = [F.col("n")[number] for number in range(n_classes)] + [F.aggregate("n", F.lit(0).cast("bigint"), lambda a, b: a + b)]
        *sums, once, twice = words.agg(*map(F.sum, counts), *[F.count_if(n > 0) for n in counts],
                                       F.count_if(counts[-1] == 1), F.count_if(counts[-1] == 2)).first()
        sums = np.array([n or 0 for n in sums]).reshape(2, -1)
        return cls(*sums, once / (once + 2 * twice) if once else 0.5)

    def log_probability(self, n: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Log10 probability ``[token, class]`` of tokens seen ``n`` times in each class, with the natural log probability ``spelled`` by pieces."""
        everywhere = n.sum(1, keepdims=True)
        aside = np.log(self.discount * self.distinct + 1)
        with np.errstate(divide="ignore"):
            general = np.logaddexp(np.log(np.maximum(everywhere - self.discount, 0)), aside[-1] + spelled) - np.log(self.tokens[-1] + 1)
            return (np.logaddexp(np.log(np.maximum(n - self.discount, 0)), aside[:-1] + general) - np.log(self.tokens[:-1] + 1)) / np.log(10)


def score_words(words: DataFrame, pieces: list[tuple[bytes, bool]], weights: np.ndarray, totals: Totals) -> DataFrame:
    """``(word, n_all, values)``: ``values`` are whether the word is known, the log10 of its share with one added to every count, and its log10 probability in each class."""
    shipped = words.sparkSession.sparkContext.broadcast((Lattice(pieces), weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, weights = shipped.value
        for table in _in_bulk(batches):
            spelled = np.full((table.num_rows, len(weights)), np.log(END_SHARE))
            for rows, letters in _matrices(table["word"].to_pylist()):
                spelled[rows] = np.log(1 - END_SHARE) + lattice.forward(letters, weights)[:, -1].T
            n = matrix(table["n"])
            everywhere = n.sum(1)
            base = np.log10((everywhere + 1) / (totals.tokens[-1] + totals.distinct[-1] + 1))
            values = np.column_stack([everywhere > 0, base, totals.log_probability(n, spelled)])
            values = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
            yield from pa.table([table["word"], table["n_all"], values], ["word", "n_all", "values"]).to_batches(10_000)

    return words.mapInArrow(score, "word binary, n_all bigint, values array<double>")


def _frequent_sums(text: Column, scored: DataFrame, most: int, n_values: int) -> Column:
    """``struct(n_tokens, sums, rest)`` of a text: the values of the ``most`` frequent words added up; its other words with their numbers."""
    top = scored.orderBy(F.desc("n_all"), "word").limit(most).toArrow()
    values = np.vstack([matrix(top["values"], float).reshape(-1, n_values), np.zeros(n_values)])  # the last row is for all other words
    shipped, key = scored.sparkSession.sparkContext.broadcast((top["word"].to_pylist(), values)), uuid.uuid4().hex

    @F.arrow_udf("struct<n_tokens: bigint, sums: array<double>, rest: array<struct<word: binary, times: bigint>>>")
    def add_up(texts: pa.Array) -> pa.Array:
        number_of = once_per_worker(key, lambda: {word: i for i, word in enumerate(shipped.value[0])}).get
        values = shipped.value[1]
        lengths, sums, ends, words, times = [], np.zeros((len(texts), n_values)), [0], [], []
        for i, text in enumerate(texts):
            found = tokens(text.as_py())
            lengths.append(len(found))
            numbers = np.fromiter(map(number_of, found, repeat(-1)), np.int32, len(found))
            sums[i] = values[numbers].sum(0)
            rest = Counter([found[at] for at in np.flatnonzero(numbers < 0)])
            words += rest
            times += rest.values()
            ends.append(len(words))
        rest = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(times, pa.int64())], ["word", "times"])
        sums = pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), n_values).cast(pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), sums, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)],
                                          ["n_tokens", "sums", "rest"])

    return add_up.asNondeterministic()(text.cast("binary"))


def score_documents(docs: DataFrame, learn: Column, pieces: list[tuple[bytes, bool]], class_col: str | None = None, id_col: str = "doc_id",
                    text_col: str = "text", most_classes: int = 8, most: int = 200_000) -> DataFrame:
    """``(id_col, learned, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    The model learns from the rows where ``learn`` is true (null counts as
    false) and scores all rows by their text alone. The ``most_classes`` values of ``class_col`` with the most
    rows are classes; all other rows, those without a value included, are one more. ``n_known`` counts the tokens
    that it has seen, ``train_tokens`` those that it learned from. ``base_score`` adds one to
    every word's count in place of the lattice. Rows that repeat are counted
    and scored each; an empty table gives no rows; other columns are ignored.
    """
    learn = F.coalesce(learn, F.lit(False))
    value = F.col(class_col).cast("string") if class_col else F.lit(None).cast("string")
    common = [row.value for row in docs.where(learn & value.isNotNull()).groupBy(value.alias("value")).count()
              .orderBy(F.desc("count"), "value").limit(most_classes).collect()]
    n_classes = len(common) + 1
    number = F.coalesce(*[F.when(value == name, i) for i, name in enumerate(common)], F.lit(len(common)))
    words = cut_lineage(count_words(docs.select(F.col(text_col).cast("binary"), F.when(learn, number).otherwise(-1)), n_classes))

    totals = Totals.of(words, n_classes)
    scored = cut_lineage(score_words(words, pieces, fit_pieces(words, n_classes, pieces), totals))
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), learn.alias("learned"), _frequent_sums(F.col(text_col), scored, most, n_classes + 2).alias("s"))
                       .select(F.monotonically_increasing_id().alias("row"), "id", "learned", "s.*"))
    rest = (rows.select("row", F.inline("rest")).join(scored, "word").groupBy("row")
            .agg(F.array(*[F.sum(F.col("times") * F.col("values")[i]) for i in range(n_classes + 2)]).alias("more")))
    sums = [F.col("sums")[i] + F.coalesce(F.col("more")[i], F.lit(0.0)) for i in range(n_classes + 2)]
    ends = words.where(F.col("word") == END).first()  # as many as documents
    n_docs = np.array(ends.n if ends else [0] * n_classes)
    share = np.log10((n_docs + 1) / (n_docs.sum() + n_classes))
    in_class = [total + F.lit(float(log)) for total, log in zip(sums[2:], share)]
    best = F.greatest(*in_class, F.lit(None))
    return rows.drop("rest").join(rest, "row", "left").select(
        F.col("id").alias(id_col), "learned", "n_tokens", sums[0].cast("bigint").alias("n_known"),
        F.lit(int(totals.tokens[-1])).cast("bigint").alias("train_tokens"), sums[1].alias("base_score"),
        (best + F.log10(sum(F.pow(F.lit(10.0), score - best) for score in in_class))).alias("score"))
