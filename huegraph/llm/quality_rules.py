"""Document quality by weakly supervised rules.

Each rule looks at a few statistics of a text and votes good, bad or abstains.
No labels are needed: expectation-maximisation over the counts of vote
patterns estimates how often each rule gives each vote on good and on bad
documents, and a document is kept when its posterior probability of being
good is at least one half. A weak vote can thus be overruled, unlike in a
chain of filters that all must pass.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huegraph.llm.words import shingle_codes, word_codes

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS.encode()))
_MARKS = string.punctuation.encode()
_OTHERS = bytes(set(range(128)) - set(_UPPER) - set(_LOWER))

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_upper", "n_letters", "n_same_next", "n_bare_marks")

# (name, statistic per unit, good up to, bad from): between the two a rule abstains.
# Each kind of defect is seen by at least two rules, which tells a defect from one rule's mistake.
RULES = (
    ("few symbols", "n_symbols / greatest(n_words, 1)", 0.01, 0.05),
    ("mostly letters", "1 - n_letters / greatest(word_chars, 1)", 0.1, 0.2),
    ("few words without letters", "n_bare_marks / greatest(n_words, 1)", 0.04, 0.1),
    ("few repeated phrases", "n_repeat_words / greatest(n_words, 1)", 0.15, 0.25),
    ("half of all phrases new", "n_repeat_words / greatest(n_words, 1)", 0.3, 0.5),
    ("few doubled words", "n_same_next / greatest(n_words, 1)", 0.01, 0.04),
    ("few repeated lines", "n_dup_lines / greatest(n_lines, 1)", 0.05, 0.3),
    ("few capitals", "n_upper / greatest(n_letters, 1)", 0.1, 0.2),
    ("no shouted words", "n_upper / greatest(n_words, 1)", 0.6, 1.2),
)


def _statistics(text: bytes) -> tuple[int, ...]:
    codes = word_codes(text)
    n = len(codes)
    if not n:
        return (0,) * len(STATISTICS)
    chars = len(text.translate(None, bytes(range(0x80, 0xC0)) + _SPACES.encode()))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = np.zeros(n, bool)
    if n > 3:
        runs = shingle_codes(codes, 3)
        order = np.argsort(runs, kind="stable")
        same = runs[order[1:]] == runs[order[:-1]]
        twice = np.zeros(n - 2, bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        for at in range(3):
            repeated[at:n - 2 + at] |= twice
    upper = len(text) - len(text.translate(None, _UPPER))
    lettered = len(text.translate(None, _MARKS).split())
    return (n, chars, len(text.translate(None, _NOT_SYMBOLS)), len(lines) - len(set(lines)), int(repeated.sum()),
            len(lines), upper, len(text.translate(None, _OTHERS + bytes(range(0x80, 0xC0)))), int((codes[1:] == codes[:-1]).sum()), n - lettered)


def statistics(text: Column) -> Column:
    """A struct of the counts in ``STATISTICS`` over a whole text; all 0 for null."""
    @F.arrow_udf("struct<" + ", ".join(f"{name}: bigint" for name in STATISTICS) + ">")
    def count(texts: pa.Array) -> pa.Array:
        found = np.array([_statistics(text.as_py() or b"") for text in texts], np.int64).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(column) for column in found.T], list(STATISTICS))

    return count.asNondeterministic()(text.cast("binary"))


def votes() -> list[Column]:
    """Each rule's vote over the statistics: 1 good, -1 bad, 0 abstains (also on a text without words)."""
    has_words = F.col("n_words") > 0
    return [F.when(has_words & (F.expr(share) >= bad), -1).when(has_words & (F.expr(share) <= good), 1).otherwise(0)
            .alias(f"vote_{i}") for i, (_, share, good, bad) in enumerate(RULES)]


@dataclass(frozen=True)
class Accuracies:
    """Share of good documents, and the log odds of good over bad that each rule's bad and good votes add."""

    good_share: float
    log_odds: tuple[tuple[float, float], ...]

    def posterior(self) -> Column:
        """Probability that a document with these statistics is good."""
        total = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for vote, (bad, good) in zip(votes(), self.log_odds):
            total = total + F.when(vote == 1, good).when(vote == -1, bad).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_accuracies(counted: DataFrame, tolerance: float = 1e-9, max_rounds: int = 1000) -> Accuracies:
    """Estimate the rules' accuracies from the statistics of all documents.

    A rule that votes is right with one probability on good documents and with another on
    bad ones; abstaining says nothing. Estimation starts from calling every document with a
    bad vote probably bad, and then weighs each rule by how well it agrees with the others.
    Repeated rows count each time. Only the number of documents per vote pattern (3 to the
    number of rules at most) reaches the driver. An empty table leaves the accuracies at their
    priors, worth one document each: one bad vote in ten on good documents, one in two on bad ones.
    """
    names = [f"vote_{i}" for i in range(len(RULES))]
    patterns = counted.where("n_words > 0").select(*votes()).groupBy(*names).agg(F.count(F.lit(1)).alias("n")).toPandas()
    seen = patterns[names].to_numpy(int)
    n = patterns["n"].to_numpy(float)
    said_bad, said_good = (seen == -1).astype(float), (seen == 1).astype(float)
    good = np.where(said_bad.any(1), 0.1, 0.9)
    for _ in range(max_rounds):
        before = good
        share = (good @ n + 1) / (n.sum() + 2)
        misfires, hits = (((weight @ said_bad) + prior) / (weight @ (said_bad + said_good) + 1)
                          for weight, prior in ((good * n, 0.1), ((1 - good) * n, 0.5)))
        bad_odds, good_odds = np.log(misfires / hits), np.log((1 - misfires) / (1 - hits))
        good = 1 / (1 + np.exp(-np.log(share / (1 - share)) - said_bad @ bad_odds - said_good @ good_odds))
        if np.abs(good - before).max(initial=0) < tolerance:
            break
    return Accuracies(float(share), tuple(zip(bad_odds.tolist(), good_odds.tolist())))


def failed_base(min_words: int = 50, max_repeated: int = 50) -> Column:
    """True for texts with too few words or too large a share (per cent) of words in repeated phrases."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))


def judge(counted: DataFrame, accuracies: Accuracies) -> DataFrame:
    """Add ``base_failed``, ``posterior`` and ``kept`` to rows that have the statistics."""
    return (counted.withColumn("base_failed", failed_base()).withColumn("posterior", accuracies.posterior())
            .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= 0.5)))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, all columns as they were.

    Only the posterior decides: a short text is not rejected for its length.
    Texts without words, null included, are rejected. The texts are read twice,
    once to estimate accuracies and once to judge; nothing is shuffled.
    """
    counted = docs.select(statistics(F.col(text_col)).alias("s")).select("s.*")
    accuracies = fit_accuracies(counted)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), statistics(docs[text_col]).alias("s"))
    return judge(rows.select("row", "s.*"), accuracies).where("n_words > 0 and posterior >= 0.5").select("row.*")
