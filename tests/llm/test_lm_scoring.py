"""Document probabilities against sums over all segmentations and plain counts, on small made-up tables with odd rows."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from huegraph.llm import lm_scoring
from huegraph.llm.lattice import Lattice, same_length

PIECES = [(bytes([b]), last) for b in b"abc" for last in (False, True)] + [
    (b"ab", False), (b"ab", True), (b"bca", False), (b"ca", True), (b"aaa", False), (b"abcab", True)]


def matrix_of(word):
    return np.frombuffer(word, np.uint8)[:, None]


def segmentations(word):
    """All ways to cut ``word`` into pieces, as lists of piece numbers."""
    if not word:
        return [[]]
    found = []
    for number, (piece, last) in enumerate(PIECES):
        if word.startswith(piece) and last == (len(piece) == len(word)):
            found += [[number, *rest] for rest in segmentations(word[len(piece):])]
    return found


def test_lattice_adds_up_all_segmentations():
    rng = np.random.default_rng(3)
    weights = np.log(rng.dirichlet(np.ones(len(PIECES)), 2))
    lattice = Lattice(PIECES)
    for word in (b"a", b"ab", b"abcab", b"aaaabca", b"cabcabca"):
        paths = segmentations(word)
        for model in range(2):
            shares = np.exp([weights[model][path].sum() for path in paths])
            assert lattice.forward(matrix_of(word), weights)[model, -1, 0] == pytest.approx(math.log(shares.sum()))
            uses = np.zeros(len(PIECES))
            lattice.add_uses(matrix_of(word), weights[model], uses)
            expected = sum(share * np.bincount(path, minlength=len(PIECES)) for share, path in zip(shares, paths)) / shares.sum()
            assert uses == pytest.approx(expected)


def test_words_longer_than_a_block_do_not_underflow():
    weights = np.log(np.full((1, len(PIECES)), 1 / len(PIECES)))
    reached = Lattice(PIECES).forward(matrix_of(b"abc" * 2000), weights)[0, -1, 0]
    assert -20_000 < reached < -1000
    uses = np.zeros(len(PIECES))
    Lattice(PIECES).add_uses(matrix_of(b"abc" * 2000), weights[0], uses)
    assert uses @ [len(piece) for piece, _ in PIECES] == pytest.approx(6000)


def test_words_of_one_length_come_together():
    words = [b"ab", b"", b"c", b"ba", b"abc"]
    lengths = np.array([len(w) for w in words])
    found = {}
    for rows, letters in same_length(np.cumsum(lengths) - lengths, lengths, np.frombuffer(b"".join(words), np.uint8), cells=4):
        found |= {int(row): column.tobytes() for row, column in zip(rows, letters.T.copy())}
    assert found == {i: word for i, word in enumerate(words) if word}


def texts(seed=5):
    rng = random.Random(seed)
    common = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(20)]
    rows = [(i, " ".join(rng.choice(common) if rng.random() < 0.9 else "".join(rng.choices("abc", k=8)) for _ in range(60)), "xy"[i % 2], 1.0)
            for i in range(60)]
    return rows + [(60, None, None, None), (61, "", "x", 0.0), (62, "A\x0bb \n", "z", 0.0), (62, "A\x0bb \n", "z", 0.0), (None, "cab", "x", 0.0)]


@pytest.mark.parametrize("most", [3, 1000])
def test_counts_and_base_score_equal_plain_python(spark, most):
    rows = texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    scored = lm_scoring.score_documents(docs, F.col("doc_id") % 3 != 0, PIECES, "lang", most=most).collect()
    split = lambda text: [*(text or "").lower().encode().split(), b""]
    learned = Counter(word for i, text, *_ in rows if i is not None and i % 3 for word in split(text))
    n = learned.total()
    expected = sorted((i is None, i or 0, i is not None and i % 3 != 0, len(split(text)), sum(word in learned for word in split(text)), n,
                       round(sum(math.log10((learned[word] + 1) / (n + len(learned) + 1)) for word in split(text)), 6)) for i, text, *_ in rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.learned, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scored) == expected
    assert all(-10_000 < r.score < 0 for r in scored)


def test_scores_do_not_depend_on_how_many_words_are_sent_to_tasks(spark):
    docs = spark.createDataFrame(texts(), "doc_id long, text string, lang string, score double")
    few, many = ({(r.doc_id, round(r.score, 6)) for r in lm_scoring.score_documents(docs, F.lit(True), PIECES, "lang", most=most).collect()} for most in (2, 1000))
    assert few == many


def test_probabilities_of_all_texts_stay_below_one(spark):
    rng = random.Random(2)
    taught = [(-1 - i, rng.choice(["a", "b", "ab", "c a"]), "x") for i in range(40)]
    words = [""] + ["".join(word) for n in (1, 2, 3) for word in product("abc", repeat=n)]
    asked = [(i, f"{a} {b}", "x") for i, (a, b) in enumerate((a, b) for a in words for b in words if a or not b)]
    docs = spark.createDataFrame(taught + asked, "doc_id long, text string, lang string")
    scored = lm_scoring.score_documents(docs, F.col("doc_id") < 0, PIECES, "lang").where("doc_id >= 0").collect()
    assert 0.3 < sum(10 ** r.score for r in scored) <= 1


def test_nothing_to_learn_from_and_empty_tables(spark):
    docs = spark.createDataFrame(texts(), "doc_id long, text string, lang string, score double")
    unlearned = lm_scoring.score_documents(docs, F.lit(False), PIECES).collect()
    assert len(unlearned) == len(texts()) and all(math.isfinite(r.score) and r.n_known == 0 for r in unlearned)
    assert lm_scoring.score_documents(docs.limit(0), F.lit(True), PIECES, "lang").count() == 0
