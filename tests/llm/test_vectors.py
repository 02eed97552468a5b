"""Vector codes and hard negatives against plain searches, on small made-up vectors with odd rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from huegraph.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, code string"
ODD = [(500, None, 1, "x", "x"), (501, [0.1] * 7 + [math.nan], 1, "x", "x"), (502, [math.inf] + [0.1] * 7, 1, "x", "x"), (503, [None] + [0.1] * 7, 2, "x", "x"),
       (504, [], 1, "x", "x"), (505, [0.5, 0.5], 1, "x", "x"), (None, [0.25] * 8, 1, "x", "x"), (506, [0.25] * 8, None, "x", "x")]


@pytest.fixture(scope="module")
def rows():
    """300 vectors in three directions, a row repeated many times, an id with two vectors, and odd rows."""
    rng = random.Random(4)
    made = [(i, [round(rng.gauss(0.4 if k % 3 == i % 3 else 0, 0.1), 2) for k in range(8)], i % 3 if i % 11 else (i + 1) % 3, "x", "x") for i in range(300)]
    return made + [made[10]] * 40 + [(20, made[21][1], 2, "x", "x")] + ODD


def whole(vector, scale):
    """The vector as whole numbers, or None if it can't be used."""
    if vector is None or len(vector) != 8 or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return tuple(math.floor(float(np.float32(x)) * scale) for x in vector)


def test_nearest_entry_equals_full_search():
    rng = np.random.default_rng(1)
    entries = rng.integers(-9, 9, (16, 3))
    entries[5] = entries[2]  # a tie, which the lower number wins
    parts = np.concatenate([rng.integers(-12, 12, (2000, 3)), entries])
    distances = ((parts[:, None] - entries) ** 2).sum(2)
    code, error = vector_codes.nearest(parts, entries)
    assert (code == distances.argmin(1)).all() and (error == distances.min(1)).all()


def test_codes_equal_plain_clustering(spark, rows):
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), scale=100, n_parts=4, n_entries=5, rounds=3)
    kept = [(i, label, v) for i, vector, label, *_ in rows if (v := whole(vector, 100))]
    parts = np.array([v for *_, v in kept]).reshape(-1, 4, 2)
    first = [min(v for i, _, v in kept if i == wanted) for wanted in sorted({i for i, *_ in kept if i is not None})[:5]]
    expected = np.array(first).reshape(5, 4, 2).swapaxes(0, 1)
    for _ in range(3):
        codes = ((parts[:, :, None] - expected) ** 2).sum(3).argmin(2)
        expected = np.array([[parts[codes[:, p] == e, p].sum(0) // n if (n := (codes[:, p] == e).sum()) else expected[p, e] for e in range(5)] for p in range(4)])
    assert (books == expected).all()
    distances = ((parts[:, :, None] - expected) ** 2).sum(3)
    key = lambda row: [(x is None, x) for x in row]
    wanted = [(i, label, bytes(code), int(error)) for (i, label, _), code, error in zip(kept, distances.argmin(2).tolist(), distances.min(2).sum(1))]
    assert sorted(((r.id, r.label, bytes(r.code), r.error) for r in coded.collect()), key=key) == sorted(wanted, key=key)
    errors = {r.label: r.label_error for r in vector_codes.add_label_errors(coded).collect()}
    assert errors == {label: sum(row[3] for row in wanted if row[1] == label) for label in (0, 1, 2, None)}


def test_codes_of_small_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    coded, books = vector_codes.compress(docs.limit(0))
    assert vector_codes.add_label_errors(coded).count() == 0 and not books.size
    coded, books = vector_codes.compress(docs.where("vec_id in (1, 2)"))
    assert [r.error for r in coded.collect()] == [0, 0] and books.shape == (8, 2, 1)
    with pytest.raises(ValueError):
        vector_codes.compress(docs, n_parts=3)


def plain_negatives(rows, every):
    """Hard negatives by scoring every row against every anchor."""
    kept = {}
    for i, vector, label, *_ in rows:
        v = whole(vector, 256)
        if i is not None and label is not None and v:
            kept[i] = min(kept.get(i, (label, v)), (label, v))
    found = []
    for anchor in (i for i in kept if i % every == 0):
        label, v = kept[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), i, other == label) for i, (other, w) in kept.items() if i != anchor)
        for p, positive, _ in [row for row in ranked if row[2]][:5]:
            window = [(i, -n) for n, i, same in ranked if not same and 50 * -p <= 100 * -n <= 95 * -p][:3]
            found += [(anchor, positive, rank, i, -p, n) for rank, (i, n) in enumerate(window, 1)]
    return sorted(found)


@pytest.mark.parametrize("tree_rows, anchor_rows", [(4096, 8192), (40, 7)])
def test_hard_negatives_equal_full_search(spark, rows, monkeypatch, tree_rows, anchor_rows):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", anchor_rows)
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(r) for r in hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0).collect())
    assert found == plain_negatives(rows, 5) and len(found) > 100
    assert hard_negatives.mine(vectors.limit(0), F.lit(True)).count() == 0


def test_tree_passes_over_boxes_that_cannot_matter(monkeypatch):
    monkeypatch.setattr(hard_negatives, "_LEAF", 8)
    rng = np.random.default_rng(2)
    v = np.sort(rng.integers(0, 1000, (512, 1)), axis=0)
    tree = hard_negatives.Tree(np.arange(512), np.zeros(512, int), v)
    compared = []
    compare = tree._compare
    monkeypatch.setattr(tree, "_compare", lambda node, *rest: (compared.append(node), compare(node, *rest)))
    window = np.array([[-(1 << 48)]]), np.array([[1 << 48]])
    _, _, ids, scores = tree.search(np.array([-1]), np.array([1]), np.array([[1.0]]), *window, False, 3)
    assert sorted(scores) == sorted(v[-3:, 0]) and len(compared) <= 2
