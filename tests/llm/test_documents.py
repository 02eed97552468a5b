"""Quality, deduplication and decontamination of documents on small made-up tables, with odd rows."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from huegraph.llm import decontamination, membership, near_duplicates, quality_rules, queries, site_quality

SCHEMA = "doc_id long, text string, lang string, source string, row string"


def words(rng, n):
    """Made-up words; every third is a frequent one."""
    return [rng.choice(["the", "of", "and", "to", "in"]) if i % 3 == 0 else "".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for i in range(n)]


def prose(rng, n=120):
    return " ".join(w + ("." if i % 11 == 10 else "") for i, w in enumerate(words(rng, n)))


@pytest.fixture(scope="module")
def docs(spark):
    """200 good documents, 50 with deliberately bad text, and odd rows."""
    rng = random.Random(1)
    rows = [(i, prose(rng), "en", f"s{i % 3}", "x") for i in range(200)]
    bad = [lambda w: w + "###", lambda w: w.upper() + "!!", lambda w: f"{w} |", lambda w: " ".join([w] * 12)]
    rows += [(i, " ".join(map(bad[i % 4], words(rng, 80))), "en", f"s{i % 3}", "x") for i in range(200, 250)]
    return spark.createDataFrame(rows + [(900, None, None, None, None), (901, "", "en", None, "x"), (902, " \n", None, "s1", "x")], SCHEMA)


def test_statistics_count_as_defined(spark):
    text = "a b c a b c\nx\nx\n \n<b> é|\x0bd\n"
    row = spark.createDataFrame([(text,)], "text string").select(quality_rules.statistics(F.col("text")).alias("s")).first().s
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (11, 14, 3, 1, 6)


def test_rules_tell_good_from_bad_without_labels(docs):
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert kept == set(range(200))
    assert quality_rules.keep_good(docs.limit(0)).columns == docs.columns
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_one_bad_vote_can_be_overruled(spark):
    # Made-up statistics: most texts have no defect, some have one that two rules see, and a few set off a single rule.
    clean = dict.fromkeys(quality_rules.STATISTICS, 0) | {"n_words": 100, "word_chars": 500, "n_letters": 490, "n_lines": 10}
    noisy = clean | {"n_symbols": 50, "n_letters": 300}
    listed = clean | {"n_dup_lines": 4}
    rows = [(name, *row.values()) for name, row, n in (("clean", clean, 900), ("noisy", noisy, 80), ("listed", listed, 5)) for _ in range(n)]
    counted = spark.createDataFrame(rows, "name string, " + ", ".join(f"{c} long" for c in clean))
    judged = quality_rules.judge(counted, quality_rules.fit_accuracies(counted))
    assert {(r.name, r.kept) for r in judged.select("name", "kept").distinct().collect()} == {("clean", True), ("noisy", False), ("listed", True)}


def test_quality_query_equals_plain_python(spark, docs, scratch):
    texts = [(1, "a b c " * 30), (2, None), (3, ""), (4, "x\ny\nx\n" * 20), (5, "long " + prose(random.Random(4), 60_000)), (5, "twice"), (5, "twice")]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(texts, "doc_id long, text string"))
    table.write.parquet(f"{scratch}/documents.parquet")

    def plain(doc_id, text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = list(zip(found, found[1:], found[2:]))
        counts = collections.Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return (doc_id, len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated),
                len(found) < 50 or 2 * len(repeated) > len(found))

    rows = queries.document_quality_rules(spark, scratch).collect()
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(tuple(r[c] for c in columns) for r in rows) == sorted(plain(*r) for r in table.collect())
    assert not any(r.kept and r.base_failed for r in rows)


def test_site_quality_on_documents_it_was_not_fitted_on(spark, docs):
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i in range(0, 250, 2)] + [(7777, None, None)], "doc_id long, quality int, toxic int")
    judged = {r.doc_id: r for r in site_quality.judge_documents(docs, labels).collect()}
    assert len(judged) == 253
    assert sum(judged[i].kept == (i < 200) for i in range(1, 250, 2)) >= 123
    assert judged[900].prior is not None
    assert site_quality.judge_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_site_quality_leaves_columns_of_the_table_alone(spark, docs):
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 250, 2)], "doc_id long, quality int")
    named = docs.withColumns({name: F.lit("own") for name in ("prior", "log_odds", "kept", "site")})
    kept = site_quality.keep_good(named, labels)
    assert kept.columns == named.columns
    assert {(r.prior, r.log_odds, r.kept, r.site) for r in kept.collect()} == {("own",) * 4}
    stored = site_quality.judge_documents(named, labels, ["doc_id"])
    assert stored.columns == ["doc_id", "log_odds", "prior", "posterior", "kept"]
    assert {r.doc_id for r in stored.where("kept").collect()} == {r.doc_id for r in kept.collect()}


def test_sparse_sites_are_drawn_to_the_overall_share(spark):
    rows = [("big", "a", 3.0)] * 500 + [("bad", "a", -3.0)] * 500 + [("tiny", "a", -3.0)]
    priors = {r.site: r.prior for r in site_quality.section_priors(spark.createDataFrame(rows, "s string, p string, log_odds double"), "s", "p", 0.5).collect()}
    assert priors["big"] > 0.9 and priors["bad"] < 0.1 and priors["bad"] < priors["tiny"] < 0.5


@pytest.mark.parametrize("bits", [membership.BITS, 1 << 15])
def test_wanted_keys_always_pass(spark, monkeypatch, bits):
    monkeypatch.setattr(membership, "BITS", bits)
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) as id", "'x' as string", "'y' as bits")
    wanted = spark.range(0, 20_000, 9).selectExpr("id as key")
    passed = {r.id for r in membership.maybe_among(rows, rows["id"], wanted, "key").collect()}
    left = {r.id for r in membership.surely_not_among(rows, rows["id"], wanted, "key").collect()}
    assert passed >= set(range(0, 20_000, 9)) and not passed & left and len(passed) + len(left) == 20_000
    assert len(passed) < 4_000
    assert membership.maybe_among(rows, rows["id"], wanted.limit(0), "key").isEmpty()


def brute_force_groups(texts, width, percent):
    sets = {}
    for name, text in texts.items():
        w = (text or "").lower().encode().split()
        k = min(width, len(w))
        sets[name] = {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set()
    group = {name: name for name in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(7)
    texts = {1000: None, 1001: "", 1002: "One two", 1003: "one TWO", 1004: "two one"}
    for family in range(12):
        base = words(rng, 150)
        for k in range(20):
            copy = list(base)
            for _ in range(rng.randint(0, 7)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts[family * 20 + k] = " ".join(copy)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "one two", "x")], "doc_id long, text string, component_id string")
    found = near_duplicates.near_duplicate_groups(docs, width=3, percent=85).collect()
    assert len(found) == len(texts) + 1
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == brute_force_groups(texts, 3, 85)
    assert all(r.kept == (r.doc_id in (None, r.component_id)) for r in found)
    kept = near_duplicates.drop_near_duplicates(docs, 3, 85)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in found)
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_ids_are_judged_by_their_texts(spark):
    rng = random.Random(3)
    shared, alone, twice = (" ".join(words(rng, 100)) for _ in range(3))
    rows = [(1, shared), (2, shared + " end"), (2, alone), (3, twice), (3, twice), (3, twice + " end"), (4, ""), (4, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, of_id string")
    kept = near_duplicates.drop_near_duplicates(docs)
    found = sorted((r.doc_id, r.text) for r in kept.collect())
    assert kept.columns == docs.columns and len(found) == 5
    assert [r for r in found if r[0] != 3] == [(1, shared), (2, alone), (4, ""), (4, "")]
    assert [r[1] in (twice, twice + " end") for r in found if r[0] == 3] == [True]
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(groups) == len(rows) and sum(r.kept for r in groups) == 5


def test_passages_are_found_and_clean_documents_left(spark):
    rng = random.Random(9)
    items = {i: words(rng, rng.randint(12, 50)) for i in range(30)}
    rows = []
    for i in range(60):
        passage = list(items[i % 30])
        if i % 3 == 1 and len(passage) > 30:
            passage[0] = "changed"
        rows.append((i, " ".join(words(rng, 40) + passage + words(rng, 30)).upper(), "x"))
    rows += [(100 + i, prose(rng), "x") for i in range(50)] + [(None, " ".join(items[3]), "x"), (300, None, "x"), (301, "", "x"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, "too short"), (92, " ".join(items[2]))], "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs == {(i, i % 30) for i in range(60)} | {(None, 3), (2, 92), (32, 92)}
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {*range(100, 150), 300, 301}
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0
