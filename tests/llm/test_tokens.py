"""Tokenizers against the libraries their vocabularies are made for; shards against a plain read of the files."""

import glob
import os
import random
import weakref
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from huegraph.llm import byte_bpe, merging, sharding, token_counts, training_order, words
from huegraph.llm.queries import BYTE_VOCABULARY, WORD_TOKENIZER, byte_token_digests, tokenizer_file

# Made-up texts with runs of space, marks, special strings, several scripts and a very long word.
TEXTS = [None, "", " ", "a", "Hello,  world!\n\n\tIt's 12 o'clock ", "<|endoftext|> x<|startoftext|>", "ΣΑΣ é é \u0085 \x1c",
         "漢字とかな 🙂🙂", "x" * 5000, "ab" * 3000 + " end", "\n \n", "don't  WE'LL"]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(tokenizer_file(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    tiktoken = pytest.importorskip("tiktoken")
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=dict(zip(vocabulary.tokens, vocabulary.ids)), special_tokens={})


def test_perfect_hash_is_minimal_and_finds_all(vocabulary):
    assert sorted(vocabulary.number.slots) == list(range(len(vocabulary.tokens)))
    assert all(vocabulary.number(token) == i for i, token in enumerate(vocabulary.tokens))


def test_encoding_equals_the_library_and_decodes_back(spark, vocabulary, tokenizer):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice(" \n\tab'sl9é.,|") for _ in range(rng.randint(0, 30))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    ids = docs.withColumn("ids", byte_bpe.encode_column(spark, F.col("text"), vocabulary))
    for row in ids.withColumn("back", byte_bpe.decode_column(spark, F.col("ids"), vocabulary)).collect():
        assert row.ids == tokenizer.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")
    assert byte_token_digests(docs.limit(0), tokenizer_file(BYTE_VOCABULARY)).count() == 0


def test_a_worker_forgets_its_tokenizer_once_it_does_other_work(vocabulary, monkeypatch):
    monkeypatch.setattr(merging, "_kept", {})
    monkeypatch.setattr(merging, "_task", lambda: 1)
    make = lambda: byte_bpe.vocabulary_encoder(vocabulary)
    kept = weakref.ref(merging.once_per_worker("tokenizer", make))
    words.word_codes(b"two columns of one task")
    assert merging.once_per_worker("tokenizer", make) is kept()
    monkeypatch.setattr(merging, "_task", lambda: 2)
    words.word_codes(b"another task")
    merging.once_per_worker("another tokenizer", make)
    assert kept() is None


def test_counts_equal_the_library(spark):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), SCHEMA)
    counted = docs.withColumn("n", token_counts.count_column(spark, F.col("text"), token_counts.read_tokenizer(tokenizer_file(WORD_TOKENIZER))))
    for row in counted.collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("n", [1, 2, 3, 1000, 4097])
def test_permutation_takes_every_slot_once(n):
    slots = training_order.permute(np.arange(n), n, key=5)
    assert sorted(slots) == list(range(n))
    assert n < 1000 or not np.array_equal(slots, training_order.permute(np.arange(n), n, key=6))


def test_shards_hold_every_token_at_its_offset(spark, vocabulary, tokenizer, scratch):
    docs = spark.createDataFrame(list(enumerate(TEXTS * 20)), SCHEMA).repartition(3)
    length = 16
    index = training_order.training_shards(docs, vocabulary, f"{scratch}/shards", length=length, records_a_shard=1000).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    files = {int(os.path.basename(f).split("-")[1]): open(f, "rb").read() for f in glob.glob(f"{scratch}/shards/part-*")}
    for r in index:
        record = files[r.shard][r.offset:r.offset + 2 * length + 1]
        assert zlib.crc32(record[:-1]) == r.crc32 and record[-1:] == b"\n"
    assert sum(map(len, files.values())) == len(index) * (2 * length + 1)
    assert sum(r.n_tokens for r in index) == 20 * sum(len(tokenizer.encode_ordinary(t or "")) + 1 for t in TEXTS)


def test_no_documents_give_an_empty_index(spark, vocabulary, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    assert training_order.training_shards(docs, vocabulary, f"{scratch}/none").count() == 0


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark):
    rows = [(i % 900 or None, f"t{i % 7}", "x") for i in range(3000)] + [(5, "same", "x")] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    dealt = sharding.assign_shards(docs, "doc_id", 7).withColumn("grown", sharding.shard_of(F.col("doc_id"), 8)).collect()
    assert len(dealt) == len(rows)
    for shard in range(7):
        slots = sorted(r.slot for r in dealt if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 150
    assert all(r.grown in (r.shard, 7) for r in dealt) and any(r.grown == 7 for r in dealt)
    assert len({(r.doc_id, r.shard) for r in dealt}) == len({r.doc_id for r in dealt})
