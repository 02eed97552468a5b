"""The operators applied to the tables of a folder, each with its production parameters.

Every function takes a session and the folder that holds the tables as
``<name>.parquet`` and returns its whole result. Tokenizer files are read from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huegraph.llm import (byte_bpe, chat_snapshots, decontamination, lattice, lm_scoring, near_duplicates, quality_rules, sharding,
                          site_quality, token_counts, training_order, url_filter, vector_codes)
from huegraph.session import cut_lineage, new_run_dir

BYTE_VOCABULARY, WORD_TOKENIZER = "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json"

#: (verdict, host/path)
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_order_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token shards in training order; the index of their sequences."""
    vocabulary = byte_bpe.Vocabulary.read(tokenizer_file(BYTE_VOCABULARY))
    return training_order.training_shards(_table(spark, tables_dir, "documents"), vocabulary, new_run_dir(spark, "training-shards"))


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 24) -> DataFrame:
    """All documents dealt into shards by their id, and where each would be with one more shard."""
    dealt = sharding.assign_shards(_table(spark, tables_dir, "documents"), "doc_id", n_shards)
    data = F.col("text").cast("binary")
    return dealt.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
                        F.crc32(F.coalesce(data, F.lit(b""))).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
                        sharding.shard_of(F.col("doc_id"), n_shards + 1).alias("grown_shard"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the weakly supervised rules."""
    docs = _table(spark, tables_dir, "documents")
    counted = cut_lineage(docs.select("doc_id", quality_rules.statistics(F.col("text")).alias("s")).select("doc_id", "s.*"))
    judged = quality_rules.judge(counted, quality_rules.fit_accuracies(counted))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "posterior", "kept")


def document_byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests of both."""
    return byte_token_digests(_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_VOCABULARY))


def byte_token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, number of ids, SHA-256 of the ids written with commas, SHA-256 of the decoded bytes."""
    digests = byte_bpe.digest_column(docs.sparkSession, F.col("text"), byte_bpe.Vocabulary.read(vocabulary_path))
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def conversation_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered training text of every conversation that isn't a snapshot of a longer one."""
    return chat_snapshots.render_conversations(_table(spark, tables_dir, "conversations"))


def document_site_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's posterior quality from its text and the record of its site."""
    return site_quality.judge_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), ["doc_id", "source", "lang"])


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return decontamination.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    tokenizer = token_counts.read_tokenizer(tokenizer_file(WORD_TOKENIZER))
    docs = _table(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          token_counts.count_column(spark, F.col("text"), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: sets of three-word shingles, similarity of 0.85 or more."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), width=3, percent=85)


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model that learns from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    pieces = lattice.read_pieces(tokenizer_file(WORD_TOKENIZER))
    scored = lm_scoring.score_documents(_table(spark, tables_dir, "documents"), F.coalesce(~held_out, F.lit(True)), pieces, "lang")
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight codebook entries, with what the code loses, and a digest of the codebooks."""
    coded, books = vector_codes.compress(_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # Two hex digits for each part.
    return vector_codes.add_label_errors(coded).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
