"""A training corpus from crawled documents, in five stages.

Each stage gets the documents that the one before kept, read from storage, and
applies one operator. All but the last return the columns of ``documents``;
the last returns a digest of every remaining document's token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huegraph.llm import decontamination, near_duplicates, quality_rules, queries, site_quality
from huegraph.session import cut_lineage


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weakly supervised rules find good."""
    return quality_rules.keep_good(docs)


def keep_by_site_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text and site speak for good quality."""
    return site_quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number of byte-level BPE ids of each document, with digests of the ids and of the bytes they decode to."""
    return queries.byte_token_digests(docs, queries.tokenizer_file(queries.BYTE_VOCABULARY))


STAGES = [
    ("quality rules", keep_by_rules),
    ("site quality", keep_by_site_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("byte tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, storing what each returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
