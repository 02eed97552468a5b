"""Typed scans of the input tables.

``tables_dir`` is a folder holding one Parquet dataset per table, named
``<table>.parquet``; it may be a local path or any Hadoop file system URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huegraph import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema (no inference)."""
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def read_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pixels")


def read_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "images")


def read_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "adjacency")


def read_edge_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_log")


def read_site_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_histograms")
