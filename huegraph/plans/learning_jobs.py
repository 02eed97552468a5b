"""Learning jobs over images and pixels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huegraph.operators import learning as L
from huegraph.sources.tables import read_images, read_pixels


def scene_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scene labels (day, night, dusk, indoor) for the unlabelled images, learnt from the labelled ones."""
    return L.scene_labels_for_unlabelled(read_images(spark, tables_dir), read_pixels(spark, tables_dir))


def image_clusters_by_histogram(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Images grouped into ``k`` clusters of similar colour histograms."""
    return L.cluster_images(read_pixels(spark, tables_dir), k)


def color_quantization_palette(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Every pixel row with its image's nearest palette colour (a per-image ``k``-colour palette)."""
    _, mapped = L.quantise_palette(read_pixels(spark, tables_dir), k)
    return mapped.select("image_id", "row_no", "col_no", "red", "green", "blue",
                         "palette_index", "p_red", "p_green", "p_blue")
