"""Pixel-table operators: de-duplication, arrival delays, data quality and colour counts.

Keys are pixel positions ``(image_id, row_no, col_no)`` or images. Position
keys are fine-grained, so no position is a hot key even when one image holds
a large share of the rows; per-image results are reached through partial
aggregates, so the hot image only ever ships one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION = ("image_id", "row_no", "col_no")
PIXEL_COLUMNS = ("image_id", "row_no", "col_no", "red", "green", "blue", "captured_at", "ingested_at")
COLOR = ("red", "green", "blue")


def current_pixels(pixels: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per position: its row with the latest ``ingested_at``. ``keep`` names columns that the position decides.

    Rows tied on ``ingested_at`` are identical copies, so taking the maximum
    of ``struct(ingested_at, ...)`` picks the current row exactly. ``max`` is a
    partial aggregate, so copies collapse before the shuffle.
    """
    values = [c for c in ("red", "green", "blue", "captured_at") if c in pixels.columns]
    latest = F.max(F.struct("ingested_at", *values)).alias("cur")
    return pixels.groupBy(*keep, *POSITION).agg(latest).select(
        *keep, *POSITION, *[f"cur.{c}" for c in values], "cur.ingested_at")


def late_rows_by_image(pixels: DataFrame, late_after_seconds: int = 7200) -> DataFrame:
    """Per image with any late row: late rows, all rows and the largest delay in whole seconds."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("captured_at")
    per_image = pixels.groupBy("image_id").agg(
        F.sum(F.when(delay_us > F.lit(late_after_seconds * 1_000_000), 1).otherwise(0)).cast("bigint").alias("n_late_rows"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(delay_us).alias("max_delay_us"),
    )
    return per_image.where(F.col("n_late_rows") > 0).select(
        "image_id", "n_late_rows", "n_rows",
        F.expr("CAST(floor(max_delay_us / 1000000D) AS BIGINT)").alias("max_delay_seconds"))


def image_completeness(images: DataFrame, pixels: DataFrame) -> DataFrame:
    """Received, missing, out-of-frame and repeated pixel rows of each image against its frame.

    Pixels are first reduced to one row per position with its row count, then
    joined to the frame sizes and summed per image.
    """
    positions = pixels.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("n"))
    frames = images.select("image_id", "width", "height")
    joined = positions.join(frames, "image_id")
    inside = (F.col("row_no") >= 0) & (F.col("row_no") < F.col("height")) \
        & (F.col("col_no") >= 0) & (F.col("col_no") < F.col("width"))
    per_image = joined.groupBy("image_id").agg(
        F.sum(F.when(inside, 1).otherwise(0)).cast("bigint").alias("received_positions"),
        F.sum(F.when(inside, 0).otherwise(F.col("n"))).cast("bigint").alias("rows_outside_frame"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )
    declared = (F.col("width").cast("bigint") * F.col("height").cast("bigint"))
    return frames.join(per_image, "image_id", "left").select(
        "image_id",
        declared.alias("declared_pixels"),
        F.coalesce("received_positions", F.lit(0)).cast("bigint").alias("received_positions"),
        (declared - F.coalesce("received_positions", F.lit(0))).cast("bigint").alias("missing_positions"),
        F.coalesce("rows_outside_frame", F.lit(0)).cast("bigint").alias("rows_outside_frame"),
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
    )


def pixel_quality_by_image(pixels: DataFrame) -> DataFrame:
    """Per image: rows, null values, values outside 0-255 and positions with corrected values.

    A position carries more than one colour if a channel has different values, or
    nulls beside values. So one aggregate of plain numbers per position is enough; only
    the per-image sums are shuffled after it.
    """
    out_of_range = sum(F.when(~F.col(c).between(0, 255), 1).otherwise(0) for c in COLOR)
    differs = [F.coalesce(F.min(c) != F.max(c), F.lit(False)) | F.count(c).between(1, F.count(F.lit(1)) - 1) for c in COLOR]
    by_position = pixels.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("n_rows"),
        sum(F.count(F.lit(1)) - F.count(c) for c in COLOR).alias("n_null"),
        F.sum(out_of_range).alias("n_oor"),
        F.when(differs[0] | differs[1] | differs[2], 1).otherwise(0).alias("corrected"),
    )
    return by_position.groupBy("image_id").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_null").cast("bigint").alias("n_null_values"),
        F.sum("n_oor").cast("bigint").alias("n_out_of_range_values"),
        F.sum("corrected").cast("bigint").alias("n_corrected_positions"),
    )


def _complete_colors(pixels: DataFrame) -> DataFrame:
    return pixels.where(F.col("red").isNotNull() & F.col("green").isNotNull() & F.col("blue").isNotNull())


def color_counts(pixels: DataFrame, by: tuple[str, ...] = ("image_id",)) -> DataFrame:
    """Rows per ``(*by, red, green, blue)`` over rows with all three values."""
    return _complete_colors(pixels).groupBy(*by, *COLOR).agg(F.count(F.lit(1)).alias("n_pixels"))


def distinct_colors(pixels: DataFrame) -> DataFrame:
    """Exact distinct colours per image, as a two-level aggregation (no per-image sets)."""
    return color_counts(pixels).groupBy("image_id").agg(F.count(F.lit(1)).alias("n_colors"))


def distinct_colors_approx(pixels: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct colours per image (relative standard deviation ``rsd``)."""
    return _complete_colors(pixels).groupBy("image_id").agg(
        F.approx_count_distinct(F.struct(*COLOR), rsd).cast("double").alias("n_colors_estimate"))


def top_colors(pixels: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent colours per image, ties by red, green, blue ascending.

    The ``row_number() <= k`` filter lets Spark insert a per-partition group
    limit before the shuffle, so each task sends at most ``k`` colours per image.
    """
    order = Window.partitionBy("image_id").orderBy(F.col("n_pixels").desc(), *COLOR)
    ranked = color_counts(pixels).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "image_id", F.col("rank").cast("int"), *COLOR, "n_pixels")


def heavy_hitter_colors(pixels: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Colours whose share of complete rows is at least ``min_share``, with their share.

    Counts are exact (a partial aggregate per colour); the total is one scalar
    aggregate brought to the driver. Reporting at the exact threshold meets any
    looser error bound.
    """
    total = _complete_colors(pixels).count()
    counts = color_counts(pixels, by=())
    return (counts.where(F.col("n_pixels") >= F.lit(min_share * total))
            .select(*COLOR, (F.col("n_pixels") / F.lit(float(max(total, 1)))).alias("share_estimate")))
