"""Learning on colour histograms: scene classification, image clustering and palette quantisation.

Image features are built JVM-side: per-image histograms (a partial
aggregate) become shares of each channel, gathered in bin order into one
fixed-length vector per image (``3 * 257`` entries, so the per-image group
is bounded) for Spark ML. Palette quantisation runs Lloyd's
k-means for all images at once on distinct colours weighted by their pixel counts: every
colour meets its image's few centres in one row, and only sums per centre are shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huegraph.operators.histogram import unpivot_channels
from huegraph.operators.pixels import COLOR, color_counts
from huegraph.session import cut_lineage

# Scene labels, in the order of their class indices.
SCENES = ("day", "night", "dusk", "indoor")

BINS_PER_CHANNEL = 257  # values 0-255, plus one bin for readings outside that range
N_FEATURES = 3 * BINS_PER_CHANNEL
#: Neighbouring bins that are counted side by side in one row.
BINS_A_ROW = 16

#: Palettes (about 200 bytes an image) are sent to every executor for up to this many images; beyond it they are joined by image.
MOST_SENT_PALETTES = 500_000


def histogram_features(pixels: DataFrame) -> DataFrame:
    """``(image_id, features)``: each channel's histogram of non-null values divided by its count.

    Images without any non-null value in some channel keep zeros for it.
    """
    samples = unpivot_channels(pixels, keep=("image_id",)).where(F.col("intensity").isNotNull())
    bin_index = F.when(F.col("intensity").between(0, 255), F.col("intensity")).otherwise(F.lit(256))
    samples = samples.select("image_id", "channel", ((F.col("channel") - 1) * BINS_PER_CHANNEL + bin_index).alias("idx"))
    # A row for each bin would hold several times as much in keys as in counts, so neighbouring bins share one.
    counts = [F.count_if(F.col("idx") % BINS_A_ROW == i).alias(f"n_{i}") for i in range(BINS_A_ROW)]
    of_channel = [F.count_if(F.col("channel") == i).alias(f"of_{i}") for i in (1, 2, 3)]
    blocks = samples.groupBy("image_id", F.floor(F.col("idx") / BINS_A_ROW).cast("int").alias("block")).agg(*counts, *of_channel)
    block = F.struct("block", F.array(*[f"n_{i}" for i in range(BINS_A_ROW)]).alias("counts"))
    gathered = blocks.groupBy("image_id").agg(
        F.array_sort(F.collect_list(block)).alias("blocks"), F.array(*[F.greatest(F.sum(f"of_{i}"), F.lit(1)) for i in (1, 2, 3)]).alias("totals"))
    # Only blocks in use are gathered. Sorted by number, each is preceded by the zeros of the empty blocks before it.
    zeros = lambda n: F.array_repeat(F.lit(0).cast("bigint"), n.cast("int"))
    before = lambda i: F.when(i > 0, F.get("blocks", i - 1)["block"]).otherwise(-1)
    filled = F.flatten(F.transform("blocks", lambda b, i: F.concat(zeros((b["block"] - before(i) - 1) * BINS_A_ROW), b["counts"])))
    # The last block has room for more bins than there are.
    filled = F.slice(F.concat(filled, zeros(N_FEATURES - (F.element_at("blocks", -1)["block"] + 1) * BINS_A_ROW)), 1, N_FEATURES)
    shares = F.transform(filled, lambda n, i: n / F.get("totals", F.floor(i / BINS_PER_CHANNEL).cast("int")))
    return gathered.select("image_id", array_to_vector(shares).alias("features"))


def scene_training_set(images: DataFrame, features: DataFrame) -> DataFrame:
    """Labelled images with pixel rows: ``(image_id, features, label)``."""
    label = F.array_position(F.array(*[F.lit(s) for s in SCENES]), F.col("scene")) - 1
    labelled = images.where(F.col("scene").isin(*SCENES)).select("image_id", label.cast("double").alias("label"))
    return features.join(labelled, "image_id")


def train_scene_model(training: DataFrame, max_iter: int = 50, reg: float = 1e-4):
    """Multinomial logistic regression on histogram shares."""
    return LogisticRegression(maxIter=max_iter, regParam=reg, family="multinomial").fit(training)


def predict_scenes(model, features: DataFrame) -> DataFrame:
    """``(image_id, scene)`` for every feature row."""
    scored = model.transform(features)
    names = F.array(*[F.lit(s) for s in SCENES])
    return scored.select("image_id", F.element_at(names, F.col("prediction").cast("int") + 1).alias("scene"))


def scene_labels_for_unlabelled(images: DataFrame, pixels: DataFrame) -> DataFrame:
    """Train on labelled images, then label every unlabelled image that has pixel rows."""
    features = cut_lineage(histogram_features(pixels))
    model = train_scene_model(scene_training_set(images, features))
    unlabelled = images.where(F.col("scene").isNull()).select("image_id")
    return predict_scenes(model, features.join(unlabelled, "image_id", "left_semi"))


def cluster_images(pixels: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``(image_id, cluster)``: k-means (k-means|| start) over per-image histogram shares."""
    features = cut_lineage(histogram_features(pixels))
    model = KMeans(k=k, seed=seed, maxIter=30).fit(features)
    return model.transform(features).select("image_id", F.col("prediction").cast("int").alias("cluster"))


def _with_nearest(colors: DataFrame, palettes: DataFrame, k: int) -> DataFrame:
    """``colors`` with ``nearest``, the closest of their image's centres (null for rows with a null value).

    ``palettes`` has one row per image, with at most ``k`` centres in the order of their numbers; of equally close
    ones the first counts. Each row is compared where it lies: no row is repeated or shuffled for it.
    """
    steps = [[F.col(c).cast("double") - F.get("centres", F.lit(i))[f"c_{c}"] for c in COLOR] for i in range(k)]
    measured = colors.join(palettes, "image_id", "left").select(
        *colors.columns, "centres", *[sum(step * step for step in steps[i]).alias(f"d_{i}") for i in range(k)])
    least = F.least(F.lit(float("inf")), *[F.col(f"d_{i}") for i in range(k)])
    place = measured.withColumn("least", least).withColumn(
        "place", F.coalesce(*[F.when(F.col(f"d_{i}") == F.col("least"), i) for i in range(k)]))
    return place.select(*colors.columns, F.get("centres", "place").alias("nearest"))


def quantise_palette(pixels: DataFrame, k: int = 8, iterations: int = 10) -> tuple[DataFrame, DataFrame]:
    """Per-image k-means palettes over colours, and every pixel mapped to its nearest palette colour.

    Starting centres are each image's ``k`` most frequent colours (fewer if
    it has fewer). Every iteration assigns each distinct colour (weighted by
    its pixel count) to its nearest centre and moves the centres to the
    weighted means; the centres are checkpointed each time. Returns
    ``(palette, mapped)`` with ``palette = (image_id, palette_index,
    p_red, p_green, p_blue, n_pixels)`` and ``mapped`` the pixel rows with
    ``palette_index, p_red, p_green, p_blue`` (null for rows with a null value).
    """
    colors = cut_lineage(color_counts(pixels))
    first = Window.partitionBy("image_id").orderBy(F.col("n_pixels").desc(), *COLOR)
    centres = (colors.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
               .select("image_id", (F.col("rank") - 1).alias("palette_index"), *[F.col(c).cast("double").alias(f"c_{c}") for c in COLOR]))

    def by_image(cents: DataFrame) -> DataFrame:
        centre = F.struct("palette_index", *[f"c_{c}" for c in COLOR])
        palettes = cut_lineage(cents.groupBy("image_id").agg(F.array_sort(F.collect_list(centre)).alias("centres")))
        return F.broadcast(palettes) if palettes.count() <= MOST_SENT_PALETTES else palettes

    palettes = by_image(centres)
    for _ in range(iterations):
        assigned = _with_nearest(colors, palettes, k)
        palettes = by_image(assigned.groupBy("image_id", F.col("nearest.palette_index").alias("palette_index")).agg(
            *[(F.sum(F.col(c) * F.col("n_pixels")) / F.sum("n_pixels")).alias(f"c_{c}") for c in COLOR]))
    rounded = [F.round(f"nearest.c_{c}").cast("int").alias(f"p_{c}") for c in COLOR]
    palette = (_with_nearest(colors, palettes, k).select("image_id", "nearest.palette_index", *rounded, "n_pixels")
               .groupBy("image_id", "palette_index", *[f"p_{c}" for c in COLOR]).agg(F.sum("n_pixels").alias("n_pixels")))
    mapped = _with_nearest(pixels, palettes, k).select(*pixels.columns, "nearest.palette_index", *rounded)
    return palette, mapped
