"""Histogram jobs over the ``pixels`` table (and ``images`` where sites are needed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huegraph.functions.columns import utc_date
from huegraph.operators import histogram as H
from huegraph.operators import stats
from huegraph.operators.pixels import current_pixels
from huegraph.session import new_run_dir
from huegraph.sources import storage, text
from huegraph.sources.tables import read_images, read_pixels

# One row per (channel, intensity): rows whose channel value equals intensity,
# plus a null-intensity bin with 0 for channels holding nulls.
COLOR_HISTOGRAM_SQL = """
SELECT CAST(1 AS INTEGER) AS channel, red AS intensity, count(red) AS n_pixels FROM pixels GROUP BY red
UNION ALL SELECT CAST(2 AS INTEGER), green, count(green) FROM pixels GROUP BY green
UNION ALL SELECT CAST(3 AS INTEGER), blue, count(blue) FROM pixels GROUP BY blue
"""

# Histogram over the latest row of every (image_id, row_no, col_no).
COLOR_HISTOGRAM_DEDUPLICATED_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY image_id, row_no, col_no ORDER BY ingested_at DESC) AS rn
    FROM pixels) WHERE rn = 1)
SELECT CAST(1 AS INTEGER) AS channel, red AS intensity, count(red) AS n_pixels FROM cur GROUP BY red
UNION ALL SELECT CAST(2 AS INTEGER), green, count(green) FROM cur GROUP BY green
UNION ALL SELECT CAST(3 AS INTEGER), blue, count(blue) FROM cur GROUP BY blue
"""

# One row per input row and channel, nulls kept.
UNPIVOT_CHANNELS_SQL = """
SELECT image_id, CAST(1 AS INTEGER) AS channel, red AS intensity FROM pixels
UNION ALL SELECT image_id, CAST(2 AS INTEGER), green FROM pixels
UNION ALL SELECT image_id, CAST(3 AS INTEGER), blue FROM pixels
"""

# Per-image histograms.
IMAGE_HISTOGRAMS_SQL = """
SELECT image_id, CAST(1 AS INTEGER) AS channel, red AS intensity, count(red) AS n_pixels FROM pixels GROUP BY image_id, red
UNION ALL SELECT image_id, CAST(2 AS INTEGER), green, count(green) FROM pixels GROUP BY image_id, green
UNION ALL SELECT image_id, CAST(3 AS INTEGER), blue, count(blue) FROM pixels GROUP BY image_id, blue
"""

# Distinct non-null (channel, intensity) bins per image.
OCCUPIED_BINS_SQL = """
SELECT image_id,
       CAST(count(DISTINCT red) + count(DISTINCT green) + count(DISTINCT blue) AS BIGINT) AS n_bins
FROM pixels GROUP BY image_id
"""

# Per (site, UTC day, channel, intensity) over pixels joined to their images.
HISTOGRAM_BY_SITE_DAY_SQL = """
WITH p AS (
  SELECT lower(trim(i.site)) AS site,
         CAST(timezone('UTC', p.captured_at) AS DATE) AS day, p.red, p.green, p.blue
  FROM pixels p LEFT JOIN images i ON p.image_id = i.image_id)
SELECT site, day, CAST(1 AS INTEGER) AS channel, red AS intensity, count(red) AS n_pixels FROM p GROUP BY site, day, red
UNION ALL SELECT site, day, CAST(2 AS INTEGER), green, count(green) FROM p GROUP BY site, day, green
UNION ALL SELECT site, day, CAST(3 AS INTEGER), blue, count(blue) FROM p GROUP BY site, day, blue
"""

# Text lines of the histogram in the three layouts.
WRITE_HISTOGRAM_FILES_SQL = """
WITH h AS (""" + COLOR_HISTOGRAM_SQL + """),
t AS (SELECT CAST(channel AS VARCHAR) AS c, coalesce(CAST(intensity AS VARCHAR), '') AS i,
             CAST(n_pixels AS VARCHAR) AS n FROM h)
SELECT 'key_value' AS layout, c || ' ' || i || chr(9) || n AS line FROM t
UNION ALL SELECT 'tsv', c || chr(9) || i || chr(9) || n FROM t
UNION ALL SELECT 'space', c || ' ' || i || ' ' || n FROM t
"""

# Cumulative counts and cdf per channel over non-null values.
CUMULATIVE_HISTOGRAM_SQL = """
WITH h AS (""" + COLOR_HISTOGRAM_SQL + """)
SELECT channel, intensity,
       CAST(sum(n_pixels) OVER (PARTITION BY channel ORDER BY intensity) AS BIGINT) AS cum_pixels,
       sum(n_pixels) OVER (PARTITION BY channel ORDER BY intensity) / sum(n_pixels) OVER (PARTITION BY channel) AS cdf
FROM h WHERE intensity IS NOT NULL
"""

# Smallest v with at least q * N values <= v.
CHANNEL_QUANTILES_SQL = """
WITH h AS (""" + COLOR_HISTOGRAM_SQL + """),
c AS (SELECT channel, intensity,
             sum(n_pixels) OVER (PARTITION BY channel ORDER BY intensity) AS cum,
             sum(n_pixels) OVER (PARTITION BY channel) AS total
      FROM h WHERE intensity IS NOT NULL),
q AS (SELECT unnest([1, 25, 50, 75, 99]) AS pct)
SELECT channel, pct / 100.0 AS q, CAST(min(intensity) AS INTEGER) AS value
FROM c JOIN q ON c.cum * 100 >= q.pct * c.total
GROUP BY channel, pct
"""

# Equalisation lookup for values 0-255.
HISTOGRAM_EQUALIZATION_MAP_SQL = """
WITH h AS (SELECT * FROM (""" + COLOR_HISTOGRAM_SQL + """) WHERE intensity BETWEEN 0 AND 255),
c AS (SELECT channel, intensity,
             sum(n_pixels) OVER (PARTITION BY channel ORDER BY intensity) AS cdf,
             sum(n_pixels) OVER (PARTITION BY channel) AS total
      FROM h),
d AS (SELECT *, min(cdf) OVER (PARTITION BY channel) AS c0 FROM c)
SELECT channel, intensity,
       CAST(CASE WHEN total = c0 THEN intensity
            ELSE floor((2 * 255 * (cdf - c0) + (total - c0)) / (2 * (total - c0))) END AS INTEGER) AS mapped
FROM d
"""

# 8x8x8 joint histogram over rows with all three values in 0-255.
JOINT_COLOR_HISTOGRAM_SQL = """
SELECT CAST(red // 32 AS INTEGER) AS red_level, CAST(green // 32 AS INTEGER) AS green_level,
       CAST(blue // 32 AS INTEGER) AS blue_level, count(*) AS n_pixels
FROM pixels
WHERE red BETWEEN 0 AND 255 AND green BETWEEN 0 AND 255 AND blue BETWEEN 0 AND 255
GROUP BY 1, 2, 3
"""

# Per (image, channel) statistics of non-null values.
IMAGE_CHANNEL_STATS_SQL = """
WITH s AS (""" + UNPIVOT_CHANNELS_SQL + """)
SELECT image_id, channel, count(intensity) AS n_values, min(intensity) AS min_value,
       max(intensity) AS max_value, avg(intensity) AS mean, stddev_pop(intensity) AS stddev
FROM s GROUP BY image_id, channel
"""


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_run_dir(spark, name)


def color_histogram(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Histogram of all pixels, written as sorted ``channel intensity<TAB>n_pixels`` text.

    One scan of the three colour columns; partial aggregation leaves at most
    one row per bin per task for the shuffle. Fails if ``out_dir`` exists.
    Returns the histogram read back from the written text.
    """
    path = _out(spark, out_dir, "color_histogram")
    hist = H.color_histogram(read_pixels(spark, tables_dir))
    text.write_histogram(hist, path, "key_value")
    return text.read_histogram_text(spark, path, "key_value")


def color_histogram_two_phase(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-image partial histograms are stored as a table, then merged without rescanning pixels.

    ``out_dir/partials`` holds ``(image_id, channel, intensity, n_pixels)``;
    ``out_dir/histogram`` the merged result as sorted text.
    """
    root = _out(spark, out_dir, "color_histogram_two_phase")
    partials = H.partial_histograms(read_pixels(spark, tables_dir), by=("image_id",))
    storage.publish_parquet(partials, f"{root}/partials")
    stored = spark.read.parquet(f"{root}/partials")
    text.write_histogram(H.merge_histograms(stored), f"{root}/histogram", "key_value")
    return text.read_histogram_text(spark, f"{root}/histogram", "key_value")


def color_histogram_by_channel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One value count per channel, unioned, written as ``channel intensity n_pixels`` clustered by channel."""
    path = _out(spark, out_dir, "color_histogram_by_channel")
    hist = H.color_histogram_by_channel(read_pixels(spark, tables_dir))
    text.write_histogram(hist, path, "space")
    return text.read_histogram_text(spark, path, "space")


def color_histogram_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram counting each pixel position once, with its latest received values."""
    return H.color_histogram(current_pixels(read_pixels(spark, tables_dir)))


def unpivot_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three channel samples per pixel row: ``(image_id, channel, intensity)``."""
    return H.unpivot_channels(read_pixels(spark, tables_dir), keep=("image_id",))


def image_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-image histograms: the partials that a two-phase histogram merges."""
    return H.partial_histograms(read_pixels(spark, tables_dir), by=("image_id",))


def occupied_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null bins per image, counted from the per-image histogram."""
    return H.occupied_bins(image_histograms(spark, tables_dir), by=("image_id",))


def nest_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per channel with all of its bins in one array, ascending, null bin first."""
    return H.nest_histogram(H.color_histogram(read_pixels(spark, tables_dir)))


def flatten_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested histogram unnested again: equals the flat histogram row for row."""
    return H.flatten_histogram(nest_histogram(spark, tables_dir))


def write_histogram_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Write the histogram in the ``key_value``, ``tsv`` and ``space`` layouts, one folder each.

    The histogram is computed once and stored, so the three writes do not
    rescan pixels. Returns ``(layout, line)`` read back from the folders.
    """
    root = _out(spark, out_dir, "histogram_files")
    hist_path = new_run_dir(spark, "histogram")
    storage.publish_parquet(H.color_histogram(read_pixels(spark, tables_dir)), hist_path)
    hist = spark.read.parquet(hist_path)
    frames = []
    for layout in text.HISTOGRAM_LAYOUTS:
        text.write_histogram(hist, f"{root}/{layout}", layout, mode=mode)
        frames.append(spark.read.text(f"{root}/{layout}").select(F.lit(layout).alias("layout"),
                                                                   F.col("value").alias("line")))
    return H.union_histograms(*frames)


def histogram_by_site_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histograms per normalised capture site and UTC day.

    Pixels are first reduced to per-(image, day) histograms, so the join with
    ``images`` moves one row per occupied bin instead of one per pixel and the
    hot panorama image cannot skew it.
    """
    pixels = read_pixels(spark, tables_dir).withColumn("day", utc_date(F.col("captured_at")))
    partial = H.partial_histograms(pixels, by=("image_id", "day"))
    sites = read_images(spark, tables_dir).select(
        "image_id", F.lower(F.trim(F.col("site"))).alias("site"))
    joined = partial.join(sites, "image_id", "left")
    return H.merge_histograms(joined, by=("site", "day"))


def cumulative_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative counts and cdf per channel over all pixels."""
    return H.cumulative_histogram(H.color_histogram(read_pixels(spark, tables_dir)))


def channel_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 1/25/50/75/99 percent quantiles per channel, read off the histogram."""
    return stats.exact_quantiles(H.color_histogram(read_pixels(spark, tables_dir)))


def channel_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles per channel from mergeable quantile summaries."""
    return stats.approx_quantiles(read_pixels(spark, tables_dir))


def histogram_equalization_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equalisation lookup table per channel."""
    return stats.equalization_map(read_pixels(spark, tables_dir))


def otsu_threshold_per_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Otsu threshold per image and channel."""
    return stats.otsu_thresholds(read_pixels(spark, tables_dir))


def image_channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max, mean and stddev per image and channel."""
    return stats.image_channel_stats(read_pixels(spark, tables_dir))


def joint_color_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-dimensional histogram with eight levels per channel, over in-range rows."""
    pixels = read_pixels(spark, tables_dir)
    keep = F.lit(True)
    for name in ("red", "green", "blue"):
        keep = keep & F.col(name).between(0, 255)
    levels = [F.floor(F.col(name) / 32).cast("int").alias(f"{name}_level") for name in ("red", "green", "blue")]
    return pixels.where(keep).select(*levels).groupBy("red_level", "green_level", "blue_level").agg(
        F.count(F.lit(1)).alias("n_pixels"))


def sampled_color_histogram(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                            seed: int = 7) -> DataFrame:
    """Histogram estimated from a Bernoulli sample of pixel rows.

    ``n_sampled`` counts sampled rows per bin; ``n_pixels_estimate`` scales it
    by ``1 / fraction``. Sampling happens inside the scan's stage, before any
    shuffle, so the cost of the aggregation falls with the fraction.
    """
    sample = read_pixels(spark, tables_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    hist = H.color_histogram(sample)
    return hist.select("channel", "intensity", F.col("n_pixels").alias("n_sampled"),
                       (F.col("n_pixels") / F.lit(fraction)).alias("n_pixels_estimate"))


# Each channel's bins in one array, ascending by intensity with the null bin first.
NEST_HISTOGRAM_SQL = """
WITH h AS (""" + COLOR_HISTOGRAM_SQL + """)
SELECT channel,
       list(struct_pack(intensity := intensity, n_pixels := n_pixels) ORDER BY intensity ASC NULLS FIRST) AS bins
FROM h GROUP BY channel
"""

# Otsu's threshold: the smallest t maximising w0 * w1 * (m0 - m1)^2 over splits with both classes non-empty.
OTSU_THRESHOLD_PER_IMAGE_SQL = """
WITH s AS (""" + UNPIVOT_CHANNELS_SQL + """),
h AS (SELECT image_id, channel, intensity AS v, count(*) AS n FROM s
      WHERE intensity BETWEEN 0 AND 255 GROUP BY ALL),
c AS (SELECT *, sum(n) OVER w AS n0, sum(n * v) OVER w AS s0,
             sum(n) OVER p AS nt, sum(n * v) OVER p AS st
      FROM h WINDOW p AS (PARTITION BY image_id, channel), w AS (p ORDER BY v)),
sc AS (SELECT image_id, channel, v,
              CASE WHEN nt > n0 THEN (n0 / nt) * ((nt - n0) / nt)
                   * power(s0 / n0 - (st - s0) / (nt - n0), 2) END AS score FROM c)
SELECT image_id, channel,
       CAST((SELECT min(x.v) FROM sc x WHERE x.image_id = sc.image_id AND x.channel = sc.channel
             AND x.score = max(sc.score)) AS INTEGER) AS threshold
FROM sc GROUP BY image_id, channel
"""
