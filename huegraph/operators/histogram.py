"""Colour histograms of pixel tables.

A histogram has one row per ``(channel, intensity)`` that occurs, with
``n_pixels`` the number of rows whose channel value equals the intensity.
Channels are numbered 1 red, 2 green, 3 blue. Values are counted as they are
(never clamped to 0-255). A channel with null values gets one extra bin with
null intensity and count 0, because the count is ``count(intensity)``, which
skips nulls. Counts are 64-bit.

Every aggregation here is a hash aggregate with a map-side partial step, so
the shuffle carries at most one row per bin per task whatever the input size
or skew: a hot image cannot overload a reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huegraph.functions.columns import CHANNELS, channel_samples

BIN_KEYS = ("channel", "intensity")


def unpivot_channels(pixels: DataFrame, cols=CHANNELS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per pixel row and channel: ``(*keep, channel, intensity)``; nulls kept."""
    return pixels.select(*keep, F.inline(channel_samples(cols)))


def select_channel(pixels: DataFrame, col: str, channel: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project one colour column as samples of a constant channel number."""
    return pixels.select(*keep, F.lit(channel).cast("int").alias("channel"), F.col(col).cast("int").alias("intensity"))


def count_bins(samples: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Count samples per ``(*by, channel, intensity)``; a null-intensity bin counts 0."""
    return samples.groupBy(*by, *BIN_KEYS).agg(F.count("intensity").alias("n_pixels"))


def channel_histogram(pixels: DataFrame, col: str, channel: int) -> DataFrame:
    """Value counts of one colour column, tagged with its channel number."""
    return count_bins(select_channel(pixels, col, channel))


def partial_histograms(pixels: DataFrame, by: tuple[str, ...], cols=CHANNELS) -> DataFrame:
    """One histogram per value of the ``by`` columns (an image, a file, a day)."""
    return count_bins(unpivot_channels(pixels, cols, keep=by), by=by)


def merge_histograms(partials: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add up partial histograms bin by bin without rescanning pixels (exact 64-bit sums)."""
    return partials.groupBy(*by, *BIN_KEYS).agg(F.sum("n_pixels").cast("bigint").alias("n_pixels"))


def occupied_bins(partials: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Number of distinct non-null bins per group of a partial histogram."""
    return partials.groupBy(*by).agg(F.count("intensity").alias("n_bins"))


def nest_histogram(hist: DataFrame) -> DataFrame:
    """One row per channel: ``bins``, its ``(intensity, n_pixels)`` pairs by ascending intensity, null first."""
    return hist.groupBy("channel").agg(
        F.sort_array(F.collect_list(F.struct("intensity", "n_pixels"))).alias("bins"))


def flatten_histogram(nested: DataFrame) -> DataFrame:
    """Unnest ``bins`` back into one row per bin; undoes :func:`nest_histogram`."""
    return nested.select("channel", F.inline("bins"))


def sort_histogram(hist: DataFrame) -> DataFrame:
    """Ascending by channel, then intensity (null intensity first)."""
    return hist.orderBy(F.col("channel").asc_nulls_first(), F.col("intensity").asc_nulls_first())


def cluster_by_channel(hist: DataFrame) -> DataFrame:
    """Make each channel's rows contiguous: one partition per channel, sorted inside."""
    return hist.repartition("channel").sortWithinPartitions("channel", "intensity")


def union_histograms(*hists: DataFrame) -> DataFrame:
    """N-way union of histograms that keeps duplicates."""
    return reduce(lambda a, b: a.unionByName(b), hists)


def color_histogram(pixels: DataFrame, cols=CHANNELS) -> DataFrame:
    """Histogram of all channels from one scan: unpivot, then count per bin."""
    return count_bins(unpivot_channels(pixels, cols))


def color_histogram_two_phase(pixels: DataFrame, by: tuple[str, ...], cols=CHANNELS) -> DataFrame:
    """The same histogram from partial histograms per ``by`` group, merged."""
    return merge_histograms(partial_histograms(pixels, by, cols))


def color_histogram_by_channel(pixels: DataFrame, cols=CHANNELS) -> DataFrame:
    """The same histogram as one value count per channel, unioned.

    Each branch scans only its own column; prefer :func:`color_histogram` on
    row-oriented input, where every branch would read whole rows.
    """
    return union_histograms(*[channel_histogram(pixels, name, number) for name, number in cols])


def cumulative_histogram(hist: DataFrame) -> DataFrame:
    """Per channel and non-null intensity: rows at or below it and the share of the channel."""
    bins = hist.where(F.col("intensity").isNotNull() & (F.col("n_pixels") > 0))
    by_channel = Window.partitionBy("channel")
    running = by_channel.orderBy("intensity").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (bins
            .withColumn("cum_pixels", F.sum("n_pixels").over(running).cast("bigint"))
            .withColumn("cdf", F.col("cum_pixels") / F.sum("n_pixels").over(by_channel))
            .select("channel", "intensity", "cum_pixels", "cdf"))
