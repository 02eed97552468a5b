"""Exposure of fixed views over days: how far their histograms drift, and matching them to the first day.

Input rows have ``image_id``, ``day`` and the colour columns. All comparisons
are made on counted bins, of which an image has at most a few hundred for each
channel and day, however many pixels it has. Values outside 0-255 are like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huegraph.functions.columns import CHANNELS, utc_date
from huegraph.operators.histogram import partial_histograms
from huegraph.session import cut_lineage

READING = ("image_id", "captured_at", "row_no", "col_no")


def current_readings(shots: DataFrame) -> DataFrame:
    """One row per reading, the one received last, with the UTC ``day`` on which it was taken."""
    last = F.max(F.struct("ingested_at", *[name for name, _ in CHANNELS]))
    return (shots.groupBy(*READING).agg(last.alias("last"))
            .select(*READING, *[F.col(f"last.{name}").alias(name) for name, _ in CHANNELS], utc_date(F.col("captured_at")).alias("day")))


def daily_bins(rows: DataFrame) -> DataFrame:
    """Stored ``(image_id, day, channel, intensity, n_pixels, is_first)``; ``is_first`` marks the image's first day."""
    bins = cut_lineage(partial_histograms(rows, by=("image_id", "day")))
    first = bins.groupBy("image_id").agg(F.min("day").alias("first_day"))
    # Null-safe, so that rows without an image id form a view of their own.
    first = first.withColumnRenamed("image_id", "of_image")
    return cut_lineage(bins.join(first, F.col("image_id").eqNullSafe(F.col("of_image")))
                       .select(*bins.columns, (F.col("day") == F.col("first_day")).alias("is_first")))


def histogram_drift(bins: DataFrame) -> DataFrame:
    """``(image_id, day, drift)``: distance between each day's shares of values and the first day's, summed over all channels and values.

    Shares of both days add up to one, so the distance is twice what the day
    has in excess, and only bins that the day fills need a look. Null if a
    channel has no value on either day.
    """
    of_day = Window.partitionBy("image_id", "day", "channel")
    shares = cut_lineage(bins.withColumn("share", F.col("n_pixels") / F.nullif(F.sum("n_pixels").over(of_day), F.lit(0))))
    bin_keys = ("image_id", "channel", "intensity")
    first = shares.where("is_first").select(*[F.col(key).alias(f"first_{key}") for key in bin_keys], F.col("share").alias("first_share"))
    same_bin = [F.col(key).eqNullSafe(F.col(f"first_{key}")) for key in bin_keys]
    excess = F.greatest(F.col("share") - F.coalesce("first_share", F.lit(0.0)), F.lit(0.0))
    by_day = shares.join(first, same_bin, "left").groupBy("image_id", "day").agg(
        (2 * F.sum(excess)).alias("drift"), F.count_distinct(F.when(F.col("share") > 0, F.col("channel"))).alias("n_channels"))
    filled = (first.where("first_share > 0").groupBy(F.col("first_image_id").alias("of_image"))
              .agg(F.count_distinct("first_channel").alias("n_first")))
    is_whole = (F.col("n_channels") == len(CHANNELS)) & (F.col("n_first") == len(CHANNELS))
    return (by_day.join(filled, F.col("image_id").eqNullSafe(F.col("of_image")), "left")
            .select("image_id", "day", F.when(is_whole, F.col("drift")).alias("drift")))


def matched_values(bins: DataFrame) -> DataFrame:
    """``(image_id, day, channel, intensity, matched)``: the value of the first day that each value of a day corresponds to.

    That is the smallest one whose share of values up to it is no less. Both
    days' cumulative counts, each multiplied by the other day's total, are
    put in one order and passed once; whole numbers compare without rounding.
    """
    bins = bins.where("intensity is not null")
    group = Window.partitionBy("image_id", "day", "channel")
    counted = cut_lineage(bins.withColumn("up_to", F.sum("n_pixels").over(group.orderBy("intensity")).cast("decimal(19,0)"))
                          .withColumn("total", F.sum("n_pixels").over(group).cast("decimal(19,0)")))
    first = (counted.where("is_first").select(F.col("image_id").alias("of_image"), F.col("channel").alias("of_channel"), F.col("intensity").alias("matched"),
                                              F.col("up_to").alias("first_up_to"), F.col("total").alias("first_total")))
    is_same = F.col("image_id").eqNullSafe(F.col("of_image")) & (F.col("channel") == F.col("of_channel"))
    days = counted.select("image_id", "day", "channel", "total").distinct()
    reference = days.join(first, is_same).select("image_id", "day", "channel", F.lit(None).cast("int").alias("intensity"), "matched",
                                                 (F.col("first_up_to") * F.col("total")).alias("reach"))
    totals = first.select("of_image", "of_channel", "first_total").distinct()
    own = counted.join(totals, is_same).select("image_id", "day", "channel", "intensity", F.lit(None).cast("int").alias("matched"),
                                               (F.col("up_to") * F.col("first_total")).alias("reach"))
    # Of equal reach, the day's own value comes first and so finds the first day's.
    ahead = group.orderBy("reach", F.col("matched").asc_nulls_first()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (own.unionByName(reference).withColumn("matched", F.first("matched", ignorenulls=True).over(ahead))
            .where("intensity is not null").select("image_id", "day", "channel", "intensity", "matched"))


def match_exposure(readings: DataFrame, bins: DataFrame) -> DataFrame:
    """``readings`` with every colour value replaced by the first day's; nulls, and channels without a value on the first day, stay."""
    pair = F.struct("intensity", "matched")
    tables = [F.map_from_entries(F.collect_list(F.when(F.col("channel") == number, pair))).alias(f"{name}_table") for name, number in CHANNELS]
    # One row per image and day; stored, so that Spark knows whether it is small enough to send to all tasks.
    matched = cut_lineage(matched_values(bins).groupBy(F.col("image_id").alias("of_image"), F.col("day").alias("of_day")).agg(*tables))
    joined = readings.join(matched, F.col("image_id").eqNullSafe(F.col("of_image")) & F.col("day").eqNullSafe(F.col("of_day")), "left")
    return joined.select(*READING, *[F.coalesce(F.try_element_at(f"{name}_table", name), name).alias(name) for name, _ in CHANNELS])
