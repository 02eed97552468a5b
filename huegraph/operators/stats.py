"""Channel statistics derived from histograms: quantiles, equalisation, Otsu thresholds.

All of them work on histograms rather than raw pixels, so the pixel table is
scanned once with partial aggregation and every later step handles at most
one row per occupied bin. Windows partition by channel or by
``(image, channel)``; a partition holds one row per distinct value, which is
bounded by the value range, not by the number of pixels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huegraph.operators.histogram import count_bins, unpivot_channels

QUANTILE_PERCENTS = (1, 25, 50, 75, 99)


def image_channel_stats(pixels: DataFrame) -> DataFrame:
    """Per ``(image_id, channel)``: count, min, max, mean and population stddev of non-null values."""
    samples = unpivot_channels(pixels, keep=("image_id",))
    return samples.groupBy("image_id", "channel").agg(
        F.count("intensity").alias("n_values"),
        F.min("intensity").alias("min_value"),
        F.max("intensity").alias("max_value"),
        F.avg("intensity").cast("double").alias("mean"),
        F.stddev_pop("intensity").cast("double").alias("stddev"),
    )


def exact_quantiles(hist: DataFrame, percents=QUANTILE_PERCENTS) -> DataFrame:
    """Per channel and q: the smallest value v with at least q * N values <= v.

    Worked in whole percents (``cum * 100 >= p * N``) so the comparison is
    exact integer arithmetic.
    """
    bins = hist.where(F.col("intensity").isNotNull() & (F.col("n_pixels") > 0))
    by_channel = Window.partitionBy("channel")
    running = by_channel.orderBy("intensity").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (bins.withColumn("cum", F.sum("n_pixels").over(running))
           .withColumn("total", F.sum("n_pixels").over(by_channel)))
    with_q = cum.select("channel", "intensity", "cum", "total",
                        F.explode(F.array(*[F.lit(p) for p in percents])).alias("pct"))
    return (with_q.where(F.col("cum") * 100 >= F.col("pct") * F.col("total"))
            .groupBy("channel", "pct").agg(F.min("intensity").alias("value"))
            .select("channel", (F.col("pct") / F.lit(100.0)).alias("q"), F.col("value").cast("int")))


def approx_quantiles(pixels: DataFrame, qs=(0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per channel and q, a value within ``1/accuracy`` in rank (Greenwald-Khanna summaries)."""
    samples = unpivot_channels(pixels).where(F.col("intensity").isNotNull())
    values = samples.groupBy("channel").agg(
        F.percentile_approx("intensity", list(qs), accuracy).alias("values"))
    return values.select(
        "channel",
        F.posexplode("values").alias("i", "value"),
    ).select(
        "channel",
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("int").alias("value"),
    )


def equalization_map(pixels: DataFrame) -> DataFrame:
    """Histogram-equalisation lookup per channel for values in 0-255.

    ``mapped = round_half_up(255 * (cdf(v) - c0) / (N - c0))``, with c0 the cdf
    of the smallest value present, or ``v`` itself when ``N == c0``. Computed in
    exact integer arithmetic.
    """
    in_range = F.col("intensity").between(0, 255)
    hist = count_bins(unpivot_channels(pixels).where(in_range))
    by_channel = Window.partitionBy("channel")
    running = by_channel.orderBy("intensity").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cdf = (hist.withColumn("cdf", F.sum("n_pixels").over(running).cast("bigint"))
           .withColumn("total", F.sum("n_pixels").over(by_channel).cast("bigint"))
           .withColumn("c0", F.min("cdf").over(by_channel)))
    num = F.lit(255) * (F.col("cdf") - F.col("c0"))
    den = F.col("total") - F.col("c0")
    rounded = F.expr("(2 * 255 * (cdf - c0) + (total - c0)) div (2 * (total - c0))")
    return cdf.select(
        "channel", "intensity",
        F.when(den == 0, F.col("intensity")).otherwise(rounded).cast("int").alias("mapped"),
    ).where(num.isNotNull())


def otsu_thresholds(pixels: DataFrame) -> DataFrame:
    """Per ``(image_id, channel)``: Otsu's threshold over values in 0-255.

    For a split at t into ``<= t`` and ``> t`` the between-class variance is
    proportional to ``(s0*n1 - s1*n0)^2 / (n0*n1)`` (counts n, value sums s).
    Thresholds between two occupied values give the same split, so only
    occupied values are candidates and the smallest of equal ones wins. Fewer
    than two distinct values give null.
    """
    samples = unpivot_channels(pixels, keep=("image_id",)).where(F.col("intensity").between(0, 255))
    hist = count_bins(samples, by=("image_id",))
    group = Window.partitionBy("image_id", "channel")
    running = group.orderBy("intensity").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weighted = F.col("n_pixels").cast("decimal(38,0)") * F.col("intensity")
    scored = (hist
              .withColumn("n0", F.sum("n_pixels").over(running).cast("decimal(38,0)"))
              .withColumn("s0", F.sum(weighted).over(running).cast("decimal(38,0)"))
              .withColumn("n", F.sum("n_pixels").over(group).cast("decimal(38,0)"))
              .withColumn("s", F.sum(weighted).over(group).cast("decimal(38,0)")))
    n1 = F.col("n") - F.col("n0")
    s1 = F.col("s") - F.col("s0")
    diff = (F.col("s0") * n1 - s1 * F.col("n0")).cast("double")
    score = F.when(n1 > 0, diff * diff / (F.col("n0").cast("double") * n1.cast("double")))
    best = (scored.withColumn("score", score)
            .groupBy("image_id", "channel")
            .agg(F.max(F.struct(F.col("score"), (-F.col("intensity")).alias("neg_t"))).alias("best")))
    return best.select(
        "image_id", "channel",
        F.when(F.col("best.score").isNotNull(), -F.col("best.neg_t")).cast("int").alias("threshold"))
