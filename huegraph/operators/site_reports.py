"""Partial histograms reported by remote sites, with versions.

A report (``report_id``) may be sent several times; each ``sent_at`` is a
version and the latest is current. Rows repeated within one version are
copies. The current version of every report is found with a partially
aggregated ``max(sent_at)`` joined back on ``(report_id, sent_at)``, never a
window over a report's rows, so a report that holds a large share of all
rows is not sorted inside one task. Merged totals come from partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huegraph.functions.columns import utc_date
from huegraph.operators.histogram import merge_histograms

ROW_KEY = ("report_id", "sent_at", "channel", "intensity")


def distinct_versions_rows(site: DataFrame) -> DataFrame:
    """Site rows with copies inside a version removed."""
    return site.dropDuplicates(list(ROW_KEY))


def latest_versions(site: DataFrame) -> DataFrame:
    """``(report_id, sent_at)`` of each report's current version."""
    return site.groupBy("report_id").agg(F.max("sent_at").alias("sent_at"))


def current_rows(site: DataFrame) -> DataFrame:
    """Rows of each report's latest version, copies removed."""
    return site.join(latest_versions(site), ["report_id", "sent_at"], "left_semi").dropDuplicates(list(ROW_KEY))


def merge_site_histograms(site: DataFrame) -> DataFrame:
    """Sum of current report counts per ``(channel, intensity)``; exact 64-bit sums."""
    return merge_histograms(current_rows(site))


def site_channel_totals(site: DataFrame) -> DataFrame:
    """Per (site, UTC day of period_start, channel): distinct reports and summed current counts."""
    rows = current_rows(site).withColumn("day", utc_date(F.col("period_start")))
    return rows.groupBy("site", "day", "channel").agg(
        F.count_distinct("report_id").alias("n_reports"),
        F.sum("n_pixels").cast("bigint").alias("n_pixels"))


def report_versions(site: DataFrame) -> DataFrame:
    """Per report: versions, current ``sent_at``, current bins and pixels, and whether counts were corrected.

    A version's content is its set of ``(channel, intensity, n_pixels)``
    rows. An earlier version equals the current one when both have the same
    number of rows and every earlier row is found in the current version, so
    the comparison is one join on the report and bin, never a pairing of
    whole versions.
    """
    rows = distinct_versions_rows(site).select("report_id", "sent_at", "channel", "intensity", "n_pixels")
    latest = latest_versions(site).withColumnRenamed("sent_at", "_current")
    rows = rows.join(latest, "report_id")
    current = rows.where(F.col("sent_at") == F.col("_current"))
    current_summary = current.groupBy("report_id").agg(
        F.first("sent_at").alias("current_sent_at"),
        F.count(F.lit(1)).alias("n_bins"),
        F.sum("n_pixels").cast("bigint").alias("total_pixels"))
    older = rows.where(F.col("sent_at") < F.col("_current"))
    cur_keys = current.select("report_id", "channel", F.col("intensity").alias("c_intensity"),
                              F.col("n_pixels").alias("c_n"), F.lit(1).alias("hit"))
    matched = older.join(
        cur_keys,
        (older.report_id == cur_keys.report_id) & (older.channel == cur_keys.channel)
        & older.intensity.eqNullSafe(cur_keys.c_intensity) & (older.n_pixels == cur_keys.c_n),
        "left").select(older.report_id, older.sent_at, F.coalesce(cur_keys.hit, F.lit(0)).alias("hit"))
    per_old = matched.groupBy("report_id", "sent_at").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("hit").alias("n_hit"))
    old_flags = (per_old.join(current_summary.select("report_id", "n_bins"), "report_id")
                 .groupBy("report_id").agg(
                     F.count(F.lit(1)).alias("n_old"),
                     F.max(((F.col("n_rows") != F.col("n_bins")) | (F.col("n_hit") != F.col("n_rows")))
                           .cast("int")).alias("differs")))
    return current_summary.join(old_flags, "report_id", "left").select(
        "report_id",
        (F.coalesce("n_old", F.lit(0)) + 1).cast("bigint").alias("n_versions"),
        "current_sent_at", "n_bins", "total_pixels",
        (F.coalesce("differs", F.lit(0)) == 1).alias("corrected"))
