"""Jobs over ``reshoots``, photographs of fixed views taken again on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huegraph.functions.columns import utc_date
from huegraph.operators import exposure
from huegraph.session import cut_lineage, new_run_dir
from huegraph.sources import storage
from huegraph.sources.tables import read_images, read_table

# Counted values of each image, day and channel; the first day of each image.
_BINS_CTES = """
samples AS (
  SELECT image_id, CAST(captured_at AS DATE) AS day, unnest([1, 2, 3]) AS channel, unnest([red, green, blue]) AS v FROM shots),
bins AS (SELECT image_id, day, channel, v, count(*) AS n FROM samples WHERE v IS NOT NULL GROUP BY ALL),
firsts AS (SELECT image_id, min(CAST(captured_at AS DATE)) AS first_day FROM shots GROUP BY image_id)
"""

# Distance of each day's shares from the first day's, over all bins of either.
IMAGE_HISTOGRAM_DRIFT_SQL = "WITH shots AS (SELECT * FROM reshoots)," + _BINS_CTES + """,
p AS (SELECT *, n / sum(n) OVER (PARTITION BY image_id, day, channel) AS p FROM bins),
q AS (SELECT image_id, channel, v, p AS q FROM p JOIN firsts USING (image_id) WHERE day = first_day),
days AS (SELECT DISTINCT image_id, CAST(captured_at AS DATE) AS day FROM reshoots),
moved AS (
  SELECT image_id, day, sum(abs(x)) AS drift FROM (
    SELECT image_id, day, channel, v, sum(p) AS x FROM (
      SELECT image_id, day, channel, v, p FROM p
      UNION ALL SELECT image_id, day, channel, v, -q FROM days JOIN q USING (image_id)) GROUP BY ALL) GROUP BY ALL),
filled AS (SELECT image_id, day, count(DISTINCT channel) AS k FROM bins GROUP BY ALL)
SELECT d.image_id, d.day, i.camera, CASE WHEN f.k = 3 AND g.k = 3 THEN drift END AS drift
FROM days d JOIN firsts USING (image_id) LEFT JOIN moved m ON m.image_id = d.image_id AND m.day = d.day
LEFT JOIN filled f ON f.image_id = d.image_id AND f.day = d.day
LEFT JOIN filled g ON g.image_id = d.image_id AND g.day = first_day
LEFT JOIN images i ON i.image_id = d.image_id
"""

# Every reading with each value replaced by the smallest first-day value whose cumulative share is no less.
CORRECT_EXPOSURE_DRIFT_SQL = """
WITH shots AS (
  SELECT * FROM reshoots
  QUALIFY row_number() OVER (PARTITION BY image_id, captured_at, row_no, col_no ORDER BY ingested_at DESC) = 1),""" + _BINS_CTES + """,
c AS (SELECT *, CAST(sum(n) OVER (PARTITION BY image_id, day, channel ORDER BY v) AS HUGEINT) AS up_to,
             CAST(sum(n) OVER (PARTITION BY image_id, day, channel) AS HUGEINT) AS total FROM bins),
f AS (SELECT c.* FROM c JOIN firsts USING (image_id) WHERE day = first_day),
m AS (SELECT c.image_id, c.day, c.channel, c.v, min(f.v) AS w FROM c JOIN f ON f.image_id = c.image_id AND f.channel = c.channel
      AND f.up_to * c.total >= c.up_to * f.total GROUP BY ALL)
SELECT s.image_id, s.captured_at, s.row_no, s.col_no, coalesce(r.w, red) AS red, coalesce(g.w, green) AS green, coalesce(b.w, blue) AS blue
FROM shots s
LEFT JOIN m r ON r.image_id = s.image_id AND r.day = CAST(captured_at AS DATE) AND r.channel = 1 AND r.v = red
LEFT JOIN m g ON g.image_id = s.image_id AND g.day = CAST(captured_at AS DATE) AND g.channel = 2 AND g.v = green
LEFT JOIN m b ON b.image_id = s.image_id AND b.day = CAST(captured_at AS DATE) AND b.channel = 3 AND b.v = blue
"""


def image_histogram_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's histogram of an image is from its first day's, with the image's camera."""
    shots = read_table(spark, tables_dir, "reshoots").withColumn("day", utc_date(F.col("captured_at")))
    cameras = read_images(spark, tables_dir).groupBy("image_id").agg(F.min("camera").alias("camera"))
    drift = exposure.histogram_drift(exposure.daily_bins(shots))
    return drift.join(cameras, "image_id", "left").select("image_id", "day", "camera", "drift")


def correct_exposure_drift(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every reading with its colours matched to the view's first day, stored as a table and read back."""
    path = out_dir or new_run_dir(spark, "corrected_reshoots")
    readings = cut_lineage(exposure.current_readings(read_table(spark, tables_dir, "reshoots")))
    storage.publish_parquet(exposure.match_exposure(readings, exposure.daily_bins(readings)), path)
    return spark.read.parquet(path)
