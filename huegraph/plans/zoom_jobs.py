"""Zoom levels of all images, for viewers that open an image without reading all its pixels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huegraph.operators import zoom
from huegraph.operators.pixels import current_pixels
from huegraph.session import new_run_dir
from huegraph.sources.tables import read_images, read_pixels

# Mean of the current values in every cell of every level.
IMAGE_ZOOM_LEVELS_SQL = """
WITH cur AS (
  SELECT * FROM pixels QUALIFY row_number() OVER (PARTITION BY image_id, row_no, col_no ORDER BY ingested_at DESC) = 1),
frames AS (SELECT image_id, max(width) AS width, max(height) AS height FROM images GROUP BY image_id),
levels AS (SELECT f.*, k FROM frames f, range(1, 31) r(k) WHERE (1::BIGINT << (k - 1)) < greatest(width, height))
SELECT image_id, k::INT AS level, (row_no // (1::BIGINT << k))::INT AS cell_row, (col_no // (1::BIGINT << k))::INT AS cell_col,
       avg(red) AS red, avg(green) AS green, avg(blue) AS blue
FROM cur JOIN levels USING (image_id)
WHERE row_no >= 0 AND row_no < height AND col_no >= 0 AND col_no < width
GROUP BY ALL
"""


def image_zoom_levels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cells of all zoom levels to a new folder and return them.

    Each level has its own folder ``level=<k>``, whose files are ordered by image
    and row, so a filter on level and image reads only the files and row groups that hold it.
    An image's last level is a single cell.
    """
    path = out_dir or new_run_dir(spark, "zoom_levels")
    current = current_pixels(zoom.in_blocks(read_pixels(spark, tables_dir).drop("captured_at")), keep=zoom.BLOCK)
    cells = zoom.framed_positions(current, read_images(spark, tables_dir))
    longest, level = 0, 1
    # An empty first level gives the table its columns when no image has any.
    while level == 1 or 2 ** (level - 1) < longest:
        ordered = zoom.means(zoom.next_level(cells, level)).repartitionByRange("image_id", "cell_row").sortWithinPartitions("image_id", "cell_row", "cell_col")
        ordered.write.mode("errorifexists").parquet(f"{path}/level={level}")
        cells = spark.read.parquet(f"{path}/level={level}")
        if level == 1:
            longest = cells.agg(F.max("longest")).first()[0] or 0
        level += 1
    return spark.read.option("basePath", path).parquet(f"{path}/level=*").select("image_id", "level", "cell_row", "cell_col", "red", "green", "blue")
