"""Images at ever coarser zoom levels.

At level k a cell covers 2^k by 2^k positions. Cells hold sums and counts, not
only means, so each level is summed exactly from the one below, which is about
four times smaller, and no level reads the pixels again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huegraph.operators.pixels import COLOR

#: Parts over which the rows of one image are dealt when they meet its frame.
FRAME_SLOTS = 16
#: Frames (about 50 bytes an image) are sent to every executor for up to this many images; beyond it they are joined by image.
MOST_SENT_FRAMES = 500_000
#: A block holds 16 by 16 positions.
BLOCK_LEVEL = 4
BLOCK = ("block_row", "block_col")
_CELL = ("image_id", "cell_row", "cell_col", "longest")


def in_blocks(pixels: DataFrame) -> DataFrame:
    """``pixels`` with their blocks, each in one task, so that neither the current rows nor the first level need another shuffle."""
    blocks = {name: F.shiftright(of, BLOCK_LEVEL) for name, of in zip(BLOCK, ("row_no", "col_no"))}
    return pixels.withColumns(blocks).repartition("image_id", *BLOCK)


def _summed(cells: DataFrame) -> DataFrame:
    blocks = [name for name in BLOCK if name in cells.columns]
    return cells.groupBy(*blocks, *_CELL).agg(*[F.sum(f"{c}_{part}").alias(f"{c}_{part}") for c in COLOR for part in ("sum", "n")]).drop(*blocks)


def framed_positions(current: DataFrame, images: DataFrame) -> DataFrame:
    """Level 0: the positions of ``current`` (one row each) that lie inside their image's declared frame.

    ``longest`` is the longer side of the frame. Positions meet the frames where they lie. Only where there are too many
    frames for that, they are copied to a fixed number of slots, so one very large image doesn't end up in one task.
    """
    frames = images.groupBy("image_id").agg(F.max("width").alias("width"), F.max("height").alias("height"))
    if frames.count() <= MOST_SENT_FRAMES:
        framed = current.join(F.broadcast(frames), "image_id")
    else:
        frames = frames.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(FRAME_SLOTS - 1))))
        framed = current.withColumn("slot", F.pmod("row_no", F.lit(FRAME_SLOTS))).join(frames, ["image_id", "slot"])
    inside = framed.where("row_no >= 0 AND row_no < height AND col_no >= 0 AND col_no < width")
    totals = [column for c in COLOR for column in (F.col(c).cast("bigint").alias(f"{c}_sum"), F.col(c).isNotNull().cast("bigint").alias(f"{c}_n"))]
    blocks = [name for name in BLOCK if name in current.columns]
    return inside.select(*blocks, "image_id", F.col("row_no").alias("cell_row"), F.col("col_no").alias("cell_col"), F.greatest("width", "height").alias("longest"), *totals)


def next_level(cells: DataFrame, level: int) -> DataFrame:
    """Cells of ``level`` from those of the level below, for images that a single cell didn't cover yet."""
    halved = {name: F.shiftright(name, 1) for name in ("cell_row", "cell_col")}
    return _summed(cells.where(F.col("longest") > 2 ** (level - 1)).withColumns(halved))


def means(cells: DataFrame) -> DataFrame:
    """Add each channel's mean; null where a cell has no value."""
    return cells.withColumns({c: F.try_divide(f"{c}_sum", f"{c}_n").cast("double") for c in COLOR})
