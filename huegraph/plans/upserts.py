"""A stored per-image histogram table maintained by merging pixel batches.

Batches are the pixel rows ingested on one UTC day (numbered as days since 1970-01-01), applied oldest first.
The store keeps two things under its root:

* ``positions/<run>``: the rows that became current in one run, with the day that made them so
  (append-only);
* ``hist``: a versioned table of ``(image_id, channel, intensity,
  n_pixels)``; its pointer names the position folders it was counted from
  and how many rows each applied day had.

A run looks up the stored rows of just the positions that its days touch, then finds for all its
days at once which row each new one replaces. A row replaces those received before it: the change becomes
a histogram delta (-1 for the replaced value, +1 for the new one) of its day, kept in ``changes/<run>``.
Days are then applied one by one, oldest first, each by moving the pointer: from then on the table is the last version
plus the deltas up to that day. At its end a run adds them up into the next version. So the work grows with the rows, not with
the days times the table. A batch can be applied again, whole or with more rows, in any
order: only rows that are news change the table. After a stop, the pointer tells which days count, and
a later run applies the days that are new or have another number of rows than when they were applied.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huegraph.operators.histogram import merge_histograms, unpivot_channels
from huegraph.operators.pixels import POSITION, current_pixels
from huegraph.session import new_run_dir
from huegraph.sources import storage
from huegraph.sources.tables import read_pixels

HIST_SCHEMA = "image_id long, channel int, intensity int, n_pixels long"
POSITION_SCHEMA = "image_id long, row_no int, col_no int, red int, green int, blue int, ingested_at timestamp"
CHANGE_SCHEMA = "day int, " + HIST_SCHEMA


class ImageHistogramStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.hist = storage.VersionedTable(spark, f"{self.root}/hist")

    def _applied(self) -> dict:
        """``days``: rows of each applied day; ``positions``: the runs; ``until``: last applied day of runs that were
        stopped; ``changes``: the run whose deltas aren't part of the current version yet."""
        meta = self.hist.current_meta()
        return {"days": {}, "positions": [], "until": {}, "changes": None} | (json.loads(meta) if meta else {})

    def applied_days(self) -> dict[int, int]:
        """Number of rows of each day when it was last applied."""
        return {int(day): n for day, n in self._applied()["days"].items()}

    def last_applied_day(self) -> int | None:
        return max(self.applied_days(), default=None)

    def table(self) -> DataFrame:
        current = self.hist.read(HIST_SCHEMA)
        current = current if current is not None else self.spark.createDataFrame([], HIST_SCHEMA)
        applied = self._applied()
        run = applied["changes"]
        if run is None:
            return current
        changes = self.spark.read.schema(CHANGE_SCHEMA).parquet(f"{self.root}/changes/{run}").where(F.col("day") <= applied["until"][f"positions/{run}"])
        return merge_histograms(current.unionByName(changes.drop("day")), by=("image_id",)).where(F.col("n_pixels") > 0)

    def _positions(self, applied: dict) -> DataFrame:
        """All rows that became current on an applied day."""
        whole = [f"{self.root}/{name}" for name in applied["positions"] if name not in applied["until"]]
        stored = self.spark.read.schema(POSITION_SCHEMA).parquet(*whole) if whole else self.spark.createDataFrame([], POSITION_SCHEMA)
        for name, day in applied["until"].items():
            part = self.spark.read.schema(f"{POSITION_SCHEMA}, day int").parquet(f"{self.root}/{name}")
            stored = stored.unionByName(part.where(F.col("day") <= day).drop("day"))
        return stored

    def _merge_changes(self) -> None:
        """Store the table with all applied deltas as the next version."""
        applied = self._applied()
        if applied["changes"] is not None:
            self.hist.commit(self.table(), self.hist.current_version() + 1, json.dumps(applied | {"changes": None}))

    def apply_batch(self, rows: DataFrame, day: int, n_rows: int | None = None) -> bool:
        """Merge pixel rows ingested on ``day``, whose number is recorded as ``n_rows``; returns False if none of them was news."""
        return self.apply_batches(rows, F.lit(day), {day: n_rows}) > 0

    def apply_batches(self, rows: DataFrame, day: Column, n_rows: dict[int, int | None]) -> int:
        """Merge the pixel rows of each day in ``n_rows``, oldest first; returns how many days had news.

        ``day`` gives each row's day. ``n_rows`` has the number of rows to record for each.
        """
        self._merge_changes()  # of a run that was stopped
        applied = self._applied()
        run = uuid.uuid4().hex[:12]
        name = f"positions/{run}"
        batch = rows.select(*POSITION, "red", "green", "blue", "ingested_at", day.cast("int").alias("day"))
        storage.publish_parquet(_news(batch, self._positions(applied)), f"{self.root}/{name}")
        news = self.spark.read.parquet(f"{self.root}/{name}")
        with_news = {row.day for row in news.select("day").distinct().collect()}
        due = [d for d in sorted(n_rows) if d in with_news or applied["days"].get(str(d), -1) != n_rows[d]]
        if not due:
            return 0
        replaced = news.where("old is not null").select("day", "image_id", "old.*")
        delta = (unpivot_channels(news, keep=("day", "image_id")).withColumn("d", F.lit(1))
                 .unionByName(unpivot_channels(replaced, keep=("day", "image_id")).withColumn("d", F.lit(-1)))
                 .where(F.col("intensity").isNotNull())
                 .groupBy("day", "image_id", "channel", "intensity").agg(F.sum("d").cast("bigint").alias("n_pixels")))
        storage.publish_parquet(delta, f"{self.root}/changes/{run}")
        if self.hist.current_version() is None:
            self.hist.commit(self.table(), 0, json.dumps(applied))
        applied["positions"].append(name)
        applied["changes"] = run
        for d in due:
            applied["days"][str(d)] = n_rows[d]
            applied["until"][name] = d
            self.hist.annotate(json.dumps(applied))
        del applied["until"][name]
        self.hist.commit(self.table(), self.hist.current_version() + 1, json.dumps(applied | {"changes": None}))
        return len(with_news)


def _news(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The last row of each position and ``day`` in ``batch`` that is newer than the ``stored`` ones, with ``old``, the row that it replaces."""
    touched = stored.join(batch.select(*POSITION), list(POSITION), "left_semi")
    rows = batch.withColumn("is_stored", F.lit(False)).unionByName(
        touched.select("*", F.lit(None).cast("int").alias("day"), F.lit(True).alias("is_stored")))
    position = Window.partitionBy(*POSITION)
    # A stored row comes after copies of it, so that these aren't news.
    in_order = position.orderBy("ingested_at", "is_stored")
    last = (rows.withColumns({"next_day": F.lead("day").over(in_order), "stored_at": F.max(F.when(F.col("is_stored"), F.col("ingested_at"))).over(position)})
            .where("next_day is null or day is null or next_day != day")
            .where("stored_at is null or ingested_at > stored_at or (is_stored and ingested_at = stored_at)"))
    values = F.struct("red", "green", "blue", "ingested_at")
    return last.withColumn("old", F.lag(values).over(in_order)).where("not is_stored").drop("is_stored", "next_day", "stored_at")


def ingest_days(pixels: DataFrame) -> list[int]:
    """The UTC ingest days present, as days since 1970-01-01, ascending."""
    return list(rows_by_ingest_day(pixels))


def _ingest_day() -> Column:
    return F.floor(F.unix_seconds("ingested_at") / 86400).cast("int")


def rows_by_ingest_day(pixels: DataFrame) -> dict[int, int]:
    """Number of rows of each UTC ingest day, as days since 1970-01-01, ascending (one small aggregate)."""
    return dict(sorted((row.day, row["count"]) for row in pixels.where("ingested_at is not null").groupBy(_ingest_day().alias("day")).count().collect()))


def rows_ingested_on(pixels: DataFrame, day: int, last_day: int | None = None) -> DataFrame:
    """Rows ingested on one UTC day, or up to ``last_day``; the bounds are literals, so the scan can skip other row groups."""
    start = F.timestamp_seconds(F.lit(day * 86400))
    end = F.timestamp_seconds(F.lit(((day if last_day is None else last_day) + 1) * 86400))
    return pixels.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))


def upsert_image_histograms(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply the ingest days of ``pixels`` that the store at ``root`` lacks, oldest first; returns the stored table."""
    store = ImageHistogramStore(spark, root or new_run_dir(spark, "image_histogram_store"))
    pixels = read_pixels(spark, tables_dir)
    applied = store.applied_days()
    due = {day: n_rows for day, n_rows in rows_by_ingest_day(pixels).items() if applied.get(day) != n_rows}
    if due:
        rows = rows_ingested_on(pixels, min(due), max(due)).where(_ingest_day().isin(list(due)))
        store.apply_batches(rows, _ingest_day(), due)
    return store.table()


# Per-image histograms of the current row of every position, nulls left out.
UPSERT_IMAGE_HISTOGRAMS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY image_id, row_no, col_no ORDER BY ingested_at DESC) AS rn
    FROM pixels) WHERE rn = 1)
SELECT image_id, CAST(1 AS INTEGER) AS channel, red AS intensity, count(*) AS n_pixels
FROM cur WHERE red IS NOT NULL GROUP BY image_id, red
UNION ALL SELECT image_id, CAST(2 AS INTEGER), green, count(*) FROM cur WHERE green IS NOT NULL GROUP BY image_id, green
UNION ALL SELECT image_id, CAST(3 AS INTEGER), blue, count(*) FROM cur WHERE blue IS NOT NULL GROUP BY image_id, blue
"""
