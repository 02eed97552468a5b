"""Shared pieces of the streaming jobs: sources, idempotent batch outputs and progress.

The jobs use ``foreachBatch``. Each micro-batch writes its outputs into
folders named by the batch id, published all-or-nothing. After a restart
from the checkpoint, Spark replays an unfinished batch with the same id and
the same rows; an output folder that already exists is kept instead of being
written again, so nothing is counted twice.

Window lateness is decided per row from the row's own timestamps (for
example ``ingested_at <= window end + 2 hours``), so results do not depend
on how the stream is cut into batches. A window is *closed* once the
stream's progress (the largest arrival time seen) has passed its deadline.
The batch that closes a window emits it into ``closed/batch=<id>``; a later
batch with on-time rows for it emits the whole window again, and the newest
version counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huegraph import schemas
from huegraph.sources import storage


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None):
    """A file stream over ``<tables_dir>/<name>.parquet`` (a folder of files or a single file)."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hpath = storage._fs_and_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A single file: stream it through a glob so that its folder is the base path.
    return reader.option("basePath", tables_dir).parquet(path[:-1] + "[" + path[-1] + "]")


def batch_path(root: str, kind: str, batch_id: int) -> str:
    return f"{root}/{kind}/batch={batch_id:010d}"


def publish_batch_output(df: DataFrame, root: str, kind: str, batch_id: int) -> None:
    """Write one batch's output unless a complete copy from an earlier attempt exists."""
    path = batch_path(root, kind, batch_id)
    if not storage.exists(df.sparkSession, path):
        storage.publish_parquet(df, path)


def read_outputs(spark: SparkSession, root: str, kind: str, schema) -> DataFrame:
    """All published batch outputs of one kind (empty if none)."""
    path = f"{root}/{kind}"
    if not storage.list_names(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_available(stream_writer, checkpoint: str):
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


PROGRESS_SCHEMA = "progress_us long"


def stream_progress(spark: SparkSession, root: str, upto_batch: int) -> int | None:
    """Largest arrival time (epoch microseconds) over batches ``<= upto_batch``."""
    rows = read_outputs(spark, root, "progress", PROGRESS_SCHEMA + ", batch int")
    value = rows.where(F.col("batch") <= upto_batch).agg(F.max("progress_us")).first()[0]
    return value
