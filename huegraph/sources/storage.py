"""File-system operations for stored job state, through Hadoop's FileSystem API.

Going through the JVM's Hadoop client makes the same code work on a local
disk, HDFS or an object store. Renames give atomic publication: a table or
snapshot is written under a temporary name and renamed into place, so a
reader never sees a partly written folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(hsrc, hdst):
        raise RuntimeError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (a failed temporary write)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically: write a temporary sibling, then rename it to ``path``.

    Fails if ``path`` exists; nothing is ever overwritten or deleted.
    """
    fs, hpath = _fs_and_path(spark, path)
    tmp = f"{path}.tmp-{uuid.uuid4().hex[:8]}"
    _, htmp = _fs_and_path(spark, tmp)
    stream = fs.create(htmp, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(hpath) or not fs.rename(htmp, hpath):
        raise RuntimeError(f"could not publish {path}")


POINTER_PREFIX = "_CURRENT."


def publish_pointer(spark: SparkSession, root: str, text: str) -> None:
    """Record ``text`` as the newest pointer under ``root``.

    Pointers are numbered files ``_CURRENT.<n>``, each created once and never
    changed; the highest number is current. Moving a pointer is therefore a
    single atomic file creation, and older pointers stay as a history.
    """
    latest = _latest_pointer_number(spark, root)
    write_text_file(spark, f"{root.rstrip('/')}/{POINTER_PREFIX}{(latest or 0) + 1:012d}", text)


def _latest_pointer_number(spark: SparkSession, root: str) -> int | None:
    numbers = [int(name[len(POINTER_PREFIX):]) for name in list_names(spark, root)
               if name.startswith(POINTER_PREFIX) and name[len(POINTER_PREFIX):].isdigit()]
    return max(numbers) if numbers else None


def read_pointer(spark: SparkSession, root: str) -> str | None:
    """Text of the newest pointer under ``root``, or None if there is none."""
    latest = _latest_pointer_number(spark, root)
    if latest is None:
        return None
    return read_text_file(spark, f"{root.rstrip('/')}/{POINTER_PREFIX}{latest:012d}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def publish_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as Parquet at ``path`` all-or-nothing.

    The rows go to a temporary sibling first and are renamed into place when
    complete, so ``path`` either does not exist or holds a whole write. Fails
    if ``path`` already exists.
    """
    spark = df.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    tmp = f"{path.rstrip('/')}.tmp-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(tmp)
    except Exception:
        delete_own(spark, tmp)
        raise
    rename(spark, tmp, path)
    return path


class VersionedTable:
    """A table stored as numbered versions with an atomically moved pointer.

    ``root/v=<n>-<run>`` holds version ``n`` as one run wrote it; the newest ``root/_CURRENT.<k>`` file
    names the current one. Replacing the table writes a new version and then moves the pointer,
    so readers see either the old or the new table, never a mix.
    Metadata (for example the last applied batch) travels with each version
    in the pointer file.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _pointer(self) -> tuple[str, str] | None:
        text = read_pointer(self.spark, self.root)
        if not text:
            return None
        name, _, meta = text.partition("\n")
        return name, meta

    def current_version(self) -> int | None:
        pointer = self._pointer()
        return None if pointer is None else int(pointer[0].removeprefix("v=").partition("-")[0])

    def current_meta(self) -> str | None:
        pointer = self._pointer()
        return None if pointer is None else pointer[1]

    def read(self, schema=None) -> DataFrame | None:
        pointer = self._pointer()
        if pointer is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/{pointer[0]}")

    def commit(self, df: DataFrame, version: int, meta: str = "") -> None:
        """Write ``df`` as ``version`` and make it current.

        Each attempt has a folder of its own, so rows that a stopped run left
        behind are never taken for this version.
        """
        name = f"v={version:08d}-{uuid.uuid4().hex[:12]}"
        publish_parquet(df, f"{self.root}/{name}")
        publish_pointer(self.spark, self.root, f"{name}\n{meta}")

    def annotate(self, meta: str) -> None:
        """Give the current version new metadata, by one atomic move of the pointer."""
        publish_pointer(self.spark, self.root, f"{self._pointer()[0]}\n{meta}")
