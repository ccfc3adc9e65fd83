"""Spark session defaults for the warehouse jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "mazorca",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the UI off.

    On a cluster, pass the cluster's master and a shuffle width sized so that one
    shuffle partition stays around 128-256 MB at the target scale.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on the file system that Spark would read it from."""
    place, files = _hadoop(spark, path)
    return files.exists(place)


def _hadoop(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of what lies in a folder, none if it does not exist. Names with a leading dot or
    underscore are left out."""
    place, files = _hadoop(spark, folder)
    found = [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []
    return [n for n in found if n[0] not in "._"]


def read_text(spark: SparkSession, path: str) -> str:
    place, files = _hadoop(spark, path)
    stream = files.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file in one step: readers see all of it or nothing. Fails if it exists."""
    place, files = _hadoop(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(place.getParent(), f"_{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if files.exists(place) or not files.rename(draft, place):
        files.delete(draft, False)
        raise FileExistsError(path)


def is_local(master: str) -> bool:
    """True if the driver and all tasks share one machine's disks."""
    return master == "local" or master.startswith("local[")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is unset in a local session, a fresh private folder is made
    and registered, so lineage can still be cut with ``DataFrame.checkpoint``. On a
    cluster an unset folder is an error, since executors cannot see the driver's disk.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not is_local(spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="mazorca-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint location, for staging and stream state."""
    root = checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=root)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint location and read it back, so later
    steps scan Parquet and a lost executor does not repeat the work before this point."""
    path = f"{scratch_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
