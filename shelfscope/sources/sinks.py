"""Writing results.

Weekly results are written partitioned by their week.  Writes use dynamic
partition overwrite, so rerunning a week replaces that week's partition and
leaves every other week alone; nothing is ever appended twice.

Tables that are rewritten as a whole (a merged history) are kept as
numbered versions: a new version is written beside the old one and becomes
current only once it is complete, so a stop mid-write never damages the
current table.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in `df` under `path`."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace one partition by `df`, which lacks the partition column; without rows the partition is empty."""
    df.write.mode("overwrite").parquet(f"{path}/{column}={value}")


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str], files: DataFrame | None = None) -> None:
    """Replace the partitions present in `df`, and empty those that only held rows of `files` and now have none.

    `files` lists in `file_path` the source files that `df` was read from; `df` and the table name theirs
    in a column of that name.
    """
    spark = df.sparkSession
    emptied = []
    if files is not None and path_exists(spark, path):
        key = F.to_json(F.struct(*partition_cols)).alias("key")
        written = spark.read.schema(df.schema).parquet(path).select("file_path", key, F.col("_metadata.file_path").alias("part"))
        emptied = (
            written.join(files, "file_path", "left_semi").join(df.select(key).distinct(), "key", "left_anti")
            .select(F.regexp_replace("part", "/[^/]*$", "").alias("folder")).distinct().collect()
        )
    write_partitions(df, path, partition_cols)
    for (folder,) in emptied:
        jvm = spark.sparkContext._jvm
        plain = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder)).toString()
        df.drop(*partition_cols).limit(0).write.mode("overwrite").parquet(plain)


def inputs_version(spark: SparkSession, tables: list[DataFrame]) -> str:
    """A digest of the tables' files, their sizes and times: it changes when an extract is corrected."""
    files = []
    for name in sorted({f for df in tables for f in df.inputFiles()}):
        p, fs = _fs(spark, name)
        status = fs.getFileStatus(p)
        files.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written results."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for results")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the context checkpoint into the folder the session names, and return it."""
    folder = shared_work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def complete_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers, ascending, of the folders `<prefix><number>` under `path` whose write was completed."""
    p, fs = _fs(spark, f"{path}/{prefix}*/_SUCCESS")
    names = [s.getPath().getParent().getName()[len(prefix):] for s in fs.globStatus(p) or []]
    return sorted(int(n) for n in names if n.isdigit())


def safe_name(text: str) -> str:
    """A folder name derived from arbitrary text (such as a source path)."""
    readable = re.sub(r"[^A-Za-z0-9._-]+", "_", text).strip("_") or "default"
    return f"{readable}-{hashlib.sha256(text.encode()).hexdigest()[:8]}"


class VersionedTable:
    """A table rewritten as a whole, kept as complete numbered versions."""

    PREFIX = "version="

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        return complete_numbers(self.spark, self.path, self.PREFIX)

    def current(self) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/{self.PREFIX}{versions[-1]}")

    def commit(self, df: DataFrame) -> int:
        versions = self.versions()
        number = (versions[-1] + 1) if versions else 1
        df.write.mode("overwrite").parquet(f"{self.path}/{self.PREFIX}{number}")
        return number
