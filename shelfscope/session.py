"""Session settings for running the review jobs on a cluster.

The jobs are plain DataFrame plans, so most of their scaling comes from
Spark's adaptive execution: shuffle partitions are coalesced to a target
size after each stage, skewed join partitions are split, and small build
sides are broadcast once measured.  `tune` applies the settings the jobs are
designed around; it leaves anything the cluster already set alone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the plans rely on, as (key, value) in Spark's configuration syntax.
RECOMMENDED = {
    # re-plan at stage boundaries: coalesce small shuffle partitions, split skewed ones
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # scan splits sized so a task reads a few hundred MB of Parquet
    "spark.sql.files.maxPartitionBytes": "256m",
    # upper bound for broadcasts the planner picks by itself after measuring
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # weekly writes replace only the weeks they carry
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 ** 2) -> int:
    """Initial shuffle partitions for an input size; adaptive execution coalesces from there."""
    return max(200, -(-input_bytes // target_bytes))


def session(builder: SparkSession.Builder, checkpoint_dir: str) -> SparkSession:
    """The builder's session, with a folder for checkpoints and results.

    A cluster names its shared folder in `spark.checkpoint.dir` itself.  Where it
    does not, as on a laptop, the session starts again with `checkpoint_dir`,
    because Spark takes this setting only at its start.
    """
    spark = builder.getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.stop()
        spark = builder.config("spark.checkpoint.dir", checkpoint_dir).getOrCreate()
    return spark


def tune(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Apply the recommended settings where the session has not set them."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    if input_bytes is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    return spark
