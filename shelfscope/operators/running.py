"""Running totals over keys of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfscope.sources.sinks import ensure_checkpoint_dir

# One more addition to a total still has all ten decimals.
TOTAL = DecimalType(37, 10)


def with_total_before(rows: DataFrame, key: list[str], order: list[Column], amount: str, parts: int | None = None) -> DataFrame:
    """The rows with `before`: the sum of `amount` over the rows of the same key that come earlier.

    `order` must leave no ties within a key.  The rows are dealt in order, so a key with
    very many rows spreads over several parts; each part adds up its own rows, and what the
    earlier parts of the key hold is added from one row per key and part.  The dealt rows are
    checkpointed, because a part that is computed anew must hold the same rows.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, *key, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier_parts = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(*key, "_part").agg(F.sum(amount).cast(TOTAL).alias("_sum"))
    offsets = sums.select(
        *[F.col(k).alias(f"_{k}") for k in key], F.col("_part").alias("_of_part"), F.sum("_sum").over(earlier_parts).cast(TOTAL).alias("_offset"))
    same = F.col("_part") == F.col("_of_part")
    for k in key:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    earlier_rows = Window.partitionBy(*key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(TOTAL)
    own = F.coalesce(F.sum(amount).over(earlier_rows).cast(TOTAL), zero)
    return (
        dealt.withColumn("_own", own).join(offsets, same)
        .select(*rows.columns, (F.col("_own") + F.coalesce("_offset", zero)).cast(TOTAL).alias("before"))
    )
