"""Joins of tables in which many rows may have no key, and of tables too large for one task per core."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_ROWS = 1_000_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Number of tasks that get about ``TASK_ROWS`` of ``rows`` each; at least one for each core.

    Adaptive execution merges shuffle partitions down to one per core, so its tasks grow with the table. It leaves a
    number given to ``repartition`` as it is.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def join_by_key(rows: DataFrame, partners: DataFrame, key: str, how: str) -> DataFrame:
    """``rows.join(partners, key, how)`` for a left or left anti join, without shuffling rows that have no key.

    A null key matches nothing, so those rows go straight to the result instead of all meeting in one task.
    Keys that hold a large share of the rows are left to adaptive execution, which splits skewed partitions.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    joined = rows.where(F.col(key).isNotNull()).join(partners, key, how)
    without = rows.where(F.col(key).isNull())
    missing = [f for f in joined.schema.fields if f.name not in rows.columns]
    without = without.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    return joined.unionByName(without)
