"""Dense, ordered integer keys without funnelling rows through one task."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_serial_keys(df: DataFrame, order: list[Column], key: str = "serial_key",
                       start: int = 1) -> DataFrame:
    """Number the rows ``start, start+1, ...`` in the total order ``order``.

    The data is range-partitioned and sorted in parallel; each row takes its
    partition id and position from ``monotonically_increasing_id``. The sorted
    rows are checkpointed to the shared checkpoint folder so the partitioning
    is fixed, then per-partition row counts (one row per partition) give every
    partition its starting offset. Only that small offset table is broadcast;
    its size is bounded by the number of partitions, not by the data.

    ``order`` should be a total order (end it with a unique column) so that the
    numbering is reproducible.
    """
    spark = df.sparkSession
    shared_dir(spark)  # make sure a checkpoint folder exists
    ranked = (df.orderBy(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _LOCAL_BITS), _LOCAL_BITS)
    numbered = ranked.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(key, (F.coalesce(F.col("_offset"), F.lit(0)) + local + F.lit(start))
                               .cast("bigint")).drop("_mid", "_part", "_offset")


def nearest_rank_values(values: DataFrame, column: str, fractions: dict[str, float],
                        n: int | None = None) -> DataFrame:
    """Exact nearest-rank percentiles of ``column``: the value at position ceil(p * n).

    Returns one row with a column per name in ``fractions``; null when there are
    no values. ``n``, the number of non-null values, saves a counting pass when
    known. Rows are first counted per distinct value, so a common value is one
    row, and only the ranges of values that hold a wanted position are ranked.
    """
    shared_dir(values.sparkSession)  # make sure a checkpoint folder exists
    counts = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ranges = counts.orderBy(column).withColumn("_part", F.spark_partition_id()).checkpoint()
    n = (ranges.agg(F.sum("_n")).first()[0] or 0) if n is None else n
    wanted = {name: max(1, math.ceil(Fraction(str(p)) * n)) for name, p in fractions.items()}

    through = F.sum("_rows").over(Window.orderBy("_part"))  # one row per range
    sizes = (ranges.groupBy("_part").agg(F.sum("_n").alias("_rows"))
             .select("_part", (through - F.col("_rows")).alias("_before"), through.alias("_through")))
    holds = reduce(or_, [(F.col("_before") < pos) & (F.col("_through") >= pos) for pos in wanted.values()])
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy("_part").orderBy(column))
    ranked = ranges.join(F.broadcast(sizes.where(holds)), "_part").select(column, last.alias("_last"))
    return ranked.agg(*[F.min(F.when(F.col("_last") >= pos, F.col(column))).alias(name)
                        for name, pos in wanted.items()])
