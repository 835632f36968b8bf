"""Running totals and previous rows of a key whose rows are spread over many tasks.

A window over one key puts all of its rows in one task, which fails for a key with a large share of the table. Here
rows are sorted over all partitions by key and order, so that a hot key fills several neighbouring ranges. Each range
is worked out by itself and hands its last row on to the next one: one small row for each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import shared_dir


def sorted_ranges(rows: DataFrame, key: str, order: list[Column], ranges: int | None = None) -> DataFrame:
    """Rows sorted by ``key`` and ``order``, with their range (``_range``) and position (``_at``).

    They are stored in the checkpoint folder, so that ranges stay as they are when a lost task is run again.
    ``order`` should end with a unique column. ``ranges`` defaults to the number of shuffle partitions.
    """
    shared_dir(rows.sparkSession)  # make sure a checkpoint folder exists
    by = [F.asc(key), *order]
    placed = rows.repartitionByRange(ranges, *by).sortWithinPartitions(*by) if ranges else rows.orderBy(*by)
    return placed.withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}).checkpoint()


def _in_range(key: str) -> Window:
    return Window.partitionBy("_range", key).orderBy("_at")


def _join_before(rows: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``_before``, the ``end`` of the range before; ``ends`` (_range, end) has one row for each range."""
    before = ends.select("_range", F.lag("end").over(Window.orderBy("_range")).alias("_before"))
    return rows.join(F.broadcast(before), "_range")


def with_running_totals(ranges: DataFrame, key: str, totals: dict[str, Column]) -> DataFrame:
    """Add a running total over the rows of each key for every entry (new column: number to add up, not null)."""
    through = _in_range(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = ranges.withColumns({name: F.sum(value).over(through) for name, value in totals.items()})
    last = rows.groupBy("_range").agg(F.max_by(F.struct(F.col(key).alias("key"), *totals), "_at").alias("end"))
    by_key = Window.partitionBy("end.key").orderBy("_range")  # a key that fills several ranges adds up their totals
    sums = [F.sum(f"end.{t}").over(by_key).alias(t) for t in totals]
    summed = last.select("_range", F.struct("end.key", *sums).alias("end"))
    carried = {t: F.col(t) + F.coalesce(F.when(F.col("_before.key") == F.col(key), F.col(f"_before.{t}")), F.lit(0))
               for t in totals}
    return _join_before(rows, summed).withColumns(carried).drop("_before")


def with_previous(ranges: DataFrame, key: str, columns: list[str], name: str = "previous") -> DataFrame:
    """Add the struct ``name`` with ``columns`` of the row before within the same key; null for its first row."""
    last = ranges.groupBy("_range").agg(F.max_by(F.struct(F.col(key).alias("_key"), *columns), "_at").alias("end"))
    rows = _join_before(ranges.withColumn(name, F.lag(F.struct(*columns)).over(_in_range(key))), last)
    handed = F.when(F.col("_before._key") == F.col(key), F.struct(*[F.col(f"_before.{c}").alias(c) for c in columns]))
    return rows.withColumn(name, F.coalesce(name, handed)).drop("_before")
