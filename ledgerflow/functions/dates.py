"""Calendar functions used by the date dimension and the fact table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_to_date(ts: Column) -> Column:
    """Drop the time of day (zone-free timestamps keep their wall-clock date)."""
    return F.to_date(ts)


def date_key(d: Column) -> Column:
    """The date as the integer yyyymmdd: 2024-02-29 gives 20240229; null stays null.

    Plain integer arithmetic, so it stays inside generated code without string formatting.
    """
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d: Column) -> list[Column]:
    """Year, month number and day of month."""
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]
