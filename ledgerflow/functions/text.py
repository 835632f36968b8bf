"""Text helpers for loading and labelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_text(text: Column, n: int) -> Column:
    """Keep the first ``n`` characters (Unicode code points); null stays null."""
    return F.substring(text, 1, n)


def prefixed_id(prefix: str, n: Column) -> Column:
    """A readable identifier such as ``acct_42``: prefix plus the integer in decimal."""
    return F.concat(F.lit(prefix), n.cast("string"))
