"""Money columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"


def round_money(x: Column, to: str = MONEY_TYPE) -> Column:
    """Round to two places, exact halves to the even digit (2.675 -> 2.68, 2.665 -> 2.66).

    Rounds the decimal value itself, so doubles should be cast to a decimal
    first; null when the result does not fit ``to``.
    """
    return F.bround(x, 2).try_cast(to)
