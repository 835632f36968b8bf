"""Amount tiers for payments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The processor's thresholds: above 10000 is high value, above 500 medium value.
CODE_TIERS = (("high_value", ">", 10000), ("medium_value", ">", 500))
CODE_DEFAULT = "standard_value"

# The thresholds the stream's documentation states instead: 1000 or more is
# high value, 100 or more medium value, anything else "standard".
DOCUMENTED_TIERS = (("high_value", ">=", 1000), ("medium_value", ">=", 100))
DOCUMENTED_DEFAULT = "standard"

_OPS = {">": lambda a, b: a > b, ">=": lambda a, b: a >= b}


def amount_tier(value: Column, rules=CODE_TIERS, default: str = CODE_DEFAULT) -> Column:
    """First rule that holds for ``value`` gives the category; otherwise ``default``.

    ``value`` is the double the comparison uses (see
    :func:`ledgerflow.functions.messages.tier_value`); currency is never read.
    """
    expr = None
    for label, op, threshold in rules:
        cond = _OPS[op](value, F.lit(float(threshold)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def amount_tier_documented(value: Column) -> Column:
    """Opt-in preset with the documented thresholds."""
    return amount_tier(value, DOCUMENTED_TIERS, DOCUMENTED_DEFAULT)
