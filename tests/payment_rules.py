"""Plain-Python statement of the payment rules, used as a brute-force check of the Spark plans."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")


def _no_constants(name):
    raise ValueError(name)


def decode(body: str):
    """(reason, object) with reason None for accepted messages."""
    try:
        v = json.loads(body, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return "malformed_json", None
    if not isinstance(v, dict):
        return "not_object", None
    tid = v.get("transaction_id")
    if not isinstance(tid, str) or tid == "":
        return "bad_transaction_id", None
    if "amount" in v and (v["amount"] is None or not isinstance(v["amount"], (int, float))):
        return "bad_amount", None
    return None, v


def exact_amount(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, float):
        return Decimal(repr(v))
    return None


def tier_value(obj) -> float:
    if "amount" not in obj:
        return 0.0
    a = obj["amount"]
    if isinstance(a, bool):
        return 1.0 if a else 0.0
    return float(a)


def tier(x: float) -> str:
    return "high_value" if x > 10000 else "medium_value" if x > 500 else "standard_value"


def tier_documented(x: float) -> str:
    return "high_value" if x >= 1000 else "medium_value" if x >= 100 else "standard"


def text(obj, name):
    v = obj.get(name)
    return v if isinstance(v, str) else None


def event_time(s):
    if s is None or not ISO.fullmatch(s):
        return None
    try:
        return dt.datetime.fromisoformat(s)
    except ValueError:
        return None


def round_floats(v):
    """Every float in a decoded value as the shortest decimal of its double."""
    if isinstance(v, float):
        return Decimal(repr(v))
    if isinstance(v, dict):
        return {k: round_floats(x) for k, x in v.items()}
    if isinstance(v, list):
        return [round_floats(x) for x in v]
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v)
    return v


def as_value(text_json: str):
    """Parse JSON for comparison: numbers by value, key order ignored."""
    return _canon(json.loads(text_json, parse_float=Decimal, parse_int=Decimal))


def _canon(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canon(x) for x in v]
    return v


def nearest_rank(sorted_vals, p):
    n = len(sorted_vals)
    from fractions import Fraction
    return sorted_vals[max(1, math.ceil(Fraction(str(p)) * n)) - 1]
