"""Column functions for JSON payment messages, evaluated inside the JVM.

Bodies are decoded schemalessly into VARIANT with ``try_parse_json``: a missing
field and a JSON null stay distinguishable, decimals stay exact and unknown
fields survive. Spark's parser stops after the first JSON value, so a separate
check (:func:`holds_one_value`) confirms nothing but white space follows it.
The session must allow duplicate keys (``spark.sql.variant.allowDuplicateKeys``)
so that a repeated key counts with its last occurrence; see
:func:`ledgerflow.operators.payments.decode_messages`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space, a JSON string literal (possessive, so long texts do not recurse),
# an innermost bracket pair and a single JSON scalar token, as Java regular expressions.
_WS = r"[ \t\n\r]*"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_INNERMOST = r"[\[{][^\[\]{}]*+[\]}]"
_SCALAR = r'(?:""|true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'

NUMERIC_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"
INTEGER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"
FRACTION_KIND = r"^(FLOAT|DOUBLE|DECIMAL\([0-9]+,[1-9][0-9]*\))$"
# A decimal of at most 15 significant digits already is the shortest text of its double.
SHORT_DECIMAL_KIND = r"^DECIMAL\(([1-9]|1[0-5]),[0-9]+\)$"

# Text of an event time: yyyy-MM-ddTHH:mm:ss with an optional 1-6 digit fraction, nothing else.
ISO_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Text that as a whole is one JSON number.
NUMBER_TEXT = r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"

# A number of 16 or more digits written with a zero fraction: its type would be that of an integer.
_LONG_WHOLE = r"-?[0-9]{16,}\.0+(?![0-9eE])"
# From the last such number on: string literals and other numbers, each passed over as a whole.
_BEFORE_LONG_WHOLE = r'\G((?:[^"0-9-]++|' + _STRING + "|(?!" + _LONG_WHOLE + r")-?[0-9.eE+-]*+)*?)"


def long_wholes_as_doubles(body: Column) -> Column:
    """The body with numbers like 9007199254740993.0 in exponent form, so that they are read as doubles."""
    marked = F.regexp_replace(body, F.lit(_BEFORE_LONG_WHOLE + "(" + _LONG_WHOLE + ")"), F.lit("$1$2e0"))
    return F.when(body.contains(".0") & body.rlike(_LONG_WHOLE), marked).otherwise(body)


def is_flat(body: Column) -> Column:
    """True for one object or array with nothing around it and no other inside, read without building any text."""
    return body.rlike(f"^{_WS}[\\[{{](?:[^\"\\[\\]{{}}]++|{_STRING})*+[\\]}}]{_WS}\\z")


def json_skeleton(body: Column) -> Column:
    """The body with every string literal blanked to ``""`` (structure, numbers and literals stay)."""
    return F.regexp_replace(body, F.lit(_STRING), F.lit('""'))


def holds_one_value(skeleton: Column) -> Column:
    """True when a body that starts with a valid JSON value holds nothing after it.

    ``skeleton`` is :func:`json_skeleton` of a body whose first value parses
    (``try_parse_json`` is not null). A flat object or array (one bracket pair)
    and a lone scalar are recognised by one pattern each; otherwise innermost
    bracket pairs collapse to ``0`` once per nesting level, so a lone container
    ends as ``0``; anything left over is text after the value.
    """
    flat = skeleton.rlike(f"^{_WS}{_INNERMOST}{_WS}\\z")
    scalar = skeleton.rlike(f"^{_WS}{_SCALAR}{_WS}\\z")
    opens = F.length(skeleton) - F.length(F.regexp_replace(skeleton, F.lit(r"[\[{]"), F.lit("")))
    collapsed = F.aggregate(F.sequence(F.lit(1), opens), skeleton,
                            lambda acc, _: F.regexp_replace(acc, F.lit(_INNERMOST), F.lit("0")))
    return F.when(flat | scalar, F.lit(True)).otherwise(collapsed.rlike(f"^{_WS}0{_WS}\\z"))


def kind(value: Column) -> Column:
    """Variant type name of a value (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``VOID``...).

    Null when the value is absent.
    """
    return F.schema_of_variant(value)


def text_field(value: Column) -> Column:
    """The field's text when it is a JSON string (escapes decoded), else null."""
    return F.when(kind(value) == "STRING", F.variant_get(value, "$", "string"))


def exact_amount(value: Column, to: str = "decimal(38,18)", k: Column | None = None) -> Column:
    """A JSON number as a decimal.

    Integers keep their exact value; any other number becomes the shortest
    decimal that reads back as the same double (500.00000000000001 gives 500).
    Missing, booleans and non-numbers give null, as do values the type cannot hold.
    ``k`` is the value's :func:`kind` when already computed.
    """
    k = kind(value) if k is None else k
    return (F.when(k.rlike(INTEGER_KIND) | k.rlike(SHORT_DECIMAL_KIND), F.try_variant_get(value, "$", to))
            .when(k.rlike(FRACTION_KIND),
                  shortest_double_text(F.try_variant_get(value, "$", "double")).try_cast(to)))


def shortest_double_text(d: Column) -> Column:
    """The shortest decimal text that reads back as the same double.

    Tries 15, 16 and 17 significant digits in turn (a double always reads back
    from 17). Java's own double-to-text can carry one digit too many, which
    would change the decimal value of the text, so it is not used.
    """
    texts = [F.format_string(f"%.{n}g", d) for n in (15, 16)]
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(texts[0].try_cast("double") == d, texts[0])
            .when(texts[1].try_cast("double") == d, texts[1])
            .otherwise(F.format_string("%.17g", d)))


def tier_value(value: Column, k: Column | None = None) -> Column:
    """The amount as the tiering compares it: the nearest double; true 1, false or missing 0."""
    k = kind(value) if k is None else k
    return (F.when(k.rlike(NUMERIC_KIND), F.try_variant_get(value, "$", "double"))
            .when(k == "BOOLEAN", F.when(F.variant_get(value, "$", "boolean"), F.lit(1.0))
                  .otherwise(F.lit(0.0)))
            .when(value.isNull(), F.lit(0.0)))


def event_time(text: Column) -> Column:
    """An ISO local time text as TIMESTAMP_NTZ, null unless it matches the exact form."""
    return F.when(text.rlike(ISO_LOCAL_TIME), text.try_cast("timestamp_ntz"))


# A JSON string literal or a JSON number, whichever starts first: strings are consumed
# whole, so digits inside text are never taken for numbers.
_STRING_OR_NUMBER = _STRING + r"|-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

# 16 digits and points in a row, looked for only from the first digit of each run.
_LONG_RUN = r"[0-9](?<![0-9][0-9])[0-9.]{15}"


def shortest_numbers(json_text: Column) -> Column:
    """Rewrite every fractional number in JSON text as the shortest decimal of its double.

    Works at any depth of lists and objects: the text is cut into string/number
    tokens and the pieces between them; fractional numbers (with a point or an
    exponent) go through DOUBLE and back to text, integers and strings are kept.
    A decimal of at most 15 significant digits already is the shortest form of
    its double, so only texts with a run of 16 or more digits are rewritten.
    """
    return F.when(json_text.rlike(_LONG_RUN), _rewrite_numbers(json_text)).otherwise(json_text)


def _rewrite_numbers(json_text: Column) -> Column:
    tokens = F.regexp_extract_all(json_text, F.lit(_STRING_OR_NUMBER), 0)
    pieces = F.split(json_text, _STRING_OR_NUMBER, -1)
    fixed = F.transform(tokens, lambda t: F.when(t.startswith('"'), t)
                        .when(t.rlike("[.eE]"), shortest_double_text(t.cast("double"))).otherwise(t))
    return F.array_join(F.zip_with(pieces, fixed, lambda p, t: F.concat(p, F.coalesce(t, F.lit("")))), "")


def with_fields(fields: Column, **values: Column) -> Column:
    """An object (map of field name to variant) with fields set, replacing same-named ones."""
    names = list(values)
    kept = F.map_filter(fields, lambda k, _: ~k.isin(names))
    added = F.create_map(*[c for name in names for c in (F.lit(name), values[name].cast("variant"))])
    return F.map_concat(kept, added)


def object_json(fields: Column) -> Column:
    """Serialise a map of field name to variant as one JSON object."""
    return F.to_json(F.to_variant_object(fields))


def sorted_object_json(values: dict[str, Column]) -> Column:
    """One JSON object of the values that are not null, as :func:`object_json` writes it: fields sorted by name."""
    fields = F.struct(*[values[name].alias(name) for name in sorted(values)])
    return F.to_json(fields, {"ignoreNullFields": "true"})


def iso_timestamp(ts: Column) -> Column:
    """ISO text yyyy-MM-ddTHH:mm:ss, plus a dot and six digits unless the fraction is zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))


def plain_decimal(d: Column) -> Column:
    """Decimal text without exponent, trailing zeros or trailing point (500, 0.1, 5723.98)."""
    s = d.cast("string")
    trimmed = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(F.regexp_replace(trimmed, r"\.$", ""))
