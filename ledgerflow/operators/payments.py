"""Payment-message operators: validate, decode, tier, enrich, and resolve by key.

A message is accepted when all of these hold, and otherwise rejected with the
first rule that fails as its reason:

1. ``malformed_json``: the body, ignoring surrounding white space, is exactly
   one strict JSON value (no NaN, comments or trailing text; a repeated key
   counts with its last occurrence);
2. ``not_object``: that value is an object;
3. ``bad_transaction_id``: its ``transaction_id`` is a non-empty JSON string;
4. ``bad_amount``: ``amount`` is absent, a JSON number, true or false.

Every step is a column expression, so each message is judged on its own and a
bad one never stops the rest.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import messages as m
from ledgerflow.functions.money import round_money
from ledgerflow.functions.tiers import CODE_DEFAULT, CODE_TIERS, amount_tier
from ledgerflow.operators.ordered import sorted_ranges, with_previous, with_running_totals

REJECT_REASONS = ("malformed_json", "not_object", "bad_transaction_id", "bad_amount")
TEXT_FIELDS = ("transaction_id", "user_id", "currency", "merchant", "transaction_timestamp_utc")
ITEM_COLUMNS = ["transaction_id", "user_id", "amount", "currency", "merchant",
                "transaction_timestamp_utc", "transaction_category"]


def allow_repeated_keys(spark) -> None:
    """Make repeated keys in one object count with their last occurrence.

    The setting is read when a plan is built, so it must be on before decoding.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_fields(messages: DataFrame) -> DataFrame:
    """Add ``_doc`` (the parsed body), ``_fields`` (its object as map of name to variant) and the kinds of id and amount."""
    allow_repeated_keys(messages.sparkSession)
    doc = messages.withColumn("_doc", F.try_parse_json(m.long_wholes_as_doubles(F.col("body"))))
    doc = doc.withColumn("_fields", F.try_variant_get(F.col("_doc"), "$", "map<string,variant>"))
    return doc.withColumns({
        "_tid_kind": m.kind(F.col("_fields")["transaction_id"]),
        "_amount_kind": m.kind(F.col("_fields")["amount"]),
    })


def decode_messages(messages: DataFrame, spread_first: bool = True) -> DataFrame:
    """Add ``_fields`` (the object as map of name to variant) and ``reject_reason``.

    ``reject_reason`` is null for accepted messages. With ``spread_first`` a scan
    that arrives in fewer partitions than cores is spread out first (see
    :func:`spread`); callers that partition the messages themselves pass False.
    """
    doc = read_fields(spread(messages) if spread_first else messages)
    doc = doc.withColumn("_skeleton", F.when(F.col("_doc").isNotNull() & ~m.is_flat(F.col("body")), m.json_skeleton(F.col("body"))))
    tid_kind, amount_kind = F.col("_tid_kind"), F.col("_amount_kind")
    reason = (F.when(F.col("_doc").isNull(), F.lit("malformed_json"))
              .when(F.col("_skeleton").isNotNull() & ~m.holds_one_value(F.col("_skeleton")), F.lit("malformed_json"))
              .when(F.col("_fields").isNull(), F.lit("not_object"))
              .when(tid_kind.isNull() | (tid_kind != "STRING"), F.lit("bad_transaction_id"))
              .when(F.length(F.variant_get(F.col("_fields")["transaction_id"], "$", "string")) == 0,
                    F.lit("bad_transaction_id"))
              .when(amount_kind.isNotNull() & ~(amount_kind.rlike(m.NUMERIC_KIND) | (amount_kind == "BOOLEAN")),
                    F.lit("bad_amount")))
    # The never-true spark_partition_id() test makes reject_reason nondeterministic,
    # so Catalyst keeps filters on it above this projection instead of inlining the
    # decoding into them (which would parse each body once per condition, and do
    # it before the spread).
    barrier = F.when(F.spark_partition_id() < 0, F.lit("malformed_json")).otherwise(reason)
    return doc.withColumn("reject_reason", barrier).drop("_skeleton")


def spread(messages: DataFrame) -> DataFrame:
    """Spread a message scan over all cores when it arrives in fewer partitions.

    Decoding is CPU-bound, and a small queue file is a single scan split; a
    round-robin shuffle of the raw rows is far cheaper than decoding them in
    one task. Scans that already have enough splits are left alone.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.isStreaming or messages.rdd.getNumPartitions() >= cores:
        return messages
    return messages.repartition(cores)


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejected messages with their reason and unchanged body."""
    return decoded.where(F.col("reject_reason").isNotNull()).select("seq", "reject_reason", "body")


def accepted(decoded: DataFrame) -> DataFrame:
    """Accepted messages of a decoded frame."""
    return decoded.where(F.col("reject_reason").isNull())


def unquoted_amounts(rejects: DataFrame) -> DataFrame:
    """Rejected messages whose only fault is an amount in quotes, decoded as if it were that number.

    The text must be one JSON number and nothing else; ``"12,50"``, ``" 12"`` and ``"NaN"`` stay rejected.
    """
    decoded = decode_messages(rejects.where(F.col("reject_reason") == "bad_amount").select("seq", "body"))
    text = m.text_field(F.col("_fields")["amount"])
    number = F.when(text.rlike(m.NUMBER_TEXT), F.try_parse_json(m.long_wholes_as_doubles(text)))
    found = decoded.withColumn("_number", number).where(F.col("_number").isNotNull())
    return found.withColumns({
        "_fields": m.with_fields(F.col("_fields"), amount=F.col("_number")),
        "_amount_kind": m.kind(F.col("_number")),
        "reject_reason": F.lit(None).cast("string"),
    })


def with_typed_fields(decoded: DataFrame) -> DataFrame:
    """Typed columns for the known fields (text only when the field is a JSON string)."""
    f = F.col("_fields")
    cols = {name: m.text_field(f[name]) for name in TEXT_FIELDS}
    cols["amount"] = m.exact_amount(f["amount"], k=F.col("_amount_kind"))
    cols["event_time"] = m.event_time(cols["transaction_timestamp_utc"])
    kind = F.col("_amount_kind")
    # These kinds fit the typed amount exactly, so the value is not read a second time.
    exact = (kind == "BIGINT") | kind.rlike(m.SHORT_DECIMAL_KIND)
    tier_value = F.when(exact, F.col("amount").cast("double")).otherwise(m.tier_value(f["amount"], k=kind))
    return decoded.withColumns(cols).withColumn("_tier_value", tier_value)


def parse_payment_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages with their known fields as typed columns."""
    typed = with_typed_fields(accepted(decode_messages(messages)))
    return typed.select("seq", "enqueued_at", "transaction_id", "user_id", "amount", "currency",
                        "merchant", "transaction_timestamp_utc", "event_time")


def tiered_decoded(decoded: DataFrame, rules=CODE_TIERS, default: str = CODE_DEFAULT) -> DataFrame:
    """Accepted, typed messages of a decoded frame with ``transaction_category``."""
    typed = with_typed_fields(accepted(decoded))
    return typed.withColumn("transaction_category", amount_tier(F.col("_tier_value"), rules, default))


def tiered(messages: DataFrame, rules=CODE_TIERS, default: str = CODE_DEFAULT) -> DataFrame:
    """Accepted, typed messages with ``transaction_category`` from the amount tiers."""
    return tiered_decoded(decode_messages(messages), rules, default)


def with_payload(df: DataFrame, name: str = "payload", **set_fields: Column) -> DataFrame:
    """Add the stored JSON object: every input field at any depth, ``set_fields``
    replacing same-named ones; integers stay exact and every other number becomes
    the shortest decimal of its double.

    ``df`` holds typed messages (:func:`with_typed_fields`). Serialising texts that are
    still variants and looking for long numbers takes most of the time, so an object of
    known fields with a short amount is written from its typed columns. Any other is
    serialised once into its own column, which the number normalisation then reads.
    """
    fields, kind = F.col("_fields"), F.col("_amount_kind")
    known = {"amount": fields["amount"], **{c: F.col(c) for c in TEXT_FIELDS}, **set_fields}
    held = sum((F.col(c).isNotNull().cast("int") for c in TEXT_FIELDS), kind.isNotNull().cast("int"))
    short = kind.isNull() | kind.isin("BIGINT", "BOOLEAN") | kind.rlike(m.SHORT_DECIMAL_KIND)
    all_set = reduce(and_, [c.isNotNull() for c in set_fields.values()], F.lit(True))
    other = ~((F.size(fields) == held) & short & all_set)
    df = df.withColumn("_json", F.when(other, m.object_json(m.with_fields(fields, **set_fields))))
    payload = F.when(F.col("_json").isNull(), m.sorted_object_json(known)).otherwise(m.shortest_numbers(F.col("_json")))
    return df.withColumn(name, payload).drop("_json")


def item_log(messages: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Every accepted message as a stored item, before last-write-wins.

    ``processed_at`` defaults to the current UTC time, fixed for one execution.
    """
    return items_from_decoded(decode_messages(messages), processed_at)


def items_from_decoded(decoded: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Stored items of the accepted messages of a decoded frame."""
    stamp = processed_at if processed_at is not None else utc_now()
    items = tiered_decoded(decoded).withColumn("processed_at_utc", stamp)
    items = with_payload(items, transaction_category=F.col("transaction_category"),
                         processed_at_utc=m.iso_timestamp(F.col("processed_at_utc")))
    return items.select("seq", *ITEM_COLUMNS, "processed_at_utc", "payload")


def utc_now() -> Column:
    """The current time as a zone-free UTC timestamp, whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def latest_by_key(items: DataFrame, key: str = "transaction_id", order: str = "seq",
                  versions: str | None = None) -> DataFrame:
    """The row with the greatest ``order`` per key, taken whole, plus a version count.

    ``max_by`` is a partial aggregate, so a key that recurs throughout the log is
    reduced map-side before the shuffle. ``versions`` names a column holding how
    many messages a row already stands for (compacted rows); plain log rows count 1.
    """
    cols = [c for c in items.columns if c not in (key, versions)]
    weight = F.col(versions) if versions else F.lit(1).cast("bigint")
    latest = items.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.col(order)).alias("_item"),
        F.sum(weight).alias("_versions"),
    )
    return latest.select(key, "_item.*", F.col("_versions").alias("versions"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Transaction ids delivered two or more times among accepted messages.

    ``distinct_bodies`` tells identical redeliveries (1) from corrections (>1).
    """
    acc = with_typed_fields(accepted(decode_messages(messages)))
    return (acc.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("body").alias("distinct_bodies"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .where(F.col("messages") >= 2))


def item_versions(items: DataFrame, ranges: int | None = None) -> DataFrame:
    """Versions of each item: runs of successive messages with equal content, with the arrivals that bound them.

    One id may recur throughout the stream, so its rows are compared and numbered across partitions. ``to_seq`` is null
    for the current version.
    """
    content = [c for c in ITEM_COLUMNS if c != "transaction_id"]
    rows = sorted_ranges(items.select("seq", *ITEM_COLUMNS), "transaction_id", [F.asc("seq")], ranges)
    rows = with_previous(rows, "transaction_id", ["seq", *content])
    same = F.struct(*content).eqNullSafe(F.struct(*[F.col(f"previous.{c}").alias(c) for c in content]))
    new = F.when(F.col("previous").isNotNull() & same, 0).otherwise(1)
    rows = with_running_totals(rows.withColumn("_new", new), "transaction_id", {"version_no": F.col("_new")})
    versions = rows.groupBy("transaction_id", "version_no").agg(
        F.min("seq").alias("from_seq"), F.count(F.lit(1)).alias("deliveries"), F.max(F.struct(*content)).alias("content"))
    after = versions.select("transaction_id", (F.col("version_no") - 1).alias("version_no"), F.col("from_seq").alias("to_seq"))
    return versions.join(after, ["transaction_id", "version_no"], "left").select(
        "transaction_id", "version_no", "from_seq", "to_seq", "deliveries", "content.*")


def outcome_counts() -> list[Column]:
    """Aggregates for one batch's outcomes: received, stored and each rejection reason."""
    acc = F.col("reject_reason").isNull()
    return ([F.count(F.lit(1)).alias("received"), F.count_if(acc).alias("stored")]
            + [F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_REASONS])


def delivery_counts(decoded: DataFrame) -> DataFrame:
    """Span and outcomes of each queue delivery among decoded messages that carry its number."""
    return decoded.groupBy("delivery").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.min("enqueued_at").alias("first_enqueued_at"),
        F.max("enqueued_at").alias("last_enqueued_at"), *outcome_counts())


def amounts_rounded(messages: DataFrame) -> DataFrame:
    """Accepted numeric amounts with their two-decimal money value (half to even).

    Null when the rounded value needs more than ten integer digits.
    """
    typed = with_typed_fields(accepted(decode_messages(messages)))
    numeric = typed.where(F.col("_amount_kind").rlike(m.NUMERIC_KIND))
    return numeric.select("seq", "transaction_id", "amount", round_money(F.col("amount")).alias("amount_2dp"))


def late_payments(messages: DataFrame, min_delay_ms: int = 60_000) -> DataFrame:
    """Accepted messages queued at least ``min_delay_ms`` after their event time.

    The usual gap between creation and queueing is tens of milliseconds; late
    deliveries (minutes to days) show producer or network trouble, and since no
    watermark is used they are still stored, so this report is how they are watched.
    """
    typed = with_typed_fields(accepted(decode_messages(messages)))
    delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("enqueued_at")) / F.lit(1000.0)
    return (typed.where(F.col("event_time").isNotNull())
            .select("seq", "transaction_id", "user_id", "merchant", "event_time", "enqueued_at",
                    delay.alias("delay_ms"))
            .where(F.col("delay_ms") >= F.lit(float(min_delay_ms))))
