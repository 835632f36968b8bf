"""Streaming queries over the payment queue, each run to the end of the queued messages.

The message table is first appended to a drop folder (several seq-range files),
which the job then consumes with an available-now trigger in several
micro-batches, exactly as it would consume a live folder or topic.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import payments
from ledgerflow.plans.payments import CURRENT_ITEM_COLUMNS
from ledgerflow.session import work_dir
from ledgerflow.sinks.keyed import KeyedPaymentTable
from ledgerflow.sources.tables import RawTables
from ledgerflow.streaming import payment_job, queue, running_totals

FILE_MESSAGES = 50_000
BATCH_FILES = 24
DELIVERY_COUNTS = ["received", "stored", *payments.REJECT_REASONS]


class _Run:
    """Folders of one run: drop folder, keyed table, checkpoints.

    The drop folder gets files of up to ``FILE_MESSAGES`` messages and each
    trigger takes ``BATCH_FILES`` of them, so a longer queue makes more
    micro-batches and not larger ones. Each has a fixed cost of a second or more,
    so files are large enough to make that small beside the work on their messages.
    All micro-batches get the same number of files, which keeps the cores busy in
    each. A short queue is still cut into ``least_batches`` of them.
    """

    def __init__(self, spark: SparkSession, messages: DataFrame, name: str, least_batches: int = 2):
        self.spark = spark
        self.root = work_dir(spark, name)
        self.queue = f"{self.root}/queue"
        self.table = KeyedPaymentTable(spark, f"{self.root}/table")
        self.checkpoint = f"{self.root}/checkpoints/payments"
        self.schema = messages.schema
        batches = max(least_batches, -(-messages.count() // (FILE_MESSAGES * BATCH_FILES)))
        queue.publish_to_folder(messages, self.queue, batches * BATCH_FILES)

    def source(self) -> DataFrame:
        return queue.folder_stream(self.spark, self.queue, BATCH_FILES, self.schema)

    def run(self, handler=None) -> None:
        job = payment_job.PaymentStreamJob(self.table)
        payment_job.run_to_end(job.start(self.source(), self.checkpoint, available_now=True, handler=handler))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).payment_messages.select(*schemas.PAYMENT_MESSAGES.fieldNames())


def _processed(spark: SparkSession, messages: DataFrame, name: str) -> _Run:
    run = _Run(spark, messages, name)
    run.run()
    return run


def payment_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the payment stream over the queue; the keyed table's current items."""
    return payment_job.keyed_result(_processed(spark, _messages(spark, data_dir), "payment_stream").table)


class Interrupted(RuntimeError):
    """Raised by the restart drill to stop the job at a chosen point."""


def payment_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the job twice and resume from its checkpoint; the final keyed table.

    First stop: in the middle of the second micro-batch, after its items were
    written but before its rejects and counts. Second stop: right after the
    next batch wrote everything but before the stream committed it. Both
    batches are replayed on restart and overwrite their own output.
    """
    run = _Run(spark, _messages(spark, data_dir), "payment_stream_restart", least_batches=4)
    job = payment_job.PaymentStreamJob(run.table)
    seen = {"n": 0}

    def crash_mid_batch(batch, batch_id):
        seen["n"] += 1
        if seen["n"] == 2:
            run.table.write_batch(payments.item_log(batch), batch_id)
            raise Interrupted(f"stopped inside batch {batch_id}")
        job.process_batch(batch, batch_id)

    def stop_after_batch(batch, batch_id):
        job.process_batch(batch, batch_id)
        raise Interrupted(f"stopped after batch {batch_id}")

    for handler in (crash_mid_batch, stop_after_batch):
        try:
            run.run(handler)
        except (StreamingQueryException, Interrupted):
            pass
    run.run()
    return payment_job.keyed_result(run.table)


def _totals(spark: SparkSession, data_dir: str, grouping: str) -> DataFrame:
    run = _processed(spark, _messages(spark, data_dir), f"totals_{grouping}")
    cols = running_totals.GROUPINGS[grouping]
    out = f"{run.root}/totals_{grouping}"
    # Every micro-batch rewrites the state of the ids held so far, so the waiting log is taken in one.
    q = running_totals.start_totals(spark, run.table.log_path, cols, out, f"{run.root}/checkpoints/{grouping}",
                                    max_files_per_trigger=None)
    q.awaitTermination()
    return running_totals.read_totals(spark, out, cols)


def tier_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and value of current items per category."""
    return _totals(spark, data_dir, "transaction_category")


def user_payment_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and value of current items per payer."""
    return _totals(spark, data_dir, "user_id")


def merchant_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and value of current items per merchant and currency."""
    return _totals(spark, data_dir, "merchant_currency")


def stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream; received, stored, distinct items and rejections by reason over all micro-batches."""
    table = _processed(spark, _messages(spark, data_dir), "stream_counts").table
    outcomes = spark.createDataFrame([(o,) for o in DELIVERY_COUNTS], "outcome string")
    counted = outcomes.join(table.counts(), "outcome", "left").groupBy("outcome").agg(
        F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"))
    items = table.current().agg(F.count(F.lit(1)).alias("messages")).select(F.lit("items").alias("outcome"), "messages")
    return counted.unionByName(items)


def delivered(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Run the stream over messages that carry the number of their ``delivery``; what each delivery brought.

    A delivery that two micro-batches share is added up, and a replayed micro-batch replaces its own counts.
    """
    parts = _processed(spark, messages, "deliveries").table.deliveries()
    return parts.groupBy("delivery").agg(
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
        F.min("first_enqueued_at").alias("first_enqueued_at"), F.max("last_enqueued_at").alias("last_enqueued_at"),
        *[F.sum(c).alias(c) for c in DELIVERY_COUNTS])


def payment_batch_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the queue in batches of at most ten messages or five seconds; span and outcomes of each."""
    return delivered(spark, queue.in_deliveries(_messages(spark, data_dir), payment_job.BATCH_SIZE, 5))


def payment_batch_counts(spark: SparkSession, data_dir: str, batch_size: int = payment_job.BATCH_SIZE) -> DataFrame:
    """What each batch of ``batch_size`` waiting messages brought: received, stored and rejected by reason."""
    batches = delivered(spark, queue.in_deliveries(_messages(spark, data_dir), batch_size))
    return batches.select(F.col("delivery").alias("batch_no"), "first_seq", "last_seq", *DELIVERY_COUNTS)


def compact_payment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream, compact its item log into a snapshot, and read the keyed table after."""
    table = _processed(spark, _messages(spark, data_dir), "compact_payment_log").table
    table.compact()
    return table.current().select(*CURRENT_ITEM_COLUMNS)


def payment_log_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream, compact its item log and delete the batches that this replaces; all item rows left in storage."""
    table = _processed(spark, _messages(spark, data_dir), "payment_log_cleanup").table
    table.compact()
    table.remove_replaced()
    return table.stored_rows().select(*CURRENT_ITEM_COLUMNS)


def payment_reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream, then repair what it rejected only for an amount in quotes; the keyed table's current items."""
    table = _processed(spark, _messages(spark, data_dir), "payment_reject_recovery").table
    payment_job.repair_rejects(table)
    return table.current().select(*CURRENT_ITEM_COLUMNS, "repaired")
