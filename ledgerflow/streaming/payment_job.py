"""The payment stream job: decode, reject, tier, stamp, and upsert by transaction_id.

Each micro-batch is processed by :meth:`PaymentStreamJob.process_batch` inside
``foreachBatch``: accepted items, rejected messages and the batch's counts each
overwrite their own ``batch_id`` folder of the keyed table, so a batch replayed
after a failure (same id, same input, from the checkpoint's offset log) leaves
the table exactly as one clean run would. The keyed table resolves last-write-
wins by ``seq`` on read; no watermark is used, so late messages are never dropped.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators import payments
from ledgerflow.sinks.keyed import KeyedPaymentTable

log = logging.getLogger(__name__)

# The queue trigger the stream was configured with: a batch closes at ten messages or five seconds.
BATCH_SIZE = 10
BATCH_WINDOW = "5 seconds"


class PaymentStreamJob:
    def __init__(self, table: KeyedPaymentTable):
        self.table = table

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's items, rejects and counts (each idempotent per batch_id).

        The batch is judged once and cached with its bodies; accepted ones are
        parsed again for their items, which is cheaper than caching every field.
        Outcome counts are observed while the items are written, so counting
        costs no extra pass. Messages that carry the number of their
        ``delivery`` are counted by it as well.
        """
        spark = batch.sparkSession
        decoded = payments.decode_messages(batch, spread_first=False).select(*batch.columns, "reject_reason").persist()
        observation = Observation(f"payment_batch_{batch_id}")
        observed = decoded.observe(observation, *payments.outcome_counts())
        self.table.write_batch(payments.items_from_decoded(payments.read_fields(observed)), batch_id)
        self.table.write_rejects(payments.rejected(decoded), batch_id)
        if "delivery" in decoded.columns:
            self.table.write_deliveries(payments.delivery_counts(decoded), batch_id)
        counts = observation.get
        rows = pa.table({"outcome": pa.array(counts, pa.string()), "messages": pa.array(counts.values(), pa.int64())})
        self.table.write_counts(spark.createDataFrame(rows).coalesce(1), batch_id)
        log.info("payment batch %s: %s", batch_id, counts)
        decoded.unpersist()

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = False,
              processing_time: str = BATCH_WINDOW, handler=None) -> StreamingQuery:
        """Start the query; ``available_now`` drains what is queued and stops."""
        writer = (source.writeStream.foreachBatch(handler or self.process_batch)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input."""
    query.awaitTermination()


def repair_rejects(table: KeyedPaymentTable) -> None:
    """Store rejected messages whose amount was a number in quotes; each takes its place in arrival order."""
    rejects = table.rejects()
    if rejects is not None:
        table.write_repaired(payments.items_from_decoded(payments.unquoted_amounts(rejects)))


STREAM_COLUMNS = ["transaction_id", "user_id", "amount", "currency", "merchant", "transaction_timestamp_utc",
                  "transaction_category", "processed_at_utc", "last_seq", "payload"]


def keyed_result(table: KeyedPaymentTable) -> DataFrame:
    """The keyed table as the job's result: one current item per transaction_id."""
    return table.current().select(*STREAM_COLUMNS)

