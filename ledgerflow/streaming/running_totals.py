"""Running count and value of current payment items per group, kept exact under replacement.

The item log is read as a stream. A stateful operator remembers each
transaction id's current item; when a newer item (greater seq) arrives it emits
a retraction of the old item's group and an insertion into the new one. A
streaming aggregation sums these deltas per group, so a replaced item leaves its
old group. Older or repeated items (replays) carry no greater seq and change
nothing.

Ids share their state in :data:`ID_GROUPS` groups by hash, so a micro-batch
works on whole groups of ids at once instead of calling Python for every id.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

ITEM_SCHEMA = ("seq bigint, transaction_id string, user_id string, amount decimal(38,18), currency string, "
               "merchant string, transaction_timestamp_utc string, transaction_category string, "
               "processed_at_utc timestamp_ntz, payload string")

GROUPINGS = {
    "transaction_category": ["transaction_category"],
    "user_id": ["user_id"],
    "merchant_currency": ["merchant", "currency"],
}


# Groups of transaction ids that share one state; a running query's checkpoint depends on it.
ID_GROUPS = 1024


def _pack(items: pd.DataFrame) -> bytes:
    """Items as compressed Arrow data."""
    table = pa.Table.from_pandas(items, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(packed: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(packed).read_pandas()


def _delta_fn(group_cols: list[str]) -> Callable:
    def fn(key, frames, state):
        arrived = pd.concat(list(frames), ignore_index=True)[["seq", "transaction_id", "amount", *group_cols]]
        held = _unpack(state.get[0]) if state.exists else arrived.iloc[:0]
        rows = pd.concat([held, arrived], ignore_index=True)
        # Of equal seqs the item already held comes first and stays.
        current = rows.sort_values("seq", ascending=False, kind="stable").drop_duplicates("transaction_id")
        added = current[current.index >= len(held)]
        if len(added):
            state.update((_pack(current),))
        replaced = held[held["transaction_id"].isin(added["transaction_id"])]
        yield pd.concat([replaced.assign(d_items=-1), added.assign(d_items=1)])[[*group_cols, "d_items", "amount"]]

    return fn


def item_deltas(items: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per-group +1/-1 deltas of current items, each id's latest item told by seq."""
    group_schema = ", ".join(f"{c} string" for c in group_cols)
    id_group = F.pmod(F.xxhash64("transaction_id"), F.lit(ID_GROUPS)).alias("id_group")
    deltas = (items.select(id_group, "seq", "transaction_id", F.col("amount").cast("string").alias("amount"), *group_cols)
              .groupBy("id_group")
              .applyInPandasWithState(_delta_fn(group_cols), f"{group_schema}, d_items bigint, amount string",
                                      "items binary", "append", GroupStateTimeout.NoTimeout))
    amount = F.col("amount").cast("decimal(38,18)")
    return deltas.select(*group_cols, "d_items", F.when(F.col("d_items") < 0, -amount).otherwise(amount).alias("d_amount"),
                         F.when(amount.isNull(), 0).otherwise(F.col("d_items")).alias("d_amount_n"))


def running_totals(items: DataFrame, group_cols: list[str]) -> DataFrame:
    """Streaming aggregate of the deltas: items and value per group."""
    return item_deltas(items, group_cols).groupBy(*group_cols).agg(
        F.sum("d_items").alias("items"), F.sum("d_amount").alias("total_amount"),
        F.sum("d_amount_n").alias("amount_n"))


def start_totals(spark, log_path: str, group_cols: list[str], out_path: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = 8,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Stream the item log into per-group totals.

    Each micro-batch writes only the groups it changed into ``out_path/batch_id=N``;
    :func:`read_totals` takes the newest row per group. ``state_partitions``
    (default: twice the cluster's cores) fixes how many partitions the keyed
    state is spread over; it is recorded in the checkpoint on the first start.
    """
    reader = spark.readStream.schema(ITEM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = running_totals(reader.parquet(log_path), group_cols)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    # The query runs on a copy of the session taken at start, so the partition
    # count is set only around the start and the caller's setting is restored.
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or 2 * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def read_totals(spark, out_path: str, group_cols: list[str]) -> DataFrame:
    """Current totals per group: each group's row from its newest batch, empty groups dropped."""
    log = spark.read.option("basePath", out_path).parquet(out_path)
    latest = log.groupBy(*group_cols).agg(
        F.max_by(F.struct("items", "total_amount", "amount_n"), F.col("batch_id")).alias("t"))
    return latest.where(F.col("t.items") > 0).select(
        *group_cols, F.col("t.items").alias("items"),
        F.when(F.col("t.amount_n") > 0, F.col("t.total_amount")).cast("decimal(38,18)").alias("total_amount"))
