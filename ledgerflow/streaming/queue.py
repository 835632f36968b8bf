"""Message queues as Structured Streaming sources and sinks.

A queue is either a folder of Parquet files holding ``(seq, enqueued_at, body)``
rows (a drop folder that producers append to) or a Kafka topic. Both read as a
stream of the same three columns, so the processing job does not care which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.keys import assign_serial_keys


def publish_to_folder(messages: DataFrame, folder: str, files: int) -> None:
    """Append messages to a drop folder as ``files`` files, each holding a seq range.

    Range partitioning keeps every file a contiguous, sorted stretch of the
    queue, so a stream that takes one file per trigger reads it in seq order.
    """
    (messages.repartitionByRange(files, "seq").sortWithinPartitions("seq")
     .write.mode("append").parquet(folder))


def folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                  schema=schemas.PAYMENT_MESSAGES) -> DataFrame:
    """Read a drop folder as a stream, optionally bounding the files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Read a Kafka topic as ``(seq, enqueued_at, body)``.

    With a topic keyed by transaction id, the offset orders the messages of one
    key (they share a partition), which is what last-write-wins needs. Needs the
    Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("offset").alias("seq"),
                      F.col("timestamp").cast("timestamp_ntz").alias("enqueued_at"),
                      F.col("value").cast("string").alias("body"))


def in_deliveries(messages: DataFrame, max_messages: int, max_seconds: int | None = None) -> DataFrame:
    """Number the deliveries in which a queue hands out its messages: add ``delivery``, from 1 in order of arrival.

    A delivery takes the next ``max_messages`` messages by seq. With ``max_seconds`` it also closes at the end of each
    such stretch of the clock, and its number is that of its first message. Positions come from a sort over all
    partitions, so no task has to hold a busy stretch.
    """
    if max_seconds is None:
        numbered = assign_serial_keys(messages, [F.asc("seq")], "_n")
        return numbered.withColumn("delivery", F.expr(f"(_n - 1) div {max_messages} + 1")).drop("_n")
    stretch = F.window("enqueued_at", f"{max_seconds} seconds").start.cast("timestamp_ntz")
    numbered = assign_serial_keys(messages.withColumn("_stretch", stretch), [F.asc("_stretch"), F.asc("seq")], "_n")
    firsts = numbered.groupBy("_stretch").agg(F.min("_n").alias("_first"))
    first = F.col("_first") + F.expr(f"(_n - _first) div {max_messages}") * max_messages
    return numbered.join(firsts, "_stretch").withColumn("delivery", first).drop("_n", "_first", "_stretch")
