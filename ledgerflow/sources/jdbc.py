"""Full-load snapshots of relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sinks.files import parquet_overwrite


def jdbc_read(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table; with a numeric partition column the read is split into ranges.

    Zone-free timestamps are read as TIMESTAMP_NTZ so dates cannot shift with
    the session time zone.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def jdbc_full_load(spark: SparkSession, url: str, table: str, raw_path: str, **read_options) -> int:
    """Snapshot a relational table into the raw zone, replacing the previous snapshot.

    There is no change capture: every run copies the whole table. Returns the
    number of rows in the new snapshot.
    """
    parquet_overwrite(jdbc_read(spark, url, table, **read_options), raw_path)
    return spark.read.parquet(raw_path).count()
