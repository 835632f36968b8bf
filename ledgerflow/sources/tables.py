"""Readers for the raw relational copies and the event documents."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas

_NO_KEY = -(1 << 62)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a raw-zone folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table by folder; column selection and filters push down to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if no file was written there yet. Any other failure is raised."""
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def catalog_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table registered in the session catalog by its name."""
    return spark.table(f"`{database}`.`{table}`")


def read_with_declared_schema(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """Read Parquet with a declared schema, refusing files that lack the (BIGINT) key column.

    A declared schema silently turns a missing column into nulls; for the key that
    would hide every row behind a left join. The schema of one footer is checked at
    once. Any other file without the column would read as the key's default value,
    which no real key has, and stops the query that reads it.
    """
    found = spark.read.parquet(path).schema.fieldNames()
    if key not in found:
        raise ValueError(f"{path}: key column {key!r} is missing from the files (found {found})")
    marked = T.StructType([T.StructField(f.name, f.dataType, f.nullable, {"EXISTS_DEFAULT": str(_NO_KEY),
                                                                          "CURRENT_DEFAULT": str(_NO_KEY)})
                           if f.name == key else f for f in schema.fields])
    missing = F.raise_error(F.lit(f"{path}: key column {key!r} is missing from a file"))
    checked = F.when(F.col(key) == _NO_KEY, missing.cast("bigint")).otherwise(F.col(key))
    rows = spark.read.schema(marked).parquet(path)
    return rows.select(*[checked.alias(key, metadata={}) if c == key else c for c in rows.columns])


def read_transaction_events(spark: SparkSession, path: str) -> DataFrame:
    """Event documents with the declared nested schema; fields outside it are ignored."""
    return read_with_declared_schema(spark, path, schemas.TRANSACTION_EVENTS, "transaction_id")


def document_full_load(spark: SparkSession, export_path: str, raw_path: str, schema=None,
                       key: str = "transaction_id") -> int:
    """Snapshot a JSON document export into the raw zone as nested Parquet.

    Documents are read with the declared schema (nesting kept, unknown fields
    ignored) and the previous snapshot is replaced, unless none of the documents
    has the key. Returns the row count of the new snapshot.
    """
    docs = spark.read.schema(schema or schemas.TRANSACTION_EVENTS).json(export_path)
    if key not in docs.columns or docs.where(F.col(key).isNotNull()).isEmpty() and not docs.isEmpty():
        raise ValueError(f"{export_path}: no document has the key {key!r}")
    docs.write.mode("overwrite").parquet(raw_path)
    return spark.read.parquet(raw_path).count()


class RawTables:
    """The raw tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "customers")

    @property
    def accounts(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "accounts")

    @property
    def transactions(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "account_transactions")

    @property
    def events(self) -> DataFrame:
        return read_transaction_events(self.spark, table_path(self.data_dir, "transaction_events"))

    @property
    def opening_balances(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "opening_balances")

    @property
    def payment_messages(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "payment_messages")
