"""Registering Parquet folders as named tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession


def catalog_register(spark: SparkSession, database: str, table: str, path: str,
                     location: str | None = None) -> None:
    """Name a Parquet folder as ``database.table``, with the schema its files carry.

    The database is created if absent, at ``location`` when given (on a
    cluster that should be shared storage, not the process's working folder);
    registering again replaces the entry (the files are never touched: the
    table is external).
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet")


def register_tables(spark: SparkSession, database: str, paths: dict[str, str],
                    location: str | None = None) -> None:
    """Register several folders in one database."""
    for table, path in paths.items():
        catalog_register(spark, database, table, path, location)
