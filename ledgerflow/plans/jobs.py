"""Whole batch jobs: the star-schema build, its private variant, catalog and exports."""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import people, reports, star
from ledgerflow.plans import warehouse
from ledgerflow.plans.ingest import snapshot_raw_zone
from ledgerflow.plans.privacy import hashed_customers
from ledgerflow.session import shared_dir, work_dir
from ledgerflow.sinks import files
from ledgerflow.sinks.catalog import register_tables
from ledgerflow.sources.tables import RawTables, catalog_scan, read_transaction_events

STAR_TABLES = ("dim_customers", "dim_accounts", "dim_dates", "fact_transactions")
DEFAULT_DATABASE = "ledger_warehouse"


class StarSources(NamedTuple):
    """The four inputs of the star schema where they do not come from one raw folder."""

    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    events: DataFrame


def build_star_schema(raw: RawTables | StarSources, out_dir: str, salt: str | None = None) -> dict[str, str]:
    """Build the three dimensions and the fact and overwrite all four as Parquet.

    With ``salt`` set, the customer dimension is written with its personal
    columns hashed, and no clear personal value reaches ``out_dir``. Each write
    replaces the earlier table, so reruns on the same input are safe.
    """
    customers = star.dim_customers(raw.customers)
    if salt is not None:
        customers = hashed_customers(customers, salt)
    return files.write_tables({
        "dim_customers": customers,
        "dim_accounts": star.dim_accounts(raw.accounts),
        "dim_dates": star.dim_dates(raw.transactions),
        "fact_transactions": star.fact_transactions(raw.transactions, raw.accounts, raw.events),
    }, out_dir)


def star_schema_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the star-schema job and return the written fact table."""
    paths = build_star_schema(RawTables(spark, data_dir), out_dir or work_dir(spark, "star_schema"))
    return spark.read.parquet(paths["fact_transactions"])


def private_star_schema_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            salt: str = "") -> DataFrame:
    """Run the star-schema job with hashed personal columns; return the written customer dimension."""
    paths = build_star_schema(RawTables(spark, data_dir), out_dir or work_dir(spark, "private_star_schema"), salt)
    return spark.read.parquet(paths["dim_customers"])


def _database_location(spark: SparkSession, database: str) -> str:
    return f"{shared_dir(spark)}/ledgerflow/catalog/{database}.db"


def register_star_tables(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build the star schema, register its four tables by path, and count them through SQL."""
    paths = build_star_schema(RawTables(spark, data_dir), work_dir(spark, "star_schema"))
    register_tables(spark, database, paths, _database_location(spark, database))
    counts = [spark.sql(f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM `{database}`.`{t}`")
              for t in STAR_TABLES]
    return reduce(DataFrame.unionByName, counts)


def warehouse_refresh(spark: SparkSession, data_dir: str, raw_dir: str | None = None, analytics_dir: str | None = None,
                      database: str | None = None) -> DataFrame:
    """Refresh a standing warehouse from the sources: raw zone, catalog, star schema; rows of each table by its name.

    All eight tables are replaced and registered anew, so what an earlier run left does not matter. The star schema is
    built from the relational tables as registered, and from the copied event documents by their declared schema. A
    run that stops half way is completed by the next one. Places that are not given get a fresh folder and name.
    """
    work = work_dir(spark, "warehouse")
    raw_dir, analytics_dir = raw_dir or f"{work}/raw", analytics_dir or f"{work}/analytics"
    database = database or f"ledger_{uuid.uuid4().hex[:12]}"
    copied = snapshot_raw_zone(spark, RawTables(spark, data_dir), raw_dir)
    raw = {"transactions" if name == "account_transactions" else name: path for name, path in copied.items()}
    register_tables(spark, database, raw, _database_location(spark, database))
    sources = StarSources(*[catalog_scan(spark, database, t) for t in ("customers", "accounts", "transactions")],
                          read_transaction_events(spark, raw["transaction_events"]))
    analytics = build_star_schema(sources, analytics_dir)
    register_tables(spark, database, analytics, _database_location(spark, database))
    counts = [catalog_scan(spark, database, table).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(zone).alias("zone"), F.lit(table).alias("table_name"), "row_count")
              for zone, tables in (("raw", raw), ("analytics", analytics)) for table in tables]
    return reduce(DataFrame.unionByName, counts)


def merge_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the star schema with one customer row per person; who was merged into whom.

    Accounts and facts go to the person's smallest customer_id. The fact joins the small account table, as ever, so
    merging costs it nothing.
    """
    raw = RawTables(spark, data_dir)
    work = work_dir(spark, "merged_star_schema")
    persons_path = f"{work}/persons"
    people.persons(raw.customers).write.parquet(persons_path)
    persons = spark.read.parquet(persons_path)
    kept = persons.where("customer_id = person_key").select("customer_id")
    build_star_schema(StarSources(raw.customers.join(kept, "customer_id", "left_semi"),
                                  people.accounts_of_persons(raw.accounts, persons), raw.transactions, raw.events),
                      out_dir or work)
    return persons


# A sample analyst query: how the volume of each account type moves from month to month.
SAMPLE_ANALYST_SQL = """
SELECT d.year, d.month, lower(trim(a.account_type)) AS account_type,
       COUNT(DISTINCT f.account_key) AS active_accounts, SUM(f.amount) AS volume
FROM {db}.fact_transactions f
JOIN {db}.dim_accounts a USING (account_key)
JOIN {db}.dim_dates d USING (date_key)
GROUP BY ALL
"""


def warehouse_sql(spark: SparkSession, data_dir: str, sql: str | None = None,
                  database: str = DEFAULT_DATABASE) -> DataFrame:
    """Run analyst SQL against freshly registered star tables (``{db}`` names the database)."""
    paths = build_star_schema(RawTables(spark, data_dir), work_dir(spark, "star_schema"))
    register_tables(spark, database, paths, _database_location(spark, database))
    return spark.sql((sql or SAMPLE_ANALYST_SQL).replace("{db}", f"`{database}`"))


def customer_totals_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-customer totals as a quoted CSV result in their order; read it back."""
    raw = RawTables(spark, data_dir)
    totals = reports.customer_totals(star.fact_transactions(raw.transactions, raw.accounts, raw.events),
                                     star.dim_customers(raw.customers))
    out = work_dir(spark, "customer_totals_export")
    text = totals.select("name", "email", F.col("total_transaction_amount").cast("string")
                         .alias("total_transaction_amount"),
                         F.col("total_transaction_amount").alias("_total"))
    files.csv_export(text, out, [("_total", "desc"), ("name", "asc"), ("email", "asc")],
                     columns=["name", "email", "total_transaction_amount"])
    return files.read_csv_export(spark, out, ["name", "email", "total_transaction_amount"])



REGISTER_STAR_TABLES_SQL = (
    f"SELECT 'dim_customers' AS table_name, COUNT(*) AS row_count FROM ({warehouse.DIM_CUSTOMERS_SQL})\n"
    f"UNION ALL SELECT 'dim_accounts', COUNT(*) FROM ({warehouse.DIM_ACCOUNTS_SQL})\n"
    f"UNION ALL SELECT 'dim_dates', COUNT(*) FROM ({warehouse.DIM_DATES_SQL})\n"
    f"UNION ALL SELECT 'fact_transactions', COUNT(*) FROM ({warehouse.FACT_TRANSACTIONS_SQL})\n")

CUSTOMER_TOTALS_EXPORT_SQL = (
    "SELECT name, email, CAST(total_transaction_amount AS VARCHAR) AS total_transaction_amount FROM ("
    + warehouse.CUSTOMER_TOTALS_SQL + ")")

PRIVATE_STAR_SCHEMA_JOB_SQL = """
SELECT customer_id AS customer_key, sha256(name) AS name, sha256(email) AS email,
       sha256(address) AS address, sha256(phone) AS phone
FROM customers
"""

WAREHOUSE_REFRESH_SQL = f"""
SELECT 'raw' AS zone, 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'raw', 'accounts', COUNT(*) FROM accounts
UNION ALL SELECT 'raw', 'transactions', COUNT(*) FROM account_transactions
UNION ALL SELECT 'raw', 'transaction_events', COUNT(*) FROM transaction_events
UNION ALL SELECT 'analytics', table_name, row_count FROM ({REGISTER_STAR_TABLES_SQL})
"""

MERGE_CUSTOMERS_SQL = """
WITH who AS (SELECT customer_id, lower(trim(name, ' ')) AS name, lower(trim(email, ' ')) AS email FROM customers),
persons AS (SELECT name, email, min(customer_id) AS person_key, count(*) AS registrations
            FROM who WHERE name IS NOT NULL AND email IS NOT NULL GROUP BY name, email)
SELECT customer_id, coalesce(person_key, customer_id) AS person_key, coalesce(registrations, 1) AS registrations
FROM who LEFT JOIN persons USING (name, email)
"""
