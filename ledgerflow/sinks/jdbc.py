"""Appending rows to relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Insert the rows of ``df`` into ``table``; each task writes in batches of ``batch_size``.

    Load parents before children (customers, then accounts, then transactions)
    so that foreign keys are satisfied; :func:`ledgerflow.plans.ingest.relational_append`
    shows the same order with refused rows set aside.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("append").jdbc(url, table, properties=props)
