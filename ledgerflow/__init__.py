"""ledgerflow: a Spark-native warehouse and payment-stream toolkit for a small bank.

Batch side: copy relational tables and event documents into a raw zone, build a
Parquet star schema (customers, accounts, dates, transactions) and answer analyst
queries and data-quality checks over it.

Stream side: decode JSON payment messages, set bad ones aside with a reason, tier
each payment by amount, stamp it and keep the latest item per transaction id in a
keyed table that survives restarts and replays.

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function; paths and parameters are arguments.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
