"""Privacy variants of the customer dimension (all opt-in)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import privacy
from ledgerflow.operators import star
from ledgerflow.operators.quality import orphans
from ledgerflow.schemas import PII_COLUMNS
from ledgerflow.session import work_dir
from ledgerflow.sinks import files
from ledgerflow.sources.tables import RawTables


def _dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_customers(RawTables(spark, data_dir).customers)


def masked_customers(dim: DataFrame) -> DataFrame:
    return privacy.apply_to(dim, PII_COLUMNS, lambda c, _: privacy.pii_mask(c))


def hashed_customers(dim: DataFrame, salt: str = "") -> DataFrame:
    return privacy.apply_to(dim, PII_COLUMNS, lambda c, _: privacy.pii_hash(c, salt))


def tokenized_customers(dim: DataFrame, secret: str) -> DataFrame:
    return privacy.apply_to(dim, PII_COLUMNS, lambda c, name: privacy.pii_token(c, name, secret))


def pii_mask_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with personal columns masked, written in place of the clear one."""
    out = work_dir(spark, "pii_mask_customers") + "/dim_customers"
    masked_customers(_dim(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def pii_hash_customers(spark: SparkSession, data_dir: str, salt: str = "") -> DataFrame:
    """Customer dimension with personal columns replaced by salted SHA-256 digests."""
    return hashed_customers(_dim(spark, data_dir), salt)


def pii_tokenize_customers(spark: SparkSession, data_dir: str, secret: str = "") -> DataFrame:
    """Tokenized customer dimension; the vault is written alongside as its own table."""
    dim = _dim(spark, data_dir)
    root = work_dir(spark, "pii_tokenize_customers")
    privacy.token_vault(dim, list(PII_COLUMNS), secret).write.mode("overwrite").parquet(root + "/token_vault")
    tokenized_customers(dim, secret).write.mode("overwrite").parquet(root + "/dim_customers")
    return spark.read.parquet(root + "/dim_customers")


def pii_token_vault(spark: SparkSession, data_dir: str, secret: str = "") -> DataFrame:
    """The token vault: one row per distinct personal value and column."""
    return privacy.token_vault(_dim(spark, data_dir), list(PII_COLUMNS), secret)


def pii_detokenize(spark: SparkSession, data_dir: str, secret: str = "") -> DataFrame:
    """Clear customer values restored from the tokenized dimension through the vault."""
    dim = _dim(spark, data_dir)
    vault = privacy.token_vault(dim, list(PII_COLUMNS), secret)
    return privacy.detokenize(tokenized_customers(dim, secret), vault, "customer_key", PII_COLUMNS)


def erase_personal_data(spark: SparkSession, ids: DataFrame, raw_path: str, dim_path: str, vault_path: str) -> None:
    """Erase the personal data of customers (``ids``: customer_id) from three standing tables.

    In the raw copy and in the dimension their rows and keys stay, so the books still balance. A vault entry goes if no
    remaining customer has its value in its column. Unknown ids are ignored, and erasing again changes nothing, so a
    run that stopped half way is completed by running it again.
    """
    erased = ids.select("customer_id").dropna().distinct().withColumn("_erased", F.lit(True))
    for path, key in ((raw_path, "customer_id"), (dim_path, "customer_key")):
        rows = spark.read.parquet(path)
        marked = rows.join(erased.withColumnRenamed("customer_id", key), key, "left")
        files.rewrite(marked.select([F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PII_COLUMNS else c
                                     for c in rows.columns]), path)
    left = privacy.distinct_values(spark.read.parquet(raw_path), PII_COLUMNS)
    files.rewrite(spark.read.parquet(vault_path).join(left, ["column_name", "value"], "left_semi"), vault_path)


def erase_customers(spark: SparkSession, data_dir: str, ids: DataFrame | None = None, out_dir: str | None = None,
                    secret: str = "") -> DataFrame:
    """Copy customers, their dimension and the token vault, and erase customers from all three; the dimension after.

    Without ``ids`` (customer_id) those go who own no account.
    """
    raw, out = RawTables(spark, data_dir), out_dir or work_dir(spark, "erase_customers")
    paths = files.write_tables({"customers": raw.customers, "dim_customers": _dim(spark, data_dir),
                                "token_vault": pii_token_vault(spark, data_dir, secret)}, out)
    if ids is None:
        ids = orphans(raw.customers, raw.accounts, "customer_id", "customer_id")
    erase_personal_data(spark, ids, *paths.values())
    return spark.read.parquet(paths["dim_customers"])


ERASE_CUSTOMERS_SQL = """
SELECT customer_id AS customer_key, CASE WHEN owns THEN name END AS name, CASE WHEN owns THEN email END AS email,
       CASE WHEN owns THEN address END AS address, CASE WHEN owns THEN phone END AS phone
FROM (SELECT *, customer_id IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL) AS owns FROM customers)
"""

PII_HASH_CUSTOMERS_SQL = """
SELECT customer_id AS customer_key, sha256('' || name) AS name, sha256('' || email) AS email,
       sha256('' || address) AS address, sha256('' || phone) AS phone
FROM customers
"""

PII_TOKEN_VAULT_SQL = """
SELECT column_name, value, sha256('|' || column_name || '|' || value) AS token FROM (
  SELECT DISTINCT 'name' AS column_name, name AS value FROM customers WHERE name IS NOT NULL
  UNION SELECT DISTINCT 'email', email FROM customers WHERE email IS NOT NULL
  UNION SELECT DISTINCT 'address', address FROM customers WHERE address IS NOT NULL
  UNION SELECT DISTINCT 'phone', phone FROM customers WHERE phone IS NOT NULL)
"""

PII_TOKENIZE_CUSTOMERS_SQL = """
SELECT customer_id AS customer_key, sha256('|name|' || name) AS name, sha256('|email|' || email) AS email,
       sha256('|address|' || address) AS address, sha256('|phone|' || phone) AS phone
FROM customers
"""

PII_DETOKENIZE_SQL = """
SELECT customer_id AS customer_key, name, email, address, phone FROM customers
"""

PII_MASK_CUSTOMERS_SQL = r"""
SELECT customer_id AS customer_key,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(name, '\p{Lu}', chr(1), 'g'),
    '\p{L}', 'x', 'g'), chr(1), 'X', 'g'), '\p{Nd}', 'n', 'g') AS name,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(email, '\p{Lu}', chr(1), 'g'),
    '\p{L}', 'x', 'g'), chr(1), 'X', 'g'), '\p{Nd}', 'n', 'g') AS email,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(address, '\p{Lu}', chr(1), 'g'),
    '\p{L}', 'x', 'g'), chr(1), 'X', 'g'), '\p{Nd}', 'n', 'g') AS address,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(phone, '\p{Lu}', chr(1), 'g'),
    '\p{L}', 'x', 'g'), chr(1), 'X', 'g'), '\p{Nd}', 'n', 'g') AS phone
FROM customers
"""
