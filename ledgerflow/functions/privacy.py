"""Opt-in privacy steps for personal columns: masking, salted hashing and tokens."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_by_key


def pii_mask(text: Column) -> Column:
    """Mask character by character: uppercase letters X, other letters x, decimal digits n.

    Everything else (spaces, punctuation, @, line breaks) stays, so the length
    in characters is kept. Works on Unicode code points in any script.
    """
    lowered = F.regexp_replace(text, r"[\p{L}&&[^\p{Lu}]]", "x")
    upper = F.regexp_replace(lowered, r"\p{Lu}", "X")
    return F.regexp_replace(upper, r"\p{Nd}", "n")


def pii_hash(text: Column, salt: str = "") -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of salt followed by the value; null stays null.

    Equal values give equal digests, so hashed columns still join and group.
    """
    return F.sha2(F.concat(F.lit(salt), text), 256)


def pii_token(text: Column, column_name: str, secret: str) -> Column:
    """Token for a value of one column: SHA-256 of ``secret|column|value`` in lowercase hex."""
    return F.sha2(F.concat(F.lit(secret), F.lit("|"), F.lit(column_name), F.lit("|"), text), 256)


def apply_to(df: DataFrame, columns, fn) -> DataFrame:
    """Replace each of ``columns`` by ``fn(column, name)``, keeping column order."""
    return df.withColumns({c: fn(F.col(c), c) for c in columns})


def distinct_values(df: DataFrame, columns) -> DataFrame:
    """One row per distinct (column_name, non-null value)."""
    parts = [df.where(F.col(c).isNotNull()).select(F.lit(c).alias("column_name"), F.col(c).alias("value"))
             for c in columns]
    return reduce(DataFrame.unionByName, parts).distinct()


def token_vault(df: DataFrame, columns, secret: str) -> DataFrame:
    """One row per distinct (column_name, non-null value) with its token."""
    pairs = distinct_values(df, columns)
    tokens = reduce(lambda acc, c: acc.when(F.col("column_name") == c, pii_token(F.col("value"), c, secret)),
                    columns[1:], F.when(F.col("column_name") == columns[0],
                                        pii_token(F.col("value"), columns[0], secret)))
    return pairs.select("column_name", "value", tokens.alias("token"))


def detokenize(tokenized: DataFrame, vault: DataFrame, key: str, columns) -> DataFrame:
    """Swap tokens back for clear values through the vault (one join for all columns).

    The tokenized columns are unpivoted to (key, column_name, token), joined to
    the vault once, and pivoted back per key; null tokens stay null.
    """
    long = tokenized.unpivot([key], list(columns), "column_name", "token").withColumn(
        "_vault_key", F.when(F.col("token").isNotNull(), F.concat_ws("|", "column_name", "token")))
    entries = vault.select(F.concat_ws("|", "column_name", "token").alias("_vault_key"), "value")
    clear = join_by_key(long, entries, "_vault_key", "left")
    back = clear.groupBy(key).agg(*[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c)
                                    for c in columns])
    others = [c for c in tokenized.columns if c not in columns]
    return tokenized.select(*others).join(back, key, "left").select(*tokenized.columns)
