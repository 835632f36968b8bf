"""File sinks: Parquet overwrite, quoted CSV exports, JSON documents and lines."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import work_dir


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace the table at ``path``; a rerun on the same input leaves the same table."""
    df.write.mode("overwrite").parquet(path)


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Overwrite independent tables under ``out_dir``; returns their paths.

    They are submitted together, which lets small dimension jobs run beside the fact job instead of after it.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in tables}
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for done in [pool.submit(parquet_overwrite, df, paths[name]) for name, df in tables.items()]:
            done.result()
    return paths


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder and all it holds. Callers pass only folders that they made themselves."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def rewrite(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` by rows that may be read from it; no earlier file is left.

    The rows are staged in the work folder first. Should the run stop while it replaces the table, they are still there.
    """
    spark = df.sparkSession
    staged = work_dir(spark, "rewrite")
    df.write.parquet(staged)
    parquet_overwrite(spark.read.parquet(staged), path)
    remove_folder(spark, staged)


def _csv_field(c: Column) -> Column:
    """One CSV field: non-null values in double quotes with inner quotes doubled, null empty."""
    return F.when(c.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(c.cast("string"), F.lit('"'), F.lit('""')), F.lit('"')))


_DIRECTIONS = {
    "asc": F.asc_nulls_first, "asc_nulls_last": F.asc_nulls_last,
    "desc": F.desc_nulls_last, "desc_nulls_first": F.desc_nulls_first,
}


def csv_export(df: DataFrame, path: str, order: list[tuple[str, str]] | None = None,
               columns: list[str] | None = None) -> None:
    """Write ``df`` as UTF-8 CSV: an unquoted header line, then every non-null field quoted.

    ``order`` lists (column, direction) pairs, direction one of ``asc`` (nulls
    first), ``asc_nulls_last``, ``desc`` (nulls last) or ``desc_nulls_first``.
    Rows keep that order across the output: a range-partitioned sort writes part
    files in key order, so no single task has to hold the whole result. Every
    part begins with the header, as CSV readers expect of each file. ``columns``
    picks the exported columns (default: all); order keys need not be exported.
    """
    cols = columns or df.columns
    header = ",".join(cols)
    order = order or []
    keys = [F.col(c).alias(f"_k{i}") for i, (c, _) in enumerate(order)]
    lines = df.select(F.concat_ws(",", *[_csv_field(F.col(c)) for c in cols]).alias("line"), *keys)
    if order:
        lines = lines.orderBy(*[_DIRECTIONS[d](f"_k{i}") for i, (_, d) in enumerate(order)])
    # The low 33 bits of the increasing id count the rows of one partition, that is, of one part file.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    line = F.when(first, F.concat(F.lit(header + "\n"), F.col("line"))).otherwise(F.col("line"))
    lines.select(line.alias("line")).write.mode("overwrite").text(path)
    if df.sparkSession.read.text(path).isEmpty():
        df.sparkSession.createDataFrame([(header,)], "line string").write.mode("overwrite").text(path)


# Stands in for a quoted empty field while reading, so that it stays apart from
# an unquoted empty field (null).
_QUOTED_EMPTY = "\u0000"


def read_csv_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export of ``columns`` back as text: a quoted empty field is "", an empty field is null."""
    raw = (spark.read.schema(", ".join(f"`{c}` string" for c in columns)).option("header", True)
           .option("multiLine", True).option("escape", '"').option("emptyValue", _QUOTED_EMPTY).csv(path))
    return raw.select(*[F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns])


def json_lines(df: DataFrame, json_col: str, path: str) -> None:
    """Write one JSON object per line from a column that already holds JSON text."""
    df.select(F.col(json_col).alias("value")).write.mode("overwrite").text(path)


def document_append(df: DataFrame, path: str) -> None:
    """Append rows as JSON documents, nested structs as nested objects, nulls kept."""
    df.write.mode("append").option("ignoreNullFields", "false").json(path)


def read_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a JSON document folder with a declared schema."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
