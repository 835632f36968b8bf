"""Near-duplicate embeddings: sign hashing by random hyperplanes, exact cosine checks, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.components import connected_components, local_roots, split_groups, whole_groups
from ledgerflow.llm.corpus import read_table

LEAST_COSINE = 0.95
# A pair at cosine 0.95 shares all 12 signs of a table with probability 0.28, so 24 tables miss 1 in 2,500 such
# pairs; at cosine 0.98 the chance is below 1 in 10 million.
TABLES = 24
BITS = 12
CELL_ROWS = 4_000


def sign_codes(tables: int, bits: int, seed: int = 0):
    """A column function: for each of ``tables`` tables the signs of ``bits`` random projections as one number."""
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def compute(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
        planes = {}
        for batch in vectors:
            codes = np.zeros((len(batch), tables), np.int64)
            sizes = pc.list_value_length(batch).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, int(size)]).standard_normal((int(size), tables * bits))
                part = batch.take(pa.array(rows)).flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
                signs = (part @ planes[size] > 0).reshape(len(rows), tables, bits)
                codes[rows] = signs @ (1 << np.arange(bits, dtype=np.uint64)).view(np.int64)
            ends = np.arange(0, codes.size + 1, tables, dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel()))

    return compute


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _link_cell(vectors: np.ndarray, codes: np.ndarray, copies: np.ndarray, table: int, parts: np.ndarray,
               across: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector of one cell that no earlier table has found, and the first row of its cluster.

    A cell of two different parts only compares across them: each part has a cell of its own.
    """
    n = len(vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links, a, b = np.zeros(n, np.int64), [], []
    for at in range(0, n, 1024):
        i, j = np.nonzero(unit[at:at + 1024] @ unit.T >= least)
        i += at
        keep = (i != j) & ((parts[i] != parts[j]) | (not across))
        i, j = i[keep], j[keep]
        new = ~(codes[i, :table] == codes[j, :table]).any(1)
        links += np.bincount(i[new], copies[j[new]], n).astype(np.int64)
        roots = local_roots(n, i, j)
        tied = np.flatnonzero(roots != np.arange(n))
        a.append(tied)
        b.append(roots[tied])
    return links, local_roots(n, np.concatenate(a), np.concatenate(b))


def find_links(classes: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """(id, links, root) by table for distinct vectors (id, vector, copies).

    ``links`` counts linked vectors with their copies, each pair in the first table that has it; ``root`` ties the
    vector to its cluster. Nothing is listed pair by pair, so dense clusters stay as small as their rows.
    """
    hashed = classes.withColumn("codes", sign_codes(TABLES, BITS)("vector"))
    rows = hashed.select("id", "vector", "copies", "codes", F.posexplode("codes").alias("table", "code"))
    rows = rows.withColumn("key", F.xxhash64(F.size("vector"), "table", "code")).drop("code")
    cells = split_groups(rows, "key", "id", CELL_ROWS).withColumn("cell", F.xxhash64("key", "left", "right"))
    cells = (cells.withColumn("across", F.col("left") != F.col("right")).drop("key", "left", "right")
             .repartition("cell").sortWithinPartitions("cell")
             .select("id", "copies", "table", "part", "across", "vector", "codes", "cell"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_groups(batches):
            ids, copies, table, part, across = (c.to_numpy() for c in shard.columns[:5])
            vectors, codes = (c.combine_chunks() for c in shard.columns[5:7])
            bounds = np.flatnonzero(np.diff(shard["cell"].to_numpy())) + 1
            for lo, hi in zip([0, *bounds], [*bounds, len(ids)]):
                x, signs = (c.slice(lo, hi - lo).flatten().to_numpy().reshape(hi - lo, -1) for c in (vectors, codes))
                links, roots = _link_cell(x.astype(np.float64), signs, copies[lo:hi], table[lo], part[lo:hi],
                                          across[lo], least)
                tied = np.flatnonzero((links > 0) | (roots != np.arange(hi - lo)))
                if len(tied):
                    own = ids[lo:hi]
                    yield pa.record_batch({"id": own[tied], "links": links[tied], "root": own[roots[tied]]})

    return cells.mapInArrow(verify, "id long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Group vectors (vec_id, embedding) by cosine: vec_id, n_links, component_id, kept.

    n_links counts the other vectors with a cosine of at least ``least``; component_id is the smallest vec_id
    reachable over such links; kept marks that vector. Vectors that are null, zero or hold a null or non-finite
    component link with nothing. Equal vectors are compared once, as one class.
    """
    vectors = vectors.select("vec_id", F.when(usable(F.col("embedding")), F.col("embedding")).alias("vector"))
    classes = (vectors.filter(F.col("vector").isNotNull()).groupBy("vector")
               .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))).checkpoint()
    found = find_links(classes, least).checkpoint()
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (classes.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (vectors.join(classes, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of the corpus."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
