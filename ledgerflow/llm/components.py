"""Connected components of link tables of any size, and the split of hot groups that link finding needs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable from it.

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller ones, are tied
    to its smallest neighbour. Components end as stars around their smallest node after a few rounds, however
    long their chains were. Every round is checkpointed to shared storage, so lost executors cost no restart.
    """
    def stars(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select("b", "a"))
        least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        tied = edges.join(least, "a").filter(F.col("b") > F.col("a") if larger else F.col("b") != F.col("m"))
        tied = tied.select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (tied if larger else tied.union(least.select("a", "m"))).filter("a != b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    seen = None
    while True:
        edges = edges.checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        edges = stars(stars(edges, True), False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def split_groups(rows: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Cut groups of more than ``most`` rows so that any two members still meet in exactly one cell.

    A group is dealt into parts of about ``most`` rows; a cell holds two parts (or one with itself) and adds the
    columns left and right, the numbers of its parts, and part, that of the row. Groups of one row are dropped:
    they hold no pair.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("size")).filter("size > 1")
    parts = F.ceil(F.col("size") / most).cast("int")
    return (rows.join(sizes, key)
            .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), F.col(member)), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other"))
            .drop("size", "other"))


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``n`` rows over the links (a, b)."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    return root


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches cut anew, so that no group (rows with an equal last column) is torn."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        groups = batch.columns[-1].to_numpy()
        changes = np.flatnonzero(np.diff(groups)) + 1
        if len(changes) or held and held[-1].columns[-1][-1].as_py() != groups[0]:
            cut = int(changes[-1]) if len(changes) else 0
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
