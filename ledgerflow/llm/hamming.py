"""Exact nearest neighbours of binary codes by incremental multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import read_table
from ledgerflow.llm.embeddings import sign_codes, usable

CODE_BITS = 64
SEGMENTS = 4
NEIGHBOURS = 10
QUERY_EVERY = 50
SHARD_CODES = 250_000
QUERY_STEP = 64  # queries searched at once; bounds memory where radii grow large


class SegmentIndex:
    """Codes under each of their segments; searched in growing radii around the segments of a query."""

    def __init__(self, codes: np.ndarray, segments: int = SEGMENTS):
        self.codes, self.segments, self.width = codes, segments, CODE_BITS // segments
        values = np.arange(1 << self.width)
        self.flips = [values[np.bitwise_count(values) == r] for r in range(self.width + 1)]
        self.tables = []
        for n in range(segments):
            own = self.segment(codes, n)
            order = np.argsort(own, kind="stable")
            self.tables.append((order, np.searchsorted(own[order], np.arange(len(values) + 1))))

    def segment(self, codes: np.ndarray, n: int) -> np.ndarray:
        return (codes >> np.uint64(n * self.width) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, code, distance) of the ``k`` codes nearest to each query, by index; ties go to the earlier code.

        Round r looks up the segments that differ from the query's in exactly r bits. After it, every code at a distance
        below segments * (r + 1) was met, so a query ends once its k-th distance is below that.
        """
        found = np.zeros((3, 0), np.int64)
        waiting = np.arange(len(queries))
        for radius, flips in enumerate(self.flips):
            for n, (order, starts) in enumerate(self.tables):
                values = self.segment(queries[waiting], n)[:, None] ^ flips
                first, count = starts[values].ravel(), (starts[values + 1] - starts[values]).ravel()
                codes = order[np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)]
                asking = np.repeat(np.repeat(waiting, len(flips)), count)
                distance = np.bitwise_count(queries[asking] ^ self.codes[codes]).astype(np.int64)
                found = self._keep(np.hstack([found, np.stack([asking, codes, distance])]), k)
            sure = np.bincount(found[0][found[2] < self.segments * (radius + 1)], minlength=len(queries))
            waiting = waiting[sure[waiting] < min(k, len(self.codes))]
            if not len(waiting):
                break
        return tuple(found)

    @staticmethod
    def _keep(found: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` nearest distinct codes of each query."""
        found = found[:, np.lexsort(found[[1, 2, 0]])]
        found = found[:, (np.diff(found[:2], axis=1, prepend=-1) != 0).any(0)]
        starts = np.searchsorted(found[0], found[0])
        return found[:, np.arange(found.shape[1]) - starts < k]


def search_shards(classes: DataFrame, queries: DataFrame, k: int, segments: int) -> DataFrame:
    """(query, code, distance): the ``k`` nearest distinct codes of each query in every shard of the index.

    ``classes`` holds (code, first), the smallest id of each code, ``queries`` distinct codes (query). An index is built
    for each shard of about ``SHARD_CODES`` codes and every query visits all shards. Few shards are copied for several
    blocks of queries, so that all cores take part.
    """
    cores = classes.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-classes.count() // SHARD_CODES))
    blocks = max(1, 2 * cores // shards)

    def part(code: Column, parts: int) -> Column:
        return F.pmod(F.xxhash64(F.lit("part"), code), F.lit(parts))

    def spread(own: Column, parts: int) -> Column:
        return F.explode(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda other: own + other)).alias("cell")

    entries = classes.select("code", "first", F.lit(False).alias("asks"), spread(part(F.col("code"), shards) * blocks, blocks))
    asked = queries.select(F.col("query").alias("code"), F.lit(None).cast("long"), F.lit(True), F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)), lambda n: n * blocks + part(F.col("query"), blocks))))
    cells = (entries.union(asked).repartition(shards * blocks, "cell")
             .sortWithinPartitions("cell", "asks", "first").select("code", "asks", "cell"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index, cell = [], None, None
        for batch in batches:
            codes, asks, cells = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cuts = np.flatnonzero(np.diff(cells * 2 + asks)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(codes)]):
                if lo == hi:
                    continue
                own = codes[lo:hi].view(np.uint64)
                if not asks[lo]:
                    held, index, cell = (held if cells[lo] == cell and index is None else []) + [own], None, cells[lo]
                    continue
                if cells[lo] != cell:
                    continue  # no code of the index lies in this cell
                index = index or SegmentIndex(np.concatenate(held), segments)
                for at in range(0, len(own), QUERY_STEP):
                    some = own[at:at + QUERY_STEP]
                    query, code, distance = index.nearest(some, k)
                    yield pa.record_batch({"query": some[query].view(np.int64), "code": index.codes[code].view(np.int64),
                                           "distance": distance.astype(np.int32)})

    return cells.mapInArrow(search, "query long, code long, distance int")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, segments: int = SEGMENTS) -> DataFrame:
    """The ``k`` codes (id, code) nearest to each query (id, code): query_id, rank, id, distance.

    Ties go to the smaller id and a row is never its own neighbour. Equal codes are one entry with their k + 1 smallest
    ids, which is all that any query can need. With fewer than ``k`` other rows all of them are returned; rows without
    id or code, and an empty table, give nothing.
    """
    in_code = Window.partitionBy("code").orderBy("id")
    classes = (codes.select("id", "code").dropna().distinct()
               .withColumn("n", F.row_number().over(in_code)).filter(F.col("n") <= k + 1)
               .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))).checkpoint()
    asked = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).dropna().distinct()
    met = search_shards(classes.select("code", F.col("ids")[0].alias("first")), asked.select("query").distinct(), k + 1,
                        segments).join(classes, "code")
    nearest = Window.partitionBy("query").orderBy("distance", F.col("ids")[0])
    best = met.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1)
    by_query = Window.partitionBy("query_id").orderBy("distance", "id")
    return (asked.join(best.select("query", "distance", "ids"), "query")
            .select("query_id", "distance", F.explode("ids").alias("id")).filter("id != query_id")
            .withColumn("rank", F.row_number().over(by_query)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "distance"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours by sign code of every fiftieth embedding, among all embeddings.

    Vectors without a direction (null, zero, or with a null or non-finite component) have no code.
    """
    vectors = read_table(spark, data_dir, "embeddings").filter(usable(F.col("embedding")))
    codes = vectors.select(F.col("vec_id").alias("id"), sign_codes(1, CODE_BITS)("embedding")[0].alias("code"))
    codes = codes.checkpoint()
    return nearest_codes(codes, codes.filter(F.col("id") % QUERY_EVERY == 0))
