"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

Fingerprints that differ in few bits agree on some of their segments, so documents are grouped by pairs of
equal segments. Each group is a shard with its own BK-tree, whose children are keyed by their Hamming distance
to the parent; a search follows only the edges that the triangle inequality allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrays import byte_slices
from ledgerflow.llm.components import connected_components, local_roots, split_groups, whole_groups
from ledgerflow.llm.corpus import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
TREE_ROWS = 20_000
NAMELESS = 1 << 62
SEARCH_STEP = 4_000_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is 1 if it is set in over half of the hashes of its word shingles.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles count each time. A text with fewer
    words is one shingle; one without words has the fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    first = np.concatenate([[0], ends[:len(last) - 1]])
    bits, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(last), 1 << 16):
        spans = zip(first[at:at + (1 << 16)].tolist(), (last[at:at + (1 << 16)] - 1).tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(last)).tobytes(), "big")


def fingerprint_of(shingle_words: int = SHINGLE_WORDS):
    """A column function: the SimHash of a text as a signed 64-bit number; null texts count as empty."""
    @F.arrow_udf(T.LongType())
    def compute(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            prints = [fingerprint(t, shingle_words) for part in byte_slices(batch) for t in part.to_pylist()]
            yield pa.array(np.array(prints, np.uint64).view(np.int64))

    return compute


class BKForest:
    """BK-trees over groups of distinct codes, built and searched level by level for all groups at once."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        """``groups`` numbers each code's tree; equal numbers must be adjacent."""
        self.codes = codes
        first = np.flatnonzero(np.diff(groups, prepend=-1))
        self.root = first[np.cumsum(np.diff(groups, prepend=-1) != 0) - 1]
        edges, children = [], []
        items = np.setdiff1d(np.arange(len(codes)), first)
        nodes = self.root[items]
        while len(items):
            edge = nodes * 65 + np.bitwise_count(codes[items] ^ codes[nodes])
            order = np.argsort(edge, kind="stable")
            items, edge = items[order], edge[order]
            new = np.diff(edge, prepend=-1) != 0
            edges.append(edge[new])
            children.append(items[new])
            nodes = items[new][np.cumsum(new) - 1][~new]
            items = items[~new]
        edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        order = np.argsort(edges)
        self.edges = edges[order]
        self.children = np.concatenate(children)[order] if children else np.zeros(0, np.int64)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, other) for codes of the query's tree that differ in at most ``radius`` bits."""
        found, nodes = [], self.root[queries]
        while len(queries):
            distance = np.bitwise_count(self.codes[queries] ^ self.codes[nodes]).astype(np.int64)
            near = (distance <= radius) & (queries != nodes)
            found.append(np.stack([queries[near], nodes[near]]))
            low = np.searchsorted(self.edges, nodes * 65 + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.edges, nodes * 65 + np.minimum(distance + radius, 64), side="right") - low
            queries = np.repeat(queries, count)
            nodes = self.children[np.arange(len(queries)) + np.repeat(low - np.cumsum(count) + count, count)]
        return tuple(np.concatenate(found, 1)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def link_codes(codes: np.ndarray, groups: np.ndarray, radius: int) -> np.ndarray:
    """For each code the index of the first code of its cluster, where close codes of one group are linked.

    Numeric neighbours are linked first. Members of a group's largest cluster then need no search of their own:
    whoever else is close to one of them finds it.
    """
    n = len(codes)
    order = np.lexsort((codes, groups))
    a, b = order[:-1], order[1:]
    close = (groups[a] == groups[b]) & (np.bitwise_count(codes[a] ^ codes[b]) <= radius)
    roots = local_roots(n, a[close], b[close])
    sizes = np.bincount(roots, minlength=n)
    by_group = np.lexsort((-sizes, groups))
    largest = by_group[np.flatnonzero(np.diff(groups[by_group], prepend=-1))]
    searching = np.flatnonzero(roots != largest[np.cumsum(np.diff(groups, prepend=-1) != 0) - 1])
    forest = BKForest(codes, groups)
    work = np.cumsum(np.bincount(forest.root, minlength=n)[forest.root[searching]])
    links = [np.stack([np.arange(n), roots])]
    at = 0
    while at < len(searching):
        stop = max(at + 1, int(np.searchsorted(work, (work[at - 1] if at else 0) + SEARCH_STEP, side="right")))
        hits = np.stack(forest.within(searching[at:stop], radius))
        links.append(np.unique(np.sort(roots[hits], axis=0), axis=1))
        at = stop
    return local_roots(n, *np.concatenate(links, 1))


def find_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all codes (id, code) that differ in at most ``max_bits`` bits.

    Not every close pair is listed, but every one is connected. Codes must be distinct.
    """
    blocks = max_bits + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    segments = [F.shiftrightunsigned("code", lo).bitwiseAND((1 << (hi - lo)) - 1) for lo, hi in zip(cuts, cuts[1:])]
    keys = F.array(*[F.xxhash64(F.lit(n), a, b) for n, (a, b) in enumerate(combinations(segments, 2))])
    shards = split_groups(prints.select("id", "code", F.explode(keys).alias("key")), "key", "id", TREE_ROWS)
    shards = (shards.repartition("key", "left", "right").sortWithinPartitions("key", "left", "right")
              .select("id", "code", F.xxhash64("key", "left", "right").alias("tree")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_groups(batches):
            ids, codes, trees = (c.to_numpy() for c in shard.columns)
            roots = link_codes(codes.view(np.uint64), np.cumsum(np.diff(trees, prepend=trees[0]) != 0), max_bits)
            tied = np.flatnonzero(roots != np.arange(len(ids)))
            yield pa.record_batch({"a": ids[tied], "b": ids[roots[tied]]})

    return shards.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints differ in few bits: doc_id, code, component_id.

    component_id is the smallest doc_id reachable over such links, a document's own where there is none. Null and
    empty texts share the fingerprint zero and are linked like any other. Equal fingerprints are searched once.
    Documents without a doc_id are grouped too; a group of only such documents gets a number from 2^62 on, so ids
    must be smaller.
    """
    prints = docs.select("doc_id", fingerprint_of(shingle_words)("text").alias("code")).checkpoint()
    # Codes that share this number differ in two bits at most, so they belong to one group anyway.
    nameless = F.col("code").bitwiseAND(NAMELESS - 1).bitwiseOR(NAMELESS)
    classes = prints.groupBy("code").agg(F.min("doc_id").alias("id")).withColumn("id", F.coalesce("id", nameless))
    components = connected_components(find_links(classes, max_bits)).withColumnRenamed("node", "id")
    classes = (classes.join(components, "id", "left")
               .select("code", F.coalesce("component", "id").alias("component_id")))
    return prints.join(classes, "code").select("doc_id", "code", "component_id")


def hex_code(code: Column) -> Column:
    return F.lower(F.lpad(F.hex(code), 16, "0"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", hex_code(F.col("code")).alias("fingerprint"), "component_id")
