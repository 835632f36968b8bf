"""Mixing sources to target weights as a minimum-cost flow.

Documents are summed up by membership pattern, the set of sources that hold them. Patterns send words to the
quotas of their sources; a second copy of a document costs more than its first, so repetition is spread as thinly
as the quotas allow. Each pattern then takes that many words of its documents, chosen by a seeded hash.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import read_table

MAX_COPIES = 2
TOTAL_SHARE = 1.5
WEIGHTS = (3.0, 1.0, 2.0)
BUCKET_DOCS = 256
MAX_BUCKETS = 65_536
WORD = r"[^\x20\x09-\x0D]+"


def quotas(sizes: dict[Hashable, float], weights: dict[Hashable, float], total: float, most: float) -> dict:
    """Share ``total`` by weight; nobody gets over ``most`` times their size, and what is cut goes to the others."""
    target, open_sources = dict.fromkeys(sizes, 0.0), set(sizes)
    while open_sources and total > 0:
        unit = total / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] >= most * sizes[s]}
        for s in full or open_sources:
            target[s] = most * sizes[s] if full else unit * weights[s]
            total -= target[s]
        open_sources -= full or open_sources
    return target


def route(patterns: list[tuple[tuple, float]], target: dict[Hashable, float], copies: int) -> list[float]:
    """Words taken from each pattern (members, size), cheapest repetition first, to fill the targets.

    Every copy level offers each pattern's size once more. Shortest augmenting paths fill the targets from one
    level before the next opens, which is the minimum-cost flow for costs that rise with each copy.
    """
    holders: dict[Hashable, list[int]] = {s: [] for s in target}
    for p, (members, _) in enumerate(patterns):
        for s in set(members):
            holders[s].append(p)
    flow: list[dict[Hashable, float]] = [{} for _ in patterns]
    spare, missing = [0.0] * len(patterns), dict(target)
    least = 1e-9 * (1 + sum(target.values()))
    for _ in range(copies):
        spare = [left + size for left, (_, size) in zip(spare, patterns)]
        for start in target:
            while missing[start] > least:
                reached, waiting, end = {start: None}, deque([start]), None
                while waiting and end is None:
                    source = waiting.popleft()
                    for p in holders[source]:
                        if spare[p] > least:
                            end = (source, p)
                            break
                        for other, words in flow[p].items():
                            if words > least and other not in reached:
                                reached[other] = (source, p)
                                waiting.append(other)
                if end is None:
                    break
                steps, source = [], end[0]
                while reached[source] is not None:
                    steps.append((*reached[source], source))
                    source = reached[source][0]
                words = min(missing[start], spare[end[1]], *(flow[p][gives] for _, p, gives in steps))
                flow[end[1]][end[0]] = flow[end[1]].get(end[0], 0.0) + words
                for takes, p, gives in steps:
                    flow[p][gives] -= words
                    flow[p][takes] = flow[p].get(takes, 0.0) + words
                spare[end[1]] -= words
                missing[start] -= words
    return [sum(f.values()) for f in flow]


def _fill(group: pd.DataFrame) -> pd.DataFrame:
    """Documents in seeded order that still fit into what the pattern has left to take."""
    left, taken = group["left_words"].iloc[0], []
    for size in group.sort_values(["draw", "doc_id"])["size"]:
        taken.append(size <= left)
        left -= size if taken[-1] else 0
    return group.sort_values(["draw", "doc_id"])[["doc_id"]][taken]


class Mix:
    """How often to take each document (doc_id, members, size), given target words by source.

    The sizes are read a few times, so they should be stored. Patterns and sources are few enough for the driver.
    """

    def __init__(self, sizes: DataFrame, target: dict[Hashable, float], copies: int = MAX_COPIES, seed: int = 0):
        spark, self.seed = sizes.sparkSession, seed
        totals = sizes.groupBy("members").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()
        taken = route([(tuple(r.members), float(r.words)) for r in totals], target, copies)
        plan = []
        for r, words in zip(totals, taken):
            full = min(copies, int((words + 0.5) // r.words)) if r.words else 0
            plan.append((r.members, full, 0.0 if full == copies else float(words - full * r.words),
                         max(1, min(MAX_BUCKETS, r.docs // BUCKET_DOCS))))
        fields = "members array<string>, full int, rest double, buckets int"
        self.plan = F.broadcast(spark.createDataFrame(plan, fields))
        dealt = self._dealt(sizes.select("doc_id", "members", "size"), self.plan)
        buckets = dealt.groupBy("members", "bucket").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        before = "sum(words) over (partition by members order by bucket) - words"
        edge = (buckets.selectExpr("members", "bucket", "words", "rest", f"{before} as before")
                .filter("rest > 0 and before <= rest and before + words > rest")
                .selectExpr("members", "bucket as edge", "rest - before as left_words").checkpoint())
        self.edges = F.broadcast(edge)
        self.filled = (dealt.join(self.edges, "members").filter("bucket = edge")
                       .select("members", "doc_id", "size", "draw", "left_words")
                       .groupBy("members").applyInPandas(_fill, "doc_id long").distinct().checkpoint())

    def _dealt(self, rows: DataFrame, plan: DataFrame) -> DataFrame:
        draw = F.pmod(F.xxhash64(F.lit(self.seed), "doc_id"), F.lit(1 << 40))
        return (rows.join(plan, "members").withColumn("draw", draw)
                .withColumn("bucket", F.floor(F.col("draw") * F.col("buckets") / (1 << 40))))

    def copies(self, rows: DataFrame) -> DataFrame:
        """``rows`` (doc_id, members and one more column) with the number of copies to take of each."""
        kept = rows.columns
        picked = self.filled.withColumn("picked", F.lit(1))
        extra = F.when(F.col("bucket") < F.coalesce("edge", "buckets"), F.when(F.col("rest") > 0, 1).otherwise(0))
        return (self._dealt(rows, self.plan).join(self.edges, "members", "left").join(picked, "doc_id", "left")
                .select(*kept, (F.col("full") + F.coalesce(extra, "picked", F.lit(0))).cast("int").alias("copies")))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> dict[str | None, tuple[int, float]]:
    """(size, target words) of each source: 150% of all words, by weights that repeat in name order, nulls last."""
    size = {r.source: r.words for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weights = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    target = quotas(size, weights, TOTAL_SHARE * sum(size.values()), MAX_COPIES)
    return {s: (size[s], target[s]) for s in names}


def mix_documents(docs: DataFrame) -> tuple[DataFrame, Mix, dict]:
    """Stored sizes (doc_id, source, members, size) of documents, their mix by source, and the sources' targets."""
    sizes = docs.select("doc_id", "source", F.array("source").alias("members"), word_count(F.col("text")).alias("size"))
    sizes = sizes.checkpoint()
    targets = source_targets(sizes)
    return sizes, Mix(sizes, {s: t for s, (_, t) in targets.items()}), targets


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document of the corpus, repeats counted.

    Null texts have no words and null sources are a source of their own. Repeated rows share one decision.
    """
    sizes, mix, targets = mix_documents(read_table(spark, data_dir, "documents"))
    by_source = spark.createDataFrame([([s], n, float(t)) for s, (n, t) in targets.items()],
                                      "members array<string>, source_size long, target double")
    taken = mix.copies(sizes.select("doc_id", "members", "source", "size"))
    return taken.join(F.broadcast(by_source), "members").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
