"""Nearest codes against a comparison with all codes, on made-up codes."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerflow.llm import hamming


def compared(rows, queries, k):
    out = []
    for query_id, query in queries:
        near = sorted((bin((query ^ code) & (1 << 64) - 1).count("1"), i) for i, code in rows if i != query_id)
        out += [(query_id, rank, i, distance) for rank, (distance, i) in enumerate(near[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [40, 250_000])
def test_neighbours_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(hamming, "SHARD_CODES", shard)
    draw = np.random.default_rng(4)
    near = np.int64(12345) ^ (np.int64(1) << draw.integers(0, 64, 60))  # one bit apart: many ties
    far = draw.integers(-(2**63), 2**63 - 1, 200)
    codes = [*near.tolist(), *far.tolist(), *[12345] * 50, -1, 0]  # fifty copies of one code
    rows = list(enumerate(codes))
    table = spark.createDataFrame(rows + rows[:3] + [(None, 5), (7_000, None)], "id long, code long").selectExpr("*", "1 AS query")
    queries = table.filter("id % 7 = 0 AND code IS NOT NULL")
    asked = [r for r in rows if r[0] % 7 == 0]
    for k in (1, 10):
        assert sorted(map(tuple, hamming.nearest_codes(table, queries, k).collect())) == compared(rows, asked, k)
    assert hamming.nearest_codes(table, queries.limit(0)).count() == hamming.nearest_codes(table.limit(0), queries).count() == 0
    few = table.filter("id < 3")
    assert sorted(map(tuple, hamming.nearest_codes(few, few).collect())) == compared(rows[:3], rows[:3], 10)
