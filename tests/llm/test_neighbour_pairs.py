"""Shards and blocks of queries meet without a table of all their pairs."""

import numpy as np

from roadmart.llm import neighbours


def test_every_query_meets_every_shard_without_multiplied_blocks(spark):
    rng = np.random.default_rng(5)
    # Vectors are made up for the test, some of them shorter than the others.
    rows = [(i, rng.normal(size=4 if i % 10 == 0 and i % 50 else 8).tolist()) for i in range(600)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=3, shard=100)
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
    known = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    expected = {}
    for q in range(0, 600, 50):
        near = sorted((-float(known[q] @ v), i) for i, v in known.items() if i != q and len(v) == 8)[:3]
        expected |= {(q, rank): i for rank, (_, i) in enumerate(near, 1)}
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in found.collect()} == expected
