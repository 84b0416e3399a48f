import math

import numpy as np
from pyspark.sql import functions as F

from hustings.llm import vectors
from hustings.llm.vectors import top_inner_products, whole_vectors


def test_matches_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 300)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(1)
    rows = {i: [float(np.float32(x)) for x in rng.normal(size=8) * 0.2] for i in range(900)}
    rows |= {i: rows[7] for i in range(900, 1400)}
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (None, rows[1]), (7, rows[7])]
    df = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    whole = whole_vectors(df)
    got = top_inner_products(whole.where("vec_id % 20 = 0"), whole, 20).collect()
    ints = {i: [math.floor(64 * x) for x in v] for i, v in rows.items()}
    want = set()
    for q in (i for i in ints if i % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:20]
        want |= {(q, r, i, -s) for r, (s, i) in enumerate(scored, 1)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == want and len(got) == len(want)
    assert top_inner_products(whole.limit(0), whole.limit(0)).count() == 0
    assert top_inner_products(whole.limit(3), whole.limit(3)).count() <= 6


def test_no_row_carries_a_whole_block(spark, monkeypatch):
    """Blocks meet shards vector by vector; rows that hold thousands of vectors outgrow memory."""
    monkeypatch.setattr(vectors, "SHARD_ROWS", 20)
    kept, staged = [], vectors.staged
    monkeypatch.setattr(vectors, "staged", lambda df, name: kept.append(df.dtypes) or staged(df, name))
    df = spark.range(60).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("double")).alias("embedding"))
    got = top_inner_products(df.where("vec_id = 3"), df, 2).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank)] == [(1, 59, 177), (2, 58, 174)]
    assert kept and all(kind in ("bigint", "double", "array<double>") for table in kept for _, kind in table)
