import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from hustings.llm.codebooks import encode_vectors, nearest_entries, vector_codes

from ..helpers import sf_dir


def plain_codes(rows):
    """Codes by comparing every part with every entry; rows are (id, vector, label)."""
    rows = sorted(((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows), key=lambda r: r[:2])
    width = len(rows[0][1]) // 8
    cut = lambda v: [tuple(v[p * width : (p + 1) * width]) for p in range(8)]
    books = [[cut(v)[p] for _, v, _ in rows[:16]] for p in range(8)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    pick = lambda p, part: min((apart(part, e), i) for i, e in enumerate(books[p]))
    for _ in range(6):
        won = [[[] for _ in books[p]] for p in range(8)]
        for _, v, _ in rows:
            for p, part in enumerate(cut(v)):
                won[p][pick(p, part)[1]].append(part)
        books = [
            [tuple(sum(c) // len(w) for c in zip(*w, strict=True)) if w else books[p][i] for i, w in enumerate(won[p])]
            for p in range(8)
        ]
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    found = [(i, label, [pick(p, part) for p, part in enumerate(cut(v))]) for i, v, label in rows]
    total = {}
    for _, label, picks in found:
        total[label] = total.get(label, 0) + sum(d for d, _ in picks)
    return sorted((i, "".join(f"{e:02x}" for _, e in p), sum(d for d, _ in p), total[label], digest) for i, label, p in found)


def test_codes_equal_plain_search(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(np.float32(x)) for x in rng.normal(size=16) * 0.3] for _ in range(500)]
    rows = [(i, v, i % 4 if i % 5 else None) for i, v in enumerate(vectors)]
    # Equal vectors among the first entries, a hot vector, and a repeated id.
    rows += [(-2, vectors[9], 1), (-1, vectors[9], 1), (7, vectors[3], 2), *[(1000 + i, vectors[20], 3) for i in range(300)]]
    odd = [(3000, None, 1), (3001, [0.1] * 15 + [None], 1), (3002, [float("nan")] * 16, 1), (3003, [float("-inf")] * 16, 1)]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int").withColumn("code", F.lit("x"))
    assert sorted(map(tuple, encode_vectors(df).collect())) == plain_codes(rows)
    assert sorted(map(tuple, encode_vectors(df.where("vec_id < 4")).collect())) == plain_codes([r for r in rows if r[0] < 4])
    assert encode_vectors(df.limit(0)).collect() == []


def test_short_and_huge_vectors_are_coded(spark):
    df = spark.createDataFrame([(1, [1.0], 1), (2, [], None), (3, [3e38, 1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int")
    assert {r.vec_id: r.error for r in encode_vectors(df).collect()} == {1: 0, 2: 0, 3: 0}


def test_rings_find_the_nearest_entry_from_any_start():
    rng = np.random.default_rng(4)
    for _ in range(50):
        points, book = rng.integers(-6, 7, (200, 2)), rng.integers(-6, 7, (16, 2))
        apart = ((points[:, None] - book) ** 2).sum(axis=2)
        entry, best = nearest_entries(points, rng.integers(0, 16, 200), book)
        assert (entry == apart.argmin(axis=1)).all() and (best == apart.min(axis=1)).all()


def test_given_vectors(spark):
    folder = sf_dir("odd")
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding is not None]
    rows = [(r.vec_id, r.embedding, r.label) for r in rows if all(x is not None and math.isfinite(x) for x in r.embedding)]
    got = vector_codes(spark, folder)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == plain_codes(rows)
