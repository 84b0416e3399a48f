import numpy as np
import pytest
from pyspark.sql import functions as F

from hustings.llm import lattice
from hustings.llm.lattice import link_near_vectors, near_duplicate_vectors, nearest_lattice_point

from ..helpers import sf_dir


def unit(rows):
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def groups(rng, sizes, spread, width=64):
    """Made-up near copies: vectors around one centre per group."""
    centres = unit(rng.normal(size=(len(sizes), width)))
    return np.float32(np.concatenate([unit(c + rng.normal(size=(n, width)) * spread / np.sqrt(width)) for c, n in zip(centres, sizes, strict=True)]))


def plain_links(rows, threshold=0.98):
    """(links by row position, component by row position) from all cosines."""
    usable = [i for i, (_, v, label) in enumerate(rows) if label is not None and v is not None and any(v) and np.isfinite([x if x is not None else np.nan for x in v]).all()]
    units = unit(np.array([rows[i][1] for i in usable], float))
    labels = np.array([rows[i][2] for i in usable])
    near = (units @ units.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(near, True)
    root, ids = None, np.array([rows[i][0] for i in usable])
    new = ids
    while root is None or (new != root).any():
        root, new = new, np.where(near, new, np.iinfo(np.int64).max).min(axis=1)
        new = np.minimum(root, new)
    links, component = np.zeros(len(rows), int), np.array([r[0] for r in rows])
    links[usable], component[usable] = near.sum(axis=1) - 1, root
    return links, component


@pytest.mark.parametrize("crowd", [16, 512])
def test_links_equal_all_cosines(spark, monkeypatch, crowd):
    monkeypatch.setattr(lattice, "_CROWD", crowd)
    rng = np.random.default_rng(1)
    near = groups(rng, [1] * 300 + [2] * 100 + [7] * 20 + [300], 0.12)
    rows = [(int(i), [float(x) for x in v], int(i) % 2 * (int(i) < 500)) for i, v in zip(rng.permutation(len(near)), near, strict=True)]
    copies = [(5000 + i, rows[-1][1], rows[-1][2]) for i in range(200)]
    odd = [(6000, None, 1), (6001, [0.0] * 64, 1), (6002, [float("nan")] * 64, 1), (6003, rows[0][1], None), (6004, [1.0, None], 0), (6005, [], 0)]
    rows += copies + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("copies", F.lit("x"))
    got = {r.vec_id: r for r in link_near_vectors(df).collect()}
    links, component = plain_links(rows)
    assert len(got) == len(rows)
    found = np.array([got[r[0]].n_links for r in rows])
    # None below the threshold counts, and nearly none above it is missed.
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert np.mean([got[r[0]].component_id == c for r, c in zip(rows, component, strict=True)]) >= 0.99


def test_repeated_keys_and_empty_table(spark):
    v = [1.0] + [0.0] * 63
    rows = [(4, v, 1), (4, v, 1), (None, v, 1), (2, [2.0] + [0.0] * 63, 1), (1, v, 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = link_near_vectors(df)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(4, 3, 2), (4, 3, 2), (None, 3, 2), (2, 3, 2), (1, 0, 1)], key=str)
    assert link_near_vectors(df.limit(0)).collect() == []


def test_lattice_points_are_nearest():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 8)) * 3
    points = nearest_lattice_point(x)
    assert (points.sum(axis=1) % 2 == 0).all() and ((points * 2) % 2 == (points[:, :1] * 2) % 2).all()
    away = ((x - points) ** 2).sum(axis=1)
    steps = lattice._root_vectors() / 2
    assert len(steps) == 240 and (steps**2).sum(axis=1).tolist() == [2.0] * 240
    assert (((x[:, None] - points[:, None] - steps) ** 2).sum(axis=2) >= away[:, None] - 1e-9).all()


def test_given_vectors(spark):
    got = near_duplicate_vectors(spark, sf_dir("odd"))
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir('odd')}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    links, _ = plain_links(rows)
    assert sorted(r.n_links for r in got.collect()) == sorted(links)
