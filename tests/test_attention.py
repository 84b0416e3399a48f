"""Attention scores against a dense solution of the same equations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hustings.operators.attention import attention_scores
from hustings.plans.engagement_jobs import candidate_attention_rank
from hustings.plans import collection_jobs as cj
from hustings.plans import inputs

from .helpers import sf_dir


def dense_scores(nodes, links):
    """Solve s = 0.15/N + 0.85 * (what others pass on + what silent ones spread evenly)."""
    n, place = len(nodes), {v: i for i, v in enumerate(nodes)}
    w = np.zeros((n, n))
    for (u, v), posts in links.items():
        w[place[u], place[v]] = posts
    total = w.sum(axis=1, keepdims=True)
    moves = np.where(total > 0, w / np.where(total > 0, total, 1), 1 / n)
    s = np.linalg.solve(np.eye(n) - 0.85 * moves.T, np.full(n, 0.15 / n))
    return dict(zip(nodes, s, strict=True)), dict(zip(nodes, (w > 0).sum(axis=0), strict=True))


def test_scores_equal_dense_solution(spark):
    rng = np.random.default_rng(1)
    links, nodes = {}, {2017: list(range(60)), 2022: [1, 2, 3, 4], 2024: [9]}
    links[2017] = {(int(u), int(v)): int(rng.integers(1, 9)) for u, v in rng.integers(0, 50, (150, 2)) if u != v}
    # Two accounts that only notice each other pass scores on for longest.
    links[2017] |= {(55, 56): 3, (56, 55): 1}
    links[2022], links[2024] = {(1, 2): 1, (2, 1): 7, (3, 1): 2}, {}
    rows = [(y, u, v, p) for y, by in links.items() for (u, v), p in by.items()]
    got = attention_scores(
        spark.createDataFrame(rows, "annee int, source long, target long, posts long"),
        spark.createDataFrame([(y, v) for y, vs in nodes.items() for v in vs], "annee int, id_twitter long"),
    ).collect()
    assert len(got) == 65
    for year in nodes:
        scores, noticed = dense_scores(nodes[year], links[year])
        for r in (r for r in got if r.annee == year):
            assert r.score == pytest.approx(scores[r.id_twitter], rel=1e-8)
            assert r.noticed_by == noticed[r.id_twitter]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_tables_equal_plain_links(spark, scale):
    folder = sf_dir(scale)
    nodes = {}
    for r in cj.collection_roster(spark, folder).collect():
        nodes.setdefault(r.annee, set()).add(r.id_twitter)
    kept = cj.filter_collection_window(spark, folder).distinct()
    posts = inputs.archived(spark, folder).join(kept, ["archive", "id", "created_at"]).select(
        "archive", "id", "author_id", "in_reply_to_user_id", F.col("entities.mentions.id").alias("mentions")
    ).collect()
    seen = {year: {} for year in nodes}
    for p in posts:
        year = int(p.archive.removesuffix(".json").split("__")[-1])
        around = nodes.get(year, set())
        for v in {p.in_reply_to_user_id, *(int(m) for m in p.mentions or [] if m and m.isdigit())} & around - {p.author_id}:
            if p.author_id in around:
                seen[year].setdefault((p.author_id, v), set()).add(p.id)
    got = candidate_attention_rank(spark, folder)
    assert got.columns == ["annee", "id_twitter", "noticed_by", "score"]
    got = {(r.annee, r.id_twitter): r for r in got.collect()}
    assert len(got) == sum(map(len, nodes.values())) and any(seen.values())
    for year, around in nodes.items():
        scores, noticed = dense_scores(sorted(around), {k: len(v) for k, v in seen[year].items()})
        assert sum(got[year, v].score for v in around) == pytest.approx(1)
        for v in around:
            assert got[year, v].score == pytest.approx(scores[v], rel=1e-8) and got[year, v].noticed_by == noticed[v]
