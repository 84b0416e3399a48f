"""Approximate profiles stay within their stated error."""

from collections import defaultdict

import pytest

from hustings import schemas
from hustings.plans import engagement_jobs as ej
from hustings.plans import model_jobs as mj
from hustings.plans import post_jobs as pj

from .helpers import sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    source = sf_dir(scale)
    table = ej.feature_table(spark, source).select(*schemas.STAT_COLUMNS).collect()
    n = len(table)
    got = {(r["feature"], r["q"]): r["value"] for r in mj.engagement_quantiles_approx(spark, source).collect()}
    assert len(got) == 42 * 3
    for (feature, q), value in got.items():
        values = sorted(r[feature] for r in table)
        positions = [i for i, v in enumerate(values) if v == value]
        assert positions, (feature, q, value)
        assert min(abs(i - q * n) for i in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_accounts_per_tag_within_tolerance(spark, scale):
    source = sf_dir(scale)
    exact = defaultdict(set)
    for r in pj.explode_hashtags(spark, source).join(
        spark.read.parquet(f"{source}/tweets_archives.parquet").select("archive", "id", "author_id"), ["archive", "id"]
    ).collect():
        if r["tag"] is not None:
            exact[r["tag"]].add(r["author_id"])
    got = {r["tag"]: r["accounts"] for r in pj.distinct_tagged_authors_approx(spark, source).collect()}
    assert set(got) == set(exact)
    within5 = 0
    for tag, accounts in exact.items():
        err = abs(got[tag] - len(accounts)) / len(accounts)
        assert err <= 0.15
        within5 += err <= 0.05
        if len(accounts) == 1:
            assert got[tag] == 1
    assert within5 >= 0.95 * len(exact)
