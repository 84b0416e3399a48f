"""Physical plan shape of the engagement job: one post scan, no Expand, no nested loops, no Python."""

from hustings.plans import engagement_jobs as ej

from .helpers import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_plan(spark):
    plan = _plan(ej.feature_table(spark, sf_dir("sf0.001")))
    assert plan.count("tweets_archives.parquet") == 1
    for bad in ("Expand", "BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_post_scan_prunes_columns(spark):
    df = ej.engagement_features(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    scan = [line for line in plan.splitlines() if "tweets_archives" in line or "Relation" in line]
    assert scan
    executed = _plan(df)
    assert "context_annotations" not in executed and "attachments" not in executed


def test_post_rows_shuffle_on_post_id_not_on_account_alone(spark):
    import re

    plan = _plan(ej.engagement_features(spark, sf_dir("sf0.001")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    post_keys = [e for e in exchanges if "tweet_id" in e]
    # Copies are merged on (account, year, post id): a very active account spreads over all partitions.
    assert post_keys and all("author_id" in e and "annee" in e for e in post_keys)
    # The only shuffle keyed by the account is the one after partial aggregation per (account, year).
    assert not any(e.split(",")[0].strip().startswith("author_id") and "annee" not in e for e in exchanges)
