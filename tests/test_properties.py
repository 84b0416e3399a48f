"""Invariants of the engagement statistics, on generated posts and on the given tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from hustings import schemas
from hustings.operators import engagement as eng
from hustings.operators import loaders
from hustings.plans import engagement_jobs as ej

from .helpers import sf_dir

ACCOUNTS = [1000000000000000001, 1000000000000000002]
FIRST_ROUND = dt.date(2017, 6, 11)
WORDS = ["chômage", "CHÔMAGE", "vélo", "école", "rien", "antichômage", "Vélo!"]

post = st.tuples(
    st.sampled_from(ACCOUNTS),
    st.integers(min_value=-60, max_value=200),
    st.lists(st.sampled_from(WORDS), min_size=0, max_size=3),
    st.integers(min_value=0, max_value=50),
    st.integers(min_value=0, max_value=50),
    st.integers(min_value=0, max_value=5),
)


def _tables(spark, posts):
    c = loaders.load_candidates(spark.createDataFrame([
        (1, "A", "B", "F", "01/01/1980", str(ACCOUNTS[0]), "a", "1", "01/01/2010"),
        (2, "C", "D", "M", "01/01/1980", str(ACCOUNTS[1]), "c", "0", "01/01/2010"),
    ], schemas.RAW_CANDIDATES))
    cy = loaders.load_candidacies(spark.createDataFrame([
        (1, 1, 2017, "P", 75, "075-01", "0", "0", "1"), (2, 1, 2017, "P", 75, "075-01", "0", "0", "1"),
        (3, 2, 2017, "P", 75, "075-01", "1", "0", "0"),
    ], schemas.RAW_CANDIDACIES))
    a = loaders.load_party_aliases(spark.createDataFrame([("P", "Q")], schemas.RAW_ALIASES))
    e = loaders.load_elections(spark.createDataFrame([(2017, "11/06/2017", "Q", "chômage", "vélo", "école")], schemas.RAW_ELECTIONS))
    rows = []
    for author, offset, words, likes, rts, copy in posts:
        when = dt.datetime.combine(FIRST_ROUND - dt.timedelta(days=offset), dt.time(10, 0))
        rows.append(Row(
            archive=f"{author}__u__n__p__2017.json", id=str(100000 + (offset + 100) * 10 + copy), text=" ".join(words),
            created_at=when, attachments=None, author_id=author, context_annotations=None, conversation_id=None,
            entities=None, geo=None, in_reply_to_user_id=None, lang="fr", possibly_sensitive=False,
            public_metrics=Row(retweet_count=rts, reply_count=0, like_count=likes, quote_count=0),
            reply_settings=None, source=None, withheld=None,
        ))
    p = spark.createDataFrame(rows, schemas.ARCHIVED_POSTS) if rows else spark.createDataFrame([], schemas.ARCHIVED_POSTS)
    return c, cy, a, e, p


def _check_invariants(rows):
    for r in rows:
        assert r["nb_tweets_last_week"] <= r["nb_tweets_reserve_period"]
        for n in ("1st", "2nd", "3rd"):
            assert r[f"nb_tweets_{n}_concern"] <= r["nb_tweets_elec_period"]
        for m in ("likes", "retweets"):
            for s in schemas.SCOPES:
                assert 0 <= r[f"avg_{m}_{s}"] <= r[f"max_{m}_{s}"] <= r[f"sum_{m}_{s}"]
                if r[f"nb_tweets_{s}"] == 0:
                    assert r[f"sum_{m}_{s}"] == 0


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(post, min_size=0, max_size=25))
def test_generated_posts_keep_invariants(spark, posts):
    tables = _tables(spark, posts)
    features = eng.engagement_features(*tables).collect()
    assert sorted(r["id_candidat"] for r in features) == [1, 2]
    _check_invariants(features)
    # Copies of a post id count once: the count never exceeds distinct ids.
    ids = {(a, o, c) for a, o, _, _, _, c in posts}
    assert sum(r["nb_tweets_elec_period"] for r in features) <= len(ids)


def test_invariants_on_the_given_tables(spark):
    for scale in ("sf0.01", "odd"):
        source = sf_dir(scale)
        features = ej.engagement_features(spark, source)
        _check_invariants(features.collect())
        assert features.count() == features.select("id_candidat", "annee_election").distinct().count()
        table = ej.feature_table(spark, source)
        assert table.count() == ej.candidacy_profile(spark, source).count()
