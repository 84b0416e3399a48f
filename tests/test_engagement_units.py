"""Engagement scopes on small invented rows: boundaries, rounding, topics, zeros."""

import datetime as dt

import pytest
from pyspark.sql import Row

from hustings import schemas
from hustings.operators import engagement as eng
from hustings.operators import loaders


def _raw_tables(spark, posts, elections=None, candidates=None, candidacies=None, aliases=None):
    elections = elections or [(2017, "11/06/2017", "NEW", "chômage", "vélo", "z_z")]
    candidates = candidates or [
        (1, "Zoé", "Testé", "F", "29/02/1980", "1000000000000000001", "ztest", "1", "01/05/2015"),
        (2, "Léo", "Sans", "M", "01/01/1970", None, None, None, None),
        (3, "Ana", "Vide", "F", "02/02/1990", "1000000000000000003", "", "0", "01/01/2018"),
    ]
    candidacies = candidacies or [
        (1, 1, 2017, "OLD", 75, "075-01", "0", "0", "1"),
        (2, 1, 2017, "OLD", 75, "075-01", "0", "0", "1"),
        (3, 2, 2017, "OLD", 75, "075-01", "1", "0", "0"),
        (4, 3, 2017, "OLD", 75, "075-02", "0", "", "0"),
    ]
    aliases = aliases or [("OLD", "NEW")]
    c = loaders.load_candidates(spark.createDataFrame(candidates, schemas.RAW_CANDIDATES))
    cy = loaders.load_candidacies(spark.createDataFrame(candidacies, schemas.RAW_CANDIDACIES))
    a = loaders.load_party_aliases(spark.createDataFrame(aliases, schemas.RAW_ALIASES))
    e = loaders.load_elections(spark.createDataFrame(elections, schemas.RAW_ELECTIONS))
    rows = []
    for i, (author, when, text, rts, likes) in enumerate(posts):
        rows.append(Row(
            archive=f"{author}__x__n__p__2017.json", id=str(9000 + i), text=text, created_at=when,
            attachments=None, author_id=author, context_annotations=None, conversation_id=None, entities=None,
            geo=None, in_reply_to_user_id=None, lang="fr", possibly_sensitive=False,
            public_metrics=Row(retweet_count=rts, reply_count=0, like_count=likes, quote_count=0),
            reply_settings="everyone", source=None, withheld=None,
        ))
    p = spark.createDataFrame(rows, schemas.ARCHIVED_POSTS)
    return c, cy, a, e, p


def _ts(month, day, hour=12):
    return dt.datetime(2017, month, day, hour, 0, 0)


ACC = 1000000000000000001

# Posts written month-day:retweets/likes, made up after a worked example:
# 17 posts of one account in 2017, first round on 11 June.
WORKED = [
    (6, 9, 10, 0), (6, 9, 6, 0), (6, 9, 21, 0), (6, 8, 18, 0), (6, 4, 12, 0), (5, 31, 21, 0), (5, 30, 7, 0),
    (5, 30, 17, 0), (5, 30, 16, 0), (5, 28, 9, 0), (5, 26, 0, 1), (5, 26, 0, 0), (5, 25, 3, 0), (5, 25, 7, 0),
    (4, 24, 26, 0), (4, 22, 1, 0), (4, 20, 2, 0),
]


def test_worked_example_scopes_and_half_up_rounding(spark):
    posts = [(ACC, _ts(m, d), "texte", rts, likes) for m, d, rts, likes in WORKED]
    features = eng.engagement_features(*_raw_tables(spark, posts))
    row = features.where("id_candidat = 1").first().asDict()
    assert (row["nb_tweets_elec_period"], row["sum_likes_elec_period"], row["max_likes_elec_period"], row["avg_likes_elec_period"]) == (17, 1, 1, 0)
    assert (row["sum_retweets_elec_period"], row["max_retweets_elec_period"], row["avg_retweets_elec_period"]) == (176, 26, 10)
    assert row["nb_tweets_reserve_period"] == 14
    # 147 / 14 = 10.5 rounds up to 11.
    assert (row["sum_retweets_reserve_period"], row["max_retweets_reserve_period"], row["avg_retweets_reserve_period"]) == (147, 21, 11)
    # 06-04 is exactly seven days before the vote and counts.
    assert (row["nb_tweets_last_week"], row["sum_retweets_last_week"], row["max_retweets_last_week"], row["avg_retweets_last_week"]) == (5, 67, 21, 13)


def test_boundaries_of_the_trailing_windows(spark):
    first = dt.date(2017, 6, 11)
    offsets = [22, 21, 8, 7, 0, -1]
    posts = [(ACC, dt.datetime.combine(first - dt.timedelta(days=o), dt.time(23, 30)), "t", 1, 1) for o in offsets]
    row = eng.engagement_features(*_raw_tables(spark, posts)).where("id_candidat = 1").first()
    assert (row["nb_tweets_reserve_period"], row["nb_tweets_last_week"], row["nb_tweets_elec_period"]) == (4, 2, 6)


def test_january_election_windows_cross_new_year(spark):
    elections = [(2015, "05/01/2015", "NEW", "eau", None, None)]
    candidacies = [(1, 1, 2015, "OLD", 75, "075-01", "0", "0", "1")]
    posts = [(ACC, dt.datetime(2014, 12, 30, 10, 0), "eau", 3, 2)]
    row = eng.engagement_features(*_raw_tables(spark, posts, elections=elections, candidacies=candidacies)).first()
    assert (row["nb_tweets_reserve_period"], row["nb_tweets_last_week"]) == (1, 1)
    assert (row["nb_tweets_elec_period"], row["nb_tweets_1st_concern"]) == (0, 0)


def test_concern_matching_is_case_insensitive_accent_sensitive_with_wildcards(spark):
    texts = ["Le CHÔMAGE baisse", "chomage sans accent", "antichômage", "zxz", "zz"]
    posts = [(ACC, _ts(5, 1), t, 0, 0) for t in texts]
    row = eng.engagement_features(*_raw_tables(spark, posts)).where("id_candidat = 1").first()
    assert row["nb_tweets_1st_concern"] == 2
    assert row["nb_tweets_2nd_concern"] == 0
    # 'z_z' matches any one character between two z.
    assert row["nb_tweets_3rd_concern"] == 1


def test_no_account_and_repeated_candidacies(spark):
    posts = [(ACC, _ts(6, 9), "t", 5, 5), (ACC, _ts(6, 9), "t", 5, 5)]
    c, cy, a, e, p = _raw_tables(spark, posts)
    features = eng.engagement_features(c, cy, a, e, p)
    rows = {r["id_candidat"]: r for r in features.collect()}
    assert rows[2]["nb_tweets_elec_period"] == 0 and rows[2]["id_twitter"] is None
    assert all(rows[2][n] == 0 for n in schemas.STAT_COLUMNS)
    assert rows[3]["nb_tweets_elec_period"] == 0
    table = eng.feature_table(c, cy, a, e, p)
    cand1 = table.where("id_candidat = 1").collect()
    # Two candidacy rows, one shared set of statistics, never summed twice.
    assert len(cand1) == 2
    assert {r["nb_tweets_elec_period"] for r in cand1} == {2}
    assert table.where("id_candidat = 1").first()["parti_vainqueur_presidentielles"] == 1


def test_copies_of_a_post_count_once_with_maximal_counters(spark):
    posts = [(ACC, _ts(6, 9), "t", 5, 1), (ACC, _ts(6, 9), "t", 7, 3)]
    c, cy, a, e, p = _raw_tables(spark, posts)
    p = p.withColumn("id", p["id"].substr(1, 0)).selectExpr("*", "'42' AS id2").drop("id").withColumnRenamed("id2", "id")
    p = p.select(*schemas.ARCHIVED_POSTS.fieldNames())
    row = eng.engagement_features(c, cy, a, e, p).where("id_candidat = 1").first()
    assert row["nb_tweets_elec_period"] == 1
    assert (row["sum_retweets_elec_period"], row["sum_likes_elec_period"]) == (7, 3)


@pytest.mark.parametrize("with_posts", [True, False])
def test_no_column_is_null(spark, with_posts):
    posts = [(ACC, _ts(6, 9), "t", 1, 1)] if with_posts else [(ACC, dt.datetime(2010, 1, 1), "t", 1, 1)]
    table = eng.feature_table(*_raw_tables(spark, posts))
    for n in schemas.STAT_COLUMNS:
        assert table.where(f"`{n}` IS NULL").count() == 0
