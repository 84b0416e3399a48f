"""Hashtags, punctuation and the post table on invented posts."""

import datetime as dt

from pyspark.sql import Row

from hustings import schemas
from hustings.operators import posts as ops


def _rows(spark, items):
    rows = []
    for i, (pid, text, tags, likes) in enumerate(items):
        entities = None if tags is None else Row(hashtags=[Row(start=0, end=1, tag=t) for t in tags], mentions=None, urls=None, annotations=None)
        rows.append(Row(
            archive=f"1__u__n__p__2017.json", id=pid, text=text, created_at=dt.datetime(2017, 6, 1, 23, 30), attachments=None,
            author_id=1, context_annotations=None, conversation_id=None, entities=entities, geo=None,
            in_reply_to_user_id=None, lang="fr", possibly_sensitive=None,
            public_metrics=Row(retweet_count=1, reply_count=2, like_count=likes, quote_count=3), reply_settings="everyone",
            source=None, withheld=None,
        ))
    return spark.createDataFrame(rows, schemas.ARCHIVED_POSTS)


def test_tags_upper_cased_and_empty_when_absent(spark):
    df = _rows(spark, [("1", "a", ["Vote", "vote", "Santé"], 0), ("2", "b", None, 0), ("3", "c", [], 0)])
    tags = {r["id"]: r["tags"] for r in ops.extract_hashtags(df).collect()}
    assert tags == {"1": ["VOTE", "VOTE", "SANTÉ"], "2": [], "3": []}
    dictionary = sorted(tuple(r) for r in ops.tag_dictionary(df).collect())
    assert dictionary == [(1, "SANTÉ"), (2, "VOTE")]
    bridge = sorted(tuple(r) for r in ops.post_tag_bridge(df, ops.tag_dictionary(df)).collect())
    assert bridge == [(1, 1), (1, 2)]


def test_strip_punctuation_keeps_accents_and_typography(spark):
    # Made-up text mixing ASCII punctuation with accents, typographic marks and emoji.
    text = "  L’école… «bien» ! 100% #Vote @ami: ça-va? 😀\n"
    out = ops.strip_punctuation(_rows(spark, [("1", text, None, 0)])).first()["clean_text"]
    assert out == "  L’école… «bien»  100 Vote ami çava 😀\n"
    again = ops.strip_punctuation(_rows(spark, [("1", out, None, 0)])).first()["clean_text"]
    assert again == out


def test_post_table_keeps_one_row_per_id_with_max_counters(spark):
    df = _rows(spark, [("10", "x", ["A"], 1), ("10", "x", ["A"], 5), ("11", "y", None, 2), ("1.2E+18", "z", None, 0)])
    posts = {r["tweet_id"]: r for r in ops.normalize_posts(df).collect()}
    assert set(posts) == {10, 11}
    assert posts[10]["like_counts"] == 5 and posts[10]["tags"] == ["A"]
    assert posts[10]["publication_date"] == dt.date(2017, 6, 1)
    assert posts[11]["tags"] == [] and posts[11]["label"] is None


def test_project_raw_posts_keeps_text_id_and_utc_time(spark):
    df = _rows(spark, [("123", "a", ["X"], 1)]).drop("archive")
    out = ops.project_raw_posts(df).first()
    assert out["id"] == "123" and out["created_at"] == "2017-06-01 23:30:00+00:00"
    assert out["entities"]["hashtags"][0]["tag"] == "X"


def test_conform_columns(spark):
    from pyspark.sql import types as T

    from hustings.operators.relational import conform_columns

    df = spark.createDataFrame([(1, "x", 9)], "a int, b string, extra int")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("bb", T.StringType()), T.StructField("c", T.DoubleType())])
    out = conform_columns(df, schema, {"b": "bb"})
    assert out.columns == ["a", "bb", "c"] and tuple(out.first()) == (1, "x", None)
    assert out.schema["a"].dataType == T.LongType()
