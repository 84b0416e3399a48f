"""Sessions, hashtag rules and reach, and people in official lists, against plain Python."""

import datetime as dt
import itertools
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from hustings.operators import activity as act
from hustings.plans import stream_jobs as sj
from hustings.plans import inputs

from .helpers import sf_dir

START = dt.datetime(2021, 12, 31, 22, 0, tzinfo=dt.timezone.utc)
POSTS = "id string, author_id long, created_at timestamp, public_metrics struct<like_count:int,retweet_count:int>"


def test_sessions_at_the_gap_and_over_new_year(spark):
    # Minutes after the start: exactly 30 apart begins anew, less continues, also over midnight and for a whole day.
    minutes = [0, 29, 59, 88, 117, 146] + [1000 + 20 * i for i in range(100)]
    rows = [(str(i), 1, START + dt.timedelta(minutes=m), (1, 2)) for i, m in enumerate(minutes)]
    rows += rows[:3] + [("0", 1, START + dt.timedelta(minutes=500), (5, 0)), ("x", 2, START, (0, 0)), ("y", None, START, (9, 9))]
    got = act.posting_sessions(spark.createDataFrame(rows, POSTS)).collect()
    span = lambda a, b: (START + dt.timedelta(minutes=a), START + dt.timedelta(minutes=b))
    utc = lambda t: t.astimezone(dt.timezone.utc)
    assert {(r.id_twitter, utc(r.session_start), utc(r.session_end), r.posts, r.likes, r.retweets) for r in got} == {
        (1, *span(0, 29), 2, 6, 4), (1, *span(59, 146), 4, 4, 8), (1, *span(1000, 2980), 100, 100, 200), (2, START, START, 1, 0, 0),
    }


@pytest.mark.parametrize("one_in", [1000, 5])
def test_associations_equal_all_subsets(spark, one_in):
    texts = ["A B C", "A B C", "A B", "B C", "A É", "A É", "Z", "Z Y", "B", "A"] * 2 + ["Q R"]
    baskets = [set(t.split()) for t in texts]
    df = spark.createDataFrame([(str(i), sorted(b)) for i, b in enumerate(baskets)], "id string, items array<string>")
    count = Counter(frozenset(s) for b in baskets for n in range(1, len(b) + 1) for s in itertools.combinations(b, n))
    frequent = {s: n for s, n in count.items() if n >= 2 and n * one_in >= len(baskets)}
    want = {}
    for s, n in frequent.items():
        for one in s if len(s) > 1 else ():
            confidence = n / count[s - {one}]
            want[" ".join(sorted(s - {one})), one] = (n, n / 21, confidence, confidence / (count[frozenset([one])] / 21))
    got = {(r.antecedent, r.consequent): tuple(r)[2:] for r in act.hashtag_associations(df, one_in).collect()}
    assert got.keys() == want.keys() and len(want) > 1
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert act.hashtag_associations(df.limit(0)).count() == 0


def test_plan_is_current_after_every_batch_and_a_restart(spark, tmp_path):
    """Pages land in three files; each batch's plan equals one computed from all posts so far."""
    folder, state = sf_dir("sf0.001"), str(tmp_path / "state")
    source = str(tmp_path / "source")
    for name in ("candidats", "affiliation_elections", "contexte_elections", "tweets_archives"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    pages = spark.read.parquet(f"{folder}/pages_api.parquet").withColumn("_part", F.pmod(F.hash("id_twitter", "page", "fetched_at"), F.lit(3)))
    seen, plans = [], []
    for part in range(3):
        pages.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{source}/pages_api.parquet")
        got = sj.stream_collection_plan(spark, source, state, lambda i: seen.append(sj.current_collection_plan(spark, source, state).count()))
        once = sj.stream_collection_plan(spark, source, str(tmp_path / f"once{part}"))
        plans.append(sorted(map(tuple, got.collect())))
        assert plans[-1] == sorted(map(tuple, once.collect()))
    assert len(seen) == 3 and plans[0] != plans[2]
    marks = spark.read.parquet(f"{state}/marks").groupBy("v", "id_twitter", "year").count()
    assert marks.where("count > 1").count() == 0
