"""Posts over time: counters as of a date, posting sessions, hashtags that go together and their reach."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import collection_window, utc_date, utc_midnight
from ..functions.parsing import digits_to_long
from ..functions.text import upper_hashtags
from .collection import landed_posts
from .dimensions import per_election
from .posts import archive_year

COUNTERS = ["like_count", "retweet_count", "reply_count", "quote_count"]
POST_KEY = ["id_twitter", "year", "tweet_id"]


# ------------------------------------------------------- counters as of a date
def known_copies(archived: DataFrame, pages: DataFrame, listing: DataFrame) -> DataFrame:
    """Every copy of a post with the time since when its counters are known.

    That is the fetch of its page, or the last change of its archive file (without a listed
    file: the post's own time), but never before the post was created.
    """
    files = listing.groupBy(F.substring_index("path", "/", -1).alias("archive")).agg(F.max("modification_time").alias("fetched_at"))
    m = F.col("public_metrics")
    stored = archived.select(
        "archive", F.col("author_id").alias("id_twitter"), archive_year().alias("year"), digits_to_long("id").alias("tweet_id"),
        "created_at", *[m.getField(c).alias(c) for c in COUNTERS],
    ).join(files, "archive", "left")
    known = F.coalesce(F.greatest("fetched_at", "created_at"), "created_at", "fetched_at").alias("known_at")
    copies = stored.select(*POST_KEY, known, *COUNTERS).unionByName(landed_posts(pages).select(*POST_KEY, known, *COUNTERS))
    return copies.where(F.col("tweet_id").isNotNull() & F.col("id_twitter").isNotNull())


def counters_before_vote(copies: DataFrame, elections: DataFrame) -> DataFrame:
    """Each post's counters as last known before 00:00:00 UTC of the first round's day; nulls if none were.

    Of copies known since the same time each counter is the largest.  Years without an election are left out.
    """
    votes = per_election(elections.where("annee is not null").select(
        F.col("annee").alias("year"), utc_midnight("date_premier_tour").alias("_vote")
    ))
    early = F.col("known_at") < F.col("_vote")
    # The latest time wins, and among equal times the largest counter.
    last = lambda c: F.max(F.when(early, F.struct("known_at", c)))
    latest = copies.join(votes, "year").groupBy(*POST_KEY).agg(
        F.max(F.when(early, F.col("known_at"))).alias("known_at"), *[last(c).getField(c).alias(c) for c in COUNTERS]
    )
    return latest.select(*POST_KEY, "known_at", *COUNTERS)


# ------------------------------------------------------------------- sessions
def posting_sessions(archived: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each account's posts in sessions, with their number, likes and reposts.

    A post less than ``gap_minutes`` after the account's previous one continues its session.  Sessions
    are first built within each day; the few pieces of an account's days are then joined, so no task
    holds all posts of a busy account.
    """
    m, gap = F.col("public_metrics"), gap_minutes * 60_000_000
    posts = archived.where("author_id is not null and created_at is not null").groupBy(F.col("author_id").alias("id_twitter"), "id").agg(
        F.min("created_at").alias("start"), F.max(m.getField("like_count")).alias("likes"), F.max(m.getField("retweet_count")).alias("retweets")
    )
    pieces = posts.select(
        "id_twitter", utc_date("start").alias("day"), "start", F.col("start").alias("end"), F.lit(1).alias("posts"), "likes", "retweets"
    )
    for group in (["id_twitter", "day"], ["id_twitter"]):
        order = Window.partitionBy(*group).orderBy("start", "end")
        since = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order))
        begins = F.coalesce(since >= gap, F.lit(True)).cast("int")
        numbered = pieces.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        pieces = numbered.groupBy(*group, "_session").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), *[F.sum(c).alias(c) for c in ("posts", "likes", "retweets")]
        )
    return pieces.select("id_twitter", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "posts", "likes", "retweets")


# --------------------------------------------------------------- associations
def hashtag_baskets(archived: DataFrame) -> DataFrame:
    """(id, items): the distinct upper-cased hashtags of each post, over all its copies."""
    tags = archived.select("id", F.explode(upper_hashtags("entities")).alias("tag")).where("tag is not null")
    return tags.groupBy("id").agg(F.collect_set("tag").alias("items"))


def hashtag_associations(baskets: DataFrame, one_in: int = 1000) -> DataFrame:
    """Rules 'posts with these hashtags also carry that one' from all frequent sets of hashtags.

    A set is frequent if at least two baskets, and one in ``one_in`` of all, hold it.
    """
    total = baskets.count()
    least = max(2, -(-total // one_in))
    # Half a basket below the bound, so that rounding can't move it.
    frequent = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(total, 1)), minConfidence=0.0).fit(baskets).freqItemsets
    counted = frequent.select(F.array_sort("items").alias("items"), F.col("freq").alias("posts"))
    rules = counted.where(F.size("items") > 1).select("items", "posts", F.explode("items").alias("consequent")).withColumn(
        "rest", F.array_remove("items", F.col("consequent"))
    )
    # Every part of a frequent set is frequent itself, so its count is known.
    known = lambda name, n: counted.select(F.col("items").alias(name), F.col("posts").alias(n))
    joined = rules.join(known("rest", "_rest"), "rest").withColumn("_one", F.array("consequent")).join(known("_one", "_consequent"), "_one")
    confidence = F.col("posts") / F.col("_rest")
    return joined.select(
        F.array_join("rest", " ").alias("antecedent"), "consequent", "posts", (F.col("posts") / F.lit(total)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("_consequent") / F.lit(total))).alias("lift"),
    )


# ---------------------------------------------------------------------- reach
#: Sketches of this size are nearly exact for few accounts and err by about 1.6 % (one standard error) for many.
SKETCH_SIZE = 12


def daily_reach(archived: DataFrame) -> DataFrame:
    """(day, tag, accounts): one mergeable sketch of the accounts that used a hashtag on a UTC day."""
    uses = archived.where("author_id is not null").select(
        utc_date("created_at").alias("day"), "author_id", F.explode(F.array_distinct(upper_hashtags("entities"))).alias("tag")
    ).where("day is not null and tag is not null")
    return uses.groupBy("day", "tag").agg(F.hll_sketch_agg("author_id", F.lit(SKETCH_SIZE)).alias("accounts"))


def reach_between(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """Approximate number of accounts per span and hashtag; ``spans`` holds (annee, first_day, last_day), both included."""
    days = per_election(spans).join(summaries, F.col("day").between(F.col("first_day"), F.col("last_day")))
    return days.groupBy("annee", "tag").agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts"))


def collection_spans(elections: DataFrame) -> DataFrame:
    """(annee, first_day, last_day) of each election's collection window."""
    start, end = collection_window("date_premier_tour")
    return elections.where("annee is not null").select("annee", utc_date(start).alias("first_day"), utc_date(end).alias("last_day"))
