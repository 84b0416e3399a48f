"""Attention among candidates: scores on the graph of who replies to and mentions whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import digits_to_long
from ..session import run_dir
from .collection import collection_windows
from .posts import archive_year

#: The share of attention that follows replies and mentions; the rest spreads evenly.
FOLLOWED = 0.85
#: Rounds per written table, and the error that a score may keep, relative to the smallest one.
ROUNDS = 8
TOLERANCE = 1e-10


def mention_links(archived: DataFrame, elections: DataFrame, accounts: DataFrame) -> DataFrame:
    """(annee, source, target, posts): distinct posts of one account that reply to or mention another.

    ``accounts`` (annee, id_twitter) are those that count.  Posts come from archives of the
    election year and lie in its collection window.
    """
    mentioned = F.transform(F.coalesce("entities.mentions", F.array()), lambda m: digits_to_long(m["id"]))
    posts = archived.select(
        archive_year("archive").alias("annee"), "created_at", "id", F.col("author_id").alias("source"),
        F.array_distinct(F.array_append(mentioned, F.col("in_reply_to_user_id"))).alias("targets"),
    ).join(collection_windows(elections), "annee").where(F.col("created_at").between(F.col("window_start"), F.col("window_end")))
    pairs = posts.select("annee", "id", "source", F.explode("targets").alias("target")).where(F.col("source") != F.col("target"))
    for end in ("source", "target"):
        pairs = pairs.join(accounts.withColumnRenamed("id_twitter", end), ["annee", end], "left_semi")
    return pairs.select("annee", "source", "target", "id").distinct().groupBy("annee", "source", "target").agg(F.count(F.lit(1)).alias("posts"))


def attention_scores(links: DataFrame, accounts: DataFrame, followed: float = FOLLOWED, tolerance: float = TOLERANCE) -> DataFrame:
    """(annee, id_twitter, noticed_by, score) of every account; scores of a year add up to 1.

    An account passes the followed share of its score on to those it notices, by number of posts.
    The rest, and all that silent accounts hold, spreads evenly.  What spreads evenly is the same for
    each account, so scores are proportional to ``x = 1 + followed * (what x passes on)``, which is
    iterated until it stands still and then scaled.
    """
    spark = accounts.sparkSession
    path = run_dir(spark, "attention")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    links = written(links, "links")
    totals = links.groupBy("annee", "source").agg(F.sum("posts").alias("total"))
    # Only accounts that notice someone pass anything on, and only noticed ones ever differ from 1.
    shares = written(
        links.join(totals, ["annee", "source"]).select("annee", "source", "target", (followed * F.col("posts") / F.col("total")).alias("share")),
        "shares",
    )
    passed = shares.groupBy("annee", F.col("target").alias("source")).agg(F.sum("share").alias("extra"))
    rounds, left = 0, float("inf")
    while left > tolerance:
        for _ in range(ROUNDS):
            before = passed
            given = shares.join(before, ["annee", "source"], "left")
            passed = given.groupBy("annee", F.col("target").alias("source")).agg(
                F.sum(F.col("share") * (1 + F.coalesce("extra", F.lit(0.0)))).alias("extra")
            )
        last = before.withColumnRenamed("extra", "last")
        passed = written(passed.join(last, ["annee", "source"]), f"scores-{rounds}")
        # Every round passes on the followed share at most, so this bounds the sum of all later changes.
        change = (passed.agg(F.sum(F.abs(F.col("extra") - F.col("last")))).first()[0] or 0.0) * followed / (1 - followed)
        # Once rounding keeps the changes from shrinking, more rounds gain nothing.
        left = change if change < left else 0.0
        passed, rounds = passed.drop("last"), rounds + 1
    noticed = links.groupBy("annee", "target").agg(F.count(F.lit(1)).alias("noticed_by"))
    found = noticed.join(passed.withColumnRenamed("source", "target"), ["annee", "target"]).withColumnRenamed("target", "id_twitter")
    known = accounts.join(found, ["annee", "id_twitter"], "left").withColumn("x", 1 + F.coalesce("extra", F.lit(0.0)))
    sums = known.groupBy("annee").agg(F.sum("x").alias("sum"))
    # One row per election.
    return known.join(F.broadcast(sums), "annee").select(
        "annee", "id_twitter", F.coalesce("noticed_by", F.lit(0)).cast("bigint").alias("noticed_by"), (F.col("x") / F.col("sum")).alias("score")
    )
