"""Post-level operators over archived rows: flattening, hashtags, post and tag tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import utc_date
from ..functions.parsing import digits_to_long
from ..functions.text import strip_ascii_punctuation, upper_hashtags
from .relational import consecutive_ids, insert_ignore


def archive_year(archive: str = "archive"):
    """Election year of an archive file name: its last '__' segment before '.json'."""
    last = F.substring_index(F.col(archive), "__", -1)
    return F.regexp_replace(last, r"\.json$", "").try_cast("int")


def flatten_metrics(archived: DataFrame) -> DataFrame:
    """The four public counters of each archived row, lifted out of ``public_metrics``."""
    m = F.col("public_metrics")
    return archived.select(
        "archive", "id",
        m.getField("retweet_count").alias("retweet_count"),
        m.getField("reply_count").alias("reply_count"),
        m.getField("like_count").alias("like_count"),
        m.getField("quote_count").alias("quote_count"),
    )


def strip_punctuation(archived: DataFrame) -> DataFrame:
    """Each row's text without the 32 ASCII punctuation characters."""
    return archived.select("archive", "id", strip_ascii_punctuation("text").alias("clean_text"))


def extract_hashtags(archived: DataFrame) -> DataFrame:
    """Each row's upper-cased hashtags, in order, repeats kept; [] when none."""
    return archived.select("archive", "id", upper_hashtags("entities").alias("tags"))


def explode_hashtags(archived: DataFrame) -> DataFrame:
    """One row per hashtag occurrence."""
    return archived.select("archive", "id", F.explode(upper_hashtags("entities")).alias("tag"))


def _post_columns(rows: DataFrame, scored: bool = False) -> DataFrame:
    m = F.col("public_metrics")
    label = F.col("label") if scored else F.lit(None).cast("string")
    polarity = F.col("polarity").cast("double") if scored else F.lit(None).cast("double")
    return rows.select(
        digits_to_long("id").alias("tweet_id"),
        F.col("author_id"),
        utc_date("created_at").alias("publication_date"),
        m.getField("like_count").alias("like_counts"),
        m.getField("reply_count").alias("reply_counts"),
        m.getField("retweet_count").alias("retweet_counts"),
        m.getField("quote_count").alias("quote_counts"),
        F.col("reply_settings"),
        F.col("possibly_sensitive"),
        label.alias("label"),
        polarity.alias("polarity"),
        F.col("text").alias("content"),
        upper_hashtags("entities").alias("tags"),
    )


def normalize_posts(archived: DataFrame) -> DataFrame:
    """The post table: one row per post id, counters maximal over its copies.

    Rows whose id is not a 64-bit number cannot be keyed and are left out
    (the integrity checks report them).  Other fields come from one copy,
    chosen deterministically, so reruns give identical tables.
    """
    rows = _post_columns(archived).where(F.col("tweet_id").isNotNull())
    payload = F.struct("author_id", "publication_date", "reply_settings", "possibly_sensitive", "content", "tags")
    agg = rows.groupBy("tweet_id").agg(
        F.max("like_counts").alias("like_counts"),
        F.max("reply_counts").alias("reply_counts"),
        F.max("retweet_counts").alias("retweet_counts"),
        F.max("quote_counts").alias("quote_counts"),
        F.min(payload).alias("_p"),
    )
    return agg.select(
        "tweet_id",
        F.col("_p.author_id").alias("author_id"),
        F.col("_p.publication_date").alias("publication_date"),
        "like_counts", "reply_counts", "retweet_counts", "quote_counts",
        F.col("_p.reply_settings").alias("reply_settings"),
        F.col("_p.possibly_sensitive").alias("possibly_sensitive"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("double").alias("polarity"),
        F.col("_p.content").alias("content"),
        F.col("_p.tags").alias("tags"),
    )


def normalize_scored_posts(rows: DataFrame) -> DataFrame:
    """The older loader's flat rows: repeats kept, label and polarity carried, punctuation stripped."""
    if "label" not in rows.columns:
        rows = rows.withColumn("label", F.lit(None).cast("string"))
    if "polarity" not in rows.columns:
        rows = rows.withColumn("polarity", F.lit(None).cast("double"))
    flat = _post_columns(rows, scored=True)
    return flat.select(
        *[strip_ascii_punctuation("content").alias("content") if c == "content" else F.col(c)
          for c in schemas.POST_TABLE_COLUMNS if c != "tags"]
    )


def distinct_tags(archived: DataFrame) -> DataFrame:
    """Distinct upper-cased hashtags of archived rows (column ``tag``)."""
    return archived.select(F.explode(upper_hashtags("entities")).alias("tag")).where(F.col("tag").isNotNull()).distinct()


def tag_dictionary(archived: DataFrame) -> DataFrame:
    """Each distinct upper-cased hashtag with its rank in code point order, from 1."""
    return consecutive_ids(distinct_tags(archived), ["tag"], "tag_id").select("tag_id", "tag")


def post_tag_pairs(archived: DataFrame) -> DataFrame:
    """Distinct (tweet_id, tag) over all rows; a tag repeated in a post or its copies counts once."""
    return (
        archived.select(digits_to_long("id").alias("tweet_id"), F.explode(upper_hashtags("entities")).alias("tag"))
        .where(F.col("tweet_id").isNotNull() & F.col("tag").isNotNull())
        .distinct()
    )


def post_tag_bridge(archived: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(tweet_id, tag_id) links through the tag dictionary."""
    return post_tag_pairs(archived).join(dictionary, "tag", "inner").select("tweet_id", "tag_id")


def page_posts(pages: DataFrame) -> DataFrame:
    """Post elements of landed pages, with the page's account, year, number and fetch time."""
    return pages.select("id_twitter", "year", "page", "fetched_at", F.explode("data").alias("p")).select(
        "id_twitter", "year", "page", "fetched_at", "p.*"
    )


def insert_ignore_tags(dictionary: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored tags keep their ids; tags first seen in landed pages get n+1, n+2, ... in code point order."""
    incoming = distinct_tags(page_posts(pages))
    stored = dictionary.select("tag_id", "tag", F.lit("stored").alias("origin"))
    new = incoming.join(stored.select("tag"), "tag", "left_anti")
    top = dictionary.agg(F.coalesce(F.max("tag_id"), F.lit(0)).alias("n")).first()["n"]
    added = consecutive_ids(new, ["tag"], "tag_id", start=int(top) + 1).select(
        "tag_id", "tag", F.lit("added").alias("origin")
    )
    return insert_ignore(stored, added, ["tag"])


def hashtag_daily_trends(archived: DataFrame) -> DataFrame:
    """Per tag and UTC day: distinct posts carrying it and distinct accounts among them."""
    rows = archived.select(
        F.explode(upper_hashtags("entities")).alias("tag"),
        utc_date("created_at").alias("day"),
        digits_to_long("id").alias("tweet_id"),
        "author_id",
    ).where(F.col("tag").isNotNull() & F.col("tweet_id").isNotNull())
    per_post = rows.groupBy("tag", "day", "tweet_id").agg(F.min("author_id").alias("author_id"))
    return per_post.groupBy("tag", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("author_id").alias("accounts")
    )


def top_hashtags_per_election(archived: DataFrame, k: int = 10) -> DataFrame:
    """The k tags carried by the most distinct posts in each election year's archives."""
    rows = archived.select(
        archive_year("archive").alias("annee"),
        F.explode(upper_hashtags("entities")).alias("tag"),
        digits_to_long("id").alias("tweet_id"),
    ).where(F.col("tag").isNotNull() & F.col("tweet_id").isNotNull() & F.col("annee").isNotNull())
    counts = rows.distinct().groupBy("annee", "tag").agg(F.count(F.lit(1)).alias("posts"))
    # A row_number() <= k filter lets the optimizer insert a partial group
    # limit before the shuffle: each task forwards at most k rows per year,
    # so the ranking window sees a bounded number of rows per year.
    w = Window.partitionBy("annee").orderBy(F.desc("posts"), F.asc("tag"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("annee", F.col("rank").cast("int").alias("rank"), "tag", "posts")


def distinct_tagged_authors_approx(archived: DataFrame, sketch_size: int = 14) -> DataFrame:
    """Estimated distinct accounts per tag, within about 1 % (one standard error) at the default size.

    Sketches grow with what they hold, so the many tags with few accounts stay small.
    """
    rows = archived.select(F.explode(upper_hashtags("entities")).alias("tag"), "author_id").where(
        F.col("tag").isNotNull()
    )
    return rows.groupBy("tag").agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", F.lit(sketch_size))).alias("accounts"))


def candidate_posts_tags(candidates: DataFrame, archived: DataFrame) -> DataFrame:
    """Candidates, their account's posts and each post's distinct tags, keeping the gaps.

    One row per (candidate, post, tag); a post without tags gives a null tag
    and a candidate without account or posts a null post.  The rows that do
    match come from an inner join (so a hot account can be split by adaptive
    execution); candidates without a match are added by an anti join, and
    candidates without an account never enter a join.
    """
    per_post = (
        archived.select("author_id", digits_to_long("id").alias("tweet_id"), upper_hashtags("entities").alias("tags"))
        .where(F.col("tweet_id").isNotNull() & F.col("author_id").isNotNull())
        .groupBy("author_id", "tweet_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("tags"))).alias("tags"))
        .select("author_id", "tweet_id", F.explode_outer("tags").alias("tag"))
    )
    accounts = candidates.where(F.col("id_twitter").isNotNull()).select("id", "id_twitter")
    matched = accounts.join(per_post, accounts["id_twitter"] == per_post["author_id"], "inner").select(
        "id", "id_twitter", "tweet_id", "tag"
    )
    # Taken from two columns of the archive, so the posts are grouped only once.
    authors = archived.where(digits_to_long("id").isNotNull()).select(F.col("author_id").alias("id_twitter")).distinct()
    silent = accounts.join(authors, "id_twitter", "left_anti")
    no_account = candidates.where(F.col("id_twitter").isNull()).select("id", "id_twitter")
    gaps = silent.select("id", "id_twitter").unionByName(no_account).select(
        "id", "id_twitter", F.lit(None).cast("bigint").alias("tweet_id"), F.lit(None).cast("string").alias("tag")
    )
    return matched.unionByName(gaps)


def project_raw_posts(raw: DataFrame) -> DataFrame:
    """API post objects in the archive layout: the stored fields, with id and time as text.

    The API returns ``id`` as text already and ``created_at`` as an instant;
    the archive keeps the id as text and the time as ISO text with its UTC
    offset, so archives written from it read back with the post schema.
    """
    fields = [f.name for f in schemas.POST.fields]
    cols = []
    for name in fields:
        if name == "id":
            cols.append(F.col("id").cast("string").alias("id"))
        elif name == "created_at":
            utc = F.to_utc_timestamp(F.col("created_at"), F.current_timezone())
            cols.append(F.date_format(utc, "yyyy-MM-dd HH:mm:ss'+00:00'").alias("created_at"))
        elif name in raw.columns:
            cols.append(F.col(name))
    return raw.select(*cols)
