"""Jobs over the archived posts: post table, hashtags, text exports, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import posts as ops
from ..session import run_dir
from ..sources import archives
from ..sources.tables import table_exists
from . import inputs


def post_table(spark: SparkSession, source: str) -> DataFrame:
    """The flat post table, one row per post id, computed lazily."""
    return ops.normalize_posts(inputs.archived(spark, source))


def write_post_table(posts: DataFrame, path: str) -> None:
    """Write the post table as parquet partitioned by publication year.

    Rows are rebalanced by year: adaptive execution splits a year's rows into
    tasks of the advisory size, so a large year is written by many tasks and
    each task writes few files.
    """
    (
        posts.withColumn("publication_year", F.year("publication_date"))
        .hint("rebalance", "publication_year")
        .sortWithinPartitions("publication_year", "tweet_id")
        .write.mode("overwrite")
        .partitionBy("publication_year")
        .parquet(path)
    )


def read_post_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*schemas.POST_TABLE_COLUMNS)


def load_posts(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Flatten and deduplicate archived posts, store the post table, return what was stored."""
    output = output or run_dir(spark, "posts")
    write_post_table(post_table(spark, source), output)
    return read_post_table(spark, output)


def flatten_metrics(spark: SparkSession, source: str) -> DataFrame:
    """The four public counters of every archived row."""
    return ops.flatten_metrics(inputs.archived(spark, source))


def strip_punctuation(spark: SparkSession, source: str) -> DataFrame:
    """Archived texts without ASCII punctuation."""
    return ops.strip_punctuation(inputs.archived(spark, source))


def normalize_scored_posts(spark: SparkSession, source: str) -> DataFrame:
    """The older loader's flat rows with sentiment fields and punctuation stripped."""
    return ops.normalize_scored_posts(inputs.archived(spark, source))


def extract_hashtags(spark: SparkSession, source: str) -> DataFrame:
    """Each archived row's upper-cased hashtags."""
    return ops.extract_hashtags(inputs.archived(spark, source))


def explode_hashtags(spark: SparkSession, source: str) -> DataFrame:
    """One row per hashtag occurrence."""
    return ops.explode_hashtags(inputs.archived(spark, source))


def build_tag_dictionary(spark: SparkSession, source: str) -> DataFrame:
    """Distinct upper-cased hashtags with dense ids in code point order."""
    return ops.tag_dictionary(inputs.archived(spark, source))


def build_post_tag_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Links from each post to the ids of its distinct hashtags."""
    archived = inputs.archived(spark, source)
    return ops.post_tag_bridge(archived, ops.tag_dictionary(archived))


def candidate_posts_tags(spark: SparkSession, source: str) -> DataFrame:
    """Candidates with their posts and hashtags, gaps kept."""
    return ops.candidate_posts_tags(inputs.candidates(spark, source), inputs.archived(spark, source))


def hashtag_daily_trends(spark: SparkSession, source: str) -> DataFrame:
    """Daily posts and accounts per hashtag."""
    return ops.hashtag_daily_trends(inputs.archived(spark, source))


def top_hashtags_per_election(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The k most used hashtags of each election's archives."""
    return ops.top_hashtags_per_election(inputs.archived(spark, source), k)


def distinct_tagged_authors_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct accounts per hashtag."""
    return ops.distinct_tagged_authors_approx(inputs.archived(spark, source))


def insert_ignore_tags(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Add tags first seen in landed pages to the stored dictionary, keeping existing ids.

    A dictionary at ``output`` is taken as it is; otherwise one is built there
    from the archived posts.  New tags are appended, and the result is read back
    from the stored table.
    """
    output = output or run_dir(spark, "tags")
    if not table_exists(spark, output):
        stored = ops.tag_dictionary(inputs.archived(spark, source)).withColumn("origin", F.lit("stored"))
        stored.write.parquet(output)
    current = spark.read.parquet(output)
    merged = ops.insert_ignore_tags(current.select("tag_id", "tag"), inputs.pages(spark, source))
    added = merged.where(F.col("origin") == "added")
    added.write.mode("append").parquet(output)
    return spark.read.parquet(output).select("tag_id", "tag", "origin")


def archive_rows(spark: SparkSession, source: str) -> DataFrame:
    """Archived rows with their account and election year beside the post fields."""
    archived = inputs.archived(spark, source)
    post_fields = [f.name for f in schemas.POST.fields]
    return archived.select(
        *post_fields,
        ops.archive_year("archive").alias("year"),
        F.col("author_id").alias("id_twitter"),
    )


def write_post_archives(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write every archived row as JSON per election year and account; count what was stored."""
    output = output or run_dir(spark, "archives")
    archives.write_post_archives(archive_rows(spark, source), output)
    written = archives.read_written_archives(spark, output)
    return written.groupBy("id_twitter", "year").agg(
        F.count(F.lit(1)).alias("posts"), F.max("created_at").alias("newest")
    )


def write_post_text(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Export each archived row's time and text as CSV and read it back."""
    output = output or run_dir(spark, "post-text")
    archives.write_post_text(inputs.archived(spark, source), output)
    return archives.read_post_text(spark, output)

