"""Streams of landed API pages into the archive and the statistics built on it.

Pages are read as a file stream with the fixed page schema; progress lives in
a checkpoint folder, so a restarted query resumes after the last committed
micro-batch.  Archives are years apart and arrive in any order, so a single
event-time watermark would drop valid backfill; duplicates are instead
removed against the target table by key, which also makes a retried batch
harmless (insert-ignore semantics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.dates import utc_date
from ..operators import collection as cops
from ..operators import engagement as eng


def read_page_stream(spark: SparkSession, landing: str, glob: str = "*.parquet", max_files: int = 64) -> DataFrame:
    """Landed pages as a stream, with the fixed page schema."""
    return (
        spark.readStream.schema(schemas.API_PAGES)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(landing)
    )


def _keep_in_window(landed: DataFrame, elections: DataFrame) -> DataFrame:
    windows = cops.collection_windows(elections).withColumnRenamed("annee", "year")
    return landed.join(windows, "year", "inner").where(
        F.col("created_at").between(F.col("window_start"), F.col("window_end"))
    )


def first_copies(landed: DataFrame) -> DataFrame:
    """One landed copy per key, the earliest fetch winning."""
    payload = ["created_at", "text", "like_count", "retweet_count", "reply_count", "quote_count"]
    best = landed.where(F.col("tweet_id").isNotNull()).groupBy("id_twitter", "year", "tweet_id").agg(
        F.min(F.struct("fetched_at", *payload)).alias("w")
    )
    return best.select(
        "id_twitter", "year", "tweet_id", *[F.col(f"w.{c}").alias(c) for c in payload], F.lit("landed").alias("origin")
    )


def append_new_posts(batch: DataFrame, target: str, elections: DataFrame) -> DataFrame:
    """The rows of a page batch to append: in window, first copy, key not yet in the target."""
    spark = batch.sparkSession
    landed = _keep_in_window(cops.landed_posts(batch), elections)
    new = first_copies(landed)
    # The target is partitioned by year; a batch holds a few election years at most.
    years = [r["year"] for r in batch.select("year").distinct().collect()]
    present = read_target(spark, target).where(F.col("year").isin(years)).select("id_twitter", "year", "tweet_id")
    return new.join(present, ["id_twitter", "year", "tweet_id"], "left_anti").select(*schemas.MERGED_POST_COLUMNS)


def initialize_target(stored: DataFrame, target: str) -> None:
    """Write the starting archive (stored posts, counters maximal) as the target table."""
    stored.select(*schemas.MERGED_POST_COLUMNS).write.mode("overwrite").partitionBy("year").parquet(target)


def start_ingest(
    spark: SparkSession, landing: str, target: str, checkpoint: str, elections: DataFrame,
    glob: str = "*.parquet", available_now: bool = True, on_batch=None,
) -> StreamingQuery:
    """Start the append-only ingestion of landed pages into ``target``."""
    e = elections.cache()

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = append_new_posts(batch, target, e)
        rows.write.mode("append").partitionBy("year").parquet(target)
        if on_batch is not None:
            # The accounts come from the pages: a retried batch appends no rows but must still refresh them.
            on_batch(batch.select("id_twitter").distinct(), batch_id)

    writer = read_page_stream(spark, landing, glob).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(schemas.MERGED_POSTS).parquet(target).select(*schemas.MERGED_POST_COLUMNS)


# ----------------------------------------------------- daily post counts
def daily_post_counts_stream(pages: DataFrame) -> DataFrame:
    """Streaming distinct posts per page account and UTC day.

    Deduplication keeps one state entry per (account, day, post id), spread
    over the state store's partitions; no watermark, so late posts count.
    """
    posts = pages.select("id_twitter", F.explode("data").alias("p")).select(
        "id_twitter", utc_date("p.created_at").alias("day"), F.col("p.id").alias("tweet_id")
    ).where(F.col("tweet_id").isNotNull())
    return posts.dropDuplicates(["id_twitter", "day", "tweet_id"]).groupBy("id_twitter", "day").agg(
        F.count(F.lit(1)).alias("posts")
    )


def start_daily_post_counts(
    spark: SparkSession, landing: str, result: str, checkpoint: str, glob: str = "*.parquet", available_now: bool = True
) -> StreamingQuery:
    """Keep ``result`` (a parquet table) equal to the running counts after each batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.select("id_twitter", "day", F.col("posts").cast("bigint")).write.mode("overwrite").parquet(
            f"{result}/batch={batch_id}"
        )

    stream = daily_post_counts_stream(read_page_stream(spark, landing, glob))
    writer = stream.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_daily_post_counts(spark: SparkSession, result: str) -> DataFrame:
    """Latest count per (account, day) over the update batches written so far."""
    rows = spark.read.schema("id_twitter bigint, day date, posts bigint, batch int").parquet(result)
    return rows.groupBy("id_twitter", "day").agg(F.max_by("posts", "batch").alias("posts"))


# ------------------------------------------------- engagement statistics
def merged_post_rows(posts: DataFrame) -> DataFrame:
    """Merged archive rows in the shape the engagement scopes read."""
    return posts.select(
        F.col("id_twitter").alias("author_id"),
        F.col("tweet_id").cast("string").alias("id"),
        "created_at", "text",
        F.struct(
            F.col("retweet_count"), F.col("reply_count"), F.col("like_count"), F.col("quote_count")
        ).alias("public_metrics"),
    )


def refresh_account_stats(spark: SparkSession, target: str, stats: str, touched: DataFrame, elections: DataFrame, version: int) -> str:
    """Recompute the statistics of the accounts that received posts; keep the others.

    Writes a new version folder of the statistics table and returns its path.
    """
    accounts = touched.select(F.col("id_twitter").alias("author_id")).distinct()
    posts = merged_post_rows(read_target(spark, target)).join(accounts, "author_id", "left_semi")
    fresh = eng.account_scope_stats(posts, elections)
    out = f"{stats}/v={version}"
    if version == 0:
        fresh.write.mode("overwrite").parquet(out)
    else:
        old = spark.read.parquet(f"{stats}/v={version - 1}")
        old.join(accounts, "author_id", "left_anti").unionByName(fresh).write.mode("overwrite").parquet(out)
    return out


# ------------------------------------------------------------- fetch plan
MARKS = "id_twitter bigint, year int, mark timestamp"


def read_marks(spark: SparkSession, marks: str, version: int | None = None) -> DataFrame:
    """One mark per account and election, as of a version (by default the latest)."""
    if version is None:
        version = spark.read.schema(f"{MARKS}, v int").parquet(marks).agg(F.max("v")).first()[0]
    return spark.read.schema(MARKS).parquet(f"{marks}/v={version or 0}")


def start_marks(
    spark: SparkSession, landing: str, marks: str, checkpoint: str, elections: DataFrame,
    glob: str = "*.parquet", available_now: bool = True, max_files: int = 64, on_batch=None,
) -> StreamingQuery:
    """Move each archive's high-water mark with the landed posts of its collection window.

    A batch reads the marks of the version before it and writes its own, so a retried batch
    writes the same marks again; posts are never kept.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        landed = cops.high_water_marks(_keep_in_window(cops.landed_posts(batch), elections))
        known = read_marks(spark, marks, batch_id).unionByName(landed)
        known.groupBy("id_twitter", "year").agg(F.max("mark").alias("mark")).write.mode("overwrite").parquet(f"{marks}/v={batch_id + 1}")
        if on_batch is not None:
            on_batch(batch_id)

    stream = read_page_stream(spark, landing, glob, max_files)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
