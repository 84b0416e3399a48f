"""Jobs of the collection stage: roster, fetch plan, archive refresh and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from .. import schemas
from ..operators import collection as ops
from ..operators.relational import consecutive_ids
from ..session import few_listing_tasks, run_dir
from ..sources.archives import by_archive
from . import inputs


def accounts_to_collect(spark: SparkSession, source: str) -> DataFrame:
    """Candidates with a usable account id."""
    return ops.accounts_to_collect(inputs.candidates(spark, source))


def slice_accounts(spark: SparkSession, source: str, offset: int = 0, limit: int = 1000) -> DataFrame:
    """A positional batch of the accounts to collect, in file order."""
    return ops.slice_accounts(inputs.candidates(spark, source), offset, limit)


def assign_serial_ids(spark: SparkSession, source: str) -> DataFrame:
    """Candidates numbered 1..n in file (id) order."""
    raw = inputs.tables.raw_candidates(spark, source)
    return consecutive_ids(raw.select("id"), ["id"], "serial").select("id", "serial")


def collection_roster(spark: SparkSession, source: str) -> DataFrame:
    """(account, election) pairs to collect with their archive file names."""
    return ops.collection_roster(inputs.candidates(spark, source), inputs.candidacies(spark, source), inputs.elections(spark, source))


def accounts_without_election(spark: SparkSession, source: str) -> DataFrame:
    """Accounts of candidates standing in no known election."""
    return ops.accounts_without_election(
        inputs.candidates(spark, source), inputs.candidacies(spark, source), inputs.elections(spark, source)
    )


def filter_collection_window(spark: SparkSession, source: str) -> DataFrame:
    """Archived rows inside their election's collection window."""
    return ops.filter_collection_window(inputs.archived(spark, source), inputs.elections(spark, source))


def collection_plan(spark: SparkSession, source: str) -> DataFrame:
    """The fetch plan: window, high-water mark and resume start per pair."""
    return ops.collection_plan(
        inputs.candidates(spark, source), inputs.candidacies(spark, source),
        inputs.elections(spark, source), inputs.archived(spark, source),
    )


def archive_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Listed archives, empty ones included, with their name parts."""
    return ops.archive_manifest(inputs.listing(spark, source))


def archive_stats(spark: SparkSession, source: str) -> DataFrame:
    """Stored rows and time span per listed archive."""
    return ops.archive_stats(inputs.listing(spark, source), inputs.archived(spark, source))


def daily_post_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Rows per archive per UTC day."""
    return ops.daily_post_histogram(inputs.archived(spark, source))


def account_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Candidates, those with any account id and those with a usable one."""
    return ops.account_coverage(inputs.tables.raw_candidates(spark, source))


def collection_summary(spark: SparkSession, source: str) -> DataFrame:
    """Totals of a collection run."""
    return ops.collection_summary(
        inputs.candidates(spark, source), inputs.candidacies(spark, source), inputs.elections(spark, source),
        inputs.pages(spark, source), inputs.archived(spark, source),
    )


def flatten_pages(spark: SparkSession, source: str) -> DataFrame:
    """One row per landed post of every page with data."""
    return ops.landed_posts(inputs.pages(spark, source)).select(
        "id_twitter", "year", "page", "fetched_at", "tweet_id", "author_id", "created_at", "text",
        "like_count", "retweet_count",
    )


def write_archive_store(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store merged archive rows as parquet, one folder per election year and account.

    With dynamic partition overwrite only the (year, account) folders present
    in ``rows`` are replaced, so untouched archives keep their files.  Rows
    are rebalanced by archive, so a very large archive is split over several
    tasks while small ones share tasks.
    """
    (
        by_archive(rows.select(*schemas.MERGED_POST_COLUMNS))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "id_twitter")
        .parquet(path)
    )


def read_archive_store(spark: SparkSession, path: str) -> DataFrame:
    with few_listing_tasks(spark):
        return spark.read.schema(schemas.MERGED_POSTS).parquet(path).select(*schemas.MERGED_POST_COLUMNS)


def write_archive_table(rows: DataFrame, path: str) -> None:
    """Store merged archive rows as one table partitioned by election year.

    Within a year the rows are clustered by account, so one archive's rows
    are contiguous; a year's rows are rebalanced over tasks of the advisory
    size.  This is the layout for whole-table rewrites, with far fewer files
    than one folder per archive.
    """
    (
        rows.select(*schemas.MERGED_POST_COLUMNS)
        .hint("rebalance", "year")
        .sortWithinPartitions("year", "id_twitter", "tweet_id")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(path)
    )


def merge_archive(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Merge every landed post into the stored archives and rewrite the archive table."""
    output = output or run_dir(spark, "merged-archive")
    write_archive_table(ops.merge_archive(inputs.archived(spark, source), inputs.pages(spark, source)), output)
    return read_archive_store(spark, output)


def _existing_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The archive store at ``path``, or None when the folder holds no table files yet."""
    try:
        store = read_archive_store(spark, path)
    except AnalysisException:
        return None
    return store if store.inputFiles() else None


def incremental_ingest(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """One collection refresh of the archive store at ``output``, one folder per account and election.

    Without a store, the stored archives of the source and the refresh are
    written in one pass.  With one, the store is the state: only archives
    that gain new or changed posts are rewritten (dynamic partition
    overwrite), so the others keep their files.
    """
    output = output or run_dir(spark, "archive-store")
    pages, elections = inputs.pages(spark, source), inputs.elections(spark, source)
    store = _existing_store(spark, output)
    if store is None:
        write_archive_store(ops.incremental_ingest(inputs.archived(spark, source), pages, elections), output)
        return read_archive_store(spark, output)
    merged = ops.incremental_ingest_from_state(store, pages, elections)
    touched = merged.join(ops.changed_pairs(store, pages, elections), ["id_twitter", "year"], "left_semi")
    staged = run_dir(spark, "archive-refresh")
    touched.write.mode("overwrite").parquet(staged)
    rows = spark.read.schema(schemas.MERGED_POSTS).parquet(staged)
    if not rows.isEmpty():
        write_archive_store(rows, output, mode="overwrite")
    return read_archive_store(spark, output)


def replay_fetch_runs(spark: SparkSession, source: str) -> DataFrame:
    """The archives after applying every landed collection run in order."""
    return ops.replay_fetch_runs(inputs.archived(spark, source), inputs.pages(spark, source), inputs.elections(spark, source))
