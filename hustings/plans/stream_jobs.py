"""Streaming jobs: landed pages appended to the archive, and what is kept current from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import collection as cops
from ..operators import engagement as eng
from ..session import run_dir
from ..sources.tables import table_exists
from ..streaming import ingest
from . import inputs

PAGES_TABLE = "pages_api.parquet"


def page_landing(spark: SparkSession, source: str) -> tuple[str, str]:
    """(folder, file filter) to stream the landed pages of a source folder from.

    The pages table is either a dataset folder (stream its parquet files) or
    a single parquet file in the source folder (stream the folder, filtered
    to that file name).  Spark looks it up, so any file system will do.
    """
    path = f"{source.rstrip('/')}/{PAGES_TABLE}"
    files = spark.read.schema(schemas.API_PAGES).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{PAGES_TABLE}"):
        return source, PAGES_TABLE
    return path, "*.parquet"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest(spark: SparkSession, source: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Append landed pages, read as a stream, to the archive without duplicates.

    A new archive starts from the stored posts; an existing one at ``target`` is
    kept and goes on from its checkpoint.  The stream is run to the end
    of the available pages, stopped and started again from its checkpoint;
    the restart finds nothing new and adds no rows.
    """
    base = run_dir(spark, "stream-ingest")
    target = target or f"{base}/archive"
    checkpoint = checkpoint or f"{base}/checkpoint"
    elections = inputs.elections(spark, source)
    if not table_exists(spark, target):
        ingest.initialize_target(cops.stored_state(inputs.archived(spark, source)), target)
    landing, glob = page_landing(spark, source)
    for _ in range(2):
        _run(ingest.start_ingest(spark, landing, target, checkpoint, elections, glob=glob))
    return ingest.read_target(spark, target)


def stream_daily_post_counts(spark: SparkSession, source: str, result: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Running distinct landed posts per account and day, kept in a result table."""
    base = run_dir(spark, "stream-daily-counts")
    result = result or f"{base}/counts"
    checkpoint = checkpoint or f"{base}/checkpoint"
    landing, glob = page_landing(spark, source)
    for _ in range(2):
        _run(ingest.start_daily_post_counts(spark, landing, result, checkpoint, glob=glob))
    if not table_exists(spark, result):
        return spark.createDataFrame([], "id_twitter bigint, day date, posts bigint")
    return ingest.read_daily_post_counts(spark, result)


def stream_engagement_features(spark: SparkSession, source: str, state: str | None = None) -> DataFrame:
    """The engagement statistics kept current as landed pages stream into the archive.

    ``state`` holds the archive, the stream's checkpoint and the statistics; a
    later call with the same folder goes on from there.  After each batch only
    the accounts on its pages are recomputed, into the version folder of that
    batch, so a retried batch writes the same version again.
    """
    state = state or run_dir(spark, "stream-engagement")
    target, checkpoint, stats = f"{state}/archive", f"{state}/checkpoint", f"{state}/stats"
    candidates, candidacies, aliases, elections, archived = inputs.model_tables(spark, source)
    if not table_exists(spark, target):
        ingest.initialize_target(cops.stored_state(archived), target)
    if not table_exists(spark, stats):
        ingest.refresh_account_stats(spark, target, stats, ingest.read_target(spark, target), elections, 0)

    def on_batch(touched: DataFrame, batch_id: int) -> None:
        ingest.refresh_account_stats(spark, target, stats, touched, elections, batch_id + 1)

    landing, glob = page_landing(spark, source)
    for _ in range(2):
        _run(ingest.start_ingest(spark, landing, target, checkpoint, elections, glob=glob, on_batch=on_batch))
    latest = spark.read.parquet(stats).agg(F.max("v")).first()[0]
    current = spark.read.parquet(f"{stats}/v={latest or 0}")
    anchors = eng.candidacy_anchors(candidates, candidacies, elections, aliases)
    return eng.attach_stats(anchors, eng.candidate_scope_stats(candidates, current), eng.ENGAGEMENT_LEADING)


def current_collection_plan(spark: SparkSession, source: str, state: str) -> DataFrame:
    """The fetch plan as of the last batch of :func:`stream_collection_plan` in ``state``."""
    marks = ingest.read_marks(spark, f"{state}/marks")
    return cops.plan_from_marks(inputs.candidates(spark, source), inputs.candidacies(spark, source), inputs.elections(spark, source), marks)


def stream_collection_plan(spark: SparkSession, source: str, state: str | None = None, on_batch=None) -> DataFrame:
    """The fetch plan kept current while API pages land, read as a stream.

    ``state`` holds one mark per account and election and the stream's checkpoint; a later call with the
    same folder goes on from there.  ``on_batch(batch_id)`` runs after every batch, when
    :func:`current_collection_plan` already includes it.
    """
    state = state or run_dir(spark, "stream-plan")
    marks = f"{state}/marks"
    if not table_exists(spark, marks):
        cops.high_water_marks(cops.stored_posts(inputs.archived(spark, source))).write.parquet(f"{marks}/v=0")
    landing, glob = page_landing(spark, source)
    for _ in range(2):
        _run(ingest.start_marks(spark, landing, marks, f"{state}/checkpoint", inputs.elections(spark, source), glob=glob, on_batch=on_batch))
    return current_collection_plan(spark, source, state)
