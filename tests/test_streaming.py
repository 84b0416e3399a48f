"""The streamed archive equals its batch definition, and a restart adds nothing."""

import os

from hustings.operators import collection as cops
from hustings.plans import inputs
from hustings.plans.reference_sql import reference_sql
from hustings.session import run_dir
from hustings.streaming import ingest

from .helpers import assert_same_rows, sf_dir


def test_restart_adds_no_rows(spark):
    source = sf_dir("sf0.001")
    base = run_dir(spark, "stream-test")
    target, checkpoint = f"{base}/archive", f"{base}/checkpoint"
    elections = inputs.elections(spark, source)
    ingest.initialize_target(cops.stored_state(inputs.archived(spark, source)), target)
    q = ingest.start_ingest(spark, source, target, checkpoint, elections, glob="pages_api.parquet")
    q.awaitTermination()
    first = ingest.read_target(spark, target).count()
    for _ in range(2):
        q = ingest.start_ingest(spark, source, target, checkpoint, elections, glob="pages_api.parquet")
        q.awaitTermination()
    final = ingest.read_target(spark, target)
    assert final.count() == first
    assert final.select("id_twitter", "year", "tweet_id").distinct().count() == first
    assert_same_rows(final, source, reference_sql("stream_ingest"))


def test_retried_batch_is_harmless(spark):
    source = sf_dir("sf0.001")
    base = run_dir(spark, "stream-retry")
    target = f"{base}/archive"
    elections = inputs.elections(spark, source)
    ingest.initialize_target(cops.stored_state(inputs.archived(spark, source)), target)
    pages = inputs.pages(spark, source)
    for _ in range(2):
        ingest.append_new_posts(pages, target, elections).write.mode("append").partitionBy("year").parquet(target)
    assert_same_rows(ingest.read_target(spark, target), source, reference_sql("stream_ingest"))


def test_pages_stored_as_a_dataset_folder(spark):
    import shutil

    from hustings.plans import stream_jobs

    source = sf_dir("sf0.001")
    copy = run_dir(spark, "stream-folder-layout")
    os.makedirs(copy)
    for name in ("tweets_archives", "contexte_elections"):
        shutil.copy(f"{source}/{name}.parquet", f"{copy}/{name}.parquet")
    spark.read.parquet(f"{source}/pages_api.parquet").write.mode("overwrite").parquet(f"{copy}/pages_api.parquet")
    assert stream_jobs.page_landing(spark, copy)[1] == "*.parquet"
    assert_same_rows(stream_jobs.stream_ingest(spark, copy), source, reference_sql("stream_ingest"))
