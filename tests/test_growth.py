"""Behaviour that small tables do not show: numbering of large frames, second runs, restarts."""

import os

import pytest
from pyspark.sql import functions as F

from hustings.operators import collection
from hustings.operators.collection import changed_pairs, fetch_runs
from hustings.operators.features import stratified_folds
from hustings.operators.relational import consecutive_ids, slice_rows
from hustings.plans import inputs, post_jobs, stream_jobs
from hustings.session import run_dir

ROWS = 300_000


@pytest.fixture(scope="module")
def shuffled(spark):
    df = spark.range(ROWS).select(
        (F.col("id") * 7 + 3).alias("key"), F.repeat(F.lit("x"), 20).alias("extra"), F.rand(1).alias("noise")
    )
    path = run_dir(spark, "shuffled")
    df.repartition(8, "noise").write.parquet(path)
    return spark.read.parquet(path)


def test_ids_follow_the_order_without_gaps(spark, shuffled):
    path = run_dir(spark, "ids")
    consecutive_ids(shuffled, ["key"], "n").write.parquet(path)
    found = spark.read.parquet(path).agg(
        F.count("*"), F.sum((F.col("n") != (F.col("key") - 3) / 7 + 1).cast("int")), F.first("extra")
    ).first()
    assert found[:2] == (ROWS, 0)


def test_slices_take_the_right_rows(shuffled):
    got = [r.key for r in slice_rows(shuffled, ["key"], 150_000, 500).orderBy("position").collect()]
    assert got == [7 * i + 3 for i in range(150_000, 150_500)]


def test_folds_differ_by_one_row_at_most(shuffled):
    rows = shuffled.select(
        F.col("key").alias("id_candidat"), F.lit(2022).alias("annee_election"),
        (F.col("key") % 10 == 0).cast("int").alias("resultat_election"), "extra",
    )
    sizes = stratified_folds(rows, 5).groupBy("resultat_election", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r.resultat_election == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_every_page_gets_its_run(spark):
    pages = spark.range(ROWS).select(
        (F.col("id") % 50).alias("id_twitter"), F.lit(2022).alias("year"), (F.floor(F.col("id") / 50) % 3 + 1).cast("int").alias("page"),
        F.timestamp_seconds(F.col("id")).alias("fetched_at"), F.col("id"),
    )
    wrong = fetch_runs(pages).join(pages, ["id_twitter", "year", "page", "fetched_at"]).agg(
        F.count("*"), F.count_if(F.col("run") != F.floor(F.col("id") / 150) + 1)
    ).first()
    assert tuple(wrong) == (ROWS, 0)


def test_second_run_keeps_stored_tags(spark, data_root):
    output = run_dir(spark, "tags")
    first = {r.tag: r.tag_id for r in post_jobs.insert_ignore_tags(spark, f"{data_root}/sf0.001", output).collect()}
    second = {r.tag: r.tag_id for r in post_jobs.insert_ignore_tags(spark, f"{data_root}/sf0.01", output).collect()}
    assert first.items() <= second.items() and len(set(second.values())) == len(second)


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_second_call_keeps_landed_posts(spark, data_root, scheme):
    source = f"{run_dir(spark, 'landing')}"
    for name in ("contexte_elections", "tweets_archives", "pages_api"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    source = scheme + source.removeprefix("file:")
    target, checkpoint = f"{source}-out/archive", f"{source}-out/checkpoint"
    first = stream_jobs.stream_ingest(spark, source, target, checkpoint).groupBy("origin").count().collect()
    second = stream_jobs.stream_ingest(spark, source, target, checkpoint).groupBy("origin").count().collect()
    assert {r.origin for r in first} == {"stored", "landed"} and sorted(first) == sorted(second)


def test_earlier_copy_of_a_landed_post_changes_no_archive(spark, data_root):
    source = f"{data_root}/sf0.001"
    elections = inputs.elections(spark, source)
    pages = inputs.pages(spark, source)
    # Each page landed once more, later and with higher counters.
    post = F.transform("data", lambda p: p.withField("public_metrics.like_count", p["public_metrics"]["like_count"] + 5))
    again = pages.withColumn("data", post).withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 1 day"))
    twice = pages.unionByName(again)
    merged = collection.incremental_ingest_from_state(collection.stored_state(inputs.archived(spark, source)), twice, elections)
    assert changed_pairs(merged, twice, elections).count() == 0
