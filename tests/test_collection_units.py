"""Collection windows, resume starts, and the replay of fetch runs against a brute force."""

import datetime as dt

import pytest

from pyspark.sql import Row
from pyspark.sql import functions as F

from hustings import schemas
from hustings.operators import collection as ops
from hustings.operators import loaders


def _elections(spark):
    raw = spark.createDataFrame([(2022, "12/06/2022", "NEW", "eau", None, None)], schemas.RAW_ELECTIONS)
    return loaders.load_elections(raw)


def test_window_bounds(spark):
    w = ops.collection_windows(_elections(spark)).first()
    assert w["window_start"] == dt.datetime(2022, 4, 11, 0, 0, 0)
    assert w["window_end"] == dt.datetime(2022, 6, 11, 23, 59, 59)


def test_resume_start_rules(spark):
    start, end = dt.datetime(2022, 4, 11), dt.datetime(2022, 6, 11, 23, 59, 59)
    marks = [dt.datetime(2022, 5, 20, 8, 30, 10), start, end, None, dt.datetime(2022, 7, 1)]
    df = spark.createDataFrame([(m, start, end) for m in marks], "mark timestamp, window_start timestamp, window_end timestamp")
    got = [r[0] for r in df.select(ops.resume_start()).collect()]
    # A mark strictly inside resumes one second later; on an edge or outside, the whole window.
    assert got == [dt.datetime(2022, 5, 20, 8, 30, 11), start, start, start, start]


def _post(pid, when, likes=0):
    return Row(
        id=str(pid), text=f"post {pid}", created_at=when, attachments=None, author_id=7, context_annotations=None,
        conversation_id=None, entities=None, geo=None, in_reply_to_user_id=None, lang="fr", possibly_sensitive=False,
        public_metrics=Row(retweet_count=0, reply_count=0, like_count=likes, quote_count=0), reply_settings=None,
        source=None, withheld=None,
    )


def _brute_force_replay(stored, pages, start, end):
    """Apply runs one by one in plain Python."""
    state = {p["id"]: ("stored", p) for p in stored}
    seen, runs = set(), []
    for page in sorted(pages, key=lambda p: (p["fetched_at"], p["page"])):
        key = (page["page"], page["fetched_at"])
        if key in seen:
            continue
        seen.add(key)
        if page["page"] == 1 or not runs:
            runs.append([])
        runs[-1].append(page)
    for run in runs:
        times = [p["created_at"] for _, p in state.values()]
        mark = max(times).replace(microsecond=0) if times else None
        begin = mark + dt.timedelta(seconds=1) if mark and start < mark < end else start
        for page in run:
            for post in page["data"] or []:
                if begin <= post["created_at"] <= end:
                    state[post["id"]] = ("landed", post)
    return {int(k): v[0] for k, v in state.items()}


def test_replay_matches_brute_force(spark):
    start, end = dt.datetime(2022, 4, 11), dt.datetime(2022, 6, 11, 23, 59, 59)
    stored = [_post(1, dt.datetime(2022, 5, 1)), _post(2, dt.datetime(2022, 5, 20, 8, 0, 0, 500000))]
    pages = [
        Row(id_twitter=7, year=2022, page=1, fetched_at=dt.datetime(2022, 6, 1), result_count=2, next_token="a",
            data=[_post(3, dt.datetime(2022, 5, 25)), _post(2, dt.datetime(2022, 5, 20, 8, 0, 0, 500000), 9)]),
        Row(id_twitter=7, year=2022, page=2, fetched_at=dt.datetime(2022, 6, 1, 0, 1), result_count=1, next_token=None,
            data=[_post(4, dt.datetime(2022, 5, 10))]),
        Row(id_twitter=7, year=2022, page=1, fetched_at=dt.datetime(2022, 6, 8), result_count=3, next_token=None,
            data=[_post(5, dt.datetime(2022, 6, 7)), _post(6, dt.datetime(2022, 5, 24)), _post(7, dt.datetime(2022, 6, 12))]),
        Row(id_twitter=7, year=2022, page=1, fetched_at=dt.datetime(2022, 6, 8), result_count=3, next_token=None,
            data=[_post(5, dt.datetime(2022, 6, 7)), _post(6, dt.datetime(2022, 5, 24)), _post(7, dt.datetime(2022, 6, 12))]),
        Row(id_twitter=7, year=2022, page=1, fetched_at=dt.datetime(2022, 6, 9), result_count=0, next_token=None, data=None),
    ]
    archived = spark.createDataFrame(
        [Row(archive="7__u__n__p__2022.json", **p.asDict()) for p in stored], schemas.ARCHIVED_POSTS
    )
    page_df = spark.createDataFrame(pages, schemas.API_PAGES)
    got = {r["tweet_id"]: r["origin"] for r in ops.replay_fetch_runs(archived, page_df, _elections(spark)).collect()}
    assert got == _brute_force_replay(stored, pages, start, end)


def test_incremental_refresh_twice_equals_once(spark):
    stored = [_post(1, dt.datetime(2022, 5, 1))]
    pages = [Row(id_twitter=7, year=2022, page=1, fetched_at=dt.datetime(2022, 6, 1), result_count=1, next_token=None,
                 data=[_post(2, dt.datetime(2022, 5, 25))])]
    archived = spark.createDataFrame([Row(archive="7__u__n__p__2022.json", **p.asDict()) for p in stored], schemas.ARCHIVED_POSTS)
    page_df = spark.createDataFrame(pages, schemas.API_PAGES)
    once = ops.incremental_ingest(archived, page_df, _elections(spark))
    twice = ops.incremental_ingest_from_state(once, page_df, _elections(spark))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_archive_manifest_parts(spark):
    listing = spark.createDataFrame([
        ("archives/123__ztest__Le Test__Zoé__2017.json", 2, dt.datetime(2017, 1, 1)),
        ("archives/456____Nom__Prénom__2012.json", 900, dt.datetime(2012, 1, 1)),
        ("archives/456____Nom__Prénom__2012.json.bak", 900, dt.datetime(2012, 1, 1)),
    ], schemas.ARCHIVE_LISTING)
    rows = {r["file_name"]: r for r in ops.archive_manifest(listing).collect()}
    assert set(rows) == {"123__ztest__Le Test__Zoé__2017.json", "456____Nom__Prénom__2012.json"}
    a = rows["123__ztest__Le Test__Zoé__2017.json"]
    assert (a["id_twitter"], a["username"], a["nom"], a["prenom"], a["annee"], a["is_empty"]) == (123, "ztest", "Le Test", "Zoé", 2017, True)
    assert rows["456____Nom__Prénom__2012.json"]["username"] is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_on_the_given_tables_matches_brute_force(spark, scale):
    from collections import defaultdict

    from hustings.plans import collection_jobs as cj
    from hustings.plans import inputs

    from .helpers import sf_dir

    source = sf_dir(scale)
    windows = {r["annee"]: (r["window_start"], r["window_end"]) for r in ops.collection_windows(inputs.elections(spark, source)).collect()}
    stored = defaultdict(dict)
    for r in ops.stored_state(inputs.archived(spark, source)).collect():
        stored[(r["id_twitter"], r["year"])][r["tweet_id"]] = ("stored", r["created_at"])
    pages = defaultdict(list)
    for r in inputs.pages(spark, source).collect():
        pages[(r["id_twitter"], r["year"])].append(r)
    expected = {}
    for pair in set(stored) | set(pages):
        state = dict(stored.get(pair, {}))
        if pair[1] in windows:
            start, end = windows[pair[1]]
            seen, runs = set(), []
            for page in sorted(pages.get(pair, []), key=lambda p: (p["fetched_at"], p["page"])):
                if (page["page"], page["fetched_at"]) in seen:
                    continue
                seen.add((page["page"], page["fetched_at"]))
                if page["page"] == 1 or not runs:
                    runs.append([])
                runs[-1].append(page)
            for run in runs:
                times = [t for _, t in state.values()]
                mark = max(times).replace(microsecond=0) if times else None
                begin = mark + dt.timedelta(seconds=1) if mark and start < mark < end else start
                for page in run:
                    for post in page["data"] or []:
                        if begin <= post["created_at"] <= end and post["id"].isdigit():
                            state[int(post["id"])] = ("landed", post["created_at"])
        for tid, (origin, _) in state.items():
            expected[(pair[0], pair[1], tid)] = origin
    got = {(r["id_twitter"], r["year"], r["tweet_id"]): r["origin"] for r in cj.replay_fetch_runs(spark, source).collect()}
    assert got == expected


def test_small_archives_of_the_store_get_one_file_each(spark, tmp_path):
    """Also where the rows of all archives together are far more than one task should write."""
    from hustings.plans import collection_jobs as cj

    rows = spark.range(0, 360, numPartitions=4).selectExpr(
        "id % 60 AS id_twitter", "2017 AS year", "id AS tweet_id", "TIMESTAMP '2017-03-02 10:20:30' AS created_at",
        "array_join(transform(sequence(1, 20), i -> sha2(concat(id, '-', i), 256)), ' ') AS text",
        "1 AS like_count", "1 AS retweet_count", "1 AS reply_count", "1 AS quote_count", "'stored' AS origin",
    )
    name, path = "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(tmp_path / "store")
    before = spark.conf.get(name)
    spark.conf.set(name, "10k")
    try:
        cj.write_archive_store(rows, path)
    finally:
        spark.conf.set(name, before)
    store = cj.read_archive_store(spark, path)
    assert store.count() == 360 and len(store.inputFiles()) == 60
