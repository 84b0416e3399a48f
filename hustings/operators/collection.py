"""Collection planning and incremental archive refresh.

The collector keeps one archive per (account, election).  Each election has a
collection window, from 00:00:00 UTC 62 days before the first round to
23:59:59 UTC on its eve; a year without an election has an empty window.  A
refresh resumes each archive from its high-water mark (newest stored post,
to the second): when the mark lies strictly inside the window the next fetch
starts one second after it, otherwise the whole window is fetched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import collection_window, truncate_to_second, utc_date
from ..functions.parsing import digits_to_long
from .dimensions import per_election
from .posts import archive_year, page_posts
from .relational import preceding_sums, slice_rows

# Archives with at least this many stored rows reached the collector's target.
POST_TARGET = 3100


# ------------------------------------------------------------------ roster
def accounts_to_collect(candidates: DataFrame) -> DataFrame:
    """Candidates with a usable (all-digit, 64-bit) account id."""
    return candidates.where(F.col("id_twitter").isNotNull()).select("id", "id_twitter", "username", "nom", "prenom")


def slice_accounts(candidates: DataFrame, offset: int = 0, limit: int = 1000) -> DataFrame:
    """Accounts at positions offset+1 .. offset+limit in file (id) order."""
    accounts = candidates.where(F.col("id_twitter").isNotNull()).select("id", "id_twitter")
    return slice_rows(accounts, ["id"], offset, limit, "position").select("position", "id", "id_twitter")


def _candidacies_in_elections(candidacies: DataFrame, elections: DataFrame) -> DataFrame:
    years = per_election(elections.select(F.col("annee").alias("annee_election")).where(F.col("annee_election").isNotNull()))
    return candidacies.select("id_candidat", "annee_election").join(years, "annee_election", "left_semi")


def election_pairs(candidates: DataFrame, candidacies: DataFrame, elections: DataFrame) -> DataFrame:
    """Distinct (id_twitter, annee) over candidacies of candidates with an account in known elections."""
    accounts = candidates.where(F.col("id_twitter").isNotNull()).select(F.col("id").alias("id_candidat"), "id_twitter")
    return (
        _candidacies_in_elections(candidacies, elections)
        .join(accounts, "id_candidat", "inner")
        .select("id_twitter", F.col("annee_election").alias("annee"))
        .distinct()
    )


def collection_roster(candidates: DataFrame, candidacies: DataFrame, elections: DataFrame) -> DataFrame:
    """Pairs to collect with the archive file name each uses.

    Names come from the candidate with the smallest id holding the account;
    the name is ``<id>__<username>__<nom>__<prenom>__<year>.json``.
    """
    holder = (
        candidates.where(F.col("id_twitter").isNotNull())
        .groupBy("id_twitter")
        .agg(F.min(F.struct("id", "username", "nom", "prenom")).alias("h"))
        .select("id_twitter", "h.username", "h.nom", "h.prenom")
    )
    pairs = election_pairs(candidates, candidacies, elections).join(holder, "id_twitter", "inner")
    name = F.concat(
        F.concat_ws(
            "__",
            F.col("id_twitter").cast("string"),
            F.coalesce(F.col("username"), F.lit("")),
            F.coalesce(F.col("nom"), F.lit("")),
            F.coalesce(F.col("prenom"), F.lit("")),
            F.col("annee").cast("string"),
        ),
        F.lit(".json"),
    )
    return pairs.select("id_twitter", "annee", "username", "nom", "prenom", name.alias("archive_name"))


def accounts_without_election(candidates: DataFrame, candidacies: DataFrame, elections: DataFrame) -> DataFrame:
    """Candidates with an account and no candidacy in a known election year."""
    standing = _candidacies_in_elections(candidacies, elections).select(F.col("id_candidat").alias("id")).distinct()
    return (
        candidates.where(F.col("id_twitter").isNotNull())
        .join(standing, "id", "left_anti")
        .select("id", "id_twitter", "username")
    )


# ----------------------------------------------------------------- windows
def collection_windows(elections: DataFrame) -> DataFrame:
    """(annee, window_start, window_end) per election."""
    start, end = collection_window("date_premier_tour")
    return per_election(
        elections.where(F.col("annee").isNotNull()).select("annee", start.alias("window_start"), end.alias("window_end"))
    )


def _in_window(ts: str, start: str = "window_start", end: str = "window_end"):
    return F.coalesce(F.col(ts).between(F.col(start), F.col(end)), F.lit(False))


def stored_posts(archived: DataFrame) -> DataFrame:
    """Archived rows keyed by account (author_id) and archive year, with flat counters."""
    m = F.col("public_metrics")
    return archived.select(
        F.col("author_id").alias("id_twitter"),
        archive_year("archive").alias("year"),
        digits_to_long("id").alias("tweet_id"),
        "created_at",
        "text",
        m.getField("like_count").alias("like_count"),
        m.getField("retweet_count").alias("retweet_count"),
        m.getField("reply_count").alias("reply_count"),
        m.getField("quote_count").alias("quote_count"),
    )


def landed_posts(pages: DataFrame) -> DataFrame:
    """Post elements of landed pages keyed by the page's account and year."""
    p = page_posts(pages)
    m = F.col("public_metrics")
    return p.select(
        "id_twitter", "year", "page", "fetched_at",
        digits_to_long("id").alias("tweet_id"),
        "author_id", "created_at", "text",
        m.getField("like_count").alias("like_count"),
        m.getField("retweet_count").alias("retweet_count"),
        m.getField("reply_count").alias("reply_count"),
        m.getField("quote_count").alias("quote_count"),
    )


def filter_collection_window(archived: DataFrame, elections: DataFrame) -> DataFrame:
    """Archived rows dated inside their archive year's collection window."""
    rows = archived.select("archive", "id", "created_at", archive_year("archive").alias("annee"))
    return rows.join(collection_windows(elections), "annee", "inner").where(_in_window("created_at")).select(
        "archive", "id", "created_at"
    )


def high_water_marks(posts: DataFrame) -> DataFrame:
    """Newest created_at per (id_twitter, year), truncated to the second."""
    return posts.groupBy("id_twitter", "year").agg(F.max(truncate_to_second("created_at")).alias("mark"))


def resume_start(mark: str = "mark", start: str = "window_start", end: str = "window_end"):
    """mark + 1 s when strictly inside the window, else the window start."""
    inside = (F.col(mark) > F.col(start)) & (F.col(mark) < F.col(end))
    return F.when(F.coalesce(inside, F.lit(False)), F.col(mark) + F.expr("INTERVAL 1 SECOND")).otherwise(F.col(start))


def collection_plan(
    candidates: DataFrame, candidacies: DataFrame, elections: DataFrame, archived: DataFrame
) -> DataFrame:
    """Each pair to collect with its window, high-water mark and resume start."""
    return plan_from_marks(candidates, candidacies, elections, high_water_marks(stored_posts(archived)))


def plan_from_marks(candidates: DataFrame, candidacies: DataFrame, elections: DataFrame, marks: DataFrame) -> DataFrame:
    """The same plan from known marks (id_twitter, year, mark)."""
    pairs = election_pairs(candidates, candidacies, elections)
    windows = collection_windows(elections)
    marks = marks.withColumnRenamed("year", "annee")
    plan = pairs.join(windows, "annee", "inner").join(marks, ["id_twitter", "annee"], "left")
    return plan.select(
        "id_twitter", "annee", "window_start", "window_end", "mark", resume_start().alias("fetch_start")
    )


# ---------------------------------------------------------------- refresh
def _origin_payload() -> list[str]:
    return ["created_at", "text", "like_count", "retweet_count", "reply_count", "quote_count"]


def _pick(rows: DataFrame, rank: list) -> DataFrame:
    """One row per (id_twitter, year, tweet_id): the one with the greatest rank struct."""
    keyed = rows.where(F.col("tweet_id").isNotNull() & F.col("id_twitter").isNotNull())
    best = keyed.groupBy("id_twitter", "year", "tweet_id").agg(
        F.max(F.struct(*[r.alias(f"_rank{i}") for i, r in enumerate(rank)], *[F.col(c) for c in _origin_payload()], F.col("origin"))).alias("w")
    )
    return best.select("id_twitter", "year", "tweet_id", *[F.col(f"w.{c}").alias(c) for c in _origin_payload()], F.col("w.origin").alias("origin")).select(*schemas.MERGED_POST_COLUMNS)


def stored_state(archived: DataFrame) -> DataFrame:
    """Stored posts, one per (account, year, post id), each counter maximal over copies."""
    s = stored_posts(archived).where(F.col("tweet_id").isNotNull() & F.col("id_twitter").isNotNull())
    return s.groupBy("id_twitter", "year", "tweet_id").agg(
        F.min(F.struct("created_at", "text")).alias("_p"),
        F.max("like_count").alias("like_count"),
        F.max("retweet_count").alias("retweet_count"),
        F.max("reply_count").alias("reply_count"),
        F.max("quote_count").alias("quote_count"),
    ).select(
        "id_twitter", "year", "tweet_id", F.col("_p.created_at").alias("created_at"), F.col("_p.text").alias("text"),
        "like_count", "retweet_count", "reply_count", "quote_count", F.lit("stored").alias("origin"),
    )


def merge_archive(archived: DataFrame, pages: DataFrame) -> DataFrame:
    """All landed posts merged into the stored archives, one copy per post.

    A landed copy beats a stored one; among landed copies the latest fetch
    wins; among stored copies the one with most likes, then most reposts.
    No time filter applies.
    """
    stored = stored_posts(archived).select(
        "id_twitter", "year", "tweet_id", *_origin_payload(),
        F.lit(0).alias("_landed"), F.lit(None).cast("timestamp").alias("_fetched"), F.lit("stored").alias("origin"),
    )
    landed = landed_posts(pages).select(
        "id_twitter", "year", "tweet_id", *_origin_payload(),
        F.lit(1).alias("_landed"), F.col("fetched_at").alias("_fetched"), F.lit("landed").alias("origin"),
    )
    rank = [F.col("_landed"), F.col("_fetched"), F.col("like_count"), F.col("retweet_count")]
    return _pick(stored.unionByName(landed), rank)


def new_landed_posts(stored: DataFrame, pages: DataFrame, elections: DataFrame) -> DataFrame:
    """Landed posts after their archive's resume start and not after the window end."""
    marks = high_water_marks(stored)
    windows = collection_windows(elections).withColumnRenamed("annee", "year")
    landed = landed_posts(pages).join(windows, "year", "inner").join(marks, ["id_twitter", "year"], "left")
    landed = landed.withColumn("_from", resume_start())
    return landed.where(F.coalesce(F.col("created_at").between(F.col("_from"), F.col("window_end")), F.lit(False)))


def incremental_ingest(archived: DataFrame, pages: DataFrame, elections: DataFrame) -> DataFrame:
    """One refresh: stored posts plus the landed posts after each archive's mark.

    One row per (id_twitter, year, tweet_id): a landed copy beats a stored
    one and a later fetch an earlier one.
    """
    return incremental_ingest_from_state(stored_state(archived), pages, elections)


def incremental_ingest_from_state(stored: DataFrame, pages: DataFrame, elections: DataFrame) -> DataFrame:
    """The same refresh starting from a merged archive table (one row per key)."""
    kept = new_landed_posts(stored, pages, elections).select(
        "id_twitter", "year", "tweet_id", *_origin_payload(),
        F.lit(1).alias("_landed"), F.col("fetched_at").alias("_fetched"), F.lit("landed").alias("origin"),
    )
    base = stored.select(
        "id_twitter", "year", "tweet_id", *_origin_payload(),
        F.lit(0).alias("_landed"), F.lit(None).cast("timestamp").alias("_fetched"), F.col("origin"),
    )
    return _pick(base.unionByName(kept), [F.col("_landed"), F.col("_fetched")])


def changed_pairs(state: DataFrame, pages: DataFrame, elections: DataFrame) -> DataFrame:
    """(id_twitter, year) archives that a refresh changes.

    An archive changes when the latest copy of a kept landed post is absent from
    the state or differs from the stored one; earlier copies and re-landed
    identical posts change nothing.
    """
    keys, payload = ["id_twitter", "year", "tweet_id"], _origin_payload()
    latest = new_landed_posts(state, pages, elections).groupBy(*keys).agg(
        F.max_by(F.struct(*payload), "fetched_at").alias("_new")
    )
    stored = state.select(*keys, F.struct(*payload).alias("_old"))
    changed = latest.join(stored, keys, "left").where(~F.col("_new").eqNullSafe(F.col("_old")))
    return changed.select("id_twitter", "year").distinct()


# ------------------------------------------------------------------ replay
def fetch_runs(pages: DataFrame) -> DataFrame:
    """Pages numbered into collection runs per (id_twitter, year).

    A page numbered 1 starts a run holding it and the following pages
    numbered above 1; a page landed twice counts once.  The run number is
    the running count of first pages in fetch order, computed over range
    partitions of page metadata (no window holds one archive's pages), and
    a run's start is the earliest fetch among its pages.
    """
    meta = pages.select("id_twitter", "year", "page", "fetched_at").distinct()
    meta = meta.withColumn("_pair", F.struct("id_twitter", "year")).withColumn(
        "_first", (F.col("page") == 1).cast("bigint")
    )
    counted = preceding_sums(meta, [F.col("_pair"), F.col("fetched_at"), F.col("page")], "_first", "_before", "_pair")
    numbered = counted.withColumn("run", F.col("_before") + F.col("_first")).drop("_before", "_first", "_pair")
    starts = numbered.groupBy("id_twitter", "year", "run").agg(F.min("fetched_at").alias("run_started"))
    return numbered.join(starts, ["id_twitter", "year", "run"], "inner")


def replay_fetch_runs(archived: DataFrame, pages: DataFrame, elections: DataFrame) -> DataFrame:
    """Apply collection runs one after another from the marks left by earlier ones.

    A run keeps its posts dated from the resume start to the window end, and
    a kept post dated after the current mark moves the mark to it.  So each
    run only needs M, its newest post dated up to the window end: the run
    keeps posts iff M >= start, and then the mark becomes trunc(M).  The
    recurrence over a pair's runs is folded with ``aggregate`` on the run
    summaries, one small struct per collection run of the archive; posts are
    then filtered in parallel.
    """
    stored = stored_state(archived)
    windows = collection_windows(elections).withColumnRenamed("annee", "year")
    runs = fetch_runs(pages)
    posts = landed_posts(pages).dropDuplicates(["id_twitter", "year", "page", "fetched_at", "tweet_id"])
    posts = posts.join(runs, ["id_twitter", "year", "page", "fetched_at"], "inner").join(windows, "year", "inner")
    summary = posts.where(F.col("created_at") <= F.col("window_end")).groupBy("id_twitter", "year", "run").agg(
        F.min("run_started").alias("run_started"), F.max("created_at").alias("newest")
    )
    all_runs = runs.select("id_twitter", "year", "run", "run_started").distinct()
    summary = all_runs.join(summary.drop("run_started"), ["id_twitter", "year", "run"], "left")
    marks = high_water_marks(stored)
    per_pair = (
        summary.groupBy("id_twitter", "year")
        .agg(F.array_sort(F.collect_list(F.struct("run_started", "run", "newest"))).alias("runs"))
        .join(marks, ["id_twitter", "year"], "left")
        .join(windows, "year", "inner")
    )
    fold = F.expr(
        """
        aggregate(
          runs,
          named_struct('mark', mark, 'starts', array(named_struct('run', CAST(-1 AS BIGINT), 'start', window_start))),
          (acc, r) -> named_struct(
            'mark',
              CASE WHEN r.newest IS NOT NULL AND r.newest >= (
                     CASE WHEN acc.mark > window_start AND acc.mark < window_end
                          THEN acc.mark + INTERVAL 1 SECOND ELSE window_start END)
                   THEN greatest(coalesce(acc.mark, date_trunc('second', r.newest)), date_trunc('second', r.newest))
                   ELSE acc.mark END,
            'starts', concat(acc.starts, array(named_struct('run', r.run, 'start',
              CASE WHEN acc.mark > window_start AND acc.mark < window_end
                   THEN acc.mark + INTERVAL 1 SECOND ELSE window_start END)))
          )
        ).starts
        """
    )
    starts = per_pair.select("id_twitter", "year", F.explode(fold).alias("s")).select(
        "id_twitter", "year", F.col("s.run").alias("run"), F.col("s.start").alias("_from")
    ).where(F.col("run") >= 0)
    kept = posts.join(starts, ["id_twitter", "year", "run"], "inner").where(
        F.col("created_at").between(F.col("_from"), F.col("window_end"))
    ).select(
        "id_twitter", "year", "tweet_id", *_origin_payload(),
        F.lit(1).alias("_landed"), F.col("run_started").alias("_run"), F.col("fetched_at").alias("_fetched"),
        F.lit("landed").alias("origin"),
    )
    base = stored.select(
        "id_twitter", "year", "tweet_id", *_origin_payload(),
        F.lit(0).alias("_landed"), F.lit(None).cast("timestamp").alias("_run"),
        F.lit(None).cast("timestamp").alias("_fetched"), F.col("origin"),
    )
    return _pick(base.unionByName(kept), [F.col("_landed"), F.col("_run"), F.col("_fetched")])


# ----------------------------------------------------------------- reports
def archive_manifest(listing: DataFrame) -> DataFrame:
    """One row per listed '.json' archive with the parts of its file name."""
    files = listing.where(F.col("path").endswith(".json")).select(
        F.substring_index(F.col("path"), "/", -1).alias("file_name"), "length"
    )
    parts = F.split(F.regexp_replace(F.col("file_name"), r"\.json$", ""), "__")
    return files.select(
        "file_name",
        digits_to_long(F.try_element_at(parts, F.lit(1))).alias("id_twitter"),
        F.nullif(F.try_element_at(parts, F.lit(2)), F.lit("")).alias("username"),
        F.try_element_at(parts, F.lit(3)).alias("nom"),
        F.try_element_at(parts, F.lit(4)).alias("prenom"),
        F.try_element_at(parts, F.lit(5)).try_cast("int").alias("annee"),
        "length",
        (F.col("length") <= 2).alias("is_empty"),
    )


def archive_stats(listing: DataFrame, archived: DataFrame) -> DataFrame:
    """Per listed archive: stored rows and oldest and newest post time (0 and nulls if empty)."""
    per_file = archived.groupBy(F.col("archive").alias("file_name")).agg(
        F.count(F.lit(1)).alias("posts"), F.min("created_at").alias("oldest"), F.max("created_at").alias("newest")
    )
    files = archive_manifest(listing).select("file_name")
    return files.join(per_file, "file_name", "left").select(
        "file_name", F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts"), "oldest", "newest"
    )


def daily_post_histogram(archived: DataFrame) -> DataFrame:
    """Rows per archive and UTC calendar day."""
    return archived.groupBy("archive", utc_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("posts"))


def account_coverage(raw_candidates: DataFrame) -> DataFrame:
    """Candidates, those with any account id text, and those with a usable one."""
    t = F.col("id_twitter")
    return raw_candidates.agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(t.isNotNull() & (t != "")).alias("with_account"),
        F.count_if(digits_to_long(t).isNotNull()).alias("with_usable_account"),
    )


def collection_summary(
    candidates: DataFrame, candidacies: DataFrame, elections: DataFrame, pages: DataFrame, archived: DataFrame,
    target: int = POST_TARGET,
) -> DataFrame:
    """Totals of a collection run in one row; the post target is a flag, not a limit."""
    key = F.lit(0).alias("_k")
    accounts = candidates.where(F.col("id_twitter").isNotNull()).agg(key, F.count_distinct("id_twitter").alias("accounts"))
    page_totals = pages.select(F.when(F.col("data").isNull(), 0).otherwise(F.size("data")).alias("n")).agg(
        key, F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("landed_posts")
    )
    lonely = accounts_without_election(candidates, candidacies, elections).agg(
        key, F.count(F.lit(1)).alias("accounts_without_election")
    )
    at_target = (
        archived.groupBy("archive").agg(F.count(F.lit(1)).alias("n"))
        .agg(key, F.count_if(F.col("n") >= target).alias("archives_at_target"))
    )
    out = accounts.join(page_totals, "_k").join(lonely, "_k").join(at_target, "_k")
    return out.select(
        F.col("accounts").cast("bigint"), F.col("pages").cast("bigint"), "landed_posts",
        F.col("accounts_without_election").cast("bigint"), F.col("archives_at_target").cast("bigint"),
    )
