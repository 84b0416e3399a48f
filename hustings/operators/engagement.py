"""Per-candidacy engagement features anchored on the first-round date.

The six scopes of a post ``d`` (its UTC date) for an election of year ``y``
with first round ``F``:

* ``elec_period``     year(d) == y (the whole calendar year)
* ``reserve_period``  F - 21 <= d <= F (22 dates, may cross New Year)
* ``last_week``       F - 7 <= d <= F (8 dates)
* ``Nth_concern``     year(d) == y and upper(text) contains upper(concern N),
                      with LIKE wildcards; a null concern matches nothing

For each scope: the number of posts, and the sum, max and half-up rounded
mean of likes and of reposts.  No post in scope gives 0, never null.

Plan.  Posts are scanned once.  Each post row is tagged with the election
years it can belong to (its own year, and the next one for a January first
round), joined to the broadcast election table, flagged per scope, and the
text is dropped before any shuffle.  Copies of a post are merged per
(account, year, post id) with maximal counters, then aggregated per
(account, year) with map-side partial aggregation, so a hot account costs
one row per map task before the shuffle.  Candidacies then join these
per-account statistics on non-null keys; candidates without an account never
enter a join and get zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import utc_date
from ..functions.numbers import round_half_up_mean
from ..functions.parsing import digits_to_long
from ..functions.text import contains_pattern
from .dimensions import election_scopes, per_election, per_party_label

RESERVE_DAYS = 21
LAST_WEEK_DAYS = 7


# ------------------------------------------------------------------ profile
def normalize_party(candidacies: DataFrame, aliases: DataFrame) -> DataFrame:
    """Candidacies whose label equals an alias label exactly, with the latest label."""
    a = per_party_label(aliases.where(F.col("nom_annee_election").isNotNull()))
    return candidacies.join(a, "nom_annee_election", "inner").select(
        "id", "id_candidat", "annee_election", "nom_annee_election", "nom_derniere_election"
    )


def candidacy_profile(
    candidates: DataFrame, candidacies: DataFrame, aliases: DataFrame, elections: DataFrame,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Civil status, party and election context of each matching candidacy.

    One row per candidacy row that matches a candidate, an exact alias label
    and an election; repeated candidacy rows stay repeated.
    ``parti_vainqueur_presidentielles`` is 1 when the latest party label is
    the election's winning party, else 0 (also for null).  ``also`` names columns
    of the candidacies to keep in front.
    """
    c = candidates.select(
        F.col("id").alias("id_candidat"), "prenom", "nom", "sexe", "date_naissance",
        "id_twitter", "compte_verifie", "date_creation_compte",
    )
    e = per_election(elections.select(
        F.col("annee").alias("annee_election"), "date_premier_tour",
        F.col("parti_vainqueur_presidentielles").alias("_winner"),
    ))
    a = per_party_label(aliases.where(F.col("nom_annee_election").isNotNull()))
    joined = (
        candidacies.join(a, "nom_annee_election", "inner")
        .join(e, "annee_election", "inner")
        .join(c, "id_candidat", "inner")
    )
    winner = F.when(F.col("nom_derniere_election") == F.col("_winner"), 1).otherwise(0)
    return joined.select(
        *also,
        *[
            winner.alias(n) if n == "parti_vainqueur_presidentielles" else F.col(n)
            for n in schemas.PROFILE_COLUMNS
        ]
    )


def candidacy_anchors(
    candidates: DataFrame,
    candidacies: DataFrame,
    elections: DataFrame,
    aliases: DataFrame | None = None,
    with_account_only: bool = False,
) -> DataFrame:
    """One row per (candidate, election year) to scope posts by.

    Candidacies must match a candidate and an election, and an exact alias
    label when ``aliases`` is given.  Columns: id_candidat, prenom, nom,
    id_twitter, annee_election, date_premier_tour, preoccupation1..3.
    """
    cand = candidacies.select("id_candidat", "annee_election", "nom_annee_election")
    if aliases is not None:
        a = per_party_label(aliases.where(F.col("nom_annee_election").isNotNull()).select("nom_annee_election"))
        cand = cand.join(a, "nom_annee_election", "left_semi")
    keys = cand.select("id_candidat", "annee_election").distinct()
    c = candidates.select(F.col("id").alias("id_candidat"), "prenom", "nom", "id_twitter")
    if with_account_only:
        c = c.where(F.col("id_twitter").isNotNull())
    e = per_election(elections.select(
        F.col("annee").alias("annee_election"), "date_premier_tour",
        "preoccupation1", "preoccupation2", "preoccupation3",
    ))
    return keys.join(e, "annee_election", "inner").join(c, "id_candidat", "inner").select(
        "id_candidat", "prenom", "nom", "id_twitter", "annee_election", "date_premier_tour",
        "preoccupation1", "preoccupation2", "preoccupation3",
    )


# ---------------------------------------------------------------- post side
def scoped_posts(archived: DataFrame, elections: DataFrame) -> DataFrame:
    """Post rows tagged with an election year and their scope flags.

    One row per archived row and election year in which at least one scope
    holds.  Columns: author_id, annee, tweet_id, like_count, retweet_count
    and one boolean per scope named after it.  Rows whose id is not a 64-bit
    number are left out (they are not loadable posts).
    """
    p = archived.select(
        F.col("author_id"),
        digits_to_long("id").alias("tweet_id"),
        utc_date("created_at").alias("d"),
        F.col("text"),
        F.col("public_metrics.like_count").alias("like_count"),
        F.col("public_metrics.retweet_count").alias("retweet_count"),
    ).where(F.col("tweet_id").isNotNull() & F.col("author_id").isNotNull())
    p = p.withColumn("annee", F.explode(F.array(F.year("d"), F.year("d") + 1)))
    j = p.join(election_scopes(elections), "annee", "inner")
    d, first = F.col("d"), F.col("first_round")
    elec = F.year(d) == F.col("annee")
    flags = {
        "elec_period": elec,
        "reserve_period": d.between(F.date_sub(first, RESERVE_DAYS), first),
        "last_week": d.between(F.date_sub(first, LAST_WEEK_DAYS), first),
    }
    upper_text = F.upper(F.col("text"))
    for n, scope in zip((1, 2, 3), schemas.SCOPES[3:]):
        flags[scope] = elec & contains_pattern(upper_text, F.col(f"concern_{n}"), F.col(f"wild_{n}"))
    j = j.select("author_id", "annee", "tweet_id", "like_count", "retweet_count",
                 *[v.alias(k) for k, v in flags.items()])
    return j.where(F.col("elec_period") | F.col("reserve_period") | F.col("last_week"))


def distinct_scoped_posts(scoped: DataFrame) -> DataFrame:
    """One row per (account, year, post id); counters maximal over copies."""
    return scoped.groupBy("author_id", "annee", "tweet_id").agg(
        F.max("like_count").alias("like_count"),
        F.max("retweet_count").alias("retweet_count"),
        *[F.bool_or(s).alias(s) for s in schemas.SCOPES],
    )


def _scope_aggregates() -> list:
    aggs = []
    for scope in schemas.SCOPES:
        aggs.append(F.count_if(F.col(scope)).alias(f"nb_tweets_{scope}"))
    for metric, field in schemas.METRICS:
        for scope in schemas.SCOPES:
            v = F.when(F.col(scope), F.col(field))
            aggs += [
                F.sum(v).alias(f"sum_{metric}_{scope}"),
                F.max(v).cast("bigint").alias(f"max_{metric}_{scope}"),
                F.count(v).alias(f"_n_{metric}_{scope}"),
            ]
    return aggs


def account_scope_stats(archived: DataFrame, elections: DataFrame) -> DataFrame:
    """The 42 statistics per (author_id, annee) for accounts with posts in scope."""
    posts = distinct_scoped_posts(scoped_posts(archived, elections))
    agg = posts.groupBy("author_id", "annee").agg(*_scope_aggregates())
    cols = [F.col("author_id"), F.col("annee")]
    for name in schemas.STAT_COLUMNS:
        if name.startswith("avg_"):
            rest = name[len("avg_"):]
            cols.append(round_half_up_mean(f"sum_{rest}", f"_n_{rest}").alias(name))
        else:
            cols.append(F.coalesce(F.col(name).cast("bigint"), F.lit(0).cast("bigint")).alias(name))
    return agg.select(*cols)


def candidate_scope_stats(candidates: DataFrame, account_stats: DataFrame) -> DataFrame:
    """The statistics per (candidate id, election year), through the candidate's account.

    Candidates without an account are filtered out before the join, so no
    null key is hashed.
    """
    c = candidates.select(F.col("id").alias("_cid"), F.col("id_twitter").alias("author_id")).where(
        F.col("author_id").isNotNull()
    )
    return c.join(account_stats, "author_id", "inner").drop("author_id").withColumnRenamed("annee", "_year")


def attach_stats(rows: DataFrame, candidate_stats: DataFrame, leading: list[str]) -> DataFrame:
    joined = rows.join(
        candidate_stats,
        (rows["id_candidat"] == candidate_stats["_cid"]) & (rows["annee_election"] == candidate_stats["_year"]),
        "left",
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(*leading, *[F.coalesce(F.col(n), zero).alias(n) for n in schemas.STAT_COLUMNS])


ENGAGEMENT_LEADING = ["id_candidat", "prenom", "nom", "id_twitter", "annee_election"]


def engagement_features(
    candidates: DataFrame,
    candidacies: DataFrame,
    aliases: DataFrame,
    elections: DataFrame,
    archived: DataFrame,
) -> DataFrame:
    """One row per (candidate, election year) with the 42 statistics."""
    anchors = candidacy_anchors(candidates, candidacies, elections, aliases)
    stats = candidate_scope_stats(candidates, account_scope_stats(archived, elections))
    return attach_stats(anchors, stats, ENGAGEMENT_LEADING)


def feature_table(
    candidates: DataFrame,
    candidacies: DataFrame,
    aliases: DataFrame,
    elections: DataFrame,
    archived: DataFrame,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """The 58-column model input: each candidacy's profile and its statistics.

    Two candidacies of one candidate in one year share one set of statistics.
    ``also`` names columns of the candidacies to keep in front.
    """
    profile = candidacy_profile(candidates, candidacies, aliases, elections, also)
    stats = candidate_scope_stats(candidates, account_scope_stats(archived, elections))
    return attach_stats(profile, stats, [*also, *schemas.PROFILE_COLUMNS])


def post_counts(engagement: DataFrame) -> DataFrame:
    return engagement.select("id_candidat", "annee_election", *schemas.COUNT_COLUMNS)


def last_week_engagement(engagement: DataFrame) -> DataFrame:
    return engagement.select(
        "id_candidat", "annee_election", "nb_tweets_last_week", "sum_likes_last_week", "sum_retweets_last_week"
    )


# --------------------------------------------------------- post-level pairs
def _distinct_author_posts(archived: DataFrame) -> DataFrame:
    return archived.select(
        "author_id",
        digits_to_long("id").alias("tweet_id"),
        "created_at",
        "text",
    ).where(F.col("tweet_id").isNotNull() & F.col("author_id").isNotNull())


def posts_in_window(anchors: DataFrame, archived: DataFrame, elections: DataFrame, days: int = RESERVE_DAYS) -> DataFrame:
    """(anchor, post) pairs with F - days <= d <= F; copies of a post give one row.

    Each post is tagged with the election years whose window can hold it
    (year(d) to year(d + days)), joined to the broadcast elections, filtered
    on the window, deduplicated, and only then joined to the anchors on
    (account, year).
    """
    p = _distinct_author_posts(archived).select("author_id", "tweet_id", utc_date("created_at").alias("d"))
    p = p.withColumn("annee_election", F.explode(F.sequence(F.year("d"), F.year(F.date_add("d", days)))))
    e = per_election(elections.select(F.col("annee").alias("annee_election"), F.col("date_premier_tour").alias("_f")))
    p = p.join(e, "annee_election").where(F.col("d").between(F.date_sub("_f", days), F.col("_f")))
    p = p.select("author_id", "annee_election", "tweet_id", F.col("d").alias("publication_date")).dropDuplicates(
        ["author_id", "annee_election", "tweet_id"]
    )
    a = anchors.where(F.col("id_twitter").isNotNull()).select(
        "id_candidat", "annee_election", F.col("id_twitter").alias("author_id")
    )
    return a.join(p, ["author_id", "annee_election"], "inner").select(
        "id_candidat", "annee_election", "tweet_id", "publication_date"
    )


def posts_on_topic(anchors: DataFrame, archived: DataFrame, elections: DataFrame) -> DataFrame:
    """(anchor, concern rank, post) for election-year posts mentioning a concern."""
    p = _distinct_author_posts(archived).select(
        "author_id", "tweet_id", F.year(utc_date("created_at")).alias("annee_election"), "text"
    )
    scopes = election_scopes(elections).withColumnRenamed("annee", "annee_election")
    j = p.join(scopes, "annee_election")
    upper_text = F.upper(F.col("text"))
    hits = F.array(*[
        F.when(contains_pattern(upper_text, F.col(f"concern_{n}"), F.col(f"wild_{n}")), F.lit(n))
        for n in (1, 2, 3)
    ])
    j = j.select("author_id", "annee_election", "tweet_id", F.explode(F.array_compact(hits)).alias("concern"))
    j = j.dropDuplicates(["author_id", "annee_election", "concern", "tweet_id"])
    a = anchors.where(F.col("id_twitter").isNotNull()).select(
        "id_candidat", "annee_election", F.col("id_twitter").alias("author_id")
    )
    return a.join(j, ["author_id", "annee_election"], "inner").select(
        "id_candidat", "annee_election", F.col("concern").cast("int").alias("concern"), "tweet_id"
    )
