"""Profiles of the feature table: the tables behind its plots and printouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from .relational import preceding_sums


def _stack(pairs: list[tuple[str, object]], name_col: str, value_col: str) -> object:
    """An array of (name, value) structs to explode: an unpivot in one pass."""
    return F.explode(F.array(*[
        F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs
    ]))


def column_profile(df: DataFrame) -> DataFrame:
    """Type, non-null count and null count of every column, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    entries = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, c in enumerate(df.columns)
    ]))
    return counts.select("_rows", entries.alias("e")).select(
        "e.column", "e.data_type", "e.non_null", (F.col("_rows") - F.col("e.non_null")).alias("nulls")
    )


CATEGORY_COLUMNS = ["sexe", "compte_verifie", "sortant", "dissident", "resultat_election"]


def category_counts(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Frequencies per column and value, with null as its own 'NaN' value."""
    pairs = [(c, F.coalesce(F.col(c).cast("string"), F.lit("NaN"))) for c in columns]
    return (
        df.select(_stack(pairs, "column", "value").alias("e"))
        .groupBy("e.column", "e.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Engagement thresholds: posts, total likes, max likes and total reposts.
THRESHOLDS = {"nb_tweets": 100, "sum_likes": 400, "max_likes": 15, "sum_retweets": 40}
TIME_SCOPES = ["elec_period", "reserve_period", "last_week"]


def threshold_counts(df: DataFrame, thresholds: dict[str, int] = THRESHOLDS) -> DataFrame:
    """Rows strictly above each threshold in each time scope, from one aggregation."""
    features = [(f"{stat}_{scope}", t) for stat, t in thresholds.items() for scope in TIME_SCOPES]
    counts = df.agg(*[F.count_if(F.col(f) > t).alias(f) for f, t in features])
    entries = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(t).cast("bigint").alias("threshold"), F.col(f).alias("rows_above"))
        for f, t in features
    ]))
    return counts.select(entries.alias("e")).select("e.*")


def missingness_matrix(df: DataFrame, test_year: int) -> DataFrame:
    """(set, id_candidat, annee_election, column) for every null cell, in 'full' and its split."""
    split = F.when(F.col("annee_election") == test_year, F.lit("test")).otherwise(F.lit("train"))
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns]))
    rows = df.select("id_candidat", "annee_election", split.alias("_split"), nulls.alias("_nulls")).where(
        F.size("_nulls") > 0
    )
    return rows.select(
        F.explode(F.array(F.lit("full"), F.col("_split"))).alias("set"),
        "id_candidat", "annee_election", F.explode("_nulls").alias("column"),
    )


def class_balance(split_rows: DataFrame, label: str = "resultat_election") -> DataFrame:
    """Per split: rows labelled 0, rows labelled 1, and all rows (null labels included)."""
    return split_rows.groupBy("split").agg(
        F.count_if(F.col(label) == 0).alias("label_0"),
        F.count_if(F.col(label) == 1).alias("label_1"),
        F.count(F.lit(1)).alias("total"),
    )


ECDF_FEATURES = [
    "nb_tweets_elec_period", "nb_tweets_reserve_period", "nb_tweets_last_week",
    "sum_likes_elec_period", "sum_likes_reserve_period", "sum_likes_last_week",
    "max_likes_elec_period", "max_likes_reserve_period", "max_likes_last_week",
    "sum_retweets_elec_period", "sum_retweets_reserve_period", "sum_retweets_last_week",
]


def complementary_ecdf(df: DataFrame, features: list[str] = ECDF_FEATURES) -> DataFrame:
    """For each feature and non-zero value x it takes, the rows whose value exceeds x.

    Values are counted per (feature, value) with partial aggregation, then a
    running sum in descending value order is computed over range partitions
    (no window holds a whole feature).
    """
    pairs = [(f, F.col(f).cast("bigint")) for f in features]
    counts = (
        df.select(_stack(pairs, "feature", "value").alias("e"))
        .where(F.col("e.value") != 0)
        .groupBy("e.feature", "e.value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    above = preceding_sums(counts, [F.col("feature"), F.col("value").desc()], "_n", "rows_above", partition_by="feature")
    return above.select("feature", "value", "rows_above")


QUANTILES = [0.5, 0.9, 0.99]


def engagement_quantiles_approx(df: DataFrame, features: list[str] = schemas.STAT_COLUMNS,
                                quantiles: list[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches, rank error about 1/accuracy) of each statistic."""
    aggs = [F.percentile_approx(F.col(f), quantiles, accuracy).alias(f"_q{i}") for i, f in enumerate(features)]
    qs = df.agg(*aggs)
    entries = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(q).alias("q"), F.col(f"_q{i}")[j].cast("bigint").alias("value"))
        for i, f in enumerate(features) for j, q in enumerate(quantiles)
    ]))
    return qs.select(entries.alias("e")).select("e.*")


def party_engagement_summary(features: DataFrame) -> DataFrame:
    """Per election and latest party label: candidacies, winners, accounts and mean engagement."""
    return features.groupBy("annee_election", "nom_derniere_election").agg(
        F.count(F.lit(1)).alias("candidacies"),
        F.count_if(F.col("resultat_election")).alias("winners"),
        F.count(F.col("id_twitter")).alias("with_account"),
        F.avg("nb_tweets_elec_period").alias("avg_posts_elec_period"),
        F.avg("sum_likes_last_week").alias("avg_likes_last_week"),
    )


def _district_candidates(profile: DataFrame, engagement: DataFrame) -> DataFrame:
    per_candidate = profile.groupBy("annee_election", "code_circonscription", "id_candidat").agg(
        F.bool_or(F.coalesce(F.col("resultat_election"), F.lit(False))).alias("is_winner")
    )
    likes = engagement.select("id_candidat", "annee_election", "sum_likes_last_week")
    return per_candidate.join(likes, ["id_candidat", "annee_election"], "left").withColumn(
        "sum_likes_last_week", F.coalesce(F.col("sum_likes_last_week"), F.lit(0).cast("bigint"))
    )


def district_like_share(profile: DataFrame, engagement: DataFrame) -> DataFrame:
    """Each candidate's share of its district's last-week likes, beside who won.

    A district's total comes from a grouped aggregate joined back on the
    district key (one row per district and election), not from a window.
    """
    rows = _district_candidates(profile, engagement)
    totals = rows.groupBy(
        F.col("annee_election").alias("_y"), F.col("code_circonscription").alias("_d")
    ).agg(F.sum("sum_likes_last_week").alias("district_likes"), F.count(F.lit(1)).alias("candidates"))
    # A missing district code is one district of its own, as in the grouping.
    joined = rows.join(
        totals,
        rows["annee_election"].eqNullSafe(totals["_y"]) & rows["code_circonscription"].eqNullSafe(totals["_d"]),
        "inner",
    )
    share = F.coalesce(F.try_divide(F.col("sum_likes_last_week").cast("double"), F.col("district_likes").cast("double")), F.lit(0.0))
    return joined.select(
        "annee_election", "code_circonscription", "id_candidat", "sum_likes_last_week",
        F.col("district_likes").cast("bigint").alias("district_likes"), share.alias("like_share"),
        F.col("candidates").cast("bigint").alias("candidates"), "is_winner",
    )


def district_engagement_rank(profile: DataFrame, engagement: DataFrame) -> DataFrame:
    """Candidates ranked by last-week likes within each district and election, beside who won.

    The window runs per district and election, whose size is bounded by the
    candidates on one ballot.
    """
    joined = _district_candidates(profile, engagement)
    w = Window.partitionBy("annee_election", "code_circonscription").orderBy(F.desc("sum_likes_last_week"), "id_candidat")
    return joined.select(
        "annee_election", "code_circonscription", "id_candidat", "sum_likes_last_week",
        F.row_number().over(w).cast("int").alias("rank"), "is_winner",
    )

