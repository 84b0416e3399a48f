"""Jobs of the featurization stage: profiles, scopes and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import attention, collection
from ..operators import engagement as eng
from ..session import run_dir
from ..sources.delimited import read_feature_table, write_feature_table
from . import inputs


def load_candidates(spark: SparkSession, source: str) -> DataFrame:
    """The typed candidate table."""
    return inputs.candidates(spark, source)


def load_candidacies(spark: SparkSession, source: str) -> DataFrame:
    """The typed candidacy table."""
    return inputs.candidacies(spark, source)


def load_party_aliases(spark: SparkSession, source: str) -> DataFrame:
    """The map from a year's party label to its latest label."""
    return inputs.aliases(spark, source)


def load_elections(spark: SparkSession, source: str) -> DataFrame:
    """The typed election context table."""
    return inputs.elections(spark, source)


def normalize_party(spark: SparkSession, source: str) -> DataFrame:
    """Each candidacy with its party's latest label (exact label match)."""
    return eng.normalize_party(inputs.candidacies(spark, source), inputs.aliases(spark, source))


def candidacy_profile(spark: SparkSession, source: str) -> DataFrame:
    """Civil status, party and context of each candidacy."""
    c, cy, a, e, _ = inputs.model_tables(spark, source)
    return eng.candidacy_profile(c, cy, a, e)


def candidacy_anchors(spark: SparkSession, source: str) -> DataFrame:
    """One row per candidate and election year to scope posts by."""
    c, cy, a, e, _ = inputs.model_tables(spark, source)
    return eng.candidacy_anchors(c, cy, e, a)


def engagement_features(spark: SparkSession, source: str) -> DataFrame:
    """The 42 engagement statistics per candidate and election year."""
    return eng.engagement_features(*inputs.model_tables(spark, source))


def post_counts(spark: SparkSession, source: str) -> DataFrame:
    """Posts per candidate and election year in each of the six scopes."""
    return eng.post_counts(engagement_features(spark, source))


def last_week_engagement(spark: SparkSession, source: str) -> DataFrame:
    """Posts, likes and reposts in the week up to the first round."""
    return eng.last_week_engagement(engagement_features(spark, source))


def feature_table(spark: SparkSession, source: str) -> DataFrame:
    """The 58-column feature table, computed lazily."""
    return eng.feature_table(*inputs.model_tables(spark, source))


def build_feature_table(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Compute the feature table, store it as ';'-separated text, return what was stored."""
    output = output or run_dir(spark, "feature-table")
    write_feature_table(feature_table(spark, source), output)
    return read_feature_table(spark, output)


def export_feature_table(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write the feature table as text and read it back with its explicit schema."""
    return build_feature_table(spark, source, output)


def read_stored_feature_table(spark: SparkSession, source: str, stored: str | None = None) -> DataFrame:
    """Read a stored feature table; without one, first store the source's table."""
    if stored is None:
        stored = run_dir(spark, "feature-table")
        write_feature_table(feature_table(spark, source), stored)
    return read_feature_table(spark, stored)


def posts_in_window(spark: SparkSession, source: str, days: int = eng.RESERVE_DAYS) -> DataFrame:
    """Candidacy-post pairs dated in the ``days`` up to the first round."""
    c, cy, e = inputs.candidates(spark, source), inputs.candidacies(spark, source), inputs.elections(spark, source)
    anchors = eng.candidacy_anchors(c, cy, e, with_account_only=True)
    return eng.posts_in_window(anchors, inputs.archived(spark, source), e, days)


def posts_on_topic(spark: SparkSession, source: str) -> DataFrame:
    """Candidacy-concern-post triples for election-year posts on a concern."""
    c, cy, e = inputs.candidates(spark, source), inputs.candidacies(spark, source), inputs.elections(spark, source)
    anchors = eng.candidacy_anchors(c, cy, e, with_account_only=True)
    return eng.posts_on_topic(anchors, inputs.archived(spark, source), e)


def candidate_attention_rank(spark: SparkSession, source: str) -> DataFrame:
    """How much attention each candidate's account gets from the others before each election."""
    elections = inputs.elections(spark, source)
    accounts = collection.election_pairs(inputs.candidates(spark, source), inputs.candidacies(spark, source), elections)
    links = attention.mention_links(inputs.archived(spark, source), elections, accounts)
    return attention.attention_scores(links, accounts)
