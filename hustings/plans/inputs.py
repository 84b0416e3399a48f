"""Typed views of a source folder's raw tables, shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import loaders
from ..sources import tables


def candidates(spark: SparkSession, source: str) -> DataFrame:
    return loaders.load_candidates(tables.raw_candidates(spark, source))


def candidacies(spark: SparkSession, source: str) -> DataFrame:
    return loaders.load_candidacies(tables.raw_candidacies(spark, source))


def aliases(spark: SparkSession, source: str) -> DataFrame:
    return loaders.load_party_aliases(tables.raw_aliases(spark, source))


def elections(spark: SparkSession, source: str) -> DataFrame:
    return loaders.load_elections(tables.raw_elections(spark, source))


def archived(spark: SparkSession, source: str) -> DataFrame:
    return tables.archived_posts(spark, source)


def pages(spark: SparkSession, source: str) -> DataFrame:
    return tables.api_pages(spark, source)


def listing(spark: SparkSession, source: str) -> DataFrame:
    return tables.archive_listing(spark, source)


def model_tables(spark: SparkSession, source: str) -> tuple[DataFrame, ...]:
    """(candidates, candidacies, aliases, elections, archived posts)."""
    return (
        candidates(spark, source),
        candidacies(spark, source),
        aliases(spark, source),
        elections(spark, source),
        archived(spark, source),
    )
