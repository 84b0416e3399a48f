"""Reading the raw input tables of a source folder.

A source folder holds one parquet dataset per raw table, named
``<table>.parquet``.  Every read uses the fixed schema of
:mod:`hustings.schemas`, so a missing optional field reads as null instead
of changing the schema, and Catalyst prunes columns (nested fields too) and
pushes filters down to the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One raw table of a source folder, read with its fixed schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(source, name))


def raw_candidates(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "candidats")


def raw_candidacies(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "affiliation_elections")


def raw_aliases(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "denomination_partis")


def raw_elections(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "contexte_elections")


def archived_posts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "tweets_archives")


def api_pages(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "pages_api")


def archive_listing(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "fichiers_archives")


def official_results(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "resultats_officiels")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds parquet files at a path, on whatever file system it lies."""
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True
