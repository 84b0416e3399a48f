"""Jobs on the source files: loading them into raw tables, and repairing account ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import accounts
from ..operators.collection import archive_manifest
from ..operators.loaders import load_candidates
from ..operators.relational import consecutive_ids
from ..session import run_dir
from ..sources import tables
from ..sources.archives import read_post_archives
from ..sources.delimited import read_delimited
from . import inputs

#: Tables whose records are numbered by their place in the file, which other files refer to.
_NUMBERED = ("candidats", "affiliation_elections")


def _delimited_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A ';'-separated file, or a folder of its parts in name order, as a raw table."""
    schema = schemas.RAW_TABLES[name]
    columns = [f.name for f in schema.fields if not (name in _NUMBERED and f.name == "id")]
    rows = read_delimited(spark, path, columns)
    if name in _NUMBERED:
        # Within a block of a file, rows are read in order by one task.
        place = {"_file": "_metadata.file_path", "_block": "_metadata.file_block_start"}
        rows = rows.select("*", *[F.col(c).alias(n) for n, c in place.items()]).withColumn("_row", F.monotonically_increasing_id())
        rows = consecutive_ids(rows, ["_file", "_block", "_row"])
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def load_source_files(spark: SparkSession, files: str, output: str | None = None) -> DataFrame:
    """Load a folder of source files into raw tables below ``output``, and list its candidacies.

    ``files`` holds candidats.csv, affiliation_elections.csv,
    denomination_partis.csv and contexte_elections.csv, and the folder archives
    with one JSON array of posts per account and election.  Candidates and
    candidacies get their place in the file as id.  Returns one row per candidacy
    with its candidate, election date, latest party label and number of archived
    posts.
    """
    output = output or run_dir(spark, "raw-tables")
    for name in ("candidats", "affiliation_elections", "denomination_partis", "contexte_elections"):
        _delimited_table(spark, f"{files}/{name}.csv", name).write.mode("overwrite").parquet(tables.table_path(output, name))
    posts = read_post_archives(spark, f"{files}/archives").select(*schemas.ARCHIVED_POSTS.names)
    posts.write.mode("overwrite").parquet(tables.table_path(output, "tweets_archives"))
    return candidacy_sources(spark, output)


def candidacy_sources(spark: SparkSession, source: str) -> DataFrame:
    """Each candidacy with what the other raw tables say about it; null where nothing matches."""
    people = tables.raw_candidates(spark, source).select(
        F.col("id").alias("id_candidat"), "prenom", "nom", "id_twitter", "username"
    )
    dates = tables.raw_elections(spark, source).select(F.col("annee").alias("annee_election"), "date_premier_tour")
    stored = tables.archived_posts(spark, source).groupBy("archive").agg(F.count(F.lit(1)).alias("_posts"))
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    parts = [text(c) for c in ("id_twitter", "username", "nom", "prenom", "annee_election")]
    archive = F.when(F.col("id_twitter").isNotNull(), F.concat(F.concat_ws("__", *parts), F.lit(".json")))
    return (
        tables.raw_candidacies(spark, source).select("id", "id_candidat", "annee_election", "nom_annee_election")
        .join(people, "id_candidat", "left").join(dates, "annee_election", "left")
        .join(tables.raw_aliases(spark, source), "nom_annee_election", "left")
        .withColumn("archive", archive).join(stored, "archive", "left")
        .select("id", "id_candidat", "prenom", "nom", "annee_election", "date_premier_tour", "nom_derniere_election",
                F.coalesce("_posts", F.lit(0)).cast("bigint").alias("archived_posts"))
    )


def repair_account_ids(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Recover rounded account ids, write the candidate table with them, and report each id.

    The typed candidate table goes to ``<output>/candidats``, the report to
    ``<output>/report``.
    """
    output = output or run_dir(spark, "repaired-accounts")
    raw = tables.raw_candidates(spark, source)
    accounts.repair_account_ids(raw, archive_manifest(inputs.listing(spark, source))).write.mode("overwrite").parquet(f"{output}/report")
    report = spark.read.parquet(f"{output}/report")
    recovered = report.where("status = 'recovered'").dropDuplicates(["id", "id_text"]).select(
        "id", F.col("id_text").alias("id_twitter"), F.col("id_twitter").cast("string").alias("_found")
    )
    repaired = raw.join(recovered, ["id", "id_twitter"], "left").withColumn("id_twitter", F.coalesce("_found", "id_twitter"))
    load_candidates(repaired.select(*raw.columns)).write.mode("overwrite").parquet(f"{output}/candidats")
    return report
