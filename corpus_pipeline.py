"""A training corpus from raw documents: quality rules, near duplicates, secrets, packing.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes
each result to the shared folder and hands it to the next stage.  All stages but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.packing import pack_table
from hustings.llm.quality import judge_quality
from hustings.llm.secrets import redact, scan_versions
from hustings.llm.simhash import group_near_duplicates
from hustings.llm.tables import staged
from hustings.session import run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return judge_quality(docs, labels).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, or any if none has one.

    Rows are told apart by a number written with them, so a repeated or missing id neither
    hides a text nor keeps a copy.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = group_near_duplicates(rows, key="_row").select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    chosen = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_first"))
    return rows.join(chosen.select("_first._row"), "_row", "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark and ``n_chars`` renewed."""
    found = scan_versions(docs, run_dir(spark, "secret-ledger")).where(F.size("spans") > 0)
    # Texts are addressed by content, so a repeated or missing id cannot mix up findings.
    spans = found.groupBy("blob_id").agg(F.any_value("spans").alias("_spans"))
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    clean = docs.withColumn("blob_id", blob).join(spans, "blob_id", "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("_spans")))
    )
    if "n_chars" in docs.columns:
        size = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        clean = clean.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 2048."""
    return pack_table(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
