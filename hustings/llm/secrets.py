"""Secret scans over content-addressed blobs with an incremental ledger.

Every version of a text is addressed by its SHA-256.  A ledger table keeps what
each rule version found in each blob, so a run scans only pairs of blob and rule
version it has not seen, and findings reach every path that holds the blob by a
join.  Everything is built-in SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.tables import in_blocks, let
from hustings.session import run_dir


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a pattern, and how long the value in ``group`` must be."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class RuleSet:
    """Rules in the order in which equal starts are listed; change the version with the rules."""

    version: str
    rules: tuple[SecretRule, ...]


DEFAULT_RULES = RuleSet("1", (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=1, min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
))

_LEDGER = "blob_id string, spans array<struct<start:int,kind_order:int,kind:string,end:int>>, rule_version string"


def _spans_of(text: Column, rule: SecretRule, order: int) -> Column:
    """Spans of one rule in code points, from the lengths of the matches and of the text between them."""
    none = F.from_json(F.lit("[]"), "array<struct<start:int,kind_order:int,kind:string,end:int>>")
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array(none).alias("found"))

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(
            begin.alias("start"), F.lit(order).alias("kind_order"), F.lit(rule.kind).alias("kind"), end.alias("end")
        )
        long_enough = F.length(F.regexp_extract(pair["match"], rule.pattern, rule.group)) >= rule.min_length
        found = F.when(long_enough, F.concat(acc["found"], F.array(span))).otherwise(acc["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def block_step(acc: Column, pairs: Column) -> Column:
        begin = F.struct(acc["at"].alias("at"), none.alias("found"))
        return let(F.aggregate(pairs, begin, step), lambda b: F.struct(
            b["at"].alias("at"), F.concat(acc["found"], F.array(b["found"])).alias("found")
        ))

    def located(m: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(m))
        pairs = F.zip_with(gaps, m, lambda g, x: F.struct(g.alias("gap"), x.alias("match")))
        found = F.aggregate(in_blocks(pairs), start, block_step, lambda acc: F.flatten(acc["found"]))
        return F.when(F.size(m) > 0, found).otherwise(none)

    return let(matches, located)


def find_spans(text: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """All spans (start, kind_order, kind, end) in a text, sorted by start, then rule order."""
    return F.array_sort(F.concat(*[_spans_of(text, r, i) for i, r in enumerate(rules.rules)]))


def _read_ledger(spark: SparkSession, path: str, version: str) -> DataFrame:
    try:
        ledger = spark.read.schema(_LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)
    return ledger.where(F.col("rule_version") == version)


def scan_versions(
    versions: DataFrame,
    ledger_path: str,
    key: str = "doc_id",
    text: str = "text",
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """(key, blob_id, spans) per row of ``versions``, scanning only blobs new to the ledger.

    A null text counts as empty.  Of rows with equal text one is scanned.  New
    findings are appended to the ledger; a scan repeated after a failure may
    append a blob twice, and readers take one entry per blob.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    blobs = versions.select(F.col(key).alias("_key"), content.alias("_text"), F.sha2(content, 256).alias("blob_id"))
    seen = _read_ledger(spark, ledger_path, rules.version).select("blob_id")
    # One path stands for each blob; the text itself moves only to meet its path.
    unseen = (
        blobs.groupBy("blob_id").agg(F.min("_key").alias("_key")).join(seen, "blob_id", "left_anti")
        .withColumnRenamed("blob_id", "_blob").withColumnRenamed("_key", "_path")
    )
    chosen = blobs.join(unseen, (blobs["blob_id"] == unseen["_blob"]) & blobs["_key"].eqNullSafe(unseen["_path"]), "left_semi")
    (
        chosen.select("blob_id", find_spans(F.col("_text"), rules).alias("spans"))
        .withColumn("rule_version", F.lit(rules.version))
        .write.mode("append").partitionBy("rule_version").parquet(ledger_path)
    )
    ledger = _read_ledger(spark, ledger_path, rules.version)
    found = ledger.where(F.size("spans") > 0).groupBy("blob_id").agg(F.any_value("spans").alias("spans"))
    none = F.from_json(F.lit("[]"), ledger.schema["spans"].dataType)
    return blobs.select("_key", "blob_id").join(found, "blob_id", "left").select(
        F.col("_key").alias(key), "blob_id", F.coalesce("spans", none).alias("spans")
    )


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``.

    Null and span-free texts come back unchanged.
    """
    start = F.struct(F.lit(0).alias("at"), F.array(F.lit("")).alias("out"))

    def block_step(acc: Column, block: Column) -> Column:
        # Only this block's part of the text is searched for its spans.
        origin = acc["at"]
        end = F.greatest(origin, F.array_max(F.transform(block, lambda s: s["end"])))

        def step(done: Column, span: Column, part: Column) -> Column:
            before = F.substring(part, done["at"] - origin + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
            inside = (span["start"] < done["at"]) & (done["at"] > 0)
            return F.struct(
                F.greatest(done["at"], span["end"]).alias("at"),
                F.when(inside, done["out"]).otherwise(F.concat(done["out"], before, F.lit(mark))).alias("out"),
            )

        begin = F.struct(origin.alias("at"), F.lit("").alias("out"))
        cleaned = let(F.substring(text, origin + 1, end - origin), lambda part: F.aggregate(
            block, begin, lambda done, span: step(done, span, part)
        ))
        return let(cleaned, lambda b: F.struct(
            b["at"].alias("at"), F.concat(acc["out"], F.array(b["out"])).alias("out")
        ))

    rest = lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(in_blocks(spans), start, block_step, rest)).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source: str, ledger_path: str | None = None) -> DataFrame:
    """Counts per kind, a digest and the list of secret spans of every document of the source folder.

    With a lasting ``ledger_path`` later runs scan only texts that no earlier run has seen.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet")
    found = scan_versions(docs, ledger_path or run_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )
