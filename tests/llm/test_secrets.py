"""All secrets below are made up for the tests."""

import re
import uuid

from pyspark.sql import functions as F

from hustings.llm.secrets import DEFAULT_RULES, RuleSet, redact, scan_versions
from hustings.session import run_dir

KEYWORD = "(?:" + "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in k) for k in (
    "password", "passwd", "secret", "token", "api_key", "apikey")) + ")"
ASSIGN = KEYWORD + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(ASSIGN, text or "") if len(m[1]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return sorted(found)


TEXTS = [
    None, "", "nothing here", "é😀 Token = \"" + "ab12" * 10 + "\" and PASSWORD:hunter2, secret=abc",
    "AKIA" + "Q7" * 8 + " AKIA" + "Z" * 10, "secret=token =abcdefgh", "0123456789abcdef" * 2,
    "token: 'x' api_key==" + "z" * 9 + "\n" + "f" * 24, "passwd = aaaaaa " * 500, "passwd = aaaaaa " * 500,
]


def test_spans_match_a_plain_scan_and_the_ledger_grows_only_by_new_blobs(spark):
    ledger = run_dir(spark, "ledger-test") + "/" + uuid.uuid4().hex
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("spans", F.lit(1))
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_versions(docs, ledger).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(TEXTS)}
    blobs = len({t or "" for t in TEXTS})
    assert spark.read.parquet(ledger).count() == blobs
    more = docs.unionByName(spark.createDataFrame([(99, "token=brandnew1")], "doc_id long, text string"), True)
    assert {r.doc_id: len(r.spans) for r in scan_versions(more, ledger).collect()}[99] == 1
    assert spark.read.parquet(ledger).count() == blobs + 1
    scan_versions(more, ledger, rules=RuleSet("2", DEFAULT_RULES.rules[:1])).count()
    assert spark.read.parquet(ledger).count() == 2 * (blobs + 1)
    assert scan_versions(docs.limit(0), ledger).count() == 0


def test_redaction_removes_overlapping_spans_once(spark):
    ledger = run_dir(spark, "ledger-test") + "/" + uuid.uuid4().hex
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = docs.join(scan_versions(docs, ledger), "doc_id").withColumn("clean", redact(F.col("text"), F.col("spans")))
    clean = {r.doc_id: r.clean for r in found.collect()}
    assert clean[0] is None and clean[2] == TEXTS[2]
    assert clean[3] == "é😀 [REDACTED]\" and [REDACTED], secret=abc"
    assert clean[6] == "[REDACTED]"
    assert clean[8] == "[REDACTED] " * 500


def test_texts_with_thousands_of_secrets(spark):
    """More findings than one block holds, in a text with characters of several lengths."""
    ledger = run_dir(spark, "ledger-test") + "/" + uuid.uuid4().hex
    text = "".join(f"é{i}😀 token=made{i:05d}up {'0a' * 12} " for i in range(6000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = docs.join(scan_versions(docs, ledger), "doc_id").withColumn("clean", redact(F.col("text"), F.col("spans"))).first()
    assert [tuple(s) for s in found.spans] == plain_spans(text)
    assert found.clean == "".join(f"é{i}😀 [REDACTED] [REDACTED] " for i in range(6000))
