import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from hustings.llm.manifest import document_proofs, fold, prove_rows, row_digest

from ..helpers import sf_dir

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes):
    """(root, siblings of every node as (left, right) from its level up)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for path, i in zip(paths, at, strict=True):
            path.append(("".join(runs[i // 8][: i % 8]), "".join(runs[i // 8][i % 8 + 1 :])))
        nodes, at = [sha("".join(r)) for r in runs], [i // 8 for i in at]
    return nodes[0], paths


def plain_proofs(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *grow([leaf(r) for r in own])))
    root, tops = grow([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, paths), top in zip(trees, tops, strict=True):
        for r, path in zip(own, paths, strict=True):
            path = path + top
            tampered = r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0 and r[4] is not None
            lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in r[4] or "")
            node = leaf((*r[:4], lower)) if tampered else leaf(r)
            for left, right in path:
                node = sha(left + node + right)
            out.append((r[0], leaf(r), subroot, root, sha("".join(a + b for a, b in path)), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 9}, {"en": 1300, "fr": 513, "de": 1, None: 64, "": 65, "é": 512}])
def test_proofs_equal_plain_tree(spark, tmp_path, sizes):
    rows = [(1000 * g + i, "web", lang, i, f"Text É {i}") for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    # Repeated ids and rows, and nulls in every column.
    rows += [(3, "web", "en", None, "Other"), (3, "web", "en", None, "Other"), (None, None, None, None, None), (5, None, "en", 1, "")]
    spark.createDataFrame(rows, SCHEMA).withColumn("leaf", F.lit("x")).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_proofs(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_proofs(rows)


def test_many_trees_and_empty_tables(spark):
    rows = [(i, f"{i // 2:04}", f"v{i}") for i in range(1200)]
    leaves = spark.createDataFrame(rows, "id long, kind string, value string").withColumn("leaf", row_digest([F.col("value")]))
    proven = prove_rows(leaves, "kind", "id").withColumn("folded", fold(F.col("leaf"), F.col("path")))
    root, _ = grow([grow([leaf([f"v{i}"]), leaf([f"v{i + 1}"])])[0] for i in range(0, 1200, 2)])
    assert proven.where(F.col("folded") == root).where(F.col("root") == root).count() == 1200
    assert prove_rows(leaves.limit(0), "kind", "id").count() == 0


def test_given_documents(spark):
    folder = sf_dir("odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    assert sorted(map(tuple, document_proofs(spark, folder).collect()), key=str) == plain_proofs(rows)
