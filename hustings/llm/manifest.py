"""A Merkle tree over the rows of a dataset, with a proof for every row.

The digests of one level of a tree stand side by side in one string per aligned
block of nodes.  Fixed-width substrings of it are a run's digests, whose hash is the
parent, and the pieces left and right of a digest are its siblings.  A block climbs
three levels at once; the blocks' own digests are the nodes of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.tables import staged
from hustings.operators.relational import consecutive_ids

#: Consecutive nodes that share a parent, and the levels that a block holds.
FANOUT = 8
_LEVELS = 3
_BLOCK = FANOUT**_LEVELS
_WIDTH = 64
_SIDES = "array<struct<left:string,right:string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of values in a form that no other row shares: ``-`` for null, else byte count, ``:`` and text."""
    mark = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*[mark(c) for c in columns]), 256)


def _piece(level: Column, start: Column, count: Column) -> Column:
    """``count`` digests of a level string from position ``start`` (from 0), fewer at its end."""
    return level.substr((start * _WIDTH + 1).cast("int"), (count * _WIDTH).cast("int"))


def _parents(level: Column) -> Column:
    """The next level's string: the hash of each run of digests."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (_WIDTH * FANOUT)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(_piece(level, i * FANOUT, F.lit(FANOUT)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per aligned block of ``nodes`` (tree, at, n, digest, item) with its levels as strings.

    ``n`` is the number of nodes in the tree.  Levels end where a single node remains.
    """
    members = F.array_sort(F.collect_list(F.struct((F.col("at") % _BLOCK).cast("int").alias("at"), "digest", "item")))
    out = nodes.groupBy("tree", F.expr(f"at div {_BLOCK}").alias("block")).agg(F.any_value("n").alias("n"), members.alias("members"))
    out = out.withColumn("level0", F.array_join(F.transform("members", lambda m: m["digest"]), ""))
    for k in range(_LEVELS):
        level = F.col(f"level{k}")
        out = out.withColumn(f"level{k + 1}", F.when(F.col("n") > FANOUT**k, _parents(level)).otherwise(level))
    return out.withColumn("members", F.transform("members", lambda m: F.struct(m["at"].alias("at"), m["item"].alias("item"))))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every round from the leaves up, and (tree, digest) of each tree's root."""
    rounds = []
    while True:
        blocks = staged(_blocks(nodes), "merkle-blocks")
        rounds.append(blocks)
        tops = blocks.select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("n") / _BLOCK).cast("long").alias("n"),
            F.col(f"level{_LEVELS}").alias("digest"), F.lit(None).cast("int").alias("item"),
        )
        if (tops.agg(F.max("n")).first()[0] or 0) <= 1:
            return rounds, tops.select("tree", "digest")
        nodes = tops


def _siblings(at: Column, n: Column) -> Column:
    """What stands left and right of a node in its run, from its own level upwards."""
    sides = []
    for k in range(_LEVELS):
        place = F.floor(at / FANOUT**k)
        start = F.floor(place / FANOUT) * FANOUT
        left = _piece(F.col(f"level{k}"), start, place - start)
        right = _piece(F.col(f"level{k}"), place + 1, start + FANOUT - place - 1)
        sides.append(F.when(n > FANOUT**k, F.struct(left.alias("left"), right.alias("right"))))
    return F.filter(F.array(*sides), lambda s: s.isNotNull())


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, item, path) of every leaf; ``above`` holds each tree's own ``path`` to the root over all trees."""
    paths = above.select("tree", F.lit(0).cast("long").alias("block"), "path")
    for blocks in reversed(rounds):
        # Whole blocks meet the path above them; their many nodes appear only afterwards.
        nodes = blocks.join(paths, ["tree", "block"]).select("tree", "block", F.inline(F.transform("members", lambda m: F.struct(
            m["at"].alias("at"), m["item"].alias("item"), F.concat(_siblings(m["at"], F.col("n")), F.col("path")).alias("path")
        ))))
        paths = nodes.select("tree", (F.col("block") * _BLOCK + F.col("at")).alias("block"), "path", "item")
    return paths.select("tree", "item", "path")


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to, given its siblings on the way up."""
    return F.aggregate(path, digest, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def prove_rows(leaves: DataFrame, tree: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``.

    Leaves of one ``tree`` value ascend by ``order``.  While a tree has several nodes, each
    run of eight becomes its hash (the last run may be shorter); what remains is the subroot.
    Subroots ascend by their tree value, null first, and make the root in the same way.
    ``path`` lists what stands left and right of a row's node, level by level up to the root.

    Rows with equal order ascend by digest; rows without order come first.  An empty table gives no rows.
    """
    kept = leaves.select(F.col(tree).alias("name"), F.struct(*leaves.columns).alias("item"), F.col(leaf).alias("digest"), F.col(order).alias("rank"))
    # Each tree is named by its first leaf's number, which is never null and ascends with the tree's value.
    numbered = consecutive_ids(kept, ["name", "rank", "digest"], "number", start=0)
    trees = staged(numbered.groupBy("name").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("n")), "merkle-trees")
    nodes = numbered.join(trees.withColumnRenamed("name", "_name"), F.col("name").eqNullSafe(F.col("_name"))).select(
        "tree", (F.col("number") - F.col("tree")).alias("at"), "n", "digest", "item"
    )
    rounds, subroots = _climb(nodes)
    subroots = staged(subroots, "merkle-subroots")
    ranked = consecutive_ids(subroots, ["tree"], "at", start=0)
    top, root = _climb(ranked.select(
        F.lit(0).cast("long").alias("tree"), "at", F.lit(subroots.count()).cast("long").alias("n"), "digest",
        F.struct("tree", F.col("digest").alias("subroot")).alias("item"),
    ))
    start = root.select("tree", F.array().cast(_SIDES).alias("path"))
    tops = staged(_descend(top, start).join(root.withColumnRenamed("digest", "root"), "tree").select("item.*", "path", "root"), "merkle-tops")
    proven = _descend(rounds, tops).join(tops.drop("path"), "tree")
    return proven.select("item.*", "subroot", "root", "path")


def document_proofs(spark: SparkSession, source: str) -> DataFrame:
    """A manifest of the source folder's documents, one tree per language, checked against tampering.

    In about every third document (by the CRC-32 of its id) the text is taken in lower case
    (A-Z only), as if someone had changed it.  ``folded_root`` is what the document leads to
    with its siblings; ``verified`` says whether this is the root.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select(
        "doc_id", "lang", row_digest([F.col(c) for c in fields]).alias("leaf"),
        F.when(changed, row_digest([*[F.col(c) for c in fields[:-1]], lower])).alias("found"),
    )
    proven = prove_rows(leaves, "lang", "doc_id").withColumn("folded_root", fold(F.coalesce("found", "leaf"), F.col("path")))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
