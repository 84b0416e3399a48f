"""SimHash fingerprints and near-duplicate groups by a Gray-order hierarchical index.

Fingerprints that differ in at most ``d`` bits agree on one of ``d + 1`` blocks
of bits, and on one of ``d + 1`` parts of the rest.  Each distinct fingerprint
is dealt to one bucket per such combination; buckets hold few fingerprints even
when many documents are alike.  Inside a bucket the fingerprints are sorted by
Gray rank, which puts similar bit patterns side by side, and runs of them form
the nodes of a tree.  A node keeps the bits that all its members share, so the
differences between two nodes' shared bits bound those of all their pairs, and
whole groups are pruned at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.components import connected_components
from hustings.llm.tables import staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SEED = 42
_FANOUT = 8
_CHUNK = 1 << 13


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are separated by ASCII white space and A-Z is lower-cased.  A text
    with fewer words than a shingle has one shingle, a text without words the
    fingerprint 0.  A bit is set if more than half of the shingle hashes set it.
    """
    found = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not found:
        return 0
    if len(found) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(found), _SEED)
    shingles = zip(*(islice(found, i, None) for i in range(shingle_words)))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    ones, total = np.zeros(64, np.int64), len(found) - shingle_words + 1
    while part := [digest(join(s), _SEED) for s in islice(shingles, 1 << 16)]:
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint as a signed 64-bit integer column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.withColumn(name, of(F.col(text)))


def bucket_masks(max_distance: int) -> list[int]:
    """Bit masks such that two values within ``max_distance`` bits agree under at least one."""

    def blocks(bits: list[int]) -> list[list[int]]:
        return [list(part) for part in np.array_split(bits, max_distance + 1)]

    masks = []
    for block in blocks(list(range(64))):
        rest = [b for b in range(64) if b not in block]
        masks += [sum(1 << int(b) for b in [*block, *part]) for part in blocks(rest)]
    return masks


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The positions of bit patterns in Gray-code order."""
    ranks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class _Forest:
    """Components of positions 0..n-1, joined by arrays of links."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            open_ = x != y
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def link_buckets(bucket: np.ndarray, values: np.ndarray, max_distance: int) -> np.ndarray:
    """The component, as a position, of each value; links join values of one bucket.

    ``bucket`` is sorted, and ``values`` are in Gray order within each bucket.
    """
    n = len(values)
    forest = _Forest(n)
    # Levels of (first child, shared ones, shared zeros), from single values up to one root per bucket.
    levels = [(np.arange(n), values, ~values)]
    owner = bucket
    while len(owner) > 1 and (owner[1:] == owner[:-1]).any():
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        place = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
        starts = np.flatnonzero(place % _FANOUT == 0)
        _, ones, zeros = levels[-1]
        levels.append((starts, np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)))
        owner = owner[starts]
    roots = np.arange(len(owner))
    work = [(len(levels) - 1, roots, roots)]
    while work:
        level, a, b = work.pop()
        if level == 0:
            forest.join(a, b)
            continue
        if len(a) > _CHUNK:
            work += [(level, a[i : i + _CHUNK], b[i : i + _CHUNK]) for i in range(0, len(a), _CHUNK)]
            continue
        starts = levels[level][0]
        _, ones, zeros = levels[level - 1]
        ends = np.r_[starts[1:], len(ones)]
        steps = np.arange(_FANOUT)
        left, right = np.broadcast_arrays(starts[a][:, None, None] + steps[:, None], starts[b][:, None, None] + steps)
        keep = (left < ends[a][:, None, None]) & (right < ends[b][:, None, None])
        # A node meets itself on the way down, but a single value does not.
        keep &= (left < right) if level == 1 else (left <= right)
        left, right = left[keep], right[keep]
        apart = np.bitwise_count((ones[left] & zeros[right]) | (zeros[left] & ones[right]))
        near = apart <= max_distance
        left, right = left[near], right[near]
        if level == 1:
            new = forest.root[left] != forest.root[right]
            left, right = left[new], right[new]
        if len(left):
            work.append((level - 1, left, right))
    return forest.root


def _links(batches: Iterator[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    """Spanning links (a, b) of each bucket, from rows sorted by bucket and Gray rank."""

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy()
        change = (rows["mask"].to_numpy()[1:] != rows["mask"].to_numpy()[:-1]) | (
            rows["key"].to_numpy()[1:] != rows["key"].to_numpy()[:-1]
        )
        root = link_buckets(np.r_[0, np.cumsum(change)], values.view(np.uint64), max_distance)
        moved = root != np.arange(len(root))
        return pd.DataFrame({"a": values[moved], "b": values[root[moved]]})

    held: list[pd.DataFrame] = []
    for rows in batches:
        if not len(rows):
            continue
        last = rows.iloc[-1]
        open_ = ((rows["mask"] == last["mask"]) & (rows["key"] == last["key"])).to_numpy()
        done = len(rows) - int(open_.sum())
        # The batch's last bucket may go on in the next batch.
        if done:
            yield linked(pd.concat([*held, rows.iloc[:done]]))
            held = []
        elif held and (held[-1]["mask"].iloc[-1], held[-1]["key"].iloc[-1]) != (last["mask"], last["key"]):
            yield linked(pd.concat(held))
            held = []
        held.append(rows.iloc[done:])
    if held:
        yield linked(pd.concat(held))


def link_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits of each other."""
    masks = [m - (1 << 64) if m >> 63 else m for m in bucket_masks(max_distance)]

    @F.pandas_udf("long")
    def rank(values: pd.Series) -> pd.Series:
        # The sign bit is flipped so that signed order is Gray order.
        ranks = gray_rank(values.to_numpy().view(np.uint64)) ^ np.uint64(1 << 63)
        return pd.Series(ranks.view(np.int64))

    dealt = (
        fingerprints.select("fingerprint", rank("fingerprint").alias("rank"))
        .select("fingerprint", "rank", F.explode(F.array(*[F.lit(m) for m in masks])).alias("mask"))
        .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        .repartition("mask", "key")
        .sortWithinPartitions("mask", "key", "rank")
    )
    return dealt.select("mask", "key", "fingerprint").mapInPandas(
        lambda batches: _links(batches, max_distance), "a long, b long"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(key, fingerprint, component_id) per row of ``docs``.

    Two documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest key reachable over
    such links.  Null and empty texts share the fingerprint 0 and are linked like
    any other; rows without key take their group's id and never name it.
    """
    marked = staged(with_fingerprints(docs.select(key, text), shingle_words, text).select(key, "fingerprint"), "simhash")
    distinct = staged(marked.groupBy("fingerprint").agg(F.min(key).alias("_first")), "simhash-distinct")
    roots = connected_components(link_fingerprints(distinct, max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "_first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    found = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(found, "fingerprint").select(key, "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document of the source folder."""
    grouped = group_near_duplicates(spark.read.parquet(f"{source}/documents.parquet"))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
