"""Near-duplicate vectors by lattice hashing.

Several tables each project the unit vectors to a few blocks of eight dimensions and
round every block to the nearest point of the E8 lattice.  A vector lives in that cell
and also visits the neighbouring cells it lies closest to.  Where a resident meets
another vector, their cosine is computed; pairs below the threshold never count.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.components import connected_components
from hustings.llm.tables import finite, matrix, staged

THRESHOLD = 0.98
#: Hash tables, lattice blocks per table, and neighbouring cells that a vector visits in each table.
TABLES, BLOCKS, VISITS = 4, 2, 4
#: How far two vectors at the threshold lie apart after scaling, per block; the lattice's cells have an inner radius of 0.71.
_REACH = 0.36
#: A crowded cell's members are compared in blocks of about this many.
_CROWD = 512
_PAIRS = 1 << 16


def _root_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, doubled: from any lattice point to its nearest neighbours."""
    whole = [v for v in itertools.product((-2, 0, 2), repeat=8) if np.count_nonzero(v) == 2]
    halves = [v for v in itertools.product((-1, 1), repeat=8) if v.count(-1) % 2 == 0]
    return np.array(whole + halves)


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number point with an even sum."""
    near = np.rint(x)
    worst = np.abs(x - near).argmax(axis=-1)[..., None]
    other = np.take_along_axis(near, worst, -1) + np.where(np.take_along_axis(x - near, worst, -1) >= 0, 1, -1)
    changed = near.copy()
    np.put_along_axis(changed, worst, other, -1)
    return np.where(near.sum(axis=-1, keepdims=True) % 2 == 0, near, changed)


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: whole or half coordinates with an even sum."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=-1) <= ((x - half) ** 2).sum(axis=-1)
    return np.where(closer[..., None], whole, half)


class LatticeHash:
    """Cells of unit vectors of one width in ``tables`` tables, the same in every task."""

    def __init__(self, width: int, threshold: float, tables: int, blocks: int, visits: int, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.visits = visits
        scale = _REACH / math.sqrt(2 - 2 * threshold) * math.sqrt(width / 8)
        spread = [np.linalg.qr(rng.normal(size=(width, 8 * blocks)))[0] * scale for _ in range(tables)]
        self.project = np.stack(spread).reshape(tables, width, blocks, 8)
        self.weights = rng.integers(1, 1 << 62, (tables, blocks, 8)) | 1
        self.roots = _root_vectors()

    def cells(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(own cell by table, visited cells by table and closeness) as hashes."""
        placed = np.einsum("nd,tdbk->ntbk", units, self.project, optimize=True)
        points = nearest_lattice_point(placed)
        # Doubled coordinates are whole; sums wrap around at 64 bits.
        home = (np.rint(2 * points).astype(np.int64) * self.weights).sum(axis=(2, 3))
        # A step to a neighbour that lies more in the direction of what rounding cut off ends closer to the vector.
        closeness = ((placed - points) @ self.roots.T).reshape(*home.shape, -1)
        steps = np.argpartition(-closeness, self.visits, axis=-1)[..., : self.visits]
        moves = np.einsum("tbk,rk->tbr", self.weights, self.roots).reshape(len(self.weights), -1)
        return home, home[..., None] + np.take_along_axis(np.broadcast_to(moves, closeness.shape), steps, -1)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.ravel()))


def _units(column: pa.ListArray, width: int) -> np.ndarray:
    rows = matrix(column, width, "float64")
    # The first division keeps squares of very large or small components in range.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of 0..n-1 reaches over the links a-b."""
    root = np.arange(n)
    while len(a):
        x, y = root[a], root[b]
        a, b, x, y = (v[x != y] for v in (a, b, x, y))
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def _met(cell: np.ndarray, visited: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By pair and table: whether they meet in the left one's cell, and in the right one's."""
    same = cell[left] == cell[right]
    return (
        same | (visited[right] == cell[left][..., None]).any(axis=2),
        same | (visited[left] == cell[right][..., None]).any(axis=2),
    )


def _compare(rows: pa.Table, width: int, tables: int, visits: int, threshold: float) -> pa.RecordBatch:
    """Links of complete groups of rows: per vector how many copies it is linked to, and a vector that it reaches."""
    rows = rows.combine_chunks()
    column = lambda name: rows.column(name).chunk(0)
    number = lambda name: column(name).to_numpy()
    ids, copies, place, side = number("id"), number("copies"), number("place"), number("side")
    cell = matrix(column("homes"), tables, "int64")
    visited = matrix(column("visited"), tables * visits, "int64").reshape(-1, tables, visits)
    units = _units(column("vector"), width)
    group = np.r_[0, np.cumsum(_changes(rows))]
    resident, table = place < tables, np.where(place < tables, place, (place - tables) // visits)
    here = np.where(resident, cell[np.arange(len(ids)), table], visited[np.arange(len(ids)), table, (place - tables) % visits])
    # Every row meets those after it in its group.
    after = np.searchsorted(group, group, side="right") - np.arange(len(ids)) - 1
    ends = np.cumsum(after)
    links = np.zeros(len(ids), np.int64)
    joined = []
    start = 0
    while start < len(ids):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - after[start] + _PAIRS)))
        n = after[start:stop]
        left = np.repeat(np.arange(start, stop), n)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        start = stop
        # Sides 0 and 1 are two blocks of one crowd, compared with each other only; side 2 is a block on its own.
        wanted = (resident[left] | resident[right]) & ((side[left] != side[right]) | (side[left] == 2))
        left, right = left[wanted], right[wanted]
        near = np.einsum("ij,ij->i", units[left], units[right]) >= threshold
        left, right = left[near], right[near]
        joined.append((left, right))
        # A pair counts in the first table where it meets, and there in the smaller cell if it meets in both.
        in_left, in_right = _met(cell, visited, left, right)
        at = table[left]
        first = (in_left | in_right).argmax(axis=1) == at
        each = np.arange(len(left))
        smaller = np.minimum(
            np.where(in_left[each, at], cell[left, at], np.iinfo(np.int64).max),
            np.where(in_right[each, at], cell[right, at], np.iinfo(np.int64).max),
        )
        counts = first & (smaller == here[left])
        np.add.at(links, left[counts], copies[right[counts]])
        np.add.at(links, right[counts], copies[left[counts]])
    a, b = (np.concatenate(x) for x in zip(*joined, strict=True))
    reached = ids[_roots(len(ids), a, b)]
    linked = np.union1d(a, b)
    return pa.RecordBatch.from_arrays([pa.array(v[linked]) for v in (ids, links, reached)], ["id", "links", "reached"])


_GROUP = ["cell", "low", "high"]


def _changes(rows: pa.Table) -> np.ndarray:
    """Where the next row belongs to another group."""
    keys = [rows.column(name).to_numpy() for name in _GROUP]
    return np.logical_or.reduce([k[1:] != k[:-1] for k in keys])


def _link_groups(batches: Iterator[pa.RecordBatch], *how: float) -> Iterator[pa.RecordBatch]:
    """Compare sorted rows group by group; a batch's last group may go on in the next batch."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        if not len(rows):
            continue
        ends = np.flatnonzero(_changes(rows))
        done = int(ends[-1]) + 1 if len(ends) else 0
        if done:
            yield _compare(rows.slice(0, done), *how)
        held = rows.slice(done)
    if held is not None and len(held):
        yield _compare(held, *how)


def link_near_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    tables: int = TABLES, blocks: int = BLOCKS, visits: int = VISITS,
) -> DataFrame:
    """(key, n_links, component_id) for every row of ``vectors``.

    ``n_links`` counts the other rows found with the same label and a cosine of at least
    ``threshold``; ``component_id`` is the smallest key reachable over such links, the row's
    own included.  Exact copies are always found.  The search for others misses few (of pairs
    right at the threshold about one in a hundred) and reports none below it.

    Rows without label, and vectors that are null, all zeros or hold null or non-finite
    components, link with nothing.  Shorter vectors count as padded with zeros.  Rows that repeat
    a key count each.  Rows without key take part but never name a component.
    """
    # Two seeds make 128 bits, so different vectors don't share a digest.
    digest = [F.xxhash64(vector).alias("h1"), F.xxhash64(F.lit(1), vector).alias("h2")]
    usable = finite(vector) & F.exists(vector, lambda x: x != 0) & F.col(label).isNotNull()
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"), usable.alias("usable"), *digest)
    same = ["label", "h1", "h2"]
    distinct = rows.where("usable").groupBy(*same).agg(
        F.any_value("vector").alias("vector"), F.min("key").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    distinct = staged(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    width = max(8 * blocks, distinct.agg(F.max(F.size("vector"))).first()[0] or 0)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = LatticeHash(width, threshold, tables, blocks, visits)
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                home, visited = lattice.cells(_units(part.column("vector"), width))
                names = [*part.schema.names, "homes", "visited"]
                yield pa.RecordBatch.from_arrays([*part.columns, _lists(home), _lists(visited.reshape(len(home), -1))], names)

    kinds = f"id long, label {distinct.schema['label'].dataType.simpleString()}, copies long, vector {distinct.schema['vector'].dataType.simpleString()}"
    placed = staged(
        distinct.select("id", "label", "copies", "vector").mapInArrow(hashed, f"{kinds}, homes array<long>, visited array<long>"), "lattice-cells"
    )
    stays = placed.select("id", "label", F.posexplode(F.concat("homes", "visited")).alias("place", "cell")).select(
        "id", "place", F.xxhash64("label", "cell").alias("cell")
    )
    # Only cells with a resident and someone else matter; vectors travel to these alone.
    shared = stays.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("_least")).where((F.col("n") > 1) & (F.col("_least") < tables))
    crowds = F.ceil(F.col("n") / _CROWD).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("crowds")).cast("int")
    members = stays.join(shared.select("cell", crowds.alias("crowds")), "cell").withColumn("own", own).select(
        "id", "place", "cell", "own", F.explode(F.sequence(F.lit(0), F.col("crowds") - 1)).alias("other")
    ).select(
        "id", "place", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side"),
    )
    grouped = members.join(placed.drop("label"), "id").repartition(*_GROUP).sortWithinPartitions(*_GROUP)
    found = staged(
        grouped.mapInArrow(lambda batches: _link_groups(batches, width, tables, visits, threshold), "id long, links long, reached long"), "vector-links"
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    rooted = distinct.drop("vector").join(counts, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component"))
    known = rooted.join(firsts, "root").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component"
    )
    taken = rows.where("usable").join(known, same).select("key", "n_links", "component")
    alone = rows.where(~F.col("usable")).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component"))
    return taken.union(alone).select(F.col("key").alias(key), "n_links", F.col("component").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Links and group of every vector of the source folder; one vector of each group is kept."""
    linked = link_near_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
