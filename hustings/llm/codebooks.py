"""Compact codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by k-means with exact whole-number distances.  Every
entry is the centre of a ball of parts.  Entries more than twice the ball's radius
away are no neighbours and can't win any of its parts.  A part that lies closer to
its centre than half the way to the nearest neighbour belongs to the ball's stable
core and is compared with nothing; the others are compared only with the
neighbours up to twice their own distance from the centre, ring by ring.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.tables import finite, matrix, staged

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Scaled components are held within this size, so that sums of squares fit 64 bits.
_LARGEST = 1 << 25


def nearest_entries(points: np.ndarray, ball: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of the nearest entry of ``book`` for each point, ties to the lower index.

    ``ball`` holds any entry per point to start from; the closer, the fewer comparisons.
    """
    away = ((points - book[ball]) ** 2).sum(axis=1)
    radius = np.zeros(len(book), np.int64)
    np.maximum.at(radius, ball, away)
    gaps = ((book[:, None] - book) ** 2).sum(axis=2)
    np.fill_diagonal(gaps, -1)
    order = np.argsort(gaps, axis=1, kind="stable")
    neighbours = (gaps <= 4 * radius[:, None]).sum(axis=1).max()
    entry, best = ball.copy(), away.copy()
    ring = np.arange(len(points))
    for nth in range(1, neighbours):
        other = order[ball[ring], nth]
        # Squares of whole numbers: an entry at twice the distance may still tie, one beyond can't.
        near = gaps[ball[ring], other] <= 4 * away[ring]
        ring, other = ring[near], other[near]
        if not len(ring):
            break
        apart = ((points[ring] - book[other]) ** 2).sum(axis=1)
        wins = (apart < best[ring]) | ((apart == best[ring]) & (other < entry[ring]))
        entry[ring[wins]], best[ring[wins]] = other[wins], apart[wins]
    return entry, best


def _assign(rows: np.ndarray, balls: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entries, squared distances) by row and part."""
    width = books.shape[2]
    found = [nearest_entries(rows[:, p * width : (p + 1) * width], balls[:, p], books[p]) for p in range(len(books))]
    return np.stack([e for e, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def _balls(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    return matrix(batch.column("balls"), parts, "int64")


def _with_balls(books: np.ndarray) -> Callable:
    """Adds the entries nearest under the first codebooks: the balls from which all later rounds start."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = books.shape
        for batch in batches:
            rows = matrix(batch.column("vector"), parts * width, "int64")
            balls, _ = _assign(rows, np.zeros((len(rows), parts), np.int64), books)
            lists = pa.ListArray.from_arrays(np.arange(0, balls.size + 1, parts, dtype=np.int32), pa.array(balls.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "balls"])

    return add


def _totals(books: np.ndarray) -> Callable:
    """One row per task, part and entry: how many parts it won and their sums by component."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            rows = matrix(batch.column("vector"), parts * width, "int64")
            codes, _ = _assign(rows, _balls(batch, parts), books)
            for p in range(parts):
                won = np.eye(entries)[codes[:, p]]
                counts[p] += won.sum(axis=0).astype(np.int64)
                # Exact: a batch's sums stay far below 2**53.
                sums[p] += (won.T @ rows[:, p * width : (p + 1) * width]).astype(np.int64)
        part, entry = np.nonzero(counts)
        values = sums[part, entry]
        lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, width, dtype=np.int32), pa.array(values.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), lists], ["part", "entry", "n", "sums"])

    return total


def _codes(books: np.ndarray) -> Callable:
    """Every row's code in hexadecimal and its squared distance to what the code stands for."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = books.shape
        for batch in batches:
            rows = matrix(batch.column("vector"), parts * width, "int64")
            codes, away = _assign(rows, _balls(batch, parts), books)
            text = codes.astype(np.uint8).tobytes().hex()
            texts = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(texts, pa.string()), pa.array(away.sum(axis=1))],
                ["id", "label", "code", "error"],
            )

    return code


def fit_codebooks(rows: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` rounds of k-means from ``first``.

    ``rows`` holds ``vector`` and ``balls``.  Each round reads them once; only counts and sums
    per entry reach the driver.  Means are rounded down; entries that win nothing stay.
    """
    books, width = first, first.shape[2]
    for _ in range(rounds):
        totals = rows.select("vector", "balls").mapInArrow(_totals(books), "part long, entry long, n long, sums array<long>")
        means = totals.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.get("sums", F.lit(i))) for i in range(width)])
        books = books.copy()
        for part, entry, n, *sums in means.collect():
            books[part, entry] = [s // n for s in sums]
    return books


def encode_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """(key, code, error, label_error, codebooks_sha256) for every usable row of ``vectors``.

    Components become floor(scale * x); each vector is cut into ``parts`` equal parts.
    ``code`` holds two hexadecimal digits per part.  ``error`` is the squared distance
    between the vector and its code's entries, ``label_error`` its sum over equal labels
    (nulls together), ``codebooks_sha256`` names the codebooks (all components by part,
    entry and position).

    Vectors that are null or hold null or non-finite components are left out.  Rows that
    repeat a key are coded each.  Vectors shorter than the longest, or than a multiple of
    ``parts``, count as padded with zeros.  Scaled components beyond 2**25 count as 2**25.
    With fewer rows than ``entries`` the codebooks are smaller; an empty table gives no rows.
    """
    whole = F.transform(
        vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(_LARGEST)), F.lit(-_LARGEST)).cast("int")
    )
    rows = staged(
        vectors.where(finite(vector)).select(F.col(key).alias("id"), F.col(label).alias("label"), whole.alias("vector")), "whole-vectors"
    )
    width = max(1, -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 0) // parts))
    chosen = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    first = np.zeros((max(1, len(chosen)), parts * width), np.int64)
    for i, (v,) in enumerate(chosen):
        first[i, : len(v)] = v
    first = first.reshape(-1, parts, width).transpose(1, 0, 2)
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}"
    balled = staged(rows.mapInArrow(_with_balls(first), f"{kinds}, vector array<int>, balls array<int>"), "vector-balls")
    books = fit_codebooks(balled, first, rounds)
    coded = staged(balled.mapInArrow(_codes(books), f"{kinds}, code string, error long"), "vector-codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    digest = hashlib.sha256(",".join(str(c) for c in books.ravel()).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def vector_codes(spark: SparkSession, source: str) -> DataFrame:
    """Codes of all vectors of the source folder: 8 parts, 16 entries each."""
    return encode_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))
