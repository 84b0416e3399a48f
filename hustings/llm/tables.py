"""Helpers shared by the operators of this package: staged tables and words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.session import run_dir

#: Characters that separate words: the space and U+0009 to U+000D.
SPACES = " \t\n\x0b\x0c\r"
_GAP = r"[\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread of files, not a
    recomputation, and values that depend on the run (row numbers, sampled
    ranges) stay as written.
    """
    path = run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAP), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it.

    The optimizer may move a filter below the projection that defines a column
    and then repeats that column's expression wherever it is used, for an array
    used inside a lambda even once per element.  A lambda variable is safe from it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_blocks(items: Column, size: int = 256) -> Column:
    """An array cut into arrays of at most ``size``.

    Appending to an array or string copies it.  Results built per block and joined at the end
    keep the time of a long text with thousands of items close to linear.
    """
    return let(items, lambda a: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(a), F.lit(1)), F.lit(size)), lambda i: F.slice(a, i, F.lit(size))
    ))


def finite(vector: str) -> Column:
    """Whether a vector is there and holds neither null nor non-finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & ~F.exists(vector, lambda x: F.coalesce(bad(x), F.lit(True)))


def matrix(column: pa.ListArray, width: int, dtype: str) -> np.ndarray:
    """An Arrow column of lists as rows of a matrix; shorter lists count as padded with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width).astype(dtype)
    out = np.zeros((len(sizes), width), dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out
