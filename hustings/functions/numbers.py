"""Exact integer arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up_mean(total: str, count: str) -> Column:
    """round(total / count) with halves rounded up, exactly, for total >= 0; 0 if count is 0.

    Integer arithmetic, so 10.5 becomes 11 and no double is involved.
    """
    return F.coalesce(
        F.expr(f"CASE WHEN `{count}` > 0 THEN (2 * `{total}` + `{count}`) div (2 * `{count}`) END"),
        F.lit(0).cast("bigint"),
    ).cast("bigint")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))
