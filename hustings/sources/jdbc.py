"""Moving tables to and from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite") -> None:
    """Write a table, replacing it; each task writes its partition in batches."""
    df.write.mode(mode).option("batchsize", 10000).jdbc(url, table, properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read a table in parallel, split into ranges of a numeric column.

    The range bounds come from one MIN/MAX query; rows outside them still
    land in the first or last range, so nothing is lost.
    """
    props = properties or {}
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b", properties=props)
        .select(F.col("lo").cast("bigint"), F.col("hi").cast("bigint"))
        .first()
    )
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
        numPartitions=num_partitions, properties=props,
    )
