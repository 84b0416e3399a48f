"""Generic table operators: consecutive ids, running sums, slices, insert-ignore.

Consecutive numbering is done without a window over the whole table (which
would run in one task): rows are range-partitioned on the order and written to
the shared folder once, each with its partition and its position there.  Both
the sizes of the partitions and the final ids are computed from that table.
Range bounds are sampled, so two evaluations of the partitioning need not
agree; the written table fixes one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.session import run_dir

_POSITION_BITS = 33


def _written(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _order_columns(order_by: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _range_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def consecutive_ids(df: DataFrame, order_by: list[str | Column], name: str = "id", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the given order, with no gaps.

    Rows that tie on the order get distinct ids in an unspecified order.
    """
    order = _order_columns(order_by)
    ranged = df.repartitionByRange(_range_partitions(df), *order).sortWithinPartitions(*order)
    # monotonically_increasing_id holds the partition in its upper bits and the position in the lower 33.
    tagged = _written(ranged.withColumn("_mono", F.monotonically_increasing_id()), "numbered").withColumn(
        "_part", F.shiftright("_mono", _POSITION_BITS)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    # One row per partition.
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + local + F.lit(start)).cast("bigint")
    )
    return out.drop("_mono", "_part", "_offset")


def preceding_sums(
    df: DataFrame, order_by: list[str | Column], weight: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """For each row, the sum of ``weight`` over all rows strictly before it in the order.

    With ``partition_by`` the sum restarts at each value of that column (which
    must lead the order).  Rows are range-partitioned on the order and written
    once; a running sum inside each range partition plus the totals of the
    partitions before it gives the global sum.
    """
    order = _order_columns(order_by)
    ranged = _written(
        df.repartitionByRange(_range_partitions(df), *order).withColumn("_part", F.spark_partition_id()), "running-sums"
    )
    group_cols = ["_part"] + ([partition_by] if partition_by else [])
    inside = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    totals = ranged.groupBy(*group_cols).agg(F.sum(weight).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if partition_by:
        before = Window.partitionBy(partition_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    out = local.join(offsets, group_cols)
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_part", "_local", "_offset")


def slice_rows(df: DataFrame, order_by: list[str | Column], offset: int = 0, limit: int = 1000, name: str = "position") -> DataFrame:
    """Rows at positions offset+1 .. offset+limit of the order, with their 1-based position."""
    numbered = consecutive_ids(df, order_by, name)
    return numbered.where((F.col(name) > offset) & (F.col(name) <= offset + limit))


def insert_ignore(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Target plus the incoming rows whose keys are not yet present (stored rows win)."""
    new = incoming.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def conform_columns(df: DataFrame, schema, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename columns, add the schema's absent columns as typed nulls, and keep the schema's order.

    Columns outside the schema are dropped; present ones are cast to the
    schema's type.
    """
    renamed = df.withColumnsRenamed(renames or {})
    present = set(renamed.columns)
    return renamed.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ])
