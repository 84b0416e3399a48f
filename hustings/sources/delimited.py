"""Delimited text: the ';'-separated input files and the feature table export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas


def read_delimited(
    spark: SparkSession,
    path: str,
    names: list[str],
    sep: str = ";",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read delimited files, skipping each header line and binding columns by position.

    Every column is text exactly as written (no trimming; accents and spaces
    kept) except that an empty field is null.  A UTF-8 byte-order mark and
    CRLF line ends are handled by the reader.
    """
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .csv(path)
    )


# Text layout of the stored feature table.
FEATURE_TABLE_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_feature_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the 58-column feature table as ';'-separated UTF-8 text with a header.

    Dates are yyyy-MM-dd, booleans true/false and nulls empty fields; fields
    holding ';', quotes or line breaks are quoted with quotes doubled.
    """
    df.select(*schemas.FEATURE_TABLE_COLUMNS).write.mode(mode).options(**FEATURE_TABLE_OPTIONS).csv(path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored feature table with its explicit schema and three parsed date columns.

    Columns are bound by the names in the header; quoted fields may hold line
    breaks, so each file is parsed whole.
    """
    return (
        spark.read.schema(schemas.FEATURE_TABLE)
        .options(**FEATURE_TABLE_OPTIONS)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
