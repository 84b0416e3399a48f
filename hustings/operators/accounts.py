"""Account ids that a spreadsheet rounded, recovered from the names of archive files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import digits_to_long

_NUMBER = r"\A[+-]?(?=\.?[0-9])[0-9]*(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z"
# Holds every 64-bit id, and the difference of two such numbers without rounding.
_EXACT = "decimal(37,17)"


def _written_value(text: Column) -> tuple[Column, Column]:
    """The number in a text and half a unit of its last written digit; null for other text."""
    decimals = F.length(F.regexp_extract(text, _NUMBER, 1))
    exponent = F.coalesce(F.regexp_extract(text, _NUMBER, 2).try_cast("int"), F.lit(0))
    half = F.concat(F.lit("5E"), (exponent - decimals - 1).cast("string"))
    return F.when(text.rlike(_NUMBER), text.try_cast(_EXACT)), half.try_cast(_EXACT)


def repair_account_ids(raw_candidates: DataFrame, manifest: DataFrame) -> DataFrame:
    """(id, id_text, id_twitter, status) per candidate with an account id text.

    ``kept``: the text is an id.  ``recovered``: the text is a rounded number such
    as ``1.40294E+18``, and exactly one account that rounds to it has an archive
    under the candidate's username and names.  ``lost``: anything else.
    """
    rows = raw_candidates.where("id_twitter <> ''").select(
        "id", F.col("id_twitter").alias("id_text"), digits_to_long("id_twitter").alias("_own"),
        F.coalesce("username", F.lit("")).alias("username"), "nom", "prenom",
    )
    names = ["username", "nom", "prenom"]
    value, half = _written_value(F.col("id_text"))
    rounded = rows.where("_own is null").select(*names, "id_text").distinct().select(
        "*", value.alias("_value"), half.alias("_half")
    )
    accounts = manifest.where("id_twitter is not null").select(
        F.coalesce("username", F.lit("")).alias("username"), "nom", "prenom", F.col("id_twitter").alias("_account")
    )
    fits = F.abs(F.col("_account").cast("decimal(20,0)") - F.col("_value")) <= F.col("_half")
    found = (
        rounded.join(accounts, names).where(fits)
        .groupBy(*names, "id_text").agg(F.min("_account").alias("_found"), F.max("_account").alias("_last"))
        .where("_found = _last").drop("_last")
    )
    status = F.when(F.col("_own").isNotNull(), "kept").when(F.col("_found").isNotNull(), "recovered").otherwise("lost")
    return rows.join(found, [*names, "id_text"], "left").select(
        "id", "id_text", F.coalesce("_own", "_found").alias("id_twitter"), status.alias("status")
    )
