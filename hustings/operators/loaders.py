"""Typing of the four CSV-born tables.

Raw rows carry CSV text.  Columns are bound by position to the target names
(the files' headers differ from the table names), then typed: an empty field
is null, dates are dd/MM/yyyy (invalid gives null), '1'/'0' are booleans and
account ids are 64-bit numbers only when their text is all digits.  Text is
kept exactly as written: no trimming or case change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.parsing import blank_to_null, digits_to_long, text_to_bool, text_to_date


def bind_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename columns by position; the count must match."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, got {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def _names(schema) -> list[str]:
    return [f.name for f in schema.fields]


def load_candidates(raw: DataFrame) -> DataFrame:
    """One typed row per candidate line; ``id`` is the line position."""
    r = bind_by_position(raw, _names(schemas.RAW_CANDIDATES))
    return r.select(
        F.col("id").cast("bigint").alias("id"),
        blank_to_null("prenom").alias("prenom"),
        blank_to_null("nom").alias("nom"),
        blank_to_null("sexe").alias("sexe"),
        text_to_date("date_naissance").alias("date_naissance"),
        digits_to_long("id_twitter").alias("id_twitter"),
        blank_to_null("username").alias("username"),
        text_to_bool("compte_verifie").alias("compte_verifie"),
        text_to_date("date_creation_compte").alias("date_creation_compte"),
    )


def load_candidacies(raw: DataFrame) -> DataFrame:
    """One typed row per candidacy line; labels stay exactly as written."""
    r = bind_by_position(raw, _names(schemas.RAW_CANDIDACIES))
    return r.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("id_candidat").cast("bigint").alias("id_candidat"),
        F.col("annee_election").cast("int").alias("annee_election"),
        blank_to_null("nom_annee_election").alias("nom_annee_election"),
        F.col("code_departement").cast("int").alias("code_departement"),
        blank_to_null("code_circonscription").alias("code_circonscription"),
        text_to_bool("sortant").alias("sortant"),
        text_to_bool("dissident").alias("dissident"),
        text_to_bool("resultat_election").alias("resultat_election"),
    )


def load_party_aliases(raw: DataFrame) -> DataFrame:
    """Map from a year's party label to its latest label, both as written."""
    r = bind_by_position(raw, _names(schemas.RAW_ALIASES))
    return r.select(
        blank_to_null("nom_annee_election").alias("nom_annee_election"),
        blank_to_null("nom_derniere_election").alias("nom_derniere_election"),
    )


def load_elections(raw: DataFrame) -> DataFrame:
    """Election context: year, first-round date, winning party, three concerns."""
    r = bind_by_position(raw, _names(schemas.RAW_ELECTIONS))
    return r.select(
        F.col("annee").cast("int").alias("annee"),
        text_to_date("date_premier_tour").alias("date_premier_tour"),
        blank_to_null("parti_vainqueur_presidentielles").alias("parti_vainqueur_presidentielles"),
        blank_to_null("preoccupation1").alias("preoccupation1"),
        blank_to_null("preoccupation2").alias("preoccupation2"),
        blank_to_null("preoccupation3").alias("preoccupation3"),
    )
