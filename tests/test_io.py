"""Round trips through the file formats, on invented rows with awkward text."""

import datetime as dt

from pyspark.sql import Row

from hustings import schemas
from hustings.sources import delimited
from hustings.session import run_dir


def test_feature_table_text_round_trip(spark):
    base = {n: None for n in schemas.FEATURE_TABLE_COLUMNS}
    awkward = dict(base, id_candidat=1, prenom='Zoé "Z"', nom="Le; Test\nBis", date_naissance=dt.date(1980, 2, 29),
                   id_twitter=1000000000000000001, compte_verifie=True, annee_election=2017,
                   date_premier_tour=dt.date(2017, 6, 11), parti_vainqueur_presidentielles=1, resultat_election=False,
                   **{n: 7 for n in schemas.STAT_COLUMNS})
    plain = dict(base, id_candidat=2, prenom="Léo", nom="Sans", annee_election=2017, parti_vainqueur_presidentielles=0,
                 **{n: 0 for n in schemas.STAT_COLUMNS})
    df = spark.createDataFrame([Row(**awkward), Row(**plain)], schemas.FEATURE_TABLE)
    path = run_dir(spark, "io-feature")
    delimited.write_feature_table(df, path)
    back = delimited.read_feature_table(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def _posts(spark, archives_):
    """Posts of many small archives, several of each, dealt over four partitions."""
    return spark.range(0, 6 * archives_, numPartitions=4).selectExpr(
        "CAST(id AS STRING) AS id", "array_join(transform(sequence(1, 20), i -> sha2(concat(id, '-', i), 256)), ' ') AS text",
        "TIMESTAMP '2015-03-02 10:20:30' AS created_at",
        "2017 AS year", f"id % {archives_} AS id_twitter",
    )
