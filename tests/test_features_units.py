"""Derived inputs, encodings and folds on invented rows."""

import datetime as dt

from pyspark.sql import functions as F

from hustings.functions.dates import completed_years
from hustings.operators import features as fops


def test_age_of_someone_born_on_29_february(spark):
    df = spark.createDataFrame(
        [(dt.date(1980, 2, 29), dt.date(2021, 2, 28)), (dt.date(1980, 2, 29), dt.date(2021, 3, 1)),
         (dt.date(1980, 6, 12), dt.date(2022, 6, 12)), (None, dt.date(2022, 1, 1))],
        "b date, a date",
    )
    assert [r[0] for r in df.select(completed_years("b", "a")).collect()] == [40, 41, 42, None]


def test_tenure_is_floored_at_zero(spark):
    df = spark.createDataFrame(
        [(dt.date(2015, 1, 1), dt.date(2015, 1, 11)), (dt.date(2020, 1, 1), dt.date(2015, 1, 1)), (None, dt.date(2015, 1, 1))],
        "date_creation_compte date, date_premier_tour date",
    )
    assert [r[0] for r in df.select(fops.account_tenure()).collect()] == [10, 0, 0]


def _split(spark):
    rows = [("train", "F", "A"), ("train", "M", "B"), ("train", "M", "C"), ("test", "F", "Z"), ("test", None, "A")]
    return spark.createDataFrame(rows, "split string, sexe string, nom_derniere_election string")


def test_levels_learnt_on_train_only(spark):
    levels = {(r["column"], r["level"]): (r["index"], r["seen_in_train"]) for r in fops.category_levels(_split(spark)).collect()}
    assert levels[("nom_derniere_election", "A")] == (0, True)
    assert levels[("nom_derniere_election", "C")] == (2, True)
    assert levels[("nom_derniere_election", "Z")] == (3, False)
    assert levels[("sexe", None)] == (2, False)


def test_one_hot_drops_first_level_and_zeroes_unseen(spark):
    codes = {(r["column"], r["level"]): r["encoding"] for r in fops.one_hot_levels(fops.category_levels(_split(spark))).collect()}
    assert codes[("nom_derniere_election", "A")] == [0, 0]
    assert codes[("nom_derniere_election", "B")] == [1, 0]
    assert codes[("nom_derniere_election", "C")] == [0, 1]
    assert codes[("nom_derniere_election", "Z")] == [0, 0]
    assert codes[("sexe", "M")] == [1]


def test_stratified_folds_laws(spark):
    rows = [(i, 2017, 1 if i % 7 == 0 else 0) for i in range(200)] + [(3, 2017, 0)]
    train = spark.createDataFrame(rows, "id_candidat long, annee_election int, resultat_election int").repartition(6)
    folds = fops.stratified_folds(train, 5)
    got = folds.groupBy("resultat_election", "fold").count().collect()
    assert folds.count() == len(rows)
    for label in (0, 1):
        sizes = [r["count"] for r in got if r["resultat_election"] == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    again = fops.stratified_folds(train.repartition(3), 5)
    key = ["id_candidat", "annee_election", "resultat_election", "fold"]
    assert sorted(map(tuple, folds.select(key).collect())) == sorted(map(tuple, again.select(key).collect()))


def test_class_weights_balance(spark):
    rows = spark.createDataFrame([("train", 1)] * 3 + [("train", 0)] * 9 + [("test", 1)], "split string, resultat_election int")
    w = {r["label"]: (r["rows"], r["weight"]) for r in fops.balanced_class_weights(rows).collect()}
    assert w[1][0] * w[1][1] == w[0][0] * w[0][1] == 6.0


def test_select_features_label(spark):
    df = spark.createDataFrame([("train", 1, "F", True)], "split string, zeta int, alpha string, resultat_election boolean")
    out = fops.select_features_label(df)
    assert out.columns == ["alpha", "zeta", "resultat_election"] and out.first()["resultat_election"] == 1
