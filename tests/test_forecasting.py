"""District forecasts: picking winners, saved models, back-tests that don't look ahead, and compared inputs."""

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from hustings import schemas
from hustings.operators import forecasting as fc
from hustings.operators.features import split_by_year, usable_rows

GRID = {"max_depth": [3], "min_samples_split": [10], "min_samples_leaf": [2], "max_features": ["sqrt"]}


@pytest.fixture(scope="module")
def rows(spark):
    """Invented candidacies of four elections, in which incumbents and much-liked candidates tend to win."""
    rnd = random.Random(3)
    out = []
    for i in range(400):
        year, district = 2010 + i % 4, f"001-{i // 4 % 20}"
        likes, sortant = rnd.randint(0, 100), rnd.random() < 0.2
        stats = {c: 0 for c in schemas.STAT_COLUMNS} | {"sum_likes_last_week": likes}
        out.append(dict(
            id=i, id_candidat=i // 2, annee_election=year, code_circonscription=district if i % 50 else None, prenom="A", nom=f"N{i}",
            sexe=rnd.choice(["F", "M", None]), nom_derniere_election=rnd.choice("AB") if year < 2013 else "C", sortant=sortant,
            dissident=None if i % 31 == 0 else False, parti_vainqueur_presidentielles=0, age=30 + i % 40, compte_twitter=False, xp_twitter=5,
            resultat_election=int(likes + 40 * sortant > 95) if year < 2013 or i % 3 else None, **stats,
        ))
    return spark.createDataFrame(out, schema=", ".join(
        f"{c} {'string' if c in ('code_circonscription', 'prenom', 'nom', 'sexe', 'nom_derniere_election') else 'boolean' if c in ('sortant', 'dissident', 'compte_twitter') else 'long'}"
        for c in out[0]
    )).cache()


def test_saved_model_scores_each_candidacy_alone(spark, rows, tmp_path):
    model = fc.fit_on_earlier(rows, 2013, str(tmp_path / "fit"), GRID)
    model.write().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    latest = rows.where("annee_election = 2013")
    together = {r.id: r for r in fc.win_probability(loaded, latest).collect()}
    assert len(together) == 100 and rows.columns + ["probability"] == list(together[3].asDict())
    for i in (3, 7, 31 * 13):
        for r in fc.win_probability(loaded, latest.where(F.col("id") == i)).collect():
            assert r == together[i]
    assert all((r.probability is None) == (r.dissident is None) for r in together.values())
    assert all(r.probability is None or 0 <= r.probability <= 1 for r in together.values())


def test_winners_by_probability_then_id(spark):
    scored = spark.createDataFrame(
        [(1, "a", 0.2), (2, "a", 0.7), (3, "a", 0.7), (4, "a", None), (5, "b", None), (6, None, 0.9), (7, None, 0.8)],
        "id long, code_circonscription string, probability double",
    )
    got = {r.id: (r.rank, r.forecast_winner) for r in fc.pick_winners(scored).collect()}
    assert got == {1: (3, False), 2: (1, True), 3: (2, False), 4: (4, False), 5: (1, False), 6: (None, False), 7: (None, False)}


def test_later_results_change_no_earlier_forecast(rows, tmp_path):
    turned = rows.withColumn("resultat_election", F.when(F.col("annee_election") >= 2012, 1 - F.col("resultat_election")).otherwise(F.col("resultat_election")))
    picks = []
    for i, table in enumerate((rows, turned)):
        model = fc.fit_on_earlier(table, 2012, str(tmp_path / str(i)), GRID)
        scored = fc.pick_winners(fc.win_probability(model, table.where("annee_election = 2012")))
        picks.append(sorted(r.id for r in scored.where("forecast_winner").collect()))
    assert picks[0] == picks[1] and len(picks[0]) == len({i // 4 % 20 for i in picks[0]}) > 10


def test_years_without_winners_or_training_rows(rows, tmp_path):
    assert fc.fit_on_earlier(rows, 2010, str(tmp_path / "none"), GRID) is None
    lost = rows.withColumn("resultat_election", F.lit(0).cast("long"))
    never = fc.win_probability(fc.fit_on_earlier(lost, 2012, str(tmp_path / "lost"), GRID), rows.where("annee_election = 2012"))
    assert never.where("probability > 0").count() == 0
    picked = fc.pick_winners(fc.win_probability(None, lost.where("annee_election = 2012")))
    assert [tuple(r) for r in fc.district_hits(picked).collect()] == [(2012, 0, 0, 0)]


def test_hits_equal_plain_count(rows):
    picked = fc.pick_winners(rows.withColumn("probability", F.col("sum_likes_last_week") / 100.0)).cache()
    got = {r.annee: tuple(r)[1:] for r in fc.district_hits(picked).collect()}
    for year in range(2010, 2014):
        won = [r for r in picked.collect() if r.annee_election == year and r.code_circonscription and r.resultat_election == 1]
        sets = [{r.code_circonscription for r in won if mark(r)} for mark in (lambda r: True, lambda r: r.forecast_winner, lambda r: r.sortant)]
        assert got[year] == tuple(map(len, sets))


def test_compared_models_know_only_their_inputs_and_training_rows(spark, rows, tmp_path):
    split = usable_rows(split_by_year(rows.drop(*["id", "code_circonscription", "prenom", "nom"]), 2012, keep_keys=True))
    # Here likes alone decide, and every statistic tells them.
    likes = F.col("sum_likes_last_week")
    split = split.withColumns({c: likes for c in schemas.STAT_COLUMNS} | {"resultat_election": (likes > 70).cast("long")}).cache()
    got = {(r.inputs, r.split): r for r in fc.compare_inputs(split, str(tmp_path / "a"), GRID).collect()}
    assert set(got) == {(i, s) for i in ("profile", "engagement", "both") for s in ("train", "test")}
    assert got["engagement", "test"].f1 > got["profile", "test"].f1
    test = split.where("split = 'test'")
    for name in fc.INPUT_SETS:
        model = PipelineModel.load(str(tmp_path / "a" / name / "pipeline"))
        scored = model.transform(test).select("resultat_election", "prediction").collect()
        right = sum(r.resultat_election == r.prediction for r in scored)
        assert got[name, "test"].accuracy == pytest.approx(right / len(scored))
        assert spark.read.json(str(tmp_path / "a" / name / "setting")).first().setting
        others = [c for c in fc.INPUT_SETS["both"] if c not in fc.INPUT_SETS[name]]
        changed = model.transform(test.withColumns({c: F.lit(None).cast(test.schema[c].dataType) for c in others}))
        assert [r.prediction for r in changed.select("prediction").collect()] == [r.prediction for r in scored]
    turned = split.withColumn("resultat_election", F.when(F.col("split") == "test", 1 - F.col("resultat_election")).otherwise(F.col("resultat_election")))
    again = {(r.inputs, r.split): r for r in fc.compare_inputs(turned, str(tmp_path / "b"), GRID).collect()}
    assert all(again[i, "train"] == got[i, "train"] for i in fc.INPUT_SETS)
    assert all(again[i, "test"].accuracy == pytest.approx(1 - got[i, "test"].accuracy) for i in fc.INPUT_SETS)
    assert fc.compare_inputs(test, str(tmp_path / "c"), GRID).count() == 0
