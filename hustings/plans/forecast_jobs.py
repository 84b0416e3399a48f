"""Jobs that forecast district winners, test the forecast on past elections and compare its inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import engagement as eng
from ..operators import features as fops
from ..operators import forecasting as fc
from ..session import run_dir
from . import inputs
from .model_jobs import best_tree_path, default_as_of, default_test_year, usable_split_rows


def candidacy_inputs(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Model inputs of every candidacy with a row in the feature table, with its keys, name and district."""
    features = eng.feature_table(*inputs.model_tables(spark, source), also=("id", "code_circonscription"))
    return fops.prepare_model_input(
        features, as_of or default_as_of(spark, source), keep_keys=True, also=("id", "code_circonscription", "prenom", "nom")
    )


def forecast_district_winners(
    spark: SparkSession, source: str, model_path: str | None = None, as_of=None, test_year: int | None = None
) -> DataFrame:
    """Who is forecast to win each district in ``test_year`` (by default the latest election).

    ``model_path`` names the output folder of an earlier ``train_evaluate_tree`` run; without it
    the model is trained first.  Either way it is loaded from its folder and scores alone.
    """
    test_year = test_year or default_test_year(spark, source)
    path = model_path or best_tree_path(spark, source, as_of, test_year)
    model = PipelineModel.load(f"{path}/pipeline")
    rows = candidacy_inputs(spark, source, as_of).where(F.col("annee_election") == test_year)
    picked = fc.pick_winners(fc.win_probability(model, rows))
    return picked.select(*fc.CANDIDACY_COLUMNS, "probability", "rank", "forecast_winner", F.col(fops.LABEL).cast("boolean").alias("elected"))


def backtest_forecasts(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """For every election but the first: districts that a model of earlier elections, and the incumbents, got right."""
    path = run_dir(spark, "backtest")
    candidacy_inputs(spark, source, as_of).write.parquet(f"{path}/candidacies")
    rows = spark.read.parquet(f"{path}/candidacies")
    # One value per election.
    years = sorted(r[0] for r in rows.select("annee_election").distinct().collect())
    picked = []
    for year in years[1:]:
        model = fc.fit_on_earlier(rows, year, f"{path}/{year}")
        picked.append(fc.pick_winners(fc.win_probability(model, rows.where(F.col("annee_election") == year))))
    nothing = rows.limit(0).withColumns({"probability": F.lit(None).cast("double"), "rank": F.lit(None).cast("int"), "forecast_winner": F.lit(False)})
    return fc.district_hits(reduce(DataFrame.unionByName, picked, nothing))


def compare_model_inputs(spark: SparkSession, source: str, output: str | None = None, as_of=None, test_year: int | None = None) -> DataFrame:
    """Does posting help to forecast winners?  Metrics of trees that know profile, engagement or both, on training rows and ``test_year``.

    The three models and their settings are kept under ``output``.
    """
    path = output or run_dir(spark, "compared-models")
    usable_split_rows(spark, source, as_of, test_year).write.mode("overwrite").parquet(f"{path}/candidacies")
    return fc.compare_inputs(spark.read.parquet(f"{path}/candidacies"), path)
