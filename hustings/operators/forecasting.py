"""Forecasts of who wins each district, their test on past elections, and what they gain from which inputs.

Rows are candidacies with the model's inputs (``prepare_model_input``), their keys
and ``code_circonscription``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import STAT_COLUMNS
from . import modeling as mops
from .features import CATEGORICAL, LABEL, usable_rows
from .forests import in_few_partitions

#: What identifies and describes a candidacy beside the model's inputs.
CANDIDACY_COLUMNS = ["id", "id_candidat", "prenom", "nom", "code_circonscription"]
#: Settings that back-tests and comparisons choose from for each model; all are part of ``modeling.TREE_GRID``.
BACKTEST_GRID = {"max_depth": [3, 5, 10], "min_samples_split": [10], "min_samples_leaf": [2, 5], "max_features": ["sqrt"]}

PROFILE_INPUTS = [*CATEGORICAL, "sortant", "dissident", "parti_vainqueur_presidentielles", "age"]
ENGAGEMENT_INPUTS = [*STAT_COLUMNS, "compte_twitter", "xp_twitter"]
#: What the compared models know about a candidacy.
INPUT_SETS = {"profile": PROFILE_INPUTS, "engagement": ENGAGEMENT_INPUTS, "both": PROFILE_INPUTS + ENGAGEMENT_INPUTS}


def model_inputs(rows: DataFrame) -> list[str]:
    """The non-categorical inputs among the columns of ``rows``."""
    return [c for c in mops.numeric_inputs(rows) if c not in CANDIDACY_COLUMNS]


def win_probability(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """``rows`` with each candidacy's ``probability`` of winning; null if an input other than a category is missing.

    ``model`` holds encoding and classifier.  Every row is scored on its own.  Without a model all probabilities are null.
    """
    if model is None:
        return rows.withColumn("probability", F.lit(None).cast("double"))
    inputs = model_inputs(rows)
    complete = F.lit(True)
    for c in inputs:
        complete = complete & F.col(c).isNotNull()
    # The assembler stops at nulls, so incomplete rows pass through it with zeros.
    filled = rows.select(
        F.struct(*rows.columns).alias("_row"), complete.alias("_complete"), *CATEGORICAL,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in inputs],
    )
    p = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(filled).select("_row.*", F.when(F.col("_complete"), p).alias("probability"))


def pick_winners(scored: DataFrame) -> DataFrame:
    """``scored`` with each candidacy's ``rank`` in its district and whether it is the ``forecast_winner``.

    The most probable comes first, ties by id, unknown probabilities last.  Without a district there is no rank.
    """
    district = F.col("code_circonscription")
    # Candidacies without district don't gather in one group.
    place = Window.partitionBy(district, F.when(district.isNull(), F.col("id"))).orderBy(F.desc_nulls_last("probability"), "id")
    ranked = scored.withColumn("rank", F.when(district.isNotNull(), F.row_number().over(place)))
    wins = (F.col("rank") == 1) & F.col("probability").isNotNull()
    return ranked.withColumn("forecast_winner", F.coalesce(wins, F.lit(False)))


def choose_tree(data: DataFrame, grid: dict[str, list]) -> tuple[RandomForestClassificationModel, dict, float | None]:
    """The class-weighted tree of the best cross-validated setting in ``grid``, that setting and its score.

    ``data`` is a prepared training set.  If it can't fill all folds, the first setting is taken without a score.
    """
    # Naming both classes lets a tree be fitted even where no row has won.
    classes = {"ml_attr": {"type": "nominal", "name": "label", "vals": ["0", "1"]}}
    data = in_few_partitions(data.withMetadata("label", classes)).cache()
    est = mops.sampled_tree(weighted=True)
    settings = mops.grid_settings(grid)
    maps, index = mops.tree_param_maps(est, settings)
    setting, best, score = settings[0], index[0], None
    if data.select("fold").distinct().count() == 5:
        scores = mops.cross_validate(data, est, maps)
        setting, best = mops.best_setting(settings, scores, index)
        score = scores[best]
    model = mops.refit(data, est, maps[best])
    data.unpersist()
    return model, setting, score


def fit_on_earlier(rows: DataFrame, year: int, path: str, grid: dict[str, list] = BACKTEST_GRID) -> PipelineModel | None:
    """Encoding and class-weighted tree learnt from the usable candidacies before ``year`` alone.

    The setting is chosen by cross-validation on the same rows, or the first one if they can't fill
    all folds.  None if there is no usable row.
    """
    earlier = rows.where(F.col("annee_election") < year).select(
        F.lit("train").alias("split"), "id_candidat", "annee_election", *CATEGORICAL, *model_inputs(rows), LABEL
    )
    usable = usable_rows(earlier)
    if usable.isEmpty():
        return None
    data, encoder, _ = mops.prepare_training(usable, weighted=True, stage_dir=f"{path}/training")
    return PipelineModel(stages=[encoder, choose_tree(data, grid)[0]])


def compare_inputs(rows: DataFrame, path: str, grid: dict[str, list] = BACKTEST_GRID) -> DataFrame:
    """Metrics per split of one class-weighted tree for each of ``INPUT_SETS``, all on the same rows.

    ``rows`` are usable candidacies with their keys and ``split``; only training rows decide encodings, weights,
    settings and trees.  Each model (``pipeline``) and its ``setting`` stay in ``<path>/<inputs>``.  Without
    training rows there is no model and no result.
    """
    spark = rows.sparkSession
    result = spark.createDataFrame([], "inputs string, split string, accuracy double, f1 double, precision double, recall double")
    if rows.where("split = 'train'").isEmpty():
        return result
    for name, inputs in INPUT_SETS.items():
        known = rows.select("split", "id_candidat", "annee_election", *inputs, LABEL)
        data, encoder, _ = mops.prepare_training(known, weighted=True, stage_dir=f"{path}/{name}/training")
        model, setting, score = choose_tree(data, grid)
        data.unpersist()
        PipelineModel(stages=[encoder, model]).write().overwrite().save(f"{path}/{name}/pipeline")
        mops.record_setting(spark, f"{path}/{name}", setting, score)
        metrics = mops.classification_metrics(mops.score_rows(model, encoder, known))
        result = result.unionByName(metrics.select(F.lit(name).alias("inputs"), "split", "accuracy", "f1", "precision", "recall"))
    return result


def district_hits(picked: DataFrame) -> DataFrame:
    """Per election year: districts with a known winner, and how many of them the forecast and the incumbents got right.

    ``picked`` holds forecasts beside ``sortant`` and the result as 0/1.
    """
    won = F.coalesce(F.col(LABEL) == 1, F.lit(False))
    right = lambda mark: F.bool_or(won & F.coalesce(F.col(mark), F.lit(False)))
    districts = picked.groupBy("annee_election", "code_circonscription").agg(
        (F.bool_or(won) & F.first("code_circonscription").isNotNull()).alias("known"),
        right("forecast_winner").alias("forecast"), right("sortant").alias("incumbent"),
    )
    return districts.groupBy(F.col("annee_election").alias("annee")).agg(
        F.count_if("known").alias("districts"),
        F.count_if(F.col("known") & F.col("forecast")).alias("forecast_hits"),
        F.count_if(F.col("known") & F.col("incumbent")).alias("incumbent_hits"),
    )
