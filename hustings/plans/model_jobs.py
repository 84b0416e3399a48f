"""Jobs of the modelling stage: profiles, model inputs, encodings, searches and reports.

Dates that change results are parameters: ``as_of`` for ages (by default
the latest first-round date of the election table, never the day the job
runs) and ``test_year`` for the held-out year (by default the latest
election year).
"""

from __future__ import annotations

import functools

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import engagement as eng
from ..operators import features as fops
from ..operators import forests
from ..operators import modeling as mops
from ..operators import profiling as pops
from ..session import run_dir
from . import inputs
from .engagement_jobs import feature_table


# ------------------------------------------------------------- parameters
def default_as_of(spark: SparkSession, source: str):
    """The latest first-round date: a data-derived date for ages."""
    return inputs.elections(spark, source).agg(F.max("date_premier_tour").alias("d")).first()["d"]


def default_test_year(spark: SparkSession, source: str) -> int:
    return fops.latest_election_year(inputs.elections(spark, source))


def _params(spark, source, as_of, test_year):
    return (as_of or default_as_of(spark, source), test_year or default_test_year(spark, source))


# -------------------------------------------------------------- profiling
def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Type, non-null and null counts of every feature-table column."""
    return pops.column_profile(feature_table(spark, source))


def category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Frequencies of the categorical feature-table columns, nulls as 'NaN'."""
    return pops.category_counts(feature_table(spark, source))


def threshold_counts(spark: SparkSession, source: str) -> DataFrame:
    """Candidacies above fixed engagement thresholds."""
    return pops.threshold_counts(feature_table(spark, source))


def complementary_ecdf(spark: SparkSession, source: str) -> DataFrame:
    """Candidacies above each observed non-zero value of twelve features."""
    return pops.complementary_ecdf(feature_table(spark, source))


def engagement_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate quantiles of the 42 statistics."""
    return pops.engagement_quantiles_approx(feature_table(spark, source))


def party_engagement_summary(spark: SparkSession, source: str) -> DataFrame:
    """Candidacies, winners, accounts and mean engagement per election and party."""
    return pops.party_engagement_summary(feature_table(spark, source))


def _district_inputs(spark: SparkSession, source: str):
    c, cy, a, e, archived = inputs.model_tables(spark, source)
    matching = cy.join(F.broadcast(a.select("nom_annee_election").where(F.col("nom_annee_election").isNotNull())),
                       "nom_annee_election", "left_semi")
    matching = matching.join(F.broadcast(e.select(F.col("annee").alias("annee_election"))), "annee_election", "left_semi")
    matching = matching.join(c.select(F.col("id").alias("id_candidat")), "id_candidat", "left_semi")
    return matching, eng.engagement_features(c, cy, a, e, archived)


def district_engagement_rank(spark: SparkSession, source: str) -> DataFrame:
    """Candidates ranked by last-week likes within their district and election."""
    return pops.district_engagement_rank(*_district_inputs(spark, source))


def district_like_share(spark: SparkSession, source: str) -> DataFrame:
    """Each candidate's share of its district's last-week likes, beside who won."""
    return pops.district_like_share(*_district_inputs(spark, source))


def missingness_matrix(spark: SparkSession, source: str, test_year: int | None = None) -> DataFrame:
    """Null cells of the feature table in the full, train and test sets."""
    return pops.missingness_matrix(feature_table(spark, source), test_year or default_test_year(spark, source))


# ----------------------------------------------------------- model input
def model_input(spark: SparkSession, source: str, as_of=None, keep_keys: bool = False) -> DataFrame:
    as_of = as_of or default_as_of(spark, source)
    return fops.prepare_model_input(feature_table(spark, source), as_of, keep_keys)


def prepare_model_input(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Model rows with age, account flag and tenure derived."""
    return model_input(spark, source, as_of)


def split_rows(spark: SparkSession, source: str, as_of=None, test_year: int | None = None, keep_keys: bool = False) -> DataFrame:
    as_of, test_year = _params(spark, source, as_of, test_year)
    return fops.split_by_year(model_input(spark, source, as_of, keep_keys), test_year, keep_keys)


def split_by_year(spark: SparkSession, source: str, as_of=None, test_year: int | None = None) -> DataFrame:
    """Model rows labelled 'train' or 'test' by election year."""
    return split_rows(spark, source, as_of, test_year)


def class_balance(spark: SparkSession, source: str) -> DataFrame:
    """Winners and losers in the training and test sets."""
    return pops.class_balance(split_rows(spark, source))


def add_age(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Each candidate's age in completed years on ``as_of``."""
    return fops.add_age(inputs.candidates(spark, source), as_of or default_as_of(spark, source))


def add_account_flag(spark: SparkSession, source: str) -> DataFrame:
    """The account flag, true when there is no usable account."""
    return fops.add_account_flag(inputs.candidates(spark, source))


def add_account_tenure(spark: SparkSession, source: str) -> DataFrame:
    """Days from account creation to the first round, floored at zero."""
    return fops.add_account_tenure(inputs.candidates(spark, source), inputs.candidacies(spark, source), inputs.elections(spark, source))


def index_categories(spark: SparkSession, source: str) -> DataFrame:
    """Indices of the categorical levels, learnt on the training split."""
    return fops.category_levels(split_rows(spark, source)).drop("k")


def one_hot_encode(spark: SparkSession, source: str) -> DataFrame:
    """Drop-first one-hot codes of the categorical levels."""
    return fops.one_hot_levels(fops.category_levels(split_rows(spark, source)))


def assemble_features(spark: SparkSession, source: str) -> DataFrame:
    """The ordered model feature names."""
    rows = split_rows(spark, source)
    return fops.feature_names(fops.category_levels(rows), rows.columns)


def balanced_class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Class weights balancing winners and losers in training."""
    return fops.balanced_class_weights(split_rows(spark, source))


def stratified_folds(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """Training rows assigned to k label-stratified folds."""
    train = split_rows(spark, source, keep_keys=True).where(F.col("split") == "train")
    return fops.stratified_folds(train, k).select("id_candidat", "annee_election", fops.LABEL, "fold")


def classification_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Metrics of the incumbent baseline on the training and test sets."""
    rows = split_rows(spark, source).where(F.col(fops.LABEL).isNotNull())
    scored = rows.select("split", fops.LABEL, F.coalesce(F.col("sortant").cast("int"), F.lit(0)).alias("prediction"))
    return mops.classification_metrics(scored)


# ------------------------------------------------------------ searching
def usable_split_rows(spark: SparkSession, source: str, as_of=None, test_year=None) -> DataFrame:
    return fops.usable_rows(split_rows(spark, source, as_of, test_year, keep_keys=True))


#: Tables whose files decide whether a remembered search still holds.
SEARCH_TABLES = ("candidats", "affiliation_elections", "denomination_partis", "contexte_elections", "tweets_archives")


def _search(spark: SparkSession, source: str, kind: str, *args, **kwargs):
    """Grid search of a tree or forest, remembered per session until the input files change.

    With an ``output`` the search runs and writes in any case.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
        [f"{source}/{name}.parquet" for name in SEARCH_TABLES]
    )
    state = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]
    search = _search_once.__wrapped__ if kwargs.get("output") else _search_once
    return search(spark, source, state, kind, *args, **kwargs)


@functools.lru_cache(maxsize=8)
def _search_once(spark: SparkSession, source: str, state: int, kind: str, as_of=None, test_year=None,
                 parallelism: int = 16, grid=None, output: str | None = None):
    """The search itself; ``state`` stands for the content of the input files.

    ``grid`` (a tuple of (parameter, values) pairs) replaces the default grid.
    The fitted model, the chosen setting and the staged training set are
    kept under ``output`` (by default a new folder below the shared folder).
    """
    path = output or run_dir(spark, f"{kind}-model")
    # Folds, weights, encodings and scores all read these rows, so the posts are summed up only once.
    usable_split_rows(spark, source, as_of, test_year).write.mode("overwrite").parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    data, encoder, names = mops.prepare_training(rows, weighted=kind == "tree", stage_dir=f"{path}/training")
    if kind == "tree":
        settings = mops.grid_settings(dict(grid) if grid else mops.TREE_GRID)
        est = mops.sampled_tree(weighted=True)
        maps, index = mops.tree_param_maps(est, settings)
        data = forests.in_few_partitions(data).cache()
        scores = forests.search_trees(data, est, maps, run_dir(spark, "fold-trees"), parallelism=parallelism)
        setting, best = mops.best_setting(settings, scores, index)
        model = mops.refit(data, est, maps[best])
        model.write().overwrite().save(f"{path}/model")
    else:
        settings = mops.grid_settings(dict(grid) if grid else mops.FOREST_GRID)
        index = list(range(len(settings)))
        scores = forests.search_forests(data, settings, run_dir(spark, "fold-forests"))
        setting, best = mops.best_setting(settings, scores, index)
        model = forests.refit_forest(data, setting, path)
    # Encoder and classifier together score new rows.
    PipelineModel(stages=[encoder, model]).write().overwrite().save(f"{path}/pipeline")
    mops.record_setting(spark, path, setting, scores[best])
    return {
        "settings": settings, "scores": scores, "index": index, "setting": setting, "score": scores[best],
        "model": model, "encoder": encoder, "names": names, "path": path, "rows": rows,
    }


def best_tree_path(spark: SparkSession, source: str, as_of=None, test_year: int | None = None) -> str:
    """The folder of the best tree: ``model``, ``pipeline`` (with the encoding) and ``setting``."""
    # The defaults share the search of the other tree jobs.
    if test_year == default_test_year(spark, source):
        test_year = None
    return _search(spark, source, "tree", **{k: v for k, v in (("as_of", as_of), ("test_year", test_year)) if v})["path"]


def cross_validate_tree(spark: SparkSession, source: str) -> DataFrame:
    """Mean positive-class F1 over five stratified folds for every tree setting."""
    s = _search(spark, source, "tree")
    return mops.grid_scores(spark, s["settings"], s["scores"], s["index"], mops.TREE_SCORE_SCHEMA)


def cross_validate_forest(spark: SparkSession, source: str) -> DataFrame:
    """Mean positive-class F1 over five stratified folds for every forest setting."""
    s = _search(spark, source, "forest")
    return mops.grid_scores(spark, s["settings"], s["scores"], s["index"], mops.FOREST_SCORE_SCHEMA)


def _scored(spark, source, kind):
    s = _search(spark, source, kind)
    return s, mops.score_rows(s["model"], s["encoder"], s["rows"])


def train_evaluate_tree(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Metrics of the best class-weighted tree on the training and held-out years.

    The model is saved under ``<output>/model`` and the chosen setting under
    ``<output>/setting``.
    """
    if output:
        s = _search(spark, source, "tree", output=output)
        return mops.classification_metrics(mops.score_rows(s["model"], s["encoder"], s["rows"])).select(
            "split", "accuracy", "f1", "precision", "recall"
        )
    _, scored = _scored(spark, source, "tree")
    return mops.classification_metrics(scored).select("split", "accuracy", "f1", "precision", "recall")


def train_evaluate_forest(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Metrics of the best unweighted forest on the training and held-out years.

    The model is saved under ``<output>/model`` and the chosen setting under
    ``<output>/setting``.
    """
    if output:
        s = _search(spark, source, "forest", output=output)
        return mops.classification_metrics(mops.score_rows(s["model"], s["encoder"], s["rows"])).select(
            "split", "accuracy", "f1", "precision", "recall"
        )
    _, scored = _scored(spark, source, "forest")
    return mops.classification_metrics(scored).select("split", "accuracy", "f1", "precision", "recall")


def predict_candidacies(spark: SparkSession, source: str) -> DataFrame:
    """Every usable candidacy scored by the best tree."""
    _, scored = _scored(spark, source, "tree")
    return scored


def feature_importances(spark: SparkSession, source: str) -> DataFrame:
    """Importance of each feature in the best tree."""
    s = _search(spark, source, "tree")
    return mops.feature_importances(spark, s["model"], s["names"])


def tree_nodes(spark: SparkSession, source: str) -> DataFrame:
    """The best tree's nodes down to depth 3."""
    s = _search(spark, source, "tree")
    return mops.tree_nodes(spark, f"{s['path']}/model", s["names"])
