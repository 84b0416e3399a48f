"""Derived model inputs, the train/test split and categorical encodings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import completed_years
from .relational import consecutive_ids

CATEGORICAL = ["sexe", "nom_derniere_election"]
LABEL = "resultat_election"
MODEL_PASSTHROUGH = ["sortant", "dissident", "parti_vainqueur_presidentielles"]
MODEL_INPUT_COLUMNS = (
    ["annee_election"] + schemas.STAT_COLUMNS + CATEGORICAL + MODEL_PASSTHROUGH
    + ["age", "compte_twitter", "xp_twitter", LABEL]
)


def _date(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")


def add_age(candidates: DataFrame, as_of) -> DataFrame:
    """id and age in completed years on ``as_of`` (a date, date text or column)."""
    return candidates.select("id", completed_years("date_naissance", _date(as_of)).alias("age"))


def account_flag(id_twitter: str = "id_twitter") -> Column:
    """True when there is NO usable account: the inverted meaning is the model's own."""
    return F.col(id_twitter).isNull()


def add_account_flag(candidates: DataFrame) -> DataFrame:
    return candidates.select("id", account_flag().alias("compte_twitter"))


def account_tenure(created: str = "date_creation_compte", first_round: str = "date_premier_tour") -> Column:
    """Days from account creation to the first round; 0 when negative or unknown."""
    return F.coalesce(F.greatest(F.datediff(F.col(first_round), F.col(created)), F.lit(0)), F.lit(0)).cast("int")


def add_account_tenure(candidates: DataFrame, candidacies: DataFrame, elections: DataFrame) -> DataFrame:
    """xp_twitter per distinct (candidate, election year) matching a candidate and an election."""
    keys = candidacies.select("id_candidat", "annee_election").distinct()
    c = candidates.select(F.col("id").alias("id_candidat"), "date_creation_compte")
    e = F.broadcast(elections.select(F.col("annee").alias("annee_election"), "date_premier_tour"))
    return keys.join(c, "id_candidat").join(e, "annee_election").select(
        "id_candidat", "annee_election", account_tenure().alias("xp_twitter")
    )


def prepare_model_input(features: DataFrame, as_of, keep_keys: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Model rows: derived age, account flag and tenure; unused columns dropped; label as 0/1.

    ``keep_keys`` also keeps ``id_candidat`` in front, to identify rows, and ``also`` the columns it names.
    """
    derived = {
        "age": completed_years("date_naissance", _date(as_of)),
        "compte_twitter": account_flag(),
        "xp_twitter": account_tenure(),
        LABEL: F.col(LABEL).cast("int"),
    }
    keys = [*also, *(["id_candidat"] if keep_keys else [])]
    return features.select(*keys, *[derived[c].alias(c) if c in derived else F.col(c) for c in MODEL_INPUT_COLUMNS])


def latest_election_year(elections: DataFrame) -> int:
    """The default held-out year: the latest election (one scalar from a tiny table)."""
    return int(elections.agg(F.max("annee").alias("y")).first()["y"])


def split_column(test_year: int, year: str = "annee_election") -> Column:
    return F.when(F.col(year) == test_year, F.lit("test")).otherwise(F.lit("train"))


def split_by_year(model_rows: DataFrame, test_year: int, keep_keys: bool = False) -> DataFrame:
    """split is 'test' for the held-out year and 'train' otherwise (a null year trains).

    The year is dropped unless ``keep_keys`` asks to keep the row keys.
    """
    rest = [c for c in model_rows.columns if keep_keys or c not in ("annee_election", "id_candidat")]
    return model_rows.select(split_column(test_year).alias("split"), *rest)


def usable_rows(split_rows: DataFrame) -> DataFrame:
    """Rows a model can use: a label and every non-categorical input present."""
    needed = [c for c in split_rows.columns if c not in CATEGORICAL and c != "split"]
    cond = F.lit(True)
    for c in needed:
        cond = cond & F.col(c).isNotNull()
    return split_rows.where(cond)


def category_levels(split_rows: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """Levels of each categorical column, learnt on the train split only.

    One row per column and distinct value in either split (null included):
    column, level, index (0..k-1 in code point order for train levels; k for
    a value unseen in train or null), seen_in_train, and k.  The windows run
    per categorical column over its distinct levels.
    """
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in columns
    ]))
    levels = (
        split_rows.select((F.col("split") == "train").alias("_train"), entries.alias("e"))
        .groupBy("e.column", "e.level")
        .agg(F.bool_or(F.col("_train")).alias("_train"))
    )
    seen = F.col("_train") & F.col("level").isNotNull()
    levels = levels.withColumn("seen_in_train", seen)
    by_column = Window.partitionBy("column")
    rank = Window.partitionBy("column", "seen_in_train").orderBy("level")
    k = F.count_if(F.col("seen_in_train")).over(by_column)
    return levels.select(
        "column", "level",
        F.when(F.col("seen_in_train"), F.row_number().over(rank) - 1).otherwise(k).cast("int").alias("index"),
        "seen_in_train",
        k.cast("int").alias("k"),
    )


def one_hot_levels(levels: DataFrame) -> DataFrame:
    """Drop-first one-hot code of each level: k-1 slots for train levels 2..k; others all zeros."""
    width = F.greatest(F.col("k") - 1, F.lit(0))
    code = F.transform(
        F.array_repeat(F.lit(0), width), lambda _, j: (F.col("index") == j + 1).cast("int")
    )
    return levels.select("column", "level", code.alias("encoding"))


def feature_names(levels: DataFrame, split_columns: list[str]) -> DataFrame:
    """Model feature names in order: one-hot slots first, then other inputs by name."""
    slots = levels.where(F.col("seen_in_train") & (F.col("index") >= 1)).select(
        F.when(F.col("column") == CATEGORICAL[0], 0).otherwise(1).alias("_group"),
        F.col("index"),
        F.concat(F.col("column"), F.lit("_"), F.col("level")).alias("name"),
    )
    others = sorted(c for c in split_columns if c not in CATEGORICAL and c not in ("split", LABEL))
    spark = levels.sparkSession
    rest = spark.createDataFrame([(2, i, n) for i, n in enumerate(others)], "_group int, index int, name string")
    ordered = slots.unionByName(rest)
    w = Window.orderBy("_group", "index")
    return ordered.select((F.row_number().over(w) - 1).cast("int").alias("position"), "name")


def balanced_class_weights(split_rows: DataFrame) -> DataFrame:
    """label, rows and weight n / (2 * rows) over train rows with a label."""
    train = split_rows.where((F.col("split") == "train") & F.col(LABEL).isNotNull())
    counts = train.groupBy(F.col(LABEL).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    total = Window.partitionBy()
    n = F.sum("rows").over(total)
    return counts.select("label", "rows", (n / (F.lit(2.0) * F.col("rows"))).alias("weight"))


def stratified_folds(train: DataFrame, k: int = 5, order_by: list[str] = ("id_candidat", "annee_election")) -> DataFrame:
    """Assign rows to k folds by their rank within their label, modulo k.

    Within each label fold sizes differ by at most one.  Rows are ordered by
    the given keys and then by a hash of the whole row, so the assignment
    depends only on the data, not on the run; identical rows are
    interchangeable.
    """
    keyed = train.withColumn("_label", F.coalesce(F.col(LABEL).cast("int"), F.lit(-1))).withColumn(
        "_tie", F.xxhash64(*[F.col(c) for c in train.columns])
    )
    order = [F.col("_label"), *[F.col(c) for c in order_by], F.col("_tie")]
    numbered = consecutive_ids(keyed, order, "_rank", start=0).drop("_tie")
    first = numbered.groupBy("_label").agg(F.min("_rank").alias("_first"))
    return numbered.join(F.broadcast(first), "_label", "inner").drop("_label").withColumn(
        "fold", F.pmod(F.col("_rank") - F.col("_first"), F.lit(k)).cast("int")
    ).drop("_rank", "_first")


def select_features_label(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """The model inputs sorted by name, followed by the label as 0/1, in one frame."""
    features = sorted(c for c in rows.columns if c not in (label, "split"))
    return rows.select(*features, F.col(label).cast("int").alias(label))
