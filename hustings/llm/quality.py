"""Quality rules: simple text statistics and a likelihood ratio of hashed n-grams.

A document's score is the mean, over its n-grams, of
``log p(bucket | trusted text) - log p(bucket | whole corpus)``.  The n-grams are
all words, all pairs of neighbouring words, and the last characters of every
word, hashed into a fixed number of buckets, so the model is a vector of bounded
size however large the corpus is.  Everything is built-in SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.llm.tables import let, staged, words

SYMBOLS = "#*$%&|<>"
_IN_WORD = r"[^\x20\x09-\x0D]"
_WINDOW = 8
#: Characters at the end of a word that count besides the word: they carry inflection and attached signs.
_ENDING = 3


@dataclass(frozen=True)
class QualityConfig:
    """Parameters of the likelihood-ratio filter.

    ``labelled_rows`` bounds the sample of labelled documents that the trusted
    distribution and the threshold are fitted on; corpus counts use every row.
    """

    buckets: int = 1 << 15
    labelled_rows: int = 20_000
    smoothing: float = 1.0
    tolerance: float = 0.01
    min_words: int = 20
    max_repeat_percent: int = 30


def _joined(hashes: Column, step: int) -> Column:
    """Hash each element with the one ``step`` places on; shorter by ``step``."""
    left = F.slice(hashes, 1, F.greatest(F.size(hashes) - step, F.lit(0)))
    return F.zip_with(left, F.slice(hashes, step + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def _repeated_words(pairs: Column) -> Column:
    """How many words lie in a window of eight that occurs at least twice.

    ``pairs`` holds the hashes of neighbouring words; joined twice more they
    stand for eight words each.
    """
    located = lambda w: F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda s, other: F.coalesce(s["h"] == other["h"], F.lit(False))
    starts = lambda x: F.array_sort(F.filter(
        F.transform(x, lambda s, k: F.when(same(s, F.get(x, k - 1)) | same(s, F.get(x, k + 1)), s["i"])),
        lambda i: i.isNotNull(),
    ))
    # A start covers its window up to the next start, so no word counts twice.
    covered = lambda x: F.aggregate(
        F.transform(x, lambda s, k: F.least(F.lit(_WINDOW), F.coalesce(F.get(x, k + 1) - s, F.lit(_WINDOW)))),
        F.lit(0), lambda total, n: total + n,
    )
    count = lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), let(located(w), lambda x: let(starts(x), covered))
    ).otherwise(F.lit(0))
    windows = let(_joined(pairs, 2), lambda fours: _joined(fours, 4))
    return F.when(F.size(pairs) >= _WINDOW, let(windows, count)).otherwise(F.lit(0))


def _grams(word_list: Column, hashes: Column, pairs: Column) -> list[Column]:
    """Arrays of the hashed n-grams of a text: its words, pairs of neighbours, and word endings."""
    return [hashes, pairs, F.transform(word_list, lambda w: F.xxhash64(F.substring(w, -_ENDING, _ENDING)))]


def _bucket(gram: Column, buckets: int) -> Column:
    return F.pmod(gram, F.lit(buckets)).cast("int")


def _hashed(word_list: Column, body: Callable[[Column, Column], Column]) -> Column:
    """``body`` of the hashes of words and of pairs of neighbours, each computed once."""
    return let(F.transform(word_list, lambda w: F.xxhash64(w)), lambda h: let(_joined(h, 1), lambda pairs: body(h, pairs)))


def _score(grams: list[Column], weights: Column, buckets: int) -> Column:
    """The mean weight of the text's n-grams, 0 for a text without any."""
    total, size = F.lit(0.0), F.lit(0)
    for some in grams:
        total = F.aggregate(some, total, lambda acc, g: acc + F.get(weights, _bucket(g, buckets)))
        size = size + F.size(some)
    return F.when(size > 0, total / size).otherwise(F.lit(0.0))


def with_text_statistics(
    docs: DataFrame, config: QualityConfig = QualityConfig(), text: str = "text", fitted: bool = False
) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    A null text counts as having no words.  ``n_repeat_words`` counts words that
    lie in an eight-word window occurring at least twice in the text.  If ``docs``
    holds a ``fitted`` model in ``_weights`` and ``_threshold``, also add ``score``
    and ``kept``.  Input columns with the same names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(_IN_WORD))
    by_word = lambda w: F.struct(
        F.size(w).cast("long").alias("words"),
        F.length(F.array_join(w, "")).cast("long").alias("chars"),
        _hashed(w, lambda h, pairs: F.struct(
            _repeated_words(pairs).cast("long").alias("repeated"),
            *([_score(_grams(w, h, pairs), F.col("_weights"), config.buckets).alias("score")] if fitted else []),
        )).alias("hashed"),
    )

    def judged(s: Column) -> Column:
        failed = (s["words"] < config.min_words) | (100 * s["hashed"]["repeated"] > config.max_repeat_percent * s["words"])
        kept = ~failed & F.coalesce(s["hashed"]["score"] >= F.col("_threshold"), F.lit(True)) if fitted else ~failed
        return F.struct(s.alias("counts"), failed.alias("failed"), kept.alias("kept"))

    # One expression holds the verdict, so a filter on it reads each text once.
    out = docs.withColumn("_by_word", let(let(words(F.col(text)), by_word), judged))
    out = out.withColumns({
        "n_words": F.col("_by_word.counts.words"),
        "word_chars": F.col("_by_word.counts.chars"),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_by_word.counts.hashed.repeated"),
        "base_failed": F.col("_by_word.failed"),
    } | ({"score": F.col("_by_word.counts.hashed.score"), "kept": F.col("_by_word.kept")} if fitted else {}))
    return out.drop("_by_word")


def _labelled_sample(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids in hash order: id, good, and the half each belongs to."""
    order = F.xxhash64("doc_id")
    return (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg((F.min("quality") > 0).alias("_good"))
        .orderBy(order, "doc_id").limit(rows)
        .select("doc_id", "_good", (F.pmod(order, F.lit(2)) == 0).alias("_counts"))
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig(), text: str = "text"
) -> DataFrame:
    """One row: ``weights`` (log ratio per bucket) and ``threshold``.

    The corpus distribution counts every document.  The trusted distribution
    counts one half of the labelled sample's good documents; the other half sets
    the threshold, midway between neighbouring scores: the lowest that separates
    good from bad almost as well as the best one, so doubtful documents stay.  Without good or without bad documents the
    threshold is null and rejects nothing.
    """
    size = config.buckets
    # Bounded by config.labelled_rows.
    sample = F.broadcast(staged(_labelled_sample(labels, config.labelled_rows), "quality-labels"))
    rows = docs.select("doc_id", text).join(sample, "doc_id", "left")
    grams = let(words(F.col(text)), lambda w: _hashed(w, lambda h, pairs: F.transform(
        F.concat(*_grams(w, h, pairs)), lambda g: _bucket(g, size))))
    trusted = F.coalesce(F.col("_good") & F.col("_counts"), F.lit(False)).cast("long")
    counts = (
        # The outer form keeps the optimizer from computing the n-grams a second time in a filter.
        rows.select(trusted.alias("_trusted"), F.explode_outer(grams).alias("bucket"))
        .where("bucket is not null")
        .groupBy("bucket").agg(F.sum("_trusted").alias("trusted"), F.count(F.lit(1)).alias("corpus"))
    )
    every = docs.sparkSession.range(size).select(F.col("id").cast("int").alias("bucket"))
    counts = staged(every.join(counts, "bucket", "left").fillna(0), "quality-counts")
    a = F.lit(float(config.smoothing))
    totals = counts.agg(F.sum("trusted").alias("_t"), F.sum("corpus").alias("_c"))
    share = lambda n, total: F.log((F.col(n) + a) / (F.col(total) + a * size))
    ratio = F.when(F.col("_t") > 0, share("trusted", "_t") - share("corpus", "_c")).otherwise(F.lit(0.0))
    weights = staged(
        counts.select("bucket", "trusted", "corpus", totals.select("_t").scalar().alias("_t"),
                      totals.select("_c").scalar().alias("_c"))
        .select(F.struct("bucket", ratio.alias("w")).alias("s"))
        .agg(F.transform(F.array_sort(F.collect_list("s")), lambda s: s["w"]).alias("weights")),
        "quality-weights",
    )
    held_out = docs.select("doc_id", text).join(sample.where("not _counts"), "doc_id")
    score = let(words(F.col(text)), lambda w: _hashed(
        w, lambda h, pairs: _score(_grams(w, h, pairs), F.col("_weights"), size)))
    scores = staged(
        held_out.withColumn("_weights", weights.scalar())
        .select(score.alias("score"), "_good"),
        "quality-scores",
    )
    # At most config.labelled_rows rows reach this window.
    below = Window.orderBy("score").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    good, bad = F.col("_good").cast("int"), (~F.col("_good")).cast("int")
    cuts = scores.select(
        "score",
        F.lead("score").over(Window.orderBy("score")).alias("_next"),
        (F.sum(bad).over(below) / F.nullif(F.sum(bad).over(whole), F.lit(0))
         - F.sum(good).over(below) / F.nullif(F.sum(good).over(whole), F.lit(0))).alias("_gain"),
    ).where("_gain > 0 and _next > score")
    best = F.max("_gain").over(whole)
    threshold = (
        cuts.select((F.col("score") + F.col("_next")).alias("_sum"), (F.col("_gain") >= best - config.tolerance).alias("_near"))
        .where("_near").agg((F.min("_sum") / 2).alias("threshold"))
    )
    return staged(weights.select("weights", threshold.scalar().alias("threshold")), "quality-model")


def judge_quality(
    docs: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig(), text: str = "text"
) -> DataFrame:
    """Every document with its text statistics, ``score`` and ``kept``.

    ``labels`` holds (doc_id, quality), quality above 0 meaning trusted.  A
    document is kept if it passes the base rules and scores at least the fitted
    threshold.  An empty table gives an empty result; repeated rows are judged
    alike; a document without id is judged on its text.
    """
    model = fit_quality_model(docs, labels, config, text)
    given = docs.withColumns({f"_{c}": model.select(c).scalar() for c in ("weights", "threshold")})
    return with_text_statistics(given, config, text, fitted=True).drop("_weights", "_threshold")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Statistics and verdict of every document of the source folder."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    judged = judge_quality(docs, spark.read.parquet(f"{source}/labels.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
