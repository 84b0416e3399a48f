"""The texts are made up; junk is marked by signs attached to words."""

import random

from pyspark.sql import functions as F

from hustings.llm.quality import judge_quality, with_text_statistics


def plain_statistics(text):
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text or "") if w]
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {w for w in windows if windows.count(w) > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered), failed)


def test_statistics_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "a", "x " * 50, "é😀 & b c\x1c#\n\n a \n a \nb"]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(40)]
    part = " ".join(f"p{i}" for i in range(11))
    texts += [f"{part}\n" + " ".join(f"w{i}" for i in range(n)) + f"\n{part}" for n in (5, 40, 100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("x"))
    for r in with_text_statistics(docs).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == plain_statistics(texts[r.doc_id]), texts[r.doc_id]


def test_held_out_documents_are_judged_right(spark):
    rng = random.Random(2)
    syllables = ["lo", "ra", "mi", "ten", "so", "gal", "ver", "din"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    clean = lambda: " ".join(word() for _ in range(rng.randint(25, 200)))
    junk = lambda: " ".join(word() + rng.choice(["###", "$$", "!!"]) for _ in range(rng.randint(25, 200)))
    rows = [(i, junk() if i % 5 == 0 else clean()) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)] + [(None, 1), (5000, None)],
                                   "doc_id long, quality int")
    judged = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    held_out = [(judged[i], i % 5 > 0) for i in range(300, 600)]
    assert sum(a == b for a, b in held_out) >= 0.98 * len(held_out)
    # Without labels only the base rules judge.
    assert all(r.kept for r in judge_quality(docs, labels.limit(0)).collect())
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_junk_that_differs_in_vocabulary_only_is_found(spark):
    rng = random.Random(6)
    endings = ["ing", "ion", "ers", "est"]
    stems = lambda letters: ["".join(rng.choices(letters, k=5)) for _ in range(150)]
    good_words, bad_words = ([s + e for s in stems(x) for e in endings] for x in ("abcdefg", "hijklmn"))
    text = lambda i: " ".join(rng.choices(bad_words if i % 5 == 0 else good_words, k=rng.randint(25, 200)))
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int")
    judged = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    assert sum(judged[i] == (i % 5 > 0) for i in range(300, 600)) >= 0.98 * 300


def test_junk_that_differs_in_word_order_only_is_found(spark):
    rng = random.Random(7)
    names = [f"{a}{b}" for a in "abcdefgh" for b in ("lo", "ra", "mi", "ten", "so")]

    def text(i):
        at, out = rng.randrange(40), []
        for _ in range(rng.randint(60, 200)):
            out.append(names[at])
            at = (at + rng.choice([1, 3, 7, 12])) % 40 if i % 5 else rng.randrange(40)
        return " ".join(out)

    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int")
    judged = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    assert sum(judged[i] == (i % 5 > 0) for i in range(300, 600)) >= 0.95 * 300
