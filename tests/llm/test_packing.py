import itertools
import os
import random
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hustings.llm.packing import TextEncoder, fullest, pack_pieces, plan_sequences, tokenize_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_fullest_matches_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        counts = [lengths.count(n) for n in range(21)]
        rest = sorted(lengths)[:-1]
        best = max(sum(c) for k in range(len(rest) + 1) for c in itertools.combinations(rest, k)
                   if sum(c) + max(lengths) <= 20)
        got = fullest(counts, 20)
        assert sum(got) == best + max(lengths)
        assert all(got.count(n) <= counts[n] for n in got)


def test_plan_is_near_the_lower_bound():
    rng = random.Random(4)
    lengths = [min(2048, int(rng.lognormvariate(5.5, 1.2)) + 1) for _ in range(20000)]
    plan = plan_sequences({n: lengths.count(n) for n in set(lengths)})
    sequences = 1 + int((plan["sequence"]).max())
    assert sequences <= 1.01 * sum(lengths) / 2048 + 1


@pytest.mark.parametrize("by_word", [True, False])
def test_pieces_round_trip_and_fill_sequences_without_gaps(spark, by_word):
    rng = random.Random(7)
    vocabulary = ["Alpha", "beta,", "don't", "été", "ΑΣ", "x y", "1234", "\x1c!?", "\n\n", "👍🏽", "éa"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 900))) for _ in range(120)] + [None, "", "long word " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("x"))
    packed = pack_pieces(tokenize_pieces(docs.repartition(5), PATH, by_word=by_word)).toPandas()
    whole = Tokenizer.from_file(PATH)
    for doc, rows in packed.sort_values(["doc_id", "piece"]).groupby("doc_id"):
        ids = array("I", b"".join(rows["ids"])).tolist()
        assert ids == whole.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert (rows["length"].iloc[:-1] == 2048).all() and rows["start"].tolist() == [2048 * i for i in rows["piece"]]
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 2048
    assert packed["sequence_id"].nunique() <= packed["length"].sum() // 2048 + 2
    assert pack_pieces(tokenize_pieces(docs.limit(0), PATH)).count() == 0


def test_words_of_all_scripts_get_the_tokenizers_ids():
    """Every letter, alone and behind another, before each kind of stop."""
    letters = [c for c in map(chr, range(0x250, 0x3100)) if c.isalpha()]
    letters += [c for c in map(chr, [*range(0xC0, 0x250), *range(0xF900, 0xFB50), *range(0xAC00, 0xAC80), *range(0x1D400, 0x1D480)]) if c.isalpha()]
    rng = random.Random(9)
    words = [w + stop for c in letters for w, stop in ((c, rng.choice(",.;:!?")), (rng.choice(letters) + c, rng.choice(",.;:!?")))]
    words += ["TAK\u0130,", "\u0906\u0935\u093e\u095b,", "\u0130", "A\u0301,"]
    encoder, whole = TextEncoder(PATH, by_word=True), Tokenizer.from_file(PATH)
    wrong = [w for w in words if array("I", encoder.encode(w)).tolist() != whole.encode(w, add_special_tokens=False).ids]
    assert wrong == []
