import os
import random
from array import array

import numpy as np
import pytest
from sentencepiece import SentencePieceTrainer

from hustings.llm.pieces import decode_ids, document_segmentations, encode_n_best, load_model, piece_scores

from ..helpers import sf_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigram_path(tmp_path_factory):
    """A small model of made-up words."""
    rng, prefix = random.Random(4), str(tmp_path_factory.mktemp("pieces") / "unigram")
    word = lambda: "".join(rng.choices(["the", "a", "in", "é", "t", "ing", "st", "on"], k=rng.randint(1, 4)))
    lines = [" ".join(word() for _ in range(8)) for _ in range(500)]
    SentencePieceTrainer.train(sentence_iterator=iter(lines), model_prefix=prefix, model_type="unigram", vocab_size=330,
                               byte_fallback=True, hard_vocab_limit=False, minloglevel=2)
    return f"{prefix}.model"


def plain_arcs(model, text, end):
    found = [(i, *model.pieces[text[i:end]]) for i in range(end) if text[i:end] in model.pieces]
    found = [(i, score, (own,)) for i, own, score in found]
    if text[end - 1] not in model.pieces:
        lowest = min(score for _, score in model.pieces.values())
        found.append((end - 1, lowest - 10, tuple(model.bytes[b] for b in text[end - 1].encode())))
    return found


def every_segmentation(model, text):
    """(score, ids) of all ways to cut a normalized text into pieces."""
    ways = {0: [(0.0, ())]}
    for end in range(1, len(text) + 1):
        ways[end] = [(s + x, ids + own) for i, x, own in plain_arcs(model, text, end) for s, ids in ways[i]]
    return sorted(ways[len(text)], key=lambda w: -w[0])


def every_merging(model, text):
    """{pieces: lowest cost} over all choices of merges to leave out, one decision at a time."""
    order = sorted({x for p, (_, x) in model.pieces.items() if len(p) > 1})
    found = {}

    def decide(symbols, left_out, cost):
        at = [sum(map(len, symbols[:i])) for i in range(len(symbols))]
        open_ = [(-model.pieces[a + b][1], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                 if a + b in model.pieces and (at[i], a, b) not in left_out]
        if not open_:
            found[tuple(symbols)] = min(cost, found.get(tuple(symbols), cost))
            return
        score, i = min(open_)
        a, b = symbols[i : i + 2]
        decide([*symbols[:i], a + b, *symbols[i + 2 :]], left_out, cost)
        decide(symbols, left_out | {(at[i], a, b)}, cost + order.index(-score) + 1)

    decide(list(text), frozenset(), 0)
    return found


def test_first_segmentation_is_the_models_own(unigram_path):
    rng = random.Random(5)
    words = ["government", "the", "running", "  ", "\n", "Été", "😀", "####", "antidisestablishment", "1234", "漢字", "x."]
    texts = ["government", "", " ", *(" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(200))]
    for path in (PATH, unigram_path):
        model = load_model(path, 2)
        for text in texts:
            assert array("I", model.encode(text)[0][1]).tolist() == model.model.encode(text), text


def test_n_best_of_merges_match_all_choices():
    model, rng = load_model(PATH, 5), random.Random(1)
    for _ in range(60):
        text = "".join(rng.choices(["the", "a", " ", "in", "é", "\n", "ß", "😀", "t"], k=rng.randint(0, 5)))
        want = every_merging(model, model.model.normalize(text))
        got = [(-s, ids) for s, ids in model.encode(text)]
        assert [c for c, _ in got] == sorted(want.values())[:5], text
        ids = {b"".join(array("I", (model.pieces[p][0],) if p in model.pieces else model.spelled(p)).tobytes() for p in way): c
               for way, c in want.items()}
        assert all(ids[own] == cost for cost, own in got) and len({own for _, own in got}) == len(got)


def test_n_best_of_a_unigram_model_match_all_segmentations(unigram_path):
    model, rng = load_model(unigram_path, 5), random.Random(1)
    for _ in range(60):
        text = "".join(rng.choices(["the", "a", " ", "in", "é", "\n", "ß", "😀", "t"], k=rng.randint(0, 6)))
        want = every_segmentation(model, model.model.normalize(text))
        got = [(s, tuple(array("I", ids))) for s, ids in model.encode(text)]
        assert [s for s, _ in got] == pytest.approx([s for s, _ in want[:5]]), text
        assert {ids for _, ids in got} <= {ids for _, ids in want} and len(set(got)) == len(got)


def test_texts_come_back(spark):
    texts = [None, "", " ", "  two  blanks ", "line\nbreak\té😀▁x", "word " * 20000, "漢字" * 3000, "a" + "#" * 3000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as ids", "1 as rank")
    got = decode_ids(encode_n_best(docs, PATH, 3), PATH).collect()
    library = load_model(PATH).model
    for r in got:
        assert r.text == (texts[r.doc_id] or "").replace("▁", " ")
        assert r.text == library.decode(array("I", r.ids).tolist())
    assert {r.doc_id for r in got if r["rank"] == 1} == set(range(len(texts)))
    assert encode_n_best(docs.limit(0), PATH).count() == 0


def test_n_best_by_counted_scores_match_all_segmentations(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["the", "then", "a", "in", "\u00e9t\u00e9", "thing", "\u00df", "\U0001f600", "\n"], k=rng.randint(0, 3))) for _ in range(80)]
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    scores = piece_scores(docs, PATH)
    library = load_model(PATH).model
    counts = np.ones(library.get_piece_size())
    for text in texts:
        np.add.at(counts, library.encode(text), 1)
    assert scores == pytest.approx(np.log(counts / counts.sum()))
    model = load_model(PATH, 4, scores)
    got = {}
    for r in encode_n_best(docs, PATH, 4, scores=scores).collect():
        got.setdefault(r.doc_id, {})[r["rank"]] = (r.score, array("I", r.ids).tolist())
    for doc, text in [*enumerate(texts), (99, "")]:
        own = library.encode(text)
        assert got[doc][0] == (pytest.approx(scores[own].sum() if own else 0), own)
        want = every_segmentation(model, library.normalize(text))
        assert [got[doc][i][0] for i in sorted(got[doc])[1:]] == pytest.approx([s for s, _ in want[:4]])
        assert {tuple(ids) for i, (_, ids) in got[doc].items() if i} <= {ids for _, ids in want}


@pytest.mark.parametrize("counted", [False, True])
def test_given_documents_decode_to_themselves(spark, counted):
    got = document_segmentations(spark, sf_dir("sf0.001"), counted=counted).collect()
    # All segmentations of a document stand for one text.
    assert len({r.doc_id for r in got}) == len({(r.doc_id, r.text_crc32) for r in got})
    assert {r["rank"] for r in got} == ({0, 1, 2} if counted else {1, 2})


def test_documents_are_searched_by_probability(spark, tmp_path):
    """The two segmentations of highest probability, beside the model's own encoding."""
    texts = ["the government of the people", "a b", "unhappily"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {(r.doc_id, r["rank"]): r for r in document_segmentations(spark, str(tmp_path), PATH).collect()}
    scores = piece_scores(docs, PATH)
    model = load_model(PATH, 2, scores)
    for doc, text in enumerate(texts):
        want = every_segmentation(model, model.model.normalize(text))[:2]
        assert [got[doc, i].score for i in (1, 2)] == pytest.approx([s for s, _ in want])
        assert got[doc, 0].n_pieces == len(model.model.encode(text))


def test_many_words_at_once_are_found_as_one_by_one(spark):
    """Made-up words: repeated syllables give equally good segmentations, others have characters without a piece."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices(["ha", "th", "e", "ing", "é", "st", "\U0001f600", "ab"], k=rng.randint(1, 12)))
    texts = [" ".join(word() + rng.choice(["", ".", ",\n", "!?"]) for _ in range(60)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = piece_scores(docs, PATH)
    model = load_model(PATH, 2, scores)
    words = list({"▁" + word() for _ in range(500)})
    found = dict(model.search_alike(words))
    assert len(found) > 100
    for text, (score, ids, loss) in found.items():
        best, *others = model.search(text)
        assert (score, ids) == best and loss == pytest.approx(best[0] - others[0][0] if others else float("inf"))
    for text, ways in zip(texts, model.ranked(texts), strict=True):
        assert array("I", ways[0][2]).tolist() == model.model.encode(text)
        assert [way[1:] for way in ways[1:]] == model.encode(text)
