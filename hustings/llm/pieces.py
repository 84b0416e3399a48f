"""SentencePiece encoding to the N best segmentations, and decoding.

Without further scores the first segmentation is the model's own encoding, and what
comes next depends on the kind of model.

A byte-pair model has no probabilities, only an order of merges, and encodes by
merging neighbours in this order.  Its other segmentations arise when merges are
left out, as in sampling with dropout; merges that come late in the order cost
least.

A unigram model's scores are log-probabilities, and the best segmentations have
the highest sums.  Any model can be searched in this way with log-probabilities that
were counted over encoded texts (``piece_scores``).  A forward Viterbi pass over the
piece lattice gives the best score up to every position.  These scores are exact
estimates for an A* search from the end back to the start, which therefore completes
segmentations in order of their scores.  Pieces hold a word mark only at their start,
so a text is searched word by word and the N best of the whole follow from those of
the words.  For most words only the best segmentation and the distance of the second
are needed, which a Viterbi pass over many words at once gives.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise, repeat
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

_MARK = "\u2581"
#: Words remembered per Python worker, and as many older ones; when full, those not met lately are forgotten.
_REMEMBERED = 30_000
#: Lattice steps remembered per Python worker.
_STEPS = 5_000
#: Longer words are searched one by one, others by up to so many at once.
_LONG, _ALIKE = 40, 2_000
#: Characters of text that are encoded together.
_TOGETHER = 1 << 18
#: Rows per batch that Spark sends to Python.
_BATCH_ROWS = 1_000


def _piece_texts(model: SentencePieceProcessor) -> list[bytes]:
    """What every id stands for; nothing for control and unused pieces."""

    def of(i: int) -> bytes:
        if model.is_unknown(i):
            return " \u2047 ".encode()
        if model.is_control(i) or model.is_unused(i):
            return b""
        name = model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace(_MARK, " ").encode()

    return [of(i) for i in range(model.get_piece_size())]


def _joined(texts: list[bytes], ids: bytes) -> str:
    return b"".join(map(texts.__getitem__, array("I", ids))).decode("utf-8", "replace").removeprefix(" ")


class PieceModel:
    """The pieces of a model with its own or given scores by id, and decoding."""

    def __init__(self, model: SentencePieceProcessor, n: int = 1, scores: np.ndarray | None = None):
        self.model, self.n = model, n
        model, size = self.model, self.model.get_piece_size()
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        names = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        score = model.get_score if scores is None else lambda i: float(scores[i])
        self.pieces = {names[i]: (i, score(i)) for i in range(size) if not special(i) and not model.is_byte(i)}
        #: All pairs of characters inside pieces.
        self.neighbours = {p[i : i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self.unknown = model.unk_id()
        self.text = _piece_texts(model)

    def spelled(self, char: str) -> tuple[int, ...]:
        """The ids of a character without a piece."""
        return tuple(self.bytes[b] for b in char.encode("utf-8", "replace")) if self.bytes else (self.unknown,)

    def encode(self, text: str) -> list[tuple[float, bytes]]:
        """The n best (score, ids) of a text; ids are little-endian unsigned 32-bit numbers."""
        raise NotImplementedError

    def ranked(self, texts: list[str]) -> Iterator[list[tuple[int, float, bytes]]]:
        """The (rank, score, ids) of every text, ranks from 1."""
        for text in texts:
            yield [(rank, *way) for rank, way in enumerate(self.encode(text), 1)]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, without the blank that encoding puts in front."""
        return _joined(self.text, ids)


class MergeModel(PieceModel):
    """A byte-pair model: segmentations by what the merges left out cost.

    A merge costs its place in the order, counted from the end, and a score is
    minus the sum, so the model's own encoding has score 0.
    """

    def __init__(self, model: SentencePieceProcessor, n: int = 1):
        super().__init__(model, n)
        places = {score: i for i, score in enumerate(sorted({x for p, (_, x) in self.pieces.items() if len(p) > 1}), 1)}
        self.cost = np.full(model.get_piece_size(), np.inf)
        self.names = {i: p for p, (i, _) in self.pieces.items()}
        for p, (i, score) in self.pieces.items():
            if len(p) > 1:
                self.cost[i] = places[score]

    def merged(self, text: str, left_out: frozenset[tuple[int, int, int]] = frozenset()) -> tuple[bytes, list[tuple[int, int, int]]]:
        """Ids of a normalized text, and its merges as (start, middle, end), without those left out."""
        size, pieces = len(text), self.pieces
        ends, starts, done = list(range(1, size + 1)), list(range(-1, size)), []
        # ends[i] is the end of the symbol that starts at i, and starts[i] the start of the one before it.
        heap: list[tuple[float, int, int, int]] = []

        def offer(start: int, middle: int) -> None:
            if start >= 0 and middle < size and (found := pieces.get(text[start : ends[middle]])):
                if (start, middle, ends[middle]) not in left_out:
                    heapq.heappush(heap, (-found[1], start, middle, ends[middle]))

        for i in range(size - 1):
            offer(i, i + 1)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            done.append((start, middle, end))
            ends[start], ends[middle] = end, -1
            if end < size:
                starts[end] = start
            offer(starts[start], start)
            offer(start, end)
        ids, at = array("I"), 0
        while at < size:
            piece = text[at : ends[at]]
            ids.extend((pieces[piece][0],) if piece in pieces else self.spelled(piece))
            at = ends[at]
        return ids.tobytes(), done

    def ways(self, text: str) -> list[tuple[float, bytes]]:
        """The n best (cost, ids) of a normalized text."""
        found: dict[bytes, float] = {}
        queue: list[tuple[float, list[tuple[int, int, int]]]] = [(0.0, [])]
        seen = {frozenset()}
        while queue and len(found) < self.n:
            cost, left_out = heapq.heappop(queue)
            ids, merges = self.merged(text, frozenset(left_out))
            found.setdefault(ids, cost)
            for merge in merges:
                more = sorted([*left_out, merge])
                if (key := frozenset(more)) not in seen:
                    seen.add(key)
                    heapq.heappush(queue, (cost + self.cost[self.pieces[text[merge[0] : merge[2]]][0]], more))
        return [(cost, ids) for ids, cost in found.items()]

    def _apart(self, left: int, right: int) -> bool:
        """Whether no merge can join two neighbouring ids; spelled characters are in no piece."""
        a, b = self.names.get(left), self.names.get(right)
        return a is None or b is None or a[-1] + b[0] not in self.neighbours

    def encode(self, text: str) -> list[tuple[float, bytes]]:
        ids = np.array(self.model.encode(text), np.uint32)
        costs, parts = self.cost[ids], []
        # A piece's last merge is its cheapest, as a model learns a merge after those of its halves.
        # So the next segmentations differ only in the parts with the n - 1 cheapest last merges.
        while len(parts) < self.n - 1 and len(ids) and np.isfinite(costs[at := int(costs.argmin())]):
            start, end = at, at + 1
            while start and not self._apart(ids[start - 1], ids[start]):
                start -= 1
            while end < len(ids) and not self._apart(ids[end - 1], ids[end]):
                end += 1
            costs[start:end] = np.inf
            parts.append((start, end, self.ways("".join([self.names[i] for i in ids[start:end].tolist()]))))
        found: list[tuple[float, tuple[tuple[int, int, bytes], ...]]] = [(0.0, ())]
        for start, end, ways in parts:
            found = heapq.nsmallest(self.n, (
                (cost + more, (*changes, (start, end, own)) if more else changes) for cost, changes in found for more, own in ways
            ))
        whole, out = ids.tobytes(), []
        for cost, changes in found:
            at, cut = 0, []
            for start, end, own in sorted(changes):
                cut += whole[4 * at : 4 * start], own
                at = end
            out.append((-float(cost), b"".join(cut) + whole[4 * at :]))
        return out


def _independent_parts(pieces: Iterable[str]) -> re.Pattern[str]:
    """Finds the parts of a normalized text that no piece can cross, mostly words."""
    if any(_MARK in p.lstrip(_MARK) for p in pieces):
        return re.compile("(?s).+")
    if any("\n" in p for p in pieces):
        return re.compile(f"{_MARK}*[^{_MARK}]+|{_MARK}+")
    return re.compile(f"\n|{_MARK}+[^{_MARK}\n]*|[^{_MARK}\n]+")


class OwnParts:
    """A model's own encoding of independent parts, which together are that of the text."""

    def __init__(self, model: SentencePieceProcessor, parts: re.Pattern[str] | None = None):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        names = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_unknown(i)]
        self.parts = parts or _independent_parts(names)
        # Parts are normalized already, marks included.
        proto = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
        plain = proto.normalizer_spec
        plain.precompiled_charsmap = b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
        self.model = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def encode(self, parts: list[str]) -> list[bytes]:
        found = self.model.encode(parts, num_threads=1) if parts else []
        ids = array("I", chain.from_iterable(found)).tobytes()
        return [ids[a:b] for a, b in pairwise(accumulate([4 * len(f) for f in found], initial=0))]


class UnigramModel(PieceModel):
    """Segmentations by the sum of their pieces' log-probabilities."""

    def __init__(self, model: SentencePieceProcessor, n: int = 1, scores: np.ndarray | None = None):
        super().__init__(model, n, scores)
        self.starts = {p[:i] for p in self.pieces for i in range(len(p) + 1)}
        #: Lattice steps seen so far, see ``step``.
        self.steps: dict[str, tuple[str, list[tuple[int, float, tuple[int, ...]]]]] = {}
        #: As the library scores a character without a piece.
        self.unknown_score = min(score for _, score in self.pieces.values()) - 10
        self.parts = _independent_parts(self.pieces)
        #: Parts met lately: score and ids of the best segmentation, how much the second scores less, and the model's own ids.
        self.known: dict[str, tuple[float, bytes, float, bytes]] = {}
        self.older = self.known
        #: With given scores, the model's own encoding comes first, put together from those of the parts.
        self.scores, self.own = scores, OwnParts(model, self.parts) if scores is not None else None
        # The beginnings of pieces as a tree: a node and the next character lead to a node, the root being 0.
        nodes = {start: i for i, start in enumerate(sorted(self.starts, key=len))}
        self.edges = pd.Index(np.array([-1, *(nodes[p[:-1]] << 21 | ord(p[-1]) for p in nodes if p)], np.int64))
        self.node_piece = np.array([self.pieces.get(p, (-1,))[0] for p in nodes], np.int64)
        self.node_score = np.array([self.pieces.get(p, (0, -np.inf))[1] for p in nodes])

    def step(self, seen: str) -> tuple[str, list[tuple[int, float, tuple[int, ...]]]]:
        """The longest end of ``seen`` that starts a piece, and the (length, score, ids) of pieces that end here.

        ``seen`` is the first of these for the position before, and one more
        character.  A character without a piece is spelled in bytes.
        """
        char, left = seen[-1], seen
        while left not in self.starts:
            left = left[1:]
        found = [left[i:] for i in range(len(left)) if left[i:] in self.pieces]
        ends = [(len(p), self.pieces[p][1], (self.pieces[p][0],)) for p in found]
        if char not in self.pieces:
            ends.append((1, self.unknown_score, self.spelled(char)))
        if len(self.steps) >= _STEPS:
            self.steps.clear()
        self.steps[seen] = left, ends
        return left, ends

    def search(self, text: str) -> list[tuple[float, bytes]]:
        """The n best (score, ids) of a part; equal scores come in a fixed order."""
        arcs, best, state, steps = [], [0.0], "", self.steps
        for end, char in enumerate(text, 1):
            state, ends = steps.get(state + char) or self.step(state + char)
            arcs.append(ends)
            top = float("-inf")
            for size, score, _ in ends:
                if (reached := best[end - size] + score) > top:
                    top = reached
            best.append(top)
        # Entries are (score, position, ids from there on, their score), and only the n best are held:
        # each stands for one whole segmentation with this very score.
        held, found = [(best[-1], len(text), (), 0.0)], []
        while held:
            total, end, ids, after = held.pop()
            if not end:
                found.append((total, array("I", ids).tobytes()))
                continue
            for size, score, own in arcs[end - 1]:
                held.append((best[end - size] + score + after, end - size, own + ids, score + after))
            if len(held) > 1:
                held.sort()
                del held[: len(found) - self.n]
        return found

    def search_alike(self, texts: list[str]) -> Iterator[tuple[str, tuple[float, bytes, float]]]:
        """Score and ids of the best segmentation, and how much the second scores less, for many short texts at once.

        Scores of the two best segmentations are carried from the end to the start.  Left out are
        texts with characters that have no piece, and with two equally good segmentations.
        """
        size, n = max(map(len, texts)), len(texts)
        chars = np.array([text.rjust(size, "\0") for text in texts], f"U{size}").view(np.uint32).reshape(n, size).T.astype(np.int64)
        # arcs[i][start] is the score of the piece of i + 1 characters from start on.
        arcs, pieces = [], []
        at, node = np.arange(size * n), np.zeros(size * n, np.int64)
        flat = chars.ravel()
        while at.size:
            node = self.edges.get_indexer(node << 21 | flat[at + len(arcs) * n])
            live = node > 0
            at, node = at[live], node[live]
            score, piece = np.full(size * n, -np.inf), np.zeros(size * n, np.int64)
            score[at], piece[at] = self.node_score[node], self.node_piece[node]
            arcs.append(score.reshape(size, n))
            pieces.append(piece)
            further = at < (size - len(arcs)) * n
            at, node = at[further], node[further]
        best, second = np.full((2, size + 1, n), -np.inf)
        best[size] = 0
        length = np.ones((size, n), np.int64)
        for start in range(size - 1, -1, -1):
            top, low = best[start], second[start]
            for i in range(min(len(arcs), size - start)):
                score = arcs[i][start]
                reached = score + best[start + i + 1]
                np.maximum(low, score + second[start + i + 1], out=low)
                np.maximum(low, np.minimum(top, reached), out=low)
                length[start][reached > top] = i + 1
                np.maximum(top, reached, out=top)
        first, each = size - np.fromiter(map(len, texts), np.int64, n), np.arange(n)
        scores = best[first, each]
        with np.errstate(invalid="ignore"):
            loss = scores - second[first, each]
        sure = np.flatnonzero(np.isfinite(scores) & (loss > 1e-6))
        ids, place = np.full((len(sure), size), -1, np.int64), first[sure]
        pieces = np.stack(pieces)
        for i in range(size):
            open_ = np.flatnonzero(place < size)
            cell = place[open_] * n + sure[open_]
            step = length.ravel()[cell]
            ids[open_, i] = pieces[step - 1, cell]
            place[open_] += step
        found = ids[ids >= 0].astype(np.uint32).tobytes()
        cuts = pairwise([0, *(4 * (ids >= 0).sum(axis=1).cumsum()).tolist()])
        for i, score, less, (a, b) in zip(sure.tolist(), scores[sure].tolist(), loss[sure].tolist(), cuts, strict=True):
            yield texts[i], (score, found[a:b], less)

    def learn(self, parts: Iterable[str]) -> None:
        """Put all of these parts among the known ones."""
        if len(self.known) > _REMEMBERED:
            self.older, self.known = self.known, {}
            self.steps.clear()
        known, older, neighbours = self.known, self.older, self.neighbours
        stems, longer = {}, []
        for text in dict.fromkeys(parts):
            if text in known:
                continue
            if text in older:
                known[text] = older[text]
            elif len(text) < 2 or text[-2:] in neighbours:
                stems[text] = None
            else:
                # What follows a stem, such as punctuation, is put on.
                end = self._stem(text)
                longer.append((text, end))
                stems |= dict.fromkeys((text[:end], *text[end:]))
        new, alike, found = [text for text in stems if text not in known], {}, {}
        for text in new:
            if len(text) <= _LONG:
                alike.setdefault((len(text) + 3) // 4, []).append(text)
        for texts in alike.values():
            for at in range(0, len(texts), _ALIKE):
                found.update(self.search_alike(texts[at : at + _ALIKE]))
        for text, own in zip(new, self.own.encode(new) if self.own else repeat(b"")):
            if (best := found.get(text)) is None:
                ways = self.search(text)
                best = *ways[0], ways[0][0] - ways[1][0] if len(ways) > 1 else float("inf")
            known[text] = *best, own
        for text, end in longer:
            scores, ids, losses, own = zip(*[known[t] for t in (text[:end], *text[end:])])
            known[text] = sum(scores), b"".join(ids), min(losses), b"".join(own)

    def ranked(self, texts: list[str]) -> Iterator[list[tuple[int, float, bytes]]]:
        """As for any model; with given scores, rank 0 is the model's own encoding."""
        cut = [self.parts.findall(self.model.normalize(text)) for text in texts]
        self.learn(chain.from_iterable(cut))
        for parts in cut:
            found = [(rank, *way) for rank, way in enumerate(self._n_best(parts), 1)]
            if self.own:
                ids = b"".join([self.known[p][3] for p in parts])
                found.insert(0, (0, float(self.scores[np.frombuffer(ids, np.uint32)].sum()), ids))
            yield found

    def _stem(self, text: str) -> int:
        """Where the last characters begin that no piece joins with the one before."""
        end = len(text)
        while end > 1 and text[end - 2 : end] not in self.neighbours:
            end -= 1
        return end

    def ways(self, text: str) -> list[tuple[float, bytes]]:
        """The n best (score, ids) of a part; the first is the known one."""
        end = self._stem(text)
        found = self.search(text[:end])
        for char in text[end:]:
            own = self.search(char)
            if len(own) == 1:
                # Nearly all characters have one spelling, so long runs of them stay cheap.
                found = [(a + own[0][0], x + own[0][1]) for a, x in found]
            else:
                found = sorted([(a + b, x + y) for a, x in found for b, y in own], key=lambda w: -w[0])[: self.n]
        return found

    def encode(self, text: str) -> list[tuple[float, bytes]]:
        parts = self.parts.findall(self.model.normalize(text))
        self.learn(parts)
        return self._n_best(parts)

    def _n_best(self, parts: list[str]) -> list[tuple[float, bytes]]:
        found = [self.known[p] for p in parts]
        ids, total, losses = [f[1] for f in found], sum([f[0] for f in found]), [f[2] for f in found]
        # An N-best segmentation departs from the best one only where that costs least.
        ways: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        others = {i: self.ways(parts[i]) for i in heapq.nsmallest(self.n - 1, range(len(found)), key=losses.__getitem__)}
        for i, own in others.items():
            options = [(own[0][0] - score, j) for j, (score, _) in enumerate(own)]
            ways = heapq.nsmallest(self.n, (
                (cost + more, (*changes, (i, j)) if j else changes) for cost, changes in ways for more, j in options
            ))
        out = []
        for cost, changes in ways:
            kept = [(i, ids[i]) for i, _ in changes]
            for i, j in changes:
                ids[i] = others[i][j][1]
            out.append((total - cost, b"".join(ids)))
            for i, before in kept:
                ids[i] = before
        return out


def load_model(path: str, n: int = 1, scores: np.ndarray | None = None) -> PieceModel:
    """The byte-pair or unigram model of a file, giving the n best segmentations.

    With ``scores``, log-probabilities by piece id, either kind is searched by them.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    if scores is not None:
        return UnigramModel(model, n, scores)
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:  # Only unigram models have an N-best search in the library.
        return MergeModel(model, n)
    return UnigramModel(model, n)


@functools.lru_cache(maxsize=4)
def _library(path: str) -> SentencePieceProcessor:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


@functools.lru_cache(maxsize=4)
def _texts(path: str) -> list[bytes]:
    return _piece_texts(_library(path))


_MODELS: dict[tuple[str, int, bytes], PieceModel] = {}


def _model(path: str, n: int = 1, scores: np.ndarray | None = None) -> PieceModel:
    key = path, n, b"" if scores is None else scores.tobytes()
    if key not in _MODELS:
        _MODELS[key] = load_model(path, n, scores)
    return _MODELS[key]


def piece_scores(docs: DataFrame, model_path: str, text: str = "text") -> np.ndarray:
    """Log-probabilities by piece id, from how often the model's own encoding of all texts uses each piece.

    Every piece counts once more than found, so that unused ones keep a probability.  Only one count
    per piece of the vocabulary reaches the driver.
    """
    size = _library(model_path).get_piece_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, found = _library(model_path), np.zeros(size, np.int64)
        own, parts = OwnParts(model), Counter()

        def add() -> None:
            ids = own.encode(list(parts))
            times = np.repeat(np.fromiter(parts.values(), np.int64, len(parts)), [len(x) // 4 for x in ids])
            np.add.at(found, np.frombuffer(b"".join(ids), np.uint32), times)
            parts.clear()

        for batch in batches:
            for content in batch.column(0):
                parts.update(own.parts.findall(model.normalize(content.as_py() or "")))
                if len(parts) > _REMEMBERED:
                    add()
        add()
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"piece": used, "n": found[used]})

    counts = np.ones(size)
    for piece, n in docs.select(text).mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect():
        counts[piece] += n
    return np.log(counts / counts.sum())


def encode_n_best(
    docs: DataFrame, model_path: str, n: int = 2, key: str = "doc_id", text: str = "text", scores: np.ndarray | None = None
) -> DataFrame:
    """(key, rank, score, ids): the n best segmentations of every text, best first.

    Texts with fewer segmentations give fewer rows; null and empty texts give one
    row without ids.  With ``scores`` (see ``piece_scores``) the segmentations are the n with the
    highest sums, and rank 0 holds the model's own encoding with its sum.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_path, n, scores)
        for batch in batches:
            # A few documents at a time: ids take more room than texts, and Python's strings more than Arrow's.
            ends = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)) // _TOGETHER
            for at, end in pairwise([0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(batch)]):
                part = batch.slice(at, end - at)
                found = list(model.ranked([content or "" for content in part.column(1).to_pylist()]))
                rank, score, ids = zip(*chain.from_iterable(found)) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(np.repeat(np.arange(len(part)), np.array([len(ways) for ways in found], np.int64)))),
                    pa.array(rank, pa.int32()), pa.array(score, pa.float64()), pa.array(ids, pa.binary()),
                ], [key, "rank", "score", "ids"])

    return docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, rank int, score double, ids binary")


def decode_ids(encoded: DataFrame, model_path: str, ids: str = "ids", name: str = "text") -> DataFrame:
    """Add the text that ``ids`` stand for; null stays null."""

    @F.arrow_udf("string")
    def of(column: pa.Array) -> pa.Array:
        texts = _texts(model_path)
        return pa.array((_joined(texts, x.as_py()) if x.is_valid else None for x in column), pa.string(), size=len(column))

    return encoded.withColumn(name, of(F.col(ids)))


def document_segmentations(spark: SparkSession, source: str, model_path: str | None = None, counted: bool = True) -> DataFrame:
    """Score, size and checksums of every document's segmentations in the source folder.

    Ranks 1 and 2 are the two most probable by the pieces' frequency in all documents, found by a search of the
    whole lattice, and rank 0 is the model's own encoding.  Without ``counted`` there are only ranks 1 and 2, the two
    best by the model's own scores, which takes about a third of the time.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    # Texts and ids are long, and several batches of them are held per task.
    if not 0 < int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= _BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", _BATCH_ROWS)
    encoded = encode_n_best(docs, path, scores=piece_scores(docs, path) if counted else None)
    return decode_ids(encoded, path).select(
        "doc_id", "rank", "score", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"), F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
    )
