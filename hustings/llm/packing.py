"""Packing of tokenized documents into sequences by minimum bin slack.

Only lengths matter to a packing, and there are at most ``capacity`` of them.
Spark counts the pieces of each length; the plan is made on these counts: a
subset-sum over the available lengths, held in the bits of one integer, finds
the fullest combination around the longest piece left, which is used as often
as the counts allow and then removed.  The pieces are numbered within their
length and look up their place, so neither texts nor pieces pass the driver.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized, normalize

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.llm.tables import staged

CAPACITY = 2048
#: Words remembered per Python worker; the memory is emptied when full.
_REMEMBERED = 400_000
_STOPS = tuple(",.;:!?")
#: Bytes as byte-level vocabularies write them: printable ones as themselves, the others from U+0100 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}
#: Words by which a tokenizer shows whether words can be taken apart, with their parts.
_PROBES = {"Word.": ("word", "."), "\u00c9t\u00e0\u00df,": ("\u00e9t\u00e0\u00df", ","), "end": ("end",)}


def fullest(counts: list[int], capacity: int) -> list[int]:
    """Lengths of the fullest combination that holds the longest available piece.

    ``counts[n]`` is the number of pieces of length n.
    """
    longest = max(n for n, c in enumerate(counts) if c)
    room = capacity - longest
    reach, steps = 1, []
    # Longest first, and no further than needed: short pieces are the ones that fit anywhere later.
    for n in range(min(room, longest), 0, -1):
        free, size = counts[n] - (n == longest), 1
        while free > 0 and size * n <= room:
            take = min(size, free)
            steps.append((n, take, reach))
            reach |= (reach << (take * n)) & ((2 << room) - 1)
            free, size = free - take, size * 2
        if reach >> room & 1:
            break
    left, chosen = reach.bit_length() - 1, [longest]
    for n, take, before in reversed(steps):
        if left >= take * n and before >> (left - take * n) & 1:
            chosen += [n] * take
            left -= take * n
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Rows (length, first, sequence, copies, offset) that place pieces by length and rank.

    Pieces of a length from rank ``first`` on fill sequences from ``sequence``
    on, ``copies`` to a sequence, side by side from ``offset``.
    """
    left = [0] * (capacity + 1)
    for n, c in counts.items():
        left[n] = c
    used, sequence, rows = [0] * (capacity + 1), 0, []
    while any(left):
        need: dict[int, int] = {}
        for n in fullest(left, capacity):
            need[n] = need.get(n, 0) + 1
        times, offset = min(left[n] // c for n, c in need.items()), 0
        for n, c in need.items():
            rows.append((n, used[n], sequence, c, offset))
            used[n] += c * times
            left[n] -= c * times
            offset += n * c
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "copies", "offset"]).astype("int64")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``."""
    pieces = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # The upper bits of a row number name the task that wrote it.
    light = pieces.select("_row", "length", F.shiftright("_row", 33).alias("_part"))
    sizes = staged(light.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # At most ``capacity`` rows reach the driver.
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    by_length = {n: rows.to_numpy()[:, 1:] for n, rows in plan.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, r = length.to_numpy(), rank.to_numpy()
        out = np.empty((len(n), 2), np.int64)
        for one in np.unique(n):
            at, rows = n == one, by_length[one]
            first, sequence, copies, offset = rows[np.searchsorted(rows[:, 0], r[at], "right") - 1].T
            out[at, 0] = sequence + (r[at] - first) // copies
            out[at, 1] = offset + (r[at] - first) % copies * one
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    within = Window.partitionBy("length", "_part").orderBy("_row")
    ranked = light.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["length", "_part"])
    placed = ranked.select("_row", place("length", F.col("_rank") + F.col("_before")).alias("_place"))
    return pieces.join(placed, "_row").select(*[c for c in pieces.columns if c != "_row"], "_place.*")


def _stays_letter(letter: str) -> bool:
    """Whether folding and composing leave a letter as one letter, not as a letter with a mark behind it."""
    folded = normalize("NFC", letter.lower())
    return len(folded) == 1 and folded.isalpha()


class TextEncoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    With ``by_word`` the ids of each blank-separated word are remembered; this is
    exact for tokenizers that drop white space and never merge across it.
    """

    def __init__(self, path: str, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.by_word = by_word
        self.known: dict[str, bytes] = {}
        # Some tokenizers fold case and split words from stops; only then are the short cuts exact.
        self.simple = by_word and all(
            self._whole([word])[0] == b"".join(map(self._direct, parts)) for word, parts in _PROBES.items()
        )

    def _whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _direct(self, word: str) -> bytes:
        """Ids of a lower-case word of letters, straight from the merge table."""
        written = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES)
        return array("I", [t.id for t in self.model.tokenize(written)]).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word, put together from those of simpler words where that is exact."""
        if (ids := self.known.get(word)) is not None:
            return ids
        if self.simple and "\u03a3" not in word:
            if word[-1:] in _STOPS and _stays_letter(word[-2:-1]):
                ids = self._word(word[:-1]) + self._word(word[-1])
            elif word.isalpha() and is_normalized("NFC", word):
                low = word.lower()
                ids = self._direct(word) if low == word else self._word(low)
        if ids is None:
            ids = self._whole([word])[0]
        self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._whole([text])[0]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        known = self.known
        found = text.replace("\n", " ").split(" ")
        for word in found:
            if word not in known:
                self._word(word)
        return b"".join([known[w] for w in found])


_ENCODERS: dict[tuple[str, bool], TextEncoder] = {}


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    by_word: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(key, piece, start, length, ids): each document's tokens and ``end_id``, cut at ``capacity``.

    A null text counts as empty and gives the end token alone.  ``ids`` holds
    little-endian unsigned 32-bit numbers.
    """
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if (tokenizer_path, by_word) not in _ENCODERS:
            _ENCODERS[tokenizer_path, by_word] = TextEncoder(tokenizer_path, by_word)
        encoder = _ENCODERS[tokenizer_path, by_word]
        end, width = array("I", [end_id]).tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc, content in zip(batch[key], batch[text], strict=True):
                ids = encoder.encode(content or "") + end
                for i, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc, i, at // 4, len(part) // 4, part))
            yield pd.DataFrame(rows, columns=[key, "piece", "start", "length", "ids"])

    return docs.select(key, text).mapInPandas(cut, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def packed_documents(spark: SparkSession, source: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place and checksum of every piece of the documents of the source folder."""
    return pack_table(spark.read.parquet(f"{source}/documents.parquet"), tokenizer_path)


def pack_table(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack a documents table with the word tokenizer of TOKENIZER_DIR, keeping a checksum of the ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenize_pieces(docs, path, by_word=True)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
