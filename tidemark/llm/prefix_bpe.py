"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A word is encoded by dynamic programming over its prefixes instead of by merging. For every
prefix there is exactly one token that ends its encoding: a vocabulary entry that matches
there and goes together with the last token of the prefix before it. An automaton finds all
matching entries in one pass over the word, and following the last tokens back from the end
gives the ids. The work is linear in a word's length, however long the word is.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.word_tokens import SIMPLE, byte_letters, plain_rules

# Stands for the end of a word inside automaton keys; no vocabulary entry holds it.
END = "\n"
# Stands for the token before a word's first one.
START = -1
# More than the highest token number.
SPAN = 1 << 32
# Pieces of text whose ids a worker remembers, and the longest of them in characters.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 48
# Token pairs whose compatibility a worker remembers.
REMEMBERED_PAIRS = 400_000
# Texts that a task holds as tokens at a time.
ROWS = 256


class PrefixEncoder:
    """Encoder of one tokenizer definition (the text of its JSON file).

    Normalisation and word splitting are those of the definition; special tokens that
    appear in a text get their own ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocabulary = model["vocab"]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.added = added
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.vocabulary[left], self.vocabulary[right]] = rank, self.vocabulary[left + right]
        self.spelled, self.automaton = {}, ahocorasick.Automaton()
        for token, i in self.vocabulary.items():
            if token in added:
                continue
            ends = self.suffix and token.endswith(self.suffix) and token != self.suffix
            key = token[:-len(self.suffix)] + END if ends else token
            self.spelled[i] = key
            self.automaton.add_word(key, (len(key), i))
        self.automaton.make_automaton()
        self.lengths = {i: len(key) for i, key in self.spelled.items()}
        self.plain_word = plain_rules(spec)
        self.letters = {b: c for c, b in byte_letters().items()}
        self.origins: dict[int, tuple[int, int, int] | None] = {}
        # By the tokens' numbers put together: the first one's, from 0 for START, times SPAN, and the second one's.
        self.fits: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _origin(self, token: int) -> tuple[int, int, int] | None:
        """(rank, left part, right part) of the merge that makes ``token`` out of its letters.

        The rank of a letter is -1. None if merging its letters never gives the token.
        """
        if token not in self.origins:
            key = self.spelled[token]
            letters = list(key.removesuffix(END))
            if key.endswith(END):
                letters[-1] += self.suffix
            ids = [self.vocabulary[x] for x in letters]
            last = (-1, START, START)
            while ranks := [(self.merges[pair][0], k) for k, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]:
                rank, k = min(ranks)
                last = (rank, ids[k], ids[k + 1])
                ids[k:k + 2] = [self.merges[ids[k], ids[k + 1]][1]]
            self.origins[token] = last if ids == [token] else None
        return self.origins[token]

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts of ``token`` that lie at its left (1) or right (2) edge in the course of
        merging, each with the rank of the merge that takes it up."""
        edge, until = [], float("inf")
        while token != START:
            edge.append((token, until))
            origin = self._origin(token)
            until, token = origin[0], origin[side]
        return edge

    def _fit(self, left: int, right: int) -> bool:
        """Whether the second token can follow the first (or START) in an encoding.

        It can't if two parts that touch at the border would be merged before either is taken
        up on its own side. Equal merges go from left to right.
        """
        fits = self._origin(right) is not None
        if fits and left != START:
            fits = not any(merge[0] < until_left and merge[0] <= until_right
                           for a, until_left in self._edge(left, 2) for b, until_right in self._edge(right, 1)
                           if (merge := self.merges.get((a, b))))
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        self.fits[(left + 1) * SPAN + right] = fits
        return fits

    def _word(self, word: str) -> bytes:
        """Ids of one word of byte-level characters, as 32-bit integers."""
        if word in self.words:
            return self.words[word]
        text = word + END if self.suffix else word
        last: list[int | None] = [START, *[None] * len(text)]
        fits = self.fits
        for end, (length, token) in self.automaton.iter(text):
            before = last[end + 1 - length]
            if before is not None and last[end + 1] is None:
                fit = fits.get((before + 1) * SPAN + token)
                if self._fit(before, token) if fit is None else fit:
                    last[end + 1] = token
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= self.lengths[last[at]]
        found = array("i", ids[::-1]).tobytes()
        self._remember(self.words, word, found)
        return found

    def _remember(self, where: dict[str, bytes], text: str, ids: bytes) -> None:
        if len(text) <= REMEMBERED_LENGTH:
            if len(where) >= REMEMBERED:
                where.clear()
            where[text] = ids

    def _piece(self, piece: str) -> bytes:
        """Ids of a stretch of text between spaces."""
        found = b""
        for part in self.added_pattern.split(piece) if self.added_pattern else [piece]:
            if part in self.added:
                found += np.int32(self.added[part]).tobytes()
            elif self.plain_word and SIMPLE(part):
                # Few rules matter for such characters, so the library's normaliser isn't needed.
                words = self.plain_word.findall(part.lower())
                found += b"".join([self._word(w if w.isascii() else "".join([self.letters[b] for b in w.encode()])) for w in words])
            elif part:
                if self.tokenizer.normalizer:
                    part = self.tokenizer.normalizer.normalize_str(part)
                found += b"".join([self._word(w) for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)])
        self._remember(self.pieces, piece, found)
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text (null: empty) as 32-bit integers.

        No word spans a space or line feed, so the stretches between them are independent.
        """
        known = self.pieces
        return b"".join([known[p] if p in known else self._piece(p)
                         for p in (text or "").replace("\n", " ").split(" ")])


    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Lists of the ids of many texts."""
        found = [self.encode(x.as_py()) for x in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


class Decoder:
    """Turns ids back into texts by the tokenizer definition's own rules."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        by_id = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec.get("added_tokens", ())}
        self.names = pa.array([by_id.get(i, "") for i in range(max(by_id) + 1)])
        self.rules = Tokenizer.from_str(definition).decoder if spec.get("decoder") else None

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids, special tokens included."""
        tokens = pa.ListArray.from_arrays(_offsets(ids), pc.take(self.names, ids.flatten()))
        if self.rules is None:
            return pc.binary_join(tokens, " ")
        return pa.array([self.rules.decode(x.as_py()) for x in tokens], pa.string())


def _kept(kept: dict, kind: type) -> PrefixEncoder | Decoder:
    """The encoder or decoder of a broadcast definition. A Python worker holds on to the
    broadcast value, and so to these and what they remember, from task to task."""
    if kind.__name__ not in kept:
        kept[kind.__name__] = kind(kept["definition"])
    return kept[kind.__name__]


def _parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``batches`` in parts of a few rows, so that a task never holds the tokens of thousands of texts."""
    for batch in batches:
        for k in range(0, len(batch), ROWS):
            yield batch.slice(k, ROWS)


def _offsets(lists: pa.ListArray) -> pa.Array:
    """Where each of ``lists`` begins in their flattened values."""
    return pc.subtract(lists.offsets, lists.offsets[0])


class Codec:
    """Encodes and decodes columns with the tokenizer whose JSON file is at ``path``.

    The file is read once on the driver and broadcast; its size does not depend on the data.
    The vocabulary must split text into words that hold no space, as vocabularies with
    word ends do; ``ValueError`` otherwise.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        if not json.loads(definition)["model"].get("end_of_word_suffix"):
            raise ValueError("the vocabulary marks no word ends, so its words can hold spaces")
        self.kept = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, text: str | Column) -> Column:
        """array<int> of token ids of a string column; null and empty texts have none."""
        kept = self.kept

        @F.arrow_udf("array<int>")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _kept(kept.value, PrefixEncoder)
            for batch in _parts(batches):
                yield encoder.encode_all(batch)
        return ids.asNondeterministic()(text)  # computed once, though several columns read it

    def encode_and_decode(self, text: str | Column) -> Column:
        """struct<ids: array<int>, decoded: string>: token ids of a string column and the text they decode to.

        One worker does both. As columns of their own they need a second worker for each task, and
        its memory, with every id sent to it and back."""
        kept = self.kept

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder, decoder = _kept(kept.value, PrefixEncoder), _kept(kept.value, Decoder)
            for batch in _parts(batches):
                ids = encoder.encode_all(batch)
                yield pa.StructArray.from_arrays([ids, decoder.decode(ids)], ["ids", "decoded"])
        return both.asNondeterministic()(text)  # computed once, though several columns read it

    def decode(self, ids: str | Column) -> Column:
        """The text of an array<int> column of token ids; null ids are an empty text."""
        kept = self.kept

        @F.arrow_udf("string")
        def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _kept(kept.value, Decoder)
            for batch in _parts(batches):
                yield decoder.decode(batch)
        return text(F.coalesce(ids, F.array().cast("array<int>")))
