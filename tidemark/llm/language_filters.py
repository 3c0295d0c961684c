"""Language identification with one bit-sliced Bloom filter for all languages.

A slot of the filter holds one bit per language. A letter n-gram is looked up in a few
slots, and the bits they share are the languages whose texts use that n-gram. A text's
language is the one that most of its n-grams belong to, after the matches that the filter
gives by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

UNKNOWN = "und"
# Letters in an n-gram, word ends included.
ORDER = 4
# The filter has 2**SLOT_BITS slots; an n-gram is in PROBES of them.
SLOT_BITS, PROBES = 21, 3
# Languages in one slot word.
PLANE = 63
# Texts longer than this are counted piece by piece.
PIECE = 1_000_000
_PRIMES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_ngrams(text: str, letters: np.ndarray) -> Iterator[np.ndarray]:
    """64-bit hashes of the lower-cased letter n-grams of a text, repeats included.

    Everything that isn't a letter counts as a word end; an n-gram starts at a word's
    first letter or at the end before it.
    """
    code = np.frombuffer(f" {text.lower()}{' ' * ORDER}".encode("utf-32-le", "replace"), "<u4")
    for at in range(0, len(code) - ORDER, PIECE):
        part = code[at:at + PIECE + ORDER - 1]
        part = np.where(letters[part], part, 0).astype(np.uint64)
        n = len(part) - ORDER + 1
        hashed = part[:n].copy()
        for k in range(1, ORDER):
            hashed *= np.uint64(_PRIMES[0])
            hashed += part[k:n + k]
        hashed ^= hashed >> np.uint64(31)
        hashed *= np.uint64(_PRIMES[1])
        hashed ^= hashed >> np.uint64(32)
        yield hashed[part[1:n + 1] != 0]


@dataclass(frozen=True)
class LanguageFilter:
    """The learned filter: its languages, its slots (one row for each 63 languages), and the
    chance with which an unknown n-gram matches each language."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    def predict(self, text: str | None, letters: np.ndarray) -> tuple[str, float]:
        """The language of a text and its share of the corrected matches of all languages."""
        total, hits = 0, np.zeros(len(self.languages))
        for grams in letter_ngrams(text or "", letters):
            total += len(grams)
            for plane, row in enumerate(self.slots):
                found = np.full(len(grams), -1, np.int64)
                for probe in range(PROBES):
                    found &= row[_slot(grams, probe)]
                for k in range(plane * PLANE, min(len(hits), (plane + 1) * PLANE)):
                    hits[k] += np.count_nonzero(found & (1 << (k - plane * PLANE)))
        if not total or not len(hits):
            return UNKNOWN, 0.0
        true = np.maximum(hits - total * self.chance, 0) / np.maximum(1 - self.chance, 1e-9)
        best = int(np.argmax(true))
        return self.languages[best], float(true[best] / true.sum()) if true.sum() else 0.0


def _slot(grams: np.ndarray, probe: int) -> np.ndarray:
    return (grams >> np.uint64(probe * SLOT_BITS) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 3000,
                    share: float = 0.3) -> LanguageFilter:
    """Fit a filter to ``labelled`` texts; rows with null text or language are left out.

    A language holds an n-gram if the n-gram's frequency there is at least ``share`` of its
    highest frequency in any language. About ``per_language`` different texts of each language
    are used, drawn evenly by their hash (all of them if there are fewer); copies of a text change
    nothing. What reaches the driver is the filter itself, at most one row per slot.
    """
    rows = (labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
            .withColumn("hash", F.xxhash64("text")))
    known = {r.lang: r["count"] for r in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    languages = sorted(known)
    spark = labelled.sparkSession
    planes = -(-len(languages) // PLANE)
    slots = np.zeros((planes, 1 << SLOT_BITS), np.int64)
    if not languages:
        return LanguageFilter([], slots, np.zeros(0))
    rates = spark.createDataFrame([(x, k, per_language / known[x]) for k, x in enumerate(languages)],
                                  "lang string, number int, rate double")
    drawn = F.pmod("hash", F.lit(1_000_003)) < F.col("rate") * 1_000_003
    sample = rows.join(F.broadcast(rates), "lang").where(drawn).dropDuplicates(["number", "hash"]).select("number", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            numbers = batch["number"].to_numpy()
            for number in np.unique(numbers):
                texts = batch["text"].filter(pa.array(numbers == number))
                grams = np.concatenate([g for t in texts for g in letter_ngrams(t.as_py(), letters)] or [np.zeros(0, np.uint64)])
                gram, n = np.unique(grams.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), number, np.int32)), pa.array(gram), pa.array(n)],
                                                 names=["number", "gram", "n"])
    counts = materialize(sample.mapInArrow(count, "number int, gram long, n long").groupBy("number", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("number").agg(F.sum("n").alias("total"))
    rated = counts.join(F.broadcast(totals), "number").withColumn("rate", F.col("n") / F.col("total"))
    best = rated.groupBy("gram").agg(F.collect_list(F.struct("number", "rate")).alias("all"), F.max("rate").alias("best"))
    held = (best.select("gram", F.explode(F.filter("all", lambda x: x["rate"] >= share * F.col("best"))["number"]).alias("number"))
            .select("gram", F.floor(F.col("number") / PLANE).alias("plane"), F.expr(f"shiftleft(1L, number % {PLANE})").alias("bit")))
    mask = (1 << SLOT_BITS) - 1
    probes = F.array(*(F.shiftrightunsigned("gram", k * SLOT_BITS).bitwiseAND(F.lit(mask)) for k in range(PROBES)))
    filled = held.select("plane", F.explode(probes).alias("slot"), "bit").groupBy("plane", "slot").agg(F.bit_or("bit").alias("bits"))
    table = filled.toArrow()
    slots[table["plane"].to_numpy(), table["slot"].to_numpy()] = table["bits"].to_numpy()
    full = np.array([np.count_nonzero(slots[k // PLANE] & (1 << k % PLANE)) for k in range(len(languages))])
    return LanguageFilter(languages, slots, (full / (1 << SLOT_BITS)) ** PROBES)


def detect_language(docs: DataFrame, model: LanguageFilter, text: str = "text") -> Column:
    """struct<lang_pred, score> for a string column of ``docs``.

    ``und`` with score 0 for null texts and texts without a letter (or if nothing was
    learned); else a learned language, of equal ones the first by name. The score is the
    share of that language in all matches, from 0 (no known n-gram) to 1. The filter has a
    fixed size (16 MB for up to 63 languages) and is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.slots, model.chance, letter_table()))

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        *parts, letters = shared.value
        learned = LanguageFilter(*parts)
        for batch in batches:
            found = [learned.predict(t.as_py(), letters) for t in batch]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], names=["lang_pred", "score"])
    return predict.asNondeterministic()(text)
