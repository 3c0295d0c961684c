"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line and its two neighbours look like speaks for one or
the other, and so does the label of the line before. The chance of each line to be good,
given all lines, comes from the forward-backward recursion; weighted by length, these
chances make up the quality of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of bytes: space, lower-case or non-ASCII letter, upper-case letter, digit, full stop
# and the like, any other sign.
_KINDS = np.array([0 if b in b" \t\r\x0b\x0c\n" else 1 if b > 127 or 97 <= b <= 122 else 2 if 65 <= b <= 90 else
                   3 if 48 <= b <= 57 else 4 if b in b".,;:?'\"()" else 5 for b in range(256)], np.uint8)
# Features of a line, each in up to 16 bins; the same again for the lines before and after.
FEATURES, BINS = 9, 16
WEIGHTS = 3 * FEATURES * BINS


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Bins of each line's features (lines x 9), and the lines' lengths in bytes."""
    lines = (text or "").encode().split(b"\n")
    lengths = np.array([len(x) for x in lines])
    kinds = np.append(_KINDS[np.frombuffer((text or "").encode(), np.uint8)], 0)  # the last line ends like the others
    starts = np.cumsum(lengths + 1) - lengths - 1
    share = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(1, 6)], axis=1)
    letters = np.maximum(share[:, 0] + share[:, 1], 1)
    size = np.maximum(lengths, 1)
    words = [x.split() for x in lines]
    n_words = np.array([max(1, len(w)) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    seen: set[bytes] = set()
    again = np.zeros(len(lines), np.int64)
    for k, line in enumerate(lines):
        again[k] = line in seen
        seen.add(line)
    ends = kinds[starts + np.maximum(lengths - 1, 0)]
    bins = np.stack([np.log2(size), 12 * share[:, 1] / letters, 30 * share[:, 4] / size, 15 * share[:, 2] / size,
                     60 * share[:, 3] / size, size / n_words, 15 * distinct / n_words,
                     again, ends], axis=1)
    return np.clip(bins, 0, BINS - 1).astype(np.int8), lengths


def _codes(lines: np.ndarray) -> np.ndarray:
    """Weights that speak for each line of a text: its own, and those for its neighbours.

    Beyond the first and last line, the neighbour's weights are the line's own once more.
    """
    both = np.concatenate([lines[:1], lines, lines[-1:]]).astype(np.int64)
    three = np.concatenate([both[1:-1], both[:-2], both[2:]], axis=1)
    return three + np.arange(3 * FEATURES) * BINS


class _Chains:
    """Lines of several texts, laid out so that all texts take each step together."""

    def __init__(self, texts: list[np.ndarray]):
        lengths = np.array([len(t) for t in texts])
        self.order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[self.order]
        lengths = lengths[self.order]
        # steps[t]: the t-th line of every text that has one, longest texts first.
        self.steps = [starts[:np.searchsorted(-lengths, -t)] + t for t in range(lengths.max(initial=0))]
        self.codes = np.concatenate([_codes(t) for t in texts])

    def marginals(self, weights: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chance to be good, and how often good and bad are expected to stay.

        ``stay`` holds the weights of a good line after a good one and of a bad after a bad.
        """
        own = weights[self.codes].sum(axis=1)
        ahead, back, expected = own.copy(), np.zeros(len(own)), np.zeros(2)
        for last, now in zip(self.steps, self.steps[1:]):
            a = ahead[last[:len(now)]]
            ahead[now] += np.logaddexp(a + stay[0], 0) - np.logaddexp(a, stay[1])
        for now, after in zip(self.steps[-2::-1], self.steps[:0:-1]):
            now = now[:len(after)]
            b = own[after] + back[after]
            back[now] = np.logaddexp(stay[0] + b, 0) - np.logaddexp(b, stay[1])
            a = ahead[now]
            total = np.logaddexp(np.logaddexp(a + stay[0] + b, a), np.logaddexp(b, stay[1]))
            expected += np.exp(a + stay[0] + b - total).sum(), np.exp(stay[1] - total).sum()
        return 1 / (1 + np.exp(-np.clip(ahead + back, -500, 500))), expected


@dataclass(frozen=True)
class LineField:
    """Learned weights: of line features, and of staying good or bad."""

    weights: np.ndarray
    stay: np.ndarray


def fit_field(texts: list[np.ndarray], good: np.ndarray, rounds: int = 120, penalty: float = 1.0) -> LineField:
    """Fit a field to texts (bins of their lines) whose lines are all good or all bad.

    Follows the gradient of the penalised log-likelihood with a step size for each weight.
    """
    parameters = np.zeros(WEIGHTS + 2)
    if texts:
        chains = _Chains(texts)
        lengths = np.array([len(t) for t in texts])
        label = np.repeat(good.astype(float), lengths)
        kept = np.array([((lengths - 1) * good).sum(), ((lengths - 1) * (1 - good)).sum()])
        mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
        for k in range(1, rounds + 1):
            chance, expected = chains.marginals(parameters[:-2], parameters[-2:])
            error = np.repeat((label - chance)[:, None], chains.codes.shape[1], axis=1)
            slope = np.append(np.bincount(chains.codes.ravel(), error.ravel(), WEIGHTS), kept - expected) - penalty * parameters
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            parameters += 0.1 * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-9)
    return LineField(parameters[:-2], parameters[-2:])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000, text: str = "text", key: str = "doc_id",
                  label: str = "quality") -> LineField:
    """Fit a field to documents labelled 1 (good) or 0 (bad).

    About ``sample`` labels are used, drawn evenly by a hash of the key (all if there are
    fewer); labels that are null or have no document are left out.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("good")).where("key is not null and good is not null")
    rate = sample / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_003)) < rate * 1_000_003)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = [line_features(t.as_py())[0].tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["good"], pa.array(bins, pa.binary())], names=["good", "bins"])
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn), "key")
            .select(F.col("good").cast("int").alias("good"), "text").mapInArrow(features, "good int, bins binary").toArrow())
    order = sorted(zip(rows["good"].to_pylist(), rows["bins"].to_pylist()))  # sums don't depend on the order of rows
    return fit_field([np.frombuffer(b, np.int8).reshape(-1, FEATURES) for _, b in order], np.array([g for g, _ in order]))


def text_quality(text: str | Column, field: LineField) -> Column:
    """Quality of each text from 0 to 1; null and empty texts count as one empty line."""
    weights, stay = field.weights, field.stay

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for k in range(0, len(batch), 500):
                lines, lengths = zip(*(line_features(t.as_py()) for t in batch[k:k + 500]))
                chance, _ = _Chains(list(lines)).marginals(weights, stay)
                weight = np.maximum(np.concatenate(lengths), 1)
                starts = np.cumsum([0, *map(len, lines)])[:-1]
                found.append(np.add.reduceat(chance * weight, starts) / np.add.reduceat(weight, starts))
            yield pa.array(np.concatenate(found) if found else np.zeros(0))
    return score.asNondeterministic()(text)
