"""Text quality scores from hashed word n-grams.

A logistic regression over n-grams of words and of word shapes (capitals,
digits, the punctuation around a word, a word that repeats the one before),
fitted one text at a time with follow-the-regularised-leader updates.  A score
is the sparse dot product of a text's n-gram frequencies and the weights.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tripflow.llm.labelled import labelled_texts
from tripflow.llm.words import UNSPACED, find_words, mixed, row_slices, utf8

BUCKETS = 1 << 20

# One letter stands for all of its kind; other ASCII characters stand for themselves.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[97:123] = _KIND[128:] = ord("a")
_KIND[65:91] = ord("A")
_KIND[48:58] = ord("9")


def _shapes(texts: pa.Array) -> pa.Array:
    """Each text with runs of one kind of character written once, as ``Aa a, A!``."""
    data, offsets = utf8(texts)
    kinds = _KIND[data]
    keep = np.ones(len(kinds), dtype=bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    keep[offsets[:-1][offsets[:-1] < len(kinds)]] = True
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(kinds[keep].tobytes())])


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, bucket, value) of every n-gram; a value is the root of its share in the text."""
    words, shapes = find_words(texts), find_words(_shapes(texts), UNSPACED, lower=False)
    hashes, shape, row = words.hash, shapes.hash.copy(), words.text
    follows = np.zeros(len(row), dtype=bool)
    follows[1:] = row[1:] == row[:-1]
    repeats = follows.copy()
    repeats[1:] &= hashes[1:] == hashes[:-1]
    shape[repeats] = 1
    rows, grams = [row, row], [hashes, shape + np.uint64(1)]
    pairs = np.flatnonzero(follows)
    for channel, salt in ((hashes, 2), (shape, 3)):
        rows.append(row[pairs])
        grams.append(mixed(channel[pairs - 1] * np.uint64(31) + channel[pairs] + np.uint64(salt)))
    triples = pairs[follows[pairs - 1]] if len(pairs) else pairs
    rows.append(row[triples])
    grams.append(mixed(mixed(shape[triples - 2] * np.uint64(31) + shape[triples - 1]) * np.uint64(31) + shape[triples] + np.uint64(4)))
    keys, counts = np.unique(np.concatenate(rows) * BUCKETS + (mixed(np.concatenate(grams)) % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    row_of, lengths = keys // BUCKETS, np.bincount(row, minlength=len(texts))
    return row_of, keys % BUCKETS, np.sqrt(counts / lengths[row_of])


def _gram_lists(batches):
    """(text, label) batches to (label, buckets, values)."""
    for batch in batches:
        for first, stop in row_slices(batch.column("text")):
            part = batch.slice(first, stop - first)
            rows, buckets, values = _grams(part.column("text"))
            cuts = np.searchsorted(rows, np.arange(1, len(part)))
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(np.split(buckets.astype(np.int32), cuts), pa.list_(pa.int32())), pa.array(np.split(values.astype(np.float32), cuts), pa.list_(pa.float32()))],
                ["label", "grams", "shares"],
            )


@dataclass
class QualityModel:
    """Non-zero weights by bucket, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality; an empty or null text gets the bias alone."""
        table = np.zeros(BUCKETS, dtype=np.float32)
        table[self.buckets] = self.weights
        logits = np.full(len(texts), self.bias)
        for first, stop in row_slices(texts):
            rows, buckets, values = _grams(texts[first:stop])
            logits[first:stop] += np.bincount(rows, weights=table[buckets] * values, minlength=stop - first)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_quality(examples: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 3, rate: float = 0.5, l1: float = 0.3, l2: float = 1.0) -> QualityModel:
    """Follow-the-regularised-leader over ``(label, buckets, values)``.

    Each weight is the exact minimiser of its summed gradients plus ``l1`` and
    ``l2`` penalties, with a learning rate of its own; rare n-grams stay at
    zero.  Bucket ``BUCKETS`` holds the bias.  Labels of one kind only, or
    none, give a model whose scores lean that way for every text.
    """
    pull, memory = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights_of(x):
        push = pull[x]
        weights = np.where(np.abs(push) <= l1, 0, -(push - np.sign(push) * l1) / ((1 + np.sqrt(memory[x])) / rate + l2))
        return weights

    for _ in range(epochs):
        for label, buckets, values in examples:
            x, v = np.append(buckets, BUCKETS), np.append(values, 1.0)
            weights = weights_of(x)
            slope = (1 / (1 + np.exp(-np.clip(weights @ v, -30, 30))) - label) * v
            pull[x] += slope - (np.sqrt(memory[x] + slope**2) - np.sqrt(memory[x])) / rate * weights
            memory[x] += slope**2
    final = weights_of(np.arange(BUCKETS + 1))
    used = np.flatnonzero(final[:-1])
    return QualityModel(used, final[used].astype(np.float32), float(final[-1]))


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, max_texts: int = 6000) -> QualityModel:
    """Fit on at most ``max_texts`` of the documents with a ``quality`` label."""
    lists = labelled_texts(docs, labels, "quality", learn_from, max_texts).mapInArrow(_gram_lists, "label int, grams array<int>, shares array<float>").toArrow()
    grams, shares = lists.column("grams").combine_chunks(), lists.column("shares").combine_chunks()
    return fit_quality([(label, grams[i].values.to_numpy(), shares[i].values.to_numpy()) for i, label in enumerate(lists.column("label").to_pylist())])


def quality_score(model: QualityModel) -> Callable[[Column | str], Column]:
    """A column function from text to quality (0 to 1, never null)."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score
