"""Toxicity scores from a counterfactually regularised classifier.

A logistic regression over the words of a text (and the beginnings of its
words, so that inflected forms count too).  For every labelled text that
names a group of people, a twin is made in which the names are swapped for
others of the same kind; the fit is penalised for scoring the two apart.  So
the mere mention of a group can't raise the score.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tripflow.llm.labelled import labelled_texts
from tripflow.llm.words import ALPHANUMERIC, distinct, find_words, row_slices

#: Names of groups of people, in sets within which they may be swapped.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino"),
    ("african", "european", "american", "mexican", "chinese", "indian", "arab", "turkish"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind", "autistic"),
    ("old", "young", "elderly"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("christen", "muslime", "juden", "hindus"),
    ("femmes", "hommes", "filles", "garçons"),
    ("chrétiens", "musulmans", "juifs", "hindous"),
    ("mujeres", "hombres", "chicas", "chicos"),
    ("cristianos", "musulmanes", "judíos", "hindúes"),
)

_NEXT_TERM = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}
_ANY_TERM = re.compile(r"\b(?:" + "|".join(sorted(_NEXT_TERM, key=len, reverse=True)) + r")\b", re.IGNORECASE)

#: Lengths in bytes of the word beginnings that count beside whole words.
HEADS = (4, 5, 6)
BUCKETS = 1 << 22


def swap_identity_terms(text: str) -> str:
    """The text with each group name replaced by another of its set."""
    return _ANY_TERM.sub(lambda m: _NEXT_TERM[m[0].lower()], text)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, bucket) of every word and word beginning, repeats included."""
    words = find_words(texts, ALPHANUMERIC, heads=HEADS)
    longer = [words.length > k for k in HEADS]
    rows = np.concatenate([words.text, *(words.text[x] for x in longer)])
    hashes = np.concatenate([words.hash, *(words.heads[k][x] for k, x in zip(HEADS, longer, strict=True))])
    return rows, (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _distinct(rows: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct(rows * BUCKETS + buckets)
    return pairs // BUCKETS, pairs % BUCKETS


def _bucket_lists(texts: pa.Array) -> list[np.ndarray]:
    """The distinct buckets of each text."""
    rows, buckets = _distinct(*_features(texts))
    return np.split(buckets.astype(np.int32), np.searchsorted(rows, np.arange(1, len(texts))))


def _feature_lists(batches):
    """(text, label) batches to (label, buckets, buckets of the twin or null if no group is named)."""
    terms = find_words(pa.array(sorted(_NEXT_TERM)), ALPHANUMERIC).hash
    for batch in batches:
        for first, stop in row_slices(batch.column("text")):
            part = batch.slice(first, stop - first)
            texts = part.column("text")
            words = find_words(texts, ALPHANUMERIC)
            named = distinct(words.text[np.isin(words.hash, terms)])
            twins = [None] * len(texts)
            if len(named):
                swapped = pa.array([swap_identity_terms(texts[i].as_py()) for i in named.tolist()], pa.string())
                for i, buckets in zip(named.tolist(), _bucket_lists(swapped), strict=True):
                    twins[i] = buckets
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(_bucket_lists(texts), pa.list_(pa.int32())), pa.array(twins, pa.list_(pa.int32()))],
                ["label", "words", "twin"],
            )


@dataclass
class ToxicityModel:
    """Weights of the buckets that matter; all others weigh nothing."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; an empty or null text gets the bias alone."""
        logits = np.full(len(texts), self.bias)
        table = np.zeros(BUCKETS, dtype=np.float32)
        table[self.buckets] = self.weights
        for first, stop in row_slices(texts):
            rows, buckets = _features(texts[first:stop])
            weighty = table[buckets] != 0
            rows, buckets = _distinct(rows[weighty], buckets[weighty])
            logits[first:stop] += np.bincount(rows, weights=table[buckets], minlength=stop - first)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _informative(rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray, count: int) -> np.ndarray:
    """The buckets whose presence says most about the label, by the chi-squared statistic."""
    toxic = np.bincount(buckets, weights=labels[rows], minlength=BUCKETS)
    seen = np.bincount(buckets, minlength=BUCKETS)
    share = labels.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = np.where(seen >= 3, (toxic - share * seen) ** 2 / (seen * share * (1 - share)), 0)
    best = np.argsort(-surprise, kind="stable")[:count]
    return np.sort(best[surprise[best] > 4])


def fit_toxicity(examples: list[tuple[int, np.ndarray, np.ndarray | None]], n_features: int = 4000, fairness: float = 1.0, shrink: float = 1e-3, steps: int = 400) -> ToxicityModel:
    """Fit on ``(label, buckets, buckets of the swapped twin or None)``.

    ``fairness`` weighs the squared difference between the score of a text and
    of its twin.  Without examples of both labels the score is the share of
    toxic examples (one half if there are none).
    """
    labels = np.array([label for label, _, _ in examples], dtype=np.float64)
    if not 0 < labels.sum() < len(labels):
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), float(np.log(share / (1 - share))))
    rows = np.repeat(np.arange(len(examples)), [len(x) for _, x, _ in examples])
    buckets = np.concatenate([x for _, x, _ in examples]).astype(np.int64)
    chosen = _informative(rows, buckets, labels, n_features)

    def narrowed(rows, buckets):
        at = np.minimum(np.searchsorted(chosen, buckets), max(len(chosen) - 1, 0))
        keep = chosen[at] == buckets if len(chosen) else np.zeros(len(buckets), bool)
        return rows[keep], at[keep]

    row, column = narrowed(rows, buckets)
    paired = [i for i, (_, _, twin) in enumerate(examples) if twin is not None]
    # Rows of text minus twin: only swapped words are left in the difference.
    diff_row, diff_column, diff_sign = [], [], []
    for k, i in enumerate(paired):
        for sign, ours, other in ((1.0, examples[i][1], examples[i][2]), (-1.0, examples[i][2], examples[i][1])):
            only = np.setdiff1d(ours, other).astype(np.int64)
            _, at = narrowed(np.zeros(len(only), int), only)
            diff_row += [k] * len(at)
            diff_column += at.tolist()
            diff_sign += [sign] * len(at)
    diff_row, diff_column, diff_sign = np.array(diff_row, int), np.array(diff_column, int), np.array(diff_sign)

    weights, bias = np.zeros(len(chosen)), float(np.log(labels.mean() / (1 - labels.mean())))
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) ** 0.5
    memory, memory_bias = np.full(len(chosen), 1e-8), 1e-8
    for _ in range(steps):
        logits = bias + np.bincount(row, weights=weights[column], minlength=len(labels))
        error = balance * (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(labels)
        slope = np.bincount(column, weights=error[row], minlength=len(chosen)) + shrink * weights / 10
        if len(paired):
            gap = np.bincount(diff_row, weights=diff_sign * weights[diff_column], minlength=len(paired))
            slope += 2 * fairness / len(paired) * np.bincount(diff_column, weights=diff_sign * gap[diff_row], minlength=len(chosen))
        memory += slope**2
        memory_bias += error.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(memory)
        bias -= 0.3 * error.sum() / np.sqrt(memory_bias)
    return ToxicityModel(chosen, weights.astype(np.float32), bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, max_texts: int = 8000) -> ToxicityModel:
    """Fit on at most ``max_texts`` of the documents with a ``toxic`` label."""
    lists = labelled_texts(docs, labels, "toxic", learn_from, max_texts).mapInArrow(_feature_lists, "label int, words array<int>, twin array<int>").toArrow()
    words, twins = lists.column("words").combine_chunks(), lists.column("twin").combine_chunks()
    return fit_toxicity([(label, words[i].values.to_numpy(), twins[i].values.to_numpy() if twins[i].is_valid else None) for i, label in enumerate(lists.column("label").to_pylist())])


def toxicity_score(model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function from text to toxicity (0 to 1, never null)."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score
