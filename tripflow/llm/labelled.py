"""Choosing a bounded set of labelled texts to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column | None, max_texts: int) -> DataFrame:
    """At most ``max_texts`` rows ``(text, label)`` for fitting, spread evenly over all labelled documents.

    ``learn_from`` is a condition on ``doc_id`` that keeps held-out documents
    away from the fit.  The rows with the smallest hash of their id are taken,
    so the choice is the same in every run.  Rows without an id or a label
    teach nothing and are skipped; a null text counts as empty.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if learn_from is not None:
        known = known.where(learn_from)
    chosen = known.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_texts)
    # At most max_texts pairs of numbers: small enough for every executor.
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")
