"""The operators applied to a folder of corpus tables.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``pages`` and ``embeddings`` as Parquet tables, runs one operator
over the whole table it is meant for, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import alignment, html, mixing, neighbours, packing, pseudonyms, quality, repeats, set_join, token_files, toxicity, vector_dedup, whitening
from tripflow.session import scratch_path
from tripflow.sources.files import read_table


def _fold(folds: int) -> Column:
    """A document's fold for held-out checks, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _with_verdict(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is kept out of the fit."""
    docs, held_out = read_table(spark, tables, "documents"), _fold(5) == 0
    model = toxicity.learn_toxicity(docs, read_table(spark, tables, "labels"), ~held_out)
    return _with_verdict(docs, held_out, toxicity.toxicity_score(model)("text"))


def quality_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; a third of the labels is kept out of the fit."""
    docs, held_out = read_table(spark, tables, "documents"), _fold(3) == 1
    model = quality.learn_quality(docs, read_table(spark, tables, "labels"), ~held_out)
    return _with_verdict(docs, held_out, quality.quality_score(model)("text"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"), os.environ["TOKENIZER_DIR"])


def text_of_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", html.article_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def pseudonymous_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms."""
    return pseudonyms.pseudonymise(read_table(spark, tables, "documents"), pseudonyms.secret_key())


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of vectors with a cosine of 0.9 or more."""
    return vector_dedup.link_vectors(read_table(spark, tables, "embeddings"), 0.9)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What 100-byte strings that occur earlier leave of every document."""
    kept = repeats.remove_repeats(read_table(spark, tables, "documents"), 100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents that share 85 % of their four-word shingles or more."""
    return set_join.link_documents(read_table(spark, tables, "documents"), words=4, percent=85)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document in a mix of all sources, larger ones held back by the root of their size."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", F.octet_length("text").alias("n_bytes"))
    return mixing.mix_sources(docs, F.col("n_bytes")).select("doc_id", "source", "n_bytes", "mix.place", "mix.within")


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The sixteen leading whitened components of every vector, in steps of 1/64."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", whitening.fixed_point("embedding", 64, 1_000_000).alias("x"))
    return whitening.whiten(vectors, 16)


def token_files_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The token ids of all documents, written to files and read back."""
    folder = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder, end_id=1)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document."""
    return alignment.align_tokens(read_table(spark, tables, "documents"), os.environ["TOKENIZER_DIR"])
