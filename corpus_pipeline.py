"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the one before it kept and the
folder of tables, and returns documents with the same columns; the last returns
the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.mixing import mix_sources
from tripflow.llm.packing import pack_in_order
from tripflow.llm.pseudonyms import pseudonymise, secret_key
from tripflow.session import stored
from tripflow.llm.set_join import link_documents
from tripflow.llm.toxicity import learn_toxicity, toxicity_score
from tripflow.sources.files import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not; a null text is judged as an empty one."""
    model = learn_toxicity(docs, read_table(spark, tables, "labels"))
    return docs.where(toxicity_score(model)("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates.

    Rows that share a doc_id are one document; rows without one all stay.
    """
    linked = link_documents(docs, words=5, percent=80)
    dropped = linked.where("doc_id <> component_id").select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return known.select(docs.columns).union(docs.where("doc_id is null"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put pseudonyms in place of personal values; every document stays."""
    hidden = pseudonymise(docs, secret_key())
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put all documents in an order that keeps the sources at their target shares throughout."""
    return mix_sources(docs, F.octet_length("text")).orderBy("mix").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens, which keep to the mixed order."""
    return pack_in_order(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table; what each keeps is written before the next begins."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
