"""The corpus pipeline end to end."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tripflow.session import stored


def test_stages_keep_the_columns_and_clean_documents(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf_tiny)
        assert after.columns == docs.columns
        docs = after
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[2] == counts[3] == counts[4] > 0.7 * counts[0]
    packed = corpus_pipeline.run(spark, sf_tiny)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_sequences_keep_the_mix(spark):
    """Sources with long and with short documents have the same share in every part of the sequences."""
    words = F.when(F.col("id") < 200, 1200 + F.col("id")).otherwise(50 + F.col("id") % 100)
    source = F.when(F.col("id") < 200, "long").otherwise("short")
    docs = spark.range(2800).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), words.cast("int")).alias("text"), source.alias("source"))
    mixed = corpus_pipeline.mix(spark, docs.repartition(5), "")
    for given in (stored(mixed, "mixed"), mixed):
        rows = corpus_pipeline.pack(spark, given, "").collect()
        last, parts, fill = max(r.sequence_id for r in rows), Counter(), Counter()
        for r in rows:
            parts[r.sequence_id * 5 // (last + 1), r.doc_id < 200] += r.length
            fill[r.sequence_id] += r.length
        assert len({(r.doc_id, r.piece) for r in rows}) == len(rows) and {r.doc_id for r in rows} == set(range(2800))
        assert max(fill.values()) <= 2048 and len(fill) == last + 1 <= sum(fill.values()) / 2048 + 4
        whole = sum(n for (_, long), n in parts.items() if long) / sum(parts.values())
        assert all(abs(parts[k, True] / (parts[k, True] + parts[k, False]) - whole) < 0.1 for k in range(5))
