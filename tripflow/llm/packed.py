"""Texts that travel through shuffles compressed."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame


def _pack(batches):
    for batch in batches:
        texts = [(t.as_py() or "").encode() for t in batch.column("text")]
        packed = [pa.compress(t, codec="zstd", asbytes=True) for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "size", "packed"])


def packed_texts(texts: DataFrame) -> DataFrame:
    """``(doc_id long, text)`` to ``(doc_id, size, packed)``; a null text counts as empty."""
    return texts.select("doc_id", "text").mapInArrow(_pack, "doc_id long, size long, packed binary")


def unpacked(sizes: pa.Array, packed: pa.Array) -> pa.Array:
    """The texts as UTF-8 bytes."""
    return pa.array([pa.decompress(p.as_buffer(), n, codec="zstd", asbytes=True) for n, p in zip(sizes.to_pylist(), packed, strict=True)], pa.large_binary())
