"""Token files and token alignment against the plain tokenizers, on small made-up texts."""

import glob
import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tripflow.llm import alignment, pair_counts, token_files
from tripflow.llm.running import with_total_before
from tripflow.llm.tokens import WordwiseTokenizer
from tripflow.session import scratch_path

TOKENIZERS = os.environ["TOKENIZER_DIR"]

# Made up for the tests: white space of all kinds, special tokens spelled out, empty, null, repeated and very long texts.
TEXTS = [
    "", None, " ", "one", "  a  b ", "x\ny \n z", "  b  c", "　 b  c", "<s> </s> <|endoftext|> <0x0A>", "▁x y", "a\0b", "é é 日本 語 です", "ab" * 3000, "word " * 30_000,
    "\t\t q\r\n {\r\n x", "\x1f  a  b", "  ", "a" + " " * 40 + "b", "It's the Same, isn't it? 1234", "It's the Same, isn't it? 1234", "a b c one", "one two three, one b",
]


def documents(spark, texts=TEXTS):
    """Documents with columns whose names clash with those the operators use inside."""
    rows = [(i, t, "kept", 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, name string, count long, pair string")


def test_files_hold_the_ids_of_all_documents_in_order(spark):
    path, folder = os.path.join(TOKENIZERS, "word_bpe_49k.json"), scratch_path(spark, "tokens")
    docs = documents(spark).union(documents(spark, [""])).union(documents(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    files = token_files.write_token_files(docs.repartition(5), path, folder, end_id=1, file_bytes=100)
    assert files.count() > 3
    plain, start = Tokenizer.from_file(path), 0
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 0, *range(1, len(TEXTS))]
    for row, text in zip(rows, ["no id", "", *TEXTS], strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    some = token_files.read_token_files(spark, folder, wanted=[3, 12, 999]).collect()
    assert {(r.doc_id, r.start) for r in some} == {(r.doc_id, r.start) for r in rows if r.doc_id in (3, 12)}
    assert token_files.read_token_files(spark, folder, wanted=[]).count() == 0
    empty = scratch_path(spark, "tokens")
    assert token_files.write_token_files(documents(spark, []), path, empty, end_id=1).count() == 0
    assert token_files.read_token_files(spark, empty).count() == 0


def test_a_damaged_frame_spoils_only_its_document(spark):
    folder = scratch_path(spark, "tokens")
    token_files.write_token_files(documents(spark, ["first text"] * 3 + ["other text"] * 3).coalesce(1), os.path.join(TOKENIZERS, "word_bpe_49k.json"), folder, end_id=1)
    (name,) = glob.glob(f"{folder.removeprefix('file:')}/data/*.zst")
    with open(name, "rb") as stored:
        data = bytearray(stored.read())
    file = token_files.TokenFile(pa.BufferReader(bytes(data)))
    data[int(file.begins[2]) - 2] ^= 0xFF  # deliberately corrupted for the test
    file = token_files.TokenFile(pa.BufferReader(bytes(data)))
    assert len(list(file.read([0, 2, 3, 4, 5]))) == 5
    with pytest.raises(Exception, match="damaged|decompress"):
        list(file.read([1]))


def test_totals_before_rows(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("at"), (F.col("id") % 5).alias("value"), F.lit("x").alias("kept"))
    got = [tuple(r) for r in with_total_before(rows, ["at"], "value", "before").orderBy("at").collect()]
    assert [r[3] for r in got] == [sum(r[1] for r in got[:i]) for i in range(1000)] and with_total_before(rows.limit(0), ["at"], "value", "before").count() == 0


def token_bytes() -> tuple[Encoding, SentencePieceProcessor]:
    return WordwiseTokenizer(TOKENIZERS).encoding, SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))


def aligned_by_brute_force(texts):
    first, second = token_bytes()
    plain, links, seen = [], [], Counter()
    for text in texts:
        a = first.encode_ordinary(" " + text) if text else []
        b = second.encode(text) if text else []
        spelled = [[first.decode_single_token_bytes(i) for i in a], [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if not text or any(b"".join(x) != f" {text}".encode() for x in spelled):
            plain.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        owner = [np.repeat(np.arange(len(x)), [len(t) for t in x]) for x in spelled]
        pairs = sorted(set(zip(owner[0].tolist(), owner[1].tolist(), strict=True)))
        links.append([(a[i], b[j]) for i, j in pairs])
        groups, begin = [], (0, 0)
        for at in range(1, len(owner[0]) + 1):
            if at == len(owner[0]) or owner[0][at] != owner[0][at - 1] and owner[1][at] != owner[1][at - 1]:
                stop = (owner[0][at - 1] + 1, owner[1][at - 1] + 1)
                groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), begin, stop, strict=True)))
                begin = stop
        plain.append((len(a), len(b), len(groups), len(pairs), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        seen.update(set(links[-1]))
    best = {}
    for (a, _), n in seen.items():
        best[a] = max(n, best.get(a, 0))
    return [(*x[:4], sum(seen[p] == best[p[0]] for p in own), sum(seen[p] for p in own), x[4]) for x, own in zip(plain, links, strict=True)]


@pytest.mark.parametrize("most", [1 << 22, 40])
def test_alignment_equals_brute_force(spark, most):
    rows = alignment.align_tokens(documents(spark).repartition(3), TOKENIZERS, most).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == aligned_by_brute_force(TEXTS)


def test_alignment_without_texts(spark):
    assert alignment.align_tokens(documents(spark, []), TOKENIZERS).count() == 0
    assert [tuple(r) for r in alignment.align_tokens(documents(spark, [None]), TOKENIZERS).collect()] == [(0, 0, 0, 0, 0, 0, 0, "")]


def test_every_pair_has_a_place_of_its_own():
    pairs = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 30_000))
    shards = {}
    for shard in range(0, pair_counts.SHARDS, 2):
        levels = pair_counts.build_levels(pairs[pair_counts.shard_of(pairs) == shard])
        shards[shard] = (np.packbits(np.concatenate(levels), bitorder="little").view("<u8"), np.array([len(x) for x in levels]))
    known = pair_counts.PerfectHash(shards)
    held = np.isin(pair_counts.shard_of(pairs), list(shards))
    places = known.places(pairs)
    assert np.array_equal(np.sort(places[held]), np.arange(known.count)) and (places[~held] == -1).all() and known.count == held.sum()
