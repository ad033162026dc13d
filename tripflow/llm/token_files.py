"""Token ids in compressed files that can be read document by document.

A file is a row of independent Zstandard frames, one for each document in
ascending order of ids, and ends in a table of their sizes and checksums, in the
published seekable format.  Any Zstandard tool unpacks a whole file to the plain
stream of token ids; a reader that wants some documents fetches the table and
then only their frames.  A frame of the kind that tools skip holds the ids of the
documents.

Texts are encoded and compressed where they lie; only the finished frames are
put in order.  Every attempt of a task writes files of its own, and a table
beside the files, which Spark commits, names those that count.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm.running import with_total_before
from tripflow.session import stored
from tripflow.llm.words import LOWER, UNSPACED, hash_pieces, row_slices, utf8

_SKIPPED, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_HAS_CHECKSUMS = 0x80

#: Stands for a missing document id, which comes before all others.
NO_ID = -(2**63)


#: Parts that are encoded as one text, and what stands between them.
_TOGETHER, _BETWEEN = 64, "\x01"

#: Bytes of text that a task encodes at once.
_STEP_BYTES = 4 << 20


def word_parts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut without changing their tokens.

    Before white space, and between a Latin letter and an ASCII character that
    isn't one, because no token of the vocabulary goes on there.
    """
    spaced, upper = ~UNSPACED[data], data & 0xDF
    letter = (upper >= 65) & (upper <= 90) & (data < 128)
    cuts = spaced.copy()
    cuts[1:] &= ~spaced[:-1]
    ends = letter.copy()
    ends[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # accented letters, but not the signs among them
    cuts[1:] |= ends[:-1] & ~letter[1:] & (data[1:] < 128)
    cuts[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cuts)


class WordTokenizer:
    """A tokenizer that ignores case and white space, encoding each different part of words once.

    It remembers up to ``most`` parts by their hashes, and begins anew beyond that.
    """

    def __init__(self, path: str, most: int = 1 << 20):
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join(map(re.escape, [*added, _BETWEEN]))
        (self.between,) = self.tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.known, self.begins, self.sizes, self.table = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        sizes, tables = [], []
        for at in range(0, len(parts), _TOGETHER):
            text = f" {_BETWEEN} ".join([*parts[at : at + _TOGETHER], ""])
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            sizes.append(np.diff(np.flatnonzero(ids == self.between), prepend=-1) - 1)
            tables.append(ids[ids != self.between])
        sizes = np.concatenate([np.zeros(0, np.int64), *sizes])
        begins = len(self.table) + np.cumsum(sizes) - sizes
        self.table = np.concatenate([self.table, *tables])
        order = np.argsort(np.concatenate([self.known, hashes]), kind="stable")
        self.known, self.begins, self.sizes = (np.concatenate(x)[order] for x in ((self.known, hashes), (self.begins, begins), (self.sizes, sizes)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has; a null text counts as empty."""
        whole = pc.fill_null(pc.match_substring_regex(texts, self.whole), False)
        ids, counts = self._encode_parts(pc.if_else(whole, "", texts))
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if not len(rows):
            return ids, counts
        pieces = np.split(ids, np.cumsum(counts)[:-1])
        for i in rows.tolist():  # texts that spell out a token of their own
            pieces[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            counts[i] = len(pieces[i])
        return np.concatenate(pieces), counts

    def _encode_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8(texts)
        start = word_parts(data, offsets)
        end = np.append(start[1:], len(data))[: len(start)]
        hashes, first, kind = np.unique(hash_pieces(LOWER[data], start, end), return_index=True, return_inverse=True)
        if len(self.known) > self.most:
            self._forget()
        new = ~np.isin(hashes, self.known, assume_unique=True)
        self._learn(hashes[new], [data[s:e].tobytes().decode() for s, e in zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)])
        place = np.searchsorted(self.known, hashes)[kind]
        counts, begins = self.sizes[place], self.begins[place]
        done = np.cumsum(counts)
        ids = self.table[np.arange(done[-1] if len(done) else 0) + np.repeat(begins - (done - counts), counts)]
        text = np.searchsorted(offsets, start, side="right") - 1
        return ids, np.bincount(text, counts, minlength=len(texts)).astype(np.int64)


def _frames(tokenizer_path: str, end_id: int):
    def encode(batches):
        tokenizer, pack = WordTokenizer(tokenizer_path), zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for first, stop in row_slices(batch.column("text"), _STEP_BYTES):
                ids, counts = tokenizer.encode(batch.column("text")[first:stop])
                parts = np.split(ids, np.cumsum(counts)[:-1])
                raw = [np.append(x, np.uint32(end_id)).astype("<u4").tobytes() for x in parts]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[first:stop],
                        pa.array(counts + 1),
                        pa.array([xxhash.xxh64_intdigest(x) & 0xFFFFFFFF for x in raw], pa.int64()),
                        pa.array(map(pack, raw), pa.binary()),
                    ],
                    ["doc_id", "tokens", "checksum", "frame"],
                )

    return encode


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given as Spark names it, and the path there."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


class _OpenFile:
    """One file being written."""

    def __init__(self, system: fs.FileSystem, folder: str):
        self.name = f"{uuid.uuid4().hex}.zst"
        self.out = system.open_output_stream(f"{folder}/{self.name}", compression=None)
        self.entries, self.ids, self.size = [], [], 0

    def add(self, doc_id: int, tokens: int, checksum: int, frame: bytes) -> None:
        self.out.write(frame)
        self.entries.append((len(frame), 4 * tokens, checksum))
        self.ids.append(doc_id)
        self.size += len(frame)

    def close(self) -> None:
        ids = _skippable(_SKIPPED, zstandard.ZstdCompressor(write_checksum=True).compress(np.array(self.ids, "<i8").tobytes()))
        self.out.write(ids)
        table = np.array([*self.entries, (len(ids), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], _ENTRY)
        self.out.write(_skippable(_SEEK_TABLE, table.tobytes() + struct.pack("<IBI", len(table), _HAS_CHECKSUMS, _SEEKABLE)))
        self.out.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, file_bytes: int = 1 << 30) -> DataFrame:
    """Write the token ids of all documents, in ascending order of doc_id, to files of about ``file_bytes``.

    Reads ``doc_id`` and ``text``.  A document is the ids of its text, without
    special tokens, and ``end_id``; a null or empty text is the end id alone.
    Repeated rows are all written; rows without a doc_id come first.  An empty
    table gives no files.  ``folder`` must be new and one that all executors
    reach.  Returns the table of files, which is also stored there: name, first
    and last doc_id, documents, tokens, and the tokens of all files before it.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    frames = stored(texts.mapInArrow(_frames(tokenizer_path, end_id), "doc_id long, tokens long, checksum long, frame binary"), "frames")

    def write(batches):
        system, path = _opened(f"{folder}/data")
        system.create_dir(path, recursive=True)
        current, done = None, []

        def finish():
            current.close()
            done.append((current.name, current.ids[0], current.ids[-1], len(current.ids), sum(size for _, size, _ in current.entries) // 4))

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tokens", "checksum", "frame")), strict=True):
                if current is None or current.size >= file_bytes:
                    if current is not None:
                        finish()
                    current = _OpenFile(system, path)
                current.add(*row)
        if current is not None:
            finish()
        names = ["name", "first_id", "last_id", "documents", "tokens"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in done], pa.schema([("name", pa.string()), *((c, pa.int64()) for c in names[1:])]))

    ordered = frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "checksum", "tokens")
    written = stored(ordered.mapInArrow(write, "name string, first_id long, last_id long, documents long, tokens long"), "written")
    files = with_total_before(written, ["first_id", "last_id", "name"], "tokens", "tokens_before")
    files.write.parquet(f"{folder}/files")
    return docs.sparkSession.read.schema(files.schema).parquet(f"{folder}/files")


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source: pa.NativeFile):
        self.source, size = source, source.size()
        source.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEKABLE or not flags & _HAS_CHECKSUMS:
            raise ValueError("not a seekable file with checksums")
        source.seek(size - 9 - count * _ENTRY.itemsize)
        self.table = np.frombuffer(source.read(count * _ENTRY.itemsize), _ENTRY)
        self.begins = np.cumsum(self.table["packed"], dtype=np.int64) - self.table["packed"]
        source.seek(int(self.begins[-1]) + 8)
        self.ids = np.frombuffer(zstandard.ZstdDecompressor().decompress(source.read(int(self.table["packed"][-1]) - 8)), "<i8")
        self.tokens = self.table["size"][:-1].astype(np.int64) // 4

    def read(self, places: Sequence[int]) -> Iterator[bytes]:
        """The token ids of the documents at the given places, as little-endian unsigned 32-bit integers."""
        unpack = zstandard.ZstdDecompressor().decompress
        for i in places:
            if self.source.tell() != self.begins[i]:
                self.source.seek(int(self.begins[i]))
            raw = unpack(self.source.read(int(self.table["packed"][i])))
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.table["checksum"][i]:
                raise ValueError(f"document {self.ids[i]} is damaged")
            yield raw


def read_token_files(spark: SparkSession, folder: str, wanted: Sequence[int] | None = None) -> DataFrame:
    """The documents in files written by :func:`write_token_files`: doc_id, start, n_tokens and ids.

    ``start`` counts the tokens of all documents before; ``ids`` are bytes of
    little-endian unsigned 32-bit integers.  With a short list of ``wanted`` ids
    only files that may hold them are opened, and only their frames are read.
    """
    files = spark.read.parquet(f"{folder}/files")
    if wanted is not None:
        asked = np.unique(np.array(wanted, np.int64))
        files = files.where(F.exists(F.array(*map(F.lit, asked.tolist())), lambda x: x.between(F.col("first_id"), F.col("last_id")))) if len(asked) else files.limit(0)

    def read(batches):
        system, path = _opened(f"{folder}/data")
        for batch in batches:
            for name, before in zip(batch.column("name").to_pylist(), batch.column("tokens_before").to_pylist(), strict=True):
                with system.open_input_file(f"{path}/{name}") as source:
                    file = TokenFile(source)
                    starts = before + np.cumsum(file.tokens) - file.tokens
                    places = np.arange(len(file.ids)) if wanted is None else np.flatnonzero(np.isin(file.ids, asked))
                    for part in np.split(places, np.flatnonzero(np.diff(np.cumsum(file.tokens[places]) >> 21)) + 1):
                        ids = pa.array(file.ids[part])
                        columns = [pc.if_else(pc.equal(ids, NO_ID), None, ids), pa.array(starts[part]), pa.array(file.tokens[part]), pa.array(file.read(part.tolist()), pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    # A task for each file; the rows that name them are too small for Spark to part.
    return files.select("name", "tokens_before").repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
