"""How the tokens of two vocabularies lie over each other in a corpus.

Both tokenizers cover a text's bytes without gaps, so their tokens can be matched
by where they end.  Where tokens of both end together, the text is cut into
groups; inside a group every two tokens that share bytes are linked.  How often
two ids are linked anywhere tells which translation of a token is the usual one.

Neither vocabulary has tokens that go on after a space, so texts are cut before
spaces and each different part of a batch is encoded and aligned once.  A first
pass over the corpus counts linked ids; a second aligns the texts again and looks
the counts up.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripflow.llm.pair_counts import CountTable, PairCounts, shard_of
from tripflow.session import stored
from tripflow.llm.tokens import WordwiseTokenizer, other_space
from tripflow.llm.words import UNSPACED, distinct, hash_pieces, row_slices, utf8

#: A pair is the id of the first vocabulary times this, plus that of the second.
_FACTOR = 1 << 24

#: Different pairs that a task holds before it passes their counts on.
_HELD = 1 << 21


def _begins(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _spans(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(first - _begins(sizes), sizes)


class _Vocabulary:
    """Token bytes by id, back to back."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens])
        self.begins, self.data = _begins(self.sizes), np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[_spans(self.begins[ids], self.sizes[ids])]


@dataclass
class Parts:
    """The parts of some texts, and the alignment of each different one."""

    #: For each part of the texts in order: its text and which of the different parts it is.
    text: np.ndarray
    kind: np.ndarray
    #: For each different part: tokens of both vocabularies, groups and links, and whether both spell it out.
    sizes: dict[str, np.ndarray]
    sound: np.ndarray
    #: Linked ids, part by part.
    pairs: np.ndarray
    #: Token ids of both vocabularies, part by part, and where the tokens of each group end.
    ids: list[np.ndarray]
    stops: list[np.ndarray]

    def written(self) -> np.ndarray:
        """The groups of each different part as text."""
        names = [list(map(str, x.tolist())) for x in self.ids]
        out, a, b = [], 0, 0
        for next_a, next_b in zip(*(x.tolist() for x in self.stops), strict=True):
            out.append(f"{','.join(names[0][a:next_a])}|{','.join(names[1][b:next_b])}")
            a, b = next_a, next_b
        groups = self.sizes["groups"]
        written = np.empty(len(groups), object)
        written[:] = [";".join(out[at : at + n]) for at, n in zip(_begins(groups).tolist(), groups.tolist(), strict=True)]
        return written


class Aligner:
    """A byte-level vocabulary and a sentence-piece one, both from ``folder``."""

    def __init__(self, folder: str, first: str = "byte_bpe_50k", second: str = "piece_bpe_32k"):
        self.a = WordwiseTokenizer(folder, first).encoding
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, f"{second}.model"))
        first_tokens = _Vocabulary([self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)])
        self.space = [self.b.piece_to_id("▁")]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        second_tokens = _Vocabulary([
            b"" if self.b.is_control(i) or self.b.is_unknown(i) else bytes([int(x[1:-1], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode()
            for i, x in enumerate(pieces)
        ])
        self.spelled = (first_tokens, second_tokens)

    def parts(self, texts: pa.Array) -> Parts:
        """Cut and align texts that are neither null nor empty, each with a space before it."""
        data, offsets = utf8(pc.binary_join_element_wise("", texts.cast(pa.string()), " "))
        spaced = ~UNSPACED[data]
        opens = data == 32
        opens[1:] &= ~spaced[:-1]
        odd = np.unique(np.searchsorted(offsets, other_space(data), side="right") - 1)
        for i in odd.tolist():
            opens[offsets[i] : offsets[i + 1]] = False  # other white space may join the ends of parts
        opens[offsets[:-1]] = True
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(data))
        text = np.searchsorted(offsets, start, side="right") - 1
        _, first, kind = np.unique(hash_pieces(data, start, end), return_index=True, return_inverse=True)
        # Parts that end in white space can't have another after them, and come last.
        apart = spaced[end[first] - 1] | np.isin(text[first], odd)
        order = np.argsort(apart, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        first, sizes = first[order], (end - start)[first[order]]
        joined = data[_spans(start[first], sizes)]
        return Parts(text, place[kind], *self._align(*self._encode(joined, sizes, len(first) - int(apart.sum())), sizes))

    def _encode(self, data: np.ndarray, sizes: np.ndarray, together: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of all parts in both vocabularies, how many each part has, and whether both spell it out.

        The first ``together`` parts are encoded many at a time.
        """
        ends = np.cumsum(sizes)
        blocks = np.flatnonzero(np.diff(ends[:together] >> 14)) + 1 if together else np.zeros(0, np.int64)
        stops, first = [*blocks.tolist(), *[together] * (together > 0)], 0
        ids, counts, sound = ([], []), ([], []), np.ones(len(sizes), bool)
        for stop in [*stops, *range(together + 1, len(sizes) + 1)]:
            self._encode_block(data, ends, first, stop, ids, counts, sound)
            first = stop
        return [np.concatenate(x) for x in ids], [np.concatenate(x) for x in counts], sound

    def _encode_block(self, data, ends, first, stop, ids, counts, sound) -> None:
        begin = ends[first - 1] if first else 0
        raw = data[begin : ends[stop - 1]].tobytes()
        text = raw.decode()
        # The second tokenizer puts the leading space there itself, but not before nothing.
        found = [np.array(x, np.int64) for x in (self.a.encode_ordinary(text), self.b.encode(text[1:]) or self.space)]
        right = [spelled.spell(own).tobytes() == raw for own, spelled in zip(found, self.spelled, strict=True)]
        if not all(right) and stop > first + 1:
            for i in range(first, stop):
                self._encode_block(data, ends, i, i + 1, ids, counts, sound)
            return
        sound[first] &= all(right)
        for own, count, x, spelled in zip(ids, counts, found, self.spelled, strict=True):
            x = x if all(right) else x[:0]
            own.append(x)
            count.append(np.diff(np.searchsorted(np.cumsum(spelled.sizes[x]), ends[first:stop] - begin, side="right"), prepend=0))

    def _align(self, ids: list[np.ndarray], counts: list[np.ndarray], sound: np.ndarray, length: np.ndarray) -> tuple:
        sizes = [spelled.sizes[x] for x, spelled in zip(ids, self.spelled, strict=True)]
        ends = [np.cumsum(x) for x in sizes]
        # Each token of the first vocabulary is linked with all of the second from the one that holds its first byte to the one that holds its last.
        last = np.searchsorted(ends[1], ends[0])
        low = np.searchsorted(ends[1], ends[0] - sizes[0], side="right")
        links = last + 1 - low
        pairs = np.repeat(ids[0], links) * _FACTOR + ids[1][_spans(low, links)]
        both = np.flatnonzero(ends[1][last] == ends[0])
        groups = np.diff(np.searchsorted(ends[0][both], np.cumsum(np.where(sound, length, 0)), side="right"), prepend=0)
        owner = np.repeat(np.arange(len(length)), counts[0])
        found = {"a": counts[0], "b": counts[1], "groups": groups, "links": np.bincount(owner, links, len(length)).astype(np.int64)}
        return found, sound, pairs, ids, [both + 1, last[both] + 1]


def _texts(column: pa.Array):
    """Row numbers and texts of those that are not empty, a few megabytes at a time."""
    rows = np.flatnonzero(pc.fill_null(pc.greater(pc.binary_length(column), 0), False).to_numpy(zero_copy_only=False))
    texts = column.take(pa.array(rows))
    for first, stop in row_slices(texts, 4 << 20):
        yield rows[first:stop], texts[first:stop]


def _sound_texts(parts: Parts, count: int) -> np.ndarray:
    """Whether both vocabularies spell out all parts of each text."""
    return np.bincount(parts.text, ~parts.sound[parts.kind], count) == 0


def _linked(folder: str):
    """In how many texts each pair of ids is linked, task by task."""

    def count(batches):
        aligner, pairs, counts = Aligner(folder), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def given():
            return pa.RecordBatch.from_arrays([pa.array(shard_of(pairs).astype(np.int32)), pa.array(pairs), pa.array(counts)], ["shard", "pair", "count"])

        for batch in batches:
            for rows, texts in _texts(batch.column("text")):
                parts = aligner.parts(texts)
                sound = _sound_texts(parts, len(rows))[parts.text]
                there = distinct(parts.text[sound] * len(parts.sound) + parts.kind[sound])
                text, kind = np.divmod(there, len(parts.sound))
                links = parts.sizes["links"]
                different, number = np.unique(parts.pairs, return_inverse=True)
                found = np.repeat(text, links[kind]) * len(different) + number[_spans(_begins(links)[kind], links[kind])]
                found = np.bincount(distinct(found) % max(len(different), 1), minlength=len(different))
                both, at = np.unique(np.concatenate([pairs, different[found > 0]]), return_inverse=True)
                total = np.zeros(len(both), np.int64)
                np.add.at(total, at, np.concatenate([counts, found[found > 0]]))
                pairs, counts = both, total
                if len(pairs) > _HELD:
                    yield given()
                    pairs, counts = pairs[:0], counts[:0]
        if len(pairs):
            yield given()

    return count


_COUNTED = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _looked_up(folder: str, known: PairCounts | None, best: np.ndarray, first: bool, last: bool):
    """Align texts again and add the counts of the links that ``known`` holds."""

    def look_up(batches):
        aligner = Aligner(folder)
        for batch in batches:
            if first:
                totals, digests = np.zeros((len(_COUNTED), len(batch)), np.int64), [""] * len(batch)
            else:
                totals, digests = np.stack([batch.column(c).to_numpy() for c in _COUNTED]), batch.column("groups_sha256").to_pylist()
            for rows, texts in _texts(batch.column("text")):
                parts = aligner.parts(texts)
                sound, links = _sound_texts(parts, len(rows)), parts.sizes["links"]
                counts = np.zeros(len(parts.pairs), np.int64) if known is None else known.of(parts.pairs)
                usual = (counts > 0) & (counts == best[parts.pairs // _FACTOR])
                owner = np.repeat(np.arange(len(links)), links)
                values = [np.zeros(len(links), np.int64) for _ in range(2)]
                for value, own in zip(values, (usual, counts), strict=True):
                    np.add.at(value, owner, own)
                if first:
                    values = [*(parts.sizes[c] for c in ("a", "b", "groups", "links")), *values]
                    written, stops = parts.written(), np.cumsum(np.bincount(parts.text, minlength=len(rows))).tolist()
                    for i, (row, begin, stop) in enumerate(zip(rows.tolist(), [0, *stops], stops, strict=False)):
                        if sound[i]:
                            digests[row] = hashlib.sha256(";".join(written[parts.kind[begin:stop]].tolist()).encode()).hexdigest()
                for total, value in zip(totals[-len(values) :], values, strict=True):
                    own = np.zeros(len(rows), np.int64)
                    np.add.at(own, parts.text, value[parts.kind])
                    total[rows] += np.where(sound, own, 0)
            kept = ["doc_id"] if last else ["doc_id", "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, totals), pa.array(digests, pa.string())], [*kept, *_COUNTED, "groups_sha256"])

    return look_up


def align_tokens(docs: DataFrame, folder: str, most_pairs: int = 1 << 22) -> DataFrame:
    """Align the two tokenizations of every text.

    Reads ``doc_id`` and ``text`` and returns for each row: doc_id, n_a and n_b
    (tokens of each vocabulary), n_groups, n_links, n_best (links to the id that
    the first vocabulary's one is most widely linked with, ties included),
    count_sum (over links, the number of texts in which the two ids are linked)
    and groups_sha256, a digest of the groups.  A text that is null, empty or not
    spelled out exactly by both vocabularies has no tokens, only zeros and an
    empty digest.  Repeated rows count as texts of their own.  Tasks hold the
    counts of ``most_pairs`` pairs at most; where there are more, the texts are
    gone through once for each such share.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    partial = stored(texts.select("text").mapInArrow(_linked(folder), "shard int, pair long, count long"), "linked-ids")
    table = CountTable(partial, most_pairs)
    best = np.zeros(_FACTOR >> 4, np.int64)
    for part in table.parts():
        np.maximum.at(best, part.pairs // _FACTOR, part.counts)
    best = best[: np.flatnonzero(best).max(initial=-1) + 2]
    results, rows = ", ".join(f"{c} long" for c in _COUNTED) + ", groups_sha256 string", texts
    shares = max(1, len(table.tables))
    for i, part in enumerate(table.parts() if table.tables else [None]):
        last = i == shares - 1
        rows = stored(rows, "aligned") if i else rows
        rows = rows.mapInArrow(_looked_up(folder, part, best, not i, last), ("doc_id long, " if last else "doc_id long, text string, ") + results)
    return rows
