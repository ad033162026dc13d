"""Token ids of many texts at once, encoding each different word only once.

In the vocabulary's split pattern a run of ASCII white space always opens a new
part, so a text may be cut before each such run and its parts encoded apart.
Most parts (a space and a word) repeat within a batch.  They are found by hash,
encoded once and copied into place.  Texts that spell out one of the vocabulary's
added tokens are cut there first, and the token gets its own id.
"""

from __future__ import annotations

import base64
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tripflow.llm.words import UNSPACED, hash_pieces, row_slices, utf8

#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def other_space(data: np.ndarray) -> np.ndarray:
    """Positions of characters that may be white space beyond the usual ASCII kinds.

    Covers U+001C to U+001F, U+0085, U+00A0, U+1680, U+2000 to U+207F and U+3000 to U+303F.
    """
    found = [np.flatnonzero((data >= 0x1C) & (data <= 0x1F))]
    leads = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    leads = leads[leads + 1 < len(data)]
    lead, follow = data[leads], data[leads + 1]
    odd = (lead == 0xC2) & ((follow == 0x85) | (follow == 0xA0)) | (lead == 0xE1) & (follow == 0x9A)
    odd |= (lead == 0xE2) & ((follow == 0x80) | (follow == 0x81)) | (lead == 0xE3) & (follow == 0x80)
    return np.concatenate([*found, leads[odd]])


def _ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    done = np.cumsum(lengths)
    return np.arange(done[-1] if len(done) else 0) + np.repeat(begins - (done - lengths), lengths)


class WordwiseTokenizer:
    """Byte-level BPE with the 50k vocabulary whose ranks and added tokens are in ``folder``."""

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as description:
            self.added = {x["content"]: x["id"] for x in json.load(description)["added_tokens"]}
        # Without added tokens this matches nowhere.
        self.cuts = "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"[^\s\S]"
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin (one more entry for the end)."""
        cut = pc.fill_null(pc.match_substring_regex(texts, self.cuts), False).to_numpy(zero_copy_only=False)
        if not cut.any():
            return self._encode_all(texts)
        ids, ends = self._encode_all(pc.if_else(pa.array(cut), "", texts))
        # Every other part is an added token.
        parts = [re.split(f"({self.cuts})", text) for text in texts.filter(pa.array(cut)).to_pylist()]
        own, own_ends = self._encode_all(pa.array([x for text in parts for x in text[::2]], texts.type))
        out, done, at = [], 0, 0
        counts = np.diff(ends)
        for i, text in zip(np.flatnonzero(cut).tolist(), parts, strict=True):
            out.append(ids[done : ends[i]])
            done, size = ends[i], 0
            for k, part in enumerate(text):
                if k % 2:
                    out.append(np.array([self.added[part]], dtype=np.uint32))
                else:
                    out.append(own[own_ends[at] : own_ends[at + 1]])
                    at += 1
                size += len(out[-1])
            counts[i] = size
        return np.concatenate([*out, ids[done:]]), np.append(0, np.cumsum(counts))

    def _encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for first, stop in row_slices(texts, 16 << 20):
            part, length = self._encode(texts[first:stop])
            ids.append(part)
            counts.append(length)
        if not ids:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(counts))])

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        spaced = ~UNSPACED[data]
        opens = spaced.copy()
        opens[1:] &= ~spaced[:-1]
        odd_texts = np.unique(np.searchsorted(offsets, other_space(data), side="right") - 1)
        for i in odd_texts.tolist():
            opens[offsets[i] : offsets[i + 1]] = False
        opens[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(data))
        _, first, kind = np.unique(hash_pieces(data, start, end), return_index=True, return_inverse=True)
        # Parts that open with white space and don't end in it can be encoded in one go.
        plain = spaced[start[first]] & ~spaced[end[first] - 1]
        plain &= ~np.isin(np.searchsorted(offsets, start[first], side="right") - 1, odd_texts)
        sizes = np.where(plain, end[first] - start[first], 0)
        joined = data[_ranges(start[first[plain]], sizes[plain])].tobytes()
        ids = [np.array(self.encoding.encode_ordinary(joined.decode("utf-8")), dtype=np.uint32)]
        counts = np.zeros(len(first), dtype=np.int64)
        ends_at = np.cumsum(self.lengths[ids[0]])
        counts[plain] = np.diff(np.searchsorted(ends_at, np.cumsum(sizes[plain]), side="right"), prepend=0)
        begins = np.zeros(len(first), dtype=np.int64)
        begins[plain] = np.cumsum(counts[plain]) - counts[plain]
        at = len(ids[0])
        for i in np.flatnonzero(~plain).tolist():
            own = np.array(self.encoding.encode_ordinary(data[start[first[i]] : end[first[i]]].tobytes().decode("utf-8")), dtype=np.uint32)
            ids.append(own)
            begins[i], counts[i] = at, len(own)
            at += len(own)
        table = np.concatenate(ids)
        lengths = counts[kind]
        done = np.cumsum(lengths)
        per_text = np.diff(np.concatenate([[0], done])[np.searchsorted(start, offsets)])
        return table[_ranges(begins[kind], lengths)], per_text
