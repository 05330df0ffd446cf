"""Byte-pair token ids of text columns, encoding each distinct piece of a batch once.

Texts are cut before every space that a non-space character follows. The
tokenizer's own split never crosses such a place, so the pieces' ids, one after
the other, are the text's ids.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken

from rentwise.llm.words import hash_spans, split_texts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

# First bytes of characters that are surely not white space (U+0085, U+00A0, U+1680, U+2000 and on, U+3000 are).
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = _SOLID[0xC3:0xE0] = _SOLID[0xE4:0xF5] = True


class TokenEncoder:
    """Encodes texts with the 50k byte-level vocabulary of a tokenizer folder, and ``marks`` as tokens of their own."""

    def __init__(self, tokenizer_dir: str, name: str = "byte_bpe_50k", marks: tuple[str, ...] = ()):
        with open(os.path.join(tokenizer_dir, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {mark: len(ranks) + k for k, mark in enumerate((END_OF_TEXT, *marks))}
        self.encoding = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.sizes = np.zeros(len(ranks) + len(special), np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.sizes[list(special.values())] = [len(mark.encode()) for mark in special]

    def encode_text(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text, and the byte offsets between them: 0, each token's end."""
        ids = np.asarray(self.encoding.encode_to_numpy(text, allowed_special="all"), np.uint32)
        return ids, np.concatenate(([0], np.cumsum(self.sizes[ids])))

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """The ids (uint32) of each text; a null text has none."""
        texts = split_texts(column)
        raw, bounds = texts.raw, texts.bounds
        if END_OF_TEXT.encode() in raw.tobytes():
            return [self.encode_text(text or "") for text in column.to_pylist()]
        spaced = np.zeros(len(raw), bool)
        spaced[:-1] = (raw[:-1] == 32) & _SOLID[raw[1:]]
        cuts = np.append(spaced, True)
        cuts[bounds] = True
        starts = np.flatnonzero(cuts[:-1])
        if not len(starts):
            return [np.zeros(0, np.uint32) for _ in range(len(column))]
        ends = np.append(starts[1:], len(raw))
        _, first, piece = np.unique(hash_spans(raw, starts, ends), return_index=True, return_inverse=True)

        # Pieces that begin with a space can be encoded as one long text; the few others begin a text.
        spaced = spaced[starts[first]]
        counts, at = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        joined = first[spaced]
        lengths = ends[joined] - starts[joined]
        stops = np.cumsum(lengths)
        together = raw[np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts[joined] - (stops - lengths), lengths)]
        ids = [np.asarray(self.encoding.encode_to_numpy(together.tobytes().decode(), disallowed_special=()), np.uint32)]
        last = np.searchsorted(np.cumsum(self.sizes[ids[0]]), stops) + 1
        counts[spaced] = np.diff(last, prepend=0)
        at[spaced] = last - counts[spaced]
        total = len(ids[0])
        for k in np.flatnonzero(~spaced):
            ids.append(self.encode_text(raw[starts[first[k]]:ends[first[k]]].tobytes().decode()))
            counts[k], at[k], total = len(ids[-1]), total, total + len(ids[-1])

        n = counts[piece]
        stops = np.cumsum(n)
        every = np.concatenate(ids)[np.arange(stops[-1]) + np.repeat(at[piece] - (stops - n), n)]
        edges = np.concatenate(([0], stops))[np.searchsorted(starts, bounds)]
        return [every[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
