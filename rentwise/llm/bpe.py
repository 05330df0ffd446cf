"""Byte-level byte-pair encoding and decoding of text columns in numpy.

1. Texts are cut by the vocabulary's split pattern; equal pieces of a block of texts
   are encoded once.
2. Pieces that are tokens themselves are done. The others are bucketed by length and
   laid out as the rows of a padded matrix of byte tokens.
3. In each round every row merges its leftmost pair of the lowest rank, found through
   a hash table of token pairs. Each row so loses one entry, and the matrix is
   compacted to one column less. Rows without a pair to merge leave it.

Ids equal those of the tiktoken library for the same ranks and pattern. Very long
pieces, such as a text without spaces, take their merges from a heap in the same
order, because a matrix round costs as much as the piece is long.

Nulls and odd rows: a null or empty text has no ids and decodes to no bytes. Repeated
rows and null ids of documents are encoded like any other.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.words import mix, text_blocks
from rentwise.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Pieces of more bytes than this are merged one at a time.
WIDEST_ROW = 1024
#: Texts are encoded in blocks of this many bytes. Longer ones are cut up before a word.
SEGMENT = 1 << 22

_NO_PAIR = np.int32(np.iinfo(np.int32).max)
_PAD = np.int32(-1)
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"
_WORD_START = re.compile(r" (?=\S)")


@lru_cache
def split_patterns() -> tuple[regex.Pattern, regex.Pattern, frozenset[str]]:
    """The split pattern, the same without the letters and numbers that tiktoken's Unicode tables lack, and these characters."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single_bytes = {bytes([b]): b for b in range(256)}
    classes, newer = {}, ""
    for name, kind in (("letter", r"\p{L}"), ("number", r"\p{N}")):
        matched = tiktoken.Encoding(name, pat_str=kind, mergeable_ranks=single_bytes, special_tokens={}).encode_ordinary(every)
        unknown = "".join(sorted(set(regex.findall(kind, every)) - set(bytes(matched).decode())))
        classes[name] = rf"[{kind}--[{unknown}]]" if unknown else kind
        newer += unknown
    plain = regex.compile(_SPLIT.format(letter=r"\p{L}", number=r"\p{N}"))
    return plain, regex.compile("(?V1)" + _SPLIT.format(**classes)), frozenset(newer)


def split_text(text: str) -> list[str]:
    """The pieces of a text that are encoded separately."""
    plain, exact, newer = split_patterns()
    return (plain if text.isascii() or newer.isdisjoint(text) else exact).findall(text)


def _segments(text: str):
    """The text in parts of about ``SEGMENT`` characters, cut where the split pattern always cuts."""
    start = 0
    while cut := _WORD_START.search(text, start + SEGMENT):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class PairTable:
    """The merged token of each pair of tokens, in a hash table of numpy arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        size = 1 << max(4, int(4 * len(merged)).bit_length())
        self.mask, self.tries = np.uint64(size - 1), 0
        self.keys, self.merged = np.full(size, -1, np.int64), np.full(size, _NO_PAIR)
        keys = left.astype(np.int64) << 32 | right
        while len(keys):
            slots = self._slots(keys, self.tries)
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            # Of several keys written to a slot one stays; the others try the next slot.
            placed = self.keys[slots] == keys
            self.merged[slots[placed]] = merged[placed]
            keys, merged, self.tries = keys[~placed], merged[~placed], self.tries + 1

    def _slots(self, keys: np.ndarray, step: int) -> np.ndarray:
        return ((mix(keys.view(np.uint64)) + np.uint64(step)) & self.mask).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair; pairs that don't merge, padding included, get the largest int32."""
        keys = left.astype(np.int64) << 32 | right
        out = np.full(len(keys), _NO_PAIR)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        for step in range(self.tries):
            slots = self._slots(keys[open_], step)
            found = self.keys[slots]
            hit = found == keys[open_]
            out[open_[hit]] = self.merged[slots[hit]]
            open_ = open_[~hit & (found != -1)]
            if not len(open_):
                break
        return out


class ByteBpe:
    """A byte-level vocabulary that encodes texts and decodes ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = pa.array(sorted(ranks, key=ranks.__getitem__), pa.binary())
        self.ids = np.array(sorted(ranks.values()), np.int32)
        self.rank_of = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[a], ranks[b], rank) for token, rank in ranks.items() for k in range(1, len(token))
                 if (a := token[:k]) in ranks and (b := token[k:]) in ranks]
        self.pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)

    def _merge_matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Merge each padded row to its end; the result has the same shape."""
        out, rows = np.full_like(tokens, _PAD), np.arange(len(tokens))
        ranks = self.pairs.find(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(tokens), -1)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            low = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NO_PAIR)
            done = low == _NO_PAIR
            if done.any():
                out[rows[done], :tokens.shape[1]] = tokens[done]
                rows, tokens, ranks, at, low = (x[~done] for x in (rows, tokens, ranks, at, low))
                if not len(rows):
                    break
            n, each = len(rows), np.arange(len(rows))
            tokens[each, at] = low
            tokens = tokens[np.arange(tokens.shape[1]) != at[:, None] + 1].reshape(n, -1)
            ranks = ranks[np.arange(ranks.shape[1]) != at[:, None]].reshape(n, -1)
            # Only the pairs on either side of the merged token are new.
            inner = each[at > 0]
            ranks[inner, at[inner] - 1] = self.pairs.find(tokens[inner, at[inner] - 1], low[inner])
            inner = each[at < ranks.shape[1]]
            ranks[inner, at[inner]] = self.pairs.find(low[inner], tokens[inner, at[inner] + 1])
        return out

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The ids of one long piece, its merges taken from a heap by rank and place."""
        tokens = self.byte_ids[np.frombuffer(piece, np.uint8)]
        found = self.pairs.find(tokens[:-1], tokens[1:])
        heap = [(int(found[k]), int(k)) for k in np.flatnonzero(found != _NO_PAIR)]
        heapify(heap)
        ends = list(range(1, len(piece) + 1))       # where the token that begins at a byte ends; 0: none begins there
        before = list(range(-1, len(piece) - 1))    # where the token before it begins
        merged_at = lambda a: self.rank_of.get(piece[a:ends[ends[a]]]) if a >= 0 and ends[a] < len(piece) else None
        while heap:
            rank, a = heappop(heap)
            if not ends[a] or merged_at(a) != rank:
                continue
            b = ends[a]
            ends[a], ends[b] = ends[b], 0
            if ends[a] < len(piece):
                before[ends[a]] = a
            for k in (before[a], a):
                if (new := merged_at(k)) is not None:
                    heappush(heap, (new, k))
        ids, a = [], 0
        while a < len(piece):
            ids.append(self.rank_of[piece[a:ends[a]]])
            a = ends[a]
        return np.array(ids, np.int32)

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of each of some distinct pieces."""
        pieces = pieces.cast(pa.binary())
        whole = pc.fill_null(pc.index_in(pieces, self.tokens), -1).to_numpy()
        sizes = pc.binary_length(pieces).to_numpy()
        owners, ids = [np.flatnonzero(whole >= 0)], [self.ids[whole[whole >= 0]]]
        rest = np.flatnonzero(whole < 0)
        for k in rest[sizes[rest] > WIDEST_ROW]:
            ids.append(self._merge_long(pieces[int(k)].as_py()))
            owners.append(np.full(len(ids[-1]), k))
        widths = np.exp2(np.ceil(np.log2(np.maximum(sizes, 2)))).astype(np.int64)
        for width in np.unique(widths[rest[sizes[rest] <= WIDEST_ROW]]):
            rows = rest[widths[rest] == width]
            # Rows of a bucket are merged in parts of a few million entries.
            for part in np.array_split(rows, -(-len(rows) * int(width) // (1 << 22))):
                raw = np.frombuffer(b"".join(pieces.take(pa.array(part)).to_pylist()), np.uint8)
                tokens = np.full((len(part), width), _PAD)
                tokens[np.arange(width) < sizes[part][:, None]] = self.byte_ids[raw]
                merged = self._merge_matrix(tokens)
                ids.append(merged[merged >= 0])
                owners.append(np.repeat(part, (merged >= 0).sum(axis=1)))
        owners = np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        ends = np.searchsorted(owners[order], np.arange(len(pieces) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)[order]))

    def _encode_block(self, texts: list[str]) -> list[np.ndarray]:
        split = [split_text(text) for text in texts]
        coded = pa.array([piece for pieces in split for piece in pieces], pa.string()).dictionary_encode()
        ids = self.encode_pieces(coded.dictionary).take(coded.indices)
        edges = ids.offsets.to_numpy()[np.cumsum([0, *map(len, split)])]
        flat = ids.values.to_numpy()
        return [flat[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        texts = [text or "" for text in texts]
        if max(map(len, texts), default=0) <= SEGMENT:
            return self._encode_block(texts)
        return [np.concatenate([self._encode_block([part])[0] for part in _segments(text)]) for text in texts]

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for."""
        taken = self.tokens.take(pa.array(np.searchsorted(self.ids, ids.flatten().to_numpy())))
        _, ends, data = taken.buffers()
        edges = np.frombuffer(ends, np.int32)[np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])]
        return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(edges.astype(np.int32)), data])


@lru_cache
def load_vocabulary(path: str) -> ByteBpe:
    """The vocabulary of a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def _vocabulary_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every document. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    path = _vocabulary_path(tokenizer_dir)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def encoded(batches):
        for block in text_blocks(batches, limit=SEGMENT):
            ids = load_vocabulary(path).encode(block.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))], ["doc_id", "ids"])

    return docs.mapInArrow(encoded, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The rows of ``encode_texts`` with the ``decoded`` bytes of their ids."""
    path = _vocabulary_path(tokenizer_dir)

    def decoded(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, load_vocabulary(path).decode(part.column("ids"))], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of the token ids of every document of the ``documents`` table, and a digest of what they decode to."""
    both = decode_ids(encode_texts(read_table(spark, data_dir, "documents")))
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
