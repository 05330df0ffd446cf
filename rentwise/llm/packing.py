"""Packing tokenized documents into fixed-length training sequences with little padding.

A document's ids end with a separator. Whole sequences are cut off its front; the
rest waits in a window with the rests of other documents. Each sequence takes the
longest rest and then the set of rests that fills it closest to capacity: a
bitset of reachable sums, built length by length, is walked back to the number of
rests taken of each length (minimum bin slack).

Each partition packs its own documents as it reads them, holding only the window,
so nothing is shuffled and a lost task is simply run again. Only the last
sequences of a partition can end up part empty.

Nulls and odd rows: a null or empty text is the separator alone. Repeated rows and
null ids are packed like any other; other columns are ignored.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.tokens import TokenEncoder
from rentwise.llm.words import text_blocks
from rentwise.sources.tables import read_table

CAPACITY = 2048
SEPARATOR = 1
WINDOW = 4096            # rests held back to choose from
BLOCK = 1 << 20          # text bytes encoded at once

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many items of each length to take so that their sum is as close to ``room`` as it can be."""
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, take = min(counts[length], room // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((reach, length, take))
            reach |= (reach << (length * take)) & mask
            left, take = left - take, take * 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            taken[length] += take
            total -= length * take
    return taken


class Window:
    """Rests of documents by length, and the sequences taken from them."""

    def __init__(self, capacity: int):
        self.capacity, self.size, self.rests = capacity, 0, defaultdict(list)

    def add(self, length: int, rest) -> None:
        self.rests[length].append(rest)
        self.size += 1

    def _take(self, length: int):
        rest = self.rests[length].pop()
        self.size -= 1
        if not self.rests[length]:
            del self.rests[length]
        return rest

    def sequence(self) -> list:
        """The rests of the next sequence, the longest first."""
        longest = max(self.rests)
        chosen = [self._take(longest)]
        taken = closest_fill({k: len(v) for k, v in self.rests.items()}, self.capacity - longest)
        return chosen + [self._take(length) for length, n in taken.items() for _ in range(n)]


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, *, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, separator: int = SEPARATOR) -> DataFrame:
    """One row per piece: its document, first id, length, ids (little-endian uint32), sequence and offset there.

    Every id of every document lies in exactly one piece, and the pieces of a
    sequence follow one another from offset 0. ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def packed(batches):
        encoder, window = TokenEncoder(tokenizer_dir), Window(capacity)
        sequence, rows = TaskContext.get().partitionId() << 40, []

        def emit(pieces):
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def flushed():
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if k == 3 else pa.int64()) for k, c in enumerate(zip(*rows, strict=True))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            rows.clear()
            return batch

        for block in text_blocks(batches, limit=BLOCK):
            for doc, ids in zip(block.column("doc_id").to_pylist(), encoder.encode(block.column("text")), strict=True):
                ids = np.append(ids, np.uint32(separator)).astype("<u4")
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    emit([(doc, start, ids[start:start + capacity], len(ids))])
                if whole < len(ids):
                    window.add(len(ids) - whole, (doc, whole, ids[whole:].copy(), len(ids)))
                while window.size > WINDOW:
                    emit(window.sequence())
            if rows:
                yield flushed()
        while window.size:
            emit(window.sequence())
        if rows:
            yield flushed()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(packed, SCHEMA)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the packed ``documents`` table, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
