"""Conversations as training text, with a loss mask on the assistant's turns.

A turn is written ``<|im_start|>role<|im_sep|>text<|im_end|>``. Inside a role or
text, ``<|`` becomes ``<\\|`` (with one more backslash for each that stands
there), so no text can form a mark and every text can be read back. The whole
conversation is encoded once with offsets; the marks are single tokens, so
token and turn boundaries coincide. The sorted token spans of the assistant's turns
are then found by binary search in the offsets.

Rows of a conversation are sorted by turn, then role and text, and read as a
stream, so a long conversation takes the memory of its own text alone.

Nulls and odd rows: a null role or text is written as an empty one. Repeated rows
are turns of their own. Rows without a conversation id form one conversation.
Other columns are ignored.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.tokens import TokenEncoder

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
BLOCK_CHARS = 1 << 20    # of formatted text handed on at once
SCHEMA = "conv_id long, formatted string, token_ids array<int>, loss_tokens array<struct<first:int,last:int>>, loss_chars array<struct<start:int,end:int>>"

_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str | None) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversation(turns: list[tuple[str | None, str | None]], encoder: TokenEncoder):
    """The text of a conversation, its token ids, and the trained spans in tokens (inclusive) and characters."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        start = at + len(head.encode())
        stop = start + len(body.encode())
        if role == TRAINED_ROLE and body:
            spans.append((start, stop))
        parts += [head, body, END]
        at = stop + len(END)
    formatted = "".join(parts)
    ids, offsets = encoder.encode_with_offsets(formatted)
    wanted = np.array(spans, np.int64).reshape(-1, 2)
    first = np.searchsorted(offsets, wanted[:, 0], "right") - 1
    last = np.searchsorted(offsets, wanted[:, 1], "left") - 1
    begins = (np.frombuffer(formatted.encode(), np.uint8) & 0xC0) != 0x80
    characters = np.concatenate(([0], np.cumsum(begins)))
    return formatted, ids, np.column_stack((first, last)), characters[np.column_stack((offsets[first], offsets[last + 1]))]


def format_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): text, token ids and loss mask."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def formatted(batches):
        encoder = TokenEncoder(tokenizer_dir, marks=(START, SEPARATOR, END))
        current, turns, rows, size = None, [], [], 0

        def close():
            nonlocal size
            text, ids, tokens, chars = format_conversation(turns, encoder)
            rows.append((current, text, ids.astype(np.int32), [{"first": a, "last": b} for a, b in tokens.tolist()], [{"start": a, "end": b} for a, b in chars.tolist()]))
            turns.clear()
            size += len(text)

        def flushed():
            nonlocal size
            batch = pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds.types, strict=True)], schema=kinds)
            rows.clear()
            size = 0
            return batch

        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if turns and conv != current:
                    close()
                    if size >= BLOCK_CHARS:
                        yield flushed()
                current = conv
                turns.append((role, text))
        if turns:
            close()
        if rows:
            yield flushed()

    span = lambda a, b: pa.list_(pa.struct([(a, pa.int32()), (b, pa.int32())]))
    kinds = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("token_ids", pa.list_(pa.int32())), ("loss_tokens", span("first", "last")), ("loss_chars", span("start", "end"))])
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(formatted, SCHEMA)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns and trained text of each formatted conversation, read back from it, as counts and digests."""
    import hashlib

    def read(batches):
        for batch in batches:
            rows = []
            for conv, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_chars")), strict=True):
                turns = read_turns(text)
                trained = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((conv, len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest(), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) if k else pa.array(c, pa.int64()) for k, c in enumerate(zip(*rows, strict=True))],
                                                 ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_chars").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
