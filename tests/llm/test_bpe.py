"""Byte-pair encoding against the tiktoken library, and back to the texts."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken
from made_up import prose
from pyspark.sql import functions as F

from rentwise.llm import bpe

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(os.path.join(TOKENIZERS, bpe.VOCABULARY))


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=vocabulary.rank_of, special_tokens={})


def odd_texts():
    chosen = random.Random(1)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    made = lambda n, letters: "".join(chosen.choices(letters, k=n))
    fixed = ["", "a", " ", "  \n  x  y\t\n", "a" * 3000, "<|endoftext|> hi", "né" * 900, "it's we'll 'd", "\x1c \x85 　x"]
    return fixed + [made(200, every) for _ in range(60)] + [made(300, "'sdtrevml lL1 9\n\t.") for _ in range(60)] + [made(40, "zqxj") for _ in range(60)] + [made(4000, "etaoin")]


def test_ids_match_the_library(vocabulary, reference, monkeypatch):
    texts = odd_texts()
    want = [reference.encode_ordinary(text) for text in texts]
    assert [ids.tolist() for ids in vocabulary.encode(texts)] == want
    assert vocabulary.decode(pa.array([None, *want], pa.list_(pa.int32()))).to_pylist() == [b"", *(text.encode() for text in texts)]
    monkeypatch.setattr(bpe, "SEGMENT", 50)     # long texts are cut up
    monkeypatch.setattr(bpe, "WIDEST_ROW", 16)  # long pieces take the heap
    assert [ids.tolist() for ids in vocabulary.encode(texts)] == want


def test_a_table_is_encoded_and_decoded(spark, odd_docs, reference):
    docs = odd_docs.unionByName(odd_docs.withColumn("text", F.lit(prose(9, 30))))
    got = sorted((r["doc_id"] or 0, tuple(r["ids"]), bytes(r["decoded"])) for r in bpe.decode_ids(bpe.encode_texts(docs)).collect())
    assert got == sorted((r["doc_id"] or 0, tuple(reference.encode_ordinary(r["text"] or "")), (r["text"] or "").encode()) for r in docs.collect())
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0))).count() == 0
