"""Secrets in texts: known forms, and strings that no dictionary or context explains.

Known forms are assignments to a password, token or key, access key ids and long
hexadecimal strings. Besides those, long strings that follow a sensitive word
are measured for novelty: a zstandard compressor is primed with common identifiers
and the text around the string, and the bytes it still needs for the string are
counted. A string that needs about as many as random characters of the same kinds
is random, so it is reported too.

The string may stand below its sensitive word, and may be wrapped over several
lines, as private keys are.

Nulls and odd rows: a null text holds nothing. Repeated rows are each reported;
other columns are ignored.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.llm.words import text_blocks, with_text_column
from rentwise.sources.tables import read_table

KINDS = ("assign", "access", "hex", "novel")
MIN_ASSIGNED = 6
MIN_NOVELTY = 0.85      # compressed bytes for each one that a random string needs
AROUND = 400            # characters on either side that prime the compressor
REDACTED = "[secret]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT_WORDS = ("key", "auth", "bearer", "credential", "private", "pwd", "passphrase", "signature", "session", "secret", "token", "passw")
_BREAK = r"(?:\r?\n|(?:\\r)?\\n)"      # as it is, or escaped in a quoted string
_GAP = r"(?:\s|\\[rn])*"
_KEY_BLOCK = rf"-----BEGIN\x20[A-Z0-9\x20]*PRIVATE\x20KEY[A-Z\x20]*-----{_GAP}(?:[a-z-]+:\x20[^\r\n\\]*(?:[\r\n]|\\[rn]){_GAP})*"
# A sensitive word is a whole part of its name: that of apiKey or auth_token, not the beginning of keywords or authors.
_NAMES = ("key", "auth", "authorization", "authentication", "bearer", "credential", "private", "pwd", "passphrase", "signature", "session", "secret", "token", "password", "passwd", "apikey")
_SENSITIVE = rf"""(?:(?<![A-Za-z])(?i:{"|".join(_NAMES)})|(?<=[a-z])(?:{"|".join(map(str.capitalize, _NAMES))}))s?(?:[_-][A-Za-z0-9]{{1,12}}|(?<=[a-z])[A-Z][a-z]{{1,12}}){{0,3}}"""
_CONTEXT = rf"""{_SENSITIVE}(?:\\[rn]|[^A-Za-z0-9]){{1,6}}\s*(?i:is\x20|bearer\x20|basic\x20)?["'`]?"""
_CANDIDATE = re.compile(rf"(?:(?i:{_KEY_BLOCK})|{_CONTEXT})([A-Za-z0-9+/_.~=-]{{16,}})", re.ASCII)
# What else follows such words: identifiers of articles and records, file paths, and names of several words.
_PART = r"(?:(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]{0,4}|[0-9]{1,4})"
_HARMLESS = re.compile(rf"10\.[0-9]{{4,9}}/.*|(?i:[0-9a-f]{{8}}(?:-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}})|[/~.]*{_PART}(?:[-_./]+{_PART})+[-_./]*")
_NEXT_LINE = re.compile(rf"""[\x20\t]*{_BREAK}[\x20\t]*([A-Za-z0-9+/=]+)(?=[\x20\t]*(?:{_BREAK}|["'`]|\Z))""")
_PUBLIC_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]*PUBLIC KEY[A-Z ]*-----\s*\Z")
WRAPPED = 60            # characters of a line that a shorter last one can follow

#: Identifiers and phrases that code and settings are full of.
IDENTIFIERS = """
access_token refresh_token session_id session_key private_key public_key secret_key client_secret client_id authorization
authentication credentials configuration environment application production development localhost database username
password passphrase signature certificate get_session_token get_access_token create_session generate_signature
required optional default example placeholder changeme your_api_key_here your_secret_here https://www.example.com/
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 xxxxxxxxxxxxxxxx
"""


def _added_bytes(text: str, around: str) -> int:
    """Compressed bytes that ``text`` adds to its surroundings."""
    primed = zstandard.ZstdCompressionDict((IDENTIFIERS + around).encode(errors="replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False, write_checksum=False)
    return len(compressor.compress(text.encode(errors="replace"))) - len(compressor.compress(b""))


@lru_cache(maxsize=4096)
def _random_bytes(length: int, alphabet: str) -> int:
    """Compressed bytes that a random string needs."""
    return _added_bytes("".join(random.Random(length).choices(alphabet, k=length)), "")


def _alphabet(text: str) -> str:
    """All characters of the kinds that ``text`` is made of."""
    used = set(text)
    kinds = ("abcdef", string.ascii_lowercase), ("ABCDEF", string.ascii_uppercase), (string.digits, string.digits)
    letters = "".join(few if used & set(every) <= set(few) else every for few, every in kinds if used & set(every))
    return letters + "".join(sorted(used - set(string.ascii_letters + string.digits)))


def _like_words(text: str) -> bool:
    """Whether a string has hardly any digits and its letters are as uneven as those of words."""
    letters = Counter(filter(str.isalpha, text.lower()))
    pairs = letters.total() * (letters.total() - 1)
    return 20 * sum(map(str.isdigit, text)) < len(text) and sum(n * (n - 1) for n in letters.values()) > 0.055 * pairs


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that ``text[start:end]`` adds to its surroundings, for each one that a random string of its length and alphabet needs."""
    around = f"{text[max(0, start - AROUND):start]} {text[end:end + AROUND]}"
    found = text[start:end]
    # Long names of many words also fill an alphabet, so they are held against their plain length.
    return _added_bytes(found, around) / (len(found) if _like_words(found) else _random_bytes(len(found), _alphabet(found)))


def _last_line_end(text: str, start: int, end: int) -> int:
    """Where the string ``text[start:end]`` ends with its following lines: as long as the first one, the last may be shorter."""
    width, lines = end - start, 1
    while line := _NEXT_LINE.match(text, end):
        size = len(line[1])
        if size > width or size < width and lines == 1 and width < WRAPPED:
            break
        end, lines = line.end(1), lines + 1
        if size < width:
            break
    return end


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of each secret, in order; the kind is an index of ``KINDS``."""
    if not text:
        return []
    low, spans = text.lower(), []
    if any(word in low for word in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if any(word in low for word in _CONTEXT_WORDS):
        known = list(spans)
        for match in _CANDIDATE.finditer(text):
            start, end = match.span(1)
            if _PUBLIC_BLOCK.search(text, max(0, start - 80), start) or _HARMLESS.fullmatch(text, start, end):
                continue
            end = _last_line_end(text, start, end)
            if not any(a < end and start < b for a, _, b in known) and novelty(text, start, end) >= MIN_NOVELTY:
                spans.append((start, 3, end))
    return sorted(spans)


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end) in characters, for every document."""
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def found(batches):
        for block in text_blocks(batches):
            secrets = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(text)] for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(secrets, pa.list_(span))], ["doc_id", "secrets"])

    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(found, f"doc_id {kind}, secrets array<struct<kind:string,start:bigint,end:bigint>>")


def redact(text: str | None) -> str | None:
    """The text with a mark in place of each secret; overlapping ones get one mark."""
    out, done = [], 0
    for start, _, end in secret_spans(text):
        if start >= done:
            out += [text[done:start], REDACTED]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a mark in place of each secret in their texts."""
    return with_text_column(docs, T.StructField(text_col, T.StringType()), lambda texts: [redact(text) for text in texts], text_col)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in every document of the ``documents`` table."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(count(k) for k in KINDS[:3]), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
