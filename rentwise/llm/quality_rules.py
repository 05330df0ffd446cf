"""Quality rules for documents, judged together with the host that they come from.

Every document is measured against rules. Rule failures are then counted per
host, and each host's failure rate is shrunk towards the rate of all hosts by a
beta prior fitted to the hosts themselves, so that a host with few documents
needs more evidence than a large one. A host whose shrunk rate is high is
rejected with all its documents.

Nulls and odd rows: a null text has no words and fails the length rule. Documents
without a host are judged on their own measures alone. Repeated rows count and
are returned as often as they occur; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.words import hash_spans, mix, ngram_hashes, ngram_texts, split_texts, text_blocks
from rentwise.sources.scratch import materialize
from rentwise.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WINDOW = 8                   # words in a window that counts as repeated text
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30      # of words in repeated windows
MAX_SYMBOLS_PER_WORD = 0.2
MAX_DUP_LINES_PER_WORD = 0.1
MAX_HOST_FAILURE_RATE = 0.5  # of a host's documents, after shrinking

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _seen(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs again anywhere, and whether it occurred earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, earlier


def text_measures(column: pa.Array) -> dict[str, np.ndarray]:
    """The rule measures of each text of an Arrow column."""
    texts = split_texts(column)
    raw, bounds = texts.raw, texts.bounds
    inside = np.zeros(len(raw) + 1, np.int8)
    np.add.at(inside, texts.starts, 1)
    np.subtract.at(inside, texts.ends[texts.ends < len(raw)], 1)
    in_word = np.cumsum(inside[:-1], dtype=np.int8) > 0

    at, owner = ngram_texts(texts, WINDOW)
    windows = ngram_hashes(texts.hashes(), WINDOW)[at] + mix(owner.astype(np.uint64))
    repeated = np.zeros(len(texts.starts) + 1, np.int64)
    repeated[at[_seen(windows)[0]] + 1] = 1
    repeated = np.cumsum(repeated)
    word = np.arange(len(texts.starts))
    covered = repeated[word + 1] > repeated[np.maximum(word - WINDOW + 1, 0)]

    breaks = np.flatnonzero(raw == 10)
    starts = np.sort(np.concatenate((bounds[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((breaks, bounds[1:])))
    full = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends = starts[full], ends[full]
    line_owner = np.searchsorted(bounds, starts, "right") - 1
    lines = hash_spans(raw, starts, ends) + mix(line_owner.astype(np.uint64))
    return {
        "n_words": texts.n_words,
        "word_chars": _per_text(in_word & ((raw & 0xC0) != 0x80), bounds),
        "n_symbols": _per_text(_SYMBOL[raw], bounds),
        "n_dup_lines": np.bincount(line_owner[_seen(lines)[1]], minlength=len(bounds) - 1),
        "n_repeat_words": _per_text(covered, texts.first),
    }


def measure_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and the rule measures (long) of every document."""
    def measured(batches):
        for block in text_blocks(batches):
            columns = text_measures(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("host"), *(pa.array(columns[m], pa.int64()) for m in MEASURES)],
                ["doc_id", "host", *MEASURES])

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"), F.col(text_col).alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(measured, f"doc_id {kind}, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def judge_rules(measures: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short, or largely repeated) and ``failed`` (any rule)."""
    n = F.col("n_words")
    base = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n)
    junk = (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * n) | (F.col("n_dup_lines") > MAX_DUP_LINES_PER_WORD * n)
    return measures.withColumn("base_failed", base).withColumn("failed", base | junk)


def host_verdicts(judged: DataFrame, *, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and whether the host is rejected.

    The beta prior's mean is the mean failure rate over hosts. Its strength comes
    from the spread of the rates between hosts beyond what chance explains
    (method of moments), and is at least 2 and at most 10,000 documents.
    """
    hosts = (judged.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")))
    hosts = materialize(hosts, "host-failures")
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.mean(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
                      F.mean(1 / F.col("n_docs")).alias("chance")).first()
    mean = min(max(prior["mean"] if prior["mean"] is not None else 0.5, 1e-6), 1 - 1e-6)
    noise = mean * (1 - mean)
    between = prior["spread"] - noise * (prior["chance"] or 0.0)
    strength = min(max(noise / between - 1, 2.0), 1e4) if between > 0 else 1e4
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_rejected", shrunk > max_rate)


def apply_quality_rules(docs: DataFrame, **columns) -> DataFrame:
    """Measures, rule results, the host's shrunk rate and ``kept`` for every document."""
    judged = materialize(judge_rules(measure_documents(docs, **columns)), "rule-measures")
    hosts = host_verdicts(judged).select("host", "failure_rate", "host_rejected")
    kept = ~F.col("failed") & ~F.coalesce(F.col("host_rejected"), F.lit(False))
    return judged.join(hosts, "host", "left").withColumn("kept", kept)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdict of every document of the ``documents`` table."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", *MEASURES, "base_failed", "kept", F.col("host").alias("source"), "failure_rate")
