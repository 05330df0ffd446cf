"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and accents to plain ones, digits
and signs that stand for letters to those letters, all other signs to gaps. An Aho-Corasick automaton
then finds every lexicon entry at the start of a word, leaves out those inside an
exception phrase, and the entries' weights are added up and normalised by the
length of the text. A logistic curve turns that into a score from 0 to 1.

The lexicon, its weights and the curve are learned from labelled documents:
entries are word beginnings and whole words that toxic documents hold far more
often than others.

Nulls and odd rows: a null or empty text has no entries and gets the score of a
text without any. Repeated rows are scored alike. Documents whose id or label is
null are not learned from. Other columns are kept out of the score.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.llm.words import text_blocks, with_text_column
from rentwise.sources.scratch import materialize
from rentwise.sources.tables import read_table

MAX_LABELLED = 20_000      # labelled documents to learn from; more are sampled by a hash of their id
MAX_COUNTED = 500_000      # entries that a task counts before it hands the counts on
MIN_TOXIC_DOCS = 4
MIN_WEIGHT = 2.0           # log of how many times as frequent an entry is in toxic documents
PREFIX = range(4, 13)      # characters of a word's beginning that can be an entry
CUTOFF = 0.3
FOLDS, HELD_OUT = 4, 2

#: Phrases in which lexicon words are harmless.
EXCEPTIONS = ("trash can", "trash bag", "circus clown", "clown fish", "loser bracket", "sore loser rule", "scum line", "pond scum", "idiot proof")

# Letters of other scripts that look like Latin ones, and signs that stand for letters.
LOOKALIKES = dict(zip("аеорсухкмтвніјѕԁһѵαεορτυνικ", "aeopcyxkmtbhijsdhvaeoptuvik", strict=True))
SUBSTITUTES = dict(zip("0134578@$", "oieastbas", strict=True))


class _Folding(dict):
    """What each character becomes, by its code; worked out when it is first met."""

    def __missing__(self, code: int) -> str:
        self[code] = folded = _fold_character(chr(code))
        return folded


def _fold_character(char: str) -> str:
    if char in SUBSTITUTES:
        return SUBSTITUTES[char]
    if unicodedata.category(char) == "Cf" or unicodedata.name(char, "").startswith(("COMBINING ", "VARIATION SELECTOR")):
        return ""
    low = char.lower()[0]
    plain = unicodedata.normalize("NFKD", low)[0]
    plain = LOOKALIKES.get(plain, plain)
    if plain.isascii() and plain.isalpha():
        return plain
    # Vowel signs and the like belong to the words of their scripts.
    return low if low.isalpha() or unicodedata.category(low).startswith("M") else " "


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Plain lower-case words between single-character gaps, with a gap at either end."""
    return f" {unicodedata.normalize('NFKC', text or '').translate(_FOLDING)} "


def _entries(text: str | None) -> set[str]:
    """What of a text can be in the lexicon: " begin" for a word's beginning, " word " for a whole word."""
    words = set(fold(text).split())
    return {f" {w[:k]}" for w in words for k in PREFIX if k < len(w)} | {f" {w} " for w in words if len(w) >= PREFIX[0] - 1}


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon weights, exception phrases and the curve from normalised weight to score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    length_power: float = 0.5
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry.rstrip()), len(entry) - len(entry.rstrip()), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), 0, None))
        found.make_automaton()
        return found

    def sums(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """The weight of the entries outside exceptions, and the number of words, of each text."""
        automaton = self.automaton() if self.weights else None
        total, length = np.zeros(len(texts)), np.ones(len(texts))
        for k, text in enumerate(texts):
            folded = fold(text)
            length[k] = max(1, folded.count(" ") - 1)
            hits = list(automaton.iter(folded)) if automaton else ()
            if not hits:
                continue
            spared = [(end - size + 1, end) for end, (size, _, weight) in hits if weight is None]
            by_word: dict[int, float] = {}
            for end, (size, gap, weight) in hits:
                start = end - gap - size + 1
                if weight is not None and not any(a <= start and end <= b for a, b in spared):
                    by_word[start] = max(weight, by_word.get(start, 0.0))
            total[k] = sum(by_word.values())
        return total, length

    def score(self, total: np.ndarray, length: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * total / length ** self.length_power, -30, 30)))

    def scored(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """``docs`` with the score of each text in a column ``name``."""
        return with_text_column(docs, T.StructField(name, T.DoubleType()), lambda texts: self.score(*self.sums(texts)))


def _document_counts(texts: DataFrame) -> DataFrame:
    """In how many toxic texts (``n``) and in how many others (``n_other``) each entry occurs."""
    def handed_on(toxic, other):
        entries = list(toxic | other)
        return pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), pa.array([toxic[e] for e in entries], pa.int64()), pa.array([other[e] for e in entries], pa.int64())], ["entry", "n", "n_other"])

    def counted(batches):
        toxic, other = Counter(), Counter()
        for block in text_blocks(batches):
            for text, label in zip(block.column("text").to_pylist(), block.column("toxic").to_pylist(), strict=True):
                (toxic if label else other).update(_entries(text))
            if len(toxic) + len(other) > MAX_COUNTED:
                yield handed_on(toxic, other)
                toxic, other = Counter(), Counter()
        yield handed_on(toxic, other)

    rows = texts.where("toxic in (0, 1)").select("text", "toxic").mapInArrow(counted, "entry string, n long, n_other long")
    return rows.groupBy("entry").agg(F.sum("n").alias("n"), F.sum("n_other").alias("n_other"))


def _choose_entries(toxic: dict[str, int], weight: dict[str, float]) -> dict[str, float]:
    """Keep one of those entries that find the same words."""
    longer = Counter()
    for entry, n in toxic.items():
        shorter = entry.rstrip() if entry.endswith(" ") else entry[:-1]
        longer[shorter] = max(longer[shorter], n)
    chosen: dict[str, float] = {}
    for entry in sorted(toxic, key=len):
        parts = (entry[:k] for k in range(PREFIX[0], len(entry)))
        if longer[entry] < toxic[entry] and not any(chosen.get(p, -1.0) >= weight[entry] - 0.5 for p in parts):
            chosen[entry] = weight[entry]
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, max_labelled: int = MAX_LABELLED, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn a model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of their id.
    Only the entries that toxic documents hold far more often, and one weight and length per sampled document reach the driver.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled-texts")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    weight = F.log((F.col("n") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("n_other") + 0.5) / (sizes.get(0, 0) + 1))
    candidates = _document_counts(texts).where(F.col("n") >= MIN_TOXIC_DOCS).select("entry", "n", weight.alias("weight")).where(F.col("weight") >= MIN_WEIGHT)
    candidates = candidates.orderBy("entry").collect()
    weights = _choose_entries({r["entry"]: r["n"] for r in candidates}, {r["entry"]: r["weight"] for r in candidates})

    untuned = ToxicityModel(weights, exceptions)

    def summed(batches):
        for block in text_blocks(batches):
            total, length = untuned.sums(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([block.column("toxic"), pa.array(total), pa.array(length)], ["toxic", "total", "length"])

    rows = texts.select("toxic", "text").mapInArrow(summed, "toxic int, total double, length double").toPandas()
    return _fit_curve(untuned, rows["toxic"].to_numpy(float), rows["total"].to_numpy(), rows["length"].to_numpy())


def _fit_curve(model: ToxicityModel, toxic: np.ndarray, total: np.ndarray, length: np.ndarray) -> ToxicityModel:
    """The logistic curve, and the power of the length, with the highest likelihood."""
    best, lowest = model, np.inf
    for power in (0.0, 0.25, 0.5, 0.75, 1.0):
        x = np.column_stack((np.ones(len(total)), total / length ** power))
        scale = np.array([1.0, max(x[:, 1].max(initial=0), 1e-9)])
        x, beta = x / scale, np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            gradient = x.T @ (toxic - p) - 1e-3 * beta
            beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient).clip(-5, 5)
        p = np.clip(1 / (1 + np.exp(-np.clip(x @ beta, -30, 30))), 1e-9, 1 - 1e-9)
        loss = -float(np.sum(toxic * np.log(p) + (1 - toxic) * np.log(1 - p)))
        if loss < lowest:
            offset, slope = beta / scale
            best, lowest = ToxicityModel(model.weights, model.exceptions, power, max(float(slope), 0.0), float(offset)), loss
    return best


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is set aside for checking."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT


def fit_from_tables(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """A model of the ``documents`` and ``labels`` tables, learned outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document of the ``documents`` table, and whether it is called toxic."""
    model = fit_from_tables(spark, data_dir)
    scored = model.scored(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
