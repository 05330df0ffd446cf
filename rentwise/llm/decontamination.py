"""Finding benchmark passages, also edited ones, in training documents.

1. Texts are compared as lower-case words without punctuation. Every benchmark
   item is cut into four-word seeds. Documents are scanned for
   them through a bit map of fixed size; what passes is joined to the real seeds.
2. Words count less the more items share the seeds around them, so that a phrase which
   many questions begin with is no sign of a copy. Seeds whose words couldn't make up the
   lowest score together are left out; the rarer ones of an item are looked for, in however
   many documents they are.
3. Where a document holds one, its words around the hit are aligned with the
   item's (Smith-Waterman over words), unless too few of the item's words stand there. The
   score is the alignment's, divided by that of a verbatim copy: 1 for one, lower for each word changed.

Nulls and odd rows: null or empty texts and items match nothing, and so do items
shorter than a seed. Rows without an id are left out of the report. Repeated
documents or items count once for each id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.words import PUNCTUATION, ngram_hashes, ngram_texts, split_texts, text_blocks
from rentwise.sources.scratch import materialize
from rentwise.sources.tables import read_table

SEED_WORDS = 4
MIN_SCORE = 0.5
MISMATCH = GAP = 0.5    # taken off for a changed, missing or added word
MAP_BITS = 1 << 22      # of the seed map that every task gets (half a megabyte)
BROADCAST_DOCS = 500_000


def align(item: np.ndarray, text: np.ndarray, weights: np.ndarray) -> tuple[float, int]:
    """The best local alignment's score, in weights of item words, and the index of the text word where it ends."""
    best, end = 0.0, 0
    row, places = np.zeros(len(text) + 1), np.arange(len(text) + 1)
    for word, weight in zip(item, weights, strict=True):
        new, steps = np.zeros(len(text) + 1), GAP * weight * places
        new[1:] = np.maximum(row[:-1] + weight * np.where(text == word, 1.0, -MISMATCH), row[1:] - GAP * weight)
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + steps) - steps, 0)
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at - 1
    return best, end


def _item_seeds(batches):
    for block in text_blocks(batches):
        texts = split_texts(block.column("text"), PUNCTUATION)
        at, owner = ngram_texts(texts, SEED_WORDS)
        seeds = ngram_hashes(texts.hashes(), SEED_WORDS)[at]
        yield pa.RecordBatch.from_arrays(
            [block.column("item_id").take(pa.array(owner)), pa.array(seeds.view(np.int64)), pa.array(at - texts.first[owner], pa.int64()), pa.array(texts.n_words[owner], pa.int64())],
            ["item_id", "seed", "at_item", "n_words"])


def _item_words(batches):
    for block in text_blocks(batches):
        texts = split_texts(block.column("text"), PUNCTUATION)
        lists = pa.ListArray.from_arrays(pa.array(texts.first, pa.int32()), pa.array(texts.hashes().view(np.int64)))
        yield pa.RecordBatch.from_arrays([block.column("item_id"), lists], ["item_id", "words"])


def word_weights(n_words: int, sharing: list[int]) -> np.ndarray:
    """The weight of each word of an item, from the number of items that hold each of its seeds."""
    most = np.ones(n_words)
    for at, n in enumerate(sharing[:max(0, n_words - SEED_WORDS + 1)]):
        most[at:at + SEED_WORDS] = np.maximum(most[at:at + SEED_WORDS], n)
    return 1 / (1 + np.log2(most))


def _weighted(batches, min_score: float):
    for batch in batches:
        weights, limits = [], []
        for words, sharing in zip(batch.column("words").to_pylist(), batch.column("sharing").to_pylist(), strict=True):
            own = word_weights(len(words), sharing)
            # Words with the lowest weights, up to where they could make the lowest score on their own.
            common = [n for n in set(sharing) if own[own <= 1 / (1 + np.log2(n)) + 1e-12].sum() < min_score * own.sum()]
            limits.append(min(common, default=max(sharing) + 1))
            weights.append(own)
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), batch.column("words"), pa.array(weights, pa.list_(pa.float64())), pa.array(limits, pa.int64())], ["item_id", "words", "weights", "too_common"])


def _seed_hits(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """``doc_id``, ``seed`` and word position of every seed in the documents."""
    slots = seeds.select(F.pmod(F.col("seed"), F.lit(MAP_BITS)).alias("slot")).distinct().toPandas()["slot"].to_numpy()
    wanted = np.zeros(MAP_BITS, bool)
    wanted[slots] = True
    packed = np.packbits(wanted)

    def scanned(batches):
        wanted = np.unpackbits(packed).astype(bool)
        for block in text_blocks(batches):
            texts = split_texts(block.column("text"), PUNCTUATION)
            at, owner = ngram_texts(texts, SEED_WORDS)
            grams = ngram_hashes(texts.hashes(), SEED_WORDS)[at]
            hit = np.flatnonzero(wanted[(grams & np.uint64(MAP_BITS - 1)).astype(np.int64)])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(owner[hit])), pa.array(grams[hit].view(np.int64)), pa.array((at - texts.first[owner])[hit], pa.int64())],
                ["doc_id", "seed", "at_doc"])

    return docs.mapInArrow(scanned, "doc_id long, seed long, at_doc long").join(seeds.select("seed").distinct(), "seed", "left_semi")


def _aligned(batches, min_score: float):
    for block in text_blocks(batches):
        texts = split_texts(block.column("text"), PUNCTUATION)
        words, rows = texts.hashes().view(np.int64), []
        for k, (doc, places) in enumerate(zip(block.column("doc_id").to_pylist(), block.column("places").to_pylist(), strict=True)):
            own = words[texts.first[k]:texts.first[k + 1]]
            for place in places:
                item, weights = np.array(place["words"]), np.array(place["weights"])
                start = max(0, place["low"] - len(item) // 2)
                around = own[start:place["high"] + len(item) + len(item) // 2]
                # An alignment scores at most the weight of each item word that stands here.
                if weights[np.isin(item, around)].sum() >= min_score * weights.sum():
                    score, end = align(item, around, weights)
                    rows.append((doc, place["item_id"], score / weights.sum(), start + end))
        columns = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()), strict=True)], ["doc_id", "item_id", "score", "last_word"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``last_word`` of every document that holds a benchmark item."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")).distinct()
    seeds = materialize(items.mapInArrow(_item_seeds, "item_id long, seed long, at_item long, n_words long"), "benchmark-seeds")
    counts = seeds.groupBy("seed").agg(F.count_distinct("item_id").alias("n"))
    seeds = materialize(seeds.join(counts, "seed"), "counted-seeds")
    sharing = seeds.groupBy("item_id", "at_item").agg(F.max("n").alias("n")).groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("at_item", "n")))["n"].alias("sharing"))
    words = items.mapInArrow(_item_words, "item_id long, words array<long>").join(sharing, "item_id")
    words = materialize(words.mapInArrow(lambda batches: _weighted(batches, min_score), "item_id long, words array<long>, weights array<double>, too_common long"), "weighted-items")
    seeds = seeds.join(words.groupBy("item_id").agg(F.max("too_common").alias("too_common")), "item_id").where("n < too_common").drop("n", "too_common")
    seeds = materialize(seeds, "telling-seeds")
    hits = _seed_hits(docs, seeds)

    # Hits of one copy begin the item at about the same word.
    begin = F.col("at_doc") - F.col("at_item")
    places = (hits.join(seeds, "seed").withColumn("begin", begin)
              .groupBy("doc_id", "item_id", F.floor(F.col("begin") / F.greatest("n_words", F.lit(16))).alias("place"))
              .agg(F.min("begin").alias("low"), F.max("begin").alias("high")))
    places = places.join(words.drop("too_common"), "item_id")
    places = materialize(places.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "low", "high", "words", "weights")).alias("places")), "leak-places")
    few = places.count() <= BROADCAST_DOCS
    found = docs.join(F.broadcast(places) if few else places, "doc_id").select("doc_id", "text", "places")
    found = found.mapInArrow(lambda batches: _aligned(batches, min_score), "doc_id long, item_id long, score double, last_word long").where(F.col("score") >= min_score)
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "last_word")).alias("best")).select("doc_id", "item_id", "best.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items of the ``benchmark`` table that documents of the ``documents`` table hold."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
