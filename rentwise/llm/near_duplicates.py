"""Near-duplicate documents: MinHash bands propose pairs, odd sketches screen them, full sets confirm.

A document is the set of its distinct five-word shingles (words in lower case
A-Z; a shorter text is one shingle). Two documents are linked when their sets'
Jaccard similarity is at least the threshold, and linked documents form groups.

1. Documents with the same set become one class, so exact copies cost nothing more.
2. Each class gets 128 MinHash values: 32 bands of 4 (a pair at similarity 0.75
   shares a band with probability 1 - 5e-6), and an odd sketch, a 256-bit parity
   map of the values. The bits in which two sketches differ estimate high
   similarities precisely.
3. In each band's bucket every class is compared with one hub, not with every
   other class. Pairs whose sketches rule the threshold out are dropped; the rest
   is confirmed on the full shingle sets.
4. Classes of buckets that still hold several groups (texts that share a common
   passage, say) are bucketed anew by their rarest shingles, of which linked texts
   share at least one. There, classes of different groups are compared in the same
   way, and where many share a common passage, with the smallest of them only. Two
   classes of a group already linked are never compared, nor are two whose bit maps of
   shingles show that they can't share enough.

Nulls and odd rows: texts that are null or have no words are linked with nothing.
Rows that share an id count as one document. Rows without an id are linked with
nothing. Every input row is returned; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.components import connected_components
from rentwise.llm.words import Texts, mix, ngram_hashes, ngram_texts, split_texts, text_blocks
from rentwise.sources.scratch import materialize
from rentwise.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
SKETCH_BITS = 256
#: Pairs whose sketches estimate a similarity below this are dropped; it is five deviations under the threshold.
SKETCH_FLOOR = 0.45
#: Bits in the map of a set's shingles. A bit that only one of two maps has is a shingle that only one of the sets has.
MAP_BITS = 2048
#: A shingle in more of the compared sets than this is common.
RARE_SETS = 8
#: Ids up to this number (8 bytes each) are broadcast to pick out texts; more are joined.
BROADCAST_IDS = 2_000_000

_SEEDS = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32)
_FLIPS, _FACTORS = _SEEDS[::2, None], _SEEDS[1::2, None] | np.uint32(1)


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = texts.hashes(lower=True)
    at, owner = ngram_texts(texts, SHINGLE_WORDS)
    grams = ngram_hashes(words, SHINGLE_WORDS)[at]
    cuts = np.searchsorted(owner, np.arange(len(texts.bounds)))
    sets = []
    for k, n in enumerate(texts.n_words):
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(grams[cuts[k]:cuts[k + 1]]))
        elif n:
            sets.append(ngram_hashes(words[texts.first[k]:texts.first[k + 1]], int(n)) + np.uint64(n))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the 128 hash functions over a non-empty set."""
    low = np.full(BANDS * BAND_ROWS, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(shingles), 4096):
        part = (shingles[k:k + 4096] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, ((part ^ _FLIPS) * _FACTORS).min(axis=1), out=low)
    return low


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold each row of MinHash values into a parity map: every value flips one bit."""
    n, k = samples.shape
    bits = (mix(samples.astype(np.uint64) + (np.arange(k, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)).astype(np.int64)
    counts = np.bincount((np.arange(n)[:, None] * SKETCH_BITS + bits).ravel(), minlength=n * SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8).reshape(n, SKETCH_BITS), axis=1).view(np.uint64)


def most_differing_bits(similarity: float) -> float:
    """The number of bits in which two sketches differ, on average, at a similarity."""
    values = 2 * BANDS * BAND_ROWS * (1 - similarity)
    return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** values)


def _signatures(batches):
    for block in text_blocks(batches):
        sets = shingle_sets(split_texts(block.column("text")))
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        samples = np.array([min_hashes(sets[k]) for k in full], np.uint32).reshape(len(full), BANDS * BAND_ROWS)
        bands = np.zeros((len(sets), BANDS), np.uint64)
        rows = samples.reshape(len(full), BANDS, BAND_ROWS).astype(np.uint64)
        key = np.zeros((len(full), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_ROWS):
            key = mix(key + rows[:, :, k])
        bands[full] = key
        sketch = np.zeros((len(sets), SKETCH_BITS // 64), np.uint64)
        if len(full):
            sketch[full] = odd_sketches(samples)
        prints = np.array([(mix(s).sum(), mix(s ^ np.uint64(0x5555)).sum()) for s in sets], np.uint64).reshape(len(sets), 2)
        as_lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(sizes, pa.int64()), as_lists(prints), as_lists(bands), as_lists(sketch)],
            ["doc_id", "n_shingles", "print", "bands", "sketch"])


def _full_sets(batches):
    for block in text_blocks(batches):
        sets = shingle_sets(split_texts(block.column("text")))
        ends = np.cumsum([0, *map(len, sets)])
        values = np.concatenate(sets)
        bits = np.zeros((len(sets), MAP_BITS), np.uint8)
        bits[np.repeat(np.arange(len(sets)), np.diff(ends)), (values % np.uint64(MAP_BITS)).astype(np.int64)] = 1
        maps = pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(bits, axis=1).view(np.int64).ravel()), MAP_BITS // 64).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64))), maps], ["doc_id", "shingles", "map"])


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and the full shingle set of the documents with the given distinct ids."""
    ids = materialize(ids, "near-ids")
    chosen = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    sets = docs.join(chosen, "doc_id", "left_semi").mapInArrow(_full_sets, "doc_id long, shingles array<long>, map array<long>")
    return materialize(sets, "shingle-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the threshold."""
    pairs = materialize(pairs.distinct(), "near-pairs")
    sets = _sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b"))
    shared = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - shared
    return materialize(both.where(100 * shared >= THRESHOLD_PERCENT * either).select("a", "b").distinct(), "near-links")


def _alike(a: str, b: str):
    """Whether two sketches leave room for the threshold."""
    differing = sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))
    return differing <= most_differing_bits(SKETCH_FLOOR)


def _most_shared(size: str, own: str, other: str):
    """The most shingles that a set can share with another, by their bit maps."""
    # As a loop over the map: written out, the join's compiled code would get too long to be optimised.
    only_own = F.zip_with(own, other, lambda a, b: F.bit_count(a.bitwiseAND(F.bitwise_not(b))))
    return F.col(size) - F.aggregate(only_own, F.lit(0), lambda total, n: total + n)


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    return members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def _mixed(members: DataFrame) -> DataFrame:
    """Buckets that hold several groups, each with its largest group."""
    per_group = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    return (per_group.groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("groups"))
            .where("groups > 1").select("bucket", "main"))


def _rarest_shingles(sets: DataFrame) -> DataFrame:
    """``bucket`` and ``doc_id`` for each set's rarest shingles: linked sets have at least one of them in common.

    A linked partner shares at least the threshold's part of a set, so it cannot
    miss all of the first ``size - ceil(threshold * size) + 1`` shingles in an
    order that holds for all sets.

    In the bucket of a rare shingle every pair counts. Sets that meet only in the
    bucket of a common one have all that they share among the common shingles. If
    such sets are linked, each is also linked to the smallest of the sets with the
    other's common part, and those two to each other. So only those smallest sets,
    flagged ``hub``, have to be compared with the others there. ``shared`` is the
    size of the common part in such a bucket: two sets share no more than that.
    """
    single = sets.select("doc_id", F.explode("shingles").alias("bucket"))
    common = materialize(single.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > RARE_SETS), "common-shingles")
    ordered = (single.join(common, "bucket", "left").groupBy("doc_id")
               .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "bucket"))).alias("order")))
    needed = F.ceil(F.size("order") * THRESHOLD_PERCENT / 100).cast("int")
    first = F.slice("order", F.lit(1), F.size("order") - needed + 1)
    part = F.filter("order", lambda s: s["n"] > 0)
    rare = ordered.select("doc_id", F.size("order").alias("size"), F.xxhash64(part).alias("part"), F.size(part).alias("shared"), first.alias("first"))
    rare = rare.select("doc_id", "size", "part", "shared", F.explode("first").alias("shingle"))
    rare = materialize(rare.select("doc_id", "size", "part", "shared", F.col("shingle.bucket").alias("bucket"), (F.col("shingle.n") > 0).alias("common")), "rare-shingles")
    smallest = rare.where("common").groupBy("part").agg(F.min(F.struct("size", "doc_id"))["doc_id"].alias("smallest"))
    shared = F.when(F.col("common"), F.col("shared")).otherwise(F.col("size"))
    return rare.join(smallest, "part", "left").select("bucket", "doc_id", shared.alias("shared"), (~F.col("common") | (F.col("doc_id") == F.col("smallest"))).alias("hub"))


def _links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between classes, enough to join every group."""
    bucketed = classes.select(F.explode("bands").alias("bucket"), "doc_id", "sketch")
    shared = bucketed.groupBy("bucket").agg(F.min(F.struct("doc_id", "sketch")).alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = materialize(bucketed.join(materialize(shared, "near-buckets"), "bucket"), "near-members")
    pairs = members.withColumn("left", F.col("hub.sketch")).where("doc_id <> hub.doc_id").where(_alike("left", "sketch"))
    links = _confirmed(pairs.select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b")), docs)

    members = _labelled(members.where("doc_id <> hub.doc_id").select("bucket", "doc_id"), links)
    members = materialize(members, "near-members")
    crowd = members.join(_mixed(members), "bucket").select("doc_id").distinct()
    sets = _sets_of(docs, crowd)
    rare = _rarest_shingles(sets)
    rare = rare.join(rare.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "bucket")
    members = materialize(_labelled(rare, links), "near-members")
    members = members.join(_mixed(members), "bucket").join(classes.select("doc_id", "n_shingles", "sketch"), "doc_id").join(sets.select("doc_id", "map"), "doc_id")
    members = materialize(members, "near-members")
    hubs = members.where("hub").select("bucket", *(F.col(c).alias(f"{c}_2") for c in ("doc_id", "component", "n_shingles", "sketch", "map", "shared")))
    outer = members.where("component <> main")
    pairs = (members.join(hubs.join(outer.select("bucket", F.col("doc_id").alias("doc_id_2")), ["bucket", "doc_id_2"], "left_semi"), "bucket")
             .unionByName(outer.join(hubs, "bucket").where("component_2 = main")).where("component <> component_2"))
    enough = lambda most: (100 + THRESHOLD_PERCENT) * most >= THRESHOLD_PERCENT * (F.col("n_shingles") + F.col("n_shingles_2"))
    # The cheapest test comes first; few pairs reach the last one.
    pairs = pairs.where(enough(F.least("shared", "shared_2"))).where(_alike("sketch", "sketch_2"))
    pairs = pairs.where(enough(_most_shared("n_shingles", "map", "map_2"))).where(enough(_most_shared("n_shingles_2", "map_2", "map")))
    pairs = pairs.select(F.least("doc_id", "doc_id_2").alias("a"), F.greatest("doc_id", "doc_id_2").alias("b"))
    return links.unionByName(_confirmed(pairs, docs))


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept`` for every document."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = materialize(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, print array<long>, bands array<long>, sketch array<long>"), "near-signatures")
    named = signed.where("doc_id is not null and n_shingles > 0")
    classes = materialize(named.groupBy("print", "n_shingles").agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("first")).select("print", "n_shingles", "first.*"), "near-classes")
    links = _links(docs.where("doc_id is not null"), classes)
    # An id that occurs with several texts ties their classes together.
    members = named.select("doc_id", "print", "n_shingles").join(classes.select("print", "n_shingles", F.col("doc_id").alias("first")), ["print", "n_shingles"])
    members = materialize(members.select("doc_id", "first").distinct(), "near-members")
    repeated = members.groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("b"), F.count("*").alias("n")).where("n > 1")
    ties = members.join(repeated.select("doc_id", "a"), "doc_id").select("a", F.col("first").alias("b"))
    groups = connected_components(links.unionByName(ties))
    labels = members.join(groups.withColumnRenamed("node", "first"), "first", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (signed.select("doc_id", "n_shingles").join(labels, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
