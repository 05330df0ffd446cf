"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

Rows are leaves, ordered by key within their group (a language, say). Every two
consecutive nodes, or a last one alone, become the digest of their digests' hex text,
until one root is left for each group. The group roots, in order of the groups, become the
dataset's root in the same way.

1. Leaves are range-partitioned by group and key, which numbers them without moving a
   group to one task.
2. Each aligned run of ``2 ** BLOCK_LEVELS`` leaves becomes one block: its whole subtree,
   stored in van Emde Boas order. The subtree's upper half lies in front of its lower
   subtrees, each laid out the same way, so a path from leaf to root touches few
   stretches of memory, whatever their size. Addresses are computed, not stored.
3. The roots of blocks are the leaves of the next layer of blocks, and so on until a
   group is one node.
4. A leaf's proof is its siblings in its block, then those of its block in the layer above.

A lost executor costs the blocks it worked on; every layer is written to the shared
scratch folder.

Nulls and odd rows: null groups and keys come first; equal keys are ordered by
digest. An empty table has no root and no proofs.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.sources.scratch import materialize
from rentwise.sources.tables import read_table

BLOCK_LEVELS = 10       # a block holds up to 1,024 leaves
TAMPERED_EVERY = 7
EMPTY = bytes(32)       # stands where a subtree has no node

_BLOCKS = "grp string, layer int, block long, levels int, nodes binary, root binary"


# ---------------------------------------------------------------- layout

def veb_address(depth: int, index: np.ndarray, height: int) -> np.ndarray:
    """Where the nodes ``index`` of a depth (0: the root) lie in a complete binary tree of ``height`` levels."""
    index, at = np.asarray(index, np.int64), np.int64(0)
    while height > 1:
        top = height // 2
        if depth < top:
            height = top
            continue
        # Below the upper half: skip it and the subtrees in front of the right one.
        depth, below = depth - top, height - top
        at = at + (1 << top) - 1 + (index >> depth) * ((1 << below) - 1)
        index, height = index & ((1 << depth) - 1), below
    return at + np.zeros_like(index)


def node_digest(*parts: bytes) -> bytes:
    """The digest of some nodes' digests, each written in hex."""
    return sha256("".join(part.hex() for part in parts).encode()).digest()


def build_subtree(leaves: list[bytes], levels: int) -> np.ndarray:
    """All nodes above and with up to ``2 ** levels`` leaves, in van Emde Boas order, as rows of 32 bytes."""
    nodes = np.zeros(((2 << levels) - 1, 32), np.uint8)
    for depth in range(levels, -1, -1):
        nodes[veb_address(depth, np.arange(len(leaves)), levels + 1)] = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, 32)
        leaves = [node_digest(*leaves[k:k + 2]) for k in range(0, len(leaves), 2)]
    return nodes


def siblings(nodes: np.ndarray, levels: int, index: np.ndarray) -> np.ndarray:
    """The sibling of each leaf's ancestors, from the leaf up: (leaves, levels, 32), ``EMPTY`` where there is none."""
    depths = range(levels, 0, -1)
    return np.stack([nodes[veb_address(depth, (index >> (levels - depth)) ^ 1, levels + 1)] for depth in depths], axis=1) if levels else np.zeros((len(index), 0, 32), np.uint8)


def fold(leaf: bytes, position: int, path: bytes) -> bytes:
    """The root that a leaf at a position and its path of siblings lead to."""
    for k in range(0, len(path), 32):
        other = path[k:k + 32]
        leaf = node_digest(leaf) if other == EMPTY else node_digest(other, leaf) if position & 1 else node_digest(leaf, other)
        position >>= 1
    return leaf


# ---------------------------------------------------------------- building

def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their position within ``grp``, from 0, in the given order."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(parts, "grp", *order).sortWithinPartitions("grp", *order)
    # The id's upper bits are the partition, and it rises by one from row to row.
    placed = materialize(placed.withColumn("spot", F.monotonically_increasing_id()), "manifest-leaves")
    part = F.shiftright("spot", 33).alias("part")
    runs = placed.groupBy("grp", part).agg(F.min("spot").alias("first"), F.count("*").alias("n"))
    # One row for each partition and each further group in it.
    runs = runs.withColumn("before", F.expr("coalesce(sum(n) over (partition by grp order by part rows between unbounded preceding and 1 preceding), 0)"))
    runs = materialize(runs.select(F.col("grp").alias("own"), F.col("part"), (F.col("before") - F.col("first")).alias("shift")), "manifest-runs")
    found = placed.withColumn("in_part", F.shiftright("spot", 33)).join(runs, F.col("grp").eqNullSafe(F.col("own")) & (F.col("in_part") == F.col("part")))
    return found.withColumn("position", F.col("spot") + F.col("shift")).drop("spot", "in_part", "own", "part", "shift")


def _layer(nodes: DataFrame, layer: int) -> DataFrame:
    """The blocks of nodes ``(grp, position, total, digest)``."""
    def built(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        total, first = table["total"][0].as_py(), table["position"][0].as_py()
        # A group that fits into one block ends at its root; in others every block has all levels.
        levels = min(BLOCK_LEVELS, (total - 1).bit_length())
        tree = build_subtree(table["digest"].to_pylist(), levels)
        return pa.table({"grp": table["grp"].slice(0, 1), "layer": pa.array([layer], pa.int32()), "block": [first >> BLOCK_LEVELS],
                         "levels": pa.array([levels], pa.int32()), "nodes": [tree.tobytes()], "root": [tree[0].tobytes()]})

    block = F.shiftright("position", BLOCK_LEVELS)
    return nodes.select("grp", "position", "total", "digest").groupBy("grp", block).applyInArrow(built, _BLOCKS)


def build_blocks(leaves: DataFrame) -> list[DataFrame]:
    """The layers of blocks above leaves ``(grp, position, digest)``; a group's root is in the last layer that it has."""
    # Written first, the table of group sizes is known to be small.
    totals = lambda nodes: materialize(nodes.groupBy(F.col("grp").alias("own")).agg(F.count("*").alias("total")), "manifest-totals")
    counted = lambda nodes: nodes.join(totals(nodes), F.col("grp").eqNullSafe(F.col("own"))).drop("own")
    layers, nodes = [], counted(leaves)
    while True:
        layers.append(materialize(_layer(nodes, len(layers)), "manifest-blocks"))
        nodes = counted(layers[-1].select("grp", F.col("block").alias("position"), F.col("root").alias("digest"))).where("total > 1")
        if nodes.isEmpty():
            return layers


def group_roots(layers: list[DataFrame]) -> DataFrame:
    """``name`` and root ``digest`` of each group."""
    every = reduce(DataFrame.unionByName, layers)
    return every.groupBy(F.col("grp").alias("name")).agg(F.max(F.struct("layer", "root"))["root"].alias("digest"))


def with_paths(nodes: DataFrame, layers: list[DataFrame]) -> DataFrame:
    """Nodes ``(grp, position, ...)`` with ``path``: their siblings in the layers above, up to their group's root."""
    if not layers:
        return nodes.withColumn("path", F.lit(b""))
    above = with_paths(layers[0].withColumnRenamed("block", "position"), layers[1:]).withColumnRenamed("position", "block")
    nodes = nodes.withColumn("block", F.shiftright("position", BLOCK_LEVELS))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.drop("block").schema) + ", path binary"

    def looked_up(members: pa.Table, found: pa.Table) -> pa.Table:
        members = members.drop(["block"])
        if not found.num_rows:      # a group that ended in a lower layer
            return members.append_column("path", pa.array([b""] * members.num_rows, pa.binary()))
        levels = found["levels"][0].as_py()
        tree = np.frombuffer(found["nodes"][0].as_py(), np.uint8).reshape(-1, 32)
        index = members["position"].to_numpy() & ((1 << BLOCK_LEVELS) - 1)
        rest = found["path"][0].as_py()
        return members.append_column("path", pa.array([path.tobytes() + rest for path in siblings(tree, levels, index)], pa.binary()))

    return nodes.groupBy("grp", "block").cogroup(above.groupBy("grp", "block")).applyInArrow(looked_up, schema)


def build_manifest(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (grp, digest and others) with the manifest's ``subroot`` and ``root``, and two proofs with the positions they hold for.

    ``path`` leads from the row at ``position`` to its group's root, and ``group_path`` from there, at ``group_position``, to the root.
    """
    leaves = materialize(numbered(rows, [*order, "digest"]), "manifest-numbered")
    layers = build_blocks(leaves)
    # The groups' roots are the leaves of one more tree.
    tops = materialize(numbered(group_roots(layers).withColumn("grp", F.lit("")), ["name"]), "manifest-groups")
    upper = build_blocks(tops)
    root = next((r["digest"] for r in group_roots(upper).collect()), None)
    tops = with_paths(tops, upper).select("name", F.col("digest").alias("subroot"), F.col("position").alias("group_position"), F.col("path").alias("group_path"), F.lit(root).cast("binary").alias("root"))
    return with_paths(leaves, layers).join(materialize(tops, "manifest-roots"), F.col("grp").eqNullSafe(F.col("name"))).drop("name")


def proof_columns(proved: DataFrame, claimed: str) -> DataFrame:
    """Check the digests in column ``claimed`` against the manifest: adds ``proof_sha256``, ``folded_root`` and ``verified``."""
    names = [f.name for f in proved.schema]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in proved.schema) + ", proof_sha256 string, folded_root binary"

    def folded(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in (claimed, "position", "path", "group_position", "group_path")), strict=True)
            proofs, roots = [], []
            for leaf, position, path, group_position, group_path in rows:
                both = path + group_path
                proofs.append(node_digest(*(both[k:k + 32] for k in range(0, len(both), 32) if both[k:k + 32] != EMPTY)).hex())
                roots.append(fold(fold(leaf, position, path), group_position, group_path))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(proofs, pa.string()), pa.array(roots, pa.binary())], [*names, "proof_sha256", "folded_root"])

    return proved.mapInArrow(folded, schema).withColumn("verified", F.col("folded_root") == F.col("root"))


def row_digest(*columns: Column) -> Column:
    """The digest of a row's values: each as its length in bytes, a colon and the value; a null as a dash."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of the ``documents`` table by language, checked against a table in which some documents' ``n_chars`` is one too high."""
    docs = read_table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED_EVERY == 0
    tampered = F.when(changed & F.col("n_chars").isNotNull(), row_digest(*fields[:3], F.col("n_chars") + 1, F.col("text")))
    rows = docs.select("doc_id", F.col("lang").alias("grp"), row_digest(*fields).alias("digest"), tampered.alias("tampered"))
    proved = proof_columns(build_manifest(rows, ["doc_id"]).withColumn("claimed", F.coalesce("tampered", "digest")), "claimed")
    text = lambda c: F.lower(F.hex(c))
    return proved.select("doc_id", text("digest").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"), "proof_sha256", text("folded_root").alias("folded_root"), "verified")
