"""The Merkle manifest against a plain tree over rows built here."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentwise.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root of a list of digests, and each one's siblings from the bottom up."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, place in enumerate(at):
            if place ^ 1 < len(nodes):
                paths[k].append(nodes[place ^ 1])
            at[k] = place >> 1
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def test_addresses_are_a_layout_with_subtrees_side_by_side():
    for height in range(1, 12):
        at = np.concatenate([manifest.veb_address(d, np.arange(1 << d), height) for d in range(height)])
        assert sorted(at) == list(range((1 << height) - 1))
    # Four levels: the upper two, then four subtrees of two levels each.
    assert [manifest.veb_address(d, np.arange(1 << d), 4).tolist() for d in range(4)] == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_match_a_plain_tree(spark, tmp_path, monkeypatch, levels):
    """Small blocks make several layers; null and odd values, equal keys and a group of one are among the rows."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rows = [(k, f"text {k}é", "en", None, k) for k in range(37)] + [(k, "b", "de", "s", None) for k in range(100, 105)]
    rows += [(200, None, None, "s", 3), (201, "", None, "s", 3), (202, "x:y-", "fr", "", 1), (None, "n", "en", None, 2), (7, "again", "en", None, 2), (7, "again", "en", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumns({"path": F.lit(1), "grp": F.lit("x")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    def leaf(doc, text, lang, source, n_chars):
        texts = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n_chars, text))
        return digest(*texts)

    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf(*row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([x[2] for x in sorted(groups[g])]) for g in names}
    root, upper = plain_tree([trees[g][0] for g in names])
    want = {(known, doc, own, trees[g][0], digest(*path, *above)) for g, above in zip(names, upper, strict=True)
            for (known, doc, own), path in zip(sorted(groups[g]), trees[g][1], strict=True)}
    got = manifest.document_proofs(spark, str(tmp_path)).collect()
    assert {(r["doc_id"] is not None, r["doc_id"] or 0, r["leaf"], r["subroot"], r["proof_sha256"]) for r in got} == want
    assert len(got) == len(rows) and {r["root"] for r in got} == {root}
    changed = {r["doc_id"] for r in docs.where("crc32(cast(string(doc_id) as binary)) % 7 = 0 and n_chars is not null").collect()}
    assert changed and all(r["verified"] == (r["doc_id"] not in changed) == (r["folded_root"] == root) for r in got)


def test_an_empty_table_has_no_proofs(spark):
    rows = spark.createDataFrame([], "grp string, doc_id long, digest binary")
    assert manifest.build_manifest(rows, ["doc_id"]).count() == 0
