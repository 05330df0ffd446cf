"""The corpus pipeline on small tables built here: each stage's decisions take effect, and clean documents stay."""

import os

import pytest
from made_up import prose
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SECRET = "q7Zp0VbX2mLw9RtYc4Ks8HdJ"     # made up for this test
BENCHMARK = prose(800, 40)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labelled toxic and clean documents, and one document for each stage to decide on. The insults are made up."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    labelled = [(k, f"{prose(k, 40)} you zorgling flumwit {prose(k + 5000, 10)}" if k % 4 == 0 else prose(k, 50)) for k in range(160)]
    chosen = [(1000, f"{prose(1000, 30)} zorgling flumwit {prose(1001, 9)}"), (1001, prose(1, 50)), (1002, f"{prose(1002, 30)} {BENCHMARK}"),
              (1003, f"{prose(1003, 30)} private key: {SECRET}"), (1004, None), (1005, ""), (1006, prose(1006, 20)), (1006, prose(1007, 20)), (None, prose(1008, 20))]
    rows = [(i, t, "en", None if i == 1006 else "s", None if t is None else len(t)) for i, t in labelled + chosen]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(160)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_decides(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    texts = lambda df: {r["doc_id"]: r["text"] for r in df.collect()}
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, tables)
    assert clean.columns == docs.columns
    kept = set(texts(clean))
    assert 1000 not in kept and not {k for k in range(160) if k % 4 == 0} & kept and kept >= {1001, 1002, 1003, 1004, 1005, 1006, None, 1, 2, 3}
    single = stages["near duplicates"](spark, clean, tables)
    ids = [r["doc_id"] for r in single.collect()]
    assert single.columns == docs.columns and 1001 not in ids and ids.count(1006) == 1 and {1, 1004, 1005, None} <= set(ids)
    unseen = stages["benchmark decontamination"](spark, single, tables)
    assert set(texts(single)) - set(texts(unseen)) == {1002}
    masked = stages["secret scans"](spark, unseen, tables)
    after = {r["doc_id"]: r for r in masked.collect()}
    assert masked.columns == docs.columns and SECRET not in after[1003]["text"] and after[1003]["n_chars"] == len(after[1003]["text"])
    assert all(r["text"] == texts(unseen)[i] for i, r in after.items() if i != 1003)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_the_pipeline_packs_what_is_left(spark, tables, tmp_path):
    pieces = corpus_pipeline.run(spark, tables)
    left = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    assert left >= {1, 2, 3, 1003, 1004, 1005, 1006, None} and not left & {0, 4, 1000, 1001, 1002}
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
