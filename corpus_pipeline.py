"""From a documents table to packed training sequences.

Each stage takes what the one before it kept, and its result is written as Parquet
and read again, so a lost executor costs a re-read and not the stages before.
``STAGES`` can also be run one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.decontamination import find_leaks
from rentwise.llm.near_duplicates import near_duplicate_groups
from rentwise.llm.packing import pack_documents
from rentwise.llm.secrets import redacted
from rentwise.llm.toxicity import CUTOFF, fit_from_tables
from rentwise.sources.scratch import materialize
from rentwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, doesn't call toxic."""
    model = fit_from_tables(spark, sf_dir)
    return model.scored(docs, "toxicity_score").where(F.col("toxicity_score") < CUTOFF).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, and of several with that id the smallest row."""
    groups = near_duplicate_groups(docs)
    dropped = materialize(groups.where("not kept").select("doc_id").distinct(), "dropped")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").limit(1).count()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    if repeated:
        smallest = F.min(F.struct("text", *[c for c in docs.columns if c != "text"])).alias("row")
        single = kept.where("doc_id is not null").groupBy(F.col("doc_id").alias("own")).agg(smallest).select("row.*").select(docs.columns)
        kept = kept.where("doc_id is null").unionByName(single)
    return kept


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = materialize(find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with a mark in place of each secret."""
    return redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of fixed-length training sequences with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
