"""Preparing text corpora for language-model training.

Each module holds one operator on Spark DataFrames (quality rules, toxicity,
near duplicates, benchmark decontamination, secrets, licences, URL verdicts,
main-text extraction, chat formatting, packing, byte-pair encoding, whitening of
embeddings, dataset manifests) and the report function
``(spark, data_dir)`` that applies it to a whole table. Nothing else in the
library imports this package.
"""
