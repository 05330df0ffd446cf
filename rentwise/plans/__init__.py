"""End-to-end jobs over listing tables.

Each public function takes a ``SparkSession`` and the folder holding the
Parquet tables (``listings``, ``score_listings``, ``cleaned_listings``) and
returns a DataFrame. Jobs that write files take an optional output folder;
by default they write under the session's shared checkpoint folder.
"""
