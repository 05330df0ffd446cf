"""Category features with thousands of levels."""

from pyspark.sql import functions as F
from rentwise.plans import encoding


def test_thousands_of_property_suffixes(spark, tmp_path):
    rows = spark.range(60_000).select(F.concat(F.lit("Entire kind"), (F.col("id") % 6_000).cast("string")).alias("property_type"))
    rows.write.parquet(f"{tmp_path}/cleaned_listings.parquet")
    out = encoding.property_type_encoding(spark, str(tmp_path))
    got = out.agg(F.count("*"), F.countDistinct("property_type"), F.min("suffix_freq"), F.max("suffix_freq")).first()
    assert tuple(got) == (6_000, 6_000, 1 / 6_000, 1 / 6_000)
