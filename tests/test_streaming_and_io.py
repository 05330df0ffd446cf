"""CSV round trips, encoder save and load, and incremental scoring of arriving files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from rentwise.operators import encoding
from rentwise.plans import encoding as encoding_jobs
from rentwise.sources import read_csv, write_csv


def test_csv_round_trip_keeps_text(spark):
    # Made-up listing rows with awkward text for the test.
    rows = [
        (1, ' Loft "west", 2nd floor ', "line one\nline two<br />", "$1,250.00", 51.5),
        (2, " Café ☕ ", None, "", None),
        (3, "NA", "plain", "$95.00", -0.1281),
        (4, "semi;colon, comma", "a\r\nb", None, 0.0),
    ]
    df = spark.createDataFrame(rows, "id bigint, name string, description string, price string, lat double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    back = {r.id: r for r in read_csv(spark, path, schema=df.schema).collect()}
    assert back[1].name == ' Loft "west", 2nd floor ' and back[1].description == "line one\nline two<br />"
    assert back[2].name == " Café ☕ " and back[2].description is None and back[2].price is None
    assert back[3].name is None  # an NA token reads back as null
    assert back[4].description == "a\r\nb" and back[4].lat == 0.0
    assert len(back) == 4


def test_listing_csv_round_trip_counts(spark, sf0001):
    from rentwise.plans.io import listing_csv_roundtrip
    from rentwise.plans.common import listings

    back = listing_csv_roundtrip(spark, sf0001)
    src = listings(spark, sf0001).select(*back.columns)
    assert back.count() == src.count()
    tokens = list(__import__("rentwise.sources.csv", fromlist=["NA_TOKENS"]).NA_TOKENS)
    expected = src.select(*[F.when(F.col(c).cast("string").isin(tokens), None).otherwise(F.col(c)).alias(c)
                            if dict(src.dtypes)[c] == "string" else F.col(c) for c in src.columns])
    assert expected.exceptAll(back).count() == 0 and back.exceptAll(expected).count() == 0


def test_configured_encoder_save_load(spark, sf001):
    from rentwise.plans.common import cleaned_listings
    from rentwise.sources.tables import FILE_ORDER

    df = cleaned_listings(spark, sf001, with_order=True)
    model = encoding.ConfiguredEncoder(order_col=FILE_ORDER, keep=["id"]).fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="enc-"), "model")
    model.save(path)
    again = encoding.CategoryEncoderModel.load(path)
    a, b = model.transform(df), again.transform(df)
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0


def test_encoder_state_round_trip_matches_direct(spark, sf001):
    from rentwise.plans.common import cleaned_listings, score_listings

    direct = encoding_jobs.TargetEncoderModel.fit(cleaned_listings(spark, sf001),
                                                  ["neighbourhood_cleansed", "bathrooms_text"])
    got = encoding_jobs.encoder_state_roundtrip(spark, sf001)
    want = direct.transform(score_listings(spark, sf001), ["id"])
    assert got.count() == score_listings(spark, sf001).count()
    assert got.exceptAll(want).count() == 0
