"""Category encodings of the listing tables and the encoding jobs.

Per-level reports are computed as small grouped aggregates in Spark; the
encoding jobs fit all category columns in one grouped aggregate and apply
the fitted lookups as literal maps in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import binary_code, parse_price, property_prefix, property_suffix
from rentwise.functions.categories import NULL_TEXT
from rentwise.operators import encoding as enc
from rentwise.operators.profiling import detect_categoricals
from rentwise.operators.stats import numeric_columns, q
from rentwise.plans.common import cleaned_listings, listings, priced, score_listings
from rentwise.plans.sqlparts import PRICE as PRICE_SQL
from rentwise.plans.sqlparts import TEXT_TYPES, columns_of, values_of
from rentwise.sources.scratch import materialize
from rentwise.sources.tables import FILE_ORDER, scratch_path

RARE = enc.RARE_THRESHOLD
SMOOTH = enc.SMOOTHING


def _levels(df: DataFrame, col: str, target: str | None = None) -> DataFrame:
    """(level, rows, n, total) per distinct value of ``col``, null included."""
    t = q(target).cast("double") if target else F.lit(None).cast("double")
    return df.groupBy(q(col).alias("level")).agg(F.count(F.lit(1)).alias("rows"), F.count(t).alias("n"),
                                                 F.sum(t).alias("total"))


def _merged(levels: DataFrame, null_to_other: bool) -> DataFrame:
    lv = F.col("level")
    merged = F.when(F.col("rows") < RARE, F.lit(enc.OTHER)).otherwise(lv)
    null_merged = F.lit(enc.OTHER) if null_to_other else F.lit(None).cast("string")
    return levels.withColumn("merged", F.when(lv.isNull(), null_merged).otherwise(merged))


def _rare_count(levels: DataFrame) -> int:
    return levels.where(F.col("level").isNotNull() & (F.col("rows") < RARE)).count()


def _smoothed(n, total, g) -> F.Column:
    return F.when(n > 0, (total + F.lit(SMOOTH) * F.lit(g)) / (n + F.lit(SMOOTH))).otherwise(F.lit(g))


def rare_category_merge(spark: SparkSession, data_dir: str, column: str = "property_type") -> DataFrame:
    """Property types seen fewer than ten times, and null, merged into 'Other'."""
    levels = _merged(_levels(cleaned_listings(spark, data_dir), column), null_to_other=True)
    rare = _rare_count(levels)
    return levels.select(F.col("level").alias(column), "merged", "rows", F.lit(rare).cast("bigint").alias("rare_levels"))


def one_hot_vocabulary(spark: SparkSession, data_dir: str, column: str = "room_type") -> DataFrame:
    """Dummy columns of room type, plain and with rare merging (null as level 'nan'), with their 1 counts."""
    df = cleaned_listings(spark, data_dir)
    levels = _levels(df, column)
    plain = levels.where(F.col("level").isNotNull()).select(
        F.lit("plain").alias("variant"), "level", F.concat(F.lit(f"{column}_"), "level").alias("output_column"),
        F.col("rows").alias("ones"))
    text = levels.select(F.coalesce("level", F.lit(NULL_TEXT)).alias("level"), "rows") \
        .groupBy("level").agg(F.sum("rows").alias("rows"))
    merged = text.select(F.when(F.col("rows") < RARE, F.lit(enc.OTHER))
                         .otherwise(F.col("level")).alias("level"), "rows") \
        .groupBy("level").agg(F.sum("rows").alias("ones"))
    rare = merged.select(F.lit("rare_merged").alias("variant"), "level",
                         F.concat(F.lit(f"{column}_"), "level").alias("output_column"), "ones")
    return plain.unionByName(rare)


def first_appearance_label_codes(spark: SparkSession, data_dir: str, column: str = "host_response_time") -> DataFrame:
    """Integer codes of host response time in order of first appearance in file row order; null is -1."""
    from pyspark.sql import Window

    df = listings(spark, data_dir, with_order=True)
    levels = df.groupBy(q(column).alias(column)).agg(F.min(FILE_ORDER).alias("seen"), F.count(F.lit(1)).alias("rows"))
    code = F.row_number().over(Window.orderBy("seen")) - 1
    known = levels.where(q(column).isNotNull()).select(column, code.cast("int").alias("code"), "rows")
    unknown = levels.where(q(column).isNull()).select(column, F.lit(-1).alias("code"), "rows")
    return known.unionByName(unknown)


# The five t/f host and booking flags.
FLAG_COLUMNS = ["host_is_superhost", "host_has_profile_pic", "host_identity_verified", "has_availability",
                "instant_bookable"]


def binary_flag_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 code and row count of every (flag column, value), null included."""
    from rentwise.operators.stats import long_format

    long = long_format(listings(spark, data_dir), FLAG_COLUMNS, "string")
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("column_name", "value", binary_code("value").alias("code"), "rows")


def _target_table(df: DataFrame, column: str, target: str = "price") -> tuple[DataFrame, float | None]:
    g = enc.target_mean(df, target)
    levels = _levels(df, column, target)
    return levels, g


def smoothed_target_encoding(spark: SparkSession, data_dir: str, column: str = "neighbourhood_cleansed") -> DataFrame:
    """Smoothed mean price per neighbourhood, shrunk to the overall mean by a weight of ten rows."""
    levels, g = _target_table(cleaned_listings(spark, data_dir), column)
    return levels.select(F.col("level").alias(column), "n", F.try_divide(F.col("total"), F.col("n")).alias("mean_price"),
                         F.when(F.col("level").isNull(), F.lit(g))
                         .otherwise(_smoothed(F.col("n"), F.col("total"), g)).alias("encoded"))


def frequency_encoding(spark: SparkSession, data_dir: str, column: str = "bathrooms_text") -> DataFrame:
    """Share of listings with a known bathroom description that carry each description; null gets 0."""
    df = cleaned_listings(spark, data_dir)
    known = df.where(q(column).isNotNull()).count()
    levels = _levels(df, column)
    share = F.when(F.col("level").isNull(), F.lit(0.0)).otherwise(F.try_divide(F.col("rows"), F.lit(known)))
    return levels.select(F.col("level").alias(column), share.alias("share"))


def rare_merged_target_encoding(spark: SparkSession, data_dir: str, column: str = "host_response_rate") -> DataFrame:
    """Smoothed mean price per response rate after merging rare rates into 'Other'; null stays null and gets g."""
    df = cleaned_listings(spark, data_dir)
    levels, g = _target_table(df, column)
    levels = _merged(levels, null_to_other=False)
    rare = _rare_count(levels)
    merged = levels.where(F.col("merged").isNotNull()).groupBy("merged").agg(
        F.sum("n").alias("mn"), F.sum("total").alias("mt"))
    out = levels.join(merged, "merged", "left")
    encoded = F.when(F.col("merged").isNull(), F.lit(g)).otherwise(_smoothed(F.col("mn"), F.col("mt"), g))
    return out.select(F.col("level").alias(column), "merged", encoded.alias("encoded"),
                      F.lit(rare).cast("bigint").alias("rare_levels"))


def rare_merged_frequency_encoding(spark: SparkSession, data_dir: str, column: str = "property_type") -> DataFrame:
    """Share of each merged property type among listings to score (no price there); null gets 0."""
    df = score_listings(spark, data_dir)
    known = df.where(q(column).isNotNull()).count()
    levels = _merged(_levels(df, column), null_to_other=False)
    merged = levels.where(F.col("merged").isNotNull()).groupBy("merged").agg(F.sum("rows").alias("mrows"))
    out = levels.join(merged, "merged", "left")
    share = F.when(F.col("merged").isNull(), F.lit(0.0)).otherwise(F.try_divide(F.col("mrows"), F.lit(known)))
    return out.select(F.col("level").alias(column), "merged", share.alias("share"))


def property_type_encoding(spark: SparkSession, data_dir: str, column: str = "property_type") -> DataFrame:
    """Room-kind dummy column and merged dwelling-suffix frequency of every distinct property type."""
    df = cleaned_listings(spark, data_dir)
    types = _levels(df, column).select(F.col("level").alias(column), property_prefix("level").alias("prefix"),
                                       property_suffix("level").alias("suffix"), "rows")

    def merged(part: str) -> DataFrame:
        levels = types.groupBy(F.col(part).alias("level")).agg(F.sum("rows").alias("rows"))
        return _merged(levels, null_to_other=True)

    prefixes = merged("prefix").select(F.col("level").alias("prefix_level"),
                                       F.concat(F.lit("room_type_"), "merged").alias("prefix_column"))
    suffixes = merged("suffix")
    known = suffixes.where(F.col("level").isNotNull()).groupBy("merged").agg(F.sum("rows").alias("merged_rows"))
    share = F.coalesce(F.try_divide(F.col("merged_rows"), F.lit(df.count())), F.lit(0.0))
    shares = suffixes.join(known, "merged", "left").select(F.col("level").alias("suffix_level"), share.alias("suffix_freq"))
    return (types.join(prefixes, F.col("prefix").eqNullSafe(F.col("prefix_level")), "left")
            .join(shares, F.col("suffix").eqNullSafe(F.col("suffix_level")), "left")
            .select(column, "prefix_column", "suffix_freq"))


def cardinality_encoding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoding chosen by level count for each category column of the cleaned file, with its statistics."""
    model = enc.CardinalityEncoder(target="price").fit(cleaned_listings(spark, data_dir))
    return enc.encoding_summary(model)


def configured_encoding_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoder chosen for each category column of the cleaned file by the fixed configuration or level count."""
    df = cleaned_listings(spark, data_dir)
    plan = enc.ConfiguredEncoder(target="price").plan(df)
    return spark.createDataFrame([(p.column, p.unique_values, p.method, p.configured) for p in plan],
                                 "column_name string, unique_values bigint, method string, configured boolean")


def training_matrix_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Untouched numeric columns of the cleaned file followed by every category column encoded by level count.

    Writes the matrix as Parquet under ``out_dir`` and returns it.
    """
    out_dir = out_dir or scratch_path(spark, "training-matrix")
    df = cleaned_listings(spark, data_dir)
    model = enc.CardinalityEncoder(target="price", keep=numeric_columns(df)).fit(df)
    model.transform(df).write.mode("overwrite").parquet(f"{out_dir}/matrix")
    enc.encoding_summary(model).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/matrix")


def configured_encoding_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode every category column of the cleaned file by configuration or level count.

    Writes the encoded table (id and encoded columns only) and the saved
    encoder under ``out_dir``; returns the encoded table.
    """
    out_dir = out_dir or scratch_path(spark, "configured-encoding")
    df = cleaned_listings(spark, data_dir, with_order=True)
    model = enc.ConfiguredEncoder(target="price", order_col=FILE_ORDER, keep=["id"]).fit(df)
    model.save(f"{out_dir}/encoder")
    model.transform(df).write.mode("overwrite").parquet(f"{out_dir}/encoded")
    return spark.read.parquet(f"{out_dir}/encoded")


def score_matrix_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every listing to score and encoded feature, with encoders fitted on the cleaned file and loaded in a new session.

    Every table gets the same features, whatever its values are. Writes
    ``encoder`` and ``matrix``, numeric columns followed by encoded ones, under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "score-matrix")
    enc.CardinalityEncoder(target="price").fit(cleaned_listings(spark, data_dir)).save(f"{out_dir}/encoder")
    later = spark.newSession()
    score = score_listings(later, data_dir)
    model = enc.CategoryEncoderModel.load(f"{out_dir}/encoder", later)
    return _written_features(model, score, out_dir)


def _written_features(model: enc.CategoryEncoderModel, df: DataFrame, out_dir: str) -> DataFrame:
    """Write the matrix of ``df`` and return its encoded features, one a row."""
    model.keep = numeric_columns(df)
    return model.features(materialize(model.transform(df), "matrix", f"{out_dir}/matrix"))


def leak_free_training_matrix_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price encodings of the cleaned file's category columns in which no row's own price takes part.

    Writes ``matrix`` under ``out_dir``: numeric columns, dummies of columns of up to 4
    values, and these features.
    """
    df = cleaned_listings(spark, data_dir)
    model = enc.FoldTargetEncoder(target="price", keep=numeric_columns(df)).fit(df)
    features = _written_features(model, df, out_dir or scratch_path(spark, "leak-free-matrix"))
    return features.where(F.col("feature").isin([e["names"][0] for e in model.entries if e["method"] == "fold_target"]))


class TargetEncoderModel:
    """Smoothed target encodings of several columns, saved as one Parquet lookup and reloaded."""

    def __init__(self, lookup: DataFrame, global_mean: float | None, columns: list[str]):
        self.lookup, self.global_mean, self.columns = lookup, global_mean, columns

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str], target: str = "price") -> "TargetEncoderModel":
        from rentwise.operators.stats import long_format

        g = enc.target_mean(df, target)
        long = long_format(df, columns, "string", keep=[target])
        t = q(target).cast("double")
        stats = (long.where(F.col("value").isNotNull()).groupBy("column_name", F.col("value").alias("level"))
                 .agg(F.count(t).alias("n"), F.sum(t).alias("total")))
        lookup = stats.select("column_name", "level", "n", _smoothed(F.col("n"), F.col("total"), g).alias("encoded"))
        return cls(lookup, g, list(columns))

    def save(self, path: str) -> None:
        spark = self.lookup.sparkSession
        self.lookup.write.mode("overwrite").parquet(f"{path}/lookup")
        spark.createDataFrame([(self.global_mean, ",".join(self.columns))], "global_mean double, columns string") \
            .coalesce(1).write.mode("overwrite").json(f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TargetEncoderModel":
        params = spark.read.schema("global_mean double, columns string").json(f"{path}/params").first()
        return cls(spark.read.parquet(f"{path}/lookup"), params["global_mean"], params["columns"].split(","))

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Replace each encoded column by its value; unseen, null and target-less levels get the global mean.

        The lookup has one row per (column, level) and is joined by level.
        """
        out = df.select(*[q(k) for k in keep], *[q(c) for c in self.columns])
        for c in self.columns:
            side = self.lookup.where(F.col("column_name") == c).select(
                F.col("level").alias(f"__lvl_{c}"), F.col("encoded").alias(f"__enc_{c}"))
            out = out.join(side, q(c) == F.col(f"__lvl_{c}"), "left").drop(f"__lvl_{c}")
        return out.select(*[q(k) for k in keep],
                          *[F.coalesce(F.col(f"__enc_{c}"), F.lit(self.global_mean)).alias(c) for c in self.columns])


def encoder_state_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit neighbourhood and bathroom target encodings on the cleaned file, save, reload and encode listings to score."""
    path = path or scratch_path(spark, "target-encoder")
    cols = ["neighbourhood_cleansed", "bathrooms_text"]
    TargetEncoderModel.fit(cleaned_listings(spark, data_dir), cols).save(path)
    # A new session knows nothing but what was saved.
    later = spark.newSession()
    return TargetEncoderModel.load(later, path).transform(score_listings(later, data_dir), ["id"])


def score_target_encoding_apply(spark: SparkSession, data_dir: str, column: str = "neighbourhood_cleansed") -> DataFrame:
    """Encode listings to score with neighbourhood price means fitted on the training listings only."""
    model = TargetEncoderModel.fit(priced(listings(spark, data_dir)), [column])
    score = score_listings(spark, data_dir).withColumn("__level", q(column))
    encoded = model.transform(score, ["id", "__level"])
    return encoded.select("id", F.col("__level").alias(column), q(column).alias("encoded"))


# ------------------------------------------------------------ SQL statements of the per-level reports

RARE_CATEGORY_MERGE_SQL = """
WITH c AS (SELECT property_type, count(*) AS rows FROM cleaned_listings GROUP BY property_type),
r AS (SELECT count(*) AS rare FROM c WHERE property_type IS NOT NULL AND rows < 10)
SELECT property_type,
       CASE WHEN property_type IS NULL OR rows < 10 THEN 'Other' ELSE property_type END AS merged,
       CAST(rows AS BIGINT) AS rows, CAST(rare AS BIGINT) AS rare_levels
FROM c, r
"""

SMOOTHED_TARGET_ENCODING_SQL = """
WITH g AS (SELECT avg(price) AS g FROM cleaned_listings),
s AS (SELECT neighbourhood_cleansed, count(price) AS n, sum(price) AS total FROM cleaned_listings
      GROUP BY neighbourhood_cleansed)
SELECT neighbourhood_cleansed, CAST(n AS BIGINT) AS n, total / nullif(n, 0) AS mean_price,
       CASE WHEN neighbourhood_cleansed IS NULL OR n = 0 THEN g ELSE (total + 10 * g) / (n + 10) END AS encoded
FROM s, g
"""

FREQUENCY_ENCODING_SQL = """
WITH k AS (SELECT count(bathrooms_text) AS known FROM cleaned_listings),
c AS (SELECT bathrooms_text, count(*) AS rows FROM cleaned_listings GROUP BY bathrooms_text)
SELECT bathrooms_text, CASE WHEN bathrooms_text IS NULL THEN 0.0 ELSE rows / known END AS share FROM c, k
"""

BINARY_FLAG_CODES_SQL = """
WITH v AS (
  SELECT 'host_is_superhost' AS column_name, host_is_superhost AS value FROM listings
  UNION ALL SELECT 'host_has_profile_pic', host_has_profile_pic FROM listings
  UNION ALL SELECT 'host_identity_verified', host_identity_verified FROM listings
  UNION ALL SELECT 'has_availability', has_availability FROM listings
  UNION ALL SELECT 'instant_bookable', instant_bookable FROM listings)
SELECT column_name, value, CASE WHEN value IN ('t', 'True') THEN 1 ELSE 0 END AS code, CAST(count(*) AS BIGINT) AS rows
FROM v GROUP BY column_name, value
"""

RARE_MERGED_TARGET_ENCODING_SQL = """
WITH g AS (SELECT avg(price) AS g FROM cleaned_listings),
l AS (SELECT host_response_rate AS lvl, count(*) AS rows, count(price) AS n, sum(price) AS total
      FROM cleaned_listings GROUP BY host_response_rate),
r AS (SELECT count(*) AS rare FROM l WHERE lvl IS NOT NULL AND rows < 10),
m AS (SELECT lvl, CASE WHEN lvl IS NULL THEN NULL WHEN rows < 10 THEN 'Other' ELSE lvl END AS merged, n, total FROM l),
ms AS (SELECT merged, sum(n) AS mn, sum(total) AS mt FROM m WHERE merged IS NOT NULL GROUP BY merged)
SELECT m.lvl AS host_response_rate, m.merged,
       CASE WHEN m.merged IS NULL OR ms.mn = 0 THEN g ELSE (ms.mt + 10 * g) / (ms.mn + 10) END AS encoded,
       CAST(rare AS BIGINT) AS rare_levels
FROM m LEFT JOIN ms ON m.merged = ms.merged, g, r
"""

RARE_MERGED_FREQUENCY_ENCODING_SQL = """
WITH k AS (SELECT count(property_type) AS known FROM score_listings),
l AS (SELECT property_type AS lvl, count(*) AS rows FROM score_listings GROUP BY property_type),
m AS (SELECT lvl, CASE WHEN lvl IS NULL THEN NULL WHEN rows < 10 THEN 'Other' ELSE lvl END AS merged, rows FROM l),
ms AS (SELECT merged, sum(rows) AS mrows FROM m WHERE merged IS NOT NULL GROUP BY merged)
SELECT m.lvl AS property_type, m.merged, CASE WHEN m.merged IS NULL THEN 0.0 ELSE ms.mrows / known END AS share
FROM m LEFT JOIN ms ON m.merged = ms.merged, k
"""

SCORE_TARGET_ENCODING_APPLY_SQL = f"""
WITH p AS (SELECT neighbourhood_cleansed, {PRICE_SQL} AS price FROM listings),
g AS (SELECT avg(price) AS g FROM p),
s AS (SELECT neighbourhood_cleansed, count(price) AS n, sum(price) AS total FROM p
      WHERE neighbourhood_cleansed IS NOT NULL GROUP BY neighbourhood_cleansed)
SELECT sl.id, sl.neighbourhood_cleansed,
       CASE WHEN s.n IS NULL OR s.n = 0 THEN g ELSE (s.total + 10 * g) / (s.n + 10) END AS encoded
FROM score_listings sl LEFT JOIN s ON sl.neighbourhood_cleansed = s.neighbourhood_cleansed, g
"""

ONE_HOT_VOCABULARY_SQL = """
WITH as_text AS (SELECT coalesce(room_type, 'nan') AS level FROM cleaned_listings),
level_rows AS (SELECT level, count(*) AS k FROM as_text GROUP BY level),
merged AS (SELECT CASE WHEN k < 10 THEN 'Other' ELSE level END AS level, k FROM level_rows)
SELECT 'plain' AS variant, room_type AS level, 'room_type_' || room_type AS output_column, count(*) AS ones
FROM cleaned_listings WHERE room_type IS NOT NULL GROUP BY room_type
UNION ALL
SELECT 'rare_merged', level, 'room_type_' || level, CAST(sum(k) AS BIGINT) FROM merged GROUP BY level
"""


def _target_lookup(column: str) -> str:
    """Smoothed price mean per level of ``column`` in the cleaned file, as a CTE body."""
    return (f"SELECT {column} AS level, count(price) AS n, sum(price) AS total FROM cleaned_listings "
            f"WHERE {column} IS NOT NULL GROUP BY {column}")


ENCODER_STATE_ROUNDTRIP_SQL = f"""
WITH g AS (SELECT avg(price) AS g FROM cleaned_listings),
nb AS ({_target_lookup('neighbourhood_cleansed')}),
bt AS ({_target_lookup('bathrooms_text')})
SELECT s.id,
       CASE WHEN nb.n IS NULL OR nb.n = 0 THEN g ELSE (nb.total + 10 * g) / (nb.n + 10) END AS neighbourhood_cleansed,
       CASE WHEN bt.n IS NULL OR bt.n = 0 THEN g ELSE (bt.total + 10 * g) / (bt.n + 10) END AS bathrooms_text
FROM score_listings s
LEFT JOIN nb ON s.neighbourhood_cleansed = nb.level
LEFT JOIN bt ON s.bathrooms_text = bt.level
CROSS JOIN g
"""

# Distinct non-null values, and levels in fewer than ten rows, of every text column of the cleaned file.
_CLEANED_TEXT_LEVELS = f"""
cols AS ({columns_of('cleaned_listings', TEXT_TYPES)}),
level_rows AS (SELECT column_name, v, count(*) AS k FROM ({values_of('cleaned_listings')}) GROUP BY column_name, v),
levels AS (SELECT cols.column_name, count(v) AS k, count(v) FILTER (WHERE level_rows.k < 10) AS rare
           FROM cols LEFT JOIN level_rows ON level_rows.column_name = cols.column_name GROUP BY cols.column_name)
"""

CARDINALITY_ENCODING_SUMMARY_SQL = f"""
WITH {_CLEANED_TEXT_LEVELS},
g AS (SELECT avg(price) AS g FROM cleaned_listings)
SELECT column_name,
       CASE WHEN k <= 4 THEN 'one_hot' WHEN k <= 50 THEN 'target_encoding' ELSE 'target_encoding_with_rare_merge' END
           AS method,
       k AS unique_values, CAST(CASE WHEN k <= 4 THEN k ELSE 1 END AS INTEGER) AS output_columns,
       CASE WHEN k > 4 THEN g END AS global_mean, CASE WHEN k > 50 THEN rare END AS rare_merged
FROM levels CROSS JOIN g
WHERE k < 100 AND column_name <> 'price'
"""

_CONFIGURED = ", ".join(f"('{c}', '{m}')" for c, (m, _) in enc.ENCODING_CONFIG.items())

CONFIGURED_ENCODING_PLAN_SQL = f"""
WITH {_CLEANED_TEXT_LEVELS},
configured AS (SELECT * FROM (VALUES {_CONFIGURED}) AS c(column_name, method))
SELECT levels.column_name, k AS unique_values,
       coalesce(configured.method, CASE WHEN k <= 3 THEN 'one_hot' WHEN k <= 5 THEN 'label'
                                        WHEN k <= 20 THEN 'one_hot' ELSE 'target' END) AS method,
       configured.method IS NOT NULL AS configured
FROM levels LEFT JOIN configured ON configured.column_name = levels.column_name
WHERE k < 100
"""

PROPERTY_TYPE_ENCODING_SQL = """
WITH t AS (SELECT property_type, coalesce(property_type, 'nan') AS txt FROM cleaned_listings),
parts AS (SELECT property_type,
                 coalesce(nullif(regexp_extract(txt, '^(Entire|Private|Shared|Room)', 1), ''), 'Unknown') AS prefix,
                 regexp_replace(regexp_replace(txt, '^(Entire|Private|Shared|Room)\\s*', ''), '\\s+in\\s+.*$', '')
                     AS suffix
          FROM t),
prefix_rows AS (SELECT prefix, count(*) AS k FROM parts GROUP BY prefix),
suffix_rows AS (SELECT suffix, count(*) AS k FROM parts GROUP BY suffix),
merged AS (SELECT parts.property_type, CASE WHEN p.k < 10 THEN 'Other' ELSE parts.prefix END AS prefix,
                  CASE WHEN s.k < 10 THEN 'Other' ELSE parts.suffix END AS suffix
           FROM parts JOIN prefix_rows p ON p.prefix = parts.prefix JOIN suffix_rows s ON s.suffix = parts.suffix),
merged_suffix_rows AS (SELECT suffix, count(*) AS k FROM merged GROUP BY suffix),
total AS (SELECT count(*) AS total FROM cleaned_listings)
SELECT DISTINCT merged.property_type, 'room_type_' || merged.prefix AS prefix_column,
       merged_suffix_rows.k / total AS suffix_freq
FROM merged JOIN merged_suffix_rows ON merged_suffix_rows.suffix = merged.suffix CROSS JOIN total
"""
