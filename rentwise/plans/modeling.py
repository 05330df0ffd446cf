"""Price models: feature alignment, split, imputation, training, holdout metrics and scoring.

Training rows are the listings rows with a parsed price (copies and
re-scrapes included). The split is a seeded hash of (id, last_scraped), so a
row's side never depends on partitioning. Imputation statistics are fitted on
the training side only and applied to validation and scoring rows.
"""

from __future__ import annotations

import json
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import host_tenure_days, ordinal_map, price_tier
from rentwise.functions.dates import NEW_HOST, VETERAN_HOST
from rentwise.functions.tiers import TIER_CODES, TIER_LABELS
from rentwise.operators import cleaning
from rentwise.operators import models as m
from rentwise.operators.forest import Forest
from rentwise.operators.profiling import all_null_column_names
from rentwise.operators.stats import column_quantiles, grouped_quantiles, numeric_columns, q
from rentwise.plans.common import listings, priced, score_listings
from rentwise.plans.sqlparts import HOST_DATE, PRICE
from rentwise.sources.scratch import materialize
from rentwise.sources.tables import scratch_path

SPLIT_KEY = ["id", "last_scraped"]

# Features of the baseline forest, in order.
BASELINE_FEATURES = ["accommodates", "bathrooms", "bedrooms", "beds", "latitude", "longitude",
                     "review_scores_rating", "availability_365", "number_of_reviews",
                     "calculated_host_listings_count"]
# Numeric features and the category feature of the focused forest.
FOCUSED_NUMERIC = ["bathrooms", "latitude", "longitude", "host_tenure_days", "number_of_reviews",
                   "review_scores_value"]
FOCUSED_CATEGORY = "property_type"
# Columns dropped before the all-numeric model: text and links.
# The original list also names id, which is kept here as the key of the scored
# rows and left out of the features on its own.
DROPPED_COLUMNS = ["listing_url", "last_scraped", "source", "name", "description",
                   "neighborhood_overview", "picture_url", "host_url", "host_name", "host_since",
                   "host_location", "host_about", "host_thumbnail_url", "host_picture_url", "host_verifications",
                   "bathrooms_text", "amenities", "calendar_updated", "calendar_last_scraped", "first_review",
                   "last_review", "license"]
MIN_FEATURES = 5


def aligned_features(train: DataFrame, score: DataFrame, wanted: list[str], minimum: int = MIN_FEATURES) -> list[str]:
    """Wanted features present in both tables, in wanted order; error if fewer than ``minimum``."""
    found = [f for f in wanted if f in train.columns and f in score.columns]
    if len(found) < minimum:
        raise ValueError(f"only {len(found)} of the wanted features exist in both tables")
    return found


def align_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline forest's wanted features that are columns of both listings and listings to score."""
    found = aligned_features(listings(spark, data_dir), score_listings(spark, data_dir), BASELINE_FEATURES)
    pos = {f: i + 1 for i, f in enumerate(BASELINE_FEATURES)}
    return spark.createDataFrame([(f, pos[f]) for f in found], "feature string, position int")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings rows with a parsed price; price is a double."""
    return priced(listings(spark, data_dir)).where(F.col("price").isNotNull())


def train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side ('train' or 'valid', about 20%) of every priced listings row, from a seeded hash."""
    return training_rows(spark, data_dir).select("id", "last_scraped", m.split_side(SPLIT_KEY).alias("side"))


def train_median_imputation_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline features of listings to score with nulls filled by medians of the priced training listings."""
    cols = ["bathrooms", "bedrooms", "beds", "review_scores_rating"]
    model = cleaning.MedianImputer(cols).fit(training_rows(spark, data_dir))
    return model.transform(score_listings(spark, data_dir).select("id", *cols))


def _with_tenure(df: DataFrame) -> DataFrame:
    return df.withColumn("host_tenure_days", host_tenure_days("host_since").cast("double"))


class Preparation:
    """Fill values learned from training rows: medians of numbers, and the most frequent level of categories."""

    def __init__(self, medians: dict[str, float | None], modes: dict[str, str | None]):
        self.medians, self.modes = medians, modes

    @classmethod
    def fit(cls, train: DataFrame, numeric: list[str], categories: list[str] | tuple = ()) -> "Preparation":
        train = _with_tenure(train) if "host_tenure_days" in numeric else train
        modes = cleaning.ModeImputer(list(categories)).fit(train).modes if categories else {}
        return cls(cleaning.MedianImputer(numeric).fit(train).medians, modes)

    def __call__(self, df: DataFrame) -> DataFrame:
        df = _with_tenure(df) if "host_tenure_days" in self.medians else df
        return cleaning.ModeImputerModel(self.modes).transform(cleaning.MedianImputerModel(self.medians).transform(df))


def focused_feature_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focused model's seven features for listings to score, prepared with statistics of priced listings."""
    train = training_rows(spark, data_dir)
    prepare = Preparation.fit(train, FOCUSED_NUMERIC, [FOCUSED_CATEGORY])
    levels = prepare(train).where(q(FOCUSED_CATEGORY).isNotNull()).select(q(FOCUSED_CATEGORY).alias("level")).distinct()
    out = prepare(score_listings(spark, data_dir)).select("id", *FOCUSED_NUMERIC, FOCUSED_CATEGORY)
    return out.join(levels, F.col(FOCUSED_CATEGORY) == F.col("level"), "left").select(
        "id", *FOCUSED_NUMERIC, FOCUSED_CATEGORY, F.col("level").isNotNull().alias("known"))


# ------------------------------------------------------------------ models

class PriceModel:
    """A fitted price model: preparation, ensemble and the scale of its target."""

    def __init__(self, features, spec, log_target, preparation: Preparation, categories=()):
        self.features, self.spec, self.log_target, self.preparation = features, spec, log_target, preparation
        self.categories = list(categories)

    def fit(self, train: DataFrame) -> "PriceModel":
        prepared = self.preparation(train)
        label = F.log1p(F.col("price")) if self.log_target else F.col("price")
        self.model = m.fit_regressor(prepared, self.features, label, self.spec, self.categories)
        if self.spec.median_leaves:
            # The smallest leaf bounds their number.
            self.model.set_values([tuple(r) for r in m.leaf_medians(self.model, prepared, self.features, label, self.categories).collect()])
        return self

    def predict(self, df: DataFrame, keep: list[str], name: str = "predicted_price") -> DataFrame:
        out = m.predict(self.model, self.preparation(df), self.features, keep, self.categories)
        pred = F.expm1("prediction") if self.log_target else F.col("prediction")
        return out.select(*[q(k) for k in keep], pred.alias(name))

    def importances(self) -> list[tuple[str, float]]:
        return m.importances(self.model, self.features, self.categories)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the ensemble and everything that prepares its input, so that no training row is needed again."""
        boosted = isinstance(self.model, PipelineModel)
        self.model.write().overwrite().save(f"{path}/ensemble") if boosted else self.model.save(spark, f"{path}/ensemble")
        state = {"boosted": boosted, "features": self.features, "categories": self.categories, "log_target": self.log_target,
                 "medians": self.preparation.medians, "modes": self.preparation.modes}
        spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode("overwrite").parquet(f"{path}/preparation")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        state = json.loads(spark.read.parquet(f"{path}/preparation").first()["state"])
        model = cls(state["features"], None, state["log_target"], Preparation(state["medians"], state["modes"]), state["categories"])
        model.model = PipelineModel.load(f"{path}/ensemble") if state["boosted"] else Forest.load(spark, f"{path}/ensemble")
        return model


def _median_preprocess(train: DataFrame, features: list[str]) -> Preparation:
    return Preparation.fit(train, features)


def fit_baseline(train: DataFrame, score: DataFrame, spec: m.ForestSpec = m.BASELINE_FOREST) -> PriceModel:
    """Forest on raw price from ten listing features."""
    features = aligned_features(train, score, BASELINE_FEATURES)
    return PriceModel(features, spec, False, Preparation.fit(train, features)).fit(train)


def fit_all_numeric(train: DataFrame, score: DataFrame, spec: m.ForestSpec = m.RANDOMIZED_TREES) -> PriceModel:
    """Randomised trees on log price from every numeric feature that both tables have."""
    train = train.drop(*DROPPED_COLUMNS)
    features = all_numeric_features(train, score)
    return PriceModel(features, spec, True, Preparation.fit(train, features)).fit(train)


def fit_focused(train: DataFrame, score: DataFrame | None = None, spec: m.ForestSpec = m.FOCUSED_FOREST) -> PriceModel:
    """Forest on log price from six numbers and the property type."""
    preparation = Preparation.fit(train, FOCUSED_NUMERIC, [FOCUSED_CATEGORY])
    return PriceModel(FOCUSED_NUMERIC, spec, True, preparation, [FOCUSED_CATEGORY]).fit(train)


def baseline_model(spark: SparkSession, data_dir: str, spec: m.ForestSpec = m.BASELINE_FOREST):
    train, valid = m.train_valid_split(training_rows(spark, data_dir), SPLIT_KEY)
    return fit_baseline(train, score_listings(spark, data_dir), spec), train, valid


def _holdout(model: PriceModel, valid: DataFrame) -> DataFrame:
    scored = model.predict(valid.withColumnRenamed("price", "actual"), ["actual"])
    return m.regression_metrics(scored, "actual", "predicted_price")


def holdout_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, MAE, RMSE and R^2 of the baseline forest on its seeded 20% validation rows."""
    model, _, valid = baseline_model(spark, data_dir)
    return _holdout(model, valid)


def _importance_table(spark: SparkSession, found: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(found)], "feature string, importance double, rank int")


def _score_job(spark: SparkSession, data_dir: str, model: PriceModel, valid: DataFrame, name: str,
               out_dir: str | None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, name)
    _holdout(model, valid).write.mode("overwrite").parquet(f"{out_dir}/holdout_metrics")
    model.predict(score_listings(spark, data_dir), ["id"]).write.mode("overwrite").parquet(f"{out_dir}/scored")
    return spark.read.parquet(f"{out_dir}/scored")


def baseline_price_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Random forest on raw price from ten listing features; holdout metrics and every listing to score priced."""
    model, _, valid = baseline_model(spark, data_dir)
    return _score_job(spark, data_dir, model, valid, "baseline-price-model", out_dir)


def all_numeric_features(train: DataFrame, score: DataFrame) -> list[str]:
    """Numeric columns of both tables, less id, price, the dropped columns and columns empty in ``train``."""
    train, score = train.drop(*DROPPED_COLUMNS), score.drop(*DROPPED_COLUMNS)
    score_numeric = set(numeric_columns(score))
    shared = [c for c in numeric_columns(train, exclude=["id", "price"]) if c in score_numeric]
    empty = set(all_null_column_names(train, shared))
    return [c for c in shared if c not in empty]


def all_numeric_price_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Randomised trees on log price from every numeric feature shared with the table to score.

    Text, link and identifier columns are dropped from both tables; features
    with no value on the training side are left out; nulls get training medians.
    """
    train, valid = m.train_valid_split(training_rows(spark, data_dir), SPLIT_KEY)
    model = fit_all_numeric(train, score_listings(spark, data_dir))
    return _score_job(spark, data_dir, model, valid, "all-numeric-price-model", out_dir)


def focused_price_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            spec: m.ForestSpec = m.FOCUSED_FOREST) -> DataFrame:
    """Forest on log price from six numerics and one-hot property type; every listing to score priced."""
    train, valid = m.train_valid_split(training_rows(spark, data_dir), SPLIT_KEY)
    return _score_job(spark, data_dir, fit_focused(train, spec=spec), valid, "focused-price-model", out_dir)


def saved_price_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          spec: m.ForestSpec = m.FOCUSED_FOREST) -> DataFrame:
    """Fit the focused model once, save it, and price every listing to score with it and with its saved copy.

    Writes ``model`` (for ``PriceModel.load``), ``holdout_metrics``,
    ``importance`` and ``scored`` under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "saved-price-model")
    train, valid = m.train_valid_split(training_rows(spark, data_dir), SPLIT_KEY)
    model = fit_focused(train, spec=spec)
    model.save(spark, f"{out_dir}/model")
    _holdout(model, valid).write.mode("overwrite").parquet(f"{out_dir}/holdout_metrics")
    _importance_table(spark, model.importances()).write.mode("overwrite").parquet(f"{out_dir}/importance")

    score = score_listings(spark, data_dir)
    first = model.predict(score, score.columns)
    both = PriceModel.load(spark, f"{out_dir}/model").predict(first, ["id", "predicted_price"], "reloaded_price")
    both.write.mode("overwrite").parquet(f"{out_dir}/scored")
    return spark.read.parquet(f"{out_dir}/scored")


def price_model_selection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              specs: dict[str, m.ForestSpec] | None = None) -> DataFrame:
    """Errors of the three price models and of the constant median price on the same held-out listings.

    All rows of an id are on the same side of the split. ``chosen`` marks the model
    with the smallest mean error, whose prices of the listings to score are
    written as ``scored`` under ``out_dir``. ``specs`` replaces the ensemble
    settings of models by name.
    """
    out_dir = out_dir or scratch_path(spark, "price-model-selection")
    train, valid = m.train_valid_split(training_rows(spark, data_dir), ["id"])
    score = score_listings(spark, data_dir)
    fits = {"all_numeric": fit_all_numeric, "baseline": fit_baseline, "focused": fit_focused}
    models = {name: fit(train, score, **({"spec": specs[name]} if specs and name in specs else {})) for name, fit in fits.items()}
    median = column_quantiles(train, ["price"], [0.5])["price"][0]

    def priced_by(name: str, df: DataFrame, keep: list[str]) -> DataFrame:
        if name == "constant":
            return df.select(*[q(k) for k in keep], F.lit(median).cast("double").alias("predicted_price"))
        return models[name].predict(df, keep)

    rows = []
    for name in sorted([*models, "constant"]):
        held_out = materialize(priced_by(name, valid.withColumnRenamed("price", "actual"), ["actual"]), "held-out-prices")
        r = m.regression_metrics(held_out, "actual", "predicted_price").first()
        rows.append((name, r["n"], r["mae"], m.median_error(held_out, "actual", "predicted_price"), r["rmse"], r["r2"]))
    chosen = min(rows, key=lambda r: (r[2] is None, r[2], r[0]))[0]
    priced_by(chosen, score, ["id"]).write.mode("overwrite").parquet(f"{out_dir}/scored")
    return spark.createDataFrame([(*r, r[0] == chosen) for r in rows],
                                 "model string, n bigint, mae double, median_error double, rmse double, r2 double, chosen boolean")


# ------------------------------------------------------------ feature validation

BASE_FEATURES = ["bedrooms", "bathrooms", "beds", "accommodates", "latitude", "longitude"]
DERIVED_FEATURES = ["neighbourhood_tier_encoded", "dist_to_center", "has_washer", "has_dryer", "host_age_years",
                    "host_type_encoded"]
VALIDATION_FEATURES = BASE_FEATURES + DERIVED_FEATURES
HOST_TYPE_CODES = {VETERAN_HOST: 1, NEW_HOST: 0}


def neighbourhood_tiers(train: DataFrame, column: str = "neighbourhood_cleansed") -> DataFrame:
    """Median price and tier of each neighbourhood: the median against the quartiles of all neighbourhoods' medians.

    For a model, ``train`` holds its training rows only, so that the tier carries no
    information about a validation row's own price.
    """
    named = train.where(q(column).isNotNull()).select(q(column).alias(column), "price")
    medians = grouped_quantiles(named, [column], "price", [0.5]).select(
        column, F.col("qs")[0].alias("median_price"))
    q1, q2, q3 = column_quantiles(medians, ["median_price"], [0.25, 0.5, 0.75])["median_price"]
    return medians.select(column, "median_price", price_tier("median_price", q1, q2, q3).alias("neighbourhood_tier"))


def neighbourhood_tier_scoring_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every listing to score with its neighbourhood's median nightly price and tier.

    A listing without a neighbourhood, or in one without a price, is in the lowest
    tier. Writes ``neighbourhoods`` and ``labelled`` under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "neighbourhood-tiers")
    tiers = materialize(neighbourhood_tiers(training_rows(spark, data_dir)), "neighbourhoods", f"{out_dir}/neighbourhoods")
    labelled = score_listings(spark, data_dir).select("id", "neighbourhood_cleansed").join(tiers, "neighbourhood_cleansed", "left").select(
        "id", "neighbourhood_cleansed", "median_price", F.coalesce("neighbourhood_tier", F.lit(TIER_LABELS[-1])).alias("tier"))
    return materialize(labelled, "labelled", f"{out_dir}/labelled")


NEIGHBOURHOOD_TIER_SCORING_SQL = f"""
WITH medians AS (SELECT neighbourhood_cleansed, quantile_cont({PRICE}, 0.5) AS median_price FROM listings
                 WHERE neighbourhood_cleansed IS NOT NULL GROUP BY neighbourhood_cleansed),
q AS (SELECT quantile_cont(median_price, 0.25) AS q1, quantile_cont(median_price, 0.5) AS q2, quantile_cont(median_price, 0.75) AS q3 FROM medians)
SELECT s.id, s.neighbourhood_cleansed, m.median_price,
       CASE WHEN m.median_price >= q3 THEN '顶级' WHEN m.median_price >= q2 THEN '高级' WHEN m.median_price >= q1 THEN '大众' ELSE '廉价' END AS tier
FROM score_listings s LEFT JOIN medians m ON m.neighbourhood_cleansed = s.neighbourhood_cleansed CROSS JOIN q
"""


def validation_frame(spark: SparkSession, data_dir: str, tier_by: str = "neighbourhood"):
    """Complete rows of the enriched listings with the twelve model features, split by seeded hash.

    ``tier_by='neighbourhood'`` tiers each row by its neighbourhood's median
    training price, one without training rows as the lowest; ``tier_by='row'`` tiers each row by its own price against
    the global quartiles, as the enriched listings table does (that tier is a
    binning of the target).
    """
    from rentwise.plans.analysis import enrich

    raw = listings(spark, data_dir)
    enriched = enrich(raw, tiers=tier_by == "row")
    if tier_by == "neighbourhood":
        side = m.split_side(SPLIT_KEY)
        train_rows = enriched.where(F.col("price").isNotNull() & (side == "train"))
        tiers = neighbourhood_tiers(train_rows)
        # One row per neighbourhood: bounded by the number of neighbourhoods.
        enriched = enriched.join(F.broadcast(tiers), "neighbourhood_cleansed", "left").na.fill({"neighbourhood_tier": TIER_LABELS[-1]})
    features = enriched.select(
        *SPLIT_KEY, "price", *BASE_FEATURES,
        ordinal_map("neighbourhood_tier", TIER_CODES).alias("neighbourhood_tier_encoded"),
        "dist_to_center", "has_washer", "has_dryer", "host_age_years",
        ordinal_map("host_type", HOST_TYPE_CODES).alias("host_type_encoded"))
    complete = features.na.drop("any", subset=VALIDATION_FEATURES + ["price"])
    return m.train_valid_split(complete, SPLIT_KEY)


def feature_gain_comparison_job(spark: SparkSession, data_dir: str, spec: m.ForestSpec = m.FEATURE_BOOSTING) -> DataFrame:
    """Holdout errors of the boosting model with the six base features and with the six derived ones added.

    Both are fitted and measured on the same rows, which have a price and all
    twelve features. They are fitted at the same time, as boosting is a long
    chain of short Spark jobs that leave executors waiting for the next one.
    """
    train, valid = (materialize(side, "complete-rows") for side in validation_frame(spark, data_dir))

    def measured(feature_set: tuple[str, list[str]]) -> tuple:
        name, features = feature_set
        model = m.fit_regressor(train, features, F.log1p("price"), spec)
        r = m.log_scale_metrics(_log_holdout(model, valid, features)).first()
        return name, len(features), r["n"], r["rmse"], r["mae"], r["r2"]

    with ThreadPool(2) as pool:
        rows = pool.map(inheritable_thread_target(spark)(measured), [("base", BASE_FEATURES), ("enriched", VALIDATION_FEATURES)])
    return spark.createDataFrame(rows, "feature_set string, features int, n bigint, rmse double, mae double, r2 double")


def feature_validation_model(spark: SparkSession, data_dir: str, tier_by: str = "neighbourhood",
                             spec: m.ForestSpec = m.FEATURE_BOOSTING):
    train, valid = validation_frame(spark, data_dir, tier_by)
    model = m.fit_regressor(train, VALIDATION_FEATURES, F.log1p("price"), spec)
    return model, train, valid


def _log_holdout(model, valid: DataFrame, features: list[str] = VALIDATION_FEATURES) -> DataFrame:
    scored = m.predict(model, valid.withColumn("actual", F.log1p("price")), features, ["actual"])
    return scored.select("actual", F.col("prediction").alias("predicted"))


def feature_validation_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 tier_by: str = "neighbourhood") -> DataFrame:
    """Boosting on the enriched listings to measure the derived features.

    Writes the holdout predictions (log scale), the metrics (RMSE and MAE on
    the price scale, R^2 on the log scale) and the importances under
    ``out_dir``; returns the importances, highest first.
    """
    out_dir = out_dir or scratch_path(spark, "feature-validation")
    model, _, valid = feature_validation_model(spark, data_dir, tier_by)
    holdout = _log_holdout(model, valid)
    holdout.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    preds = spark.read.parquet(f"{out_dir}/predictions")
    m.log_scale_metrics(preds).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    _importance_table(spark, m.importances(model, VALIDATION_FEATURES)).write.mode("overwrite").parquet(f"{out_dir}/importance")
    return spark.read.parquet(f"{out_dir}/importance").orderBy("rank")


def log_scale_holdout_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Actual and predicted log price of the boosting model's validation rows; metrics written beside them."""
    out_dir = out_dir or scratch_path(spark, "log-holdout")
    model, _, valid = feature_validation_model(spark, data_dir)
    _log_holdout(model, valid).write.mode("overwrite").parquet(f"{out_dir}/predictions")
    preds = spark.read.parquet(f"{out_dir}/predictions")
    m.log_scale_metrics(preds).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return preds


def importance_share(imp: list[tuple[str, float]], group: list[str]) -> tuple[float, str]:
    """Total importance of ``group`` and its top member (ties by name); unknown names are an error."""
    known = {f for f, _ in imp}
    missing = [g for g in group if g not in known]
    if missing:
        raise ValueError(f"unknown features: {missing}")
    members = [(f, v) for f, v in imp if f in set(group)]
    top = sorted(members, key=lambda t: (-t[1], t[0]))[0][0]
    return float(sum(v for _, v in members)), top


def derived_feature_importance_share(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Total importance and top member of the six derived features in the boosting model.

    With ``job_dir``, the ``out_dir`` of an earlier :func:`feature_validation_model_job`,
    the importances saved there are read and nothing is trained.
    """
    if job_dir:
        saved = spark.read.parquet(f"{job_dir}/importance").collect()   # one row per feature
        importances = [(r["feature"], r["importance"]) for r in saved]
    else:
        importances = m.importances(feature_validation_model(spark, data_dir)[0], VALIDATION_FEATURES)
    share, top = importance_share(importances, DERIVED_FEATURES)
    return spark.createDataFrame([(share, top)], "share double, top_feature string")


_WANTED_BASELINE = ", ".join(f"('{f}', {i + 1})" for i, f in enumerate(BASELINE_FEATURES))

ALIGN_MODEL_FEATURES_SQL = f"""
SELECT feature, CAST(position AS INTEGER) AS position
FROM (VALUES {_WANTED_BASELINE}) AS wanted(feature, position)
WHERE feature IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'listings')
  AND feature IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'score_listings')
"""

TRAIN_MEDIAN_IMPUTATION_APPLY_SQL = f"""
WITH fit AS (SELECT quantile_cont(bathrooms, 0.5) AS bathrooms, quantile_cont(bedrooms, 0.5) AS bedrooms,
                    quantile_cont(beds, 0.5) AS beds, quantile_cont(review_scores_rating, 0.5) AS review_scores_rating
             FROM listings WHERE {PRICE} IS NOT NULL)
SELECT s.id, coalesce(CAST(s.bathrooms AS DOUBLE), fit.bathrooms) AS bathrooms,
       coalesce(CAST(s.bedrooms AS DOUBLE), fit.bedrooms) AS bedrooms,
       coalesce(CAST(s.beds AS DOUBLE), fit.beds) AS beds,
       coalesce(CAST(s.review_scores_rating AS DOUBLE), fit.review_scores_rating) AS review_scores_rating
FROM score_listings s CROSS JOIN fit
"""

_TENURE = f"CAST(date_diff('day', {HOST_DATE}, DATE '2025-09-14') AS DOUBLE)"

FOCUSED_FEATURE_PREPROCESSING_SQL = f"""
WITH train AS (SELECT *, {_TENURE} AS host_tenure_days FROM listings WHERE {PRICE} IS NOT NULL),
fit AS (SELECT quantile_cont(bathrooms, 0.5) AS bathrooms, quantile_cont(latitude, 0.5) AS latitude,
               quantile_cont(longitude, 0.5) AS longitude, quantile_cont(host_tenure_days, 0.5) AS host_tenure_days,
               quantile_cont(number_of_reviews, 0.5) AS number_of_reviews,
               quantile_cont(review_scores_value, 0.5) AS review_scores_value
        FROM train),
mode AS (SELECT property_type FROM train WHERE property_type IS NOT NULL
         GROUP BY property_type ORDER BY count(*) DESC, property_type LIMIT 1),
score AS (SELECT *, {_TENURE} AS host_tenure_days FROM score_listings)
SELECT s.id, coalesce(CAST(s.bathrooms AS DOUBLE), fit.bathrooms) AS bathrooms,
       coalesce(CAST(s.latitude AS DOUBLE), fit.latitude) AS latitude,
       coalesce(CAST(s.longitude AS DOUBLE), fit.longitude) AS longitude,
       coalesce(s.host_tenure_days, fit.host_tenure_days) AS host_tenure_days,
       coalesce(CAST(s.number_of_reviews AS DOUBLE), fit.number_of_reviews) AS number_of_reviews,
       coalesce(CAST(s.review_scores_value AS DOUBLE), fit.review_scores_value) AS review_scores_value,
       coalesce(s.property_type, mode.property_type) AS property_type,
       coalesce(s.property_type, mode.property_type) IN (SELECT property_type FROM train) AS known
FROM score s CROSS JOIN fit CROSS JOIN mode
"""
