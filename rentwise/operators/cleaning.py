"""Numeric cleaning: range repair, clipping, imputation, log transform, standardisation.

Each step is an estimator whose fit is one aggregate job over all its columns
and whose model applies the fitted numbers as a projection. The models also
return the small reports the cleaning job writes (bounds, fill values, chosen
columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.operators.base import ColumnEstimator, FittedModel
from rentwise.operators.profiling import skew_table
from rentwise.operators.stats import column_counts, column_quantiles, q


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    """Replace columns in place, keeping column order."""
    return df.select(*[exprs[c].alias(c) if c in exprs else q(c) for c in df.columns])


class RangeRepair(ColumnEstimator):
    """Replace implausible values of one column by the median of plausible ones.

    Plausible values lie in (low, high]; values equal to ``low`` or above
    ``high`` are replaced; values below ``low`` and nulls stay. A table without
    the column is left as it is.
    """

    def __init__(self, column: str = "bedrooms", low: float = 0.0, high: float = 10.0):
        super().__init__([column])
        self.column, self.low, self.high = column, low, high

    def _fit(self, df: DataFrame) -> "RangeRepairModel":
        if self.column not in df.columns:
            return RangeRepairModel(self.column, self.low, self.high, None)
        c = q(self.column).cast("double")
        valid = (c > self.low) & (c <= self.high)
        plausible = df.select(F.when(valid, c).alias(self.column))
        fill = column_quantiles(plausible, [self.column], [0.5])[self.column][0]
        return RangeRepairModel(self.column, self.low, self.high, fill)


class RangeRepairModel(FittedModel):
    def __init__(self, column, low, high, fill):
        super().__init__()
        self.column, self.low, self.high, self.fill = column, low, high, fill

    def bad(self) -> F.Column:
        c = q(self.column)
        return (c == self.low) | (c > self.high)

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.column not in df.columns or self.fill is None:
            return df
        c = q(self.column)
        return _replace(df, {self.column: F.when(self.bad(), F.lit(float(self.fill))).otherwise(c.cast("double"))})


class FixedClip(ColumnEstimator):
    """Clamp a column to fixed bounds if it exists; nulls stay null."""

    def __init__(self, column: str = "area", lower: float = 100.0, upper: float = 5000.0):
        super().__init__([column])
        self.column, self.lower, self.upper = column, lower, upper

    def _fit(self, df: DataFrame) -> "ClipModel":
        return ClipModel({self.column: (self.lower, self.upper)})


def clamp(c: F.Column, lower: float, upper: float) -> F.Column:
    """Clamp to [lower, upper]; null stays null (unlike least/greatest)."""
    return F.when(c < lower, F.lit(float(lower))).when(c > upper, F.lit(float(upper))).otherwise(c.cast("double"))


class ClipModel(FittedModel):
    def __init__(self, bounds: dict[str, tuple[float, float]]):
        super().__init__()
        self.bounds = bounds

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {c: clamp(q(c), lo, hi) for c, (lo, hi) in self.bounds.items() if c in df.columns}
        return _replace(df, exprs)


class IqrClip(ColumnEstimator):
    """Clamp each column to [Q1 - k*IQR, Q3 + k*IQR] with interpolated quartiles.

    Columns with fewer than ``min_count`` non-null values or an IQR of 0 are
    left alone. Quartiles of all columns come from one aggregate.
    """

    def __init__(self, columns=None, k: float = 1.5, min_count: int = 5):
        super().__init__(columns)
        self.k, self.min_count = k, min_count

    def _fit(self, df: DataFrame) -> "IqrClipModel":
        cols = self._columns(df)
        counts = column_counts(df, cols)
        quart = column_quantiles(df, cols, [0.25, 0.75], counts=counts)
        return IqrClipModel(self.fences(quart, counts))

    def fences(self, quartiles: dict, counts: dict) -> dict:
        """(q1, q3, lower, upper, applied) per column from its quartiles and (rows, non-null, distinct)."""
        fences = {}
        for c, (q1, q3) in quartiles.items():
            n = counts[c][1]
            if q1 is None:
                fences[c] = (None, None, None, None, False)
                continue
            iqr = q3 - q1
            lo, hi = q1 - self.k * iqr, q3 + self.k * iqr
            fences[c] = (q1, q3, lo, hi, bool(n >= self.min_count and iqr != 0))
        return fences


def fit_iqr_clip_and_median_fill(df: DataFrame, cols: list[str], k: float = 1.5,
                                 min_count: int = 5) -> tuple["IqrClipModel", "MedianImputerModel"]:
    """IQR fences for ``df`` and the fill medians of the clipped columns, from one quantile pass.

    Equal to fitting ``IqrClip`` on ``df`` and then ``MedianImputer`` on its
    output, with one count pass and one percentile pass instead of two each.
    Clipping never moves a column's median: where the fences apply (at least
    ``min_count`` >= 5 values and IQR > 0), the two middle order statistics lie
    between the quartiles and so inside the fences; elsewhere nothing is
    clipped. Clipping keeps nulls, so the null counts are the input's too.
    """
    if min_count < 5:
        raise ValueError("the shared pass needs min_count >= 5")
    counts = column_counts(df, cols)
    qs = column_quantiles(df, cols, [0.25, 0.5, 0.75], counts=counts)
    clip = IqrClipModel(IqrClip(cols, k, min_count).fences({c: (qs[c][0], qs[c][2]) for c in cols}, counts))
    fill = MedianImputerModel({c: qs[c][1] for c in cols}, {c: counts[c][0] - counts[c][1] for c in cols})
    return clip, fill


class IqrClipModel(FittedModel):
    def __init__(self, fences: dict):
        super().__init__()
        self.fences = fences

    def applied(self) -> dict[str, tuple[float, float]]:
        return {c: (f[2], f[3]) for c, f in self.fences.items() if f[4]}

    def _transform(self, df: DataFrame) -> DataFrame:
        return ClipModel({c: b for c, b in self.applied().items()})._transform(df)

    def report(self, df: DataFrame) -> DataFrame:
        """Fences per column with the number of values they clamp in ``df``."""
        spark = df.sparkSession
        cols = list(self.fences)
        aggs = []
        for i, c in enumerate(cols):
            f = self.fences[c]
            if f[4]:
                aggs.append(F.count_if((q(c) < f[2]) | (q(c) > f[3])).alias(f"k{i}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"k{i}"))
        counts = df.agg(*aggs).first() if aggs else {}
        rows = [(c, *[None if v is None else float(v) for v in self.fences[c][:4]], self.fences[c][4],
                 int(counts[f"k{i}"])) for i, c in enumerate(cols)]
        return spark.createDataFrame(rows, "column_name string, q1 double, q3 double, lower double, "
                                           "upper double, applied boolean, clamped bigint")


class MedianImputer(ColumnEstimator):
    """Fill nulls with the interpolated median of each column, as doubles."""

    def _fit(self, df: DataFrame) -> "MedianImputerModel":
        cols = self._columns(df)
        counts = column_counts(df, cols)
        med = column_quantiles(df, cols, [0.5], counts=counts)
        return MedianImputerModel({c: med[c][0] for c in cols},
                                  {c: counts[c][0] - counts[c][1] for c in cols})


class MedianImputerModel(FittedModel):
    def __init__(self, medians: dict[str, float | None], nulls: dict[str, int] | None = None):
        super().__init__()
        self.medians = medians
        self.nulls = nulls or {}

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {c: F.coalesce(q(c).cast("double"), F.lit(m).cast("double"))
                 for c, m in self.medians.items() if c in df.columns}
        return _replace(df, exprs)

    def report(self, spark, only_with_nulls: bool = True) -> DataFrame:
        rows = [(c, None if m is None else float(m), self.nulls.get(c, 0)) for c, m in self.medians.items()
                if not only_with_nulls or self.nulls.get(c, 0) > 0]
        return spark.createDataFrame(rows, "column_name string, median double, filled bigint")


class ModeImputer(ColumnEstimator):
    """Fill nulls of text columns with their most frequent value; ties go to the smallest."""

    def _fit(self, df: DataFrame) -> "ModeImputerModel":
        from rentwise.operators.stats import long_format, string_columns, top_values

        cols = [c for c in self.columns if c in df.columns] if self.columns is not None else string_columns(df)
        tops = {r["column_name"]: r["top"] for r in
                top_values(long_format(df, cols, "string"), ["column_name"]).collect()} if cols else {}
        nulls = df.agg(*[F.count_if(q(c).isNull()).alias(f"z{i}") for i, c in enumerate(cols)]).first() if cols else None
        return ModeImputerModel({c: tops.get(c) for c in cols}, {c: int(nulls[f"z{i}"]) for i, c in enumerate(cols)})


class ModeImputerModel(FittedModel):
    def __init__(self, modes: dict[str, str | None], nulls: dict[str, int] | None = None):
        super().__init__()
        self.modes = modes
        self.nulls = nulls or {}

    def _transform(self, df: DataFrame) -> DataFrame:
        return _replace(df, {c: F.coalesce(q(c), F.lit(m).cast("string"))
                             for c, m in self.modes.items() if c in df.columns})

    def report(self, spark) -> DataFrame:
        return spark.createDataFrame([(c, m, self.nulls.get(c, 0)) for c, m in self.modes.items()],
                                     "column_name string, mode string, filled bigint")


# Columns log-transformed whenever their minimum is >= 0, whatever their skew.
ALWAYS_LOG = ("price", "Price", "area", "Area")


class SkewedLog1p(ColumnEstimator):
    """Replace right-skewed non-negative columns by ln(1 + x).

    Chosen: skew > ``threshold`` and minimum >= 0, then each of ``always`` that
    is present with minimum >= 0.
    """

    def __init__(self, columns=None, threshold: float = 1.0, always=ALWAYS_LOG):
        super().__init__(columns)
        self.threshold, self.always = threshold, tuple(always)

    def _fit(self, df: DataFrame) -> "Log1pModel":
        cols = self._columns(df)
        return self.from_profile(skew_table(df, cols).collect() if cols else [], cols)

    def from_profile(self, profile, cols: list[str]) -> "Log1pModel":
        """The model fitted on ``cols``, from rows of ``skew_table`` the caller already computed over them."""
        rows = {r["column_name"]: (r["skew"], r["minimum"]) for r in profile}
        chosen = [c for c in cols if rows[c][0] is not None and rows[c][0] > self.threshold
                  and rows[c][1] is not None and rows[c][1] >= 0]
        for c in self.always:
            if c in rows and c not in chosen and rows[c][1] is not None and rows[c][1] >= 0:
                chosen.append(c)
        return Log1pModel(chosen, {c: rows[c] for c in chosen})


class Log1pModel(FittedModel):
    def __init__(self, columns: list[str], stats: dict | None = None):
        super().__init__()
        self.columns = columns
        self.stats = stats or {}

    def _transform(self, df: DataFrame) -> DataFrame:
        return _replace(df, {c: F.log1p(q(c).cast("double")) for c in self.columns if c in df.columns})

    def report(self, spark) -> DataFrame:
        return spark.createDataFrame([(c, *[None if v is None else float(v) for v in self.stats.get(c, (None, None))])
                                      for c in self.columns], "column_name string, skew double, minimum double")


class Standardizer(ColumnEstimator):
    """z-score with the population standard deviation; a constant column becomes 0."""

    def _fit(self, df: DataFrame) -> "StandardizerModel":
        cols = self._columns(df)
        row = df.agg(*[F.avg(q(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(q(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first() if cols else None
        return StandardizerModel({c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)})


class StandardizerModel(FittedModel):
    def __init__(self, params: dict[str, tuple[float | None, float | None]]):
        super().__init__()
        self.scaling = params

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, (m, s) in self.scaling.items():
            if c not in df.columns:
                continue
            x = q(c).cast("double")
            if m is None:
                exprs[c] = x
            elif not s:
                exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                exprs[c] = (x - F.lit(float(m))) / F.lit(float(s))
        return _replace(df, exprs)

    def report(self, spark) -> DataFrame:
        return spark.createDataFrame([(c, m, s) for c, (m, s) in self.scaling.items()],
                                     "column_name string, mean double, std double")
