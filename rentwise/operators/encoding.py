"""Category encodings and the two automatic encoding policies.

Fitting is one grouped aggregate over an unpivoted view of all category
columns: (column, level) -> rows, non-null targets, target sum, first file
position. Category columns are those with fewer than 100 levels, so the
fitted state is bounded and is applied as map literals inside one projection:
no join and no shuffle at transform time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.functions.categories import NULL_TEXT, binary_code, property_prefix, property_suffix
from rentwise.operators.base import FittedModel
from rentwise.operators.stats import long_format, q

OTHER = "Other"
RARE_THRESHOLD = 10
SMOOTHING = 10.0


# ---------------------------------------------------------------- statistics

def level_stats(df: DataFrame, cols: list[str], target: str | None = None,
                order_col: str | None = None) -> DataFrame:
    """(column_name, level, rows, n, total, first) per column and level, null level included.

    n and total are the count and sum of non-null targets; first is the
    smallest ``order_col`` value. One shuffle, with map-side combining.
    """
    keep = ([target] if target else []) + ([order_col] if order_col else [])
    long = long_format(df, cols, "string", keep=keep)
    t = F.col(target).cast("double") if target else F.lit(None).cast("double")
    aggs = [F.count(F.lit(1)).alias("rows"), F.count(t).alias("n"), F.sum(t).alias("total")]
    if order_col:
        aggs.append(F.min(order_col).alias("first"))
    return long.groupBy("column_name", F.col("value").alias("level")).agg(*aggs)


def target_mean(df: DataFrame, target: str) -> float | None:
    return df.agg(F.avg(q(target).cast("double"))).first()[0]


def smoothed(n: float, total: float | None, g: float | None, smoothing: float = SMOOTHING) -> float | None:
    """(n*m + s*g) / (n + s); a level with no target gets g."""
    if g is None:
        return None
    if not n:
        return g
    return (total + smoothing * g) / (n + smoothing)


@dataclass
class ColumnStats:
    """Fitted per-level statistics of one column (bounded by its level count)."""
    rows: dict = field(default_factory=dict)      # level -> rows (None key = null level)
    n: dict = field(default_factory=dict)         # level -> non-null targets
    total: dict = field(default_factory=dict)     # level -> target sum
    first: dict = field(default_factory=dict)     # level -> first position

    @property
    def levels(self) -> list[str]:
        return [k for k in self.rows if k is not None]

    @property
    def non_null_rows(self) -> int:
        return sum(v for k, v in self.rows.items() if k is not None)

    def rare(self, threshold: int = RARE_THRESHOLD) -> list[str]:
        return sorted(k for k in self.levels if self.rows[k] < threshold)

    def merged(self, threshold: int = RARE_THRESHOLD) -> "ColumnStats":
        """Statistics after rare levels become ``Other``; the null level stays."""
        rare = set(self.rare(threshold))
        out = ColumnStats()
        for k in self.rows:
            m = OTHER if k in rare else k
            out.rows[m] = out.rows.get(m, 0) + self.rows[k]
            out.n[m] = out.n.get(m, 0) + (self.n.get(k) or 0)
            out.total[m] = (out.total.get(m) or 0.0) + (self.total.get(k) or 0.0)
        return out


def collect_stats(df: DataFrame, cols: list[str], target: str | None = None,
                  order_col: str | None = None) -> dict[str, ColumnStats]:
    """Fitted statistics for low-cardinality columns, gathered in one job."""
    out = {c: ColumnStats() for c in cols}
    if not cols:
        return out
    for r in level_stats(df, cols, target, order_col).collect():
        s = out[r["column_name"]]
        k = r["level"]
        s.rows[k] = r["rows"]
        s.n[k] = r["n"]
        s.total[k] = r["total"]
        if order_col:
            s.first[k] = r["first"]
    return out


# ---------------------------------------------------------------- lookups

def map_lookup(c: Column, mapping: dict, default, value_type: str) -> Column:
    """Look ``c`` up in a literal map; unknown levels and null give ``default``."""
    if not mapping:
        return F.lit(default).cast(value_type)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v).cast(value_type)]
    found = F.try_element_at(F.create_map(*pairs), c)
    return F.coalesce(found, F.lit(default).cast(value_type))


# ---------------------------------------------------------------- single encodings

def rare_merge_expr(c: Column, frequent: list[str], null_to_other: bool = True) -> Column:
    """Level if frequent, else ``Other``; null becomes ``Other`` or stays null."""
    merged = F.when(c.isin(frequent) if frequent else F.lit(False), c).otherwise(F.lit(OTHER))
    return F.when(c.isNull(), F.lit(OTHER) if null_to_other else F.lit(None).cast("string")).otherwise(merged)


def one_hot_exprs(c: Column, prefix: str, levels: list[str]) -> list[Column]:
    """One 0/1 column per level, named prefix_level, levels sorted; null gives all zeros."""
    return [F.when(c == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias(f"{prefix}_{v}") for v in sorted(levels)]


def rare_one_hot_levels(stats: ColumnStats, threshold: int = RARE_THRESHOLD) -> tuple[list[str], list[str]]:
    """Levels after null becomes ``nan`` and rare levels become ``Other``.

    Returns (frequent levels kept as themselves, output levels).
    """
    text_rows: dict[str, int] = {}
    for k, v in stats.rows.items():
        t = NULL_TEXT if k is None else k
        text_rows[t] = text_rows.get(t, 0) + v
    frequent = sorted(k for k, v in text_rows.items() if v >= threshold)
    has_other = any(k not in frequent for k in text_rows)
    levels = sorted(set(frequent) | ({OTHER} if has_other else set()))
    return frequent, levels


def rare_one_hot_input(c: Column, frequent: list[str]) -> Column:
    text = F.coalesce(c.cast("string"), F.lit(NULL_TEXT))
    return F.when(text.isin(frequent) if frequent else F.lit(False), text).otherwise(F.lit(OTHER))


def label_codes(stats: ColumnStats) -> dict[str, int]:
    """Codes 0, 1, 2, ... in order of first appearance (needs ``first``)."""
    order = sorted(stats.levels, key=lambda k: stats.first[k])
    return {k: i for i, k in enumerate(order)}


def target_codes(stats: ColumnStats, g: float | None, smoothing: float = SMOOTHING) -> dict[str, float]:
    return {k: smoothed(stats.n.get(k) or 0, stats.total.get(k), g, smoothing) for k in stats.levels}


def frequency_codes(stats: ColumnStats) -> dict[str, float]:
    total = stats.non_null_rows
    return {k: stats.rows[k] / total for k in stats.levels} if total else {}


def property_type_parts(df: DataFrame, column: str = "property_type") -> DataFrame:
    return df.select(property_prefix(q(column)).alias("prefix"), property_suffix(q(column)).alias("suffix"))


def fit_property_type(df: DataFrame, column: str = "property_type", threshold: int = RARE_THRESHOLD) -> dict:
    """Fit the property type encoding: frequent prefixes and suffixes and merged suffix shares."""
    stats = collect_stats(property_type_parts(df, column), ["prefix", "suffix"])
    pre, suf = stats["prefix"], stats["suffix"]
    frequent_prefix = sorted(k for k in pre.levels if pre.rows[k] >= threshold)
    frequent_suffix = sorted(k for k in suf.levels if suf.rows[k] >= threshold)
    prefix_levels = sorted(set(frequent_prefix) | ({OTHER} if len(frequent_prefix) < len(pre.levels) else set()))
    merged_suffix = suf.merged(threshold)
    total = sum(suf.rows.values())
    suffix_share = {k: merged_suffix.rows[k] / total for k in merged_suffix.levels} if total else {}
    return {"frequent_prefix": frequent_prefix, "prefix_levels": prefix_levels,
            "frequent_suffix": frequent_suffix, "suffix_share": suffix_share}


def property_type_exprs(column: str, fitted: dict, dummy_prefix: str = "room_type",
                        freq_name: str = "property_suffix_freq") -> list[Column]:
    c = q(column)
    prefix = rare_merge_expr(property_prefix(c), fitted["frequent_prefix"])
    suffix = rare_merge_expr(property_suffix(c), fitted["frequent_suffix"])
    return (one_hot_exprs(prefix, dummy_prefix, fitted["prefix_levels"])
            + [map_lookup(suffix, fitted["suffix_share"], 0.0, "double").alias(freq_name)])


# ---------------------------------------------------------------- policies

# Fixed per-column configuration of the configured encoder: column -> (method, merge rare levels).
ENCODING_CONFIG = {
    "room_type": ("one_hot", True),
    "host_is_superhost": ("binary", False),
    "host_has_profile_pic": ("binary", False),
    "host_identity_verified": ("binary", False),
    "has_availability": ("binary", False),
    "instant_bookable": ("binary", False),
    "neighbourhood": ("target", True),
    "neighbourhood_cleansed": ("target", True),
    "property_type": ("custom", True),
}


def configured_method(k: int, has_target: bool) -> str:
    """Method of an unconfigured column with k levels under the configured policy."""
    if k <= 3:
        return "one_hot"
    if k <= 5:
        return "label"
    if k <= 20:
        return "one_hot"
    return "target" if has_target else "frequency"


def cardinality_method(k: int, has_target: bool) -> str:
    """Method of a column with k levels under the cardinality policy."""
    if k <= 4:
        return "one_hot"
    if k <= 50:
        return "target_encoding" if has_target else "frequency_encoding"
    return "target_encoding_with_rare_merge" if has_target else "frequency_encoding_with_rare_merge"


@dataclass
class EncodingPlanEntry:
    column: str
    unique_values: int
    method: str
    configured: bool = False
    merge_rare: bool = False


class CategoryEncoderModel(FittedModel):
    """Applies a fitted encoding plan as one projection of literal lookups."""

    def __init__(self, entries: list[dict], keep: list[str]):
        super().__init__()
        self.entries = entries
        self.keep = keep

    def output_columns(self) -> list[str]:
        out = []
        for e in self.entries:
            out += e["outputs"]
        return out

    def exprs(self) -> list[Column]:
        cols: list[Column] = []
        for e in self.entries:
            c = q(e["column"])
            m = e["method"]
            if m == "one_hot":
                levels = e["levels"]
                src = rare_one_hot_input(c, e["frequent"]) if e.get("merge_rare") else c
                dummies = one_hot_exprs(src, e["prefix"], levels)
                cols += [d.alias(name) for d, name in zip(dummies, e["outputs"])]
            elif m == "label":
                cols.append(map_lookup(c, e["codes"], -1, "int").alias(e["outputs"][0]))
            elif m == "binary":
                cols.append(binary_code(c).alias(e["outputs"][0]))
            elif m == "target":
                cols.append(map_lookup(c, e["codes"], e["global_mean"], "double").alias(e["outputs"][0]))
            elif m == "fold_target":
                # One value for each fold of rows; a level without one gets the fold's mean.
                folds = [F.create_map(F.lit("mean"), F.array(*[F.lit(v).cast("double") for v in e["means"]]))["mean"]]
                if e["codes"]:
                    pairs = [x for k, v in e["codes"].items() for x in (F.lit(k), F.array(*[F.lit(y).cast("double") for y in v]))]
                    folds.insert(0, F.try_element_at(F.create_map(*pairs), c))
                cols.append(F.coalesce(*folds)[F.pmod(q(e["fold_by"]), F.lit(len(e["means"]))).cast("int")].alias(e["outputs"][0]))
            elif m == "frequency":
                cols.append(map_lookup(c, e["codes"], 0.0, "double").alias(e["outputs"][0]))
            elif m == "custom":
                parts = property_type_exprs(e["column"], e["fitted"], e["prefix"], e["outputs"][-1])
                cols += [p.alias(name) for p, name in zip(parts, e["outputs"])]
        return cols

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.select(*[q(k) for k in self.keep if k in df.columns], *self.exprs())

    def features(self, encoded: DataFrame, key: str = "id") -> DataFrame:
        """``key``, ``feature`` and ``value`` for every encoded column of rows that ``transform`` returned."""
        names = {out: name for e in self.entries for out, name in zip(e["outputs"], e["names"])}
        if not names:
            return encoded.select(key, F.lit("").alias("feature"), F.lit(0.0).alias("value")).limit(0)
        long = long_format(encoded, list(names), keep=[key])
        return long.select(key, map_lookup(F.col("column_name"), names, None, "string").alias("feature"), "value")

    def save(self, path: str) -> None:
        """Save the fitted plan as JSON through Spark, so any shared file system works."""
        import json

        spark = _active_session()
        payload = json.dumps({"entries": self.entries, "keep": self.keep})
        spark.createDataFrame([(payload,)], "state string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, path: str, spark=None) -> "CategoryEncoderModel":
        import json

        spark = spark or _active_session()
        state = json.loads(spark.read.json(path).first()["state"])
        return cls(state["entries"], state["keep"])


def unique_output_names(entries: list[dict], keep: list[str]) -> None:
    """Make output names unique ignoring case (Spark resolves names case-insensitively).

    A later clash gets ``_2``, ``_3``, ... appended; the first keeps its name. The
    entry's ``names`` keep all of them as they were.
    """
    seen = {k.lower() for k in keep}
    for e in entries:
        e["names"], names = list(e["outputs"]), []
        for n in e["outputs"]:
            cand, i = n, 2
            while cand.lower() in seen:
                cand, i = f"{n}_{i}", i + 1
            seen.add(cand.lower())
            names.append(cand)
        e["outputs"] = names


def _active_session():
    from pyspark.sql import SparkSession

    return SparkSession.active()


def _one_hot_entry(col: str, s: ColumnStats, merge_rare: bool, prefix: str | None = None) -> dict:
    prefix = prefix or col
    if merge_rare:
        frequent, levels = rare_one_hot_levels(s)
    else:
        frequent, levels = [], sorted(s.levels)
    return {"column": col, "method": "one_hot", "merge_rare": merge_rare, "frequent": frequent,
            "levels": levels, "prefix": prefix, "outputs": [f"{prefix}_{v}" for v in levels]}


def _per_level(s: ColumnStats, codes: dict, merge_rare: bool) -> dict:
    """Each fitted level's own code, the one of ``Other`` for rare levels. Levels not seen in fitting have none."""
    rare = set(s.rare()) if merge_rare else ()
    return {k: codes[OTHER if k in rare else k] for k in s.levels}


def _target_entry(col: str, s: ColumnStats, g, merge_rare: bool, out: str) -> dict:
    codes = target_codes(s.merged() if merge_rare else s, g)
    return {"column": col, "method": "target", "merge_rare": merge_rare,
            "codes": _per_level(s, codes, merge_rare), "global_mean": g, "outputs": [out],
            "rare_merged": len(s.rare()) if merge_rare else None}


def _frequency_entry(col: str, s: ColumnStats, merge_rare: bool, out: str) -> dict:
    codes = frequency_codes(s.merged() if merge_rare else s)
    return {"column": col, "method": "frequency", "merge_rare": merge_rare,
            "codes": _per_level(s, codes, merge_rare), "outputs": [out],
            "rare_merged": len(s.rare()) if merge_rare else None}


class CardinalityEncoder:
    """Encode every category column (fewer than 100 levels) by its level count.

    Up to 4 levels: plain one-hot (null gives zeros); 5 to 50: smoothed target
    encoding, or frequency encoding when there is no target; 51 to 99: the same
    after merging levels seen fewer than 10 times into ``Other``. Outputs are
    named ``{col}_{level}``, ``{col}_target_encoded`` or ``{col}_freq_encoded``.
    """

    def __init__(self, target: str | None = "price", max_unique: int = 100, keep: list[str] | None = None):
        self.target, self.max_unique, self.keep = target, max_unique, list(keep or [])

    def fit(self, df: DataFrame) -> CategoryEncoderModel:
        from rentwise.operators.profiling import detect_categoricals

        has_target = bool(self.target) and self.target in df.columns
        cats = detect_categoricals(df, self.max_unique, exclude=[self.target] if has_target else [])
        stats = collect_stats(df, list(cats), self.target if has_target else None)
        g = target_mean(df, self.target) if has_target else None
        entries = []
        for col, k in cats.items():
            s = stats[col]
            method = cardinality_method(k, has_target)
            if method == "one_hot":
                e = _one_hot_entry(col, s, False)
            elif method.startswith("target"):
                e = _target_entry(col, s, g, method.endswith("rare_merge"), f"{col}_target_encoded")
            else:
                e = _frequency_entry(col, s, method.endswith("rare_merge"), f"{col}_freq_encoded")
            e.update({"summary_method": method, "unique_values": k})
            entries.append(e)
        unique_output_names(entries, self.keep)
        return CategoryEncoderModel(entries, self.keep)


class FoldTargetEncoder:
    """Target-encode category columns so that no row's own target enters its features.

    Rows fall into folds by the remainder of a whole-number key. A row's value is
    the smoothed mean target of its level over the other folds; a null level, or one
    without a target there, gets the other folds' mean. Columns of up to 4 levels
    get plain dummies. In those of more than 50 levels, the ones seen fewer than 10 times are merged first.
    """

    def __init__(self, target: str = "price", fold_by: str = "id", folds: int = 5, max_unique: int = 100, keep: list[str] | None = None):
        self.target, self.fold_by, self.folds = target, fold_by, folds
        self.max_unique, self.keep = max_unique, list(keep or [])

    def fit(self, df: DataFrame) -> CategoryEncoderModel:
        from rentwise.operators.profiling import detect_categoricals

        cats = detect_categoricals(df, self.max_unique, exclude=[self.target])
        plain = collect_stats(df, [c for c, k in cats.items() if k <= 4])
        wide = [c for c, k in cats.items() if k > 4]
        fold = F.pmod(q(self.fold_by), F.lit(self.folds)).cast("int")
        t = F.col("__target")
        keyed = df.select(*[q(c) for c in wide], fold.alias("__fold"), q(self.target).cast("double").alias("__target"))
        sums = [F.count(F.lit(1)).alias("rows"), F.count(t).alias("n"), F.coalesce(F.sum(t), F.lit(0.0)).alias("total")]
        counts = {c: {} for c in wide}      # column -> (level, fold) -> (rows, n, total); fewer than 100 levels each
        if wide:
            for r in long_format(keyed, wide, "string", keep=["__fold", "__target"]).groupBy("column_name", "value", "__fold").agg(*sums).collect():
                counts[r["column_name"]][r["value"], r["__fold"]] = (r["rows"], r["n"], r["total"])
        every = {r["__fold"]: (r["n"], r["total"]) for r in keyed.groupBy("__fold").agg(*sums).collect()}

        def outside(found: dict, k: int) -> tuple[int, float]:
            others = [found[f] for f in sorted(found, key=str) if f != k]
            return sum(n for n, _ in others), sum(total for _, total in others)

        means = [total / n if n else None for n, total in (outside(every, k) for k in range(self.folds))]
        entries = []
        for col, k in cats.items():
            if k <= 4:
                e = _one_hot_entry(col, plain[col], False)
            else:
                e = {"column": col, "method": "fold_target", "fold_by": self.fold_by, "means": means, "outputs": [f"{col}_target_encoded"],
                     "codes": self._codes(counts[col], k > 50, means, outside)}
            entries.append(e | {"unique_values": k})
        unique_output_names(entries, self.keep)
        return CategoryEncoderModel(entries, self.keep)

    def _codes(self, counts: dict, merge_rare: bool, means: list, outside) -> dict:
        """Each level's value for rows of each fold."""
        rows: dict = {}
        for (level, _), (n, _, _) in counts.items():
            rows[level] = rows.get(level, 0) + n
        merged = {level: OTHER if merge_rare and n < RARE_THRESHOLD else level for level, n in rows.items() if level is not None}
        by_fold: dict = {}
        for (level, fold), (_, n, total) in sorted(counts.items(), key=str):
            if level is not None:
                found = by_fold.setdefault(merged[level], {})
                before = found.get(fold, (0, 0.0))
                found[fold] = (before[0] + n, before[1] + total)
        value = {m: [smoothed(*outside(found, k), means[k]) for k in range(self.folds)] for m, found in by_fold.items()}
        return {level: value[m] for level, m in merged.items()}


def encoding_summary(model: CategoryEncoderModel) -> DataFrame:
    """Per encoded column: method, level count, output column count, global mean and merged levels."""
    spark = _active_session()
    rows = []
    for e in model.entries:
        rows.append((e["column"], e.get("summary_method", e["method"]), int(e["unique_values"]),
                     len(e["outputs"]), e.get("global_mean") if e["method"] == "target" else None,
                     e.get("rare_merged")))
    return spark.createDataFrame(rows, "column_name string, method string, unique_values bigint, "
                                       "output_columns int, global_mean double, rare_merged bigint")


class ConfiguredEncoder:
    """Encode category columns by a fixed per-column configuration, else by level count.

    Configured methods: one-hot with rare merging (null is the level ``nan``),
    binary t/f codes, smoothed target encoding, and the custom property type
    encoding (room-kind dummies plus dwelling-suffix frequency). Unconfigured
    columns: up to 3 levels one-hot, 4-5 label codes in order of first
    appearance, 6-20 one-hot, more than 20 target encoding (frequency encoding
    without a target). A configured target column falls back to frequency
    encoding when there is no target. Outputs keep the input column name for
    single-column encodings.
    """

    def __init__(self, target: str | None = "price", config: dict | None = None, max_unique: int = 100,
                 order_col: str | None = None, keep: list[str] | None = None):
        self.target = target
        self.config = ENCODING_CONFIG if config is None else config
        self.max_unique, self.order_col, self.keep = max_unique, order_col, list(keep or [])

    def plan(self, df: DataFrame) -> list[EncodingPlanEntry]:
        from rentwise.operators.profiling import detect_categoricals

        has_target = bool(self.target) and self.target in df.columns
        cats = detect_categoricals(df, self.max_unique,
                                   exclude=[c for c in [self.order_col] if c])
        out = []
        for col, k in cats.items():
            if col in self.config:
                method, rare = self.config[col]
                out.append(EncodingPlanEntry(col, k, method, True, rare))
            else:
                out.append(EncodingPlanEntry(col, k, configured_method(k, has_target), False, True))
        return out

    def fit(self, df: DataFrame) -> CategoryEncoderModel:
        has_target = bool(self.target) and self.target in df.columns
        plan = self.plan(df)
        needs_order = any(p.method == "label" for p in plan)
        if needs_order and not self.order_col:
            raise ValueError("label encoding needs order_col to define first appearance")
        stats = collect_stats(df, [p.column for p in plan if p.method != "custom"],
                              self.target if has_target else None, self.order_col if needs_order else None)
        g = target_mean(df, self.target) if has_target else None
        entries = []
        for p in plan:
            col, s = p.column, stats.get(p.column)
            if p.method == "one_hot":
                e = _one_hot_entry(col, s, p.merge_rare)
            elif p.method == "label":
                e = {"column": col, "method": "label", "codes": label_codes(s), "outputs": [col]}
            elif p.method == "binary":
                e = {"column": col, "method": "binary", "outputs": [col]}
            elif p.method == "target" and has_target:
                e = _target_entry(col, s, g, False, col)
            elif p.method in ("target", "frequency"):
                e = _frequency_entry(col, s, False, col)
            elif p.method == "custom":
                fitted = fit_property_type(df, col)
                e = {"column": col, "method": "custom", "fitted": fitted, "prefix": "room_type",
                     "outputs": [f"room_type_{v}" for v in fitted["prefix_levels"]] + ["property_suffix_freq"]}
            else:
                raise ValueError(f"unknown encoding method {p.method!r} for {col}")
            e.update({"unique_values": p.unique_values, "configured": p.configured})
            entries.append(e)
        # Room-kind dummies of the custom encoding may clash with the room_type
        # dummies (both can make room_type_Other): prefix the custom ones then.
        others = {n.lower() for e in entries if e["method"] != "custom" for n in e["outputs"]}
        for e in entries:
            if e["method"] == "custom" and others & {n.lower() for n in e["outputs"]}:
                e["prefix"] = f"{e['column']}_room_type"
                e["outputs"] = [f"{e['prefix']}_{v}" for v in e["fitted"]["prefix_levels"]] + \
                    [f"{e['column']}_suffix_freq"]
        unique_output_names(entries, self.keep)
        return CategoryEncoderModel(entries, self.keep)
