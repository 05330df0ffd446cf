"""DuckDB SQL fragments that state the library's row-level rules, for checking queries.

They spell out, in SQL over the raw tables, the same rules as the column
functions: price parsing, host age, distance and bands, and price tiers.
"""

# Parsed nightly price of a row of listings: '$' and ',' removed, outer white
# space stripped, then a plain decimal number or null.
PRICE = (
    "CASE WHEN regexp_matches(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\\s+|\\s+$', '', 'g'), "
    "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
    "THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)

# Host start date when it is an ISO yyyy-mm-dd date, else null.
HOST_DATE = "CASE WHEN regexp_matches(host_since, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(host_since AS DATE) END"
HOST_AGE = f"CAST(2026 - year({HOST_DATE}) AS INTEGER)"
HOST_TYPE = f"CASE WHEN {HOST_AGE} >= 5 THEN '老房东' ELSE '新房东' END"

# Haversine km to the city centre (51.5080, -0.1281), radius 6371.
DISTANCE = (
    "6371.0 * 2 * asin(sqrt(pow(sin((radians(latitude) - radians(51.5080)) / 2), 2) "
    "+ cos(radians(51.5080)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(-0.1281)) / 2), 2)))"
)


def band(d: str) -> str:
    """Right-closed distance band of the expression ``d``."""
    return (f"CASE WHEN {d} > 0 AND {d} <= 2 THEN '0-2km' WHEN {d} > 2 AND {d} <= 5 THEN '2-5km' "
            f"WHEN {d} > 5 AND {d} <= 10 THEN '5-10km' WHEN {d} > 10 AND {d} <= 20 THEN '10-20km' "
            f"WHEN {d} > 20 AND {d} <= 100 THEN '20km+' END")


# Rows of listings with parsed price and the global price quartiles joined on.
PRICED_WITH_QUARTILES = f"""
p AS (SELECT *, {PRICE} AS price_num FROM listings),
qs AS (SELECT quantile_cont(price_num, 0.25) AS q1, quantile_cont(price_num, 0.5) AS q2,
              quantile_cont(price_num, 0.75) AS q3 FROM p),
t AS (SELECT p.*, CASE WHEN price_num >= q3 THEN '顶级' WHEN price_num >= q2 THEN '高级'
                       WHEN price_num >= q1 THEN '大众' ELSE '廉价' END AS tier FROM p, qs)
"""

TIER_LABELS = "(VALUES ('顶级', 1), ('高级', 2), ('大众', 3), ('廉价', 4)) AS lab(tier, tier_order)"
BAND_LABELS = ("(VALUES ('0-2km', 1), ('2-5km', 2), ('5-10km', 3), ('10-20km', 4), ('20km+', 5)) "
               "AS lab(dist_bucket, band_order)")

# DuckDB type names of integer and floating-point columns (boolean is not numeric).
NUMERIC_TYPES = ("('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'UTINYINT', 'USMALLINT', "
                 "'UINTEGER', 'UBIGINT', 'FLOAT', 'DOUBLE')")
TEXT_TYPES = "('VARCHAR')"


def _column_filter(table: str, types: str, exclude: tuple[str, ...]) -> str:
    skip = "".join(f" AND column_name <> '{c}'" for c in exclude)
    return f"FROM information_schema.columns WHERE table_name = '{table}' AND data_type IN {types}{skip}"


def columns_of(table: str, types: str, exclude: tuple[str, ...] = ()) -> str:
    """(column_name, ordinal_position) of the columns of ``table`` whose DuckDB type is in ``types``."""
    return f"SELECT column_name, ordinal_position {_column_filter(table, types, exclude)}"


def values_of(table: str) -> str:
    """Every non-null value of ``table`` as (column_name, v), the value cast to text.

    Numbers come back exactly with ``v::DOUBLE``, since DuckDB writes doubles in
    their shortest round-trip form.
    """
    return f"UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE v"


def numeric_values(table: str, exclude: tuple[str, ...] = ()) -> str:
    """(column_name, x) for every non-null value of the numeric columns of ``table``, as doubles."""
    return (f"SELECT column_name, v::DOUBLE AS x FROM ({values_of(table)}) "
            f"WHERE column_name IN (SELECT column_name {_column_filter(table, NUMERIC_TYPES, exclude)})")


def skew(x: str) -> str:
    """Sample-adjusted skewness of ``x``: null below three values, 0 for a constant column."""
    return f"CASE WHEN count({x}) < 3 THEN NULL WHEN var_pop({x}) = 0 THEN 0.0 ELSE skewness({x}) END"
