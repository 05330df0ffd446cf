"""Headed CSV files with quoted text, embedded newlines and NA tokens.

Files are written with every text cell quoted where needed and with outer
white space kept. On reading, every column arrives as text, cells equal to one
of the NA tokens become null, and values are then cast to the declared schema,
so that a round trip keeps text byte for byte. Without a schema, the types can
be inferred from all cells (``infer_types``).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as missing (the common NA spellings of CSV tools).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_COMMON = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed UTF-8 CSV with no row index.

    Quotes are doubled, cells with commas, quotes or newlines are quoted, outer
    white space is kept, and null is an empty cell.
    """
    (df.write.mode(mode)
       .options(**_COMMON)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", "")
       .option("emptyValue", "")
       .option("lineSep", "\n")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             na_tokens=NA_TOKENS, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV file, null the NA tokens, then cast to ``schema``.

    Without a schema every column stays text. ``multi_line`` allows quoted
    newlines; such files cannot be split, so convert large ones to Parquet once.
    """
    reader = (spark.read.options(**_COMMON)
              .option("multiLine", multi_line)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields]))
    raw = reader.csv(path)
    tokens = list(na_tokens)
    cols = []
    for f in (schema.fields if schema is not None else [T.StructField(c, T.StringType()) for c in raw.columns]):
        c = F.col(f"`{f.name}`")
        text = F.when(c.isin(tokens) | c.isNull(), F.lit(None).cast("string")).otherwise(c)
        cols.append((text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)).alias(f.name))
    return raw.select(*cols)


WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(?i:inf|infinity)$"


class InferredColumn(NamedTuple):
    """What the cells of a text column are."""

    name: str
    position: int       # in the file, from 1
    kind: str           # integer, float or text
    non_null: int
    type: str           # the Spark type that holds every cell exactly


def infer_types(df: DataFrame) -> list[InferredColumn]:
    """The kind of each text column, decided by all its cells in one aggregate.

    'integer': every row holds a whole number without point or exponent. 'float':
    every value is a number otherwise, a column without values included. Else
    'text'. Whole numbers with gaps are 'float' by kind, but are held as
    ``bigint``, so that long ids stay exact; whole numbers beyond 64 bits are held as text.
    """
    v = F.col("value")
    whole = v.rlike(WHOLE_NUMBER)
    cells = df.unpivot([], df.columns, "column_name", "value")
    counts = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count(v).alias("n"), F.count_if(whole).alias("whole"),
        F.count_if(whole & v.try_cast("bigint").isNotNull()).alias("fitting"), F.count_if(v.rlike(NUMBER)).alias("numbers"))
    found = {r["column_name"]: r for r in counts.collect()}     # one row for each column

    def column(name: str, position: int) -> InferredColumn:
        r = found.get(name)
        if r is None or not r["n"]:
            return InferredColumn(name, position, "float", 0, "double")
        if r["whole"] == r["n"]:
            return InferredColumn(name, position, "integer" if r["n"] == r["rows"] else "float", r["n"],
                                  "bigint" if r["fitting"] == r["n"] else "string")
        numbers = r["numbers"] == r["n"]
        return InferredColumn(name, position, "float" if numbers else "text", r["n"], "double" if numbers else "string")

    return [column(name, k) for k, name in enumerate(df.columns, 1)]


def as_inferred(df: DataFrame, columns: list[InferredColumn]) -> DataFrame:
    """The text columns of ``df`` cast to their inferred types."""
    return df.select(*[F.col(f"`{c.name}`").cast(c.type).alias(c.name) for c in columns])
