"""Nightly price parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentwise.functions._util import as_col, strip_outer_space

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. Exponents, 'nan', 'inf' and suffixes such as '12d' do not match.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_price(c: str | Column) -> Column:
    """Parse price text such as ``$1,250.00`` into a double.

    Every ``$`` and ``,`` is removed and outer white space is stripped; what is
    left must be a plain decimal number, otherwise the result is null (empty
    text, ``nan``, ``None``, ``£5``, ``12d`` and null all give null).
    """
    cleaned = strip_outer_space(F.translate(as_col(c), "$,", ""))
    return F.when(cleaned.rlike(PLAIN_DECIMAL), cleaned.try_cast("double"))
