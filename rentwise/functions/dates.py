"""Host start-date features."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentwise.functions._util import as_col

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Scrape date the tenure is measured to, and the year host age counts from.
SCRAPE_DATE = "2025-09-14"
AGE_REFERENCE_YEAR = 2026

# Host type labels: veteran host (age of five years or more) and new host.
VETERAN_HOST = "老房东"
NEW_HOST = "新房东"


def parse_iso_date(c: str | Column) -> Column:
    """Read ``yyyy-mm-dd`` text as a date; anything else, and null, gives null."""
    s = as_col(c)
    return F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def host_tenure_days(c: str | Column, reference: str = SCRAPE_DATE) -> Column:
    """Days from the host start date to ``reference``; negative for later dates."""
    _dt.date.fromisoformat(reference)
    return F.datediff(F.lit(reference).cast("date"), parse_iso_date(c))


def host_age_years(c: str | Column, reference_year: int = AGE_REFERENCE_YEAR) -> Column:
    """Calendar-year age: ``reference_year`` minus the year of the start date."""
    return (F.lit(int(reference_year)) - F.year(parse_iso_date(c))).cast("int")


def host_type(age: str | Column, veteran_years: int = 5,
              veteran: str = VETERAN_HOST, new: str = NEW_HOST) -> Column:
    """Veteran label when the age reaches ``veteran_years``, else new; null age is new."""
    return F.when(as_col(age) >= veteran_years, F.lit(veteran)).otherwise(F.lit(new))
