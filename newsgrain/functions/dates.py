"""Column expressions for publication dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsgrain.schemas import DATE_FORMAT

ISO_DAY_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Parse a plain ISO day (exactly ten characters, dddd-dd-dd) or give null.

    Anything else is null rather than an error: other layouts, surrounding
    white space, a trailing time, day 00 or an impossible day such as
    2021-02-30. The length test also rules out a trailing line break, which
    a regular expression's end anchor would let through.
    """
    s = _col(c)
    well_formed = (F.length(s) == 10) & s.rlike(ISO_DAY_PATTERN)
    return F.when(well_formed, F.try_to_date(s, fmt))


def in_years(c: str | Column, first: int, last: int) -> Column:
    """Inclusive year window written as a date range, so it can reach a scan."""
    d = _col(c)
    return d.between(F.lit(f"{first:04d}-01-01").cast("date"), F.lit(f"{last:04d}-12-31").cast("date"))
