"""Date rules for public-service entry texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadro.functions.text import col
from quadro.spec import DEFAULT_SPEC, CohortSpec

DAY_FIRST = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def entry_date(text: str | Column) -> Column:
    """Day/month/year text to a date; null unless the whole text is a real d/m/yyyy date."""
    t = col(text)
    return F.when(t.rlike(DAY_FIRST), F.try_to_timestamp(t, F.lit("d/M/yyyy")).cast("date"))


def entry_year(date: str | Column, spec: CohortSpec = DEFAULT_SPEC) -> Column:
    """Four-digit year of a parsed date, or the unknown-year label."""
    return F.coalesce(F.lpad(F.year(col(date)).cast("string"), 4, "0"), F.lit(spec.labels.unknown_year))


def entry_year_lenient(text: str | Column, spec: CohortSpec = DEFAULT_SPEC) -> Column:
    """Last four characters of any text containing '/', else the unknown-year label."""
    t = col(text)
    return F.when(t.contains("/"), F.substring(t, -4, 4)).otherwise(F.lit(spec.labels.unknown_year))


def days_between(start: Column, end: Column) -> Column:
    return F.datediff(end, start)
