"""Snapshot period rules: period code and Portuguese label from a register member name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadro.functions.text import col, first_six_digits
from quadro.spec import DEFAULT_SPEC, MONTH_NAMES, CohortSpec


def period_of(member: str | Column) -> Column:
    """'YYYYMM' from the first six consecutive digits of the member name, or null."""
    return first_six_digits(member)


def period_label(period: str | Column, spec: CohortSpec = DEFAULT_SPEC) -> Column:
    """'<month name> de <year>'; unknown months and missing periods get their own labels."""
    p = col(period)
    months = []
    for i, name in enumerate(MONTH_NAMES, start=1):
        months += [F.lit(f"{i:02d}"), F.lit(name)]
    month = F.coalesce(F.try_element_at(F.create_map(*months), F.substring(p, 5, 2)), F.lit(spec.labels.month_unknown))
    return F.when(p.isNull(), F.lit(spec.labels.period_unknown)).otherwise(
        F.concat(month, F.lit(" de "), F.substring(p, 1, 4))
    )


def is_real_month(period: str | Column) -> Column:
    """True for 'YYYYMM' periods whose month is 01-12."""
    return F.coalesce(col(period).rlike("^[0-9]{4}(0[1-9]|1[0-2])$"), F.lit(False))
