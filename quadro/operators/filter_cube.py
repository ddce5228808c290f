"""Headline figures for every choice of the dashboard's filters, computed in one pass.

Filters are unset or equal to one of their options.  Grouping sets count each roster row under every setting
that it meets, so a filtered dashboard looks figures up instead of reading the roster again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.functions.text import digits_only
from quadro.operators.reports import BY, pct
from quadro.spec import DEFAULT_SPEC, CohortSpec

FILTERS = ("agency", "has_role", "career_class", "entry_year")


def kpis_by_filter(r: DataFrame, by: Sequence[str] = BY, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per period and setting that a row of the enriched roster ``r`` meets: the four filters
    (null: unset), total, with_role, pct, agencies and modal_year.

    Rows whose value is no option of a filter, such as an unknown class, count only where it is unset.
    Rows are first counted by their own values, and each setting then by year and by agency, so that no
    group gathers roster rows."""
    lb = spec.labels
    option = {
        "agency": F.col("agency").isNotNull(),
        "has_role": F.col("has_role").isin(lb.yes, lb.no),
        "career_class": F.col("career_class").isNotNull() & (F.col("career_class") != lb.unknown_class),
        "entry_year": digits_only("entry_year"),
    }
    cells = r.groupBy(*by, *FILTERS).agg(F.count("*").alias("n"))
    facts = F.array(
        F.struct(F.lit("year").alias("kind"), F.col("entry_year").alias("value")),
        F.struct(F.lit("agency").alias("kind"), F.col("agency").alias("value")),
    )
    chosen = {f"_{name}": F.when(is_option, F.col(name)) for name, is_option in option.items()}
    rows = cells.withColumns({**chosen, "_holders": F.when(F.col("has_role") == lb.yes, F.col("n")).otherwise(0)})
    rows = rows.select(*by, *chosen, "n", "_holders", F.inline(facts))

    fixed = [*by, "kind", "value"]
    settings = [[F.col(c) for c in [*fixed, *some]] for size in range(len(FILTERS) + 1) for some in combinations(chosen, size)]
    unset = {name: F.grouping(f"_{name}").alias(f"_no_{name}") for name in FILTERS}
    counts = rows.groupingSets(settings, *fixed, *chosen).agg(F.sum("n").alias("n"), F.sum("_holders").alias("holders"), *unset.values())
    for name in FILTERS:
        # A filter that is set has a value; other rows were no option.
        counts = counts.where((F.col(f"_no_{name}") == 1) | F.col(f"_{name}").isNotNull())

    year, agency = F.col("kind") == "year", F.col("kind") == "agency"
    modal = F.min(F.when(year & F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value"))))
    out = counts.groupBy(*by, *chosen).agg(
        F.sum(F.when(year, F.col("n"))).alias("total"), F.sum(F.when(year, F.col("holders"))).alias("with_role"),
        F.count(F.when(agency, F.col("value"))).alias("agencies"), F.coalesce(modal["value"], F.lit("-")).alias("modal_year"),
    )
    share = F.coalesce(pct(F.col("with_role"), F.col("total")), F.lit(0.0)).alias("pct")
    return out.select(*by, *(F.col(f"_{name}").alias(name) for name in FILTERS), "total", "with_role", share, "agencies", "modal_year")


def look_up_kpis(table: DataFrame, **filters: str | None) -> DataFrame:
    """The figures of each period for one choice of filters, from the table of ``kpis_by_filter``."""
    for name in FILTERS:
        table = table.where(F.col(name).eqNullSafe(F.lit(filters.get(name))))
    return table.drop(*FILTERS)
