"""Entry and departure balance: entries per entry year against departures per year.

Departures carry no agency, class or period, so the balance is taken over the unfiltered
roster of each period.  The departures summary has one row per calendar year; it is attached
to every period as a scalar subquery (one small array computed once and shipped with the
plan), so no join or cross product is needed to give each period the same departures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.functions.text import digits_only
from quadro.operators.reports import BY, round1
from quadro.spec import DEFAULT_SPEC, CohortSpec


def scan_departures(rows: DataFrame) -> DataFrame:
    """Year rows of the departures sheet: blank and footer rows dropped, year and count typed."""
    return rows.where(digits_only("ano")).select(
        "line_no",
        F.col("ano").try_cast("int").alias("year"),
        F.col("quantidade_de_desligamentos").try_cast("bigint").alias("departures"),
    )


def departures_per_year(departures: DataFrame) -> DataFrame:
    """Departures summed per year (a year listed twice counts once, with the sum)."""
    return departures.groupBy("year").agg(F.sum("departures").cast("bigint").alias("departures"))


def yearly_balance(
    r: DataFrame, departures: DataFrame, since: int = 2010, by: Sequence[str] = BY
) -> DataFrame:
    """Per period, one row per year from ``since`` with entries in that period or departures:
    entries and departures, 0 for a missing side.  Empty when there are no departures."""
    entries = (
        r.where(digits_only("entry_year"))
        .groupBy(*by, F.col("entry_year").cast("int").alias("year"))
        .agg(F.count("*").alias("entries"))
        .withColumn("departures", F.lit(None).cast("bigint"))
    )
    per_year = departures_per_year(departures).where(F.col("year").isNotNull())
    deps_list = per_year.agg(F.collect_list(F.struct("year", "departures")).alias("d")).scalar()
    periods = r.groupBy(*by).agg(F.lit(1).alias("_one"))
    grid = periods.select(*by, F.explode(deps_list).alias("d")).select(
        *by,
        F.col("d.year").alias("year"),
        F.lit(None).cast("bigint").alias("entries"),
        F.col("d.departures").alias("departures"),
    )
    both = entries.unionByName(grid).where(F.col("year") >= since)
    has_departures = F.size(deps_list) > 0
    out = both.groupBy(*by, "year").agg(
        F.coalesce(F.sum("entries"), F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce(F.sum("departures"), F.lit(0)).cast("bigint").alias("departures"),
    )
    return out.where(has_departures)


def net_balance(balance: DataFrame) -> DataFrame:
    """Entries minus departures for each year alone, and whether it was a gain (zero is)."""
    net = F.col("entries") - F.col("departures")
    return balance.withColumns({"net": net, "is_gain": net >= 0})


def attrition_totals(balance: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Period totals and departures / entries x 100 to one decimal (0 without entries)."""
    agg = balance.groupBy(*by).agg(
        F.sum("entries").cast("bigint").alias("entries"), F.sum("departures").cast("bigint").alias("departures")
    )
    rate = round1(F.try_divide(F.col("departures").cast("double"), F.col("entries").cast("double")) * 100)
    return agg.withColumns(
        {"net": F.col("entries") - F.col("departures"), "attrition_pct": F.coalesce(rate, F.lit(0.0))}
    )


def balance_long(balance: DataFrame, by: Sequence[str] = BY, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Wide to long: one row per year and movement (entries, departures)."""
    lb = spec.labels
    return balance.select(*by, "year", "entries", "departures").unpivot(
        [*by, "year"], ["entries", "departures"], "movement", "n"
    ).withColumn("movement", F.when(F.col("movement") == "entries", lb.entries).otherwise(lb.departures))
