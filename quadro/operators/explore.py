"""Filters, visible columns and free-text search over the enriched roster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions.text import digits_only
from quadro.operators.reports import BY
from quadro.spec import DEFAULT_SPEC, CohortSpec

# Helper columns hidden from the roster table; older layouts also hid class and year.
HIDDEN_COLUMNS = ("entry_date", "role_rank", "role_type", "role_level_label")


def filter_options(r: DataFrame, by: Sequence[str] = BY, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Filter choices per period from the unfiltered roster: agencies ascending, known classes
    ascending, all-digit years descending, and the two role-flag values."""
    lb = spec.labels
    values = r.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit("agency").alias("dimension"), F.col("agency").alias("value")),
                F.struct(F.lit("career_class").alias("dimension"), F.col("career_class").alias("value")),
                F.struct(F.lit("entry_year").alias("dimension"), F.col("entry_year").alias("value")),
            )
        ).alias("o"),
    ).select(*by, "o.dimension", "o.value")
    keep = (
        ((F.col("dimension") == "agency") & F.col("value").isNotNull())
        | ((F.col("dimension") == "career_class") & F.col("value").isNotNull() & (F.col("value") != lb.unknown_class))
        | ((F.col("dimension") == "entry_year") & digits_only("value"))
    )
    distinct = values.where(keep).distinct()
    # Years sort descending, the others ascending: order by a signed rank key.
    order = F.when(F.col("dimension") == "entry_year", F.col("value")).desc_nulls_last()
    w = Window.partitionBy(*by, "dimension").orderBy(order, F.col("value").asc())
    ranked = distinct.withColumn("position", F.row_number().over(w).cast("int"))
    flags = (
        r.groupBy(*by)
        .agg(F.lit(1).alias("_one"))
        .select(
            *by,
            F.explode(
                F.array(
                    F.struct(F.lit(1).alias("position"), F.lit(lb.yes).alias("value")),
                    F.struct(F.lit(2).alias("position"), F.lit(lb.no).alias("value")),
                )
            ).alias("o"),
        )
        .select(*by, F.lit("has_role").alias("dimension"), F.col("o.position").cast("int").alias("position"), "o.value")
    )
    return ranked.select(*by, "dimension", "position", "value").unionByName(flags)


def filter_roster(
    r: DataFrame,
    agency: str | None = None,
    has_role: str | None = None,
    career_class: str | None = None,
    entry_year: str | None = None,
) -> DataFrame:
    """Rows equal to every set parameter (unset switches a test off; null never equals)."""
    out = r
    for name, value in (("agency", agency), ("has_role", has_role), ("career_class", career_class), ("entry_year", entry_year)):
        if value is not None:
            out = out.where(F.col(name) == value)
    return out


def detail_view(r: DataFrame, hidden: Sequence[str] = HIDDEN_COLUMNS) -> DataFrame:
    """The roster table as shown: helper columns removed (absent names are ignored)."""
    return r.drop(*hidden)


def search_match(df: DataFrame, pattern: str):
    """True when any column, as text, contains a case-insensitive (Unicode) match."""
    if not pattern:
        return F.lit(True)
    texts = F.array(*[F.col(c).cast("string") for c in df.columns])
    regex = "(?iu)" + pattern
    return F.coalesce(F.exists(texts, lambda t: F.coalesce(t.rlike(regex), F.lit(False))), F.lit(False))


def search_rows(view: DataFrame, pattern: str) -> DataFrame:
    """Rows where any visible column matches ``pattern``; an empty pattern keeps all."""
    return view.where(search_match(view, pattern))


def search_counts(view: DataFrame, pattern: str, by: Sequence[str] = BY) -> DataFrame:
    """Rows kept by the search against all rows, per period."""
    return view.groupBy(*by).agg(
        F.count_if(search_match(view, pattern)).alias("shown"), F.count("*").alias("total")
    )
