"""Dashboard reports over an enriched roster: headline figures, breakdowns, shares, top-k.

Every report takes ``by`` (default ``["period"]``) so that several monthly snapshots are
reported side by side and never summed together.  Each report is one partial/final
aggregation keyed by ``by`` plus its own keys; shares and ranks are windows over the already
aggregated rows (one row per period and key value), never over roster rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions.grade import class_order
from quadro.spec import DEFAULT_SPEC, CohortSpec

BY = ("period",)


def round1(c: Column) -> Column:
    """Round to one decimal, half to even."""
    return F.bround(c, 1)


def pct(part: Column, whole: Column) -> Column:
    """part / whole * 100 rounded to one decimal; null when whole is 0 or null."""
    return round1(F.try_divide(part.cast("double"), whole.cast("double")) * 100)


def _yes(spec: CohortSpec) -> Column:
    return F.col("has_role") == spec.labels.yes


def headcount_kpis(r: DataFrame, by: Sequence[str] = BY, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Headcount, role holders and their percentage (0 when empty)."""
    agg = r.groupBy(*by).agg(F.count("*").alias("total"), F.count_if(_yes(spec)).alias("with_role"))
    return agg.withColumn("pct", F.coalesce(pct(F.col("with_role"), F.col("total")), F.lit(0.0)))


def distinct_agencies(r: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Number of distinct non-null agency values."""
    return r.groupBy(*by).agg(F.count_distinct("agency").alias("agencies"))


def modal_entry_year(r: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Most frequent entry year; ties to the smallest value; '-' when no row has a year."""
    counts = r.groupBy(*by, "entry_year").count()
    best = F.min(F.when(F.col("entry_year").isNotNull(), F.struct((-F.col("count")).alias("neg"), "entry_year")))
    return counts.groupBy(*by).agg(F.coalesce(best["entry_year"], F.lit("-")).alias("entry_year"))


def mean_tenure(r: DataFrame, as_of: str, by: Sequence[str] = BY) -> DataFrame:
    """Mean whole days since entry / 365.25 over parsed dates, one decimal; null when none."""
    years = F.datediff(F.to_date(F.lit(as_of)), F.col("entry_date")) / 365.25
    return r.groupBy(*by).agg(round1(F.avg(years)).alias("mean_years"), F.count("entry_date").alias("n"))


def grade_by_role(r: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Rows per grade label and role flag (both non-null)."""
    rows = r.where(F.col("grade").isNotNull() & F.col("has_role").isNotNull())
    return rows.groupBy(*by, "grade", "has_role").agg(F.count("*").alias("n"))


def grade_by_role_pct(r: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """grade_by_role plus each flag's share within its grade."""
    g = grade_by_role(r, by)
    return g.withColumn("pct", pct(F.col("n"), F.sum("n").over(Window.partitionBy(*by, "grade"))))


def entries_by_year(r: DataFrame, by: Sequence[str] = BY, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows per known entry year (gaps are not filled)."""
    rows = r.where(F.col("entry_year").isNotNull() & (F.col("entry_year") != spec.labels.unknown_year))
    return rows.groupBy(*by, "entry_year").agg(F.count("*").alias("n"))


def _known_class(spec: CohortSpec) -> Column:
    return F.col("career_class").isNotNull() & (F.col("career_class") != spec.labels.unknown_class)


def class_by_role(r: DataFrame, by: Sequence[str] = BY, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows per known career class and role flag, with the class's career order."""
    rows = r.where(_known_class(spec) & F.col("has_role").isNotNull())
    out = rows.groupBy(*by, "career_class", "has_role").agg(F.count("*").alias("n"))
    return out.withColumn("class_order", class_order("career_class", spec))


def class_by_role_wide(r: DataFrame, by: Sequence[str] = BY, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Class by role-flag matrix: one count column per flag value, 0 for empty cells."""
    long = class_by_role(r, by, spec)
    lb = spec.labels
    return long.groupBy(*by, "career_class").agg(
        F.coalesce(F.sum(F.when(F.col("has_role") == lb.yes, F.col("n"))), F.lit(0)).cast("long").alias("n_sim"),
        F.coalesce(F.sum(F.when(F.col("has_role") == lb.no, F.col("n"))), F.lit(0)).cast("long").alias("n_nao"),
    )


def class_share(r: DataFrame, by: Sequence[str] = BY, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows and share per known career class, with career order."""
    rows = r.where(_known_class(spec))
    out = rows.groupBy(*by, "career_class").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy())
    return out.withColumns({"pct": pct(F.col("n"), total), "class_order": class_order("career_class", spec)})


def role_type_share(r: DataFrame, by: Sequence[str] = BY, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Among role holders, rows and share per role type."""
    out = r.where(_yes(spec)).groupBy(*by, "role_type").agg(F.count("*").alias("n"))
    return out.withColumn("pct", pct(F.col("n"), F.sum("n").over(Window.partitionBy(*by))))


def role_level_histogram(r: DataFrame, by: Sequence[str] = BY, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Holders of family roles per level, with the numeric level."""
    rows = r.where(F.col("role_type") == spec.role_family)
    return rows.groupBy(*by, "role_level_label").agg(F.max("role_rank").alias("role_rank"), F.count("*").alias("n"))


def mean_level_by_class(r: DataFrame, by: Sequence[str] = BY, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean family-role level (one decimal) and holders per known career class."""
    rows = r.where((F.col("role_type") == spec.role_family) & _known_class(spec))
    return rows.groupBy(*by, "career_class").agg(
        round1(F.avg("role_rank")).alias("mean_level"), F.count("*").alias("n")
    )


def _rank_within(df: DataFrame, by: Sequence[str], order: list[Column], name: str) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_agencies(r: DataFrame, k: int = 20, by: Sequence[str] = BY) -> DataFrame:
    """The k agencies with most rows; ties by agency ascending."""
    counts = r.where(F.col("agency").isNotNull()).groupBy(*by, "agency").agg(F.count("*").alias("n"))
    ranked = _rank_within(counts, by, [F.desc("n"), F.asc("agency")], "agency_rank")
    return ranked.where(F.col("agency_rank") <= k)


def top_agencies_by_role(
    r: DataFrame, k: int = 10, by: Sequence[str] = BY, exclude_blank: bool = False
) -> DataFrame:
    """The k largest agencies, each split by role flag, with the agency's rank and total.

    Counts are taken once per (period, agency, flag).  The agency total is a window sum over
    those aggregated rows, and a dense rank on (total desc, agency) numbers agencies without
    a second aggregation or join."""
    agency_ok = F.col("agency").isNotNull()
    if exclude_blank:
        agency_ok = agency_ok & (F.col("agency") != "")
    counts = r.where(agency_ok).groupBy(*by, "agency", "has_role").agg(F.count("*").alias("n"))
    counts = counts.withColumn("total", F.sum("n").over(Window.partitionBy(*by, "agency")))
    rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc("total"), F.asc("agency")))
    return (
        counts.withColumn("agency_rank", rank.cast("int"))
        .where((F.col("agency_rank") <= k) & F.col("has_role").isNotNull())
        .select(*by, "agency", "has_role", "n", "agency_rank", "total")
    )


def role_rate_by_agency(
    r: DataFrame, min_n: int = 3, k: int = 15, by: Sequence[str] = BY, spec: CohortSpec = DEFAULT_SPEC
) -> DataFrame:
    """Agencies with the highest rounded share of role holders among those with at least
    ``min_n`` rows; ties by agency ascending."""
    agg = r.where(F.col("agency").isNotNull()).groupBy(*by, "agency").agg(
        F.count("*").alias("total"), F.count_if(_yes(spec)).alias("with_role")
    )
    agg = agg.withColumn("pct", pct(F.col("with_role"), F.col("total"))).where(F.col("total") >= min_n)
    ranked = _rank_within(agg, by, [F.desc("pct"), F.asc("agency")], "rate_rank")
    return ranked.where(F.col("rate_rank") <= k)


def dashboard_report(r: DataFrame, movements: DataFrame, k: int = 10, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """All dashboard counts of every period in one table: report, item, split and n.

    ``movements`` are the entries and departures per year (period, year, movement, n)."""
    kpis = headcount_kpis(r, spec=spec).unpivot(["period"], ["total", "with_role"], "item", "n")
    parts = [
        ("headcount_kpis", kpis, "item", None),
        ("distinct_agencies", distinct_agencies(r).withColumnRenamed("agencies", "n"), None, None),
        ("top_agencies_by_role", top_agencies_by_role(r, k), "agency", "has_role"),
        ("grade_by_role", grade_by_role(r), "grade", "has_role"),
        ("class_by_role", class_by_role(r, spec=spec), "career_class", "has_role"),
        ("entries_by_year", entries_by_year(r, spec=spec), "entry_year", None),
        ("role_type_share", role_type_share(r, spec=spec), "role_type", None),
        ("role_level_histogram", role_level_histogram(r, spec=spec), "role_level_label", None),
        ("balance_long", movements, "year", "movement"),
    ]
    text = lambda name: F.col(name).cast("string") if name else F.lit("")
    tables = [t.select("period", F.lit(report).alias("report"), text(item).alias("item"), text(split).alias("split"), "n") for report, t, item, split in parts]
    return reduce(DataFrame.unionByName, tables)
