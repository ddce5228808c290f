"""Changes between consecutive snapshot periods and the versioned history of each person.

Only real months (MM 01-12) take part.  The previous period of p is the nearest earlier such
period that has roster rows.  The chain of periods is one row per month, so ordering it is a
small window; every person-level step is an equi-join or an aggregation on
(period, person_key), which is unique in a roster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions.period import is_real_month
from quadro.spec import DEFAULT_SPEC, CohortSpec

ATTRIBUTES = ["name", "agency", "grade", "role", "has_role"]


def period_chain(roster: DataFrame) -> DataFrame:
    """period, previous_period and 1-based position of every real-month period with rows."""
    periods = roster.where(is_real_month("period")).groupBy("period").agg(F.lit(1).alias("_one"))
    w = Window.orderBy("period")
    return periods.select(
        "period", F.lag("period").over(w).alias("previous_period"), F.row_number().over(w).alias("position")
    )


def with_previous(roster: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of each period joined to the same person's row in the previous period."""
    chain = period_chain(roster).where(F.col("previous_period").isNotNull())
    current = roster.select("period", "person_key", *cols).join(chain.select("period", "previous_period"), "period")
    previous = roster.select(
        F.col("period").alias("previous_period"), "person_key", *[F.col(c).alias(f"previous_{c}") for c in cols]
    )
    return current.join(previous, ["previous_period", "person_key"])


def joiners_and_leavers(roster: DataFrame) -> DataFrame:
    """Per period with a previous period: persons joining, leaving and staying."""
    chain = period_chain(roster)
    links = chain.where(F.col("previous_period").isNotNull())
    rows = roster.where(is_real_month("period")).select("period", "person_key")
    here = rows.select("period", "person_key", F.lit(1).alias("_cur"), F.lit(0).alias("_prev"))
    before = rows.join(links.select(F.col("previous_period").alias("period"), F.col("period").alias("_next")), "period")
    before = before.select(F.col("_next").alias("period"), "person_key", F.lit(0).alias("_cur"), F.lit(1).alias("_prev"))
    tagged = here.unionByName(before).groupBy("period", "person_key").agg(
        F.max("_cur").alias("_cur"), F.max("_prev").alias("_prev")
    )
    counts = tagged.groupBy("period").agg(
        F.count_if((F.col("_cur") == 1) & (F.col("_prev") == 0)).alias("joiners"),
        F.count_if((F.col("_cur") == 0) & (F.col("_prev") == 1)).alias("leavers"),
        F.count_if((F.col("_cur") == 1) & (F.col("_prev") == 1)).alias("stayers"),
    )
    return links.select("period", "previous_period").join(counts, "period", "left").select(
        "period", "previous_period",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("joiners", "leavers", "stayers")],
    )


def role_changes(roster: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Persons whose role label differs from the previous period's."""
    none = spec.labels.no_role
    pairs = with_previous(roster, ["role"]).where(~F.col("role").eqNullSafe(F.col("previous_role")))
    change = (
        F.when(F.col("previous_role") == none, "gained").when(F.col("role") == none, "lost").otherwise("changed")
    )
    return pairs.select("period", "person_key", "previous_role", "role", change.alias("change"))


def grade_progression(roster: DataFrame) -> DataFrame:
    """Persons whose grade label differs from the previous period's."""
    pairs = with_previous(roster, ["grade"]).where(~F.col("grade").eqNullSafe(F.col("previous_grade")))
    return pairs.select("period", "person_key", "previous_grade", "grade")


def agency_transfers(roster: DataFrame) -> DataFrame:
    """Moves between agencies (neither null nor ''), counted per (period, from, to)."""
    pairs = with_previous(roster, ["agency"])
    known = (F.col("agency") != "") & (F.col("previous_agency") != "")
    moves = pairs.where(known & (F.col("agency") != F.col("previous_agency")))
    return moves.groupBy(
        "period", F.col("previous_agency").alias("from_agency"), F.col("agency").alias("to_agency")
    ).agg(F.count("*").alias("n"))


def _same(a: str, b: str):
    return F.col(a).eqNullSafe(F.col(b))


def versions(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Collapse (period, person_key, attributes) rows into versions: maximal runs over
    consecutive chain positions with equal attributes (nulls equal).  ``positions`` has
    the period and position of each month in the chain.

    A window per person orders at most one row per period, so no partition grows with the
    data beyond the number of snapshots."""
    positioned = rows.join(positions, "period")
    w = Window.partitionBy("person_key").orderBy("position")
    prev = {c: F.lag(c).over(w) for c in ["position", *ATTRIBUTES]}
    staged = positioned.withColumns({f"_p_{c}": e for c, e in prev.items()})
    continues = (F.col("_p_position") == F.col("position") - 1)
    for c in ATTRIBUTES:
        continues = continues & _same(c, f"_p_{c}")
    staged = staged.withColumn("_start", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
    staged = staged.withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min(F.struct("position", "period", *ATTRIBUTES))
    last = F.max(F.struct("position", "period"))
    out = staged.groupBy("person_key", "_version").agg(first.alias("f"), last.alias("l"))
    return out.select(
        "person_key",
        F.col("f.period").alias("valid_from"),
        F.col("l.period").alias("valid_to"),
        *[F.col(f"f.{c}").alias(c) for c in ATTRIBUTES],
    )


def person_history(roster: DataFrame) -> DataFrame:
    """Versioned history of each person's roster attributes over all real-month periods."""
    rows = roster.where(is_real_month("period")).select("period", "person_key", *ATTRIBUTES)
    return versions(rows, period_chain(roster).select("period", "position"))


def next_versions(current: DataFrame, month: DataFrame, period: str) -> DataFrame:
    """Versions after one more month, with their ``state``.

    ``current`` has the versions that hold in the month before, ``month`` the roster rows of the new
    one, ``period``.  A version goes on (open) while its person's attributes stay the same, and else
    ends (closed); a changed or new person starts one."""
    old = current.select("person_key", F.struct("valid_from", "valid_to", *ATTRIBUTES).alias("old"))
    new = month.select("person_key", F.struct(*ATTRIBUTES).alias("new"))
    same = F.col("old").isNotNull() & F.col("new").isNotNull()
    for c in ATTRIBUTES:
        same = same & _same(f"old.{c}", f"new.{c}")

    def version(real: Column, state: str, start: Column, end: Column, side: str) -> Column:
        attributes = [F.col(f"{side}.{c}").alias(c) for c in ATTRIBUTES]
        return F.struct(real.alias("real"), F.lit(state).alias("state"), start.alias("valid_from"), end.alias("valid_to"), *attributes)

    ended = version(F.col("old").isNotNull() & ~same, "closed", F.col("old.valid_from"), F.col("old.valid_to"), "old")
    start = F.when(same, F.col("old.valid_from")).otherwise(F.lit(period))
    held = version(F.col("new").isNotNull(), "open", start, F.lit(period), "new")
    both = old.join(new, "person_key", "full")
    return both.select("person_key", F.inline(F.array(ended, held))).where("real").drop("real")


def agency_headcount_trend(roster: DataFrame) -> DataFrame:
    """Cohort headcount per agency (neither null nor '') in each real-month period, with the
    previous period's headcount of the same agency (0 when it had none) and the change.

    An agency that lost all its people since the previous period has a row with headcount 0.
    Counts are one aggregation per (period, agency); each count is then also dealt to the next
    period, and the two meet in a second aggregation of those few rows."""
    chain = period_chain(roster)
    known = roster.where(is_real_month("period") & F.col("agency").isNotNull() & (F.col("agency") != ""))
    counts = known.groupBy("period", "agency").agg(F.count("*").alias("n"))
    after = chain.where("previous_period is not null").select(F.col("previous_period").alias("period"), F.col("period").alias("next"))
    now = counts.select("period", "agency", F.col("n").alias("headcount"), F.lit(0).alias("before"))
    then = counts.join(after, "period").select(F.col("next").alias("period"), "agency", F.lit(0).alias("headcount"), F.col("n").alias("before"))
    both = now.unionByName(then).groupBy("period", "agency").agg(F.sum("headcount").alias("headcount"), F.sum("before").alias("before"))
    both = both.join(chain.select("period", "previous_period"), "period")
    previous = F.when(F.col("previous_period").isNotNull(), F.col("before"))
    return both.select("period", "agency", "headcount", previous.alias("previous_headcount"), (F.col("headcount") - previous).alias("change"))
