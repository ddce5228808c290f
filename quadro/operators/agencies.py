"""Agencies and the cohort: how well each is staffed with it, and who serves away from their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.functions.role import role_rank
from quadro.functions.text import strip_upper
from quadro.spec import DEFAULT_SPEC, CohortSpec

# The lowest role level for which the career's rules allow a secondment.
SECONDMENT_LEVEL = 13


def is_agency(c: str, spec: CohortSpec = DEFAULT_SPEC) -> Column:
    """The stripped, upper-cased text names an agency: it is neither empty nor a placeholder."""
    return F.coalesce(~F.col(c).isin("", *spec.role_agency_placeholders), F.lit(False))


def agency_coverage(rows: DataFrame, roster: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Per period and agency: everyone who works there, the cohort's members among them, and their share.

    ``rows`` are all register rows of the files behind ``roster``, bound to their periods.  Both sides
    are counted by agency first, so that only counts meet."""
    people = rows.where("person_key is not null").select("period", strip_upper("org_exercicio").alias("agency"), "person_key")
    staff = people.where(is_agency("agency", spec)).distinct().groupBy("period", "agency").agg(F.count("*").alias("staff"))
    members = roster.where(is_agency("agency", spec)).groupBy("period", "agency").agg(F.count("*").alias("members"))
    both = staff.withColumn("members", F.lit(0)).unionByName(members.withColumn("staff", F.lit(0)))
    counts = both.groupBy("period", "agency").agg(F.sum("staff").alias("staff"), F.sum("members").alias("members"))
    return counts.withColumn("pct", F.col("members") / F.col("staff") * 100)


def secondment_audit(people: DataFrame, least: int = SECONDMENT_LEVEL, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Members whose role is in another agency than their own, and whether its level allows that.

    ``people`` are consolidated persons (``base`` and ``first_role``) with their period.  CCE roles have
    the same levels as the FCE family; a role without a level doesn't meet the minimum."""
    moved = people.select(
        "period", "person_key", F.col("base.agency").alias("from_agency"),
        F.col("first_role.role_agency").alias("to_agency"), F.col("first_role.role").alias("role"),
    )
    moved = moved.where(is_agency("from_agency", spec) & is_agency("to_agency", spec) & (F.col("from_agency") != F.col("to_agency")))
    rank = role_rank(F.regexp_replace("role", r"(?U)\ACCE\b", spec.role_family), spec)
    moved = moved.withColumn("rank", rank).withColumn("level", F.when(F.col("rank") > 0, F.col("rank"))).drop("rank")
    return moved.withColumn("meets_minimum", F.coalesce(F.col("level") >= least, F.lit(False)))
