"""People who left the cohort: where they went, and whether the departures sheet agrees.

Someone has left when they are on some month's roster but not on the newest one; an absence with a
return is no departure.  Only real months take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.functions.period import is_real_month
from quadro.functions.text import strip_upper
from quadro.operators.balance import departures_per_year
from quadro.operators.careers import career_title
from quadro.operators.history import period_chain
from quadro.spec import DEFAULT_SPEC, CohortSpec


def leavers(roster: DataFrame) -> DataFrame:
    """person_key and last_period of everyone who left, with the agency and grade of that period."""
    seen = roster.where(is_real_month("period"))
    newest = seen.agg(F.max("period")).scalar()
    last = F.max_by(F.struct("agency", "grade"), "period").alias("last")
    people = seen.groupBy("person_key").agg(F.max("period").alias("last_period"), last)
    return people.where(F.col("last_period") < newest).select("person_key", "last_period", "last.*")


def leaver_destinations(roster: DataFrame, rows: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Each leaver's last month anywhere in the register, and the careers they have had since they left.

    ``rows`` are the register rows of the files behind the roster, bound to their periods.  They shrink
    to the latest month of each person and career before they meet the leavers, so that neither repeated
    lines nor a name that many people share make a large group."""
    known = rows.where(F.col("person_key").isNotNull() & is_real_month("period"))
    known = known.withColumn("title", strip_upper("descricao_cargo"))
    careers = known.groupBy("person_key", career_title(F.col("title"), spec).alias("career")).agg(F.max("period").alias("latest"))
    since = F.when(F.col("latest") > F.col("last_period"), F.col("career"))
    found = leavers(roster).join(careers, "person_key").groupBy("person_key", "last_period", "agency", "grade")
    return found.agg(F.max("latest").alias("last_seen"), F.sort_array(F.collect_set(since)).alias("careers"))


def departures_check(roster: DataFrame, departures: DataFrame) -> DataFrame:
    """Per calendar year: months with a roster to compare, people who left, and the sheet's departures.

    A departure counts in the first month without the person.  ``departures`` are typed sheet rows."""
    left = leavers(roster).groupBy(F.col("last_period").alias("previous_period")).agg(F.count("*").alias("left"))
    months = period_chain(roster).where("previous_period is not null").join(left, "previous_period", "left")
    years = months.groupBy(F.substring("period", 1, 4).cast("int").alias("year")).agg(
        F.count("*").alias("months"), F.coalesce(F.sum("left"), F.lit(0)).alias("observed")
    )
    reported = departures_per_year(departures).withColumnRenamed("departures", "reported")
    return years.join(reported, "year", "left").withColumn("difference", F.col("observed") - F.col("reported"))
