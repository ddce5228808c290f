"""How careers move: steps up the grade ladder, time in a commissioned role, attrition, and careers compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.functions.dates import entry_date, entry_year
from quadro.functions.period import is_real_month
from quadro.functions.role import add_role_classes, add_role_label
from quadro.functions.text import strip_upper
from quadro.operators.history import period_chain, with_previous
from quadro.spec import DEFAULT_SPEC, CohortSpec

# Stands for an unknown job title in the register.
NO_INFORMATION = "SEM INFORMAÇÃO"


def grade_ladder(spec: CohortSpec = DEFAULT_SPEC) -> list[str]:
    """Grade labels in career order, from A-I to Especial-III."""
    return [f"{name.capitalize()}-{step}" for name in spec.class_order for step in spec.allowed_steps[name]]


def class_progression_rate(roster: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Per period with a previous one: people on both rosters, those who moved up one grade within
    their class or into the next class, and their share.  Any other change counts as none."""
    ladder = grade_ladder(spec)
    following = F.create_map(*[F.lit(g) for pair in zip(ladder, ladder[1:]) for g in pair])
    moved = F.try_element_at(following, F.col("previous_grade")) == F.col("grade")
    same_class = F.substring_index("grade", "-", 1) == F.substring_index("previous_grade", "-", 1)
    counts = with_previous(roster, ["grade"]).groupBy("period").agg(
        F.count("*").alias("stayers"),
        F.count_if(moved & same_class).alias("progressions"),
        F.count_if(moved & ~same_class).alias("promotions"),
    )
    links = period_chain(roster).where("previous_period is not null").select("period", "previous_period")
    rates = links.join(counts, "period", "left").fillna(0, ["stayers", "progressions", "promotions"])
    share = (F.col("progressions") + F.col("promotions")) / F.col("stayers") * 100
    return rates.withColumn("pct", F.when(F.col("stayers") > 0, share).otherwise(0.0))


def role_tenure(roster: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Per month and role level: role holders, those with a known start by the month's last day, and
    the mean and median of the days that these have held their role."""
    holders = roster.where(is_real_month("period") & (F.col("has_role") == spec.labels.yes))
    month = F.try_to_timestamp(F.concat("period", F.lit("01")), F.lit("yyyyMMdd")).cast("date")
    days = F.datediff(F.last_day(month), entry_date("role_date_text"))
    held = add_role_classes(holders.withColumn("days", days), "role", spec).withColumn("days", F.when(F.col("days") >= 0, F.col("days")))
    return held.groupBy("period", "role_type", "role_level_label").agg(
        F.count("*").alias("holders"), F.count("days").alias("dated"),
        F.avg("days").alias("mean_days"), F.median("days").alias("median_days"),
    )


def attrition_by_entry_year(roster: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Per public-service entry year: people on any month's roster, those still on the newest one, and
    the share that left.  The entry year is that of a person's latest roster row."""
    seen = roster.where(is_real_month("period"))
    newest = seen.agg(F.max("period")).scalar()
    people = seen.groupBy("person_key").agg(F.max_by("entry_date_text", "period").alias("entry"), F.max("period").alias("last"))
    people = people.withColumn("entry_date", entry_date("entry")).withColumn("entry_year", entry_year("entry_date", spec))
    counts = people.groupBy("entry_year").agg(F.count("*").alias("members"), F.count_if(F.col("last") == newest).alias("active"))
    counts = counts.withColumn("departed", F.col("members") - F.col("active"))
    return counts.withColumn("attrition_pct", F.col("departed") / F.col("members") * 100)


def progression_calendar(
    roster: DataFrame, months: int = 18, months_with_role: int = 12, spec: CohortSpec = DEFAULT_SPEC
) -> DataFrame:
    """When each person on the newest month's roster may move up the grade ladder.

    ``since`` is the first month with the present grade after the last month with another one;
    months without a ladder grade are passed over.  ``since_known`` is false where no earlier month
    shows another grade, as the present one may then be older than the data."""
    ladder = grade_ladder(spec)
    following = F.create_map(*[F.lit(g) for pair in zip(ladder, ladder[1:]) for g in pair])
    seen = roster.where(is_real_month("period"))
    newest = seen.agg(F.max("period")).scalar()
    # One short list a person: a roster has one row for each month.
    held = F.collect_list(F.when(F.col("grade").isin(ladder), F.struct("period", "grade"))).alias("held")
    now = F.max_by(F.struct("grade", "has_role"), "period").alias("now")
    people = seen.groupBy("person_key").agg(F.max("period").alias("last"), now, held).where(F.col("last") == newest)
    people = people.select("person_key", "now.*", "held").withColumn("next_grade", F.try_element_at(following, "grade"))
    people = people.where("next_grade is not null").withColumn("other", F.expr("array_max(filter(held, h -> h.grade <> grade).period)"))
    people = people.withColumn("since", F.expr("array_min(filter(held, h -> h.grade = grade and h.period > coalesce(other, '')).period)"))
    wait = F.when(F.col("has_role") == spec.labels.yes, months_with_role).otherwise(months).alias("required_months")
    people = people.select("person_key", "grade", "next_grade", "since", F.col("other").isNotNull().alias("since_known"), wait)
    start = F.to_date(F.concat("since", F.lit("01")), "yyyyMMdd")
    return people.withColumn("eligible_from", F.date_format(F.add_months(start, F.col("required_months")), "yyyyMM"))


def career_title(title: Column, spec: CohortSpec = DEFAULT_SPEC) -> Column:
    """The career that a register row shows: its job title (stripped, in capitals) on a link that is
    not a role link; null for none."""
    on_role_link = F.coalesce(F.col("link_type") == spec.role_link_type, F.lit(False))
    return F.when(~title.isin(*spec.title_placeholders, NO_INFORMATION) & ~on_role_link, title)


def career_comparison(rows: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """People and role holders of every career, per period, from register rows bound to their files.

    A career is a job title on a link that is not a role link.  Someone holds a role when a role link
    with a role label names another title.  People with several careers count in each."""
    rows = rows.where("person_key is not null").withColumn("title", strip_upper("descricao_cargo"))
    rows = add_role_label(rows, "sigla_funcao", "nivel_funcao", "atividade", "label", spec)
    title, on_role_link = F.col("title"), F.coalesce(F.col("link_type") == spec.role_link_type, F.lit(False))
    role = F.when(~title.isin(*spec.title_placeholders) & on_role_link & F.col("label").isNotNull(), title)
    people = rows.select("period", "person_key", career_title(title, spec).alias("career"), role.alias("role")).groupBy("period", "person_key").agg(
        F.collect_set("career").alias("careers"), F.min("role").alias("least"), F.max("role").alias("most")
    )
    each = people.select("period", F.explode("careers").alias("career"), "least", "most")
    # Some role title differs from the career unless the least and the greatest both equal it.
    other = (F.col("least") != F.col("career")) | (F.col("most") != F.col("career"))
    counts = each.groupBy("period", "career").agg(F.count("*").alias("persons"), F.count_if(other).alias("with_role"))
    return counts.withColumn("pct", F.col("with_role") / F.col("persons") * 100)
