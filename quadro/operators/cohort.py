"""Cohort selection and record consolidation: from register rows to one roster row per
(file, person).

A person is ``(file_id, person_key)``.  The base record is the person's first cohort row in
file order; the role is the first role-link row (outside the cohort title) that yields a
non-empty role label.  "First" is the smallest ``line_no``.

:func:`consolidate` does the whole consolidation with a single aggregation keyed by person:
rows that can be neither a base row nor a labelled role row are dropped before the shuffle,
and ``min(struct(line_no, ...))`` is combined map-side, so a person with a huge number of
rows (or a hot namesake key) leaves at most one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.functions.grade import add_grade
from quadro.functions.role import add_role_label, clean_date, clean_role_agency, role_text_present
from quadro.functions.text import quote, strip, strip_upper
from quadro.spec import DEFAULT_SPEC, CohortSpec

PERSON = ["file_id", "person_key"]


def _title(spec: CohortSpec, title: Column | None) -> Column:
    return F.lit(spec.title) if title is None else title


def is_cohort_row(spec: CohortSpec = DEFAULT_SPEC, title: Column | None = None) -> Column:
    """Job title, upper-cased, contains the cohort title (accents count, null never matches).
    ``title`` may be a column, so one pass can test several careers."""
    return F.coalesce(F.upper(F.col("descricao_cargo")).contains(_title(spec, title)), F.lit(False))


def is_role_candidate(spec: CohortSpec = DEFAULT_SPEC, title: Column | None = None, job: Column | None = None) -> Column:
    """A role link (link type exactly the role code) whose real title is outside the cohort.
    ``job`` is the stripped, upper-cased title when already computed."""
    job = strip_upper("descricao_cargo") if job is None else job
    if title is None:
        placeholders = "|".join(quote(t) for t in spec.title_placeholders)
        outside = ~job.rlike(rf"\A(?:{placeholders})\z|{quote(spec.title)}")
    else:
        outside = ~job.isin(list(spec.title_placeholders)) & ~job.contains(title)
    return F.coalesce((F.col("link_type") == spec.role_link_type) & outside, F.lit(False))


def cohort_filter(register: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Register rows whose job title names the cohort career."""
    return register.where(is_cohort_row(spec)).select("file_id", "line_no", "descricao_cargo")


def cohort_keys(bound: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct persons with at least one cohort row."""
    return bound.where(F.col("person_key").isNotNull() & is_cohort_row(spec)).select(*PERSON).distinct()


def cohort_records(bound: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Every register row of every cohort person (left semi-join on the person)."""
    rows = bound.where(F.col("person_key").isNotNull())
    return rows.join(cohort_keys(bound, spec), PERSON, "left_semi").select("file_id", "line_no", "person_key")


def role_candidates(bound: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows of cohort persons that may carry a commissioned role."""
    rows = bound.where(F.col("person_key").isNotNull() & is_role_candidate(spec))
    return rows.join(cohort_keys(bound, spec), PERSON, "left_semi").select("file_id", "line_no", "person_key")


def base_fields(rows: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the base-record fields of a row: _name, _agency, grade, _entry."""
    staged = rows.withColumns(
        {
            "_name": strip("nome"),
            "_agency": F.coalesce(strip_upper("org_exercicio"), F.lit("NAN")),
            "_entry": F.coalesce(
                clean_date("data_diploma_ingresso_servicopublico", spec), F.lit(spec.labels.date_missing)
            ),
        }
    )
    return add_grade(staged, "classe_cargo", "padrao_cargo", "_grade", spec)


def role_fields(rows: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the role fields of a row: _role (label or null), _role_agency, _role_date."""
    staged = rows.withColumns(
        {
            "_role_agency": clean_role_agency("org_exercicio", spec),
            "_role_date": F.coalesce(clean_date("data_ingresso_cargofuncao", spec), F.lit(spec.labels.date_missing)),
        }
    )
    return add_role_label(staged, "sigla_funcao", "nivel_funcao", "atividade", "_role", spec)


def _base() -> Column:
    return F.struct(
        F.col("line_no"),
        F.col("_name").alias("name"),
        F.col("_agency").alias("agency"),
        F.col("_grade").alias("grade"),
        F.col("_entry").alias("entry_date_text"),
    )


def _role() -> Column:
    return F.struct(
        F.col("line_no"),
        F.col("_role").alias("role"),
        F.col("_role_agency").alias("role_agency"),
        F.col("_role_date").alias("role_date_text"),
    )


def consolidate(bound: DataFrame, spec: CohortSpec = DEFAULT_SPEC, titles: list[str] | None = None) -> DataFrame:
    """One row per cohort person with struct columns ``base`` and ``first_role`` (null when the
    person has no labelled role candidate).

    With ``titles``, every row is tagged with each career it can serve (``cohort`` column)
    and all careers are consolidated by the same single aggregation."""
    rows = bound.where(F.col("person_key").isNotNull())
    keys = list(PERSON)
    title = None
    labelled = role_text_present("sigla_funcao", spec) | role_text_present("atividade", spec)
    if titles is not None:
        rows = rows.withColumns({"_job": strip_upper("descricao_cargo"), "_labelled": labelled})
        serves = F.filter(
            F.array(*[F.lit(t) for t in titles]),
            lambda t: is_cohort_row(spec, t) | (is_role_candidate(spec, t, F.col("_job")) & F.col("_labelled")),
        )
        rows = rows.withColumn("cohort", F.explode(serves))
        title = F.col("cohort")
        keys = ["cohort", *PERSON]
        is_role = is_role_candidate(spec, title, F.col("_job")) & F.col("_labelled")
    else:
        is_role = is_role_candidate(spec) & labelled
    # Only cheap tests before the shuffle; labels and base fields are built on the kept rows.
    rows = rows.withColumns({"_is_base": is_cohort_row(spec, title), "_is_role": is_role})
    rows = rows.where(F.col("_is_base") | F.col("_is_role"))
    rows = base_fields(role_fields(rows, spec), spec)
    return (
        rows.groupBy(*keys)
        .agg(
            F.min(F.when(F.col("_is_base"), _base())).alias("base"),
            F.min(F.when(F.col("_is_role"), _role())).alias("first_role"),
        )
        .where(F.col("base").isNotNull())
    )


def base_record(bound: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Each cohort person's first cohort row: name, agency, grade and entry-date text."""
    rows = base_fields(bound.where(F.col("person_key").isNotNull() & is_cohort_row(spec)), spec)
    return (
        rows.groupBy(*PERSON)
        .agg(F.min(_base()).alias("b"))
        .select(*PERSON, "b.line_no", "b.name", "b.agency", "b.grade", "b.entry_date_text")
    )


def first_role(bound: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Each cohort person's first role candidate with a non-empty label."""
    return consolidate(bound, spec).where(F.col("first_role").isNotNull()).select(
        *PERSON, "first_role.line_no", "first_role.role", "first_role.role_agency", "first_role.role_date_text"
    )


def roster_columns(spec: CohortSpec = DEFAULT_SPEC) -> list[Column]:
    """Roster columns from the ``base`` and ``first_role`` structs of :func:`consolidate`."""
    lb = spec.labels
    has = F.col("first_role").isNotNull()
    agency = F.when(has & F.col("first_role.role_agency").isNotNull(), F.col("first_role.role_agency")).otherwise(
        F.col("base.agency")
    )
    return [
        F.col("base.name").alias("name"),
        agency.alias("agency"),
        F.col("base.grade").alias("grade"),
        F.when(has, F.col("first_role.role")).otherwise(F.lit(lb.no_role)).alias("role"),
        F.when(has, F.lit(lb.yes)).otherwise(F.lit(lb.no)).alias("has_role"),
        F.col("base.entry_date_text").alias("entry_date_text"),
        F.when(has, F.col("first_role.role_date_text")).otherwise(F.lit(lb.role_date_none)).alias("role_date_text"),
    ]


def build_roster(bound: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """One roster row per cohort person and file."""
    return consolidate(bound, spec).select(*PERSON, *roster_columns(spec))
