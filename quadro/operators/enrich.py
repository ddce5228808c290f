"""Dashboard load: published roster rows, missing-value tokens nulled, plus career class,
entry date and year, and role classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.functions.dates import entry_date, entry_year, entry_year_lenient
from quadro.functions.grade import career_class
from quadro.functions.role import add_role_classes
from quadro.functions.text import null_if_in
from quadro.spec import DEFAULT_SPEC, CohortSpec

# Published roster column names mapped to ours.
ROSTER_FILE_COLUMNS = {
    "nome": "name",
    "orgao_de_exercicio": "agency",
    "nivel_padrao": "grade",
    "funcao": "role",
    "tem_funcao": "has_role",
    "ingresso_servico_publico": "entry_date_text",
    "ingresso_na_funcao": "role_date_text",
}

ROSTER_BASE = ["name", "agency", "grade", "role", "has_role", "entry_date_text", "role_date_text"]

ENRICHED_COLUMNS = [
    "period", *ROSTER_BASE, "career_class", "entry_date", "entry_year",
    "role_summary", "role_type", "role_level_label", "role_rank",
]


def null_tokens(df: DataFrame, columns: list[str], spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Cells that are exactly one of the missing-value tokens become null."""
    return df.withColumns({c: null_if_in(c, spec.missing_tokens) for c in columns})


def enrich_roster(roster: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Add career_class, entry_date, entry_year and the four role-class columns.

    ``roster`` has our column names; a roster without a role column gets the unknown label
    for the three role texts and -1 as rank."""
    out = roster.withColumns({"career_class": career_class("grade", spec), "entry_date": entry_date("entry_date_text")})
    out = out.withColumn("entry_year", entry_year("entry_date", spec))
    if "role" in roster.columns:
        out = add_role_classes(out, "role", spec)
    else:
        unknown = F.lit(spec.labels.unknown_class)
        out = out.withColumns(
            {"role_summary": unknown, "role_type": unknown, "role_level_label": unknown, "role_rank": F.lit(-1)}
        )
    return out


def load_enriched_roster(roster_rows: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Roster rows as the dashboard reads them: tokens nulled, renamed, enriched."""
    present = [c for c in ROSTER_FILE_COLUMNS if c in roster_rows.columns]
    rows = null_tokens(roster_rows.select("period", *present), ["period", *present], spec)
    rows = rows.withColumnsRenamed({c: ROSTER_FILE_COLUMNS[c] for c in present})
    out = enrich_roster(rows, spec)
    return out.select(*[c for c in ENRICHED_COLUMNS if c in out.columns])


def career_classes(enriched: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per distinct grade (null once) with its career class."""
    return enriched.select("grade").distinct().withColumn("career_class", career_class("grade", spec))


def entry_years(enriched: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per distinct entry-date text (null once) with parsed date and year."""
    out = enriched.select("entry_date_text").distinct().withColumn("entry_date", entry_date("entry_date_text"))
    return out.withColumn("entry_year", entry_year("entry_date", spec))


def entry_years_lenient(enriched: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per distinct entry-date text with the older, lenient year rule."""
    return enriched.select("entry_date_text").distinct().withColumn(
        "entry_year", entry_year_lenient("entry_date_text", spec)
    )


def role_classes(enriched: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per distinct role label (null once) with its classification."""
    return add_role_classes(enriched.select("role").distinct(), "role", spec)
