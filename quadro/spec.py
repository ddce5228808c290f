"""Cohort configuration: the career to select and every code list and label the jobs use.

All operators take a :class:`CohortSpec`; the default describes the IT-analyst career of the
federal staff register.  Changing ``title`` is enough to build the roster of another career
(see :func:`quadro.plans.etl.multi_cohort_roster`).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Job title that marks the default cohort (IT analysts).
DEFAULT_TITLE = "ANALISTA EM TECNOL DA INFORMACAO"

# Register header names bound to our column names, in register order.
REGISTER_FIELDS = (
    ("ID_SERVIDOR_PORTAL", "person_id"),
    ("NOME", "name"),
    ("DESCRICAO_CARGO", "job_title"),
    ("COD_TIPO_VINCULO", "link_type"),
    ("CLASSE_CARGO", "class_raw"),
    ("PADRAO_CARGO", "step_raw"),
    ("SIGLA_FUNCAO", "role_code"),
    ("NIVEL_FUNCAO", "role_level"),
    ("ATIVIDADE", "activity"),
    ("ORG_EXERCICIO", "agency"),
    ("DATA_DIPLOMA_INGRESSO_SERVICOPUBLICO", "entry_date_raw"),
    ("DATA_INGRESSO_CARGOFUNCAO", "role_date_raw"),
)

# Header names that may be absent; everything else in REGISTER_FIELDS is required.
OPTIONAL_HEADERS = ("ID_SERVIDOR_PORTAL", "COD_TIPO_VINCULO")

# Register column names as stored in the register table (lower-cased headers).
REGISTER_TABLE_COLUMNS = {header: header.lower() for header, _ in REGISTER_FIELDS}

# Portuguese month names for January to December.
MONTH_NAMES = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

# Cells that pandas' CSV reader turns into missing values by default.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#N/A", "#NA",
)

# Roman numerals for steps 1 to 6.
ROMAN_STEPS = ("I", "II", "III", "IV", "V", "VI")

# Steps a career class allows; classes not listed are never flagged.
ALLOWED_STEPS = {
    "A": ("I", "II", "III", "IV", "V"),
    "B": ("I", "II", "III", "IV", "V", "VI"),
    "C": ("I", "II", "III", "IV", "V", "VI"),
    "ESPECIAL": ("I", "II", "III"),
}

# Career classes in career order; any other class sorts after them.
CLASS_ORDER = ("A", "B", "C", "ESPECIAL")

# Placeholder date texts (compared after stripping, case-sensitive).
DATE_PLACEHOLDERS = ("", "nan", "-1", "0", "SEM INFORMAÇÃO")

# Placeholder job titles of a role link (compared stripped and upper-cased).
TITLE_PLACEHOLDERS = ("", "-1", "0", "NAN")

# Placeholder agencies of a role link (compared stripped and upper-cased); '' is not one.
ROLE_AGENCY_PLACEHOLDERS = ("-1", "0", "NAN", "SEM INFORMAÇÃO")

# Role-code aliases: the register's FEX code is the FCE family.
ROLE_CODE_ALIASES = {"FEX": "FCE"}

# Text that blanks a role code or activity when it appears anywhere in it.
ROLE_TEXT_BLOCKLIST = "INFORMA"


@dataclass(frozen=True)
class Labels:
    """Display values written into the roster and reports."""

    no_role: str = "Sem Função"
    yes: str = "Sim"
    no: str = "Não"
    date_missing: str = "Não informada"
    role_date_none: str = "-"
    unknown_class: str = "Desconhecida"
    unknown_year: str = "Desconhecido"
    other_roles: str = "Outras Funções"
    other_level: str = "Outras"
    level_prefix: str = "Nível"
    month_unknown: str = "Mês Indefinido"
    period_unknown: str = "Data não identificada"
    metadata_pending: str = "Atualização Pendente"
    metadata_unknown: str = "Desconhecida"
    entries: str = "Ingressos"
    departures: str = "Desligamentos"


@dataclass(frozen=True)
class CohortSpec:
    """Everything that defines one cohort roster."""

    title: str = DEFAULT_TITLE
    member_suffix: str = "_Cadastro.csv"
    role_link_type: str = "1"
    default_link_type: str = "2"
    role_family: str = "FCE"
    role_levels: tuple[int, int] = (1, 17)
    role_code_aliases: dict = field(default_factory=lambda: dict(ROLE_CODE_ALIASES))
    role_text_blocklist: str = ROLE_TEXT_BLOCKLIST
    date_placeholders: tuple = DATE_PLACEHOLDERS
    title_placeholders: tuple = TITLE_PLACEHOLDERS
    role_agency_placeholders: tuple = ROLE_AGENCY_PLACEHOLDERS
    allowed_steps: dict = field(default_factory=lambda: dict(ALLOWED_STEPS))
    class_order: tuple = CLASS_ORDER
    missing_tokens: tuple = MISSING_TOKENS
    labels: Labels = field(default_factory=Labels)

    def for_title(self, title: str) -> "CohortSpec":
        """The same configuration for another career title."""
        return replace(self, title=title)


DEFAULT_SPEC = CohortSpec()
