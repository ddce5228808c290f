"""The register as the jobs see it: raw text fields plus the person key and link type that
depend on each file's header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.functions.text import strip
from quadro.sources.landing import header_flags
from quadro.spec import DEFAULT_SPEC, CohortSpec

# Register columns the consolidation reads (the register may carry more).
REGISTER_COLUMNS = (
    "file_id", "line_no", "id_servidor_portal", "nome", "descricao_cargo", "cod_tipo_vinculo",
    "classe_cargo", "padrao_cargo", "sigla_funcao", "nivel_funcao", "atividade", "org_exercicio",
    "data_ingresso_cargofuncao", "data_diploma_ingresso_servicopublico",
)


def bind_register(
    register: DataFrame, landing: DataFrame, spec: CohortSpec = DEFAULT_SPEC, all_columns: bool = False
) -> DataFrame:
    """Register rows with ``person_key`` and ``link_type``.

    person_key is the person id when the file's header has ID_SERVIDOR_PORTAL, else the name;
    link_type is the stripped link code, or the default code for every row of a file whose
    header lacks COD_TIPO_VINCULO.  The per-file flags come from the landing listing (one row
    per file), small enough for a join that leaves the register where it is.
    Only the columns the consolidation reads are kept unless ``all_columns``.
    """
    flags = header_flags(landing)
    rows = register if all_columns else register.select(*REGISTER_COLUMNS)
    return with_person_key(rows.join(flags, "file_id", "left"), spec)


def with_person_key(reg: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Add person_key and link_type from the ``has_person_id`` / ``has_link_type`` file flags
    (unknown files are taken to have both columns), then drop the flags."""
    has_id = F.coalesce(F.col("has_person_id"), F.lit(True))
    has_link = F.coalesce(F.col("has_link_type"), F.lit(True))
    return reg.withColumns(
        {
            "person_key": F.when(has_id, F.col("id_servidor_portal")).otherwise(F.col("nome")),
            "link_type": F.when(has_link, strip("cod_tipo_vinculo")).otherwise(F.lit(spec.default_link_type)),
        }
    ).drop("has_person_id", "has_link_type")
