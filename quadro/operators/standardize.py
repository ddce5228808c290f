"""Whole-table column standardisation of register rows (no shuffle: pure projections)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.functions.grade import add_grade, class_code, step_code, step_valid
from quadro.functions.role import clean_date, clean_role_agency, clean_role_level, clean_role_text, add_role_label
from quadro.spec import DEFAULT_SPEC, CohortSpec


def clean_sentinels(register: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Placeholder values blanked field by field, each with its own rule."""
    return register.select(
        "file_id",
        "line_no",
        clean_date("data_diploma_ingresso_servicopublico", spec).alias("entry_date"),
        clean_date("data_ingresso_cargofuncao", spec).alias("role_date"),
        clean_role_text("sigla_funcao", spec).alias("role_code"),
        clean_role_level("nivel_funcao").alias("role_level"),
        clean_role_text("atividade", spec).alias("activity"),
        clean_role_agency("org_exercicio", spec).alias("role_agency"),
    )


def grade_labels(register: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Grade label of every register row."""
    return add_grade(register.select("file_id", "line_no", "classe_cargo", "padrao_cargo"), "classe_cargo", "padrao_cargo", "grade", spec).select("file_id", "line_no", "grade")


def validate_grade(register: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Normalised class and step of every row and whether the class allows the step."""
    staged = register.select(
        "file_id", "line_no", class_code("classe_cargo").alias("career_class"), step_code("padrao_cargo").alias("step")
    )
    return staged.withColumn("grade_valid", step_valid(F.col("career_class"), F.col("step"), spec))


def role_labels(register: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Commissioned-role label of every register row (null when nothing is left)."""
    rows = register.select("file_id", "line_no", "sigla_funcao", "nivel_funcao", "atividade")
    return add_role_label(rows, "sigla_funcao", "nivel_funcao", "atividade", "role", spec).select("file_id", "line_no", "role")
