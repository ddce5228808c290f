"""Grade rules: career class and step normalisation, step validity and the grade label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.functions.text import capitalize, col, strip, strip_upper
from quadro.spec import DEFAULT_SPEC, ROMAN_STEPS, CohortSpec


def class_code(classe: str | Column) -> Column:
    """Stripped, upper-cased career class; '-' when missing."""
    return F.coalesce(strip_upper(classe), F.lit("-"))


def step_text(padrao: str | Column) -> Column:
    """Stripped step as written; '-' when missing."""
    return F.coalesce(strip(padrao), F.lit("-"))


def roman_step(step: str | Column) -> Column:
    """Steps 1-6 with up to two leading zeros become I-VI; others pass through."""
    step = col(step)
    romans = F.array(*[F.lit(r) for r in ROMAN_STEPS])
    digit = F.regexp_extract(step, "^0{0,2}([1-6])$", 1)
    return F.when(digit != "", F.element_at(romans, digit.cast("int"))).otherwise(step)


def step_code(padrao: str | Column) -> Column:
    """Stripped step; '-' when missing; 1-6 with up to two leading zeros become I-VI."""
    return roman_step(step_text(padrao))


def _allowed_map(spec: CohortSpec) -> Column:
    pairs = []
    for cls, steps in spec.allowed_steps.items():
        pairs += [F.lit(cls), F.array(*[F.lit(s) for s in steps])]
    return F.create_map(*pairs)


def step_valid(cls: Column, step: Column, spec: CohortSpec = DEFAULT_SPEC) -> Column:
    """False only for a known class whose step is outside its allowed list."""
    allowed = F.try_element_at(_allowed_map(spec), cls)
    return F.when(allowed.isNull(), F.lit(True)).otherwise(F.array_contains(allowed, step))


def grade_from_codes(cls: str | Column, step: str | Column, spec: CohortSpec = DEFAULT_SPEC) -> Column:
    """'<Class>-<step>' from a normalised class and step, with '(?)' after a step that the
    class does not allow.  Pass column references: each input is used several times."""
    cls, step = col(cls), col(step)
    flag = F.when(~step_valid(cls, step, spec), F.lit("(?)")).otherwise(F.lit(""))
    return F.concat(capitalize(cls), F.lit("-"), step, flag)


def add_grade(df: DataFrame, classe: str, padrao: str, out: str = "grade", spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the grade label of raw class and step columns, computing each part once."""
    staged = df.withColumns({"_cls": class_code(classe), "_step0": step_text(padrao)})
    staged = staged.withColumn("_step", roman_step("_step0"))
    return staged.withColumn(out, grade_from_codes("_cls", "_step", spec)).drop("_cls", "_step0", "_step")


def career_class(grade: str | Column, spec: CohortSpec = DEFAULT_SPEC) -> Column:
    """Text before the first '-' of a grade label, stripped and upper-cased."""
    g = col(grade)
    return F.when(g.isNull(), F.lit(spec.labels.unknown_class)).otherwise(
        strip_upper(F.substring_index(g, "-", 1))
    )


def class_order(cls: str | Column, spec: CohortSpec = DEFAULT_SPEC) -> Column:
    """1.. for the classes in career order, one more for any other class."""
    order = F.array(*[F.lit(c) for c in spec.class_order])
    pos = F.array_position(order, col(cls)).cast("int")
    return F.when(pos > 0, pos).otherwise(F.lit(len(spec.class_order) + 1))
