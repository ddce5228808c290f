"""The FCE pay scale: typed amounts per (category, level), attached to roster roles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions.text import col, strip, strip_upper
from quadro.spec import DEFAULT_SPEC, CohortSpec

# Amounts such as 'R$ 16.765,90' and factors such as '4,79'.
AMOUNT = r"^R\$\s*([0-9]{1,3}(\.[0-9]{3})*|[0-9]+)(,[0-9]{1,2})?$"
FACTOR = r"^[0-9]+(,[0-9]{1,2})?$"


def brazilian_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """'R$ 1.234,56' or '1,25' to a decimal: currency sign and thousands dots dropped,
    decimal comma turned into a point."""
    digits = F.regexp_replace(F.regexp_replace(strip(c), r"^R\$\s*", ""), r"\.", "")
    return F.regexp_replace(digits, ",", ".").try_cast(f"decimal({precision},{scale})")


def scan_pay_scale(spark: SparkSession, path: str) -> DataFrame:
    """The pay scale from its tab-separated text (UTF-8, with a line of headings).

    One row per line: role (the first cell as it is), category and level of 'FCE c ll', amount and
    unit_factor.  A cell of another form gives null and its line stays; repeated lines stay too."""
    columns = "role string, valor string, cce_unitario string"
    text = spark.read.schema(columns).option("sep", "\t").option("header", "true").option("quote", "").option("nullValue", "\0").csv(path)
    number = lambda group: F.nullif(F.regexp_extract("role", "^FCE ([0-9]+) ([0-9]+)$", group), F.lit("")).try_cast("int")
    return text.select(
        "role", number(1).alias("category"), number(2).alias("level"),
        F.when(F.col("valor").rlike(AMOUNT), brazilian_decimal("valor", 12, 2)).alias("amount"),
        F.when(F.col("cce_unitario").rlike(FACTOR), brazilian_decimal("cce_unitario", 6, 2)).alias("unit_factor"),
    )


def typed_pay_scale(rows: DataFrame) -> DataFrame:
    """category, level, amount decimal(12,2), unit_factor decimal(6,2) from the raw table."""
    parts = F.regexp_extract(strip_upper("cargo_funcao"), r"^FCE\s+([0-9]+)\s+([0-9]+)$", 0)
    return rows.where(parts != "").select(
        F.regexp_extract(strip_upper("cargo_funcao"), r"^FCE\s+([0-9]+)\s+([0-9]+)$", 1).cast("int").alias("category"),
        F.regexp_extract(strip_upper("cargo_funcao"), r"^FCE\s+([0-9]+)\s+([0-9]+)$", 2).cast("int").alias("level"),
        brazilian_decimal("valor", 12, 2).alias("amount"),
        brazilian_decimal("cce_unitario", 6, 2).alias("unit_factor"),
    )


ROLE_SCALE_KEY = r"^FCE ([0-9])\.([0-9]{2})( |$)"


def role_scale_key(role: str | Column) -> tuple[Column, Column]:
    """(category, level) of a role label 'FCE c.ll ...'; nulls for other roles."""
    s = strip_upper(col(role))
    cat = F.nullif(F.regexp_extract(s, ROLE_SCALE_KEY, 1), F.lit(""))
    lvl = F.nullif(F.regexp_extract(s, ROLE_SCALE_KEY, 2), F.lit(""))
    return cat.cast("int"), lvl.cast("int")


def attach_pay(df: DataFrame, scale: DataFrame, role: str = "role") -> DataFrame:
    """Add category, level, amount and unit_factor to each row by its role label.

    A scale that repeats a category and level counts once for it, with the least pay."""
    cat, lvl = role_scale_key(role)
    keyed = df.withColumns({"category": cat, "level": lvl})
    once = scale.groupBy("category", "level").agg(F.min(F.struct("amount", "unit_factor")).alias("pay"))
    return keyed.join(once.select("category", "level", "pay.*"), ["category", "level"], "left")


def pay_scale_join(roles: DataFrame, scale: DataFrame) -> DataFrame:
    """One row per distinct role with its scale key and pay (nulls when unpriced)."""
    out = attach_pay(roles.select("role").distinct(), scale)
    return out.select("role", "category", "level", "amount", "unit_factor")


def role_cost_by_agency(
    enriched: DataFrame, scale: DataFrame, by=("period",), spec: CohortSpec = DEFAULT_SPEC
) -> DataFrame:
    """Monthly FCE pay of role holders per agency: holders, priced holders and their pay."""
    holders = enriched.where((F.col("has_role") == spec.labels.yes) & F.col("agency").isNotNull())
    priced = attach_pay(holders.select(*by, "agency", "role"), scale)
    return priced.groupBy(*by, "agency").agg(
        F.count("*").alias("holders"),
        F.count("amount").alias("priced"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(16,2)").alias("monthly_amount"),
    )
