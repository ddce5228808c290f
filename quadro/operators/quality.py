"""Register validation: rows that cannot take part in consolidation or repeat an earlier
line, per-file quality counts, and namesakes that a name-keyed consolidation would merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.functions.text import quote, strip, strip_upper
from quadro.operators.cohort import is_cohort_row
from quadro.operators.reports import BY, pct
from quadro.sources.register import bind_register
from quadro.spec import DEFAULT_SPEC, CohortSpec


def no_title(spec: CohortSpec = DEFAULT_SPEC):
    """Job title null or, stripped and upper-cased, a placeholder."""
    placeholders = "|".join(quote(t) for t in spec.title_placeholders)
    return F.coalesce(strip_upper("descricao_cargo").rlike(rf"\A(?:{placeholders})\z"), F.lit(True))


def _content(register: DataFrame):
    """128 bits that stand for all of a line's fields.  Hashes skip nulls, so which fields are null
    is hashed as well."""
    names = [c for c in register.columns if c not in ("file_id", "line_no") and not c.startswith("_")]
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in names])
    return F.struct(F.xxhash64(nulls, *names).alias("a"), F.xxhash64(*names[::-1], nulls).alias("b"))


def with_repeat_flag(register: DataFrame, *columns) -> DataFrame:
    """file_id, line_no and ``columns`` of each register row, plus ``_repeated``: an earlier line of
    the file has the same content.

    Only hashes of the lines are shuffled, and contents that a file has once drop out of the join's small side."""
    rows = register.select("file_id", "line_no", *columns, _content(register).alias("_content"))
    groups = rows.groupBy("file_id", "_content").agg(F.min("line_no").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    joined = rows.join(groups, ["file_id", "_content"], "left")
    return joined.withColumn("_repeated", F.coalesce(F.col("line_no") > F.col("_first"), F.lit(False))).drop("_content", "_first")


def repeated_lines(register: DataFrame) -> DataFrame:
    """(file_id, line_no) of every line equal, in every column but line_no (nulls equal), to an
    earlier line of the same file."""
    return with_repeat_flag(register).where("_repeated").select("file_id", "line_no")


def split_register(register: DataFrame, landing: DataFrame, clean: str, quarantine: str, spec: CohortSpec = DEFAULT_SPEC) -> None:
    """Write the register's rows to two tables: those that consolidation can use, and all others with a column
    ``reasons`` ('null_key', 'repeated_line', 'no_title').

    The quarantine is written first, from one pass over the lines' hashes; the clean register is what it lacks.
    Lines that share their file and number are copies, and all of them stay together."""
    bound = bind_register(register, landing, spec, all_columns=True).drop("link_type").withColumnRenamed("person_key", "_key")
    flagged = with_repeat_flag(bound, F.col("_key").isNull().alias("_no_key"), no_title(spec).alias("_no_title"))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_no_key"), F.lit("null_key")),
            F.when(F.col("_repeated"), F.lit("repeated_line")),
            F.when(F.col("_no_title"), F.lit("no_title")),
        )
    )
    lines = ["file_id", "line_no"]
    spark, faulty = register.sparkSession, flagged.select(*lines, reasons.alias("reasons")).where(F.size("reasons") > 0)
    register.join(faulty.groupBy(*lines).agg(F.first("reasons").alias("reasons")), lines).write.parquet(quarantine)
    register.join(spark.read.parquet(quarantine).select(*lines).distinct(), lines, "left_anti").write.parquet(clean)


def reasons(quarantine: DataFrame) -> DataFrame:
    """One row per (file_id, line_no, reason) of a quarantine."""
    return quarantine.select("file_id", "line_no", F.explode("reasons").alias("reason"))


def register_quality_profile(bound: DataFrame, register: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Per file: rows, null keys, repeated lines, missing titles, cohort rows and persons."""
    cohort = is_cohort_row(spec)
    per_file = bound.groupBy("file_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("person_key").isNull()).alias("null_key"),
        F.count_if(no_title(spec)).alias("no_title"),
        F.count_if(cohort).alias("cohort_rows"),
        F.count_distinct(F.when(cohort, F.col("person_key"))).alias("cohort_persons"),
    )
    repeats = repeated_lines(register).groupBy("file_id").agg(F.count("*").alias("repeated_line"))
    out = per_file.join(repeats, "file_id", "left")
    return out.select(
        "file_id", "rows", "null_key", F.coalesce("repeated_line", F.lit(0)).alias("repeated_line"),
        "no_title", "cohort_rows", "cohort_persons",
    )


def namesake_keys(register: DataFrame) -> DataFrame:
    """Per file, stripped names shared by two or more distinct person ids."""
    rows = register.where(F.col("id_servidor_portal").isNotNull()).select(
        "file_id", strip("nome").alias("name"), "id_servidor_portal"
    ).where(F.col("name").isNotNull())
    out = rows.groupBy("file_id", "name").agg(
        F.count_distinct("id_servidor_portal").alias("ids"), F.count("*").alias("rows")
    )
    return out.where(F.col("ids") >= 2)


def flagged(spec: CohortSpec = DEFAULT_SPEC):
    return F.coalesce(F.col("grade").endswith("(?)"), F.lit(False))


def grade_validation_report(roster: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per period and agency (null is its own group): rows, rows with a flagged grade, share."""
    out = roster.groupBy(*by, "agency").agg(F.count("*").alias("total"), F.count_if(flagged()).alias("flagged"))
    return out.withColumn("pct_flagged", pct(F.col("flagged"), F.col("total")))


def headcount_trend(roster: DataFrame, by: Sequence[str] = BY, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Per period: headcount, role holders, agencies (not null or '') and flagged grades."""
    agency = F.when(F.col("agency") != "", F.col("agency"))
    return roster.groupBy(*by).agg(
        F.count("*").alias("headcount"),
        F.count_if(F.col("has_role") == spec.labels.yes).alias("with_role"),
        F.count_distinct(agency).alias("agencies"),
        F.count_if(flagged()).alias("flagged_grades"),
    )
