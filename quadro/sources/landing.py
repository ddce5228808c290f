"""Landing-folder listing: register member of each file, its period, the winning file per
period, and how each file's header binds to the register fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions.period import period_label, period_of
from quadro.functions.text import strip_upper
from quadro.spec import DEFAULT_SPEC, OPTIONAL_HEADERS, REGISTER_FIELDS, CohortSpec


def member_of(spec: CohortSpec = DEFAULT_SPEC) -> Column:
    """Register member of a landing file: the first archive member with the member suffix,
    or the base name of a loose CSV with that suffix; null otherwise."""
    suffix = spec.member_suffix
    first_zip_member = F.get(F.filter("members", lambda m: m.endswith(suffix)), 0)
    base_name = F.substring_index(F.col("path"), "/", -1)
    return (
        F.when(F.col("file_kind") == "zip", first_zip_member)
        .when((F.col("file_kind") == "csv") & base_name.endswith(suffix), base_name)
    )


def candidate_files(landing: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Landing files that hold a register member, with member, period and period label."""
    return (
        landing.withColumn("member", member_of(spec))
        .where(F.col("member").isNotNull())
        .withColumn("period", period_of("member"))
        .withColumn("period_label", period_label("period", spec))
    )


def snapshot_period(landing: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """file_id, member, period, period_label of every candidate file."""
    return candidate_files(landing, spec).select("file_id", "member", "period", "period_label")


def pick_winners(candidates: DataFrame) -> DataFrame:
    """The winning candidate of each period (null is one period): an archive if any, then
    the smallest path.  The listing holds one row per uploaded file, so this window runs over
    a small table; all candidate columns are kept."""
    rank = Window.partitionBy("period").orderBy(
        F.when(F.col("file_kind") == "zip", 0).otherwise(1), F.col("path")
    )
    return candidates.withColumn("_rank", F.row_number().over(rank)).where("_rank = 1").drop("_rank")


def select_snapshot_input(landing: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """One winning file per period: period, file_id, path, file_kind, member."""
    return pick_winners(candidate_files(landing, spec)).select("period", "file_id", "path", "file_kind", "member")


def _header_has(name: str) -> Column:
    return F.coalesce(F.exists("header", lambda h: strip_upper(h) == name), F.lit(False))


def header_flag_columns() -> dict:
    """Whether a file's header carries the optional person-id and link-type columns.  A file
    whose header is unknown (null) is taken to carry both, as its rows are keyed by id."""
    known = F.col("header").isNotNull()
    return {
        "has_person_id": F.when(known, _header_has("ID_SERVIDOR_PORTAL")).otherwise(F.lit(True)),
        "has_link_type": F.when(known, _header_has("COD_TIPO_VINCULO")).otherwise(F.lit(True)),
    }


def header_flags(landing: DataFrame) -> DataFrame:
    """Per landing file with a header: file_id, has_person_id, has_link_type."""
    flags = header_flag_columns()
    return landing.where(F.col("header").isNotNull()).select("file_id", *[e.alias(n) for n, e in flags.items()])


def normalize_headers(landing: DataFrame) -> DataFrame:
    """How each header binds to the twelve register fields: optional columns present,
    required names missing (ascending) and the count of names outside the twelve."""
    known = [h for h, _ in REGISTER_FIELDS]
    required = sorted(h for h in known if h not in OPTIONAL_HEADERS)
    names = F.transform("header", strip_upper)
    missing = F.array_sort(F.filter(F.array(*[F.lit(r) for r in required]), lambda r: ~F.array_contains(names, r)))
    ignored = F.size(F.filter(names, lambda n: ~n.isin(known)))
    return landing.where(F.col("header").isNotNull()).select(
        "file_id",
        _header_has("ID_SERVIDOR_PORTAL").alias("has_person_id"),
        _header_has("COD_TIPO_VINCULO").alias("has_link_type"),
        missing.alias("missing_required"),
        ignored.cast("int").alias("ignored"),
    )
