"""Register to roster: choose one input file per period, consolidate its cohort, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.operators.cohort import PERSON, consolidate, roster_columns
from quadro.sources.landing import candidate_files, header_flag_columns, pick_winners
from quadro.sources.landing_folder import list_landing_folder, read_register_files
from quadro.sources.register import REGISTER_COLUMNS, with_person_key
from quadro.sources.metadata import write_metadata
from quadro.spec import DEFAULT_SPEC, CohortSpec

ROSTER_COLUMNS = [
    "period", "period_label", "file_id", "person_key", "name", "agency", "grade", "role", "has_role",
    "entry_date_text", "role_date_text",
]


def winning_files(landing: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Each period's winning file with its member, period, period_label and header."""
    return pick_winners(candidate_files(landing, spec))


def bind_file_rows(register: DataFrame, files: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Register rows of the given files only, with person_key, link_type, period and label.

    ``files`` has one row per chosen file (file_id, period, period_label, header).  One
    join both drops every other file's rows and binds each row to its file's header flags."""
    reg = register.select(*REGISTER_COLUMNS).join(file_table(files), "file_id", "inner")
    return with_person_key(reg, spec)


def file_table(files: DataFrame) -> DataFrame:
    """The chosen files as a small join side: file_id, period, period_label and header flags.

    It has one row per file and goes to every task.  Otherwise all rows of a file could meet in one task."""
    flags = header_flag_columns()
    return F.broadcast(files.select("file_id", "period", "period_label", *[e.alias(n) for n, e in flags.items()]))


def roster_for_files(register: DataFrame, files: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """One roster row per cohort person of each given file, tagged with its period.
    The file table serves both the register join and the period tags."""
    small = file_table(files)
    bound = with_person_key(register.select(*REGISTER_COLUMNS).join(small, "file_id", "inner"), spec)
    people = consolidate(bound, spec)
    periods = small.select("file_id", "period", "period_label")
    return people.select(*PERSON, *roster_columns(spec)).join(periods, "file_id").select(*ROSTER_COLUMNS)


def roster_from_register(register: DataFrame, landing: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """One roster row per (period, person) of each period's winning file."""
    return roster_for_files(register, winning_files(landing, spec), spec)


def multi_cohort_roster(
    register: DataFrame, landing: DataFrame, titles: list[str], spec: CohortSpec = DEFAULT_SPEC
) -> DataFrame:
    """Rosters of several careers from one scan and one aggregation, tagged with ``cohort``."""
    small = file_table(winning_files(landing, spec))
    bound = with_person_key(register.select(*REGISTER_COLUMNS).join(small, "file_id", "inner"), spec)
    people = consolidate(bound, spec, titles=list(titles))
    periods = small.select("file_id", "period", "period_label")
    return (
        people.select("cohort", *PERSON, *roster_columns(spec))
        .join(periods, "file_id")
        .select("cohort", *ROSTER_COLUMNS)
    )


def publish_roster(roster: DataFrame, files: DataFrame, roster_dir: str, metadata_dir: str) -> None:
    """Write the roster as Parquet partitioned by period, replacing only the periods present,
    then the metadata of each period of ``files`` that now has roster rows.  A period with
    an empty cohort has no rows, so nothing is written for it.

    Rows are dealt out by period before the write, large periods to several tasks, so that each period
    gets a few files of bounded size."""
    (
        roster.hint("rebalance", "period").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(roster_dir)
    )
    spark = roster.sparkSession
    published = spark.read.schema(ROSTER_SCHEMA).parquet(roster_dir).select("period").distinct()
    labels = files.select("period", "period_label").join(
        published, files["period"].eqNullSafe(published["period"]), "left_semi"
    )
    write_metadata(labels, metadata_dir)


def publish_from_folder(
    spark: SparkSession, folder: str, roster_dir: str, metadata_dir: str, spec: CohortSpec = DEFAULT_SPEC
) -> None:
    """From upload to roster: find each month's register file in a landing folder, read it out of its
    archive, and publish the roster of every month."""
    winners = winning_files(list_landing_folder(spark, folder, spec), spec)
    # One row per month, kept so that no archive is listed twice.
    chosen = winners.collect()
    files = spark.createDataFrame(chosen, winners.schema)
    publish_roster(roster_for_files(read_register_files(files, len(chosen), spec), files, spec), files, roster_dir, metadata_dir)


ROSTER_SCHEMA = (
    "period_label string, file_id bigint, person_key string, name string, agency string, grade string, "
    "role string, has_role string, entry_date_text string, role_date_text string, period string"
)


def read_roster(spark, roster_dir: str) -> DataFrame:
    """A published roster table, columns in roster order."""
    return spark.read.schema(ROSTER_SCHEMA).parquet(roster_dir).select(*ROSTER_COLUMNS)
