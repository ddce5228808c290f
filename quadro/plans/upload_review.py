"""What another upload of the same month would change: the roster of each losing file against the winner's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.operators.cohort import build_roster
from quadro.sources.landing import candidate_files, header_flag_columns, pick_winners
from quadro.sources.register import REGISTER_COLUMNS, with_person_key
from quadro.spec import DEFAULT_SPEC, CohortSpec

COMPARED = ["name", "agency", "grade", "role", "entry_date_text", "role_date_text"]


def compared_files(landing: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Two rows for each losing file (``loser_id``): one for its own rows, one for the winner's.

    ``file_id`` is the file to read and ``has_person_id`` whether both files have person ids; if not,
    both are matched by name."""
    candidates = candidate_files(landing, spec).withColumns(header_flag_columns())
    side = lambda won: F.struct("file_id", "has_person_id", "has_link_type", F.lit(won).alias("won"))
    winners = pick_winners(candidates).select(F.col("period").alias("won_period"), side(True).alias("winner"))
    pairs = candidates.select("period", side(False).alias("loser")).join(winners, F.col("period").eqNullSafe(F.col("won_period")))
    pairs = pairs.where("loser.file_id <> winner.file_id").select(
        "period", F.col("loser.file_id").alias("loser_id"), F.col("winner.file_id").alias("winner_id"),
        (F.col("loser.has_person_id") & F.col("winner.has_person_id")).alias("has_person_id"),
        F.explode(F.array("loser", "winner")).alias("side"),
    )
    return pairs.select("period", "loser_id", "winner_id", "has_person_id", "side.file_id", "side.has_link_type", "side.won")


def upload_differences(register: DataFrame, landing: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """People who are missing, extra or changed in a losing file, with the names of the changed columns.

    Every file is consolidated once for each key that it is matched by, however many files it is compared
    with; the two sides of a comparison then meet in one aggregation by person."""
    sides = compared_files(landing, spec)
    files = sides.select("file_id", "has_person_id", "has_link_type").distinct()
    rows = register.select(*REGISTER_COLUMNS).join(files, "file_id")
    # A file that is read by id and by name counts as two.
    rows = with_person_key(rows.withColumn("file_id", F.struct("file_id", "has_person_id")), spec)
    people = build_roster(rows, spec).select("file_id.*", "person_key", F.struct(*COMPARED).alias("row"))
    both = people.join(sides, ["file_id", "has_person_id"]).groupBy("period", "loser_id", "winner_id", "person_key").agg(
        F.max(F.when(F.col("won"), F.col("row"))).alias("ours"), F.max(F.when(~F.col("won"), F.col("row"))).alias("theirs")
    )
    changed = F.array_compact(F.array(*[F.when(~F.col(f"ours.{c}").eqNullSafe(F.col(f"theirs.{c}")), F.lit(c)) for c in COMPARED]))
    kind = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    fields = F.when(F.col("change") == "changed", changed).otherwise(F.array().cast("array<string>"))
    found = both.withColumn("change", kind).withColumn("fields", fields).where("change <> 'changed' or size(fields) > 0")
    return found.select("period", F.col("loser_id").alias("file_id"), "winner_id", "person_key", "change", "fields")
