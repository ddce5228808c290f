"""A stored history of roster versions that grows month by month.

The table has a folder for each merged month, ``merged=YYYYMM``, with the versions that ended before
it (``state=closed``) and those that hold in it (``state=open``).  A new latest month reads only the
open versions of the month before, and closed versions are never written again.  A late or repeated
month is merged where it belongs, and then the months after it are merged anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.operators.history import ATTRIBUTES, next_versions
from quadro.sources.tables import read_or_empty

COLUMNS = ["person_key", "valid_from", "valid_to", *ATTRIBUTES]
VERSION_SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, folder, f"{VERSION_SCHEMA}, merged string, state string")


def merge_month(roster: DataFrame, folder: str, period: str) -> None:
    """Merge the rows that ``roster`` has for ``period`` into the history in ``folder``.

    ``roster`` also holds the months merged before, at least those after ``period``.
    """
    spark = roster.sparkSession
    # One value for each month merged so far.
    months = sorted({period, *(r.merged for r in _stored(spark, folder).select("merged").distinct().collect())})
    for i, month in enumerate(months):
        if month < period:
            continue
        before = f"{folder}/merged={months[i - 1]}/state=open"
        # A month without people has no open versions.
        current = read_or_empty(spark, before, VERSION_SCHEMA) if i else spark.createDataFrame([], VERSION_SCHEMA)
        versions = next_versions(current, roster.where(F.col("period") == month), month)
        versions.write.mode("overwrite").partitionBy("state").parquet(f"{folder}/merged={month}")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version in the history, closed or open."""
    stored = _stored(spark, folder)
    latest = stored.agg(F.max("merged")).scalar()
    return stored.where((F.col("state") == "closed") | (F.col("merged") == latest)).select(*COLUMNS)
