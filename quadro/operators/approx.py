"""Approximate aggregates for large registers: distinct persons and tenure quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.functions.text import strip_upper

# The sketch has 2^14 registers, and keeps small groups exactly.
SKETCH_BITS = 14
# Percentile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_persons(rows: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Per period and agency (stripped, upper-cased; null is a group): distinct person ids
    and exact row count.

    Sketches merge before the shuffle, so a huge agency costs one sketch per task."""
    persons = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id_servidor_portal", F.lit(SKETCH_BITS))), F.lit(0))
    keyed = rows.withColumn("agency", strip_upper("org_exercicio"))
    return keyed.groupBy(*by, "agency").agg(persons.cast("double").alias("persons"), F.count("*").alias("rows"))


def approx_tenure_quantiles(
    enriched: DataFrame, as_of: str, by: Sequence[str] = ("period",), quantiles=(0.25, 0.5, 0.75)
) -> DataFrame:
    """Per period and career class: rows with a parsed entry date and the approximate
    quartiles of days since entry."""
    rows = enriched.where(F.col("entry_date").isNotNull()).withColumn(
        "tenure", F.datediff(F.to_date(F.lit(as_of)), F.col("entry_date"))
    )
    q = F.percentile_approx("tenure", list(quantiles), QUANTILE_ACCURACY)
    out = rows.groupBy(*by, "career_class").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select(
        *by, "career_class", "n",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["q25", "q50", "q75"][: len(quantiles)])],
    )
