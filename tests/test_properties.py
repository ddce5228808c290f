"""Laws that hold on the whole tables: keys, sums, shares, history merges, approximations
and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quadro.functions.text import strip_upper
from quadro.operators import approx, history, reports
from quadro.plans import etl, history_table, jobs
from quadro.sources.tables import read_table
from tests.conftest import rows_of_spark, sf_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def roster(spark):
    d = sf_dir(SF)
    return etl.roster_from_register(read_table(spark, d, "register_rows"), read_table(spark, d, "landing_files")).persist()


def test_one_row_per_period_and_person(roster):
    assert roster.groupBy("period", "person_key").count().where("count > 1").count() == 0
    assert roster.where(F.col("person_key").isNull()).count() == 0
    bad = roster.where((F.col("has_role") == "Sim") != (F.col("role") != "Sem Função"))
    assert bad.count() == 0


def test_same_result_after_repartitioning(spark, roster):
    d = sf_dir(SF)
    shuffled = read_table(spark, d, "register_rows").repartition(13, "line_no")
    again = etl.roster_from_register(shuffled, read_table(spark, d, "landing_files"))
    assert rows_of_spark(again) == rows_of_spark(roster)


def test_breakdowns_sum_to_headcount(spark):
    d = sf_dir(SF)
    kpis = {r["period"]: r["total"] for r in jobs.headcount_kpis(spark, d).collect()}
    by_flag = jobs.class_by_role_wide(spark, d).groupBy("period").agg(F.sum(F.col("n_sim") + F.col("n_nao")).alias("n"))
    for r in by_flag.collect():
        assert r["n"] <= kpis[r["period"]]
    shares = jobs.class_share(spark, d).groupBy("period").agg(F.sum("pct").alias("s")).collect()
    for r in shares:
        assert abs(r["s"] - 100) < 0.5
    flagship = jobs.flagship_top_agencies(spark, d)
    sums = flagship.groupBy("period", "agency").agg(F.sum("n").alias("n"), F.max("total").alias("t"))
    assert sums.where("n <> t").count() == 0


def test_history_merged_month_by_month_equals_one_pass(spark, roster, tmp_path):
    published = roster.where(F.col("period").isin("202401", "202402", "202403", "202404", "202405"))
    one_pass, folder = history.person_history(published), str(tmp_path / "history")
    assert history_table.read_history(spark, folder).count() == 0
    for p in ["202401", "202403", "202404", "202402", "202405"]:
        history_table.merge_month(published, folder, p)
    assert rows_of_spark(history_table.read_history(spark, folder)) == rows_of_spark(one_pass)
    closed = {f: f.stat().st_mtime_ns for f in (tmp_path / "history").glob("merged=20240[1-4]/state=*/part-*")}
    for p in ["202405", "202403"]:
        history_table.merge_month(published, folder, p)
        assert rows_of_spark(history_table.read_history(spark, folder)) == rows_of_spark(one_pass)
        if p == "202405":
            assert closed == {f: f.stat().st_mtime_ns for f in closed}
    overlaps = one_pass.alias("a").join(one_pass.alias("b"), "person_key").where(
        (F.col("a.valid_from") < F.col("b.valid_from")) & (F.col("a.valid_to") >= F.col("b.valid_from"))
    )
    assert overlaps.count() == 0


def test_joiners_and_leavers_laws(roster):
    counts = {r["period"]: r["count"] for r in roster.groupBy("period").count().collect()}
    for r in history.joiners_and_leavers(roster).collect():
        assert r["stayers"] + r["joiners"] == counts[r["period"]]
        assert r["stayers"] + r["leavers"] == counts[r["previous_period"]]


def test_approx_distinct_within_five_percent(spark):
    d = sf_dir(SF)
    rows = etl.bind_file_rows(read_table(spark, d, "register_rows"), etl.winning_files(read_table(spark, d, "landing_files")))
    est = approx.approx_distinct_persons(rows)
    exact = rows.withColumn("agency", strip_upper("org_exercicio")).groupBy("period", "agency").agg(
        F.count_distinct("id_servidor_portal").alias("exact")
    )
    joined = est.join(exact, [est["period"].eqNullSafe(exact["period"]), est["agency"].eqNullSafe(exact["agency"])])
    for r in joined.select("persons", "exact").collect():
        assert abs(r["persons"] - r["exact"]) <= 0.05 * r["exact"]


def test_tenure_quantiles_within_rank_error(spark):
    d = sf_dir(SF)
    enriched = jobs.load_enriched_roster(spark, d)
    got = approx.approx_tenure_quantiles(enriched, jobs.AS_OF).collect()
    tenures = enriched.where(F.col("entry_date").isNotNull()).select(
        "period", "career_class", F.datediff(F.to_date(F.lit(jobs.AS_OF)), "entry_date").alias("t")
    )
    groups = {}
    for r in tenures.collect():
        groups.setdefault((r["period"], r["career_class"]), []).append(r["t"])
    for r in got:
        values = sorted(groups[(r["period"], r["career_class"])])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= slack + 1


def test_no_python_evaluation_in_roster_plan(roster):
    plan = roster._jdf.queryExecution().executedPlan().toString()
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan


def test_reports_take_several_periods(spark):
    r = jobs.load_enriched_roster(spark, sf_dir(SF))
    periods = r.select("period").distinct().count()
    assert reports.headcount_kpis(r).count() == periods


def test_consolidation_shuffles_register_rows_once(spark):
    d = sf_dir(SF)
    fresh = etl.roster_from_register(read_table(spark, d, "register_rows"), read_table(spark, d, "landing_files"))
    # A plan read from the cache prints its final and then its initial form; keep the first.
    plan = fresh._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    person_shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning(file_id" in line and "person_key" in line
    ]
    assert len(person_shuffles) == 1
    windows = [line for line in plan.splitlines() if " Window [" in line]
    assert all("period" in line for line in windows)
    assert "SortMergeJoin" not in plan
