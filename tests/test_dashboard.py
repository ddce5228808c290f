"""The dashboard's counts in one table, with expected rows worked out by hand."""

from quadro.operators import balance, enrich, reports


def test_report_without_departures_has_all_other_counts(spark):
    roster = spark.createDataFrame(
        [("202401", "X", "A-I", "FCE 1.13 - CHEFE", "Sim", "01/02/2010"), ("202401", "X", "A-I", "Sem Função", "Não", None)],
        "period string, agency string, grade string, role string, has_role string, entry_date_text string",
    )
    enriched = enrich.enrich_roster(roster)
    none = spark.createDataFrame([], "year int, departures bigint")
    movements = balance.balance_long(balance.yearly_balance(enriched, none))
    found = {tuple(r)[1:] for r in reports.dashboard_report(enriched, movements).collect()}
    assert found == {
        ("headcount_kpis", "total", "", 2), ("headcount_kpis", "with_role", "", 1), ("distinct_agencies", "", "", 1),
        ("top_agencies_by_role", "X", "Sim", 1), ("top_agencies_by_role", "X", "Não", 1),
        ("grade_by_role", "A-I", "Sim", 1), ("grade_by_role", "A-I", "Não", 1),
        ("class_by_role", "A", "Sim", 1), ("class_by_role", "A", "Não", 1), ("entries_by_year", "2010", "", 1),
        ("role_type_share", "FCE", "", 1), ("role_level_histogram", "Nível 13", "", 1),
    }
