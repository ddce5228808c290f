"""Leavers, agencies and rival uploads on hand-made rows, with expected rows worked out by hand."""

import pytest

from quadro.operators import agencies, careers, leavers
from quadro.plans import jobs, upload_review
from quadro.spec import DEFAULT_TITLE
from tests.conftest import sf_dir

ROSTER = "period string, person_key string, agency string, grade string"
MONTHS = [
    ("202311", "1", "A", "A-I"), ("202312", "1", "B", "A-II"),  # gone in 202401
    ("202311", "2", "A", "A-I"), ("202402", "2", "A", "A-I"),  # away for a while
    ("202401", "3", None, "C-I"),  # gone in 202402
    ("202413", "4", "A", "A-I"), (None, "5", "A", "A-I"),  # no real months
]


def test_leavers_are_followed_through_the_register(spark):
    rows = [
        ("202312", "1", DEFAULT_TITLE, "2"), ("202401", "1", " contador", "2"), ("202402", "1", "CONTADOR", "2"),
        ("202401", "1", "ADVOGADO", "2"), ("202401", "1", "DIRETOR", "1"), ("202311", "1", "MEDICO", "2"),
        ("202401", "3", DEFAULT_TITLE, "2"), ("202413", "3", "MEDICO", "2"), ("202402", None, "MEDICO", "2"),
    ]
    rows = spark.createDataFrame(rows, "period string, person_key string, descricao_cargo string, link_type string")
    found = leavers.leaver_destinations(spark.createDataFrame(MONTHS, ROSTER), rows).collect()
    assert sorted(map(tuple, found)) == [
        ("1", "202312", "B", "A-II", "202402", ["ADVOGADO", "CONTADOR"]), ("3", "202401", None, "C-I", "202401", []),
    ]


def test_departures_count_in_the_first_month_without_the_person(spark):
    sheet = spark.createDataFrame([(1, 2024, 3), (2, 2024, 1), (3, 2020, 9)], "line_no bigint, year int, departures bigint")
    found = leavers.departures_check(spark.createDataFrame(MONTHS, ROSTER), sheet).collect()
    assert sorted(map(tuple, found)) == [(2023, 1, 0, None, None), (2024, 2, 2, 4, -2)]


def test_coverage_keeps_agencies_without_members(spark):
    rows = [(None, "1", " a "), (None, "1", "A"), (None, "2", "A"), (None, "2", "B"), (None, "3", "0"), (None, None, "C")]
    rows = spark.createDataFrame(rows, "period string, person_key string, org_exercicio string")
    found = agencies.agency_coverage(rows, spark.createDataFrame([(None, "1", "A", "A-I"), (None, "3", "NAN", "A-I")], ROSTER))
    assert sorted(map(tuple, found.collect())) == [(None, "A", 2, 1, 50.0), (None, "B", 1, 0, 0.0)]


def test_secondments_need_a_level(spark):
    roles = ["CCE 1.13 - COORDENADOR", "FCE 1.10", "FG 1", "ACCE 1.14"]
    people = [("202401", str(i), ("A",), ("B", role)) for i, role in enumerate(roles)]
    people += [("202401", "same", ("A",), ("A", "FCE 1.13")), ("202401", "none", ("A",), None), ("202401", "blank", ("NAN",), ("B", "FCE 1.13"))]
    schema = "period string, person_key string, base struct<agency: string>, first_role struct<role_agency: string, role: string>"
    found = agencies.secondment_audit(spark.createDataFrame(people, schema)).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        ("0", "A", "B", roles[0], 13, True), ("1", "A", "B", roles[1], 10, False),
        ("2", "A", "B", roles[2], None, False), ("3", "A", "B", roles[3], None, False),
    ]


def test_a_losing_upload_is_compared_by_name_where_ids_are_missing(spark):
    listing = [
        (1, "202401_Cadastro.csv", "csv", ["ID_SERVIDOR_PORTAL", "NOME"]), (2, "b/202401_Cadastro.csv", "csv", ["NOME"]),
        (3, "c/202401_Cadastro.csv", "csv", ["ID_SERVIDOR_PORTAL", "NOME"]), (4, "202402_Cadastro.csv", "csv", None),
    ]
    listing = spark.createDataFrame([(*f, None) for f in listing], "file_id bigint, path string, file_kind string, header array<string>, members array<string>")
    people = [(1, 1, "10", "ANA", "A"), (1, 2, "11", "EVA", "A"), (2, 1, None, "ANA", "B"), (2, 2, None, "RUI", "A"), (4, 1, "10", "ANA", "A")]
    fields = [c for c in upload_review.REGISTER_COLUMNS if c not in ("file_id", "line_no")]
    values = {"descricao_cargo": DEFAULT_TITLE, "cod_tipo_vinculo": "2"}
    rows = [(f, n, *[{**values, "id_servidor_portal": i, "nome": name, "org_exercicio": org}.get(c) for c in fields]) for f, n, i, name, org in people]
    register = spark.createDataFrame(rows, "file_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in fields))
    found = upload_review.upload_differences(register.select(*upload_review.REGISTER_COLUMNS), listing).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        (2, 1, "ANA", "changed", ["agency"]), (2, 1, "EVA", "missing", []), (2, 1, "RUI", "extra", []),
        (3, 1, "10", "missing", []), (3, 1, "11", "missing", []),
    ]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_all_reports_count_the_same_leavers(spark, sf):
    roster = jobs._shared_roster(spark, sf_dir(sf))
    departed = careers.attrition_by_entry_year(roster).groupBy().sum("departed").first()[0]
    assert jobs.leaver_destinations(spark, sf_dir(sf)).count() == departed
    assert jobs.departures_check(spark, sf_dir(sf)).groupBy().sum("observed").first()[0] == departed
