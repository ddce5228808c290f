"""End-to-end consolidation on a small register built here, and the reports over it."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from quadro.operators import balance, cohort, enrich, reports
from quadro.plans import etl
from quadro.sources.register import bind_register
from tests.test_rules import register

T = "ANALISTA EM TECNOL DA INFORMACAO"

# Made-up register lines; blank cells are None.  (line, person, title, link, class, step,
# code, level, activity, agency, entry date, role date)
LINES = [
    (1, "P1", T, "2", "A", "1", None, None, None, "org a", "10/03/2015", None),
    (2, "P1", "Sem informação", "1", None, None, "-1", "-1", "-1", "org x", None, None),
    (3, "P1", "Sem informação", "1", None, None, "FEX", "0113", "Coordenador", "org b", None, "01/02/2024"),
    (4, "P1", "Sem informação", "1", None, None, "CCE", "0115", None, "org c", None, None),
    (5, "P2", T.lower(), "2", "ESPECIAL", "4", None, None, None, "org a", "-1", None),
    (6, "P2", T, "2", "B", "2", None, None, None, "org c", "01/01/2012", None),
    (7, "P3", "Sem informação", "1", None, None, "DAS-1", "1014", None, "-1", None, "0"),
    (8, "P3", T, "2", "B", "006", None, None, None, "org a", "05/06/2009", None),
    (9, "P4", "AGENTE ADMINISTRATIVO", "1", None, None, "FCE", "0110", None, "org a", None, None),
    (10, None, T, "2", "A", "1", None, None, None, "org a", None, None),
    (11, "P5", T, "2", "C", "3", None, None, None, "org b", "20/07/2015", None),
    (12, "P5", "-1", "1", None, None, "FCE", "0110", None, "org c", None, None),
]

EXPECTED = {
    "P1": ("ORG B", "A-I", "FCE 1.13 - COORDENADOR", "Sim", "10/03/2015", "01/02/2024"),
    "P2": ("ORG A", "Especial-IV(?)", "Sem Função", "Não", "Não informada", "-"),
    "P3": ("ORG A", "B-VI", "DAS 101.4", "Sim", "05/06/2009", "Não informada"),
    "P5": ("ORG B", "C-III", "Sem Função", "Não", "20/07/2015", "-"),
}

HEADER = [
    "ID_SERVIDOR_PORTAL", "NOME", "DESCRICAO_CARGO", "COD_TIPO_VINCULO", "CLASSE_CARGO", "PADRAO_CARGO",
    "SIGLA_FUNCAO", "NIVEL_FUNCAO", "ATIVIDADE", "ORG_EXERCICIO", "DATA_INGRESSO_CARGOFUNCAO",
    "DATA_DIPLOMA_INGRESSO_SERVICOPUBLICO",
]
LANDING_SCHEMA = (
    "file_id bigint, path string, file_kind string, members array<string>, header array<string>, "
    "arrived_at timestamp, size_bytes bigint"
)


def lines_register(spark, file_id=7, lines=LINES):
    rows = []
    for (line, person, title, link, cls, step, code, level, act, agency, entry, role_date) in lines:
        rows.append({
            "file_id": file_id, "line_no": line, "id_servidor_portal": person, "nome": person, "descricao_cargo": title,
            "cod_tipo_vinculo": link, "classe_cargo": cls, "padrao_cargo": step, "sigla_funcao": code,
            "nivel_funcao": level, "atividade": act, "org_exercicio": agency,
            "data_diploma_ingresso_servicopublico": entry, "data_ingresso_cargofuncao": role_date,
        })
    return register(spark, rows)


def landing(spark, files):
    t = datetime.datetime(2026, 3, 1)
    rows = [(fid, path, kind, members, header, t, 1) for fid, path, kind, members, header in files]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


@pytest.fixture(scope="module")
def roster(spark):
    listing = landing(spark, [(7, "in/202602_Cadastro.csv", "csv", None, HEADER)])
    return etl.roster_from_register(lines_register(spark), listing).persist()


def test_roster_rows(roster):
    got = {r["person_key"]: (r["agency"], r["grade"], r["role"], r["has_role"], r["entry_date_text"], r["role_date_text"])
           for r in roster.collect()}
    assert got == EXPECTED
    assert {r["period"] for r in roster.collect()} == {"202602"}
    assert {r["period_label"] for r in roster.collect()} == {"Fevereiro de 2026"}


def test_separate_operators_agree(spark, roster):
    listing = landing(spark, [(7, "in/202602_Cadastro.csv", "csv", None, HEADER)])
    bound = bind_register(lines_register(spark), listing)
    base = {r["person_key"]: r["line_no"] for r in cohort.base_record(bound).collect()}
    assert base == {"P1": 1, "P2": 5, "P3": 8, "P5": 11}
    first = {r["person_key"]: r["line_no"] for r in cohort.first_role(bound).collect()}
    assert first == {"P1": 3, "P3": 7}
    cands = sorted(r["line_no"] for r in cohort.role_candidates(bound).collect())
    assert cands == [2, 3, 4, 7]
    records = sorted(r["line_no"] for r in cohort.cohort_records(bound).collect())
    assert records == [1, 2, 3, 4, 5, 6, 7, 8, 11, 12]
    built = {tuple(r)[1:] for r in cohort.build_roster(bound).collect()}
    assert {(r["person_key"], r["name"], *EXPECTED[r["person_key"]][:3]) for r in roster.collect()} == {
        (b[0], b[1], b[2], b[3], b[4]) for b in built
    }


def test_name_key_without_id_column(spark):
    # Two made-up namesakes in a file whose header has no person-id column merge into one.
    lines = [
        (1, "X1", T, "2", "A", "1", None, None, None, "org a", None, None),
        (2, "X2", T, "2", "B", "2", None, None, None, "org b", None, None),
    ]
    reg = lines_register(spark, 9, lines).withColumn("nome", F.lit("SAME NAME"))
    header = [h for h in HEADER if h != "ID_SERVIDOR_PORTAL"]
    listing = landing(spark, [(9, "in/202601_Cadastro.csv", "csv", None, header)])
    out = etl.roster_from_register(reg, listing).collect()
    assert [(r["person_key"], r["grade"]) for r in out] == [("SAME NAME", "A-I")]


def test_missing_link_type_column_means_no_roles(spark):
    header = [h for h in HEADER if h != "COD_TIPO_VINCULO"]
    listing = landing(spark, [(7, "in/202401_Cadastro.csv", "csv", None, header)])
    out = etl.roster_from_register(lines_register(spark), listing).collect()
    assert {r["has_role"] for r in out} == {"Não"}


def test_winner_prefers_archive_then_smallest_path(spark):
    files = [
        (1, "b/202602_Cadastro.csv", "csv", None, HEADER),
        (2, "z/202602_X.zip", "zip", ["202602_Cadastro.csv"], HEADER),
        (3, "a/202602_X.zip", "zip", ["readme.txt", "202602_Cadastro.csv"], HEADER),
        (4, "a/notes.txt", "other", None, None),
        (5, "a/semdata_Cadastro.csv", "csv", None, HEADER),
    ]
    from quadro.sources.landing import select_snapshot_input

    got = {r["period"]: r["file_id"] for r in select_snapshot_input(landing(spark, files)).collect()}
    assert got == {"202602": 3, None: 5}


def enriched_of(roster):
    return enrich.enrich_roster(roster.select("period", *enrich.ROSTER_BASE))


def test_reports(roster):
    r = enriched_of(roster)
    kpi = reports.headcount_kpis(r).collect()[0]
    assert (kpi["total"], kpi["with_role"], kpi["pct"]) == (4, 2, 50.0)
    assert reports.distinct_agencies(r).collect()[0]["agencies"] == 2
    assert reports.modal_entry_year(r).collect()[0]["entry_year"] == "2015"
    assert reports.role_rate_by_agency(r).count() == 0
    top = reports.top_agencies(r, k=1).collect()
    assert [(t["agency"], t["n"], t["agency_rank"]) for t in top] == [("ORG A", 2, 1)]


def test_balance(spark, roster):
    r = enriched_of(roster)
    deps = spark.createDataFrame([(1, "2009", "x", "5"), (2, "2015", "x", "1"), (3, "2016", "x", "3"), (4, None, None, None),
                                  (5, "Aba: Desligamento", None, None)],
                                 "line_no bigint, ano string, cargo string, quantidade_de_desligamentos string")
    scanned = balance.scan_departures(deps)
    assert scanned.count() == 3
    yb = balance.yearly_balance(r, scanned)
    net = {row["year"]: (row["entries"], row["departures"], row["net"], row["is_gain"]) for row in balance.net_balance(yb).collect()}
    assert net == {2015: (2, 1, 1, True), 2016: (0, 3, -3, False)}
    tot = balance.attrition_totals(yb).collect()[0]
    assert (tot["entries"], tot["departures"], tot["net"], tot["attrition_pct"]) == (2, 4, -2, 200.0)
    assert balance.balance_long(yb).count() == 2 * yb.count()
    empty = balance.yearly_balance(r, scanned.limit(0))
    assert empty.count() == 0
