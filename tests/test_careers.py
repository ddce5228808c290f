"""Career reports on hand-made rosters and register rows, with expected rows worked out by hand."""

from quadro.operators import careers

ROSTER = "period string, person_key string, grade string, has_role string, entry_date_text string"
ROWS = [
    ("202401", "1", "A-I", "Não", "01/02/2010"), ("202402", "1", "A-II", "Não", "01/02/2010"),
    ("202403", "1", "A-II(?)", "Não", "01/02/2010"), ("202404", "1", "A-II", "Sim", "01/02/2010"),
    ("202401", "2", "B-VI", "Não", "05/06/2010"), ("202404", "2", "B-VI", "Não", "05/06/2010"),
    ("202401", "3", "C-I", "Não", "05/06/2010"), ("202404", "4", "Especial-III", "Não", "30/02/2011"),
    ("202413", "5", "A-I", "Não", "01/01/2012"), (None, "6", "A-I", "Não", None),
]


def test_attrition_counts_each_person_once(spark):
    found = careers.attrition_by_entry_year(spark.createDataFrame(ROWS, ROSTER)).collect()
    assert {tuple(r) for r in found} == {("2010", 3, 2, 1, 1 / 3 * 100), ("Desconhecido", 1, 1, 0, 0.0)}


def test_next_grade_is_due_after_the_waiting_time(spark):
    found = careers.progression_calendar(spark.createDataFrame(ROWS, ROSTER)).collect()
    assert {tuple(r) for r in found} == {
        ("1", "A-II", "A-III", "202402", True, 12, "202502"),
        ("2", "B-VI", "C-I", "202401", False, 18, "202507"),
    }


def test_role_holders_need_a_role_under_another_title(spark):
    rows = [
        ("1", " analista", "2", None), ("1", "ANALISTA", "2", None), ("1", "DIRETOR", "1", "FCE"),
        ("2", "ANALISTA", None, None), ("2", "ANALISTA", "1", "FCE"),
        ("3", "CONTADOR", "2", None), ("3", "ANALISTA", "2", None), ("3", "CONTADOR", "1", "FCE"),
        ("4", "SEM INFORMAÇÃO", "2", None), ("5", "CONTADOR", "2", None), ("5", "DIRETOR", "1", None),
        (None, "CONTADOR", "2", None),
    ]
    rows = [(None, *row, None, None) for row in rows]
    schema = "period string, person_key string, descricao_cargo string, link_type string, sigla_funcao string, nivel_funcao string, atividade string"
    found = careers.career_comparison(spark.createDataFrame(rows, schema)).collect()
    assert {tuple(r) for r in found} == {(None, "ANALISTA", 3, 2, 2 / 3 * 100), (None, "CONTADOR", 2, 0, 0.0)}
