"""Hand-derived cases for the grade, role, date and period rules, on rows built here."""

from __future__ import annotations

from quadro.functions.period import period_label, period_of
from quadro.functions.text import strip
from quadro.operators import enrich, standardize

REGISTER_SCHEMA = (
    "file_id bigint, line_no bigint, id_servidor_portal string, nome string, descricao_cargo string, "
    "cod_tipo_vinculo string, classe_cargo string, padrao_cargo string, sigla_funcao string, nivel_funcao string, "
    "atividade string, org_exercicio string, data_ingresso_cargofuncao string, data_diploma_ingresso_servicopublico string"
)


def register(spark, rows: list[dict]):
    cols = [c.split()[0] for c in REGISTER_SCHEMA.split(", ")]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, REGISTER_SCHEMA)


GRADES = [
    ("A", "1", "A-I", "A", True),
    (" b ", "006", "B-VI", "B", True),
    ("A", "6", "A-VI(?)", "A", False),
    ("ESPECIAL", "03", "Especial-III", "ESPECIAL", True),
    ("C", "III", "C-III", "C", True),
    ("C", "iii", "C-iii(?)", "C", False),
    ("B", "7", "B-7(?)", "B", False),
    ("A", "0001", "A-0001(?)", "A", False),
    ("S", "2", "S-II", "S", True),
    ("SEM INFORMAÇÃO", "-1", "Sem informação--1", "SEM INFORMAÇÃO", True),
    ("A", None, "A--(?)", "A", False),
    (None, "1", "--I", "", True),
    (None, None, "---", "", True),
    (" a\t", " 05 ", "A-V", "A", True),
]


def test_grade_labels_and_classes(spark):
    rows = [{"file_id": 1, "line_no": i, "classe_cargo": c, "padrao_cargo": p} for i, (c, p, *_) in enumerate(GRADES)]
    reg = register(spark, rows)
    got = {r["line_no"]: r["grade"] for r in standardize.grade_labels(reg).collect()}
    valid = {r["line_no"]: r["grade_valid"] for r in standardize.validate_grade(reg).collect()}
    for i, (_, _, grade, cls, ok) in enumerate(GRADES):
        assert got[i] == grade, (i, got[i], grade)
        assert valid[i] == ok, (i, valid[i], ok)
    roster = spark.createDataFrame([(g[2],) for g in GRADES] + [(None,)], "grade string")
    classes = {r["grade"]: r["career_class"] for r in enrich.career_classes(roster).collect()}
    for _, _, grade, cls, _ in GRADES:
        assert classes[grade] == cls
    assert classes[None] == "Desconhecida"


ROLES = [
    ("FEX", "0113", "Coordenador", "FCE 1.13 - COORDENADOR", 13),
    ("FCE", "0105", None, "FCE 1.05", 5),
    ("fce-x", "13", "-1", "FCE 13", 13),
    ("FCE", "5", None, "FCE 5", 0),
    ("FCE", "000", None, "FCE", 0),
    ("FCE", "0118", "CHEFE DA DIVISAO 12", "FCE 1.18 - CHEFE DA DIVISAO 12", 0),
    ("FCE", "1014", None, "FCE 101.4", 0),
    ("FCE", "1014", "CHEFE DA DIVISAO 12", "FCE 101.4 - CHEFE DA DIVISAO 12", 12),
    ("CCE", "0113", None, "CCE 1.13", 0),
    ("DAS-1", "1014", "GERENTE DE INFORMACAO", "DAS 101.4", 0),
    ("-1", "0113", "Coordenador", "COORDENADOR", 0),
    ("Sem informação", "0113", "-1", None, -1),
    (" fex ", "-5", "0 chefe", "FCE", 0),
]


def test_role_labels_and_ranks(spark):
    rows = [
        {"file_id": 1, "line_no": i, "sigla_funcao": c, "nivel_funcao": lv, "atividade": a}
        for i, (c, lv, a, *_) in enumerate(ROLES)
    ]
    got = {r["line_no"]: r["role"] for r in standardize.role_labels(register(spark, rows)).collect()}
    for i, (_, _, _, label, _) in enumerate(ROLES):
        assert got[i] == label, (i, got[i], label)
    labels = [r[3] for r in ROLES if r[3] is not None]
    roster = spark.createDataFrame([(x,) for x in labels] + [(None,), ("Sem Função",), ("nan",)], "role string")
    ranks = {r["role"]: r["role_rank"] for r in enrich.role_classes(roster).collect()}
    for _, _, _, label, rank in ROLES:
        if label is not None:
            assert ranks[label] == rank, (label, ranks[label], rank)
    assert ranks[None] == -1 and ranks["Sem Função"] == -1 and ranks["nan"] == -1


def test_role_classes_labels(spark):
    roster = spark.createDataFrame([("FCE 1.05",), ("CCE 1.13",), (None,)], "role string")
    out = {r["role"]: r for r in enrich.role_classes(roster).collect()}
    assert (out["FCE 1.05"]["role_summary"], out["FCE 1.05"]["role_type"], out["FCE 1.05"]["role_level_label"]) == (
        "FCE Nível 05", "FCE", "Nível 05")
    assert (out["CCE 1.13"]["role_summary"], out["CCE 1.13"]["role_level_label"]) == ("Outras Funções", "Outras")
    assert out[None]["role_type"] == "Sem Função"


def test_clean_sentinels(spark):
    rows = [
        {"file_id": 1, "line_no": 1, "data_diploma_ingresso_servicopublico": " 10/03/2015 ", "data_ingresso_cargofuncao": "nan",
         "sigla_funcao": "0FCE", "nivel_funcao": "0", "atividade": "sem informação", "org_exercicio": ""},
        {"file_id": 1, "line_no": 2, "data_diploma_ingresso_servicopublico": "SEM INFORMAÇÃO", "data_ingresso_cargofuncao": "Sem informação",
         "sigla_funcao": " fce ", "nivel_funcao": "-3", "atividade": "Chefe", "org_exercicio": " sem informação "},
    ]
    out = {r["line_no"]: r for r in standardize.clean_sentinels(register(spark, rows)).collect()}
    assert out[1]["entry_date"] == "10/03/2015" and out[1]["role_date"] is None
    assert out[1]["role_code"] is None and out[1]["role_level"] is None and out[1]["activity"] is None
    assert out[1]["role_agency"] == ""
    assert out[2]["entry_date"] is None and out[2]["role_date"] == "Sem informação"
    assert out[2]["role_code"] == "FCE" and out[2]["role_level"] is None and out[2]["activity"] == "CHEFE"
    assert out[2]["role_agency"] is None


DATES = [
    ("10/03/2015", "2015", "2015"),
    ("1/2/2020", "2020", "2020"),
    ("31/02/2011", "Desconhecido", "2011"),
    ("2015-03-10", "Desconhecido", "Desconhecido"),
    ("Sem informação", "Desconhecido", "Desconhecido"),
    ("Não informada", "Desconhecido", "Desconhecido"),
    (" 10/03/2015", "Desconhecido", "2015"),
    (None, "Desconhecido", "Desconhecido"),
]


def test_entry_years(spark):
    roster = spark.createDataFrame([(d,) for d, *_ in DATES], "entry_date_text string")
    strict = {r["entry_date_text"]: r["entry_year"] for r in enrich.entry_years(roster).collect()}
    lenient = {r["entry_date_text"]: r["entry_year"] for r in enrich.entry_years_lenient(roster).collect()}
    for text, year, loose in DATES:
        assert strict[text] == year, text
        assert lenient[text] == loose, text


PERIODS = [
    ("202603_Cadastro.csv", "202603", "Março de 2026"),
    ("20260215_Cadastro.csv", "202602", "Fevereiro de 2026"),
    ("202613_Cadastro.csv", "202613", "Mês Indefinido de 2026"),
    ("2026-02_Cadastro.csv", None, "Data não identificada"),
]


def test_period_labels(spark):
    df = spark.createDataFrame([(m,) for m, *_ in PERIODS], "member string")
    out = {r["member"]: (r["p"], r["l"]) for r in df.select("member", period_of("member").alias("p")).select(
        "member", "p", period_label("p").alias("l")).collect()}
    for member, period, label in PERIODS:
        assert out[member] == (period, label)


def test_strip_matches_python(spark):
    # Made-up strings with every kind of Unicode white space around and inside the text.
    samples = ["  x y  ", "\t\n x　", "\x1cz\x1f", "", "   ", "a​b "]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r["t"] for r in df.select(strip("s").alias("t")).collect()]
    assert got == [s.strip() for s in samples]


def test_search_is_unicode_case_insensitive(spark):
    from quadro.operators.explore import search_counts, search_rows

    view = spark.createDataFrame(
        [("202601", "Órgão A", None), ("202601", "outro", "COORDENAÇÃO"), ("202601", None, None)],
        "period string, agency string, role string",
    )
    assert search_rows(view, "órgão").count() == 1
    assert search_rows(view, "coordena").count() == 1
    assert search_rows(view, "").count() == 3
    assert search_rows(view, "^none$").count() == 0
    assert [tuple(r) for r in search_counts(view, "ó|coord").collect()] == [("202601", 2, 3)]


def test_filter_roster_laws(spark):
    from quadro.operators.explore import filter_roster

    df = spark.createDataFrame(
        [("A", "Sim", "ESPECIAL"), ("A", "Sim", "ESPECIAL"), ("B", "Não", "ESPECIAL"), (None, "Sim", None)],
        "agency string, has_role string, career_class string",
    )
    assert filter_roster(df).count() == 4
    assert filter_roster(df, has_role="Sim", career_class="ESPECIAL").count() == 2
    assert filter_roster(df, agency="a").count() == 0


def test_role_rank_regex_edges(spark):
    # Made-up labels: a letter right after the digits is no word boundary; '\r' does not end
    # the search; out-of-range runs are not retried.
    roster = spark.createDataFrame(
        [("FCE 1.12ª",), ("FCE\rX 07",), ("FCE 99 - 05",), ("XFCE 1.05",), ("fce 1.05",)], "role string"
    )
    ranks = {r["role"]: r["role_rank"] for r in enrich.role_classes(roster).collect()}
    assert ranks == {"FCE 1.12ª": 0, "FCE\rX 07": 7, "FCE 99 - 05": 0, "XFCE 1.05": 0, "fce 1.05": 5}
