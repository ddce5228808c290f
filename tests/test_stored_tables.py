"""Stored tables and file sources on odd input: splits, empty months, odd paths and cells, filter figures."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from quadro.operators import explore, filter_cube, quality, reports
from quadro.operators.enrich import load_enriched_roster
from quadro.plans import history_table
from quadro.sources import pay_scale
from quadro.sources.tables import read_table
from tests.conftest import sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_clean_register_and_quarantine_hold_every_row(spark, tmp_path, sf):
    register, landing = (read_table(spark, sf_dir(sf), name) for name in ("register_rows", "landing_files"))
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    quality.split_register(register, landing, clean, quarantine)
    kept, faulty = spark.read.parquet(clean), spark.read.parquet(quarantine)
    assert 0 < faulty.count() < kept.count() and kept.columns == register.columns
    assert Counter(map(tuple, kept.collect())) + Counter(map(tuple, faulty.drop("reasons").collect())) == Counter(map(tuple, register.collect()))


def test_a_month_without_people_can_be_merged_again(spark, tmp_path):
    schema = "period string, person_key string, name string, agency string, grade string, role string, has_role string"
    row = lambda period: (period, "1", "ANA", "X", "A-I", "Sem Função", "Não")
    folder = str(tmp_path / "history")
    both = spark.createDataFrame([row("202401"), row("202402"), row("202403")], schema)
    for month in ("202401", "202402", "202403"):
        history_table.merge_month(both, folder, month)
    history_table.merge_month(both.where("period <> '202402'"), folder, "202402")
    found = history_table.read_history(spark, folder).select("valid_from", "valid_to").collect()
    assert sorted(map(tuple, found)) == [("202401", "202401"), ("202403", "202403")]


def test_pay_scale_text_with_odd_cells(spark, tmp_path):
    lines = ["Cargo/Função\tValor\tCCE Unitário", "FCE 4 08\tR$ 16.765,90\t4,79", "FCE 4 08\tR$ 16.765,90\t4,79", "FCE 1\tR$ 1,2,3\tx", ' "CCE" 2 01 \t1.000\t', "FCE 2 17\tR$ 12"]
    (tmp_path / "scale.tsv").write_text("\n".join([*lines, ""]), encoding="utf-8")
    found = sorted(map(tuple, pay_scale.scan_pay_scale(spark, str(tmp_path / "scale.tsv")).collect()), key=repr)
    first = ("FCE 4 08", 4, 8, Decimal("16765.90"), Decimal("4.79"))
    assert found == sorted([first, first, ("FCE 1", None, None, None, None), (' "CCE" 2 01 ', None, None, None, None), ("FCE 2 17", 2, 17, Decimal("12.00"), None)], key=repr)


def test_repeated_scale_lines_count_once(spark):
    scale = spark.createDataFrame([(1, 13, 10, 1), (1, 13, 10, 1)], "category int, level int, amount int, unit_factor int")
    roles = spark.createDataFrame([("FCE 1.13 - X",), ("FCE 1.13 - X",), ("Sem Função",)], "role string")
    assert sorted((r.amount or 0) for r in pay_scale.attach_pay(roles, scale).collect()) == [0, 10, 10]


@pytest.mark.parametrize("choice", [{}, {"has_role": "Sim"}, {"career_class": ""}, {"has_role": "Não", "career_class": "B"}, {"agency": "NAN"}])
def test_looked_up_figures_equal_filtered_reports(spark, choice):
    roster = load_enriched_roster(read_table(spark, sf_dir("odd"), "roster_rows")).cache()
    found = filter_cube.look_up_kpis(filter_cube.kpis_by_filter(roster), **choice)
    rows = explore.filter_roster(roster, **choice)
    direct = reports.headcount_kpis(rows).join(reports.distinct_agencies(rows), "period").join(reports.modal_entry_year(rows), "period")
    columns = ["period", "total", "with_role", "pct", "agencies"]
    assert sorted(map(tuple, found.select(*columns, "modal_year").collect())) == sorted(map(tuple, direct.select(*columns, "entry_year").collect()))
