"""Every stage of the corpus pipeline on odd rows, and on a table without any."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import sf_dir

STAGES = dict(corpus_pipeline.STAGES)
CLASHING = ["score", "text_key", "id_key", "stays", "goes", "decoded", "key", "kept"]
needs_vocabulary = pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")), reason="TOKENIZER_DIR has no vocabulary")


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Real documents, one of them twice, and made-up rows with nulls and without words."""
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    made_up = [(None, None), (900001, None), (900002, ""), (900003, " \n "), (900004, "Write to made-up@example.org or 10.0.0.1.")]
    rows = docs.unionByName(docs.orderBy("doc_id").limit(1))
    rows = rows.unionByName(spark.createDataFrame([*made_up, made_up[-1]], "doc_id bigint, text string"))
    return rows.withColumns({name: F.lit("x") for name in CLASHING}).cache()


def run(spark, name, docs):
    found = STAGES[name](spark, docs, sf_dir("sf0.001"))
    return found.columns, [(r.doc_id, r.text) for r in found.collect()]


def test_quality_keeps_rows_whole(spark, odd_documents):
    columns, found = run(spark, "quality", odd_documents)
    every = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert columns == odd_documents.columns and set(found) <= set(every)
    assert len(every) / 2 < len(found) < len(every)
    # Repeated rows share their fate, and so do all texts without words.
    assert all(found.count(row) in (0, every.count(row)) for row in every)
    assert len({row in found for row in every if not (row[1] or "").strip()}) == 1


def test_one_of_each_keeps_texts_without_words(spark, odd_documents):
    columns, found = run(spark, "near_duplicates", odd_documents)
    assert columns == odd_documents.columns and len(found) == len(set(found))
    assert {(None, None), (900001, None), (900002, ""), (900003, " \n ")} <= set(found)


def test_texts_with_benchmark_items_go(spark, odd_documents):
    item = spark.read.parquet(f"{sf_dir('sf0.001')}/benchmark.parquet").where("text is not null").orderBy(F.length("text").desc()).first().text
    leak = odd_documents.limit(1).withColumns({"doc_id": F.lit(900005).cast("bigint"), "text": F.lit(f"Before it. {item} After it.")})
    columns, found = run(spark, "benchmark", odd_documents.unionByName(leak))
    assert columns == odd_documents.columns and 900005 not in {doc_id for doc_id, _ in found}
    assert {(None, None), (900001, None), (900002, "")} <= set(found) and sum(doc_id == 900004 for doc_id, _ in found) == 2


def test_personal_data_is_masked_in_place(spark, odd_documents):
    columns, found = run(spark, "personal_data", odd_documents)
    assert columns == odd_documents.columns and len(found) == odd_documents.count()
    assert found.count((900004, "Write to [EMAIL] or [IP].")) == 2 and (900001, None) in found


@needs_vocabulary
def test_every_row_gets_tokens(spark, odd_documents):
    found = STAGES["tokens"](spark, odd_documents, "")
    assert found.columns == ["doc_id", "n_tokens", "token_ids"] and found.count() == odd_documents.count()
    assert {r.n_tokens for r in found.where("doc_id is null or doc_id in (900001, 900002)").collect()} == {0}


@needs_vocabulary
@pytest.mark.parametrize("name", STAGES)
def test_no_documents_give_none(spark, odd_documents, name):
    assert STAGES[name](spark, odd_documents.limit(0), sf_dir("sf0.001")).count() == 0
