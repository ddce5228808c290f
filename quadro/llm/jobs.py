"""One job for each corpus operator: read a data folder's tables, apply it, return its digest.

A data folder holds ``documents`` (doc_id, text), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality) and ``pages`` (page_id, url, html) as Parquet.  The last three jobs take their table itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm import benchmark_leaks as leaks
from quadro.llm import balanced_shards as sharding
from quadro.llm import bpe_automaton, chat_format, hard_negatives, language_divergence, merkle_manifest, personal_data, quality_model, token_files, url_filter, web_archive
from quadro.llm import near_duplicates as duplicates
from quadro.llm.personal_data import ALWAYS
from quadro.llm.tables import saved
from quadro.session import shared_dir

MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Documents that score at least this are taken for good ones.
GOOD_SCORE = 0.3
SHARDS = 40
THIN_CHARS = 500
#: (verdict, host, start of the path)
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's component of near copies."""
    return duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain, with the edits they took."""
    return leaks.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    encoded = bpe_automaton.encode_documents(_table(spark, data_dir, "documents"), vocabulary())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of good quality, learned from four fifths of the labels."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model.fit_quality_model(documents, _table(spark, data_dir, "labels"))
    return quality_model.score_quality(documents, model).select(
        "doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("spans", lambda s: s["kind"].isin(*sorted(ALWAYS)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    counts = map(count, ("email", "ip", "card", "phone"))
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards whose row counts differ by one at most, with equal texts together."""
    placed = sharding.balanced_shards(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def text_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from the nearest language and verdict of each document."""
    return language_divergence.judge_texts(_table(spark, data_dir, "documents"))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, index them, and read the captures back from the index."""
    path = shared_dir(spark, "archives")
    web_archive.write_archives(_table(spark, data_dir, "pages"), f"{path}/warc")
    captures = web_archive.read_archives(spark, f"{path}/warc")
    web_archive.write_index(captures, f"{path}/index")
    schema = ", ".join(f"{name} {kind}" for name, kind in captures.dtypes)
    return web_archive.read_index(spark, f"{path}/index", schema).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files, and read back where each document's are."""
    path = shared_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), vocabulary(), path)
    return token_files.read_token_files(spark, path)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rules, and else block the addresses of thin pages.

    A page is thin when fewer than ``THIN_CHARS`` characters are left of it without its tags.
    """
    pages = _table(spark, data_dir, "pages")
    thin = pages.where(F.length(F.regexp_replace("html", "<[^>]*>", "")) < THIN_CHARS).select("url")
    return url_filter.filter_urls(pages, thin, URL_RULES).drop("url")


def received_documents(documents: DataFrame) -> DataFrame:
    """Check each document's text as it was received (``received``) against the manifest of all documents."""
    received = merkle_manifest.leaf_hash([*MANIFEST_FIELDS[:-1], "received"])
    found = merkle_manifest.merkle_manifest(documents, "lang", "doc_id", MANIFEST_FIELDS, {"received": received})
    proof = F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
        merkle_manifest.folded(F.col("received"), F.col("siblings")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Format all conversations, and read turns and learned texts back from the result."""
    formatted = saved(chat_format.format_conversations(conversations), "chats")
    return chat_format.conversation_digests(formatted)


def negatives_of_anchors(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
