"""Whole jobs over the smallest tables against plain Python versions of their results."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest

from quadro.llm import jobs
from tests.conftest import sf_dir

DATA = "sf0.001"
needs_vocabulary = pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")), reason="TOKENIZER_DIR has no vocabulary")


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.read.parquet(f"{sf_dir(DATA)}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


@pytest.fixture(scope="module")
def pages(spark):
    return spark.read.parquet(f"{sf_dir(DATA)}/pages.parquet").select("page_id", "url", "html").collect()


def token_ids(texts):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(jobs.vocabulary())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in texts.items()}


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@needs_vocabulary
def test_token_digests(spark, texts):
    tokenizer, ids = token_ids(texts)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = {(i, len(x), sha(packed(x)), sha(tokenizer.decode(x, skip_special_tokens=False).encode())) for i, x in ids.items()}
    found = jobs.token_ids(spark, sf_dir(DATA)).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


@needs_vocabulary
def test_token_files_count_on_from_document_to_document(spark, texts):
    _, ids = token_ids(texts)
    expected, start = set(), 0
    for i in sorted(ids):
        whole = [*ids[i], 0]
        expected.add((i, start, len(whole), zlib.crc32(packed(whole))))
        start += len(whole)
    found = jobs.token_file_index(spark, sf_dir(DATA)).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def plain_spans(text):
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    found = [(m.start(), k, kind, m.end()) for k, (kind, rule, valid) in enumerate(rules) for m in re.finditer(rule, text) if valid(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data_digests(spark, texts):
    for r in jobs.personal_data_spans(spark, sf_dir(DATA)).collect():
        spans = plain_spans(texts[r.doc_id])
        base = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        kinds = Counter(kind for kind, _, _ in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(r.spans.split(","))


def test_shards_are_even_and_whole(spark, texts):
    found = jobs.document_shards(spark, sf_dir(DATA)).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == {(i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(jobs.SHARDS)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and {r.law for r in found} == {"rows"}


def test_captures_equal_their_pages(spark, pages):
    payloads = {p.page_id: (p.html or "").encode() for p in pages}
    last = {}
    for page_id in sorted(payloads):
        last[payloads[page_id]] = page_id
    expected = set()
    for page_id, data in payloads.items():
        revisit = len(data) >= 1000 and last[data] != page_id
        expected.add((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last[data] if revisit else None))
    found = jobs.page_captures(spark, sf_dir(DATA)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_longest_rule_decides(spark, pages):
    urls = {p.page_id: p.url or "" for p in pages}
    found = jobs.page_verdicts(spark, sf_dir(DATA)).collect()
    assert len(found) == len(urls)
    for r in found:
        host, path = re.fullmatch(r"(?s)(?:.*?://([^/?#]*)([^?#]*).*)?", urls[r.page_id] if "://" in urls[r.page_id] else "").groups(default="")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(h + p, v) for v, h, p in jobs.URL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule, verdict = max(fits, key=lambda f: len(f[0]), default=(None, r.verdict))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict) and verdict in ("allow", "block")


def test_quality_scores_rank_unseen_documents(spark, texts):
    rows = jobs.document_quality(spark, sf_dir("sf0.01")).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_dir('sf0.01')}/labels.parquet").select("doc_id", "quality").collect()}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in rows)
    unseen = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = [s for s, y in unseen if y == 1], [s for s, y in unseen if y != 1]
    ranked = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert ranked > 0.8
