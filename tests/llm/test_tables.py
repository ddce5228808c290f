"""Operators over whole tables: groups, shards, archives, addresses and the quality model."""

import random

from pyspark.sql import functions as F

from quadro.llm import bloom, near_duplicates, quality_model, url_filter, web_archive
from quadro.llm.balanced_shards import balanced_shards


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_components_equal_all_pairs(spark, documents):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(500)]
    rows = [(1000, None), (1001, ""), (1002, ""), (1003, "two words"), (1004, "Two words")]
    for group in range(12):
        base = rng.choices(vocabulary, k=120)
        for _ in range(15):
            edits = set(rng.sample(range(120), rng.randint(0, 8)))
            rows.append((len(rows), " ".join(rng.choice(vocabulary) if i in edits else w for i, w in enumerate(base))))
    root = {i: i for i, _ in rows}
    sets = {i: shingle_set(t) for i, t in rows}
    for _ in range(20):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and root[a] != root[b] and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(documents(rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    kept = near_duplicates.without_near_duplicates(documents([*rows, rows[6]]))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_full_filters_lose_no_document(spark, monkeypatch):
    # With every bit set, each row takes the exact path.
    def full(keys):
        return spark.range(bloom.BLOCKS).select(F.col("id").alias("block"), F.array_repeat(F.lit(-1).cast("bigint"), bloom.WORDS).alias("words"))

    text = "one two three four five six seven eight"
    rows = [(1, text, "a"), (2, text, "b"), (3, "other", "c"), (3, "other", "c"), (4, None, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, stays string")
    expected = [(1, text, "a"), (3, "other", "c"), (4, None, None)]
    assert sorted(map(tuple, near_duplicates.without_near_duplicates(documents).collect())) == expected
    monkeypatch.setattr(bloom, "bloom_filter", full)
    assert sorted(map(tuple, near_duplicates.without_near_duplicates(documents).collect())) == expected


def test_shards_are_even_and_keep_copies_together(spark, documents):
    rows = [(i, f"text {i % 150}" if i < 600 else f"single {i}") for i in range(1000)] + [(None, None), (7, "text 7"), *((i, "hot") for i in range(2000, 2500))]
    found = balanced_shards(documents(rows), 8).collect()
    places = {}
    for r in found:
        places.setdefault(r.shard, []).append(r.slot)
    sizes = [len(p) for p in places.values()]
    assert len(found) == len(rows) and len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    shards = {}
    for r in found:
        if r.doc_id is not None and r.doc_id < 600:
            shards.setdefault(r.doc_id % 150, set()).add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 4
    assert balanced_shards(documents([(1, "x")]).limit(0), 8).count() == 0


def test_no_group_is_split_while_it_fits_somewhere(spark, documents):
    texts = [f"{size} {i}" for size, groups in ((100, 6), (9, 40), (2, 3000)) for i in range(groups) for _ in range(size)]
    rows = list(enumerate([*texts, *(f"single {i}" for i in range(40))]))
    shards = {}
    for r in balanced_shards(documents(rows), 8).collect():
        shards.setdefault(rows[r.doc_id][1], set()).add(r.shard)
    assert [t for t, s in shards.items() if len(s) > 1] == []


def test_archives_index_and_look_up(spark, tmp_path):
    long = "<p>é\r\n\r\n</p>" * 200
    rows = [(1, "http://a.org/x", long), (2, "http://b.a.org/", long), (3, None, "small"), (4, "http://a.org/x", "small"), (None, "bad url\n", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    web_archive.write_archives(pages, str(tmp_path / "warc"))
    captures = web_archive.read_archives(spark, str(tmp_path / "warc"))
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in captures.collect()}
    size = len(long.encode())
    assert found == {1: ("revisit", 2, size), 2: ("response", None, size), 3: ("response", None, 5), 4: ("response", None, 5), None: ("response", None, 0)}
    web_archive.write_index(captures, str(tmp_path / "index"))
    hits = list(web_archive.look_up(spark, str(tmp_path / "index"), "https://a.org/x#part"))
    assert [c["page_id"] for c, _ in hits] == [1, 4]
    assert web_archive.parse_record(hits[1][1])[2] == b"small"
    assert not list(web_archive.look_up(spark, str(tmp_path / "index"), "http://c.org/"))
    assert [c["url"] for c, _ in web_archive.look_up(spark, str(tmp_path / "index"), "bad url\n")] == ["bad%20url%20"]


def test_rules_then_list(spark):
    rules = [("allow", "org", "/"), ("block", "a.org", "/en/1")]
    rows = [(1, "http://A.org/en/12"), (2, "http://b.a.org/en/2?q"), (3, "http://xa.com/bad/"), (4, "http://xa.com/good"), (5, None), (6, "no host"), (7, "http://forg/"), (3, "http://xa.com/bad/")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    listed = spark.createDataFrame([("https://XA.com/bad#x",), (None,)], "url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(pages, listed, rules).collect()}
    assert found == {1: ("a.org/en/1", "block"), 2: ("org/", "allow"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow")}
    assert url_filter.filter_urls(pages, listed, rules).count() == len(rows)


def test_quality_model_on_held_out_texts(spark, documents):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(300)]
    rows = [(i, (" | " if i % 4 == 0 else " ").join(rng.choices(words, k=60))) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(800)] + [(None, 1), (1, None)], "doc_id bigint, quality int")
    model = quality_model.fit_quality_model(documents(rows), labels)
    scored = quality_model.score_quality(documents([*rows, (None, None), (900, "")]), model)
    assert "score_" in scored.columns
    found = scored.withColumn("aside", quality_model.held_out(scored.doc_id)).collect()
    aside = [r for r in found if r.aside and r.doc_id < 800]
    assert len(aside) > 100 and sum((r.score_ >= 0.5) == (r.doc_id % 4 > 0) for r in aside) > 0.97 * len(aside)
    assert all(0 <= r.score_ <= 1 for r in found)
