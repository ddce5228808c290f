"""Text operators against plain versions of their rules."""

import os
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from quadro.llm import benchmark_leaks, language_divergence, personal_data, token_files
from quadro.llm.bpe_automaton import TokenAutomaton, encode_documents

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")


def library():
    tokenizers = pytest.importorskip("tokenizers")
    return tokenizers.Tokenizer.from_file(VOCABULARY)


def edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row), row.index(min(row))


def test_edit_search_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(1500):
        pattern = "".join(rng.choices("ab c", k=rng.randint(1, 12)))
        text = "".join(rng.choices("ab c", k=rng.randint(0, 20)))
        assert benchmark_leaks.edit_search(pattern, text) == edit_distance(pattern, text)


def test_leaks_are_found_within_the_edit_budget(spark, documents):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400)]
    item = " ".join(words[:30])
    budget = len(benchmark_leaks.plain(item)) // benchmark_leaks.PIECE_CHARS - 1
    places = rng.sample(range(len(item)), budget)
    edited = "".join("z" if i in places and c != " " else c for i, c in enumerate(item))
    around = " ".join(words[100:200])
    rows = [(1, f"{around} {item.upper()}, {around}"), (2, f"{around}\n{edited} {around}"), (3, around), (None, item), (4, None), (5, ""), (5, ""), (6, " ".join(words[:12]))]
    items = spark.createDataFrame([(7, item), (8, None), (9, " . "), (7, item)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in benchmark_leaks.benchmark_leaks(documents(rows), items).collect()}
    assert found.keys() == {(1, 7), (2, 7), (None, 7)}
    assert found[1, 7] == 0 and 0 < found[2, 7] <= budget
    kept = benchmark_leaks.without_benchmark_leaks(documents(rows), items)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 5, 6] and kept.columns == documents(rows).columns


# Personal data in this module is made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            check = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and check == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def test_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    parts = ["1", "12", ".", "-", " ", "@", "a", "b.c", "+", "+1", "(", ")", "4111 1111 1111 1111", "255", "256", "1.2.3.4", "x@y.z", "%", "é", "😀", "\n"]
    for _ in range(10_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 16)))
        assert [s[:3] for s in personal_data.find_spans(text) if s[0] in personal_data.ALWAYS] == plain_spans(text)


def test_context_decides_on_ambiguous_numbers():
    assert [s[0] for s in personal_data.find_spans("Her social security number is 123-45-6789.")] == ["ssn"]
    assert personal_data.find_spans("Part 123-45-6789 is out of stock.") == []
    assert [s[0] for s in personal_data.find_spans("DE89 3704 0044 0532 0130 00")] == ["iban"]
    assert personal_data.find_spans("DE88 3704 0044 0532 0130 00") == []


def test_accounts_are_found_among_capitals_and_numbers():
    german, british, norwegian, other = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO9386011117947", "DZ58 0002 1000 0111 3000 0005 70"
    for text in (f"{german} BIC COBADEFFXXX", f"REF AB12 {german} 2024", f"{german} {british} {norwegian} EUR 100", f"TO {other} FROM {british} NOW"):
        masked = text
        for account in (german, british, norwegian, other):
            masked = masked.replace(account, "[IBAN]")
        assert personal_data.mask(text) == masked


def test_masking_keeps_rows_and_columns(spark, documents):
    rows = documents([(1, "mail a@b.org or 1.2.3.4"), (None, None), (2, ""), (2, "")])
    masked = personal_data.mask_personal_data(rows)
    assert masked.columns == rows.columns
    assert Counter(r.text for r in masked.collect()) == Counter(["mail [EMAIL] or [IP]", None, "", ""])


def plain_counts(text):
    words = [w for w in re.split("[ \t\n\v\f\r]+", text or "") if w]
    lines = [x for x in (text or "").split("\n") if re.search("[^ \t\n\v\f\r]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_text_counts_equal_plain_ones(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "b", "éa", " ", "\n", "#", "\x85", " \n"], k=rng.randint(0, 120))) for _ in range(200)] + [None, "", "word " * 5000]
    frame = spark.createDataFrame([(i, None if i % 3 else "en", t) for i, t in enumerate(texts)], "doc_id bigint, lang string, text string")
    for r in language_divergence.judge_texts(frame).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id])
        assert not (r.base_failed and r.kept)
    assert language_divergence.judge_texts(frame.limit(0)).count() == 0


def test_a_language_needs_good_texts_and_common_words(spark):
    # Made-up languages of 40 words each, and texts of random letters under names and lengths of their own.
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    rows = []
    for lang in range(20):
        words = [word() for _ in range(40)]
        rows += [(True, f"l{lang}", " ".join(rng.choices(words, k=600))) for _ in range(10)]
        # Good texts stay under a wrong language, or under none.
        rows += [(True, other, " ".join(rng.choices(words, k=200))) for other in (f"l{lang - 1}", None, "few")]
    for lang, texts in (("junk", 30), ("rare junk", 2), (None, 30), ("l0", 1)):
        rows += [(False, lang, " ".join(word() for _ in range(400))) for _ in range(texts)]
    frame = spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(rows)], "doc_id bigint, lang string, text string")
    found = {r.doc_id: r for r in language_divergence.judge_texts(frame).collect()}
    assert [found[i].kept for i in range(len(rows))] == [row[0] for row in rows]


def test_scripts_differ_in_their_characters(spark):
    # Made-up text: the same words in Latin letters, and in Cyrillic ones under the same language.
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)]
    texts = [" ".join(rng.choices(words, k=600)) for _ in range(12)]
    texts.append(" ".join(rng.choices(words, k=600)).translate({i: i - 97 + 0x430 for i in range(97, 123)}))
    frame = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], "doc_id bigint, lang string, text string")
    found = {r.doc_id: r for r in language_divergence.judge_texts(frame).collect()}
    assert found[12].char_distance > language_divergence.FARTHEST_CHARS > max(found[i].char_distance for i in range(12))


@needs_vocabulary
def test_automaton_encodes_as_the_library_does(spark, documents):
    tokenizer, automaton = library(), TokenAutomaton(open(VOCABULARY, encoding="utf-8").read())
    rng = random.Random(5)
    parts = ["a", "aa", " ", "  ", "\n", "the", "'s", "é", "漢", "23", "<|endoftext|>", "<|end", "\t", "\r\n", "😀", "\x1c", "\x85", "!", "ing", "\x00", "Zwischen"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    for text, ids in zip(texts, automaton.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert automaton.decode(ids) == text
    rows = encode_documents(documents([(1, "the same"), (1, "the same"), (None, None)]), VOCABULARY).collect()
    assert sorted((r.n_tokens, r.decoded) for r in rows) == [(0, ""), (2, "the same"), (2, "the same")]


def test_blocks_round_trip():
    rng = np.random.default_rng(6)
    for most in (1, 2, 300, 50_257, 1 << 32):
        for size in (1, 2, 1000, 1024):
            ids = rng.integers(0, most, size).astype(np.uint32)
            assert (token_files.unpack_block(memoryview(token_files.pack_block(ids) + b"rest"), size) == ids).all()


@needs_vocabulary
def test_token_files_hold_every_document_in_order(spark, tmp_path, documents):
    tokenizer = library()
    rows = [(5, "five five"), (2, None), (None, "no id"), (9, "a  b " * 3000), (5, "five five"), (-3, "")]
    token_files.write_token_files(documents(rows), VOCABULARY, str(tmp_path / "ids"))
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, -3, 2, 5, 5, 9]
    texts, start = dict(rows), 0
    for r in found:
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@needs_vocabulary
def test_a_word_is_encoded_once_whatever_marks_follow_it(monkeypatch):
    class Counted:
        """The library's tokenizer and its model, with a list of what the model got."""

        def __init__(self):
            self.inner, self.model, self.seen = library(), self, []

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def tokenize(self, text):
            self.seen.append(text)
            return self.inner.model.tokenize(text)

    texts = ["a house, house! house### house.\nThe house%%.\nThe house", "a house; été, été&& été.\nÉté.. end"]
    expected = [library().encode(text, add_special_tokens=False).ids for text in texts]
    counted = Counted()
    monkeypatch.setattr("tokenizers.Tokenizer", SimpleNamespace(from_file=lambda path: counted))
    monkeypatch.setattr(token_files.SparkFiles, "get", lambda name: VOCABULARY)
    encoder = token_files._encoder.__wrapped__("vocabulary")
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected
    assert counted.seen.count("Ġhouse") == counted.seen.count("The") == 1


@needs_vocabulary
def test_words_are_encoded_as_in_their_text(monkeypatch):
    monkeypatch.setattr(token_files, "WORDS", 40)
    tokenizer, rng = library(), random.Random(7)
    encoder = token_files.WordEncoder(tokenizer)
    parts = ["a", " ", "  ", "\n", "the", "'s", "'", "é", "×", "÷", "漢", "23", "<|endoftext|>", "<|end", "oftext|>", "\t", "\r\n", "😀", "\x1c", "\x85",
             "\xa0", "\u3000", "”", "œ", "!", "\x00", "\u0301", "²", "ing", "x" * 70,
             "Привет", "в", "\u2009", "\u1680", "\u2028"]
    for _ in range(200):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(50)]
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
        assert found == [encoded.ids for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert all(len(word) <= token_files.LONGEST for word in [*encoder.newer, *encoder.older])
    assert encoder.encode([]) == [] and encoder.encode(["", ""]) == [b"", b""]


@needs_vocabulary
def test_known_words_and_plain_marks_need_no_pipeline():
    tokenizer, words, rest = library(), [], []
    model = SimpleNamespace(tokenize=lambda word: words.append(word) or tokenizer.model.tokenize(word))
    pipeline = lambda texts, **options: rest.extend(texts) or tokenizer.encode_batch_fast(texts, **options)
    encoder = token_files.WordEncoder(SimpleNamespace(model=model, get_added_tokens_decoder=tokenizer.get_added_tokens_decoder, encode_batch_fast=pipeline))
    for text in ('The house (1999), "Été/house" house-\n\n- The', "- house (1999) house.\tThe"):
        assert np.frombuffer(*encoder.encode([text]), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert rest == [] and len(words) == len(set(words))
    encoder.encode(["кот спит", " спит кот"])
    assert sorted(rest) == [" кот", " спит", "кот"]


def test_portions_keep_all_rows(monkeypatch):
    monkeypatch.setattr(token_files, "PORTION", 10)
    texts = ["", None, "x" * 35, "abc", "défg", "", "hij", "klm", None]
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(rows, pa.string())}) for rows in (texts, [], ["a"])]
    portions = [portion.column("text").to_pylist() for portion in token_files._portions(iter(batches))]
    assert sum(portions, []) == [*texts, "a"] and len(portions) > 4
