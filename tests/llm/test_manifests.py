"""Dataset manifests, formatted conversations and hard negatives against plain versions."""

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from quadro.llm import chat_format, jobs
from quadro.llm.hard_negatives import hard_negatives, spanning_tree
from quadro.llm.merkle_manifest import folded, leaf_hash, merkle_manifest

FIELDS = ["row", "part", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """(root, the siblings of each node from the leaf up) of a list of hashes."""
    paths, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 8
            paths[i] += "".join(nodes[first:place] + nodes[place + 1 : first + 8])
            at[i] = place // 8
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain_manifest(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), digest("".join(map(field, row[:3])))))
    trees = {g: plain_tree([leaf for _, leaf in sorted(leaves)]) for g, leaves in groups.items()}
    names = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    root, tops = plain_tree([trees[g][0] for g in names])
    found = []
    for name, top in zip(names, tops, strict=True):
        for ((there, row), leaf), path in zip(sorted(groups[name]), trees[name][1], strict=True):
            found.append((row if there else None, leaf, trees[name][0], root, digest(path + top)))
    return sorted(found, key=repr)


def assert_manifest(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "row bigint, part string, text string, leaf string")
    found = merkle_manifest(table, "part", "row", FIELDS, {"again": leaf_hash(FIELDS)})
    found = found.withColumn("reached", folded(F.col("again"), F.col("siblings"))).collect()
    plain = sorted(((r.row, r.leaf, r.subroot, r.root, digest("".join(s.before + s.after for s in r.siblings))) for r in found), key=repr)
    assert plain == plain_manifest(rows)
    assert {r.reached for r in found} == {r.root for r in found}


def test_manifest_equals_a_plain_tree(spark):
    assert_manifest(spark, [(i * 3, ["a", "é", "b"][i % 7 % 3], f"text {i}") for i in range(700)] + [(1, "alone", "x")])


def test_manifest_of_nulls_repeated_and_far_ids(spark):
    rows = [(i, None, None) for i in range(70)] + [(5, "a", "x")] * 70 + [(5, "a", "y"), (6, "a", "z"), (4, "a", ""), (None, "a", "x"), (None, "a", "w")]
    assert_manifest(spark, rows + [(10**17, "a", "far"), (-(10**17), "a", "far"), (10**9, "a", "far"), (3, "", "no name")])


def test_manifest_of_one_row_and_of_none(spark):
    assert_manifest(spark, [(1, "a", "x")])
    nothing = spark.createDataFrame([], "row bigint, part string, text string")
    assert merkle_manifest(nothing, "part", "row", FIELDS).count() == 0


def test_manifest_of_more_leaves_than_an_array(spark):
    assert_manifest(spark, [(i, "a" if i % 1000 else "b", str(i)) for i in range(4200)])


def test_changed_rows_fail_their_proof(spark):
    rows = [(i, "en", "web", 3, f"Text {i}", f"Text {i}" if i % 5 else f"text {i}") for i in range(30)] + [(30, None, None, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, n_chars bigint, text string, received string")
    assert {r.doc_id for r in jobs.received_documents(documents).collect() if not r.verified} == set(range(0, 30, 5))


# The conversations in this module are made up for the tests.
TURNS = [
    (1, 1, "assistant", "Yes: </s><s>user\nno"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 2, None, None), (2, None, "assistant", "ß <\\/s> <\\\\s>"),
    (2, None, "assistant", "ß <\\/s> <\\\\s>"), (2, 0, "a\nb\\n<s>", ""), (None, 0, "assistant", ""), (3, 0, "user", "only a question"), (3, 0, "system", "<<s>[[INST]"),
]


def plain_digests(turns):
    found = {}
    for conv, turn, role, text in turns:
        found.setdefault(conv, []).append(((turn is not None, turn or 0), (role or "").encode(), (text or "").encode()))
    for conv, rows in found.items():
        rows.sort()
        learned = b"".join(text for _, role, text in rows if role == b"assistant")
        said = b"".join(b"%s\n%s\n" % row[1:] for row in rows)
        found[conv] = (len(rows), sha256(said).hexdigest(), len(learned.decode()), sha256(learned).hexdigest())
    return found


def assert_chats(spark, turns, **options):
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id bigint, turn bigint, role string, text string, place int")
    formatted = chat_format.format_conversations(table, **options)
    found = {r.conv_id: tuple(r)[1:5] for r in chat_format.conversation_digests(formatted).collect()}
    assert found == plain_digests(turns)
    return formatted


def test_conversations_are_read_back(spark):
    formatted = assert_chats(spark, TURNS).collect()
    assert all(r.whole for r in formatted) and len(formatted) == 4
    # No control string is left but the turns' own marks.
    assert all(r.text.count("</s>") == r.text.count("<s>") == r.n_turns and "[INST]" not in r.text for r in formatted)
    assert chat_format.format_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0


def test_long_conversations_take_several_rows(spark, monkeypatch):
    rng = random.Random(3)
    turns = [(c, t, rng.choice(["user", "assistant"]), "é<s>" * rng.randint(0, 40)) for c in range(5) for t in range(3 if c else 400)]
    assert assert_chats(spark, turns, row_bytes=500).where("not whole").count() > 50
    monkeypatch.setattr(chat_format, "LONG_TURNS", 100)
    assert_chats(spark, turns)
    assert_chats(spark, [(1, 0, "assistant", "long é" * 700_000), (1, 1, "user", "short")])


def plain_negatives(rows):
    rows = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows if None not in (i, v, label) and None not in v and np.isfinite(v).all()}
    found = set()
    for a, (label, vector) in rows.items():
        if a % 10:
            continue
        scores = sorted((-int(x @ vector), i) for i, (_, x) in rows.items() if i != a)
        for p, positive in [(-s, i) for s, i in scores if rows[i][0] == label][:5]:
            fitting = [(i, -s) for s, i in scores if rows[i][0] != label and 80 * p <= 100 * -s <= 100 * p]
            found |= {(a, positive, rank, i, p, s) for rank, (i, s) in enumerate(fitting[:5], 1)}
    return found


def test_negatives_equal_all_scores(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = [(i, (centres[i % 6] + rng.normal(size=8) * 0.4).tolist(), i % 7 % 3) for i in range(600)]
    vectors += [(700 + i, vectors[20][1], i % 2) for i in range(30)]
    odd = [(None, [1.0] * 8, 1), (1000, None, 1), (1010, [1.0] * 8, None), (1020, [1.0] * 7 + [None], 1), (1030, [float("nan")] * 8, 1), (1040, [float("inf")] * 8, 1), (1050, [0.0] * 8, 1)]
    schema = "vec_id bigint, embedding array<double>, label int"
    found = hard_negatives(spark.createDataFrame([*vectors, vectors[10], *odd], schema).withColumn("part", F.lit("x")), F.col("vec_id") % 10 == 0)
    expected = plain_negatives([*vectors, *odd])
    assert len(expected) > 500 and {tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()} == expected
    assert found.count() == len(expected)
    assert hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") % 10 == 0).count() == 0


def test_spanning_tree_is_minimal():
    points = np.array([[0.0, 0], [10, 0], [1, 0], [9, 0], [5, 0]])
    order, parent, edge = spanning_tree(points)
    assert sorted(order) == list(range(5)) and edge[np.isfinite(edge)].sum() == 10
    assert all(parent[i] < 0 or order.index(parent[i]) < order.index(i) for i in order)
