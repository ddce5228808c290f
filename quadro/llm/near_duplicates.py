"""Near-duplicate documents: circulant MinHash, banding, then exact Jaccard similarity.

Each text is the set of its five-word shingles.  Texts with equal sets form a class, and all
later work is on classes, so copies never meet each other.  A first permutation sends shingles
to places on a ring of 2^32; coordinate ``k`` of the signature is the least value of a second
permutation over those places moved on by ``k``.  Classes that agree in all rows of a band share
a bucket.

Buckets are not expanded into pairs.  Every member is compared with the bucket's centre, and the
links found are merged into components.  Only members still apart from the centre are then
compared with others, and only where a bitmap of each set leaves room for a link: every bit that
one set has and the other lacks is at least one shingle that they don't share.  That is an exact
bound on the similarity, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.llm.bloom import with_possible
from quadro.llm.components import components
from quadro.llm.tables import column_name, join_by_key, saved, small_parts
from quadro.llm.words import U, mix, shingles

WORDS = 5
PERCENT = 75
BANDS, ROWS = 32, 4
#: 64-bit words in the bitmap of a set.  More of them rule out more pairs, by the same exact bound.
BITMAP = 32


def _ring(x: np.ndarray) -> np.ndarray:
    """The second permutation, a bijection on 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def signature(shingle_set: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` coordinates of a non-empty set of 64-bit hashes."""
    places = (mix(shingle_set ^ U(0xD6E8FEB86659FD93)) >> U(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(places), 1024):
        np.minimum(least, _ring(places[None, i : i + 1024] + shifts).min(axis=1), out=least)
    return least


def _class_key(shingle_set: np.ndarray) -> bytes:
    """128 bits that stand for the set."""
    halves = mix(shingle_set ^ U(0xA0761D6478BD642F)).sum(), mix(shingle_set ^ U(0xE7037ED1A0B428DB)).sum()
    return np.array(halves, np.uint64).tobytes()


def _bitmap(shingle_set: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITMAP * 64, np.uint8)
    bits[(shingle_set >> U(20)).astype(np.int64) % len(bits)] = 1
    return np.packbits(bits).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | U(1)
    numbers = mix(np.arange(BANDS, dtype=np.uint64) + U(77))
    for batch in small_parts(batches):
        sizes, keys, bands = [], [], []
        for s in shingles(batch.column("text"), WORDS):
            sizes.append(len(s))
            keys.append(_class_key(s) if len(s) else None)
            if len(s):
                rows = signature(s, BANDS * ROWS).astype(np.uint64).reshape(BANDS, ROWS)
                bands.append(mix((rows * factors).sum(axis=1) + numbers).view(np.int64))
            else:
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
             pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "n_shingles", "class", "bands"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_parts(batches):
        sets = list(shingles(batch.column("text"), WORDS))
        yield pa.RecordBatch.from_arrays(
            [batch.column("class"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
             pa.array([_bitmap(s) for s in sets], pa.list_(pa.int64()))],
            ["class", "shingles", "bits"],
        )


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""
    a = sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(a, "a").join(b, "b").where(100 * shared >= PERCENT * union).select("a", "b")


def _may_link() -> F.Column:
    """False where the sizes and bitmaps (size_a, ones_a, bits_a0, ...) of two sets rule a link out."""
    common = sum(F.bit_count(F.col(f"bits_a{i}").bitwiseAND(F.col(f"bits_b{i}"))) for i in range(BITMAP))
    # shared <= size - (ones - common), and a link needs shared / (both sizes - shared) >= PERCENT / 100.
    least = F.least(F.col("size_a") - F.col("ones_a"), F.col("size_b") - F.col("ones_b"))
    return (100 + PERCENT) * (least + common) >= PERCENT * (F.col("size_a") + F.col("size_b"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row for each row of ``documents`` (doc_id, text): its component of near copies.

    Returns doc_id, text_key (xxhash64 of the text), n_shingles, component_id (the smallest
    doc_id that similar texts lead to), kept (doc_id = component_id) and representative (the row
    has the doc_id and text that stand for its component).  A text without words,
    or a null, is linked with nothing: its component_id is its own doc_id.  Rows without a
    doc_id take part, but are kept only by ``without_near_duplicates``.  Repeated rows get equal
    results.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    signed = saved(
        texts.mapInArrow(_signatures, "doc_id bigint, text_key bigint, n_shingles bigint, class binary, bands array<bigint>"),
        "signatures",
    )
    classes = saved(
        signed.where("class is not null").groupBy("class").agg(
            F.count("*").alias("copies"),
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("sample"),
            F.first("bands").alias("bands"),
        ),
        "classes",
    )
    banded = classes.select("class", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    hits = saved(banded.join(shared, "band"), "buckets")

    # Who shares the most buckets with others is likeliest to be similar to them.
    candidates = saved(
        classes.join(hits.groupBy("class").agg(F.sum("members").alias("company")), "class")
        .select("class", "sample", "company"),
        "candidates",
    )
    # Most texts stand for no candidate; a filter leaves them where they are.
    samples = candidates.select(F.xxhash64("sample.doc_id", "sample.text_key").alias("key"))
    wanted = with_possible(texts, F.xxhash64("doc_id", "text_key"), samples, "wanted").where("wanted").drop("wanted")
    found = wanted.withColumnRenamed("doc_id", "id").join(
        candidates.select("class", "sample"), F.col("id").eqNullSafe(F.col("sample.doc_id")) & (F.col("text_key") == F.col("sample.text_key"))
    ).dropDuplicates(["id", "text_key"])
    sets = saved(found.select("class", "text").mapInArrow(_shingle_sets, "class binary, shingles array<bigint>, bits array<bigint>"), "shingles")

    hits = saved(hits.select("band", "class").join(candidates.select("class", "company"), "class"), "members")
    centres = hits.groupBy("band").agg(F.max(F.struct("company", "class"))["class"].alias("centre"))
    stars = hits.join(centres, "band").where("class <> centre").select(F.col("class").alias("a"), F.col("centre").alias("b"))
    links = saved(_links(stars.distinct(), sets), "links")
    roots = components(links)

    hits = hits.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    groups = hits.groupBy("band").agg(F.max(F.struct("company", "class", "root"))["root"].alias("main"), F.min("root").alias("least"), F.max("root").alias("most"))
    bits = [f"bits{i}" for i in range(BITMAP)]
    maps = sets.select("class", F.size("shingles").alias("size"), *(F.col("bits")[i].alias(b) for i, b in enumerate(bits)))
    maps = maps.withColumn("ones", sum(map(F.bit_count, bits)))
    hits = saved(hits.join(groups.where("least <> most").select("band", "main"), "band").join(maps, "class"), "apart")
    side = lambda x: [F.col("class").alias(x), F.col("root").alias(f"root_{x}"), F.col("size").alias(f"size_{x}"), F.col("ones").alias(f"ones_{x}"), *(F.col(c).alias(c.replace("bits", f"bits_{x}")) for c in bits)]
    rest = hits.where("root <> main").select("band", *side("a")).join(hits.select("band", *side("b")), "band")
    rest = rest.where("root_a <> root_b").where(_may_link())
    more = saved(_links(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), sets), "links")
    stars = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).where("a <> b")
    roots = components(stars.unionByName(more))

    linked = classes.select("class", "copies", "sample").join(roots.withColumnRenamed("node", "class"), "class", "left")
    linked = linked.withColumn("root", F.coalesce("root", "class"))
    least = linked.groupBy("root").agg(F.min("sample").alias("first"))
    groups = saved(linked.join(least, "root").select("class", "copies", "first"), "components")
    rows = signed.select("doc_id", "text_key", "n_shingles", "class")
    total = signed.count()
    out = join_by_key(rows.where("class is not null"), groups, "class", "copies", total).drop("copies")
    alone = rows.where("class is null").withColumn(
        "first", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key").cast(groups.schema["first"].dataType)
    )
    same_id = F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    return out.unionByName(alone).select(
        "doc_id", "text_key", "n_shingles", F.col("first.doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("first.doc_id"), F.lit(False)).alias("kept"),
        (same_id & (F.col("text_key") == F.col("first.text_key"))).alias("representative"),
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each component, and every text without words.

    The row with the smallest doc_id stays, one without a doc_id only where no other has one.
    Rows that repeat both doc_id and text stay once.  All columns are kept.
    """
    key, text_key = column_name(documents, "id_key"), column_name(documents, "text_key")
    stays, goes = column_name(documents, "stays"), column_name(documents, "goes")
    ids = near_duplicates(documents).select(
        F.coalesce("doc_id", F.lit(-1)).alias(key), F.coalesce("text_key", F.lit(0)).alias(text_key), "representative"
    )
    decided = saved(ids.groupBy(key, text_key).agg(F.bool_or("representative").alias("chosen"), F.count("*").alias("copies")), "decisions")
    hashed = F.xxhash64(key, text_key)
    rows = documents.withColumn(key, F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)))
    rows = rows.withColumn(text_key, F.xxhash64(F.col("text").cast("string")))
    # Two filters settle nearly all rows in place.  Only repeated rows and the filters' false hits
    # move to an exact join.
    rows = with_possible(rows, hashed, decided.where("chosen").select(hashed.alias("key")), stays).where(F.col(stays))
    rows = with_possible(rows, hashed, decided.where("not chosen or copies > 1").select(hashed.alias("key")), goes)
    unsure = rows.where(F.col(goes)).join(decided.where("chosen").select(key, text_key), [key, text_key], "left_semi")
    kept = rows.where(~F.col(goes)).unionByName(unsure.dropDuplicates([key, text_key]))
    return kept.drop(key, text_key, stays, goes)
