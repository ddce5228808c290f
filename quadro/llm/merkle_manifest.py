"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Each row is a leaf.  The leaves of a group stand in order of their ids in a tree whose nodes are the
hashes of up to eight children, and the groups' roots are the leaves of a last tree.

No leaf is sorted.  Bitmaps of the ids, 64 to a word, are merged by group, and words without ids are left
out.  A directory tells how many leaves stand before each word, so that counting the bits below an id gives
its leaf's place.  The place says which slot of which array the leaf takes, and each array of 8^4 slots is
then reduced to one node by itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.llm.tables import join_by_key, saved

CHILDREN = 8
#: Levels of a tree that one task reduces at once, and the leaves below them.
LEVELS = 4
SLOTS = CHILDREN**LEVELS
#: A window of the directory spans 2^20 entries at most.
DIRECTORY_BITS = 20
#: Stands for a null id.
NO_ID = -(1 << 63)
#: The tree of the groups' roots; groups have names that are empty or begin with "=".
TOP = "top"
PATH = "array<struct<before string, after string>>"


def leaf_hash(fields: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's fields: ``-`` for a null, else the count of UTF-8 bytes, a colon and the value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with the ``siblings`` of ``merkle_manifest``."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def with_place(rows: DataFrame, ids: list[str]) -> DataFrame:
    """``rows`` with ``place`` and ``size``: how many rows of the same ``tree`` stand before each one in order of
    the whole-number ``ids``, and how many there are.  The last of the ids must be unique.
    """
    first, *rest = ids
    word, bit = F.shiftright(first, 6), F.col(first).bitwiseAND(F.lit(63)).cast("int")
    shifted = lambda number: F.call_function("shiftleft", F.expr(number), bit)
    keyed = rows.withColumn("_word", F.concat(word.cast("string"), F.lit(":"), "tree"))
    words = keyed.groupBy("_word", F.col("tree").alias("_tree"), word.alias("_at")).agg(F.bit_or(shifted("1L")).alias("_bits"), F.count("*").alias("_rows"))
    words = saved(words, "bitmaps")
    most = words.agg(F.sum("_rows").alias("rows"), (F.max("_at") - F.min("_at")).alias("span"), F.max(F.col("_rows") - F.bit_count("_bits")).alias("repeats")).first()

    # The directory: rows before each word within a stretch of words, before the stretch within a longer one, and so on.
    directory, before = words.withColumn("_before", F.lit(0)), "_before + coalesce(sum(_rows) over (partition by _tree{} order by _node rows between unbounded preceding and 1 preceding), 0)"
    for shift in range(0, max((most.span or 0).bit_length(), 1), DIRECTORY_BITS):
        last = (most.span or 0) >> shift + DIRECTORY_BITS == 0
        stretch = "" if last else f", shiftright(_at, {shift + DIRECTORY_BITS})"
        if shift == 0:
            directory = directory.withColumn("_node", F.col("_at")).withColumn("_before", F.expr(before.format(stretch)))
            continue
        node = F.shiftright("_at", shift)
        above = words.groupBy("_tree", node.alias("_node")).agg(F.sum("_rows").alias("_rows"), F.min("_at").alias("_at"), F.lit(0).alias("_before"))
        above = above.select("_tree", "_node", F.expr(before.format(stretch)).alias("_more"))
        directory = directory.withColumn("_node", node).join(above, ["_tree", "_node"]).withColumn("_before", F.col("_before") + F.col("_more")).drop("_more")
    sizes = words.groupBy("_tree").agg(F.sum("_rows").alias("size"))
    directory = directory.join(sizes, "_tree").select("_word", "_bits", "_rows", "_before", "size")
    smaller = F.bit_count(F.col("_bits").bitwiseAND(F.bitwise_not(shifted("-1L"))))
    if not most.repeats:
        placed = join_by_key(keyed, directory, "_word", "_rows", most.rows or 0)
        return placed.withColumn("place", F.col("_before") + smaller).drop("_word", "_bits", "_rows", "_before")

    # Some ids have several rows.  Those words also tell which, and the rows of such an id are ranked by the other ids.
    crowded = keyed.join(F.broadcast(words.where("_rows > bit_count(_bits)").select("_word")), "_word", "left_semi")
    copies = crowded.groupBy("_word", F.col(first).alias("id")).agg(F.count("*").alias("copies")).where("copies > 1")
    repeated = copies.groupBy("_word").agg(F.collect_list(F.struct("id", (F.col("copies") - 1).alias("more"))).alias("_repeated"))
    placed = join_by_key(keyed, directory.join(repeated, "_word", "left"), "_word", "_rows", most.rows)
    more = F.aggregate(F.coalesce("_repeated", F.array()), F.expr("0L"), lambda n, r: n + F.when(r["id"] < F.col(first), r["more"]).otherwise(0))
    several = F.coalesce(F.exists("_repeated", lambda r: r["id"] == F.col(first)), F.lit(False))
    start, tree, size = (f"_{name}_{first}" for name in ("start", "tree", "size"))
    placed = placed.withColumns({start: F.col("_before") + smaller + more, "_several": several}).drop("_word", "_bits", "_rows", "_before", "_repeated")
    placed = saved(placed, "places")
    among = placed.where("_several").drop("_several").withColumnsRenamed({"tree": tree, "size": size})
    among = with_place(among.withColumn("tree", F.concat(F.col(first).cast("string"), F.lit(":"), tree)), rest)
    among = among.drop("tree", "size").withColumnsRenamed({tree: "tree", size: "size"}).withColumn("place", F.col("place") + F.col(start))
    alone = placed.where("not _several").drop("_several").withColumn("place", F.col(start))
    return alone.unionByName(among).drop(start)


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with their ``place`` in order of ``name``: the place in a sorted part, and the rows in the parts before."""
    rows = rows.repartitionByRange(name).sortWithinPartitions(name).withColumn("at", F.monotonically_increasing_id())
    rows = saved(rows.withColumn("part", F.shiftright("at", 33)), "numbers")
    parts = rows.groupBy("part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = parts.select("part", "first", F.expr("coalesce(sum(n) over (order by part rows between unbounded preceding and 1 preceding), 0)").alias("before"))
    return rows.join(F.broadcast(before), "part").withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("at", "part", "first", "before")


def _arrays(nodes: pa.Table) -> tuple[list[int], list[list[str]]]:
    """(slot of each row, nodes of each level from the slots up) of one array."""
    slots = [p % SLOTS for p in nodes.column("place").to_pylist()]
    level = [""] * len(slots)
    for slot, node in zip(slots, nodes.column("node").to_pylist(), strict=True):
        level[slot] = node
    levels, size = [level], nodes.column("size")[0].as_py()
    # A tree higher than this array needs all its levels, even for a single slot.
    while len(levels) <= LEVELS and size > 1:
        level = [sha256("".join(level[i : i + CHILDREN]).encode()).hexdigest() for i in range(0, len(level), CHILDREN)]
        levels.append(level)
        size = -(-size // CHILDREN)
    return slots, levels


def _reduced(nodes: DataFrame) -> DataFrame:
    """The node above each array of ``nodes`` (tree, place, size, node), with its own place and size."""

    def run(key: tuple[pa.Scalar, ...], array: pa.Table) -> pa.Table:
        size = -(-array.column("size")[0].as_py() // SLOTS)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [size], "node": _arrays(array)[1][-1]})

    arrays = nodes.select("tree", "place", "size", "node").groupBy("tree", F.expr(f"place div {SLOTS}").alias("array"))
    return saved(arrays.applyInArrow(run, "tree string, place bigint, size bigint, node string"), "nodes")


def _up(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the levels above their arrays, up to one node for each tree."""
    levels, size = [nodes, _reduced(nodes)], nodes.agg(F.max("size")).first()[0] or 1
    while size > SLOTS:
        levels.append(_reduced(levels[-1]))
        size = -(-size // SLOTS)
    return levels


def _down(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with the subroot and siblings of each node, from those of the ``top`` one."""
    for nodes in levels[-2::-1]:
        top = _with_siblings(nodes, top)
    return top


def _with_siblings(nodes: DataFrame, above: DataFrame) -> DataFrame:
    names = nodes.columns

    def run(array: pa.Table, above: pa.Table) -> pa.Table:
        slots, levels = _arrays(array)
        subroot, up = above.column("subroot")[0].as_py(), above.column("siblings")[0].as_py()
        paths = []
        for slot in slots:
            path = []
            for level in levels[:-1]:
                first = slot - slot % CHILDREN
                path.append({"before": "".join(level[first:slot]), "after": "".join(level[slot + 1 : first + CHILDREN])})
                slot //= CHILDREN
            paths.append(path + up)
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        rows = array.select(names).append_column("subroot", pa.array([subroot] * len(slots), pa.string()))
        return rows.append_column("siblings", pa.array(paths, kind))

    arrays = nodes.withColumn("array", F.expr(f"place div {SLOTS}")).groupBy("tree", "array")
    above = above.select("tree", F.col("place").alias("array"), "subroot", "siblings").groupBy("tree", "array")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return arrays.cogroup(above).applyInArrow(run, f"{fields}, subroot string, siblings {PATH}")


def merkle_manifest(rows: DataFrame, group: str, row_id: str, fields: Sequence[str], carried: dict[str, Column] | None = None) -> DataFrame:
    """One row for each of ``rows``: its id, leaf, subroot, root and siblings, and the columns ``carried``.

    A leaf is the hash of the row's ``fields``.  In each tree the leaves of a ``group`` stand in order of the whole
    number ``row_id``, a null first; rows that repeat it stand in order of their leaves.  Groups stand in the
    order of their names' bytes, a null first.  ``siblings`` has what stands ``before`` and ``after`` the node
    at each level, from the leaf up; ``folded`` leads from a leaf and its siblings to the root.  Without rows the
    result is empty.
    """
    carried = {f"carried_{i}": (name, c) for i, (name, c) in enumerate((carried or {}).items())}
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(row_id).cast("bigint").alias("row_id"),
        leaf_hash(fields).alias("node"), *(c.alias(at) for at, (_, c) in carried.items()),
    )
    # Leaves that share an id go by their first 60 bits.
    leaves = leaves.withColumns({
        "id": F.coalesce("row_id", F.lit(NO_ID)), "start": F.conv(F.left("node", F.lit(15)), 16, 10).cast("bigint"), "row": F.monotonically_increasing_id()
    })
    leaves = saved(with_place(saved(leaves, "leaves"), ["id", "start", "row"]).drop("id", "start", "row"), "leaves")
    levels = _up(leaves)

    groups = _numbered(levels[-1].select(F.col("tree").alias("name"), "node"), "name")
    tops = _up(groups.select(F.lit(TOP).alias("tree"), "place", F.lit(groups.count()).cast("bigint").alias("size"), "node", "name"))
    root = tops[-1].select(F.lit(TOP).alias("tree"), "place", F.lit(None).cast("string").alias("subroot"), F.array().cast(PATH).alias("siblings"))
    subroots = _down(tops, root).select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("node").alias("subroot"), "siblings")
    return _down(levels, subroots).select(
        F.col("row_id").alias(row_id), F.col("node").alias("leaf"), "subroot", F.lit(tops[-1].select("node").scalar()).alias("root"), "siblings",
        *(F.col(at).alias(name) for at, (name, _) in carried.items()),
    )
