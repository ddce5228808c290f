"""Shards of equal row counts that keep linked documents together: balanced label propagation.

Documents with the same text are linked.  Each starts in the shard of its own hash.  In every
round the documents of a group move to the shard that most of their neighbours are in and that has
room for them.  Moves are granted to the largest groups first, up to each shard's quota; the others
ask their next shard.  At the end no waiting group would fit into any shard.  Documents without links,
and groups that found no room, then fill the places that are left, so that no two shards differ by more
than one row.

Linked documents that stand in the same shard behave alike, so a round works on one row for each
group.  A group larger than a shard is split into parts that fit.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.llm.tables import join_by_key, saved

#: In the last round, groups that their shard refuses take any place that they fit in.
ROUNDS = 8
#: Documents are numbered within this many ranges of group keys times as many hash buckets.
BUCKETS = 64


def _grant(wishes: list, room: list[int], last: bool) -> tuple[list[tuple], bool]:
    """Moves (want, members, shards, ends) for ``wishes`` (want, members, groups), and whether to go on.

    Of the groups with a wish, those up to the first end move to the first shard, and so on.  Refused
    groups hold places elsewhere against smaller ones, and take them if this is the ``last`` round.
    ``room`` is updated.
    """
    moves, held = [], [0] * len(room)
    for members, same in groupby(sorted(wishes, key=lambda r: (-r.members, r.want)), key=lambda r: r.members):
        refused = []
        for want, groups in [(r.want, r.groups) for r in same]:
            fit = min(groups, room[want] // members)
            room[want] -= fit * members
            moves.append((want, members, [want], [fit]))
            if fit < groups:
                refused.append((moves[-1], groups))
        for (_, _, shards, ends), groups in refused:
            over = ends[-1]
            for shard in sorted((s for s, free in enumerate(room) if free >= members), key=room.__getitem__):
                fit = min(groups - over, room[shard] // members)
                over += fit
                room[shard] -= fit * members
                if last:
                    shards.append(shard)
                    ends.append(over)
                else:
                    held[shard] += fit * members
    room[:] = map(sum, zip(room, held, strict=True))
    return moves, any(held)


def _propagate(groups: DataFrame, room: list[int]) -> DataFrame:
    """groups (unit, members, neighbours: shards by votes) with the shard that each moves to, or null."""
    spark, shards = groups.sparkSession, len(room)
    waiting, placed = groups, None
    wish = ["want", "members"]
    before = Window.partitionBy(*wish).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    within = F.row_number().over(Window.partitionBy(*wish, "bucket").orderBy("unit"))
    for turn in range(ROUNDS):
        places = F.array(*map(F.lit, room))
        anywhere = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: ((i + F.pmod("unit", F.lit(shards))) % shards).cast("int"))
        choices = F.filter(F.concat("neighbours", anywhere), lambda s: F.get(places, s) >= F.col("members"))
        asked = waiting.withColumn("want", F.get(choices, F.lit(0))).withColumn("bucket", F.shiftrightunsigned("unit", 58))
        counts = asked.where("want is not null").groupBy(*wish, "bucket").agg(F.count("*").alias("groups"))
        wishes = counts.groupBy(*wish).agg(F.sum("groups").alias("groups")).collect()
        if not wishes:
            break
        moves, more = _grant(wishes, room, turn == ROUNDS - 1)
        moves = spark.createDataFrame(moves, "want int, members bigint, shards array<int>, ends array<bigint>")
        counts = counts.select(*wish, "bucket", F.coalesce(F.sum("groups").over(before), F.lit(0)).alias("before"))
        asked = asked.withColumn("within", within).join(counts, [*wish, "bucket"], "left").join(F.broadcast(moves), wish, "left")
        passed = F.size(F.filter("ends", lambda end: end < F.col("before") + F.col("within")))
        asked = saved(asked.select("unit", "members", "neighbours", F.get("shards", passed).alias("shard")), "moves")
        moved = asked.where("shard is not null").select("unit", "members", "shard")
        placed = moved if placed is None else placed.unionByName(moved)
        waiting = asked.where("shard is null").drop("shard")
        if not more:
            break
    left = waiting.select("unit", "members", F.lit(None).cast("int").alias("shard"))
    return left if placed is None else placed.unionByName(left)


def balanced_shards(documents: DataFrame, shards: int) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard and slot of each row.

    ``documents`` has doc_id and text; other columns are ignored.  Shards' row counts differ by one
    at most, and slots count from 0 in each.  Null texts have size 16 and the checksum of the empty text; they
    are linked with each other.  Repeated rows are documents of their own.
    """
    text = F.col("text").cast("string")
    nodes = saved(
        documents.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("bigint").alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        ),
        "nodes",
    )
    total = nodes.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    part_rows = max(1, total // shards * 9 // 10)
    linked = nodes.groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1")
    # Fewer than two groups for each shard can be larger than a part.
    large = linked.where(F.col("copies") > part_rows).select("text_key", F.ceil(F.col("copies") / part_rows).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id", "size", F.lit("part")), F.coalesce("parts", F.lit(1)))
    nodes = saved(nodes.join(F.broadcast(large), "text_key", "left").withColumn("unit", F.xxhash64("text_key", part)).drop("text_key", "parts"), "nodes")

    first = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    votes = nodes.groupBy("unit", first.alias("shard")).agg(F.count("*").alias("votes"))
    # A hash decides between equal votes, so that no shard is asked more than others.
    vote = F.struct("votes", F.xxhash64("unit", "shard").alias("tie"), "shard")
    groups = votes.groupBy("unit").agg(
        F.sum("votes").alias("members"), F.sort_array(F.collect_list(vote), asc=False)["shard"].alias("neighbours")
    ).where("members > 1")
    free = list(room)
    labels = _propagate(saved(groups, "groups"), free)

    rows = join_by_key(nodes, labels, "unit", "members", total, "left").withColumn("place", F.coalesce("shard", F.lit(shards)))
    bucket = F.shiftrightunsigned("unit", 58) * BUCKETS + F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(BUCKETS))
    rows = saved(rows.withColumn("bucket", bucket).select("doc_id", "size", "text_crc32", "unit", "place", "bucket"), "labels")
    counts = rows.groupBy("place", "bucket").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("place", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("place", "bucket").orderBy("unit", "doc_id", "text_crc32"))
    rank = rows.withColumn("within", within).join(F.broadcast(counts), ["place", "bucket"]).withColumn("rank", F.col("before") + F.col("within") - 1)

    ends = [sum(free[: s + 1]) for s in range(shards)]
    filled = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("rank")))
    shard = F.when(F.col("place") < shards, F.col("place")).otherwise(filled).cast("int")
    # A filled place comes after the shard's granted ones.
    shift = F.array(*(F.lit(room[s] - free[s] - (ends[s] - free[s])).cast("bigint") for s in range(shards)))
    slot = F.when(F.col("place") < shards, F.col("rank")).otherwise(F.col("rank") + F.get(shift, F.col("shard")))
    return rank.withColumn("shard", shard).select("doc_id", "size", "text_crc32", "shard", slot.cast("bigint").alias("slot"))
