"""URL filtering by prefix rules and by a list of blocked addresses.

Rules name a host and the start of a path, and the longest that fits decides.  Other pages are
looked up in the list: a blocked Bloom filter passes possible hits, and an exact join on the
canonical address removes the false ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.llm.bloom import with_possible


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path); both are empty for a null or a URL without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = lower_ascii(F.regexp_extract(after, r"\A[^/?#]*", 0))
    path = F.regexp_extract(after, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def canonical(url: Column) -> Column:
    """Host, path without final slashes, and query; null where there is no host."""
    host, path = split_url(url)
    query = F.regexp_extract(url, r"\A[^?#]*(\?[^#]*)", 1)
    return F.when(host != "", F.concat(host, F.regexp_replace(path, r"/+\z", ""), query))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """page_id, url, host, path, rule and verdict of each row of ``pages`` (page_id, url).

    ``rules`` are (allow or block, host, path): a rule fits its host and all subdomains where the
    path starts with the rule's.  ``rule`` is the host and path of the longest that fits, or null; then
    ``verdict`` is block if the canonical address is that of a ``url`` in ``listed``, and allow
    otherwise.  Null and broken URLs are allowed.  Repeated rows stay; other columns are ignored.
    """
    url = F.col("url").cast("string")
    host, path = split_url(url)
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), url.alias("url")).withColumns({"host": host, "path": path, "address": canonical(url)})
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, at, start in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((F.col("host") == at) | F.col("host").endswith(f".{at}")) & F.col("path").startswith(start)
        rule, ruled = F.when(fits, F.lit(at + start)).otherwise(rule), F.when(fits, F.lit(verdict)).otherwise(ruled)
    rows = rows.withColumns({"rule": rule, "verdict": ruled})

    addresses = listed.select(canonical(F.col("url").cast("string")).alias("address")).where("address is not null").distinct()
    key = F.xxhash64("address")
    looked_up = with_possible(rows, F.when(F.col("verdict").isNull(), key), addresses.select(key.alias("key")), "possible")
    columns = ["page_id", "url", "host", "path", "rule"]
    sure = looked_up.where("not possible").select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    exact = looked_up.where("possible").join(addresses.withColumn("known", F.lit(True)), "address", "left")
    return sure.unionByName(exact.select(*columns, F.when(F.col("known"), "block").otherwise("allow").alias("verdict")))
