"""Allow and block lists for URLs: a Bloom filter sifts, a hash join decides.

A rule names a host and the start of a path, and fits that host and all its
subdomains.  A URL's possible rules are therefore its host suffixes joined with
its path prefixes, of the lengths that occur in the list.  Most of these keys
are on no list; a blocked Bloom filter of the listed keys drops them where they
are made, and an exact join with the list removes the filter's false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.llm import bloom
from curato.llm.storage import stored


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    return (lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _listed(rules: DataFrame) -> DataFrame:
    """One row per listed key; a key both allowed and blocked counts as blocked."""
    return rules.where(F.col("host").isNotNull() & (F.col("host") != "")).select(
        lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict") \
        .groupBy("host", "path").agg(F.max_by("verdict", F.col("verdict") == "block").alias("verdict")) \
        .select(F.concat("host", "path").alias("rule"), "verdict",
                (F.length("host") - F.length(F.replace("host", F.lit("."))) + 1).alias("labels"),
                F.length("path").alias("prefix"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               unlisted: str = "allow") -> DataFrame:
    """The rule and verdict for the URL of every row.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest fitting rule
    wins (of equally long ones, that with the longer host).  URLs that no rule
    fits, null URLs and texts without a host get a null rule and the verdict
    ``unlisted``.  Repeated rows stay; other columns are ignored.  Returns the
    id, ``host``, ``path``, ``rule`` and ``verdict``.
    """
    listed = _listed(rules)
    host, path = host_and_path(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))

    # Each shape is a number of host labels and a path length; URLs bound both, whatever the list's size.
    shapes = listed.select("labels", "prefix").distinct().collect()
    sizes = F.lit([[s["labels"], s["prefix"]] for s in shapes]) if shapes else F.lit(None).cast("array<array<int>>")
    labels = F.length("host") - F.length(F.replace("host", F.lit("."))) + 1
    fitting = F.filter(sizes, lambda s: (s[0] <= labels) & (s[1] <= F.length("path")))
    keys = F.transform(fitting, lambda s: F.concat(
        F.call_function("substring_index", F.col("host"), F.lit("."), -s[0]), F.substr("path", F.lit(1), s[1])))

    blocks = bloom.block_count(listed.count())
    sieve = bloom.filter_blocks(listed.select(F.xxhash64("rule").alias("key")), "key", blocks)
    possible = urls.where(F.col("host") != "").select("host", "path", F.explode(keys).alias("rule")) \
        .withColumn("key", F.xxhash64("rule")) \
        .withColumn("block", bloom.block_of(F.col("key"), blocks)) \
        .join(F.broadcast(sieve), "block").where(bloom.may_contain("key")) \
        .select("host", "path", "rule").distinct()
    # Written, so that adaptive execution can split the join of a URL that very many rows have.
    decided = stored(possible.join(listed, "rule").groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("length"), "labels", "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict"), "judged-urls")
    return urls.join(decided, ["host", "path"], "left").select(
        F.col("id").alias(id_column), "host", "path", "rule",
        F.coalesce("verdict", F.lit(unlisted)).alias("verdict"))
