"""Judging URLs by lists of host and path rules, with built-in Spark functions alone.

Each URL gives a few keys, one for every form that a rule has: so many labels
from the end of the host and so many characters of the path. A blocked Bloom
filter, in which all bits of a key lie in one 64-bit block, drops keys that no
rule can have; the rest meet the rules in an exact join on the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter never has more blocks than this (2 MB), so it can always be broadcast. Lists of over
#: half a million rules let more keys through to the exact join, which still finds the right ones.
MAX_BLOCKS = 1 << 17
BITS_PER_KEY = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def _labels(host: Column) -> Column:
    return F.split(host, r"\.", -1)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    ``rules (rule, verdict)`` are written as host and path, like
    ``example.net/en/``. A rule fits its host and all subdomains if the URL's
    path starts with the rule's. The longest rule wins, and of equal ones
    ``block``. Where none fits, ``rule`` is null and the verdict ``otherwise``.
    A null URL, and one without ``://``, has an empty host and path. Columns of
    ``pages`` with those four names are replaced; null rules are ignored.
    """
    listed = (rules.where("rule is not null").select("rule", "verdict")
              .withColumn("_host", F.translate(F.regexp_extract("rule", r"^[^/]*", 0), _UPPER, _LOWER))
              .withColumn("_path", F.expr("substring(rule, length(_host) + 1)"))
              .select(F.concat("_host", "_path").alias("rule"), "verdict", F.size(_labels(F.col("_host"))).alias("labels"),
                      F.length("_path").alias("characters"))
              .groupBy("rule", "labels", "characters").agg(F.max("verdict").alias("verdict")))
    forms = [(r["labels"], r["characters"]) for r in listed.select("labels", "characters").distinct().collect()]
    blocks = min(MAX_BLOCKS, max(1, listed.count() // BITS_PER_KEY))

    pages = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    pages = pages.drop("rule", "verdict")
    labels = _labels(F.col("host"))
    keys = [F.when((F.size(labels) >= n) & (F.length("path") >= c),
                   F.concat(F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."), F.substring("path", 1, c)))
            for n, c in forms]
    keyed = (pages.select("host", "path").distinct()
             .withColumn("rule", F.explode(F.array_compact(F.array(*keys, F.lit(None).cast("string"))))))
    bloom = (listed.groupBy(_block(F.col("rule"), blocks).alias("_block"))
             .agg(F.bit_or(_bits(F.col("rule"))).alias("_set")))
    possible = (keyed.withColumn("_block", _block(F.col("rule"), blocks)).join(F.broadcast(bloom), "_block")
                .where(F.col("_set").bitwiseAND(_bits(F.col("rule"))) == _bits(F.col("rule"))))
    best = (possible.join(listed, "rule").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule"), F.col("labels"), F.col("verdict"), F.col("rule"))).alias("_best"))
            .select("host", "path", "_best.rule", "_best.verdict"))
    return pages.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(1)), F.lit(blocks))


def _bits(key: Column) -> Column:
    """A few bits of a 64-bit number, chosen by the key."""
    value = F.xxhash64(key, F.lit(2))
    return reduce(Column.bitwiseOR, (_bit(F.shiftrightunsigned(value, 6 * i)) for i in range(BITS_PER_KEY)))


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(F.lit(63)).cast("int"))
