"""Verdicts on URLs from a list of canonical URL prefixes.

A rule is a host and the beginning of a path; it fits that host and all its
subdomains.  Every prefix of a URL that could be a rule is looked up in a
blocked Bloom filter of the list: each rule sets a few bits in one 64-bit word.
What passes goes to an exact join with the list, which removes false positives,
so the filter's size changes only the speed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter for each rule, bits each rule sets, and the most words of 64 bits.
BITS_PER_RULE, BITS_SET, MOST_WORDS = 16, 4, 1 << 17
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word(key: str, words: int) -> Column:
    return F.expr(f"cast(pmod(xxhash64({key}), {words}) as int)")


def _bits(key: str) -> Column:
    """The bits that a key sets in its word."""
    places = [f"shiftleft(1L, cast(shiftright(xxhash64({key}, 1), {6 * n}) & 63 as int))" for n in range(BITS_SET)]
    return F.expr(" | ".join(places))


def bloom_filter(keys: DataFrame, column: str, words: int) -> Column:
    """The filter of a column's values: an array of ``words`` 64-bit words, as a
    scalar subquery that Spark computes once."""
    filled = keys.groupBy(_word(column, words).alias("place")).agg(F.bit_or(_bits(column)).alias("bits"))
    every = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("place")).join(filled, "place", "left")
    ordered = F.array_sort(F.collect_list(F.struct("place", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(ordered.getField("bits")).scalar()


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` for each page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  The
    longest rule that fits wins; of equally long ones the one with the longer
    host, of the same rule listed twice the one that blocks.  A URL that no rule
    fits is not listed: its rule is null and its verdict allow.  A null URL, or
    one without ``://``, has an empty host and path.  Repeated rows return a row
    each.  A rule without a host fits nothing.
    """
    listed = rules.where("host <> ''").select(
        F.concat(F.translate("host", UPPER, LOWER), F.coalesce("path", F.lit(""))).alias("key"),
        F.length("host").alias("host_length"),
        F.length(F.coalesce("path", F.lit(""))).alias("path_length"),
        F.col("verdict").alias("ruled"),
    )
    # The list says how large the filter is and how long its paths are: a few small numbers.
    size = listed.agg(F.count("*").alias("n"), F.sort_array(F.collect_set("path_length")).alias("lengths")).first()
    words = max(1, min(MOST_WORDS, -(-size.n * BITS_PER_RULE // 64)))
    lengths = ", ".join(map(str, size.lengths)) or "0"

    parsed = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    prefixes = F.expr(f"""
        flatten(transform(
            sequence(1, size(split(host, '[.]'))),
            n -> transform(
                filter(array({lengths}), l -> l <= length(path)),
                l -> concat(array_join(slice(split(host, '[.]'), n, size(split(host, '[.]'))), '.'), left(path, l))
            )
        ))""")
    # Each page also has a null prefix, which stands for the page itself.
    prefixed = parsed.withColumn("key", F.explode(F.concat(F.array(F.lit(None).cast("string")), prefixes)))
    held = F.element_at(bloom_filter(listed, "key", words), _word("key", words) + 1)
    hits = prefixed.where(F.col("key").isNull() | (held.bitwiseAND(_bits("key")) == _bits("key")))
    best = F.max(F.when(F.col("ruled").isNotNull(), F.struct(F.length("key"), "host_length", "key", "ruled"))).alias("best")
    judged = (
        hits.join(listed, "key", "left")
        .groupBy("id", "host", "path")
        .agg(best, F.count(F.when(F.col("key").isNull(), 1)).cast("int").alias("copies"))
    )
    return judged.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.ruled", F.lit("allow")).alias("verdict")
    )
