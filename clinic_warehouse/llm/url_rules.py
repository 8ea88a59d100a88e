"""Allow and block URLs by host and path rules, as a sorted range join.

A rule covers its host, all subdomains, and every path that starts with its
path. Written as the reversed host followed by the path, a rule is a prefix,
and what it covers is one interval of the sorted keys. Intervals of prefixes
nest or are disjoint, so a sweep over the sorted keys needs only a stack of
the open rules:

- a running sum of +1 at each start and -1 at each end is the stack's height;
- the top of the stack is the last rule opened at that height.

Both are window functions. The distinct URLs are dealt evenly over as many
sweeps as there are shuffle partitions, whatever their hosts, and every sweep
gets all rules: no host can fill one task, and no rule list has to fit in
memory.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Neither a host nor a path can hold this character.
_END_OF_HOST = "#"


def url_host(url: Column) -> Column:
    """Host of ``url``, A-Z lower-cased: from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of ``url``: from the end of the host to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column, path: Column) -> Column:
    return F.concat(F.reverse(host), F.lit(_END_OF_HOST), path).cast("binary")


def match_url_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", sweeps: int | None = None
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    Of the rules that cover a URL the one with the longest host wins, then the
    one with the longest path; of two equal rules, ``block``. ``rule`` is that
    rule's host and path, null where none covers the URL, whose verdict is
    then ``default``. Rules with a null are ignored. A null URL, or one
    without ``://``, has an empty host and path. Repeated pages stay repeated;
    columns of ``pages`` that have one of the four names are replaced.
    """
    n = sweeps or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")

    urls = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    # A rule's host is never longer than the longest, so of a host only that many labels matter.
    longest = rules.agg(F.max(F.size(labels))).first()[0] or 1
    parents = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest))), lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i)
    )
    visits = urls.select(
        "host", "path", F.pmod(F.xxhash64("host", "path"), F.lit(n)).alias("sweep"), F.explode(parents).alias("parent")
    ).select(
        "sweep",
        _key(F.col("parent"), F.col("path")).alias("key"),
        F.lit(0).alias("step"),
        F.struct("host", "path").alias("url"),
        F.lit(None).cast("struct<length:int,rule:string,verdict:string>").alias("opened"),
    )

    rules = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    spread = rules.withColumn("sweep", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    key = _key(F.col("host"), F.col("path"))
    no_url = F.lit(None).cast("struct<host:string,path:string>")
    rule = F.struct(F.char_length("host").alias("length"), F.concat("host", "path").alias("rule"), "verdict")
    starts = spread.select("sweep", key.alias("key"), F.lit(1).alias("step"), no_url.alias("url"), rule.alias("opened"))
    # No UTF-8 text holds the byte FF, so it sorts after all that starts with the key.
    ends = spread.select(
        "sweep",
        F.concat(key, F.unhex(F.lit("FF"))).alias("key"),
        F.lit(-1).alias("step"),
        no_url.alias("url"),
        F.lit(None).cast("struct<length:int,rule:string,verdict:string>").alias("opened"),
    )

    # At equal keys a rule opens before the URLs it covers.
    order = [F.col("key"), F.col("step").desc()]
    swept = visits.unionByName(starts).unionByName(ends).withColumn(
        "height", F.sum("step").over(Window.partitionBy("sweep").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    )
    by_height = Window.partitionBy("sweep", "height").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    matched = (
        swept.withColumn("top", F.last("opened", ignorenulls=True).over(by_height))
        .filter(F.col("url").isNotNull() & (F.col("height") > 0))
        .groupBy("url.host", "url.path")
        .agg(F.max("top").alias("top"))
        .select("host", "path", "top.rule", "top.verdict")
    )
    return pages.join(matched, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
