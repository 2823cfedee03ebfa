"""Allow and block rules for web addresses, applied in one sorted sweep.

A host is written as its labels in reverse, each followed by a dot (``www.example.org`` as
``org.example.www.``).  A rule's host and all its subdomains then share a prefix, so in sorted
order they form an interval, and two such intervals are nested or apart.  Rules and pages are
sorted together over all tasks.  Going through them in order, the last rule host seen at each
number of labels is all there is to remember: it is a stack of nested rules, and a page is
judged by those of its stack that hold its address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.session import checkpointed

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address_part(url: Column, part: int) -> Column:
    """Host (1, with A-Z lower-cased) or path (2) of a url; empty where there is none."""
    found = F.coalesce(F.regexp_extract(url.cast("string"), ADDRESS, part), F.lit(""))
    return F.translate(found, CAPITALS, SMALL) if part == 1 else found


def labels(host: Column) -> Column:
    """Labels of a host from the last to the first; none for an empty host."""
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.reverse(F.split(host, r"\.")))


def sort_key(names: Column) -> Column:
    return F.array_join(F.transform(names, lambda name: F.concat(name, F.lit("."))), "")


def rules_by_host(rules: DataFrame) -> DataFrame:
    """One row per host that has rules: its ``key``, ``level`` (number of labels) and ``rules``."""
    host = F.translate(F.coalesce("host", F.lit("")), CAPITALS, SMALL)
    stated = rules.where("verdict is not null").groupBy(host.alias("host"), F.coalesce("path", F.lit("")).alias("path"))
    stated = stated.agg(F.max("verdict").alias("verdict")).withColumn("names", labels(F.col("host")))
    return stated.groupBy(sort_key(F.col("names")).alias("key"), F.size("names").alias("level")).agg(
        F.collect_list(F.struct("host", "path", "verdict")).alias("rules")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Verdict on every page (``page_id``, ``url``) by the longest rule that fits it.

    A rule (``host``, ``path``, ``verdict``) fits the pages of its host and of all subdomains
    whose path starts with the rule's; an empty host fits every page.  The longest rule counts
    host and path; of equally long ones that with the longer host wins.  A rule stated twice
    takes the verdict that sorts last ('block' after 'allow'); rules without a verdict are left
    out.  Pages that no rule fits get ``otherwise``.

    Returns a row per row of ``pages``, repeated ones too: ``page_id``, ``host``, ``path``,
    ``rule`` (host and path, else null) and ``verdict``.  A null url, or one without ``://``,
    has an empty host and path.  Other columns of ``pages`` are not read.

    Each page is moved with its address only, and equal addresses are spread by ``page_id``.
    A page sees all rules of its own host and the hosts above it, so memory follows the rules
    on one line of hosts, not the list of rules.
    """
    hosts = checkpointed(rules_by_host(rules))
    levels = hosts.agg(F.max("level")).first()[0]
    addresses = pages.select("page_id", address_part(F.col("url"), 1).alias("host"), address_part(F.col("url"), 2).alias("path"))
    if levels is None:
        return addresses.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    found = addresses.withColumn("key", sort_key(labels(F.col("host")))).withColumn("is_page", F.lit(True))
    rows = found.unionByName(hosts.withColumn("is_page", F.lit(False)), allowMissingColumns=True)
    ranges = rows.repartitionByRange("key", "is_page", "path", "page_id").withColumn("range", F.spark_partition_id())
    ranges = checkpointed(ranges)

    # Rules that began in an earlier range and hold the first host of this one are still open.
    first = ranges.groupBy("range").agg(F.min("key").alias("key")).withColumn("names", F.split("key", r"(?<=\.)"))
    above = F.transform(F.sequence(F.lit(0), F.lit(levels)), lambda n: F.array_join(F.slice("names", 1, n), ""))
    still_open = first.select("range", F.explode(F.array_distinct(above)).alias("key")).join(hosts, "key")
    rows = ranges.unionByName(still_open.withColumn("is_page", F.lit(False)), allowMissingColumns=True)

    in_order = Window.partitionBy("range").orderBy("key", "is_page")
    stack = F.array(
        *[
            F.last(F.when(F.col("level") == level, F.struct(F.col("key").alias("at"), "rules")), ignorenulls=True).over(
                in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            for level in range(levels + 1)
        ]
    )
    swept = rows.withColumn("stack", stack).where("is_page")
    open_now = F.filter("stack", lambda entry: F.col("key").startswith(entry["at"]))
    fitting = F.filter(
        F.flatten(F.transform(open_now, lambda entry: entry["rules"])), lambda rule: F.col("path").startswith(rule["path"])
    )
    ranked = F.transform(
        fitting,
        lambda rule: F.struct(
            (F.length(rule["host"]) + F.length(rule["path"])).alias("size"),
            F.length(rule["host"]).alias("host_size"),
            F.concat(rule["host"], rule["path"]).alias("rule"),
            rule["verdict"].alias("verdict"),
        ),
    )
    return swept.withColumn("best", F.array_max(ranked)).select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )
