"""URL filters over time: was a page's domain on a list when the page was fetched?

List entries are dated: a domain is added, and perhaps removed and added again.  The
entries become intervals in which the domain is listed, and every capture is judged by
the intervals that held at its own fetch time, whatever the list says today.  A listed
domain covers its subdomains.

Intervals are gathered per host, of which there are far fewer than captures, and each capture
then meets its host's intervals in one join; a host with very many captures can be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without port and closing dot; NULL when there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def intervals(entries: DataFrame) -> DataFrame:
    """``domain``, ``since`` and ``until`` (NULL: still listed) from entries with domain, listed and at.

    Of several entries of a domain at the same time a removal counts.  Entries without a domain or a
    time take no part; repeated entries change nothing.
    """
    known = entries.filter("domain is not null and at is not null").groupBy(
        F.lower("domain").alias("domain"), "at").agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    later = Window.partitionBy("domain").orderBy("at")
    return known.withColumn("until", F.lead("at").over(later)).filter("listed").select("domain", F.col("at").alias("since"), "until")


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures' columns in the struct ``capture``, with host, blocked and blocked_by (the most specific listed domain).

    ``captures`` has url and fetched_at.  A capture without a host or a time is not blocked.
    """
    rows = captures.select(F.struct("*").alias("capture"), host_of(F.col("url")).alias("host"))
    labels = F.split("host", r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    hosts = rows.select("host").filter("host is not null").distinct().select("host", F.explode(domains).alias("domain"))
    listed = hosts.join(intervals(entries), "domain").groupBy("host").agg(F.sort_array(F.collect_list(
        F.struct((-F.length("domain")).alias("order"), "domain", "since", "until"))).alias("listed"))
    at = F.col("capture.fetched_at")
    holds = F.filter("listed", lambda x: (x["since"] <= at) & (x["until"].isNull() | (at < x["until"])))
    return rows.join(listed, "host", "left").select(
        "capture", "host", F.get(holds, F.lit(0))["domain"].alias("blocked_by")).withColumn("blocked", F.col("blocked_by").isNotNull())
