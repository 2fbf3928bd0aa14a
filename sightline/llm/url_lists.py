"""Filters captured pages by block lists as they stood when each page was fetched.

A list is a table of dated entries: from a date on, a domain is listed or no longer listed.
The entries of a domain become validity intervals, each ending where the next entry
begins. A host is subject to its own entries and to those of the domains above it. The
intervals are looked up once per distinct host, however many pages it has, and an as-of join
then takes for each page the intervals that hold at its fetch time.

Entries are compared without regard to case. If a domain is both listed and taken off at the
same time, it counts as listed. Entries without a domain or date are ignored. A page without
a readable host or a fetch time matches nothing and is not blocked. Repeated pages are
judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.work import stored


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL, or NULL."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and all domains above it."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """domain, since and until (NULL: still valid) of each time a domain was listed.

    ``entries`` has domain, since and listed (false: taken off the list).
    """
    changes = (entries.where("domain is not null and since is not null")
               .groupBy(F.lower("domain").alias("domain"), "since").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed")))
    later = F.lead("since").over(Window.partitionBy("domain").orderBy("since"))
    return changes.withColumn("until", later).where("listed").select("domain", "since", "until")


def with_list_verdicts(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with ``verdict``: host, blocked, and the domain and date of the entry that blocks.

    Of several valid entries the one for the most specific domain is named. The listed hosts
    are stored, so that Spark knows their size: it broadcasts a short table, and otherwise can
    split the pages of a host that has very many.
    """
    keyed = captures.withColumn("_host", host_of(F.col(url)))
    hosts = keyed.select(F.col("_host").alias("host")).where("host is not null").distinct()
    found = (hosts.select("host", F.explode(domains_of(F.col("host"))).alias("domain"))
             .join(validity_intervals(entries), "domain")
             .groupBy(F.col("host").alias("_listed_host"))
             .agg(F.sort_array(F.collect_list(F.struct((-F.length("domain")).alias("rank"), "since", "until", "domain"))).alias("_intervals")))
    found = stored(found, "listed-hosts")
    valid = F.filter("_intervals", lambda x: (x["since"] <= F.col(fetched)) & F.coalesce(F.col(fetched) < x["until"], F.lit(True)))
    entry = F.get(valid, F.lit(0))
    return (keyed.join(found, F.col("_host") == F.col("_listed_host"), "left")
            .withColumn("verdict", F.struct(F.col("_host").alias("host"), entry.isNotNull().alias("blocked"),
                                            entry["domain"].alias("domain"), entry["since"].alias("since")))
            .drop("_host", "_listed_host", "_intervals"))
