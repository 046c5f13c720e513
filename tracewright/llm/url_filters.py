"""Judge page captures by the block lists as they stood when each page was fetched.

A block list changes over time: entries are dated additions and removals of a
site or a part of one. They become validity intervals, and an as-of join finds
the entries active at each capture's fetch time. Later changes to a list never
rewrite old verdicts.

Pages are captured again and again. Entries are matched with the distinct
addresses first, which gives each address a short timeline; a capture then looks
up its moment in its own address's timeline. An address with a large share of all
captures has one row on the timeline side, so the join can split its captures over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Scheme, optional user, then host; anything else isn't a web address.
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"
_PATH = r"^[^:]+://[^/?#]+([^?#]*)"


def address(url: str) -> Column:
    """Host of an address in small letters with its path, if there is one: ``host/part/part``."""
    host, path = F.regexp_extract(url, _HOST, 1), F.regexp_extract(url, _PATH, 1)
    return F.when(host != "", F.concat(F.lower(host), F.regexp_replace(path, "/+(?=/|$)", "")))


def _patterns(name: Column) -> Column:
    """All entries that would cover an address: its host and parent domains, each alone and with every beginning of the path."""
    parts = F.split(name, "/")
    labels = F.split(parts[0], r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.concat(F.array(F.lit("")), F.slice(parts, 2, n - 1)), "/"))
    return F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each entry was in force: ``list_name``, ``pattern``, ``valid_from`` and ``valid_to`` (exclusive, null while in force).

    ``entries`` has ``list_name``, ``pattern``, ``changed_at`` and ``listed`` (true
    for an addition, false for a removal). Repeated rows count once; of an addition
    and a removal at the same moment the addition holds; rows with a null are ignored.
    """
    changes = entries.groupBy("list_name", F.lower("pattern").alias("pattern"), "changed_at").agg(F.max("listed").alias("listed")).na.drop()
    later = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    return changes.withColumn("valid_to", F.lead("changed_at").over(later)).where("listed").select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``n_entries``, ``block_lists`` and ``blocked`` by the entries active at ``fetched_at``.

    ``captures`` has ``url`` and ``fetched_at``; its other columns stay, except those
    named like a result. A capture with a null, or whose address has no host,
    matches nothing. ``block_lists`` is sorted and comma-joined.
    """
    addresses = captures.select(F.lower(address("url")).alias("address")).where("address is not null").distinct()
    timelines = (
        addresses.select("address", F.explode(_patterns(F.col("address"))).alias("pattern"))
        .join(validity_intervals(entries), "pattern")
        .groupBy("address").agg(F.collect_list(F.struct("valid_from", "valid_to", "list_name")).alias("timeline"))
        .withColumnRenamed("address", "_address").withColumnRenamed("timeline", "_timeline")
    )
    active = F.filter("_timeline", lambda e: (e["valid_from"] <= F.col("fetched_at")) & (e["valid_to"].isNull() | (F.col("fetched_at") < e["valid_to"])))
    n_entries = F.coalesce(F.when(F.col("fetched_at").isNotNull(), F.size(active)), F.lit(0)).cast("long")
    lists = F.array_join(F.array_sort(F.array_distinct(F.transform(active, lambda e: e["list_name"]))), ",")
    return (
        captures.join(timelines, F.lower(address("url")) == F.col("_address"), "left")
        .withColumns({"n_entries": n_entries, "block_lists": F.coalesce(lists, F.lit("")), "blocked": n_entries > 0})
        .drop("_address", "_timeline")
    )
