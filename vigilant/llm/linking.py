"""Groups of similar items, from shared buckets to connected components.

Items that share a bucket may be similar.  Small buckets are compared in full.
In a larger one every item is first compared with a single leader, so a
bucket of a million near copies costs a million comparisons.  Only buckets
whose items are still in different components afterwards are looked at again,
and only across components, so no link that joins two groups is missed while
items already grouped are never paired again.

Each step is a join or an aggregation over kept tables, so Spark can split
the rows of a very common bucket, and a lost executor costs only its share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilant.llm.storage import KeptTables

#: Buckets of up to this many items are compared in full at once.
SMALL_BUCKET = 8

#: Takes distinct pairs a < b and returns those that are similar.
Confirm = Callable[[DataFrame], DataFrame]


def components(tables: KeptTables, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over ``links``
    (columns a and b), for every node with a link.

    Labels fall to the smallest among the neighbours and then jump to their
    label's own label, so chains halve with each pass.
    """
    both = tables.keep(links.select("a", "b").union(links.select("b", "a")).toDF("node", "other"))
    labels = tables.keep(both.groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("component")))
    while True:
        heard = both.join(labels.select(F.col("node").alias("other"), "component"), "other").select(
            "node", "component", F.lit(None).cast("long").alias("before"))
        lower = labels.select("node", "component", F.col("component").alias("before")).union(heard).groupBy(
            "node").agg(F.min("component").alias("component"), F.max("before").alias("before"))
        following = tables.keep(
            lower.join(lower.select(F.col("node").alias("component"), F.col("component").alias("next")),
                       "component", "left")
            .select("node", F.least("component", "next").alias("component"), "before"))
        done = following.filter("component != before").isEmpty()
        tables.release(labels)
        labels = following
        if done:
            tables.release(both)
            return labels.drop("before")


def shared_buckets(tables: KeptTables, members: DataFrame) -> DataFrame:
    """``members`` (bucket, node) of buckets with company, with the bucket's
    ``size`` and ``first`` node."""
    sizes = tables.keep(members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("first")).filter("size > 1"))
    shared = tables.keep(members.join(sizes, "bucket"))
    tables.release(sizes)
    return shared


def leader_pairs(shared: DataFrame, alike: Column | None = None) -> DataFrame:
    """Distinct pairs of each item with its bucket's first; all pairs of a small bucket."""
    return _met(shared, (F.col("size") <= SMALL_BUCKET) | (F.col("node") == F.col("first")),
                F.col("l_node") != F.col("node"), alike)


def unsettled(tables: KeptTables, shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of large buckets whose items lie in several components, with
    ``component`` and the bucket's largest component as ``top``."""
    weights = labels.groupBy("component").agg(F.count("*").alias("weight"))
    marked = tables.keep(
        shared.filter(F.col("size") > SMALL_BUCKET).join(labels, "node", "left")
        .withColumn("component", F.coalesce("component", "node")).join(weights, "component", "left")
        .drop("first").withColumn("weight", F.coalesce("weight", F.lit(1))))
    parted = tables.keep(marked.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.max(F.struct("weight", "component")).alias("top"))
        .filter("low < high").select("bucket", F.col("top.component").alias("top")))
    left = tables.keep(marked.join(parted, "bucket"))
    tables.release(marked, parted)
    return left


def link_buckets(tables: KeptTables, members: DataFrame, confirm: Confirm,
                 alike: Column | None = None) -> DataFrame:
    """``node`` and ``component`` for every node with a confirmed link.

    Unsettled buckets get 1,024 leaders, and 64 times as many with each further
    look, until every item leads.  Items that led before have been compared with
    their whole bucket and are left out.  ``alike`` is a cheap test of two members on
    their further columns, those of the one prefixed with l_; only pairs that
    pass it leave the bucket.
    """
    shared = shared_buckets(tables, members)
    labels = components(tables, confirm(leader_pairs(shared, alike)))
    led, leaders = 0, 1024
    while True:
        left = unsettled(tables, shared.filter(F.col("size") > led), labels)
        most = left.agg(F.max("size")).first()[0]
        if most is None:
            return labels
        chance = F.pmod(F.xxhash64("bucket", "node"), F.lit(1 << 30)) / float(1 << 30)
        turn = chance * F.col("size")
        pairs = _met(left.filter(turn >= led), turn < leaders,
                     F.col("l_component") != F.col("component"), alike)
        found = tables.keep(confirm(pairs))
        if not found.isEmpty():
            known = labels.filter("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
            labels = components(tables, known.union(found))
        if leaders >= most:
            return labels
        led, leaders = leaders, leaders * 64


def _met(members: DataFrame, leads: Column, differ: Column, alike: Column | None) -> DataFrame:
    leader = members.filter(leads)
    leader = leader.toDF(*[f"l_{name}" for name in leader.columns])
    met = leader.join(members, F.col("l_bucket") == F.col("bucket")).filter(
        differ if alike is None else differ & alike)
    return met.select(F.least("l_node", "node").alias("a"),
                      F.greatest("l_node", "node").alias("b")).distinct()
