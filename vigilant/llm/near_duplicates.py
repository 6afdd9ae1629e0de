"""Near-duplicate documents by one-permutation MinHash and exact confirmation.

A document is the set of its distinct five-word shingles, with A-Z in lower
case; a text of fewer words is one shingle, and a text without words has none
and stays alone.  Two documents are linked when their sets share at least
``similarity`` of their union.

Texts with equal words collapse to their smallest doc_id first, so a huge
group of copies counts once.  One pass over a shingle set then fills all bins
of a signature: each hash belongs to one bin, which keeps its smallest.  An
empty bin borrows from the first filled bin in an order of its own, the same
for all documents.  Documents that agree in all bins of a band share a bucket.
Candidate pairs from buckets are confirmed on the full sets.  Where a large
bucket still holds several groups, a search by rare shingles finds every link
between them that its leader missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.llm.linking import components, leader_pairs, shared_buckets, unsettled
from vigilant.llm.storage import KeptTables
from vigilant.llm.words import WordNumbers, mixed, signed

SHINGLE = 5
#: Two documents at a similarity of 0.75 share no band once in 200,000 times.
BANDS, ROWS = 32, 4
_BINS = BANDS * ROWS
_BIN_SHIFT = np.uint64(64 - _BINS.bit_length() + 1)
_ORDERS = np.argsort(np.random.default_rng(1).random((_BINS, _BINS)), axis=1)
_FACTORS = np.random.default_rng(2).integers(1, 1 << 63, (2, SHINGLE), np.uint64) * 2 + 1


def lower_words(text: str | None) -> list[bytes]:
    """Words between ASCII blanks, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingle_set(words: list[bytes], numbers: WordNumbers) -> np.ndarray:
    """Sorted distinct hashes of the shingles."""
    if not words:
        return np.empty(0, np.uint64)
    ids = numbers.of(words)
    n = max(1, len(ids) - SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(ids))):
        total += mixed(ids[k:k + n] * _FACTORS[0, k])
    return np.unique(mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, empty bins filled from others."""
    bins, first = np.unique(shingles >> _BIN_SHIFT, return_index=True)
    filled = np.zeros(_BINS, bool)
    filled[bins] = True
    values = np.zeros(_BINS, np.uint64)
    values[bins] = shingles[first]
    empty = np.flatnonzero(~filled)
    order = _ORDERS[empty]
    values[empty] = values[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return values


def bands(shingles: np.ndarray) -> np.ndarray:
    """One bucket number per band."""
    rows = signature(shingles).reshape(BANDS, ROWS) * _FACTORS[1, :ROWS]
    return mixed(mixed(rows).sum(axis=1) + np.arange(1, BANDS + 1, dtype=np.uint64))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = WordNumbers()
    none = np.empty(0, np.int64)
    for batch in batches:
        sizes, high, low, buckets = [], [], [], []
        for text in batch["text"].to_pylist():
            words = lower_words(text)
            shingles = shingle_set(words, numbers)
            digest = xxhash.xxh3_128_digest(b" ".join(words))
            sizes.append(len(shingles))
            high.append(int.from_bytes(digest[:8], signed=True))
            low.append(int.from_bytes(digest[8:], signed=True))
            buckets.append(signed(bands(shingles)) if words else none)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(high, pa.int64()),
             pa.array(low, pa.int64()), pa.array(buckets, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "high", "low", "buckets"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = WordNumbers()
    for batch in batches:
        sets = [signed(shingle_set(lower_words(text), numbers)) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _rare_partners(tables: KeptTables, left: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every pair across components that can still be similar enough.

    Each document is searched for by its rarest shingles.  If the first one
    that a partner holds has ``rank`` rarer ones before it, the two share at
    most the rest, and never more than what either shares with anyone.  Pairs
    for which that is too little don't arise, so documents with much text of
    their own meet nobody.  Documents of a bucket's largest component need not
    search: the others find them.
    """
    nodes = left.groupBy("node").agg(F.first("component").alias("component"),
                                     F.max(F.col("component") != F.col("top")).alias("searches"))
    held = tables.keep(sets.join(nodes, "node").select(
        "node", "component", "searches", F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle")))
    common = tables.keep(held.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1"))
    shared = tables.keep(held.join(common, "shingle"))
    most = shared.groupBy("node").agg(F.count("*").alias("most"))
    possible = tables.keep(shared.join(tables.joinable(most), "node").filter(
        100 * F.col("most") >= percent * F.col("size")))
    ranked = possible.filter("searches").groupBy("node", "component", "size", "most").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked"))
    rare = (ranked.select("node", "component", "size", "most", F.posexplode("ranked").alias("place", "r"))
            .select("node", "component", "size", "most", F.col("r.shingle").alias("shingle"),
                    (F.col("size") - F.col("most") + F.col("place")).alias("rank"))
            .filter(100 * (F.col("size") - F.col("rank")) >= percent * F.col("size")))
    one, two = tables.keep(rare).alias("one"), possible.alias("two")
    both = F.least(F.col("one.size") - F.col("one.rank"), "one.most", "two.most")
    met = one.join(two, (F.col("one.shingle") == F.col("two.shingle"))
                   & (F.col("one.component") != F.col("two.component"))
                   & (100 * both >= percent * (F.col("one.size") + F.col("two.size") - both)))
    return met.select(F.least("one.node", "two.node").alias("a"),
                      F.greatest("one.node", "two.node").alias("b")).distinct()


def group_documents(documents: DataFrame, similarity_percent: int = 75) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, itself included) and ``kept``
    (doc_id = component_id).

    A null text has no shingles.  Rows that repeat a doc_id are grouped by
    their own texts.  A row without doc_id stays alone, without a component_id,
    and is kept.
    """
    tables = KeptTables(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    rows = tables.keep(texts.mapInArrow(
        _sketched, "doc_id long, n_shingles long, high long, low long, buckets array<long>"))
    known = rows.filter("n_shingles > 0 and doc_id is not null")
    classes = tables.keep(known.groupBy("high", "low").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"),
        F.first("buckets").alias("buckets")))
    sizes = classes.select("node", "size")

    def sets_of(nodes: DataFrame) -> DataFrame:
        wanted = texts.join(tables.joinable(nodes.toDF("doc_id")), "doc_id", "left_semi")
        return tables.keep(wanted.mapInArrow(_sets, "node long, shingles array<long>"))

    def confirm(pairs: DataFrame, sets: DataFrame | None = None) -> DataFrame:
        # Sets of too different sizes can't be similar enough.
        likely = tables.keep(
            pairs.join(sizes.toDF("a", "a_size"), "a").join(sizes.toDF("b", "b_size"), "b")
            .filter(100 * F.least("a_size", "b_size")
                    >= similarity_percent * F.greatest("a_size", "b_size")).select("a", "b"))
        sets = sets or sets_of(likely.select(F.explode(F.array("a", "b"))).distinct())
        both = F.size(F.array_intersect("one", "two"))
        return (likely.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b")
                .filter(100 * both >= similarity_percent * (F.size("one") + F.size("two") - both))
                .select("a", "b").distinct())

    members = classes.select("node", F.explode("buckets").alias("bucket"))
    shared = shared_buckets(tables, members)
    links = tables.keep(confirm(leader_pairs(shared)))
    labels = components(tables, links)
    left = unsettled(tables, shared, labels)
    if not left.isEmpty():
        sets = sets_of(left.select("node").distinct())
        pairs = _rare_partners(tables, left, sets, similarity_percent)
        labels = components(tables, links.union(tables.keep(confirm(pairs, sets))))
    component = tables.keep(classes.join(labels, "node", "left").select(
        "high", "low", F.coalesce("component", "node").alias("component_id")))
    alone = rows.filter("n_shingles = 0 or doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    grouped = known.join(component, ["high", "low"]).select("doc_id", "n_shingles", "component_id")
    return grouped.union(alone).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(documents: DataFrame, similarity_percent: int = 75) -> DataFrame:
    """The rows of ``documents`` without near copies of a smaller doc_id."""
    copies = group_documents(documents, similarity_percent).filter("not kept")
    copies = KeptTables(documents.sparkSession).joinable(
        copies.select(F.col("doc_id").alias("_copy")).distinct())
    return documents.join(copies, documents["doc_id"] == F.col("_copy"), "left_anti")
