"""Labelled documents for classifiers: a held-out fifth and a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilant.llm.storage import KeptTables


def held_out(doc_id: str = "doc_id") -> Column:
    """True for documents that no classifier learns from, by checksum of their
    id; documents without an id are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def training_texts(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """text and label (0 or 1) of labelled documents that aren't held out.

    If there are more than ``limit``, a sample by hash of the id that has about
    ``limit`` rows.  Null labels are left out.
    """
    tables = KeptTables(documents.sparkSession)
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(
        F.col("label").isin(0, 1) & ~held_out())
    known = tables.keep(known.distinct())
    share = min(1.0, limit / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return documents.select("doc_id", "text").join(tables.joinable(chosen), "doc_id").select("text", "label")
