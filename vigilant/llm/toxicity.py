"""Toxicity of documents by a factorization machine over hashed terms.

Terms are a text's words and word beginnings, hashed to ``BUCKETS`` numbers.
Of these the machine learns those that go with the label most clearly, so the
thousands of chance terms in a long text carry no weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.llm.factorization_machine import fit
from vigilant.llm.labelled import held_out, training_texts
from vigilant.llm.storage import KeptTables
from vigilant.llm.words import WordNumbers

#: Labelled documents that the machine learns from at most.
TRAINING_LIMIT = 40_000
BUCKETS = 1 << 20
#: Terms learnt at most, and how clearly they must go with the label.
CHOSEN, CLEAR = 2_000, 4.0
_STEMS = (5, 7)
_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None, numbers: WordNumbers) -> np.ndarray:
    """Sorted distinct buckets of the text's terms."""
    words = set((text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())
    stems = {word[:size] + b"*" for size in _STEMS for word in words if len(word) > size}
    return np.unique(numbers.of([*words, *stems]) % np.uint64(BUCKETS)).astype(np.int32)


def _termed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = WordNumbers()
    for batch in batches:
        found = [terms(text, numbers) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.list_(pa.int32())), batch["label"]], ["terms", "label"])


def _telling(examples: DataFrame, size: int) -> list[int]:
    """The ``size`` terms whose share of toxic documents differs most from the
    average, by ``CLEAR`` standard errors at least and in three documents or more."""
    toxic, count = examples.agg(F.coalesce(F.avg("label"), F.lit(0.0)), F.count("*")).first()
    counted = examples.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n")).filter("n >= 3")
    off = (F.col("toxic") - F.col("n") * toxic) / F.sqrt(F.col("n") * (toxic * (1 - toxic) + 1 / (count + 1)))
    clear = counted.withColumn("off", F.abs(off)).filter(F.col("off") >= CLEAR)
    return [row["term"] for row in clear.orderBy(F.desc("off"), "term").limit(size).collect()]


def score_toxicity(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_LIMIT) -> DataFrame:
    """One row per row of ``documents``: doc_id, held_out, score (0 to 1, higher
    for toxic documents) and predicted (1 from 0.5 on).

    The machine learns from at most about ``limit`` labelled documents that
    aren't held out.  A null or empty text has no terms and gets the score of
    the average; without labels every score is 0.5.
    """
    tables = KeptTables(documents.sparkSession)
    examples = tables.keep(training_texts(documents, labels, "toxic", limit).mapInArrow(
        _termed, "terms array<int>, label int"))
    chosen = np.array(sorted(_telling(examples, CHOSEN)), np.int32)

    def only_chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [np.intersect1d(found, chosen) for found in batch["terms"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(left, pa.list_(pa.int32())), batch["label"]], ["terms", "label"])

    learnt = examples.mapInArrow(only_chosen, "terms array<int>, label int").collect()
    sizes = [len(row["terms"]) for row in learnt]
    met = np.array([t for row in learnt for t in row["terms"]], np.int32)
    model = fit(np.repeat(np.arange(len(learnt)), sizes), np.searchsorted(chosen, met),
                np.array([row["label"] for row in learnt], float), len(chosen))
    sent = documents.sparkSession.sparkContext.broadcast((chosen, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        chosen, model = sent.value
        number = np.full(BUCKETS, -1, np.int32)
        number[chosen] = np.arange(len(chosen))
        for batch in batches:
            known = [number[terms(text, numbers)] for text in batch["text"].to_pylist()]
            known = [found[found >= 0] for found in known]
            rows = np.repeat(np.arange(len(known)), [len(found) for found in known])
            scores = model.scores(rows, np.concatenate([np.empty(0, np.int32), *known]), len(known))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    scored = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
