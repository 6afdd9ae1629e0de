"""Document quality by gradient-boosted trees over statistics of the text."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.llm.boosted_trees import fit
from vigilant.llm.labelled import held_out, training_texts

#: Labelled documents that the trees learn from at most.
TRAINING_LIMIT = 40_000
#: Documents of at least this score are predicted to be good.
GOOD = 0.3

_GROUPS = [np.isin(np.arange(256), list(group)) for group in (
    range(97, 123), range(65, 91), range(48, 58), range(128, 256), b" \t", b"\n", b".,;:", b"!", b"?",
    b"#*$%&<>", b"|", b"\"'()[]{}-_/\\=+~^@`")]


def statistics(text: str | None) -> list[float]:
    """Shares of kinds of characters, and lengths and repeats of words and lines."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    n, w, ln = max(1, len(data)), max(1, len(words)), max(1, len(lines))
    letters = len(data) - int(counts[_GROUPS[4]].sum() + counts[_GROUPS[5]].sum())
    return [*(float(counts[group].sum()) / n for group in _GROUPS),
            float(np.log1p(len(words))), letters / w, len(set(words)) / w,
            len(set(zip(words, words[1:]))) / w, sum(map(eq, words, words[1:])) / w,
            len(set(lines)) / ln, w / ln]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([statistics(text) for text in batch["text"].to_pylist()], float)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(_matrix(batch).tolist(), pa.list_(pa.float64())), batch["label"]],
                ["values", "label"])


def score_quality(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_LIMIT) -> DataFrame:
    """One row per row of ``documents``: doc_id, held_out, score (0 to 1, higher
    for good documents) and predicted (1 from ``GOOD`` on).

    The trees learn from at most about ``limit`` labelled documents that aren't
    held out.  Null texts are scored as empty ones.  Without labels every score
    is 0.5.
    """
    examples = training_texts(documents, labels, "quality", limit).mapInArrow(
        _examples, "values array<double>, label int").collect()
    values = np.array([row["values"] for row in examples] or np.empty((0, 1)), float)
    model = fit(values, np.array([row["label"] for row in examples], float))
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(sent.value.scores(_matrix(batch)))], ["doc_id", "score"])

    scored = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
