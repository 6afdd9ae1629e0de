"""Benchmark passages in documents, found with a share of edits allowed.

An item may differ from a passage by ``edit_share`` of its characters.  It is
split into one piece more than that budget, so at least one piece survives in
every such passage.  An Aho-Corasick automaton finds all exact pieces in one
pass over each whole text, and Myers' bit-parallel distance confirms the item
around a hit.  Case and white space don't count.

The benchmark is read in blocks of bounded size, each sent to all executors,
so neither side has to fit anywhere as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.llm.edit_distance import best_end, letter_masks
from vigilant.llm.storage import KeptTables

#: Characters of benchmark text searched for at once.
BLOCK_CHARS = 2_000_000

SCHEMA = "doc_id long, item_id long, distance int, passage string"


def comparable(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = comparable(row["text"])
        if item:
            block.append((row["item_id"], item))
            size += len(item)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


class Searcher:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items, self.masks = items, {}
        self.budgets = [int(len(item) * edit_share) for _, item in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            parts = self.budgets[number] + 1
            edges = [len(item) * k // parts for k in range(parts + 1)]
            for start, end in zip(edges, edges[1:]):
                places.setdefault(item[start:end], []).append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def passages(self, text: str) -> Iterator[tuple[int, int, str]]:
        """item_id, distance and passage of each separate occurrence."""
        seen: dict[int, int] = {}
        for last, where in self.pieces.iter(text):
            for number, end in where:
                item, budget = self.items[number][1], self.budgets[number]
                start = last + 1 - end
                # Hits of one occurrence lie within the budget of each other.
                if abs(start - seen.get(number, -len(text) - len(item))) <= budget:
                    continue
                found = self._confirm(number, item, budget, text, start)
                if found:
                    seen[number] = start
                    yield self.items[number][0], *found

    def _confirm(self, number: int, item: str, budget: int, text: str, start: int):
        if start >= 0 and text.startswith(item, start):
            return 0, item
        if not budget:
            return None
        if number not in self.masks:
            self.masks[number] = letter_masks(item), letter_masks(item[::-1])
        ahead, back = self.masks[number]
        window = text[max(0, start - budget):max(0, start + len(item) + budget)]
        distance, end = best_end(ahead, len(item), window)
        if distance > budget:
            return None
        _, size = best_end(back, len(item), window[:end][::-1])
        return distance, window[end - size:end]


def find_passages(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """One row per passage found: doc_id, item_id, distance (edits between item
    and passage) and the passage as compared.

    Null or blank texts hold nothing, and blank items are found nowhere.  An
    item too short for an edit must occur exactly.  Repeated documents and
    items each give their own rows.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select("doc_id", "text")

    def search(block: list[tuple[int, str]]) -> DataFrame:
        sent = context.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(sent.value, edit_share)
            for batch in batches:
                rows = [(doc_id, *found)
                        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                        for found in searcher.passages(comparable(text))]
                columns = list(zip(*rows)) or [[]] * 4
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    ["doc_id", "item_id", "distance", "passage"])

        return texts.mapInArrow(run, SCHEMA)

    found = [search(block) for block in _blocks(benchmark)]
    return reduce(DataFrame.union, found) if found else texts.sparkSession.createDataFrame([], SCHEMA)


def keep_clean(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark passage."""
    found = KeptTables(documents.sparkSession).joinable(
        find_passages(documents, benchmark, edit_share).select(F.col("doc_id").alias("_leak")).distinct())
    return documents.join(found, documents["doc_id"] == F.col("_leak"), "left_anti")
