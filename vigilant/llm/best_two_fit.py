"""Documents packed into as few token sequences as possible by best-two-fit.

Each sequence is first filled greedily, always with the longest piece that still
fits.  Then its shortest piece gives way to the two unpacked pieces that fill the
larger gap most tightly, if they fill it better than the one did.

Only lengths matter for that, so the plan is made on the number of pieces of each
length: a table of at most one row per length, whatever the input.  A sequence
found once is repeated until one of its lengths runs out, which is just what
filling them one by one would give.  Each piece then finds its place by its rank
among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilant.llm.storage import KeptTables
from vigilant.llm.token_ids import id_bytes, tokenizer_json

LENGTH, END_TOKEN = 1024, 2
_PIECES_PER_GROUP = 5_000
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_starts(tokens: int, length: int) -> range:
    """Where the pieces of a document start: all are full but perhaps the first."""
    return range(tokens % length - length if tokens % length else 0, tokens, length)


def _pieces(definition: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = id_bytes(definition)
        end = END_TOKEN.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = b"".join(words.of(text or "")) + end
                for number, start in enumerate(cut_starts(len(ids) // 4, length)):
                    first = max(start, 0)
                    piece = ids[4 * first:4 * (start + length)]
                    rows.append((doc_id, number, first, len(piece) // 4, zlib.crc32(piece)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def _longest(left: np.ndarray) -> np.ndarray:
    """For each room the longest length that fits and is left, or 0."""
    return np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))


def fill_greedily(left: np.ndarray, room: int) -> list[int]:
    """Lengths of one sequence, longest first, taken out of ``left``."""
    taken, fitting = [], _longest(left)
    while size := int(fitting[room]):
        taken.append(size)
        room -= size
        left[size] -= 1
        if not left[size]:
            fitting = _longest(left)
    return taken


def tightest_two(left: np.ndarray, room: int) -> tuple[int, int]:
    """The two lengths in ``left`` that fill ``room`` best, the longer first, or
    zeros.  Of equal sums the one with the longest length is taken."""
    one = np.flatnonzero(left[:room])[::-1]
    fitting = _longest(left)
    two = fitting[np.minimum(room - one, one)]
    two = np.where((two == one) & (left[one] < 2), fitting[one - 1], two)
    sums = np.where(two > 0, one + two, 0)
    if not len(sums) or not sums.max():
        return 0, 0
    best = int(sums.argmax())
    return int(one[best]), int(two[best])


def plan_sequences(counts: dict[int, int], length: int) -> Iterator[tuple[int, list[int]]]:
    """How often each filling of a sequence occurs, with its lengths."""
    left = np.zeros(length + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    while left.any():
        rest = left.copy()
        sizes = fill_greedily(rest, length)
        room = length - sum(sizes)
        if room:
            two = tightest_two(rest, room + sizes[-1])
            if sum(two) > sizes[-1]:
                sizes[-1:] = two
        each = np.bincount(sizes, minlength=length + 1)
        times = int((left[each > 0] // each[each > 0]).min())
        left -= times * each
        yield times, sizes


def pack(documents: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start, length, ids_crc32,
    sequence_id and offset.  Pieces of a sequence follow each other from offset 0.

    Documents end with an end token.  Only those longer than ``length`` are cut;
    all their pieces but perhaps the first are full.  A null or empty text is its
    end token alone.  Rows that repeat a doc_id are packed each on their own.
    ``tokenizer`` is the path of a byte-level vocabulary, read on the driver.
    """
    spark = documents.sparkSession
    tables = KeptTables(spark)
    pieces = tables.keep(documents.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer_json(tokenizer), length), _PIECE))
    groups = pieces.count() // _PIECES_PER_GROUP + 1
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = tables.keep(grouped.groupBy("length", "group").agg(F.count("*").alias("n")))

    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots: dict[int, list[tuple[int, int, int, int, int]]] = {size: [] for size in counts}
    filled, first_sequence = dict.fromkeys(counts, 0), 0
    for times, pattern in plan_sequences(counts, length):
        offset = 0
        for size in dict.fromkeys(pattern):
            each, start = pattern.count(size), filled[size]
            filled[size] = start + times * each
            slots[size].append((start, filled[size], each, first_sequence, offset))
            offset += each * size
        first_sequence += times
    places = spark.createDataFrame(list(slots.items()), "length long, slots array<struct<"
                                   "start:long,stop:long,each:long,sequence:long,offset:long>>")

    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    ahead = sizes.select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    in_group = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (grouped.withColumn("rank", F.row_number().over(in_group) - 1)
              .join(tables.joinable(ahead), ["length", "group"])
              .withColumn("rank", F.col("rank") + F.col("ahead")).join(F.broadcast(places), "length"))
    slot = F.get(F.filter("slots", lambda s: F.col("rank") < s["stop"]), F.lit(0))
    return ranked.withColumn("slot", slot).withColumn("inside", F.expr("rank - slot.start")).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.expr("slot.sequence + inside div slot.each").alias("sequence_id"),
        F.expr("slot.offset + inside % slot.each * length").alias("offset"))
