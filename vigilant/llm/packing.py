"""Documents packed into token sequences of one length with little padding.

A document's tokens, closed by an end token, are cut into full sequences and a
rest.  The rests' lengths, in steps of ``STEP`` tokens, form a histogram of
fixed size; column generation turns it into patterns of lengths that fill a
sequence.  Each piece then finds its place by its rank among the pieces of its
length, so no task or driver ever holds the pieces of a length as a whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilant.llm.cutting_stock import plan_bins
from vigilant.llm.storage import KeptTables
from vigilant.llm.token_ids import id_bytes, tokenizer_json
from vigilant.llm.words import in_parts

STEP = 16
END_TOKEN = 1
_PIECES_PER_GROUP = 5_000


def _pieces(definition: str, length: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = id_bytes(definition)
        end = END_TOKEN.to_bytes(4, "little")
        for batch in in_parts(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = b"".join(words.of(text or "")) + end
                for start in range(0, len(ids), 4 * length):
                    piece = ids[start:start + 4 * length]
                    row = (doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                    rows.append((*row, np.frombuffer(piece, "<i4")) if with_ids else row)
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            kinds = [pa.int64()] * 5
            if with_ids:
                names, kinds = names + ["ids"], kinds + [pa.list_(pa.int32())]
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
    return run


_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pack(documents: DataFrame, tokenizer: str | None = None, length: int = 2048) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset.  Pieces of a sequence follow each other from
    offset 0; what is missing to ``length`` is padding.

    A null or empty text is its end token alone.  Rows that repeat a doc_id are
    packed each on their own.  ``tokenizer`` is the path of a byte-level
    vocabulary, read on the driver.
    """
    spark = documents.sparkSession
    tables = KeptTables(spark)
    steps = F.ceil(F.col("length") / STEP).cast("int")
    pieces = tables.keep(documents.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer_json(tokenizer), length, False), _PIECE).withColumn("steps", steps))
    groups = pieces.count() // _PIECES_PER_GROUP + 1
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))

    # The histogram has at most length / STEP rows, whatever the input.
    sizes = tables.keep(grouped.groupBy("steps", "group").agg(F.count("*").alias("n")))
    counts = {row["steps"]: row["n"] for row in sizes.groupBy("steps").agg(F.sum("n").alias("n")).collect()}
    slots: dict[int, list[tuple[int, int, int, int]]] = {size: [] for size in counts}
    filled, first_sequence = dict.fromkeys(counts, 0), 0
    for times, pattern in plan_bins(counts, length // STEP):
        for size, each in pattern.items():
            start, filled[size] = filled[size], filled[size] + times * each
            slots[size].append((start, filled[size], each, first_sequence))
        first_sequence += times
    places = spark.createDataFrame(
        list(slots.items()), "steps int, slots array<struct<start:long,stop:long,each:long,sequence:long>>")

    before = Window.partitionBy("steps").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    ahead = sizes.select("steps", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    in_group = Window.partitionBy("steps", "group").orderBy("doc_id", "start", "ids_crc32")
    ranked = (grouped.withColumn("rank", F.row_number().over(in_group) - 1)
              .join(tables.joinable(ahead), ["steps", "group"])
              .withColumn("rank", F.col("rank") + F.col("ahead"))
              .join(F.broadcast(places), "steps"))
    slot = F.get(F.filter("slots", lambda s: F.col("rank") < s["stop"]), F.lit(0))
    placed = ranked.withColumn("slot", slot).withColumn(
        "sequence_id", F.expr("slot.sequence + (rank - slot.start) div slot.each"))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def sequence_tokens(documents: DataFrame, packed: DataFrame, tokenizer: str | None = None,
                    length: int = 2048) -> DataFrame:
    """sequence_id and its token ids in order, from the result of ``pack``."""
    ids = documents.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer_json(tokenizer), length, True), _PIECE + ", ids array<int>")
    key = ["doc_id", "start", "length", "ids_crc32"]
    placed = packed.join(ids.select(*key, "ids").dropDuplicates(key), key)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
