"""Near-equal lines across a corpus, each kept once.

Lines are compared without case and punctuation.  Equal lines collapse first.
The others meet by MinHash: each of ``BANDS`` keys is the piece of a line that
comes first in a random order, so two lines that share many pieces share a key.
Pieces are long, since unrelated lines often share short ones; only short lines
use shorter pieces.  Lines that met are confirmed when their edit distance is at
most a tenth of the longer one.  Before their texts are looked up, they must be
about equally long, have the shared piece at about the same place, hold about the
same letters, and have 64-bit SimHashes not as far apart as those of unrelated lines.  Of each connected group
the first occurrence stays, by doc_id and place; the others are cut out of their
documents.  Short lines, below both ``MIN_WORDS`` words and ``MIN_BYTES`` bytes, often repeat by chance: they
stay, unless every line of their document has occurred before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilant.llm.edit_distance import all_within
from vigilant.llm.linking import link_buckets
from vigilant.llm.storage import KeptTables
from vigilant.llm.words import in_parts, mixed, signed

MIN_WORDS = 5
#: Bytes rather than words tell a long line in a script without spaces.
MIN_BYTES = 24
#: More bands find lines that share less.
BANDS = 12
#: Keys of so many bands are shuffled at a time, which bounds the disk it takes.
BANDS_AT_ONCE = 3
#: Bytes of a piece in SimHashes.  Short pieces survive scattered typing errors.
PIECE = 6
#: Where the pieces start that together make the piece of a key (8 or 16 bytes),
#: and the bytes of the lines with such keys.  Near-equal lines on either side
#: of a limit have keys in common, since the ranges overlap.
KEY_PIECES = [((0, 2), 0, 80), ((0, 5, 10), 64, 1 << 62)]
#: SimHashes of unrelated lines differ in about 32 of 64 bits.
MAX_BITS = 26
EDIT_SHARE = 0.1
#: The low bits of a key tell where in its line the piece starts, in 4096ths.
PLACE_BITS = 12
#: How far edits within the limit, and letters of several bytes, may move a piece.
MAX_MOVE = round(1.2 * EDIT_SHARE * (1 << PLACE_BITS))

_FOLD = bytes(
    c if chr(c) == "\n" or c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Each bit of a byte as a byte of its own, so that sums of up to 255 fit.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]
_RUN = 255
#: Letters are counted in 16 classes, the most frequent ones apart.  A character of
#: several bytes counts by its first; class 16 holds what isn't counted.
_CLASSES = np.array([16 if c == 32 or 128 <= c < 192 else 12 + c % 4 for c in range(256)])
_CLASSES[list(b"etaoinshrdlu")] = range(12)
#: Codes of counts modulo 8, of which neighbours differ in one bit.
_COUNTS = np.array([0b0000, 0b0001, 0b0011, 0b0111, 0b1111, 0b1110, 0b1100, 0b1000], np.uint64)
_ORDERS = mixed(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
#: Lines are hashed together up to this many bytes, so that their arrays stay in the
#: processor's cache.
_TOGETHER = 1 << 17


def folded_lines(text: str) -> list[list[bytes]]:
    """The comparable words of each line."""
    folded = text.lower().encode("utf-8", "surrogatepass").translate(_FOLD)
    return [line.split() for line in folded.split(b"\n")]


def simhashes(numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The majority of each bit over the pieces of each line; ``numbers`` holds
    the lines' pieces one after another."""
    runs = -(-sizes // _RUN)
    first_run = np.cumsum(runs) - runs
    place = np.arange(runs.sum()) - np.repeat(first_run, runs)
    starts = np.repeat(np.cumsum(sizes) - sizes, runs) + place * _RUN
    octets = numbers.view(np.uint8).reshape(-1, 8)
    ones = np.stack([np.add.reduceat(_SPREAD[octets[:, k]], starts) for k in range(8)], axis=1)
    ones = np.add.reduceat(ones.view(np.uint8).reshape(-1, 64).astype(np.int64), first_run, axis=0)
    return np.packbits(2 * ones > sizes[:, None], axis=1).view(np.int64)[:, 0]


def letter_codes(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How often each class of letters occurs in each line, in 64 bits.

    An edit changes two counts by one at most, so codes of lines that are n
    edits apart differ in no more than 2 n bits.
    """
    places = np.repeat(np.arange(len(lengths)) * 17, lengths) + _CLASSES[codes]
    counts = np.bincount(places, minlength=17 * len(lengths)).reshape(-1, 17)[:, :16]
    return signed((_COUNTS[counts % 8] << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=1, dtype=np.uint64))


def line_prints(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For lines of at least 8 bytes their SimHashes, the number of keys of
    each, the keys of all lines one after another, and the lines' letter codes."""
    joined_lines = b"".join(lines)
    codes = np.frombuffer(joined_lines, np.uint8)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    sizes = lengths - PIECE + 1
    firsts = np.cumsum(sizes) - sizes
    inside = np.ones(len(codes), bool)
    ends = np.cumsum(lengths)
    for back in range(1, PIECE):
        inside[ends - back] = False
    # The 8 bytes from each place on as one number, of which a piece takes the first ones.
    from_here = np.ndarray(len(codes), "<u8", joined_lines + bytes(8), strides=(1,))
    pieces = mixed(from_here[inside] & np.uint64((1 << 8 * PIECE) - 1))
    keys = np.zeros((len(lines), len(KEY_PIECES), BANDS), np.int64)
    has = np.zeros(keys.shape, bool)
    for kind, (places, least, below) in enumerate(KEY_PIECES):
        chosen = np.flatnonzero((lengths >= least) & (lengths < below))
        if not len(chosen):
            continue
        parts = pieces[np.repeat((lengths >= least) & (lengths < below), sizes)]
        begins = np.cumsum(sizes[chosen]) - sizes[chosen]
        last = len(parts) - places[-1]
        joined = np.zeros(last + 1, np.uint64)
        for turn, place in enumerate(places):
            joined[:last] += parts[place:place + last] * np.uint64(2 * turn + 1)
        joined = mixed(joined) << np.uint64(PLACE_BITS)
        place_in_line = np.arange(last + 1) - np.repeat(begins, sizes[chosen])[:last + 1]
        place_in_line = (place_in_line * np.repeat((1 << PLACE_BITS) / lengths[chosen], sizes[chosen])[:last + 1]
                         ).astype(np.uint64)
        # Every second range holds what lies between the pieces of two lines.
        ranges = np.stack([begins, begins + sizes[chosen] - places[-1]], axis=1).ravel()
        for band, order in enumerate(_ORDERS):
            smallest = np.minimum.reduceat(joined * order | place_in_line, ranges)[::2]
            piece = mixed((smallest >> np.uint64(PLACE_BITS)) + np.uint64(band)) << np.uint64(PLACE_BITS)
            keys[chosen, kind, band] = signed(piece | smallest & np.uint64((1 << PLACE_BITS) - 1))
        has[chosen, kind] = True
    return simhashes(pieces, sizes), has.sum(axis=(1, 2)), keys[has], letter_codes(codes, lengths)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with words, its length, the number of such lines and of all
    lines in its document, and the prints of a long line."""
    for batch in in_parts(batches):
        rows, digests, long, prints = [], [], [], []
        waiting, together = [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            lines = folded_lines(text or "")
            filled = sum(map(bool, lines))
            lengths = map(len, (text or "").lower().split("\n"))
            for place, (words, length) in enumerate(zip(lines, lengths)):
                if not words:
                    continue
                line = b" ".join(words)
                rows.append((doc_id, place, length, filled, len(lines)))
                digests.append(xxhash.xxh3_128_digest(line))
                long.append(len(words) >= MIN_WORDS or len(line) >= MIN_BYTES)
                if long[-1]:
                    waiting.append(line)
                    together += len(line)
                    if together >= _TOGETHER:
                        prints.append(line_prints(waiting))
                        waiting, together = [], 0
        if waiting:
            prints.append(line_prints(waiting))
        ids, *numbers = zip(*rows) if rows else [[]] * 5
        digest = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        is_long = np.array(long, bool)
        simhash, counts, keys, letters = (
            map(np.concatenate, zip(*prints)) if prints else [np.empty(0, np.int64)] * 4)
        spread = np.zeros((3, len(rows)), np.int64)
        spread[:, is_long] = simhash, counts, letters
        ends = np.concatenate([[0], np.cumsum(spread[1])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), *[pa.array(column, pa.int32()) for column in numbers],
             pa.array(digest[:, 0]), pa.array(digest[:, 1]), pa.array(spread[0], mask=~is_long),
             pa.array(spread[2]), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys))],
            ["doc_id", "place", "length", "filled", "height", "high", "low", "print", "letters", "keys"])


def _near_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ones, twos = batch["one"].to_pylist(), batch["two"].to_pylist()
        limits = [int(EDIT_SHARE * max(len(one), len(two))) for one, two in zip(ones, twos)]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(
            pa.array(all_within(ones, twos, limits), pa.bool_()))


def _of_like_length(tables: KeptTables, lines: DataFrame) -> DataFrame:
    """The lines in a bucket for each of their keys, without those alone in one;
    buckets are divided by length.

    Lengths that an edit limit allows lie on the same level or on neighbouring
    ones.  Each line is on its own level and the next, so such lines still meet.
    """
    together = []
    for first in range(1, BANDS + 1, BANDS_AT_ONCE):
        keys = F.concat(*[F.slice("keys", kind * BANDS + first, BANDS_AT_ONCE) for kind in range(len(KEY_PIECES))])
        members = lines.select(F.col("high").alias("node"), "print", "letters", "length", F.explode(keys).alias("key"))
        members = members.select(
            "node", "print", "letters", "length", F.shiftright("key", PLACE_BITS).alias("bucket"),
            F.col("key").bitwiseAND((1 << PLACE_BITS) - 1).cast("short").alias("start"))
        together.append(tables.keep(
            members.withColumn("company", F.count("*").over(Window.partitionBy("bucket")))
            .filter("company > 1").drop("company")))
    level = F.floor(F.log("length") / -math.log(0.99 - EDIT_SHARE))
    return reduce(DataFrame.union, together).withColumn("level", F.explode(F.array(level, level + 1))).withColumn(
        "bucket", F.xxhash64("bucket", "level")).drop("level")


def _alike() -> Column:
    """Whether two lines that met may lie within the edit limit."""
    bits = F.bit_count(F.col("l_print").bitwiseXOR(F.col("print")))
    letters = F.bit_count(F.col("l_letters").bitwiseXOR(F.col("letters")))
    longer = F.greatest("l_length", "length")
    return ((F.abs(F.col("l_length") - F.col("length")) <= EDIT_SHARE * longer) & (bits <= MAX_BITS)
            & (letters <= 2 * EDIT_SHARE * longer)
            & (F.abs(F.col("l_start") - F.col("start")) <= MAX_MOVE))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """doc_id and ``places``, the numbers (from 0) of the lines to cut, for
    each document with such lines.

    Null texts have no lines and documents without doc_id are left alone.
    Rows that repeat a doc_id lose the same lines.
    """
    tables = KeptTables(documents.sparkSession)
    texts = documents.select("doc_id", "text").filter("doc_id is not null")
    lines = tables.keep(texts.mapInArrow(
        _occurrences, "doc_id long, place int, length int, filled int, height int, high long, low long, "
        "print long, letters long, keys array<long>"))
    printed = tables.keep(lines.groupBy("high", "low").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "place", "length")).alias("first"),
        *[F.first(name).alias(name) for name in ("print", "letters", "keys")])
        .select("high", "low", "times", F.struct("first.doc_id", "first.place").alias("first"),
                "first.length", "print", "letters", "keys"))
    # The keys are needed once for each distinct line, not for each occurrence.
    occurrences = tables.keep(lines.select(
        "doc_id", "place", "filled", "height", "high", "low", F.col("print").isNotNull().alias("is_long")))
    tables.release(lines)
    members = _of_like_length(tables, printed.filter("print is not null"))
    distinct = tables.keep(printed.select("high", "low", "times", "first"))
    tables.release(printed)
    # Different lines share a node once in 2**64 pairs; their texts decide then.
    firsts_of = distinct.select(F.col("high").alias("node"), "first")

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = tables.joinable(pairs)
        close = tables.keep(pairs.join(firsts_of.toDF("a", "a_first"), "a")
                            .join(firsts_of.toDF("b", "b_first"), "b"))
        wanted = close.select(F.explode(F.array("a_first", "b_first")).alias("first")).distinct()
        lines_of = tables.joinable(
            wanted.groupBy("first.doc_id").agg(F.collect_list("first.place").alias("places")))
        found = tables.keep(
            texts.join(lines_of, "doc_id")
            .select("doc_id", "places", F.split(F.lower("text"), "\n").alias("lines"))
            .select("doc_id", F.explode(F.transform("places", lambda p: F.struct(
                p.alias("place"), F.get("lines", p).alias("line")))).alias("found"))
            .select(F.struct("doc_id", "found.place").alias("first"), "found.line"))
        both = (close.join(found.toDF("a_first", "one"), "a_first")
                .join(found.toDF("b_first", "two"), "b_first").select("a", "b", "one", "two"))
        confirmed = tables.keep(both.mapInArrow(_near_equal, "a long, b long").distinct())
        tables.release(close, found)
        return confirmed

    labels = link_buckets(tables, members, confirm, _alike())
    labelled = distinct.join(labels.withColumnRenamed("node", "high"), "high", "left")
    alone = labelled.filter("component is null and times > 1").select("high", "low", "first")
    linked = tables.keep(labelled.filter("component is not null").select("high", "low", "first", "component"))
    firsts = tables.keep(linked.groupBy("component").agg(F.min("first").alias("first")))
    groups = tables.keep(alone.union(
        linked.drop("first").join(firsts, "component").select("high", "low", "first")))
    repeated = (occurrences.join(groups, ["high", "low"])
                .filter(F.struct("doc_id", "place") != F.col("first"))
                .groupBy("doc_id").agg(
                    F.collect_set("place").alias("all"),
                    F.collect_set(F.when(F.col("is_long"), F.col("place"))).alias("long"),
                    F.max("filled").alias("filled"), F.max("height").alias("height")))
    places = F.when(F.size("all") == F.col("filled"), F.sequence(F.lit(0), F.col("height") - 1)).otherwise(
        F.col("long"))
    return tables.keep_last(repeated.select("doc_id", places.alias("places")).filter(F.size("places") > 0))


def cut_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with later occurrences cut out of ``text``, and
    ``lines_cut``, how many lines each has lost.  A text that consists of
    repeated lines alone becomes empty."""
    kept = [name for name in documents.columns if name != "lines_cut"]
    cuts = KeptTables(documents.sparkSession).joinable(
        repeated_lines(documents).toDF("_cut_doc", "_places"))
    joined = documents.join(cuts, documents["doc_id"] == F.col("_cut_doc"), "left")
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_places"))
    rest = F.get(F.transform(F.array(lines), lambda all_lines: F.array_join(
        F.transform(left, lambda place: F.get(all_lines, place)), "\n")), F.lit(0))
    text = F.when(F.col("_places").isNull(), F.col("text")).otherwise(rest)
    return joined.select(*[text.alias("text") if name == "text" else F.col(f"`{name}`") for name in kept],
                         F.coalesce(F.size("_places"), F.lit(0)).alias("lines_cut"))
