"""Words of a corpus grouped with the spelling they most likely stand for.

Two words are near if one inserted, deleted or replaced letter parts them.  Near
words are found by pivotal grams.  A word's bigrams are ranked from rare to
frequent; its prefix holds the three rarest.  Among them two that don't overlap,
the pivots, are chosen by dynamic programming so that they are as rare as can be.
One edit leaves a pivot whole, and of two near words the one whose prefix ends
earlier has that pivot in the other's prefix.

The edit lies on one side of the surviving pivot, so the other side is unchanged
and fixes the pivot's place, counted from that end.  Of the edited side one half is
unchanged too.  Words are joined on what must be equal, which leaves few pairs to
verify, however many words share a bigram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.llm.storage import KeptTables
from vigilant.llm.words import mixed, signed

MIN_LETTERS, MIN_TIMES = 7, 2
#: A word's form is at least this many times as frequent.
TIMES_AS_FREQUENT = 10
#: One edit touches at most two neighbouring bigrams, so of three one survives.
PREFIX = 3
#: Bigrams are ranked by class, so the ranking stays small for any alphabet.
CLASSES = 1 << 16


def text_words(documents: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """doc_id and ``word`` for every run of at least ``min_letters`` letters, with
    A-Z in lower case.  Null and empty texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    plain = F.octet_length("word") == F.length("word")
    lower = F.when(plain, F.lower("word")).otherwise(
        F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower)


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length: their places in the list, and a row of letters for each."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, letters[starts[rows, None] + np.arange(size)]


def gram_classes(letters: np.ndarray) -> np.ndarray:
    return ((letters[:, :-1] * np.uint64(257) + letters[:, 1:]) % np.uint64(CLASSES)).astype(np.int64)


def pivots(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the two places, at least two apart, with the smallest sum of costs."""
    cheapest = np.minimum.accumulate(costs, axis=1)
    second = (cheapest[:, :-2] + costs[:, 2:]).argmin(axis=1) + 2
    lowest = np.take_along_axis(cheapest, second[:, None] - 2, axis=1)
    return (costs == lowest).argmax(axis=1), second


def beginnings(letters: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, 2, ... letters of each row."""
    places = np.arange(letters.shape[1], dtype=np.uint64) << np.uint64(32)
    return np.pad(np.cumsum(mixed(letters + places), axis=1, dtype=np.uint64), ((0, 0), (1, 0)))


def equal_parts(ahead: np.ndarray, back: np.ndarray, places: np.ndarray, length: int, side: int) -> np.ndarray:
    """Two keys for each row: what a near word of ``length`` letters has in common
    with it if the edit comes after the bigram at its place.  That is all up to
    there, and the first or the second half of that word's other letters.

    ``ahead`` and ``back`` are hashes from the beginning and from the end."""
    rows, start = np.arange(len(places)), places + 2
    rest = np.maximum(length - start, 0)
    half = rest // 2
    place = mixed(((places * 2 + side) << 32 | length).astype(np.uint64))
    return np.stack([mixed(ahead[rows, start + half] + place),
                     mixed(mixed(ahead[rows, start] + place) + back[rows, rest - half])])


def word_keys(letters: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, list[tuple[bool, np.ndarray, np.ndarray]]]:
    """For words of one length the rank at which each prefix ends, and rows of
    keys: those under which words are found, and those under which they look for others."""
    size = letters.shape[1]
    classes = gram_classes(letters)
    ranks = frequency[classes] * CLASSES + classes
    last = np.partition(ranks, PREFIX - 1, axis=1)[:, PREFIX - 1]
    inside = ranks <= last[:, None]
    ahead, back = beginnings(letters), beginnings(letters[:, ::-1])
    rows, places = np.nonzero(inside)
    keys = [(False, rows, key) for key in (*equal_parts(ahead[rows], back[rows], places, size, 0),
                                           *equal_parts(back[rows], ahead[rows], size - 2 - places, size, 1))]
    first, second = pivots(np.where(inside, frequency[classes], 1 << 60))
    every = np.arange(len(letters))
    for length in (size - 1, size, size + 1):
        keys += [(True, every, key) for key in (*equal_parts(ahead, back, first, length, 0),
                                                *equal_parts(back, ahead, size - 2 - second, length, 1))]
    return last, keys


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES, np.int64)
    for batch in batches:
        for _, letters in by_length(batch["word"].to_pylist()):
            counts += np.bincount(gram_classes(letters).ravel(), minlength=CLASSES)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["class", "n"])


def _keyed(frequency: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in by_length(batch["word"].to_pylist()):
                last, keys = word_keys(letters, frequency)
                of = np.concatenate([part for _, part, _ in keys])
                words = pa.array(rows[of])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(np.concatenate([key for _, _, key in keys]))),
                     pa.array(np.repeat([seeks for seeks, _, _ in keys], [len(key) for _, _, key in keys])),
                     pa.array(last[of]), batch["word"].take(words), batch["n"].take(words)],
                    ["key", "seeks", "last", "word", "n"])
    return run


def near_words(tables: KeptTables, counted: DataFrame) -> DataFrame:
    """Distinct pairs of near words (one, one_n, two, two_n) among ``counted``
    (word, n), each word there once and of at least ``MIN_LETTERS`` letters."""
    classes = counted.select("word").mapInArrow(_class_counts, "class long, n long").groupBy("class").agg(
        F.sum("n").alias("n"))
    frequency = np.zeros(CLASSES, np.int64)
    for row in classes.collect():  # at most CLASSES rows
        frequency[row["class"]] = row["n"]
    keyed = tables.keep(counted.select("word", "n").mapInArrow(
        _keyed(frequency), "key long, seeks boolean, last long, word string, n long"))
    found = keyed.filter("not seeks").select("key", "last", F.col("word").alias("one"), F.col("n").alias("one_n"))
    sought = keyed.filter("seeks").select(
        "key", F.col("last").alias("end"), F.col("word").alias("two"), F.col("n").alias("two_n"))
    met = found.join(sought, "key").filter(
        (F.col("last") >= F.col("end")) & (F.col("one") != F.col("two"))
        & (F.levenshtein("one", "two", 1) == 1))
    swap = F.col("one") > F.col("two")
    pair = [F.when(swap, F.col(b)).otherwise(F.col(a)).alias(a)
            for a, b in (("one", "two"), ("one_n", "two_n"), ("two", "one"), ("two_n", "one_n"))]
    return met.select(*pair).distinct()


def _roots(tables: KeptTables, forms: DataFrame) -> DataFrame:
    """word and ``root``, the last of its forms.  Each form is many times as
    frequent as its word, so chains are short; each pass halves them."""
    roots = tables.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = tables.keep(roots.join(ahead, "root", "left").select("word", "root", "next"))
        if further.filter("next is not null").isEmpty():
            return roots
        roots = tables.keep(further.select("word", F.coalesce("next", "root").alias("root")))


def group_spellings(words: DataFrame) -> DataFrame:
    """One row per distinct word with its count ``n``: the number of near words
    ``n_near``, its ``form``, the form's count ``form_n`` and ``root``.

    ``words`` holds one ``word`` per occurrence; nulls, words of fewer than
    ``MIN_LETTERS`` letters and those with fewer than ``MIN_TIMES`` occurrences
    are left out.  The form is the most frequent near word (of equals the first
    in code-point order) if it is ``TIMES_AS_FREQUENT`` times as frequent, else
    null.  The root is where following the forms ends, the word itself without one.
    """
    tables = KeptTables(words.sparkSession)
    counted = tables.keep(words.filter(F.length("word") >= MIN_LETTERS).groupBy("word").agg(
        F.count("*").alias("n")).filter(F.col("n") >= MIN_TIMES))
    pairs = tables.keep(near_words(tables, counted))
    both = pairs.select(F.col("one").alias("word"), F.col("two").alias("near"), F.col("two_n").alias("near_n")).union(
        pairs.select("two", "one", "one_n"))
    best = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= TIMES_AS_FREQUENT * F.col("n")
    formed = tables.keep(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")))
    roots = _roots(tables, formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
