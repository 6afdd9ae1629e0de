"""Document quality rules as one Spark projection.

A table of thresholds is compiled into column expressions over counts taken
from the whole text.  Everything runs inside Spark's own functions.

Words are runs of characters other than space and the controls 9 to 13.
A null or blank text has no words, so it fails the base rules.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
_BLANKS = " \t\n\x0b\f\r"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "with", "on", "this", "be", "are",
    "de", "la", "le", "les", "et", "des", "un", "une", "que", "qui", "pour", "par", "du", "dans",
    "der", "die", "und", "das", "zu", "den", "von", "ist", "nicht", "ein", "eine", "mit", "für",
    "el", "los", "las", "en", "se", "por", "con", "para", "del", "al", "su", "y",
)


class Rule(NamedTuple):
    """A document passes when ``measure`` lies within [low, high].  Documents
    of fewer than ``min_words`` words are too short to be judged by it."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 20.0),
    Rule("symbols", "symbols_per_word", high=0.15),
    Rule("shouting", "exclamations_per_word", high=0.3),
    Rule("stop_words", "stop_word_share", low=0.02, min_words=50),
    Rule("duplicate_lines", "duplicate_line_share", high=0.5),
)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a variable."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _covered(hashes: Column) -> Column:
    """Words under windows whose hash occurs at least twice."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(rows: Column) -> Column:
        same = lambda row, other: F.coalesce(row["h"] == F.get(rows, other)["h"], F.lit(False))
        hits = F.filter(rows, lambda row, j: same(row, j - 1) | same(row, j + 1))
        return F.sort_array(F.transform(hits, lambda row: row["i"]))

    def total(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, j: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - s, F.lit(WINDOW))).cast("long"))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    return _let(placed, lambda rows: _let(repeated(rows), total))


def _repeat_words(words: Column) -> Column:
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    none = F.lit(0).cast("long")
    return F.when(F.size(words) <= WINDOW, none).otherwise(_let(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none)
        .otherwise(_covered(h))))


def text_counts(text: Column) -> Column:
    """All counts of one text as a struct."""
    text = F.coalesce(text, F.lit(""))
    stop = sorted({form for word in STOP_WORDS for form in (word, word.capitalize())})
    only = lambda kept: F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            only("#*$%&|<>").alias("n_symbols"),
            only("!").alias("n_exclamations"),
            _let(lines, lambda kept: F.struct(
                F.size(kept).cast("long").alias("n_lines"),
                (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
            )).alias("lines"),
            _repeat_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(stop))).cast("long").alias("n_stop_words"))

    return _let(_words(text), counts)


def _measures(c: Column) -> dict[str, Column]:
    words = F.greatest(c["n_words"], F.lit(1))
    return {
        "mean_word_chars": c["word_chars"] / words,
        "symbols_per_word": c["n_symbols"] / words,
        "exclamations_per_word": c["n_exclamations"] / words,
        "stop_word_share": c["n_stop_words"] / words,
        "duplicate_line_share": c["lines"]["n_dup_lines"]
        / F.greatest(c["lines"]["n_lines"], F.lit(1)),
    }


def _breaks(rule: Rule, counts: Column) -> Column:
    value = _measures(counts)[rule.measure]
    broken = F.lit(False)
    if rule.low is not None:
        broken = broken | (value < rule.low)
    if rule.high is not None:
        broken = broken | (value > rule.high)
    return broken & (counts["n_words"] >= rule.min_words)


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``documents``: doc_id, the counts, ``base_failed``
    (under ten words, or over a fifth of the words in repeated windows),
    ``failed_rules`` and ``kept``.  Only doc_id and text are read."""
    counted = documents.select("doc_id", text_counts(F.col("text")).alias("c"))
    c = F.col("c")
    base_failed = (c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"])
    failed = F.array_compact(F.array(*[F.when(_breaks(r, c), F.lit(r.name)) for r in rules]))
    return counted.select(
        "doc_id", c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"),
        c["n_symbols"].alias("n_symbols"), c["lines"]["n_dup_lines"].alias("n_dup_lines"),
        c["n_repeat_words"].alias("n_repeat_words"), base_failed.alias("base_failed"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules"))


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``documents`` that pass, with their columns unchanged."""
    row = F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row")
    held = documents.select(row, text_counts(F.col("text")).alias("c"))
    c = F.col("c")
    bad = (c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"])
    for rule in rules:
        bad = bad | _breaks(rule, c)
    return held.filter(~bad).select("row.*")
