"""URL filter: explicit rules first, a character language model for the rest.

URLs that an allow or block rule decides also teach the model.  Two smoothed
Markov models over characters, one for accepted and one for rejected URLs,
mix contexts of nought to two characters; a longer context counts for more
the more often it was seen.  A URL without a rule is judged by the difference
of its log-likelihoods per character, against a threshold set on URLs that
did not teach the models.

The model is a table of ``SYMBOLS ** 3`` numbers whatever the input's size,
so it is handed to every task as one array.  All steps are DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilant.llm.storage import KeptTables

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: URLs are written in 32 symbols with the codes 96 to 127: letters, then one
#: symbol each for digits, slashes, dots, dashes, the start, and all the rest.
SYMBOLS = 32
_START = "\x7f"


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """page_id, host and path; both are empty for a URL without ``://``."""
    rest = F.coalesce(F.get(F.split("url", "://", 2), F.lit(1)), F.lit(""))
    return pages.select(
        "page_id",
        F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def _matching(rules: tuple[Rule, ...], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        found = F.when(fits & F.col("path").startswith(rule.path), value(rule)).otherwise(found)
    return found


def _grams() -> Column:
    """Number of each character with its two predecessors, for host and path."""
    text = F.translate(F.concat("host", "path"), _UPPER + "0123456789/.-_",
                       _LOWER + "{" * 10 + "|}~~")
    coded = F.concat(F.lit(_START * 2), F.regexp_replace(text, "[^a-z{|}~]", "`"))
    codes = F.transform(F.split(coded, ""), lambda x: F.ascii(x) - 96)
    number = lambda c: F.transform(
        F.sequence(F.lit(2), F.size(c) - 1),
        lambda i: (F.get(c, i - 2) * SYMBOLS + F.get(c, i - 1)) * SYMBOLS + F.get(c, i))
    # A split on nothing may leave an empty last part, which has the code -96.
    kept = F.filter(codes, lambda x: x >= 0)
    return F.when(F.length(coded) > 2, F.get(F.transform(F.array(kept), number), F.lit(0)))


def _log_ratios(taught: DataFrame, smoothing: float) -> DataFrame:
    """For every three-character context ``gram``: log of the accepted over the
    rejected model's probability of its last character."""
    counts = (taught.select("verdict", F.explode("grams").alias("gram"))
              .groupBy("gram").agg(F.count_if(F.col("verdict") == "allow").alias("allow"),
                                   F.count_if(F.col("verdict") == "block").alias("block")))
    gram = F.col("gram")
    table = taught.sparkSession.range(SYMBOLS ** 3).select(F.col("id").cast("int").alias("gram"))
    table = table.join(counts, "gram", "left").fillna(0, ["allow", "block"])
    last, pair, context = gram % SYMBOLS, gram % SYMBOLS ** 2, F.floor(gram / SYMBOLS)
    short = F.floor(pair / SYMBOLS)
    scored = {}
    for verdict in ("allow", "block"):
        total = lambda *keys: F.sum(verdict).over(Window.partitionBy(*keys))
        chance = (total(last) + smoothing / SYMBOLS) / (total() + smoothing)
        chance = (total(pair) + smoothing * chance) / (total(short) + smoothing)
        scored[verdict] = (F.col(verdict) + smoothing * chance) / (total(context) + smoothing)
    return table.select("gram", F.log(scored["allow"] / scored["block"]).alias("ratio"))


def _threshold(scored: DataFrame) -> DataFrame:
    """The score that parts known URLs best, from counts per hundredth: the
    middle of the gap below the best bin.  0 if all are of one kind."""
    bins = scored.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"),
        F.count_if(F.col("verdict") == "block").alias("block"))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = lambda name: F.try_divide(F.coalesce(F.sum(name).over(below), F.lit(0)),
                                      F.sum(name).over(everything))
    gap = F.col("bin") - F.lag("bin").over(Window.orderBy("bin")) - 1
    middle = (F.col("bin") - F.coalesce(gap, F.lit(0)) / 2) / 100
    parted = bins.select(middle.alias("middle"), (share("block") - share("allow")).alias("gain"))
    return parted.agg(F.coalesce(F.max_by("middle", "gain"), F.lit(0.0)).alias("threshold"))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, smoothing: float = 4.0) -> DataFrame:
    """One row per page: page_id, host, path, the ``rule`` that decided or null,
    ``verdict`` (allow or block) and ``score``, the log-likelihood ratio per
    character (0 for a URL without host and path, which the model allows
    when nothing was learnt).

    Repeated pages are each judged; without URLs under both kinds of rule
    the ratio is near 0 and the threshold 0.
    """
    tables = KeptTables(pages.sparkSession)
    parsed = with_host_and_path(pages).withColumns({
        "rule": _matching(rules, lambda r: F.lit(r.name)),
        "verdict": _matching(rules, lambda r: F.lit(r.verdict)),
        "grams": _grams()})
    known = parsed.filter(F.col("rule").isNotNull())
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    model = tables.keep(_log_ratios(known.filter(~held_out), smoothing).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("gram", "ratio"))),
                    lambda x: x["ratio"]).alias("ratios")))
    total = F.aggregate("grams", F.lit(0.0), lambda a, g: a + F.get("ratios", g))
    score = F.coalesce(total / F.size("grams"), F.lit(0.0))

    def scored(urls: DataFrame) -> DataFrame:
        # The one-row table is read as a constant, not joined.
        return urls.withColumn("ratios", model.scalar()).withColumn("score", score).drop("ratios")

    limit = tables.keep(_threshold(scored(known.filter(held_out))))
    learnt = F.when(F.col("score") >= limit.scalar(), "allow").otherwise("block")
    return scored(parsed).select("page_id", "host", "path", "rule",
                                 F.coalesce("verdict", learnt).alias("verdict"), "score")
