"""Near words, forms and roots against comparing every word with every other."""

from __future__ import annotations

import random

import numpy as np

from vigilant.llm.edit_distance import distance
from vigilant.llm.spelling_variants import group_spellings, pivots, text_words


def expected(counts):
    known = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    near = {word: [other for other in known if abs(len(word) - len(other)) <= 1 and distance(word, other) == 1]
            for word in known}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-known[other], other), default=None)
        forms[word] = best if best and known[best] >= 10 * known[word] else None
    found = {}
    for word in known:
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, known[word], len(near[word]), known.get(forms[word]))
    return found


def test_every_near_pair_is_found(spark):
    """Few letters, so that words share most bigrams and many are near."""
    draw = random.Random(5)
    words = set()
    while len(words) < 500:
        word = "".join(draw.choices("abé", k=draw.randint(7, 11)))
        words.add(word)
        place = draw.randrange(len(word) + 1)
        words |= {word[:place] + word[place + 1:], word[:place] + "a" + word[place:], word[:place] + "b" + word[place + 1:]}
    counts = {word: draw.choice([1, 2, 3, 20, 30, 300]) for word in sorted(words)}
    counts |= {"aaaaaaaaaaaaaaaaaaaa": 2, "aaaaaaaaaaaaaaaaaaaaa": 2, "short": 9}
    rows = spark.createDataFrame(list(counts.items()), "word string, times int").selectExpr(
        "explode(array_repeat(word, times)) as word")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(rows).collect()}
    assert found == expected(counts)
    assert any(root != form for form, root, *_ in found.values() if form)


def test_words_of_texts(spark):
    texts = [(1, "Straße, ÉTÉ it's x_y"), (2, None), (3, ""), (4, "12 – 中文")]
    texts = spark.createDataFrame(texts, "doc_id long, text string")
    assert [r.word for r in text_words(texts, 1).collect()] == ["straße", "ÉtÉ", "it", "s", "x", "y"]
    assert [r.word for r in text_words(texts, 6).collect()] == ["straße"]
    assert group_spellings(text_words(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_pivots_are_the_rarest_that_do_not_overlap():
    costs = np.random.default_rng(3).integers(1, 9, (200, 8))
    for row, one, two in zip(costs, *pivots(costs)):
        assert two - one >= 2
        assert row[one] + row[two] == min(row[a] + row[b] for a in range(8) for b in range(a + 2, 8))
