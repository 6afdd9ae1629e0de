import random

import pytest

from vigilant.llm.decontamination import Searcher, find_passages, keep_clean


@pytest.mark.parametrize("seed", range(40))
def test_finds_items_within_budget(seed, sentence):
    draw = random.Random(seed)
    item = " ".join(sentence(seed, 50))
    changed = list(item)
    for _ in range(int(len(item) * 0.05)):
        place = draw.randrange(len(changed))
        changed[place:place + draw.randrange(2)] = draw.choice(["", "q", "zz"[:1]])
    text = " ".join(sentence(seed + 100, 30)) + "".join(changed) + " the end"
    found = list(Searcher([(7, item)], 0.05).passages(text))
    assert len(found) == 1 and found[0][0] == 7 and found[0][1] <= len(item) * 0.05
    assert not list(Searcher([(7, item)], 0.05).passages(" ".join(sentence(seed + 100, 300))))


def test_odd_rows(spark, documents, sentence):
    item = " ".join(sentence(1, 30))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, " "), (1, item)], "item_id long, text string")
    given = documents([(1, "x " + item.upper().replace(" ", "\n")), (2, None), (3, ""), (4, "other"), (4, item * 2)])
    got = sorted((r.doc_id, r.item_id, r.distance) for r in find_passages(given, benchmark).collect())
    assert got == [(1, 1, 0)] * 2 + [(4, 1, 0)] * 4
    assert sorted(r.doc_id for r in keep_clean(given, benchmark).collect()) == [2, 3]
    assert find_passages(given, benchmark.limit(0)).collect() == []
    assert find_passages(documents([]), benchmark).collect() == []
