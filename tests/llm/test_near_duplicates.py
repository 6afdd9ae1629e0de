from itertools import combinations

from vigilant.llm.near_duplicates import group_documents, keep_one_of_each


def edited(words, every, mark):
    return [f"{mark}{k}" if k % every == every - 1 else w for k, w in enumerate(words)]


def brute_force(rows):
    """component by doc_id from all pairs of shingle sets."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while component[x] != x:
            x = component[x]
        return x

    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            component[high] = low
    return {x: root(x) for x in sets}, {x: len(s) for x, s in sets.items()}


def test_equals_all_pairs(documents, sentence):
    rows = [(k, " ".join(sentence(k, 120))) for k in range(20)]
    base = sentence(99, 300)
    # A chain and a crowd of near copies, some just too different to link.
    rows += [(100 + k, " ".join(edited(base, 35 + k, f"m{k}_"))) for k in range(40)]
    rows += [(200 + k, " ".join(edited(base, 12 + k, f"n{k}_"))) for k in range(20)]
    rows += [(300, rows[3][1].upper()), (301, None), (302, ""), (303, " \n"), (304, "a b"), (305, "A\tB")]
    component, sizes = brute_force(rows)
    got = {r.doc_id: r for r in group_documents(documents(rows)).collect()}
    assert {k: r.component_id for k, r in got.items()} == component
    assert {k: r.n_shingles for k, r in got.items()} == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_odd_rows(documents):
    rows = [(None, "one two three four five six")] * 2 + [(4, "a b c")] * 3 + [(2, "a b c")]
    got = sorted(tuple(r) for r in group_documents(documents(rows)).fillna(-1, ["doc_id", "component_id"]).collect())
    assert got == [(-1, 2, -1, True)] * 2 + [(2, 1, 2, True)] + [(4, 1, 2, False)] * 3
    assert group_documents(documents([])).collect() == []


def test_filter_keeps_columns(documents):
    given = documents([(1, "x y z"), (2, "x y z"), (3, None)])
    kept = keep_one_of_each(given)
    assert kept.columns == given.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
