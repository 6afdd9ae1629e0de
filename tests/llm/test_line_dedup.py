import random
from pathlib import Path

import pytest

from vigilant.llm import line_dedup
from vigilant.llm.edit_distance import all_within, distance, within
from vigilant.llm.line_dedup import cut_repeated_lines
from vigilant.llm.linking import link_buckets
from vigilant.llm.storage import KeptTables


def plain_distance(one, two):
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        previous, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (a != b))
    return row[-1]


@pytest.mark.parametrize("seed", range(60))
def test_edit_distance(seed):
    draw = random.Random(seed)
    one = "".join(draw.choice("abc") for _ in range(draw.randrange(90)))
    two = list(one)
    for _ in range(draw.randrange(12)):
        place = draw.randrange(len(two) + 1)
        two[place:place + draw.randrange(2)] = draw.choice(["", "d", "a"])
    two = "".join(two)
    want = plain_distance(one, two)
    assert distance(one, two) == want
    assert all(within(one, two, limit) == (want <= limit) for limit in range(15))


def test_keeps_first_of_each_group(documents, sentence):
    line = " ".join(sentence(5, 60))
    near = line[:-1] + "x"
    rows = [(1, f"own words of the first document\n{line}"), (2, f"{line.upper()}!\nshort line"),
            (3, f"short line\n{near}\n{line}"), (4, None), (5, ""), (6, line), (None, line)]
    got = {r.doc_id: (r.text, r.lines_cut) for r in cut_repeated_lines(documents(rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("short line", 1), 3: ("", 3), 4: (None, 0), 5: ("", 0),
                   6: ("", 1), None: (line, 0)}


def test_finds_lines_with_a_changed_word(documents, sentence):
    rows = []
    for size in (8, 12, 27, 60, 100):
        for seed in range(20):
            words = [f"{word}abc" for word in sentence(1000 * size + seed, size)]
            rows.append((len(rows), " ".join(words)))
            words[seed % size] = words[seed % size][:-3] + "xyz"
            rows.append((len(rows), " ".join(words)))
    cut = {r.doc_id for r in cut_repeated_lines(documents(rows)).collect() if r.lines_cut}
    assert all(doc_id % 2 for doc_id in cut) and len(cut) >= 97


def test_only_lines_of_like_length_meet(documents, sentence, monkeypatch):
    met = []

    def link(tables, members, confirm, alike):
        met.extend(members.collect())
        return members.select("node", members["node"].alias("component")).limit(0)

    monkeypatch.setattr(line_dedup, "link_buckets", link)
    phrase = " ".join(sentence(3, 12))
    line_dedup.repeated_lines(documents(
        [(size, f"{phrase} {' '.join(sentence(size, size))}") for size in range(2, 80, 3)])).collect()
    lengths = {}
    for row in met:
        lengths.setdefault(row.bucket, []).append(row.length)
    assert any(len(found) > 1 for found in lengths.values())
    assert all(max(found) <= 1.3 * min(found) for found in lengths.values())


def test_keeps_rows_of_different_numbers(documents):
    rows = [(1, "12 34 56 78 90"), (2, "98 76 54 32 10"), (3, "12, 34, 56, 78, 90"),
            (4, "the total of all orders of the year 2019"), (5, "the total of all orders of the year 2018")]
    assert {r.doc_id for r in cut_repeated_lines(documents(rows)).collect() if r.lines_cut} == {3, 5}


def test_short_lines_go_with_their_document(documents, sentence):
    line = " ".join(sentence(7, 30))
    unspaced = "これは空白のない長い一行の文章です"
    rows = [(1, f"Title\n{line}\n\n--\nThe end"), (2, f"Title\n{line}\n\n--\nThe end"), (3, "the end.\n"),
            (4, "Title\nOther words\nThe end"), (5, f"{unspaced}\none"), (6, f"{unspaced}\ntwo")]
    got = {r.doc_id: r.text for r in cut_repeated_lines(documents(rows)).collect()}
    assert got == dict(rows) | {2: "", 3: "", 6: "two"}


def test_empty_table(documents):
    got = cut_repeated_lines(documents([]))
    assert got.collect() == [] and got.columns[:2] == ["doc_id", "text"]


@pytest.mark.parametrize("seed", range(20))
def test_many_edit_distances_at_once(seed):
    draw = random.Random(seed)
    ones, twos = [], []
    for _ in range(200):
        one = "".join(draw.choice("abé") for _ in range(draw.randrange(90)))
        two = list(one)
        for _ in range(draw.randrange(14)):
            place = draw.randrange(len(two) + 1)
            two[place:place + draw.randrange(2)] = draw.choice(["", "😀", "a"])
        ones.append(one)
        twos.append("".join(two))
    limits = [draw.randrange(15) for _ in ones]
    want = [plain_distance(one, two) <= limit for one, two, limit in zip(ones, twos, limits)]
    assert all_within(ones, twos, limits) == want


def test_a_shared_phrase_elsewhere_in_the_line_is_no_match(documents, sentence):
    phrase = " ".join(sentence(3, 12))
    one, two = " ".join(sentence(1, 40)), " ".join(sentence(2, 40))
    prints = line_dedup.line_prints([f"{phrase} {one}".encode(), f"{two} {phrase}".encode()])
    first, second = prints[2].reshape(2, -1)
    same = first >> line_dedup.PLACE_BITS == second >> line_dedup.PLACE_BITS
    places = abs((first & 4095) - (second & 4095))[same]
    assert same.any() and (places > line_dedup.MAX_MOVE).all()


def test_compares_members_of_a_large_bucket_once(spark):
    tables, asked = KeptTables(spark), []

    def confirm(pairs):
        asked.append({(row.a, row.b) for row in pairs.collect()})
        return pairs.limit(0)

    members = spark.range(1100).selectExpr("id as node", "id div 1050 as bucket").union(
        spark.range(40).selectExpr("id as node", "7L as bucket"))
    link_buckets(tables, members, confirm)
    first, second, third = asked
    assert len(first | second | third) == 1050 * 1049 // 2 + 50 * 49 // 2
    assert third and not second & third


@pytest.mark.parametrize("seed", range(20))
def test_letter_codes_differ_in_two_bits_an_edit(seed, sentence):
    draw = random.Random(seed)
    line = " ".join(sentence(seed, 12)) + " größe 木"
    letters = list(line)
    for edits in range(1, 12):
        place = draw.randrange(len(letters))
        letters[place:place + draw.randrange(2)] = draw.choice(["", "e", "q", "é", "木"])
        one, two = line_dedup.line_prints([line.encode(), "".join(letters).encode()])[3].tolist()
        assert ((one ^ two) & (1 << 64) - 1).bit_count() <= 2 * edits


def test_short_lines_with_a_phrase_in_common_are_not_looked_up(documents, monkeypatch):
    """Made-up lines: one phrase, then names without letters in common."""
    looked_up = []

    def link(tables, members, confirm, alike):
        def counted(pairs):
            looked_up.append(pairs.count())
            return confirm(pairs)
        return link_buckets(tables, members, counted, alike)

    monkeypatch.setattr(line_dedup, "link_buckets", link)
    names = [letters * 4 for letters in ("etao", "insh", "rdlu")]
    line_dedup.repeated_lines(documents(
        [(k, f"all rights reserved by the publisher for {name}") for k, name in enumerate(names)])).collect()
    assert looked_up and not sum(looked_up)


def test_leaves_only_the_result_on_disk(spark, documents, sentence):
    line = " ".join(sentence(9, 30))
    found = line_dedup.repeated_lines(documents([(1, line), (2, line)]))
    assert [tuple(row) for row in found.collect()] == [(2, [0])]
    folder = Path(found.inputFiles()[0].removeprefix("file://")).parent.parent
    assert len(list(folder.iterdir())) == 1
