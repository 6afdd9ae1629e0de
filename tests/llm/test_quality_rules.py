import re
from collections import Counter

from vigilant.llm.quality_rules import judge, keep_good

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(documents, sentence):
    words = sentence(1, 200)
    texts = [None, "", " \n\t", "a", "a b c d e", "a b c d e a b c d e", "a a a a a a", "é ß\x0b# $|\r\nx\nx\n x",
             " ".join(words), " ".join(words + words[50:90] + words[50:70]), "\n".join(["same line"] * 9),
             "no\xa0break\u2003space"]
    got = {r.doc_id: r for r in judge(documents(enumerate(texts))).collect()}
    for k, text in enumerate(texts):
        r = got[k]
        want = plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_verdicts(documents, sentence):
    good = " ".join(sentence(2, 100))
    rows = [(1, good), (2, " ".join(w + "***" for w in good.split())), (3, good.upper().replace(" ", "!! ")), (4, None)]
    given = documents(rows)
    kept = keep_good(given)
    assert kept.columns == given.columns and [r.doc_id for r in kept.collect()] == [1]
    assert [r.doc_id for r in judge(given).filter("kept").collect()] == [1]
    assert judge(documents([])).collect() == []
