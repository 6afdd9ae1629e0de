import zlib

import numpy as np

from vigilant.llm import boosted_trees, factorization_machine
from vigilant.llm.quality_model import score_quality
from vigilant.llm.toxicity import score_toxicity


def test_trees_learn_an_interaction():
    values = np.random.default_rng(0).random((4000, 5))
    labels = ((values[:, 1] > 0.5) != (values[:, 3] > 0.3)).astype(float)
    model = boosted_trees.fit(values[:3000], labels[:3000])
    assert ((model.scores(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_machine_learns_an_interaction():
    # Two terms that count only together, which no sum of weights can express.
    draw = np.random.default_rng(0)
    given = draw.random((3000, 4)) < 0.5
    labels = (given[:, 0] == given[:, 1]).astype(float)
    rows, terms = np.nonzero(np.hstack([given, ~given]))
    model = factorization_machine.fit(rows, terms, labels, 8, steps=400)
    assert ((model.scores(rows, terms, 3000) > 0.5) == labels).mean() > 0.97


def test_held_out_documents(spark, documents, sentence):
    # Made-up labels: rude texts hold an insult, poor ones consist of symbols.
    rows, labels = [], []
    for k in range(400):
        words = sentence(k, 80)
        if k % 4 == 0:
            words[k % 80] = "idiot"
        if k % 5 == 1:
            words = [w + "###" for w in words]
        rows.append((k, " ".join(words)))
        labels.append((k, int(k % 5 != 1), int(k % 4 == 0)))
    labels += [(1, None, None), (None, 1, 0)]
    rows += [(900, None), (901, ""), (None, "x")]
    label_table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, column, least in ((score_quality, 1, 0.3), (score_toxicity, 2, 0.5)):
        got = {r.doc_id: r for r in score(documents(rows), label_table).collect()}
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
        known = [got[row[0]] for row in labels[:400]]
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in known)
        assert all(r.predicted == int(r.score >= least) for r in got.values())
        right = [r.predicted == row[column] for r, row in zip(known, labels) if r.held_out]
        assert sum(right) / len(right) > 0.95
        assert len(score(documents(rows), label_table.limit(0)).collect()) == len(rows)
