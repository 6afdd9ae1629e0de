"""Packed pieces against the tokenizer, and the plan against packing one by one."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from vigilant.llm.best_two_fit import pack, plan_sequences


def one_by_one(sizes, room):
    """Sequences filled greedily, the last piece given up for the two that fit best."""
    left, sequences = sorted(sizes, reverse=True), []
    while left:
        taken, free = [], room
        for size in list(left):
            if size <= free:
                taken.append(size)
                left.remove(size)
                free -= size
        free += taken[-1]
        pairs = [(a + b, a, b) for i, a in enumerate(left) for b in left[i + 1:] if a + b <= free]
        best = max(pairs, default=(0, 0, 0))
        if free > taken[-1] and best[0] > taken[-1]:
            left.append(taken.pop())
            for size in best[1:]:
                left.remove(size)
                taken.append(size)
            left.sort(reverse=True)
        sequences.append(tuple(taken))
    return sequences


def test_plan_equals_packing_one_by_one():
    for seed in range(60):
        draw = random.Random(seed)
        room = draw.choice([10, 30, 64])
        sizes = [draw.choice([draw.randint(1, room), draw.randint(1, max(1, room // 4))]) for _ in range(draw.randint(1, 80))]
        plan = [tuple(p) for times, p in plan_sequences(Counter(sizes), room) for _ in range(times)]
        assert Counter(plan) == Counter(one_by_one(sizes, room))
        assert sorted(size for p in plan for size in p) == sorted(sizes)


def test_pieces_cover_every_document_and_fill_sequences(spark):
    draw = random.Random(1)
    texts = [None, "", "a <|endoftext|> b", "word " * 3000, *["same text"] * 40]
    texts += [" ".join(draw.choices(["to", "pack", "größer", "\n", "x1"], k=draw.randint(1, 900))) for _ in range(120)]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    placed = pack(spark.createDataFrame(rows, "doc_id long, text string, length string")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in placed:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    total = 0
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        total += len(ids)
        start = 0
        for number, r in enumerate(sorted(pieces[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (number, start, zlib.crc32(ids[start:start + r.length].tobytes()))
            assert r.length == 1024 or number == 0
            start += r.length
        assert start == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1.02 * total / 1024 + 1
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
