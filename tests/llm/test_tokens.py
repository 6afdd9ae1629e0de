import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from vigilant.llm import packing, token_counts
from vigilant.llm.cutting_stock import plan_bins
from vigilant.llm.token_ids import id_bytes, tokenizer_json

ODD = [None, "", " ", "a  b", "x \n\n y", "\t\t a", "don't  'S it's  　x", "a\x1c\x1db ..\x1f.", "<|endoftext|> hi",
       "one  <|endoftext|><|endoftext|>two <|endoftext|", "ééééé    z",
       "日本語のテキスト", "🙂🙂 ok", "x" * 300 + "\r\n" + "y " * 100]


@pytest.fixture(scope="module")
def byte_tokenizer(tokenizers_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizer(byte_tokenizer, sentence):
    words = id_bytes(tokenizer_json())
    for text in [t or "" for t in ODD] + [" ".join(sentence(k, 50)) for k in range(20)]:
        assert np.frombuffer(b"".join(words.of(text)), "<u4").tolist() == byte_tokenizer(text)


@pytest.mark.parametrize("seed", range(20))
def test_plan_holds_every_item(seed):
    draw = random.Random(seed)
    counts = {draw.randrange(1, 129): draw.randrange(1, 400) for _ in range(draw.randrange(1, 60))}
    plan = plan_bins(counts, 128)
    held = dict.fromkeys(counts, 0)
    for times, pattern in plan:
        assert times > 0 and sum(size * n for size, n in pattern.items()) <= 128
        for size, n in pattern.items():
            held[size] += times * n
    assert held == counts


def test_packing_round_trip(documents, byte_tokenizer, sentence):
    rows = list(enumerate(ODD + [" ".join(sentence(k, 40 * k)) for k in range(40)])) + [(3, "a  b")]
    given = documents(rows)
    packed = packing.pack(given, length=256)
    pieces = packed.collect()
    wanted = sorted((doc_id, *byte_tokenizer(text), 1) for doc_id, text in rows)
    assert sum(p.length for p in pieces) == sum(len(ids) - 1 for ids in wanted)
    ids = {doc_id: byte_tokenizer(text) + [1] for doc_id, text in rows}
    sequences = {}
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4")
        assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32
        assert p.doc_tokens == len(ids[p.doc_id])
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length, part.tolist()))
    for parts in sequences.values():
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    tokens = {r.sequence_id: r.ids for r in packing.sequence_tokens(given, packed, length=256).collect()}
    assert tokens == {k: [t for _, _, part in sorted(parts) for t in part] for k, parts in sequences.items()}
    assert packing.pack(documents([])).collect() == []


def test_counts_equal_a_unigram_tokenizer(documents, tokenizers_dir, sentence):
    pieces = token_counts.vocabulary()
    everything = [("<unk>", 0.0)] + pieces + [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    tokenizer = Tokenizer(models.Unigram(everything, unk_id=0, byte_fallback=True))
    rows = list(enumerate(ODD + [" ".join(sentence(k, 60)) for k in range(30)]))
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(rows)).collect()}
    want = {k: len(tokenizer.encode(("▁" + text).replace(" ", "▁")).ids) if text else 0 for k, text in rows}
    assert got == want


def test_works_through_a_large_batch_in_parts(byte_tokenizer):
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2500)), "text": [f"text {k}" for k in range(2500)]})
    parts = list(packing._pieces(tokenizer_json(), 2048, False)(iter([batch])))
    assert max(part.num_rows for part in parts) <= 1000
    assert [doc_id for part in parts for doc_id in part["doc_id"].to_pylist()] == list(range(2500))
