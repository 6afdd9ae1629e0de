"""Token ids of whole texts, remembered by word.

The tokenizer never joins characters across the start of a run of white
space, so a text's ids are those of its words, each with the white space
before it.  Frequent words are looked up instead of being encoded again.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from typing import Any

import tiktoken

# Characters with Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Each task remembers so many words, and several tasks share an executor's memory.
_KEPT = 1 << 18
_LONG = 64

# The split pattern of the byte-level vocabulary.
_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class WordCache(dict):
    """A value for each word, from a function; frequent words are remembered.
    A word takes the ``spaces`` before it along.  The strings in ``fixed`` have
    the values given there and part the text wherever they stand."""

    def __init__(self, evaluate: Callable[[str], Any], spaces: str = WHITE_SPACE,
                 fixed: dict[str, Any] | None = None):
        super().__init__()
        self.evaluate = evaluate
        self.words = re.compile(f"[{spaces}]*[^{spaces}]+|[{spaces}]+")
        self.fixed = fixed or {}
        longest_first = sorted(self.fixed, key=len, reverse=True)
        self.parting = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if fixed else None

    def __missing__(self, word: str):
        value = self.evaluate(word)
        if len(word) <= _LONG:
            if len(self) >= _KEPT:
                self.clear()
            self[word] = value
        return value

    def of(self, text: str) -> Iterator:
        """The values of the text's words, in order."""
        parts = self.parting.split(text) if self.parting else [text]
        for number, part in enumerate(parts):
            if number % 2:
                yield self.fixed[part]
            else:
                yield from map(self.__getitem__, self.words.findall(part))


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's file, by default the byte-level one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it has one, else the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def id_bytes(definition: str) -> WordCache:
    """Ids of words as little-endian unsigned 32-bit numbers, for a byte-level
    vocabulary whose ids follow the order of its merges.  The string of an
    added token, such as an end mark, has that token's id."""
    parsed = json.loads(definition)
    added = parsed["added_tokens"]
    if any(token[option] for token in added for option in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens must match their own characters anywhere")
    special = {token["id"] for token in added}
    letters = _letters()
    ranks = {bytes(letters[c] for c in token): number
             for token, number in parsed["model"]["vocab"].items() if number not in special}
    encoder = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def evaluate(word: str) -> bytes:
        ids = encoder.encode_ordinary(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    return WordCache(evaluate, fixed={token["content"]: struct.pack("<I", token["id"]) for token in added})
