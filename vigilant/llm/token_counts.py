"""Token counts under a unigram vocabulary, without building the tokens.

The best segmentation of a text has the highest sum of piece scores.  An
Aho-Corasick automaton lists the pieces that end at each character, and a pass
over the text carries the best score and its number of pieces.  Ties go to
the longer last piece, and a character without a piece of its own may cost its
bytes at ten below the lowest score, as unigram tokenizers do.

Pieces never reach across the start of spaces or line ends, so words are
counted on their own and frequent ones remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from vigilant.llm.token_ids import WordCache

_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0


def vocabulary(path: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model with byte pieces, by default
    the one in TOKENIZER_DIR."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    numbers = range(model.get_piece_size())
    if not any(model.is_byte(i) for i in numbers):
        raise ValueError("the vocabulary needs byte pieces for unknown characters")
    return [(model.id_to_piece(i), model.get_score(i)) for i in numbers
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]


def piece_counter(pieces: list[tuple[str, float]]) -> WordCache:
    """The number of pieces of each word, spaces and line ends before it included."""
    late_space = re.compile(f"[^{_SPACE}\n][{_SPACE}\n]")
    if any(late_space.search(piece) for piece, _ in pieces):
        raise ValueError("a piece reaches across the start of spaces")
    found = ahocorasick.Automaton()
    for piece, score in pieces:
        found.add_word(piece, (len(piece), score))
    found.make_automaton()
    unknown = min(score for _, score in pieces) - _UNKNOWN_PENALTY

    def count(word: str) -> int:
        word = word.replace(" ", _SPACE)
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, piece in found.iter(word):
            ending[last].append(piece)
        scores, counts = [0.0], [0]
        for last, matches in enumerate(ending):
            best, number, single = float("-inf"), 0, False
            for size, score in sorted(matches, reverse=True):
                single = single or size == 1
                total = scores[last + 1 - size] + score
                if total > best:
                    best, number = total, counts[last + 1 - size] + 1
            if not single and scores[last] + unknown > best:
                best = scores[last] + unknown
                number = counts[last] + len(word[last].encode("utf-8", "surrogatepass"))
            scores.append(best)
            counts.append(number)
        return counts[-1]

    return WordCache(count, " \n")


def count_tokens(documents: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and n_tokens of each row; 0 for a null or empty text.

    ``model`` is a path read on the driver.
    """
    pieces = documents.sparkSession.sparkContext.broadcast(vocabulary(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = piece_counter(pieces.value)
        for batch in batches:
            counts = [sum(words.of(" " + text)) if text else 0 for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")
