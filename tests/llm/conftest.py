import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, n_words int, component_id string"


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def sentence():
    """Made-up text: words drawn from a small vocabulary."""
    vocabulary = [f"w{k}" for k in range(3000)] + ["the", "of", "and", "to", "in"] * 300

    def make(seed: int, size: int) -> list[str]:
        draw = random.Random(seed)
        return [draw.choice(vocabulary) for _ in range(size)]

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (doc_id, text) pairs, with columns whose names clash with results."""
    return lambda rows: spark.createDataFrame(
        [(doc_id, text, "en", 7, "x") for doc_id, text in rows], DOCUMENTS)
