from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


# Made-up texts with odd white space, marks, scripts and lengths.
TEXTS = ["The cat sat on the mat.", "", None, " ", "  two  spaces \n\n here ", "a \n b\n c", "don't  <|endoftext|> stop<|endoftext|>",
         "é 漢字 🙂 \x00 \x1c x", "The cat sat on the mat.", "word " * 3000, "# * $ | <a> & %"]


@pytest.fixture()
def documents(spark):
    """Odd rows: null and repeated ids, null texts, and extra columns that clash with those operators add."""
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", None, None), (3, "id used twice", "y", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int")
