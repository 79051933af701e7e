"""Small made-up documents with the odd rows that operators must handle."""

from __future__ import annotations

import os
import random

import pytest

WORDS = ["river", "stone", "window", "harbour", "lantern", "meadow", "copper", "violin", "garden", "thunder", "paper",
         "saddle", "orchid", "marble", "ticket", "anchor", "basil", "candle", "drift", "ember"]


def prose(seed: int, words: int) -> str:
    """Invented prose; the same seed gives the same text."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(99)) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    base = prose(1, 120)
    near = base.replace(" ", " changed ", 1)
    return [(1, base), (2, base.upper()), (3, near), (4, base), (5, None), (6, ""), (7, " \n\t"), (8, "one two"),
            (9, "One  TWO"), (10, prose(2, 90)), (11, prose(3, 60) + " " + base[:700] + " " + prose(4, 60)),
            (12, prose(5, 30_000)), (13, "añ ü 日本語 🙂 ́x  'll  9.5 don't"), (14, base.replace(" ", "  "))]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns whose names clash with those that operators use."""
    rows = [(i, t, "en", "token") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, doc string, token string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
