"""Made-up documents for the text operators, with the odd rows every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_lines int, key string, row string"


def odd_texts(seed: int = 7) -> list[tuple[int | None, str | None]]:
    """Nulls, empty and long texts, ties, repeated rows, copies and shared passages; all of it is invented."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, line = prose(60), "A line that many documents hold."
    texts: list[tuple[int | None, str | None]] = [(None, "no id here\n" + line), (None, None), (1, None), (2, ""), (3, "\n\n"), (4, " \t\n x"), (5, "one"), (6, "one two three four")]
    texts += [(10 + i, f"{prose(rng.randint(1, 120))}\n{line if i % 3 else line.upper()}  \n{prose(15)}") for i in range(40)]
    base = prose(150)
    texts += [(60 + i, base) for i in range(4)]
    near = base.split()
    texts += [(70 + i, " ".join(near[: 10 * i + 3] + [f"edit{i}"] + near[10 * i + 3 :])) for i in range(8)]
    texts += [(90 + i, f"{prose(20)} {shared} {prose(20)}") for i in range(5)]
    texts += [(100, prose(6000)), (101, "x" * 5000), (102, "same same same same same same same same same same same same"), (103, "\x00 \x01 <|endoftext|> Ünï   ça \U0001f600")]
    return texts + [texts[0], texts[12], texts[50]]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    return odd_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None, 5, "k", "r") for i, t in rows], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
