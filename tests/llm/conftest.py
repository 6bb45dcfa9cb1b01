"""Documents made up for the tests, with the odd rows that real tables have."""

from __future__ import annotations

import random

import pytest


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def texts() -> dict:
    """Texts by id: copies, near copies, a shared passage, boilerplate, and empty or missing ones."""
    rng = random.Random(4)
    found: dict = {i: "\n".join(sentence(rng, 25) for _ in range(6)) for i in range(1, 9)}
    found[20] = found[1]
    words = found[2].split(" ")
    words[70] = "changed"
    found[21] = " ".join(words)
    found[22] = sentence(rng, 30) + " " + " ".join(found[3].split()[20:90]) + "\n" + sentence(rng, 40)
    found[23] = "\n".join([sentence(rng, 20), *found[4].split("\n")[1:5], sentence(rng, 30)])
    found |= {30: "", 31: None, 32: "one two", 33: " \n\t ", 34: sentence(rng, 9000), 35: "x" * 40_000, None: "no id here"}
    return found


@pytest.fixture(scope="session")
def corpus(spark):
    """The texts with one row repeated and extra columns whose names the operators use inside."""
    rows = [(i, text, None if i == 5 else "host", "extra", 7) for i, text in texts().items()]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, `row` string, _h int")
