"""Small tables made up for the tests, with odd rows."""

import random

import pytest


WORDS = "the of river stone green walks quietly market seven lantern and under bridge paper winter slow bright kettle".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """(id, text) rows: nulls, empty and one-word texts, repeated rows, a long text, near copies."""
    rng = random.Random(5)
    rows: list[tuple[int | None, str | None]] = [
        (1, None), (2, ""), (3, "one"), (3, "one"), (4, "Two words"), (None, "no id here at all, is there"), (5, " \n\t ")]
    base = prose(rng, 120).split(" ")
    for i in range(10, 60):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = prose(rng, 1)
        rows.append((i, " ".join(words[:rng.randrange(90, 121)])))
    rows += [(i, prose(rng, rng.randrange(1, 30))) for i in range(60, 160)]
    rows += [(i, " ".join(rng.choice(["a", "b"]) for _ in range(rng.randrange(1, 12)))) for i in range(160, 260)]
    rows.append((300, prose(rng, 20_000)))
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The rows as a table, with a column whose name operators also use."""
    rows = [(i, t, "en", None if i is None else i % 3) for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size int").repartition(5)
