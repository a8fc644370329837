"""Small document tables for the corpus operators: stored ones and rows that are odd on purpose."""

from __future__ import annotations

import random

import pytest

from tests.conftest import tables


def _made_up() -> list[tuple]:
    """Invented rows: nulls, empty and very long texts, copies, shared passages, repeated rows."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice(["ta", "ri", "mo", "né", "sk", "ul", "The", "of"]) for _ in range(pick.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, long = prose(70), prose(9000)
    base = prose(300).split(" ")
    near = [" ".join([*base[:i * 9], "changed", *base[i * 9 + 1:]]) for i in range(12)]
    texts = [None, "", "  \n\t ", "one", "one", "One two three", "a b c d e f a b c d e f", long, long, long[:30000], passage, passage.replace(" ", "\n"),
             prose(40) + " " + passage + " " + prose(30), "x" * 5000, "x" * 5000 + " y", "12 34 ... !!", "линия и слова здесь", "Same line\nSame line\n\nSame line \nSame line",
             "Released under the MIT License. The Apache\nLicense, and GNU general public  license", "licensed under CC BY-NC 4.0!", "<|endoftext|> a  b <|endoftext|>", *near, *near[:3]]
    rows = [(i, text, pick.choice(["en", "fr", None]), pick.choice(["s", None]), None) for i, text in enumerate(texts)]
    return [*rows, rows[9], (3, "another text under a used id", "en", "s", 5)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(_made_up(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def small_tables():
    return tables("sf0.001")


@pytest.fixture(scope="session")
def small_docs(spark, small_tables):
    return spark.read.parquet(f"{small_tables}/documents.parquet")


@pytest.fixture(params=["odd", "stored", "empty"])
def docs(request, odd_docs, small_docs, empty_docs):
    """Each operator's result is checked on odd, on stored and on no rows."""
    return {"odd": odd_docs, "stored": small_docs, "empty": empty_docs}[request.param]
