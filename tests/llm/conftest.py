"""Odd documents for the text operators, all made up for the tests."""

from __future__ import annotations

import pytest

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru", "si") for b in ("", "ta", "ven", "dor", "lim")]


def prose(seed: int, n: int) -> str:
    """Words in an order fixed by ``seed``, ten a line."""
    state, out = seed * 7919 + 1, []
    for _ in range(n):
        state = state * 1103515245 + 12345 & 0x7FFFFFFF
        out.append(WORDS[(state >> 8) % len(WORDS)])
    return "\n".join(" ".join(out[i : i + 10]) for i in range(0, n, 10))


@pytest.fixture(scope="session")
def texts():
    """Null, empty, blank, tiny, repeated, edited and long texts."""
    base = prose(1, 120)
    words = base.split(" ")
    return [
        None, "", " \n ", "Ka", "ka lo mi", base, base, " ".join([*words[:50], "changed", *words[51:]]),
        prose(2, 80), prose(3, 9000), "größe Straße … 中文字 İ", "a" * 5000, prose(2, 80).upper(),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, "s", None, "extra") for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string"
    return spark.createDataFrame(rows, schema).repartition(3).cache()
