"""Collocations against a plain count of every run of words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from tickweave.llm import collocations
from tests.llm.conftest import prose

# Made-up texts: a set phrase, one that overlaps itself, signs, odd blanks and capitals.
TEXTS = [
    *[("en", f"{prose(i, 60)} New York City hall, ka ka ka ka lo.\tmi  lo\x0bka") for i in range(12)],
    *[("de", prose(i + 50, 40).replace(" ", " , ", 3)) for i in range(6)],
    *[("en", "in spite of it! in spite of that"), ("en", "in spite of it! in spite of that")] * 4,
    (None, "größe中 größe中 größe中 größe中 größe中 größe中"), (None, None), ("en", ""), ("fr", " . "), ("und", "größe中 größe中"),
]


def brute_force(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}

        def inside(p, q):
            return len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))

        rows = []
        for p, a in candidates.items():
            if any(inside(p, q) and b >= a for q, b in candidates.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def frame(spark, rows):
    return spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, phrase int").repartition(3)


def test_collocations_match_a_plain_count(spark):
    for least, top in ((4, 1000), (7, 3)):
        found = [tuple(r) for r in collocations.collocations(frame(spark, TEXTS), least, top).collect()]
        assert len(found) == len(set(found)) >= 3
        assert set(found) == brute_force(TEXTS, least, top)


def test_phrases_with_one_fingerprint_are_told_apart():
    words = collocations.Words("en", [b"a b a c a b d b a b"])
    words.prints = lambda size: np.zeros(len(words.words) - size + 1, np.uint64)
    found = dict(words.phrases(2, np.arange(9)))
    assert found == {b"a b": 3, b"b a": 2, b"a c": 1, b"c a": 1, b"b d": 1, b"d b": 1}


def test_no_documents_have_no_collocations(spark):
    assert collocations.collocations(frame(spark, [])).collect() == []
    assert collocations.collocations(frame(spark, [(None, None)]), least=1).collect() == []
