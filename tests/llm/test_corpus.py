"""Whole results where copies are many: links, repeated lines, limits, and the stages of the corpus pipeline."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose
from tickweave.llm import jaccard_join, line_dedup, quality


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_copies_of_a_text_that_is_not_there_find_every_link(spark):
    # Made-up copies whose common text is missing: few of them are similar enough to link.
    draw = random.Random(5)
    text = [f"w{i}" for i in range(300)]
    copies = []
    for i in range(240):
        words = list(text)
        for at in draw.sample(range(300), draw.choice((6, 7, 8))):
            words[at] = f"new{i}x{at}"
        copies.append(words)
    sets = [{tuple(words[i : i + 5]) for i in range(296)} for words in copies]
    name = list(range(len(sets)))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    for _ in range(len(sets)):
        before = list(name)
        for i, j in links:
            name[i] = name[j] = min(name[i], name[j])
        if name == before:
            break
    assert 5 < len(links) and len(set(name)) > 100
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(copies)], "doc_id bigint, text string")
    assert by_id(jaccard_join.similar_documents(table), "component_id") == {i: (c,) for i, c in enumerate(name)}


def test_lines_of_the_same_words_in_other_orders(spark):
    four = ["p a b a c a q xx", "p a b a 1 2 3 4", "p a c a b a q yy", "p a c a b a q zz"]
    table = spark.createDataFrame([(0, "\n".join(four))], "doc_id bigint, text string")
    assert by_id(line_dedup.repeated_lines(table), "removed") == {0: ([3],)}

    draw = random.Random(2)
    lines = [[draw.choice("ab") for _ in range(draw.randint(3, 9))] for _ in range(90)]

    def near(a, b):
        if a == b:
            return True
        if min(len(a), len(b)) < line_dedup.LEAST_NEAR_WORDS:
            return False
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    want = [i for i, line in enumerate(lines) if any(near(line, other) for other in lines[:i])]
    table = spark.createDataFrame([(7, "\n".join(map(" ".join, lines)))], "doc_id bigint, text string")
    assert by_id(line_dedup.repeated_lines(table), "removed") == {7: (want,)}


def test_limits_follow_each_group(spark):
    # Made-up junk: signs between words, more of them in the second source.
    def text(i, signs):
        return " ".join(f"{w} {'#' * signs}" if i % 10 == 0 else w for w in prose(i, 50 + i % 7).split())

    rows = [(i, text(i, 1 + i % 2), "xx", f"s{i % 2}") for i in range(600)]
    rated = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    m = rated.select("lang", "source", quality.measures(F.col("text")).alias("m"))
    rates = {name: value.alias(name) for name, value in quality._rates(F.col("m")).items()}
    limits = {r["limit_source"]: r for r in quality.thresholds(m.select("lang", "source", *rates.values())).collect()}
    assert 0.1 < limits["s0"]["limit_symbol_rate"] < 0.5
    assert limits["s1"]["limit_symbol_rate"] != limits["s0"]["limit_symbol_rate"]
    kept = by_id(quality.judge(rated), "quality")
    assert [i for i, (q,) in kept.items() if q["kept"] == (i % 10 == 0)] == []


def test_every_stage_on_odd_rows(spark, docs):
    """Extra columns with names that the operators use themselves pass all stages."""
    clashing = ["_id", "removed", "quality", "found", "doc", "limit_lang", "m"]
    more = docs.select("*", *[F.lit(c).alias(c) for c in clashing])
    extra = [(100 + i, prose(60 + i, 80), "xx", "s", 400, "extra", *clashing) for i in range(30)]
    table = more.unionByName(spark.createDataFrame(extra, more.schema))
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, table, "")
        if name != "packing":
            assert out.columns == table.columns
            assert out.where("removed != 'removed' or quality != 'quality' or doc != 'doc'").count() == 0
        table = corpus_pipeline.stored(out, "test-stage")
        ids.append(sorted(r["doc_id"] for r in table.select("doc_id").distinct().collect()))
    clean = set(range(100, 130))
    assert all(clean <= set(kept) for kept in ids)
    # The null, blank and tiny texts fail the rules; of equal and edited texts one stays.
    assert {0, 1, 2, 3, 4}.isdisjoint(ids[0]) and {5, 6, 7} <= set(ids[0])
    assert len({5, 6, 7} & set(ids[3])) == 1
    empty = more.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
