"""Text operators against brute force, round trips and held-out rows, odd rows included."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from tickweave.llm import (
    byte_bpe,
    context_mixing,
    jaccard_join,
    language,
    line_dedup,
    packing,
    quality,
    sharding,
    syncmers,
    toxicity,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_fingerprints_follow_the_text(docs):
    printed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), syncmers.fingerprint(F.col("text")).alias("print"))
    both = syncmers.with_next(printed, ["text", "print"], per_block=4)
    rows = by_id(both.withColumn("near", syncmers.likeness(F.col("print"), F.col("next_print"))), "text", "print", "next_text", "near")
    assert sorted(rows) == list(range(13))
    assert all(rows[i][2] == rows[(i + 1) % 13][0] for i in rows)
    assert rows[5][1] == rows[6][1] and rows[5][3] == 1.0
    assert 0.5 < rows[6][3] < 1.0
    assert rows[0][1] == [] and rows[0][3] == 1.0


def test_byte_pairs_round_trip(spark, docs, texts):
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")) as f:
        ranks = byte_bpe.read_ranks(f.read())
    codec = byte_bpe.learn_codec(docs, ranks, most=20)
    assert 0 < len(codec.frequent) <= 20
    encoded = docs.select("doc_id", byte_bpe.encode(spark, F.col("text"), codec).alias("ids"))
    rows = by_id(encoded.withColumn("back", byte_bpe.decode(spark, F.col("ids"), codec)), "ids", "back")
    public = tiktoken.Encoding("public", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i][0], "<u4").tolist() == public.encode_ordinary(text or "")
        assert bytes(rows[i][1]) == (text or "").encode()


def test_packing_loses_no_token(docs, texts):
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json")) as f:
        definition = f.read()
    cut = docs.select("doc_id", F.explode(packing.pieces(F.col("text"), definition, end=2)).alias("p")).select("doc_id", "p.*")
    pieces = packing.pack(cut, ["doc_id", "start"], groups=2).collect()
    public = Tokenizer.from_str(definition)
    for i, text in enumerate(texts):
        own = sorted((p["start"], bytes(p["ids"])) for p in pieces if p["doc_id"] == i)
        assert np.frombuffer(b"".join(p[1] for p in own), "<u4").tolist() == [*public.encode(text or "", add_special_tokens=False).ids, 2]
    for sequence in {p["sequence_id"] for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= packing.CAPACITY


def test_first_fit_decreasing_matches_a_plain_search():
    sizes = np.random.default_rng(1).integers(1, 60, 300)
    room, want = [], {}
    for i in np.argsort(-sizes, kind="stable"):
        b = next((b for b, free in enumerate(room) if free >= sizes[i]), len(room))
        room += [100] if b == len(room) else []
        want[i] = b, 100 - room[b]
        room[b] -= sizes[i]
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    assert [want[i] for i in range(300)] == list(zip(bins, offsets, strict=True))


def test_shards_are_gapless_and_keep_equal_texts(spark, docs):
    rows = by_id(sharding.shard(docs, 3), "shard", "slot", "size")
    assert len(rows) == 13 and rows[5][0] == rows[6][0] and rows[0][2] == 1
    for s in {r[0] for r in rows.values()}:
        slots = sorted(r[1] for r in rows.values() if r[0] == s)
        assert slots == list(range(len(slots)))
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    sums = [r["b"] for r in sharding.shard(many, 8).groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert len(sums) == 8 and max(sums) < 1.05 * min(sums)
    assert sharding.shard(many.limit(0), 8).count() == 0


def test_languages_are_told_apart(spark, docs):
    # Made-up languages: the same letters, doubled in one of them.
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).replace("a", "aa").replace("o", "ue"), "one" if i % 2 else "two") for i in range(40)]
    known = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    profiles = language.learn_profiles(known.where("doc_id < 30"))
    found = by_id(known.where("doc_id >= 30").select("doc_id", language.identify(F.col("text"), profiles).alias("f")), "f")
    assert all(f["lang"] == rows[i][2] and 0 < f["score"] <= 1 for i, (f,) in found.items())
    odd = by_id(docs.select("doc_id", language.identify(F.col("text"), profiles).alias("f")), "f")
    assert odd[0][0]["lang"] == odd[1][0]["lang"] == odd[2][0]["lang"] == "und"


def test_toxicity_on_held_out_rows(spark):
    # Insults are stood for by a made-up word.
    rows = [(i, prose(i, 40) + (" grokk" * (1 + i % 7) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(240)]
    known = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn(known.where("doc_id < 160"), known.where("doc_id < 160").select("doc_id", "toxic"))
    assert list(model.thresholds) == sorted(model.thresholds)
    found = by_id(known.where("doc_id >= 160").select("doc_id", toxicity.severity(F.col("text"), model).alias("f")), "f")
    assert np.mean([f["toxic"] == bool(rows[i][2]) for i, (f,) in found.items()]) > 0.95


def test_quality_measures_and_verdicts(docs):
    judged = by_id(quality.judge(docs), "quality", "shard")
    assert len(judged) == 13 and judged[0][1] == "extra"
    assert judged[0][0]["n_words"] == 0 and judged[0][0]["base_failed"] and not judged[0][0]["kept"]
    assert judged[5][0]["kept"]
    words = "a b c d e x a b c d e f a b".encode().split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    want = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    assert quality.repeated_words(words) == len(want) == 10


def test_junk_of_one_kind_is_rejected_up_to_nearly_half_of_a_group(spark):
    # Made-up junk: every other word is followed by a sign.
    def text(i):
        words = prose(i, 60).split()
        return " ".join(f"{w} #" if i % 20 < 7 and at % 2 else w for at, w in enumerate(words))

    table = spark.createDataFrame([(i, text(i), "xx", "s") for i in range(400)], "doc_id bigint, text string, lang string, source string")
    judged = by_id(quality.judge(table), "quality")
    assert not any(q["base_failed"] for (q,) in judged.values())
    assert [i for i, (q,) in judged.items() if q["kept"] == (i % 20 < 7)] == []


def test_scores_add_up_and_prefer_what_was_learned(docs):
    rows = by_id(context_mixing.score(docs, F.col("doc_id") != 8), "n_tokens", "n_known", "base_score", "score")
    assert rows[0] == rows[1] == rows[2] and rows[0][:2] == (1, 1)
    assert rows[5] == rows[6]
    assert rows[8][0] == 81
    assert all(score < 0 and base < 0 for _, _, base, score in rows.values())
    assert rows[5][3] / rows[5][0] > rows[10][3] / rows[10][0]


def test_similar_documents_match_brute_force(spark, texts):
    def copy(i):
        words = prose(50 + i // 6, 90).split()
        words[(i * 13) % 90] = f"new{i}"
        return " ".join(words if i % 6 else words[: 80 + i % 5])

    all_texts = [*texts, *[copy(i) for i in range(36)]]
    table = spark.createDataFrame(list(enumerate(all_texts)), "doc_id bigint, text string").repartition(4)
    got = by_id(jaccard_join.similar_documents(table), "n_shingles", "component_id")

    def shingle_set(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingle_set(t) for t in all_texts]
    name = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
    assert got == {i: (len(s), name[i]) for i, s in enumerate(sets)}


def test_a_common_passage_brings_no_texts_together(spark, monkeypatch):
    kept, stored = {}, jaccard_join.stored

    def counted(df, name):
        out = stored(df, name)
        kept[name] = out.count()
        return out

    monkeypatch.setattr(jaccard_join, "stored", counted)
    passage = prose(70, 60)
    table = spark.createDataFrame([(i, f"{passage} {prose(100 + i, 60)}") for i in range(60)], "doc_id bigint, text string").repartition(4)
    got = by_id(jaccard_join.similar_documents(table), "component_id")
    assert got == {i: (i,) for i in range(60)}
    assert kept["sized-signatures"] > 60 and kept["rooms"] == 0


def test_repeated_lines_match_brute_force(spark):
    line = "ka lo mi ne ru si kata lota mita neta ruta"
    texts = [
        line, line.replace("ru", "xx", 1), f"{line} more", "short\nshort", None, "",
        f"other words stand here\n{line}\n\nlast of them all", line.replace("lo mi", "xx yy"), "other  words stand here",
        "ka\n \nka lo\nka lo mi\nka lo mi ne\nka lo mi ne ru", "ka\nka  lo\nka lo xx\nka xx mi ne\nka lo mi",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = by_id(line_dedup.repeated_lines(table), "removed")

    def edits(a, b):
        if abs(len(a) - len(b)) > 1 or min(len(a), len(b)) < 4:
            return a != b
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) > 1
        a, b = sorted((a, b), key=len)
        return all(b[:i] + b[i + 1 :] != a for i in range(len(b)))

    seen, want = [], {}
    for i, text in enumerate(texts):
        for no, words in enumerate([part.split() for part in (text or "").split("\n")]):
            if words:
                if any(not edits(words, other) for other in seen):
                    want.setdefault(i, []).append(no)
                seen.append(words)
    assert {i: r for i, (r,) in got.items()} == want
    cleaned = by_id(line_dedup.remove_repeated(table), "text")
    assert cleaned[6] == ("other words stand here\n\nlast of them all",) and cleaned[4] == (None,) and 1 not in cleaned


def _small_tree():
    words = [context_mixing.END, b"ka", b"lo", b"mi", b"ne"]
    return context_mixing.Tree.grow(words, np.array([0.5, 3.5, 20.5, 9.5, 1.5, 1.5]))


def _met(tree, taught, asked):
    """The asked row's keys, and their counts over the taught row."""
    (known, own), (keys, where) = context_mixing.keys_of(tree, taught), context_mixing.keys_of(tree, asked)
    both, times = context_mixing._merged(np.concatenate([known, keys]), np.concatenate([np.bincount(own.reshape(-1)), np.zeros(len(keys))]))
    seen = context_mixing.Seen.count(tree, both, times)
    return where, seen.of(np.searchsorted(both, keys), seen.first())


def test_lines_without_blanks_repeat_but_for_a_sign(spark):
    texts = ["今天天气很好我们去公园", "今天天气很坏我们去公园", "明日は雨\n第一章", "第二章\n明日は雨", "วันนี้อากาศดี", "วันนี้อากาศดี"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert by_id(line_dedup.repeated_lines(table), "removed") == {1: ([0],), 3: ([1],), 5: ([0],)}


def test_whole_batches_of_texts_split_into_the_words_and_leaves_of_each():
    # Made up for this test: blanks of all kinds, and control signs that are none.
    texts = ["", " \t", "Ka lo", "  KA\x0bmi\x0c\r\nÄ lo ", "ne\x1cne \x85 rare", "\n"]
    words, sizes = context_mixing.split_words(pa.array(texts))
    want = [[*t.encode().lower().split(), context_mixing.END] for t in texts]
    assert words.to_pylist() == sum(want, []) and sizes.tolist() == [len(w) for w in want]
    tree = _small_tree()
    leaves = [tree.leaves.get(w, 0) for w in words.to_pylist()]
    assert tree.read(words).tolist() == leaves
    assert [tree.read(words.slice(i, 1)).tolist() for i in range(len(words))] == [[leaf] for leaf in leaves]


def test_word_probabilities_sum_to_one_in_any_context():
    tree, rng = _small_tree(), np.random.default_rng(5)
    mixer, taught = context_mixing.Mixer.start(tree), rng.integers(0, 6, 2000)
    mixer.learn(taught, *_met(tree, taught, taught))
    for before in ([2, 3], [4, 1], [0, 0]):
        rows = [np.array([*before, leaf]) for leaf in range(6)]
        last = [mixer.scores(row, *_met(tree, taught, row))[-1] for row in rows]
        assert abs(sum(10.0**s for s in last) - 1) < 1e-5


def test_every_context_has_counts_of_its_own():
    tree, rng = _small_tree(), np.random.default_rng(6)
    taught, asked = rng.integers(0, 6, 300), rng.integers(0, 6, 80)
    want, mixer = {}, context_mixing.Mixer.start(tree)
    for contexts in tree.contexts(taught):
        word, node, value = tree.paths(taught)
        for key, v in zip(zip(contexts[word], node, strict=True), value, strict=True):
            right, seen = want.get(key, (0, 0))
            want[key] = right + v, seen + 1
    for word, node, _, counts in mixer.steps(asked, *_met(tree, taught, asked)):
        for contexts, (right, seen) in zip(tree.contexts(asked), counts, strict=True):
            assert list(zip(right, seen, strict=True)) == [want.get(key, (0, 0)) for key in zip(contexts[word], node, strict=True)]


def test_context_counts_do_not_depend_on_the_number_of_parts(docs, monkeypatch):
    whole = by_id(context_mixing.score(docs, F.col("doc_id") != 8), "score")
    monkeypatch.setattr(context_mixing, "PART_KEYS", 500)
    parted = by_id(context_mixing.score(docs, F.col("doc_id") != 8), "score")
    assert all(abs(whole[i][0] - parted[i][0]) < 1e-3 * abs(whole[i][0]) for i in whole)


def test_weights_learn_from_every_taught_word(docs, monkeypatch):
    met, learn_weights = [], context_mixing.learn_weights

    def learned(counted, tree):
        met.append(sum(r["learned"][0] for r in counted.select("learned").collect()))
        return learn_weights(counted, tree)

    monkeypatch.setattr(context_mixing, "learn_weights", learned)
    trained = context_mixing.score(docs, F.col("doc_id") != 8).first()["train_tokens"]
    assert met == [trained]


def test_nothing_to_score_or_to_learn_from(docs):
    assert context_mixing.score(docs.limit(0), F.lit(True)).count() == 0
    rows = by_id(context_mixing.score(docs, F.lit(False)), "n_known", "train_tokens", "base_score", "score")
    assert all(r == (0, 0, 0.0, 0.0) for r in rows.values())


def test_sketches_never_hide_a_link():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 70_000).astype(np.uint64)
    for n in (1, 7, 300, 70_000):
        own = np.unique(base[:n])
        other = np.unique(np.concatenate([own[: max(1, n * 6 // 7)], rng.integers(0, 1 << 63, n // 7).astype(np.uint64)]))
        similar = len(np.intersect1d(own, other)) * 100 >= 75 * len(np.union1d(own, other))
        found = jaccard_join.may_link([jaccard_join.sketch(own), jaccard_join.sketch(other)], np.array([1, 2]))
        assert found.all() or not similar
    assert not jaccard_join.may_link([jaccard_join.sketch(base[:300]), jaccard_join.sketch(base[300:600])], np.array([1, 2])).any()
