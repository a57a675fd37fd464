"""The manifest against a tree built in one go from plain hashes."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from tickweave.llm import jobs, merkle
from tests.llm.conftest import prose


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def up(nodes):
    """The node on top, and each node's siblings on the way there."""
    siblings = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        nodes = [h(*(nodes[i] for i in run)) for run in runs]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
    return nodes[0], siblings


def brute_force(rows):
    def leaf(row):
        return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    langs = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    tops = [up([leaf(r) for r in sorted(groups[k])]) for k in langs]
    root, over = up([t[0] for t in tops])
    out = {}
    for lang, (subroot, siblings), above in zip(langs, tops, over, strict=True):
        for row, own in zip(sorted(groups[lang]), siblings, strict=True):
            changed = zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None and row[4].encode() != row[4].encode().lower()
            out[row[0]] = (leaf(row), subroot, root, h(*own, *above), not changed)
    return out


def documents(n):
    """Made-up rows: one language with most of them, one of a single row, nulls and an empty name."""
    langs = ["en"] * 12 + [None, "", "de", "zß"]
    rows = [(i * 7, "s" if i % 5 else None, langs[i % 16], i if i % 3 else None, prose(i, 12).title() if i % 9 else "ab" * (i % 2)) for i in range(n)]
    return [*rows, (-3, None, "one", None, None)]


@pytest.mark.parametrize("n", [0, 8, 9, 1500])
def test_every_row_is_proved_and_changes_show(spark, tmp_path, n):
    rows = documents(n)
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string")
    frame.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.manifest(spark, str(tmp_path)).collect()
    want = brute_force(rows)
    assert len(found) == len(want) == n + 1
    for r in found:
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) == want[r["doc_id"]]
        assert (r["folded_root"] == r["root"]) == r["verified"]


def test_folding_resumes_the_state_before_a_child():
    children = [h(str(i)).encode() for i in range(5)]
    parent = merkle.Parent(children)
    for slot in range(5):
        other = [*children[:slot], b"x" * 64, *children[slot + 1 :]]
        assert merkle.folded(parent.before[slot], b"x" * 64, parent.beside(slot)[1]) == merkle.Parent(other).digest
    assert merkle.levels(1) == 0 and merkle.levels(8) == 1 and merkle.levels(9) == 2 and merkle.levels(10**9) == merkle.LEVELS


def test_repeated_rows_and_no_rows(spark):
    schema = "doc_id bigint, lang string, leaf string, presented string, root int"
    assert merkle.prove(spark.createDataFrame([], schema)).collect() == []
    same = [(None, None, h("a"), h("a"), 1), (None, None, h("a"), h("b"), 1), (5, None, h("c"), h("c"), 1)]
    found = merkle.prove(spark.createDataFrame(same, schema)).collect()
    assert [r["verified"] for r in sorted(found, key=lambda r: r["folded_root"] != r["root"])] == [True, True, False]
    assert {r["root"] for r in found} == {h(h("a"), h("a"), h("c"))}
