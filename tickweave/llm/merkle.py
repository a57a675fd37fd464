"""A Merkle manifest: one digest stands for a whole data set, and any row can be proved against it.

Rows are leaves, in order, of a tree per group; every eight digests in a row
give their parent's, up to one subroot a group, and the subroots give the root.

While a parent is hashed, the hash state before each child is copied. To fold a
changed child upwards, the state before its place resumes with the new digest
and what stands right of it; nothing to its left is hashed again.

Trees are built in blocks of 512 neighbouring leaves, whose tops form the next,
much smaller layer, and so on. On the way back down each block gets the
siblings above it. So no task holds more than a block, whatever a group's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.texts import stored

FAN = 8
#: Levels and leaves of a block.
LEVELS = 3
SPAN = FAN**LEVELS
#: Length of a digest, as hexadecimal text.
HEX = 64

_NODE = "tree string, at bigint, n bigint, digest string"
_ABOVE = "tree string, at bigint, left array<binary>, right array<binary>, subroot string, root string"


def field(value: Column) -> Column:
    """A value as it enters a leaf: its length in bytes, a colon and its text, or ``-`` for a null."""
    text = value.cast("string").cast("binary")
    return F.coalesce(F.concat(F.octet_length(text).cast("string").cast("binary"), F.lit(b":"), text), F.lit(b"-"))


def leaves(head: Column, text: Column, lowered: Column) -> Column:
    """A struct of two digests of a row: ``leaf`` of the row as given, ``presented`` of the row to check.

    ``head`` holds the row's other fields, hashed once for both. Where
    ``lowered`` holds, the row to check has its text's A-Z in lower case.
    """

    @F.arrow_udf("struct<leaf:string,presented:string>")
    def of(heads: pa.Array, texts: pa.Array, change: pa.Array) -> pa.Array:
        found = []
        for head, text, other in zip(heads, texts, change.to_pylist(), strict=True):
            state, text = sha256(head.as_py()), text.as_py()
            given, shown = state.copy(), state
            size = b"-" if text is None else b"%d:" % len(text)
            given.update(size + (text or b""))
            leaf = given.hexdigest()
            if other and text is not None:
                shown.update(size + text.lower())
                found.append((leaf, shown.hexdigest()))
            else:
                found.append((leaf, leaf))
        columns = zip(*found, strict=True) if found else ([], [])
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], ["leaf", "presented"])

    return of(head, text.cast("binary"), lowered)


class Parent:
    """A node over up to eight digests, with the hash state before each."""

    def __init__(self, children: list[bytes]) -> None:
        state, self.before = sha256(), []
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.children = b"".join(children)
        self.digest = state.hexdigest().encode()

    def beside(self, slot: int) -> tuple[bytes, bytes]:
        """The siblings left and right of a child."""
        return self.children[: HEX * slot], self.children[HEX * (slot + 1) :]


def folded(before: sha256, child: bytes, right: bytes) -> bytes:
    """A parent's digest with another child, from the state before that child's place."""
    state = before.copy()
    state.update(child)
    state.update(right)
    return state.hexdigest().encode()


def levels(n: int) -> int:
    """Levels of a block in a layer of ``n`` nodes: just enough for a single block."""
    return next((k for k in range(LEVELS) if FAN**k >= n), LEVELS)


def grow(digests: list[bytes], height: int) -> tuple[list[list[Parent]], bytes]:
    """The parents over a block's digests, level by level, and the digest on top."""
    tree = []
    for _ in range(height):
        tree.append([Parent(digests[i : i + FAN]) for i in range(0, len(digests), FAN)])
        digests = [p.digest for p in tree[-1]]
    return tree, digests[0]


def _block(nodes: pa.Table, column: str = "digest") -> tuple[np.ndarray, list[list[Parent]], bytes]:
    """The order of a block's nodes, the parents over them and its top."""
    order = np.argsort(nodes["at"].to_numpy(), kind="stable")
    digests = [d.encode() for d in nodes[column].take(pa.array(order)).to_pylist()]
    return order, *grow(digests, levels(nodes["n"][0].as_py()))


def _beside(tree: list[list[Parent]], i: int) -> Iterator[tuple[Parent, int]]:
    """The parents above the i-th node of a block, with the slot below each."""
    for parents in tree:
        yield parents[i // FAN], i % FAN
        i //= FAN


def _tops(nodes: DataFrame) -> DataFrame:
    """The next layer: every block's top."""

    def top(key, block):
        _, _, digest = _block(block)
        n = -(-block["n"][0].as_py() // SPAN)
        return pa.table({"tree": [key[0].as_py()], "at": [key[1].as_py()], "n": [n], "digest": [digest.decode()]})

    blocks = nodes.select("tree", "at", "n", "digest").groupBy("tree", F.expr(f"at div {SPAN}").alias("block"))
    return stored(blocks.applyInArrow(top, _NODE), "merkle-layer")


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """All layers from ``nodes`` up to the one with a single node a tree."""
    out = [nodes]
    while len(out) == 1 or (out[-1].agg(F.max("n")).first()[0] or 1) > 1:
        out.append(_tops(out[-1]))
    return out


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, a row's place in its tree by ``order`` from 0, and ``n``, the tree's rows.

    Rows are dealt out by ranges, so that no task sorts a whole tree.
    """
    ranged = rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id())
    ranged = stored(ranged, "merkle-ranges")
    sizes = ranged.groupBy("tree", "range").agg(F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("range")) - F.col("rows")
    firsts = sizes.select("tree", "range", before.alias("first"), F.sum("rows").over(tree).alias("n"))
    nth = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return ranged.withColumn("nth", nth).join(firsts, ["tree", "range"]).withColumn("at", F.col("first") + F.col("nth")).drop("nth", "first", "range")


def _with_above(nodes: DataFrame, above: DataFrame, each, schema: str) -> DataFrame:
    """Call ``each`` with every block of nodes and the row of ``above`` for its top."""
    blocks = nodes.groupBy("tree", F.expr(f"at div {SPAN}").alias("block"))
    return blocks.cogroup(above.groupBy("tree", "at")).applyInArrow(each, schema)


def _beneath(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """For every node the siblings on its way up, from those above its block."""

    def each(block, top):
        order, tree, _ = _block(block)
        row = top.to_pylist()[0]
        sides = [[p.beside(slot) for p, slot in _beside(tree, i)] for i in range(len(order))]
        return pa.table(
            {
                "tree": block["tree"],
                "at": pa.array(np.sort(block["at"].to_numpy())),
                "left": pa.array([[s[0] for s in own] + row["left"] for own in sides], pa.list_(pa.binary())),
                "right": pa.array([[s[1] for s in own] + row["right"] for own in sides], pa.list_(pa.binary())),
                **{c: pa.array([row[c]] * len(order), pa.string()) for c in ("subroot", "root")},
            }
        )

    return stored(_with_above(nodes, above, each, _ABOVE), "merkle-siblings")


def prove(rows: DataFrame) -> DataFrame:
    """Prove every row against the root of all rows.

    Takes doc_id, lang, ``leaf`` (a row's digest when the manifest was made) and
    ``presented`` (its digest now). Leaves ascend by doc_id within a language,
    nulls first and repeated ids by digest; languages ascend bytewise, null first.

    Adds subroot; root; proof_sha256, the digest of all siblings on the way up;
    folded_root, what the way up makes of ``presented``; and verified, whether
    that is the root. A single row is its own root. No rows give none.
    """
    # A mark before the name keeps a missing language apart from, and before, an empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    given = stored(rows.select(tree.alias("tree"), "doc_id", "leaf", "presented"), "merkle-leaves")
    own = stored(_numbered(given, ["doc_id", "leaf"]), "merkle-places")
    by_lang = _layers(own.withColumn("digest", F.col("leaf")))
    subroots = by_lang[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    langs = stored(_numbered(subroots, ["name"]), "merkle-subroots")
    over = _layers(langs)

    nothing = F.array().cast("array<binary>")
    above = over[-1].select("tree", "at", nothing.alias("left"), nothing.alias("right"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    above = reduce(lambda known, layer: _beneath(layer, known), reversed(over[:-1]), above)
    named = langs.select("at", "name", "digest")
    above = above.join(named, "at").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "left", "right", F.col("digest").alias("subroot"), "root")
    above = reduce(lambda known, layer: _beneath(layer, known), reversed(by_lang[1:-1]), above)

    def each(block, top):
        order, parents, _ = _block(block, "leaf")
        row = top.to_pylist()[0]
        upper = [(sha256(left), left + right, right) for left, right in zip(row["left"], row["right"], strict=True)]
        siblings = b"".join(u[1] for u in upper)
        block = block.take(pa.array(order))
        proofs, roots = [], []
        for i, digest in enumerate(block["presented"].to_pylist()):
            proof, digest = sha256(), digest.encode()
            for parent, slot in _beside(parents, i):
                left, right = parent.beside(slot)
                proof.update(left + right)
                digest = folded(parent.before[slot], digest, right)
            proof.update(siblings)
            for before, _, right in upper:
                digest = folded(before, digest, right)
            proofs.append(proof.hexdigest())
            roots.append(digest.decode())
        same = [r == row["root"] for r in roots]
        constant = [[row[c]] * len(roots) for c in ("subroot", "root")]
        return pa.table([block["doc_id"], block["leaf"], *constant, proofs, roots, same], names=names)

    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    kind = dict(rows.dtypes)["doc_id"]
    schema = f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _with_above(own, above, each, schema)
