"""Packing token sequences: first-fit decreasing over random groups of documents.

A document is tokenized, cut into pieces of at most the sequence length, and
the pieces are put into sequences. Pieces are dealt at random into groups of
bounded size; each group packs on its own, longest piece first, each into the
first sequence with room. A tournament tree over the sequences' free room
finds that sequence in logarithmic time.
"""

from __future__ import annotations

import os
from functools import lru_cache
from struct import pack as pack_ids
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tickweave.llm.texts import Remembered, utf8

CAPACITY = 4096
#: Pieces of an average group: enough for full sequences, few enough for one task.
GROUP_PIECES = 4000
_MARKS = b".,!?;:#$%&*|<>"


def first_fit_decreasing(sizes: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item; no item may exceed ``capacity``.

    ``tree[1]`` holds the greatest free room of all bins, the children of node
    i are 2i and 2i+1, and the leaves are the bins in the order they open.
    """
    leaves = 1 << max(1, len(sizes) - 1).bit_length()
    tree = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


def _byte_letters() -> dict[int, int]:
    """The visible stand-in for each byte in byte-level vocabularies: itself if printable, else the next from 256 up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: b if b in printable else next(spare) for b in range(256)}


@lru_cache(maxsize=2)
def _words(definition: str) -> Remembered:
    """Token ids, as little-endian 32-bit integers, of every lower-cased word met."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallelism
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    model, letters = tokenizer.model, _byte_letters()

    def ids(word: bytes) -> bytes:
        # Closing marks after a letter are split from it.
        stem = word.rstrip(_MARKS)
        if len(stem) < len(word) and stem.decode("utf-8", "replace").lower()[-1:].isalpha():
            return known[stem] + known[word[len(stem) :]]
        text = word.decode("utf-8", "replace")
        # Letters alone need no splitting: the vocabulary is asked directly.
        if word.isalpha():
            found = [t.id for t in model.tokenize(text)]
        elif text.lower().isalpha() and "\u03a3" not in text and is_normalized("NFC", text):
            found = [t.id for t in model.tokenize(text.lower().encode().decode("latin-1").translate(letters))]
        else:
            found = tokenizer.encode(text, add_special_tokens=False).ids
        return pack_ids(f"<{len(found)}I", *found)

    known = Remembered(ids)
    return known


def encode(text: bytes, definition: str) -> bytes:
    """Token ids of a text as little-endian 32-bit integers.

    The tokenizer lower-cases and never joins what white space separates, so
    each distinct word is encoded once and remembered.
    """
    return b"".join(map(_words(definition).__getitem__, text.lower().split()))


def pieces(text: Column, definition: str, end: int, capacity: int = CAPACITY) -> Column:
    """An array of pieces (start, length, ids, doc_tokens) per text.

    ``definition`` is a tokenizer's JSON; ``end`` closes every document, so an
    empty or null text is one piece holding just that id. ``ids`` are
    little-endian 32-bit integers.
    """

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids:binary,doc_tokens:bigint>>")
    def of(texts: pa.Array) -> pa.Array:
        starts, lengths, ids, totals, ends = [], [], [], [], [0]
        close = np.array([end], "<u4").tobytes()
        for text in texts.to_pylist():
            all_ids = encode(text, definition) + close
            n = len(all_ids) // 4
            for start in range(0, n, capacity):
                part = all_ids[4 * start : 4 * (start + capacity)]
                starts.append(start)
                lengths.append(len(part) // 4)
                ids.append(part)
                totals.append(n)
            ends.append(len(starts))
        rows = pa.StructArray.from_arrays(
            [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array(totals, pa.int64())],
            ["start", "length", "ids", "doc_tokens"],
        )
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return of(utf8(text))


def group_count(docs: DataFrame, capacity: int = CAPACITY) -> int:
    """Groups for the pieces of ``docs``; a token is a byte or more, which bounds the pieces before any is made."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    row = docs.agg(F.count("*").alias("n"), F.sum(size).alias("bytes")).first()
    return 1 + int(row["n"] + (row["bytes"] or 0) / (2 * capacity)) // GROUP_PIECES


def pack(items: DataFrame, key: list[str], groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    ``key`` tells rows apart and deals them into ``groups`` groups, each packed
    by one task (see :func:`group_count`). Every row returns once.
    """
    grouped = items.withColumn("_group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    columns = [c for c in items.columns if c not in ("sequence_id", "offset")]

    def place(table: pa.Table) -> pa.Table:
        # Rows arrive in any order; sorting by key makes a repeated run pack alike.
        table = table.sort_by([(k, "ascending") for k in key])
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), capacity)
        group = table.column("_group")[0].as_py()
        return table.select(columns).append_column("sequence_id", pa.array(group << 32 | bins)).append_column("offset", pa.array(offsets))

    schema = StructType(items.select(*columns).schema.fields).add("sequence_id", LongType()).add("offset", LongType())
    return grouped.groupBy("_group").applyInArrow(place, schema)

