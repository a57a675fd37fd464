"""Byte-level BPE: encoding by folding ranked merges, decoding by joining token bytes.

A text is split into words by a pattern, and a word starts as single bytes.
The neighbouring pair whose union has the lowest rank merges, again and again,
until no union has a rank. Spark's higher-order functions do this fold over a
literal rank table for the distinct words that make up most of the corpus; the
endless tail of rare words goes through the same fold where the texts are read.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.texts import Remembered, frequent, stored

#: How texts split into words, each encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most words encoded once for all documents, and so the bound on what is broadcast.
FREQUENT = 100_000
#: Distinct words that a task counts before it passes its counts on.
COUNTED = 400_000
#: The rank table is an array of small maps, since a map literal is searched entry by entry.
BUCKETS = 1 << 14
#: The seed of Spark's own xxhash64.
SPARK_SEED = 42


def read_ranks(lines: str) -> dict[bytes, int]:
    """Ranks from the text of a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}


def _bucket(token: Column) -> Column:
    return F.xxhash64(token).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def rank_table(ranks: dict[bytes, int]) -> Column:
    """The ranks as one literal: for each bucket of the tokens' hashes a map from hexadecimal bytes to rank."""
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        digits = token.hex().upper()
        buckets[xxhash.xxh64_intdigest(digits.encode(), SPARK_SEED) % BUCKETS][digits] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def encode_word(word: Column, table: Column) -> Column:
    """Token ids of one word given as hexadecimal digits, two a byte; an empty word has none.

    The state is the word's parts and, for each but the last, the rank of its
    union with the next one. A merge renews the ranks on its two sides only.
    """
    never = F.lit(2147483647)

    def rank(token: Column) -> Column:
        return F.coalesce(F.try_element_at(F.get(table, _bucket(token)), token), never)

    def state(parts: Column, unions: Column) -> Column:
        return F.struct(parts.alias("parts"), unions.alias("unions"))

    def merge(s: Column, _: Column) -> Column:
        def at(best: Column) -> Column:
            parts, unions = s["parts"], s["unions"]
            i = F.array_position(unions, best).cast("int")
            one = F.concat(F.get(parts, i - 1), F.get(parts, i))
            n = F.size(parts)
            left = F.when(i > 1, F.array(rank(F.concat(F.get(parts, i - 2), one)))).otherwise(F.array().cast("array<int>"))
            right = F.when(i + 1 < n, F.array(rank(F.concat(one, F.get(parts, i + 1))))).otherwise(F.array().cast("array<int>"))
            return F.when(best == never, s).otherwise(
                state(
                    F.concat(F.slice(parts, 1, i - 1), F.array(one), F.slice(parts, i + 2, n)),
                    F.concat(F.slice(unions, 1, F.greatest(i - 2, F.lit(0))), left, right, F.slice(unions, i + 2, n)),
                )
            )

        return F.get(F.transform(F.array(F.coalesce(F.array_min(s["unions"]), never)), at), F.lit(0))

    size = (F.length(word) / 2).cast("int")
    count = F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
    parts = F.transform(count, lambda i: F.substring(word, 2 * i + 1, F.lit(2)))
    unions = F.transform(F.slice(count, 2, F.greatest(size, F.lit(1))), lambda i: rank(F.substring(word, 2 * i - 1, F.lit(4))))
    merged = F.aggregate(F.slice(count, 2, F.greatest(size, F.lit(1))), state(parts, unions), merge)
    return F.transform(merged["parts"], rank)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all words of all texts."""

    def count(batches):
        split = regex.compile(PATTERN)
        counts: Counter[str] = Counter()

        def rows():
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(split.findall(text))
                if len(counts) > COUNTED:
                    yield rows()
        yield rows()

    texts = docs.where(F.col("text").isNotNull()).select("text")
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Codec:
    """Ranks and the ids of frequent words; encodes and decodes whole texts."""

    ranks: dict[bytes, int]
    frequent: dict[str, bytes]

    @cached_property
    def split(self) -> regex.Pattern:
        return regex.compile(PATTERN)

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {r: t for t, r in self.ranks.items()}

    @cached_property
    def words(self) -> Remembered:
        """Ids of every word met: looked up if frequent, else merged here."""

        def ids(word: str) -> bytes:
            return self.frequent.get(word) or np.array(self.merge(word.encode("utf-8", "replace")), "<u4").tobytes()

        return Remembered(ids)

    def merge(self, word: bytes) -> list[int]:
        """The fold of :func:`encode_word`, with the unions' ranks in a heap so that long words stay cheap."""
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        ends = list(range(1, len(word) + 1))  # where the part that starts at i ends; 0 once it is merged away
        before = list(range(-1, len(word)))
        heap = [(r, i, i + 2) for i in range(len(word) - 1) if (r := ranks.get(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = ends[i]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two parts has changed since
            ends[i], ends[middle], before[end] = end, 0, i
            if end < len(word) and (r := ranks.get(word[i : ends[end]])) is not None:
                heapq.heappush(heap, (r, i, ends[end]))
            if i and (r := ranks.get(word[before[i] : end])) is not None:
                heapq.heappush(heap, (r, before[i], end))
        out, i = [], 0
        while i < len(word):
            out.append(ranks[word[i : ends[i]]])
            i = ends[i]
        return out

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        return b"".join(map(self.words.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def learn_codec(docs: DataFrame, ranks: dict[bytes, int], most: int = FREQUENT) -> Codec:
    """Encode the corpus' most frequent words, at most ``most``, with Spark's functions."""
    table = rank_table(ranks)
    words = frequent(stored(count_words(docs), "word-counts"), most).select("word")
    spread = words.repartition(docs.sparkSession.sparkContext.defaultParallelism * 4)
    ids = encode_word(F.hex(F.col("word").cast("binary")), table)
    rows = spread.select("word", ids.alias("ids")).collect()
    return Codec(ranks, {r["word"]: np.array(r["ids"], "<u4").tobytes() for r in rows})


def encode(spark: SparkSession, text: Column, codec: Codec) -> Column:
    """Token ids per text, packed as little-endian 32-bit integers; none for null and empty texts."""
    shared = spark.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.encode(t or "") for t in texts.to_pylist()], pa.binary())

    return of(text)


def decode(spark: SparkSession, ids: Column, codec: Codec) -> Column:
    """The bytes that packed ids stand for."""
    shared = spark.sparkContext.broadcast(Codec(codec.ranks, {}))

    @F.arrow_udf("binary")
    def of(packed: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(p or b"") for p in packed.to_pylist()], pa.binary())

    return of(ids)
