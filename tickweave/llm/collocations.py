"""Collocations: phrases whose words stand together far more often than chance has it.

Counting every run of two to five words would move several times the corpus,
and nearly all runs are rare. So runs travel as 64-bit fingerprints (prefix
polynomials over the words' hashes, one subtraction a run), summed within a
chunk of text before they are shuffled, and in three rounds: words, pairs of
frequent words, then longer runs of frequent pairs. A run is never more
frequent than its parts, so this loses none. What is known as frequent reaches
the tasks as a bit table; a false entry in it costs time and no more.

A last pass over the texts writes out the frequent phrases alone. There every
occurrence of a fingerprint is compared, word by word, with the first one in
its chunk, and counts are then added up by phrase. Results are therefore exact,
even where different phrases have one fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.texts import stored, utf8

LONGEST = 5
#: Occurrences that make a phrase frequent, and phrases returned per language.
LEAST = 100
TOP = 2000
#: Bytes of text whose words a task holds at once; a longer text is held whole.
CHUNK = 8 << 20
#: Bits of the table of frequent fingerprints: so many for each, within these bounds.
BITS_EACH = 32
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 29
#: Bits in one binary value of Spark's bitmap functions.
_BUCKET = 8 * 4096

#: Signs that end a run of words. They become a byte that no UTF-8 text contains.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_BREAK = b"\xff"
_FOLD = bytes.maketrans(bytes(range(65, 91)) + _ENDS, bytes(range(97, 123)) + _BREAK * len(_ENDS))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words:
    """The words of some texts of one language in a row, and the fingerprints of their runs."""

    def __init__(self, lang: str, texts: list[bytes]) -> None:
        joined = b"\xff".join(t.translate(_FOLD) for t in texts)
        self.words = joined.replace(_BREAK, b" \xff ").split()
        known: dict[bytes, int] = {}
        self.ids = np.fromiter((known.setdefault(w, len(known)) for w in self.words), np.int64, len(self.words))
        seed = xxhash.xxh3_64_intdigest(lang.encode())
        codes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in known), np.uint64, len(known))
        n = len(self.words)
        self._up = _powers(_BASE, n + LONGEST)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[self.ids] * _powers(_INVERSE, n), out=self._sums[1:])
        self._breaks = np.zeros(n + 1, np.int64)
        np.cumsum(self.ids == known.get(_BREAK, -1), out=self._breaks[1:])

    def total(self) -> int:
        return len(self.words) - int(self._breaks[-1])

    def prints(self, size: int) -> np.ndarray:
        """Fingerprints of the runs of ``size`` words from every position on."""
        n = max(len(self.words) - size + 1, 0)
        return (self._sums[size : size + n] - self._sums[:n]) * self._up[size - 1 : size - 1 + n]

    def unbroken(self, size: int) -> np.ndarray:
        """Whether no sign stands within those runs."""
        n = max(len(self.words) - size + 1, 0)
        return self._breaks[size : size + n] == self._breaks[:n]

    def phrases(self, size: int, at: np.ndarray) -> Iterator[tuple[bytes, int]]:
        """The different runs of ``size`` words among those that start ``at``, with their counts."""
        prints = self.prints(size)
        while len(at):
            _, first, where = np.unique(prints[at], return_index=True, return_inverse=True)
            same = np.ones(len(at), bool)
            for i in range(size):
                same &= self.ids[at + i] == self.ids[at[first][where] + i]
            for start, n in zip(at[first].tolist(), np.bincount(where[same]).tolist(), strict=True):
                yield b" ".join(self.words[start : start + size]), n
            at = at[~same]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of a task's texts, by language, about :data:`CHUNK` bytes at a time."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py()
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size >= CHUNK:
                yield from ((k, Words(k, v)) for k, v in held.items())
                held, size = {}, 0
    yield from ((k, Words(k, v)) for k, v in held.items())


class Frequent(NamedTuple):
    """A bit for every frequent fingerprint; others share one at times."""

    bits: np.ndarray

    def holds(self, prints: np.ndarray) -> np.ndarray:
        at = prints & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _table(prints: DataFrame) -> Broadcast[Frequent]:
    """The bit table of the given fingerprints. Its size, at most 64 MB, is all that passes through the driver."""
    bits = LEAST_BITS
    wanted = BITS_EACH * prints.count()
    while bits < min(wanted, MOST_BITS):
        bits *= 2
    slot = F.col("print").bitwiseAND(F.lit(bits - 1)) + 1
    parts = prints.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((bits // _BUCKET, _BUCKET // 8), np.uint8)
    for row in parts.toLocalIterator():
        table[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return prints.sparkSession.sparkContext.broadcast(Frequent(table.reshape(-1)))


def _frequent_prints(texts: DataFrame, sizes: range, parts: Broadcast[Frequent] | None, least: int) -> DataFrame:
    """Fingerprints of runs of these ``sizes`` that occur ``least`` times or more.

    Runs count only where all their parts, one word shorter than the smallest size, are in ``parts``.
    """
    part = sizes[0] - 1

    def count(batches):
        for _, words in _chunks(batches):
            known = parts.value.holds(words.prints(part)) if part else None
            found = []
            for size in sizes:
                prints = words.prints(size)
                some = words.unbroken(size)
                for i in range(size - part + 1 if part else 0):
                    some &= known[i : i + len(prints)]
                found.append(prints[some])
            prints, n = np.unique(np.concatenate(found), return_counts=True)
            for i in range(0, len(prints), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(prints[i : i + 100_000].view(np.int64)), pa.array(n[i : i + 100_000])], ["print", "n"])

    counts = texts.mapInArrow(count, "print bigint, n bigint")
    return counts.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("print")


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Every phrase of one to five words that occurs ``least`` times in its language: lang, phrase, n.

    A row without a phrase holds the number of all the language's words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), utf8(F.col("text")).alias("text"))
    known, parts = [], None
    for sizes in (range(1, 2), range(2, 3), range(3, LONGEST + 1)):
        known.append(stored(_frequent_prints(texts, sizes, parts, least), "frequent-prints"))
        parts = _table(known[-1])
    every = _table(known[0].unionByName(known[1]).unionByName(known[2]))

    def write_out(batches):
        for lang, words in _chunks(batches):
            found = [(None, words.total())]
            for size in range(1, LONGEST + 1):
                found += words.phrases(size, np.flatnonzero(words.unbroken(size) & every.value.holds(words.prints(size))))
            phrases, n = zip(*found, strict=True)
            texts = pa.array(phrases, pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), texts, pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    exact = texts.mapInArrow(write_out, "lang string, phrase binary, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    kept = exact.where(F.col("phrase").isNull() | (F.col("n") >= least))
    return stored(kept.select("lang", F.col("phrase").cast("string").alias("phrase"), "n"), "frequent-phrases")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The phrases of two to five words that hold together best, ranked within each language.

    Needs columns lang and text; others are ignored. Cut in two anywhere, a
    phrase's count is set against what chance makes of both parts' counts
    (``1000 * a * n / (l * r)``, rounded down); the worst cut is its score, the
    first of equal ones. Phrases that only ever occur inside a longer frequent
    one are left out. Ties in score go to the more frequent phrase, then by the
    phrase's bytes. Documents without a language form one named ``und``; null
    and empty texts have no words; repeated documents count each time; no
    documents give no rows.
    """
    phrases = frequent_phrases(docs, least)
    totals = phrases.where(F.col("phrase").isNull()).select("lang", F.col("n").alias("total"))
    known = phrases.where(F.col("phrase").isNotNull())
    split = known.select("lang", "phrase", "n", F.split("phrase", " ").alias("words")).where(F.size("words") > 1)

    # One word more at either end suffices: what lies deeper inside is as rare as the phrase between.
    inner = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    longer = split.where(F.size("words") > 2).select("lang", inner.alias("inside"), "n")
    covered = longer.select("lang", F.array_join("inside", " ").alias("phrase"), "n").distinct()

    cuts = split.join(covered, ["lang", "phrase", "n"], "left_anti").withColumn("cut", F.explode(F.expr("sequence(1, size(words) - 1)")))
    sides = cuts.select(
        "lang",
        "phrase",
        F.col("n").alias("a"),
        "cut",
        F.expr("array_join(slice(words, 1, cut), ' ')").alias("left"),
        F.expr("array_join(slice(words, cut + 1, size(words)), ' ')").alias("right"),
    )
    lefts = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Decimals of 38 digits hold the products of any counts up to ten trillion.
    rate = F.expr("(1000 * cast(a as decimal(19)) * cast(total as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = sides.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(totals, "lang").withColumn("score", rate)
    worst = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
    best = worst.select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
