"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams (one to
three letters, a blank marking a word's edge), most frequent first. A document
gets the same list, and the language whose profile places those n-grams at the
most similar ranks wins: each n-gram adds the distance between its two ranks,
an absent one the greatest distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile.
PROFILE_SIZE = 400
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.int64)
    for c in range(0x110000):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def ngrams(text: str) -> np.ndarray:
    """Codes of all letter n-grams of a text; 21 bits a letter, a blank is 0 within."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    c = np.concatenate(([0], _letters()[points], [0]))
    c = c[(c != 0) | np.concatenate(([True], c[:-1] != 0))]
    if len(c) < 3:
        return np.zeros(0, np.int64)
    pairs = c[:-1] << 21 | c[1:]
    threes = (c[:-2] << 42 | pairs[1:])[c[1:-1] != 0]
    return np.concatenate((c[c != 0], pairs, threes))


def ranked(text: str, size: int = PROFILE_SIZE) -> np.ndarray:
    """The text's most frequent n-grams, ties by code."""
    codes, counts = np.unique(ngrams(text), return_counts=True)
    return codes[np.lexsort((codes, -counts))[:size]]


@dataclass(frozen=True)
class Profiles:
    """Learned profiles: all their n-grams in order, and each one's rank per language."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    size: int

    @staticmethod
    def of(rows: list[tuple[str, int, int]], size: int = PROFILE_SIZE) -> Profiles:
        """From (language, n-gram, rank from 0) rows."""
        languages = sorted({r[0] for r in rows})
        codes = np.array(sorted({r[1] for r in rows}), np.int64)
        ranks = np.full((len(codes), len(languages)), -1, np.int64)
        for language, code, rank in rows:
            ranks[np.searchsorted(codes, code), languages.index(language)] = rank
        return Profiles(languages, codes, ranks, size)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its likeness, 1 for equal profiles and 0 for disjoint ones."""
        grams = ranked(text or "", self.size)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.codes, grams), len(self.codes) - 1)
        theirs = self.ranks[at]
        absent = (self.codes[at] != grams)[:, None] | (theirs < 0)
        apart = np.where(absent, self.size, np.abs(theirs - np.arange(len(grams))[:, None])).sum(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (self.size * len(grams)))


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Count the n-grams of all given texts per ``lang`` and keep each language's top ``size``.

    Rows without text or language teach nothing. Counting covers whole texts;
    only the profiles, ``size`` n-grams a language, reach the driver.
    """

    def count(batches):
        for batch in batches:
            by: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                codes, counts = np.unique(ngrams(text), return_counts=True)
                by.setdefault(lang, []).append(np.stack((codes, counts)))
            for lang, parts in by.items():
                both = np.concatenate(parts, axis=1)
                codes, where = np.unique(both[0], return_inverse=True)
                sums = np.bincount(where, both[1], len(codes)).astype(np.int64)
                names = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(codes), np.int32)))
                yield pa.RecordBatch.from_arrays([names, pa.array(codes), pa.array(sums)], ["lang", "gram", "n"])

    given = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = given.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Two levels: no task ranks all n-grams of a language.
    order = [F.desc("n"), F.asc("gram")]
    part = F.pmod(F.xxhash64("gram"), F.lit(64))
    first = counts.withColumn("r", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("r") <= size)
    top = first.withColumn("r", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("r") <= size)
    return Profiles.of([(r["lang"], r["gram"], r["r"] - 1) for r in top.select("lang", "gram", "r").collect()], size)


def identify(text: Column, profiles: Profiles) -> Column:
    """A struct (lang, score) per text; ``und`` with score 0 for null and texts without a letter."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def of(texts: pa.Array) -> pa.Array:
        found = [profiles.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang", "score"],
        )

    return of(text)
