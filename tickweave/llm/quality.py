"""Quality rules whose cut-offs follow the data.

For every document a few measures of its text are taken. A quantile sketch per
language and source summarizes each measure. Sketches merge, so a language's
comes from those of its sources, and a source with few documents leans on it.

What lies far beyond the median is suspicious: by seven times the distance from
the median to the quartile on the other side, or by a least margin where a
group hardly varies. Both stay among good documents as long as these are more
than half of the group, however many of the others are alike. The limit itself
is set by the group's values: halfway between the last one on the near side of
that point and the first one beyond it. Where none lies beyond, none is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.texts import stored, utf8

SYMBOLS = b"#*$%&|<>"
WINDOW = 5

#: measure -> (side on which a value is suspicious, least margin beyond the median)
RULES = {
    "symbol_rate": ("high", 0.10),
    "upper_share": ("high", 0.30),
    "punct_share": ("high", 0.08),
    "repeat_share": ("high", 0.20),
    "dup_line_share": ("high", 0.50),
    "distinct_share": ("low", 0.25),
    "word_length": ("high", 6.0),
}
#: Furthest acceptable distance from the median, in distances to the unsuspicious quartile.
REACH = 7
#: Documents with which a group's own limit and its language's weigh the same.
EVEN_GROUP = 100
#: Ranks at which a sketch is read to find the values on either side of a point.
RANKS = [i / 200 for i in range(201)]

MEASURES = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "n_lines:bigint,n_distinct:bigint,n_upper:bigint,n_letters:bigint,n_punct:bigint>"
)

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_PUNCT = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words covered by runs of ``window`` words that occur twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    _, where, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = counts[where] > 1
    if not again.any():
        return 0
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i : i + n] |= again
    return int(covered.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The measures of one text, in the order of :data:`MEASURES`."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    without = len(joined.translate(None, _UPPER))
    letters = len(joined) - len(joined.translate(None, _UPPER + _LOWER))
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(set(words)),
        len(joined) - without,
        letters,
        len(joined) - len(joined.translate(None, _PUNCT)),
    )


def measures(text: Column) -> Column:
    """A struct of :data:`MEASURES` per text; a null text has none of anything."""

    @F.arrow_udf(MEASURES)
    def of(texts: pa.Array) -> pa.Array:
        rows = [measure(t) for t in texts.to_pylist()]
        names = [field.split(":")[0] for field in MEASURES[7:-1].split(",")]
        columns = zip(*rows, strict=True) if rows else [[] for _ in names]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return of(utf8(text))


def _rates(m: Column) -> dict[str, Column]:
    """What the rules look at, free of the text's length; null where there is nothing to rate."""

    def share(part: str, whole: str) -> Column:
        return F.when(m[whole] > 0, m[part] / m[whole])

    return {
        "symbol_rate": share("n_symbols", "n_words"),
        "upper_share": share("n_upper", "n_letters"),
        "punct_share": share("n_punct", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "distinct_share": share("n_distinct", "n_words"),
        "word_length": share("word_chars", "n_words"),
    }


def _limit(sketch: Column, side: str, margin: float) -> Column:
    """The furthest acceptable value that a sketch gives; null for one without values."""
    filled = F.when(F.kll_sketch_get_n_double(sketch) > 0, sketch)
    # The other side is the same on values with their sign turned.
    sign = 1 if side == "high" else -1
    values = F.transform(F.kll_sketch_get_quantile_double(filled, F.array(*map(F.lit, RANKS))), lambda v: sign * v)

    def of(values: Column) -> Column:
        clean, middle = F.get(values, F.lit(50 if side == "high" else 150)), F.get(values, F.lit(100))
        far = middle + F.greatest(REACH * (middle - clean), F.lit(margin))
        near = F.array_max(F.filter(values, lambda v: v <= far))
        return (near + F.coalesce(F.array_min(F.filter(values, lambda v: v > far)), near)) / 2

    return sign * F.get(F.transform(F.array(values), of), F.lit(0))


def thresholds(rated: DataFrame) -> DataFrame:
    """One row per (lang, source) with the furthest acceptable value of every measure."""
    own = rated.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RULES]
    )
    # One small row per group, used twice below: written, so that the texts are not measured again.
    own = stored(own, "quality-sketches")
    wide = own.groupBy("lang").agg(*[F.kll_merge_agg_double(r).alias(f"all_{r}") for r in RULES])
    both = own.join(wide.withColumnRenamed("lang", "all_lang"), F.col("lang").eqNullSafe(F.col("all_lang")))
    weight = F.col("n") / (F.col("n") + EVEN_GROUP)
    limits = []
    for rule, (side, margin) in RULES.items():
        group, language = _limit(F.col(rule), side, margin), _limit(F.col(f"all_{rule}"), side, margin)
        limits.append((weight * F.coalesce(group, language) + (1 - weight) * language).alias(f"limit_{rule}"))
    return both.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *limits)


def judge(docs: DataFrame) -> DataFrame:
    """Add ``quality``: the measures, ``base_failed`` and ``kept``, to every document.

    ``base_failed`` marks texts of fewer than ten words and texts of which more
    than a fifth repeats; they are never kept. Null and empty texts fail so.
    Documents without a language or source form groups of their own. All input
    columns but one named ``quality`` pass unchanged, and every row returns once.
    The texts are measured twice, for the sketches and for the verdicts, which
    costs less than storing or shuffling them.
    """
    whole = docs.select(F.struct("*").alias("doc"), "lang", "source", measures(F.col("text")).alias("m"))
    m = F.col("m")
    rates = _rates(m)
    # Written, so that Spark knows how small the limits are and sends them to the documents.
    limits = stored(thresholds(whole.select("lang", "source", *[c.alias(r) for r, c in rates.items()])), "quality-limits")
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    outside = F.lit(False)
    for rule, (side, _) in RULES.items():
        limit = F.col(f"limit_{rule}")
        beyond = rates[rule] > limit if side == "high" else rates[rule] < limit
        outside = outside | F.coalesce(beyond, F.lit(False))
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    quality = F.struct("m.*", failed.alias("base_failed"), (~failed & ~outside).alias("kept"))
    return whole.join(limits, same, "left").select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "quality"], quality.alias("quality"))
