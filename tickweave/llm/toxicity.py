"""Toxicity severity by cumulative-link ordinal regression.

A text gets one score, a weighted sum of sparse word features. Ordered
thresholds on that score separate the severity grades, so all grades share the
weights: P(grade > j) = sigmoid(score - threshold_j). The expected severity is
the sum of these probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.texts import Remembered, utf8

#: Most labelled documents that a model is fitted on, and the longest text among them.
SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 10_000
#: Grades above 0 that toxic documents are split into.
GRADES = 3
_STEM = 5
_EDGES = b".,;:!?\"'()[]"


def parts(word: bytes) -> list[bytes]:
    """The features of a lower-cased word: itself without punctuation, and its first letters.

    Stems stand for inflected forms that the sample lacks.
    """
    bare = word.strip(_EDGES)
    return [bare, bare[:_STEM] + b"*"] if len(bare) > _STEM else [bare]


def features(text: bytes) -> dict[bytes, float]:
    """Each feature of a text with the logarithm of one plus its count."""
    counts: Counter[bytes] = Counter()
    for word, n in Counter(text.lower().split()).items():
        for part in parts(word):
            counts[part] += n
    return {f: math.log1p(n) for f, n in counts.items()}


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights shared by all thresholds, and the ascending thresholds."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def telling(self, word: bytes) -> tuple[bytes, ...]:
        return tuple(p for p in parts(word) if p in self.weights)

    @cached_property
    def known(self) -> Remembered:
        """What words met before add to a text's features: most add nothing."""
        return Remembered(self.telling)

    def exceeds(self, text: bytes) -> np.ndarray:
        """P(grade > j) for every j."""
        counts: Counter[bytes] = Counter()
        for word, n in Counter(text.lower().split()).items():
            for part in self.known[word]:
                counts[part] += n
        score = sum(self.weights[f] * math.log1p(n) for f, n in counts.items())
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def fit(texts: list[bytes], grades: list[int], steps: int = 200, rate: float = 0.1, decay: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood by Adam over all rows.

    Features found in fewer than three texts, or about as often in harmless
    texts as in others, are left out: they cannot tell grades apart.
    """
    rows = [features(t) for t in texts]
    n_bad = max(1, sum(g > 0 for g in grades))
    bad = Counter(f for row, g in zip(rows, grades, strict=True) if g for f in row)
    good = Counter(f for row, g in zip(rows, grades, strict=True) if not g for f in row)
    share = n_bad / len(rows)

    def tells(f: bytes) -> bool:
        n = bad[f] + good[f]
        return n > 2 and abs(bad[f] - n * share) > 3 * math.sqrt(n * share * (1 - share) + 0.1)

    ids = {f: i for i, f in enumerate(sorted(f for f in bad.keys() | good.keys() if tells(f)))}
    at = np.array([i for i, row in enumerate(rows) for f in row if f in ids], np.int64)
    which = np.array([ids[f] for row in rows for f in row if f in ids], np.int64)
    x = np.array([v for row in rows for f, v in row.items() if f in ids])
    y = np.asarray(grades)
    levels = np.arange(int(y.max(initial=1)))
    above = (y[:, None] > levels).astype(float)
    # Thresholds ascend: the first is free, each next one adds a positive step.
    params = np.concatenate((np.zeros(len(ids)), [1.0], np.zeros(len(levels) - 1)))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    floor = 1e-9

    def split(p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = p[len(ids) :]
        return p[: len(ids)], np.cumsum(np.concatenate((raw[:1], np.exp(raw[1:]))))

    for step in range(1, steps + 1):
        w, cuts = split(params)
        score = np.bincount(at, w[which] * x, len(rows)) if len(at) else np.zeros(len(rows))
        # Likelihood of a grade: the difference of neighbouring cumulative probabilities.
        p = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50)))
        upper = np.concatenate((np.ones((len(rows), 1)), p), axis=1)
        lower = np.concatenate((p, np.zeros((len(rows), 1))), axis=1)
        pick = np.arange(len(rows))
        mass = np.maximum(upper[pick, y] - lower[pick, y], floor)
        slope = p * (1 - p)
        pull = np.zeros((len(rows), len(levels)))
        has = y > 0
        pull[pick[has], y[has] - 1] += slope[pick[has], y[has] - 1] / mass[has]
        has = y < len(levels)
        pull[pick[has], y[has]] -= slope[pick[has], y[has]] / mass[has]
        d_score = -pull.sum(axis=1) / len(rows)
        d_cuts = pull.sum(axis=0) / len(rows)
        d_raw = np.cumsum(d_cuts[::-1])[::-1].copy()
        d_raw[1:] *= np.exp(params[len(ids) + 1 :])
        d_w = np.bincount(which, d_score[at] * x, len(ids)) if len(at) else np.zeros(len(ids))
        grad = np.concatenate((d_w + decay * w, d_raw))
        mean = 0.9 * mean + 0.1 * grad
        square = 0.999 * square + 0.001 * grad**2
        params = params - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    w, cuts = split(params)
    return OrdinalModel({f: float(w[i]) for f, i in ids.items() if abs(w[i]) > 1e-3}, cuts)


def severity_grades(texts: list[bytes], toxic: list[int]) -> list[int]:
    """Grades from yes/no labels: 0 if not toxic, else 1 to :data:`GRADES` by how much of the text is abuse.

    Words count as abuse when toxic texts hold them at least ten times as often
    as the others; toxic texts are split into equal parts by the words' share.
    """
    rows = [features(t) for t in texts]
    n = max(1, sum(toxic)), max(1, len(toxic) - sum(toxic))
    bad = Counter(f for row, t in zip(rows, toxic, strict=True) if t for f in row)
    good = Counter(f for row, t in zip(rows, toxic, strict=True) if not t for f in row)
    abuse = {f for f, k in bad.items() if k > 2 and k / n[0] > 10 * (good[f] + 1) / n[1]}
    share = [sum(x for f, x in row.items() if f in abuse) / max(1.0, sum(row.values())) for row in rows]
    cuts = np.quantile([s for s, t in zip(share, toxic, strict=True) if t] or [0.0], np.arange(1, GRADES) / GRADES)
    return [int(t and 1 + np.searchsorted(cuts, s)) for s, t in zip(share, toxic, strict=True)]


def learn(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, size: int = SAMPLE_BYTES) -> OrdinalModel:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id, of at most ``size`` bytes each.

    Only fitting is bounded. Rows without a text or a label teach nothing;
    without any toxic row every text scores as harmless.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    # Ids are chosen before any text is read.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.where(F.octet_length("text") <= size).select("doc_id", F.col("text").cast("binary").alias("text"))
    sample = sorted((r["doc_id"], bytes(r["text"]), int(r["toxic"] > 0)) for r in texts.join(F.broadcast(chosen), "doc_id").collect())
    toxic = [r[2] for r in sample]
    if not any(toxic):
        return OrdinalModel({}, np.full(GRADES, 50.0))
    return fit([r[1] for r in sample], severity_grades([r[1] for r in sample], toxic))


def severity(text: Column, model: OrdinalModel) -> Column:
    """A struct per text: expected ``severity`` from 0 to the highest grade, the likeliest ``grade``, and ``toxic``.

    Null and empty texts are harmless.
    """

    @F.arrow_udf("struct<severity:double,grade:int,toxic:boolean>")
    def of(texts: pa.Array) -> pa.Array:
        p = [model.exceeds(t) if t.strip() else np.zeros(len(model.thresholds)) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [
                pa.array([float(q.sum()) for q in p], pa.float64()),
                pa.array([int((q > 0.5).sum()) for q in p], pa.int32()),
                pa.array([bool(q[0] > 0.5) for q in p], pa.bool_()),
            ],
            ["severity", "grade", "toxic"],
        )

    return of(utf8(text))
