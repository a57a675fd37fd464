"""Language-model scores by logistic context mixing.

A text is a row of lower-cased words and an end mark. Frequent words are leaves
of a Huffman tree, and all other words share one more leaf, so a word is a
short row of bits: left or right at each node. Several predictors say how
often the path went right at this node after the same one or two words. Every
context has counts of its own, dealt over as many parts as the texts need. The
predictions are added in the logistic domain with weights from a set chosen by
how often each context was seen; the weights learn online from every word that
is learned from, one small batch after another, and a table of past outcomes
refines the result. The logarithms of all bits' probabilities add up to the
text's score.

A word's probability depends on the two words before it and on nothing else. So
texts only ask for their distinct rows of three words, and the part that holds
the counts answers with one number for each.

A word outside the tree has its share of that leaf by its own count, and all
words never met in learning are one word. These are the events of plain word
frequencies, too, so the two scores compare.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.texts import frequent, stored

#: Most words in the tree, and so the bound on what is broadcast with it.
FREQUENT = 100_000
#: Words in context, about, whose counts make one part: there are more parts for more text.
PART_KEYS = 2_000_000
#: Words per step of learning and of scoring, and the rate of learning.
STEP = 8_000
RATE = 0.05
#: The end of a text: a word that no text holds.
END = b"\n"

#: Weight of the shorter context's prediction, in occurrences, within the longer one's.
PRIOR = 2.0
#: How often a context was seen, in steps: these choose the weights.
_LEVELS = np.searchsorted([1, 2, 4, 10, 30, 100], np.arange(256), "right")
_GATES = int(_LEVELS[-1] + 1) ** 2
_BUCKETS = 33
#: Predictions stay this far from certainty.
_LEAST = np.float32(1e-6)
#: A key holds the place of a word's leaf in its low bits, and the leaves of its context in the others.
_BITS = np.uint64(17)
_LEAF = np.uint64((1 << 17) - 1)
#: Marks keys whose context is two words.
_TWO = np.uint64(1 << 51)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts in a row, each text's end mark included, and how many each text has."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten().cast(pa.binary())
    # Blanks around a text leave empty words there.
    kept = np.flatnonzero(pc.binary_length(words))
    ends = np.searchsorted(kept, split.offsets.to_numpy()[1:])
    row = np.insert(kept, ends, len(words))
    return pa.concat_arrays([words, pa.array([END], pa.binary())]).take(pa.array(row)), np.diff(ends, prepend=0) + 1


@dataclass
class Tree:
    """Leaves of words, leaf 0 for the rest, and every leaf's path from the root: its nodes and whether it goes right there."""

    leaves: dict[bytes, int]
    start: np.ndarray
    length: np.ndarray
    node: np.ndarray
    right: np.ndarray
    share: np.ndarray  # per node: what part of all words goes right
    place: np.ndarray  # per leaf: its place from left to right, so that the leaves below a node are neighbours
    placed: np.ndarray  # the leaves from left to right
    begins: np.ndarray  # per leaf: the share of all words in the leaves before it, in units of 2**-40

    @staticmethod
    def grow(words: list[bytes], weights: np.ndarray) -> Tree:
        """The Huffman tree over leaf 0 and ``words``, given the weight of each."""
        n = len(weights)
        parent, side = np.full(2 * n - 1, -1), np.zeros(2 * n - 1, bool)
        total, share = np.zeros(2 * n - 1), np.full(max(n - 1, 1), 0.5)
        total[:n] = weights
        heap = [(w, i) for i, w in enumerate(weights.tolist())]
        heapq.heapify(heap)
        below, children = [1] * n, []
        for made in range(n, 2 * n - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[left, right]], side[right], share[made - n] = made, True, b / (a + b)
            heapq.heappush(heap, (a + b, made))
            below.append(below[left] + below[right])
            children.append((left, right))
        first = [0] * (2 * n - 1)
        for made in range(2 * n - 2, n - 1, -1):
            left, right = children[made - n]
            first[left], first[right] = first[made], first[made] + below[left]
        place = np.array(first[:n])
        leaf, at, steps = np.arange(n), np.arange(n), []
        while len(leaf := leaf[up := parent[at] >= 0]):
            at = at[up]
            steps.append((leaf, parent[at] - n, side[at]))
            at = parent[at]
        owner, node, right = (np.concatenate(c) for c in zip(*steps[::-1], strict=True)) if steps else (np.zeros(0, int),) * 3
        order = np.argsort(owner, kind="stable")
        length = np.bincount(owner, minlength=n)
        leaves = {w: i for i, w in enumerate(words, 1)}
        sums = np.cumsum(np.concatenate([[0.0], weights]))
        begins = (sums / sums[-1] * 2.0**40).astype(np.uint64)
        return Tree(leaves, np.cumsum(length) - length, length, node[order].astype(np.int32), right[order].astype(bool), share.astype(np.float32), place, np.argsort(place), begins)

    def paths(self, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All bits of a row of leaves: which of the row each belongs to, its node and its value."""
        n = self.length[leaf]
        at = np.arange(n.sum()) + np.repeat(self.start[leaf] - np.cumsum(n) + n, n)
        return np.repeat(np.arange(len(leaf)), n), self.node[at], self.right[at].astype(np.float32)

    @cached_property
    def frequency(self) -> tuple[np.ndarray, np.ndarray]:
        """What plain frequency predicts at each node, and the same in the logistic domain."""
        p = np.clip(self.share, _LEAST, 1 - _LEAST)
        return p, np.log(p / (1 - p))

    @cached_property
    def words(self) -> pa.Array:
        """The words of leaf 1, leaf 2 and so on."""
        return pa.array(list(self.leaves), pa.binary())

    def read(self, words: pa.Array) -> np.ndarray:
        """The leaves of a row of words."""
        if 2 * len(words) < len(self.leaves):
            # For so few, a search of all leaves' words costs more than it saves.
            return np.fromiter(map(self.leaves.get, words.to_pylist(), repeat(0)), np.int64, len(words))
        return pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64) + 1

    def contexts(self, leaf: np.ndarray) -> list[np.ndarray]:
        """The last word and the last two, for every word in a row of whole texts."""
        end = self.leaves.get(END, 0)
        last = np.concatenate([[end], leaf[:-1]]).astype(np.uint64)
        before = np.concatenate([[end], last[:-1]]).astype(np.uint64)
        before[last == end] = end  # a text knows nothing of the one before
        return [last << _BITS, _TWO | (last << _BITS | before) << _BITS]

    def triples(self, leaf: np.ndarray) -> np.ndarray:
        """The key of every word in a row of whole texts after the two words before it."""
        return self.contexts(leaf)[1] | self.place[leaf].astype(np.uint64)

    def part(self, last: np.ndarray, before: np.ndarray | int, parts: int) -> np.ndarray:
        """Which of ``parts`` like shares of all words has those after two words; it never falls as keys rise."""
        first = self.begins[last]
        inside = (self.begins[last + 1] - first) * (self.begins[before] >> np.uint64(20)) >> np.uint64(20)
        return ((first + inside) * np.uint64(parts) >> np.uint64(40)).astype(np.int64)


def _pairs(triples: np.ndarray) -> np.ndarray:
    """The same words' keys after the last word alone."""
    return (triples & ~_TWO) >> np.uint64(34) << _BITS | triples & _LEAF


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All numbers of some ranges, one range after another."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def _merged(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with their summed times."""
    distinct, where = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(where, times, len(distinct))


def _packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, compressed: like bytes stand together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def _unpacked(blob: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(blob[:8], "little")
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(blob[8:], size, "zstd", asbytes=True), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).reshape(-1)


@dataclass
class Seen:
    """How often contexts were seen at the nodes on the way to a word.

    Once no other word of a key's context lies below a node, all counts from
    there on are the word's own. So ``sums`` holds one count for each node that
    a key shares, from the root on, and then its own.
    """

    shared: np.ndarray
    sums: np.ndarray

    @staticmethod
    def count(tree: Tree, keys: np.ndarray, times: np.ndarray) -> Seen:
        """The counts for distinct ascending keys, which hold all words met in their contexts."""
        begin = tree.start[tree.placed[(keys & _LEAF).astype(np.int64)]]
        context = keys & ~_LEAF
        fresh = np.ones(len(keys), bool)
        fresh[1:] = context[1:] != context[:-1]
        at, levels = np.arange(len(keys)), []
        shared = np.zeros(len(keys), np.uint8)
        while len(at):
            starts = np.flatnonzero(fresh)
            sizes = np.diff(starts, append=len(at))
            groups = sizes > 1
            several = np.flatnonzero(np.repeat(groups, sizes))
            sums = np.add.reduceat(times[at], starts)[groups].astype(np.float32)
            at, fresh = at[several], fresh[several]
            levels.append((at, np.repeat(sums, sizes[groups])))
            shared[at] += 1
            right = tree.right[begin[at] + len(levels) - 1]
            fresh[1:] |= right[1:] != right[:-1]
        seen = Seen(shared, np.zeros(len(keys) + shared.sum(dtype=np.int64), np.float32))
        first = seen.first()
        seen.sums[first + shared] = times
        for depth, (at, sums) in enumerate(levels):
            seen.sums[first[at] + depth] = sums
        return seen

    def of(self, at: np.ndarray, first: np.ndarray) -> Seen:
        """The counts of some keys, given where each key's sums begin."""
        return Seen(self.shared[at], self.sums[_ranges(first[at], self.shared[at] + np.int64(1))])

    def first(self) -> np.ndarray:
        """Where each key's sums begin."""
        sizes = self.shared + np.int64(1)
        return np.cumsum(sizes) - sizes


def keys_of(tree: Tree, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a row of whole texts, ascending, and for both contexts of every word which key is its own."""
    place = tree.place[leaf].astype(np.uint64)
    keys, where = np.unique(np.concatenate([c | place for c in tree.contexts(leaf)]), return_inverse=True)
    return keys, where.reshape(2, -1)


def _bucket(gate: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    return gate * _BUCKETS + np.rint((mixed + 12) * ((_BUCKETS - 1) / 24)).astype(np.int64)


@dataclass
class Mixer:
    """The tree, the gated weights and the refining table."""

    tree: Tree
    weights: np.ndarray
    refine: np.ndarray

    @staticmethod
    def start(tree: Tree) -> Mixer:
        # At first the longest context, which leans on the shorter ones, has all the say.
        return Mixer(tree, np.tile(np.array([0.0, 0.0, 1.0]), (_GATES, 1)), np.zeros((2, _GATES, _BUCKETS)))

    def mix(self, node: np.ndarray, counts: list[tuple[np.ndarray, np.ndarray]], own: np.ndarray | None = None):
        """Inputs, gate and mixed prediction in the logistic domain; ``own`` occurrences count as not seen."""
        node = node.astype(np.int64)
        p, odds = (v[node] for v in self.tree.frequency)
        x, gate = [odds], np.int64(0)
        for right, seen in counts:
            if own is not None:
                right, seen = np.maximum(right - own, 0), np.maximum(seen - 1, 0)
            p = np.clip((right + PRIOR * p) / (seen + PRIOR), _LEAST, 1 - _LEAST)
            gate = gate * (_LEVELS[-1] + 1) + _LEVELS[np.minimum(seen, 255).astype(np.int64)]
            x.append(np.log(p / (1 - p)))
        first, *others = (w[gate] * inputs for w, inputs in zip(self.weights.T.astype(np.float32), x, strict=True))
        return x, gate, np.clip(sum(others, first), -12, 12)

    def steps(self, leaf: np.ndarray, where: np.ndarray, seen: Seen):
        """(word, node, value, counts) of all bits, some thousand words at a time.

        ``where`` names the keys of every word's contexts. The counts of a
        context are how often it went right at the node and how often it was seen there.
        """
        first = seen.first()
        for at in range(0, len(leaf), STEP):
            word, node, value = self.tree.paths(leaf[at : at + STEP])
            length = self.tree.length[leaf[at : at + STEP]]
            ends = np.cumsum(length)
            bits, left, last = np.arange(len(word)), 1 - value, ends[length > 0] - 1
            counts = []
            for keys in where[:, at : at + STEP]:
                begin = first[keys]
                own = begin + seen.shared[keys]
                here = seen.sums[np.minimum(np.repeat(begin - ends + length, length) + bits, np.repeat(own, length))]
                # What goes on to the next node of the path went the word's way.
                went = np.append(here[1:], np.float32(0))[: len(here)]
                went[last] = seen.sums[own[length > 0]]
                counts.append((np.abs(left * here - went), here))
            yield word + at, node, value, counts

    def learn(self, leaf: np.ndarray, where: np.ndarray, seen: Seen, times: np.ndarray | None = None) -> None:
        """One online pass; each word is predicted as if met once less, and counts as often as ``times`` says."""
        for word, node, value, counts in self.steps(leaf, where, seen):
            often = np.ones(len(word)) if times is None else times[word]
            x, gate, mixed = self.mix(node, counts, value)
            error = (value - 1 / (1 + np.exp(-mixed))) * often
            at = _bucket(gate, mixed)
            outcomes = np.stack([np.bincount(at, v, _GATES * _BUCKETS) for v in (value * often, often)]).reshape(self.refine.shape)
            met = np.maximum(outcomes[1].sum(1), 100)
            for i in range(len(x)):
                self.weights[:, i] += RATE * np.bincount(gate, error * x[i], _GATES) / met
            self.refine += outcomes

    def scores(self, leaf: np.ndarray, where: np.ndarray, seen: Seen) -> np.ndarray:
        """log10 of each leaf's probability where it stands."""
        total = np.zeros(len(leaf))
        # Past outcomes of like predictions count as much as there are of them.
        right, times = self.refine.reshape(2, -1)
        slope, shift = ((1 + 50 / (times + 50)) / 2).astype(np.float32), (right / (times + 50) / 2).astype(np.float32)
        for word, node, value, counts in self.steps(leaf, where, seen):
            _, gate, mixed = self.mix(node, counts)
            at = _bucket(gate, mixed)
            p = np.clip(slope[at] / (1 + np.exp(-mixed)) + shift[at], _LEAST, 1 - _LEAST)
            first = word[0] if len(word) else 0
            sums = np.bincount(word - first, np.log10(np.abs(p - 1 + value)))
            total[first : first + len(sums)] += sums
        return total


def vocabulary(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, the end mark included."""

    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(split_words(batch.column(0))[0].value_counts().flatten(), ["word", "n"])

    return docs.select(_text()).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def read_texts(docs: DataFrame, learns: Column, shared: Broadcast[Tree]) -> DataFrame:
    """One row per batch of documents: the leaves of their words in a row, and what else their scores need.

    ``taught`` holds a byte per document: whether its words are learned from.
    """

    def read(batches):
        task = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            ids, texts, taught = batch.columns
            words, sizes = split_words(texts)
            leaf = shared.value.read(words)
            met = np.add.reduceat(leaf > 0, np.cumsum(sizes) - sizes, dtype=np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes - met)]).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(ends), words.filter(pa.array(leaf == 0)))
            parts = [ids, pa.array(pc.binary_length(texts).to_numpy() + np.int64(1)), pa.array(met), rare]
            rows = pa.StructArray.from_arrays(parts, ["doc_id", "bytes", "met", "rare"])
            blobs = [leaf.astype(np.int32), sizes.astype(np.int32), taught.to_numpy(zero_copy_only=False)]
            made = [pa.array([task + i]), pa.array([len(leaf)]), *(pa.array([_packed(b)], pa.binary()) for b in blobs), pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), rows)]
            yield pa.RecordBatch.from_arrays(made, ["chunk", "words", "leaf", "sizes", "taught", "docs"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    asked = docs.select("doc_id", _text(), F.coalesce(learns, F.lit(False)))
    made = f"chunk bigint, words bigint, leaf binary, sizes binary, taught binary, docs array<struct<doc_id:{doc_id},bytes:bigint,met:bigint,rare:array<binary>>>"
    return stored(asked.mapInArrow(read, made), "read-texts")


def _steps(keys: np.ndarray) -> bytes:
    """Ascending keys, packed by how much each adds to the one before."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _keys(steps: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(steps, np.uint64), dtype=np.uint64)


class _Sum:
    """Adds up keys and their times as they come, holding little more than the distinct ones."""

    def __init__(self) -> None:
        self.waiting, self.n = [(np.zeros(0, np.uint64), np.zeros(0))], 0

    def add(self, keys: np.ndarray, times: np.ndarray) -> None:
        self.waiting.append((keys, times))
        self.n += len(keys)
        if self.n > max(PART_KEYS, 2 * len(self.waiting[0][0])):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        self.waiting, self.n = [_merged(*map(np.concatenate, zip(*self.waiting, strict=True)))], 0
        return self.waiting[0]


_ASKED = "part int, chunk bigint, keys binary, times binary"


def ask(texts: DataFrame, shared: Broadcast[Tree], parts: int) -> DataFrame:
    """(part, chunk, keys, times): the distinct rows of three words in each chunk of texts, and how often it teaches them.

    Rows without a chunk hold the sums for two words. A frequent word's followers lie in
    several parts, and each of these gets all sums for that word: there are no more of them than leaves.
    """

    def found(batches, key):
        for batch in batches:
            for chunk, *blobs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                leaf, sizes, taught = (_unpacked(b, t) for b, t in zip(blobs, (np.int32, np.int32, bool), strict=True))
                # Sorted with a last bit that tells whether the word is learned from.
                marked = np.sort(key(shared.value.triples(leaf)) << np.uint64(1) | np.repeat(taught, sizes).astype(np.uint64))
                keys = marked >> np.uint64(1)
                starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                yield chunk, keys[starts], np.add.reduceat(marked & np.uint64(1), starts)

    def cut(part, chunk, keys, times):
        """A batch with a row for each part; ``part`` never falls."""
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = np.append(starts, len(part))[1:]
        blobs = [[pack(v[a:b]) for a, b in zip(starts, ends, strict=True)] for pack, v in ((_steps, keys), (_packed, times.astype(np.uint32)))]
        made = [pa.array(part[starts], pa.int32()), pa.array([chunk] * len(starts), pa.int64()), *(pa.array(b, pa.binary()) for b in blobs)]
        return pa.RecordBatch.from_arrays(made, ["part", "chunk", "keys", "times"])

    def threes(batches):
        for chunk, keys, times in found(batches, lambda k: k):
            last, before = (keys & ~_TWO) >> np.uint64(34), keys >> _BITS & _LEAF
            yield cut(shared.value.part(last.astype(np.int64), before.astype(np.int64), parts), chunk, keys, times)

    def twos(batches):
        def summed():
            keys, times = sums.total()
            return cut(shared.value.part((keys >> _BITS).astype(np.int64), 0, parts), None, keys, times)

        sums = _Sum()
        for _, keys, times in found(batches, _pairs):
            sums.add(keys, times)
            if len(sums.waiting[0][0]) > PART_KEYS:
                yield summed()
                sums = _Sum()
        yield summed()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _Sum()
        for batch in batches:
            for steps, times in zip(*(batch.column(c).to_pylist() for c in ("keys", "times")), strict=True):
                sums.add(_keys(steps), _unpacked(times, np.uint32))
        keys, times = sums.total()
        last = (keys >> _BITS).astype(np.int64)
        lowest, highest = shared.value.part(last, 0, parts), shared.value.part(last, len(shared.value.place) - 1, parts)
        for part in range(int(lowest[0]), int(highest[-1]) + 1):
            here = highest >= part
            yield cut(np.full(here.sum(), part), None, keys[here], times[here])

    rows = texts.select("chunk", "leaf", "sizes", "taught")
    pairs = rows.mapInArrow(twos, _ASKED).groupBy("part").applyInArrow(spread, _ASKED)
    return rows.mapInArrow(threes, _ASKED).unionByName(pairs)


def count_contexts(asked: DataFrame, shared: Broadcast[Tree], parts: int) -> DataFrame:
    """A row for each part of :func:`ask`: the places of what each chunk asks for, the sums of all keys, and the weights learned from them.

    ``learned`` holds the number of words, the weights times that number, and the refining table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, chunks, questions, part = _Sum(), [], [], 0
        for batch in batches:
            for part, chunk, steps, times in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if chunk is not None:
                    chunks.append(chunk)
                    questions.append(steps)
                sums.add(_keys(steps), _unpacked(times, np.uint32))
        keys, times = sums.total()
        mixer = Mixer.start(shared.value)
        leaf, where = _places(mixer.tree, keys)
        often = times[where[1]]
        # In the order of keys like contexts would follow each other, and the weights lean to the last of them.
        order = np.random.default_rng(len(keys)).permutation(np.flatnonzero(often))
        mixer.learn(leaf[order], where[:, order], Seen.count(mixer.tree, keys, times), often[order])
        n = often.sum()
        learned = np.concatenate([[n], (mixer.weights * n).reshape(-1), mixer.refine.reshape(-1)])
        triples = keys[len(keys) - len(leaf) :]
        places = [_packed(np.diff(np.searchsorted(triples, _keys(q)), prepend=0).astype(np.uint32)) for q in questions]
        made = [pa.array([part], pa.int32()), pa.array([chunks], pa.list_(pa.int64())), pa.array([places], pa.list_(pa.binary()))]
        made += [pa.array([b], pa.binary()) for b in (_steps(keys), _packed(times.astype(np.uint32)))]
        yield pa.RecordBatch.from_arrays([*made, pa.array([learned.tolist()])], ["part", "chunks", "places", "keys", "times", "learned"])

    made = "part int, chunks array<bigint>, places array<binary>, keys binary, times binary, learned array<double>"
    return stored(asked.repartition(parts, "part").groupBy("part").applyInArrow(count, made), "counted-contexts")


def _places(tree: Tree, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaves of all rows of three words among the keys, and where the keys of both their contexts are."""
    first = int(np.searchsorted(keys, _TWO))
    triples = keys[first:]
    return tree.placed[(triples & _LEAF).astype(np.int64)], np.stack([np.searchsorted(keys, _pairs(triples)), np.arange(first, len(keys))])


def learn_weights(counted: DataFrame, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """The weights and the refining table: the parts' averages, by their number of words."""
    sums = counted.select(F.posexplode("learned").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("v")).orderBy("at").collect()
    start = Mixer.start(tree)
    n, *rest = [r["v"] for r in sums] or [0.0]
    if not n:
        return start.weights, start.refine
    weights, refine = np.split(np.array(rest), [start.weights.size])
    return weights.reshape(start.weights.shape) / n, refine.reshape(start.refine.shape)


def answer(counted: DataFrame, shared: Broadcast[Tree], learned: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(chunk, part, logs): log10 of the probabilities of those of a chunk's rows of three words that lie in the part."""

    def score_parts(batches):
        mixer = Mixer(shared.value, *learned)
        for batch in batches:
            for i in range(batch.num_rows):
                part, chunks, places, steps, often = (c[i].as_py() for c in batch.columns)
                keys = _keys(steps)
                leaf, where = _places(mixer.tree, keys)
                found = mixer.scores(leaf, where, Seen.count(mixer.tree, keys, _unpacked(often, np.uint32))).astype(np.float32)
                for chunk, own in zip(chunks, places, strict=True):
                    logs = found[np.cumsum(_unpacked(own, np.uint32), dtype=np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([part], pa.int32()), pa.array([_packed(logs)], pa.binary())], ["chunk", "part", "logs"])

    return counted.select("part", "chunks", "places", "keys", "times").mapInArrow(score_parts, "chunk bigint, part int, logs binary")


def score(docs: DataFrame, learns: Column) -> DataFrame:
    """Score every document, learning from those for which ``learns`` holds.

    Returns doc_id; n_tokens, its words and the end mark; n_known, those met in
    learning; train_tokens, all tokens learned from; base_score, log10 of the
    text's probability by word frequencies alone; score, the same by the mixed
    contexts; bits_per_byte, that score spread over the text. A null text is an
    empty one: its end mark alone. With nothing to learn from, every text is a
    row of the one unknown word and has probability one.
    """
    spark = docs.sparkSession
    taught = docs.where(learns)
    known = stored(vocabulary(taught), "vocabulary")
    totals = known.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first()
    n, distinct = totals["n"] or 0, totals["distinct"]
    mass = n + 0.5 * (distinct + 1)
    top = frequent(known, FREQUENT).orderBy("word").collect()
    weights = np.array([0.0, *(r["n"] + 0.5 for r in top)])
    weights[0] = mass - weights.sum()
    tree = spark.sparkContext.broadcast(Tree.grow([bytes(r["word"]) for r in top], weights))
    texts = read_texts(docs, learns, tree)
    words = texts.agg(F.sum("words")).first()[0] or 0
    parts = int(2 * words) // PART_KEYS + 1
    counted = count_contexts(ask(texts, tree, parts), tree, parts)
    answers = answer(counted, tree, learn_weights(counted, tree.value))
    base = np.log10(weights / mass)
    in_rest = float(base[0])
    base[0] = 0.0

    def add(asked: pa.Table, answers: pa.Table) -> pa.Table:
        # Parts follow the order of keys, so their answers in a row are those to all distinct rows of three words.
        logs = np.concatenate([_unpacked(b, np.float32) for b in answers.sort_by("part")["logs"].to_pylist()])
        leaf, sizes = (_unpacked(asked[c][0].as_py(), np.int32) for c in ("leaf", "sizes"))
        _, where = np.unique(tree.value.triples(leaf), return_inverse=True)
        text = np.repeat(np.arange(len(sizes)), sizes)
        sums = [np.bincount(text, v, len(sizes)) for v in (base[leaf], logs[where])]
        scores = pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *map(pa.array, sums)], ["tokens", "base", "mixed"])
        return pa.table([asked["chunk"], pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), scores)], ["chunk", "scores"])

    asked = texts.select("chunk", "leaf", "sizes").groupBy("chunk")
    scores = asked.cogroup(answers.groupBy("chunk")).applyInArrow(add, "chunk bigint, scores array<struct<tokens:bigint,base:double,mixed:double>>")
    # Rare words stay out of the rows that are shuffled and stored with the scores.
    light = F.transform("docs", lambda d: F.struct(*[d[c].alias(c) for c in ("doc_id", "bytes", "met")])).alias("docs")
    each = texts.select("chunk", light).join(scores, "chunk").select("chunk", F.posexplode(F.arrays_zip("docs", "scores")).alias("at", "d"))
    rows = stored(each.select(F.struct("chunk", "at").alias("row"), "d.docs.*", "d.scores.*"), "text-scores")
    rest = (
        texts.select("chunk", F.posexplode("docs.rare").alias("at", "words"))
        .select(F.struct("chunk", "at").alias("row"), F.explode("words").alias("word"))
        .join(known, "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("more_met"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(mass))).alias("more"), F.count("*").alias("rest"))
    )

    def more(c: str) -> Column:
        return F.coalesce(c, F.lit(0))

    # A rare word's share of its leaf is its probability by frequency over the leaf's.
    total = F.col("mixed") + more("more") - more("rest") * in_rest
    return rows.join(rest, "row", "left").select(
        "doc_id",
        F.col("tokens").alias("n_tokens"),
        (F.col("met") + more("more_met")).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + more("more")).alias("base_score"),
        total.alias("score"),
        (-total / F.log10(F.lit(2.0)) / F.col("bytes")).alias("bits_per_byte"),
    )
