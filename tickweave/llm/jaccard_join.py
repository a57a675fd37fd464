"""Near-duplicate documents: a Jaccard join on word shingles by partitioned signatures.

The shingles' domain is cut into parts by hash. Two sets of similar size that
differ in at most k shingles agree entirely on at least one of k+1 parts, so a
set's signatures are the hashes of what it has in each part, and similar sets
share some. Sets are banded by size, since k follows from it. Where sharing a
signature suggests a link, the two sets themselves are compared.

Many copies of one text share signatures, and comparing all pairs of them would
grow with their number's square. So they are first compared with the most
central one, which links nearly all of them. Of the groups that this leaves in
several components, those sets are compared in blocks that share one of their
rarest shingles: a passage that stands in many texts brings no two together.
Sketches go first: sets have no more shingles in common than the smaller counts
of their buckets add up to. Only sets that may have a link by that are sent
themselves, and one product counts all their common shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.components import components
from tickweave.llm.texts import stored, utf8

SHINGLE = 5
#: Least similarity of linked documents, in hundredths.
LEAST = 75
#: Sets up to this size have one shingle in each part.
SMALL = 18
#: Parts for which a large set gives signatures. At the least similarity two sets agree on
#: a part with a chance of over a third, so they miss each other once in ten million times.
PARTS = 36
#: Members of a signature up to which all pairs are compared at once; larger groups begin with their central member.
ALL_PAIRS = 4
#: Sets in a block of a group that is compared whole, and shingles counted at a time.
BLOCK = 256
COUNTED = 16_384
#: Buckets of a sketch, which says how many of a set's shingles fall in each.
BUCKETS = 256

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(29))


def shingles(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, ascending; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(codes) - size + 1
    runs = np.full(n, size, np.uint64)
    for i in range(size):
        runs = _mixed(runs * _MIX + codes[i : i + n])
    return np.unique(runs)


def _bands() -> list[int]:
    """Least sizes of the bands: sets with a link lie in the same band or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(100 * bounds[-1] // LEAST + 1)
    return bounds


_BANDS = np.array(_bands())


def signatures(codes: np.ndarray) -> np.ndarray:
    """The set's signatures in its own band and together with the next one."""
    found = []
    band = int(np.searchsorted(_BANDS, len(codes), "right"))
    for tag in (band, band + 1):
        largest = int(_BANDS[tag]) - 1
        mixed = _mixed(codes + np.uint64(tag))
        if largest <= SMALL:
            found.append(mixed)
            continue
        # |A| + |B| <= 2 * largest, and at the least similarity they differ in this share of that.
        parts = 2 * largest * (100 - LEAST) // (100 + LEAST) + 1
        part = (mixed >> np.uint64(20)) % np.uint64(parts)
        near = part < PARTS
        mixed, part = mixed[near], part[near]
        if len(part):
            order = np.argsort(part, kind="stable")
            part = part[order]
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            found.append(_mixed(np.add.reduceat(mixed[order], starts) + part[starts] * _MIX))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _set_key(codes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(codes.tobytes()) - (1 << 63)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key): equal sets have equal keys; no key for a text without words."""

    @F.arrow_udf("struct<n:bigint,key:bigint>")
    def of(texts: pa.Array) -> pa.Array:
        sets = [shingles(t) for t in texts.to_pylist()]
        keys = [_set_key(s) if len(s) else None for s in sets]
        return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64())], ["n", "key"])

    return docs.select("doc_id", of(utf8(F.col("text"))).alias("s")).select("doc_id", F.col("s.n").alias("n_shingles"), F.col("s.key").alias("set_key"))


def _signature_rows(docs: DataFrame) -> DataFrame:
    """(signature, set_key); a task gives the signatures of equal sets once."""

    def rows(batches):
        seen: set[int] = set()
        for batch in batches:
            keys, found = [], []
            for text in batch.column(0).to_pylist():
                codes = shingles(text)
                key = _set_key(codes)
                if len(codes) and key not in seen:
                    seen.add(key)
                    found.append(signatures(codes))
                    keys.append(np.full(len(found[-1]), key, np.int64))
            if found:
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(found)), pa.array(np.concatenate(keys))], ["signature", "set_key"])

    return docs.select(utf8(F.col("text"))).mapInArrow(rows, "signature bigint, set_key bigint")


def _shared_signatures(docs: DataFrame) -> DataFrame:
    """(signature, set_key, members) of signatures that several sets share."""
    whole = Window.partitionBy("signature")
    rows = _signature_rows(docs).select("*", F.min("set_key").over(whole).alias("lo"), F.max("set_key").over(whole).alias("hi"))
    members = rows.where("lo != hi").select("signature", "set_key").distinct()
    return stored(members.select("*", F.count("*").over(whole).alias("members")), "sized-signatures")


def _candidates(sized: DataFrame) -> DataFrame:
    """(a, b, shared): sets to compare first, with the number of signatures that suggested it.

    Members of a large group are compared with its most central one, which
    shares the most signatures with others: of many edited copies that is the
    text they come from. Small groups compare all pairs.
    """
    few = sized.where(F.col("members") <= ALL_PAIRS).groupBy("signature").agg(F.sort_array(F.collect_list("set_key")).alias("keys"))
    pairs = few.select(F.explode("keys").alias("a"), "keys").select("a", F.explode("keys").alias("b")).where("a < b")
    weighted = sized.withColumn("weight", F.sum("members").over(Window.partitionBy("set_key"))).where(F.col("members") > ALL_PAIRS)
    centre = F.max(F.struct("weight", "set_key")).over(Window.partitionBy("signature")).alias("c")
    stars = weighted.select("set_key", centre).select(F.least("set_key", "c.set_key").alias("a"), F.greatest("set_key", "c.set_key").alias("b")).where("a < b")
    return pairs.unionByName(stars).groupBy("a", "b").agg(F.count("*").alias("shared"))


def sketch(codes: np.ndarray) -> bytes:
    """The set's number of shingles in each bucket, in the smallest integers that hold them."""
    counts = np.bincount((codes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def may_link(sketches: list[bytes], component: np.ndarray) -> np.ndarray:
    """Whether each set may be similar to one of another component, as far as sketches tell; never false for one that is."""
    counts = np.stack([np.frombuffer(s, f"u{len(s) // BUCKETS}") for s in sketches])
    sizes = counts.sum(1, dtype=np.int64)
    found = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes):
        near = (component[i + 1 :] != component[i]) & (100 * sizes[i + 1 :] >= LEAST * size) & (100 * size >= LEAST * sizes[i + 1 :])
        others = i + 1 + np.flatnonzero(near)
        common = np.minimum(counts[i], counts[others]).sum(1, dtype=np.int64)
        others = others[100 * common >= LEAST * (size + sizes[others] - common)]
        if len(others):
            found[i] = True
            found[others] = True
    return found


def cross_links(codes: list[np.ndarray], component: np.ndarray) -> list[tuple[int, int]]:
    """One link, as places in ``codes``, for every two components that have similar sets."""
    sizes = np.array([len(c) for c in codes])
    owner = np.repeat(np.arange(len(codes)), sizes)
    _, shingle, times = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    # A shingle of one set alone is common to no two.
    shared = times[shingle] > 1
    _, shingle = np.unique(shingle[shared], return_inverse=True)
    owner = owner[shared]
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    common = np.zeros((len(codes), len(codes)), np.float64)
    for first in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, COUNTED):
        lo, hi = np.searchsorted(shingle, (first, first + COUNTED))
        has = np.zeros((len(codes), COUNTED), np.float32)
        has[owner[lo:hi], shingle[lo:hi] - first] = 1
        common += has @ has.T
    near = 100 * common >= LEAST * (sizes[:, None] + sizes[None, :] - common)
    a, b = np.nonzero(np.triu(near & (component[:, None] != component[None, :]), 1))
    found = {}
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        found.setdefault(frozenset((component[x], component[y])), (x, y))
    return list(found.values())


def _in_several(rows: DataFrame, group: str) -> DataFrame:
    """The rows of groups that lie in several components, with the group's first member and its size."""
    whole = Window.partitionBy(group)
    ends = [F.min("component").over(whole).alias("lo"), F.max("component").over(whole).alias("hi")]
    return rows.select("*", *ends, F.min("set_key").over(whole).alias("first"), F.count("*").over(whole).alias("holders")).where("lo != hi").drop("lo", "hi")


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """(shingle, set_key, component, first): any two similar sets of different components share one of these shingles.

    What such sets have in common stands in several components, and is at least
    ``LEAST`` hundredths of each. So when a set's shingles of that kind are put in
    one order for all sets, the first one in common comes before so many others.
    The rarest go first, which keeps groups small.
    """

    def rows(batches):
        for batch in batches:
            codes = [np.frombuffer(c, np.uint64) for c in batch["codes"].to_pylist()]
            if codes:
                sizes = np.array([len(c) for c in codes])
                columns = [np.repeat(c, sizes) for c in (batch["set_key"].to_numpy(), batch["component"].to_numpy(), -(-LEAST * sizes // 100))]
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(codes)), *map(pa.array, columns)], ["shingle", "set_key", "component", "least"])

    every = sets.select("set_key", "component", "codes").mapInArrow(rows, "shingle bigint, set_key bigint, component bigint, least bigint")
    own = Window.partitionBy("set_key")
    place = F.row_number().over(own.orderBy("holders", "shingle")).alias("place")
    ranked = _in_several(every, "shingle").select("shingle", "set_key", "component", "least", place, F.count("*").over(own).alias("shared"))
    rarest = ranked.where(F.col("place") <= F.col("shared") - F.col("least") + 1).select("shingle", "set_key", "component")
    return _in_several(rarest, "shingle").drop("holders")


def _left_over(sized: DataFrame, names: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): links that join components, from large groups of a signature that lie in several.

    Sets move into rooms: those whose rare shingles have the same first holder
    share one, and a crowd is spread over several. Rooms that share a rare
    shingle are compared once, whatever the number of shingles.
    """
    component = F.coalesce("component", "set_key").alias("component")
    many = sized.where(F.col("members") > ALL_PAIRS).join(names, F.col("set_key") == F.col("node"), "left").select("signature", "set_key", component)
    split = _in_several(many, "signature").select("set_key", "component").distinct()
    parted = stored(_rare_shingles(split.join(sets.select("set_key", "codes"), "set_key")), "rare-shingles")
    homes = parted.groupBy("set_key", "component").agg(F.min("first").alias("home"))
    crowds = homes.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).alias("rooms"))
    room = F.xxhash64("home", F.pmod(F.xxhash64("set_key"), F.col("rooms"))).alias("room")
    placed = stored(homes.join(crowds, "home").select("set_key", "component", room), "rooms")
    at = parted.join(placed.select("set_key", "room"), "set_key").select("shingle", "room").distinct()
    met = at.withColumnRenamed("room", "i").join(at.withColumnRenamed("room", "j"), "shingle").where("i <= j").select("i", "j").distinct()
    sides = F.explode(F.array_distinct(F.array("i", "j"))).alias("room")
    inside = stored(met, "room-pairs").select("i", "j", sides).join(placed, "room").select("i", "j", "set_key", "component")

    def choose(key, block):
        return block.drop_columns("sketch").filter(pa.array(may_link(block["sketch"].to_pylist(), block["component"].to_numpy())))

    sketched = inside.join(sets.select("set_key", "sketch"), "set_key").select("i", "j", "set_key", "component", "sketch")
    chosen = stored(sketched.groupBy("i", "j").applyInArrow(choose, inside.schema), "may-link")
    pairs = chosen.join(sets.select("set_key", "codes"), "set_key")

    def compare(key, block):
        keys = block["set_key"].to_numpy()
        found = cross_links([np.frombuffer(c, np.uint64) for c in block["codes"].to_pylist()], block["component"].to_numpy())
        ends = keys[np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return pairs.groupBy("i", "j").applyInArrow(compare, "a bigint, b bigint").distinct()


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.concatenate((x, y))
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= LEAST * (len(both) - common))
        return pa.array(out, pa.bool_())

    a, b = (sets.select(F.col("set_key").alias(c), F.col("codes").alias(f"{c}_codes"), F.col("n").alias(f"{c}_n")) for c in "ab")
    near = (F.col("a_n") * 100 >= F.col("b_n") * LEAST) & (F.col("b_n") * 100 >= F.col("a_n") * LEAST)
    return pairs.join(a, "a").join(b, "b").where(near).where(similar("a_codes", "b_codes")).select("a", "b")


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_key, n, codes, sketch) of one document for each of the wanted keys."""

    @F.arrow_udf("struct<codes:binary,sketch:binary>")
    def of(texts: pa.Array) -> pa.Array:
        sets = [shingles(t) for t in texts.to_pylist()]
        columns = [[s.tobytes() for s in sets], [sketch(s) for s in sets]]
        return pa.StructArray.from_arrays([pa.array(c, pa.binary()) for c in columns], ["codes", "sketch"])

    texts = docs.select("doc_id", "text").join(wanted, "doc_id")
    return texts.select("set_key", of(utf8(F.col("text"))).alias("s")).select("set_key", "s.*").withColumn("n", F.octet_length("codes") / 8)


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents link when their sets of five-word shingles have a Jaccard
    similarity of 0.75 or more; a component is named by its smallest
    ``doc_id``. Null texts and texts without words link with nothing.
    """
    own = stored(shingle_sets(docs), "shingle-sets")
    firsts = own.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    sized = _shared_signatures(docs)
    pairs = stored(_candidates(sized), "candidates")
    involved = pairs.select(F.col("a").alias("set_key")).unionByName(pairs.select(F.col("b").alias("set_key"))).distinct()
    sets = stored(_sets_of(docs, firsts.join(involved, "set_key")), "sets")

    # First each set and its likest partner; most of the other pairs then lie within one component.
    ends = pairs.select(F.col("a").alias("x"), "a", "b", "shared").unionByName(pairs.select(F.col("b").alias("x"), "a", "b", "shared"))
    best = ends.groupBy("x").agg(F.max(F.struct("shared", "a", "b")).alias("p")).select("p.a", "p.b").distinct()
    links = stored(_linked(best, sets), "likest")
    names = components(links)
    name_a, name_b = (names.select(F.col("node").alias(c), F.col("component").alias(f"{c}_in")) for c in "ab")
    rest = pairs.join(name_a, "a", "left").join(name_b, "b", "left").where(~F.col("a_in").eqNullSafe(F.col("b_in")) | F.col("a_in").isNull())
    more = _linked(rest.select("a", "b").join(best, ["a", "b"], "left_anti"), sets)
    links = stored(links.unionByName(more), "links-found")
    names = components(links)
    names = components(links.unionByName(_left_over(sized, names, sets)))

    named = own.join(names, F.col("set_key") == F.col("node"), "left").withColumn("_class", F.coalesce("component", "set_key"))
    least = named.where(F.col("_class").isNotNull()).groupBy(F.col("_class").alias("_of")).agg(F.min("doc_id").alias("least"))
    return named.join(least, F.col("_class") == F.col("_of"), "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without all but the first, by ``doc_id``, of each group of similar ones."""
    found = similar_documents(docs)
    repeated = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
